"""Detection jobs: labeller-box cleaning and overlaps, candidate suppression,
finalizing, export and recall against hand annotations.

``*_SQL`` constants restate each result in plain SQL over the stored tables;
greedy suppression is written as a recursive walk over each frame's
candidates in visiting order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import detection as D
from roadlens.sources.tables import load


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return D.clean_detections(load(spark, root, "detections"), load(spark, root, "videos"))


def clean_detections(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root)


def overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    return D.overlap_pairs(load(spark, root, "detections"))


def crowding(spark: SparkSession, root: str) -> DataFrame:
    return D.crowding(_clean(spark, root))


def nearest_detection(spark: SparkSession, root: str) -> DataFrame:
    return D.nearest_detection(load(spark, root, "track_log"), _clean(spark, root))


def detection_track_agreement(spark: SparkSession, root: str) -> DataFrame:
    return D.detection_track_agreement(nearest_detection(spark, root))


def box_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return D.box_size_quantiles(_clean(spark, root))


def unletterbox_boxes(spark: SparkSession, root: str) -> DataFrame:
    return D.unletterbox_boxes(load(spark, root, "candidates"), load(spark, root, "videos")).drop("_W", "_H")


def nms(spark: SparkSession, root: str) -> DataFrame:
    return D.nms(load(spark, root, "candidates"))


def nms_per_class(spark: SparkSession, root: str) -> DataFrame:
    return D.nms_per_class(load(spark, root, "candidates"))


def nms_pairwise(spark: SparkSession, root: str) -> DataFrame:
    return D.nms_pairwise(load(spark, root, "candidates"))


def finalize_detections(spark: SparkSession, root: str) -> DataFrame:
    kept = D.suppressed_detections(load(spark, root, "candidates"), load(spark, root, "videos"))
    return D.finalize_detections(kept).drop("_p")


def candidates_to_detections(spark: SparkSession, root: str) -> DataFrame:
    """Raw network candidates to a detection log ready for tracking."""
    kept = D.suppressed_detections(load(spark, root, "candidates"), load(spark, root, "videos"))
    return D.detection_log(D.finalize_detections(kept))


def export_detections(spark: SparkSession, root: str) -> DataFrame:
    return D.export_detections(load(spark, root, "candidates"), load(spark, root, "videos"))


def write_detection_json(records: DataFrame, path: str) -> None:
    """Newline-delimited JSON evaluation records."""
    records.write.mode("overwrite").json(path)


def _truth(spark: SparkSession, root: str):
    return D.best_truth_iou(
        load(spark, root, "annotated_boxes"), load(spark, root, "candidates"), load(spark, root, "videos")
    )


def detection_recall(spark: SparkSession, root: str) -> DataFrame:
    truth_best, proposals = _truth(spark, root)
    return D.detection_recall(truth_best, proposals)


def detection_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    truth_best, _ = _truth(spark, root)
    return D.detection_recall_curve(truth_best)


_CLEAN = """
clean AS (
  SELECT d.video_id, d.frame, d.pos,
         CAST(row_number() OVER (PARTITION BY d.video_id, d.frame ORDER BY d.pos) AS INTEGER) AS obj_id,
         CASE WHEN y_class = 28 AND x_max - x_min > 40 AND y_max - y_min > 40 THEN 2 ELSE y_class END AS y_class,
         x_min, y_min, x_max, y_max, confidence,
         (CASE WHEN y_class = 28 AND x_max - x_min > 40 AND y_max - y_min > 40 THEN 2 ELSE y_class END)
           IN (2, 5, 7) AS is_vehicle
  FROM detections d JOIN videos v USING (video_id)
  WHERE v.width IS NOT NULL AND v.height IS NOT NULL
    AND x_max - x_min < CAST(trunc(0.5 * v.width) AS INTEGER)
    AND y_max - y_min < CAST(trunc(0.6 * v.height) AS INTEGER))"""

CLEAN_DETECTIONS_SQL = f"WITH {_CLEAN} SELECT * FROM clean"


def _iou(a: str, b: str) -> str:
    inter = (
        f"(greatest(least({a}.x_max, {b}.x_max) - greatest({a}.x_min, {b}.x_min), 0)"
        f" * greatest(least({a}.y_max, {b}.y_max) - greatest({a}.y_min, {b}.y_min), 0))"
    )
    union = f"(({a}.x_max - {a}.x_min) * ({a}.y_max - {a}.y_min) + ({b}.x_max - {b}.x_min) * ({b}.y_max - {b}.y_min) - {inter})"
    return f"(CASE WHEN {union} = 0 THEN 0.0 ELSE {inter} / {union} END)"


OVERLAP_PAIRS_SQL = f"""
WITH p AS (
  SELECT a.video_id, a.frame, a.pos AS pos_a, b.pos AS pos_b,
    CAST(greatest(least(a.x_max, b.x_max) - greatest(a.x_min, b.x_min), 0) AS BIGINT)
      * greatest(least(a.y_max, b.y_max) - greatest(a.y_min, b.y_min), 0) AS intersection,
    CAST(a.x_max - a.x_min AS BIGINT) * (a.y_max - a.y_min) AS area_a,
    CAST(b.x_max - b.x_min AS BIGINT) * (b.y_max - b.y_min) AS area_b
  FROM detections a JOIN detections b ON a.video_id = b.video_id AND a.frame = b.frame AND a.pos < b.pos)
SELECT video_id, frame, pos_a, pos_b, intersection, area_a + area_b - intersection AS union_area,
  CASE WHEN area_a + area_b - intersection = 0 THEN 0.0 ELSE intersection / (area_a + area_b - intersection) END AS iou,
  CASE WHEN least(area_a, area_b) = 0 THEN 0.0 ELSE intersection / least(area_a, area_b) END AS ios,
  (CASE WHEN area_a + area_b - intersection = 0 THEN 0.0 ELSE intersection / (area_a + area_b - intersection) END) > 0.6
    AS high_overlap
FROM p WHERE intersection > 0
"""

CROWDING_SQL = f"""
WITH {_CLEAN},
v AS (SELECT * FROM clean WHERE is_vehicle),
p AS (SELECT a.video_id, a.frame, a.pos, max({_iou('a', 'b')}) AS c
      FROM v a JOIN v b ON a.video_id = b.video_id AND a.frame = b.frame AND a.pos <> b.pos
      GROUP BY a.video_id, a.frame, a.pos)
SELECT v.video_id, v.frame, v.pos, coalesce(p.c, 0.0) AS crowding
FROM v LEFT JOIN p USING (video_id, frame, pos)
"""

NEAREST_DETECTION_SQL = f"""
WITH {_CLEAN},
q AS (SELECT video_id, frame, pos, (x_min + x_max) / 2.0 AS qx, (y_min + y_max) / 2.0 AS qy
      FROM clean WHERE is_vehicle),
p AS (SELECT DISTINCT ON (video_id, car_id, frame) video_id, car_id, frame,
             (x_min + x_max) / 2.0 AS px, (y_min + y_max) / 2.0 AS py
      FROM track_log WHERE car_id > 0 ORDER BY video_id, car_id, frame, obj_id),
d AS (SELECT p.video_id, p.car_id, p.frame, q.pos,
             (px - qx) * (px - qx) + (py - qy) * (py - qy) AS d2
      FROM p JOIN q ON p.video_id = q.video_id AND p.frame = q.frame),
m AS (SELECT *, row_number() OVER (PARTITION BY video_id, car_id, frame ORDER BY d2, pos) AS rk
      FROM d WHERE d2 < 100000)
SELECT p.video_id, p.car_id, p.frame, m.pos, m.d2
FROM p LEFT JOIN (SELECT * FROM m WHERE rk = 1) m USING (video_id, car_id, frame)
"""

DETECTION_TRACK_AGREEMENT_SQL = f"""
WITH n AS ({NEAREST_DETECTION_SQL})
SELECT video_id, count(*) AS n_points, count(pos) AS n_matched, count(pos) / count(*) AS share,
       avg(CASE WHEN pos IS NOT NULL THEN d2 END) AS mean_d2
FROM n GROUP BY video_id
"""

_UNLETTERBOX = """
sizes AS (
  SELECT video_id, width AS img_w, height AS img_h,
         CASE WHEN 416.0 / width < 416.0 / height THEN 416 ELSE (width * 416) // height END AS nw,
         CASE WHEN 416.0 / width < 416.0 / height THEN (height * 416) // width ELSE 416 END AS nh
  FROM videos WHERE width IS NOT NULL AND height IS NOT NULL),
ub AS (
  SELECT c.video_id, c.frame, c.cand_id,
         (c.cx - (416 - nw) / 2 / 416) / (nw / 416) AS cx,
         (c.cy - (416 - nh) / 2 / 416) / (nh / 416) AS cy,
         c.w * 416 / nw AS w, c.h * 416 / nh AS h, c.scores, img_w, img_h
  FROM candidates c JOIN sizes USING (video_id))"""

UNLETTERBOX_BOXES_SQL = f"WITH {_UNLETTERBOX} SELECT video_id, frame, cand_id, cx, cy, w, h, scores FROM ub"


def _greedy_walk(source: str, keys: list[str], score: str, threshold: float) -> str:
    """A recursive greedy-suppression walk over ``source`` rows per ``keys``."""
    k = ", ".join(keys)
    on = " AND ".join(f"c.{x} = w.{x}" for x in keys)
    item = "struct_pack(cand_id := c.cand_id, s := c.s, x_min := c.x_min, y_min := c.y_min, x_max := c.x_max, y_max := c.y_max)"
    return f"""
ordered AS (
  SELECT {k}, cand_id, {score} AS s, cx - w / 2 AS x_min, cy - h / 2 AS y_min, cx + w / 2 AS x_max, cy + h / 2 AS y_max,
         row_number() OVER (PARTITION BY {k} ORDER BY {score} DESC, cand_id) AS i
  FROM {source}),
walk AS (
  SELECT {", ".join("c." + x for x in keys)}, c.i, [{item}] AS kept FROM ordered c WHERE c.i = 1
  UNION ALL
  SELECT {", ".join("c." + x for x in keys)}, c.i,
         CASE WHEN len(list_filter(w.kept, lambda kb: {_iou('kb', 'c')} > {threshold})) > 0 THEN w.kept
              ELSE list_append(w.kept, {item}) END
  FROM walk w JOIN ordered c ON {on} AND c.i = w.i + 1),
survivors AS (
  SELECT {k}, unnest(kept, recursive := true) FROM walk
  QUALIFY i = max(i) OVER (PARTITION BY {k}))"""


NMS_SQL = f"""
WITH RECURSIVE {_greedy_walk("candidates", ["video_id", "frame"], "list_max(scores)", 0.4)}
SELECT video_id, frame, cand_id, s AS best FROM survivors
"""

NMS_PER_CLASS_SQL = f"""
WITH RECURSIVE per_class AS (
  SELECT video_id, frame, cand_id, cx, cy, w, h,
         CAST(generate_subscripts(scores, 1) - 1 AS INTEGER) AS class_id, unnest(scores) AS score
  FROM candidates),
positive AS (SELECT * FROM per_class WHERE score > 0),
{_greedy_walk("positive", ["video_id", "frame", "class_id"], "score", 0.45)}
SELECT video_id, frame, cand_id, class_id, s AS score FROM survivors
"""

_FINAL = f"""
WITH RECURSIVE {_UNLETTERBOX},
{_greedy_walk("candidates", ["video_id", "frame"], "list_max(scores)", 0.4)},
k AS (SELECT ub.* FROM ub JOIN survivors s USING (video_id, frame, cand_id)),
f AS (
  SELECT video_id, frame, cand_id, CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS y_class,
         greatest(CAST(trunc((cx - w / 2) * img_w) AS INTEGER), 0) AS x_min,
         greatest(CAST(trunc((cy - h / 2) * img_h) AS INTEGER), 0) AS y_min,
         least(CAST(trunc((cx + w / 2) * img_w) AS INTEGER), img_w - 1) AS x_max,
         least(CAST(trunc((cy + h / 2) * img_h) AS INTEGER), img_h - 1) AS y_max,
         CAST(trunc(list_max(scores) * 100) AS INTEGER) AS confidence, list_max(scores) AS p
  FROM k WHERE list_max(scores) > 0.24 AND w <= 0.6)"""

FINALIZE_DETECTIONS_SQL = _FINAL + """
SELECT video_id, frame, cand_id, y_class, x_min, y_min, x_max, y_max, confidence FROM f
"""

CANDIDATES_TO_DETECTIONS_SQL = _FINAL + """
SELECT video_id, frame,
       CAST(row_number() OVER (PARTITION BY video_id, frame ORDER BY confidence DESC, p DESC, cand_id) - 1 AS INTEGER) AS pos,
       cand_id, y_class, x_min, y_min, x_max, y_max, confidence
FROM f
"""

EXPORT_DETECTIONS_SQL = f"""
WITH RECURSIVE {_UNLETTERBOX},
per_class AS (
  SELECT video_id, frame, cand_id, cx, cy, w, h,
         CAST(generate_subscripts(scores, 1) - 1 AS INTEGER) AS class_id, unnest(scores) AS score
  FROM candidates),
positive AS (SELECT * FROM per_class WHERE score > 0),
{_greedy_walk("positive", ["video_id", "frame", "class_id"], "score", 0.45)},
r AS (
  SELECT s.video_id, s.frame, s.cand_id, s.class_id, s.s AS score,
         greatest((ub.cx - ub.w / 2) * img_w, 0.0) AS x0, least((ub.cx + ub.w / 2) * img_w, img_w) AS x1,
         greatest((ub.cy - ub.h / 2) * img_h, 0.0) AS y0, least((ub.cy + ub.h / 2) * img_h, img_h) AS y1
  FROM survivors s JOIN ub USING (video_id, frame, cand_id))
SELECT video_id || '/' || CAST(frame AS VARCHAR) AS image_id, cand_id,
       {list(D.EVAL_CATEGORY_IDS)}[class_id + 1] AS category_id,
       [x0, y0, x1 - x0, y1 - y0] AS bbox, score
FROM r
"""

_TRUTH = f"""
{_UNLETTERBOX},
prop AS (SELECT video_id, frame, cand_id, cx - w / 2 AS x_min, cy - h / 2 AS y_min, cx + w / 2 AS x_max, cy + h / 2 AS y_max
         FROM ub WHERE list_max(scores) > 0.001),
t AS (SELECT a.video_id, a.frame, a.cx - a.w / 2 AS x_min, a.cy - a.h / 2 AS y_min, a.cx + a.w / 2 AS x_max,
             a.cy + a.h / 2 AS y_max, row_number() OVER () AS tid
      FROM annotated_boxes a JOIN sizes USING (video_id)),
b AS (SELECT t.tid, max({_iou('t', 'p')}) AS best
      FROM t JOIN prop p ON t.video_id = p.video_id AND t.frame = p.frame GROUP BY t.tid),
tb AS (SELECT t.video_id, t.frame, coalesce(b.best, 0.0) AS best FROM t LEFT JOIN b USING (tid))"""

DETECTION_RECALL_SQL = f"""
WITH {_TRUTH},
np AS (SELECT p.video_id, count(*) AS n FROM prop p
       WHERE EXISTS (SELECT 1 FROM tb WHERE tb.video_id = p.video_id AND tb.frame = p.frame) GROUP BY p.video_id)
SELECT tb.video_id, count(DISTINCT frame) AS n_images, count(*) AS n_truth, coalesce(any_value(np.n), 0) AS n_proposals,
       avg(CASE WHEN best > 0.5 THEN 1.0 ELSE 0.0 END) AS recall, avg(best) AS mean_iou,
       coalesce(any_value(np.n), 0) / count(DISTINCT frame) AS proposals_per_image
FROM tb LEFT JOIN np USING (video_id) GROUP BY tb.video_id
"""

DETECTION_RECALL_CURVE_SQL = f"""
WITH {_TRUTH},
th AS (SELECT CAST(unnest([0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95]) AS DOUBLE) AS threshold)
SELECT threshold, count(best) AS n_truth,
       CASE WHEN count(best) = 0 THEN NULL ELSE sum(CASE WHEN best > threshold THEN 1 ELSE 0 END) / count(best) END AS recall
FROM th LEFT JOIN tb ON true GROUP BY threshold
"""
