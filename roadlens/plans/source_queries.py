"""Catalogue, metadata, labeller-log merging and track-log export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.sources import label_shards as LS
from roadlens.sources import text_formats as TF
from roadlens.sources import video_catalog as VC
from roadlens.sources.tables import load


def merge_label_shards(spark: SparkSession, root: str) -> DataFrame:
    return LS.merge_label_shards(load(spark, root, "label_shards"))


def label_shard_violations(spark: SparkSession, root: str) -> DataFrame:
    return LS.label_shard_violations(load(spark, root, "label_shards"))


def read_video_meta(spark: SparkSession, root: str) -> DataFrame:
    return VC.read_video_meta(load(spark, root, "videos"))


def unparsed_video_meta(spark: SparkSession, root: str) -> DataFrame:
    return VC.unparsed_video_meta(load(spark, root, "videos"))


def list_videos(spark: SparkSession, root: str) -> DataFrame:
    return VC.list_videos(
        load(spark, root, "videos"),
        load(spark, root, "track_log"),
        load(spark, root, "detections"),
        load(spark, root, "frame_index"),
        load(spark, root, "label_shards"),
    )


def export_track_logs(spark: SparkSession, root: str) -> DataFrame:
    return TF.track_log_lines(load(spark, root, "track_log"))


_PARSED = r"""
parts AS (
  SELECT video_id, worker, line_no,
         list_filter(string_split_regex(trim(replace(line, chr(9), ' ')), ' +'), lambda s: s <> '') AS p
  FROM label_shards),
parsed AS (
  SELECT video_id, worker, line_no,
         CASE WHEN len(p) = 2 AND list_bool_and(list_transform(p, lambda s: regexp_full_match(s, '[+-]?[0-9]+'))) THEN 'header'
              WHEN len(p) = 6 AND list_bool_and(list_transform(p, lambda s: regexp_full_match(s, '[+-]?[0-9]+'))) THEN 'box'
              ELSE 'other' END AS kind,
         TRY_CAST(p[1] AS INTEGER) AS f0, TRY_CAST(p[2] AS INTEGER) AS f1, TRY_CAST(p[3] AS INTEGER) AS f2,
         TRY_CAST(p[4] AS INTEGER) AS f3, TRY_CAST(p[5] AS INTEGER) AS f4, TRY_CAST(p[6] AS INTEGER) AS f5
  FROM parts),
located AS (
  SELECT *, max(CASE WHEN kind = 'header' THEN line_no END)
              OVER (PARTITION BY video_id, worker ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS block
  FROM parsed),
blocks AS (
  SELECT b.video_id, b.worker, b.block, h.f0 AS frame, h.f1 AS count,
         count(*) - 1 = h.f1 AND count(*) FILTER (WHERE b.line_no <> b.block AND b.kind = 'box') = h.f1 AS complete,
         b.worker = ((h.f0 - 1) % w.n + w.n) % w.n AS placed
  FROM located b
  JOIN located h ON h.video_id = b.video_id AND h.worker = b.worker AND h.line_no = b.block
  JOIN (SELECT video_id, max(worker) + 1 AS n FROM label_shards GROUP BY video_id) w ON w.video_id = b.video_id
  WHERE b.block IS NOT NULL
  GROUP BY b.video_id, b.worker, b.block, h.f0, h.f1, w.n),
good AS (SELECT * FROM blocks WHERE complete AND placed),
kept AS (SELECT * FROM good WHERE (video_id, frame) IN (
           SELECT (video_id, frame) FROM good GROUP BY video_id, frame HAVING count(*) = 1))"""

MERGE_LABEL_SHARDS_SQL = f"""
WITH {_PARSED}
SELECT l.video_id, k.frame,
       CAST(row_number() OVER (PARTITION BY l.video_id, l.worker, l.block ORDER BY l.line_no) - 1 AS INTEGER) AS pos,
       l.f0 AS y_class, l.f1 AS x_min, l.f2 AS y_min, l.f3 AS x_max, l.f4 AS y_max, l.f5 AS confidence
FROM located l JOIN kept k ON k.video_id = l.video_id AND k.worker = l.worker AND k.block = l.block
WHERE l.line_no <> l.block
"""

LABEL_SHARD_VIOLATIONS_SQL = f"""
WITH {_PARSED},
last AS (SELECT video_id, max(frame) AS f FROM blocks GROUP BY video_id),
expected AS (SELECT video_id, CAST(unnest(range(1, f + 1)) AS INTEGER) AS frame FROM last WHERE f >= 1)
SELECT DISTINCT * FROM (
  SELECT e.video_id, e.frame, 'missing' AS kind, CAST(NULL AS INTEGER) AS worker FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM blocks b WHERE b.video_id = e.video_id AND b.frame = e.frame)
  UNION ALL SELECT video_id, frame, 'misplaced', worker FROM blocks WHERE NOT placed
  UNION ALL SELECT video_id, frame, 'truncated', worker FROM blocks WHERE NOT complete
  UNION ALL SELECT g.video_id, g.frame, 'repeated', g.worker FROM good g
    WHERE (SELECT count(*) FROM good o WHERE o.video_id = g.video_id AND o.frame = g.frame) > 1)
"""

LIST_VIDEOS_SQL = """
WITH ids AS (
  SELECT video_id FROM videos UNION SELECT video_id FROM track_log UNION SELECT video_id FROM detections
  UNION SELECT video_id FROM frame_index UNION SELECT video_id FROM label_shards)
SELECT i.video_id,
       EXISTS (SELECT 1 FROM videos t WHERE t.video_id = i.video_id) AS in_catalog,
       EXISTS (SELECT 1 FROM track_log t WHERE t.video_id = i.video_id) AS has_track_log,
       EXISTS (SELECT 1 FROM detections t WHERE t.video_id = i.video_id) AS has_detections,
       EXISTS (SELECT 1 FROM frame_index t WHERE t.video_id = i.video_id) AS has_frame_index,
       EXISTS (SELECT 1 FROM label_shards t WHERE t.video_id = i.video_id) AS has_shards,
       (SELECT count(*) FROM track_log t WHERE t.video_id = i.video_id) AS n_track_rows
FROM ids i
"""


def _fmt(c: str, w: int) -> str:
    return f"coalesce(printf('%{w}d', {c}), repeat(' ', {w}))"


EXPORT_TRACK_LOGS_SQL = (
    "SELECT video_id, frame, obj_id, concat_ws(', ', "
    + ", ".join(_fmt(c, w) for c, w in zip(TF.TRACK_COLUMNS, TF.TRACK_FIELD_WIDTHS))
    + ") AS line FROM track_log"
)
