"""Traffic events, detector quality and vehicle sizes over the stored tables.

``*_SQL`` constants restate each result in plain SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import detection as D
from roadlens.operators import frame_counts as FC
from roadlens.operators import size_model as SM
from roadlens.operators import tracklog as T
from roadlens.operators import traffic_events as TE
from roadlens.operators import trajectories as TR
from roadlens.plans import detection_queries as DQ
from roadlens.plans import path_queries as PQ
from roadlens.plans import track_queries as TQ
from roadlens.session import materialize, work_dir
from roadlens.sources.tables import load


def queue_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which three vehicles or more stood still at once."""
    videos = load(spark, root, "videos")
    return TE.queue_episodes(T.stopped_vehicle_spans(load(spark, root, "track_log"), videos), videos)


QUEUE_EPISODES_SQL = f"""
WITH stops AS ({TQ.STOPPED_VEHICLE_SPANS_SQL}),
covered AS (SELECT video_id, car_id, unnest(generate_series(start_frame, end_frame)) AS frame FROM stops),
busy AS (SELECT video_id, frame, count(DISTINCT car_id) AS n FROM covered GROUP BY ALL HAVING n >= 3),
numbered AS (SELECT *, frame - row_number() OVER (PARTITION BY video_id ORDER BY frame) AS island FROM busy),
e AS (SELECT video_id, min(frame) AS start_frame, max(frame) AS end_frame, max(n) AS max_stopped
      FROM numbered GROUP BY video_id, island)
SELECT e.video_id, CAST(e.start_frame AS INTEGER) AS start_frame, CAST(e.end_frame AS INTEGER) AS end_frame, e.max_stopped,
       (SELECT count(DISTINCT car_id) FROM stops s WHERE s.video_id = e.video_id
          AND s.start_frame <= e.end_frame AND s.end_frame >= e.start_frame) AS n_vehicles,
       CASE WHEN v.fps > 0 THEN (e.end_frame - e.start_frame + 1) / v.fps END AS seconds
FROM e LEFT JOIN videos v USING (video_id)
"""


def crossing_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles that pass a spot within 1.5 seconds after another one on a crossing path."""
    # positions and entry directions both come from the paths
    paths = materialize(TR.vehicle_paths(load(spark, root, "track_log")), "vehicle-paths")
    return TE.crossing_conflicts(TR.track_velocity(paths), TR.classify_turns(paths), load(spark, root, "videos"))


CROSSING_CONFLICTS_SQL = f"""
WITH turns AS ({PQ.CLASSIFY_TURNS_SQL}), places AS ({PQ.TRACK_VELOCITY_SQL}),
stays AS (
  SELECT p.video_id, p.car_id, floor(p.cx / 40.0) AS sx, floor(p.cy / 40.0) AS sy, min(frame) AS came, max(frame) AS gone,
         any_value(t.dx_1) AS dx, any_value(t.dy_1) AS dy, any_value(v.fps) AS fps
  FROM places p JOIN turns t USING (video_id, car_id) JOIN videos v USING (video_id)
  WHERE v.fps > 0 AND p.cx IS NOT NULL AND p.cy IS NOT NULL GROUP BY ALL),
c AS (
  SELECT a.video_id, a.car_id AS first_car, b.car_id AS second_car, (b.came - a.gone) / a.fps AS gap, b.came
  FROM stays a JOIN stays b ON a.video_id = b.video_id AND a.sx = b.sx AND a.sy = b.sy
  WHERE abs(a.dx * b.dx + a.dy * b.dy) < 0.707 AND b.came > a.gone AND (b.came - a.gone) / a.fps <= 1.5)
SELECT video_id, first_car, second_car, count(*) AS n_squares, min(gap) AS gap_seconds, arg_min(came, (gap, came)) AS frame
FROM c GROUP BY ALL
"""


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Detector quality per class against the hand annotations."""
    return D.average_precision(
        load(spark, root, "candidates"), load(spark, root, "videos"), load(spark, root, "annotated_boxes")
    )


AVERAGE_PRECISION_SQL = f"""
WITH {DQ._UNLETTERBOX}, found AS ({DQ.NMS_PER_CLASS_SQL}),
t AS (SELECT DISTINCT a.video_id, a.frame, a.class_id, a.cx, a.cy, a.w, a.h, a.cx - a.w / 2 AS x_min, a.cy - a.h / 2 AS y_min,
             a.cx + a.w / 2 AS x_max, a.cy + a.h / 2 AS y_max
      FROM annotated_boxes a JOIN sizes USING (video_id)),
d AS (SELECT f.video_id, f.frame, f.class_id, f.cand_id, f.score, cx - w / 2 AS x_min, cy - h / 2 AS y_min,
             cx + w / 2 AS x_max, cy + h / 2 AS y_max
      FROM found f JOIN ub USING (video_id, frame, cand_id)
      WHERE EXISTS (SELECT 1 FROM t WHERE t.video_id = f.video_id AND t.frame = f.frame)),
looked AS (
  SELECT d.*, t.cx, t.cy, t.w, t.h, {DQ._iou('t', 'd')} AS iou
  FROM d LEFT JOIN t ON d.video_id = t.video_id AND d.frame = t.frame AND d.class_id = t.class_id
  QUALIFY row_number() OVER (PARTITION BY d.video_id, d.frame, d.class_id, d.cand_id
                             ORDER BY {DQ._iou('t', 'd')} DESC NULLS LAST, t.cx, t.cy, t.w, t.h) = 1),
judged AS (
  SELECT *, coalesce(iou > 0.5, false) AND row_number() OVER (
           PARTITION BY video_id, frame, class_id, cx, cy, w, h, iou > 0.5 ORDER BY score DESC, cand_id) = 1 AS correct
  FROM looked),
ranked AS (
  SELECT class_id, correct, row_number() OVER o AS rank, sum(CAST(correct AS INTEGER)) OVER o AS nth
  FROM judged WINDOW o AS (PARTITION BY class_id ORDER BY score DESC, video_id, frame, cand_id)),
best AS (
  SELECT class_id, correct, max(nth / rank) OVER (
           PARTITION BY class_id ORDER BY rank ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS p
  FROM ranked),
s AS (SELECT class_id, count(*) AS n, count(*) FILTER (correct) AS nc, sum(p) FILTER (correct) AS total FROM best GROUP BY class_id)
SELECT t.class_id, count(*) AS n_truth, coalesce(any_value(s.n), 0) AS n_detections, coalesce(any_value(s.nc), 0) AS n_correct,
       coalesce(any_value(s.total), 0) / count(*) AS average_precision
FROM t LEFT JOIN s USING (class_id) GROUP BY t.class_id
"""

# of each video's vehicles, those whose number this divides are kept for testing
TEST_EVERY = 5


def _size_items(spark: SparkSession, root: str) -> DataFrame:
    """The largest box of every vehicle, with its class and its video's format."""
    log, videos = load(spark, root, "track_log"), load(spark, root, "videos")
    key = ["video_id", "car_id", "frame", "obj_id"]
    classes = log.where("car_id > 0").groupBy(*key).agg(F.min("y_class").alias("y_class"))
    known = videos.where("width is not null and height is not null").select("video_id", "width", "height")
    return (
        FC.best_shots(log, videos).where("area is not null").select(*key, "area")
        .join(classes, key).join(known, "video_id").drop("frame", "obj_id")
    )


def fit_size_regressor(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Expected box area of every vehicle from its class and video.

    The fitted effects and the error on vehicles that the model has not seen
    are written as tables under ``out``, by default a new shared work folder.
    """
    items = materialize(_size_items(spark, root), "size-items")
    unseen = F.col("car_id") % TEST_EVERY == 0
    model = SM.fit_sizes(items.where(~unseen))
    out = out or work_dir(spark, "size-model")
    for name, effects in model.items():
        effects.write.mode("overwrite").parquet(f"{out}/{name}")
    model = {name: spark.read.parquet(f"{out}/{name}") for name in model}
    predicted = SM.predict_sizes(items, model)
    SM.size_errors(predicted.where(unseen)).write.mode("overwrite").json(f"{out}/held_out_error")
    return predicted.select("video_id", "car_id", "y_class", "area", F.col("expected").alias("predicted"))
