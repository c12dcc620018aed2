"""Reports on vehicles, cameras and footage for operators and traffic planners.

Jobs that publish files take the folder to write to, by default a new shared
work folder.  ``*_SQL`` constants restate each result in plain SQL over the same
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import frame_counts as FC
from roadlens.operators import tracklog as T
from roadlens.operators import traffic_events as TE
from roadlens.operators import trajectories as TR
from roadlens.operators import vehicle_reports as VR
from roadlens.plans import event_queries as EQ
from roadlens.plans import path_queries as PQ
from roadlens.plans import track_queries as TQ
from roadlens.session import materialize, work_dir
from roadlens.sources.tables import load, store_by_video


def vehicle_catalogue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Searchable catalogue of all vehicles, written with one folder for each video."""
    log, videos = load(spark, root, "track_log"), load(spark, root, "videos")
    # turns and speeds both come from the paths
    paths = materialize(TR.vehicle_paths(log).where("kept"), "kept-points")
    catalogue = VR.vehicle_catalogue(
        T.dwell_times(log, videos),
        T.vehicle_classes(log),
        TR.classify_turns(paths),
        TR.vehicle_speeds(paths, videos),
        T.stopped_vehicle_spans(log, videos),
        FC.largest_boxes(log),
        videos,
    )
    return store_by_video(catalogue, out or work_dir(spark, "vehicle-catalogue"), "car_id")


_CLASSES = """
SELECT DISTINCT ON (video_id, car_id) video_id, car_id, y_class
FROM (SELECT video_id, car_id, y_class, count(*) AS n FROM track_log
      WHERE car_id > 0 AND y_class IS NOT NULL GROUP BY ALL)
ORDER BY video_id, car_id, n DESC, y_class
"""

VEHICLE_CATALOGUE_SQL = f"""
WITH d AS ({TQ.DWELL_TIMES_SQL}), c AS ({_CLASSES}), t AS ({PQ.CLASSIFY_TURNS_SQL}), s AS ({PQ.VEHICLE_SPEEDS_SQL}),
p AS (SELECT video_id, car_id, count(*) AS n_stops, sum(seconds) AS seconds
      FROM ({TQ.STOPPED_VEHICLE_SPANS_SQL}) GROUP BY ALL),
b AS ({PQ.BEST_SHOTS_SQL})
SELECT d.video_id, d.car_id, split_part(d.video_id, '_', 1) AS camera, c.y_class, d.start_frame, d.end_frame, d.seconds,
       d.first_seen, CASE WHEN v.fps <> 0 THEN d.start_frame / v.fps END AS play_from, t.direction, s.px_per_second,
       coalesce(p.n_stops, 0) AS n_stops, CASE WHEN p.n_stops IS NULL THEN 0 ELSE p.seconds END AS stopped_seconds,
       b.frame AS shot_frame
FROM d LEFT JOIN c USING (video_id, car_id) LEFT JOIN t USING (video_id, car_id) LEFT JOIN s USING (video_id, car_id)
LEFT JOIN p USING (video_id, car_id) LEFT JOIN b USING (video_id, car_id) LEFT JOIN videos v USING (video_id)
"""


def camera_day_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic report of every camera."""
    log, videos = load(spark, root, "track_log"), load(spark, root, "videos")
    return VR.camera_day_report(
        T.dwell_times(log, videos),
        T.vehicle_classes(log),
        TR.classify_turns(TR.vehicle_paths(log)),
        T.stopped_vehicle_spans(log, videos),
    )


CAMERA_DAY_REPORT_SQL = f"""
WITH d AS ({TQ.DWELL_TIMES_SQL}), c AS ({_CLASSES}), t AS ({PQ.CLASSIFY_TURNS_SQL}),
p AS (SELECT DISTINCT video_id, car_id, true AS stopped FROM ({TQ.STOPPED_VEHICLE_SPANS_SQL})),
x AS (SELECT split_part(d.video_id, '_', 1) AS camera, CAST(first_seen AS DATE) AS day, hour(first_seen) AS h, d.video_id,
             coalesce(y_class IN (5, 7), false) AS heavy, direction <> 'straight' AS turning,
             coalesce(stopped, false) AS stopped, seconds
      FROM d LEFT JOIN c USING (video_id, car_id) LEFT JOIN t USING (video_id, car_id) LEFT JOIN p USING (video_id, car_id)
      WHERE first_seen IS NOT NULL),
b AS (SELECT DISTINCT ON (camera, day) camera, day, h FROM (SELECT camera, day, h, count(*) AS n FROM x GROUP BY ALL)
      ORDER BY camera, day, n DESC, h)
SELECT camera, day, count(DISTINCT video_id) AS n_videos, count(*) AS n_vehicles, any_value(b.h) AS busiest_hour,
       avg(heavy::INT) AS heavy_share, avg(turning::INT) AS turning_share, avg(stopped::INT) AS stopped_share,
       avg(seconds) AS mean_seconds
FROM x JOIN b USING (camera, day) GROUP BY camera, day
"""


def flow_map(spark: SparkSession, root: str) -> DataFrame:
    """How traffic flows through every spot of a picture, and who drives against it."""
    headings = VR.square_headings(TR.vehicle_paths(load(spark, root, "track_log")))
    return VR.flow_map(materialize(headings, "headings"), load(spark, root, "videos"))


FLOW_MAP_SQL = f"""
WITH p AS ({PQ.TRACE_POINTS_SQL}),
m AS (SELECT *, frame - lag(frame) OVER (PARTITION BY video_id, car_id ORDER BY frame) AS frames FROM p WHERE kept),
s AS (SELECT video_id, car_id, CAST(floor(cx / 40.0) AS INT) AS sq_x, CAST(floor(cy / 40.0) AS INT) AS sq_y,
             sum(dx)::DOUBLE AS x, sum(dy)::DOUBLE AS y, sum(sqrt(dx * dx + dy * dy)) AS px, sum(frames) AS frames
      FROM m WHERE frames IS NOT NULL GROUP BY ALL HAVING x <> 0 OR y <> 0),
h AS (SELECT *, x / sqrt(x * x + y * y) AS ux, y / sqrt(x * x + y * y) AS uy FROM s),
f AS (SELECT *, avg(ux) OVER w AS fx, avg(uy) OVER w AS fy FROM h WINDOW w AS (PARTITION BY video_id, sq_x, sq_y)),
g AS (SELECT *, sqrt(fx * fx + fy * fy) AS length FROM f)
SELECT video_id, sq_x, sq_y, count(*) AS n_vehicles, round(any_value(fx), 6) AS flow_x, round(any_value(fy), 6) AS flow_y,
       round(any_value(length), 6) AS strength,
       CASE WHEN round(any_value(length), 6) >= 0.5
            THEN count(*) FILTER ((ux * fx + uy * fy) / length < -0.707) END AS n_against,
       CASE WHEN any_value(fps) <> 0 THEN sum(px) / (sum(frames) / any_value(fps)) END AS px_per_second
FROM g LEFT JOIN videos v USING (video_id) GROUP BY video_id, sq_x, sq_y
"""


def incident_clips(spark: SparkSession, root: str) -> DataFrame:
    """Clips to watch: U turns, near conflicts and queues, merged where they run together."""
    log, videos = load(spark, root, "track_log"), load(spark, root, "videos")
    paths = materialize(TR.vehicle_paths(log), "vehicle-paths")
    turns = TR.classify_turns(paths)
    spans = T.dwell_times(log, videos).select("video_id", "car_id", "start_frame", "end_frame")
    u_turns = turns.where("direction = 'U turn'").select("video_id", "car_id").join(spans, ["video_id", "car_id"])
    conflicts = TE.crossing_conflicts(TR.track_velocity(paths), turns, videos)
    queues = TE.queue_episodes(T.stopped_vehicle_spans(log, videos), videos)

    def events(found: DataFrame, kind: str, start: str = "start_frame", end: str = "end_frame") -> DataFrame:
        return found.select(
            "video_id", F.lit(kind).alias("kind"), F.col(start).alias("start_frame"), F.col(end).alias("end_frame")
        )

    together = events(u_turns, "u_turn").union(events(conflicts, "conflict", "frame", "frame")).union(events(queues, "queue"))
    shown = log.groupBy("video_id").agg(F.min("frame").alias("first_frame"), F.max("frame").alias("last_frame"))
    return TE.incident_clips(materialize(together, "events"), shown, videos)


INCIDENT_CLIPS_SQL = f"""
WITH t AS ({PQ.CLASSIFY_TURNS_SQL}), d AS ({TQ.DWELL_TIMES_SQL}),
e AS (SELECT video_id, 'u_turn' AS kind, start_frame AS a, end_frame AS b FROM t JOIN d USING (video_id, car_id)
      WHERE direction = 'U turn'
      UNION ALL SELECT video_id, 'conflict', frame, frame FROM ({EQ.CROSSING_CONFLICTS_SQL})
      UNION ALL SELECT video_id, 'queue', start_frame, end_frame FROM ({EQ.QUEUE_EPISODES_SQL})),
r AS (SELECT video_id, min(frame) AS lo, max(frame) AS hi FROM track_log GROUP BY video_id),
w AS (SELECT video_id, kind, fps, greatest(a - trunc(2 * fps)::INT, lo) AS a, least(b + trunc(2 * fps)::INT, hi) AS b
      FROM e JOIN videos v USING (video_id) JOIN r USING (video_id) WHERE fps > 0),
o AS (SELECT *, coalesce(a > 1 + max(b) OVER (PARTITION BY video_id ORDER BY a, b, kind
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens FROM w),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY video_id ORDER BY a, b, kind ROWS UNBOUNDED PRECEDING) AS clip FROM o)
SELECT video_id, min(a) AS start_frame, max(b) AS end_frame, min(a) / any_value(fps) AS start_seconds,
       max(b) / any_value(fps) AS end_seconds, list_sort(list(DISTINCT kind)) AS kinds, count(*) AS n_events
FROM n GROUP BY video_id, clip
"""


def repair_track_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Imported log with one row per box and one box per vehicle and frame.

    The repaired log is written with one folder for each video; rows that can't
    be used go to a table of their own with the reason.
    """
    out = out or work_dir(spark, "repaired-log")
    marked = materialize(T.mark_faulty_rows(load(spark, root, "track_log")), "marked-rows")
    marked.where("reason is not null").write.mode("overwrite").parquet(f"{out}/set_aside")
    return store_by_video(marked.where("reason is null").drop("reason"), f"{out}/track_log", "frame", "obj_id")


REPAIR_TRACK_LOG_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM track_log
           WHERE {" AND ".join(f"{c} IS NOT NULL" for c in ("video_id", *T.TRACK_COLUMNS))} AND x_min <= x_max AND y_min <= y_max),
t AS (SELECT *, car_id > 0 AND row_number() OVER (PARTITION BY video_id, frame, car_id ORDER BY obj_id) > 1 AS twin FROM s)
SELECT video_id, frame, obj_id, CASE WHEN twin THEN -1 ELSE isMoving END AS isMoving, CASE WHEN twin THEN -1 ELSE car_id END AS car_id,
       y_class, confidence, x_min, y_min, x_max, y_max, CASE WHEN twin THEN 0 ELSE dx END AS dx, CASE WHEN twin THEN 0 ELSE dy END AS dy
FROM t
"""
