"""Vehicle path, per-frame count and entry-zone jobs.

``*_SQL`` constants restate each result in plain SQL over the stored
tables; the ordered folds (trace thinning, velocity) are written as a
recursive walk over each vehicle's points.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import clustering as C
from roadlens.operators import frame_counts as FC
from roadlens.operators import trajectories as TR
from roadlens.operators.tracklog import track_endpoints as endpoints_of
from roadlens.session import checkpoint_root
from roadlens.sources.tables import load


def _paths(spark: SparkSession, root: str) -> DataFrame:
    return TR.vehicle_paths(load(spark, root, "track_log"))


def trace_points(spark: SparkSession, root: str) -> DataFrame:
    return TR.trace_points(_paths(spark, root))


def track_velocity(spark: SparkSession, root: str) -> DataFrame:
    return TR.track_velocity(_paths(spark, root))


def classify_turns(spark: SparkSession, root: str) -> DataFrame:
    return TR.classify_turns(_paths(spark, root))


def write_turn_files(turns: DataFrame, path: str, dynamic: bool = False) -> None:
    """Write each video's turn records as CSV with four decimals, one folder
    per video; with ``dynamic`` only the videos present are replaced."""
    cols = ["car_id", "dx_1", "dy_1", "dx_2", "dy_2", "p_dot", "p_cross"]
    line = F.concat_ws(
        ",",
        F.col("car_id").cast("string"),
        *[F.format_number(F.col(c), 4) for c in cols[1:]],
        F.col("direction"),
    )
    (
        turns.select("video_id", "car_id", line.alias("value"))
        .repartition("video_id")
        .sortWithinPartitions("video_id", "car_id")
        .drop("car_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy("video_id")
        .text(path)
    )


def turn_movement_counts(spark: SparkSession, root: str) -> DataFrame:
    return TR.turn_movement_counts(TR.classify_turns(_paths(spark, root)))


def vehicle_speeds(spark: SparkSession, root: str) -> DataFrame:
    return TR.vehicle_speeds(_paths(spark, root), load(spark, root, "videos"))


def sequence_pairs(spark: SparkSession, root: str) -> DataFrame:
    return TR.sequence_pairs(load(spark, root, "track_log"), steps=1)


def vehicle_overlap_events(spark: SparkSession, root: str) -> DataFrame:
    return TR.vehicle_overlap_events(load(spark, root, "track_log"))


def vehicles_per_frame(spark: SparkSession, root: str) -> DataFrame:
    return FC.vehicles_per_frame(load(spark, root, "track_log"), load(spark, root, "frame_index"))


def cumulative_vehicle_count(spark: SparkSession, root: str) -> DataFrame:
    return FC.cumulative_vehicle_count(load(spark, root, "track_log"), load(spark, root, "frame_index"))


def write_count_files(counts: DataFrame, path: str, dynamic: bool = False) -> None:
    """Write per-frame counts as space-separated ``frame count...`` lines per
    video; with ``dynamic`` only the videos present are replaced."""
    value_cols = [c for c in counts.columns if c not in ("video_id", "frame")]
    line = F.concat_ws(" ", F.col("frame").cast("string"), *[F.col(c).cast("string") for c in value_cols])
    (
        counts.select("video_id", "frame", line.alias("value"))
        .repartition("video_id")
        .sortWithinPartitions("video_id", "frame")
        .drop("frame")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy("video_id")
        .text(path)
    )


def background_schedule(spark: SparkSession, root: str) -> DataFrame:
    per_frame = FC.vehicles_per_frame(load(spark, root, "track_log"), load(spark, root, "frame_index"))
    return FC.background_schedule(per_frame)


def peak_frames(spark: SparkSession, root: str) -> DataFrame:
    per_frame = FC.vehicles_per_frame(load(spark, root, "track_log"), load(spark, root, "frame_index"))
    return FC.peak_frames(per_frame, load(spark, root, "videos"), 10)


def best_shots(spark: SparkSession, root: str) -> DataFrame:
    return FC.best_shots(load(spark, root, "track_log"), load(spark, root, "videos"))


def _input_signature(df: DataFrame) -> str:
    """A digest of the files behind a DataFrame (path, size, modification time)."""
    parts = []
    for f in sorted(df.inputFiles()):
        local = f.replace("file://", "", 1).replace("file:", "", 1)
        try:
            st = os.stat(local)
            parts.append(f"{f}:{st.st_size}:{st.st_mtime_ns}")
        except OSError:
            parts.append(f)
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def entry_zone_model(spark: SparkSession, root: str, k: int = 4, seed: int = 1) -> DataFrame:
    """Entry points with their fitted zone, kept as a table per input version.

    The fit is written once under the checkpoint root, keyed by the input
    files and parameters; later calls (the summary, a dashboard) read the
    same fitted zones instead of refitting.
    """
    track_log = load(spark, root, "track_log")
    path = f"{checkpoint_root(spark).rstrip('/')}/roadlens-models/entry-zones-k{k}-s{seed}-{_input_signature(track_log)}"
    marker = path.replace("file://", "", 1).replace("file:", "", 1) + "/_SUCCESS"
    if not os.path.exists(marker):
        assigned, _ = C.kmeans_by_group(endpoints_of(track_log, "start"), ["video_id"], k=k, seed=seed)
        assigned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cluster_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Entry zones: k-means (k = 4) of each video's entry points."""
    assigned = entry_zone_model(spark, root)
    return assigned.select(
        "video_id", "car_id", "frame", "x", "y", "prediction", "centre_x", "centre_y"
    ).orderBy("car_id", "prediction")


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Zone centres, sizes and squared error from the same fit as cluster_endpoints."""
    return C.cluster_summary(entry_zone_model(spark, root), ["video_id"])


_POINTS = """
pts AS (
  SELECT video_id, car_id, frame, x_min, y_min, x_max, y_max,
         CAST(trunc((x_min + x_max) / 2) AS INTEGER) AS cx,
         CAST(trunc((y_min + y_max) / 2) AS INTEGER) AS cy,
         row_number() OVER (PARTITION BY video_id, car_id ORDER BY frame) AS i
  FROM (SELECT DISTINCT ON (video_id, car_id, frame) * FROM track_log WHERE car_id > 0
        ORDER BY video_id, car_id, frame, obj_id))"""

_OK = "(p.cx IS NOT NULL AND p.cy IS NOT NULL)"
_KEEP = f"({_OK} AND w.anchored AND (p.cx - w.kx) * (p.cx - w.kx) + (p.cy - w.ky) * (p.cy - w.ky) > 500)"
_FIRST = f"({_OK} AND NOT w.anchored)"

# every vehicle point with the fold state after it
PATH_WALK_SQL = f"""
WITH RECURSIVE {_POINTS},
walk AS (
  SELECT p.video_id, p.car_id, p.i, p.frame, p.x_min, p.y_min, p.x_max, p.y_max, p.cx, p.cy,
         {_OK} AS anchored, p.cx AS kx, p.cy AS ky, {_OK} AS kept,
         0 AS dx, 0 AS dy, 0 AS vx, 0 AS vy, p.cx AS pcx, p.cy AS pcy,
         CASE WHEN {_OK} THEN 1 ELSE 0 END AS n_kept
  FROM pts p WHERE i = 1
  UNION ALL
  SELECT p.video_id, p.car_id, p.i, p.frame, p.x_min, p.y_min, p.x_max, p.y_max, p.cx, p.cy,
         w.anchored OR {_OK},
         CASE WHEN {_KEEP} OR {_FIRST} THEN p.cx ELSE w.kx END,
         CASE WHEN {_KEEP} OR {_FIRST} THEN p.cy ELSE w.ky END,
         {_KEEP} OR {_FIRST},
         CASE WHEN {_KEEP} THEN p.cx - w.kx ELSE w.dx END,
         CASE WHEN {_KEEP} THEN p.cy - w.ky ELSE w.dy END,
         CASE WHEN {_OK} AND w.anchored THEN CAST(trunc(0.75 * w.vx + 0.25 * (p.cx - w.pcx)) AS INTEGER) ELSE w.vx END,
         CASE WHEN {_OK} AND w.anchored THEN CAST(trunc(0.75 * w.vy + 0.25 * (p.cy - w.pcy)) AS INTEGER) ELSE w.vy END,
         CASE WHEN {_OK} THEN p.cx ELSE w.pcx END,
         CASE WHEN {_OK} THEN p.cy ELSE w.pcy END,
         w.n_kept + CASE WHEN {_KEEP} OR {_FIRST} THEN 1 ELSE 0 END
  FROM walk w JOIN pts p ON p.video_id = w.video_id AND p.car_id = w.car_id AND p.i = w.i + 1)
"""

TRACE_POINTS_SQL = PATH_WALK_SQL + """
SELECT video_id, car_id, frame, cx, cy, kept, dx, dy FROM walk
"""

TRACK_VELOCITY_SQL = PATH_WALK_SQL + """
SELECT video_id, car_id, frame, cx, cy, vx, vy,
       x_min + vx AS pred_x_min, y_min + vy AS pred_y_min,
       x_max + vx AS pred_x_max, y_max + vy AS pred_y_max
FROM walk
"""

CLASSIFY_TURNS_SQL = PATH_WALK_SQL + """,
k AS (SELECT video_id, car_id, max(n_kept) AS n,
             max(CASE WHEN n_kept = 2 THEN dx END) AS a_x, max(CASE WHEN n_kept = 2 THEN dy END) AS a_y,
             arg_max(dx, frame) AS b_x, arg_max(dy, frame) AS b_y
      FROM walk WHERE kept GROUP BY video_id, car_id HAVING max(n_kept) >= 3),
u AS (SELECT video_id, car_id,
             a_x / sqrt(a_x * a_x + a_y * a_y) AS dx_1, a_y / sqrt(a_x * a_x + a_y * a_y) AS dy_1,
             b_x / sqrt(b_x * b_x + b_y * b_y) AS dx_2, b_y / sqrt(b_x * b_x + b_y * b_y) AS dy_2
      FROM k),
p AS (SELECT *, dx_1 * dx_2 + dy_1 * dy_2 AS p_dot, dx_1 * dy_2 - dy_1 * dx_2 AS p_cross FROM u)
SELECT *, CASE WHEN p_dot > 0.707 THEN 'straight' WHEN p_dot < -0.707 THEN 'U turn'
               WHEN p_cross > 0 THEN 'right' ELSE 'left' END AS direction
FROM p
"""

TURN_MOVEMENT_COUNTS_SQL = f"""
WITH t AS ({CLASSIFY_TURNS_SQL})
SELECT video_id,
       CASE WHEN abs(dx_1) >= abs(dy_1) THEN (CASE WHEN dx_1 > 0 THEN 'east' ELSE 'west' END)
            ELSE (CASE WHEN dy_1 > 0 THEN 'south' ELSE 'north' END) END AS entry_heading,
       direction, count(*) AS n_vehicles
FROM t GROUP BY ALL
"""

VEHICLE_SPEEDS_SQL = PATH_WALK_SQL + """,
k AS (SELECT video_id, car_id, count(*) AS n_kept,
             sum(CASE WHEN n_kept >= 2 THEN sqrt(dx * dx + dy * dy) ELSE 0 END) AS path_px,
             max(frame) - min(frame) AS f
      FROM walk WHERE kept GROUP BY video_id, car_id HAVING count(*) >= 2)
SELECT k.video_id, car_id, n_kept, path_px,
       CASE WHEN fps IS NULL OR fps = 0 THEN NULL ELSE f / fps END AS seconds,
       CASE WHEN fps IS NULL OR fps = 0 OR f = 0 THEN NULL ELSE path_px / (f / fps) END AS px_per_second
FROM k LEFT JOIN videos v USING (video_id)
"""

SEQUENCE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT ON (video_id, car_id, frame) video_id, car_id, frame, x_min, y_min, x_max, y_max
           FROM track_log WHERE car_id > 0 ORDER BY video_id, car_id, frame, obj_id),
n AS (SELECT video_id, car_id, frame,
             lead(frame) OVER w AS next_frame,
             [x_min, y_min, x_max, y_max] AS cur,
             lead([x_min, y_min, x_max, y_max]) OVER w AS nxt
      FROM b WINDOW w AS (PARTITION BY video_id, car_id ORDER BY frame))
SELECT * FROM n WHERE next_frame IS NOT NULL
"""

VEHICLE_OVERLAP_EVENTS_SQL = """
WITH b AS (SELECT DISTINCT ON (video_id, car_id, frame) video_id, car_id, frame, x_min, y_min, x_max, y_max
           FROM track_log WHERE car_id > 0 ORDER BY video_id, car_id, frame, obj_id),
p AS (SELECT a.video_id, a.car_id AS car_a, b.car_id AS car_b, a.frame,
             greatest(least(a.x_max, b.x_max) - greatest(a.x_min, b.x_min), 0)
           * greatest(least(a.y_max, b.y_max) - greatest(a.y_min, b.y_min), 0) AS inter,
             (a.x_max - a.x_min) * (a.y_max - a.y_min) + (b.x_max - b.x_min) * (b.y_max - b.y_min) AS s
      FROM b a JOIN b b ON a.video_id = b.video_id AND a.frame = b.frame AND a.car_id < b.car_id),
q AS (SELECT *, CASE WHEN s - inter = 0 THEN 0 ELSE inter / (s - inter) END AS iou FROM p)
SELECT video_id, car_a, car_b, min(frame) AS first_frame, max(frame) AS last_frame,
       count(*) AS n_frames, max(iou) AS max_iou
FROM q WHERE iou > 0.6 GROUP BY video_id, car_a, car_b
"""

VEHICLES_PER_FRAME_SQL = """
SELECT f.video_id, f.frame, coalesce(n, 0) AS n_assigned
FROM frame_index f LEFT JOIN (
  SELECT video_id, frame, count(DISTINCT obj_id) AS n FROM track_log
  WHERE isMoving IS NOT NULL AND isMoving <> -1 GROUP BY video_id, frame) t USING (video_id, frame)
"""

CUMULATIVE_VEHICLE_COUNT_SQL = """
WITH first AS (SELECT video_id, car_id, min(frame) AS f0 FROM track_log WHERE car_id > 0 GROUP BY ALL)
SELECT fi.video_id, fi.frame,
       (SELECT count(*) FROM first WHERE first.video_id = fi.video_id AND first.f0 <= fi.frame) AS n_confirmed
FROM frame_index fi
"""

BACKGROUND_SCHEDULE_SQL = f"""
WITH v AS ({VEHICLES_PER_FRAME_SQL}),
m AS (SELECT *, n_assigned - min(n_assigned) OVER (PARTITION BY video_id ORDER BY frame) AS excess FROM v)
SELECT video_id, frame, excess, excess < 5 AS update,
       CASE WHEN excess < 5 THEN 0.05 / (1 + 10 * pow(excess, 4)) ELSE 0 END AS rate
FROM m
"""

PEAK_FRAMES_SQL = f"""
WITH v AS ({VEHICLES_PER_FRAME_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY video_id ORDER BY n_assigned DESC, frame) AS INTEGER) AS rank FROM v)
SELECT r.video_id, rank, frame, n_assigned,
       CASE WHEN fps IS NULL OR fps = 0 THEN NULL ELSE (frame - 1) / fps END AS seconds
FROM r LEFT JOIN videos USING (video_id) WHERE rank <= 10
"""

BEST_SHOTS_SQL = """
WITH c AS (SELECT *, CAST(x_max - x_min AS BIGINT) * (y_max - y_min) AS area FROM track_log WHERE car_id > 0),
b AS (SELECT DISTINCT ON (video_id, car_id) video_id, car_id, frame, obj_id, x_min, y_min, x_max, y_max, area
      FROM c ORDER BY video_id, car_id, area DESC NULLS LAST, frame, obj_id),
f AS (SELECT video_id, car_id, min(frame) AS first_frame FROM c GROUP BY ALL),
s AS (SELECT b.*, f.first_frame, v.width FROM b JOIN f USING (video_id, car_id) LEFT JOIN videos v USING (video_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY first_frame DESC, car_id DESC) AS rk FROM s)
SELECT video_id, car_id, frame, obj_id, x_min, y_min, x_max, y_max, area, first_frame,
       CASE WHEN width IS NULL THEN NULL ELSE rk <= width // 80 END AS in_gallery
FROM r
"""

STREAM_COUNTS_SQL = f"""
WITH c AS ({CUMULATIVE_VEHICLE_COUNT_SQL}), v AS ({VEHICLES_PER_FRAME_SQL})
SELECT c.video_id, c.frame, c.n_confirmed, v.n_assigned FROM c JOIN v USING (video_id, frame)
"""
