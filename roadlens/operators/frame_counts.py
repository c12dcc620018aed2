"""Per-frame counts over a video's frame index.

The frame index lists every frame of a labelled video, empty frames
included, so counts are left-joined onto it.  Running values (vehicles
confirmed so far, the running minimum of busy-ness) use blocked running
aggregates, so a long live stream is never one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.running import running_aggregate, top_k_per_group
from roadlens.operators.tracklog import VEHICLE, confirmed

FRAME = ["video_id", "frame"]


def vehicles_per_frame(track_log: DataFrame, frame_index: DataFrame) -> DataFrame:
    """Detections assigned to any track (``isMoving`` not -1 or null), counted
    once per ``obj_id``, in every indexed frame; 0 where there are none."""
    assigned = (
        track_log.filter(F.col("isMoving").isNotNull() & (F.col("isMoving") != -1))
        .groupBy(*FRAME)
        .agg(F.count_distinct("obj_id").alias("_n"))
    )
    return frame_index.select(*FRAME).join(assigned, FRAME, "left").select(
        *FRAME, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_assigned")
    )


def first_confirmed_frames(track_log: DataFrame) -> DataFrame:
    """Each confirmed vehicle's first frame."""
    return confirmed(track_log).groupBy(*VEHICLE).agg(F.min("frame").alias("frame"))


def cumulative_vehicle_count(track_log: DataFrame, frame_index: DataFrame) -> DataFrame:
    """Vehicles confirmed at or before each indexed frame.

    First-confirmation events and indexed frames are put in one table and a
    running sum over frames counts the events; a vehicle first seen in a
    frame missing from the index still counts from the next indexed frame.
    """
    events = (
        first_confirmed_frames(track_log)
        .groupBy(*FRAME)
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_is_frame", F.lit(False))
    )
    frames = frame_index.select(*FRAME, F.lit(0).cast("long").alias("_c"), F.lit(True).alias("_is_frame"))
    both = frames.unionByName(events)
    running = running_aggregate(both, ["video_id"], "frame", "_c", "n_confirmed", "sum")
    return running.filter("_is_frame").select(*FRAME, F.col("n_confirmed").cast("long"))


# the slow background model learns at BASE_RATE / (1 + RATE_SCALE * e^4)
BASE_RATE = 0.05
RATE_SCALE = 10.0
# and not at all when the excess over the running minimum reaches this
MAX_EXCESS = 5


def background_schedule(per_frame: DataFrame) -> DataFrame:
    """Per-frame learning rate from assigned detections per frame.

    The excess ``e`` is the count minus its running minimum so far; the rate
    falls as ``0.05 / (1 + 10 e^4)`` and is 0 (no update) once ``e >= 5``.
    """
    running = running_aggregate(per_frame, ["video_id"], "frame", "n_assigned", "_m", "min")
    excess = (F.col("n_assigned") - F.col("_m")).cast("long")
    update = excess < MAX_EXCESS
    rate = F.when(update, F.lit(BASE_RATE) / (1 + RATE_SCALE * F.pow(excess.cast("double"), 4))).otherwise(0.0)
    return running.select(*FRAME, excess.alias("excess"), update.alias("update"), rate.alias("rate"))


def peak_frames(per_frame: DataFrame, videos: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest frames of each video, ranked in two stages so a long
    video is ranked in many tasks."""
    ranked = top_k_per_group(
        per_frame,
        ["video_id"],
        [F.col("n_assigned").desc(), F.col("frame").asc()],
        n,
        split_col="frame",
    )
    return ranked.join(videos.select("video_id", "fps"), "video_id", "left").select(
        "video_id",
        F.col("rank").cast("int"),
        "frame",
        "n_assigned",
        F.try_divide((F.col("frame") - 1).cast("double"), F.col("fps")).alias("seconds"),
    )


# gallery thumbnails are this many pixels wide
GALLERY_TILE = 80


def largest_boxes(track_log: DataFrame) -> DataFrame:
    """Each vehicle's largest box (earliest frame, then smallest obj_id on ties)."""
    rows = confirmed(track_log).withColumn(
        "area",
        (F.col("x_max") - F.col("x_min")).cast("long") * (F.col("y_max") - F.col("y_min")).cast("long"),
    )
    best = rows.groupBy(*VEHICLE).agg(
        F.max(
            F.struct(
                F.col("area"),
                (-F.col("frame")).alias("nf"),
                (-F.col("obj_id")).alias("no"),
                "frame",
                "obj_id",
                "x_min",
                "y_min",
                "x_max",
                "y_max",
            )
        ).alias("b"),
        F.min("frame").alias("first_frame"),
    )
    return best.select(
        *VEHICLE, "b.frame", "b.obj_id", "b.x_min", "b.y_min", "b.x_max", "b.y_max", "b.area", "first_frame"
    )


def best_shots(track_log: DataFrame, videos: DataFrame) -> DataFrame:
    """Each vehicle's largest box (earliest frame, then smallest obj_id on
    ties) and whether it is among the latest ``width div 80`` vehicles shown
    in the end-of-video gallery (null when the width is unknown)."""
    shots = largest_boxes(track_log).join(videos.select("video_id", "width"), "video_id", "left")
    k = F.floor(F.col("width") / GALLERY_TILE).cast("int")
    shown = top_k_per_group(
        shots.filter(F.col("width").isNotNull()).withColumn("_k", k),
        ["video_id"],
        [F.col("first_frame").desc(), F.col("car_id").desc()],
        F.col("_k"),
        split_col="first_frame",
    ).select(*VEHICLE, F.lit(True).alias("_shown"))
    return shots.join(shown, VEHICLE, "left").select(
        *VEHICLE,
        "frame",
        "obj_id",
        "x_min",
        "y_min",
        "x_max",
        "y_max",
        "area",
        "first_frame",
        F.when(F.col("width").isNotNull(), F.coalesce(F.col("_shown"), F.lit(False))).alias("in_gallery"),
    )
