"""Traffic queues and near conflicts between vehicles.

Both are questions about intervals of frames.  Neither pairs up all vehicles of
a video: queues come from a running count over starts and ends of stops, and
conflicts from a join on picture square and stretch of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.running import running_aggregate

# vehicles that must stand still at once
QUEUE_SIZE = 3
# frames per block when stops are matched with queues
BLOCK = 4096


def _blocks() -> Column:
    first, last = F.floor(F.col("start_frame") / BLOCK), F.floor(F.col("end_frame") / BLOCK)
    return F.explode(F.sequence(first, last)).alias("block")


def _busy_frames(intervals: DataFrame, size: int) -> DataFrame:
    """Frames where the number of open intervals changes while ``size`` or more are open.

    ``episode`` numbers the unbroken stretches of each video, ``n`` is the number
    of open intervals.  The first frame after a stretch belongs to it as well.
    """
    changes = (
        intervals.select(
            "video_id",
            F.inline(
                F.array(
                    F.struct(F.col("start_frame").alias("frame"), F.lit(1).alias("change")),
                    F.struct((F.col("end_frame") + 1).alias("frame"), F.lit(-1).alias("change")),
                )
            ),
        )
        .groupBy("video_id", "frame")
        .agg(F.sum("change").alias("change"))
    )
    counted = running_aggregate(changes, ["video_id"], "frame", "change", "n")
    before = F.col("n") - F.col("change")
    edges = counted.withColumn("opens", ((F.col("n") >= size) & (before < size)).cast("int")).where(
        (F.col("n") >= size) | (before >= size)
    )
    return running_aggregate(edges, ["video_id"], "frame", "opens", "episode")


def queue_episodes(stops: DataFrame, videos: DataFrame, size: int = QUEUE_SIZE) -> DataFrame:
    """Longest runs of frames in which ``size`` vehicles or more stand still.

    ``stops`` has ``video_id, car_id, start_frame, end_frame``; those of one
    vehicle do not overlap.  The number of standing vehicles changes only where
    a stop starts or has ended, so only these frames are counted.
    """
    numbered = _busy_frames(stops, size)
    episodes = numbered.groupBy("video_id", "episode").agg(
        F.min("frame").alias("start_frame"),
        # the first frame with too few vehicles comes after the last one
        (F.max("frame") - 1).alias("end_frame"),
        F.max("n").alias("max_stopped"),
    )
    inside = (
        episodes.select("video_id", "episode", F.col("start_frame").alias("first"), F.col("end_frame").alias("last"), _blocks())
        .join(stops.select("video_id", "car_id", "start_frame", "end_frame", _blocks()), ["video_id", "block"])
        .where("start_frame <= last and end_frame >= first")
        .groupBy("video_id", "episode")
        .agg(F.count_distinct("car_id").alias("n_vehicles"))
    )
    frames = (F.col("end_frame") - F.col("start_frame") + 1).cast("double")
    return (
        episodes.join(inside, ["video_id", "episode"])
        .join(videos.select("video_id", "fps"), "video_id", "left")
        .select(
            "video_id",
            "start_frame",
            "end_frame",
            "max_stopped",
            "n_vehicles",
            F.try_divide(frames, F.col("fps")).alias("seconds"),
        )
    )


# side of a picture square, longest gap in seconds, and how alike entry directions may be
SQUARE = 40
CONFLICT_SECONDS = 1.5
CROSSING_DOT = 0.707


def crossing_conflicts(
    positions: DataFrame, turns: DataFrame, videos: DataFrame, seconds: float = CONFLICT_SECONDS
) -> DataFrame:
    """Pairs of vehicles on crossing paths that pass a picture square shortly after each other.

    ``positions`` has ``video_id, car_id, frame, cx, cy``; ``turns`` the entry
    direction ``dx_1, dy_1`` of the vehicles that count.
    """
    square = [F.floor(F.col("cx") / SQUARE).alias("sx"), F.floor(F.col("cy") / SQUARE).alias("sy")]
    stays = (
        positions.where("cx is not null and cy is not null")
        .groupBy("video_id", "car_id", *square)
        .agg(F.min("frame").alias("came"), F.max("frame").alias("left"))
        .join(turns.select("video_id", "car_id", "dx_1", "dy_1"), ["video_id", "car_id"])
        .join(videos.where("fps > 0").select("video_id", "fps"), "video_id")
        # in slots as long as the gap, the second vehicle comes in the same or the next one
        .withColumn("frames", F.ceil(F.col("fps") * seconds))
    )
    slot = F.floor(F.col("left") / F.col("frames"))
    place = ["video_id", "sx", "sy", "slot"]
    first = stays.select(
        "video_id", "sx", "sy", F.explode(F.array(slot, slot + 1)).alias("slot"), "fps", "left",
        F.col("car_id").alias("first_car"), F.col("dx_1").alias("ax"), F.col("dy_1").alias("ay"),
    )
    second = stays.select(
        "video_id", "sx", "sy", F.floor(F.col("came") / F.col("frames")).alias("slot"), "came",
        F.col("car_id").alias("second_car"), F.col("dx_1").alias("bx"), F.col("dy_1").alias("by"),
    )
    gap = (F.col("came") - F.col("left")) / F.col("fps")
    crossing = F.abs(F.col("ax") * F.col("bx") + F.col("ay") * F.col("by")) < CROSSING_DOT
    return (
        first.join(second, place)
        .withColumn("gap", gap)
        .where(crossing & (F.col("gap") > 0) & (F.col("gap") <= seconds))
        .groupBy("video_id", "first_car", "second_car")
        .agg(F.count("*").alias("n_squares"), F.min(F.struct("gap", "came")).alias("closest"))
        .select(
            "video_id", "first_car", "second_car", "n_squares",
            F.col("closest.gap").alias("gap_seconds"), F.col("closest.came").alias("frame"),
        )
    )


# seconds shown before and after an event
CLIP_MARGIN = 2


def incident_clips(events: DataFrame, log_ranges: DataFrame, videos: DataFrame, margin: float = CLIP_MARGIN) -> DataFrame:
    """Short clips around events, merged where they overlap or follow each other.

    ``events`` has ``video_id, kind, start_frame, end_frame``; ``log_ranges`` the
    ``first_frame`` and ``last_frame`` that a clip of a video may show.  Events of
    videos without a frame rate have no clip.
    """
    pad = (F.col("fps") * margin).cast("int")
    shown = (
        events.join(videos.where("fps > 0").select("video_id", "fps"), "video_id")
        .join(log_ranges, "video_id")
        .select(
            "video_id",
            "kind",
            "fps",
            F.greatest(F.col("start_frame") - pad, "first_frame").alias("start_frame"),
            F.least(F.col("end_frame") + pad, "last_frame").alias("end_frame"),
        )
    )
    # the number of open events changes where an event starts, so each finds its clip by that frame
    clip_of = _busy_frames(shown, 1).select("video_id", F.col("frame").alias("start_frame"), "episode")
    return (
        shown.join(clip_of, ["video_id", "start_frame"])
        .groupBy("video_id", "episode")
        .agg(
            F.min("start_frame").alias("start_frame"),
            F.max("end_frame").alias("end_frame"),
            F.first("fps").alias("fps"),
            F.array_sort(F.collect_set("kind")).alias("kinds"),
            F.count(F.lit(1)).alias("n_events"),
        )
        .select(
            "video_id",
            "start_frame",
            "end_frame",
            (F.col("start_frame") / F.col("fps")).alias("start_seconds"),
            (F.col("end_frame") / F.col("fps")).alias("end_seconds"),
            "kinds",
            "n_events",
        )
    )
