"""Tracking jobs: cleaned detections to track logs, and the whole per-video job."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import frame_counts as FC
from roadlens.operators import trajectories as TR
from roadlens.operators.detection import clean_detections, frame_index_of
from roadlens.operators.frames import flag_moving, foreground_masks
from roadlens.operators.labelling import CellDetector, label_frames
from roadlens.operators.tracklog import TRACK_COLUMNS
from roadlens.operators.tracking import TrackerParams, track_vehicles_with_ends
from roadlens.plans.path_queries import write_count_files, write_turn_files
from roadlens.session import materialize, work_dir
from roadlens.sources.footage import CORNERS, usable_frames
from roadlens.sources.tables import load


def track_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Track every video's cleaned labeller boxes into a track log."""
    videos = load(spark, root, "videos")
    clean = clean_detections(load(spark, root, "detections"), videos)
    log, _ = track_vehicles_with_ends(clean, videos, TrackerParams())
    return log


def _finished(spark: SparkSession, path: str) -> DataFrame | None:
    """Videos that earlier runs have finished; None before the first."""
    try:
        return spark.read.parquet(path).select("video_id").distinct()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def track_video(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole tracking job, restartable per video.

    Writes, partitioned by video: the track log, the end reason of every
    confirmed track, the turn records and the per-frame count files.  Videos
    listed in ``<out>/done`` are skipped, and outputs are replaced per video
    (dynamic partition overwrite), so a rerun after a stop neither repeats
    nor loses a video.  Returns the track log of all finished videos.
    """
    out = out or work_dir(spark, "track-video")
    videos = load(spark, root, "videos")
    detections = load(spark, root, "detections")
    done_path = f"{out}/done"
    frame_index = load(spark, root, "frame_index")
    done = _finished(spark, done_path)
    if done is not None:
        detections = detections.join(done, "video_id", "left_anti")
        frame_index = frame_index.join(done, "video_id", "left_anti")
    clean = clean_detections(detections, videos)
    log, ends = track_vehicles_with_ends(clean, videos, TrackerParams())
    _publish(log, ends, frame_index, out)
    return spark.read.parquet(f"{out}/track_log")


# frames of a video that are written by one task; shorter videos are one file
FRAMES_PER_FILE = 1 << 15


def _by_video(df: DataFrame, path: str, *order: str) -> None:
    """Write ``df`` with one folder for each video, replacing those of its videos only.

    Long videos with a row for each frame are written by several tasks.
    """
    part = [F.floor(F.col("frame") / FRAMES_PER_FILE)] if "frame" in df.columns else []
    (
        df.repartition("video_id", *part)
        .sortWithinPartitions("video_id", *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("video_id")
        .parquet(path)
    )


def _publish(log: DataFrame, ends: DataFrame, frame_index: DataFrame, out: str, paths_of: DataFrame | None = None) -> None:
    """Write all outputs of newly tracked videos, then list these as done.

    Turns come from ``paths_of``, by default the log itself.
    """
    spark = log.sparkSession
    # kept as a table, since the log would be derived again wherever its videos are asked for
    videos = materialize(log.select("video_id").distinct(), "tracked-videos")
    _by_video(log, f"{out}/track_log", "frame", "obj_id")
    _by_video(ends, f"{out}/track_ends", "car_id")
    fresh = spark.read.parquet(f"{out}/track_log").join(videos, "video_id", "left_semi")
    write_turn_files(TR.classify_turns(TR.vehicle_paths(fresh if paths_of is None else paths_of)), f"{out}/turns", dynamic=True)
    counts = FC.cumulative_vehicle_count(fresh, frame_index).join(
        FC.vehicles_per_frame(fresh, frame_index), ["video_id", "frame"]
    )
    write_count_files(counts, f"{out}/counts", dynamic=True)
    videos.write.mode("append").parquet(f"{out}/done")


# height of the pictures that the tracker's limits in pixels are made for
TRACKED_HEIGHT = 720


def _tracked_footage(clean: DataFrame, frames: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Track log, track ends, and the log in the tracker's pixels.

    Small pictures are enlarged by a whole number for tracking, so that limits
    in pixels hold and corners come back unchanged.  Nothing is assigned in a
    video's first two frames.
    """
    sizes = frames.groupBy("video_id").agg(
        F.max("width").alias("width"),
        F.max("height").alias("height"),
        F.slice(F.array_sort(F.collect_set("frame")), 1, 2).alias("first_frames"),
    ).withColumn("times", F.greatest(F.round(TRACKED_HEIGHT / F.col("height")), F.lit(1)).cast("int"))
    times = sizes.select("video_id", "times", "first_frames")
    videos = sizes.select(
        "video_id", F.expr("width * times").alias("width"), F.expr("height * times").alias("height"),
        F.lit(None).cast("double").alias("fps"),
    )
    large = clean.join(times, "video_id").withColumns({c: F.col(c) * F.col("times") for c in CORNERS})
    log, ends = track_vehicles_with_ends(large.drop("times", "first_frames"), videos, TrackerParams())
    warm = F.array_contains("first_frames", F.col("frame"))
    unassigned = {"isMoving": -1, "car_id": -1, "dx": 0, "dy": 0}
    log = log.join(times, "video_id").withColumns({
        c: F.when(warm, value).otherwise(F.col(c)) for c, value in unassigned.items()
    })
    small = log.withColumns({c: (F.col(c) / F.col("times")).cast("int") for c in (*CORNERS, "dx", "dy")})
    return small.drop("times", "first_frames"), ends, log.drop("times", "first_frames")


def footage_to_track_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """From raw frames to a searchable track log, restartable per video.

    Detects vehicles, flags those that move by the pixels' foreground, tracks
    them and writes under ``out``: the detection log, the frame index, the
    track log, the end reason of every confirmed track, the turn records and
    the per-frame count files.  Videos listed in ``<out>/done`` are skipped.
    Returns the track log of all finished videos.
    """
    out = out or work_dir(spark, "footage")
    frames = usable_frames(load(spark, root, "frames"))
    done = _finished(spark, f"{out}/done")
    if done is not None:
        frames = frames.join(done, "video_id", "left_anti")
    if done is None or not frames.isEmpty():
        detector = CellDetector(load(spark, root, "detector_weights").toPandas())
        labels = label_frames(frames, detector).drop("cand_id")
        _by_video(labels, f"{out}/detections", "frame", "pos")
        videos = frames.select("video_id").distinct()
        stored = spark.read.schema(labels.schema).parquet(f"{out}/detections").join(videos, "video_id", "left_semi")
        index = frame_index_of(stored, frames)
        _by_video(index, f"{out}/frame_index", "frame")
        clean = clean_detections(stored, frames.groupBy("video_id").agg(
            F.max("width").alias("width"), F.max("height").alias("height")
        ))
        moving = flag_moving(clean, foreground_masks(frames)).drop("fg_share")
        log, ends, in_tracker_pixels = _tracked_footage(moving, frames)
        _publish(log, ends, index, out, in_tracker_pixels)
    columns = ["video_id", *TRACK_COLUMNS]
    return spark.read.schema(log_schema()).parquet(f"{out}/track_log").select(columns)


def log_schema() -> str:
    """Columns of a track log."""
    return "video_id string, " + ", ".join(f"{name} int" for name in TRACK_COLUMNS)


def stream_ready_detections(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned detections with their video size, the tracker's input."""
    videos = load(spark, root, "videos")
    return clean_detections(load(spark, root, "detections"), videos).join(
        videos.select("video_id", "width", "height", "fps"), "video_id"
    ).withColumn("moving", F.lit(True))
