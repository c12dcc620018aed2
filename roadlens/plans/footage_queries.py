"""Jobs over kept footage: detection, motion, backgrounds, colours and drawing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import datasets as DS
from roadlens.operators import detection as D
from roadlens.operators import frame_counts as FC
from roadlens.operators import frames as FR
from roadlens.operators import template_search as TS
from roadlens.operators import trajectories as TR
from roadlens.operators.decoding import decode_region_grid as decode_grid
from roadlens.operators.decoding import smooth_predictions as smooth
from roadlens.operators.labelling import CellDetector, label_frames, raw_outputs
from roadlens.session import materialize, work_dir
from roadlens.sources.footage import CORNERS, rejected_frames, to_pictures, usable_frames
from roadlens.sources.tables import load

# pictures are kept at this share of the video's size
PICTURE_SCALE = 0.2


def _frames(spark: SparkSession, root: str) -> DataFrame:
    return usable_frames(load(spark, root, "frames"))


def _detector(spark: SparkSession, root: str) -> CellDetector:
    """The stored model: a few rows of weights."""
    return CellDetector(load(spark, root, "detector_weights").toPandas())


def label_video(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Detections in every usable frame of the footage, in the pictures' pixels.

    Writes the detection log, the frame index and the frames that could not be
    read as tables under ``out`` (by default a new shared work folder) and
    returns the log.
    """
    stored = load(spark, root, "frames")
    frames = usable_frames(stored)
    out = out or work_dir(spark, "labelled-footage")
    log = label_frames(frames, _detector(spark, root)).drop("cand_id")
    log.repartition("video_id").sortWithinPartitions("video_id", "frame", "pos").write.mode("overwrite").partitionBy(
        "video_id"
    ).parquet(f"{out}/detections")
    kept = spark.read.schema(log.schema).parquet(f"{out}/detections").select(log.columns)
    D.frame_index_of(kept, frames).write.mode("overwrite").parquet(f"{out}/frame_index")
    rejected_frames(stored).write.mode("overwrite").parquet(f"{out}/rejected_frames")
    return kept


def decode_region_grid(spark: SparkSession, root: str) -> DataFrame:
    """Candidate boxes from the detector's raw outputs for the footage."""
    detector = _detector(spark, root)
    return decode_grid(raw_outputs(_frames(spark, root), detector), detector.anchors)


def smooth_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The detector's raw outputs, each averaged with those of the two frames before."""
    # smoothing reads the outputs several times; the detector runs once
    return smooth(materialize(raw_outputs(_frames(spark, root), _detector(spark, root)), "raw-outputs"))


def prepare_frames(spark: SparkSession, root: str) -> DataFrame:
    """The network's input for every usable frame."""
    return FR.prepare_frames(_frames(spark, root))


def foreground_masks(spark: SparkSession, root: str) -> DataFrame:
    """What moves in the footage, by pixel."""
    return FR.foreground_masks(_frames(spark, root))


def clean_background(spark: SparkSession, root: str) -> DataFrame:
    """The footage's background, learnt mostly from frames with little traffic."""
    per_frame = FC.vehicles_per_frame(load(spark, root, "track_log"), load(spark, root, "frame_index"))
    return FR.clean_background(_frames(spark, root), FC.background_schedule(per_frame))


def difference_masks(spark: SparkSession, root: str) -> DataFrame:
    """Pixels of the footage that differ from the clean background."""
    return FR.difference_masks(_frames(spark, root), clean_background(spark, root))


def flag_moving(spark: SparkSession, root: str) -> DataFrame:
    """Which cleaned detections move, by the foreground in their middle."""
    frames, videos = _frames(spark, root), load(spark, root, "videos")
    boxes = to_pictures(D.clean_detections(load(spark, root, "detections"), videos), frames, videos)
    return FR.flag_moving(boxes, FR.foreground_masks(frames)).select(
        "video_id", "frame", "pos", "obj_id", "fg_share", "moving"
    )


def _track_boxes(spark: SparkSession, root: str, frames: DataFrame) -> DataFrame:
    """Boxes of confirmed vehicles in the pictures' pixels."""
    log = load(spark, root, "track_log").where("car_id > 0").dropna(subset=list(CORNERS))
    return to_pictures(log.dropDuplicates(["video_id", "car_id", "frame"]), frames, load(spark, root, "videos"))


def dominant_color(spark: SparkSession, root: str) -> DataFrame:
    """The main colour of every confirmed vehicle in the footage."""
    frames = _frames(spark, root)
    return FR.dominant_color(_track_boxes(spark, root, frames), frames, FR.foreground_masks(frames))


def annotate_frames(spark: SparkSession, root: str) -> DataFrame:
    """The footage with the boxes of confirmed vehicles drawn in."""
    frames = _frames(spark, root)
    return FR.annotate_frames(frames, _track_boxes(spark, root, frames), scale=PICTURE_SCALE)


def augment_images(spark: SparkSession, root: str) -> DataFrame:
    """The footage with random crops, flips and colours for training."""
    frames = _frames(spark, root)
    params = DS.augmentation_params(frames.select("video_id", "frame"), seed=7)
    return FR.augment_frames(frames, DS.colour_params(params, seed=7))


def recover_lost_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles that the tracker lost, looked for in the next frame by their last picture."""
    frames = _frames(spark, root)
    log = load(spark, root, "track_log").join(frames.select("video_id").distinct(), "video_id", "left_semi")
    return TS.recover_lost_vehicles(TR.track_velocity(TR.vehicle_paths(log)), frames, load(spark, root, "videos"))
