"""Jobs that write their result for others to use, and return it.

Each takes the session, the folder of the stored tables and, if wanted, the
folder to write to; by default that is a new shared work folder.  What takes work
is done once: the result is read from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import detection as D
from roadlens.operators import tracklog as T
from roadlens.plans import detection_queries as DQ
from roadlens.plans import path_queries as PQ
from roadlens.plans import source_queries as SQ
from roadlens.plans import track_queries as TQ
from roadlens.session import work_dir
from roadlens.sources import label_shards as LS
from roadlens.sources import text_formats as TF
from roadlens.sources.tables import load, store_by_video


def _table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def candidates_to_detections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Detection log of the network's candidates, with the index of all frames looked at."""
    out = out or work_dir(spark, "detection-log")
    log = store_by_video(DQ.candidates_to_detections(spark, root), f"{out}/detections", "frame", "pos")
    known = load(spark, root, "videos").where("width is not null and height is not null")
    frames = load(spark, root, "candidates").join(known.select("video_id"), "video_id", "left_semi")
    store_by_video(D.frame_index_of(log, frames), f"{out}/frame_index", "frame")
    return log


def export_detections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Evaluation records, also as newline-delimited JSON."""
    out = out or work_dir(spark, "evaluation-records")
    records = _table(DQ.export_detections(spark, root), f"{out}/table")
    DQ.write_detection_json(records, f"{out}/json")
    return records


def classify_turns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Manoeuvre of every vehicle, also as a turn file for each video."""
    out = out or work_dir(spark, "turns")
    turns = _table(PQ.classify_turns(spark, root), f"{out}/table")
    PQ.write_turn_files(turns, f"{out}/files")
    return turns


def cumulative_vehicle_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Vehicles confirmed up to every frame, also as a count file for each video."""
    out = out or work_dir(spark, "counts")
    counts = _table(PQ.cumulative_vehicle_count(spark, root), f"{out}/table")
    PQ.write_count_files(counts, f"{out}/files")
    return counts


def export_track_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Text lines of every track log, also as a text file for each video."""
    out = out or work_dir(spark, "log-lines")
    TF.write_track_logs(load(spark, root, "track_log"), out)
    return SQ.export_track_logs(spark, root)


def merge_label_shards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Detections merged from the workers' shards, with their frame index and a report of faults.

    A rerun replaces all three tables.
    """
    out = out or work_dir(spark, "merged-shards")
    lines = load(spark, root, "label_shards")
    merged = store_by_video(LS.merge_label_shards(lines), f"{out}/detections", "frame", "pos")
    store_by_video(LS.merged_frame_index(lines), f"{out}/frame_index", "frame")
    LS.label_shard_violations(lines).write.mode("overwrite").parquet(f"{out}/violations")
    return merged


def to_json_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Spans of all vehicles as lines of JSON."""
    out = out or work_dir(spark, "json-rows")
    rows = TQ.to_json_rows(spark, root)
    rows.write.mode("overwrite").text(out)
    return spark.read.text(out).select(F.col("value").alias(rows.columns[0]))


def validate_track_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Import report of every video; its log is published once the report is written."""
    out = out or work_dir(spark, "validated-logs")
    report = T.publish_validated(load(spark, root, "track_log"), f"{out}/report", f"{out}/track_log")
    return spark.read.schema(report.schema).parquet(f"{out}/report")
