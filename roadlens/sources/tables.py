"""Loading the stored Parquet tables by name.

A data root holds one Parquet dataset per table (``<root>/<name>.parquet``).
Reads are lazy; column pruning and filters reach the scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "videos",
    "track_log",
    "detections",
    "frame_index",
    "label_shards",
    "candidates",
    "annotated_boxes",
    "samples",
    "sample_scores",
    "class_tree",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(root, name))


def store_by_video(df: DataFrame, path: str, *order: str) -> DataFrame:
    """``df`` written with one folder for each video, sorted by ``order``, and read back."""
    rows = df.repartition("video_id").sortWithinPartitions("video_id", *order)
    rows.write.mode("overwrite").partitionBy("video_id").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def register_all(spark: SparkSession, root: str, names=TABLES) -> None:
    """Expose the stored tables as temporary views under their own names."""
    for name in names:
        load(spark, root, name).createOrReplaceTempView(name)
