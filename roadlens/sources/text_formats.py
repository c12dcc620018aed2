"""Readers and writers of the plain-text formats around the detector and tracker.

* tracker logs: fixed-width, comma-separated track rows, one file per video;
* box label files: ``class cx cy w h`` lines, one file per image;
* labelled vectors: CSV lines ``id, label, f0, f1, ...``;
* VOC-style XML annotations.

Every reader declares its schema (no inference) and takes the video from the
file location where the format keeps it there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.tracklog import TRACK_COLUMNS
from roadlens.session import materialize

# printed width of each track log field, in column order
TRACK_FIELD_WIDTHS = (5, 5, 5, 5, 2, 2, 4, 4, 4, 4, 4, 4)

TRACK_LOG_SCHEMA = T.StructType(
    [T.StructField("video_id", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in TRACK_COLUMNS]
)


def _field(c: str, width: int) -> Column:
    text = F.col(c).cast("string")
    return F.coalesce(F.lpad(text, F.greatest(F.length(text), F.lit(width)), F.lit(" ")), F.lit(" " * width))


def track_log_lines(track_log: DataFrame) -> DataFrame:
    """Each track row as the tracker's text line, right-aligned fields joined
    by ``', '``; wider values are not cut, nulls print as blanks."""
    line = F.concat_ws(", ", *[_field(c, w) for c, w in zip(TRACK_COLUMNS, TRACK_FIELD_WIDTHS)])
    return track_log.select("video_id", "frame", "obj_id", line.alias("line"))


def write_track_logs(track_log: DataFrame, path: str) -> None:
    """One text file per video folder, lines in frame then obj_id order.

    Rows are hash-partitioned by video and sorted inside each partition, so
    each video's file is written by one task in order.
    """
    (
        track_log_lines(track_log)
        .repartition("video_id")
        .sortWithinPartitions("video_id", "frame", "obj_id")
        .select("video_id", "line")
        .write.mode("overwrite")
        .partitionBy("video_id")
        .text(path)
    )


def _folder_of(file_path: Column) -> Column:
    """The folder name holding a file, unescaped (``key=value`` folders give value)."""
    name = F.substring_index(F.substring_index(file_path, "/", -2), "/", 1)
    folder = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    value = F.regexp_replace(F.regexp_extract(folder, r"^[^=]+=(.*)$", 1), r"\+", "%2B")
    return F.when(folder.contains("="), F.url_decode(value)).otherwise(folder)


def read_track_logs(spark: SparkSession, path: str) -> DataFrame:
    """Tracker log files under ``path`` (one folder per video) as typed rows.

    Fields are split on commas and trimmed; an empty or non-integer field is
    null.  The video comes from the folder name.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    parts = F.split(F.col("value"), ",")
    fields = [F.trim(F.get(parts, i)).try_cast("int").alias(c) for i, c in enumerate(TRACK_COLUMNS)]
    return raw.select(_folder_of(F.col("_metadata.file_path")).alias("video_id"), *fields)


def _plain_path(c: Column) -> Column:
    return F.url_decode(F.regexp_replace(F.regexp_replace(c, r"^file:(//)?", ""), r"\+", "%2B"))


def label_path_of(image_path: Column) -> Column:
    """Label file of an image: 'images' becomes 'labels', the extension '.txt'."""
    return F.regexp_replace(F.replace(image_path, F.lit("images"), F.lit("labels")), r"\.[^./]*$", ".txt")


def read_box_labels(spark: SparkSession, images: DataFrame, labels_root: str) -> DataFrame:
    """Box label lines paired with their images.

    ``images`` has a ``path`` column; label files are read from
    ``labels_root`` and joined to images on the label path.  The video is the
    label file's folder and the frame its name.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(labels_root)
    lines = raw.select(_plain_path(F.col("_metadata.file_path")).alias("label_path"), "value")
    parts = F.split(F.trim(F.col("value")), " ")
    parsed = lines.filter(F.trim(F.col("value")) != "").select(
        "label_path",
        F.get(parts, 0).try_cast("int").alias("class_id"),
        F.get(parts, 1).try_cast("double").alias("cx"),
        F.get(parts, 2).try_cast("double").alias("cy"),
        F.get(parts, 3).try_cast("double").alias("w"),
        F.get(parts, 4).try_cast("double").alias("h"),
    )
    wanted = images.select(label_path_of(_plain_path(F.col("path"))).alias("label_path")).distinct()
    paired = parsed.join(wanted, "label_path")
    return paired.select(
        F.regexp_extract("label_path", r"([^/]+)/[^/]+$", 1).alias("video_id"),
        F.regexp_extract("label_path", r"([^/]+)\.txt$", 1).cast("int").alias("frame"),
        "class_id",
        "cx",
        "cy",
        "w",
        "h",
    )


def read_labelled_vectors(spark: SparkSession, path: str) -> DataFrame:
    """CSV lines ``id, label, features...`` as (id, feature array, label).

    An empty label is null; any feature field that is not a number is NaN.
    """
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), ",")
    features = F.transform(
        F.slice(parts, 3, F.size(parts)),
        lambda s: F.coalesce(F.trim(s).try_cast("double"), F.lit(float("nan"))).cast("float"),
    )
    label = F.trim(F.get(parts, 1))
    return raw.filter(F.trim(F.col("value")) != "").select(
        F.trim(F.get(parts, 0)).try_cast("long").alias("id"),
        features.alias("features"),
        F.when(label == "", F.lit(None)).otherwise(label.try_cast("int")).cast("int").alias("label"),
    )


VOC_SCHEMA = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField(
            "size",
            T.StructType([T.StructField("width", T.DoubleType()), T.StructField("height", T.DoubleType())]),
        ),
        T.StructField(
            "object",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("difficult", T.IntegerType()),
                        T.StructField(
                            "bndbox",
                            T.StructType(
                                [
                                    T.StructField("xmin", T.DoubleType()),
                                    T.StructField("ymin", T.DoubleType()),
                                    T.StructField("xmax", T.DoubleType()),
                                    T.StructField("ymax", T.DoubleType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)


def read_voc_annotations(spark: SparkSession, path: str, known_classes) -> DataFrame:
    """VOC XML annotations to normalised centre boxes.

    Objects of unknown classes or marked difficult are dropped; the centre is
    ``((min + max) / 2 - 1) / size`` as in the VOC conversion.  The video is
    the ``folder`` element and the frame the ``filename`` stem.  A file holds
    one annotation document, as VOC keeps them, or several in a row.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    pieces = files.select(F.explode(F.split(F.col("value"), "(?<=</annotation>)")).alias("doc"))
    docs = pieces.filter(F.trim(F.col("doc")) != "").select(F.from_xml(F.col("doc"), VOC_SCHEMA).alias("d")).select("d.*")
    objs = docs.select(
        "folder", "filename", "size", F.explode("object").alias("o")
    ).filter(F.col("o.name").isin(*[str(c) for c in known_classes]) & (F.coalesce(F.col("o.difficult"), F.lit(0)) == 0))
    W = F.col("size.width")
    H = F.col("size.height")
    b = F.col("o.bndbox")
    return objs.select(
        F.col("folder").alias("video_id"),
        F.regexp_extract("filename", r"^([^.]+)", 1).cast("int").alias("frame"),
        F.col("o.name").cast("int").alias("class_id"),
        (((b["xmin"] + b["xmax"]) / 2 - 1) / W).alias("cx"),
        (((b["ymin"] + b["ymax"]) / 2 - 1) / H).alias("cy"),
        ((b["xmax"] - b["xmin"]) / W).alias("w"),
        ((b["ymax"] - b["ymin"]) / H).alias("h"),
    )


def detection_log_lines(detections: DataFrame, frame_index: DataFrame) -> DataFrame:
    """The labeller's text log: per frame a header ``frame count`` then one
    ``class x_min y_min x_max y_max confidence`` line per box; indexed frames
    without boxes keep their header.  Columns: video_id, frame, seq, line."""
    counts = detections.groupBy("video_id", "frame").agg(F.count(F.lit(1)).alias("_n"))
    frames = frame_index.select("video_id", "frame").unionByName(detections.select("video_id", "frame")).distinct()
    headers = frames.join(counts, ["video_id", "frame"], "left").select(
        "video_id",
        "frame",
        F.lit(-1).alias("seq"),
        F.format_string("%5d %3d", F.col("frame"), F.coalesce(F.col("_n"), F.lit(0))).alias("line"),
    )
    boxes = detections.select(
        "video_id",
        "frame",
        F.col("pos").alias("seq"),
        F.concat_ws(" ", *[F.col(c).cast("string") for c in ("y_class", "x_min", "y_min", "x_max", "y_max", "confidence")]).alias("line"),
    )
    return headers.unionByName(boxes)


def write_detection_logs(detections: DataFrame, frame_index: DataFrame, path: str) -> None:
    """One detection log file per video folder, blocks in frame order."""
    (
        detection_log_lines(detections, frame_index)
        .repartition("video_id")
        .sortWithinPartitions("video_id", "frame", "seq")
        .select("video_id", "line")
        .write.mode("overwrite")
        .partitionBy("video_id")
        .text(path)
    )


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``video_id, line_no, line`` of the text files under ``path``, numbered from 1 in each file.

    Spark reads a large file in several parts, each in order.  A line's number is
    its place in its part after all lines of the file's earlier parts.  The lines
    are stored with their places first, since another read may cut files otherwise.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    part = ["file", "start"]
    placed = materialize(
        raw.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        ),
        "log-lines",
    )
    parts = placed.groupBy(*part).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    offsets = parts.select(*part, _folder_of(F.col("file")).alias("video_id"), (before - F.col("first") + 1).alias("offset"))
    # one row per part of a file: bounded by the number of read tasks and files
    return placed.join(F.broadcast(offsets), part).select(
        "video_id", (F.col("place") + F.col("offset")).cast("int").alias("line_no"), "line"
    )


def read_detection_logs(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Detection log files (one per video folder) as (detections, frame_index).

    A box line's frame is on an earlier header line, so lines are numbered
    within their file, then parsed as one labeller shard (complete blocks only).
    """
    from roadlens.sources import label_shards as LS

    lines = numbered_lines(spark, path).filter(F.trim(F.col("line")) != "").withColumn("worker", F.lit(0))
    located, described = LS.blocks(LS.parse_lines(lines))
    return LS.merged_boxes(located, described), LS.declared_frames(described)


def write_vector_records(vectors: DataFrame, path: str, width: int) -> None:
    """Fixed-width binary records: one label byte (255 when unknown) then
    ``width`` little-endian float32 values.

    Each partition writes one file named by its partition number, so a
    retried task overwrites its own file instead of adding a second one.
    """
    import os

    import numpy as np
    import pandas as pd
    from pyspark import TaskContext

    folder = path.replace("file:", "", 1)
    os.makedirs(folder, exist_ok=True)

    def save(batches):
        pid = TaskContext.get().partitionId()
        n = 0
        with open(os.path.join(folder, f"part-{pid:05d}.bin"), "wb") as fh:
            for pdf in batches:
                for label, feats in zip(pdf["label"], pdf["features"]):
                    head = 255 if label is None or label != label else int(label)
                    fh.write(np.array([head], dtype=np.uint8).tobytes())
                    fh.write(np.asarray(feats, dtype="<f4")[:width].tobytes())
                    n += 1
        yield pd.DataFrame({"n": [n]})

    vectors.select("label", "features").mapInPandas(save, "n long").write.format("noop").mode("overwrite").save()


def read_vector_records(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Fixed-width binary vector records (label byte + ``width`` float32) as
    ``file, record, label, features``; label byte 255 reads as null.  Each
    file is one task's input; records are sliced out with NumPy."""
    import numpy as np
    import pandas as pd

    size = 1 + 4 * width

    def decode(batches):
        for pdf in batches:
            out = []
            for p, content in zip(pdf["path"], pdf["content"]):
                raw = np.frombuffer(bytes(content), dtype=np.uint8)
                n = len(raw) // size
                recs = raw[: n * size].reshape(n, size)
                feats = recs[:, 1:].copy().view("<f4").reshape(n, width)
                for i in range(n):
                    lab = int(recs[i, 0])
                    out.append((p, i, None if lab == 255 else lab, feats[i].astype(np.float32)))
            yield pd.DataFrame(out, columns=["file", "record", "label", "features"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(
        decode, "file string, record long, label int, features array<float>"
    )


def write_score_matrix(scores: DataFrame, path: str) -> None:
    """Score vectors as CSV lines ``id,s0,s1,...``."""
    line = F.concat_ws(",", F.col("id").cast("string"), F.array_join(F.transform("scores", lambda x: x.cast("string")), ","))
    scores.select(line.alias("value")).write.mode("overwrite").text(path)
