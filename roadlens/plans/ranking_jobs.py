"""Ranking jobs: Elo ranking of crops per class and comparator accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.boxes import box_cols, centre_box, iou, overlapping_pairs
from roadlens.operators import detection as D
from roadlens.operators import evaluation as EV
from roadlens.operators import ranking as R
from roadlens.sources.tables import load

# the classifier whose class scores act as the comparator
COMPARATOR_MODEL = "m_alpha"


def class_scores_of_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled crop's comparator score for its own class."""
    ens = EV.ensemble_scores(load(spark, root, "sample_scores")).filter(F.col("model") == COMPARATOR_MODEL)
    labels = load(spark, root, "samples").filter(F.col("label").isNotNull()).select("id", F.col("label").alias("class_id"))
    return labels.join(ens, "id").select("class_id", "id", F.try_element_at("scores", F.col("class_id") + 1).alias("score")).filter(
        F.col("score").isNotNull()
    )


def elo_rank(spark: SparkSession, root: str) -> DataFrame:
    """Elo ranking of labelled crops within their class: four random rounds,
    then a hundred banded rounds among the top half with 10% cuts in the first twenty."""
    return R.elo_rank(class_scores_of_labelled(spark, root), "class_id", seed=7)


def image_class_labels(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Per annotated image and class: the best IoU of a same-class proposal
    with a truth box (0 when none overlaps), and the image's best proposal
    score for that class.  Items are keyed by a hash of (video, frame)."""
    videos = load(spark, root, "videos")
    props = D.unletterbox_boxes(load(spark, root, "candidates"), videos).filter(F.array_max("scores") > D.PROPOSAL_SCORE)
    props = props.select(
        "video_id", "frame", "cand_id", "cx", "cy", "w", "h",
        (F.array_position("scores", F.array_max("scores")) - 1).cast("int").alias("class_id"),
        F.array_max("scores").alias("score"),
    )
    known = videos.filter(F.col("width").isNotNull() & F.col("height").isNotNull()).select("video_id")
    truth = load(spark, root, "annotated_boxes").join(known, "video_id").dropDuplicates()

    def corners(df):
        x1, y1, x2, y2 = centre_box()
        return df.withColumn("x_min", x1).withColumn("y_min", y1).withColumn("x_max", x2).withColumn("y_max", y2)

    keys = ["video_id", "frame", "class_id"]
    pairs = overlapping_pairs(corners(truth), corners(props), keys, D.NORM_CELL, ["cx", "cy", "w", "h"], ["cand_id"], "t_", "p_")
    best = pairs.groupBy(*keys).agg(F.max(iou(box_cols("t_"), box_cols("p_"))).alias("_iou"))
    item = F.xxhash64("video_id", "frame").alias("id")
    labels = truth.select(*keys).distinct().join(best, keys, "left").select(
        "class_id", item, F.coalesce(F.col("_iou"), F.lit(0.0)).alias("iou")
    )
    top = props.groupBy(*keys).agg(F.max("score").alias("_s"))
    scores = truth.select(*keys).distinct().join(top, keys, "left").select(
        "class_id", item, F.coalesce(F.col("_s"), F.lit(0.0)).alias("score")
    )
    return labels, scores


def pairwise_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How often the detector's best class score picks the image whose
    proposals fit the truth (IoU above 0.5) over random image pairs."""
    labels, scores = image_class_labels(spark, root)
    return R.pairwise_accuracy(labels, scores, "class_id", seed=7, rounds=4)
