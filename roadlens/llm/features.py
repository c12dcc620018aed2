"""Sampling labelled rows for fitting small text models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS, HELD_OUT = 4, 2


def is_held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's labels are kept for testing: by checksum of its id."""
    fold = F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(FOLDS))
    return fold == HELD_OUT


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """(text, label, weight) of at most about ``per_label`` documents of each label.

    ``docs`` has doc_id and text, ``labels`` doc_id and ``label`` (a few
    distinct whole numbers).  Held-out documents and rows without a label are
    left out; of several labels for one id the highest counts.  ``weight`` is
    the number of labelled documents that a drawn one stands for.  The draw
    depends on the ids alone, so a run can be repeated.
    """
    usable = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    weight = F.lit(1.0)
    for row in usable.groupBy("label").count().collect():
        weight = F.when(
            F.col("label") == row["label"], max(1.0, row["count"] / per_label)
        ).otherwise(weight)
    draw = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    chosen = usable.withColumn("weight", weight).where(draw * F.col("weight") < 1)
    # at most per_label ids for each label
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label", "weight")
