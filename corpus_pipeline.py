"""Cleaning a corpus of documents and packing it for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of the stored tables.  All but the last return the documents they
keep, with the same columns; the last returns where every piece of token ids
goes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import decontamination, line_dedup, ngram_join, packing, toxicity
from roadlens.session import materialize
from roadlens.sources.tables import load


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that only rows with equal id and equal text share.

    Keys are ordered by id; those of rows without an id come last.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")
    )
    return docs.withColumn("__key", key)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is not among the doc_id of ``rejected``.

    The rejected keys are stored first: knowing their size, Spark sends a short
    list to the documents instead of moving all texts.
    """
    keys = materialize(rejected.select(F.col("doc_id").alias("__id")).distinct(), "rejected")
    return docs.join(keys, F.col("__key") == F.col("__id"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    docs = _keyed(docs)
    scores = toxicity.score_toxicity(docs, load(spark, root, "labels"), key_col="__key")
    return _without(docs, scores.where("predicted = 1")).drop("__key")


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that ten of them or more share."""
    return line_dedup.drop_common_lines(docs, counts=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the least id.

    Rows that repeat both an id and a text stay once.
    """
    docs = _keyed(docs)
    groups = materialize(ngram_join.near_duplicate_groups(docs, id_col="__key"), "groups")
    first = _without(docs, groups.where("not doc_id <=> component_id"))
    repeated = groups.groupBy("doc_id").count().where("count > 1")
    single = _without(first, repeated)
    copies = first.join(
        repeated.select(F.col("doc_id").alias("__id")), F.col("__key") == F.col("__id"), "left_semi"
    )
    return single.unionAll(copies.dropDuplicates(["doc_id", "text"])).drop("__key")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    docs = _keyed(docs)
    found = decontamination.find_passages(docs, load(spark, root, "benchmark"), id_col="__key")
    return _without(docs, found.where(decontamination.is_contaminated())).drop("__key")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2,048."""
    pieces = packing.token_pieces(docs, os.environ["TOKENIZER_DIR"])
    return packing.pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents; each writes its result before the next reads it."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
