"""The text operators applied to stored tables, one function for each.

Every function takes the session and the folder of the tables and reads them
whole; results hold a row for each document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (
    decontamination,
    filter_audit,
    license_scan,
    line_dedup,
    ngram_join,
    packing,
    piece_codec,
    quality,
    substring_dedup,
    token_counts as counts,
    toxicity,
)
from roadlens.sources.tables import load


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and tokens of every document by the 32,000-piece vocabulary."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return counts.count_tokens(load(spark, root, "documents"), counts.rank_scores(model))


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, how many are shared by 10 documents, and the rest's digest."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs, min_docs=10, min_chars=1).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document: 0 poor, 1 readable but abusive, 2 good.

    Ratings come from the two stored labels; a document without both is unrated.
    """
    ratings = load(spark, root, "labels").select(
        "doc_id",
        F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2).alias("grade"),
    )
    return quality.grade_documents(load(spark, root, "documents"), ratings)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of five-word runs are 75 % alike or more."""
    groups = ngram_join.near_duplicate_groups(load(spark, root, "documents"))
    return groups.withColumnRenamed("n_ngrams", "n_shingles")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a reader would mark each document as toxic."""
    return toxicity.score_toxicity(load(spark, root, "documents"), load(spark, root, "labels"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of 13 words in every document.

    A document is contaminated when a twentieth of its words or more lie in
    such passages.
    """
    found = decontamination.find_passages(
        load(spark, root, "documents"), load(spark, root, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = license_scan.scan_licenses(load(spark, root, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_places").alias("n_base"),
        "first_word",
        "last_word",
        F.col("phrase_labels").alias("base_labels"),
        "labels",
        "score",
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has already."""
    return substring_dedup.drop_repeated_passages(load(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in token sequences of 2,048, as few as possible."""
    pieces = packing.token_pieces(load(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
    return packing.pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    )


def filter_order_report(spark: SparkSession, root: str) -> DataFrame:
    """What five cleaning filters remove in each of their 120 orders, by language."""
    return filter_audit.audit_filter_orders(load(spark, root, "documents"), load(spark, root, "labels"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every document by the 32,000-piece vocabulary, their places, and what they spell."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return piece_codec.encode_texts(load(spark, root, "documents"), model, decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.sha2("bounds", 256).alias("bounds_sha256"),
    )
