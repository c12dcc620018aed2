"""What each filter of a cleaning chain removes, in every order of the filters.

Five filters look at a text: A too few words, B too few different words, C too
many capitals, D a character that prose has no use for, E the text of an
earlier document.  The first four need the text alone.  For E a semi-join asks
whether a row with equal text and a smaller id exists.  Every document then has
one set of failed filters, and the 120 orders are worked out from the counts of
these sets.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.text_io import as_bytes
from roadlens.session import materialize

FILTERS = "ABCDE"
BIT = {name: 1 << i for i, name in enumerate(FILTERS)}
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUED = bytes(range(0x80, 0xC0))  # bytes that do not start a code point


def failed_by_text(
    text: bytes,
    min_words: int = 100,
    min_distinct: int = 80,
    max_capitals: int = 10,
    odd_characters: bytes = b"#$%&*|",
) -> int:
    """Bits of the filters A to D that a text fails; shares are in per cent."""
    words = text.split()
    failed = BIT["A"] if len(words) < min_words else 0
    if 100 * len(set(words)) < min_distinct * len(words):
        failed |= BIT["B"]
    capitals = len(text) - len(text.translate(None, CAPITALS))
    if 100 * capitals > max_capitals * len(text.translate(None, CONTINUED)):
        failed |= BIT["C"]
    if len(text.translate(None, odd_characters)) < len(text):
        failed |= BIT["D"]
    return failed


def _check_texts(docs: DataFrame, limits: dict) -> DataFrame:
    """(doc_id, part, text_hash, failed) of every row, without its text."""

    def check(batches):
        for batch in batches:
            failed = [failed_by_text(text, **limits) for text in as_bytes(batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(failed, pa.int32())],
                ["doc_id", "part", "text_hash", "failed"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "part", "text_hash", "text").mapInArrow(
        check, f"doc_id {id_type}, part string, text_hash long, failed int"
    )


def later_copies(docs: DataFrame, facts: DataFrame, largest_group: int = 10_000) -> DataFrame:
    """Rows of ``docs`` for which a row with equal text and a smaller id exists.

    ``facts`` has the hash of every text.  Only texts whose hash occurs twice
    are moved and compared.  A text with more than ``largest_group`` copies (a
    ten-thousandth of all rows, if that is more) is dealt over several tasks,
    each with the least id of the text.
    """
    shared = materialize(
        facts.groupBy("text_hash")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest"))
        .where("n > 1 and least < greatest")
        .select("text_hash", "n"),
        "shared-hashes",
    )
    size = max(largest_group, facts.count() // 10_000)
    # no more than 10,000 hashes can have that many rows
    large = F.broadcast(
        shared.where(F.col("n") > size).select("text_hash", F.ceil(F.col("n") / size).cast("int").alias("shares"))
    )
    every_share = F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)).alias("share")
    rows = (
        docs.join(large, "text_hash", "left")
        .withColumn("share", F.pmod(F.xxhash64("doc_id"), F.coalesce("shares", F.lit(1))).cast("int"))
        .join(shared.join(large, "text_hash", "left").select("text_hash", every_share), ["text_hash", "share"], "left_semi")
    )
    earlier = (
        rows.groupBy("text_hash", "text")
        .agg(F.min("doc_id").alias("earliest"))
        .join(large, "text_hash", "left")
        .select("text_hash", F.col("text").alias("same_text"), "earliest", every_share)
    )
    on = (
        (rows["text_hash"] == earlier["text_hash"])
        & (rows["share"] == earlier["share"])
        & (rows["text"] == earlier["same_text"])
        & (earlier["earliest"] < rows["doc_id"])
    )
    return rows.join(earlier, on, "left_semi").select("doc_id", "part", "text_hash")


def order_effects() -> pd.DataFrame:
    """What happens to a document, for each set of failed filters, order and step."""
    rows = []
    for failed in range(1 << len(FILTERS)):
        n_failed = failed.bit_count()
        for order in permutations(FILTERS):
            seen = 0
            for step, name in enumerate(order, 1):
                own = failed & BIT[name]
                rows.append((
                    failed,
                    "".join(order),
                    step,
                    int(not failed & (seen | BIT[name])),
                    int(own and not failed & seen),
                    int(own and failed & seen > 0),
                    int(failed == BIT[name]),
                    # in an equal share of the orders each failed filter comes first
                    120 // n_failed if own else 0,
                ))
                seen |= BIT[name]
    return pd.DataFrame(
        rows,
        columns=["failed", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "shapley"],
    )


def audit_filter_orders(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
    **limits,
) -> DataFrame:
    """One row for each part, order of the five filters, and step of that order.

    kept, removed and redundant count documents after, at and before the step;
    unique_fails those that fail this filter only; good_lost and toxic_lost the
    removed ones with that label; shapley sums what the filter removes over all
    orders.  ``limits`` are those of ``failed_by_text``.

    A null text is empty and a null part is the empty string.  Every row counts
    as a document, so rows that repeat an id and a text are not copies of each
    other, and a row without an id is nobody's copy.  Of several labels for one
    id the highest counts.  An empty table gives an empty table.
    """
    texts = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    docs = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
        F.xxhash64(texts).alias("text_hash"),
        texts.alias("text"),
    )
    facts = materialize(_check_texts(docs, limits), "text-facts")
    failures = facts.withColumn("n", F.lit(1)).unionByName(
        later_copies(docs, facts).select("*", F.lit(BIT["E"]).alias("failed"), F.lit(0).alias("n"))
    )
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    sets = (
        failures.groupBy("doc_id", "text_hash", "part")
        .agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
        .join(marks, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n_good"),
            F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("n_toxic"),
        )
    )
    effects = docs.sparkSession.createDataFrame(
        order_effects(),
        "failed int, filter_order string, step int, kept int, removed int, redundant int, unique_fails int, shapley int",
    )
    counted = ["kept", "removed", "redundant", "unique_fails"]
    return (
        sets.join(F.broadcast(effects), "failed")
        .groupBy("part", "filter_order", "step")
        .agg(
            *(F.sum(F.col("n") * F.col(name)).alias(name) for name in counted),
            F.sum(F.col("n_good") * F.col("removed")).alias("good_lost"),
            F.sum(F.col("n_toxic") * F.col("removed")).alias("toxic_lost"),
            F.sum(F.col("n") * F.col("shapley")).alias("shapley"),
        )
    )
