"""Labeller worker logs: parsing, merging and completeness checks.

Each worker writes frame blocks: a header line ``frame count`` followed by
``count`` box lines ``class x_min y_min x_max y_max confidence``.  Frames
are dealt to workers round-robin.  Merging keeps a frame only when exactly
one complete, correctly placed block declares it.

A line's block is the latest header at or before it in its shard.  That is
a running maximum over line numbers, computed per chunk of line numbers so
that no window ever holds a whole shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import materialize

SHARD = ["video_id", "worker"]
# line numbers of a chunk differ in this many low bits
CHUNK_BITS = 14
HEADER, BOX, OTHER = 0, 1, 2
_INT = "[+-]?[0-9]+"
_HEADER = f"^{_INT} +{_INT}$"
_BOX = f"^{_INT}( +{_INT}){{5}}$"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each shard line into integer fields and classify it.

    Adds ``kind`` (``HEADER`` for exactly two integers, ``BOX`` for exactly six,
    ``OTHER`` otherwise), the parsed fields and the line's ``chunk``.
    """
    text = F.col("_text")
    kind = F.when(text.rlike(_HEADER), HEADER).when(text.rlike(_BOX), BOX).otherwise(OTHER)

    def as_int(i):
        return F.get("_parts", i).try_cast("int")

    # columns of their own, so that a line is cut up once and not for every field
    cut = lines.withColumn("_text", F.trim(F.translate("line", "\t", " "))).withColumn("_parts", F.split("_text", " +"))
    return cut.select(
        "video_id",
        "worker",
        "line_no",
        kind.alias("kind"),
        as_int(0).alias("f0"),
        as_int(1).alias("f1"),
        as_int(2).alias("f2"),
        as_int(3).alias("f3"),
        as_int(4).alias("f4"),
        as_int(5).alias("f5"),
        F.shiftright(F.col("line_no"), CHUNK_BITS).alias("chunk"),
    )


def unique_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines without repeated line numbers in a shard."""
    copies = Window.partitionBy(*SHARD, "chunk", "line_no").orderBy("line_no")
    # dealt out as ``blocks`` needs them, so lines are moved once
    dealt = parsed.repartition(*SHARD, "chunk")
    return dealt.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def blocks(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign lines to blocks and describe every block.

    Returns ``(lines, blocks)``: lines with ``block`` (the header's line
    number; null before a shard's first header) and ``place`` (counted over the
    shard's lines), and blocks with ``frame``, ``count``, ``start`` (the header's
    place), ``n_workers``, ``complete`` and ``placed``.
    """
    in_chunk = Window.partitionBy(*SHARD, "chunk").orderBy("line_no")
    so_far = in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # everything below reads the lines again, so they are parsed and sorted once and stored
    placed = materialize(
        parsed.withColumn("_place", F.row_number().over(in_chunk)).withColumn(
            "_block", F.max(F.when(F.col("kind") == HEADER, F.col("line_no"))).over(so_far)
        ),
        "shard-lines",
    )
    chunks = placed.groupBy(*SHARD, "chunk").agg(F.count(F.lit(1)).alias("_n"), F.max("_block").alias("_last"))
    before = Window.partitionBy(*SHARD).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = chunks.select(*SHARD, "chunk", F.sum("_n").over(before).alias("_n"), F.max("_last").over(before).alias("_last"))
    located = (
        placed.join(bases, [*SHARD, "chunk"], "left")
        .withColumn("block", F.coalesce("_block", "_last"))
        .withColumn("place", F.col("_place") + F.coalesce("_n", F.lit(0)))
        .drop("chunk", "_place", "_block", "_n", "_last")
        .filter(F.col("block").isNotNull())
    )
    is_header = F.col("line_no") == F.col("block")
    per_block = located.groupBy("video_id", "worker", "block").agg(
        F.max(F.when(is_header, F.col("f0"))).alias("frame"),
        F.max(F.when(is_header, F.col("f1"))).alias("count"),
        F.max(F.when(is_header, F.col("place"))).alias("start"),
        (F.count(F.lit(1)) - 1).alias("_follow"),
        F.count_if(~is_header & (F.col("kind") == BOX)).alias("_boxes"),
    )
    workers = placed.groupBy("video_id").agg((F.max("worker") + 1).alias("n_workers"))
    described = per_block.join(workers, "video_id").select(
        "video_id",
        "worker",
        "block",
        "frame",
        "count",
        "start",
        "n_workers",
        ((F.col("_follow") == F.col("count")) & (F.col("_boxes") == F.col("count"))).alias("complete"),
        (F.col("worker") == F.pmod(F.col("frame") - 1, F.col("n_workers"))).alias("placed"),
    )
    return located, materialize(described, "shard-blocks")


def kept_blocks(described: DataFrame) -> DataFrame:
    """Blocks that are the only complete, well-placed block of their frame."""
    good = described.filter("complete AND placed")
    once = good.groupBy("video_id", "frame").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1)
    return good.join(once.select("video_id", "frame"), ["video_id", "frame"])


def merge_label_shards(lines: DataFrame) -> DataFrame:
    """Typed detections of all kept blocks, ``pos`` counting from 0 in the block."""
    return merged_boxes(*blocks(parse_lines(lines)))


def merged_boxes(located: DataFrame, described: DataFrame) -> DataFrame:
    """The box lines of kept blocks as detections."""
    keep = kept_blocks(described).select("video_id", "worker", "block", "frame", "start")
    boxes = located.filter(F.col("line_no") != F.col("block")).join(keep, ["video_id", "worker", "block"])
    pos = F.col("place") - F.col("start") - 1
    return boxes.select(
        "video_id",
        "frame",
        pos.cast("int").alias("pos"),
        F.col("f0").alias("y_class"),
        F.col("f1").alias("x_min"),
        F.col("f2").alias("y_min"),
        F.col("f3").alias("x_max"),
        F.col("f4").alias("y_max"),
        F.col("f5").alias("confidence"),
    )


def merged_frame_index(lines: DataFrame) -> DataFrame:
    """Frame index of all kept blocks."""
    return declared_frames(blocks(parse_lines(lines))[1])


def declared_frames(described: DataFrame) -> DataFrame:
    """Frame index of kept blocks: declared box count per frame, empty frames included."""
    return kept_blocks(described).select("video_id", "frame", F.col("count").alias("n_objects"))


# frames per generated chunk when listing a video's expected frames
_FRAME_CHUNK = 4096


def label_shard_violations(lines: DataFrame) -> DataFrame:
    """Every missing, misplaced, incomplete or repeated frame block."""
    return block_violations(blocks(parse_lines(lines))[1])


def block_violations(described: DataFrame) -> DataFrame:
    """Violations among described blocks.

    Expected frames 1..F per video are generated in bounded chunks, so a
    long video never becomes one huge array.
    """
    declared = described.select("video_id", "frame").distinct()
    last = described.groupBy("video_id").agg(F.max("frame").alias("_f"))
    chunks = last.filter(F.col("_f") >= 1).select(
        "video_id", "_f", F.explode(F.sequence(F.lit(0), F.floor((F.col("_f") - 1) / _FRAME_CHUNK))).alias("_c")
    )
    expected = chunks.select(
        "video_id",
        F.explode(
            F.sequence(
                (F.col("_c") * _FRAME_CHUNK + 1).cast("int"),
                F.least(F.col("_c") * _FRAME_CHUNK + _FRAME_CHUNK, F.col("_f")).cast("int"),
            )
        ).alias("frame"),
    )
    missing = expected.join(declared, ["video_id", "frame"], "left_anti").select(
        "video_id", "frame", F.lit("missing").alias("kind"), F.lit(None).cast("int").alias("worker")
    )
    misplaced = described.filter(~F.col("placed")).select(
        "video_id", "frame", F.lit("misplaced").alias("kind"), "worker"
    )
    truncated = described.filter(~F.col("complete")).select(
        "video_id", "frame", F.lit("truncated").alias("kind"), "worker"
    )
    good = described.filter("complete AND placed")
    twice = good.groupBy("video_id", "frame").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    repeated = good.join(twice.select("video_id", "frame"), ["video_id", "frame"]).select(
        "video_id", "frame", F.lit("repeated").alias("kind"), "worker"
    )
    return missing.unionByName(misplaced).unionByName(truncated).unionByName(repeated).distinct()
