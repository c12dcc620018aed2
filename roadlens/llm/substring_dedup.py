"""Removing passages that stood in an earlier document, by samples of the text.

A rolling hash gives every place of a text a number.  Places with the least
number of any ``STRETCH_PLACES`` places in a row are marked, and the
``min_chunk`` bytes from each mark are a chunk.  Equal passages get equal marks
wherever they stand, and none of ``min_chunk + STRETCH_PLACES - 1`` bytes or
more is without one; chunks of longer passages touch.  Of the chunks with one
digest the first stays, by document id and place.  The others form a stretch as
long as their first copies stand side by side too.  Where a stretch begins and
ends, the text is compared with that of the first copy, byte by byte, until the
two differ.  A stretch that is long enough then is cut, in whole words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.text_io import as_bytes, groups, id_and_text
from roadlens.session import materialize

# One random 32-bit number for each byte value; 0 for zero bytes.
GEAR = np.random.RandomState(20240607).randint(1, 1 << 32, 256, dtype=np.uint32)
GEAR[0] = 0
STRETCH = 1 << 20
STRETCH_PLACES = 41
HASHED = 32
# How many bytes beyond its chunks a stretch is compared with its first copy.
# More than a short stretch has, so one within a longer repeat does not split it.
REACH = 200


def _best_of_each(numbers: np.ndarray, n: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of every ``n`` numbers in a row."""
    width = 1
    while 2 * width <= n:
        numbers = best(numbers[:-width], numbers[width:])
        width *= 2
    return best(numbers[: len(numbers) - (n - width)], numbers[n - width :])


def boundaries(text: bytes, min_chunk: int = 50) -> np.ndarray:
    """Places where chunks begin: at least one of any ``STRETCH_PLACES`` in a row."""
    found = [np.zeros(0, np.int64)]
    places = len(text) - max(min_chunk, HASHED) + 1
    for begin in range(0, places - STRETCH_PLACES + 1, STRETCH):
        # neighbouring parts share the places whose windows reach over the border
        n = min(STRETCH + STRETCH_PLACES - 1, places - begin)
        rolled = GEAR[np.frombuffer(text, np.uint8, n + HASHED - 1, begin)]
        for step in (1, 2, 4, 8, 16):
            # twice the window: each hash takes in the one ``step`` bytes before it
            rolled = rolled[step:] + (rolled[:-step] << np.uint32(step))
        least = _best_of_each(rolled, STRETCH_PLACES, np.minimum)
        around = np.concatenate([np.zeros(STRETCH_PLACES - 1, np.uint32), least, np.zeros(STRETCH_PLACES - 1, np.uint32)])
        found.append(np.flatnonzero(rolled == _best_of_each(around, STRETCH_PLACES, np.maximum)) + begin)
    return np.unique(np.concatenate(found))


def chunk_bounds(text: bytes, min_chunk: int):
    """Starts and ends of the chunks of a text."""
    marks = boundaries(text, min_chunk)
    return marks, marks + min_chunk


def _later(chunks: pa.RecordBatch, min_chunk: int) -> tuple[np.ndarray, np.ndarray]:
    """Which chunks, sorted by digest, document and place, repeat an earlier one, and which one."""
    digest = chunks.column("digest").to_numpy()
    new = np.concatenate([[True], digest[1:] != digest[:-1]])[: len(digest)]
    heads = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    # a stored copy of the first row itself is no repeat, nor is what overlaps the first chunk
    start = chunks.column("start").to_numpy()
    same = start < start[heads] + min_chunk
    for name in ("doc_id", "version"):
        column = chunks.column(name)
        first = column.take(pa.array(heads))
        equal = pc.or_(
            pc.fill_null(pc.equal(column, first), False), pc.and_(pc.is_null(column), pc.is_null(first))
        )
        same &= equal.to_numpy(zero_copy_only=False)
    return ~same, heads


def _repeated_chunks(docs: DataFrame, min_chunk: int) -> DataFrame:
    """All chunks but the first of each digest, each with the place of an earlier copy."""
    id_field = docs.schema["doc_id"]
    schema = T.StructType([
        id_field,
        T.StructField("version", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("first_id", id_field.dataType),
        T.StructField("first_version", T.IntegerType()),
        T.StructField("first_start", T.LongType()),
        T.StructField("digest", T.LongType()),
        T.StructField("known", T.BooleanType()),
    ])
    place = ("doc_id", "version", "start")

    def cut(batches):
        for batch in batches:
            row = 0
            for texts in groups(as_bytes(batch.column(1)), 1 << 23):
                rows, starts, digests = [], [], []
                for number, text in enumerate(texts, row):
                    begin, end = chunk_bounds(text, min_chunk)
                    rows.append(np.full(len(begin), number))
                    starts.append(begin)
                    digests.append(np.fromiter(
                        (xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(begin.tolist(), end.tolist())),
                        np.uint64, len(begin),
                    ))
                row += len(texts)
                rows, starts, digests = map(np.concatenate, (rows, starts, digests))
                found = pa.table({
                    "doc_id": batch.column(0).take(pa.array(rows)),
                    "version": batch.column(2).take(pa.array(rows)),
                    "start": pa.array(starts),
                    "digest": pa.array(digests.view(np.int64)),
                }).sort_by([(name, "ascending") for name in ("digest", *place)])
                if not len(rows):
                    continue
                found = found.combine_chunks().to_batches()[0]
                known, heads = _later(found, min_chunk)
                earlier = pa.array(heads, mask=~known)
                # repeats known here go anywhere, so a very common chunk fills no single task
                own = found.column("digest").to_numpy()
                spread = np.where(known, own * 31 + found.column("start").to_numpy() + np.arange(len(own)), own)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(found.column(name) for name in place),
                        *(found.column(name).take(earlier) for name in place),
                        pa.array(spread),
                        pa.array(known),
                    ],
                    schema.names,
                )

    def mark(batches):
        """Rows come sorted by digest, document and place, known repeats last."""
        head = None  # first row of the digest that the last batch ended with
        for batch in batches:
            if head is not None:
                table = pa.Table.from_batches([head, batch]).combine_chunks()
                batch = table.to_batches()[0]
            if not batch.num_rows:
                continue
            later, heads = _later(batch, min_chunk)
            known = batch.column("known")
            later |= known.to_numpy(zero_copy_only=False)
            later[0] &= head is None  # the last batch has dealt with its row
            earlier = (
                pc.if_else(known, batch.column(f"first_{name}"), batch.column(own).take(pa.array(heads)))
                for name, own in zip(("id", "version", "start"), place)
            )
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in place), *earlier], out.names
            ).filter(pa.array(later))
            digest = batch.column("digest").to_numpy()
            head = batch.slice(int(np.argmax(digest == digest[-1])), 1)

    chunks = docs.mapInArrow(cut, schema)
    out = T.StructType(schema.fields[:6])
    return (
        chunks.repartition("digest")
        .sortWithinPartitions("known", "digest", "doc_id", "version", "start")
        .mapInArrow(mark, out)
    )


def _edges(source: DataFrame, min_chunk: int) -> DataFrame:
    """First and last chunk of every repeated stretch, with the text around their earlier copies.

    ``room`` is how far a chunk may grow to the left before it meets its copy.
    """
    in_doc = Window.partitionBy("doc_id", "version").orderBy("start")
    origin = F.struct("first_id", "first_version", F.col("start") - F.col("first_start"))
    this = {name: F.col(name) for name in ("first_id", "first_version", "start", "first_start")}
    before = {name: F.lag(name).over(in_doc) for name in this}
    after = {name: F.lead(name).over(in_doc) for name in this}
    edges = materialize(
        _repeated_chunks(source, min_chunk)
        .withColumn("origin", F.xxhash64(origin))
        .withColumn("opens", ~_goes_on(before, this, min_chunk))
        .withColumn("closes", ~_goes_on(this, after, min_chunk))
        .where("opens or closes"),
        "repeats",
    )
    asked = edges.select(
        F.col("first_id").alias("at_id"), F.col("first_version").alias("at_version"), F.col("first_start").alias("at")
    ).distinct()
    text, at = F.col("text").cast("binary"), F.col("at").cast("int")
    around = (
        source.join(asked, F.col("doc_id").eqNullSafe(F.col("at_id")) & (F.col("version") == F.col("at_version")))
        .select(
            "at_id",
            "at_version",
            "at",
            text.substr(F.greatest(at - REACH, F.lit(0)) + 1, F.least(at, F.lit(REACH))).alias("before"),
            text.substr(at + min_chunk + 1, F.lit(REACH)).alias("after"),
        )
        .dropDuplicates(["at_id", "at_version", "at"])
    )
    own = F.col("first_id").eqNullSafe(F.col("doc_id")) & (F.col("first_version") == F.col("version"))
    return edges.join(
        around,
        F.col("first_id").eqNullSafe(F.col("at_id"))
        & (F.col("first_version") == F.col("at_version"))
        & (F.col("first_start") == F.col("at")),
    ).withColumn("room", F.when(own, F.col("start") - F.col("first_start") - min_chunk).otherwise(REACH))


def _goes_on(one: dict, other: dict, min_chunk: int) -> Column:
    """Whether two chunks touch and their first copies stand side by side in one document too.

    In a text that repeats itself the first copy of the next chunk can lie
    further back, at the beginning of its period.
    """
    touch = other["start"] - one["start"] <= min_chunk
    same = one["first_id"].eqNullSafe(other["first_id"]) & (one["first_version"] == other["first_version"])
    step = other["first_start"] - one["first_start"]
    beside = (step == other["start"] - one["start"]) | (step <= 0)
    return F.coalesce(touch & same & beside, F.lit(False))


def drop_repeated_passages(
    docs: DataFrame,
    min_chunk: int = 50,
    min_span: int = 150,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, text, n_removed, spans) of every document, repeats cut out.

    ``spans`` lists the removed stretches as [first byte, number of bytes] of
    the UTF-8 text, ``n_removed`` their total.  A repeated passage is cut if it
    has ``min_span`` bytes or ``min_words`` words; it stays where it comes first
    by document id, then by place.  Null texts stay null and empty texts empty.
    Of rows with equal id and text each keeps what the first keeps.  An
    empty table gives an empty table.
    """
    # tells rows apart that share an id but not a text
    source = id_and_text(docs, id_col, text_col).withColumn("version", F.hash("text"))
    edge = F.struct("start", "origin", "opens", "closes", "room", "before", "after")
    repeats = (
        _edges(source, min_chunk)
        .groupBy("doc_id", "version")
        .agg(F.collect_list(edge).alias("repeats"))
        .select(F.col("doc_id").alias("found_in"), F.col("version").alias("found"), "repeats")
    )
    joined = source.join(
        repeats,
        F.col("doc_id").eqNullSafe(F.col("found_in")) & (F.col("version") == F.col("found")),
        "left",
    ).select("doc_id", "text", "repeats")

    def cut(batches):
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, valid, repeats in zip(
                as_bytes(batch.column(1)),
                batch.column(1).is_valid().to_pylist(),
                batch.column(2).to_pylist(),
            ):
                long = [
                    (start, end)
                    for start, end in _stretches(text, repeats or (), min_chunk)
                    if end - start >= min_span or len(text[start:end].split()) >= min_words
                ]
                own = [[start, end - start] for start, end in _joined(long)]
                for start, length in reversed(own):
                    text = text[:start] + text[start + length :]
                kept.append(text if valid else None)
                removed.append(sum(length for _, length in own))
                spans.append(own)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array(removed, pa.int64()),
                    pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                ],
                schema.names,
            )

    schema = T.StructType([
        source.schema["doc_id"],
        T.StructField("text", T.StringType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    ])
    return joined.mapInArrow(cut, schema)


def _joined(stretches) -> list[tuple[int, int]]:
    """Stretches that overlap or touch as one, in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(joined[-1][1], end)
        else:
            joined.append((start, end))
    return joined


def _stretches(text: bytes, edges, min_chunk: int) -> list[tuple[int, int]]:
    """Start and end of every repeated stretch of a text, in whole words.

    Those from one place are joined; those from different places may overlap.
    """
    by_origin: dict[int, list[tuple[int, int]]] = {}
    begin = origin = 0
    for edge in sorted(edges, key=lambda e: (e["start"], not e["opens"])):
        start, end = edge["start"], edge["start"] + min_chunk
        if edge["opens"]:
            origin = edge["origin"]
            begin = start - _shared(text[max(0, start - edge["room"]) : start][::-1], edge["before"][::-1])
        if edge["closes"]:
            end += _shared(text[end : end + REACH], edge["after"])
            by_origin.setdefault(origin, []).append((begin, end))
    return [_whole_words(text, *own) for found in by_origin.values() for own in _joined(found)]


def _shared(one: bytes, other: bytes) -> int:
    """How many bytes two texts have in common before they differ."""
    return next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def _splits_word(text: bytes, at: int) -> bool:
    if not 0 < at < len(text) or text[at] >= 0xE0:
        # scripts from three bytes a character on are cut between any two characters
        return False
    if 0x80 <= text[at] < 0xC0:
        return True
    return all(b > 127 or chr(b).isalnum() for b in text[at - 1 : at + 1])


def _whole_words(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The stretch without the parts of words at its ends; very long words are split."""
    first = next((at for at in range(start, min(start + 32, end)) if not _splits_word(text, at)), None)
    last = next((at for at in range(end, max(end - 32, start), -1) if not _splits_word(text, at)), None)
    if first is None:
        first = next(at for at in range(start, end) if not 0x80 <= text[at] < 0xC0)
    if last is None:
        last = next(at for at in range(end, start, -1) if at == len(text) or not 0x80 <= text[at] < 0xC0)
    return first, max(first, last)
