"""Removing lines that many documents share (menus, footers, notices).

Lines are compared by a key: the line without blanks at both ends, A-Z in
lower case.  Keys are exploded, hashed to 128 bits and counted over the
documents; a key found in ``min_docs`` documents or more loses all its lines
everywhere.  The other lines stay in place, joined by newlines.
"""

from __future__ import annotations

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.text_io import as_bytes, id_and_text

BLANKS = b" \t\n\x0b\x0c\r"


def _digest(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line's key; None for keys too short to count."""
    key = line.strip(BLANKS).lower()  # bytes.lower changes A-Z only
    if len(key) < min_chars or (
        len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars
    ):
        return None
    return blake2b(key, digest_size=16).digest()


def line_keys(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """(doc_id, line_key): the distinct line keys of every row of ``docs``."""

    def explode(batches):
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(as_bytes(batch.column(1))):
                own = {_digest(line, min_chars) for line in text.split(b"\n")}
                own.discard(None)
                keys.extend(own)
                rows.extend([row] * len(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(keys, pa.binary())],
                ["doc_id", "line_key"],
            )

    schema = T.StructType([docs.schema["doc_id"], T.StructField("line_key", T.BinaryType())])
    return docs.mapInArrow(explode, schema)


def drop_common_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    counts: bool = True,
) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` documents or more share.

    All columns of ``docs`` stay.  With ``counts``, n_lines (before) and
    n_dropped are added and replace columns of these names.  A null text
    counts as one empty line and stays null.  Every row counts as a document
    of its own, repeated rows included; keys under ``min_chars`` code points
    never count.  An empty table gives an empty table.

    The text itself meets only the few common keys of its own document, so the
    lines are not shuffled to be put together again.
    """
    keys = line_keys(id_and_text(docs, id_col, text_col), min_chars)
    common = keys.groupBy("line_key").count().where(F.col("count") >= min_docs)
    found = (
        keys.join(common, "line_key", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set("line_key").alias("common_keys"))
        .select(F.col("doc_id").alias("found_in"), "common_keys")
    )
    kept_fields = [f for f in docs.schema if not (counts and f.name in ("n_lines", "n_dropped"))]
    names = [f.name for f in kept_fields]
    source = docs.select(
        *(F.col(f"`{n}`").alias(f"c{i}") for i, n in enumerate(names))
    )
    joined = source.join(
        found, source[f"c{names.index(id_col)}"].eqNullSafe(found["found_in"]), "left"
    ).select(*source.columns, "common_keys")
    at = names.index(text_col)

    def cut(batches):
        for batch in batches:
            had = batch.column(at).is_valid().to_pylist()
            texts, before, dropped = [], [], []
            for text, valid, keys_here in zip(
                as_bytes(batch.column(at)), had, batch.column(len(names)).to_pylist()
            ):
                lines = text.split(b"\n")
                before.append(len(lines))
                if keys_here:
                    gone = set(keys_here)
                    lines = [line for line in lines if _digest(line, min_chars) not in gone]
                    text = b"\n".join(lines)
                dropped.append(before[-1] - len(lines))
                texts.append(text if valid else None)
            columns = [batch.column(i) for i in range(len(names))]
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            if counts:
                columns += [pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, out.names)

    out = T.StructType(list(kept_fields))
    if counts:
        out = out.add("n_lines", T.LongType()).add("n_dropped", T.LongType())
    return joined.mapInArrow(cut, out)
