"""Finding benchmark passages in training documents with a positional index.

Every task indexes its own documents: for each word that occurs in the
benchmark, the sorted list of places where it stands.  A passage is looked up
from its rarest words, one more than may be missing: their lists, moved back by
the words' offsets in the passage, hold every place where enough of it stands.
Places with all words are exact matches.  The match is a near one where up to a
quarter of the words are others, whichever they are, or where that many words
were put in or left out at one point of the passage.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.text_io import as_bytes, groups, id_and_text
from roadlens.session import materialize

# 0-9, a-z and all bytes of non-ASCII characters are parts of words; A-Z become a-z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)

MATCHES = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("near_items", T.ArrayType(T.StringType())),
])


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Passages:
    """Windows of ``window`` consecutive words of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, words in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            for start in range(max(1, len(codes) - window + 1)):
                if codes:
                    owners[tuple(codes[start : start + window])].add(item)
        self.owners = [sorted(items) for items in owners.values()]
        self.windows = [np.array(codes) for codes in owners]

    @staticmethod
    def _shifted(codes, docs, window, at, offset) -> np.ndarray:
        """The places ``at`` that are in a passage with words put in or left out at one point.

        ``offset`` says which word of the passage stands at each place.  The words
        before the point of change keep their distance from the first one, those
        after it from the last one.
        """
        size = len(window)

        def runs(moved):
            """Numbers of words in place from the first one on, and back from the last one."""
            words = (at - offset + moved)[:, None] + np.arange(size)
            inside = np.clip(words, 0, len(codes) - 1)
            same = (codes[inside] == window) & (docs[inside] == docs[at][:, None]) & (inside == words)
            return same.cumprod(axis=1).sum(axis=1), same[:, ::-1].cumprod(axis=1).sum(axis=1)

        # the known word's own part must be there up to the passage's end
        ends = codes[np.maximum(at - offset, 0)] == window[0]
        ends |= codes[np.minimum(at - offset + size - 1, len(codes) - 1)] == window[-1]
        at, offset = at[ends], offset[ends]
        before, after = runs(0)
        whole = (before > offset) | (after >= size - offset)
        at, offset, before, after = at[whole], offset[whole], before[whole], after[whole]
        found = np.zeros(len(at), bool)
        for moved in range(1, size // 4 + 1) if len(at) else ():
            (before_left, after_left), (before_right, after_right) = runs(-moved), runs(moved)
            found |= (before + after_right >= size) | (before_left + after >= size)
            found |= (before + after_left >= size - moved) | (before_right + after >= size - moved)
        return at[found]

    def search(self, codes: np.ndarray, docs: np.ndarray):
        """Exact and near places, both as (window, words): an exact match's first words,
        any word of a near one.

        ``codes`` are the words of all documents in a row (-1: not in the
        benchmark), ``docs`` the document of each word.
        """
        places = np.flatnonzero(codes >= 0)
        order = np.argsort(codes[places], kind="stable")
        places = places[order]
        ends = np.cumsum(np.bincount(codes[places], minlength=len(self.vocabulary)))
        sizes = np.diff(ends, prepend=0)
        following = codes[np.minimum(places + 1, len(codes) - 1)]
        preceding = codes[np.maximum(places - 1, 0)]
        exact, near = [], []
        for number, window in enumerate(self.windows):
            spare = len(window) // 4
            # counts only decide where to look first, not what is found
            rarest = np.argsort(sizes[window], kind="stable")[: spare + 1]
            if not sizes[window[rarest[-1]]]:
                continue
            lists = [places[ends[word] - sizes[word] : ends[word]] for word in window[rarest]]
            starts = np.concatenate([own - offset for own, offset in zip(lists, rarest)])
            if spare:
                # a word next to the point of change still has its neighbour on the other side
                beside = []
                for word, offset in zip(window[rarest], rarest):
                    own = slice(ends[word] - sizes[word], ends[word])
                    same = following[own] == window[offset + 1] if offset + 1 < len(window) else False
                    beside.append(np.flatnonzero(same | (preceding[own] == window[offset - 1]) if offset else same))
                at = np.concatenate([own[kept] for own, kept in zip(lists, beside)])
                offset = np.repeat(rarest, [len(kept) for kept in beside])
                near.append((number, self._shifted(codes, docs, window, at, offset)))
            starts = starts[(starts >= 0) & (starts + len(window) <= len(codes))]
            starts = starts[docs[starts] == docs[starts + len(window) - 1]]
            missing = np.zeros(len(starts), np.int64)
            for offset, word in enumerate(window):
                missing += codes[starts + offset] != word
                if offset >= spare:
                    left = missing <= spare
                    starts, missing = starts[left], missing[left]
                    if not len(starts):
                        break
            if len(starts):
                near.append((number, starts))
                whole = np.unique(starts[missing == 0])
                if len(whole):
                    exact.append((number, whole))
        return exact, near


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    block_chars: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark passages in every whole text of ``docs``, one row for each row.

    A passage is ``window`` consecutive words of an item; an item with fewer,
    but not none, is one passage.  Returns doc_id, n_words, n_hit (words inside
    any exact passage), items (sorted ids of items with an exact passage),
    spans ([first word, number of words] of each hit stretch) and near_items
    (items with a passage of which up to a quarter of the words are others, or that
    many words were put in or left out at one point).  Null texts have no words,
    null items no passages; equal ids of items count as one.  An empty table of
    documents gives an empty one, an empty benchmark no hits.

    The benchmark is a query set: it is read in blocks of about
    ``block_chars`` characters, each sent to all tasks, so a large benchmark
    takes more passes over the documents, not more memory.
    """
    source = id_and_text(docs, id_col, text_col)
    items = benchmark.select(
        F.col(f"`{item_col}`").cast("string").alias("item"),
        F.col(f"`{item_text_col}`").alias("text"),
    ).where("item is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if total > block_chars:
        # rows need numbers that stay the same in every pass
        source = materialize(
            source.withColumn("row", F.monotonically_increasing_id()), "documents"
        )
    parts, block, held = [], [], 0
    for row in items.toLocalIterator():
        block.append((row["item"], words_of(row["text"].encode("utf-8", "replace"))))
        held += len(row["text"])
        if held >= block_chars:
            parts.append(_search_block(source, Passages(block, window)))
            block, held = [], 0
    if block or not parts:
        parts.append(_search_block(source, Passages(block, window)))
    return parts[0].drop("row") if len(parts) == 1 else _merge_blocks(parts)


def _search_block(source: DataFrame, passages: Passages) -> DataFrame:
    shared = source.sparkSession.sparkContext.broadcast(passages)

    def search(batches):
        passages = shared.value
        for batch in batches:
            out = []
            for texts in groups(as_bytes(batch.column(1)), 1 << 24):
                split = [words_of(text) for text in texts]
                sizes = np.array([len(words) for words in split])
                find = passages.vocabulary.get
                codes = np.fromiter(
                    (find(w, -1) for words in split for w in words), np.int32, sizes.sum()
                )
                docs = np.repeat(np.arange(len(split)), sizes)
                exact, near = passages.search(codes, docs)
                hit = np.zeros(len(codes) + 1, np.int32)
                found, close = defaultdict(set), defaultdict(set)
                for number, starts in exact:
                    hit[starts] += 1
                    np.subtract.at(hit, starts + len(passages.windows[number]), 1)
                    for doc in np.unique(docs[starts]).tolist():
                        found[doc].update(passages.owners[number])
                for number, starts in near:
                    for doc in np.unique(docs[starts]).tolist():
                        close[doc].update(passages.owners[number])
                inside = np.cumsum(hit)[:-1] > 0
                first = np.cumsum(sizes) - sizes
                for doc, size in enumerate(sizes.tolist()):
                    if doc in found:
                        own = inside[first[doc] : first[doc] + size]
                        edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
                        spans = [[a, b - a] for a, b in edges.reshape(-1, 2).tolist()]
                        out.append((size, int(own.sum()), sorted(found[doc]), spans, sorted(close[doc])))
                    else:
                        out.append((size, 0, [], [], sorted(close[doc]) if doc in close else []))
            passed = [batch.column(i) for i in range(batch.num_columns) if i != 1]
            columns = zip(*out) if out else [[]] * len(MATCHES)
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.list_(pa.int64())), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [*passed, *(pa.array(c, k) for c, k in zip(columns, kinds))], schema.names
            )

    others = [field for field in source.schema if field.name != "text"]
    schema = T.StructType([*others, *MATCHES])
    return source.mapInArrow(search, schema)


def _merge_blocks(parts: list[DataFrame]) -> DataFrame:
    """One row for each document from the rows of several benchmark blocks."""
    together = parts[0]
    for more in parts[1:]:
        together = together.unionAll(more)
    merged = together.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near_items")))).alias("near_items"),
    )
    # join spans that touch or overlap, in order of their first words
    joined = F.aggregate(
        "spans",
        F.array().cast("array<array<bigint>>"),
        lambda done, s: F.when(
            (F.size(done) > 0)
            & (s[0] <= F.element_at(done, -1)[0] + F.element_at(done, -1)[1]),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.array(
                    F.element_at(done, -1)[0],
                    F.greatest(F.element_at(done, -1)[0] + F.element_at(done, -1)[1], s[0] + s[1])
                    - F.element_at(done, -1)[0],
                )),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return merged.withColumn("spans", joined).select(
        "doc_id",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1]).alias("n_hit"),
        "items",
        "spans",
        "near_items",
    )


def is_contaminated(one_in: int = 20) -> Column:
    """Whether one word in ``one_in`` or more lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))
