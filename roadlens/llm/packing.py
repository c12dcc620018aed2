"""Cutting documents into token pieces and packing them into full sequences.

Packing decides from the number of pieces of each length alone, so its plan
stays small however many documents there are: at most ``capacity`` lengths go
in, and intervals of ranks within a length come out.  Every piece then finds
its place by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.text_io import as_strings, groups, id_and_text
from roadlens.session import materialize

# Split pattern of the byte-level vocabulary.
PRE_TOKENS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

PIECES = T.StructType([
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])


class TokenIds:
    """Token ids of texts, remembering the ids of each blank-separated word.

    A token never reaches over a blank that a visible character follows, so a
    text's ids are those of its words put together.  Texts with other runs of
    white space are encoded as a whole.  Marks in ``added`` have an id of their
    own; the text between them is encoded by itself.
    """

    def __init__(self, ranks: bytes, added: dict[str, int], words_kept: int = 1_000_000):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines())
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding(
            "byte-level", pat_str=PRE_TOKENS, mergeable_ranks=table, special_tokens={}
        )
        self.sizes = np.zeros(max(table.values()) + 1, np.int64)
        self.sizes[list(table.values())] = [len(token) for token in table]
        self.added = {mark: np.array([number], "<u4").tobytes() for mark, number in added.items()}
        self.marks = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})")
        self.words_kept = words_kept
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode words in one go and cut the ids where the words end."""
        ids = self._whole(" " + " ".join(words))
        ends = np.cumsum([len(word.encode("utf-8", "replace")) + 1 for word in words])
        sizes = np.cumsum(self.sizes[np.frombuffer(ids, "<u4")])
        cuts = (4 * np.searchsorted(sizes, ends) + 4).tolist()
        return {
            word: ids[start:end] for word, start, end in zip(words, [0, *cuts], cuts)
        }

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        # every second part is a mark
        split = [
            self.marks.split(text) if any(mark in text for mark in self.added) else [text] for text in texts
        ]
        plain = iter(self._encode_plain([part for parts in split for part in parts[::2]]))
        return [
            b"".join(self.added[part] if i % 2 else next(plain) for i, part in enumerate(parts))
            for parts in split
        ]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without marks.

        The first words seen stay in memory, up to ``words_kept``; frequent
        words come early, so later ones are mostly rare and encoded when met.
        """
        split = [text.split(" ") for text in texts]
        found = [list(map(self.known.get, words)) for words in split]
        new: set[str] = set()
        for words, ids in zip(split, found):
            ids[0] = b""
            if None in ids:
                new.update(word for word, known in zip(words, ids) if known is None)
        # a word that is empty or starts with white space belongs to a longer run
        runs = {word for word in new if not word or word[0].isspace()}
        fresh = self._learn(list(new - runs)) if len(new) > len(runs) else {}
        if len(self.known) + len(fresh) <= self.words_kept:
            self.known.update(fresh)
        out = []
        for text, words, ids in zip(texts, split, found):
            if None in ids:
                ids = [known or fresh.get(word) for word, known in zip(words, ids)]
                ids[0] = b""
            out.append(
                self._whole(text) if None in ids else self._whole(words[0]) + b"".join(ids)
            )
        return out


_LOADED: dict[int, TokenIds] = {}


def token_pieces(
    docs: DataFrame,
    tokenizer_dir: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's tokens in pieces.

    A document's tokens are its ids by the byte-level vocabulary in
    ``tokenizer_dir``, with one id for each of its added tokens, then
    ``end_id``.  Documents over ``capacity`` tokens
    are cut; their first piece takes what is left over, all others are full.
    ``ids`` holds little-endian unsigned 32-bit numbers.  A null text counts
    as empty and gives one piece with ``end_id`` alone; every row, repeated or
    not, gives its own pieces.
    """
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}

    def cut(batches):
        # one encoder and its word memory per worker process, also for later tasks
        key = hash((ranks, *added.items()))
        tokens = _LOADED.get(key) or _LOADED.setdefault(key, TokenIds(ranks, added))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = as_strings(batch.column(1))
            rows, out, held = [], [], 0
            encoded = (ids for group in groups(texts, 1 << 22) for ids in tokens.encode(group))
            for row, ids in enumerate(encoded):
                ids += end
                n = len(ids) // 4
                start, length = 0, (n - 1) % capacity + 1
                piece = 0
                while start < n:
                    rows.append(row)
                    out.append((piece, start, length, ids[4 * start : 4 * (start + length)]))
                    start, length, piece = start + length, capacity, piece + 1
                held += len(ids)
                if held > 1 << 25 or row == len(texts) - 1:
                    columns = list(zip(*out))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(rows, pa.int64())),
                            pa.array(columns[0], pa.int32()),
                            pa.array(columns[1], pa.int64()),
                            pa.array(columns[2], pa.int64()),
                            pa.array(columns[3], pa.binary()),
                        ],
                        ["doc_id", "piece", "start", "length", "ids"],
                    )
                    rows, out, held = [], [], 0

    source = id_and_text(docs, id_col, text_col)
    return source.mapInArrow(cut, T.StructType([source.schema["doc_id"], *PIECES]))


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, from how many there are of each.

    Pieces over a third of the capacity are large: at most two fit in one
    sequence.  From the longest down, each takes the longest other large piece
    that still fits.  The smaller pieces then go, longest first, into the
    sequence with the least room that holds them; a new sequence opens when
    none does.  Equal sequences are handled as one group, so the work follows
    the number of lengths, not of pieces.

    Returns intervals: the pieces of ``length`` with ranks from ``rank`` on
    (until the next interval) come ``per_sequence`` to a sequence, from
    ``sequence_id`` on, the first at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    if any(not 0 < length <= capacity for length in left):
        raise ValueError("piece lengths must lie between 1 and the capacity")
    used: dict[int, int] = defaultdict(int)
    plan: list[tuple[int, int, int, int, int]] = []
    # room left -> groups of equal sequences (first id, how many)
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rooms: list[int] = []
    opened = 0

    def add_group(room: int, first: int, n: int) -> None:
        if n and room:
            if not groups[room]:
                insort(rooms, room)
            heapq.heappush(groups[room], (first, n))

    def place(length: int, n: int, per: int, first: int, offset: int) -> None:
        plan.append((length, used[length], per, first, offset))
        used[length] += n
        left[length] -= n

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        at = bisect_left(large, capacity - length + 1) - 1
        while at >= 0 and not left[large[at]]:
            del large[at]
            at -= 1
        if at < 0:
            n = left[length]
            place(length, n, 1, opened, 0)
            add_group(capacity - length, opened, n)
        elif large[at] == length and left[length] == 1:
            place(length, 1, 1, opened, 0)
            # alone of its length: the next shorter one may join it
            at -= 1
            while at >= 0 and not left[large[at]]:
                at -= 1
            n = 1
            if at >= 0:
                place(large[at], 1, 1, opened, length)
                add_group(capacity - length - large[at], opened, 1)
            else:
                add_group(capacity - length, opened, 1)
        else:
            other = large[at]
            n = left[length] // 2 if other == length else min(left[length], left[other])
            place(length, n, 1, opened, 0)
            place(other, n, 1, opened, length)
            add_group(capacity - length - other, opened, n)
        opened += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                per = capacity // length
                n = -(-left[length] // per)
                add_group(capacity, opened, n)
                opened += n
                continue
            room = rooms[at]
            first, n = heapq.heappop(groups[room])
            if not groups[room]:
                rooms.pop(at)
            per = room // length
            full = min(n, left[length] // per)
            if full:
                place(length, full * per, per, first, capacity - room)
                add_group(room - per * length, first, full)
            elif left[length]:
                rest = left[length]
                place(length, rest, rest, first, capacity - room)
                add_group(room - rest * length, first, 1)
                full = 1
            add_group(room, first + full, n - full)
    return pd.DataFrame(
        plan, columns=["length", "rank", "per_sequence", "sequence_id", "offset"]
    ).sort_values(["length", "rank"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset, in as few sequences as possible.

    Needs a column ``length`` (1 to ``capacity``, no nulls) and keeps all
    others.  Pieces of equal length are interchangeable; which of them goes
    where follows the order in which they were stored.  An empty table stays
    empty.
    """
    stored = materialize(
        pieces.withColumn("__part", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id()),
        "pieces",
    )
    by_part = stored.groupBy("length", "__part").count()
    counts = {
        row["length"]: row["n"]
        for row in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()
    }  # one row per length, so at most ``capacity``
    plan = packing_plan(counts, capacity)
    key = plan["length"].to_numpy() * (1 << 48) + plan["rank"].to_numpy()
    per, first, offset = (
        plan[c].to_numpy() for c in ("per_sequence", "sequence_id", "offset")
    )

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wanted = length.to_numpy() * (1 << 48) + rank.to_numpy()
        at = np.searchsorted(key, wanted, "right") - 1
        nth = wanted - key[at]
        return pd.DataFrame({
            "sequence_id": first[at] + nth // per[at],
            "offset": offset[at] + nth % per[at] * length.to_numpy(),
        })

    before = Window.partitionBy("length").orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bases = by_part.withColumn("__base", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = Window.partitionBy("length", "__part").orderBy("__row")
    placed = (
        stored.withColumn("__nth", F.row_number().over(within) - 1)
        .join(bases.drop("count"), ["length", "__part"])
        .withColumn("__at", place("length", F.col("__base") + F.col("__nth")))
    )
    return placed.select(*pieces.columns, "__at.sequence_id", "__at.offset")
