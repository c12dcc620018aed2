"""Document fingerprints from randomised parts of a middle-frequency lexicon.

Very common words say little about a text and very rare ones change with every
typo, so a fingerprint looks first at words within a band of document
frequency.  Where these are under half of a text's words, as in a
text that very many documents share, its next rarer words join them.  Each of
many random parts of the lexicon, large and small ones, keeps some of these
words, which are sorted and hashed.  Texts that share most of their words agree
in many parts, others in hardly any.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadlens.llm.bucket_counts import count_buckets
from roadlens.llm.decontamination import words_of
from roadlens.llm.text_io import as_bytes, id_and_text

BUCKETS = 1 << 20
PARTS, LEVELS = 24, 12
# An odd multiplier for each draw of lexicon parts.
MIXERS = np.random.RandomState(77).randint(0, 1 << 62, (PARTS, 1), dtype=np.int64)
MIXERS = MIXERS.astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _terms(text: bytes) -> np.ndarray:
    """Checksums of the distinct words of a text, in order."""
    words = set(words_of(text))
    return np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)))


def _packed(buckets: np.ndarray) -> bytes:
    """Sorted bucket numbers in short: their distances, low bytes first, then high bytes."""
    gaps = np.diff(buckets.astype(np.int64), prepend=-1)
    # a distance of 65,535 or more takes several places
    full = gaps // 0xFFFF
    places = np.repeat(0xFFFF, len(gaps) + full.sum())
    places[np.cumsum(full + 1) - 1] = gaps % 0xFFFF
    return compress(places.astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    places = np.frombuffer(decompress(packed), np.uint8).reshape(2, -1).T.copy().view("<u2").ravel()
    return (np.cumsum(places, dtype=np.int64) - 1)[places < 0xFFFF]


def band_lexicon(
    docs: DataFrame, least: float = 0.0001, most: float = 0.05, text_col: str = "text"
) -> np.ndarray:
    """Rank of each word bucket: 0 for a share of documents within the band.

    Ranks above 0 rise with the share of more common words; 255 is for words
    too rare for the band.  Words are counted by checksum in a table of fixed
    size, once for each distinct set of words, so copies of a text count as one;
    words that share a bucket share its count.
    """

    def word_sets(batches):
        for batch in batches:
            found = [
                _packed(np.unique(_terms(text) & np.uint32(BUCKETS - 1)))
                for text in as_bytes(batch.column(1))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["words"])

    def buckets(batch: pa.RecordBatch) -> np.ndarray:
        # a last entry counts the sets
        return np.concatenate([*map(_unpacked, batch.column(0).to_pylist()), np.full(batch.num_rows, BUCKETS)])

    sets = id_and_text(docs, text_col, text_col).mapInArrow(word_sets, "words binary").distinct()
    counts = count_buckets(sets, buckets, BUCKETS + 1)
    n = max(1, int(counts[BUCKETS]))
    shares = np.maximum(counts[:BUCKETS], 1) / n
    ranks = np.clip(np.ceil(8 * np.log2(shares / most)), 0, 254).astype(np.uint8)
    ranks[counts[:BUCKETS] < max(2, least * n)] = 255
    return ranks


def fingerprint(text: bytes, lexicon: np.ndarray) -> str:
    """One byte for each part of the lexicon, in hexadecimal; zero where the text has no word in it.

    The words of least rank are used, half of the text's words or more.  The
    parts are the same for all texts: level 0 holds the whole lexicon, and each
    further level half the words of the one before, in ``PARTS`` draws.
    """
    terms = _terms(text)
    if len(terms):
        ranks = lexicon[terms & np.uint32(BUCKETS - 1)]
        terms = terms[ranks <= np.sort(ranks)[(len(ranks) - 1) // 2]]
    mixed = (terms.astype(np.uint64) + np.uint64(1)) * MIXERS
    # the last level that still holds a word: one more for each leading zero bit
    last = np.minimum(64 - np.frexp(mixed.astype(np.float64))[1], LEVELS - 1)
    # odd numbers of 24 bits, whose sums are exact
    values = (mixed >> np.uint64(20) & np.uint64(0xFFFFFF) | np.uint64(1)).astype(np.float64)
    places = last * PARTS + np.arange(PARTS)[:, None]
    total = np.bincount(places.ravel(), values.ravel(), LEVELS * PARTS).reshape(LEVELS, PARTS)
    total = np.cumsum(total[::-1], axis=0)[::-1]
    bytes_of = np.where(total > 0, total % 255 + 1, 0).astype(np.uint8)
    return bytes_of.tobytes().hex()


def likeness(one: str, other: str) -> float:
    """About the share of both texts' used words that they have in common.

    Small parts hold one word of the two texts or none, so the share of equal
    ones among those that are not empty tells it.  The smallest parts count, as
    many levels as it takes to fill ``PARTS`` of them.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(text), np.uint8).reshape(LEVELS, PARTS)[::-1] for text in (one, other))
    filled = np.cumsum(((a > 0) | (b > 0)).sum(axis=1))
    same = np.cumsum(((a == b) & (a > 0)).sum(axis=1))
    level = min(int(np.searchsorted(filled, PARTS)), LEVELS - 1)
    return float(same[level] / filled[level])


def add_fingerprints(
    docs: DataFrame,
    lexicon: np.ndarray,
    columns: Sequence[tuple[str, str]],
    compared: Sequence[tuple[str, str, str]] = (),
) -> DataFrame:
    """``docs`` with a fingerprint for each (text column, new column) pair.

    ``compared`` lists (one new column, another, column for their likeness).
    The text columns are dropped, all others and the order of rows stay.  A
    null text counts as empty; equal texts have equal fingerprints.  Every row,
    repeated or not, gives one row; an empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    texts = [docs.columns.index(text) for text, _ in columns]
    others = [i for i in range(len(docs.columns)) if i not in texts]
    names = [name for _, name in columns]

    def add(batches):
        # a text often stands in neighbouring rows too
        mark = lru_cache(16)(lambda text: fingerprint(text, shared.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                found = {name: [] for name in names}
                for row in zip(*(as_bytes(rows.column(i)) for i in texts)):
                    for name, text in zip(names, row):
                        found[name].append(mark(text))
                alike = [list(map(likeness, found[one], found[other])) for one, other, _ in compared]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows.column(i) for i in others),
                        *(pa.array(found[name], pa.string()) for name in names),
                        *(pa.array(values, pa.float64()) for values in alike),
                    ],
                    schema.names,
                )

    schema = T.StructType([docs.schema[i] for i in others])
    for name in names:
        schema = schema.add(name, T.StringType())
    for *_, name in compared:
        schema = schema.add(name, T.DoubleType())
    return docs.mapInArrow(add, schema)
