"""Near-duplicate documents: an exact Jaccard join on sets of word n-grams.

Two sets that share enough n-grams must share one among the rarest of each, so
only these prefixes are joined.  Pairs that the lengths, the places of the
common n-gram or a bitmap of the sets rule out are dropped; the others are
compared once on their whole sets.

Large groups of copies do not become all their pairs.  Equal sets are one
class from the start.  Within the group that shares an n-gram, every class is
first compared with one hub (where the n-gram comes earliest, so the least
edited one); only classes that end up outside the hub's group meet the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.bucket_counts import count_buckets
from roadlens.llm.components import connected_components
from roadlens.llm.text_io import as_bytes, id_and_text
from roadlens.session import materialize

BUCKETS = 1 << 20
BITMAP = 8  # 64-bit numbers in a set's bitmap
BITS = [f"b{i}" for i in range(BITMAP)]
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, kept for the words seen first."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < 300_000:
            self[word] = value
        return value


class ClassKeys:
    """64-bit keys of n-gram sets, by which equal sets find each other.

    A key is the first half of the set's 128-bit digest.  ``shared`` lists the
    first halves that different sets have; these sets go by their other half.
    """

    def __init__(self, shared: list[int]):
        self.shared = {key & 0xFFFFFFFFFFFFFFFF for key in shared}

    def __call__(self, own: np.ndarray) -> int:
        digest = xxhash.xxh3_128_intdigest(own.tobytes())
        first = digest & 0xFFFFFFFFFFFFFFFF
        return digest >> 64 if first in self.shared else first


def ngram_set(text: bytes, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of n words; a shorter text is one run.

    Words are what stands between ASCII white space, A-Z in lower case.
    """
    words = text.lower().split()
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(n, len(codes))
    if not size:
        return codes
    runs = np.full(len(codes) - size + 1, size, np.uint64)
    for place in range(size):
        runs = runs * MULTIPLIER + codes[place : place + len(runs)]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def _overlap_needed(one: Column, other: Column, percent: int) -> Column:
    """Least common n-grams of two sets with a similarity of ``percent``."""
    return F.ceil((one + other) * F.lit(percent) / F.lit(100 + percent))


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits per set, as 64-bit numbers.

    A bit says whether an odd number of the set's n-grams fall on it, so two
    sets differ in at least as many n-grams as their bitmaps in bits.
    """
    size = 64 * BITMAP
    bits = np.zeros((len(sets), size), np.uint8)
    for row, own in enumerate(sets):
        bits[row] = np.bincount((own >> np.uint64(40)).astype(np.int64) % size, minlength=size) & 1
    return np.packbits(bits, axis=1).view(np.int64)


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, version, class, check, size, b0, ...) of every row; equal sets share a class."""

    def digest(batches):
        hashes = WordHashes()
        for batch in batches:
            sets = [ngram_set(text, n, hashes) for text in as_bytes(batch.column(1))]
            both = [xxhash.xxh3_128_intdigest(own.tobytes()) for own in sets]
            low = np.array([x & 0xFFFFFFFFFFFFFFFF for x in both], np.uint64).view(np.int64)
            high = np.array([x >> 64 for x in both], np.uint64).view(np.int64)
            marks = _bitmaps(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(low),
                    pa.array(high),
                    pa.array([len(own) for own in sets], pa.int64()),
                    *(pa.array(np.ascontiguousarray(marks[:, i])) for i in range(BITMAP)),
                ],
                schema.names,
            )

    schema = T.StructType([docs.schema["doc_id"], docs.schema["version"]])
    for name in ("class", "check", "size", *BITS):
        schema = schema.add(name, T.LongType())
    return docs.mapInArrow(digest, schema)


def _classes(sets: DataFrame) -> DataFrame:
    """One row per distinct set that is not empty; ``mixed`` if its key stands for several."""
    return sets.where("size > 0").groupBy("class").agg(
        F.min(F.struct("doc_id", "version")).alias("speaker"),
        F.min("doc_id").alias("first_id"),
        (F.min("check") != F.max("check")).alias("mixed"),
        F.first("size").alias("size"),
        *(F.first(b).alias(b) for b in BITS),
    )


def _shared_keys(classes: DataFrame) -> list[int]:
    """Keys of several different sets: none as a rule, some 270 among 10^11 sets."""
    return [row["class"] for row in classes.where("mixed").select("class").collect()]


def _prefixes(docs: DataFrame, n: int, percent: int, common: np.ndarray, key_of: ClassKeys) -> DataFrame:
    """(ngram, place, class, size) of the rarest n-grams of every set.

    ``place`` is the n-gram's place in the set ordered from rare to common.
    Within a batch, equal sets come once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def prefix(batches):
        hashes = WordHashes()
        common = shared.value
        for batch in batches:
            done, parts = set(), []
            for text in as_bytes(batch.column(1)):
                own = ngram_set(text, n, hashes)
                key = key_of(own)
                if not len(own) or key in done:
                    continue
                done.add(key)
                length = len(own) - -(-percent * len(own) // 100) + 1
                order = np.lexsort((own, common[own & np.uint64(BUCKETS - 1)]))[:length]
                parts.append((own[order], key, len(own)))
            sizes = [len(p[0]) for p in parts]
            if not parts:
                continue
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([p[0] for p in parts]).view(np.int64)),
                    pa.array(np.concatenate([np.arange(s, dtype=np.int32) for s in sizes])),
                    pa.array(np.repeat(np.array([p[1] for p in parts], np.uint64), sizes).view(np.int64)),
                    pa.array(np.repeat(np.array([p[2] for p in parts], np.int32), sizes)),
                ],
                ["ngram", "place", "class", "size"],
            )

    return docs.mapInArrow(prefix, "ngram long, place int, class long, size int")


def _shared_prefixes(prefixes: DataFrame) -> DataFrame:
    """Prefix rows whose n-gram several classes have, with the hub of the n-gram."""

    def find(batches):
        """Rows come sorted by n-gram and place; the first class of an n-gram is its hub."""
        rest = None
        for batch in batches:
            table = np.stack([column.to_numpy() for column in batch.columns], axis=1, dtype=np.int64)
            if rest is not None:
                table = np.concatenate([rest, table])
            if not len(table):
                continue
            new = np.concatenate([[True], table[1:, 0] != table[:-1, 0]])
            heads = np.maximum.accumulate(np.where(new, np.arange(len(table)), 0))
            hub = table[heads]
            # copies of the hub from other tasks are no partners
            other = table[:, 2] != hub[:, 2]
            out = np.hstack([table, hub[:, 1:]])[other]
            # the first row of the open n-gram goes on as its hub
            rest = table[heads[-1] : heads[-1] + 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[:, i]) for i in range(7)], names
            )

    names = ["ngram", "place", "class", "size", "hub_place", "hub", "hub_size"]
    return (
        prefixes.repartition("ngram")
        .sortWithinPartitions("ngram", "place", "class")
        .mapInArrow(find, ", ".join(f"{name} long" for name in names))
    )


def _whole_sets(docs: DataFrame, classes: DataFrame, pairs: DataFrame, n: int, key_of: ClassKeys) -> DataFrame:
    """(class, ngrams) of at least the classes in ``pairs``.

    One document speaks for its class.  A table of fixed size tells the tasks
    which documents these may be, so sets are built where the texts are and
    no text moves; a few sets too many do no harm.
    """
    wanted = pairs.select(F.col("x").alias("class")).union(pairs.select("y")).distinct()

    def buckets(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column(0).to_numpy() & (BUCKETS - 1)

    speakers = classes.join(wanted, "class", "left_semi").select(F.xxhash64("speaker.doc_id", "speaker.version").alias("row"))
    speaks = docs.sparkSession.sparkContext.broadcast(count_buckets(speakers, buckets, BUCKETS) > 0)

    def build(batches):
        hashes = WordHashes()
        for batch in batches:
            chosen = speaks.value[batch.column(1).to_numpy() & (BUCKETS - 1)]
            texts = as_bytes(batch.column(0).filter(pa.array(chosen)))
            sets = [ngram_set(text, n, hashes) for text in texts]
            keys = [key_of(own) for own in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(keys, np.uint64).view(np.int64)),
                    pa.array([own.view(np.int64) for own in sets], pa.list_(pa.int64())),
                ],
                ["class", "ngrams"],
            )

    return docs.select("text", F.xxhash64("doc_id", "version").alias("row")).mapInArrow(
        build, "class long, ngrams array<long>"
    )


def _close(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (x, y) of classes that sizes and bitmaps don't rule out."""
    one = classes.select(F.col("class").alias("x"), *(F.col(c).alias(f"x_{c}") for c in ("size", *BITS)))
    other = classes.select(F.col("class").alias("y"), *(F.col(c).alias(f"y_{c}") for c in ("size", *BITS)))
    return pairs.join(one, "x").join(other, "y").where(_may_link("x_", "y_", percent)).select("x", "y")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (x, y) of classes whose sets have the wanted similarity.

    Both sides read one shuffle of the sets, so these are built once and
    never stored as a table.
    """
    sets = sets.repartition("class")
    one = sets.select(F.col("class").alias("x"), F.col("ngrams").alias("x_ngrams"))
    other = sets.select(F.col("class").alias("y"), F.col("ngrams").alias("y_ngrams"))
    common = F.size(F.array_intersect("x_ngrams", "y_ngrams"))
    return (
        pairs.join(one, "x")
        .join(other, "y")
        .where(common >= _overlap_needed(F.size("x_ngrams"), F.size("y_ngrams"), percent))
        .select("x", "y")
        .distinct()
    )


def _may_link(one: str, other: str, percent: int) -> Column:
    """Whether sizes and bitmaps (columns with these prefixes) leave a link possible."""
    x, y = F.col(f"{one}size"), F.col(f"{other}size")
    differ = sum(
        (F.bit_count(F.col(f"{one}b{i}").bitwiseXOR(F.col(f"{other}b{i}"))) for i in range(BITMAP)),
        F.lit(0),
    )
    needed = _overlap_needed(x, y, percent)
    return (needed <= F.least(x, y)) & (differ <= x + y - 2 * needed)


def _in_place(x: str, x_place: str, y: str, y_place: str, percent: int) -> Column:
    """Whether enough n-grams follow a first common one at these places."""
    left = F.least(F.col(x) - F.col(x_place), F.col(y) - F.col(y_place))
    return left >= _overlap_needed(F.col(x), F.col(y), percent)


def near_duplicate_groups(
    docs: DataFrame,
    n: int = 5,
    percent: int = 75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_ngrams, component_id) of every row of ``docs``.

    Two documents link when the Jaccard similarity of their sets of ``n``-word
    runs is ``percent`` or more; component_id is the least doc_id that links
    lead to.  A text with fewer words is one run; a null text or one without
    words has no runs and links with nothing.  Rows with equal texts are linked
    even if they share an id.  An empty table gives an empty table.
    """
    source = id_and_text(docs, id_col, text_col).withColumn("version", F.hash("text"))
    sets = materialize(_sets(source, n), "sets")
    classes = materialize(_classes(sets), "classes")
    shared_keys = _shared_keys(classes)
    if shared_keys:
        own_key = F.when(F.col("class").isin(shared_keys), F.col("check")).otherwise(F.col("class"))
        sets = sets.withColumn("class", own_key)
        classes = materialize(_classes(sets), "classes")
    key_of = ClassKeys(shared_keys)

    def buckets(batch: pa.RecordBatch) -> np.ndarray:
        hashes = WordHashes()
        own = [ngram_set(text, n, hashes) for text in as_bytes(batch.column(1))]
        return np.concatenate([*own, np.zeros(0, np.uint64)]).astype(np.int64) & (BUCKETS - 1)

    common = count_buckets(source, buckets, BUCKETS)
    shared = materialize(_shared_prefixes(_prefixes(source, n, percent, common, key_of)), "prefixes")

    pair = [F.least("class", "hub").alias("x"), F.greatest("class", "hub").alias("y")]
    with_hub = shared.where(_in_place("size", "place", "hub_size", "hub_place", percent))
    near_hub = materialize(_close(with_hub.select(*pair).distinct(), classes, percent), "pairs")
    by_hub = materialize(_linked(near_hub, _whole_sets(source, classes, near_hub, n, key_of), percent), "links")

    # the hubs have joined most copies; only members outside their hub's group meet the rest
    so_far = connected_components(by_hub)
    group_of = so_far.select(F.col("node").alias("class"), F.col("component").alias("group"))
    group_of_hub = so_far.select(F.col("node").alias("hub"), F.col("component").alias("hub_group"))
    members = materialize(
        shared.select("ngram", "place", "class", "size", "hub")
        .dropDuplicates(["ngram", "class"])
        .join(group_of, "class", "left")
        .join(group_of_hub, "hub", "left")
        .join(classes.select("class", *BITS), "class")
        .withColumn("group", F.coalesce("group", "class"))
        .withColumn("settled", F.col("group") == F.coalesce("hub_group", "hub"))
        .drop("hub", "hub_group"),
        "members",
    )
    one = members.where(~F.col("settled")).select(
        "ngram", *(F.col(c).alias(f"x_{c}") for c in members.columns if c != "ngram")
    )
    other = members.select(
        "ngram", *(F.col(c).alias(f"y_{c}") for c in members.columns if c != "ngram")
    )
    meeting = one.join(other, "ngram").where(
        (F.col("x_group") != F.col("y_group"))
        & (F.col("y_settled") | (F.col("x_class") < F.col("y_class")))
        & _in_place("x_size", "x_place", "y_size", "y_place", percent)
        & _may_link("x_", "y_", percent)
    )
    rest = materialize(
        meeting.select(
            F.least("x_class", "y_class").alias("x"), F.greatest("x_class", "y_class").alias("y")
        ).distinct(),
        "pairs",
    )
    among_rest = _linked(rest, _whole_sets(source, classes, rest, n, key_of), percent)
    groups = connected_components(by_hub.union(among_rest))

    first_id = F.when(~F.col("mixed"), F.col("first_id")).otherwise(
        F.raise_error(F.lit("two different sets share both halves of their digests")).cast(sets.schema["doc_id"].dataType)
    )
    grouped = classes.join(groups, F.col("class") == F.col("node"), "left").select(
        "class", F.coalesce("component", "class").alias("component"), first_id.alias("first_id")
    )
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(firsts, "component").select("class", "component_id")
    return sets.join(found, "class", "left").select(
        "doc_id", F.col("size").alias("n_ngrams"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
