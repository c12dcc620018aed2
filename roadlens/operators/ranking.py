"""Ranking crops by pairwise comparisons, and comparator accuracy.

A comparator says, for two items and a class, which item is the better
example of that class.  Here the comparator's outputs are per-item class
scores (``score_a[k] > score_b[k]`` means a wins; the smaller id wins ties).

Pairs are always disjoint within a round and never enumerated per group:

* random rounds drop items into hash buckets of expected size two and pair
  them inside a bucket;
* for banded rounds active items are range-partitioned by class and rating,
  and neighbours meet within their partition.

Ratings are written to a table under the checkpoint folder after every
round and read back, so each round starts from a plain scan.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.running import dense_positions
from roadlens.session import materialize

# Elo start rating and update factor
START_RATING = 1500.0
K_FACTOR = 32.0
# most items that play among themselves between two dealings
BAND_SIZE = 50_000
# rounds between two dealings once no more items are cut
ROUNDS_AT_ONCE = 10


def random_pairs(items: DataFrame, group: str, seed: int, round_no: int) -> DataFrame:
    """Disjoint random pairs of items (``group, id``) within each group."""
    sizes = items.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    h = F.xxhash64(F.lit(seed), F.lit(round_no), F.col(group), F.col("id"))
    bucketed = items.join(sizes, group).withColumn(
        "_b", F.pmod(h, F.greatest(F.floor(F.col("_n") / 2), F.lit(1)))
    ).withColumn("_h", h)
    w = Window.partitionBy(group, "_b").orderBy("_h", "id")
    numbered = bucketed.withColumn("_pair", F.floor((F.row_number().over(w) - 1) / 2))
    return _pairs_of(numbered, [group, "_b", "_pair"], group)


def _pairs_of(numbered: DataFrame, keys: list[str], group: str) -> DataFrame:
    two = numbered.groupBy(*keys).agg(
        F.min("id").alias("a"), F.max("id").alias("b"), F.count(F.lit(1)).alias("_c")
    )
    return two.filter(F.col("_c") == 2).select(group, "a", "b")


def _play_band(ids, scores, ratings, rounds, k: float):
    """Ratings after every item of a band has met its neighbour in each round.

    Neighbours are found anew each time; the pairing shifts by one every other
    round so that they change.
    """
    ratings = ratings.copy()
    for round_no in rounds:
        order = np.lexsort((ids, -ratings))[round_no % 2 :]
        a, b = order[0 : len(order) - 1 : 2], order[1::2]
        wins = (scores[a] > scores[b]) | ((scores[a] == scores[b]) & (ids[a] < ids[b]))
        gain = k * (wins - 1 / (1 + 10 ** ((ratings[b] - ratings[a]) / 400)))
        ratings[a] += gain
        ratings[b] -= gain
    return ratings


def play_bands(items: DataFrame, group: str, rounds: range, k: float = K_FACTOR, band: int = BAND_SIZE) -> DataFrame:
    """``items`` (``group, id, score, rating, active``) after several rounds between neighbours by rating.

    Active items are dealt to tasks by group and rating, and play within bands
    of at most ``band`` items there.
    """

    def play_sorted(batches):
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            while len(held):
                own = held[group].to_numpy()
                size = int((own == own[0]).argmin()) or len(own)
                if size == len(own) and size < band:
                    break  # the group may go on in the next batch
                yield finished(held[: min(size, band)])
                held = held[min(size, band) :]
        if held is not None and len(held):
            yield finished(held)

    def finished(part):
        values = (part[c].to_numpy() for c in ("id", "score", "rating"))
        return part.assign(rating=_play_band(*values, rounds, k))

    active = items.where("active")
    dealt = active.repartitionByRange(group, F.desc("rating"), "id").sortWithinPartitions(group, F.desc("rating"), "id")
    return dealt.mapInPandas(play_sorted, items.schema).unionByName(items.where("not active"))


def play(ratings: DataFrame, pairs: DataFrame, scores: DataFrame, group: str, k: float = K_FACTOR) -> DataFrame:
    """One round of Elo updates: every paired item gains ``k (S - E)``."""
    ra = ratings.select(group, F.col("id").alias("a"), F.col("rating").alias("ra"))
    rb = ratings.select(group, F.col("id").alias("b"), F.col("rating").alias("rb"))
    sa = scores.select(group, F.col("id").alias("a"), F.col("score").alias("sa"))
    sb = scores.select(group, F.col("id").alias("b"), F.col("score").alias("sb"))
    games = pairs.join(ra, [group, "a"]).join(rb, [group, "b"]).join(sa, [group, "a"]).join(sb, [group, "b"])
    a_wins = (F.col("sa") > F.col("sb")) | ((F.col("sa") == F.col("sb")) & (F.col("a") < F.col("b")))
    expected_a = 1.0 / (1.0 + F.pow(F.lit(10.0), (F.col("rb") - F.col("ra")) / 400.0))
    delta = k * (F.when(a_wins, 1.0).otherwise(0.0) - expected_a)
    moves = games.select(group, F.col("a").alias("id"), delta.alias("_d")).unionByName(
        games.select(group, F.col("b").alias("id"), (-delta).alias("_d"))
    )
    return ratings.join(moves, [group, "id"], "left").select(
        group, "id", (F.col("rating") + F.coalesce(F.col("_d"), F.lit(0.0))).alias("rating"), "active"
    )


def cut(ratings: DataFrame, group: str, share: float) -> DataFrame:
    """Retire the lowest-rated ``share`` of each group's active items."""
    limits = ratings.filter("active").groupBy(group).agg(
        F.percentile_approx("rating", share, 10000).alias("_limit")
    )
    return ratings.join(F.broadcast(limits), group, "left").select(
        *(c for c in ratings.columns if c != "active"), (F.col("active") & (F.col("rating") >= F.coalesce(F.col("_limit"), F.lit(float("-inf"))))).alias("active")
    )


def elo_rank(
    scores: DataFrame,
    group: str = "class_id",
    seed: int = 7,
    random_rounds: int = 4,
    banded_rounds: int = 100,
    cut_rounds: int = 20,
    cut_share: float = 0.1,
) -> DataFrame:
    """Elo ratings and ranks of items per group.

    ``scores`` has ``group, id, score`` (the comparator's output of each item
    for the group).  All items play ``random_rounds`` random rounds; then the
    top half of each group plays ``banded_rounds`` rounds against rating
    neighbours, losing its lowest ``cut_share`` after each of the first
    ``cut_rounds`` of them.
    """
    # the comparator's scores are read in every round, so they are materialised once
    scores = materialize(scores.select(group, "id", "score"), "elo-scores")
    items = scores.select(group, "id")
    ratings = materialize(
        items.select(group, "id", F.lit(START_RATING).alias("rating"), F.lit(True).alias("active")), "elo-ratings"
    )
    for r in range(random_rounds):
        ratings = materialize(play(ratings, random_pairs(items, group, seed, r), scores, group), "elo-ratings")
    ratings = materialize(cut(ratings, group, 0.5), "elo-ratings")
    ratings = materialize(ratings.join(scores, [group, "id"]).select(group, "id", "score", "rating", "active"), "elo-ratings")
    first = 0
    while first < banded_rounds:
        cutting = first < cut_rounds
        last = first + 1 if cutting else min(first + ROUNDS_AT_ONCE, banded_rounds)
        ratings = materialize(play_bands(ratings, group, range(first, last)), "elo-ratings")
        if cutting:
            ratings = materialize(cut(ratings, group, cut_share), "elo-ratings")
        first = last
    ranked = dense_positions(ratings.select(group, "id", (-F.col("rating")).alias("_nr")), [group, "_nr", "id"], "_p")
    first = ranked.groupBy(group).agg(F.min("_p").alias("_p0"))
    return ranked.join(first, group).join(ratings, [group, "id"]).select(
        group, "id", "rating", (F.col("_p") - F.col("_p0") + 1).cast("long").alias("rank"), "active"
    )


# an item counts as a good example of a class above this best IoU, a bad one below
DECIDED_IOU = 0.5


def pairwise_accuracy(labels: DataFrame, scores: DataFrame, group: str = "class_id", seed: int = 7, rounds: int = 4) -> DataFrame:
    """Comparator accuracy on decided pairs per group.

    ``labels`` has ``group, id, iou`` (each item's best IoU for the group);
    ``scores`` has ``group, id, score``.  Items are paired at random in
    ``rounds`` rounds of disjoint pairs; a pair is decided when one item's
    IoU is above 0.5 and the other's is not, and the comparator is right when
    the item it prefers is the one above.
    """
    items = labels.select(group, "id")
    games = None
    for r in range(rounds):
        p = random_pairs(items, group, seed, r)
        games = p if games is None else games.unionByName(p)
    la = labels.select(group, F.col("id").alias("a"), F.col("iou").alias("ia"))
    lb = labels.select(group, F.col("id").alias("b"), F.col("iou").alias("ib"))
    sa = scores.select(group, F.col("id").alias("a"), F.col("score").alias("sa"))
    sb = scores.select(group, F.col("id").alias("b"), F.col("score").alias("sb"))
    judged = games.join(la, [group, "a"]).join(lb, [group, "b"]).join(sa, [group, "a"]).join(sb, [group, "b"])
    decided = judged.filter((F.col("ia") > DECIDED_IOU) != (F.col("ib") > DECIDED_IOU))
    a_better = F.col("ia") > DECIDED_IOU
    a_preferred = (F.col("sa") > F.col("sb")) | ((F.col("sa") == F.col("sb")) & (F.col("a") < F.col("b")))
    return decided.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_decided"),
        F.avg((a_better == a_preferred).cast("double")).alias("accuracy"),
    )
