from pyspark.sql import Row
from pyspark.sql import functions as F

from roadlens.operators import ranking as R
from roadlens.plans import ranking_jobs as J


def test_elo_worked_case(spark):
    scores = spark.createDataFrame([Row(class_id=0, id=1, score=0.9), Row(class_id=0, id=2, score=0.1)])
    pairs = spark.createDataFrame([Row(class_id=0, a=1, b=2)])
    ratings = scores.select("class_id", "id", F.lit(1500.0).alias("rating"), F.lit(True).alias("active"))
    got = {r.id: r.rating for r in R.play(ratings, pairs, scores, "class_id").collect()}
    assert got == {1: 1516.0, 2: 1484.0}


def test_random_pairs_are_disjoint(spark):
    items = spark.range(1001).select(F.lit(3).alias("class_id"), "id")
    pairs = R.random_pairs(items, "class_id", 5, 0).collect()
    seen = [x for p in pairs for x in (p.a, p.b)]
    assert len(seen) == len(set(seen))
    assert len(pairs) > 300


def test_bands_play_like_one_list(spark):
    """A band's rounds equal rounds played pair by pair in plain Python (made-up scores)."""
    items = {i: [((i * 37) % 101) / 101, 1500.0 + i % 7] for i in range(41)}
    rows = [(c, i, *values, i < 35) for c in (1, 2) for i, values in items.items()]
    table = spark.createDataFrame(rows, "class_id int, id long, score double, rating double, active boolean")
    got = {(r.class_id, r.id): r.rating for r in R.play_bands(table.coalesce(1), "class_id", range(3)).collect()}
    for round_no in range(3):
        order = sorted((i for i in items if i < 35), key=lambda i: (-items[i][1], i))[round_no % 2 :]
        for a, b in zip(order[::2], order[1::2]):
            expected = 1 / (1 + 10 ** ((items[b][1] - items[a][1]) / 400))
            gain = 32 * ((items[a][0] > items[b][0]) - expected)
            items[a][1] += gain
            items[b][1] -= gain
    assert len(got) == 82
    assert all(abs(got[c, i] - items[i][1]) < 1e-9 for c in (1, 2) for i in items)


def test_elo_ranks_follow_comparator(spark, root):
    scores = J.class_scores_of_labelled(spark, root)
    out = R.elo_rank(scores, "class_id", random_rounds=4, banded_rounds=4, cut_rounds=2).collect()
    by_class = {}
    for r in out:
        by_class.setdefault(r.class_id, []).append(r)
    total = scores.groupBy("class_id").count().collect()
    for t in total:
        rows = by_class[t.class_id]
        assert sorted(r.rank for r in rows) == list(range(1, t["count"] + 1))
        assert abs(sum(r.rating for r in rows) - 1500.0 * len(rows)) < 1e-6


def test_pairwise_accuracy_brute_force(spark):
    labels = spark.createDataFrame(
        [Row(class_id=0, id=i, iou=v) for i, v in enumerate([0.9, 0.1, 0.8, 0.2, 0.7, 0.3, 0.6, 0.4])]
    )
    # a comparator that always prefers the better item
    scores = labels.select("class_id", "id", F.col("iou").alias("score"))
    out = R.pairwise_accuracy(labels, scores, rounds=3).collect()
    assert all(r.accuracy == 1.0 for r in out)
    flipped = labels.select("class_id", "id", (-F.col("iou")).alias("score"))
    assert all(r.accuracy == 0.0 for r in R.pairwise_accuracy(labels, flipped, rounds=3).collect())


def test_pairwise_accuracy_job(spark, root):
    for r in J.pairwise_accuracy(spark, root).collect():
        assert 0.0 <= r.accuracy <= 1.0 and r.n_decided > 0
