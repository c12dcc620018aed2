"""K-means of 2-D points, one clustering per group (per video), all groups at once.

MLlib's KMeans fits one model per DataFrame; fitting per video would mean a
driver loop over videos, and a busy video's points are not bounded.  Here
the Lloyd iterations are joins and aggregations keyed by group, so every
video is clustered in the same distributed job:

* points are collapsed to distinct (x, y) with a multiplicity;
* seeding is k-means++ with reproducible hash-derived draws, run ``n_init``
  times in parallel (a ``run`` key);
* each iteration assigns points to the nearest centre (ties to the smaller
  centre id) and moves centres to the weighted mean of their members;
* after every iteration the centres are written to a table under the
  checkpoint folder and the number of moved centres is counted; the loop
  ends when nothing moves;
* per group, the run with the smallest total squared distance wins.

Only the centres (k per group and run) are carried between iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.running import uniform01
from roadlens.session import checkpoint_root, materialize


# centres that move less than this (relative) count as settled; sums of the
# same members can differ in the last bits between iterations
MOVE_TOLERANCE = 1e-9


def _d2(px, py, cx, cy):
    return (px - cx) * (px - cx) + (py - cy) * (py - cy)


def _nearest(points: DataFrame, centres: DataFrame, keys: list[str]) -> DataFrame:
    """Each point with its nearest centre id and squared distance."""
    joined = points.join(centres, [*keys, "run"])
    d2 = _d2(F.col("x"), F.col("y"), F.col("cx"), F.col("cy"))
    return joined.groupBy(*keys, "run", "x", "y", "w").agg(
        F.min(F.struct(d2.alias("d2"), F.col("cid"))).alias("best")
    ).select(*keys, "run", "x", "y", "w", F.col("best.cid").alias("cid"), F.col("best.d2").alias("d2"))


def _seed(points: DataFrame, keys: list[str], k: int, seed: int, n_init: int) -> DataFrame:
    """k-means++ seeding with D^2-weighted draws (Efraimidis-Spirakis keys)."""
    runs = points.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(n_init - 1))))
    u0 = uniform01(seed, F.lit(0), F.col("run"), *[F.col(c) for c in keys], F.col("x"), F.col("y"))
    first = runs.withColumn("_key", F.log(u0 + F.lit(1e-300)) / F.col("w"))
    centres = (
        first.groupBy(*keys, "run")
        .agg(F.max_by(F.struct("x", "y"), F.col("_key")).alias("c"))
        .select(*keys, "run", F.lit(0).alias("cid"), F.col("c.x").alias("cx"), F.col("c.y").alias("cy"))
    )
    for j in range(1, k):
        near = _nearest(runs, centres, keys).filter(F.col("d2") > 0)
        u = uniform01(seed, F.lit(j), F.col("run"), *[F.col(c) for c in keys], F.col("x"), F.col("y"))
        weighted = near.withColumn("_key", F.log(u + F.lit(1e-300)) / (F.col("w") * F.col("d2")))
        nxt = (
            weighted.groupBy(*keys, "run")
            .agg(F.max_by(F.struct("x", "y"), F.col("_key")).alias("c"))
            .select(*keys, "run", F.lit(j).alias("cid"), F.col("c.x").alias("cx"), F.col("c.y").alias("cy"))
        )
        # each round's centres are materialised so later rounds do not re-derive them
        centres = materialize(centres.unionByName(nxt), "kmeans-seeds")
    return runs, centres


def _step(runs: DataFrame, centres: DataFrame, keys: list[str]) -> DataFrame:
    near = _nearest(runs, centres, keys)
    return near.groupBy(*keys, "run", "cid").agg(
        (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("cx"),
        (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("cy"),
    )


def kmeans_by_group(
    points: DataFrame,
    keys: list[str],
    k: int = 4,
    seed: int = 1,
    n_init: int = 10,
    check_every: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Cluster ``x, y`` of ``points`` per ``keys``.

    Returns ``(assigned, centres)``: the input rows with ``prediction``,
    ``centre_x``, ``centre_y``, and one row per group and cluster with
    ``prediction, centre_x, centre_y``.  Clusters are numbered 0.. per group
    in order of their centre (x, then y).  Groups with fewer distinct points
    than ``k`` get one cluster per distinct point.  Rows without both
    coordinates take no part in the fit and come back with null cluster
    columns.  Steps go on until no centre moves.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    placed = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    distinct = placed.groupBy(*keys, "x", "y").agg(F.count(F.lit(1)).cast("double").alias("w"))
    distinct = materialize(distinct, "kmeans-points")
    runs, centres = _seed(distinct, keys, k, seed, n_init)
    while True:
        moved = centres
        for _ in range(check_every):
            moved = _step(runs, moved, keys)
        moved = materialize(moved, "kmeans-centres")
        changed = (
            moved.alias("n")
            .join(centres.alias("o"), [*keys, "run", "cid"], "full_outer")
            .filter(
                F.col("n.cx").isNull()
                | F.col("o.cx").isNull()
                | (F.abs(F.col("n.cx") - F.col("o.cx")) > MOVE_TOLERANCE * (1 + F.abs(F.col("o.cx"))))
                | (F.abs(F.col("n.cy") - F.col("o.cy")) > MOVE_TOLERANCE * (1 + F.abs(F.col("o.cy"))))
            )
            .limit(1)
            .count()
        )
        centres = moved
        if changed == 0:
            break

    near = _nearest(runs, centres, keys)
    cost = near.groupBy(*keys, "run").agg(F.sum(F.col("w") * F.col("d2")).alias("_sse"))
    best_run = cost.groupBy(*keys).agg(F.min(F.struct("_sse", "run")).alias("b")).select(
        *keys, F.col("b.run").alias("run")
    )
    chosen = centres.join(best_run, [*keys, "run"])
    numbered = chosen.select(
        *keys,
        "cid",
        "cx",
        "cy",
        F.dense_rank().over(Window.partitionBy(*keys).orderBy("cx", "cy", "cid")).alias("_rank"),
    )
    final_centres = numbered.select(
        *keys,
        (F.col("_rank") - 1).cast("int").alias("prediction"),
        F.col("cx").alias("centre_x"),
        F.col("cy").alias("centre_y"),
        "cid",
    )
    point_cluster = near.join(best_run, [*keys, "run"]).select(*keys, "x", "y", "cid")
    assigned = (
        points.join(point_cluster, [*keys, "x", "y"], "left")
        .join(final_centres, [*keys, "cid"], "left")
        .drop("cid")
    )
    return assigned, final_centres.drop("cid")


def cluster_summary(assigned: DataFrame, keys: list[str]) -> DataFrame:
    """Centre, member count and squared error of every cluster, and the
    group's total squared error."""
    d2 = _d2(F.col("x"), F.col("y"), F.col("centre_x"), F.col("centre_y"))
    per = assigned.filter(F.col("prediction").isNotNull()).groupBy(*keys, "prediction").agg(
        F.avg("x").alias("centre_x"),
        F.avg("y").alias("centre_y"),
        F.count(F.lit(1)).alias("n_points"),
        F.sum(d2).alias("sse"),
    )
    return per.withColumn("video_sse", F.sum("sse").over(Window.partitionBy(*keys)))
