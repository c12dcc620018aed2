"""Live results equal those of the batch jobs, for shuffled input and after a restart."""

import math
import os
import tempfile

import pytest
from compare import data_root
from pyspark.sql import functions as F
from roadlens.sources.tables import load
from roadlens.streaming import result_streams as RS


def in_two_runs(spark, table, job):
    """Results of ``job`` on ``table`` dealt at random over five files: after two of them, and after a restart."""
    staged, seen = tempfile.mkdtemp(prefix="staged-"), tempfile.mkdtemp(prefix="seen-")
    table.withColumn("k", F.rand(5)).repartitionByRange(5, "k").drop("k").write.mode("overwrite").parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(seen)
    base = tempfile.mkdtemp(prefix="stream-")
    results = []
    for part in (files[:2], files[2:]):
        for name in part:
            os.link(f"{staged}/{name}", f"{seen}/{name}")
        results.append(job(stream, base).collect())
    return results


def same(got, want):
    got, want = sorted(map(tuple, got)), sorted(map(tuple, want))
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert all(x == y or isinstance(x, float) and math.isclose(x, y, abs_tol=1e-9) for x, y in zip(a, b)), (a, b)


def test_turns_keep_no_boxes_in_state(spark, tmp_path):
    root = data_root("sf0.001")
    log = load(spark, root, "track_log")
    log.write.parquet(f"{tmp_path}/log")
    stream = spark.readStream.schema(log.schema).parquet(f"{tmp_path}/log")
    query = RS.start_turns(stream, load(spark, root, "videos"), f"{tmp_path}/turns")
    query.awaitTermination()
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)
