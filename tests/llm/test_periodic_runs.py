import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm.periodic_runs import find_runs, periodic_runs, strongest_run


def every_run(words):
    """Runs found by trying every period at every word."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= 2 * period:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_words(rng):
    """Passages of few or many different words, some of which repeat or hold repeats."""
    words = []
    for _ in range(rng.randint(0, 5)):
        passage = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 2, 5, 8, 13, 40, 90]))]
        if rng.random() < 0.3:
            passage = passage[:3] * rng.randint(2, 12) + passage[:4]
        words += passage * rng.randint(1, 8) + passage[: rng.randrange(len(passage))]
    return words[:900]


def test_equals_trying_every_period():
    rng = random.Random(5)
    n = 0
    for _ in range(150):
        texts = [made_up_words(rng) for _ in range(rng.randint(1, 3))]
        starts = np.cumsum([0] + [len(words) for words in texts])
        want = [
            (int(first) + start, length, period)
            for words, first in zip(texts, starts)
            for start, length, period in every_run(words)
        ]
        got = find_runs(np.array(sum(texts, []), np.int64), starts)
        assert [tuple(run) for run in got.tolist()] == want
        n += len(want)
    assert n > 1000


def test_texts_keep_one_period(spark):
    # made-up texts
    passage = [f"w{i}" for i in range(10)]
    texts = [
        " ".join(["start", *passage * 4, "w0", "end"]),
        "a\t" * 23,
        "a\n" * 24,
        None,
        "",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {
        row.doc_id: row
        for row in periodic_runs(rows).withColumn("best", strongest_run(F.col("runs"))).collect()
    }
    assert [tuple(run) for run in found[0].runs] == [(1, 41, 10)]
    assert found[0].collapsed == " ".join(["start", *passage, "end"])
    assert found[0].best == (1, 41, 10)
    assert found[1].runs == [] and found[1].best is None
    assert found[1].collapsed == " ".join("a" * 23)
    assert found[2].collapsed == "a"
    for i in (3, 4):
        assert (found[i].n_words, found[i].runs, found[i].collapsed) == (0, [], "")


@pytest.mark.parametrize("docs", ["odd_docs", "clashing_docs"])
def test_odd_documents(docs, request):
    docs = request.getfixturevalue(docs)
    found = periodic_runs(docs)
    assert found.columns == ["doc_id", "n_words", "runs", "collapsed"]
    want = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = (text or "").encode().split()
        runs = [run for run in every_run(words) if run[1] >= 24] if len(words) < 1000 else None
        want.append((doc_id, len(words), runs))
    rows = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs]) for r in found.collect()]
    for got, expected in zip(sorted(rows), sorted(want, key=lambda row: row[:2]), strict=True):
        assert got[:2] == expected[:2]
        if expected[2] is None:
            # the long text of the fixture repeats five words
            assert [(start, period) for start, _, period in got[2]] == [(0, 5)]
        else:
            assert got[2] == expected[2]


def test_no_documents(no_docs):
    assert periodic_runs(no_docs).count() == 0
