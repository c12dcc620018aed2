import re
from collections import Counter
from itertools import permutations

import pytest

from roadlens.llm.filter_audit import audit_filter_orders, later_copies
from pyspark.sql import functions as F

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed(text):
    words = [word for word in re.split("[\x20\x09-\x0D]+", text) if word]
    tests = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text) is not None,
    }
    return {name for name, fails in tests.items() if fails}


def by_walking_through(docs, labels):
    """Counts made by sending every document through every order."""
    counts, shapley = {}, Counter()
    for doc_id, text, part in docs:
        fails = failed(text or "")
        if any(other == (text or "") and i < doc_id for i, other in ((i, t or "") for i, t, _ in docs) if None not in (i, doc_id)):
            fails.add("E")
        quality, toxic = labels.get(doc_id, (None, None))
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                own = counts.setdefault((part or "", order, step), Counter())
                earlier = fails & set(order[: step - 1])
                removed = name in fails and not earlier
                own["kept"] += not fails & set(order[:step])
                own["removed"] += removed
                own["redundant"] += name in fails and bool(earlier)
                own["unique_fails"] += fails == {name}
                own["good_lost"] += removed and quality == 1
                own["toxic_lost"] += removed and toxic == 1
                shapley[part or "", name] += removed
    for (part, order, step), own in counts.items():
        own["shapley"] = shapley[part, order[step - 1]]
    return {key: [own[name] for name in COUNTS] for key, own in counts.items()}


@pytest.mark.parametrize("docs", ["odd_docs", "clashing_docs", "stored_docs"])
def test_equals_walking_through_every_order(docs, request, spark):
    docs = request.getfixturevalue(docs)
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("l"), F.col("doc_id") % 3)))
    # a made-up row without an id
    docs = docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 60, 3)}
    table = spark.createDataFrame([(i, *pair) for i, pair in labels.items()], "doc_id long, quality int, toxic int")
    rows = [tuple(row) for row in docs.select("doc_id", "text", "lang").collect()]
    got = {
        (row.part, row.filter_order, row.step): [row[name] for name in COUNTS]
        for row in audit_filter_orders(docs, table).collect()
    }
    assert got == by_walking_through(rows, labels)


def test_large_groups_are_dealt_over_tasks(spark):
    rows = [(i, "", i % 7, ["copy", "other", f"own {i}"][min(i % 7, 2)]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, part string, text_hash long, text string")
    # all texts of a remainder share a hash, as if hashes had met by chance
    found = later_copies(docs, docs.drop("text"), largest_group=5)
    assert sorted(row.doc_id for row in found.collect()) == [i for i in range(200) if i % 7 < 2 and i > 6]


def test_no_documents(no_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filter_orders(no_docs.withColumn("lang", F.lit("en")), labels).count() == 0
