"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

from collections import Counter

import corpus_pipeline
from roadlens.sources.tables import load

SCHEMA = "doc_id long, text string"


def kept(stage, spark, docs, root):
    return Counter((r.doc_id, r.text) for r in stage(spark, docs, root).collect())


def test_only_contaminated_rows_are_dropped(spark, small_root):
    passage = load(spark, small_root, "benchmark").where("length(text) > 100").first()["text"]
    clean = [(None, "a clean text"), (None, "another one"), (7, "a third text")]
    docs = spark.createDataFrame([*clean, (None, passage), (7, passage)], SCHEMA)
    assert kept(corpus_pipeline.drop_contaminated, spark, docs, small_root) == Counter(clean)


def test_only_toxic_rows_are_dropped(spark, stored_docs, small_root):
    plain = corpus_pipeline.drop_toxic(spark, stored_docs, small_root).collect()
    texts = {r.text for r in plain}
    toxic = next(r.text for r in stored_docs.collect() if r.text and r.text not in texts)
    clean = [(None, plain[0].text), (-7, plain[1].text)]
    docs = stored_docs.unionAll(spark.createDataFrame([*clean, (None, toxic), (-7, toxic)], SCHEMA))
    found = kept(corpus_pipeline.drop_toxic, spark, docs, small_root)
    assert {row for row in found if row[0] in (None, -7)} == set(clean)


def test_near_copies_with_one_id_or_none_stay_once(spark, small_root):
    """Made-up texts; each pair differs in its last word."""
    text = lambda letter, end: " ".join(f"{letter}{i}" for i in range(60)) + end
    rows = [(None, text("a", " x")), (None, text("a", " y")), (5, text("b", " x")), (5, text("b", " y"))]
    rows += [(None, text("c", "")), (9, text("c", " z")), (3, text("d", "")), (3, text("d", "")), (None, None)]
    found = kept(corpus_pipeline.drop_near_duplicates, spark, spark.createDataFrame(rows, SCHEMA), small_root)
    assert Counter((doc_id, (text or "-")[0]) for doc_id, text in found.elements()) == Counter(
        [(None, "a"), (5, "b"), (9, "c"), (3, "d"), (None, "-")]
    )
