import os

import pytest

from roadlens.sources.tables import load


def _rows(spark, extra):
    # made-up rows: null and empty texts, repeats, ties, odd white space, long words and texts
    line = "Shared footer line of the whole site"
    base = " ".join(f"word{i}" for i in range(60))
    texts = [
        None, "", " ", "\n\n", "one", "one", "two words", f"{line}\nown text a", f" {line.upper()} \t\nown text b",
        base, base, base.upper(), base.replace("word30", "other"), base + " and a new end",
        "a  b   c\n \n d", "x" * 30_000, ("long text of many words " * 8_000).strip(), "ÀÉ ünï 你好 世界　z", "tail \x1c x \x85 y",
    ]
    texts += [f"{line}\nnumber {i} of many" for i in range(12)]
    rows = [(i * 3 + 1, text) for i, text in enumerate(texts)]
    rows += [rows[9], rows[0]]  # rows stored twice
    schema = "doc_id long, text string"
    if extra:
        rows = [(*row, "k", 5, None) for row in rows]
        schema += ", line_key string, n_lines int, class string"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small made-up documents with odd texts."""
    return _rows(spark, extra=False).cache()


@pytest.fixture(scope="session")
def clashing_docs(spark):
    """The same with columns whose names the operators use themselves."""
    return _rows(spark, extra=True).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def stored_docs(spark, small_root):
    return load(spark, small_root, "documents").select("doc_id", "text").cache()
