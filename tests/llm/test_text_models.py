"""Fitted text models and fingerprints: held-out accuracy, odd rows and laws."""

import zlib

import numpy as np
import pytest

from roadlens.llm import fingerprints, quality, toxicity
from roadlens.llm.features import is_held_out


@pytest.fixture(scope="session")
def rated(spark):
    """Made-up documents: some hold an invented insult, some are shouted junk."""
    rng = np.random.RandomState(11)
    syllables = ["ka", "lo", "mi", "ren", "tas", "ul", "po", "ver"]
    insults = ["grumblax", "zwickel", "fupdrek"]
    docs, labels = [], []
    for doc_id in range(900):
        words = ["".join(rng.choice(syllables, rng.randint(1, 4))) for _ in range(rng.randint(20, 90))]
        kind = rng.randint(3)
        if kind == 1:
            for _ in range(3):
                words.insert(rng.randint(len(words)), str(rng.choice(insults)))
        text = " ".join(words) + "."
        docs.append((doc_id, text.upper().replace(" ", "!! ") if kind == 0 else text))
        labels.append((doc_id, int(kind == 1), kind))
    labels += [(5000, 1, 0), (3, None, None)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string").cache(),
        spark.createDataFrame(labels, "doc_id long, toxic int, grade int").cache(),
    )


def test_held_out_fold(spark):
    rows = spark.range(500).withColumnRenamed("id", "doc_id").select("doc_id", is_held_out().alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)


def test_toxicity_on_held_out_documents(rated):
    docs, labels = rated
    rows = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    assert len(rows) > 150
    right = np.mean([r.predicted == r.toxic for r in rows])
    assert right > 0.97, right
    assert all(0 <= r.score <= 1 for r in rows)


def test_inserted_characters_stay_close(rated):
    docs, labels = rated
    rows = docs.join(labels, "doc_id").where("toxic is not null").collect()
    toxic = np.array([r.toxic == 1 for r in rows])
    model = toxicity.fit_toxicity([r.text.encode() for r in rows], toxic, np.ones(len(rows)))
    plain, gapped, clean = toxicity.strongest_windows([b"a zwickel ka", b"a zwic-kel ka", b"karen milo ka"], model.weights)[0]
    assert plain > gapped > clean
    assert model.score(np.array([gapped]))[0] > 0.3


def test_letters_that_stand_apart(rated):
    docs, labels = rated
    # made-up insults, spelled in ways that a word list would miss
    hidden = ["ka lo z w i c k e l mi", "Z-W-I-C-K-E-L ren", "tas g. r. u. m. b. l. a. x po"]
    harmless = ["ka lo m i l o r e n mi", "a b c", "vitamin b 6 k a", ""]
    spark = docs.sparkSession
    more = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(hidden + harmless)], docs.schema)
    rows = toxicity.score_toxicity(docs.unionAll(more), labels).where("doc_id >= 10000").orderBy("doc_id").collect()
    assert [r.predicted for r in rows] == [1] * len(hidden) + [0] * len(harmless)
    assert toxicity.close_up(b"so i d i o t, a b") == b"so idiot    , a b"


def test_grades_on_held_out_documents(rated):
    docs, labels = rated
    rows = (
        quality.grade_documents(docs, labels).join(labels, "doc_id")
        .where(is_held_out()).where("grade is not null").collect()
    )
    mean = [np.mean([r.expected_grade for r in rows if r.grade == g]) for g in range(3)]
    assert mean[0] < mean[1] < mean[2]
    assert np.mean([r["keep"] == (r.grade > 0) for r in rows]) > 0.97


@pytest.mark.parametrize("fixture", ["odd_docs", "no_docs", "clashing_docs"])
def test_models_take_odd_rows(request, rated, fixture):
    docs, (_, labels) = request.getfixturevalue(fixture), rated
    n = docs.count()
    scores = toxicity.score_toxicity(docs, labels).collect()
    grades = quality.grade_documents(docs, labels.where("false")).collect()
    assert len(scores) == len(grades) == n
    assert all(0 <= r.score <= 1 for r in scores) and all(0 <= r.expected_grade <= 2 for r in grades)


def test_fingerprints(spark, stored_docs):
    rows = [r.text.encode() for r in stored_docs.where("length(text) > 600").collect()]
    lexicon = fingerprints.band_lexicon(stored_docs, most=0.3)
    marks = [fingerprints.fingerprint(text, lexicon) for text in rows]
    edited = [fingerprints.fingerprint(a[: 2 * len(a) // 3] + b[: len(a) // 3], lexicon) for a, b in zip(rows, rows[1:])]
    near = [fingerprints.likeness(a, b) for a, b in zip(marks, edited)]
    far = [fingerprints.likeness(a, b) for a, b in zip(marks, marks[1:])]
    assert all(fingerprints.likeness(mark, mark) == 1 for mark in marks)
    assert np.mean(np.array(near) > np.array(far)) > 0.9


def test_fingerprints_of_texts_of_different_length():
    """Likeness is about the share of common words, for a text and a longer one that holds it."""
    rng = np.random.RandomState(9)
    lexicon = np.zeros(fingerprints.BUCKETS, np.uint8)
    for n, share in ((100, 1), (130, 0.77), (200, 0.5), (420, 0.24), (1600, 0.06)):
        found = []
        for _ in range(100):
            words = [f"w{i}" for i in rng.choice(100_000, n, replace=False)]
            marks = [fingerprints.fingerprint(" ".join(part).encode(), lexicon) for part in (words, words[:100])]
            found.append(fingerprints.likeness(*marks))
        assert abs(np.mean(found) - share) < 0.1


def test_fingerprints_in_a_large_group_of_copies(spark):
    """A third of the documents are copies of one text, another third are near copies (made up)."""
    rng = np.random.RandomState(4)
    text = lambda n: [f"w{int(i)}" for i in 3000 * rng.rand(n) ** 2]
    copy, near = [f"c{i}" for i in range(150)], [f"n{i}" for i in range(150)]
    edits = []
    for _ in range(200):
        words = list(near)
        for place in rng.choice(150, 6, replace=False):
            words[place] = f"w{rng.randint(3000)}"
        edits.append(" ".join(words))
    others = [" ".join(text(150)) for _ in range(200)]
    rows = [(t,) for t in [" ".join(copy)] * 200 + edits + others]
    lexicon = fingerprints.band_lexicon(spark.createDataFrame(rows, "text string"))
    mark = lambda t: fingerprints.fingerprint(t.encode(), lexicon)

    def edited(text, other):
        """Likeness after a third of the words, any of them, made way for another text's."""
        words = text.split()
        kept = [words[i] for i in rng.permutation(len(words))[len(words) // 3 :]]
        return fingerprints.likeness(mark(text), mark(" ".join(kept + other.split()[: len(words) // 3])))

    of_copy = np.mean([edited(" ".join(copy), t) for t in others])
    assert of_copy > 0.1 and of_copy > 0.7 * np.mean([edited(a, b) for a, b in zip(others, others[1:])])
    assert np.mean([fingerprints.likeness(mark(a), mark(b)) for a, b in zip(edits, edits[1:])]) > 0.5
    assert np.mean([fingerprints.likeness(mark(a), mark(b)) for a, b in zip(others, others[1:])]) < 0.1


def test_packed_word_sets():
    rng = np.random.RandomState(1)
    for n in (0, 1, 2, 30, 5000):
        buckets = np.unique(rng.randint(0, fingerprints.BUCKETS, n))
        assert (fingerprints._unpacked(fingerprints._packed(buckets)) == buckets).all()
    ends = np.array([0, 65534, 65535, 2 * 65535, fingerprints.BUCKETS - 1])
    assert (fingerprints._unpacked(fingerprints._packed(ends)) == ends).all()


def test_fingerprints_of_odd_rows(odd_docs, no_docs):
    lexicon = fingerprints.band_lexicon(odd_docs)
    both = odd_docs.selectExpr("doc_id", "text", "upper(text) as capitals")
    marked = fingerprints.add_fingerprints(
        both, lexicon, [("text", "mark"), ("capitals", "capitals_mark")], [("mark", "capitals_mark", "alike")]
    ).collect()
    assert len(marked) == odd_docs.count()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    by_text = {}
    for r in marked:
        assert by_text.setdefault(texts[r.doc_id], r.mark) == r.mark
        assert r.mark == fingerprints.fingerprint(texts[r.doc_id].encode(), lexicon)
        assert r.alike == fingerprints.likeness(r.mark, r.capitals_mark)
    empty = fingerprints.band_lexicon(no_docs)
    assert fingerprints.add_fingerprints(no_docs, empty, [("text", "mark")]).count() == 0
