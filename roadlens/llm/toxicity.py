"""Toxicity of documents by a subsequence string kernel.

Two strings are alike if they share many subsequences of four letters; letters
may have others between them, at the price of ``DECAY`` each.  Insults that
are spelled with gaps or inserted characters thus stay close to the plain ones.
A support vector machine is fitted on sentences of labelled documents, mapped
by their kernel values with a few landmark strings (the Nyström method).  Its
decision is a weighted sum over subsequences, so scoring a text takes one
lookup for each subsequence and no landmarks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadlens.llm.features import is_held_out, labelled_sample
from roadlens.llm.text_io import as_bytes, groups, id_and_text

# Letters a-z of either case are 1-26, bytes of other letters 27-31, all else 0.
LETTERS = np.array([
    (b | 32) - 96 if 97 <= (b | 32) <= 122 and b < 128 else 27 + b % 5 if b > 127 else 0
    for b in range(256)
], np.uint32)
SPAN, DECAY = 7, 0.7
# Distances of the second, third and fourth letter from the first.
GAPS = list(combinations(range(1, SPAN), 3))
WINDOW = 10
GRAM = 5
STRETCH = 1 << 14
SENTENCE = re.compile(rb"[^.!?\n]+")
# three letters or more that all stand apart, by the same one or two characters that are no letters
SPACED = re.compile(rb"(?<![A-Za-z\x80-\xff])[A-Za-z]([^A-Za-z0-9\x80-\xff\n]{1,2})[A-Za-z](?:\1[A-Za-z])+(?![A-Za-z\x80-\xff])")
NO_LETTER = re.compile(rb"[^A-Za-z]+")


def close_up(text: bytes) -> bytes:
    """The text with words whose letters all stand apart ("i d i o t") written together.

    Blanks follow such a word, so all other characters keep their places.
    """
    return SPACED.sub(lambda found: NO_LETTER.sub(b"", found[0]).ljust(len(found[0])), text)


def _subsequences(letters: np.ndarray):
    """Codes of the four-letter subsequences that begin at each place, by gaps.

    ``letters`` runs along the last axis and needs ``SPAN`` zeros at its end.
    """
    n = letters.shape[-1] - SPAN
    first, second, third = letters << np.uint32(15), letters << np.uint32(10), letters << np.uint32(5)
    for a, b, c in GAPS:
        code = first[..., :n] | second[..., a : a + n]
        code |= third[..., b : b + n]
        code |= letters[..., c : c + n]
        yield np.float32(DECAY ** (c - 3)), code


NO_GAP_IN_CODE = np.ones(1 << 20, np.float32)
for _shift in (0, 5, 10, 15):
    NO_GAP_IN_CODE[(np.arange(1 << 20) >> _shift) & 31 == 0] = 0


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by subsequence code
    slope: float
    intercept: float

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * values + self.intercept, -30, 30)))


def strongest_windows(texts: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest decision value over all windows of each text, and its first byte."""
    if not texts:
        return np.zeros(0), np.zeros(0, np.int64)
    gap = bytes(SPAN + WINDOW)
    # a text's windows begin in the gap before it and never reach into the next text
    joined = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    values = np.zeros(len(joined), np.float32)
    for begin in range(0, len(joined) - SPAN, STRETCH):
        letters = LETTERS[joined[begin : begin + STRETCH + SPAN]]
        own = values[begin : begin + len(letters) - SPAN]
        for decay, code in _subsequences(letters):
            own += decay * weights[code]
    total = np.cumsum(values, dtype=np.float64)
    sizes = np.array([len(text) + len(gap) for text in texts])
    window = (total[WINDOW:] - total[:-WINDOW])[: sizes.sum()]
    starts = np.cumsum(sizes) - sizes
    best = np.maximum.reduceat(window, starts)
    hits = np.flatnonzero(window >= np.repeat(best, sizes))
    first = hits[np.searchsorted(hits, starts)]
    return best, np.maximum(first + 1 - starts - len(gap), 0)


def _worst_in(texts: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``strongest_windows`` of any number of texts, about a megabyte at a time."""
    parts = [strongest_windows(group, weights) for group in groups(texts, 1 << 20)]
    if not parts:
        return np.zeros(0), np.zeros(0, np.int64)
    best, first = map(np.concatenate, zip(*parts))
    return best, first


def _grams(text: bytes) -> np.ndarray:
    """Codes of the distinct runs of ``GRAM`` letters (or word ends) in a text."""
    letters = LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)].astype(np.int64)
    if len(letters) < GRAM:
        return np.zeros(0, np.uint32)
    code = np.zeros(len(letters) - GRAM + 1, np.int64)
    for place in range(GRAM):
        code = code << 5 | letters[place : place + len(code)]
    return np.unique(code.astype(np.uint32))


def choose_landmarks(texts: list[bytes], toxic: np.ndarray, n: int) -> np.ndarray:
    """Letter codes of the strings that mark toxic documents most, one per row."""
    found = [[], []]
    for text, label in zip(texts, toxic):
        found[int(label)].append(_grams(text))
    shares = []
    for grams, count in zip(found, (len(found[0]), len(found[1]))):
        codes, times = np.unique(np.concatenate(grams or [np.zeros(0, np.uint32)]), return_counts=True)
        shares.append((codes, times / max(1, count)))
    (clean, clean_share), (codes, share) = shares
    if not len(codes):
        return np.zeros((0, GRAM), np.uint32)
    at = np.minimum(np.searchsorted(clean, codes), max(0, len(clean) - 1))
    usual = np.where(clean[at] == codes, clean_share[at], 0) if len(clean) else np.zeros(len(codes))
    floor = 1 / (len(texts) + 1)
    contrast = share * np.log((share + floor) / (usual + floor))
    best = codes[np.argsort(-contrast, kind="stable")[:n]]
    return np.stack([best >> np.uint32(5 * (GRAM - 1 - i)) & np.uint32(31) for i in range(GRAM)], axis=1).astype(np.uint32)


def _feature_rows(letters: np.ndarray, slots: np.ndarray, size: int) -> np.ndarray:
    """Subsequence weights of each row of letters, for the codes that have a slot."""
    padded = np.pad(letters, ((0, 0), (0, SPAN)))
    out = np.zeros((len(letters), size + 1), np.float32)
    rows = np.arange(len(letters))[:, None]
    for decay, code in _subsequences(padded):
        np.add.at(out, (np.broadcast_to(rows, code.shape), slots[code]), decay)
    return out[:, :size]


def _fit_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(20):
        active = y * (x @ w) < 1
        held = x[active] * weight[active, None]
        new = np.linalg.solve(held.T @ x[active] + ridge * np.eye(len(w)), held.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_toxicity(
    texts: list[bytes], toxic: np.ndarray, weight: np.ndarray, landmarks: int = 300, rounds: int = 3
) -> ToxicityModel:
    """Fit on labelled documents; in each, the most telling sentences count.

    A toxic document is mostly harmless text, so each round takes from every
    document only the windows that the last round found worst.  Without
    documents of both labels every text gets the share of toxic ones.
    """
    base = float((weight * toxic).sum() / weight.sum()) if len(texts) else 0.0
    if not 0 < base < 1:
        base = min(max(base, 0.01), 0.99)
        return ToxicityModel(np.zeros(1 << 20, np.float32), 0.0, float(np.log(base / (1 - base))))
    texts = [close_up(text) for text in texts]
    marks = choose_landmarks(texts, toxic, landmarks)
    codes = [code.ravel() for _, code in _subsequences(np.pad(marks, ((0, 0), (0, SPAN))))]
    used = np.unique(np.concatenate(codes))
    used = used[NO_GAP_IN_CODE[used] > 0]
    slots = np.full(1 << 20, len(used), np.int32)
    slots[used] = np.arange(len(used))
    of_marks = _feature_rows(marks, slots, len(used)).astype(np.float64)
    values, vectors = np.linalg.eigh(of_marks @ of_marks.T)
    good = values > 1e-6 * values[-1]
    to_features = of_marks.T @ (vectors[:, good] / np.sqrt(values[good]))
    weights = np.zeros(1 << 20, np.float32)
    weights[used] = of_marks.sum(axis=0) / len(marks)

    sentences = [SENTENCE.findall(text) or [b""] for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in sentences])
    flat = [sentence for own in sentences for sentence in own]
    seen_x, seen_y, seen_weight = [], [], []
    for _ in range(rounds):
        best, first = _worst_in(flat, weights)
        # the worst sentence of every document, toxic or not
        order = np.lexsort((-best, owner))
        top = order[np.searchsorted(owner[order], np.arange(len(texts)))]
        windows = np.zeros((len(top), WINDOW + SPAN), np.uint32)
        for row, sentence in enumerate(top):
            part = flat[sentence][first[sentence] : first[sentence] + WINDOW + SPAN]
            windows[row, : len(part)] = LETTERS[np.frombuffer(part, np.uint8)]
        seen_x.append(_feature_rows(windows, slots, len(used)) @ to_features)
        seen_y.append(np.where(toxic, 1.0, -1.0))
        seen_weight.append(weight / weight.mean())
        machine = _fit_machine(*map(np.concatenate, (seen_x, seen_y, seen_weight)))
        weights = np.zeros(1 << 20, np.float32)
        weights[used] = to_features @ machine[:-1]
    best, _ = _worst_in(texts, weights)
    slope, intercept = _fit_logistic(best, toxic, weight / weight.sum())
    return ToxicityModel(weights, slope, intercept)


def _fit_logistic(value: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of P(label) by the value, by Newton steps."""
    x = np.stack([value, np.ones(len(value))], axis=1)
    state = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ state, -30, 30)))
        slope = x.T @ (weight * (chance - label)) + 1e-4 * state
        curve = (x * (weight * chance * (1 - chance))[:, None]).T @ x + 1e-4 * np.eye(2)
        state = state - np.linalg.solve(curve, slope)
    return float(max(state[0], 0.0)), float(state[1])


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    per_label: int = 1500,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    key_col: str | None = None,
) -> DataFrame:
    """(doc_id, held_out, score, predicted, worst_at) of every whole text.

    ``labels`` has doc_id and ``label_col`` (0 or 1).  The model is fitted on
    at most about ``per_label`` documents of each label that are not held out.
    score is the chance of label 1, predicted whether it reaches ``threshold``
    and worst_at the byte where the most telling window begins.  Null texts
    count as empty; empty texts are scored like texts without any insult.  Where
    ids are missing or repeated, ``key_col`` names a column to return as doc_id;
    labels are still found by ``id_col``.  An empty table gives an empty table.
    """
    source = id_and_text(docs, id_col, text_col)
    sample = labelled_sample(source, labels, label_col, per_label).toPandas()
    model = fit_toxicity(
        [(text or "").encode("utf-8", "replace") for text in sample["text"]],
        sample["label"].to_numpy(np.int64) > 0,
        sample["weight"].to_numpy(np.float64),
    )

    if key_col:
        source = id_and_text(docs, key_col, text_col)

    def score(batches):
        for batch in batches:
            best, first = _worst_in([close_up(text) for text in as_bytes(batch.column(1))], model.weights)
            scores = model.score(best)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(scores, pa.float64()),
                    pa.array((scores >= threshold).astype(np.int32)),
                    pa.array(first, pa.int64()),
                ],
                schema.names,
            )

    schema = T.StructType([
        source.schema["doc_id"],
        T.StructField("score", T.DoubleType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("worst_at", T.LongType()),
    ])
    return source.mapInArrow(score, schema).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "worst_at"
    )
