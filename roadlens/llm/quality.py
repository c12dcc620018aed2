"""Quality grades of documents by ordinal regression on hashed text.

One weight per hashed group of four bytes gives a document a single value;
ordered thresholds cut that value into grades (a cumulative logistic model).
All grades share the weights, so a rarely given grade learns from the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadlens.llm.features import labelled_sample
from roadlens.llm.text_io import as_bytes, groups, id_and_text

BUCKETS = 1 << 18


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; one fewer than grades

    def at_least(self, values: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... in columns."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - values[:, None], -50, 50)))


def _hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all four-byte groups of the texts in a row, and where each text begins."""
    joined = np.frombuffer(b"".join(text + b"\n\n\n\n" for text in texts), np.uint8)
    groups_of_four = joined[:-3].astype(np.uint32)
    for place in (1, 2, 3):
        groups_of_four |= joined[place : len(joined) - 3 + place].astype(np.uint32) << np.uint32(8 * place)
    groups_of_four *= np.uint32(2654435769)
    groups_of_four >>= np.uint32(32 - 18)
    sizes = np.array([len(text) + 4 for text in texts])
    return groups_of_four, np.cumsum(sizes) - sizes


def text_values(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Sum of each text's weights over the square root of its length."""
    if not texts:
        return np.zeros(0)
    buckets, starts = _hashed(texts)
    sizes = np.array([len(text) + 4 for text in texts])
    return np.add.reduceat(weights[buckets], starts, dtype=np.float64) / np.sqrt(sizes)


def fit_grades(
    texts: list[bytes],
    grades: np.ndarray,
    weights: np.ndarray,
    n_grades: int,
    steps: int = 120,
    decay: float = 1e-6,
) -> GradeModel:
    """Most likely weights and thresholds, by Adam over all examples at once.

    Without examples every text gets the value 0 and even thresholds.
    """
    gaps = np.zeros(n_grades - 2)
    model = GradeModel(np.zeros(BUCKETS), np.arange(n_grades - 1) - (n_grades - 2) / 2)
    if not texts:
        return model
    rows, columns, values = [], [], []
    for row, text in enumerate(texts):
        buckets, n = np.unique(_hashed([text])[0], return_counts=True)
        rows.append(np.full(len(buckets), row, np.int32))
        columns.append(buckets.astype(np.int32))
        values.append((n / np.sqrt(len(text) + 4)).astype(np.float32))
    starts = np.cumsum([0] + [len(r) for r in rows[:-1]])
    rows, columns, values = map(np.concatenate, (rows, columns, values))
    share = weights / weights.sum()
    # weights, lowest threshold, logs of the gaps between thresholds
    state = np.concatenate([np.zeros(BUCKETS), model.thresholds[:1], gaps])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        w, lowest, gaps = state[:BUCKETS], state[BUCKETS], state[BUCKETS + 1 :]
        cuts = lowest + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        value = np.add.reduceat(values * w[columns], starts)
        below = 1 / (1 + np.exp(np.clip(value[:, None] - cuts[None, :], -50, 50)))
        below = np.hstack([np.zeros((len(value), 1)), below, np.ones((len(value), 1))])
        upper, lower = (
            below[np.arange(len(value)), grades + 1], below[np.arange(len(value)), grades]
        )
        chance = np.maximum(upper - lower, 1e-12)
        by_value = -share * (upper + lower - 1)
        by_cut = np.zeros(n_grades + 1)
        np.add.at(by_cut, grades + 1, -share * upper * (1 - upper) / chance)
        np.add.at(by_cut, grades, share * lower * (1 - lower) / chance)
        by_cut = by_cut[1:-1]
        slope = np.concatenate([
            np.bincount(columns, values * by_value[rows], BUCKETS) + decay * w,
            [by_cut.sum()],
            np.exp(gaps) * np.cumsum(by_cut[::-1])[::-1][1:],
        ])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        rate = 0.05 * min(1.0, 2 * (1 - step / (steps + 1)))
        state = state - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    cuts = state[BUCKETS] + np.concatenate([[0.0], np.cumsum(np.exp(state[BUCKETS + 1 :]))])
    return GradeModel(state[:BUCKETS].astype(np.float32), cuts)


def grade_documents(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int = 3,
    keep_from: int = 1,
    per_grade: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, expected_grade, tail_probability, keep) of every whole text.

    ``ratings`` has doc_id and grade (0 to ``n_grades`` - 1).  The model is
    fitted on at most about ``per_grade`` rated documents of each grade that
    are not held out.  tail_probability is the chance of grade ``keep_from``
    or better, and keep says whether it is at least one half.  Null texts
    count as empty; documents without a rating are graded like all others.
    """
    source = id_and_text(docs, id_col, text_col)
    sample = labelled_sample(source, ratings, "grade", per_grade).toPandas()
    model = fit_grades(
        [(text or "").encode("utf-8", "replace") for text in sample["text"]],
        sample["label"].to_numpy(np.int64),
        sample["weight"].to_numpy(np.float64),
        n_grades,
    )

    def grade(batches):
        for batch in batches:
            values = [text_values(t, model.weights) for t in groups(as_bytes(batch.column(1)), 1 << 22)]
            tails = model.at_least(np.concatenate(values or [np.zeros(0)]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(tails.sum(axis=1)),
                    pa.array(tails[:, keep_from - 1]),
                    pa.array(tails[:, keep_from - 1] >= 0.5),
                ],
                schema.names,
            )

    schema = T.StructType([
        source.schema["doc_id"],
        T.StructField("expected_grade", T.DoubleType()),
        T.StructField("tail_probability", T.DoubleType()),
        T.StructField("keep", T.BooleanType()),
    ])
    return source.mapInArrow(grade, schema)
