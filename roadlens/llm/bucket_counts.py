"""Approximate frequencies of very many values in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK = 1 << 12


def _narrowest(counts: np.ndarray) -> str:
    """The smallest type that holds all of ``counts``."""
    top = int(counts.max())
    return next(f"<u{size}" for size in (1, 2, 4, 8) if top < 1 << 8 * size)


def count_buckets(
    docs: DataFrame, buckets_of: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """How often each bucket from 0 to ``size`` - 1 occurs over all rows.

    ``buckets_of`` gives the buckets of a batch, repeats included.  Each task
    sums up its own rows; tasks' sums meet in chunks, so no task and not the
    driver ever holds more than ``size`` numbers.
    """

    def count(batches):
        total = np.zeros(-(-size // CHUNK) * CHUNK, np.int64)
        for batch in batches:
            total += np.bincount(buckets_of(batch), minlength=len(total))
        parts = [part.astype(_narrowest(part)).tobytes() for part in total.reshape(-1, CHUNK)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
            ["chunk", "counts"],
        )

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(*(column.to_pylist() for column in batch.columns)):
                own = sums.setdefault(chunk, np.zeros(CHUNK, np.int64))
                own += np.frombuffer(counts, f"<u{len(counts) // CHUNK}")
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(sums), pa.int32()),
                pa.array([own.tobytes() for own in sums.values()], pa.binary()),
            ],
            ["chunk", "counts"],
        )

    schema = "chunk int, counts binary"
    rows = docs.mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect()
    out = np.zeros(-(-size // CHUNK) * CHUNK, np.int64)
    for chunk, counts in rows:
        out[chunk * CHUNK : (chunk + 1) * CHUNK] += np.frombuffer(counts, np.int64)
    return out[:size]
