"""Finding stretches of a text in which the same words come round again and again.

A run is a stretch of words with a period (words that far apart are equal) that
fits into it three times or more and that no neighbouring word extends.

Comparing every word with all earlier ones would be quadratic, so longer periods
are looked for at few positions: a string synchronising set.  For a scale t, a
position belongs to the set if, of the t + 1 words' windows of length t that
start there or up to t further on, the first or the last has the least hash.
Equal surroundings thus choose equal positions, about two in every t.  A run with
period p holds a chosen position whose surroundings come back p words on, and
such pairs propose p.  Windows that are themselves periodic with at most t / 3
would all be chosen or none; they lie in runs found at smaller scales and are
left out.  Proposals are checked word by word, so hashes decide nothing.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.text_io import as_bytes, groups, id_and_text

SMALLEST_SCALE = 4
DIRECT_PERIODS = range(1, 6)  # longer periods have a scale of their own
TIMES = 3


def _mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit numbers."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _chosen(hashes: np.ndarray, room: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions of the synchronising set; ``hashes`` are those of windows of ``scale`` words."""
    top = np.uint64(2**64 - 1)
    own = np.where(periodic, top, hashes)
    least, width = own, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    # least[i] covers the windows from i up to i + scale - 1
    last = own[scale : scale + len(least)]
    first = own[: len(last)]
    least = np.minimum(least[: len(last)], last)
    return np.flatnonzero((least != top) & ((least == first) | (least == last)) & (room[: len(last)] >= 2 * scale))


def _extended(words: np.ndarray, low: int, high: int, at: int, period: int) -> tuple[int, int]:
    """The stretch around ``at`` within ``low`` and ``high`` in which words repeat after ``period``."""
    end, step = at, 64
    while end + period < high:
        stop = min(end + step, high - period)
        differ = words[end:stop] != words[end + period : stop + period]
        if differ.any():
            end += int(differ.argmax())
            break
        end, step = stop, 2 * step
    start, step = at, 64
    while start > low:
        stop = max(start - step, low)
        differ = (words[stop:start] != words[stop + period : start + period])[::-1]
        if differ.any():
            start -= int(differ.argmax())
            break
        start, step = stop, 2 * step
    return start, end + period


def find_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run of three periods or more, in order.

    ``words`` holds the texts' words one after another as whole numbers, equal
    ones for equal words; text i begins at starts[i], and the last entry of
    ``starts`` is the end of all.  A run never leaves its text.
    """
    n = len(words)
    if not n:
        return np.zeros((0, 3), np.int64)
    lengths = np.diff(starts)
    text_of = np.repeat(np.arange(len(lengths)), lengths)
    room = starts[1:][text_of] - np.arange(n)
    found = {}  # (start, end): smallest period

    for period in DIRECT_PERIODS:
        if period >= n:
            break
        same = (words[:-period] == words[period:]) & (room[:-period] > period)
        begin, end = _stretches(same)
        long = end - begin >= (TIMES - 1) * period
        for run in zip(begin[long].tolist(), (end[long] + period).tolist()):
            found.setdefault(run, period)

    hashes, width, longest = _mixed(words.astype(np.uint64) + np.uint64(1)), 1, int(lengths.max())
    scale = SMALLEST_SCALE
    # the least period of a scale is 1.5 times the scale
    while TIMES * 3 * scale // 2 <= longest:
        while width < scale:
            hashes = _mixed(hashes[:-width] * np.uint64(3) + hashes[width:])
            width *= 2
        around = _mixed(hashes[:-width] * np.uint64(3) + hashes[width:])
        periodic = np.zeros(len(hashes) + 1, np.int64)
        for (begin, end), period in found.items():
            if 3 * period <= scale <= end - begin:
                periodic[begin] += 1
                periodic[end - scale + 1] -= 1
        places = _chosen(hashes, room, scale, np.cumsum(periodic[:-1]) > 0)
        proposed, ahead = [], 1
        while ahead < len(places):
            gaps = places[ahead:] - places[:-ahead]
            near = gaps < 3 * scale
            if not near.any():
                break
            i = np.flatnonzero(near & (2 * gaps >= 3 * scale))
            here, there = places[i], places[i + ahead]
            i = i[(around[here] == around[there]) & (text_of[here] == text_of[there])]
            proposed.append(np.stack([gaps[i], places[i]], axis=1))
            ahead += 1
        pairs = np.concatenate(proposed) if proposed else np.zeros((0, 2), np.int64)
        before, covered = 0, 0
        for period, at in pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))].tolist():
            if period == before and at < covered:
                continue
            text = text_of[at]
            begin, end = _extended(words, int(starts[text]), int(starts[text + 1]), at, period)
            before, covered = period, end - period
            if end - begin >= TIMES * period:
                # a multiple of a run's period has the same ends
                found.setdefault((begin, end), period)
        scale *= 2

    runs = np.array([(begin, end - begin, period) for (begin, end), period in found.items()], np.int64)
    runs = runs.reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """Words joined by blanks; of each run (start, length, period) its first period stays."""
    if not len(runs):
        return b" ".join(words)
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)])


def periodic_runs(
    docs: DataFrame, min_words: int = 24, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every whole text.

    Words are separated by ASCII white space.  runs lists start (word number
    from 0), length and period of every run of at least ``min_words`` words and
    three periods, by start and period.  collapsed is the text with one blank
    between words and, of every run, its first period only.

    A null or empty text has no words and no runs.  Every row, repeated or not,
    gives one row; an empty table gives an empty table.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches):
        for batch in batches:
            at = 0
            for texts in groups(as_bytes(batch.column(1)), 1 << 22):
                split = [text.split() for text in texts]
                starts = np.concatenate([[0], np.cumsum([len(words) for words in split])]).astype(np.int64)
                numbers: dict[bytes, int] = {}
                words = np.fromiter(
                    (numbers.setdefault(word, len(numbers)) for word in chain.from_iterable(split)),
                    np.int64,
                    int(starts[-1]),
                )
                runs = find_runs(words, starts)
                runs = runs[runs[:, 1] >= min_words]
                cuts = np.searchsorted(runs[:, 0], starts)
                listed, collapsed = [], []
                for i, own in enumerate(split):
                    here = runs[cuts[i] : cuts[i + 1]] - [starts[i], 0, 0]
                    listed.append([{"start": s, "length": n, "period": p} for s, n, p in here.tolist()])
                    collapsed.append(without_repeats(own, here))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array(np.diff(starts)),
                        pa.array(listed, run_type),
                        pa.array(collapsed, pa.binary()).cast(pa.string()),
                    ],
                    schema.names,
                )
                at += len(texts)

    source = id_and_text(docs, id_col, text_col)
    runs = T.StructType()
    for name in ("start", "length", "period"):
        runs = runs.add(name, T.LongType())
    schema = T.StructType([source.schema["doc_id"]]).add("n_words", T.LongType())
    schema = schema.add("runs", T.ArrayType(runs)).add("collapsed", T.StringType())
    return source.mapInArrow(search, schema)


def strongest_run(runs: Column) -> Column:
    """The run that holds its period most often; null without runs.

    Of equal ones the first in the list counts.
    """
    def better(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)
