"""Decoding raw network outputs into candidate boxes, and smoothing them.

A raw grid row is one frame's output tensor flattened: ``video_id, frame,
grid_w, grid_h, n_anchors, n_classes, values``.  Decoding is tensor maths on
one row at a time, done with NumPy inside Arrow batches; Spark spreads the
frames over tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.batches import BANDS, few_at_a_time
from roadlens.functions.running import previous_in_order

# anchor box sizes (width, height in grid cells) of a public 80-class anchor-grid detector
REGION_ANCHORS = (0.57273, 0.677385, 1.87446, 2.06253, 3.33843, 5.47434, 7.88282, 3.52778, 9.77052, 9.16828)
# class scores at or below this are zeroed
DECODE_THRESHOLD = 0.24


CANDIDATE_SCHEMA = "video_id string, frame int, cand_id int, cx double, cy double, w double, h double, scores array<double>"


def _sig(x):
    return 1.0 / (1.0 + np.exp(-x))


def _region_frame(values, W: int, H: int, A: int, C: int, anchors, thresh: float):
    t = np.asarray(values, dtype=np.float64).reshape(A, C + 5, H, W)
    rows, cols = np.meshgrid(np.arange(H), np.arange(W), indexing="ij")
    cx = (cols[None] + _sig(t[:, 0])) / W
    cy = (rows[None] + _sig(t[:, 1])) / H
    aw = np.asarray(anchors[0::2][:A], dtype=np.float64)[:, None, None]
    ah = np.asarray(anchors[1::2][:A], dtype=np.float64)[:, None, None]
    w = np.exp(t[:, 2]) * aw / W
    h = np.exp(t[:, 3]) * ah / H
    logits = t[:, 5:]
    ex = np.exp(logits - logits.max(axis=1, keepdims=True))
    probs = ex / ex.sum(axis=1, keepdims=True)
    scores = _sig(t[:, 4])[:, None] * probs
    scores = np.where(scores > thresh, scores, 0.0)
    k = np.arange(A * H * W)
    flat = scores.transpose(0, 2, 3, 1).reshape(A * H * W, C)
    keep = flat.max(axis=1) > 0
    return k[keep], cx.ravel()[keep], cy.ravel()[keep], w.ravel()[keep], h.ravel()[keep], flat[keep]


def decode_region_grid(raw: DataFrame, anchors=REGION_ANCHORS, thresh: float = DECODE_THRESHOLD) -> DataFrame:
    """Anchor-grid outputs (entries x, y, w, h, objectness, class logits per
    anchor, row and column) to normalised centre boxes with class scores
    ``sigmoid(obj) * softmax(class)``, zero unless above ``thresh``.
    Candidates whose scores are all zero are dropped; ``cand_id`` is the
    (anchor, row, column) position."""
    anchors = tuple(float(a) for a in anchors)

    def run(batches):
        for pdf in batches:
            out = []
            for v, f, W, H, A, C, vals in zip(
                pdf["video_id"], pdf["frame"], pdf["grid_w"], pdf["grid_h"], pdf["n_anchors"], pdf["n_classes"], pdf["values"]
            ):
                k, cx, cy, w, h, sc = _region_frame(vals, int(W), int(H), int(A), int(C), anchors, thresh)
                out.extend(zip([v] * len(k), [int(f)] * len(k), k.tolist(), cx, cy, w, h, list(sc)))
            yield pd.DataFrame(out, columns=["video_id", "frame", "cand_id", "cx", "cy", "w", "h", "scores"])

    return raw.mapInPandas(few_at_a_time(run, BANDS), CANDIDATE_SCHEMA)


def decode_cell_grid(raw: DataFrame, squared: bool = False, thresh: float = DECODE_THRESHOLD) -> DataFrame:
    """The older cell-grid layout: per cell ``n_classes`` class probabilities
    shared by its ``n_anchors`` boxes, then one confidence per box, then four
    coordinates per box (offsets in the cell, size relative to the image,
    optionally square-rooted).  Score = confidence x class probability, zero
    unless above ``thresh``; all-zero candidates are dropped."""

    def run(batches):
        for pdf in batches:
            out = []
            for v, f, S, N, C, vals in zip(
                pdf["video_id"], pdf["frame"], pdf["grid_w"], pdf["n_anchors"], pdf["n_classes"], pdf["values"]
            ):
                S, N, C = int(S), int(N), int(C)
                x = np.asarray(vals, dtype=np.float64)
                probs = x[: S * S * C].reshape(S * S, C)
                conf = x[S * S * C : S * S * (C + N)].reshape(S * S, N)
                box = x[S * S * (C + N) : S * S * (C + N * 5)].reshape(S * S, N, 4)
                cell = np.arange(S * S)
                col, row = cell % S, cell // S
                cx = (box[:, :, 0] + col[:, None]) / S
                cy = (box[:, :, 1] + row[:, None]) / S
                w = box[:, :, 2] ** 2 if squared else box[:, :, 2]
                h = box[:, :, 3] ** 2 if squared else box[:, :, 3]
                sc = conf[:, :, None] * probs[:, None, :]
                sc = np.where(sc > thresh, sc, 0.0).reshape(S * S * N, C)
                keep = sc.max(axis=1) > 0
                k = np.arange(S * S * N)[keep]
                out.extend(zip([v] * len(k), [int(f)] * len(k), k.tolist(),
                               cx.ravel()[keep], cy.ravel()[keep], w.ravel()[keep], h.ravel()[keep], list(sc[keep])))
            yield pd.DataFrame(out, columns=["video_id", "frame", "cand_id", "cx", "cy", "w", "h", "scores"])

    return raw.mapInPandas(few_at_a_time(run, BANDS), CANDIDATE_SCHEMA)


def smooth_predictions(raw: DataFrame, n: int = 3) -> DataFrame:
    """Each frame's output averaged element-wise with the previous ``n - 1``
    outputs of its video (frame order), counting missing earlier outputs as
    zeros, so the sum is always divided by ``n``.

    The previous frames come from blocked previous-value lookups and joins,
    not from a window over a whole video.
    """
    keyed = raw.select("video_id", "frame")
    chain = keyed
    prev_col = "frame"
    names = []
    for step in range(1, n):
        name = f"_p{step}"
        prev = previous_in_order(keyed, ["video_id"], "frame", name)
        chain = chain.join(
            prev.withColumnRenamed("frame", prev_col).select("video_id", prev_col, name), ["video_id", prev_col], "left"
        )
        prev_col = name
        names.append(name)
    total = raw.join(chain, ["video_id", "frame"])
    for name in names:
        earlier = raw.select("video_id", F.col("frame").alias(name), F.col("values").alias(f"{name}_v"))
        total = total.join(earlier, ["video_id", name], "left")
    summed = F.col("values")
    for name in names:
        other = F.col(f"{name}_v")
        summed = F.when(other.isNull(), summed).otherwise(F.zip_with(summed, other, lambda x, y: x + y))
    return total.select(
        "video_id",
        "frame",
        "grid_w",
        "grid_h",
        "n_anchors",
        "n_classes",
        F.transform(summed, lambda x: (x / n).cast("float")).alias("values"),
    )
