"""Running a stored linear detector over frames.

The detector looks at each 32 x 32 cell of the letterboxed picture by itself:
one row of weights for each of its outputs (box offsets, sizes, objectness and
classes for every anchor).  All cells of a frame are one matrix product.  What
comes out has the layout of a raw grid, so decoding, suppression and numbering
are those of any detector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.batches import few_at_a_time
from roadlens.operators.decoding import decode_region_grid
from roadlens.operators.detection import NET_SIZE, detection_log, finalize_detections, suppressed_detections
from roadlens.operators.frames import network_input

CELL = 32
GRID_SCHEMA = "video_id string, frame int, grid_w int, grid_h int, n_anchors int, n_classes int, values array<float>"
BOX_OUTPUTS = ("tx", "ty", "tw", "th", "object")


class CellDetector:
    """The detector's outputs in grid order, read from its table of weights."""

    def __init__(self, rows: pd.DataFrame):
        place = {name: i for i, name in enumerate((*BOX_OUTPUTS, "class"))}
        rows = rows.assign(place=rows["target"].map(place)).sort_values(["anchor", "place", "y_class"])
        self.n_anchors = rows["anchor"].nunique()
        self.classes = sorted(rows.loc[rows["target"] == "class", "y_class"].unique().tolist())
        if len(rows) != self.n_anchors * (len(BOX_OUTPUTS) + len(self.classes)):
            raise ValueError("every anchor needs one row for each output and class")
        self.weights = np.stack(rows["weights"].to_numpy()).astype(np.float32)
        self.bias = rows["bias"].to_numpy(np.float32)
        sizes = rows.groupby("anchor")[["anchor_w", "anchor_h"]].first()
        self.anchors = tuple(sizes.to_numpy().ravel().tolist())

    def __call__(self, picture: np.ndarray, size: int) -> np.ndarray:
        """Outputs by output, row and column of the grid for a BGR picture."""
        side = size // CELL
        cells = network_input(picture, size, size, "letterbox").reshape(3, side, CELL, side, CELL)
        cells = cells.transpose(1, 3, 0, 2, 4).reshape(side * side, -1)
        return (cells @ self.weights.T + self.bias).T.ravel()


def raw_outputs(frames: DataFrame, detector: CellDetector, size: int = NET_SIZE) -> DataFrame:
    """The detector's raw grid for every frame; ``frames`` must have all their pixels."""
    side, anchors, classes = size // CELL, detector.n_anchors, len(detector.classes)

    def run(batches):
        for pdf in batches:
            values = [
                detector(np.frombuffer(data, np.uint8).reshape(height, width, 3), size)
                for data, height, width in zip(pdf["data"], pdf["height"], pdf["width"])
            ]
            yield pdf[["video_id", "frame"]].assign(
                grid_w=side, grid_h=side, n_anchors=anchors, n_classes=classes, values=values
            )

    return frames.select("video_id", "frame", "width", "height", "data").mapInPandas(few_at_a_time(run), GRID_SCHEMA)


def label_frames(frames: DataFrame, detector: CellDetector) -> DataFrame:
    """Detection log of ``frames``, boxes in the frames' own pixels.

    Frames of one video have one size.
    """
    decoded = decode_region_grid(raw_outputs(frames, detector), detector.anchors)
    own = {y_class: i for i, y_class in enumerate(detector.classes)}
    scores = F.array(*(
        F.col("scores")[own[y_class]] if y_class in own else F.lit(0.0) for y_class in range(max(own) + 1)
    ))
    sizes = frames.groupBy("video_id").agg(F.max("width").alias("width"), F.max("height").alias("height"))
    return detection_log(finalize_detections(suppressed_detections(decoded.withColumn("scores", scores), sizes)))
