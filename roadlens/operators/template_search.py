"""Finding a vehicle that the detector missed by its last picture.

A vehicle seen in one frame and not in the next is looked for around its
predicted place: its pixels are compared with every place of the search area.
Sums of squares under all places come from a summed-area table, products from
one correlation, both in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.batches import few_at_a_time

# least distance searched around the predicted box, in pixels of the video, and in steps of the vehicle
SEARCH_PIXELS = 48
SEARCH_STEPS = 1.5
# largest difference at which the vehicle counts as found
FOUND_DIFFERENCE = 0.006

RESULT_SCHEMA = "video_id string, car_id int, frame int, x int, y int, difference double, found boolean"


def search(template: np.ndarray, area: np.ndarray) -> tuple[int, int, float] | None:
    """Column, row and difference of the place in ``area`` most like ``template``.

    The difference is the sum of squared differences over the geometric mean of
    both squared sums, 1 if one of them is zero.  Ties go to the upper, then the
    left place; None if the template is empty or too large.
    """
    height, width = template.shape[:2]
    if not template.size or height > area.shape[0] or width > area.shape[1]:
        return None
    template, area = template.astype(np.float64), area.astype(np.float64)
    sums = np.zeros((area.shape[0] + 1, area.shape[1] + 1))
    sums[1:, 1:] = (area * area).sum(axis=2).cumsum(axis=0).cumsum(axis=1)
    under = sums[height:, width:] - sums[:-height, width:] - sums[height:, :-width] + sums[:-height, :-width]
    places = np.lib.stride_tricks.sliding_window_view(area, (height, width), axis=(0, 1))
    products = np.einsum("yxcij,ijc->yx", places, template, optimize=True)
    own = (template * template).sum()
    scale = np.sqrt(own * under)
    difference = np.divide(own + under - 2 * products, scale, out=np.ones_like(scale), where=scale > 0)
    y, x = np.unravel_index(difference.argmin(), difference.shape)
    return int(x), int(y), float(difference[y, x])


def _bounds(size: int, scale: float, low: float, high: float, step: float) -> tuple[int, int, int, int]:
    """Start and end of the template and of the search area along one side."""
    reach = max(SEARCH_PIXELS, abs(int(SEARCH_STEPS * step)))
    return (
        max(0, int(scale * (low - step))),
        max(0, int(scale * (high - step))),
        max(0, int(scale * (low - reach))),
        max(0, min(size - 1, int(scale * (high + reach)))),
    )


def recover_lost_vehicles(velocity: DataFrame, frames: DataFrame, videos: DataFrame) -> DataFrame:
    """Where every vehicle missing in the next frame is most likely to be there.

    ``velocity`` has the predicted boxes and steps in pixels of the video,
    ``frames`` usable pictures, which may be smaller.  ``x, y`` is the upper
    left corner in the picture.  Only frames in which a vehicle gets lost are
    moved, each to the one that follows it.
    """
    boxes = ["pred_x_min", "pred_y_min", "pred_x_max", "pred_y_max", "vx", "vy"]
    seen = velocity.select("video_id", "car_id", (F.col("frame") - 1).alias("frame")).distinct()
    known = videos.where("width > 0").select("video_id", F.col("width").alias("full_width"))
    lost = (
        velocity.dropna(subset=boxes)
        .join(frames.select("video_id", "frame"), ["video_id", "frame"], "left_semi")
        .join(seen, ["video_id", "car_id", "frame"], "left_anti")
        .groupBy("video_id", "frame")
        .agg(F.collect_list(F.struct("car_id", *boxes)).alias("lost"))
    )
    after = frames.select(
        "video_id", (F.col("frame") - 1).alias("frame"), "width", "height", F.col("data").alias("next_data")
    )
    pairs = (
        frames.select("video_id", "frame", "width", "height", "data")
        .join(lost, ["video_id", "frame"])
        .join(after, ["video_id", "frame", "width", "height"])
        .join(known, "video_id")
    )

    def look(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                shape = (row.height, row.width, 3)
                here, there = (np.frombuffer(data, np.uint8).reshape(shape) for data in (row.data, row.next_data))
                scale = row.width / row.full_width
                for car in row.lost:
                    left, right, x0, x1 = _bounds(row.width, scale, car["pred_x_min"], car["pred_x_max"], car["vx"])
                    top, bottom, y0, y1 = _bounds(row.height, scale, car["pred_y_min"], car["pred_y_max"], car["vy"])
                    best = search(here[top:bottom, left:right], there[y0:y1, x0:x1])
                    if best:
                        x, y, difference = best
                        found = difference < FOUND_DIFFERENCE
                        out.append((row.video_id, car["car_id"], row.frame, x0 + x, y0 + y, difference, found))
            yield pd.DataFrame(out, columns=["video_id", "car_id", "frame", "x", "y", "difference", "found"])

    return pairs.mapInPandas(few_at_a_time(look), RESULT_SCHEMA)
