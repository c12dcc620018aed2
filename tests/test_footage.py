"""Jobs over frames, on small made-up pictures with known answers and on the stored footage."""

import numpy as np
import pandas as pd
import pytest
from compare import data_root
from roadlens.operators.template_search import recover_lost_vehicles, search
from roadlens.plans import footage_queries as Q

W, H = 24, 20


def picture(color=(90, 90, 90), boxes=()):
    """A plain picture with filled boxes (x0, y0, x1, y1, color)."""
    out = np.empty((H, W, 3), np.uint8)
    out[:] = color
    for x0, y0, x1, y1, own in boxes:
        out[y0:y1, x0:x1] = own
    return out


def whole(bands, frame):
    """One frame's bands put together as pixels."""
    rows = sorted((r for r in bands if r.frame == frame), key=lambda r: r.y0)
    return np.concatenate([np.frombuffer(r.data, np.uint8).reshape(r.rows, r.width, -1) for r in rows])


def by_trying_every_place(template, area):
    best = None
    t = template.astype(float)
    for y in range(area.shape[0] - t.shape[0] + 1):
        for x in range(area.shape[1] - t.shape[1] + 1):
            i = area[y : y + t.shape[0], x : x + t.shape[1]].astype(float)
            scale = np.sqrt((t * t).sum() * (i * i).sum())
            difference = ((t - i) ** 2).sum() / scale if scale else 1.0
            if best is None or difference < best[2]:
                best = x, y, difference
    return best


def test_template_search_equals_trying_every_place():
    rng = np.random.RandomState(6)
    for _ in range(30):
        area = rng.randint(0, 256, (*rng.randint(6, 15, 2), 3)).astype(np.uint8)
        area[: rng.randint(5)] = 0
        template = rng.randint(0, 2, (*rng.randint(1, 6, 2), 3)).astype(np.uint8) * 200
        assert search(template, area) == pytest.approx(by_trying_every_place(template, area))
    assert search(area[:0], area) is None and search(np.zeros((16, 2, 3), np.uint8), area) is None


def test_detector_finds_stored_vehicles(spark, tmp_path):
    """Most vehicles of the newer labeller run are found in the footage."""
    root = data_root("sf0.01")
    log = Q.label_video(spark, root, str(tmp_path)).toPandas()
    stored = pd.read_parquet(f"{root}/frames.parquet")
    whole_ones = stored[stored.data.str.len() == stored.width * stored.height * 3]
    index = spark.read.parquet(f"{tmp_path}/frame_index").toPandas()
    assert len(index) == len(whole_ones) and index.n_objects.sum() == len(log)
    assert spark.read.parquet(f"{tmp_path}/rejected_frames").count() == len(stored) - len(whole_ones)
    truth = pd.read_parquet(f"{root}/detections.parquet").merge(index, on=["video_id", "frame"])
    truth = truth[truth.y_class.isin([2, 5, 7])].reset_index(drop=True)
    pairs = truth.reset_index().merge(log, on=["video_id", "frame"], suffixes=("", "_own"))
    near = ((pairs.x_min + pairs.x_max) / 10 - (pairs.x_min_own + pairs.x_max_own) / 2).abs() < 10
    near &= ((pairs.y_min + pairs.y_max) / 10 - (pairs.y_min_own + pairs.y_max_own) / 2).abs() < 10
    assert pairs[near]["index"].nunique() > 0.8 * len(truth) > 50


def test_smoothing_reads_stored_outputs(spark):
    """The detector runs once, not for every use of its outputs."""
    files = Q.smooth_predictions(spark, data_root("sf0.001")).inputFiles()
    assert files and all("raw-outputs" in name for name in files)
