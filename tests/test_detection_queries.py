import math

import numpy as np
import pytest
from pyspark.sql import Row

from roadlens.operators import detection as D
from roadlens.plans import detection_queries as Q

from compare import assert_same, duck

CASES = [
    (Q.clean_detections, Q.CLEAN_DETECTIONS_SQL),
    (Q.overlap_pairs, Q.OVERLAP_PAIRS_SQL),
    (Q.crowding, Q.CROWDING_SQL),
    (Q.nearest_detection, Q.NEAREST_DETECTION_SQL),
    (Q.detection_track_agreement, Q.DETECTION_TRACK_AGREEMENT_SQL),
    (Q.unletterbox_boxes, Q.UNLETTERBOX_BOXES_SQL),
    (Q.nms, Q.NMS_SQL),
    (Q.nms_per_class, Q.NMS_PER_CLASS_SQL),
    (Q.finalize_detections, Q.FINALIZE_DETECTIONS_SQL),
    (Q.candidates_to_detections, Q.CANDIDATES_TO_DETECTIONS_SQL),
    (Q.export_detections, Q.EXPORT_DETECTIONS_SQL),
    (Q.detection_recall, Q.DETECTION_RECALL_SQL),
    (Q.detection_recall_curve, Q.DETECTION_RECALL_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root), sql)


def _pairwise_by_loop(rows):
    """Literal double loop over pairs and classes, one frame at a time."""
    out = {}
    frames = {}
    for r in rows:
        frames.setdefault((r.video_id, r.frame), []).append(r)
    for key, cs in frames.items():
        cs = sorted(cs, key=lambda r: r.cand_id)
        scores = [list(r.scores) for r in cs]
        box = [(r.cx - r.w / 2, r.cy - r.h / 2, r.cx + r.w / 2, r.cy + r.h / 2) for r in cs]
        for i in range(len(cs)):
            for j in range(i + 1, len(cs)):
                a, b = box[i], box[j]
                inter = max(0.0, min(a[2], b[2]) - max(a[0], b[0])) * max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
                union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
                io = 0.0 if union == 0 else inter / union
                if io > 0.4:
                    for k in range(len(scores[i])):
                        if scores[i][k] < scores[j][k]:
                            scores[i][k] = 0.0
                        else:
                            scores[j][k] = 0.0
        for r, s in zip(cs, scores):
            out[(key[0], key[1], r.cand_id)] = s
    return out


def test_nms_pairwise_matches_loop(spark, root):
    cands = spark.read.parquet(f"{root}/candidates.parquet")
    want = _pairwise_by_loop(cands.collect())
    got = {(r.video_id, r.frame, r.cand_id): list(r.scores) for r in Q.nms_pairwise(spark, root).collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert np.allclose(got[k], want[k])


def test_nms_worked_case_and_idempotence(spark):
    # three 10x10 boxes at x = 0, 3, 6 scored 0.9, 0.8, 0.7
    rows = [
        Row(video_id="v", frame=1, cand_id=i, cx=x + 5.0, cy=5.0, w=10.0, h=10.0, scores=[s, 0.0])
        for i, (x, s) in enumerate([(0, 0.9), (3, 0.8), (6, 0.7)])
    ]
    cands = spark.createDataFrame(rows)
    kept = D.nms(cands).collect()
    assert sorted(r.cand_id for r in kept) == [0, 2]
    again = D.nms(cands.join(D.nms(cands).select("video_id", "frame", "cand_id"), ["video_id", "frame", "cand_id"]))
    assert sorted(r.cand_id for r in again.collect()) == [0, 2]


def test_unletterbox_worked_case(spark):
    videos = spark.createDataFrame([Row(video_id="v", width=1280, height=720)])
    cands = spark.createDataFrame([Row(video_id="v", frame=1, cand_id=0, cx=0.5, cy=0.5, w=0.25, h=0.28125, scores=[1.0])])
    r = D.unletterbox_boxes(cands, videos).first()
    assert (r.cx, r.cy, r.w) == (0.5, 0.5, 0.25)
    assert math.isclose(r.h, 0.5)


def test_clean_worked_case(spark):
    videos = spark.createDataFrame([Row(video_id="v", width=1280, height=720)])
    dets = spark.createDataFrame(
        [
            Row(video_id="v", frame=1, pos=0, y_class=2, x_min=0, y_min=0, x_max=639, y_max=10, confidence=90),
            Row(video_id="v", frame=1, pos=1, y_class=2, x_min=0, y_min=0, x_max=640, y_max=10, confidence=90),
            Row(video_id="v", frame=1, pos=2, y_class=28, x_min=0, y_min=0, x_max=41, y_max=41, confidence=90),
            Row(video_id="v", frame=1, pos=3, y_class=28, x_min=0, y_min=0, x_max=40, y_max=41, confidence=90),
        ]
    )
    got = {r.pos: (r.obj_id, r.y_class) for r in D.clean_detections(dets, videos).collect()}
    assert got == {0: (1, 2), 2: (2, 2), 3: (3, 28)}


def test_box_size_quantiles_ranks(spark, root):
    got = Q.box_size_quantiles(spark, root).collect()
    con = duck(root)
    areas = con.execute(
        "WITH " + Q._CLEAN.strip() + " SELECT y_class, CAST(x_max - x_min AS BIGINT) * (y_max - y_min) AS a FROM clean WHERE is_vehicle"
    ).df()
    assert got
    for r in got:
        a = np.sort(areas[areas.y_class == r.y_class].a.to_numpy())
        n = len(a)
        assert r.n == n
        lo = np.searchsorted(a, r.area, "left") + 1
        hi = np.searchsorted(a, r.area, "right")
        assert r.area in a
        assert lo - 0.01 * n - 1 <= r.q * n <= hi + 0.01 * n + 1
