import numpy as np
import pytest

from roadlens.plans import path_queries as P

from compare import assert_same, duck

CASES = [
    (P.trace_points, P.TRACE_POINTS_SQL),
    (P.track_velocity, P.TRACK_VELOCITY_SQL),
    (P.classify_turns, P.CLASSIFY_TURNS_SQL),
    (P.turn_movement_counts, P.TURN_MOVEMENT_COUNTS_SQL),
    (P.vehicle_speeds, P.VEHICLE_SPEEDS_SQL),
    (P.sequence_pairs, P.SEQUENCE_PAIRS_SQL),
    (P.vehicle_overlap_events, P.VEHICLE_OVERLAP_EVENTS_SQL),
    (P.vehicles_per_frame, P.VEHICLES_PER_FRAME_SQL),
    (P.cumulative_vehicle_count, P.CUMULATIVE_VEHICLE_COUNT_SQL),
    (P.background_schedule, P.BACKGROUND_SCHEDULE_SQL),
    (P.peak_frames, P.PEAK_FRAMES_SQL),
    (P.best_shots, P.BEST_SHOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root), sql)


def _lloyd(points, k, rng):
    """Plain k-means++ and Lloyd iterations on one video's points."""
    centres = [points[rng.integers(len(points))]]
    for _ in range(1, k):
        d2 = np.min([((points - c) ** 2).sum(1) for c in centres], axis=0)
        if d2.sum() == 0:
            break
        centres.append(points[rng.choice(len(points), p=d2 / d2.sum())])
    centres = np.array(centres)
    for _ in range(300):
        lab = np.argmin(((points[:, None, :] - centres[None]) ** 2).sum(2), axis=1)
        new = np.array([points[lab == j].mean(0) for j in range(len(centres)) if (lab == j).any()])
        if new.shape == centres.shape and np.allclose(new, centres):
            break
        centres = new
    lab = np.argmin(((points[:, None, :] - centres[None]) ** 2).sum(2), axis=1)
    return float(((points - centres[lab]) ** 2).sum())


def test_cluster_laws(spark, root):
    everything = P.cluster_endpoints(spark, root).toPandas()
    assert everything[everything.x.notna() & everything.y.notna()].prediction.notna().all()
    rows = everything[everything.prediction.notna()]
    summary = P.cluster_summary(spark, root).toPandas()
    assert len(rows) > 0
    rng = np.random.default_rng(0)
    for vid, g in rows.groupby("video_id"):
        pts = g[["x", "y"]].to_numpy()
        cents = g.groupby("prediction")[["centre_x", "centre_y"]].first()
        means = g.groupby("prediction")[["x", "y"]].mean()
        assert np.allclose(cents.to_numpy(), means.to_numpy(), rtol=1e-6, atol=1e-6)
        c = cents.to_numpy()
        d = ((pts[:, None, :] - c[None]) ** 2).sum(2)
        own = d[np.arange(len(pts)), [list(cents.index).index(p) for p in g["prediction"]]]
        assert np.all(own <= d.min(1) * (1 + 1e-6) + 1e-6)
        sse = float(own.sum())
        k = min(4, len(np.unique(pts, axis=0)))
        best = min(_lloyd(pts, k, rng) for _ in range(10))
        assert sse <= 1.05 * best + 1e-6
        s = summary[summary.video_id == vid]
        assert np.isclose(s.sse.sum(), sse, rtol=1e-6, atol=1e-6)
        assert s.n_points.sum() == len(g)
