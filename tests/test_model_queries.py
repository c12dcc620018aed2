import pytest
from pyspark.sql import functions as F

from roadlens.operators import datasets as DS
from roadlens.operators import models as M
from roadlens.plans import model_queries as Q

from compare import assert_same, data_root, duck

CASES = [
    (Q.ensemble_scores, Q.ENSEMBLE_SCORES_SQL),
    (Q.top_k_classes, Q.TOP_K_CLASSES_SQL),
    (Q.topk_accuracy, Q.TOPK_ACCURACY_SQL),
    (Q.confusion_matrix, Q.CONFUSION_MATRIX_SQL),
    (Q.compare_models, Q.COMPARE_MODELS_SQL),
    (Q.loss_report, Q.LOSS_REPORT_SQL),
    (Q.hierarchy_predict, Q.HIERARCHY_PREDICT_SQL),
    (Q.expand_label_hierarchy, Q.EXPAND_LABEL_HIERARCHY_SQL),
    (Q.watchlist_hits, Q.WATCHLIST_HITS_SQL),
    (Q.smoothed_alerts, Q.SMOOTHED_ALERTS_SQL),
    (Q.attach_labels, Q.ATTACH_LABELS_SQL),
    (Q.label_by_text, Q.LABEL_BY_TEXT_SQL),
    (Q.assign_grid_targets, Q.ASSIGN_GRID_TARGETS_SQL),
    (Q.normalize_features, Q.NORMALIZE_FEATURES_SQL),
    (Q.soften_labels, Q.SOFTEN_LABELS_SQL),
    (Q.kfold_split, Q.KFOLD_SPLIT_SQL),
    (Q.concat_datasets, Q.CONCAT_DATASETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root), sql, rel=1e-8, abs_tol=1e-9)


def test_holdout_is_stable_and_sized(spark):
    samples = spark.read.parquet(f"{data_root('sf0.01')}/samples.parquet")
    a = {r.id: r.split for r in DS.holdout_split(samples, 0.2, 3).collect()}
    b = {r.id: r.split for r in DS.holdout_split(samples.repartition(7).orderBy("label"), 0.2, 3).collect()}
    assert a == b
    half = {r.id: r.split for r in DS.holdout_split(samples.filter("id % 2 = 0"), 0.2, 3).collect()}
    assert all(a[i] == s for i, s in half.items())
    n = len(a)
    test = sum(1 for s in a.values() if s == "test")
    assert abs(test - 0.2 * n) <= 4 * (0.16 * n) ** 0.5


def test_shuffle_is_a_permutation(spark):
    samples = spark.read.parquet(f"{data_root('sf0.01')}/samples.parquet")
    a = {r.id: r.position for r in DS.shuffle_rows(samples, 5).collect()}
    b = {r.id: r.position for r in DS.shuffle_rows(samples.repartition(5), 5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(len(a)))
    assert a != {r.id: r.position for r in DS.shuffle_rows(samples, 6).collect()}


def test_bootstrap_draws(spark):
    samples = spark.read.parquet(f"{data_root('sf0.1')}/samples.parquet")
    rows = DS.bootstrap_sample(samples, 11).collect()
    n = samples.count()
    ids = {r.id for r in samples.select("id").collect()}
    assert sorted(r.draw for r in rows) == list(range(n))
    assert all(r.id in ids for r in rows)
    distinct = len({r.id for r in rows})
    if n >= 10000:
        assert abs(distinct - 0.632 * n) <= 0.02 * 0.632 * n
    again = {(r.draw, r.id) for r in DS.bootstrap_sample(samples.repartition(3), 11).collect()}
    assert again == {(r.draw, r.id) for r in rows}


def test_classifier_holds_out_well(spark):
    root = data_root("sf0.1")
    samples = spark.read.parquet(f"{root}/samples.parquet")
    tree = spark.read.parquet(f"{root}/class_tree.parquet")
    preds = Q.fit_classifier(spark, root)
    acc = M.leaf_accuracy(preds, samples, tree).first()
    assert acc.n >= 200
    assert acc.accuracy >= 0.8, acc
    valid = samples.filter(~F.exists("features", lambda x: F.isnan(x)))
    assert preds.count() == valid.count()


def test_score_batches_is_nearest_centroid(spark, root):
    import numpy as np

    got = {r.id: r.predicted for r in Q.score_batches(spark, root).collect()}
    rows = spark.read.parquet(f"{root}/samples.parquet").collect()
    feats = {r.id: np.array(r.features, dtype=np.float64) for r in rows}
    sums = {}
    for r in rows:
        f = feats[r.id]
        if r.label is None or np.isnan(f).any():
            continue
        sums.setdefault(r.label, []).append(f)
    cents = {c: np.mean(v, axis=0) for c, v in sums.items()}
    classes = sorted(cents)
    for i, f in feats.items():
        if np.isnan(f).any():
            assert i not in got
            continue
        d = [((f - cents[c]) ** 2).sum() for c in classes]
        assert got[i] == classes[int(np.argmin(d))]


def test_augment_boxes_follow_params(spark, root):
    boxes = spark.read.parquet(f"{root}/annotated_boxes.parquet")
    params = DS.augmentation_params(boxes.select("video_id", "frame").distinct(), seed=3)
    out = DS.augment_boxes(boxes, params, max_boxes=1000, seed=3).collect()
    p = {(r.video_id, r.frame): r for r in params.collect()}
    want = []
    for b in boxes.collect():
        q = p[(b.video_id, b.frame)]
        sx = 1 / (1 - q.cut_left - q.cut_right)
        sy = 1 / (1 - q.cut_top - q.cut_bottom)
        x1, x2 = (b.cx - b.w / 2 - q.cut_left) * sx, (b.cx + b.w / 2 - q.cut_left) * sx
        y1, y2 = (b.cy - b.h / 2 - q.cut_top) * sy, (b.cy + b.h / 2 - q.cut_top) * sy
        if q.flip:
            x1, x2 = 1 - x2, 1 - x1
        x1, x2, y1, y2 = (min(max(v, 0.0), 1.0) for v in (x1, x2, y1, y2))
        if x2 - x1 >= 0.001 and y2 - y1 >= 0.001:
            want.append((b.video_id, b.frame, b.class_id, round(x2 - x1, 9), round(y2 - y1, 9)))
    got = sorted((r.video_id, r.frame, r.class_id, round(r.w, 9), round(r.h, 9)) for r in out)
    assert got == sorted(want)
    capped = DS.augment_boxes(boxes, params, max_boxes=2, seed=3)
    assert capped.groupBy("video_id", "frame").count().agg(F.max("count")).first()[0] <= 2


def test_row_zscores_and_teacher_targets(spark, root):
    import numpy as np

    from roadlens.operators import evaluation as EV

    samples = spark.read.parquet(f"{root}/samples.parquet")
    got = {r.id: r.features for r in DS.normalize_rows(samples).collect()}
    for r in samples.collect():
        x = np.array(r.features, dtype=np.float64)
        ok = ~np.isnan(x)
        m, sd = x[ok].mean(), x[ok].std()
        want = np.where(ok, (x - m) / sd if sd > 0 else 0.0, np.nan)
        assert np.allclose(np.array(got[r.id], dtype=np.float64), want, equal_nan=True)
    teacher = EV.ensemble_scores(spark.read.parquet(f"{root}/sample_scores.parquet")).filter("model = 'm_beta'")
    for r in DS.soften_with_teacher(samples, teacher).collect():
        assert len(r.target) == 17


def test_alert_smoothing_blocks_agree(spark, root):
    from roadlens.operators import evaluation as EV

    scores = EV.ensemble_scores(spark.read.parquet(f"{root}/sample_scores.parquet")).filter("model = 'm_beta'")
    samples = spark.read.parquet(f"{root}/samples.parquet")
    one = {r.id: (r.smoothed, r.level) for r in EV.smoothed_alerts(scores, samples, block_bits=40).collect()}
    many = {r.id: (r.smoothed, r.level) for r in EV.smoothed_alerts(scores, samples, block_bits=2).collect()}
    assert one.keys() == many.keys()
    for k in one:
        assert abs(one[k][0] - many[k][0]) < 1e-12
        assert one[k][1] == many[k][1]
