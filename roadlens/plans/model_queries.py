"""Classifier evaluation and training-set jobs over crops and their scores.

``*_SQL`` constants restate each exactly defined result in plain SQL over
the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import datasets as DS
from roadlens.operators import evaluation as EV
from roadlens.operators import models as M
from roadlens.session import work_dir
from roadlens.sources.tables import load

# classes whose crops raise a watch-list hit
WATCH_LIST = ("pedestrian", "rider", "dog")
# weather words that label a video
WEATHER = ("dry", "rain", "fog", "snow")
# the model whose scores feed the live alerts
ALERT_MODEL = "m_beta"


def _ensembled(spark: SparkSession, root: str) -> DataFrame:
    return EV.ensemble_scores(load(spark, root, "sample_scores"))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return EV.labelled_items(_ensembled(spark, root), load(spark, root, "samples"))


def ensemble_scores(spark: SparkSession, root: str) -> DataFrame:
    return _ensembled(spark, root)


def top_k_classes(spark: SparkSession, root: str) -> DataFrame:
    return EV.top_k_classes(_ensembled(spark, root), load(spark, root, "class_tree"), 5)


def topk_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return EV.topk_accuracy(_ensembled(spark, root), load(spark, root, "samples"), 5)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return EV.confusion_matrix(_labelled(spark, root))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    return EV.compare_models(_labelled(spark, root), "m_alpha", "m_beta")


def loss_report(spark: SparkSession, root: str) -> DataFrame:
    return EV.loss_report(_labelled(spark, root))


def hierarchy_predict(spark: SparkSession, root: str) -> DataFrame:
    tree = EV.ClassTree(load(spark, root, "class_tree"))
    return EV.hierarchy_predict(_ensembled(spark, root), tree, 0.5)


def expand_label_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    tree = EV.ClassTree(load(spark, root, "class_tree"))
    return EV.expand_label_hierarchy(load(spark, root, "samples"), tree)


def hierarchy_loss(spark: SparkSession, root: str) -> DataFrame:
    """Where in the class tree each classifier errs."""
    tree = EV.ClassTree(load(spark, root, "class_tree"))
    return EV.hierarchy_loss(
        _ensembled(spark, root), EV.expand_label_hierarchy(load(spark, root, "samples"), tree), tree
    )


def watchlist_hits(spark: SparkSession, root: str) -> DataFrame:
    scores = _ensembled(spark, root).filter(F.col("model") == ALERT_MODEL)
    return EV.watchlist_hits(scores, load(spark, root, "samples"), load(spark, root, "class_tree"), WATCH_LIST)


def smoothed_alerts(spark: SparkSession, root: str) -> DataFrame:
    scores = _ensembled(spark, root).filter(F.col("model") == ALERT_MODEL)
    return EV.smoothed_alerts(scores, load(spark, root, "samples"))


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    return DS.attach_labels(load(spark, root, "annotated_boxes"))


def label_by_text(spark: SparkSession, root: str) -> DataFrame:
    """Weather label of every video, from the words in its metadata text."""
    labelled = DS.label_by_text(load(spark, root, "videos"), "meta_json", WEATHER)
    return labelled.select("video_id", "target", "n_labels", "label", "status")


LABEL_BY_TEXT_SQL = """
WITH f AS (
  SELECT video_id, list_transform(['dry', 'rain', 'fog', 'snow'],
           lambda w: coalesce(contains(meta_json, w), false)::INT) AS target
  FROM videos)
SELECT video_id, target, list_sum(target)::INT AS n_labels,
       CASE WHEN list_sum(target) = 1
            THEN ['dry', 'rain', 'fog', 'snow'][list_position(target, 1)] END AS label,
       CASE list_sum(target) WHEN 0 THEN 'none' WHEN 1 THEN 'ok' ELSE 'several' END AS status
FROM f
"""


def assign_grid_targets(spark: SparkSession, root: str) -> DataFrame:
    return DS.assign_grid_targets(load(spark, root, "annotated_boxes"))


def anchor_targets(spark: SparkSession, root: str) -> DataFrame:
    """Annotated boxes as training targets of the anchor-grid detector."""
    return DS.anchor_targets(load(spark, root, "annotated_boxes"), load(spark, root, "detector_weights"))


def normalize_features(spark: SparkSession, root: str) -> DataFrame:
    return DS.normalize_features(load(spark, root, "samples"))


def soften_labels(spark: SparkSession, root: str) -> DataFrame:
    return DS.soften_labels(load(spark, root, "samples"))


def kfold_split(spark: SparkSession, root: str) -> DataFrame:
    return DS.kfold_split(load(spark, root, "samples"), 10)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return DS.holdout_split(load(spark, root, "samples"), 0.2, seed=7)


def shuffle_rows(spark: SparkSession, root: str) -> DataFrame:
    return DS.shuffle_rows(load(spark, root, "samples"), seed=7)


def bootstrap_sample(spark: SparkSession, root: str) -> DataFrame:
    return DS.bootstrap_sample(load(spark, root, "samples"), seed=7)


def concat_datasets(spark: SparkSession, root: str) -> DataFrame:
    samples = load(spark, root, "samples").select("id", "features", "label")
    return DS.concat_datasets(samples, samples)


def score_batches(spark: SparkSession, root: str) -> DataFrame:
    """Apply a supplied model (here: nearest class centroid of the labelled
    crops) to every crop's features in Arrow batches."""
    from pyspark.sql import types as T

    samples = load(spark, root, "samples")
    model = M.nearest_centroid_model(M.class_centroids(samples))
    usable = samples.filter(~F.exists("features", lambda x: F.isnan(x)))
    scored = M.score_batches(usable, model, "features", 32, T.IntegerType(), "predicted")
    return scored.select("id", "predicted")


def augment_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Annotated boxes moved into each frame's random crop and flip."""
    boxes = load(spark, root, "annotated_boxes")
    params = DS.augmentation_params(boxes.select("video_id", "frame").distinct(), seed=7)
    return DS.augment_boxes(boxes, params, seed=7)


def fit_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on crops (ids not divisible by 5), save the model, write the
    held-out leaf accuracy next to it, and predict every sample."""
    samples = load(spark, root, "samples")
    model = M.fit_classifier(samples)
    out = work_dir(spark, "classifier")
    model.write().overwrite().save(f"{out}/model")
    predictions = M.predict_classes(model, samples)
    M.leaf_accuracy(predictions, samples, load(spark, root, "class_tree")).write.mode("overwrite").parquet(
        f"{out}/heldout_accuracy"
    )
    return predictions


_ENSEMBLE = """
ens_rows AS (SELECT DISTINCT id, model, pass, scores FROM sample_scores),
ens_cells AS (SELECT id, model, pass, unnest(scores) AS v, generate_subscripts(scores, 1) AS i FROM ens_rows),
ens_sums AS (SELECT id, model, i, sum(v) AS s FROM ens_cells GROUP BY ALL),
ens_passes AS (SELECT id, model, count(*) AS n_passes FROM ens_rows GROUP BY ALL),
e AS (SELECT id, model, CAST(n_passes AS INTEGER) AS n_passes, list(s / n_passes ORDER BY i) AS scores
      FROM ens_sums JOIN ens_passes USING (id, model) GROUP BY id, model, n_passes)"""

ENSEMBLE_SCORES_SQL = f"WITH {_ENSEMBLE} SELECT * FROM e"

TOP_K_CLASSES_SQL = f"""
WITH {_ENSEMBLE},
u AS (SELECT id, model, unnest(scores) AS score, CAST(generate_subscripts(scores, 1) - 1 AS INTEGER) AS class_id FROM e),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY id, model ORDER BY score DESC, class_id) AS INTEGER) AS rank FROM u)
SELECT id, model, rank, class_id, name, score FROM r LEFT JOIN class_tree USING (class_id) WHERE rank <= 5
"""

_LABELLED = f"""{_ENSEMBLE},
l AS (SELECT e.*, s.label, CAST(list_position(e.scores, list_max(e.scores)) - 1 AS INTEGER) AS predicted
      FROM e JOIN samples s USING (id) WHERE s.label IS NOT NULL)"""

TOPK_ACCURACY_SQL = f"""
WITH {_ENSEMBLE},
x AS (SELECT e.*, s.label FROM e LEFT JOIN (SELECT id, label FROM samples WHERE label IS NOT NULL) s USING (id)),
y AS (SELECT model, label,
             list_position(scores, list_max(scores)) - 1 = label AS hit1,
             list_contains(list_transform(list_slice(list_sort(list_transform(scores, lambda x, i: struct_pack(ns := -x, c := i - 1))), 1, 5), lambda q: q.c), label) AS hit5
      FROM x)
SELECT model, count(label) AS n,
       avg(CASE WHEN label IS NOT NULL THEN CAST(hit1 AS DOUBLE) END) AS top1,
       avg(CASE WHEN label IS NOT NULL THEN CAST(hit5 AS DOUBLE) END) AS top5
FROM y GROUP BY model
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_LABELLED}
SELECT model, label, predicted, count(*) AS n FROM l GROUP BY ALL
"""

COMPARE_MODELS_SQL = f"""
WITH {_LABELLED},
j AS (SELECT a.predicted = a.label AS ra, b.predicted = b.label AS rb
      FROM l a JOIN l b ON a.id = b.id AND a.model = 'm_alpha' AND b.model = 'm_beta'),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE ra AND rb) AS both_right,
             count(*) FILTER (WHERE ra AND NOT rb) AS a_only, count(*) FILTER (WHERE NOT ra AND rb) AS b_only,
             count(*) FILTER (WHERE NOT ra AND NOT rb) AS both_wrong FROM j)
SELECT *, CASE WHEN a_only + b_only = 0 THEN NULL
               ELSE pow(abs(a_only - b_only) - 1, 2) / (a_only + b_only) END AS mcnemar FROM c
"""

LOSS_REPORT_SQL = f"""
WITH {_LABELLED},
d AS (SELECT model, id, unnest(scores) - CASE WHEN generate_subscripts(scores, 1) - 1 = label THEN 1.0 ELSE 0.0 END AS d
      FROM l),
i AS (SELECT model, id, sum(d * d) AS sq, sum(abs(d)) AS a,
             sum(CASE WHEN abs(d) < 1 THEN d * d ELSE 2 * abs(d) - 1 END) AS sl FROM d GROUP BY model, id)
SELECT model, count(*) AS n, sum(sq) AS sse, sum(a) AS l1, sum(sl) AS smooth_l1, sum(sq) / count(*) AS mean_sse
FROM i GROUP BY model
"""

HIERARCHY_PREDICT_SQL = f"""
WITH RECURSIVE {_ENSEMBLE},
u AS (SELECT id, model, CAST(generate_subscripts(scores, 1) - 1 AS INTEGER) AS class_id, unnest(scores) AS s FROM e),
ab(id, model, class_id, p) AS (
  SELECT u.id, u.model, u.class_id, u.s FROM u JOIN class_tree t ON t.class_id = u.class_id WHERE t.parent_id = -1
  UNION ALL
  SELECT u.id, u.model, u.class_id, ab.p * u.s FROM ab JOIN class_tree t ON t.parent_id = ab.class_id
    JOIN u ON u.id = ab.id AND u.model = ab.model AND u.class_id = t.class_id),
ok AS (SELECT ab.*, t.parent_id,
              row_number() OVER (PARTITION BY ab.id, ab.model, t.parent_id ORDER BY ab.p DESC, ab.class_id) = 1
              AND ab.p > 0.5 AS good
       FROM ab JOIN class_tree t USING (class_id)),
ch(id, model, class_id, p, depth) AS (
  SELECT id, model, class_id, p, 1 FROM ok WHERE parent_id = -1 AND good
  UNION ALL
  SELECT ok.id, ok.model, ok.class_id, ok.p, ch.depth + 1 FROM ch
    JOIN ok ON ok.id = ch.id AND ok.model = ch.model AND ok.parent_id = ch.class_id AND ok.good),
last AS (SELECT DISTINCT ON (id, model) id, model, class_id, p FROM ch ORDER BY id, model, depth DESC)
SELECT e.id, e.model, last.class_id, last.p AS prob FROM e LEFT JOIN last USING (id, model)
"""

EXPAND_LABEL_HIERARCHY_SQL = """
WITH RECURSIVE anc(id, class_id) AS (
  SELECT id, label FROM samples WHERE label IS NOT NULL
  UNION ALL
  SELECT anc.id, t.parent_id FROM anc JOIN class_tree t ON t.class_id = anc.class_id WHERE t.parent_id <> -1),
ones AS (SELECT DISTINCT anc.id, anc.class_id, t.parent_id FROM anc JOIN class_tree t USING (class_id)),
g AS (SELECT s.id, t.class_id, t.parent_id FROM samples s JOIN class_tree t ON s.label IS NOT NULL),
v AS (SELECT g.id, g.class_id,
             CASE WHEN EXISTS (SELECT 1 FROM ones o WHERE o.id = g.id AND o.class_id = g.class_id) THEN 1
                  WHEN EXISTS (SELECT 1 FROM ones o WHERE o.id = g.id AND o.parent_id = g.parent_id) THEN 0 END AS v
      FROM g)
SELECT id, list(v ORDER BY class_id) AS target FROM v GROUP BY id
"""

HIERARCHY_LOSS_SQL = f"""
WITH {_ENSEMBLE}, t AS ({EXPAND_LABEL_HIERARCHY_SQL}),
u AS (SELECT e.id, model, c.class_id, c.parent_id, scores[c.class_id + 1] AS score, target[c.class_id + 1] AS target
      FROM e JOIN t USING (id) CROSS JOIN class_tree c),
g AS (SELECT model, parent_id, id, sum((score - target) ** 2) AS s, sum(abs(score - target)) AS a,
             arg_min(target, (-score, class_id)) AS hit
      FROM u WHERE target IS NOT NULL GROUP BY ALL)
SELECT model, parent_id, count(*) AS n_items, sum(s) AS sse, sum(a) AS l1, sum(s) / count(*) AS mean_sse, avg(hit) AS accuracy
FROM g GROUP BY ALL
"""

WATCHLIST_HITS_SQL = f"""
WITH {_ENSEMBLE},
u AS (SELECT id, CAST(generate_subscripts(scores, 1) - 1 AS INTEGER) AS class_id, unnest(scores) AS score
      FROM e WHERE model = 'm_beta'),
h AS (SELECT u.* FROM u JOIN class_tree t USING (class_id)
      WHERE t.name IN ('pedestrian', 'rider', 'dog') AND score > 0.01),
b AS (SELECT DISTINCT ON (id) id, class_id AS best_class, score AS best_score FROM h ORDER BY id, score DESC, class_id)
SELECT b.id, s.video_id, s.frame, best_class, best_score FROM b JOIN samples s USING (id)
"""

SMOOTHED_ALERTS_SQL = f"""
WITH RECURSIVE {_ENSEMBLE},
it AS (SELECT s.video_id, s.frame, s.id, 0.6 * e.scores[2] + e.scores[3] AS threat,
              row_number() OVER (PARTITION BY s.video_id ORDER BY s.frame, s.id) AS i
       FROM e JOIN samples s USING (id) WHERE e.model = 'm_beta'),
w AS (SELECT video_id, frame, id, threat, i, 0.2 * threat AS sm FROM it WHERE i = 1
      UNION ALL
      SELECT it.video_id, it.frame, it.id, it.threat, it.i, 0.2 * it.threat + 0.8 * w.sm
      FROM w JOIN it ON it.video_id = w.video_id AND it.i = w.i + 1)
SELECT video_id, frame, id, threat, sm AS smoothed,
       CASE WHEN sm > 0.97 THEN 'high' WHEN sm > 0.57 THEN 'medium' ELSE 'none' END AS level
FROM w
"""

ATTACH_LABELS_SQL = """
WITH s AS (SELECT video_id, frame, list(DISTINCT class_id) FILTER (WHERE class_id BETWEEN 0 AND 79) AS cs,
                  count(*) AS n_boxes
           FROM annotated_boxes GROUP BY ALL)
SELECT video_id, frame,
       list_transform(range(80), lambda k: CAST(list_contains(coalesce(cs, []), k) AS INTEGER)) AS tags, n_boxes
FROM s
"""

ASSIGN_GRID_TARGETS_SQL = """
WITH b AS (SELECT video_id, frame, CAST(floor(cy * 13) AS INTEGER) AS row, CAST(floor(cx * 13) AS INTEGER) AS col,
                  class_id, cx * 13 - floor(cx * 13) AS x_off, cy * 13 - floor(cy * 13) AS y_off, w, h
           FROM annotated_boxes WHERE w >= 0.005 AND h >= 0.005 AND cx >= 0 AND cx < 1 AND cy >= 0 AND cy < 1)
SELECT DISTINCT ON (video_id, frame, row, col) video_id, frame, row, col, class_id, x_off, y_off, w, h
FROM b ORDER BY video_id, frame, row, col, class_id, x_off, y_off, w, h
"""

ANCHOR_TARGETS_SQL = """
WITH b AS (SELECT row_number() OVER () AS n, *, 13 * cx AS x, 13 * cy AS y, 13 * w AS bw, 13 * h AS bh FROM annotated_boxes
           WHERE w >= 0.001 AND h >= 0.001 AND cx >= 0 AND cx < 1 AND cy >= 0 AND cy < 1),
a AS (SELECT DISTINCT anchor, anchor_w, anchor_h FROM detector_weights),
f AS (SELECT *, least(bw, anchor_w) * least(bh, anchor_h) AS common FROM b CROSS JOIN a)
SELECT DISTINCT ON (n) video_id, frame, class_id, floor(y)::INT AS row, floor(x)::INT AS col, anchor,
       common / (bw * bh + anchor_w * anchor_h - common) AS iou, x - floor(x) AS x_off, y - floor(y) AS y_off,
       ln(bw / anchor_w) AS log_w, ln(bh / anchor_h) AS log_h
FROM f ORDER BY n, iou DESC, anchor
"""

NORMALIZE_FEATURES_SQL = """
WITH u AS (SELECT id, unnest(features) AS v, generate_subscripts(features, 1) AS j FROM samples),
st AS (SELECT j, avg(CAST(v AS DOUBLE)) FILTER (WHERE NOT isnan(v)) AS m,
              stddev_samp(CAST(v AS DOUBLE)) FILTER (WHERE NOT isnan(v)) AS s FROM u GROUP BY j)
SELECT u.id, list(CASE WHEN isnan(u.v) THEN CAST('NaN' AS DOUBLE) ELSE (CAST(u.v AS DOUBLE) - m) / (s + 0.000001) END
                  ORDER BY u.j) AS features
FROM u JOIN st USING (j) GROUP BY u.id
"""

SOFTEN_LABELS_SQL = """
SELECT id, list_transform(range(17), lambda j: CASE WHEN j = label THEN CAST(0.1 AS DOUBLE) / 17 + 0.9
                                                    ELSE CAST(0.1 AS DOUBLE) / 17 END) AS target
FROM samples WHERE label IS NOT NULL
"""

KFOLD_SPLIT_SQL = """
WITH r AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS r, count(*) OVER () AS n FROM samples)
SELECT id, CAST(((r + 1) * 10 + n - 1) // n - 1 AS INTEGER) AS fold FROM r
"""

CONCAT_DATASETS_SQL = """
SELECT id, features, label FROM samples UNION ALL SELECT id, features, label FROM samples
"""
