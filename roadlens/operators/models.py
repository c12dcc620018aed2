"""Classifiers over crop feature vectors with MLlib.

Training and prediction are distributed MLlib jobs; the feature arrays are
turned into vectors by a JVM function, not a Python UDF.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _no_nan(features: str = "features"):
    return ~F.exists(F.col(features), lambda x: F.isnan(x))


def holdout_rows(samples: DataFrame, modulus: int = 5) -> DataFrame:
    """Samples kept out of training: every id divisible by ``modulus``."""
    return samples.filter(F.pmod(F.col("id"), F.lit(modulus)) == 0)


def training_rows(samples: DataFrame, modulus: int = 5) -> DataFrame:
    return samples.filter(
        F.col("label").isNotNull() & _no_nan() & (F.pmod(F.col("id"), F.lit(modulus)) != 0)
    )


def fit_classifier(samples: DataFrame, max_iter: int = 60, reg: float = 1e-4) -> LogisticRegressionModel:
    """Multinomial logistic regression on the feature vectors."""
    train = training_rows(samples).select(
        array_to_vector("features").alias("fv"), F.col("label").cast("double").alias("y")
    )
    model = LogisticRegression(
        featuresCol="fv", labelCol="y", family="multinomial", maxIter=max_iter, regParam=reg
    )
    return model.fit(train)


def predict_classes(model: LogisticRegressionModel, samples: DataFrame) -> DataFrame:
    """Predicted class of every sample whose features have no NaN."""
    scored = model.transform(samples.filter(_no_nan()).select("id", array_to_vector("features").alias("fv")))
    return scored.select("id", F.col("prediction").cast("int").alias("predicted"))


def leaf_accuracy(predictions: DataFrame, samples: DataFrame, class_tree: DataFrame, modulus: int = 5) -> DataFrame:
    """Held-out accuracy on samples whose label is a leaf class."""
    parents = class_tree.select(F.col("parent_id").alias("label")).distinct()
    held = holdout_rows(samples).filter(F.col("label").isNotNull()).join(F.broadcast(parents), "label", "left_anti")
    return held.join(predictions, "id").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy")
    )


def score_batches(
    df: DataFrame,
    make_model,
    input_col: str,
    width: int,
    return_type,
    out_col: str = "prediction",
    batch_size: int = 1024,
) -> DataFrame:
    """Apply a user-supplied model to every row in Arrow batches.

    ``make_model()`` is called once per Python worker and returns a function
    from a ``(batch, width)`` float array to one output per row; Spark
    streams batches of ``batch_size`` rows through it.
    """
    from pyspark.ml.functions import predict_batch_udf

    scorer = predict_batch_udf(make_model, return_type=return_type, batch_size=batch_size, input_tensor_shapes=[[width]])
    return df.withColumn(out_col, scorer(F.col(input_col)))


def class_centroids(samples: DataFrame) -> dict[int, list[float]]:
    """Mean feature vector of each labelled class (rows with NaN left out).

    One row per class comes back: the result is bounded by the label set.
    """
    cells = (
        samples.filter(F.col("label").isNotNull() & _no_nan())
        .select("label", F.posexplode("features").alias("j", "v"))
        .groupBy("label", "j")
        .agg(F.avg(F.col("v").cast("double")).alias("m"))
    )
    out: dict[int, dict[int, float]] = {}
    for r in cells.collect():
        out.setdefault(int(r.label), {})[int(r.j)] = float(r.m)
    return {c: [v[j] for j in sorted(v)] for c, v in out.items()}


def nearest_centroid_model(centroids: dict[int, list[float]]):
    """A model factory: the class of the nearest centroid (smallest class on ties)."""
    import numpy as np

    classes = sorted(centroids)
    table = np.array([centroids[c] for c in classes], dtype=np.float64)
    labels = np.array(classes, dtype=np.int32)

    def make():
        def predict(x):
            d = ((x[:, None, :].astype(np.float64) - table[None]) ** 2).sum(axis=2)
            return labels[np.argmin(d, axis=1)]

        return predict

    return make
