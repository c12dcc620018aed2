"""How large a vehicle of a class appears in a video.

The expected area is a product of effects: of the class, of the picture size,
of the video, and of the class in that video.  Each effect is the mean ratio of
real and so far expected areas, drawn towards 1 as if ``PRIOR`` more vehicles
had met the expectation exactly; a video with few vehicles thus stays near what
others suggest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIOR = 1.0
EFFECTS = {
    "class": ["y_class"],
    "picture": ["width", "height"],
    "video": ["video_id"],
    "class_in_video": ["video_id", "y_class"],
}


def fit_sizes(items: DataFrame, prior: float = PRIOR) -> dict[str, DataFrame]:
    """The effects, one table each, learnt from ``items`` with an ``area``.

    The first table, ``overall``, has one row: the mean area.
    """
    overall = items.agg(F.coalesce(F.avg("area"), F.lit(0.0)).alias("expected"))
    model = {"overall": overall}
    fitted = items.where("area > 0").select("area", *{c for keys in EFFECTS.values() for c in keys})
    fitted = fitted.withColumn("expected", F.lit(overall.first()["expected"]))
    for name, keys in EFFECTS.items():
        ratio = (F.sum(F.col("area") / F.col("expected")) + prior) / (F.count("*") + prior)
        model[name] = fitted.groupBy(*keys).agg(ratio.alias("effect"))
        fitted = _applied(fitted, model[name], keys)
    return model


def _applied(items: DataFrame, effects: DataFrame, keys: list[str]) -> DataFrame:
    """``expected`` times the effect; 1 for what the model has not seen."""
    return (
        items.join(effects, keys, "left")
        .withColumn("expected", F.col("expected") * F.coalesce("effect", F.lit(1.0)))
        .drop("effect")
    )


def predict_sizes(items: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """``items`` with the ``expected`` area of their class and video."""
    out = items.withColumn("expected", F.lit(model["overall"].first()["expected"]))
    for name, keys in EFFECTS.items():
        out = _applied(out, model[name], keys)
    return out


def size_errors(predicted: DataFrame) -> DataFrame:
    """Items, mean absolute error and share of the variance explained (``r2``)."""
    error = F.col("area") - F.col("expected")
    return predicted.agg(
        F.count("*").alias("n"),
        F.avg(F.abs(error)).alias("mean_error"),
        (1 - F.try_divide(F.sum(error * error), F.var_pop("area") * F.count("*"))).alias("r2"),
    )
