"""Training-set preparation: labels, targets, normalisation, splits and sampling.

Row-level randomness is a hash of a seed and the row's key, so a sample's
draw never depends on partitioning, row order or other rows.  Rankings over
the whole table use range-partitioned dense positions, never a single
global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.running import dense_positions, uniform01

N_DETECTOR_CLASSES = 80


def attach_labels(annotated: DataFrame, n_classes: int = N_DETECTOR_CLASSES) -> DataFrame:
    """Multi-hot class tags per annotated frame and its number of boxes.

    A frame's distinct classes are at most ``n_classes``, so the per-frame set
    is bounded.
    """
    valid = F.when((F.col("class_id") >= 0) & (F.col("class_id") < n_classes), F.col("class_id"))
    per_frame = annotated.groupBy("video_id", "frame").agg(
        F.collect_set(valid).alias("_set"), F.count(F.lit(1)).alias("n_boxes")
    )
    tags = F.transform(
        F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda k: F.array_contains(F.col("_set"), k).cast("int")
    )
    return per_frame.select("video_id", "frame", tags.alias("tags"), "n_boxes")


def label_by_text(items: DataFrame, text_col: str, labels: tuple[str, ...]) -> DataFrame:
    """``items`` with the labels whose names occur in a text.

    Names match as plain text, in their own case and also inside words.  Adds
    target (1 or 0 for each label), n_labels, label (null unless exactly one
    applies) and status: ok, none or several.  A null text has no labels.
    """
    found = [F.coalesce(F.contains(F.col(text_col), F.lit(name)), F.lit(False)) for name in labels]
    n_labels = sum((f.cast("int") for f in found[1:]), found[0].cast("int"))
    only = F.coalesce(*(F.when(f, name) for f, name in zip(found, labels)))
    return items.select(
        "*",
        F.array(*(f.cast("int") for f in found)).alias("target"),
        n_labels.alias("n_labels"),
        F.when(n_labels == 1, only).alias("label"),
        F.when(n_labels == 1, "ok").when(n_labels == 0, "none").otherwise("several").alias("status"),
    )


# training grid side and the smallest box side that gets a target
GRID_SIDE = 13
MIN_TARGET_SIDE = 0.005


def assign_grid_targets(annotated: DataFrame, side: int = GRID_SIDE) -> DataFrame:
    """One target per grid cell holding a box centre: cell offsets, size and class.

    When several boxes share a cell, the one with the smallest (class, offsets,
    size) wins, so the choice is reproducible.
    """
    boxes = annotated.filter(
        (F.col("w") >= MIN_TARGET_SIDE)
        & (F.col("h") >= MIN_TARGET_SIDE)
        & (F.col("cx") >= 0)
        & (F.col("cx") < 1)
        & (F.col("cy") >= 0)
        & (F.col("cy") < 1)
    )
    col = F.floor(F.col("cx") * side).cast("int")
    row = F.floor(F.col("cy") * side).cast("int")
    cells = boxes.select(
        "video_id",
        "frame",
        row.alias("row"),
        col.alias("col"),
        F.struct(
            "class_id",
            (F.col("cx") * side - col).alias("x_off"),
            (F.col("cy") * side - row).alias("y_off"),
            "w",
            "h",
        ).alias("t"),
    )
    return cells.groupBy("video_id", "frame", "row", "col").agg(F.min("t").alias("t")).select(
        "video_id", "frame", "row", "col", "t.class_id", "t.x_off", "t.y_off", "t.w", "t.h"
    )


# boxes narrower or lower than this are slips of the annotator's hand
MIN_ANCHOR_SIDE = 0.001


def anchor_targets(annotated: DataFrame, outputs: DataFrame, side: int = GRID_SIDE) -> DataFrame:
    """Every annotated box as a training target of the anchor-grid detector.

    ``outputs`` describes the detector and names its few anchors, with sizes in
    cells.  A box belongs to the cell of its centre and to the anchor whose
    shape fits best (greatest IoU around one centre, smaller anchor on ties).
    All boxes of a cell are kept, and each can be rebuilt from its row.
    """
    anchors = outputs.select("anchor", "anchor_w", "anchor_h").distinct().collect()
    x, y, w, h = (F.col(c) * side for c in ("cx", "cy", "w", "h"))

    def fit(anchor):
        common = F.least(w, F.lit(anchor.anchor_w)) * F.least(h, F.lit(anchor.anchor_h))
        return F.struct(
            (common / (w * h + anchor.anchor_w * anchor.anchor_h - common)).alias("iou"),
            F.lit(-anchor.anchor).alias("minus"),
            F.lit(anchor.anchor_w).alias("w"),
            F.lit(anchor.anchor_h).alias("h"),
        )

    inside = (F.col("cx") >= 0) & (F.col("cx") < 1) & (F.col("cy") >= 0) & (F.col("cy") < 1)
    large = (F.col("w") >= MIN_ANCHOR_SIDE) & (F.col("h") >= MIN_ANCHOR_SIDE)
    return (
        annotated.where(inside & large)
        .withColumn("best", F.array_max(F.array(*map(fit, anchors))))
        .select(
            "video_id",
            "frame",
            "class_id",
            F.floor(y).cast("int").alias("row"),
            F.floor(x).cast("int").alias("col"),
            (-F.col("best.minus")).alias("anchor"),
            "best.iou",
            (x - F.floor(x)).alias("x_off"),
            (y - F.floor(y)).alias("y_off"),
            F.ln(w / F.col("best.w")).alias("log_w"),
            F.ln(h / F.col("best.h")).alias("log_h"),
        )
    )


# added to the standard deviation before dividing
NORMALISE_EPS = 0.000001


def normalize_features(samples: DataFrame, eps: float = NORMALISE_EPS) -> DataFrame:
    """Per-feature z-scores over all samples (sample standard deviation plus
    ``eps``), ignoring NaN values; NaN stays NaN.

    The statistics come from one partially aggregated pass and have one row
    per feature index, a size bounded by the vector width rather than the
    data; they are read back once and applied as literal arrays.
    """
    cells = samples.select(F.posexplode("features").alias("j", "v")).select(
        "j", F.when(~F.isnan("v"), F.col("v").cast("double")).alias("v")
    )
    stats = {
        int(r.j): (r.m, r.s)
        for r in cells.groupBy("j").agg(F.avg("v").alias("m"), F.stddev_samp("v").alias("s")).collect()
    }
    width = max(stats) + 1 if stats else 0
    means = F.array(*[F.lit(stats.get(j, (None, None))[0]).cast("double") for j in range(width)])
    sds = F.array(*[F.lit(stats.get(j, (None, None))[1]).cast("double") for j in range(width)])
    norm = F.transform(
        "features",
        lambda x, j: F.when(F.isnan(x), F.lit(float("nan"))).otherwise(
            (x.cast("double") - F.try_element_at(means, j + 1)) / (F.try_element_at(sds, j + 1) + eps)
        ),
    )
    return samples.select("id", norm.alias("features"))


def soften_labels(samples: DataFrame, eps: float = 0.1, k: int = 17) -> DataFrame:
    """Label smoothing: ``eps / k + (1 - eps)`` at the label, ``eps / k`` elsewhere."""
    target = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda j: F.when(j == F.col("label"), F.lit(eps / k + (1 - eps))).otherwise(F.lit(eps / k)),
    )
    return samples.filter(F.col("label").isNotNull()).select("id", target.alias("target"))


def kfold_split(samples: DataFrame, k: int = 10) -> DataFrame:
    """Contiguous folds by id rank: fold i holds ranks ``[i n div k, (i+1) n div k)``."""
    ranked = dense_positions(samples.select("id"), ["id"], "r")
    n = F.col("n_total")
    fold = F.floor(((F.col("r") + 1) * k + n - 1) / n) - 1
    return ranked.select("id", fold.cast("int").alias("fold"))


def holdout_split(samples: DataFrame, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Hold out about ``fraction`` of samples, decided per id by a seeded hash."""
    test = uniform01(seed, F.col("id")) < fraction
    return samples.select("id", F.when(test, "test").otherwise("train").alias("split"))


def shuffle_rows(samples: DataFrame, seed: int = 7) -> DataFrame:
    """A reproducible permutation: positions 0..n-1 in the order of a seeded hash of the id."""
    keyed = samples.select("id", F.xxhash64(F.lit(seed), F.col("id")).alias("_h"))
    return dense_positions(keyed, ["_h", "id"], "position").select("id", "position")


def bootstrap_sample(samples: DataFrame, seed: int = 7) -> DataFrame:
    """n draws with replacement: draw d takes the sample at a uniform index.

    Samples are numbered 0..n-1 by id; draws are generated by ``range`` and
    joined on the drawn index, so no side is ever collected.
    """
    spark = samples.sparkSession
    ranked = dense_positions(samples.select("id", "label"), ["id"], "_pos")
    n = ranked.select("n_total").limit(1).collect()
    total = int(n[0][0]) if n else 0
    draws = spark.range(total).select(
        F.col("id").alias("draw"),
        F.floor(uniform01(seed, F.col("id")) * total).cast("long").alias("_pos"),
    )
    return draws.join(ranked.select("_pos", "id", "label"), "_pos").select("draw", "id", "label")


def concat_datasets(*datasets: DataFrame) -> DataFrame:
    """Multiset union of datasets with the same columns, duplicates kept."""
    out = datasets[0]
    for d in datasets[1:]:
        out = out.unionByName(d)
    return out


# largest share of the image a random crop may cut from each side
CROP_JITTER = 0.2
# boxes narrower or lower than this after clipping are dropped
MIN_AUGMENTED_SIDE = 0.001
# boxes kept per image after augmentation
MAX_BOXES = 90


def augmentation_params(images: DataFrame, seed: int = 7, jitter: float = CROP_JITTER) -> DataFrame:
    """Per-image random crop (left, top, right, bottom cut, each up to
    ``jitter``) and horizontal flip, drawn from a seeded hash of the image key."""
    def draw(i):
        return uniform01(seed, F.lit(i), F.col("video_id"), F.col("frame"))

    return images.select(
        "video_id",
        "frame",
        (draw(0) * 2 * jitter - jitter).alias("cut_left"),
        (draw(1) * 2 * jitter - jitter).alias("cut_top"),
        (draw(2) * 2 * jitter - jitter).alias("cut_right"),
        (draw(3) * 2 * jitter - jitter).alias("cut_bottom"),
        (draw(4) < 0.5).alias("flip"),
    )


def augment_boxes(boxes: DataFrame, params: DataFrame, max_boxes: int = MAX_BOXES, seed: int = 7) -> DataFrame:
    """Move each image's boxes into its random crop: shift and scale to the
    crop window (a negative cut pads, so the image shrinks), mirror when
    flipped, clip to [0, 1], drop slivers and keep at most ``max_boxes`` per
    image in a seeded order.  The per-image window is bounded, so the cap is a
    window over one image's boxes.
    """
    from pyspark.sql import Window

    joined = boxes.join(params, ["video_id", "frame"])
    sx = 1.0 / (1.0 - F.col("cut_left") - F.col("cut_right"))
    sy = 1.0 / (1.0 - F.col("cut_top") - F.col("cut_bottom"))
    x1 = (F.col("cx") - F.col("w") / 2 - F.col("cut_left")) * sx
    x2 = (F.col("cx") + F.col("w") / 2 - F.col("cut_left")) * sx
    y1 = (F.col("cy") - F.col("h") / 2 - F.col("cut_top")) * sy
    y2 = (F.col("cy") + F.col("h") / 2 - F.col("cut_top")) * sy
    fx1 = F.when(F.col("flip"), 1 - x2).otherwise(x1)
    fx2 = F.when(F.col("flip"), 1 - x1).otherwise(x2)

    def clip(c):
        return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))

    moved = joined.select(
        "video_id", "frame", "class_id",
        clip(fx1).alias("_x1"), clip(y1).alias("_y1"), clip(fx2).alias("_x2"), clip(y2).alias("_y2"),
    ).filter((F.col("_x2") - F.col("_x1") >= MIN_AUGMENTED_SIDE) & (F.col("_y2") - F.col("_y1") >= MIN_AUGMENTED_SIDE))
    order = F.xxhash64(F.lit(seed), "class_id", "_x1", "_y1", "_x2", "_y2")
    ranked = moved.withColumn(
        "_r", F.row_number().over(Window.partitionBy("video_id", "frame").orderBy(order, "class_id", "_x1", "_y1", "_x2", "_y2"))
    ).filter(F.col("_r") <= max_boxes)
    return ranked.select(
        "video_id",
        "frame",
        "class_id",
        ((F.col("_x1") + F.col("_x2")) / 2).alias("cx"),
        ((F.col("_y1") + F.col("_y2")) / 2).alias("cy"),
        (F.col("_x2") - F.col("_x1")).alias("w"),
        (F.col("_y2") - F.col("_y1")).alias("h"),
    )


def normalize_rows(samples: DataFrame) -> DataFrame:
    """Per-sample z-score of the feature vector (population variance), NaN
    values left out of the statistics and kept as NaN."""
    valid = F.filter("features", lambda x: ~F.isnan(x))
    n = F.size(valid)
    mean = F.aggregate(valid, F.lit(0.0), lambda s, x: s + x.cast("double")) / n
    var = F.aggregate(valid, F.lit(0.0), lambda s, x: s + (x.cast("double") - F.col("_m")) ** 2) / F.col("_n")
    staged = samples.select("id", "features", mean.alias("_m"), n.alias("_n"))
    staged = staged.withColumn("_sd", F.sqrt(var))
    return staged.select(
        "id",
        F.transform(
            "features",
            lambda x: F.when(F.isnan(x), F.lit(float("nan"))).otherwise(
                F.coalesce(F.try_divide(x.cast("double") - F.col("_m"), F.col("_sd")), F.lit(0.0))
            ),
        ).alias("features"),
    )


def scale_features(samples: DataFrame, scale: float, shift: float) -> DataFrame:
    """``features * scale + shift`` element-wise."""
    return samples.select("id", F.transform("features", lambda x: x.cast("double") * scale + shift).alias("features"))


# weight of the teacher's scores when softening labels with a teacher model
TEACHER_WEIGHT = 0.9


def soften_with_teacher(samples: DataFrame, teacher: DataFrame, weight: float = TEACHER_WEIGHT) -> DataFrame:
    """Targets ``weight * teacher + (1 - weight) * one_hot(label)`` for labelled
    samples that the teacher scored (``teacher`` has ``id, scores``)."""
    joined = samples.filter(F.col("label").isNotNull()).select("id", "label").join(teacher.select("id", "scores"), "id")
    return joined.select(
        "id",
        F.transform(
            "scores", lambda s, j: weight * s + (1 - weight) * F.when(j == F.col("label"), 1.0).otherwise(0.0)
        ).alias("target"),
    )


def build_class_masks(rle: DataFrame, width: int, height: int, n_classes: int, keys=("video_id", "frame")) -> DataFrame:
    """Per-class pixel masks of each image from run-length rows.

    ``rle`` rows hold ``class_id`` and ``runs``: alternating run lengths over
    the row-major pixels, starting with a run of 0s.  Rows of one class are
    OR-ed; class ``n_classes`` is the background (pixels no class covers).
    Masks are arrays of 0/1 of length width * height; an image's runs are
    bounded by its pixel count.
    """
    keys = list(keys)
    starts = F.transform(
        "runs", lambda r, i: F.struct(i.alias("i"), F.aggregate(F.slice("runs", 1, i), F.lit(0), lambda s, x: s + x).alias("s"), r.alias("n"))
    )
    ones = F.filter(starts, lambda x: (x["i"] % 2 == 1) & (x["n"] > 0))
    spans = rle.select(*keys, "class_id", ones.alias("iv"))

    def mask(col):
        return F.transform(
            F.sequence(F.lit(0), F.lit(width * height - 1)),
            lambda p: F.exists(col, lambda iv: (p >= iv["s"]) & (p < iv["s"] + iv["n"])).cast("int"),
        )

    per_class = spans.groupBy(*keys, "class_id").agg(F.flatten(F.collect_list("iv")).alias("iv"))
    classes = per_class.select(*keys, "class_id", mask(F.col("iv")).alias("mask"))
    covered = spans.groupBy(*keys).agg(F.flatten(F.collect_list("iv")).alias("iv"))
    background = covered.select(
        *keys, F.lit(n_classes).alias("class_id"), F.transform(mask(F.col("iv")), lambda m: 1 - m).alias("mask")
    )
    return classes.unionByName(background)


# colour jitter ranges: hue shift (fraction of the circle), saturation and exposure factors
HUE_JITTER = 0.1
SATURATION_JITTER = 1.5
EXPOSURE_JITTER = 1.5


def colour_params(params: DataFrame, seed: int = 7) -> DataFrame:
    """Add hue, saturation and exposure draws to per-image crop parameters;
    factors are drawn uniformly in log space between 1/j and j."""
    import math

    def draw(i):
        return uniform01(seed, F.lit(100 + i), F.col("video_id"), F.col("frame"))

    return params.select(
        "*",
        (draw(0) * 2 * HUE_JITTER - HUE_JITTER).alias("hue"),
        F.exp((draw(1) * 2 - 1) * math.log(SATURATION_JITTER)).alias("saturation"),
        F.exp((draw(2) * 2 - 1) * math.log(EXPOSURE_JITTER)).alias("exposure"),
    )
