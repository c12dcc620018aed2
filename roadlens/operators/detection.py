"""Detection post-processing and detection-table analytics.

Candidates are network outputs before suppression: a centre box normalised
to the square network input and one score per class.  Detections are integer
pixel boxes with a class and a percent confidence.

Suppression is a greedy fold per frame (a box survives only if no earlier
*survivor* overlaps it), so it cannot be an anti-join.  A frame's candidates
are bounded by the network's output grid, so each frame is folded inside one
JVM expression (``aggregate`` over the sorted candidate array), with no
Python in the loop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.boxes import box_cols, centre_box, exact_centre, intersection, iou, overlapping_pairs
from roadlens.functions.running import dense_positions, running_aggregate

FRAME = ["video_id", "frame"]

# vehicle classes of the detector's label set (car, bus, truck)
VEHICLE_CLASSES = (2, 5, 7)
# a class-28 box at least this large on both sides is really a car
SUITCASE_CLASS = 28
CAR_CLASS = 2
MISREAD_MIN_SIDE = 40
# boxes at least this share of the frame width / height are ghosts
MAX_WIDTH_SHARE = 0.5
MAX_HEIGHT_SHARE = 0.6


def clean_detections(detections: DataFrame, videos: DataFrame) -> DataFrame:
    """Drop oversized boxes, number kept boxes per frame, fix the class-28
    confusion and flag vehicles.  Only videos of known size take part."""
    size = videos.filter(F.col("width").isNotNull() & F.col("height").isNotNull()).select(
        "video_id", F.col("width").alias("_W"), F.col("height").alias("_H")
    )
    w = F.col("x_max") - F.col("x_min")
    h = F.col("y_max") - F.col("y_min")
    kept = detections.join(size, "video_id").filter(
        (w < (F.col("_W") * MAX_WIDTH_SHARE).cast("int")) & (h < (F.col("_H") * MAX_HEIGHT_SHARE).cast("int"))
    )
    fixed_class = F.when(
        (F.col("y_class") == SUITCASE_CLASS) & (w > MISREAD_MIN_SIDE) & (h > MISREAD_MIN_SIDE), F.lit(CAR_CLASS)
    ).otherwise(F.col("y_class"))
    numbered = kept.withColumn("obj_id", F.row_number().over(Window.partitionBy(*FRAME).orderBy("pos")))
    return numbered.select(
        "video_id",
        "frame",
        "pos",
        F.col("obj_id").cast("int"),
        fixed_class.alias("y_class"),
        "x_min",
        "y_min",
        "x_max",
        "y_max",
        "confidence",
        fixed_class.isin(*VEHICLE_CLASSES).alias("is_vehicle"),
    )


# grid cell (pixels) used to find overlapping boxes
PIXEL_CELL = 128


def overlap_pairs(detections: DataFrame, cell: int = PIXEL_CELL) -> DataFrame:
    """Every pair of boxes of a frame with a positive-area intersection."""
    pairs = overlapping_pairs(detections, detections, FRAME, cell, ["pos"], ["pos"]).filter(
        F.col("a_pos") < F.col("b_pos")
    )
    a = tuple(c.cast("long") for c in box_cols("a_"))
    b = tuple(c.cast("long") for c in box_cols("b_"))
    inter = intersection(a, b)
    area_a = (a[2] - a[0]) * (a[3] - a[1])
    area_b = (b[2] - b[0]) * (b[3] - b[1])
    union = area_a + area_b - inter
    io = F.coalesce(F.try_divide(inter.cast("double"), union.cast("double")), F.lit(0.0))
    ios = F.coalesce(F.try_divide(inter.cast("double"), F.least(area_a, area_b).cast("double")), F.lit(0.0))
    return pairs.select(
        "video_id",
        "frame",
        F.col("a_pos").alias("pos_a"),
        F.col("b_pos").alias("pos_b"),
        inter.alias("intersection"),
        union.alias("union_area"),
        io.alias("iou"),
        ios.alias("ios"),
        (io > 0.6).alias("high_overlap"),
    )


def crowding(clean: DataFrame, cell: int = PIXEL_CELL) -> DataFrame:
    """Each vehicle box's largest IoU with another vehicle box of its frame, 0 when alone."""
    veh = clean.filter("is_vehicle").select("video_id", "frame", "pos", "x_min", "y_min", "x_max", "y_max")
    pairs = overlapping_pairs(veh, veh, FRAME, cell, ["pos"], ["pos"]).filter(
        F.col("a_pos") != F.col("b_pos")
    )
    best = pairs.groupBy("video_id", "frame", F.col("a_pos").alias("pos")).agg(
        F.max(iou(box_cols("a_"), box_cols("b_"))).alias("_c")
    )
    return veh.select(*FRAME, "pos").join(best, [*FRAME, "pos"], "left").select(
        *FRAME, "pos", F.coalesce(F.col("_c"), F.lit(0.0)).alias("crowding")
    )


# squared pixel distance within which a labeller box can confirm a track point
NEAR_D2 = 100000
# grid cell at least the search radius, so matches lie in the 3x3 neighbourhood
NEAR_CELL = 317


def nearest_detection(track_log: DataFrame, clean: DataFrame) -> DataFrame:
    """For each vehicle point (smallest obj_id row per frame) the nearest
    vehicle box of the newer labeller run within squared distance 100000.

    Candidates are bucketed by grid cell; each point looks only at the 3x3
    cells around it, so no frame is ever cross-joined.
    """
    from roadlens.operators.trajectories import vehicle_boxes

    points = vehicle_boxes(track_log).select(
        *FRAME,
        "car_id",
        exact_centre(F.col("x_min"), F.col("x_max")).alias("px"),
        exact_centre(F.col("y_min"), F.col("y_max")).alias("py"),
    )
    cands = clean.filter("is_vehicle").select(
        *FRAME,
        "pos",
        exact_centre(F.col("x_min"), F.col("x_max")).alias("qx"),
        exact_centre(F.col("y_min"), F.col("y_max")).alias("qy"),
    )
    cands = cands.withColumn("_gx", F.floor(F.col("qx") / NEAR_CELL)).withColumn(
        "_gy", F.floor(F.col("qy") / NEAR_CELL)
    )
    around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    probes = (
        points.filter(F.col("px").isNotNull() & F.col("py").isNotNull())
        .withColumn("_ox", F.explode(around))
        .withColumn("_oy", F.explode(around))
        .withColumn("_gx", F.floor(F.col("px") / NEAR_CELL) + F.col("_ox"))
        .withColumn("_gy", F.floor(F.col("py") / NEAR_CELL) + F.col("_oy"))
    )
    d2 = (F.col("px") - F.col("qx")) ** 2 + (F.col("py") - F.col("qy")) ** 2
    matches = (
        probes.join(cands, [*FRAME, "_gx", "_gy"])
        .withColumn("d2", d2)
        .filter(F.col("d2") < NEAR_D2)
        .groupBy(*FRAME, "car_id")
        .agg(F.min(F.struct("d2", "pos")).alias("m"))
    )
    return points.join(matches, [*FRAME, "car_id"], "left").select(
        "video_id", "car_id", "frame", F.col("m.pos").alias("pos"), F.col("m.d2").alias("d2")
    )


def detection_track_agreement(nearest: DataFrame) -> DataFrame:
    """Per video: tracked points, points the labeller run confirms, their share
    and mean squared distance."""
    return nearest.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count("pos").alias("n_matched"),
        (F.count("pos") / F.count(F.lit(1))).alias("share"),
        F.avg(F.when(F.col("pos").isNotNull(), F.col("d2"))).alias("mean_d2"),
    )


# relative rank error of percentile_approx is 1 / accuracy
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def box_size_quantiles(clean: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of vehicle box area per class."""
    area = (F.col("x_max") - F.col("x_min")).cast("long") * (F.col("y_max") - F.col("y_min")).cast("long")
    per = clean.filter("is_vehicle").groupBy("y_class").agg(
        F.percentile_approx(area, list(QUANTILES), QUANTILE_ACCURACY).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return per.select(
        "y_class",
        F.posexplode(qs).alias("_i", "q"),
        "_q",
        "n",
    ).select("y_class", "q", F.col("_q")[F.col("_i")].cast("long").alias("area"), "n")


# side of the square network input, pixels
NET_SIZE = 416


def unletterbox_boxes(candidates: DataFrame, videos: DataFrame, net: int = NET_SIZE, carry=()) -> DataFrame:
    """Map candidate boxes from the letterboxed square input back to
    coordinates normalised to the original image; the fitted image size uses
    integer division.  Columns listed in ``carry`` stay."""
    size = videos.filter(F.col("width").isNotNull() & F.col("height").isNotNull()).select(
        "video_id", F.col("width").cast("long").alias("_W"), F.col("height").cast("long").alias("_H")
    )
    wide = (F.lit(net) / F.col("_W")) < (F.lit(net) / F.col("_H"))
    nw = F.when(wide, F.lit(net)).otherwise(F.floor(F.col("_W") * net / F.col("_H"))).cast("double")
    nh = F.when(wide, F.floor(F.col("_H") * net / F.col("_W"))).otherwise(F.lit(net)).cast("double")
    return candidates.join(size, "video_id").select(
        "video_id",
        "frame",
        "cand_id",
        ((F.col("cx") - (F.lit(net) - nw) / 2 / net) / (nw / net)).alias("cx"),
        ((F.col("cy") - (F.lit(net) - nh) / 2 / net) / (nh / net)).alias("cy"),
        (F.col("w") * net / nw).alias("w"),
        (F.col("h") * net / nh).alias("h"),
        "scores",
        "_W",
        "_H",
        *carry,
    )


def _both_boxes(candidates: DataFrame, videos: DataFrame) -> DataFrame:
    """Candidates with their network boxes (``cx, cy, w, h``) and those of the
    original image (``ucx, ucy, uw, uh``)."""
    boxed = candidates.withColumn("_net", F.struct("cx", "cy", "w", "h"))
    image = {"cx": "ucx", "cy": "ucy", "w": "uw", "h": "uh"}
    return unletterbox_boxes(boxed, videos, carry=["_net"]).withColumnsRenamed(image).select("*", "_net.*").drop("_net")


def _survivors(items: Column, threshold: float) -> Column:
    """Greedy suppression over an array of structs sorted by visiting order;
    each struct has corners ``x1, y1, x2, y2``."""

    def overlaps(s, c):
        a = (s["x1"], s["y1"], s["x2"], s["y2"])
        b = (c["x1"], c["y1"], c["x2"], c["y2"])
        return iou(a, b) > threshold

    empty = F.filter(items, lambda _: F.lit(False))
    return F.aggregate(
        items,
        empty,
        lambda acc, c: F.when(F.exists(acc, lambda s: overlaps(s, c)), acc).otherwise(
            F.concat(acc, F.array(c))
        ),
    )


def _box_struct(extra: list[Column]) -> Column:
    x1, y1, x2, y2 = centre_box()
    return F.struct(*extra, x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))


# IoU above which a later candidate is suppressed
NMS_IOU = 0.4
NMS_CLASS_IOU = 0.45


def nms(candidates: DataFrame, threshold: float = NMS_IOU, payload: list[str] | None = None) -> DataFrame:
    """Class-agnostic suppression per frame, visiting candidates by best
    score (ties by smaller cand_id).  Extra ``payload`` columns ride along."""
    payload = payload or []
    best = F.array_max("scores")
    items = candidates.select(
        *FRAME,
        _box_struct([(-best).alias("nb"), F.col("cand_id"), best.alias("best"), *[F.col(c) for c in payload]]).alias("c"),
    )
    per_frame = items.groupBy(*FRAME).agg(F.array_sort(F.collect_list("c")).alias("cs"))
    kept = per_frame.select(*FRAME, F.explode(_survivors(F.col("cs"), threshold)).alias("k"))
    return kept.select(*FRAME, "k.cand_id", "k.best", *[F.col(f"k.{c}").alias(c) for c in payload])


def nms_per_class(candidates: DataFrame, threshold: float = NMS_CLASS_IOU, payload: list[str] | None = None) -> DataFrame:
    """Suppression within each class over candidates scoring above 0 for it,
    visiting by that class's score (ties by smaller cand_id)."""
    payload = payload or []
    per_class = candidates.select(
        *FRAME, "cand_id", "cx", "cy", "w", "h", *payload, F.posexplode("scores").alias("class_id", "score")
    ).filter(F.col("score") > 0)
    items = per_class.select(
        *FRAME,
        "class_id",
        _box_struct([(-F.col("score")).alias("ns"), F.col("cand_id"), F.col("score"), *[F.col(c) for c in payload]]).alias("c"),
    )
    grouped = items.groupBy(*FRAME, "class_id").agg(F.array_sort(F.collect_list("c")).alias("cs"))
    kept = grouped.select(*FRAME, "class_id", F.explode(_survivors(F.col("cs"), threshold)).alias("k"))
    return kept.select(
        *FRAME, "k.cand_id", F.col("class_id").cast("int"), "k.score", *[F.col(f"k.{c}").alias(c) for c in payload]
    )


def _pairwise_suppress(x1, y1, x2, y2, scores, threshold: float) -> None:
    """In-place pairwise score suppression of one frame, candidates in order."""
    n = len(x1)
    area = (x2 - x1) * (y2 - y1)
    for i in range(n - 1):
        ow = np.maximum(np.minimum(x2[i], x2[i + 1:]) - np.maximum(x1[i], x1[i + 1:]), 0)
        oh = np.maximum(np.minimum(y2[i], y2[i + 1:]) - np.maximum(y1[i], y1[i + 1:]), 0)
        inter = ow * oh
        union = area[i] + area[i + 1:] - inter
        with np.errstate(divide="ignore", invalid="ignore"):
            io = np.where(union == 0, 0.0, inter / union)
        for j in np.nonzero(io > threshold)[0] + i + 1:
            lower = scores[i] < scores[j]
            scores[i][lower] = 0.0
            scores[j][~lower] = 0.0


def _pairwise_walk(threshold: float):
    def run(batches):
        pending: list[pd.DataFrame] = []
        key = None

        def flush(parts):
            frame = pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]
            cx, cy = frame["cx"].to_numpy(), frame["cy"].to_numpy()
            w, h = frame["w"].to_numpy(), frame["h"].to_numpy()
            scores = np.array([np.asarray(s, dtype=float) for s in frame["scores"]])
            _pairwise_suppress(cx - w / 2, cy - h / 2, cx + w / 2, cy + h / 2, scores, threshold)
            return frame[["video_id", "frame", "cand_id"]].assign(scores=list(scores))

        for pdf in batches:
            if len(pdf) == 0:
                continue
            out = []
            keys = list(zip(pdf["video_id"].tolist(), pdf["frame"].tolist()))
            start = 0
            for i in range(1, len(keys) + 1):
                if i == len(keys) or keys[i] != keys[start]:
                    if keys[start] != key and pending:
                        out.append(flush(pending))
                        pending = []
                    key = keys[start]
                    pending.append(pdf.iloc[start:i])
                    if i < len(keys):
                        out.append(flush(pending))
                        pending = []
                    start = i
            if out:
                yield pd.concat(out, ignore_index=True)
        if pending:
            yield flush(pending)

    return run


def nms_pairwise(candidates: DataFrame, threshold: float = NMS_IOU) -> DataFrame:
    """For each overlapping pair (IoU > 0.4) in cand_id order, zero the lower
    class score of the two, class by class; the later box loses ties.

    Score updates feed later pairs, so each frame is one sequential pass.
    Candidates are shuffled by frame and sorted, and a streaming pass walks
    the frames of each partition (a frame's candidates are bounded by the
    network grid).
    """
    return (
        candidates.select(*FRAME, "cand_id", "cx", "cy", "w", "h", "scores")
        .repartition(*FRAME)
        .sortWithinPartitions(*FRAME, "cand_id")
        .mapInPandas(_pairwise_walk(threshold), "video_id string, frame int, cand_id int, scores array<double>")
    )


# detections below this best score are dropped
SCORE_THRESHOLD = 0.24
# candidates wider than this share of the image are dropped
MAX_NORM_WIDTH = 0.6


def finalize_detections(kept: DataFrame) -> DataFrame:
    """Integer pixel boxes, best class and percent confidence from suppressed,
    unletterboxed candidates (columns ``cx, cy, w, h, scores, _W, _H``)."""
    best = F.array_max("scores")
    cls = (F.array_position("scores", best) - 1).cast("int")
    W = F.col("_W")
    H = F.col("_H")
    left = ((F.col("cx") - F.col("w") / 2) * W).cast("int")
    right = ((F.col("cx") + F.col("w") / 2) * W).cast("int")
    top = ((F.col("cy") - F.col("h") / 2) * H).cast("int")
    bottom = ((F.col("cy") + F.col("h") / 2) * H).cast("int")
    return kept.withColumn("_p", best).filter((F.col("_p") > SCORE_THRESHOLD) & (F.col("w") <= MAX_NORM_WIDTH)).select(
        "video_id",
        "frame",
        "cand_id",
        cls.alias("y_class"),
        F.greatest(left, F.lit(0)).alias("x_min"),
        F.greatest(top, F.lit(0)).alias("y_min"),
        F.least(right, (W - 1).cast("int")).alias("x_max"),
        F.least(bottom, (H - 1).cast("int")).alias("y_max"),
        (F.col("_p") * 100).cast("int").alias("confidence"),
        "_p",
    )


def suppressed_detections(candidates: DataFrame, videos: DataFrame) -> DataFrame:
    """NMS on the network boxes, carrying the unletterboxed boxes, then
    finalize: one pass over candidates, one shuffle by frame."""
    kept = nms(_both_boxes(candidates, videos), payload=["ucx", "ucy", "uw", "uh", "scores", "_W", "_H"])
    return kept.select(
        *FRAME,
        "cand_id",
        F.col("ucx").alias("cx"),
        F.col("ucy").alias("cy"),
        F.col("uw").alias("w"),
        F.col("uh").alias("h"),
        "scores",
        "_W",
        "_H",
    )


def detection_log(finalized: DataFrame) -> DataFrame:
    """Number each frame's detections from 0 by confidence, exact score, cand_id."""
    pos = F.row_number().over(
        Window.partitionBy(*FRAME).orderBy(F.col("confidence").desc(), F.col("_p").desc(), F.col("cand_id"))
    ) - 1
    return finalized.select(
        *FRAME,
        pos.cast("int").alias("pos"),
        "cand_id",
        "y_class",
        "x_min",
        "y_min",
        "x_max",
        "y_max",
        "confidence",
    )


def frame_index_of(log: DataFrame, frames: DataFrame) -> DataFrame:
    """Rows per frame of a detection log over all listed frames, empty ones included."""
    counts = log.groupBy(*FRAME).agg(F.count(F.lit(1)).alias("_n"))
    return frames.select(*FRAME).distinct().join(counts, FRAME, "left").select(
        *FRAME, F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("n_objects")
    )


# category ids of the 80 detector classes in the common evaluation format, in class order
EVAL_CATEGORY_IDS = (
    1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23, 24, 25, 27, 28,
    31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 46, 47, 48, 49, 50, 51, 52, 53, 54, 55,
    56, 57, 58, 59, 60, 61, 62, 63, 64, 65, 67, 70, 72, 73, 74, 75, 76, 77, 78, 79, 80, 81, 82, 84,
    85, 86, 87, 88, 89, 90,
)


def export_detections(candidates: DataFrame, videos: DataFrame) -> DataFrame:
    """Per-class survivors as evaluation records: clipped pixel
    ``[x, y, width, height]`` boxes, remapped category ids and scores."""
    kept = nms_per_class(_both_boxes(candidates, videos), payload=["ucx", "ucy", "uw", "uh", "_W", "_H"])
    W = F.col("_W").cast("double")
    H = F.col("_H").cast("double")
    xmin = F.greatest((F.col("ucx") - F.col("uw") / 2) * W, F.lit(0.0))
    xmax = F.least((F.col("ucx") + F.col("uw") / 2) * W, W)
    ymin = F.greatest((F.col("ucy") - F.col("uh") / 2) * H, F.lit(0.0))
    ymax = F.least((F.col("ucy") + F.col("uh") / 2) * H, H)
    ids = F.array(*[F.lit(i) for i in EVAL_CATEGORY_IDS])
    return kept.select(
        F.concat_ws("/", F.col("video_id"), F.col("frame").cast("string")).alias("image_id"),
        "cand_id",
        F.element_at(ids, F.col("class_id") + 1).alias("category_id"),
        F.array(xmin, ymin, xmax - xmin, ymax - ymin).alias("bbox"),
        "score",
    )


# proposals must score above this to be matched against ground truth
PROPOSAL_SCORE = 0.001
# grid cell (normalised units) for truth-proposal overlap search
NORM_CELL = 0.125


def best_truth_iou(truth: DataFrame, candidates: DataFrame, videos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Best IoU of every distinct truth box with the frame's proposals.

    Returns ``(truth_best, proposals)``.  Truth rows have no key, so they are
    collapsed to distinct boxes with a multiplicity ``m``; class is ignored
    and proposals are not used up.
    """
    known = videos.filter(F.col("width").isNotNull() & F.col("height").isNotNull()).select("video_id")
    proposals = (
        unletterbox_boxes(candidates, videos)
        .filter(F.array_max("scores") > PROPOSAL_SCORE)
        .select(*FRAME, "cand_id", "cx", "cy", "w", "h")
    )
    tb = (
        truth.join(known, "video_id")
        .groupBy(*FRAME, "class_id", "cx", "cy", "w", "h")
        .agg(F.count(F.lit(1)).alias("m"))
        .withColumn("tid", F.xxhash64("class_id", "cx", "cy", "w", "h"))
    )

    def corners(df):
        x1, y1, x2, y2 = centre_box()
        return df.withColumn("x_min", x1).withColumn("y_min", y1).withColumn("x_max", x2).withColumn("y_max", y2)

    pairs = overlapping_pairs(
        corners(tb), corners(proposals), FRAME, NORM_CELL, ["class_id", "cx", "cy", "w", "h"], ["cand_id"], "t_", "p_"
    )
    scored = pairs.withColumn("iou", iou(box_cols("t_"), box_cols("p_")))
    best = scored.groupBy(
        *FRAME,
        F.col("t_class_id").alias("class_id"),
        F.col("t_cx").alias("cx"),
        F.col("t_cy").alias("cy"),
        F.col("t_w").alias("w"),
        F.col("t_h").alias("h"),
    ).agg(F.max("iou").alias("_best"))
    truth_best = tb.join(best, [*FRAME, "class_id", "cx", "cy", "w", "h"], "left").select(
        *FRAME, "class_id", "cx", "cy", "w", "h", "m", F.coalesce(F.col("_best"), F.lit(0.0)).alias("best")
    )
    return truth_best, proposals


# IoU at which a truth box counts as found
RECALL_IOU = 0.5


def detection_recall(truth_best: DataFrame, proposals: DataFrame) -> DataFrame:
    """Per video: images, truth boxes, proposals in those images, recall at
    IoU 0.5, mean best IoU and proposals per image."""
    per_video = truth_best.groupBy("video_id").agg(
        F.count_distinct("frame").alias("n_images"),
        F.sum("m").alias("n_truth"),
        F.sum(F.when(F.col("best") > RECALL_IOU, F.col("m")).otherwise(0)).alias("_found"),
        F.sum(F.col("best") * F.col("m")).alias("_sum_best"),
    )
    truth_frames = truth_best.select(*FRAME).distinct()
    n_prop = proposals.join(truth_frames, FRAME, "left_semi").groupBy("video_id").agg(
        F.count(F.lit(1)).alias("_np")
    )
    return per_video.join(n_prop, "video_id", "left").select(
        "video_id",
        F.col("n_images").cast("long"),
        F.col("n_truth").cast("long"),
        F.coalesce(F.col("_np"), F.lit(0)).cast("long").alias("n_proposals"),
        (F.col("_found") / F.col("n_truth")).alias("recall"),
        (F.col("_sum_best") / F.col("n_truth")).alias("mean_iou"),
        (F.coalesce(F.col("_np"), F.lit(0)) / F.col("n_images")).alias("proposals_per_image"),
    )


# IoU thresholds of the recall curve
RECALL_CURVE_THRESHOLDS = (0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95)


def detection_recall_curve(truth_best: DataFrame) -> DataFrame:
    """Recall over all videos at each IoU threshold, in one aggregation."""
    aggs = [F.sum("m").alias("n_truth")] + [
        F.sum(F.when(F.col("best") > t, F.col("m")).otherwise(0)).alias(f"_r{i}")
        for i, t in enumerate(RECALL_CURVE_THRESHOLDS)
    ]
    wide = truth_best.agg(*aggs)
    parts = ", ".join(f"CAST({t} AS DOUBLE), `_r{i}`" for i, t in enumerate(RECALL_CURVE_THRESHOLDS))
    long = wide.select(
        "n_truth", F.expr(f"stack({len(RECALL_CURVE_THRESHOLDS)}, {parts}) as (threshold, _found)")
    )
    return long.select(
        "threshold",
        F.coalesce(F.col("n_truth"), F.lit(0)).cast("long").alias("n_truth"),
        F.try_divide(F.col("_found").cast("double"), F.col("n_truth").cast("double")).alias("recall"),
    )


def per_class_records(candidates: DataFrame, videos: DataFrame) -> DataFrame:
    """Per-class survivors with pixel corners (clipped to the image) and score."""
    kept = nms_per_class(_both_boxes(candidates, videos), payload=["ucx", "ucy", "uw", "uh", "_W", "_H"])
    W = F.col("_W").cast("double")
    H = F.col("_H").cast("double")
    return kept.select(
        *FRAME, "cand_id", "class_id", "score",
        F.greatest((F.col("ucx") - F.col("uw") / 2) * W, F.lit(0.0)).alias("xmin"),
        F.greatest((F.col("ucy") - F.col("uh") / 2) * H, F.lit(0.0)).alias("ymin"),
        F.least((F.col("ucx") + F.col("uw") / 2) * W, W).alias("xmax"),
        F.least((F.col("ucy") + F.col("uh") / 2) * H, H).alias("ymax"),
    )


def average_precision(candidates: DataFrame, videos: DataFrame, truth: DataFrame, least_iou: float = RECALL_IOU) -> DataFrame:
    """Average precision of every class over all videos together.

    Detections are visited by score.  Each looks at the best overlapping truth
    box of its frame and class and is correct if it is the first to reach
    ``least_iou`` with it.  Ranks come from range-partitioned positions, so no
    class is sorted in one task.
    """
    box = ["cx", "cy", "w", "h"]
    known = videos.where("width is not null and height is not null").select("video_id")
    truth = truth.select(*FRAME, "class_id", *box).distinct().join(known, "video_id", "left_semi")
    found = (
        nms_per_class(_both_boxes(candidates, videos), payload=["ucx", "ucy", "uw", "uh"])
        .withColumnsRenamed({"ucx": "cx", "ucy": "cy", "uw": "w", "uh": "h"})
        .join(truth.select(*FRAME).distinct(), FRAME, "left_semi")
    )

    def corners(df):
        return df.withColumns(dict(zip(("x_min", "y_min", "x_max", "y_max"), centre_box())))

    group = [*FRAME, "class_id"]
    pairs = overlapping_pairs(corners(found), corners(truth), group, NORM_CELL, ["cand_id", "score"], box, "p_", "t_")
    claims = (
        pairs.withColumn("iou", iou(box_cols("p_"), box_cols("t_")))
        .groupBy(*group, F.col("p_cand_id").alias("cand_id"))
        .agg(
            F.max("p_score").alias("score"),
            # the largest overlap, then the smaller box values
            F.min(F.struct(-F.col("iou"), *(F.col(f"t_{c}").alias(c) for c in box))).alias("best"),
        )
        .where(-F.col("best.col1") > least_iou)
        .groupBy(*group, *(F.col(f"best.{c}").alias(c) for c in box))
        .agg(F.min(F.struct(-F.col("score"), "cand_id"))["cand_id"].alias("cand_id"))
        .select(*group, "cand_id", F.lit(True).alias("correct"))
    )
    visited = found.select(*group, "cand_id", (-F.col("score")).alias("order")).join(claims, [*group, "cand_id"], "left")
    order = ["class_id", "order", *FRAME, "cand_id"]
    ranked = dense_positions(visited, order, "rank")
    correct = dense_positions(ranked.where("correct").drop("n_total"), order, "nth")
    firsts = ranked.groupBy("class_id").agg(F.min("rank").alias("first_rank"), F.count("*").alias("n_detections"))
    first_correct = correct.groupBy("class_id").agg(F.min("nth").alias("first_nth"), F.count("*").alias("n_correct"))
    counts = firsts.join(first_correct, "class_id", "left")
    precision = correct.join(counts, "class_id").select(
        "class_id",
        (-F.col("nth")).alias("backwards"),
        ((F.col("nth") - F.col("first_nth") + 1) / (F.col("rank") - F.col("first_rank") + 1)).alias("precision"),
    )
    # the greatest precision from each correct detection on
    later = running_aggregate(precision, ["class_id"], "backwards", "precision", "greatest", "max")
    return (
        truth.groupBy("class_id").agg(F.count("*").alias("n_truth"))
        .join(counts, "class_id", "left")
        .join(later.groupBy("class_id").agg(F.sum("greatest").alias("total")), "class_id", "left")
        .select(
            "class_id",
            "n_truth",
            F.coalesce("n_detections", F.lit(0)).alias("n_detections"),
            F.coalesce("n_correct", F.lit(0)).alias("n_correct"),
            (F.coalesce("total", F.lit(0.0)) / F.col("n_truth")).alias("average_precision"),
        )
    )


def voc_lines(records: DataFrame) -> DataFrame:
    """Per-class VOC result lines ``image score xmin ymin xmax ymax`` with
    1-based pixel corners; column ``class_id`` says which class file a line
    belongs to."""
    image = F.concat_ws("/", F.col("video_id"), F.col("frame").cast("string"))
    line = F.format_string("%s %f %f %f %f %f", image, F.col("score"), F.col("xmin") + 1, F.col("ymin") + 1,
                           F.col("xmax") + 1, F.col("ymax") + 1)
    return records.select("class_id", line.alias("line"))


def imagenet_lines(records: DataFrame) -> DataFrame:
    """ImageNet-style result lines ``image class+1 score xmin ymin xmax ymax``."""
    image = F.concat_ws("/", F.col("video_id"), F.col("frame").cast("string"))
    line = F.format_string("%s %d %f %f %f %f %f", image, F.col("class_id") + 1, F.col("score"), F.col("xmin"),
                           F.col("ymin"), F.col("xmax"), F.col("ymax"))
    return records.select(line.alias("line"))


def write_voc_results(records: DataFrame, path: str) -> None:
    """One text folder per class of VOC result lines."""
    voc_lines(records).repartition("class_id").write.mode("overwrite").partitionBy("class_id").text(path)
