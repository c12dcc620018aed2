"""Vehicle paths: thinned traces, smoothed velocity, turns, speeds and pairs.

A vehicle's path is one point per distinct logged frame (its row with the
smallest ``obj_id``), centred at ``trunc((min + max) / 2)`` on each axis.

Thinning and velocity smoothing are ordered folds: whether a point is kept
depends on the last *kept* point, and the velocity truncates at every step,
so neither can be written as a window over neighbours.  The log is shuffled
once by vehicle and sorted by frame inside each partition; a vectorised
pass over Arrow batches then walks each vehicle's points with O(1) state,
so even a vehicle with a very long path never has to fit in memory as a
group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.boxes import box_cols, int_centre, iou, overlapping_pairs
from roadlens.operators.tracklog import VEHICLE, confirmed

# squared distance a point must exceed from the last kept point to be kept
TRACE_MIN_D2 = 500
# velocity smoothing: v = trunc(KEEP * v + GAIN * step)
VELOCITY_KEEP = 0.75
VELOCITY_GAIN = 0.25

PATH_SCHEMA = (
    "video_id string, car_id int, frame int, obj_id int, x_min int, y_min int, x_max int, y_max int, "
    "cx int, cy int, kept boolean, kept_index int, dx int, dy int, vx int, vy int"
)


def _repeats(column: pa.Array, before) -> np.ndarray:
    """Which values equal the one before them; ``before`` stands before the first.  Nulls equal nothing."""
    shifted = pa.concat_arrays([pa.array([before], column.type), column[:-1]])
    return pc.fill_null(pc.equal(column, shifted), False).to_numpy(zero_copy_only=False)


def _walk_paths(batches):
    """Fold over rows sorted by (video_id, car_id, frame, obj_id).

    The first row of each frame is the vehicle's point.  A point whose centre
    is unknown (missing corners) is emitted but changes no state: it is not
    kept and does not move the velocity.
    """
    video = car = frame = None
    anchored = False
    kx = ky = sx = sy = vx = vy = pcx = pcy = n_kept = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        videos, cars, frames = batch["video_id"], batch["car_id"], batch["frame"]
        same_vehicle = _repeats(videos, video) & _repeats(cars, car)
        take = ~(same_vehicle & _repeats(frames, frame))
        video, car, frame = (column[-1].as_py() for column in (videos, cars, frames))
        points = batch.filter(pa.array(take))
        known = pc.and_(pc.is_valid(points["cx"]), pc.is_valid(points["cy"]))
        centres = (pc.fill_null(points[c], 0).to_numpy().tolist() for c in ("cx", "cy"))
        kept = np.zeros(len(points), dtype=bool)
        states = []
        for i, (same, placed, cx, cy) in enumerate(
            zip(same_vehicle[take].tolist(), known.to_numpy(zero_copy_only=False).tolist(), *centres)
        ):
            if not same:
                anchored = False
                kx = ky = sx = sy = vx = vy = pcx = pcy = n_kept = 0
            if placed and anchored:
                vx = int(VELOCITY_KEEP * vx + VELOCITY_GAIN * (cx - pcx))
                vy = int(VELOCITY_KEEP * vy + VELOCITY_GAIN * (cy - pcy))
                pcx, pcy = cx, cy
                ddx = cx - kx
                ddy = cy - ky
                if ddx * ddx + ddy * ddy > TRACE_MIN_D2:
                    sx, sy = ddx, ddy
                    kx, ky = cx, cy
                    n_kept += 1
                    kept[i] = True
            elif placed:
                anchored = True
                kx, ky, pcx, pcy, n_kept = cx, cy, cx, cy, 1
                kept[i] = True
            states.append((n_kept, sx, sy, vx, vy))
        folded = np.array(states, dtype=np.int32).reshape(-1, 5)
        names = [*points.schema.names, "kept", "kept_index", "dx", "dy", "vx", "vy"]
        # logs may hold wider integers than paths do
        given = [c.cast(pa.int32()) if pa.types.is_integer(c.type) else c for c in points.columns]
        columns = [*given, pa.array(kept), *(pa.array(np.ascontiguousarray(c)) for c in folded.T)]
        yield pa.RecordBatch.from_arrays(columns, names)


def vehicle_paths(track_log: DataFrame) -> DataFrame:
    """One row per vehicle and distinct frame, with the thinned-trace state
    (``kept``, ``kept_index``, latest kept step ``dx, dy``) and the smoothed
    velocity ``vx, vy`` after that point.

    A point whose box corners are missing keeps its row but changes nothing.
    """
    rows = (
        confirmed(track_log)
        .select(
            "video_id",
            "car_id",
            "frame",
            "obj_id",
            "x_min",
            "y_min",
            "x_max",
            "y_max",
            int_centre(F.col("x_min"), F.col("x_max")).alias("cx"),
            int_centre(F.col("y_min"), F.col("y_max")).alias("cy"),
        )
    )
    ordered = rows.repartition(*VEHICLE).sortWithinPartitions("video_id", "car_id", "frame", "obj_id")
    return ordered.mapInArrow(_walk_paths, PATH_SCHEMA)


def trace_points(paths: DataFrame) -> DataFrame:
    return paths.select("video_id", "car_id", "frame", "cx", "cy", "kept", "dx", "dy")


def track_velocity(paths: DataFrame) -> DataFrame:
    """Smoothed velocity and the predicted box for the next frame."""
    return paths.select(
        "video_id",
        "car_id",
        "frame",
        "cx",
        "cy",
        "vx",
        "vy",
        (F.col("x_min") + F.col("vx")).alias("pred_x_min"),
        (F.col("y_min") + F.col("vy")).alias("pred_y_min"),
        (F.col("x_max") + F.col("vx")).alias("pred_x_max"),
        (F.col("y_max") + F.col("vy")).alias("pred_y_max"),
    )


# manoeuvre thresholds on the dot product of unit entry and exit steps
STRAIGHT_DOT = 0.707
U_TURN_DOT = -0.707


def classify_turns(paths: DataFrame) -> DataFrame:
    """Manoeuvre of each vehicle from its first and last trace steps.

    The latest kept step at the second kept point is the first step, and at
    the last kept point it is the last step, so one aggregation per vehicle
    over kept points is enough.  Needs at least three kept points.  With y
    pointing down, a positive cross product is a right turn.
    """
    kept = paths.filter("kept")
    per_vehicle = kept.groupBy(*VEHICLE).agg(
        F.max("kept_index").alias("n_kept"),
        F.max(F.when(F.col("kept_index") == 2, F.struct("dx", "dy"))).alias("s1"),
        F.max_by(F.struct("dx", "dy"), F.col("frame")).alias("s2"),
    ).filter(F.col("n_kept") >= 3)
    l1 = F.sqrt(F.col("s1.dx").cast("double") ** 2 + F.col("s1.dy").cast("double") ** 2)
    l2 = F.sqrt(F.col("s2.dx").cast("double") ** 2 + F.col("s2.dy").cast("double") ** 2)
    unit = per_vehicle.select(
        "video_id",
        "car_id",
        (F.col("s1.dx") / l1).alias("dx_1"),
        (F.col("s1.dy") / l1).alias("dy_1"),
        (F.col("s2.dx") / l2).alias("dx_2"),
        (F.col("s2.dy") / l2).alias("dy_2"),
    )
    dot = F.col("dx_1") * F.col("dx_2") + F.col("dy_1") * F.col("dy_2")
    cross = F.col("dx_1") * F.col("dy_2") - F.col("dy_1") * F.col("dx_2")
    with_products = unit.withColumn("p_dot", dot).withColumn("p_cross", cross)
    direction = (
        F.when(F.col("p_dot") > STRAIGHT_DOT, "straight")
        .when(F.col("p_dot") < U_TURN_DOT, "U turn")
        .when(F.col("p_cross") > 0, "right")
        .otherwise("left")
    )
    return with_products.withColumn("direction", direction)


def turn_movement_counts(turns: DataFrame) -> DataFrame:
    """Vehicles per video by entry heading (from the first unit step) and manoeuvre."""
    heading = F.when(
        F.abs(F.col("dx_1")) >= F.abs(F.col("dy_1")),
        F.when(F.col("dx_1") > 0, "east").otherwise("west"),
    ).otherwise(F.when(F.col("dy_1") > 0, "south").otherwise("north"))
    return (
        turns.select("video_id", heading.alias("entry_heading"), "direction")
        .groupBy("video_id", "entry_heading", "direction")
        .agg(F.count(F.lit(1)).alias("n_vehicles"))
    )


def vehicle_speeds(paths: DataFrame, videos: DataFrame) -> DataFrame:
    """Path length over kept points, travel time and mean image-plane speed."""
    kept = paths.filter("kept")
    step = F.sqrt(F.col("dx").cast("double") ** 2 + F.col("dy").cast("double") ** 2)
    per_vehicle = kept.groupBy(*VEHICLE).agg(
        F.count(F.lit(1)).alias("n_kept"),
        F.sum(F.when(F.col("kept_index") >= 2, step).otherwise(0.0)).alias("path_px"),
        F.min("frame").alias("_f0"),
        F.max("frame").alias("_f1"),
    ).filter(F.col("n_kept") >= 2)
    seconds = F.try_divide((F.col("_f1") - F.col("_f0")).cast("double"), F.col("fps"))
    return (
        per_vehicle.join(videos.select("video_id", "fps"), "video_id", "left")
        .withColumn("seconds", seconds)
        .select(
            "video_id",
            "car_id",
            "n_kept",
            "path_px",
            "seconds",
            F.try_divide(F.col("path_px"), F.col("seconds")).alias("px_per_second"),
        )
    )


def vehicle_boxes(track_log: DataFrame) -> DataFrame:
    """One box per vehicle and distinct frame: the row with the smallest obj_id."""
    return (
        confirmed(track_log)
        .groupBy("video_id", "car_id", "frame")
        .agg(F.min_by(F.struct("obj_id", "x_min", "y_min", "x_max", "y_max"), F.col("obj_id")).alias("b"))
        .select("video_id", "car_id", "frame", "b.obj_id", "b.x_min", "b.y_min", "b.x_max", "b.y_max")
    )


def sequence_pairs(track_log: DataFrame, steps: int = 1) -> DataFrame:
    """(current, next) box pairs along each vehicle's path, ``steps`` points apart."""
    boxes = vehicle_boxes(track_log)
    w = Window.partitionBy(*VEHICLE).orderBy("frame")
    cur = F.array("x_min", "y_min", "x_max", "y_max")
    return (
        boxes.select(
            "video_id",
            "car_id",
            "frame",
            F.lead("frame", steps).over(w).alias("next_frame"),
            cur.alias("cur"),
            F.lead(cur, steps).over(w).alias("nxt"),
        )
        .filter(F.col("next_frame").isNotNull())
    )


# IoU above which two vehicles' boxes count as overlapping heavily
HEAVY_OVERLAP_IOU = 0.6


def vehicle_overlap_events(track_log: DataFrame, cell: int = 128) -> DataFrame:
    """Pairs of vehicles whose boxes overlap with IoU above 0.6 in shared frames.

    Pairs come from a grid join on (video, frame, cell), so only boxes that
    share a grid cell are ever compared.
    """
    boxes = vehicle_boxes(track_log)
    pairs = overlapping_pairs(
        boxes, boxes, ["video_id", "frame"], cell, ["car_id"], ["car_id"], "a_", "b_"
    ).filter(F.col("a_car_id") < F.col("b_car_id"))
    scored = pairs.withColumn("iou", iou(box_cols("a_"), box_cols("b_"))).filter(
        F.col("iou") > HEAVY_OVERLAP_IOU
    )
    return scored.groupBy(
        "video_id", F.col("a_car_id").alias("car_a"), F.col("b_car_id").alias("car_b")
    ).agg(
        F.min("frame").alias("first_frame"),
        F.max("frame").alias("last_frame"),
        F.count(F.lit(1)).alias("n_frames"),
        F.max("iou").alias("max_iou"),
    )
