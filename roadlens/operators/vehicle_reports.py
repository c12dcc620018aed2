"""Reports that bring together what is known of every vehicle.

The parts come from the track log, path and video operators; each has one row
per vehicle, or few, so they meet on ``(video_id, car_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.tracklog import VEHICLE


def _camera() -> Column:
    return F.substring_index("video_id", "_", 1).alias("camera")


# buses and trucks
HEAVY_CLASSES = (5, 7)


def vehicle_catalogue(
    dwell: DataFrame,
    classes: DataFrame,
    turns: DataFrame,
    speeds: DataFrame,
    stops: DataFrame,
    shots: DataFrame,
    videos: DataFrame,
) -> DataFrame:
    """One searchable row per vehicle: what, when, where, how it moved, best picture.

    ``dwell`` decides which vehicles there are; what another part does not know
    is null.  A vehicle without stops stood still for 0 seconds.
    """
    stopped = stops.groupBy(*VEHICLE).agg(F.count(F.lit(1)).alias("n_stops"), F.sum("seconds").alias("stopped_seconds"))
    return (
        dwell.join(classes, VEHICLE, "left")
        .join(turns.select(*VEHICLE, "direction"), VEHICLE, "left")
        .join(speeds.select(*VEHICLE, "px_per_second"), VEHICLE, "left")
        .join(stopped, VEHICLE, "left")
        .join(shots.select(*VEHICLE, F.col("frame").alias("shot_frame")), VEHICLE, "left")
        .join(videos.select("video_id", "fps"), "video_id", "left")
        .select(
            *VEHICLE,
            _camera(),
            "y_class",
            "start_frame",
            "end_frame",
            "seconds",
            "first_seen",
            F.try_divide(F.col("start_frame").cast("double"), F.col("fps")).alias("play_from"),
            "direction",
            "px_per_second",
            F.coalesce("n_stops", F.lit(0)).alias("n_stops"),
            F.when(F.col("n_stops").isNull(), 0.0).otherwise(F.col("stopped_seconds")).alias("stopped_seconds"),
            "shot_frame",
        )
    )


def camera_day_report(dwell: DataFrame, classes: DataFrame, turns: DataFrame, stops: DataFrame) -> DataFrame:
    """Daily traffic of each camera: volume, busiest hour, heavy vehicles, turns and stops.

    A vehicle counts on the UTC day when it was first seen.  Vehicles are first
    counted per video and hour, so a busy camera's rows never meet in one task.
    """
    hours = F.floor(F.unix_micros("first_seen") / F.lit(3_600_000_000))
    vehicles = (
        dwell.where("first_seen is not null")
        .join(classes, VEHICLE, "left")
        .join(turns.select(*VEHICLE, (F.col("direction") != "straight").alias("turning")), VEHICLE, "left")
        .join(stops.select(*VEHICLE, F.lit(True).alias("stopped")).distinct(), VEHICLE, "left")
    )

    def count(condition: Column) -> Column:
        return F.sum(F.coalesce(condition.cast("long"), F.lit(0)))

    by_hour = vehicles.groupBy(_camera(), "video_id", hours.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        count(F.col("y_class").isin(*HEAVY_CLASSES)).alias("heavy"),
        count(F.col("turning")).alias("turning"),
        F.count("turning").alias("known_turns"),
        count(F.col("stopped")).alias("stopped"),
        F.sum("seconds").alias("seconds"),
    )
    in_hour = F.sum("n").over(Window.partitionBy("camera", "hour"))
    total = F.sum("n")
    return (
        by_hour.withColumn("in_hour", in_hour)
        .groupBy("camera", F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day"))
        .agg(
            F.count_distinct("video_id").alias("n_videos"),
            total.alias("n_vehicles"),
            F.max(F.struct("in_hour", (-F.col("hour")).alias("minus"))).alias("busiest"),
            (F.sum("heavy") / total).alias("heavy_share"),
            F.try_divide(F.sum("turning"), F.sum("known_turns")).alias("turning_share"),
            (F.sum("stopped") / total).alias("stopped_share"),
            (F.sum("seconds") / total).alias("mean_seconds"),
        )
        .select(
            "camera",
            "day",
            "n_videos",
            "n_vehicles",
            F.pmod(-F.col("busiest.minus"), F.lit(24)).cast("int").alias("busiest_hour"),
            "heavy_share",
            "turning_share",
            "stopped_share",
            "mean_seconds",
        )
    )


# side of a picture square, least agreement that makes a usual direction, and what counts as against it
SQUARE = 40
USUAL_STRENGTH = 0.5
AGAINST_DOT = -0.707


def square_headings(paths: DataFrame) -> DataFrame:
    """Heading (length 1), path length and time of every vehicle in each picture square.

    A move belongs to the square where it ends.  Vehicles whose moves in a square
    cancel out have no heading there and are left out.
    """
    before = F.lag("frame").over(Window.partitionBy(*VEHICLE).orderBy("frame"))
    dx, dy = F.col("dx").cast("long"), F.col("dy").cast("long")
    sums = (
        paths.where("kept")
        .withColumn("frames", F.col("frame") - before)
        .where("kept_index >= 2")
        .groupBy(*VEHICLE, *(F.floor(F.col(f"c{a}") / SQUARE).cast("int").alias(f"sq_{a}") for a in "xy"))
        .agg(
            F.sum(dx).alias("x"),
            F.sum(dy).alias("y"),
            F.sum(F.sqrt(dx * dx + dy * dy)).alias("path_px"),
            F.sum("frames").alias("frames"),
        )
        .where("x <> 0 or y <> 0")
    )
    length = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y"))
    return sums.withColumns({"x": F.col("x") / length, "y": F.col("y") / length})


def flow_map(headings: DataFrame, videos: DataFrame) -> DataFrame:
    """Usual direction, speed and wrong-way vehicles of every picture square.

    ``headings`` comes from ``square_headings`` and is read twice: vehicles are
    held against the mean direction of their square.
    """
    place = ["video_id", "sq_x", "sq_y"]
    flow = (
        headings.groupBy(*place)
        .agg(
            F.count(F.lit(1)).alias("n_vehicles"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            F.sum("path_px").alias("path_px"),
            F.sum("frames").alias("frames"),
        )
        .withColumn("length", F.sqrt(F.col("mean_x") * F.col("mean_x") + F.col("mean_y") * F.col("mean_y")))
        .withColumn("strength", F.round("length", 6))
    )
    usual = flow.where(F.col("strength") >= USUAL_STRENGTH).select(*place, "mean_x", "mean_y", "length")
    dot = (F.col("x") * F.col("mean_x") + F.col("y") * F.col("mean_y")) / F.col("length")
    against = headings.join(usual, place).groupBy(*place).agg(F.count_if(dot < AGAINST_DOT).alias("n_against"))
    return (
        flow.join(against, place, "left")
        .join(videos.select("video_id", "fps"), "video_id", "left")
        .select(
            *place,
            "n_vehicles",
            F.round("mean_x", 6).alias("flow_x"),
            F.round("mean_y", 6).alias("flow_y"),
            "strength",
            "n_against",
            F.try_divide(F.col("path_px"), F.try_divide(F.col("frames").cast("double"), F.col("fps"))).alias("px_per_second"),
        )
    )
