"""Questions answered from a track log.

A track log has one row per logged detection: ``video_id, frame, obj_id,
isMoving, car_id, y_class, confidence, x_min, y_min, x_max, y_max, dx, dy``.
Sentinels stand in for nulls: ``car_id > 0`` is a confirmed vehicle, 0 is a
tentative track and -1 an unassigned box; ``isMoving = -1`` is unassigned.
``car_id`` numbers are per video, so a vehicle is ``(video_id, car_id)``.

Every function takes and returns DataFrames; nothing is collected.
"""

from __future__ import annotations

import re
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TRACK_COLUMNS = (
    "frame",
    "obj_id",
    "isMoving",
    "car_id",
    "y_class",
    "confidence",
    "x_min",
    "y_min",
    "x_max",
    "y_max",
    "dx",
    "dy",
)

VEHICLE = ["video_id", "car_id"]


def confirmed(track_log: DataFrame) -> DataFrame:
    """Rows of confirmed vehicles (``car_id > 0``)."""
    return track_log.filter(F.col("car_id") > 0)


def track_spans(track_log: DataFrame) -> DataFrame:
    """First and last frame of each confirmed vehicle per motion state.

    One row per ``(video_id, car_id, isMoving)``; a null ``isMoving`` forms its
    own group.  Repeated rows cannot change a min or max, so no de-duplication
    is needed; the aggregate is combined map-side before the shuffle.
    """
    return (
        confirmed(track_log)
        .groupBy("video_id", "car_id", "isMoving")
        .agg(F.min("frame").alias("start_frame"), F.max("frame").alias("last_frame"))
    )


SPAN_ORDER = ("video_id", "start_frame", "car_id", "isMoving")


def track_lifetimes(track_log: DataFrame) -> DataFrame:
    """First and last frame, row count and distinct frame count per vehicle."""
    return (
        confirmed(track_log)
        .groupBy(*VEHICLE)
        .agg(
            F.min("frame").alias("start_frame"),
            F.max("frame").alias("end_frame"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("frame").alias("n_frames"),
        )
    )


def track_endpoints(track_log: DataFrame, which: str = "start") -> DataFrame:
    """Box centres of each vehicle at its first (``start``) or last (``end``)
    logged frame, or both sets (``both``).

    Every log row at that frame is returned, repeats included.  The extreme
    frame comes from a window over the vehicle's rows, so the log is shuffled
    once by vehicle instead of aggregated and joined back.
    """
    if which not in ("start", "end", "both"):
        raise ValueError("which must be 'start', 'end' or 'both'")
    per_vehicle = Window.partitionBy(*VEHICLE)
    rows = confirmed(track_log).select(
        "video_id",
        "car_id",
        "frame",
        "x_min",
        "y_min",
        "x_max",
        "y_max",
        F.min("frame").over(per_vehicle).alias("_first"),
        F.max("frame").over(per_vehicle).alias("_last"),
    )
    x = (F.col("x_min").cast("double") + F.col("x_max").cast("double")) / 2
    y = (F.col("y_min").cast("double") + F.col("y_max").cast("double")) / 2

    def pick(col: str) -> DataFrame:
        return rows.filter(F.col("frame") == F.col(col)).select(
            "video_id", "car_id", "frame", x.alias("x"), y.alias("y"), F.array(x, y).alias("xy")
        )

    if which == "start":
        return pick("_first")
    if which == "end":
        return pick("_last")
    return pick("_first").unionByName(pick("_last"))


def describe_tracks(track_log: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every track log
    column per video; sentinels and repeated rows count, nulls are skipped.

    One aggregation pass per video computes all sixty statistics; ``stack``
    turns the wide row into one row per column.
    """
    aggs = []
    for c in TRACK_COLUMNS:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__sd"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    wide = track_log.groupBy("video_id").agg(*aggs)
    parts = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`, `{c}__min`, `{c}__max`" for c in TRACK_COLUMNS
    )
    return wide.select(
        "video_id",
        F.expr(
            f"stack({len(TRACK_COLUMNS)}, {parts}) as (column_name, n, mean, stddev, min, max)"
        ),
    ).select(
        "video_id",
        "column_name",
        F.col("n").cast("long"),
        F.col("mean").cast("double"),
        F.col("stddev").cast("double"),
        F.col("min").cast("int"),
        F.col("max").cast("int"),
    )


def vehicle_frames(track_log: DataFrame) -> DataFrame:
    """One row per vehicle and distinct frame with its motion flags."""
    return (
        confirmed(track_log)
        .groupBy("video_id", "car_id", "frame")
        .agg(
            F.max((F.col("isMoving") == 0).cast("int")).alias("_any_still"),
            F.max((F.col("isMoving") == 1).cast("int")).alias("_any_moving"),
        )
    )


def stopped_vehicle_spans(track_log: DataFrame, videos: DataFrame) -> DataFrame:
    """Maximal runs of a vehicle's logged frames in which it was still.

    A frame is still when some row says ``isMoving = 0`` and none says 1.
    Runs are found with the gaps-and-islands trick: within a vehicle, the
    frame's rank minus its rank among frames of the same stillness is constant
    along a run.  Windows are per vehicle, never per video.
    """
    frames = vehicle_frames(track_log).withColumn(
        "still", (F.coalesce(F.col("_any_still"), F.lit(0)) == 1) & (F.coalesce(F.col("_any_moving"), F.lit(0)) == 0)
    )
    by_vehicle = Window.partitionBy(*VEHICLE).orderBy("frame")
    by_state = Window.partitionBy("video_id", "car_id", "still").orderBy("frame")
    islands = frames.withColumn(
        "_island", F.row_number().over(by_vehicle) - F.row_number().over(by_state)
    ).filter("still")
    stops = islands.groupBy("video_id", "car_id", "_island").agg(
        F.min("frame").alias("start_frame"),
        F.max("frame").alias("end_frame"),
        F.count(F.lit(1)).alias("n_frames"),
    )
    fps = videos.select("video_id", "fps")
    return stops.join(fps, "video_id", "left").select(
        "video_id",
        "car_id",
        "start_frame",
        "end_frame",
        "n_frames",
        F.try_divide((F.col("end_frame") - F.col("start_frame") + 1).cast("double"), F.col("fps")).alias("seconds"),
    )


def validate_track_log(track_log: DataFrame) -> DataFrame:
    """Import report per video: repeated lines, doubled vehicle ids, cut lines,
    impossible boxes, unassigned rows and the frame range.

    Rows are first collapsed to distinct rows with their multiplicity (one
    shuffle); every count is then a sum over that smaller table.
    """
    cols = ["video_id", *TRACK_COLUMNS]
    distinct_rows = track_log.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    any_null = None
    for c in TRACK_COLUMNS:
        term = F.col(c).isNull()
        any_null = term if any_null is None else any_null | term
    bad_box = (F.col("x_min") > F.col("x_max")) | (F.col("y_min") > F.col("y_max"))
    m = F.col("_m")
    report = distinct_rows.groupBy("video_id").agg(
        F.sum(m).alias("n_rows"),
        (F.sum(m) - F.count(F.lit(1))).alias("n_repeated"),
        F.sum(F.when(any_null, m).otherwise(0)).alias("n_cut"),
        F.sum(F.when(F.coalesce(bad_box, F.lit(False)), m).otherwise(0)).alias("n_bad_box"),
        F.sum(F.when(F.col("car_id") == -1, m).otherwise(0)).alias("n_sentinel"),
        F.min("frame").alias("first_frame"),
        F.max("frame").alias("last_frame"),
    )
    twins = (
        distinct_rows.filter(F.col("car_id") > 0)
        .groupBy("video_id", "frame", "car_id")
        .agg(F.count(F.lit(1)).alias("_k"))
        .filter(F.col("_k") > 1)
        .groupBy("video_id")
        .agg(F.count(F.lit(1)).alias("n_twin"))
    )
    return report.join(twins, "video_id", "left").select(
        "video_id",
        F.col("n_rows").cast("long"),
        F.col("n_repeated").cast("long"),
        F.coalesce(F.col("n_twin"), F.lit(0)).cast("long").alias("n_twin"),
        F.col("n_cut").cast("long"),
        F.col("n_bad_box").cast("long"),
        F.col("n_sentinel").cast("long"),
        "first_frame",
        "last_frame",
    )


def publish_validated(track_log: DataFrame, report_path: str, publish_path: str) -> DataFrame:
    """Write the import report, then publish the log partitioned by video.

    The log is written only after its report exists, so readers of the
    published table can always find the report that vetted it.
    """
    report = validate_track_log(track_log)
    report.write.mode("overwrite").parquet(report_path)
    track_log.repartition("video_id").write.mode("overwrite").partitionBy("video_id").parquet(publish_path)
    return report


def mark_faulty_rows(track_log: DataFrame) -> DataFrame:
    """One row per box of a log, with the ``reason`` why it can't be used, if any.

    Of rows with the same video, frame and ``obj_id`` a sound one stays if there
    is one.  A row with a null is ``cut``, one with its corners swapped a
    ``bad_box``.  If a vehicle has several sound boxes in a frame, that with
    the smallest ``obj_id`` keeps it and the others become unassigned.
    """
    cut = F.greatest(*(F.col(c).isNull() for c in ("video_id", *TRACK_COLUMNS)))
    bad = (F.col("x_min") > F.col("x_max")) | (F.col("y_min") > F.col("y_max"))
    reason = F.when(cut, "cut").when(bad, "bad_box")
    box = ["video_id", "frame", "obj_id"]
    others = [c for c in TRACK_COLUMNS if c not in box]
    # both steps below work on single frames, so one shuffle serves them
    marked = (
        track_log.select("video_id", *TRACK_COLUMNS, reason.alias("reason"))
        .repartition("video_id", "frame")
        .groupBy(*box)
        .agg(F.min(F.struct(F.col("reason").isNotNull().alias("faulty"), "reason", *others)).alias("r"))
        .select(*box, *(f"r.{c}" for c in others), "r.reason")
    )
    sound = F.col("reason").isNull() & (F.col("car_id") > 0)
    same = Window.partitionBy("video_id", "frame", "car_id")
    twin = sound & (F.col("obj_id") > F.min(F.when(sound, F.col("obj_id"))).over(same))
    freed = {"car_id": -1, "isMoving": -1, "dx": 0, "dy": 0}
    return marked.withColumn("twin", F.coalesce(twin, F.lit(False))).select(
        "video_id",
        *(F.when(F.col("twin"), freed[c]).otherwise(F.col(c)).alias(c) if c in freed else c for c in TRACK_COLUMNS),
        "reason",
    )


def _seconds(frames: Column, fps: Column) -> Column:
    return F.try_divide(frames.cast("double"), fps)


def dwell_times(track_log: DataFrame, videos: DataFrame) -> DataFrame:
    """How long each vehicle stayed in view and when it was first seen.

    ``seconds = (end - start + 1) / fps`` and ``first_seen = recorded_at +
    (start - 1) / fps`` truncated to microseconds; null when the video or its
    fps or start time is unknown, or fps is 0.
    """
    life = confirmed(track_log).groupBy(*VEHICLE).agg(
        F.min("frame").alias("start_frame"), F.max("frame").alias("end_frame")
    )
    v = videos.select("video_id", "fps", "recorded_at")
    offset_us = F.try_divide((F.col("start_frame") - 1).cast("double") * 1000000.0, F.col("fps"))
    first_seen = F.when(
        F.col("recorded_at").isNotNull() & offset_us.isNotNull(),
        F.timestamp_micros(F.unix_micros(F.col("recorded_at")) + offset_us.cast("long")),
    )
    return life.join(v, "video_id", "left").select(
        "video_id",
        "car_id",
        "start_frame",
        "end_frame",
        _seconds(F.col("end_frame") - F.col("start_frame") + 1, F.col("fps")).alias("seconds"),
        first_seen.alias("first_seen"),
    )


def hourly_traffic_volume(dwell: DataFrame) -> DataFrame:
    """Vehicles first seen per camera and UTC hour.

    The camera is the video id up to its first underscore.  The hour is cut
    from epoch microseconds, so the result does not depend on the session
    time zone.
    """
    hour_us = F.lit(3600 * 1000000)
    hour = F.timestamp_micros(F.floor(F.unix_micros("first_seen") / hour_us).cast("long") * hour_us)
    return (
        dwell.filter(F.col("first_seen").isNotNull())
        .select(F.substring_index("video_id", "_", 1).alias("camera"), hour.alias("hour"))
        .groupBy("camera", "hour")
        .agg(F.count(F.lit(1)).alias("n_vehicles"))
    )


def vehicle_classes(track_log: DataFrame) -> DataFrame:
    """The class on most of each vehicle's rows, the smaller class on ties.

    Counting is map-side combined per (vehicle, class); the mode is a max over
    a struct, so no per-vehicle sort is needed.
    """
    per_class = (
        confirmed(track_log)
        .filter(F.col("y_class").isNotNull())
        .groupBy("video_id", "car_id", "y_class")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    mode = per_class.groupBy(*VEHICLE).agg(
        F.max(F.struct(F.col("_n"), (-F.col("y_class")).alias("_neg"))).alias("_best")
    )
    return mode.select("video_id", "car_id", (-F.col("_best._neg")).alias("y_class"))


def class_mix_by_video(track_log: DataFrame) -> DataFrame:
    """Share of each class among a video's confirmed vehicles."""
    counts = (
        vehicle_classes(track_log)
        .groupBy("video_id", "y_class")
        .agg(F.count(F.lit(1)).alias("n_vehicles"))
    )
    total = F.sum("n_vehicles").over(Window.partitionBy("video_id"))
    return counts.select(
        "video_id", "y_class", "n_vehicles", (F.col("n_vehicles") / total).alias("share")
    )


def approx_distinct_vehicles(track_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct confirmed vehicles per video, and of
    distinct (video, vehicle) pairs overall in the row with a null video_id.

    One rollup pass; each task keeps a fixed-size sketch per group.
    """
    return (
        confirmed(track_log)
        .rollup("video_id")
        .agg(F.approx_count_distinct(F.struct("video_id", "car_id"), rsd).alias("n_vehicles"))
        .select("video_id", F.col("n_vehicles").cast("long"))
    )


def with_video_time(df: DataFrame, videos: DataFrame, frame_cols=("start_frame", "last_frame")) -> DataFrame:
    """Add ``<prefix>_seconds = frame / fps`` for each frame column so a result
    row can seek the video; null when fps is unknown or 0."""
    out = df.join(videos.select("video_id", F.col("fps").alias("_fps")), "video_id", "left")
    for c in frame_cols:
        out = out.withColumn(c.replace("_frame", "_seconds"), _seconds(F.col(c), F.col("_fps")))
    return out.drop("_fps")


def top_results(spans: DataFrame, n: int = 200, offset: int = 0) -> DataFrame:
    """The longest motion spans, ranked and bounded.

    Sort plus limit is planned as a per-partition top-k followed by a merge,
    so only ``offset + n`` rows per partition ever move.
    """
    order = [
        F.col("span").desc(),
        F.col("video_id").asc_nulls_last(),
        F.col("car_id").asc_nulls_last(),
        F.col("isMoving").asc_nulls_last(),
    ]
    ranked = spans.withColumn("span", F.col("last_frame") - F.col("start_frame"))
    page = ranked.orderBy(*order).limit(offset + n)
    numbered = page.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.filter(F.col("rank") > offset).select(
        "rank", "video_id", "car_id", "isMoving", "start_frame", "last_frame", "span"
    )


def to_json_rows(df: DataFrame) -> DataFrame:
    """One JSON object per row, members in column order, nulls omitted."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("json"))


_VIEW_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def video_view_name(video_id: str) -> str:
    """The temporary view name of one video's log (letters, digits, ``_``).

    A checksum of the id keeps videos apart whose ids differ only in
    punctuation or case.
    """
    name = f"track_{re.sub(r'[^A-Za-z0-9_]', '_', video_id)}_{crc32(video_id.encode()):08x}"
    if not _VIEW_NAME.match(name):
        raise ValueError(f"cannot name a view for video {video_id!r}")
    return name


class TrackCatalog:
    """Track logs exposed to SQL as temporary views, one per video, registered
    on first use.  ``track_log`` names the whole log.

    Views are filters over one stored table, so registering is free and the
    video filter reaches the scan as a pushed predicate.
    """

    def __init__(self, spark: SparkSession, track_log: DataFrame):
        self.spark = spark
        self.track_log = track_log
        self._registered: dict[str, str] = {}
        track_log.createOrReplaceTempView("track_log")

    def view(self, video_id: str | None) -> str:
        if video_id is None:
            return "track_log"
        if video_id not in self._registered:
            name = video_view_name(video_id)
            self.track_log.filter(F.col("video_id") == F.lit(video_id)).createOrReplaceTempView(name)
            self._registered[video_id] = name
        return self._registered[video_id]

    def query(self, select_list: str, video_id: str | None = None, clause: str = "") -> DataFrame:
        """``SELECT <select_list> FROM <video's view> <clause>``.

        The select list and trailing clause (WHERE, GROUP BY, ORDER BY ...)
        are trusted SQL text written by the analyst; only the table name is
        derived here, and it is validated.
        """
        clause = clause.strip()
        if clause and not re.match(r"(?i)^(where|group|order|having|limit|sort|cluster|distribute)\b", clause):
            clause = "WHERE " + clause
        return self.spark.sql(f"SELECT {select_list} FROM {self.view(video_id)} {clause}")
