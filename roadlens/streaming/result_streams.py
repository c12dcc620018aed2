"""Live results that later rows can correct: turns, alert levels and watch-list hits.

Each job keeps what it needs of the rows seen so far: crop scores in streaming
state, one small entry per block of frames or crop, and vehicles' boxes in a
table.  A micro-batch brings what it changed, and the results of that are worked
out anew and written to a folder named by the batch, so a batch replayed after a
restart replaces its own output.  Readers take the newest result of every key; a
result that no longer holds is written as withdrawn.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators import evaluation as EV
from roadlens.operators.trajectories import classify_turns, vehicle_paths
from roadlens.streaming.track_streams import latest_by_key

# seconds without a sighting after which a track has ended
TRACK_PAUSE = 0.15


def _start(changed: DataFrame, write, checkpoint: str) -> StreamingQuery:
    """Hand the entries that each micro-batch changed to ``write``; stops when the input is read."""
    return (
        changed.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# --- turns ------------------------------------------------------------------------

ROW_SCHEMA = "video_id string, car_id int, frame int, obj_id int, x_min int, y_min int, x_max int, y_max int"
VEHICLE_SCHEMA = "video_id string, car_id int, last_frame int"
TURN_SCHEMA = "video_id string, car_id int, direction string, last_frame int"
CLOCK_SCHEMA = "video_id string, latest int"


def _snapshot(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before ``batch_id`` left behind; nothing before the first."""
    try:
        return spark.read.schema(schema).parquet(f"{path}/{batch_id - 1}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND" or batch_id > 0:
            raise
        return spark.createDataFrame([], schema)


def start_turns(rows: DataFrame, videos: DataFrame, base: str) -> StreamingQuery:
    """Report the manoeuvre of each vehicle when its track has ended.

    Rows are kept in a table by batch, beside a list of the vehicles in each
    batch.  When a vehicle gets more rows, only the batches that have some of it
    are read again.  Tracks still open and the latest frame of every video pass
    from batch to batch as tables.  A vehicle that gets more rows after its
    report is reported again, which replaces the first report.
    """
    pause = videos.select("video_id", (F.col("fps") * TRACK_PAUSE).cast("int").alias("pause"))
    key = ["video_id", "car_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{base}/rows/batch_id={batch_id}")
        stored = spark.read.schema(f"{ROW_SCHEMA}, batch_id long").parquet(f"{base}/rows")
        fresh_rows = stored.where(F.col("batch_id") == batch_id)
        last = fresh_rows.groupBy(*key).agg(F.max("frame").alias("last_frame"))
        last.write.mode("overwrite").parquet(f"{base}/vehicles/batch_id={batch_id}")
        listed = spark.read.schema(f"{VEHICLE_SCHEMA}, batch_id long").parquet(f"{base}/vehicles")
        listed = listed.where(F.col("batch_id") <= batch_id)
        latest = listed.where(F.col("batch_id") == batch_id)
        clocks = (
            _snapshot(spark, f"{base}/clocks", batch_id, CLOCK_SCHEMA)
            .unionByName(latest.select("video_id", F.col("last_frame").alias("latest")))
            .groupBy("video_id")
            .agg(F.max("latest").alias("latest"))
        )
        clocks.write.mode("overwrite").parquet(f"{base}/clocks/{batch_id}")
        changed = latest.where("car_id is not null").select(key)
        again = listed.join(changed, key, "left_semi")
        seen = again.groupBy(*key).agg(F.max("last_frame").alias("last_frame"))
        # one number for each earlier batch that has rows of these vehicles
        earlier = [row[0] for row in again.where(F.col("batch_id") < batch_id).select("batch_id").distinct().collect()]
        boxes = fresh_rows
        if earlier:
            boxes = boxes.unionByName(stored.where(F.col("batch_id").isin(earlier)).join(changed, key, "left_semi"))
        turns = classify_turns(vehicle_paths(boxes))
        fresh = seen.join(turns.select(*key, "direction"), key, "left")
        still = _snapshot(spark, f"{base}/open", batch_id, TURN_SCHEMA).join(seen, key, "left_anti")
        # a vehicle without a turn stays listed, since it may have been reported with one
        judged = (
            still.unionByName(fresh)
            .join(spark.read.schema(CLOCK_SCHEMA).parquet(f"{base}/clocks/{batch_id}"), "video_id")
            .join(pause, "video_id", "left")
            .withColumn("ended", F.coalesce(F.col("latest") - F.col("last_frame") > F.col("pause"), F.lit(False)))
        )
        judged.write.mode("overwrite").parquet(f"{base}/judged/{batch_id}")
        judged = spark.read.schema(judged.schema).parquet(f"{base}/judged/{batch_id}")
        columns = [*key, "direction", "last_frame"]
        judged.where("ended").select(columns).write.mode("overwrite").parquet(f"{base}/turns/batch_id={batch_id}")
        judged.where("not ended").select(columns).write.mode("overwrite").parquet(f"{base}/open/{batch_id}")
        spark.range(1).write.mode("overwrite").parquet(f"{base}/finished/batch_id={batch_id}")

    car = F.when(F.col("car_id") > 0, F.col("car_id")).alias("car_id")
    needed = rows.select("video_id", car, "frame", "obj_id", "x_min", "y_min", "x_max", "y_max")
    return _start(needed, write, f"{base}/checkpoint")


def flush_turns(spark: SparkSession, videos: DataFrame, base: str) -> DataFrame:
    """All turns at the end of the input: those reported, and those of tracks still open.

    ``open_at_end`` is null for the latter when the video's frame rate is unknown.
    """
    key = ["video_id", "car_id"]
    last_batch = spark.read.parquet(f"{base}/finished").agg(F.max("batch_id")).first()[0]
    left = spark.read.schema(TURN_SCHEMA).parquet(f"{base}/open/{last_batch}")
    rate = videos.select("video_id", "fps")
    left = left.join(rate, "video_id", "left").withColumn("open_at_end", F.when(F.col("fps").isNotNull(), True)).drop("fps")
    reported = spark.read.schema(f"{TURN_SCHEMA}, batch_id long").parquet(f"{base}/turns")
    newest = reported.groupBy(*key).agg(F.max_by(F.struct("direction", "last_frame"), "batch_id").alias("turn"))
    ended = newest.join(left, key, "left_anti").select(*key, "turn.*", F.lit(False).alias("open_at_end"))
    return ended.unionByName(left).where("direction is not null")


# --- crop scores ------------------------------------------------------------------


def start_alerts(scores: DataFrame, samples: DataFrame, base: str) -> StreamingQuery:
    """Keep alert levels up to date as scores arrive.

    State holds the threat of each pass by block of frames.  A late item makes
    its own block be smoothed again, from 0; what a block passes on to the
    later ones is one number, applied when results are read.
    """
    block = F.shiftright(F.col("frame").cast("long"), EV.BLOCK_BITS)
    blocks = (
        scores.join(samples.select("id", "video_id", "frame"), "id")
        .groupBy("model", "video_id", block.alias("_blk"))
        .agg(F.collect_set(F.struct("frame", "id", "pass", EV.threat_of("scores").alias("threat"))).alias("passes"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        items = (
            batch.select("model", "video_id", F.inline("passes"))
            .groupBy("model", "video_id", "frame", "id")
            .agg(F.avg("threat").alias("threat"))
        )
        EV.smooth_blocks(items).write.mode("overwrite").parquet(f"{base}/blocks/batch_id={batch_id}")

    return _start(blocks, write, f"{base}/checkpoint")


def read_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Threat, smoothed threat and level of every item received so far."""
    rows = spark.read.schema(f"{EV.LOCAL_SCHEMA}, batch_id long").parquet(f"{base}/blocks")
    block = ["model", "video_id", "_blk"]
    newest = rows.groupBy(*block).agg(F.max("batch_id").alias("batch_id"))
    return EV.join_blocks(rows.join(newest, [*block, "batch_id"], "left_semi").drop("batch_id"))


HIT_COLUMNS = ["model", "id", "video_id", "frame", "best_class", "best_score", "n_passes"]


def start_watchlist_hits(
    scores: DataFrame, samples: DataFrame, class_tree: DataFrame, names, base: str, thresh: float = 0.01
) -> StreamingQuery:
    """Report crops that show a listed class; a later pass can change or withdraw a hit."""
    crops = scores.groupBy("model", "id").agg(F.collect_set(F.struct("pass", "scores")).alias("passes"))

    def write(batch: DataFrame, batch_id: int) -> None:
        total = F.reduce(
            F.array_sort("passes"),
            F.array().cast("array<double>"),
            lambda total, one: F.when(F.size(total) == 0, one["scores"]).otherwise(
                F.zip_with(total, one["scores"], lambda a, b: a + b)
            ),
        )
        n = F.size("passes")
        means = batch.select("model", "id", n.alias("n_passes"), F.transform(total, lambda s: s / n).alias("scores"))
        known = means.join(samples.select("id", "video_id", "frame"), "id")
        listed = F.broadcast(class_tree.where(F.col("name").isin(*names)).select("class_id"))
        best = (
            known.select("model", "id", F.posexplode("scores").alias("class_id", "score"))
            .join(listed, "class_id")
            .where(F.col("score") > thresh)
            .groupBy("model", "id")
            .agg(F.max(F.struct("score", -F.col("class_id"))).alias("best"))
            .select("model", "id", (-F.col("best.col2")).cast("int").alias("best_class"), F.col("best.score").alias("best_score"))
        )
        # crops without a hit are written too, which withdraws an earlier one
        known.join(best, ["model", "id"], "left").select(HIT_COLUMNS).write.mode("overwrite").parquet(
            f"{base}/hits/batch_id={batch_id}"
        )

    return _start(crops, write, f"{base}/checkpoint")


def read_watchlist_hits(spark: SparkSession, base: str) -> DataFrame:
    """Hits that still hold."""
    return latest_by_key(spark, f"{base}/hits", ["model", "id"]).where("best_class is not null").select(HIT_COLUMNS)
