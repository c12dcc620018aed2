import pyarrow as pa
from pyspark.sql import Row
from pyspark.sql import functions as F
from roadlens.operators import tracklog as T
from roadlens.plans import tracking_jobs as J

from compare import data_root


def _worked(spark, lanes=1, frames=range(1, 13), offset=0):
    """The worked track: a 100x80 moving car box, 10 px per frame, in lanes 120 px apart."""
    rows = []
    for f in frames:
        for lane in range(lanes):
            x = 100 + 10 * (f - 1)
            y = 300 + 120 * lane - 240
            rows.append(Row(video_id="v", frame=f + offset, pos=lane, obj_id=lane + 1, y_class=2, x_min=x, y_min=y,
                            x_max=x + 100, y_max=y + 80, confidence=90, is_vehicle=True))
    clean = spark.createDataFrame(rows)
    videos = spark.createDataFrame([Row(video_id="v", width=1280, height=720, fps=30.0)])
    return clean, videos


def test_tracker_on_stored_detections(spark):
    root = data_root("sf0.001")
    log = J.track_vehicles(spark, root)
    clean_n = J.stream_ready_detections(spark, root).count()
    assert log.count() == clean_n
    per_video = log.filter("car_id > 0").groupBy("video_id").agg(
        F.max("car_id").alias("m"), F.countDistinct("car_id").alias("n")
    ).collect()
    assert per_video and all(r.m == r.n for r in per_video)
    assert log.filter("frame <= 2 AND car_id <> -1").count() == 0


def test_track_video_restarts_without_duplicates(spark):
    import tempfile

    root = data_root("sf0.001")
    out = tempfile.mkdtemp(prefix="track-video-")
    first = J.track_video(spark, root, out).count()
    turns = spark.read.text(f"{out}/turns").count()
    lines = lambda: sorted(
        r.value for r in spark.read.option("recursiveFileLookup", "true").text(f"{out}/counts").collect()
    )
    counts = lines()
    again = J.track_video(spark, root, out).count()
    assert lines() == counts and len(set(counts)) > 1
    assert first == again == J.track_vehicles(spark, root).count()
    assert spark.read.text(f"{out}/turns").count() == turns
    assert spark.read.parquet(f"{out}/done").distinct().count() == spark.read.parquet(f"{out}/done").count()


def _seen(box, moving=True, confidence=90):
    return {"box": box, "is_vehicle": True, "moving": moving, "confidence": confidence}


def test_long_videos_are_written_by_several_tasks(spark, tmp_path):
    """Frames far apart in one video stand in files of their own, a short video in one."""
    long = J.FRAMES_PER_FILE
    log = spark.createDataFrame(
        [("long", frame) for frame in (1, 2, long + 1, long + 2, 9 * long)] + [("short", 1), ("short", 2)],
        "video_id string, frame int",
    )
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        J._by_video(log, str(tmp_path / "log"), "frame")
    finally:
        spark.conf.set(setting, before)
    assert len(list((tmp_path / "log" / "video_id=long").glob("*.parquet"))) > 1
    assert len(list((tmp_path / "log" / "video_id=short").glob("*.parquet"))) == 1
    assert sorted(spark.read.parquet(str(tmp_path / "log")).select("video_id", "frame").collect()) == sorted(log.collect())


def test_small_pictures_are_tracked_like_large_ones(spark):
    """One car drives through pictures of a fifth of the size, from frame 10 on; another video stands still."""
    rows = [("v", f, 1, 2, 90, 20 + 4 * f, 100, 51 + 4 * f, 125, True, True) for f in range(10, 40)]
    rows += [("w", f, 1, 2, 90, 50, 100, 81, 125, True, False) for f in range(5, 20)]
    clean = spark.createDataFrame(
        rows, "video_id string, frame int, obj_id int, y_class int, confidence int, x_min int, y_min int, x_max int, "
        "y_max int, is_vehicle boolean, moving boolean",
    )
    frames = clean.selectExpr("video_id", "frame", "384 as width", "216 as height")
    log, _, _ = J._tracked_footage(clean, frames)
    got = {(r.video_id, r.frame): r for r in log.collect()}
    assert len(got) == len(rows)
    assert all((got["v", r[1]].x_min, got["v", r[1]].x_max) == (r[5], r[7]) for r in rows[:30])
    assert [got["v", f].car_id for f in (10, 11)] == [-1, -1]
    assert {got["v", f].car_id for f in range(20, 40)} == {1}
    assert {got["w", f].isMoving for f in range(5, 20)} == {-1}


def test_footage_is_tracked_once(spark, tmp_path):
    """A second run changes nothing; a new video adds only its own rows."""
    root, out = data_root("sf0.01"), str(tmp_path / "out")
    stored = spark.read.parquet(f"{root}/frames.parquet")
    first = stored.agg(F.min("video_id")).first()[0]
    part = str(tmp_path / "part")
    stored.where(F.col("video_id") == first).write.parquet(f"{part}/frames.parquet")
    spark.read.parquet(f"{root}/detector_weights.parquet").write.parquet(f"{part}/detector_weights.parquet")
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    one = rows(J.footage_to_track_log(spark, part, out))
    assert one and {r[0] for r in one} == {first}
    assert rows(J.footage_to_track_log(spark, part, out)) == one
    both = rows(J.footage_to_track_log(spark, root, out))
    assert [r for r in both if r[0] == first] == one and len({r[0] for r in both}) == 2
    for r in both:
        assert (r[3] == -1) == (r[4] == -1) and (r[4] == -1 or r[5] in (2, 5, 7)) and (r[4] > -1 or r[11:] == (0, 0))
    cars = [(r[0], r[1], r[4]) for r in both if r[4] > 0]
    assert len(cars) == len(set(cars)) > 0
    for name in ("detections", "frame_index", "track_ends", "done"):
        assert spark.read.parquet(f"{out}/{name}").select("video_id").distinct().count() == 2
    assert spark.read.option("recursiveFileLookup", "true").text(f"{out}/counts").count()
