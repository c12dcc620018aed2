import pytest
from compare import assert_same, data_root, duck
from pyspark.sql import functions as F

from roadlens.operators import tracklog as T
from roadlens.operators.traffic_events import incident_clips
from roadlens.operators.vehicle_reports import flow_map, square_headings
from roadlens.plans import model_queries as M
from roadlens.plans import report_queries as R
from roadlens.sources.tables import load


@pytest.mark.parametrize("job,sql", [
    (R.vehicle_catalogue, R.VEHICLE_CATALOGUE_SQL),
    (R.camera_day_report, R.CAMERA_DAY_REPORT_SQL),
    (R.flow_map, R.FLOW_MAP_SQL),
    (R.incident_clips, R.INCIDENT_CLIPS_SQL),
    (R.repair_track_log, R.REPAIR_TRACK_LOG_SQL),
    (M.hierarchy_loss, M.HIERARCHY_LOSS_SQL),
    (M.anchor_targets, M.ANCHOR_TARGETS_SQL),
], ids=lambda case: getattr(case, "__name__", ""))
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root), sql)


def test_repaired_log_is_sound(spark, tmp_path):
    odd = data_root("odd")
    repaired = R.repair_track_log(spark, odd, str(tmp_path))
    faults = T.validate_track_log(repaired).agg(
        F.sum(F.col("n_repeated") + F.col("n_twin") + F.col("n_cut") + F.col("n_bad_box"))
    )
    assert faults.first()[0] == 0
    box = ["video_id", "frame", "obj_id"]
    aside = spark.read.parquet(f"{tmp_path}/set_aside")
    parts = repaired.select(box).unionAll(aside.select(box))
    assert parts.count() == load(spark, odd, "track_log").select(box).distinct().count()
    again = T.mark_faulty_rows(repaired)
    assert again.where("reason is not null").isEmpty()
    assert again.drop("reason").exceptAll(repaired).isEmpty()


def test_faulty_rows(spark):
    columns = ["video_id", *T.TRACK_COLUMNS]
    sound = ("v", 3, 1, 1, 7, 2, 90, 10, 10, 20, 20, 4, 5)
    twin = ("v", 3, 2, 1, 7, 2, 80, 11, 10, 21, 20, 4, 5)
    cut = (*sound[:-2], None, None)
    swapped = ("v", 4, 1, 1, 7, 2, 90, 20, 10, 10, 20, 4, 5)
    types = ", ".join(f"{c} {'string' if c == 'video_id' else 'int'}" for c in columns)
    log = spark.createDataFrame([cut, sound, sound, twin, swapped], types)
    found = {(r.frame, r.obj_id): tuple(r)[3:] for r in T.mark_faulty_rows(log).collect()}
    assert found == {
        (3, 1): (*sound[3:], None),
        (3, 2): (-1, -1, 2, 80, 11, 10, 21, 20, 0, 0, None),
        (4, 1): (*swapped[3:], "bad_box"),
    }


def test_clips_merge_without_a_gap(spark):
    events = [("v", "queue", 100, 110), ("v", "u_turn", 115, 120), ("v", "queue", 126, 126), ("w", "queue", 1, 2)]
    events = spark.createDataFrame(events, "video_id string, kind string, start_frame int, end_frame int")
    ranges = spark.createDataFrame([("v", 99, 127), ("w", 1, 9)], "video_id string, first_frame int, last_frame int")
    videos = spark.createDataFrame([("v", 1.0), ("w", None)], "video_id string, fps double")
    # the first two clips touch (112, 113), the third begins two frames later
    found = sorted(tuple(r) for r in incident_clips(events, ranges, videos).collect())
    assert found == [("v", 99, 122, 99.0, 122.0, ["queue", "u_turn"], 2), ("v", 124, 127, 124.0, 127.0, ["queue"], 1)]


def test_flow_and_a_vehicle_against_it(spark):
    points = []
    for car, step in ((1, 10), (2, 10), (3, 10), (4, 10), (5, -10)):
        points += [("v", car, 1, 20, 20, True, 1, 0, 0), ("v", car, 6, 20 + step, 20, True, 2, step, 0)]
    points = spark.createDataFrame(
        points, "video_id string, car_id int, frame int, cx int, cy int, kept boolean, kept_index int, dx int, dy int"
    )
    videos = spark.createDataFrame([("v", 10.0)], "video_id string, fps double")
    assert [tuple(r) for r in flow_map(square_headings(points), videos).collect()] == [
        ("v", 0, 0, 5, 0.6, 0.0, 0.6, 1, 20.0)
    ]
