import pytest
from compare import assert_same, data_root, duck

from roadlens.operators.traffic_events import crossing_conflicts, queue_episodes
from roadlens.plans import event_queries as E


@pytest.mark.parametrize("job,sql", [
    (E.queue_episodes, E.QUEUE_EPISODES_SQL),
    (E.crossing_conflicts, E.CROSSING_CONFLICTS_SQL),
    (E.average_precision, E.AVERAGE_PRECISION_SQL),
], ids=lambda case: getattr(case, "__name__", ""))
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root), sql)


def test_queue_of_three_stops(spark):
    stops = [("v", 1, 1, 10), ("v", 2, 5, 20), ("v", 3, 8, 30), ("v", 1, 5000, 9000), ("v", 2, 5000, 9000),
             ("v", 3, 5000, 8999), ("v", 4, 9000, 9001), ("w", 1, 1, 10)]
    stops = spark.createDataFrame(stops, "video_id string, car_id int, start_frame int, end_frame int")
    videos = spark.createDataFrame([("v", 2.0), ("w", None)], "video_id string, fps double")
    found = sorted(tuple(row) for row in queue_episodes(stops, videos).collect())
    # the last queue goes on when one vehicle makes way for another
    assert found == [("v", 8, 10, 3, 3, 1.5), ("v", 5000, 9000, 3, 4, 2000.5)]


def test_conflict_needs_crossing_paths(spark):
    positions = [("v", 1, 10, 50, 50), ("v", 2, 25, 60, 60), ("v", 3, 26, 70, 70), ("v", 4, 60, 50, 50)]
    positions = spark.createDataFrame(positions, "video_id string, car_id int, frame int, cx int, cy int")
    turns = [("v", 1, 1.0, 0.0), ("v", 2, 0.0, 1.0), ("v", 3, 1.0, 0.0), ("v", 4, 0.0, -1.0)]
    turns = spark.createDataFrame(turns, "video_id string, car_id int, dx_1 double, dy_1 double")
    videos = spark.createDataFrame([("v", 10.0)], "video_id string, fps double")
    found = crossing_conflicts(positions, turns, videos).collect()
    assert sorted(tuple(row) for row in found) == [("v", 1, 2, 1, 1.5, 25), ("v", 2, 3, 1, 0.1, 26)]


def test_sizes_of_unseen_vehicles(spark, tmp_path):
    predicted = E.fit_size_regressor(spark, data_root("sf0.1"), str(tmp_path)).toPandas()
    assert predicted.predicted.notna().all()
    assert (predicted.groupby(["video_id", "y_class"]).predicted.nunique() == 1).all()
    error = spark.read.json(f"{tmp_path}/held_out_error").first()
    unseen = predicted[predicted.car_id % 5 == 0]
    r2 = 1 - ((unseen.area - unseen.predicted) ** 2).sum() / ((unseen.area - unseen.area.mean()) ** 2).sum()
    assert error.n == len(unseen) and abs(error.r2 - r2) < 1e-9 and r2 > 0.8
    assert spark.read.parquet(f"{tmp_path}/class_in_video").count()


def test_sizes_without_vehicles(spark, tmp_path):
    for name in ("track_log", "videos"):
        spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert E.fit_size_regressor(spark, str(tmp_path), f"{tmp_path}/model").count() == 0
