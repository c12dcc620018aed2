import pytest


def test_free_query_searches_one_video(spark):
    """Ids that differ in punctuation or case only (made up) keep separate views."""
    from roadlens.operators.tracklog import TrackCatalog

    log = spark.createDataFrame([("cam-1", 1), ("cam_1", 2), ("CAM_1", 3)], "video_id string, frame int")
    catalog = TrackCatalog(spark, log)
    for video_id, frame in (("cam-1", 1), ("cam_1", 2), ("CAM_1", 3), ("cam-1", 1)):
        assert [r.frame for r in catalog.query("frame", video_id).collect()] == [frame]
