"""What the publishing jobs write, read back from the files."""

import json

import pytest
from compare import data_root
from pyspark.sql import functions as F

from roadlens.plans import publish_jobs as P
from roadlens.plans import detection_queries as DQ
from roadlens.plans import path_queries as PQ
from roadlens.plans import source_queries as SQ
from roadlens.sources.tables import load


@pytest.fixture(scope="module")
def odd():
    return data_root("odd")


def rows(df):
    return sorted(map(str, df.collect()))


def lines_by_video(spark, path):
    """Lines of each video's file, in order."""
    found = {}
    text = spark.read.option("wholetext", "true").text(path).collect()
    for row in text:
        found.setdefault(row.video_id, []).extend(row.value.splitlines())
    return found


def test_detection_log_and_frame_index(spark, odd, tmp_path):
    log = P.candidates_to_detections(spark, odd, str(tmp_path))
    assert rows(log) == rows(DQ.candidates_to_detections(spark, odd))
    index = spark.read.parquet(f"{tmp_path}/frame_index")
    known = load(spark, odd, "videos").where("width is not null and height is not null")
    frames = load(spark, odd, "candidates").join(known, "video_id", "left_semi").select("video_id", "frame").distinct()
    assert index.count() == frames.count() and index.agg(F.sum("n_objects")).first()[0] == log.count()


def test_evaluation_records(spark, odd, tmp_path):
    records = P.export_detections(spark, odd, str(tmp_path)).collect()
    written = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/json").collect()]
    key = lambda r: (r["image_id"], r["cand_id"], r["category_id"])
    assert sorted(map(key, written)) == sorted(map(key, records)) and records


def test_turn_and_count_files(spark, odd, tmp_path):
    turns = P.classify_turns(spark, odd, f"{tmp_path}/turns").collect()
    files = lines_by_video(spark, f"{tmp_path}/turns/files")
    want = sorted((t.video_id, t.car_id, t.direction) for t in turns)
    assert [(v, int(l.split(",")[0]), l.split(",")[-1]) for v in sorted(files) for l in files[v]] == want and want
    counts = P.cumulative_vehicle_count(spark, odd, f"{tmp_path}/counts")
    assert rows(counts) == rows(PQ.cumulative_vehicle_count(spark, odd))
    files = lines_by_video(spark, f"{tmp_path}/counts/files")
    want = sorted((r.video_id, r.frame) for r in counts.collect())
    assert [(v, int(l.split(" ")[0])) for v in sorted(files) for l in files[v]] == want


def test_log_lines(spark, odd, tmp_path):
    lines = P.export_track_logs(spark, odd, str(tmp_path)).collect()
    files = lines_by_video(spark, str(tmp_path))
    assert sorted(r.line for r in lines) == sorted(l for own in files.values() for l in own)


def test_merged_shards_can_be_written_again(spark, odd, tmp_path):
    for _ in range(2):
        merged = P.merge_label_shards(spark, odd, str(tmp_path))
        assert rows(merged) == rows(SQ.merge_label_shards(spark, odd))
        assert spark.read.parquet(f"{tmp_path}/frame_index").agg(F.sum("n_objects")).first()[0] == merged.count()
        assert rows(spark.read.parquet(f"{tmp_path}/violations")) == rows(SQ.label_shard_violations(spark, odd))
