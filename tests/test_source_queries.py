import json
import tempfile

import pytest
from pyspark.sql import Row

from roadlens.plans import source_queries as Q
from roadlens.sources import text_formats as TF
from roadlens.sources import video_catalog as VC

from compare import assert_same, duck

CASES = [
    (Q.merge_label_shards, Q.MERGE_LABEL_SHARDS_SQL),
    (Q.label_shard_violations, Q.LABEL_SHARD_VIOLATIONS_SQL),
    (Q.list_videos, Q.LIST_VIDEOS_SQL),
    (Q.export_track_logs, Q.EXPORT_TRACK_LOGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root), sql)


def test_track_log_text_round_trip(spark, root):
    track_log = spark.read.parquet(f"{root}/track_log.parquet")
    out = tempfile.mkdtemp(prefix="tracklog-text-")
    TF.write_track_logs(track_log, out)
    back = TF.read_track_logs(spark, out)
    assert back.exceptAll(track_log).count() == 0
    assert track_log.exceptAll(back).count() == 0


def test_log_is_read_in_parts(spark, tmp_path):
    """A log larger than what one task reads; its boxes stay with the frames declared before them (made up)."""
    n = 400
    boxes = [("v", f, p, 2, f, p, f + 9, p + 9, 50) for f in range(1, n + 1) for p in range(f % 4)]
    columns = "video_id string, frame int, pos int, y_class int, x_min int, y_min int, x_max int, y_max int, confidence int"
    index = spark.createDataFrame([("v", f, f % 4) for f in range(1, n + 1)], "video_id string, frame int, n_objects int")
    TF.write_detection_logs(spark.createDataFrame(boxes, columns), index, f"{tmp_path}/log")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1000")
    try:
        lines = TF.numbered_lines(spark, f"{tmp_path}/log")
        detections, frames = TF.read_detection_logs(spark, f"{tmp_path}/log")
        assert spark.read.option("recursiveFileLookup", "true").text(f"{tmp_path}/log").rdd.getNumPartitions() > 4
        assert sorted(r.line_no for r in lines.collect()) == list(range(1, n + len(boxes) + 1))
        assert sorted(map(tuple, detections.collect())) == sorted(boxes)
        assert sorted(map(tuple, frames.collect())) == [("v", f, f % 4) for f in range(1, n + 1)]
    finally:
        spark.conf.set(setting, before)


def test_folder_is_found_without_a_search_in_the_path(spark, tmp_path):
    """A pattern tried from every character of a long file path costs more than the line itself."""
    spark.createDataFrame([("cam+1 %=a", "1, 2")], "video_id string, line string").write.partitionBy("video_id").text(f"{tmp_path}/log")
    log = TF.read_track_logs(spark, f"{tmp_path}/log")
    assert [(r.video_id, r.frame, r.obj_id) for r in log.collect()] == [("cam+1 %=a", 1, 2)]
    assert "[^/]+" not in log._jdf.queryExecution().optimizedPlan().toString()


def test_export_line_format(spark):
    row = Row(video_id="v", frame=9, obj_id=1, isMoving=1, car_id=1, y_class=2, confidence=90,
              x_min=180, y_min=300, x_max=280, y_max=380, dx=30, dy=None)
    line = TF.track_log_lines(spark.createDataFrame([row], TF.TRACK_LOG_SCHEMA)).first().line
    assert line == "    9,     1,     1,     1,  2, 90,  180,  300,  280,  380,   30,     "


def _expected_meta(text):
    """Independent reading of the metadata rules with the json module."""
    if text is None or not text.strip():
        return None
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: ("obj", p))
    except ValueError:
        return None
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return None
    first, last = {}, {}
    for k, v in pairs[1]:
        first.setdefault(k, len(first))
        last[k] = v
    return {k: (first[k], last[k]) for k in first}


def test_video_meta_rows(spark, root):
    videos = spark.read.parquet(f"{root}/videos.parquet").collect()
    got = {}
    for r in Q.read_video_meta(spark, root).collect():
        got.setdefault(r.video_id, {})[r.key] = (r.key_pos, r.value)
    bad = {r.video_id for r in Q.unparsed_video_meta(spark, root).collect()}
    for v in videos:
        want = _expected_meta(v.meta_json)
        if want is None:
            assert v.video_id in bad and v.video_id not in got
            continue
        assert v.video_id not in bad
        have = got.get(v.video_id, {})
        assert set(have) == set(want)
        for k, (pos, val) in want.items():
            assert have[k][0] == pos
            if isinstance(val, str):
                assert have[k][1] == val
            elif val is None:
                assert have[k][1] is None
            else:
                assert json.loads(have[k][1], object_pairs_hook=lambda p: ("obj", p)) == val


def test_meta_edge_cases():
    # made-up metadata text for the test
    assert VC.parse_meta('{"a": 1, "b": "x", "a": {"c": [1, 2.50]}}') == [(0, "a", '{"c":[1,2.50]}'), (1, "b", "x")]
    assert VC.parse_meta('{"k": null, "s": "  p\\u00fc "}') == [(0, "k", None), (1, "s", "  pü ")]
    assert VC.parse_meta("[1, 2]") is None
    assert VC.parse_meta('{"cut": "of') is None
    assert VC.parse_meta("") is None


def test_vector_records_round_trip(spark, root):
    import numpy as np

    samples = spark.read.parquet(f"{root}/samples.parquet")
    out = tempfile.mkdtemp(prefix="vectors-bin-")
    TF.write_vector_records(samples.filter("label IS NULL OR label < 255"), out, 32)
    back = TF.read_vector_records(spark, out, 32).collect()
    want = sorted((r.label if r.label is not None else -1, tuple(np.float32(x).tobytes() for x in r.features)) for r in samples.collect())
    got = sorted((r.label if r.label is not None else -1, tuple(np.float32(x).tobytes() for x in r.features)) for r in back)
    assert got == want


def test_voc_and_imagenet_lines(spark, root):
    from roadlens.operators import detection as D

    recs = D.per_class_records(spark.read.parquet(f"{root}/candidates.parquet"), spark.read.parquet(f"{root}/videos.parquet"))
    r = recs.first()
    voc = D.voc_lines(recs.limit(1)).first()
    parts = voc.line.split(" ")
    assert parts[0] == f"{r.video_id}/{r.frame}" and abs(float(parts[2]) - (r.xmin + 1)) < 1e-5
    net = D.imagenet_lines(recs.limit(1)).first().line.split(" ")
    assert int(net[1]) == r.class_id + 1
