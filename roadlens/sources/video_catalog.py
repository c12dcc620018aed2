"""The video catalogue: free-form metadata and which data exists per video."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _Number(str):
    """A JSON number kept as its source text."""


class _Pairs(list):
    """A JSON object as its (key, value) pairs in source order."""


def _compact(v) -> str:
    if isinstance(v, _Number):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    if isinstance(v, _Pairs):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v) + "}"
    return "[" + ",".join(_compact(x) for x in v) + "]"


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse_meta(text):
    """Top-level (key, value) pairs of a JSON object, or None when the text
    is empty, not JSON or not an object.  A repeated key keeps its first
    position and its last value."""
    if text is None or not text.strip():
        return None
    try:
        obj = json.loads(
            text,
            object_pairs_hook=_Pairs,
            parse_float=_Number,
            parse_int=_Number,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, _Pairs):
        return None
    order: dict[str, int] = {}
    values: dict[str, str | None] = {}
    for k, v in obj:
        order.setdefault(k, len(order))
        values[k] = v if isinstance(v, str) and not isinstance(v, _Number) else (None if v is None else _compact(v))
    return [(order[k], k, values[k]) for k in order]


META_SCHEMA = "video_id string, key_pos int, key string, value string"


def _flatten(batches):
    for pdf in batches:
        out = []
        for vid, text in zip(pdf["video_id"].tolist(), pdf["meta_json"].tolist()):
            for pos, k, v in parse_meta(text) or []:
                out.append((vid, pos, k, v))
        yield pd.DataFrame(out, columns=["video_id", "key_pos", "key", "value"]).astype({"key_pos": "int32"})


def read_video_meta(videos: DataFrame) -> DataFrame:
    """One row per video and top-level metadata key, in key order.

    Parsing is a per-row Python step over Arrow batches (JSON objects may
    repeat keys and mix value types, which a fixed schema cannot keep).
    """
    return videos.select("video_id", "meta_json").mapInPandas(_flatten, META_SCHEMA)


UNPARSED_SCHEMA = "video_id string, reason string"


def _unparsed(batches):
    for pdf in batches:
        rows = []
        for vid, text in zip(pdf["video_id"].tolist(), pdf["meta_json"].tolist()):
            if text is None or not text.strip():
                rows.append((vid, "empty"))
            elif parse_meta(text) is None:
                rows.append((vid, "not a JSON object"))
        yield pd.DataFrame(rows, columns=["video_id", "reason"])


def unparsed_video_meta(videos: DataFrame) -> DataFrame:
    """Videos whose metadata is empty, not valid JSON or not an object."""
    return videos.select("video_id", "meta_json").mapInPandas(_unparsed, UNPARSED_SCHEMA)


def list_videos(
    videos: DataFrame, track_log: DataFrame, detections: DataFrame, frame_index: DataFrame, label_shards: DataFrame
) -> DataFrame:
    """Every video id found in any table, with a flag per table and the
    number of track log rows.  Each table is reduced to one row per video
    before the union, so only per-video rows are shuffled."""
    def flags(df: DataFrame, name: str, count: bool = False) -> DataFrame:
        per = df.groupBy("video_id").agg(F.count(F.lit(1)).alias("_n"))
        cols = {n: F.lit(n == name) for n in ("in_catalog", "has_track_log", "has_detections", "has_frame_index", "has_shards")}
        return per.select(
            "video_id",
            *[c.alias(n) for n, c in cols.items()],
            (F.col("_n") if count else F.lit(0).cast("long")).alias("n_track_rows"),
        )

    parts = [
        flags(videos, "in_catalog"),
        flags(track_log, "has_track_log", count=True),
        flags(detections, "has_detections"),
        flags(frame_index, "has_frame_index"),
        flags(label_shards, "has_shards"),
    ]
    every = parts[0]
    for p in parts[1:]:
        every = every.unionByName(p)
    return every.groupBy("video_id").agg(
        F.bool_or("in_catalog").alias("in_catalog"),
        F.bool_or("has_track_log").alias("has_track_log"),
        F.bool_or("has_detections").alias("has_detections"),
        F.bool_or("has_frame_index").alias("has_frame_index"),
        F.bool_or("has_shards").alias("has_shards"),
        F.sum("n_track_rows").cast("long").alias("n_track_rows"),
    )
