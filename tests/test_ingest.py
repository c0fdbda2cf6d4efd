"""Export ingest: reference statements, the encode/decode round trip and re-runs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from earshot.functions import decode
from earshot.plans import ingest as I
from earshot.sources import exports
from oracle import diff, spark_rows


def _files(spark, rows):
    return spark.createDataFrame(
        rows, "file_id bigint, user_id string, path string, modified_at timestamp, content string"
    )


def test_odd_export_files(spark):
    # Invented export files: broken JSON, an object, an empty array, no owner.
    records = [
        {"endTime": "2024-01-02 03:04", "artistName": "Ålder \"A\"", "trackName": "Echo", "msPlayed": 5},
        {"endTime": None, "artistName": "B", "trackName": "x", "msPlayed": "12", "UID": "stale"},
        {"artistName": "C", "msPlayed": 1.5},
    ]
    files = _files(
        spark,
        [
            (1, "u1", "exports/u1/a.json", None, json.dumps(records, ensure_ascii=False)),
            (2, "u1", "exports/u1/b.json", None, "[{\"endTime\": \"2024"),
            (3, "u2", "exports/u2/a.json", None, "{\"endTime\": \"x\"}"),
            (4, "u2", "exports/u2/b.json", None, "[]"),
            (5, None, "loose.json", None, json.dumps(records[:1])),
            (6, "u3", "exports/u3/a.json", None, ""),
        ],
    )
    rejects = {r["file_id"]: r["reason"] for r in exports.export_rejects(files).collect()}
    assert rejects == {2: "not_json_array", 3: "not_json_array", 5: "no_owner", 6: "not_json_array"}

    plays = {(r["file_id"], r["pos"]): r for r in exports.history_plays(files).collect()}
    assert set(plays) == {(1, 0), (1, 1), (1, 2), (5, 0)}
    assert plays[(1, 0)]["ms_played"] == 5 and plays[(1, 1)]["ms_played"] is None
    assert plays[(1, 2)]["ms_played"] is None and plays[(1, 2)]["track_name"] is None
    assert plays[(5, 0)]["user_id"] is None

    stamped = {(r["file_id"], r["pos"]): r["UID"] for r in exports.stamp_user(files).collect()}
    assert stamped == {(1, 0): "u1", (1, 1): "u1", (1, 2): "u1"}

    encoded = {(r["file_id"], r["pos"]): r["value"] for r in exports.encode_plays(files).collect()}
    assert encoded[(1, 0)] == (
        '{"endTime":"2024-01-02 03:04","artistName":"Ålder \\"A\\"","trackName":"Echo",'
        '"msPlayed":5,"UID":"u1"}'
    )
    assert encoded[(1, 1)] == (
        '{"endTime":null,"artistName":"B","trackName":"x","msPlayed":"12","UID":"u1"}'
    )
    assert encoded[(1, 2)] == '{"artistName":"C","msPlayed":1.5,"UID":"u1"}'


def test_encoding_round_trips_through_decode(spark, small_root):
    encoded = exports.encode_plays(I._files(spark, small_root))
    messages = encoded.select(
        F.monotonically_increasing_id().alias("msg_id"),
        F.col("value").cast("binary").alias("value"),
        "file_id",
        "pos",
    )
    decoded = decode.decoded_with(messages, ["file_id", "pos"]).select(
        "file_id", "pos", "user_id", "artist_name", "track_name", "ms_played"
    )
    scanned = exports.history_plays(I._files(spark, small_root)).where(F.col("user_id").isNotNull())
    accepted = scanned.join(decoded.select("file_id", "pos"), ["file_id", "pos"], "left_semi")
    assert spark_rows(decoded) == spark_rows(
        accepted.select("file_id", "pos", "user_id", "artist_name", "track_name", "ms_played")
    )
    rejected = scanned.join(decoded.select("file_id", "pos"), ["file_id", "pos"], "left_anti")
    # Only records whose msPlayed is not a whole non-negative number are rejected.
    assert rejected.where(F.col("ms_played").isNotNull() & (F.col("ms_played") >= 0)).count() == 0


def test_ingest_job_publishes_each_play_once(spark, small_root, work):
    first = spark_rows(I.history_ingest_job(spark, small_root, work))
    again = spark_rows(I.history_ingest_job(spark, small_root, work))
    assert first == again
    stamped = I.stamp_user(spark, small_root)
    assert sum(first.values()) == stamped.count()
    assert {(k[0], k[1]) for k in first} == {(r[0], r[1]) for r in stamped.collect()}


def test_publish_writes_every_play(spark, small_root, work):
    out = I.publish_plays(spark, small_root, f"{work}/topic")
    assert out.count() == I.stamp_user(spark, small_root).count()
    assert dict(out.dtypes)["value"] == "binary"


def test_ingest_skips_published_files_and_keeps_duplicates(spark, work):
    # Invented export files: two uploads with identical content, later a third one.
    content = json.dumps([{"endTime": "2024-01-02 03:04", "artistName": "A", "trackName": "T", "msPlayed": 5}])
    first = [
        (1, "u1", "exports/u1/a.json", None, content),
        (2, "u1", "exports/u1/a (1).json", None, content),
    ]
    root = f"{work}/tables"
    _files(spark, first).write.parquet(f"{root}/history_files.parquet")
    state = f"{work}/state"
    out = I.history_ingest_job(spark, root, state)
    assert sorted((r["file_id"], r["pos"]) for r in out.collect()) == [(1, 0), (2, 0)]
    assert I.history_ingest_job(spark, root, state).count() == 2

    later = first + [(3, "u2", "exports/u2/a.json", None, content)]
    root2 = f"{work}/tables2"
    _files(spark, later).write.parquet(f"{root2}/history_files.parquet")
    out = I.history_ingest_job(spark, root2, state)
    assert sorted((r["file_id"], r["user_id"]) for r in out.collect()) == [(1, "u1"), (2, "u1"), (3, "u2")]
