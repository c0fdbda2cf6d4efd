"""Streaming jobs: equal to batch results, across micro-batches and restarts."""

from __future__ import annotations

import json

import pytest
from earshot.plans.serving import merged_totals
from earshot.schemas import MESSAGE_SCHEMA
from earshot.sources import topic
from earshot.sources.store import VersionedStore
from earshot.streaming import jobs
from earshot.streaming import queries as Q
from oracle import diff

QUERIES = [
    "stream_totals",
    "stream_recovery",
    "streaming_totals_job",
    "exports_to_totals_job",
    "stream_late_plays",
    "stream_dedup_totals",
    "stream_top_tracks",
    "stream_top_artists",
    "stream_update_totals",
    "stream_rejects",
    "stream_source",
]


def _write_batch(spark, folder, name, rows, first_id):
    """One message file; each row is (listener, endTime, ms) of an invented play."""
    records = []
    for i, (uid, end, ms) in enumerate(rows):
        value = json.dumps(
            {"endTime": end, "artistName": "Alder", "trackName": "Echo", "msPlayed": ms, "UID": uid}
        ).encode()
        records.append((first_id + i, 0, first_id + i, None, value))
    spark.createDataFrame(records, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _totals(spark, state):
    rows = VersionedStore(f"{state}/serving").read(spark, "listener_totals").collect()
    return {r["user_id"]: r["total_ms"] for r in rows}


def test_micro_batches_late_plays_and_restart(spark, work):
    folder, state = f"{work}/topic", f"{work}/state"

    def run():
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{folder}/*")
        return jobs.start_totals(stream, state)

    _write_batch(spark, folder, "b0", [("a", "2024-06-01 10:00", 1), ("b", "2024-06-01 10:00", 5)], 0)
    run()
    assert _totals(spark, state) == {"a": 1, "b": 5}

    _write_batch(spark, folder, "b1", [("a", "2024-06-01 10:00", 1), ("a", "2024-06-01 11:00", 10)], 2)
    run()
    assert _totals(spark, state) == {"a": 12, "b": 5}

    # A play four years older than the newest still counts.
    _write_batch(spark, folder, "b2", [("a", "2020-01-01 00:00", 100)], 4)
    run()
    assert _totals(spark, state) == {"a": 112, "b": 5}

    # Restart with nothing new: no batch runs, nothing changes.
    before = VersionedStore(f"{state}/serving").latest(spark)
    run()
    assert VersionedStore(f"{state}/serving").latest(spark) == before
    assert _totals(spark, state) == {"a": 112, "b": 5}


def test_sink_error_fails_the_query(spark, small_root, work):
    stream = Q.jobs.message_stream(spark, Q.topic_folder(spark, small_root))

    def broken(batch, batch_id):
        raise RuntimeError("sink unavailable")

    query = (
        jobs.decoded_stream(stream)
        .writeStream.foreachBatch(broken)
        .option("checkpointLocation", f"{work}/ck")
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        query.awaitTermination()


def test_dedup_stream_merges_late_copies_once(spark, work):
    folder, state = f"{work}/topic", f"{work}/state"

    def run():
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{folder}/*")
        return jobs.start_dedup_totals(stream, state)

    def tracks():
        rows = merged_totals(spark, VersionedStore(f"{state}/serving")).collect()
        return {r["user_id"]: r["total_ms"] for r in rows}

    _write_batch(spark, folder, "b0", [("a", "2024-06-01 10:00", 1), ("a", "2024-06-01 10:00", 1)], 0)
    run()
    assert tracks() == {"a": 1}
    # A copy of the first play arrives later, together with a new play.
    _write_batch(spark, folder, "b1", [("a", "2024-06-01 10:00", 1), ("a", "2020-01-01 00:00", 10)], 2)
    run()
    assert tracks() == {"a": 11}
    # Only copies: nothing changes.
    _write_batch(spark, folder, "b2", [("a", "2020-01-01 00:00", 10)], 4)
    run()
    assert tracks() == {"a": 11}
    run()
    assert tracks() == {"a": 11}


def test_update_stream_writes_only_changed_totals(spark, work):
    folder, state = f"{work}/topic", f"{work}/state"

    def run():
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{folder}/*")
        return jobs.start_update_totals(stream, state)

    _write_batch(spark, folder, "b0", [("a", "2024-06-01 10:00", 1), ("b", "2024-06-01 10:00", 5)], 0)
    run()
    _write_batch(spark, folder, "b1", [("b", "2024-06-02 10:00", 7)], 2)
    run()
    changes = spark.read.parquet(f"{state}/changes")
    # Spark may run a no-data batch between the two (to advance the watermark).
    last = changes.agg({"batch_id": "max"}).first()[0]
    second = {(r["level"], r["user_id"]) for r in changes.where(f"batch_id = {last}").collect()}
    assert second == {("track", "b"), ("artist", "b"), ("listener", "b")}
    latest = {(r["level"], r["user_id"]): r["total_ms"] for r in jobs.latest_changes(changes).collect()}
    assert latest[("listener", "a")] == 1 and latest[("listener", "b")] == 12
    assert latest[("track", "b")] == 12
