"""Serving tables: consistent publication, merges and reference statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earshot.plans import reference_sql
from earshot.plans import serving as S
from earshot.plans.plays import track_totals
from earshot.sources.store import VersionedStore
from oracle import diff, duck, duck_rows, spark_rows

QUERIES = [
    "batch_totals_job",
    "snapshot_sink",
    "serving_scan",
    "consistent_serving_publish",
    "incremental_totals_merge",
    "latest_complete_snapshot",
]


def test_batch_job_dedup_option(spark, odd_root, work):
    S.batch_totals_job(spark, odd_root, dedup=True, state=work)
    expected = duck_rows(duck(odd_root), reference_sql.statement("stream_dedup_totals"))
    assert spark_rows(VersionedStore(work).read(spark, "track_totals")) == expected


def test_readers_never_see_a_half_written_version(spark, work):
    store = VersionedStore(work)
    first = spark.createDataFrame([("u", 1)], "user_id string, total_ms long")
    store.publish(spark, {"a": first, "b": first})
    # A later publication that fails after writing its first table.
    boom = spark.createDataFrame([("u", 2)], "user_id string, total_ms long").select(
        "user_id", F.raise_error(F.lit("write failed")).cast("long").alias("total_ms")
    )
    with pytest.raises(Exception):
        store.publish(spark, {"a": first.withColumn("total_ms", F.lit(9)), "b": boom})
    assert store.latest(spark)[0] == 0
    assert [r["total_ms"] for r in store.read(spark, "a").collect()] == [1]


def test_merge_ignores_an_increment_already_applied(spark, work):
    store = VersionedStore(work)
    schema = "user_id string, track_name string, artist_name string, total_ms long"
    base = spark.createDataFrame([("u", "t", None, 5), ("u", None, "a", None)], schema)
    inc = spark.createDataFrame(
        [("u", "t", None, 2), ("u", None, "a", None), ("v", "t", "a", 1)], schema
    )
    assert S.merge_increment(spark, store, base, "base")
    assert S.merge_increment(spark, store, inc, "inc-1")
    assert not S.merge_increment(spark, store, inc, "inc-1")
    rows = {(r[0], r[1], r[2]): r[3] for r in S.merged_totals(spark, store).collect()}
    assert rows == {("u", "t", None): 7, ("u", None, "a"): None, ("v", "t", "a"): 1}


def test_merge_writes_only_the_increment(spark, work):
    store = VersionedStore(work)
    schema = "user_id string, track_name string, artist_name string, total_ms long"
    base = spark.createDataFrame([(f"u{i}", "t", "a", i) for i in range(40)], schema)
    assert S.merge_increment(spark, store, base, "base")
    before = store.commit(spark).parts["track_totals"]
    inc = spark.createDataFrame([("u1", "t", "a", 100)], schema)
    assert S.merge_increment(spark, store, inc, "inc")
    (added,) = set(store.commit(spark).parts["track_totals"]) - set(before)
    assert spark.read.parquet(added).count() == 1
    rows = dict((r[0], r[3]) for r in S.merged_totals(spark, store).collect())
    assert rows["u1"] == 101 and rows["u2"] == 2 and len(rows) == 40


def test_a_single_part_is_read_without_a_shuffle(spark, work):
    store = VersionedStore(work)
    assert S.merged_totals(spark, store) is None
    schema = "user_id string, track_name string, artist_name string, total_ms long"
    tracks = spark.createDataFrame([("u", "t", "A", 3), ("u", None, "A", None), ("u", "t", None, 3)], schema)
    for part, times in (("first", 1), ("second", 2)):
        S.merge_increment(spark, store, tracks, part)
        merged = S.merged_totals(spark, store)
        assert ("Exchange" in merged._jdf.queryExecution().executedPlan().toString()) == (times > 1)
        expected = {("u", "t", "A", 3 * times), ("u", None, "A", None), ("u", "t", None, 3 * times)}
        assert merged.count() == 3 and {tuple(row) for row in merged.collect()} == expected


def test_merge_counts_messages_without_a_broker_time(spark, small_root, work):
    messages = spark.read.parquet(f"{small_root}/play_messages.parquet").limit(300)
    timeless = F.when(F.col("msg_id") % 3 > 0, F.col("broker_time"))
    messages.withColumn("broker_time", timeless).write.parquet(f"{work}/in/play_messages.parquet")
    merged = S.incremental_totals_merge(spark, f"{work}/in", state=f"{work}/state")
    assert spark_rows(merged) == spark_rows(track_totals(spark, f"{work}/in"))
