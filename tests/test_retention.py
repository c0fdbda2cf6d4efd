"""Old publications are deleted, kept ones stay readable, and expired reports go."""

from __future__ import annotations

import datetime as dt
import os

from earshot.plans import retention
from earshot.schemas import MESSAGE_SCHEMA
from earshot.sources.store import VersionedStore
from helpers import message_rows, play

UTC = dt.timezone.utc


def folders(root: str) -> set[str]:
    return {name for name in os.listdir(f"{root}/data") if os.listdir(f"{root}/data/{name}")}


def one(spark, n: int):
    return spark.createDataFrame([(n,)], "n int").coalesce(1)


def test_only_the_newest_versions_remain(spark, work):
    store = VersionedStore(work, keep=3)
    for n in range(100):
        store.publish(spark, {"t": one(spark, n)})
        if n == 97:
            reader = store.read(spark, "t")
    assert folders(work) == {"v=97", "v=98", "v=99"}
    assert [c.version for c in store.commits(spark)] == [97, 98, 99]
    assert reader.first().n == 97
    assert len(os.listdir(f"{work}/_commits")) < 10


def test_versions_of_other_runs_are_reported_not_deleted(spark, work):
    VersionedStore(work).publish(spark, {"t": one(spark, 0)})
    store = VersionedStore(work)
    for n in (1, 2):
        store.publish(spark, {"t": one(spark, n)})
    assert store.prune(spark, 1) == [0]
    assert folders(work) == {"v=0", "v=2"}


def test_parts_in_use_survive(spark, work):
    store = VersionedStore(work, keep=1)
    for n in range(5):
        assert store.add_part(spark, "t", one(spark, n), f"part {n}", lambda parts: parts, most_parts=3)
    assert not store.add_part(spark, "t", one(spark, 0), "part 0", lambda parts: parts)
    assert sorted(r.n for r in store.read(spark, "t").collect()) == [0, 1, 2, 3, 4]
    assert folders(work) == {"v=3", "v=4"}


def test_daily_publications_and_expired_reports(spark, work):
    """One play a day for 40 days, and two stored reports of which one is still fresh."""
    plays = [play("u", "2024-01-01 10:00", "A", f"t{i % 3}", 1) for i in range(40)]
    rows = message_rows(plays, start=dt.datetime(2024, 6, 30, 12, tzinfo=UTC), step_hours=24)
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{work}/in/play_messages.parquet")
    midnight = dt.datetime(2024, 8, 1, tzinfo=UTC)
    reports = [(i, "u", midnight - dt.timedelta(seconds=age), "{}") for i, age in ((1, 599), (2, 700))]
    schema = "request_id long, user_id string, computed_at timestamp, report string"
    spark.createDataFrame(reports, schema).write.parquet(f"{work}/in/cached_reports.parquet")
    for _ in range(2):  # the second run changes nothing
        found = retention.store_retention_job(spark, f"{work}/in", state=f"{work}/state")
        assert sorted(tuple(r) for r in found.collect()) == [(p, "u", p + 1) for p in range(25, 32)]
        assert folders(f"{work}/state/serving") == {f"v={p}" for p in range(25, 32)}
        assert len(folders(f"{work}/state/reports")) == 1
        kept = VersionedStore(f"{work}/state/reports").read(spark, "reports").collect()
        assert [r.computed_at for r in kept] == [dt.datetime(2024, 7, 31, 23, 50, 1)]


def test_publications_do_not_shuffle_the_totals_again(spark, work, monkeypatch):
    """Every publication filters totals that were summed up once; a total without durations stays NULL."""
    plans, publish = [], VersionedStore.publish

    def watched(self, session, tables, **options):
        plans.append(tables["track_totals"]._jdf.queryExecution().executedPlan().toString())
        return publish(self, session, tables, **options)

    monkeypatch.setattr(VersionedStore, "publish", watched)
    durations = [None, 5, 7, None]
    plays = [play("u", "2024-01-01 10:00", "A", "t", ms) for ms in durations] + [play("v", "2024-01-01 10:00", None, "t", 1)]
    messages = spark.createDataFrame(message_rows(plays, start=dt.datetime(2024, 7, 1, 12, tzinfo=UTC), step_hours=24), MESSAGE_SCHEMA)
    store = VersionedStore(work)
    retention.publish_daily(spark, messages, store, dt.date(2024, 7, 1), 6)
    assert len(plans) == 6 and not any("Exchange" in plan for plan in plans)
    wanted = [[("u", None)], [("u", 5)], [("u", 12)], [("u", 12)], [("u", 12), ("v", 1)], [("u", 12), ("v", 1)]]
    for commit, totals in zip(store.commits(spark), wanted, strict=True):
        for name in ("track_totals", "artist_totals", "listener_totals"):
            found = store.read(spark, name, commit=commit).select("user_id", "total_ms").collect()
            assert sorted(tuple(row) for row in found) == totals


def test_a_publication_does_not_read_later_plays(spark, work, monkeypatch):
    """One listener hears a new track a day. Older totals of the listener, once replaced, are not read either."""
    read, publish = [], VersionedStore.publish

    def watched(self, session, tables, **options):
        for table in tables.values():
            table.collect()
            scan = table._jdf.queryExecution().executedPlan().collectLeaves().head()
            read.append(scan.metrics().apply("numOutputRows").value())
        return publish(self, session, tables, **options)

    monkeypatch.setattr(VersionedStore, "publish", watched)
    plays = [play("u", "2024-01-01 10:00", f"A{i}", f"t{i}", 1) for i in range(6)]
    messages = spark.createDataFrame(message_rows(plays, start=dt.datetime(2024, 7, 1, tzinfo=UTC), step_hours=24), MESSAGE_SCHEMA)
    store = VersionedStore(work)
    retention.publish_daily(spark, messages, store, dt.date(2024, 7, 1), 4)
    assert read == [rows for day in range(1, 5) for rows in (day, day, 1)]
    assert [store.read(spark, "listener_totals", commit=c).first().total_ms for c in store.commits(spark)] == [1, 2, 3, 4]
