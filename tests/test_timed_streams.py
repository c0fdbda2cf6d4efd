"""Streams that forget: weeks that close, and requests that wait ten minutes for a report."""

from __future__ import annotations

import datetime as dt

import pytest

from earshot.schemas import MESSAGE_SCHEMA
from earshot.streaming import queries as Q
from helpers import play
from oracle import diff, duck, duck_rows, spark_rows

UTC = dt.timezone.utc
ANSWERS = """
SELECT request_id, requested_uid, requested_at,
       (SELECT min(computed_at) FROM cached_reports c WHERE c.request_id = r.request_id
        AND c.computed_at BETWEEN r.requested_at AND r.requested_at + INTERVAL 600 SECONDS) AS computed_at
FROM report_requests r
"""


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_messages(spark, folder, rows):
    """Messages as (arrival, value); they are written in no order of time."""
    import json

    table = [(i, 0, i, at(time), json.dumps(value).encode()) for i, (time, value) in enumerate(rows)]
    spark.createDataFrame(table, MESSAGE_SCHEMA).write.parquet(f"{folder}/play_messages.parquet")


@pytest.mark.parametrize("files", [1, 256])
def test_each_week_is_published_once_when_it_closes(spark, work, monkeypatch, files):
    monkeypatch.setattr(Q, "MAX_FILES", files)
    old = "2016-01-01 10:00"
    rows = [
        ("2024-07-09 00:00", {"broken": True}),  # closes the week that ends at this midnight
        ("2024-07-01 00:00", play("u", old, "A", "first", 5)),
        ("2024-07-07 23:59", play("v", old, "A", "first", 5)),
        ("2024-07-08 00:00", play("v", old, "B", "late", None)),
        ("2024-07-02 10:00", play("w", old, None, "other", 11)),
    ]
    write_messages(spark, f"{work}/in", rows)
    found = [tuple(r) for r in Q.trending_tracks(spark, f"{work}/in", f"{work}/state").collect()]
    weeks = {}
    for week, rank, track, artist, total in sorted(found, key=lambda r: r[:2]):
        weeks.setdefault(week.date(), []).append((rank, track, artist, total))
    day = dt.date(2024, 6, 25)
    first, both = (1, "first", "A", 5), [(1, "other", None, 11), (2, "first", "A", 5)]
    expected = {day: [first]} | {day + dt.timedelta(days=i): both for i in range(1, 6)}
    expected[dt.date(2024, 7, 1)] = [(1, "other", None, 11), (2, "first", "A", 10)]
    expected[dt.date(2024, 7, 2)] = [(1, "other", None, 11), (2, "first", "A", 5), (3, "late", "B", None)]
    assert weeks == expected
    # A restart publishes nothing twice.
    again = [tuple(r) for r in Q.trending_tracks(spark, f"{work}/in", f"{work}/state").collect()]
    assert sorted(again, key=repr) == sorted(found, key=repr)


def test_requests_wait_ten_minutes(spark, work):
    noon = at("2024-07-01 12:00")
    waits = {1: 0, 2: 600, 3: 601, 4: -1, 5: None, 6: 30}
    requests = [(i, None if i == 5 else f"u{i}", noon + dt.timedelta(days=i)) for i in waits]
    reports = [
        (i, noon + dt.timedelta(days=i, seconds=wait)) for i, wait in waits.items() if wait is not None
    ]
    reports += [reports[-1], (99, noon)]  # one stored twice, one nobody asked for
    spark.createDataFrame(requests, "request_id long, requested_uid string, requested_at timestamp").write.parquet(
        f"{work}/in/report_requests.parquet"
    )
    spark.createDataFrame(reports, "request_id long, computed_at timestamp").write.parquet(f"{work}/in/cached_reports.parquet")
    for _ in range(2):  # the second run finds nothing new
        found = Q.stream_answered_requests(spark, f"{work}/in", f"{work}/state").collect()
        waited = {r.request_id: r.computed_at and (r.computed_at - r.requested_at).total_seconds() for r in found}
        assert len(found) == 6 and waited == {1: 0, 2: 600, 3: None, 4: None, 5: None, 6: 30}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_answers_match_a_plain_search(spark, small_root, odd_root, which, work):
    root = small_root if which == "small" else odd_root
    expected, actual = duck_rows(duck(root), ANSWERS), spark_rows(Q.stream_answered_requests(spark, root, work))
    assert actual == expected, diff(expected, actual)
