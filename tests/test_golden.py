"""Hand-written edge cases for decoding, totals, rankings, display and reports."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from earshot.functions import decode, display
from earshot.operators import enrich, ranking, reports, snapshots, totals
from helpers import UTC, messages, play

# Invented plays (listener, endTime, artist, title, ms).
GOLDEN = [
    play("u1", "2024-03-01 10:00", "Alder", "Echo", 1800000),
    play("u1", "2024-03-01 11:00", "Alder", "Echo", 1800000),
    play("u1", "2024-03-01 11:00", "Birch", "Echo", 9000),
    play("u1", "2024-03-02T08:15:30", "Birch", "Dünen", 9000),
    play("u1", "2020-01-01 00:00", "Cedar", 'Say "Hi"', 0),
    play("u2", "2024-03-01 10:00", "Alder", "Echo", 2000000000),
    play("u2", "2024-03-01 10:00", "Alder", "Echo", 2000000000),
    play("u3", "not a time", "alder", "Echo", 5),
    play("u3", "2024-03-03 09:00", "Alder", "Echo", None),
]


@pytest.fixture
def golden_plays(spark):
    return decode.plays(messages(spark, GOLDEN))


def test_top_tracks_golden(golden_plays):
    rows = [
        tuple(r)
        for r in ranking.top_tracks(totals.track_totals(golden_plays))
        .orderBy("user_id", "rank")
        .collect()
    ]
    assert rows == [
        ("u1", 1, "Echo", "Alder", 3600000),
        ("u1", 2, "Dünen", "Birch", 9000),
        ("u1", 3, "Echo", "Birch", 9000),
        ("u1", 4, 'Say "Hi"', "Cedar", 0),
        ("u2", 1, "Echo", "Alder", 4000000000),
        ("u3", 1, "Echo", "alder", 5),
        ("u3", 2, "Echo", "Alder", None),
    ]


def test_artist_and_listener_totals_golden(golden_plays):
    artists = {(r[0], r[1]): r[2] for r in totals.artist_totals(golden_plays).collect()}
    assert artists[("u1", "Alder")] == 3600000
    assert artists[("u1", "Birch")] == 18000
    assert artists[("u1", "Cedar")] == 0
    listeners = dict(totals.listener_totals(golden_plays).collect())
    assert listeners == {"u1": 3618000, "u2": 4000000000, "u3": 5}


def test_dedup_merges_resent_copies(golden_plays):
    deduped = totals.track_totals(totals.distinct_plays(golden_plays))
    assert {(r[0], r[1], r[2]): r[3] for r in deduped.collect()}[("u2", "Echo", "Alder")] == 2000000000


def test_reject_reasons(spark):
    # Invented broken messages, one per way a message can fail.
    values = [
        "{oops",
        "",
        "[1, 2]",
        play("u", "2024-01-01 00:00", "A", "T", "12"),
        play("u", "2024-01-01 00:00", "A", "T", 1.5),
        play("u", "2024-01-01 00:00", "A", "T", -1),
        {"endTime": "2024-01-01 00:00", "msPlayed": 1, "uid": "u"},
        {"endTime": "2024-01-01 00:00", "msPlayed": 1, "UID": ""},
        {"endTime": "2024-01-01 00:00", "msPlayed": 1, "UID": None},
        {"endTime": "2024-01-01 00:00", "msPlayed": 1, "UID": 7},
        play("u", "2024-01-01 00:00", "A", "T", 1, platform="web"),
        {"UID": "u"},
        play("u", None, None, None, None),
    ]
    rejects = {r["msg_id"]: r["reason"] for r in decode.rejected_messages(messages(spark, values)).collect()}
    assert rejects == {
        0: "malformed",
        1: "malformed",
        2: "malformed",
        3: "bad_duration",
        4: "bad_duration",
        5: "bad_duration",
        6: "no_listener",
        7: "no_listener",
        8: "no_listener",
        9: "no_listener",
    }
    accepted = {r["msg_id"]: r for r in decode.decode_plays(messages(spark, values)).collect()}
    assert set(accepted) == {10, 11, 12}
    assert accepted[11]["ms_played"] is None and accepted[11]["artist_name"] is None


def test_end_time_layouts(spark):
    texts = ["2024-01-02 03:04", "2024-01-02T03:04:05", "2024-02-30 03:04", "2024-1-02 03:04",
             "2024-01-02 03:04 ", "2024-01-02T03:04", ""]
    values = [play("u", t, "A", "T", 1) for t in texts]
    got = {r["msg_id"]: r["end_time"] for r in decode.end_times(messages(spark, values)).collect()}
    assert got[0] == dt.datetime(2024, 1, 2, 3, 4, tzinfo=UTC).astimezone().replace(tzinfo=None)
    assert got[1] == dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC).astimezone().replace(tzinfo=None)
    assert [got[i] for i in range(2, 7)] == [None] * 5


def test_end_time_ignores_session_zone(spark):
    values = [play("u", "2024-01-02 03:04", "A", "T", 1)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = decode.end_times(messages(spark, values)).select(
            F.unix_micros("end_time")
        ).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == int(dt.datetime(2024, 1, 2, 3, 4, tzinfo=UTC).timestamp() * 1_000_000)


def test_display_values(spark):
    df = spark.createDataFrame([(0,), (1799999,), (1800000,), (9000000,), (3618000,), (4000000000,), (None,)], "t long")
    rows = df.select(
        "t",
        display.rounded_hours(F.col("t")).alias("h"),
        display.hours_unit(display.rounded_hours(F.col("t"))).alias("u"),
        display.total_hours(F.col("t")).alias("hd"),
        display.total_days(F.col("t")).alias("dd"),
    ).collect()
    got = {r["t"]: (r["h"], r["u"], r["hd"], r["dd"]) for r in rows}
    assert got[0][:2] == (0, "hours") and got[0][2:] == (0.0, 0.0)
    assert got[1799999][:2] == (0, "hours")
    assert got[1800000][:2] == (1, "hour")
    assert got[9000000][:2] == (3, "hours")
    assert got[3618000][2:] == (1.01, 0.04)
    assert got[4000000000][2:] == (1111.11, 46.3)
    assert got[None] == (None, None, None, None)


def test_genre_labels_and_images(spark):
    df = spark.createDataFrame(
        [(["german HIP hop", "r&b", "k-pop"], [("x", None, 64)]), ([], []), (None, None)],
        "genres array<string>, images array<struct<url:string,width:int,height:int>>",
    )
    rows = df.select(
        display.genre_label(F.col("genres")).alias("g"), display.first_image(F.col("images")).alias("i")
    ).collect()
    assert rows[0]["g"] == "German Hip Hop, R&b, K-pop"
    assert tuple(rows[0]["i"]) == ("x", 300, 64)
    assert rows[1]["g"] == "" and rows[1]["i"] is None
    assert rows[2]["g"] is None and rows[2]["i"] is None


def test_enrichment_keeps_misses_and_prefers_popular(spark):
    catalog = spark.createDataFrame(
        [("a1", "Alder", 10, [], []), ("a2", " alder", 50, ["folk"], []), ("a3", "Birch", None, [], [])],
        "id string, name string, popularity int, genres array<string>, "
        "images array<struct<url:string,width:int,height:int>>",
    )
    top = spark.createDataFrame(
        [("u", 1, "ALDER", 5), ("u", 2, "Nobody", 3), ("u", 3, None, 1)],
        "user_id string, rank long, artist_name string, total_ms long",
    )
    rows = {r["rank"]: r for r in enrich.enrich_artists(top, enrich.artist_index(catalog)).collect()}
    assert len(rows) == 3
    assert rows[1]["artist_id"] == "a2" and rows[1]["artist_name"] == "ALDER"
    assert rows[2]["artist_id"] is None and rows[2]["artist_name"] == "Nobody"
    assert rows[3]["artist_id"] is None


def _report(spark, total):
    return spark.createDataFrame(
        [("u", [(1, "T", "A", total)], [(1, "A", total)], total)],
        "user_id string, top_tracks array<struct<rank:bigint,track_name:string,artist_name:string,"
        "total_ms:bigint>>, top_artists array<struct<rank:bigint,artist_name:string,total_ms:bigint>>,"
        " total_ms bigint",
    )


def test_report_json_limits(spark):
    ok = reports.report_json(_report(spark, 2**53 - 1)).first()["json"]
    assert json.loads(ok)["total_ms_played"] == [{"UID": "u", "total_msPlayed": 2**53 - 1}]
    with pytest.raises(Exception):
        reports.report_json(_report(spark, 2**53)).collect()


def test_report_round_trip(spark):
    text = reports.report_json(_report(spark, 42)).withColumnRenamed("json", "report")
    stored = text.select("user_id", F.lit(1).cast("long").alias("request_id"),
                         F.current_timestamp().alias("computed_at"), "report")
    back = reports.decode_report(stored).first()
    assert back["total_ms"] == 42
    assert tuple(back["top_tracks"][0]) == (1, "T", "A", 42)


def test_report_lifetime_edges(spark):
    as_of = dt.datetime(2024, 8, 1, tzinfo=UTC)
    stored = spark.createDataFrame(
        [
            (1, "fresh", as_of - dt.timedelta(seconds=599), "r1"),
            (2, "expired", as_of - dt.timedelta(seconds=600), "r2"),
            (3, "later", as_of + dt.timedelta(seconds=1), "r3"),
            (4, "older_fresh", as_of - dt.timedelta(seconds=700), "old"),
        ],
        "request_id long, user_id string, computed_at timestamp, report string",
    )
    fresh = {r["user_id"] for r in reports.fresh_reports(stored, as_of).collect()}
    assert fresh == {"fresh"}


def test_snapshot_compare_cases(spark):
    t0 = dt.datetime(2024, 7, 1, tzinfo=UTC)
    day = dt.timedelta(days=1)
    rows = [
        ("same", "T", "A", 5, t0),            # identical in both snapshots
        ("changed", "T", "A", 5, t0),
        ("changed", "T", "A", 1, t0 + 1.5 * day),  # a total changes between a and b
        ("late", "T", "A", 5, t0 + 1.5 * day),     # only in snapshot b
    ]
    plays = spark.createDataFrame(
        rows, "user_id string, track_name string, artist_name string, ms_played long, broker_time timestamp"
    )
    got = {r["user_id"]: (r["rows_a"], r["rows_b"], r["equal"])
           for r in snapshots.snapshot_compare(plays, t0 + day, t0 + 2 * day).collect()}
    assert got == {"same": (1, 1, True), "changed": (1, 1, False), "late": (0, 1, False)}


def test_settled_poll_example(spark):
    t0 = dt.datetime(2024, 7, 1, tzinfo=UTC)
    hour = dt.timedelta(hours=1)
    # Totals 1 at poll 1, 2 at poll 2 and 3 from poll 3 on; another listener rises every poll.
    rows = [("u", 1, t0 + hour), ("u", 1, t0 + 25 * hour), ("u", 1, t0 + 49 * hour)]
    rows += [("v", 1, t0 + dt.timedelta(days=d, hours=1)) for d in range(31)]
    rows += [("w", 1, None)]
    plays = spark.createDataFrame(rows, "user_id string, ms_played long, broker_time timestamp")
    got = dict(snapshots.settled_snapshots(plays, t0).collect())
    assert got == {"u": 9, "v": None, "w": None}


def test_empty_listener_id_is_rejected():
    with pytest.raises(ValueError):
        ranking.check_listener_id("")


def test_salted_semi_join_equals_a_plain_semi_join(spark):
    from earshot.operators import skew

    # One invented listener holds most rows; another is not wanted.
    big = spark.createDataFrame(
        [("hot", i % 7, i) for i in range(500)] + [("cold", 1, 1), ("other", 2, 2)],
        "user_id string, track int, ms long",
    )
    small = spark.createDataFrame([("hot",), ("cold",), ("hot",)], "user_id string")
    salted = skew.salted_semi_join(big, small, "user_id", ["track", "ms"], salts=8)
    plain = big.join(small, "user_id", "left_semi")
    assert sorted(salted.collect()) == sorted(plain.collect())
