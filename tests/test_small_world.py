"""Every table-wide answer over one small invented world, with the expected rows written out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from earshot.plans import accounts, catalog, plays, reports, serving
from earshot.schemas import MESSAGE_SCHEMA
from earshot.sources.store import VersionedStore
from earshot.streaming import queries as streams
from helpers import UTC, message_rows, play

FRESH = dt.datetime(2024, 7, 31, 23, 55, tzinfo=UTC)
U1_REPORT = json.dumps({"user_uid": "u1", "top_songs": [], "top_artist": [], "total_ms_played": []})
IMAGES = "array<struct<url:string,width:int,height:int>>"

PLAYS = [
    play("u1", "2024-03-01 10:00", "Alder", "Echo", 1_800_000),
    play("u1", "2024-03-01 11:00", "Alder", "Echo", 1_800_000),
    play("u1", "2024-03-01 11:00", "Birch", "Echo", 9000),
    play("u1", "2024-03-02T08:15:30", "Birch", "Dünen", 9000),
    play("u1", "2020-01-01 00:00", "Cedar", 'Say "Hi"', 0),
    play("u2", "2024-03-01 10:00", "Alder", "Echo", 2_000_000_000),
    play("u2", "2024-03-01 10:00", "Alder", "Echo", 2_000_000_000),
    play("u3", "not a time", "alder ", "Echo", 5),
    play("u3", "2024-03-03 09:00", "Alder", "Echo", None),
    play("", "2024-03-03 09:00", "Alder", "Echo", 1),
]
TABLES = {
    "history_files": (
        "file_id long, user_id string, path string, content string",
        [(1, "u1", "a", "[]"), (2, "u2", "b", "{"), (3, None, "c", "[]"), (4, "u4", "d", "[]")],
    ),
    "artist_catalog": (
        f"id string, name string, popularity int, followers long, genres array<string>, images {IMAGES}",
        [
            ("a1", "Alder", 10, 1, ["folk"], [("x", None, 64)]),
            ("a2", " alder", 50, None, ["r&b", "hip HOP"], []),
            ("a3", "Birch", None, None, None, [("b", None, 20), ("c", 1, 1)]),
        ],
    ),
    "track_catalog": (
        "id string, name string, popularity int, artists array<struct<id:string,name:string>>, "
        f"album struct<id:string,name:string,images:{IMAGES}>",
        [
            ("t1", "Echo", 5, [("a1", "Alder"), ("a9", "Guest")], ("l1", "First", [("e", 1, 2)])),
            ("t2", "echo ", 7, [("a1", "ALDER"), ("a9", "Guest")], ("l2", "Second", [("f", None, 2)])),
            ("t3", "Echo", None, [("a3", "Birch")], ("l3", "Third", [])),
        ],
    ),
    "listener_profiles": (
        "user_id string, display_name string, country string",
        [("u1", "Uma", "DE"), ("u2", None, None), ("U3", "Not me", "FR")],
    ),
    "report_requests": (
        "request_id long, requested_uid string, requested_at timestamp",
        [(i, uid, FRESH) for i, uid in enumerate(["u1", "u1", "U1", "", None, "u2", "u4"], 1)],
    ),
    "cached_reports": (
        "request_id long, user_id string, computed_at timestamp, report string",
        [(1, "u1", FRESH, U1_REPORT), (6, "u2", FRESH - dt.timedelta(hours=1), "{}")],
    ),
}


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("world"))
    spark.createDataFrame(message_rows(PLAYS), MESSAGE_SCHEMA).write.parquet(f"{root}/play_messages.parquet")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


LISTENERS = [("u1", 3_618_000), ("u2", 4_000_000_000), ("u3", 5)]
TRACKS = [
    ("u1", 1, "Echo", "Alder", 3_600_000),
    ("u1", 2, "Dünen", "Birch", 9000),
    ("u1", 3, "Echo", "Birch", 9000),
    ("u1", 4, 'Say "Hi"', "Cedar", 0),
    ("u2", 1, "Echo", "Alder", 4_000_000_000),
    ("u3", 1, "Echo", "alder ", 5),
    ("u3", 2, "Echo", "Alder", None),
]
ARTISTS = [
    ("u1", 1, "Alder", 3_600_000),
    ("u1", 2, "Birch", 18_000),
    ("u1", 3, "Cedar", 0),
    ("u2", 1, "Alder", 4_000_000_000),
    ("u3", 1, "alder ", 5),
    ("u3", 2, "Alder", None),
]
SECOND, THIRD = ("t2", "Second", [("f", None, 2)], [("a1", "ALDER"), ("a9", "Guest")]), ("t3", "Third", [], [("a3", "Birch")])
NO_MATCH = (None, None, None, None)


def match_of(row):
    """Catalog columns of a ranked track: only ``Echo`` by Alder or Birch is in the catalog."""
    return NO_MATCH if row[2] != "Echo" else THIRD if row[3] == "Birch" else SECOND


HOURS = {3_600_000: (1, "hour"), 4_000_000_000: (1111, "hours"), None: (None, None)}


def display_of(row):
    hours = HOURS.get(row[4], (0, "hours"))
    if row[2] != "Echo":
        return (*hours, None, None, None, None)
    if row[3] == "Birch":
        return (*hours, "Birch", None, None, None)
    return (*hours, "ALDER, Guest", "f", 300, 2)


def nested(user):
    return [row[1:] for row in TRACKS if row[0] == user], [row[1:] for row in ARTISTS if row[0] == user]


EXPECTED = {
    plays.top_tracks: TRACKS,
    plays.top_artists: ARTISTS,
    plays.favourites: [
        ("u1", "Echo", "Alder", 3_600_000, "Alder", 3_600_000),
        ("u2", "Echo", "Alder", 4_000_000_000, "Alder", 4_000_000_000),
        ("u3", "Echo", "alder ", 5, "alder ", 5),
    ],
    plays.ranked_page: [(u, "track", rank, *rest) for u, rank, *rest in TRACKS]
    + [(u, "artist", rank, artist, None, total) for u, rank, artist, total in ARTISTS],
    plays.overflow_totals: [
        ("track", "u2", "Echo", "Alder", 4_000_000_000),
        ("artist", "u2", None, "Alder", 4_000_000_000),
        ("listener", "u2", None, None, 4_000_000_000),
    ],
    plays.shared_titles: [("u1", "Echo", 2), ("u3", "Echo", 2)],
    plays.rank_ties: [("u1", 9000, 2)],
    plays.resend_audit: [
        ("u1", 5, 5, 0, 3_618_000, 3_618_000),
        ("u2", 2, 1, 1, 4_000_000_000, 2_000_000_000),
        ("u3", 2, 2, 0, 5, 5),
    ],
    catalog.track_match_index: [("echo", "alder", "t2", "echo ", 7), ("echo", "birch", "t3", "Echo", None)],
    catalog.enrich_tracks: [(*row, *match_of(row)) for row in TRACKS],
    catalog.artist_credits: [("t1", "Alder, Guest"), ("t2", "ALDER, Guest"), ("t3", "Birch")],
    catalog.enriched_top_tracks: [(*row, *display_of(row)) for row in TRACKS],
    catalog.enriched_top_artists: [
        ("u1", 1, "Alder", 3_600_000, 1, "hour", "R&b, Hip Hop", None, None, None),
        ("u1", 2, "Birch", 18_000, 0, "hours", None, "b", 300, 20),
        ("u1", 3, "Cedar", 0, 0, "hours", None, None, None, None),
        ("u2", 1, "Alder", 4_000_000_000, 1111, "hours", "R&b, Hip Hop", None, None, None),
        ("u3", 1, "alder ", 5, 0, "hours", "R&b, Hip Hop", None, None, None),
        ("u3", 2, "Alder", None, None, None, "R&b, Hip Hop", None, None, None),
    ],
    catalog.catalog_coverage: [("u1", 4, 2, 3, 2), ("u2", 1, 1, 1, 1), ("u3", 2, 2, 2, 2)],
    catalog.listener_overview: [
        ("u1", "Uma", "Echo", "Alder", "Alder", 3_618_000, 1.01, 0.04),
        ("u2", None, "Echo", "Alder", "Alder", 4_000_000_000, 1111.11, 46.3),
        ("u3", None, "Echo", "alder ", "alder ", 5, 0.0, 0.0),
    ],
    reports.enrich_user: [("u1", "Uma", "DE"), ("u2", None, None), ("u3", None, None)],
    reports.listener_report: [(user, *nested(user), total) for user, total in LISTENERS],
    reports.resolve_requests: [(1, "u1"), (2, "u1"), (6, "u2"), (7, "u4")],
    reports.unknown_requests: [(3, "U1"), (4, ""), (5, None)],
    reports.stale_listeners: [("u2",), ("u4",)],
    serving.serving_scan: LISTENERS[:2],
    streams.stream_late_plays: LISTENERS,
}


def plain(value):
    """Rows and lists as tuples, so that they compare with the expected ones."""
    return tuple(plain(v) for v in value) if isinstance(value, (list, tuple)) else value


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_answers(spark, world, query):
    found = [plain(row) for row in query(spark, world).collect()]
    assert sorted(found, key=repr) == sorted(map(plain, EXPECTED[query]), key=repr)


def test_closed_accounts_are_erased(spark, world, work):
    """u3 and u4 have no profile; profiles of others, or ids that differ in case, do not count."""
    found = accounts.closed_accounts_job(spark, world, work)
    assert sorted(tuple(row) for row in found.collect()) == [("u3", 2, 0, 0, 0), ("u4", 0, 1, 0, 1)]
    tables = f"{work}/tables"
    assert sorted(plain(row) for row in serving.serving_scan(spark, tables).collect()) == LISTENERS[:2]
    assert spark.read.parquet(f"{tables}/play_messages.parquet").count() == len(PLAYS) - 2
    assert {row.requested_uid for row in spark.read.parquet(f"{tables}/report_requests.parquet").collect()} == {
        "u1", "U1", "", None, "u2"
    }
    assert VersionedStore(f"{work}/serving").read(spark, "listener_totals").count() == 2
    # A second run, over what is left, finds nobody.
    spark.read.parquet(f"{world}/listener_profiles.parquet").write.parquet(f"{tables}/listener_profiles.parquet")
    assert accounts.closed_accounts_job(spark, tables, f"{work}/again").count() == 0


def test_report_job(spark, world, work):
    """One stored report is still fresh, one is computed, and one listener has no plays."""
    found = {row.user_id: row for row in reports.listener_report_job(spark, world, state=work).collect()}
    assert {user: (row.source, row.display_name) for user, row in found.items()} == {
        "u1": ("cache", "Uma"), "u2": ("computed", None), "u4": ("computed", None)
    }
    assert found["u1"].report == U1_REPORT
    assert json.loads(found["u2"].report) == {
        "user_uid": "u2",
        "top_songs": [{"UID": "u2", "trackName": "Echo", "artistName": "Alder", "total_msPlayed": 4_000_000_000}],
        "top_artist": [{"UID": "u2", "artistName": "Alder", "total_msPlayed": 4_000_000_000}],
        "total_ms_played": [{"UID": "u2", "total_msPlayed": 4_000_000_000}],
    }
    assert json.loads(found["u4"].report) == {"user_uid": "u4", "top_songs": [], "top_artist": [], "total_ms_played": []}
