"""Answers built from stored totals, stored reports and catalogs, with results written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from earshot.functions import decode
from earshot.operators import calendar, enrich, reports
from earshot.plans import catalog, plays, serving
from earshot.plans import reports as R
from earshot.sources import exports, topic
from earshot.sources.store import VersionedStore
from earshot.streaming import queries as streams
from helpers import UTC, messages, play
from oracle import diff, spark_rows


def test_lookups_read_the_store_only(spark, work):
    tracks = spark.createDataFrame(
        [("u1", "Echo", None, 5), ("u1", "Echo", "Alder", None), ("u2", "Echo", "Alder", 7)],
        "user_id string, track_name string, artist_name string, total_ms long",
    )
    store = VersionedStore(work)
    store.publish(spark, serving.total_tables(tracks))
    assert spark_rows(plays.user_artists(spark, "no tables", "u1", store)) == {("u1", None, 5): 1, ("u1", "Alder", None): 1}
    assert spark_rows(plays.user_total(spark, "no tables", "u2", store)) == {("u2", 7): 1}
    assert plays.user_tracks(spark, "no tables", "U2", store).count() == 0
    with pytest.raises(ValueError):
        plays.user_total(spark, "no tables", "", store)


def test_reports_are_appended_once(spark, odd_root, work):
    first = spark_rows(R.store_reports(spark, odd_root, work))
    stored = spark.read.parquet(f"{work}/reports").count()
    assert spark_rows(R.store_reports(spark, odd_root, work)) == first
    assert spark.read.parquet(f"{work}/reports").count() == stored > 0


def test_a_second_refresh_computes_nothing(spark, odd_root, work):
    first = R.refresh_reports(spark, odd_root, state=work)
    assert first.where("source = 'computed'").count() > 0
    second = R.refresh_reports(spark, odd_root, state=work)
    assert second.where("source = 'computed'").count() == 0
    assert spark_rows(second.drop("source")) == spark_rows(first.drop("source"))


def test_numbers_keep_their_form(spark):
    # Invented export: durations written as fractions, as a large number and as text.
    texts = ["12.0", "1.5", "12", "123456789012345678901234", '"12"', "null"]
    content = "[" + ",".join(f'{{"msPlayed": {text}}}' for text in texts) + "]"
    files = spark.createDataFrame([(1, "u", "a.json", content)], "file_id long, user_id string, path string, content string")
    values = [r["value"] for r in exports.encode_plays(files).orderBy("pos").collect()]
    assert values == [f'{{"msPlayed":{text},"UID":"u"}}' for text in texts]


def test_exports_reach_the_totals_once(spark, small_root, work):
    first = spark_rows(streams.exports_to_totals_job(spark, small_root, work))
    assert spark_rows(streams.exports_to_totals_job(spark, small_root, work)) == first
    published = spark.read.parquet(f"{work}/topic")
    assert published.select("msg_id").distinct().count() == published.count() > 0


def test_later_publications_get_later_offsets(spark, work):
    for text in ("a", "b"):
        topic.publish(spark.createDataFrame([(text.encode(),)] * 3, "value binary"), f"{work}/topic")
    rows = spark.read.parquet(f"{work}/topic").orderBy("msg_offset").collect()
    assert [bytes(r["value"]) for r in rows] == [b"a"] * 3 + [b"b"] * 3
    assert len({r["msg_offset"] for r in rows}) == 6


def test_results_page_shows_every_entry(spark, odd_root, work):
    pages = {r["user_id"]: r for r in catalog.results_page_job(spark, odd_root, state=work).collect()}
    answers = spark.read.parquet(f"{work}/answers/*")
    assert len(pages) == answers.count() > 0
    decoded = {r["user_id"]: r for r in reports.decode_report(answers, skip=False).collect()}
    for uid, page in pages.items():
        told = decoded[uid]
        assert [(a["rank"], a["artist_name"], a["total_ms"]) for a in page["artists"]] == [tuple(a) for a in told["top_artists"]]
        assert [tuple(t)[:4] for t in page["tracks"]] == [tuple(t) for t in told["top_tracks"]]
        assert page["total_ms"] == told["total_ms"]
    shown = {(r["user_id"], r["artist_name"]): r for r in catalog.enriched_top_artists(spark, odd_root).collect()}
    entries = [(uid, a) for uid, page in pages.items() for a in page["artists"] if (uid, a["artist_name"]) in shown]
    assert entries
    for uid, entry in entries:
        row = shown[uid, entry["artist_name"]]
        assert (entry["genre_label"], entry["image_url"]) == (row["genre_label"], row["image_url"])


def test_year_in_review(spark):
    # Invented plays: a tie broken by name, a NULL artist, an undated play.
    seen = decode.plays(
        messages(
            spark,
            [
                play("u", "2023-12-31 23:59", "Birch", "Echo", 5),
                play("u", "2023-01-01 00:00", "Alder", "Echo", 5),
                play("u", "2024-01-01 00:00", "Alder", "Dawn", 0),
                play("u", "2024-05-01 00:00", None, "Dawn", 9),
                play("u", "2024-05-02 00:00", "Cedar", "Dusk", None),
                play("u", "no date", "Elm", "Dusk", 99),
            ],
        )
    )
    assert spark_rows(calendar.yearly_recap(seen)) == {
        ("u", 2023, 10, 2, 2, "Echo", "Alder", "Alder"): 1,
        ("u", 2024, 9, 2, 1, "Dawn", None, None): 1,
    }
    assert spark_rows(calendar.daily_listening(seen))[("u", None, 99)] == 1


def test_forgotten_only_after_more_than_half_a_year(spark):
    seen = decode.plays(
        messages(
            spark,
            [
                play("u", "2024-06-29 00:00", "A", "now", 1),
                play("u", "2024-01-01 00:00", "A", "exactly 180 days", 9),
                play("u", "2023-12-31 23:59", "A", "longer", 3),
                play("u", None, "A", "longer", 4),
                play("u", None, "A", "undated", 5),
            ],
        )
    )
    (row,) = calendar.forgotten_favourites(calendar.last_plays(seen)).collect()
    assert (row["rank"], row["track_name"], row["total_ms"]) == (1, "longer", 7)


def test_genres_count_an_artist_once(spark):
    totals = spark.createDataFrame(
        [("u", " ALDER", 5), ("u", "alder", 2), ("u", "Birch", None), ("u", None, 9), ("u", "Nobody", 9)],
        "user_id string, artist_name string, total_ms long",
    )
    index = spark.createDataFrame(
        [("alder", ["pop", "pop", None, "Pop"]), ("birch", ["folk"]), (None, ["none"])],
        "match_key string, genres array<string>",
    )
    assert spark_rows(enrich.listener_genres(totals, index)) == {
        ("u", 1, "Pop", 7): 1, ("u", 2, "pop", 7): 1, ("u", 3, "folk", None): 1,
    }


def test_report_age_at_each_request(spark):
    def at(day, second=0, micro=0):
        return dt.datetime(2024, 7, day, 12, 0, second, micro, tzinfo=UTC)

    requests = spark.createDataFrame(
        [(1, "u", at(1)), (2, "u", at(1, 9, 999_999)), (3, "u", at(5)), (4, "U", at(5)), (5, None, at(5)), (6, "", at(5)), (7, "u", at(1, 1))],
        "request_id long, requested_uid string, requested_at timestamp",
    )
    stored = spark.createDataFrame(
        [("u", at(1, 1)), ("u", at(1, 1)), ("u", at(6)), ("", at(1))], "user_id string, computed_at timestamp"
    )
    ages = {r["request_id"]: r["age_seconds"] for r in reports.freshness_audit(requests, stored).collect()}
    assert ages == {1: None, 2: 8, 3: 4 * 86_400 - 1, 4: None, 5: None, 6: None, 7: 0}
