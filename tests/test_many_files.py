"""What must hold once tables outgrow one file: streams, publications and merges."""

from __future__ import annotations

import pytest

from earshot.functions.decode import parse_json
from earshot.plans import plays, serving
from earshot.plans.serving import ARTISTS, LISTENERS, TRACKS
from earshot.schemas import ARTIST, TOTAL, TRACK, USER
from earshot.sources.store import VersionedStore
from earshot.streaming import queries as streams


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def many_files(spark, small_root, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    spark.read.parquet(f"{small_root}/play_messages.parquet").repartition(5).write.parquet(f"{root}/play_messages.parquet")
    return root


def test_streams_read_a_table_of_many_files(spark, many_files):
    expected = rows(plays.track_totals(spark, many_files))
    columns = plays.track_totals(spark, many_files).columns
    assert expected
    assert rows(streams.stream_totals(spark, many_files).select(columns)) == expected
    assert streams.stream_source(spark, many_files).count() == spark.read.parquet(f"{many_files}/play_messages.parquet").count()
    assert rows(streams.stream_rejects(spark, many_files).select("msg_id")) == rows(
        plays.rejected_messages(spark, many_files).select("msg_id")
    )


def test_recovery_resumes_midway(spark, many_files, work):
    columns = plays.track_totals(spark, many_files).columns
    assert rows(streams.stream_recovery(spark, many_files, work).select(columns)) == rows(plays.track_totals(spark, many_files))
    assert VersionedStore(f"{work}/serving").commit(spark).version > 1


def test_recovery_republishes_no_more_often_for_more_files(spark, small_root, work):
    messages = spark.read.parquet(f"{small_root}/play_messages.parquet")
    messages.repartition(12).write.parquet(f"{work}/in/play_messages.parquet")
    found = streams.stream_recovery(spark, f"{work}/in", f"{work}/state")
    assert rows(found) == rows(plays.track_totals(spark, f"{work}/in").select(found.columns))
    assert VersionedStore(f"{work}/state/serving").commit(spark).version < 5


def test_a_reader_keeps_to_one_publication(spark, work):
    store = VersionedStore(work)

    def publish(total: int) -> None:
        tracks = spark.createDataFrame([("u", "t", "a", total)], f"{USER} string, {TRACK} string, {ARTIST} string, {TOTAL} long")
        store.publish(spark, serving.total_tables(tracks))

    publish(1)
    commit = store.commit(spark)
    publish(2)
    for name in (TRACKS, ARTISTS, LISTENERS):
        assert store.read(spark, name, commit=commit).first()[TOTAL] == 1
        assert store.read(spark, name).first()[TOTAL] == 2


def test_merges_survive_summing_their_parts(spark, work):
    store = VersionedStore(work)
    schema = f"{USER} string, {TRACK} string, {ARTIST} string, {TOTAL} long"
    everyone = spark.createDataFrame([(f"u{k}", "t", "a", k) for k in range(40)], schema)
    serving.merge_increment(spark, store, everyone, "first", most_parts=1)
    serving.merge_increment(spark, store, everyone.limit(20), "second", most_parts=1)
    serving.merge_increment(spark, store, everyone.where(f"{USER} = 'u3'"), "third", most_parts=2)
    got = {row[USER]: row[TOTAL] for row in serving.merged_totals(spark, store).collect()}
    again = {row[USER] for row in everyone.limit(20).collect()}
    assert serving.merged_totals(spark, store).count() == 40
    assert got == {f"u{k}": k * (1 + (f"u{k}" in again) + (k == 3)) for k in range(40)}


def test_only_whole_json_texts_parse(spark):
    good = ['{"UID":"u","msPlayed":5}', ' [1] ', '{"a":1,"a":2}', "null"]
    bad = ['{"UID":"u"} junk', "{},{}", "{}]", "{}],[{}", "", " ", "{", None]
    frame = spark.createDataFrame([(text,) for text in good + bad], "text string")
    parsed = {row.text: row.ok for row in frame.select("text", parse_json(frame.text).isNotNull().alias("ok")).collect()}
    assert all(parsed[text] for text in good) and not any(parsed[text] for text in bad)
