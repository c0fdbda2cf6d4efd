"""Physical plans: top-k is limited before the shuffle, no Python runs per row,
and scans read only the columns a query needs."""

from __future__ import annotations

import pytest

from earshot.plans import catalog, plays, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_and_after_the_shuffle(spark, small_root):
    text = _plan(plays.top_tracks(spark, small_root))
    assert "WindowGroupLimit" in text
    assert text.count("WindowGroupLimit") >= 2 or "Partial" in text


@pytest.mark.parametrize(
    "query",
    [plays.track_totals, plays.top_artists, plays.resend_audit, catalog.enriched_top_tracks,
     reports.listener_report, reports.report_json],
)
def test_no_python_in_plans(spark, small_root, query):
    text = _plan(query(spark, small_root))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert node not in text


def test_message_scan_reads_only_the_value(spark, small_root):
    text = plays.listener_totals(spark, small_root)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<value:binary>" in text


def test_decode_parses_each_message_once(spark, small_root):
    text = _plan(plays.decode_plays(spark, small_root))
    assert text.count("parseJson") == 1


def test_spread_only_repartitions_narrow_inputs(spark, small_root, work):
    from earshot.sources.tables import read_messages, spread

    narrow = spark.read.parquet(f"{small_root}/play_messages.parquet").coalesce(1)
    assert "RoundRobinPartitioning" in _plan(spread(narrow))
    folder = f"{work}/wide"
    cores = spark.sparkContext.defaultParallelism
    spark.read.parquet(f"{small_root}/play_messages.parquet").repartition(cores * 2).write.parquet(
        f"{folder}/play_messages.parquet"
    )
    assert "RoundRobinPartitioning" not in _plan(read_messages(spark, folder))
