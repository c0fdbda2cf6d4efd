"""Report and request queries checked against DuckDB reference statements."""

from __future__ import annotations

import pytest

from earshot.plans import reference_sql
from earshot.plans import reports as R
from oracle import diff, duck, duck_rows, spark_rows

QUERIES = [
    "store_reports",
    "fresh_reports",
    "resolve_requests",
    "unknown_requests",
    "stale_listeners",
    "enrich_user",
    "listener_report",
    "report_freshness_audit",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference(spark, small_root, odd_root, which, name):
    root = small_root if which == "small" else odd_root
    expected = duck_rows(duck(root), reference_sql.statement(name))
    actual = spark_rows(getattr(R, name)(spark, root))
    assert actual == expected, diff(expected, actual)


JSON_QUERIES = {
    # query: index of the column holding JSON text
    "report_json": 1,
    "refresh_reports": 3,
    "listener_report_job": 3,
}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decoded_reports_match_reference(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    expected = duck_rows(duck(root), reference_sql.statement("cached_report_decode"))
    actual = spark_rows(R.cached_report_decode(spark, root))
    assert actual == expected, diff(expected, actual)
