"""Report requests, stored reports and the report job.

A report request names a listener. Requests for listeners with an uploaded
history are answered from a fresh stored report when there is one; the others
(the stale listeners) get a newly computed report, which is stored with
``computed_at = as_of``. Only stale listeners' plays are aggregated.

Stored reports live in an append-only store (the ``cached_reports`` table plus
what earlier runs appended); the current report of a listener is its newest
row. Results are written before new reports are appended, so the answer of a
run never depends on its own writes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import decode
from earshot.operators import enrich, ranking, reports, skew, totals
from earshot.schemas import ARTIST, END_TIME, MS, TRACK, USER
from earshot.session import run_dir, staged
from earshot.sources.tables import (
    CACHED_REPORTS,
    HISTORY_FILES,
    LISTENER_PROFILES,
    REPORT_REQUESTS,
    read_messages,
    read_table,
)

UTC = dt.timezone.utc
# Time at which the report queries are evaluated, and the stored reports' lifetime.
AS_OF = dt.datetime(2024, 8, 1, tzinfo=UTC)
TTL_SECONDS = reports.DEFAULT_TTL_SECONDS

_STORED_COLUMNS = ["request_id", USER, "computed_at", "report"]
_STORED_SCHEMA = f"request_id long, {USER} string, computed_at timestamp, report string"


def stored_reports(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All stored report rows: the cached table plus reports appended to ``store``."""
    cached = read_table(spark, root, CACHED_REPORTS).select(*_STORED_COLUMNS)
    if store is None:
        return cached
    try:
        appended = spark.read.parquet(store).select(*_STORED_COLUMNS)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return cached
        raise
    return cached.unionByName(appended)


def append_reports(computed: DataFrame, store: str) -> None:
    """Add report rows to an append-only store."""
    computed.select(*_STORED_COLUMNS).write.mode("append").parquet(store)


def store_reports(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Append the computed reports that the store lacks; returns each listener's newest.

    The store lies under ``state``, a new folder by default. Nothing in it is
    rewritten: an older report is passed over when reading.
    """
    store = f"{state or run_dir(spark, 'store_reports')}/reports"
    append_reports(spark.createDataFrame([], _STORED_SCHEMA), store)
    stored = spark.read.schema(_STORED_SCHEMA).parquet(store)
    computed = read_table(spark, root, CACHED_REPORTS).select(*_STORED_COLUMNS)
    append_reports(computed.join(stored, _STORED_COLUMNS, "left_anti"), store)
    return reports.current_reports(spark.read.schema(_STORED_SCHEMA).parquet(store))


def fresh_reports(
    spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, ttl: int = TTL_SECONDS
) -> DataFrame:
    """Current stored reports still within their lifetime at ``as_of``."""
    return reports.fresh_reports(stored_reports(spark, root), as_of, ttl)


def _known(spark: SparkSession, root: str) -> DataFrame:
    return reports.known_listeners(read_table(spark, root, HISTORY_FILES))


def resolve_requests(spark: SparkSession, root: str) -> DataFrame:
    """Report requests that name a listener with an uploaded history."""
    return reports.resolve_requests(read_table(spark, root, REPORT_REQUESTS), _known(spark, root))


def unknown_requests(spark: SparkSession, root: str) -> DataFrame:
    """Report requests that name no known listener, as typed."""
    return reports.unknown_requests(read_table(spark, root, REPORT_REQUESTS), _known(spark, root))


def stale_listeners(
    spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, ttl: int = TTL_SECONDS
) -> DataFrame:
    """Requested listeners without a fresh stored report, who need a new one."""
    return reports.stale_listeners(
        resolve_requests(spark, root), fresh_reports(spark, root, as_of, ttl)
    )


def report_freshness_audit(spark: SparkSession, root: str) -> DataFrame:
    """How old the listener's stored report was at every request."""
    return reports.freshness_audit(
        read_table(spark, root, REPORT_REQUESTS), read_table(spark, root, CACHED_REPORTS)
    )


def reports_for(plays: DataFrame, k: int = ranking.DEFAULT_TOP_K) -> DataFrame:
    """Nested reports of every listener in ``plays``.

    The track totals are written once, and all parts of the report read them.
    """
    tracks = staged(totals.track_totals(plays), "track-totals")
    artists = totals.artist_totals_from_tracks(tracks)
    listeners = totals.listener_totals_from_artists(artists)
    return reports.listener_report(
        ranking.top_tracks(tracks, k), ranking.top_artists(artists, k), listeners
    )


def listener_report(spark: SparkSession, root: str, k: int = ranking.DEFAULT_TOP_K) -> DataFrame:
    """One nested report per listener: ranked top tracks and artists and the total."""
    return reports_for(decode.plays(read_messages(spark, root), decode.PLAY_TIME), k)


def report_json(spark: SparkSession, root: str) -> DataFrame:
    """Each listener report as JSON text under the wire names."""
    return reports.report_json(listener_report(spark, root))


def cached_report_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's current stored report parsed back into the nested shape."""
    return reports.decode_report(reports.current_reports(stored_reports(spark, root)))


def enrich_user(spark: SparkSession, root: str) -> DataFrame:
    """The analysed listener's display name and country for each report."""
    return enrich.profile_names(
        listener_report(spark, root), read_table(spark, root, LISTENER_PROFILES)
    )


def answer_requests(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime,
    ttl: int,
    store: str | None,
) -> DataFrame:
    """One row per accepted listener: the fresh stored report or a computed one."""
    accepted = resolve_requests(spark, root)
    fresh = reports.fresh_reports(stored_reports(spark, root, store), as_of, ttl)
    stale = reports.stale_listeners(accepted, fresh)
    last_request = accepted.groupBy(USER).agg(F.max("request_id").alias("request_id"))

    stale_plays = skew.salted_semi_join(
        decode.plays(read_messages(spark, root)), stale, USER, [END_TIME, TRACK, ARTIST, MS]
    )
    computed = reports.report_json(reports_for(stale_plays))
    without_plays = reports.report_json(
        reports.empty_reports(stale.join(computed.select(USER), USER, "left_anti"))
        .withColumn("has_total", F.lit(False))
    )
    new = (
        computed.unionByName(without_plays)
        .join(last_request, USER, "left")
        .select(
            USER,
            F.lit("computed").alias("source"),
            F.lit(as_of).alias("computed_at"),
            F.col("json").alias("report"),
            "request_id",
        )
    )
    served = fresh.join(accepted.select(USER).distinct(), USER, "left_semi").select(
        USER,
        F.lit("cache").alias("source"),
        "computed_at",
        "report",
        F.lit(None).cast("long").alias("request_id"),
    )
    return served.unionByName(new)


def refresh_reports(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = AS_OF,
    ttl: int = TTL_SECONDS,
    state: str | None = None,
) -> DataFrame:
    """Serve fresh stored reports, compute and store the others.

    ``state`` holds the run's answer and the appended report store; a new
    folder is used when it is not given. The answer is written first, then the
    computed reports are appended to the store from that written answer.
    """
    state = state or run_dir(spark, "refresh_reports")
    store = f"{state}/reports"
    answer_path = f"{state}/answers/{as_of.strftime('%Y%m%dT%H%M%S')}-{_run_id()}"
    answer_requests(spark, root, as_of, ttl, store).write.parquet(answer_path)
    written = spark.read.parquet(answer_path)
    append_reports(written.where(F.col("source") == "computed"), store)
    return written.select(USER, "source", "computed_at", "report")


def listener_report_job(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = AS_OF,
    ttl: int = TTL_SECONDS,
    state: str | None = None,
) -> DataFrame:
    """Answer every request, list unknown ids, store new reports, add profile names."""
    state = state or run_dir(spark, "listener_report_job")
    unknown_requests(spark, root).write.mode("append").parquet(
        f"{state}/unknown_requests/{_run_id()}"
    )
    answered = refresh_reports(spark, root, as_of, ttl, state)
    profiles = read_table(spark, root, LISTENER_PROFILES).select(USER, "display_name")
    return answered.join(profiles, USER, "left")


def _run_id() -> str:
    return uuid.uuid4().hex[:12]
