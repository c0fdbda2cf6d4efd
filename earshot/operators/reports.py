"""Listener reports: nesting, JSON text, stored reports and report requests.

A report nests a listener's ranked top tracks and top artists (at most k each)
with the all-plays total. Lists are cut to k before they are collected, so the
arrays stay bounded however many tracks a listener has played.

Stored reports are append-only: a newer row replaces older ones when read,
via ``max_by`` per listener, never by rewriting the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.decode import parse_json
from earshot.operators.calendar import day_of
from earshot.schemas import (
    ARTIST,
    MAX_SAFE_JSON_INT,
    RANK,
    RANKED_ARTIST,
    RANKED_TRACK,
    REPORT_ARTISTS,
    REPORT_TOTAL,
    REPORT_TRACKS,
    REPORT_UID,
    TOTAL,
    TRACK,
    USER,
    WIRE_ARTIST,
    WIRE_TOTAL,
    WIRE_TRACK,
    WIRE_UID,
)

DEFAULT_TTL_SECONDS = 600
_JSON_OBJECT_START = r"^[ \t\r\n]*\{"


def _ranked_list(top: DataFrame, fields: list[str], name: str) -> DataFrame:
    return top.groupBy(USER).agg(
        F.array_sort(F.collect_list(F.struct(RANK, *fields))).alias(name)
    )


def listener_report(
    top_tracks: DataFrame, top_artists: DataFrame, totals: DataFrame
) -> DataFrame:
    """One nested record per listener: ranked lists and the all-plays total.

    Arrays are sorted by rank (the first struct field). Listeners come from
    ``totals``; a listener missing from a list gets an empty array.
    """
    tracks = _ranked_list(top_tracks, [TRACK, ARTIST, TOTAL], "top_tracks")
    artists = _ranked_list(top_artists, [ARTIST, TOTAL], "top_artists")
    empty_tracks = F.array().cast(f"array<{RANKED_TRACK.simpleString()}>")
    empty_artists = F.array().cast(f"array<{RANKED_ARTIST.simpleString()}>")
    return (
        totals.select(USER, TOTAL)
        .join(tracks, USER, "left")
        .join(artists, USER, "left")
        .select(
            USER,
            F.coalesce("top_tracks", empty_tracks).alias("top_tracks"),
            F.coalesce("top_artists", empty_artists).alias("top_artists"),
            TOTAL,
        )
    )


def empty_reports(listeners: DataFrame) -> DataFrame:
    """Reports with empty lists and a NULL total, for listeners without plays."""
    return listeners.select(
        USER,
        F.array().cast(f"array<{RANKED_TRACK.simpleString()}>").alias("top_tracks"),
        F.array().cast(f"array<{RANKED_ARTIST.simpleString()}>").alias("top_artists"),
        F.lit(None).cast("long").alias(TOTAL),
    )


def _max_abs_total(report: DataFrame) -> Column:
    track_max = F.array_max(F.transform("top_tracks", lambda t: F.abs(t[TOTAL])))
    artist_max = F.array_max(F.transform("top_artists", lambda a: F.abs(a[TOTAL])))
    return F.greatest(track_max, artist_max, F.abs(F.col(TOTAL)))


def report_json(reports: DataFrame) -> DataFrame:
    """Each report as JSON text under the wire names.

    NULLs are written as null. ``total_ms_played`` is a one-element list, or
    empty when the report has no total row (a listener without plays). A total
    beyond +-(2^53 - 1) cannot be read back exactly by a JSON client, so the
    query fails instead of publishing it.
    """
    uid = F.col(USER)
    doc = F.struct(
        uid.alias(REPORT_UID),
        F.transform(
            "top_tracks",
            lambda t: F.struct(
                uid.alias(WIRE_UID),
                t[TRACK].alias(WIRE_TRACK),
                t[ARTIST].alias(WIRE_ARTIST),
                t[TOTAL].alias(WIRE_TOTAL),
            ),
        ).alias(REPORT_TRACKS),
        F.transform(
            "top_artists",
            lambda a: F.struct(
                uid.alias(WIRE_UID), a[ARTIST].alias(WIRE_ARTIST), a[TOTAL].alias(WIRE_TOTAL)
            ),
        ).alias(REPORT_ARTISTS),
        F.when(
            F.col("has_total"),
            F.array(F.struct(uid.alias(WIRE_UID), F.col(TOTAL).alias(WIRE_TOTAL))),
        )
        .otherwise(F.array().cast(f"array<struct<{WIRE_UID}:string,{WIRE_TOTAL}:bigint>>"))
        .alias(REPORT_TOTAL),
    )
    text = F.to_json(doc, {"ignoreNullFields": "false"})
    too_big = _max_abs_total(reports) > F.lit(MAX_SAFE_JSON_INT)
    prepared = reports
    if "has_total" not in reports.columns:
        prepared = reports.withColumn("has_total", F.lit(True))
    return prepared.select(
        USER,
        F.when(
            too_big,
            F.raise_error(F.concat(F.lit("total beyond exact JSON range for "), uid)),
        )
        .otherwise(text)
        .alias("json"),
    )


def _parsed_report(report: Column) -> Column:
    return F.when(report.rlike(_JSON_OBJECT_START), parse_json(report))


def decode_report(stored: DataFrame, keep: list[str] | None = None, skip: bool = True) -> DataFrame:
    """Stored report text back to the nested shape, with the columns named in ``keep``.

    Reports that are not JSON objects are skipped or, without ``skip``, come
    out with empty lists and a NULL total.
    """
    keep = list(keep or [])
    doc = F.col("doc")
    track_type = f"array<struct<{WIRE_TRACK}:string,{WIRE_ARTIST}:string,{WIRE_TOTAL}:bigint>>"
    artist_type = f"array<struct<{WIRE_ARTIST}:string,{WIRE_TOTAL}:bigint>>"
    total_type = f"array<struct<{WIRE_TOTAL}:bigint>>"
    tracks = F.coalesce(
        F.try_variant_get(doc, f"$.{REPORT_TRACKS}", track_type),
        F.array().cast(track_type),
    )
    artists = F.coalesce(
        F.try_variant_get(doc, f"$.{REPORT_ARTISTS}", artist_type),
        F.array().cast(artist_type),
    )
    totals = F.try_variant_get(doc, f"$.{REPORT_TOTAL}", total_type)
    parsed = stored.select(USER, *keep, _parsed_report(F.col("report")).alias("doc"))
    return (
        (parsed.where(doc.isNotNull()) if skip else parsed)
        .select(
            USER,
            *keep,
            F.transform(
                tracks,
                lambda t, i: F.struct(
                    (i + 1).cast("long").alias(RANK),
                    t[WIRE_TRACK].alias(TRACK),
                    t[WIRE_ARTIST].alias(ARTIST),
                    t[WIRE_TOTAL].alias(TOTAL),
                ),
            ).alias("top_tracks"),
            F.transform(
                artists,
                lambda a, i: F.struct(
                    (i + 1).cast("long").alias(RANK),
                    a[WIRE_ARTIST].alias(ARTIST),
                    a[WIRE_TOTAL].alias(TOTAL),
                ),
            ).alias("top_artists"),
            F.get(totals, 0)[WIRE_TOTAL].alias(TOTAL),
        )
    )


def current_reports(stored: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One current stored report per listener: the newest, ties to the larger request.

    With ``as_of``, rows computed after it are not yet visible.
    """
    rows = stored
    if as_of is not None:
        rows = rows.where(F.col("computed_at") <= F.lit(as_of))
    newest = F.max_by(
        F.struct("request_id", "computed_at", "report"),
        F.struct("computed_at", "request_id"),
    )
    return rows.groupBy(USER).agg(newest.alias("r")).select(
        USER, "r.request_id", "r.computed_at", "r.report"
    )


def fresh_reports(
    stored: DataFrame, as_of: dt.datetime, ttl_seconds: int = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """Current reports younger than the lifetime at ``as_of``; reading never extends it."""
    limit = F.lit(as_of) - F.make_dt_interval(secs=F.lit(ttl_seconds))
    return (
        current_reports(stored, as_of)
        .where(F.col("computed_at") > limit)
        .select(USER, "computed_at", "report")
    )


def freshness_audit(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """For every request, the newest report stored for that id by then, and its age in seconds.

    Requests and reports are lined up by time within each listener and day. A
    day's first requests take over the newest report of earlier days, so even
    the busiest listener is spread over as many groups as there are days.
    """
    events = (
        requests.select("request_id", F.col("requested_uid").alias(USER), "requested_at", F.col("requested_at").alias("at"))
        .unionByName(
            stored.where(F.col(USER) != "").select(USER, "computed_at", F.col("computed_at").alias("at")),
            allowMissingColumns=True,
        )
        .withColumn("day", day_of(F.col("at")))
    )
    days = events.groupBy(USER, "day").agg(F.max("computed_at").alias("newest"))
    earlier = Window.partitionBy(USER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(USER, "day", F.max("newest").over(earlier).alias("before"))
    # Events of the same moment count as one, so a report serves a request of its own moment.
    so_far = Window.partitionBy(USER, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    age = F.unix_micros("requested_at") - F.unix_micros("computed_at")
    return (
        events.withColumn("within", F.max("computed_at").over(so_far))
        .where(F.col("requested_at").isNotNull())
        .join(before, [USER, "day"], "left")
        .select("request_id", USER, "requested_at", F.coalesce("within", "before").alias("computed_at"))
        .withColumn("age_seconds", F.floor(age / 1_000_000))
    )


def known_listeners(history_files: DataFrame) -> DataFrame:
    """Listener ids that own an uploaded history (any content)."""
    return history_files.select(USER).where(
        F.col(USER).isNotNull() & (F.col(USER) != "")
    )


def resolve_requests(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Requests whose id exactly names a known listener."""
    return (
        requests.join(
            known.withColumnRenamed(USER, "requested_uid"), "requested_uid", "left_semi"
        )
        .select("request_id", F.col("requested_uid").alias(USER))
    )


def unknown_requests(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Requests that name no known listener, as typed (NULL and empty included)."""
    return requests.join(
        known.withColumnRenamed(USER, "requested_uid"), "requested_uid", "left_anti"
    ).select("request_id", "requested_uid")


def stale_listeners(accepted: DataFrame, fresh: DataFrame) -> DataFrame:
    """Distinct requested listeners without a fresh stored report."""
    return accepted.select(USER).distinct().join(fresh.select(USER), USER, "left_anti")
