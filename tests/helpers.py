"""Builders for small invented inputs used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from earshot.schemas import MESSAGE_SCHEMA

UTC = dt.timezone.utc


def message_rows(values, start=dt.datetime(2024, 7, 1, tzinfo=UTC), step_hours=1):
    """Message rows from JSON texts, dicts or bytes; broker times one step apart."""
    rows = []
    for i, value in enumerate(values):
        if isinstance(value, dict):
            value = json.dumps(value, ensure_ascii=False)
        if isinstance(value, str):
            value = value.encode("utf-8")
        rows.append((i, 0, i, start + dt.timedelta(hours=step_hours * i), value))
    return rows


def messages(spark, values, **kwargs):
    return spark.createDataFrame(message_rows(values, **kwargs), MESSAGE_SCHEMA)


def play(uid, end, artist, track, ms, **extra):
    """One invented play message under the wire names; None values are kept as null."""
    record = {"endTime": end, "artistName": artist, "trackName": track, "msPlayed": ms, "UID": uid}
    record.update(extra)
    return record
