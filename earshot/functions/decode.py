"""Decoding of play messages: JSON bytes to typed plays, or to a reject reason.

Each message is parsed once into Spark's VARIANT type, whose per-value type
tag tells a JSON integer from a string or a fraction. That is what keeps a
string ``"12"`` or a ``1.5`` from being silently coerced into a duration. The
whole decode is made of built-in expressions, so it runs inside whole-stage
code generation on every executor; there is no Python per message.

A message is accepted when it is a JSON object whose ``UID`` (exact case) is a
non-empty string and whose ``msPlayed`` is absent, null or a non-negative
integer. Rejects carry the first reason that applies: ``malformed``,
``no_listener`` or ``bad_duration``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.schemas import (
    ARTIST,
    END_TIME,
    END_TIME_TEXT,
    MS,
    MSG_ID,
    TRACK,
    USER,
    WIRE_ARTIST,
    WIRE_END_TIME,
    WIRE_MS,
    WIRE_TRACK,
    WIRE_UID,
)

MALFORMED = "malformed"
NO_LISTENER = "no_listener"
BAD_DURATION = "bad_duration"

# The fields of a play, and those that totals need.
PLAY = [USER, END_TIME, ARTIST, TRACK, MS]
PLAY_TIME = [USER, ARTIST, TRACK, MS]

# The two layouts of endTime: minutes with a space, seconds with a literal T.
_MINUTE_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"
_SECOND_LAYOUT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
_JSON_OBJECT_START = r"^[ \t\r\n]*\{"


def field(doc: Column, name: str) -> Column:
    """A top-level field of a parsed JSON document as VARIANT (NULL if absent)."""
    return F.variant_get(doc, f"$.{name}", "variant")


def parse_json(text: Column) -> Column:
    """A JSON text as VARIANT, or NULL unless the whole text is one JSON value.

    Spark's parser stops after the first value. So the text is parsed as the
    first element of an array whose second is the text's own hash, which only
    comes out in that place if the text holds exactly one value. An object may
    repeat a key; the last one counts. The lambda keeps this to one parse.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.transform(
        F.array(both),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == mark, F.variant_get(pair, "$[0]", "variant")
        ),
    )
    return F.get(whole, 0)


def json_type(value: Column) -> Column:
    """Type tag of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), VOID (null)..."""
    return F.schema_of_variant(value)


def parse_end_time(text: Column) -> Column:
    """Event time from endTime text, or NULL.

    Accepts exactly ``yyyy-MM-dd HH:mm`` and ``yyyy-MM-ddTHH:mm:ss`` with a
    real calendar date. The wall-clock time is read as UTC whatever the
    session time zone is.
    """
    utc = F.concat(text, F.lit("Z"))
    minute = F.when(
        text.rlike(_MINUTE_LAYOUT), F.try_to_timestamp(utc, F.lit("yyyy-MM-dd HH:mmX"))
    )
    second = F.when(
        text.rlike(_SECOND_LAYOUT),
        F.try_to_timestamp(utc, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )
    return F.coalesce(minute, second)


def whole_number(value: Column) -> Column:
    """True when a VARIANT value is a JSON integer that fits in 64 bits."""
    return json_type(value) == "BIGINT"


def classify_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every message with its decoded play fields and a reject reason.

    ``reason`` is NULL for accepted messages. ``raw`` is the message text.
    Columns named in ``keep`` are passed through unchanged.

    The work is laid out in stages (parse, extract fields, type them, decide)
    so that every field is extracted and typed exactly once per message;
    Catalyst does not merge projections that would repeat such work.
    """
    keep = list(keep or [])
    raw = F.col("value").cast("string")
    parsed = messages.select(
        F.col("msg_id").alias(MSG_ID), *keep, raw.alias("raw"), parse_json(raw).alias("doc")
    )
    doc = F.col("doc")
    fields = parsed.select(
        MSG_ID,
        *keep,
        "raw",
        (doc.isNotNull() & F.col("raw").rlike(_JSON_OBJECT_START)).alias("is_object"),
        field(doc, WIRE_UID).alias("uid_v"),
        field(doc, WIRE_MS).alias("ms_v"),
        field(doc, WIRE_END_TIME).alias("end_v"),
        F.try_variant_get(doc, f"$.{WIRE_ARTIST}", "string").alias(ARTIST),
        F.try_variant_get(doc, f"$.{WIRE_TRACK}", "string").alias(TRACK),
    )
    typed = fields.select(
        MSG_ID,
        *keep,
        "raw",
        "is_object",
        json_type(F.col("uid_v")).alias("uid_t"),
        F.try_variant_get(F.col("uid_v"), "$", "string").alias("uid_s"),
        "ms_v",
        json_type(F.col("ms_v")).alias("ms_t"),
        F.try_variant_get(F.col("ms_v"), "$", "bigint").alias("ms_l"),
        json_type(F.col("end_v")).alias("end_t"),
        F.try_variant_get(F.col("end_v"), "$", "string").alias("end_s"),
        ARTIST,
        TRACK,
    )
    is_int = F.col("ms_t") == "BIGINT"
    # Each test is made NULL-safe: a missing field must fail it, not skip it.
    uid_ok = F.coalesce((F.col("uid_t") == "STRING") & (F.col("uid_s") != ""), F.lit(False))
    ms_ok = F.col("ms_v").isNull() | F.coalesce(
        (F.col("ms_t") == "VOID") | (is_int & (F.col("ms_l") >= 0)), F.lit(False)
    )
    reason = (
        F.when(~F.col("is_object"), F.lit(MALFORMED))
        .when(~uid_ok, F.lit(NO_LISTENER))
        .when(~ms_ok, F.lit(BAD_DURATION))
    )
    decided = typed.select(
        MSG_ID,
        *keep,
        "raw",
        reason.alias("reason"),
        F.col("uid_s").alias(USER),
        F.when(F.col("end_t") == "STRING", F.col("end_s")).alias(END_TIME_TEXT),
        ARTIST,
        TRACK,
        F.when(is_int, F.col("ms_l")).alias(MS),
    )
    return decided.select(
        MSG_ID,
        *keep,
        "raw",
        "reason",
        USER,
        END_TIME_TEXT,
        parse_end_time(F.col(END_TIME_TEXT)).alias(END_TIME),
        ARTIST,
        TRACK,
        MS,
    )


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The rows meeting ``condition``, reduced to ``columns``.

    Written as a generator (each row yields a one-element array or nothing)
    rather than a filter: Catalyst pushes a filter below the projections it
    depends on and inlines them, which would repeat the JSON parse inside the
    filter several times per message and run it before the input is spread.
    A generator is a barrier that keeps the decision after the decode.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def decode_plays(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed plays, one row per message."""
    return rows_where(
        classify_messages(messages),
        F.col("reason").isNull(),
        [MSG_ID, USER, END_TIME, ARTIST, TRACK, MS],
    )


def end_times(messages: DataFrame) -> DataFrame:
    """The endTime text and the event time derived from it, per accepted message."""
    return rows_where(
        classify_messages(messages), F.col("reason").isNull(), [MSG_ID, END_TIME_TEXT, END_TIME]
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not accepted, with the first reason that applies."""
    return rows_where(
        classify_messages(messages), F.col("reason").isNotNull(), [MSG_ID, "reason", "raw"]
    )


def decoded_with(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Decoded plays carrying the message columns named in ``keep``."""
    return rows_where(
        classify_messages(messages, keep),
        F.col("reason").isNull(),
        [MSG_ID, *keep, USER, END_TIME, ARTIST, TRACK, MS],
    )


def plays(messages: DataFrame, fields: list[str] = PLAY) -> DataFrame:
    """Accepted messages reduced to play fields. Fields that are not asked for are not decoded."""
    return rows_where(classify_messages(messages), F.col("reason").isNull(), fields)
