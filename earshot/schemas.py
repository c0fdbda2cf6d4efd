"""Column names and schemas shared by every module.

Wire names (``UID``, ``endTime``...) appear only at the JSON boundary; inside
the engine plays use the snake_case names below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Internal column names.
USER = "user_id"
END_TIME = "end_time"
END_TIME_TEXT = "end_time_text"
ARTIST = "artist_name"
TRACK = "track_name"
MS = "ms_played"
TOTAL = "total_ms"
RANK = "rank"
MSG_ID = "msg_id"

# Names of the fields of a play as sent on the wire (JSON keys).
WIRE_END_TIME = "endTime"
WIRE_ARTIST = "artistName"
WIRE_TRACK = "trackName"
WIRE_MS = "msPlayed"
WIRE_UID = "UID"
WIRE_TOTAL = "total_msPlayed"

# Keys of a stored report (JSON).
REPORT_UID = "user_uid"
REPORT_TRACKS = "top_songs"
REPORT_ARTISTS = "top_artist"
REPORT_TOTAL = "total_ms_played"

# A message as it lands from the play topic (or its offline folder copy).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

IMAGE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
    ]
)

RANKED_TRACK = T.StructType(
    [
        T.StructField(RANK, T.LongType()),
        T.StructField(TRACK, T.StringType()),
        T.StructField(ARTIST, T.StringType()),
        T.StructField(TOTAL, T.LongType()),
    ]
)

RANKED_ARTIST = T.StructType(
    [
        T.StructField(RANK, T.LongType()),
        T.StructField(ARTIST, T.StringType()),
        T.StructField(TOTAL, T.LongType()),
    ]
)

# Largest integer a JSON reader using IEEE doubles represents exactly.
MAX_SAFE_JSON_INT = 2**53 - 1
# Largest value of a 32-bit signed integer column.
MAX_INT32 = 2**31 - 1
