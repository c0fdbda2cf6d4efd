"""Uploaded listener export files: a JSON array of plays per file.

Files come from a table with their text, or from a folder that holds one
folder per listener. Each file's text is parsed once into VARIANT; an array is
exploded into one row per element with its position. This happens inside the task that reads the
file, so files are processed in parallel and no file passes through the
driver. A file that is not a JSON array is reported, never half-read.

Encoding keeps each record's own JSON values (a string ``msPlayed`` stays a
string), omits missing keys, writes JSON nulls as null and stamps the owning
listener as ``UID``, overwriting any id the record carried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.decode import field, parse_json, rows_where, whole_number
from earshot.schemas import (
    ARTIST,
    END_TIME_TEXT,
    MS,
    TRACK,
    USER,
    WIRE_ARTIST,
    WIRE_END_TIME,
    WIRE_MS,
    WIRE_TRACK,
    WIRE_UID,
)

NOT_JSON_ARRAY = "not_json_array"
NO_OWNER = "no_owner"
_JSON_ARRAY_START = r"^[ \t\r\n]*\["


def listener_folder(spark: SparkSession, root: str, user_id: str) -> str:
    """The folder ``user_id=<id>`` of a listener; characters that a folder name cannot hold are escaped."""
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    return f"{root.rstrip('/')}/{USER}={escape(user_id)}"


def folder_escapes(spark: SparkSession) -> dict[int, str]:
    """The same escapes as a table for ``str.translate``, for tasks that name folders themselves."""
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    return {code: escape(chr(code)) for code in range(1, 128)}


def read_folder(spark: SparkSession, root: str, user_id: str | None = None) -> DataFrame:
    """Export files laid out as ``user_id=<id>/<file_id>.json``: ``file_id, user_id, path, content``.

    With ``user_id``, only that listener's folder is listed and read; a
    listener without one has no files. Ids are taken as text, whatever they
    look like. Files with other names are ignored.
    """
    path = root if user_id is None else listener_folder(spark, root, user_id)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path):
        return spark.createDataFrame([], f"file_id long, {USER} string, path string, content string")
    files = (
        spark.read.schema(f"value string, {USER} string")
        .option("basePath", root)
        .option("pathGlobFilter", "*.json")
        .text(path, wholetext=True)
    )
    name = F.regexp_extract("_metadata.file_name", r"^(\d+)\.json$", 1)
    named = files.select(
        name.try_cast("long").alias("file_id"), USER, F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )
    return named.where(F.col("file_id").isNotNull())


def _elements(files: DataFrame) -> DataFrame:
    """Files with their content parsed as an array of VARIANT (NULL if not one)."""
    content = F.col("content")
    elements = F.when(
        content.rlike(_JSON_ARRAY_START),
        F.try_variant_get(parse_json(content), "$", "array<variant>"),
    )
    return files.select("file_id", USER, "path", elements.alias("elements"))


def export_rejects(files: DataFrame) -> DataFrame:
    """Files that cannot be ingested, with the first reason that applies."""
    reason = F.when(F.col("elements").isNull(), F.lit(NOT_JSON_ARRAY)).when(
        F.col(USER).isNull(), F.lit(NO_OWNER)
    )
    judged = _elements(files).select("file_id", USER, "path", reason.alias("reason"))
    return rows_where(judged, F.col("reason").isNotNull(), ["file_id", USER, "path", "reason"])


def export_records(files: DataFrame) -> DataFrame:
    """One row per array element of every readable file: file_id, pos, user_id, rec.

    Rows of files without elements are dropped afterwards: Spark turns a plain
    explode into a filter on the array, which would parse each file again.
    """
    records = _elements(files).select("file_id", USER, F.posexplode_outer("elements").alias("pos", "rec"))
    return records.where(F.col("pos").isNotNull()).select("file_id", F.col("pos").cast("int").alias("pos"), USER, "rec")


def history_plays(files: DataFrame) -> DataFrame:
    """Exported plays, one row per array element, owner from the upload folder."""
    rec = F.col("rec")
    texts = {END_TIME_TEXT: WIRE_END_TIME, ARTIST: WIRE_ARTIST, TRACK: WIRE_TRACK}
    fields = export_records(files).select(
        "file_id",
        "pos",
        USER,
        *[F.try_variant_get(rec, f"$.{wire}", "string").alias(name) for name, wire in texts.items()],
        field(rec, WIRE_MS).alias("ms"),
    )
    ms = F.col("ms")
    return fields.select(
        "file_id", "pos", USER, *texts, F.when(whole_number(ms), F.variant_get(ms, "$", "bigint")).alias(MS)
    )


def owned_records(files: DataFrame) -> DataFrame:
    """Records of files that have an owner; others are dropped."""
    return export_records(files).where(F.col(USER).isNotNull())


def stamp_user(files: DataFrame) -> DataFrame:
    """Each owned record with ``UID`` set to its file's owner, exactly."""
    return owned_records(files).select("file_id", "pos", F.col(USER).alias(WIRE_UID))


def _as_written(value: Column) -> Column:
    """A JSON value that keeps its form as text: ``12.0`` must not turn into the integer ``12``.

    A parsed number below 2^53 is a decimal only if it was written as a fraction.
    """
    number = F.try_variant_get(value, "$", "double")
    fraction = F.schema_of_variant(value).startswith("DECIMAL") & (F.abs(number) < 2**53)
    return F.when(fraction & (number == F.floor(number)), number.cast("variant")).otherwise(value)


def encode_plays(files: DataFrame) -> DataFrame:
    """Each owned record as one JSON play message under the wire names.

    Keys in order endTime, artistName, trackName, msPlayed, UID. A missing key
    is SQL NULL and dropped by ``to_json``; a JSON null is a VARIANT null and
    written as null.
    """
    names = [WIRE_END_TIME, WIRE_ARTIST, WIRE_TRACK, WIRE_MS]
    fields = owned_records(files).select(
        "file_id", "pos", USER, *[field(F.col("rec"), name).alias(name) for name in names]
    )
    message = F.struct(*[_as_written(F.col(name)).alias(name) for name in names], F.col(USER).alias(WIRE_UID))
    return fields.select("file_id", "pos", USER, F.to_json(message).alias("value"))
