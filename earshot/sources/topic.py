"""The play topic: reading messages as a stream and publishing new ones.

In production the topic is Kafka, read with Spark's Kafka source from the
earliest offset and written with its Kafka sink. Offline, a folder of Parquet
message files plays the topic's part: the file stream source delivers every
file once, in order of arrival, and remembers what it delivered in the
query's checkpoint, so a restart neither loses nor repeats a message.

Messages always leave here with the fixed message schema:
``msg_id, topic_partition, msg_offset, broker_time, value``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.schemas import MESSAGE_SCHEMA

# Kafka carries no load id, so one is made from the position: the partition
# number in the high bits and the offset in the low 40 bits.
_OFFSET_BITS = 40


@dataclass(frozen=True)
class KafkaTopic:
    """Connection details of a Kafka topic (connector jar required at run time).

    ``min_partitions`` lets Spark split large topic partitions across more
    tasks, so decoding is not bound to the topic's partition count.
    """

    bootstrap_servers: str
    topic: str
    options: tuple[tuple[str, str], ...] = ()
    min_partitions: int | None = None


@dataclass(frozen=True)
class MessageFolder:
    """A folder of Parquet message files standing in for the topic.

    ``file_glob`` selects the message files when the folder holds other files
    too; ``max_files_per_trigger`` bounds the size of one micro-batch.
    ``spread`` repartitions each micro-batch round-robin into that many
    partitions, for folders of few large files that cannot be split.
    """

    path: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None
    spread: int | None = None


def read_stream(spark: SparkSession, source: KafkaTopic | MessageFolder) -> DataFrame:
    """The topic as a streaming DataFrame of messages, from the earliest offset."""
    if isinstance(source, KafkaTopic):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
        )
        if source.min_partitions:
            reader = reader.option("minPartitions", str(source.min_partitions))
        for key, value in source.options:
            reader = reader.option(key, value)
        raw = reader.load()
        return raw.select(
            (F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset"))
            .alias("msg_id"),
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("value"),
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    stream = reader.parquet(source.path)
    return stream.repartition(source.spread) if source.spread else stream


def publish(messages: DataFrame, target: KafkaTopic | str) -> None:
    """Append messages to the topic; any write error fails the call.

    ``messages`` has a ``value`` column (JSON text or bytes) and any
    bookkeeping columns, which a message folder keeps and Kafka drops. The
    producer's own batching and retries replace hand-made send loops. A folder
    is a topic of one partition: each message gets an offset above all earlier
    ones, which is also its id. One publisher at a time may write to it.
    """
    if isinstance(target, KafkaTopic):
        writer = (
            messages.select(F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("topic", target.topic)
        )
        for key, value in target.options:
            writer = writer.option(key, value)
        writer.save()
        return
    offset = F.monotonically_increasing_id() + F.lit(_next_offset(messages.sparkSession, target))
    messages.select(
        "*",
        offset.alias("msg_id"),
        F.lit(0).alias("topic_partition"),
        offset.alias("msg_offset"),
        F.current_timestamp().alias("broker_time"),
    ).write.mode("append").parquet(target)


def replay(rows: DataFrame, time: str, folder: str) -> None:
    """Write ``rows`` to ``folder`` day by day in order of the column ``time``, each day in a folder of its own.

    The file stream source delivers files in the order they were written. So a
    stream over ``<folder>/*`` sees the days in order, and rows of one day in
    any order. Rows without a time come first. Days already written are skipped.
    """
    spark = rows.sparkSession
    day = F.date_trunc("day", time)
    days = sorted((row[0] for row in rows.select(day).distinct().collect()), key=lambda d: (d is not None, d))
    for start in days:
        path = f"{folder}/{start:%Y-%m-%d}" if start else f"{folder}/undated"
        done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        if done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
            continue
        of_day = F.col(time).isNull()
        if start:
            of_day = (F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(start + dt.timedelta(days=1)))
        rows.where(of_day).write.mode("append").parquet(path)


def _next_offset(spark: SparkSession, folder: str) -> int:
    try:
        newest = spark.read.schema(MESSAGE_SCHEMA).parquet(folder).agg(F.max("msg_offset")).first()[0]
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise
    return 0 if newest is None else newest + 1
