"""Structured Streaming jobs over the play topic.

The running totals are stateful streaming aggregations. Every query has a
stable checkpoint folder, so a restart resumes from the offsets and state it
had committed: no message is lost or counted twice. Sinks are idempotent per
micro-batch (a re-run batch publishes a new attempt of the same version) and
any sink error fails the query instead of being swallowed.

Micro-batches are run with ``availableNow`` by default, which processes
everything present at start in as many batches as the source limits allow
and then stops; pass another trigger for an always-on job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.functions import decode
from earshot.operators import audits, ranking, totals
from earshot.plans.serving import LISTENERS, QUARANTINE, merge_increment, total_tables
from earshot.schemas import ARTIST, END_TIME, MS, RANK, TOTAL, TRACK, USER
from earshot.sources import topic
from earshot.sources.store import VersionedStore

# Event-time watermark of the play stream. Totals are all-time, so it evicts
# nothing and drops no play; it bounds state only in time-keyed consumers.
WATERMARK_DELAY = "365 days"
# Old versions of a table that is republished in full: enough for readers to finish with.
KEEP_VERSIONS = 8
# Files are in order by day, so a row may come up to a day later than others.
FILE_LATENESS = "1 day"
ANSWER_SECONDS = 600
TRENDING = "trending_tracks"
TOP_TRACKS = "top_tracks"
TOP_ARTISTS = "top_artists"
CHANGES = "changes"


@dataclass(frozen=True)
class Trigger:
    """How micro-batches are started: ``available_now`` or a processing interval."""

    available_now: bool = True
    processing_time: str | None = None

    def apply(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer.trigger(availableNow=True)


BOUNDED = Trigger()


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Decoded plays of a message stream, with the event-time watermark declared."""
    return decode.plays(messages).withWatermark(END_TIME, WATERMARK_DELAY)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _checkpoint(state: str, name: str) -> str:
    return f"{state}/checkpoints/{name}"


def start_totals(
    messages: DataFrame,
    state: str,
    trigger: Trigger = BOUNDED,
    wait: bool = True,
) -> StreamingQuery:
    """Running track totals; after each micro-batch all three levels are republished.

    Complete mode hands the sink every group, so each serving table is
    replaced in full by a new version. Artist and listener totals are derived
    from the written track totals rather than kept as separate stateful
    queries over the same topic.
    """
    plays = decoded_stream(messages)
    store = VersionedStore(f"{state}/serving", KEEP_VERSIONS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish(batch.sparkSession, total_tables(batch), version=batch_id)

    writer = (
        totals.track_totals(plays)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", _checkpoint(state, "totals"))
    )
    return _finish(trigger.apply(writer).start(), wait)


def first_sightings(plays: DataFrame) -> DataFrame:
    """Distinct plays with the micro-batch times they were first and last seen.

    A streaming aggregation keyed by all five play fields: copies of one play
    are combined map-side before the shuffle, so a play resent many times
    costs one partial row per task. ``current_timestamp`` is the micro-batch
    time, so a play is new in a batch exactly when both times are equal. No
    watermark applies: a copy arriving however late still finds its play.
    """
    return (
        plays.withColumn("seen", F.current_timestamp())
        .groupBy(USER, END_TIME, ARTIST, TRACK, MS)
        .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    )


def start_dedup_totals(
    messages: DataFrame, state: str, trigger: Trigger = BOUNDED, wait: bool = True
) -> StreamingQuery:
    """Track totals over distinct plays, merged into the stored ones per micro-batch.

    Update mode hands the sink only the plays touched by the batch; those seen
    for the first time are summed per track and added as an increment, which
    ``merged_totals`` sums up on reading. The batch id names the increment, so
    a re-run batch is not added twice.
    """
    store = VersionedStore(f"{state}/serving", KEEP_VERSIONS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen"))
        merge_increment(batch.sparkSession, store, totals.track_totals(new), f"batch-{batch_id}")

    writer = (
        first_sightings(decode.plays(messages))
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", _checkpoint(state, "distinct_plays"))
    )
    return _finish(trigger.apply(writer).start(), wait)


def start_rejects(
    messages: DataFrame, state: str, trigger: Trigger = BOUNDED, wait: bool = True
) -> StreamingQuery:
    """Append every rejected message once to the quarantine (exactly-once file sink)."""
    writer = (
        decode.rejected_messages(messages)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{state}/{QUARANTINE}")
        .option("checkpointLocation", _checkpoint(state, QUARANTINE))
    )
    return _finish(trigger.apply(writer).start(), wait)


def start_listener_totals(
    messages: DataFrame, state: str, trigger: Trigger = BOUNDED, wait: bool = True
) -> StreamingQuery:
    """Running listener totals over a watermarked stream (late plays still count)."""
    store = VersionedStore(f"{state}/serving", KEEP_VERSIONS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish(batch.sparkSession, {LISTENERS: batch}, version=batch_id)

    writer = (
        totals.listener_totals(decoded_stream(messages))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", _checkpoint(state, "listener_totals"))
    )
    return _finish(trigger.apply(writer).start(), wait)


def start_top_tracks(
    messages: DataFrame,
    state: str,
    k: int = ranking.DEFAULT_TOP_K,
    trigger: Trigger = BOUNDED,
    wait: bool = True,
) -> StreamingQuery:
    """Each listener's ranked top-k tracks, re-ranked from the running totals per batch.

    Ranking is not a streaming operator, so it runs on each micro-batch's
    complete totals inside the sink.
    """
    store = VersionedStore(f"{state}/serving", KEEP_VERSIONS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish(
            batch.sparkSession, {TOP_TRACKS: ranking.top_tracks(batch, k)}, version=batch_id
        )

    writer = (
        totals.track_totals(decoded_stream(messages))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", _checkpoint(state, TOP_TRACKS))
    )
    return _finish(trigger.apply(writer).start(), wait)


def start_top_artists(
    messages: DataFrame,
    state: str,
    k: int = ranking.DEFAULT_TOP_K,
    trigger: Trigger = BOUNDED,
    wait: bool = True,
) -> StreamingQuery:
    """Each listener's ranked top-k artists, re-ranked from the running totals per batch."""
    store = VersionedStore(f"{state}/serving", KEEP_VERSIONS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish(
            batch.sparkSession, {TOP_ARTISTS: ranking.top_artists(batch, k)}, version=batch_id
        )

    writer = (
        totals.artist_totals(decoded_stream(messages))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", _checkpoint(state, TOP_ARTISTS))
    )
    return _finish(trigger.apply(writer).start(), wait)


def changed_totals(plays: DataFrame) -> DataFrame:
    """All three total levels from one grouping-sets aggregation, tagged by level.

    In update mode a micro-batch emits only the groups it changed, at every
    level at once. ``grouping_id`` tells a level's rolled-up NULL from a NULL
    name that is a real group.
    """
    gid = F.col("gid")
    level = F.when(gid == 0, "track").when(gid == 2, "artist").otherwise("listener")
    return (
        plays.groupingSets([[USER, TRACK, ARTIST], [USER, ARTIST], [USER]], USER, TRACK, ARTIST)
        .agg(F.sum(MS).alias(TOTAL), F.grouping_id(USER, TRACK, ARTIST).alias("gid"))
        .select(level.alias(audits.LEVEL), USER, TRACK, ARTIST, TOTAL)
    )


def start_update_totals(
    messages: DataFrame, state: str, trigger: Trigger = BOUNDED, wait: bool = True
) -> StreamingQuery:
    """Append only the changed totals of each micro-batch, tagged with its batch id."""
    folder = f"{state}/{CHANGES}"

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            folder
        )

    writer = (
        changed_totals(decoded_stream(messages))
        .writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", _checkpoint(state, CHANGES))
    )
    return _finish(trigger.apply(writer).start(), wait)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The latest row per (level, key) among appended changes.

    A re-run micro-batch appends the same rows again under the same batch id;
    they are identical, so whichever copy is taken is right.
    """
    key = [audits.LEVEL, USER, TRACK, ARTIST]
    return (
        changes.groupBy(*key)
        .agg(F.max_by(F.col(TOTAL), F.col("batch_id")).alias(TOTAL))
        .select(*key, TOTAL)
    )


def start_summary(
    messages: DataFrame,
    state: str,
    name: str,
    summarise: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    trigger: Trigger = BOUNDED,
    wait: bool = True,
) -> StreamingQuery:
    """Keep a mergeable summary of all messages: each micro-batch adds its own to the stored ones.

    ``merge`` of the stored parts gives the summary of everything so far, in
    whatever order messages arrived. A re-run micro-batch is not added twice.
    """
    store = VersionedStore(f"{state}/serving", KEEP_VERSIONS)

    def add(batch: DataFrame, batch_id: int) -> None:
        store.add_part(batch.sparkSession, name, summarise(batch), f"{name}-{batch_id}", merge)

    writer = messages.writeStream.foreachBatch(add).option("checkpointLocation", _checkpoint(state, name))
    return _finish(trigger.apply(writer).start(), wait)


def start_trending(
    messages: DataFrame,
    state: str,
    k: int = ranking.DEFAULT_TOP_K,
    trigger: Trigger = BOUNDED,
    wait: bool = True,
) -> StreamingQuery:
    """Publish the k most-played tracks of every week of arrival, one week from each midnight on, as it closes.

    Messages must arrive in order of their days. A week closes when a message
    from after its end arrives, accepted or not. Its sums are then handed to
    the sink once and forgotten.
    """
    store = VersionedStore(f"{state}/serving")
    accepted = F.col("reason").isNull()
    decoded = decode.classify_messages(messages.withWatermark("broker_time", "0 seconds"), ["broker_time"])
    sums = decoded.groupBy(
        F.window("broker_time", "7 days", "1 day").alias("week"),
        *[F.when(accepted, F.col(name)).alias(name) for name in (TRACK, ARTIST)],
    ).agg(F.sum(F.when(accepted, F.col(MS))).alias(TOTAL), F.count_if(accepted).alias("plays"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        place = F.row_number().over(Window.partitionBy("week_start").orderBy(*ranking.track_order()))
        closed = batch.where(F.col("plays") > 0).withColumn("week_start", F.col("week.start"))
        ranked = closed.withColumn(RANK, place.cast("long")).where(F.col(RANK) <= k)
        ranked = ranked.select("week_start", RANK, TRACK, ARTIST, TOTAL)
        store.add_part(batch.sparkSession, TRENDING, ranked, f"{TRENDING}-{batch_id}", lambda weeks: weeks)

    writer = (
        sums.writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", _checkpoint(state, TRENDING))
    )
    return _finish(trigger.apply(writer).start(), wait)


def start_answers(
    requests: DataFrame, reports: DataFrame, state: str, trigger: Trigger = BOUNDED, wait: bool = True
) -> StreamingQuery:
    """Match two streams: each request with the report stored for it within ten minutes.

    An answered request is written when both have arrived, an unanswered one
    once no answer can come any more. By then both streams have forgotten it.
    """
    asked = requests.select("request_id", "requested_uid", "requested_at").withWatermark("requested_at", FILE_LATENESS)
    stored = (
        reports.select(F.col("request_id").alias("answers"), "computed_at")
        .withWatermark("computed_at", FILE_LATENESS)
        .dropDuplicatesWithinWatermark(["answers"])
    )
    in_time = F.col("computed_at").between(
        F.col("requested_at"), F.col("requested_at") + F.expr(f"INTERVAL {ANSWER_SECONDS} SECONDS")
    )
    writer = (
        asked.join(stored, (F.col("request_id") == F.col("answers")) & in_time, "left_outer")
        .drop("answers")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{state}/answers")
        .option("checkpointLocation", _checkpoint(state, "answers"))
    )
    return _finish(trigger.apply(writer).start(), wait)


def start_source_copy(
    messages: DataFrame, state: str, trigger: Trigger = BOUNDED, wait: bool = True
) -> StreamingQuery:
    """Deliver every message once, unchanged, into an exactly-once file sink."""
    writer = (
        messages.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{state}/messages")
        .option("checkpointLocation", _checkpoint(state, "messages"))
    )
    return _finish(trigger.apply(writer).start(), wait)


def message_stream(spark: SparkSession, source: topic.KafkaTopic | topic.MessageFolder) -> DataFrame:
    """The play topic as a streaming DataFrame of messages."""
    return topic.read_stream(spark, source)

