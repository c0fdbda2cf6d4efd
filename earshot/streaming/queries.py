"""Streaming queries over a table folder, each run to completion.

The folder's ``play_messages`` table plays the topic: it is read with the file
stream source from the start, run with an ``availableNow`` trigger until
everything has been processed, then the serving table is read back. Each run
keeps its checkpoints and tables in a new folder under the shared checkpoint
folder unless ``state`` names one; a run on an existing ``state`` resumes
from its checkpoints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.functions import decode
from earshot.operators import audits, runs
from earshot.plans.ingest import history_ingest_job
from earshot.plans.serving import LISTENERS, QUARANTINE, TRACKS, merged_totals
from earshot.schemas import MESSAGE_SCHEMA
from earshot.session import run_dir, staged
from earshot.sources import topic
from earshot.sources.store import VersionedStore
from earshot.sources.tables import CACHED_REPORTS, PLAY_MESSAGES, REPORT_REQUESTS, read_table, table_path
from earshot.streaming import jobs

# Files per micro-batch, so that a backlog does not become one batch.
MAX_FILES = 256


def topic_folder(
    spark: SparkSession, root: str, max_files_per_trigger: int = MAX_FILES
) -> topic.MessageFolder:
    """The table folder's play messages as the stand-in for the play topic.

    A table stored as many files is read by several tasks, in micro-batches of
    bounded size. One stored as a single file cannot be split, so its rows are
    spread over the cores before decoding.
    """
    path = table_path(root, PLAY_MESSAGES)
    files = spark.read.schema(MESSAGE_SCHEMA).parquet(path).inputFiles()
    name = f"{PLAY_MESSAGES}.parquet"
    plain_file = [file.rsplit("/", 1)[1] for file in files] == [name]
    return topic.MessageFolder(
        root if plain_file else path,
        file_glob=name if plain_file else None,  # the file source only reads folders
        max_files_per_trigger=max_files_per_trigger,
        spread=spark.sparkContext.defaultParallelism if len(files) == 1 else None,
    )


def _messages(spark: SparkSession, root: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    return jobs.message_stream(spark, topic_folder(spark, root, max_files_per_trigger))


def _serving(spark: SparkSession, state: str, table: str) -> DataFrame:
    served = VersionedStore(f"{state}/serving").read(spark, table)
    if served is None:
        raise RuntimeError(f"the stream published no {table}: the topic holds no messages")
    return served


def stream_totals(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Running track totals; the serving tables are republished every micro-batch."""
    state = state or run_dir(spark, "stream_totals")
    jobs.start_totals(_messages(spark, root), state)
    return _serving(spark, state, TRACKS)


def stream_recovery(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stop after the first micro-batch and restart on the same checkpoint, which does the rest.

    A micro-batch is a quarter of the table's files here, so a table of several
    files is really cut off midway. As every micro-batch republishes all
    totals, their number must not grow with the table.
    """
    state = state or run_dir(spark, "stream_recovery")
    quarter = max(1, len(read_table(spark, root, PLAY_MESSAGES).inputFiles()) // 4)
    first = jobs.start_totals(_messages(spark, root, quarter), state, wait=False)
    while first.isActive and first.lastProgress is None:
        first.awaitTermination(0.1)
    first.stop()
    jobs.start_totals(_messages(spark, root, quarter), state)
    return _serving(spark, state, TRACKS)


def keep_totals(
    spark: SparkSession,
    source: topic.KafkaTopic | topic.MessageFolder,
    state: str,
    trigger: jobs.Trigger = jobs.BOUNDED,
) -> None:
    """Run the totals and quarantine streams of a topic until both end.

    With a processing interval as ``trigger`` they run until stopped. When
    one of them fails, the other is stopped and the error is raised.
    """
    running = [
        start(jobs.message_stream(spark, source), state, trigger=trigger, wait=False)
        for start in (jobs.start_totals, jobs.start_rejects)
    ]
    try:
        while any([not query.awaitTermination(1) for query in running]):
            pass
    finally:
        for query in running:
            query.stop()


def streaming_totals_job(
    spark: SparkSession, root: str, state: str | None = None, trigger: jobs.Trigger = jobs.BOUNDED
) -> DataFrame:
    """The always-on job over the play messages; by default it ends when it has caught up."""
    state = state or run_dir(spark, "streaming_totals_job")
    keep_totals(spark, topic_folder(spark, root), state, trigger)
    return _serving(spark, state, TRACKS)


def exports_to_totals_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Publish all uploaded exports as messages, then stream those into the serving tables.

    A run on an existing ``state`` publishes only new files and resumes the
    streams where they stopped.
    """
    state = state or run_dir(spark, "exports_to_totals_job")
    history_ingest_job(spark, root, state)
    keep_totals(spark, topic.MessageFolder(f"{state}/topic", max_files_per_trigger=MAX_FILES), state)
    return _serving(spark, state, TRACKS)


def stream_late_plays(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Running listener totals over a watermarked stream; late plays still count."""
    state = state or run_dir(spark, "stream_late_plays")
    jobs.start_listener_totals(_messages(spark, root), state)
    return _serving(spark, state, LISTENERS)


def stream_dedup_totals(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Running track totals over distinct plays, however late a resend arrives."""
    state = state or run_dir(spark, "stream_dedup_totals")
    jobs.start_dedup_totals(_messages(spark, root), state)
    _serving(spark, state, TRACKS)  # fails when the topic holds no messages
    return merged_totals(spark, VersionedStore(f"{state}/serving"))


def stream_top_tracks(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Each listener's ranked top-20 tracks, refreshed every micro-batch."""
    state = state or run_dir(spark, "stream_top_tracks")
    jobs.start_top_tracks(_messages(spark, root), state)
    return _serving(spark, state, jobs.TOP_TRACKS)


def stream_top_artists(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Each listener's ranked top-20 artists, refreshed every micro-batch."""
    state = state or run_dir(spark, "stream_top_artists")
    jobs.start_top_artists(_messages(spark, root), state)
    return _serving(spark, state, jobs.TOP_ARTISTS)


def stream_update_totals(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Changed totals of all three levels per micro-batch; the latest row per key."""
    state = state or run_dir(spark, "stream_update_totals")
    jobs.start_update_totals(_messages(spark, root), state)
    return jobs.latest_changes(spark.read.parquet(f"{state}/{jobs.CHANGES}"))


def stream_rejects(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Quarantine stream, restarted once on its checkpoint: nothing is appended twice."""
    state = state or run_dir(spark, "stream_rejects")
    jobs.start_rejects(_messages(spark, root), state)
    jobs.start_rejects(_messages(spark, root), state)
    return spark.read.parquet(f"{state}/{QUARANTINE}")


def _summary(
    spark: SparkSession,
    root: str,
    state: str,
    name: str,
    summarise: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    jobs.start_summary(_messages(spark, root), state, name, summarise, merge)
    return merge(_serving(spark, state, name))


def stream_sessions(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Each listener's listening sessions, kept by the stream; late plays may merge two."""
    state = state or run_dir(spark, "stream_sessions")
    return _summary(
        spark, root, state, "sessions", lambda batch: runs.sessions(decode.plays(batch)), runs.merge_sessions
    )


def listening_streaks(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Each listener's runs of days with listening, kept by the stream, and whether each is over."""
    state = state or run_dir(spark, "listening_streaks")
    found = _summary(
        spark, root, state, "streaks", lambda batch: runs.streaks(decode.plays(batch)), runs.merge_streaks
    )
    return runs.ended_streaks(staged(found, "merged-streaks"))


def intake_monitor(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Messages per minute of arrival, accepted and rejected, kept by the stream."""
    state = state or run_dir(spark, "intake_monitor")
    return _summary(spark, root, state, "intake", audits.intake, audits.merge_intake)


def _in_order(spark: SparkSession, root: str, name: str, time: str, state: str) -> DataFrame:
    """The rows of a table as a stream, in order of the days of ``time``.

    A table of one file comes as one micro-batch, in which no row is late.
    Others are written out day by day first.
    """
    rows = read_table(spark, root, name)
    reader = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", MAX_FILES)
    files = rows.inputFiles()
    if len(files) > 1:
        topic.replay(rows, time, f"{state}/{name}")
        return reader.parquet(f"{state}/{name}/*")
    if files and files[0].endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(table_path(root, name))


def trending_tracks(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The most-played tracks of every closed week of arrival, one week beginning each day."""
    state = state or run_dir(spark, "trending_tracks")
    messages = _in_order(spark, root, PLAY_MESSAGES, "broker_time", state)
    jobs.start_trending(messages.repartition(spark.sparkContext.defaultParallelism), state)
    return _serving(spark, state, jobs.TRENDING)


def stream_answered_requests(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Every report request with the time of the report that answered it within ten minutes.

    Requests that the stream still holds at the end of both tables have no
    answer and are added to those it has written.
    """
    state = state or run_dir(spark, "stream_answered_requests")
    jobs.start_answers(
        _in_order(spark, root, REPORT_REQUESTS, "requested_at", state),
        _in_order(spark, root, CACHED_REPORTS, "computed_at", state),
        state,
    )
    requests = read_table(spark, root, REPORT_REQUESTS).select("request_id", "requested_uid", "requested_at")
    schema = T.StructType([*requests.schema, T.StructField("computed_at", T.TimestampType())])
    answered = spark.read.schema(schema).parquet(f"{state}/answers")
    waiting = requests.join(answered.select("request_id"), "request_id", "left_anti")
    return answered.unionByName(waiting.withColumn("computed_at", F.lit(None).cast("timestamp")))


def stream_source(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Every message delivered once, bytes unchanged, across a restart."""
    state = state or run_dir(spark, "stream_source")
    jobs.start_source_copy(_messages(spark, root), state)
    jobs.start_source_copy(_messages(spark, root), state)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{state}/messages")
