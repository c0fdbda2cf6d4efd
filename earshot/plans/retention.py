"""Daily publication of the totals, with old publications and expired reports deleted."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions import decode
from earshot.operators.calendar import day_of
from earshot.plans.reports import AS_OF, TTL_SECONDS, fresh_reports, stored_reports
from earshot.plans.serving import LEVEL_COLUMNS, LISTENERS
from earshot.schemas import ARTIST, MS, TOTAL, TRACK, USER
from earshot.session import run_dir, staged
from earshot.sources.store import VersionedStore
from earshot.sources.tables import read_messages

FIRST_DAY = dt.date(2024, 7, 1)
PUBLICATIONS = 31
KEEP = 7
REPORTS = "reports"


def running_totals(plays: DataFrame, keys: list[str]) -> DataFrame:
    """Totals per ``keys`` up to each publication that changed them, from the time ``added`` by plays or finer totals.

    A row holds from its ``publication`` on, up to the one before ``until``
    (NULL: for good). So the rows of any publication are found by a filter.
    """
    added = plays.groupBy("publication", *keys).agg(F.sum("added").alias("added"))
    so_far = Window.partitionBy(*keys).orderBy("publication")
    return added.select(
        *keys,
        F.sum("added").over(so_far).alias(TOTAL),
        "added",
        "publication",
        F.lead("publication").over(so_far).alias("until"),
    )


def publish_daily(
    spark: SparkSession, messages: DataFrame, store: VersionedStore, first_day: dt.date, publications: int
) -> None:
    """Publish the totals over all messages that had arrived by the end of each day, one version a day.

    The messages are decoded once and summed up once for all publications, the
    coarser totals from the finer ones, so that no publication shuffles the
    totals again. The sums are stored by the publication that they begin with,
    and a publication does not read those that begin later. Messages without a
    time of arrival are in none. Versions already in the store are not
    published again.
    """
    first = max(1, store.next_version(spark))
    if first > publications:
        return
    end = dt.datetime.combine(first_day + dt.timedelta(days=publications), dt.time(), dt.timezone.utc)
    arrived = decode.decoded_with(messages.where(F.col("broker_time") < F.lit(end)), ["broker_time"])
    number = F.greatest(F.datediff(day_of(F.col("broker_time")), F.lit(first_day)) + 1, F.lit(1))
    finer = arrived.select(number.alias("publication"), USER, TRACK, ARTIST, F.col(MS).alias("added"))
    running = {}
    for name, columns in LEVEL_COLUMNS.items():
        totals = running_totals(finer, [key for key in columns if key != TOTAL])
        finer = running[name] = staged(totals, f"running-{name}", by="publication")
    for publication in range(first, publications + 1):
        current = (F.col("publication") <= publication) & (F.col("until").isNull() | (F.col("until") > publication))
        tables = {name: rows.where(current).select(*LEVEL_COLUMNS[name]) for name, rows in running.items()}
        store.publish(spark, tables, version=publication)


def expire_reports(spark: SparkSession, root: str, store: VersionedStore, as_of: dt.datetime, ttl: int) -> None:
    """Leave only reports in the store that are still fresh at ``as_of``; an empty store is filled first."""
    if store.commit(spark) is None:
        store.publish(spark, {REPORTS: stored_reports(spark, root)})
        store.publish(spark, {REPORTS: fresh_reports(spark, root, as_of, ttl)})


def store_retention_job(
    spark: SparkSession,
    root: str,
    keep: int = KEEP,
    as_of: dt.datetime = AS_OF,
    ttl: int = TTL_SECONDS,
    state: str | None = None,
) -> DataFrame:
    """Listener totals of the publications that remain when only the newest ``keep`` are kept.

    A run on an existing ``state`` goes on where the last one stopped. It
    deletes only what it published itself.
    """
    state = state or run_dir(spark, "store_retention_job")
    store = VersionedStore(f"{state}/serving", keep)
    publish_daily(spark, read_messages(spark, root), store, FIRST_DAY, PUBLICATIONS)
    expire_reports(spark, root, VersionedStore(f"{state}/reports", keep=1), as_of, ttl)
    kept = [
        store.read(spark, LISTENERS, commit=commit).select(F.lit(commit.version).alias("publication"), USER, TOTAL)
        for commit in store.commits(spark)[-keep:]
    ]
    return reduce(DataFrame.unionByName, kept)
