"""Session settings and the shared work folder.

Jobs that keep state (serving tables, quarantine, stream checkpoints, stored
reports) put it under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting. Nothing is ever written to a machine-local
temporary folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings earshot is tuned for. Stateful streams fix the number of shuffle
# partitions at their first start, so it must be chosen before then.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Commit a changelog per micro-batch instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "earshot",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session with earshot's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder that holds earshot's state: ``<checkpoint dir>/earshot``.

    On a cluster the checkpoint setting is required. In local mode, when it is
    unset, a fresh temporary folder is created once and recorded on the
    session's context so later calls reuse it.
    """
    base = spark.conf.get(CHECKPOINT_SETTING, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} must name a shared folder on a cluster"
            )
        base = tempfile.mkdtemp(prefix="earshot-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/") + "/earshot"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` (used when no durable state is given)."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back.

    Several branches of a plan can then share the result without computing it
    again. It survives a lost executor, and the planner knows its true size, so
    it broadcasts only what is small. Rows are stored apart by the column
    ``by``, if named, so that a filter on it opens only the files it needs.
    """
    path = run_dir(df.sparkSession, name)
    if by:
        df.hint("rebalance", by).write.partitionBy(by).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
