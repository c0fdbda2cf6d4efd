"""A versioned table store: consistent publication, and retention of what a job published.

Every publication writes its tables under a new version folder (and a fresh
attempt id), then commits them with one marker file. Readers take the newest
committed version, so they always see all tables of one publication and never
a half-written one. A retried publication of the same version (a re-run
micro-batch) writes a new attempt and commits it; the newest commit of a
version wins.

Marker files are named by version, time and label, so the newest commit is
found by listing names, and only its own marker is read.

A table may also be kept as parts: each increment adds a part under a label,
and readers merge the parts. An increment is applied once, however often it is
added.

``prune`` deletes old versions, but only those that this object published
itself. What earlier runs left is reported, not touched.

Layout under ``root``::

    data/v=<version>/a=<attempt>/<table>/   Parquet, one folder per table
    _commits/<version>-<time>-<attempt>-<label>.json
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Parts that a table may consist of before they are merged into one.
MOST_PARTS = 32


@dataclass(frozen=True)
class Commit:
    """One committed publication."""

    version: int
    attempt: str
    tables: list[str]
    parts: dict[str, list[str]]


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it takes it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _mark(label: str | None) -> str:
    return hashlib.sha256(label.encode()).hexdigest()[:32] if label is not None else ""


class VersionedStore:
    """Tables published together under increasing versions.

    With ``keep``, each publication is followed by ``prune(keep)``.
    """

    def __init__(self, root: str, keep: int | None = None):
        self.root = root.rstrip("/")
        self.keep = keep
        self._published: dict[str, str] = {}  # marker name to data folder, of this object's publications

    def _folder(self, version: int, attempt: str) -> str:
        return f"{self.root}/data/v={version}/a={attempt}"

    def table_path(self, version: int, attempt: str, name: str) -> str:
        """Folder of table ``name`` in one attempt at publishing ``version``."""
        return f"{self._folder(version, attempt)}/{name}"

    def _markers(self, spark: SparkSession) -> list[str]:
        """Names of all commit markers, the newest last."""
        files, folder = _file_system(spark, f"{self.root}/_commits")
        if not files.exists(folder):
            return []
        names = (status.getPath().getName() for status in files.listStatus(folder))
        return sorted(name for name in names if name.endswith(".json") and name[0].isdigit())

    def _read_marker(self, spark: SparkSession, name: str) -> Commit:
        files, path = _file_system(spark, f"{self.root}/_commits/{name}")
        stream = files.open(path)
        try:
            return Commit(**json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def _write_marker(self, spark: SparkSession, commit: Commit, label: str | None) -> str:
        """Write a marker under a temporary name first, so that no reader sees half of it."""
        name = f"{commit.version:019d}-{time.time_ns() // 1000:017d}-{commit.attempt}-{_mark(label)}.json"
        files, path = _file_system(spark, f"{self.root}/_commits/{name}")
        _, written = _file_system(spark, f"{self.root}/_commits/_{name}")
        stream = files.create(written, False)
        stream.write(json.dumps(vars(commit)).encode())
        stream.close()
        if not files.rename(written, path):
            raise OSError(f"cannot commit {path}")
        return name

    def commit(self, spark: SparkSession) -> Commit | None:
        """The newest commit, or None before the first."""
        markers = self._markers(spark)
        return self._read_marker(spark, markers[-1]) if markers else None

    def commits(self, spark: SparkSession) -> list[Commit]:
        """The newest commit of every version that is still stored, oldest first."""
        newest = {name.split("-")[0]: name for name in self._markers(spark)}
        return [self._read_marker(spark, name) for name in newest.values()]

    def has_label(self, spark: SparkSession, label: str) -> bool:
        """Whether any committed publication carries ``label``."""
        return any(name.endswith(f"-{_mark(label)}.json") for name in self._markers(spark))

    def latest(self, spark: SparkSession) -> tuple[int, str, list[str]] | None:
        """(version, attempt, tables) of the newest commit, or None if none."""
        c = self.commit(spark)
        return None if c is None else (c.version, c.attempt, c.tables)

    def next_version(self, spark: SparkSession) -> int:
        latest = self.latest(spark)
        return 0 if latest is None else latest[0] + 1

    @staticmethod
    def new_attempt() -> str:
        return uuid.uuid4().hex

    def publish(
        self,
        spark: SparkSession,
        tables,
        version: int | None = None,
        attempt: str | None = None,
        parts: dict[str, list[str]] | None = None,
        label: str | None = None,
    ) -> int:
        """Write all tables, then commit them as one version.

        ``tables`` maps names to DataFrames, or to functions that take a reader
        of the tables already written in this publication and return a
        DataFrame. That lets a coarse table be derived from the written finer
        one instead of recomputing it from the raw input. ``parts`` names
        tables already written as part folders (for this ``attempt`` or kept
        from earlier versions) that the commit should include by reference.
        ``label`` is recorded in the commit marker, so whatever it names is
        committed together with the tables. Write errors propagate and leave
        the previous version in place.
        """
        if version is None:
            version = self.next_version(spark)
        attempt = attempt or self.new_attempt()
        parts = dict(parts or {})

        def written(name: str) -> DataFrame:
            return spark.read.parquet(self.table_path(version, attempt, name))

        for name, table in dict(tables).items():
            df = table(written) if callable(table) else table
            df.write.mode("errorifexists").parquet(self.table_path(version, attempt, name))
        names = list(dict(tables)) + [name for name in parts if name not in dict(tables)]
        marker = self._write_marker(spark, Commit(version, attempt, names, parts), label)
        self._published[marker] = self._folder(version, attempt)
        if self.keep is not None:
            self.prune(spark, self.keep)
        return version

    def add_part(
        self,
        spark: SparkSession,
        name: str,
        part: DataFrame,
        label: str,
        merge: Callable[[DataFrame], DataFrame],
        most_parts: int = MOST_PARTS,
    ) -> bool:
        """Add rows to a table that is kept as parts; False if ``label`` was added before.

        Only the new part is written, however large the table is. Once there
        are ``most_parts`` parts, the next call writes ``merge`` of them all and
        of the new rows as a single one. The label is committed together with
        the part, so an increment is either stored and known or neither.
        """
        if self.has_label(spark, label):
            return False
        latest = self.commit(spark)
        version, parts = (0, []) if latest is None else (latest.version + 1, latest.parts.get(name, []))
        attempt = self.new_attempt()
        path = self.table_path(version, attempt, name)
        if len(parts) >= most_parts:
            part, parts = merge(spark.read.parquet(*parts).unionByName(part)), []
        part.write.parquet(path)
        self.publish(spark, {}, version=version, attempt=attempt, parts={name: [*parts, path]}, label=label)
        return True

    def prune(self, spark: SparkSession, keep: int) -> list[int]:
        """Delete all but the newest ``keep`` versions; returns older ones that other runs published.

        Folders that a kept version still refers to stay, and so do markers
        with a label, which record what was applied.
        """
        markers = self._markers(spark)
        kept = set(sorted({name.split("-")[0] for name in markers})[-keep:])
        old = [name for name in markers if name.split("-")[0] not in kept]
        own = [name for name in old if name in self._published]
        if own:
            commits = [self._read_marker(spark, name) for name in markers if name.split("-")[0] in kept]
            used = [path for commit in commits for paths in commit.parts.values() for path in paths]
            for name in own:
                folder = self._published[name]
                if any(path.startswith(f"{folder}/") for path in used):
                    continue
                if name.endswith("-.json"):
                    files, marker = _file_system(spark, f"{self.root}/_commits/{name}")
                    files.delete(marker, False)
                files, path = _file_system(spark, folder)
                files.delete(path, True)
                del self._published[name]
        return sorted({int(name.split("-")[0]) for name in old if name not in own and name.endswith("-.json")})

    def read(
        self,
        spark: SparkSession,
        name: str,
        schema: T.StructType | None = None,
        commit: Commit | None = None,
    ) -> DataFrame | None:
        """A table of the newest committed version, or None before any commit.

        To read several tables of one publication, look up ``commit`` once and
        pass it to each read: a newer publication may land in between.
        """
        c = commit or self.commit(spark)
        if c is None or name not in c.tables:
            return None
        reader = spark.read if schema is None else spark.read.schema(schema)
        if name in c.parts:
            return reader.parquet(*c.parts[name]) if c.parts[name] else None
        return reader.parquet(self.table_path(c.version, c.attempt, name))


def stage_path(root: str, name: str) -> str:
    """A fresh folder for one write of an intermediate table."""
    return f"{root.rstrip('/')}/stage/{name}/{uuid.uuid4().hex}"
