"""Versioned Parquet store: full refreshes that a stop can never leave half done.

Every run writes its tables under a fresh run folder; nothing is visible until the run
writes one commit marker naming the tables it published.  Readers resolve each table
through the newest marker that names it, so a stopped run leaves the previously
published tables readable, and a restarted run publishes every table exactly once.
Commits are numbered, and each number is taken once, so a writer that built on stored tables
learns whether another one was faster.  No table is ever deleted: earlier runs stay on disk until an operator removes them.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    t = time.time()
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(t)) + f"{int((t % 1) * 1e6):06d}-{uuid.uuid4().hex[:8]}"


class CommitConflict(RuntimeError):
    """Another writer published a table since it was read."""


def _marker(number: int) -> str:
    return f"v{number:012d}"


def _claim(fs, draft, marker) -> bool:
    """Give a finished marker its numbered name, unless another writer has taken the number.

    Renaming never replaces a file on distributed file systems, but does on a local disk.  A
    hard link fails there in its place.
    """
    if fs.getUri().getScheme() == "file":
        try:
            os.link(draft.toUri().getPath(), marker.toUri().getPath())
        except FileExistsError:
            return False
        return True
    return not fs.exists(marker) and fs.rename(draft, marker)


class VersionedStore:
    """Tables under ``root``: ``<root>/<table>/run=<id>/`` plus ``<root>/_commits/<number>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def write(
        self, table: str, df: DataFrame, run_id: str, partition_by: Sequence[str] = ()
    ) -> str:
        """Write one table of a run; invisible to readers until the run commits.

        A restarted run uses a new run id, so it never writes into a stopped run's folder.
        """
        path = self.path(table, run_id)
        # Texts take about half the space that the default codec leaves them.
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def version(self) -> int:
        """The number of the newest commit; 0 before the first."""
        numbered = [n for n in self._commit_names() if n.startswith("v")]
        return int(numbered[-1][1:]) if numbered else 0

    def commit(
        self, run_id: str, tables: Iterable[str], info: dict | None = None, parts: dict[str, str] | None = None,
        seen: int | None = None,
    ) -> None:
        """Publish a run's tables at once by creating the next commit marker.

        ``parts`` names, per table, the sub-folder of its run folder that holds the
        published rows (for tables written together with their held-back rows).  A run that
        builds on stored tables passes the ``version()`` it read them at as ``seen``; if one
        of its tables was published since, nothing changes and ``CommitConflict`` is raised.
        """
        fs, _ = _fs(self.spark, self.root)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        tables = list(tables)
        body = json.dumps({"run_id": run_id, "tables": tables, "info": info or {}, "parts": parts or {}})
        draft = path(f"{self.root}/_commits/.{run_id}-{uuid.uuid4().hex[:8]}.tmp")
        out = fs.create(draft, False)
        out.write(bytearray(body.encode("utf-8")))
        out.close()
        try:
            while True:
                last = self.version()
                for number in range(last if seen is None else seen, last):
                    if set(self._load(_marker(number + 1))["tables"]) & set(tables):
                        raise CommitConflict(f"{tables} changed under {self.root} while run {run_id} was at work")
                if _claim(fs, draft, path(f"{self.root}/_commits/{_marker(last + 1)}")):
                    return
        finally:
            if fs.exists(draft):
                fs.delete(draft, False)

    def update(self, attempt: Callable[[int], T]) -> T:
        """Call ``attempt`` with the current version, again whenever its commit meets another writer's."""
        while True:
            try:
                return attempt(self.version())
            except CommitConflict:
                continue

    def _commit_names(self) -> list[str]:
        """Names of the commit markers, oldest first (markers are not opened)."""
        fs, _ = _fs(self.spark, self.root)
        jvm = self.spark.sparkContext._jvm
        d = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        if not fs.exists(d):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(d)]
        return sorted(n for n in names if not n.startswith("."))

    def _load(self, name: str) -> dict:
        fs, _ = _fs(self.spark, self.root)
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/{name}"))
        try:
            data = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()
        return json.loads(data.decode("utf-8"))

    def commits(self) -> list[dict]:
        """Committed runs, oldest first."""
        return [self._load(n) for n in self._commit_names()]

    def latest_commit(self) -> dict | None:
        names = self._commit_names()
        return self._load(names[-1]) if names else None

    def current_commit(self, table: str) -> dict | None:
        """The newest commit that published ``table``; markers are opened newest first."""
        for name in reversed(self._commit_names()):
            c = self._load(name)
            if table in c["tables"]:
                return c
        return None

    def current_run(self, table: str) -> str | None:
        c = self.current_commit(table)
        return c["run_id"] if c else None

    def current_path(self, table: str) -> str:
        c = self.current_commit(table)
        if c is None:
            raise FileNotFoundError(f"no published version of {table!r} under {self.root}")
        base = self.path(table, c["run_id"])
        part = c.get("parts", {}).get(table)
        return f"{base}/{part}" if part else base

    def read(self, table: str, schema=None) -> DataFrame:
        """The published version of ``table``; an empty frame of ``schema`` if it has no rows."""
        path = self.current_path(table)
        if schema is not None:
            if not self.path_exists(path):
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.read.parquet(path)

    def read_all(self, table: str, schema) -> DataFrame:
        """The rows of all published runs of a table that every run adds to."""
        paths = [self.path(table, c["run_id"]) for c in self.commits() if table in c["tables"]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def path_exists(self, path: str) -> bool:
        fs, p = _fs(self.spark, path)
        return bool(fs.exists(p))

    def exists(self, table: str) -> bool:
        return self.current_run(table) is not None


def refresh_layer(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target: str,
    order: Sequence[str],
    partition_by: dict[str, Sequence[str]] | None = None,
    info: dict | None = None,
    seen: int | None = None,
) -> str:
    """Full refresh of a set of tables: write each in ``order`` (parents first) to a new
    run under ``target`` and publish them together with one commit.

    Tables of ``target`` outside ``tables`` are untouched; an empty frame creates an
    empty table with its columns.  Returns the run id.
    """
    store = VersionedStore(spark, target)
    run_id = new_run_id()
    for name in order:
        store.write(name, tables[name], run_id, (partition_by or {}).get(name, ()))
    store.commit(run_id, list(order), info, seen=seen)
    return run_id
