"""Versioned snapshots of the current table on plain Parquet storage.

Each merge writes a new snapshot into its own directory
(``<root>/v000001``, ``v000002``, ...). A snapshot counts only once Spark's job
commit has written its ``_SUCCESS`` marker, so readers never see a partial
write and the previous snapshot stays readable until the next one is complete.
Any Hadoop-compatible file system works; listing goes through Hadoop's
``FileSystem`` API.

A series of small merges need not rewrite the table each time: a snapshot may hold just
the rows that one merge brought (``v000003-since-000001``). Reading it ranks them, and those
of the snapshots before it, against the complete table that it names.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcurator.operators.dedup import latest_per_key
from feedcurator.operators.history import merge_current
from feedcurator.spec import FEED_SCHEMA, PARTY_FEED, FeedSpec

_VERSION = re.compile(r"^v(\d{6,})(?:-since-(\d{6,}))?$")
_UNIQUE = "_ONE_ROW_PER_KEY"


def hadoop_fs(spark: SparkSession, path: str):
    """(FileSystem, Path) for ``path`` via the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly under ``path``; empty when absent."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, p = hadoop_fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def exact_text(column: str) -> str:
    """Name of the data column that keeps a partition column's text as it is.

    A partition folder cannot tell an empty text from null.
    """
    return f"{column}_text"


class SnapshotStore:
    """Append-only sequence of table snapshots under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType = FEED_SCHEMA,
        partition_by: tuple[str, ...] = ("country",),
        spec: FeedSpec = PARTY_FEED,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.spec = spec

    def _folders(self) -> dict[int, str]:
        """Folder name of every snapshot version present, complete or not, ascending."""
        names = [name for name, is_dir in list_children(self.spark, self.root) if is_dir and _VERSION.match(name)]
        return dict(sorted((int(_VERSION.match(name)[1]), name) for name in names))

    def versions(self) -> list[int]:
        """Every snapshot version present, complete or not, ascending."""
        return list(self._folders())

    def path_of(self, version: int) -> str:
        return f"{self.root}/{self._folders().get(version, f'v{version:06d}')}"

    def is_committed(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.path_of(version)}/_SUCCESS")

    def latest_committed(self) -> str | None:
        """Path of the newest complete snapshot, or None before the first commit."""
        for v in reversed(self.versions()):
            if self.is_committed(v):
                return self.path_of(v)
        return None

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self, path: str) -> DataFrame:
        """Read the table as of one snapshot, with its schema; failures propagate."""
        complete, changes = self._parts(path)
        if changes:
            return merge_current(self.read(complete), self.spark.read.schema(self.schema).parquet(*changes), self.spec)
        stored = T.StructType([*self.schema.fields, *(T.StructField(exact_text(c), T.StringType()) for c in self._texts())])
        df = self.spark.read.schema(stored).parquet(path)
        texts = {c: F.coalesce(exact_text(c), c).alias(c) for c in self._texts()}
        return df.select(*[texts.get(f.name, F.col(f.name)) for f in self.schema.fields])

    def _parts(self, path: str) -> tuple[str, list[str]]:
        """The complete snapshot that ``path`` builds on, or is, and the later ones to rank against it."""
        found = _VERSION.match(path.rstrip("/").rsplit("/", 1)[-1])
        if not found or not found[2]:
            return path, []
        folders = self._folders()
        later = [f"{self.root}/{name}" for v, name in folders.items() if v <= int(found[1]) and _VERSION.match(name)[2] == found[2]]
        changes = [change for change in later if path_exists(self.spark, f"{change}/_SUCCESS")]
        return f"{self.root}/{folders[int(found[2])]}", changes

    def _texts(self) -> list[str]:
        """Partition columns that hold text."""
        return [c for c in self.partition_by if isinstance(self.schema[c].dataType, T.StringType)]

    def read_latest(self) -> DataFrame:
        """The newest complete snapshot, or an empty typed table when none exists.

        Only a missing snapshot means empty: a snapshot that exists but cannot be
        read raises, so a broken store never silently replaces history.
        """
        path = self.latest_committed()
        return self.empty() if path is None else self.read(path)

    def commit(self, df: DataFrame, rows_per_file: int | None = None, rebalance: bool = True) -> str:
        """Write ``df`` as the next snapshot and return its path once complete.

        With ``rebalance`` (the default), rows are rebalanced on the partition
        columns first: one writer per partition value unless adaptive execution
        splits a large one, instead of every task writing a file into every value.
        Pass False when ``df`` is already laid out (see :meth:`commit_merge`).
        """
        existing = self.versions()
        path = self.path_of((existing[-1] if existing else 0) + 1)
        rows = df.select(*[f.name for f in self.schema.fields])
        if self.partition_by and rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.withColumns({exact_text(c): F.col(c) for c in self._texts()}).write.mode("errorifexists")
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        return path

    def commit_merge(self, untouched: DataFrame, merged: DataFrame, rows_per_file: int | None = None) -> str:
        """Commit a merge given as rows kept as they were plus re-ranked rows.

        Rows kept from the previous snapshot are read from files that each hold
        one partition value, so they are written back without a shuffle; only
        the re-ranked rows are rebalanced on the partition columns.
        """
        cols = [f.name for f in self.schema.fields]
        moved = merged.select(*cols)
        if self.partition_by:
            moved = moved.hint("rebalance", *self.partition_by)
        return self.commit(untouched.select(*cols).unionByName(moved), rows_per_file, rebalance=False)

    def merge(self, rows: DataFrame) -> str:
        """Merge ``rows`` into the newest snapshot and return the new one's path once complete.

        Only the newest of the rows per key are written, until such rows have grown to the
        size of the last complete table; then the next one is. So a series of merges writes in
        proportion to its rows, however many merges they come in.
        """
        complete, changes = self._parts(self.latest_committed())
        if sum(stored_bytes(self.spark, path) for path in changes) > stored_bytes(self.spark, complete):
            return self.commit(merge_current(self.read_latest(), rows, self.spec))
        since = _VERSION.match(complete.rsplit("/", 1)[-1])[1]
        path = f"{self.root}/v{self.versions()[-1] + 1:06d}-since-{since}"
        newest = latest_per_key(rows, self.spec).select(*[f.name for f in self.schema.fields])
        newest.write.mode("errorifexists").parquet(path)
        return path

    def mark_unique(self, path: str) -> None:
        """Record that a committed snapshot holds one row per key."""
        fs, p = hadoop_fs(self.spark, f"{path}/{_UNIQUE}")
        fs.create(p, True).close()

    def is_unique(self, path: str) -> bool:
        """Whether a snapshot is known to hold one row per key."""
        return path_exists(self.spark, f"{path}/{_UNIQUE}")

    def tag(self, path: str, text: str) -> None:
        """Record ``text`` in a ``_TAG`` file inside a committed snapshot.

        Written through the file system API after the snapshot is complete, so a
        tag is only ever found on a whole snapshot.
        """
        fs, p = hadoop_fs(self.spark, f"{path}/_TAG")
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def tags(self) -> dict[str, str]:
        """Tag text of every committed snapshot that has one, by snapshot path."""
        jvm = self.spark.sparkContext._jvm
        out = {}
        for v in self.versions():
            path = self.path_of(v)
            if not self.is_committed(v) or not path_exists(self.spark, f"{path}/_TAG"):
                continue
            fs, p = hadoop_fs(self.spark, f"{path}/_TAG")
            stream = fs.open(p)
            try:
                data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            out[path] = str(data)
        return out


# Reference SQL over the stored tables, used by the tests: a snapshot round trip changes no row.
SNAPSHOT_WRITE_SQL = "SELECT * FROM party_curated"
