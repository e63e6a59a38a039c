"""Publishing results: temp views for SQL users and versioned Parquet tables.

A table is a folder of versions. Each write goes to a new version folder;
Spark's output committer writes ``_SUCCESS`` only after every task has
committed, and readers take the newest version that has it. A job stopped
mid-write therefore leaves the previous version current: each table is
wholly old or wholly new. Older versions stay in place for audit and
time travel; removing them is a retention decision left to the operator.

File-system calls go through Hadoop's FileSystem API, so the same code
works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.session import STORED_COMPRESSION

_VERSION_PREFIX = "v="


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL users of the session under ``name``."""
    df.createOrReplaceTempView(name)
    return df


class _FS:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._io = jvm.org.apache.commons.io.IOUtils
        self.fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def write_text(self, p: str, text: str, overwrite: bool = False) -> bool:
        """Create ``p`` holding ``text``; False if it exists and ``overwrite`` is off."""
        try:
            out = self.fs.create(self.path(p), overwrite)
        except Exception:
            return False
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            return str(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of ``name``, oldest first."""
        base = self.location(name)
        names = sorted(v for v in self._fs.children(base) if v.startswith(_VERSION_PREFIX))
        return [v for v in names if self._fs.exists(f"{base}/{v}/_SUCCESS")]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def current_path(self, name: str) -> str:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return f"{self.location(name)}/{versions[-1]}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Replace table ``name`` with ``df``; returns the new version's path."""
        version = f"{_VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.location(name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path, compression=STORED_COMPRESSION)
        return path

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current_path(name))

    # append-only tables: one committed part per input batch
    def append_part(self, name: str, part: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as part ``part`` of the append-only table ``name``; rewriting a part adds a version."""
        return self.write(f"{name}/part={part}", df, partition_by)

    def part_keys(self, name: str) -> list[str]:
        """Keys of the committed parts of ``name``, in ascending order."""
        keys = []
        for child in sorted(self._fs.children(self.location(name))):
            if child.startswith("part=") and self.exists(f"{name}/{child}"):
                keys.append(child[len("part="):])
        return keys

    def read_parts(self, name: str, schema=None, keys: list[str] | None = None, partitioned: bool = False) -> DataFrame | None:
        """The union of the newest committed version of each part (all, or those in ``keys``); None when none.

        Parts that were written with ``partition_by`` need ``partitioned``; each row then also has its ``part`` and version ``v``.
        """
        wanted = self.part_keys(name) if keys is None else keys
        paths = [self.current_path(f"{name}/part={k}") for k in wanted]
        if not paths:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        if partitioned:
            reader = reader.option("basePath", self.location(name))
        return reader.parquet(*paths)

    # small markers used by restartable jobs to record progress
    def write_marker(self, name: str, key: str, text: str) -> bool:
        return self._fs.write_text(f"{self.location(name)}/_markers/{key}", text)

    def markers(self, name: str) -> dict[str, str]:
        base = f"{self.location(name)}/_markers"
        return {k: self._fs.read_text(f"{base}/{k}") for k in self._fs.children(base)}


def store_failures(store: TableStore, name: str, violations: DataFrame) -> DataFrame:
    """Replace the stored failing rows of a check with ``violations`` and return the stored rows."""
    store.write(name, violations)
    return store.read(name)
