"""Stored tables: overwrite, append, create-if-absent and rebuild on Parquet.

A `TableStore` maps table names to folders under one root on shared storage. Writing
a table and reading it back is also how long plans cut their lineage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when a keyed table would receive null or repeated keys."""


class TableStore:
    """Named Parquet tables under one root folder, kept from run to run.

    An overwritten table gets a new version beside the earlier ones and readers take the
    newest complete one, so a table can be rebuilt from its own rows, and a failed write
    leaves the table as it was. Appended tables are plain folders that only grow.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[int, str]]:
        names = folder_names(self.spark, self.path(name))
        return sorted((int(n.removeprefix("version-")), f"{self.path(name)}/{n}") for n in names if n.startswith("version-"))

    def names(self, folder: str) -> list[str]:
        """The tables within a folder of tables."""
        return folder_names(self.spark, self.path(folder))

    def location(self, name: str) -> str | None:
        """Folder of the newest complete version, or of the appended table; None without either."""
        versions = self._versions(name)
        for _, path in reversed(versions):
            if table_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return self.path(name) if not versions and table_exists(self.spark, self.path(name)) else None

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name) or self.path(name))

    def overwrite(self, name: str, df: DataFrame, state: str | None = None) -> DataFrame:
        """Replace the table with `df`, note the `state` of its inputs if given, and return the stored rows."""
        path = self.write(name, df)
        if state:
            fs, note = _fs(self.spark, f"{path}/_built-from-{state}")
            fs.create(note).close()
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write `df` as the newest version of the table and return its folder."""
        number = max([n for n, _ in self._versions(name)], default=0) + 1
        path = f"{self.path(name)}/version-{number:06d}"
        df.write.mode("error").partitionBy(*partition_by or []).parquet(path)
        return path

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Add `df` to the table (created on first use) and return the whole table."""
        return write_append(df, self.path(name), partition_by)

    def create_if_absent(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` only when the table does not exist yet; return the stored table."""
        return self.read(name) if self.location(name) else self.overwrite(name, df)

    def rebuilt(self, name: str, inputs: list[str], build: Callable[[], DataFrame], state: str | None = None) -> DataFrame:
        """Build and overwrite the table, noting which state of the input files or folders it comes from."""
        state = state or input_state(self.spark, inputs)
        return self.overwrite(name, build(), state)

    def refreshed(self, name: str, inputs: list[str], build: Callable[[], DataFrame], state: str | None = None) -> DataFrame:
        """The table, built anew unless the input files are as they were for the stored rows.

        A caller that has worked out the `input_state` already passes it as `state`.
        """
        stored, state = self.location(name), state or input_state(self.spark, inputs)
        if stored and table_exists(self.spark, f"{stored}/_built-from-{state}"):
            return self.spark.read.parquet(stored)
        return self.rebuilt(name, inputs, build, state)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The sorted names of what lies in a folder; none if there is no such folder."""
    fs, base = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(base)) if fs.exists(base) else []


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the path, size and time of every file in `paths`.

    If the file system tells no time for one of them, the digest covers the bytes of all
    files too, so that a correction of the same size is still noticed; that reads them once.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
             .select("path", "length", F.unix_millis("modificationTime").alias("time")))
    oldest, digest = files.agg(F.min("time"), _rows_digest("path", "length", "time")).first()
    if oldest == 0:
        lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(paths)
        digest = hashlib.sha256(f"{digest} {lines.agg(_rows_digest('value')).first()[0]}".encode()).hexdigest()
    return digest


def _rows_digest(*columns: str) -> Column:
    """An aggregate that tells sets of rows apart, in any order."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return F.sha2(F.concat_ws(" ", F.count(F.lit(1)), *sums), 256)


def _written_at(spark: SparkSession, path: str) -> int:
    """When a file last changed, in milliseconds (0 where the file system does not tell)."""
    fs, hadoop_path = _fs(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists (on any Hadoop file system)."""
    fs, hadoop_path = _fs(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def newest_complete(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    """The folder in `root` whose `marker` file was written last; None without any."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return None
    folders = [f"{root}/{status.getPath().getName()}" for status in fs.listStatus(base)]
    done = [folder for folder in folders if table_exists(spark, f"{folder}/{marker}")]
    return max(done, key=lambda folder: (_written_at(spark, f"{folder}/{marker}"), folder), default=None)


def write_append(df: DataFrame, location: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return df.sparkSession.read.parquet(location)


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that are null or occur more than once (a distributed check, no collect)."""
    null_key = F.lit(False)
    for key in keys:
        null_key = null_key | F.col(key).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .filter(null_key | (F.col("rows") > 1)))


def require_keys(df: DataFrame, keys: list[str], name: str) -> None:
    if key_violations(df, keys).limit(1).count():
        raise DuplicateKeyError(f"null or repeated key {keys} in the rows for {name}")


def upsert(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Replace rows of `current` whose key is in `updates`, add new keys, keep the rest.

    A left anti join plus a union: both sides shuffle once on the key, no row of
    `updates` is duplicated, and applying the same updates twice is a no-op.
    """
    kept = current.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*current.columns))
