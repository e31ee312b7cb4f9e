"""Parquet tables on shared storage: overwrite, append, and versioned stores.

Jobs that keep state between runs (merged dimensions, incrementally
maintained marts) store it as numbered versions: each run reads the latest
complete version and writes the next one beside it, so a failed run leaves
the previous version intact and lineage is cut at every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.session import qualified
from stationflow.sinks.storage import arrow_filesystem, delete


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``; with ``partition_by`` only the partitions written are replaced."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str, values: list) -> None:
    """Replace the partitions of the table at ``path`` whose ``column`` is in ``values``, a short list.

    ``df`` holds all their new rows and should be a stored table, since it is read twice.  A partition
    that has none left is kept as an empty one."""
    overwrite(df, path, partition_by=[column])
    filled = {row[0] for row in df.select(column).distinct().collect()}
    for value in set(values) - filled:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={folder}")


def exists(spark: SparkSession, path: str) -> bool:
    import pyarrow.fs as pafs

    fs, base = arrow_filesystem(qualified(spark, path))
    return fs.get_file_info(base).type != pafs.FileType.NotFound


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return the stored copy (cuts lineage, survives executor loss)."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _latest_version(root: str) -> int:
    """The highest ``v<n>`` folder under ``root`` whose write completed (has ``_SUCCESS``)."""
    import pyarrow.fs as pafs

    fs, base = arrow_filesystem(root)
    found = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    best = 0
    for info in found:
        name = info.base_name
        if info.type == pafs.FileType.Directory and name.startswith("v") and name[1:].isdigit():
            if fs.get_file_info(f"{info.path}/_SUCCESS").type == pafs.FileType.File:
                best = max(best, int(name[1:]))
    return best


class VersionedTable:
    """A table stored as ``<root>/v<n>`` folders; the highest complete version is current.

    The current version is discovered from storage, so a restarted job picks up
    where the last completed write left off.  Of the versions that one object
    writes, only the last two stay."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualified(spark, root)
        self.version = _latest_version(self.root)
        self._mine: list[int] = []

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def current(self) -> DataFrame | None:
        return self.spark.read.parquet(self.path(self.version)) if self.version else None

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it as stored."""
        nxt = self.version + 1
        df.write.mode("overwrite").parquet(self.path(nxt))
        self.version = nxt
        self._mine.append(nxt)
        if len(self._mine) > 2:
            delete(self.spark, self.path(self._mine.pop(0)))
        return self.current()
