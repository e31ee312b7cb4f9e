"""Shared storage: one address form for Spark and Arrow, and intermediate tables of a job run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.session import scratch_dir


def arrow_filesystem(root: str):
    """The Arrow file system of a qualified address, and the path within it.

    Hadoop writes local addresses as ``file:/x`` or ``file:///x``; Arrow takes only the latter, so
    local ones are opened by path.  An address without a scheme is a local path."""
    import pyarrow.fs as pafs

    if root.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + root[len("file:") :].lstrip("/")
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run wrote itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


class Scratch:
    """Intermediate tables of one job run, stored as Parquet in a new folder of the shared storage.

    A stored table cuts lineage and survives lost executors.  Used as a context manager it deletes,
    at the end, the tables that it stored itself, except those stored with ``keep=True`` because the
    job's result reads them."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_dir(spark, name)
        self._mine: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc) -> None:
        for path in self._mine:
            delete(self.spark, path)
        self._mine = []

    def store(self, df: DataFrame, table: str, keep: bool = False) -> DataFrame:
        """Write ``df`` once and return the stored copy."""
        path = f"{self.root}/{table}"
        df.write.parquet(path)
        if not keep:
            self._mine.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, table: str) -> None:
        """Delete a table stored by this run before the run ends."""
        path = f"{self.root}/{table}"
        if path in self._mine:
            self._mine.remove(path)
            delete(self.spark, path)
