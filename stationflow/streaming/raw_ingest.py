"""Stream newly landed documents into the raw tables.

Two sources are supported: the landing zone itself (``documents``: every new
JSON file under the landing folder, read whole, with its path below the
folder as ``source_file`` and its modification time as the load time), or a
load log (``log``: Parquet rows ``source_file, loaded_at, body`` appended as
files are loaded).  Each micro-batch is split by path prefix and appended to
``raw_availability`` and ``raw_stations`` keyed by batch id, so a restart
resumes from the checkpoint without losing or repeating a file, and a file
that arrived twice stays twice.  The file source takes each path once: a
document rewritten in place (the daily station file) must be loaded before
it is overwritten, or be landed under a new name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.sources import raw
from stationflow.streaming.common import append_batch, file_stream, read_received, run_until_caught_up

LOAD_LOG_SCHEMA = "source_file string, loaded_at timestamp, body string"
RAW_SCHEMA = "data variant, source_file string, ingested_at timestamp"


def landing_zone_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New JSON documents under a landing folder as ``source_file, loaded_at, body``."""
    local_root = (root.split("://", 1)[-1] if "://" in root else root).rstrip("/") + "/"
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    docs = reader.load(root)
    return docs.select(
        F.substring_index(F.col("_metadata.file_path"), local_root, -1).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("value").alias("body"),
    )


class RawIngest:
    """A restartable ingest of a load log into raw tables under ``raw_root``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        raw_root: str,
        checkpoint: str,
        max_files_per_trigger: int | None = None,
        source_format: str = "log",
    ):
        if source_format not in ("log", "documents"):
            raise ValueError("source_format is 'log' or 'documents'")
        self.spark = spark
        self.source = source.rstrip("/")
        self.raw_root = raw_root.rstrip("/")
        self.checkpoint = checkpoint
        self.max_files = max_files_per_trigger
        self.source_format = source_format

    def table_path(self, feed: str) -> str:
        return f"{self.raw_root}/{raw.RAW_TABLES[feed]}"

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for feed in raw.RAW_TABLES:
            append_batch(raw.raw_rows(batch, feed), batch_id, self.table_path(feed))
        batch.unpersist()

    def _stream(self) -> DataFrame:
        if self.source_format == "log":
            return file_stream(self.spark, self.source, LOAD_LOG_SCHEMA, self.max_files)
        return landing_zone_stream(self.spark, self.source, self.max_files)

    def run(self) -> None:
        """Ingest every file available now, then stop."""
        run_until_caught_up(self._stream(), self._process, self.checkpoint, "raw_ingest")

    def summary(self) -> DataFrame:
        """One row per raw row received so far, as the batch raw load reports it."""
        parts = [raw.raw_summary(read_received(self.spark, self.table_path(f), RAW_SCHEMA), f) for f in raw.RAW_TABLES]
        return parts[0].unionByName(parts[1]).where(F.col("source_file").isNotNull())
