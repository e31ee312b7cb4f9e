"""Readers for the stored record tables.

``avail_records`` and ``station_records`` hold one row per feed record as
loaded (envelope time as text, the landed file, load time and array
position); ``landed_files`` holds one row per loaded JSON document.  Reads
are lazy Parquet scans, so filters and column pruning reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVAIL_RECORDS = "avail_records"
STATION_RECORDS = "station_records"
LANDED_FILES = "landed_files"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def avail_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, AVAIL_RECORDS)


def station_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STATION_RECORDS)


def landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LANDED_FILES)
