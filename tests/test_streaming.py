"""Streams give the batch answer after stops, restarts and late files."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.sources.tables import avail_records, landed_files, station_records
from stationflow.streaming.raw_ingest import RawIngest
from tests.compare import assert_same_rows
from tests.conftest import table_set


def _deliver(df, folder, lo=None, hi=None):
    day = F.to_date("loaded_at")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (day >= F.lit(lo))
    if hi is not None:
        cond = cond & (day < F.lit(hi))
    df.where(cond).repartition(day).write.mode("append").parquet(folder)


def _cut(df):
    days = sorted(r.d for r in df.select(F.to_date("loaded_at").alias("d")).distinct().collect())
    return days[len(days) // 2]


def test_raw_ingest_survives_restart_without_loss_or_repeat(spark, scratch):
    folder = table_set("sf0.001")
    docs = landed_files(spark, folder)
    cut = _cut(docs)
    log = f"{scratch}/log"
    _deliver(docs, log, hi=cut)
    RawIngest(spark, log, f"{scratch}/raw", f"{scratch}/ckpt").run()
    RawIngest(spark, log, f"{scratch}/raw", f"{scratch}/ckpt").run()
    _deliver(docs, log, lo=cut)
    ingest = RawIngest(spark, log, f"{scratch}/raw", f"{scratch}/ckpt", max_files_per_trigger=2)
    ingest.run()
    assert_same_rows(ingest.summary().toPandas(), jobs.raw_load(spark, folder).toPandas())


class _Pages:
    """A made-up feed of ``n`` availability records."""

    def __init__(self, n):
        self.n = n

    def __call__(self, feed, offset, limit):
        return {"total_count": self.n, "results": [{"stationcode": f"{i:03d}", "numbikesavailable": i} for i in range(offset, min(self.n, offset + limit))]}
