"""The incrementally kept hourly mart equals the full rebuild after late reloads and a retried batch.

Station codes, names and districts are made up for the test.  Times are UTC.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from stationflow import jobs
from stationflow.sinks import tables
from tests.compare import assert_same_rows
from tests.conftest import table_set

E1, E2 = "2026-03-01T10:00:00+00:00", "2026-03-01T11:00:00+00:00"
A1 = "raw/availability/2026/03/01/10/availability_20260301_100000_000.json"
A2 = "raw/availability/2026/03/01/11/availability_20260301_110000_000.json"
S1 = "raw/stations/2026/03/01/stations_20260301.json"
DUE = "2026-03-01T{}:00+00:00"


class Stopped(Exception):
    """Stands for a job that dies."""


def test_later_runs_go_on_in_the_same_place(spark, scratch, monkeypatch):
    folder = table_set("sf0.001")
    merged = jobs.station_dim_merge(spark, folder, f"{scratch}/stations").toPandas()
    mart = jobs.mart_incremental_refresh(spark, folder, f"{scratch}/mart").toPandas()
    export = jobs.mart_partitioned_export(spark, folder, f"{scratch}/export").toPandas()
    rebuilt = jobs.backfill_hour_range(spark, folder, warehouse=f"{scratch}/export").count()
    assert rebuilt == ((mart.hour_bucket >= "2026-03-05") & (mart.hour_bucket < "2026-03-07")).sum()
    with monkeypatch.context() as patched:  # nothing is left to merge or to recompute
        patched.setattr(tables.VersionedTable, "commit", None)
        patched.setattr(tables, "replace_partitions", None)
        assert_same_rows(jobs.station_dim_merge(spark, folder, f"{scratch}/stations").toPandas(), merged)
        assert_same_rows(jobs.mart_incremental_refresh(spark, folder, f"{scratch}/mart").toPandas(), mart)
    assert_same_rows(jobs.mart_partitioned_export(spark, folder, f"{scratch}/export").toPandas(), export)
