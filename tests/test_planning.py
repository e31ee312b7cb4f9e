"""Planning reports on small cases worked out by hand.  All stations are made up.  Times are UTC."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.plans import marts, staging
from tests.builders import  ts
from tests.conftest import table_set


def run(hour: int) -> str:
    return f"2026-03-01T{hour:02d}:00:00+00:00"


def test_restated_hours(spark):
    folder = table_set("sf0.001")
    report = jobs.mart_restatement_report(spark, folder).toPandas()
    until = F.lit("2026-03-09").cast("timestamp")
    avail, stations = (jobs.avail_records(spark, folder), jobs.station_records(spark, folder))
    early_a, early_s = avail.where(F.col("loaded_at") < until), stations.where(F.col("loaded_at") < until)
    before = marts.mart_station_availability(staging.stg_availability(early_a), staging.stg_stations(early_s, early_a))
    after = jobs.mart_station_availability(spark, folder)
    sides = [{(r.station_id, r.hour_bucket): r for r in side.where(F.col("hour_bucket") < until).collect()} for side in (before, after)]
    expected = {}
    for key in sides[0].keys() | sides[1].keys():
        b, a = (side.get(key) for side in sides)
        if b is None or a is None or b != a:
            expected[key] = "added" if b is None else "removed" if a is None else "changed"
    assert {(r.station_id, r.hour_bucket.to_pydatetime()): r.change for r in report.itertuples()} == expected
    changed = report[report.change == "changed"]
    assert len(changed) and (changed.attributes_changed.astype(bool) | changed.measures_changed.astype(bool)).all()
    assert report[report.change != "changed"].attributes_changed.isna().all()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_moves_over_the_stored_tables(spark, name):
    moves = jobs.rebalancing_moves(spark, table_set(name)).toPandas()
    assert (moves.bikes_to_move > 0).all() and not moves.duplicated(["from_station", "to_station"]).any()
