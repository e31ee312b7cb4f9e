"""Invariants of the models on the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationflow.plans import marts, staging
from stationflow.sources.tables import avail_records, station_records
from tests.compare import assert_same_rows
from tests.conftest import table_set


def _models(avail, stations):
    stg_a = staging.stg_availability(avail)
    stg_s = staging.stg_stations(stations, avail)
    return stg_a, stg_s, marts.mart_station_availability(stg_a, stg_s), marts.mart_demand_forecast(stg_a, stg_s)


def test_loading_every_file_twice_changes_no_model(spark):
    folder = table_set("sf0.001")
    avail, stations = avail_records(spark, folder), station_records(spark, folder)
    once = _models(avail, stations)
    twice = _models(avail.unionByName(avail), stations.unionByName(stations))
    for a, b in zip(once, twice):
        assert_same_rows(b.toPandas(), a.toPandas())


def test_input_order_and_partitioning_change_nothing(spark):
    folder = table_set("odd")
    avail, stations = avail_records(spark, folder), station_records(spark, folder)
    base = _models(avail, stations)
    shuffled = _models(avail.repartition(13, F.rand(7)).orderBy(F.rand(3)), stations.repartition(5, F.rand(11)))
    for a, b in zip(base, shuffled):
        assert_same_rows(b.toPandas(), a.toPandas())


def test_mart_counts_sum_to_staging_rows_and_means_within_range(spark):
    folder = table_set("sf0.001")
    stg_a, stg_s, hourly, weekly = _models(avail_records(spark, folder), station_records(spark, folder))
    n = stg_a.count()
    assert hourly.agg(F.sum("sample_count")).first()[0] == n
    assert weekly.agg(F.sum("observation_count")).first()[0] == n
    assert hourly.where(~((F.col("min_bikes") <= F.col("avg_bikes_available")) & (F.col("avg_bikes_available") <= F.col("max_bikes")))).count() == 0
    assert stg_s.count() == stg_s.select("station_id").distinct().count()
