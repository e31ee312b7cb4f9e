"""Physical plans of the models: top-1 limits before the shuffle, pushdown, and no slow operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.plans import marts, staging
from stationflow.sources.tables import station_records
from tests.conftest import table_set

MODELS = ["stg_availability", "stg_stations", "mart_station_availability", "mart_demand_forecast", "availability_enriched"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS)
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, table_set("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{op} in plan of {name}"


def test_dedup_limits_each_key_before_the_shuffle(spark):
    plan = _plan(jobs.stg_availability(spark, table_set("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_filter_reaches_the_scan(spark):
    plan = _plan(jobs.availability_valid(spark, table_set("sf0.001")))
    assert "PushedFilters: [IsNotNull(stationcode), IsNotNull(numbikesavailable)]" in plan


def test_scan_reads_only_needed_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(jobs.district_lookup(spark, table_set("sf0.001")))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "numbikesavailable" not in read_schema and "nom_arrondissement_communes" in read_schema


@pytest.mark.parametrize("mart", [marts.mart_station_availability, marts.mart_demand_forecast])
def test_marts_move_readings_once_where_the_dimension_is_large(spark, mart):
    """One exchange for the readings and one for the dimension, none between grouping and join."""
    folder, limit = table_set("sf0.001"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    columns = "station_id string, updated_at timestamp, " + ", ".join(f"{c} bigint" for c in staging.COUNTS)
    dimension = spark.createDataFrame([], staging.stations_latest(station_records(spark, folder)).withColumn("city_district", F.lit("")).schema)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(mart(spark.createDataFrame([("S1", None, 1, 1, 1, 1)], columns), dimension.union(dimension)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2, plan
