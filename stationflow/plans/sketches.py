"""Approximate summaries with bounded memory per group.

* distinct reporting stations per hour -- HyperLogLog++ (``approx_count_distinct``)
  with a 1 % relative standard deviation, merged map-side;
* bike-count percentiles per district -- the Greenwald-Khanna sketch behind
  ``percentile_approx`` with a rank error of at most ``1 / accuracy`` of the
  group size;
* heavy hitters -- row counts per station code.  The number of distinct codes
  is the number of stations, so a partial/final hash aggregate keeps one
  counter per code per task; the counts are exact, which satisfies any
  approximation bound, and the top of the ranking is taken with a
  per-partition top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions import hour_bucket

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most readings / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_stations_hourly(valid_typed: DataFrame) -> DataFrame:
    """Per event-time hour: exact reading count and estimated distinct stations (before dedup)."""
    return (
        valid_typed.where(F.col("updated_at").isNotNull())
        .groupBy(hour_bucket("updated_at").alias("hour_bucket"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("station_id", DISTINCT_RSD).cast("double").alias("approx_stations"),
        )
    )


def approx_bikes_quantiles_by_district(enriched: DataFrame) -> DataFrame:
    """Per district (null is a group): reading count and approximate 10th/50th/90th bike percentiles."""
    q = F.percentile_approx("bikes_available", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        enriched.groupBy("city_district")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "city_district",
            "readings",
            F.col("q")[0].cast("bigint").alias("p10"),
            F.col("q")[1].cast("bigint").alias("p50"),
            F.col("q")[2].cast("bigint").alias("p90"),
        )
    )


def approx_top_stations_by_rows(avail_records: DataFrame, top: int = 20) -> DataFrame:
    """The station codes with the most raw availability rows, ranked (ties by code)."""
    counts = (
        avail_records.where(F.col("stationcode").isNotNull())
        .groupBy("stationcode")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    leaders = counts.orderBy(F.col("approx_rows").desc(), F.col("stationcode").asc()).limit(top)
    ranked = leaders.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("approx_rows").desc(), F.col("stationcode").asc())).cast("int")
    )
    return ranked.select("rank", "stationcode", "approx_rows")
