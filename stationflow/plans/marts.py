"""Marts: hourly availability and the weekday-by-hour profile per station.

Both marts take station attributes from the current dimension only (current
attributes apply to all history; readings of stations without a dimension
row get null attributes).  Because the dimension is unique on ``station_id``,
readings are aggregated first on ``(station_id, time key)`` and the much
smaller result is joined to the dimension afterwards -- the same rows as
joining first, with the join moved after the aggregation.

Readings are dealt by station before they are grouped.  A station's hours, its
profile cells and its dimension row then meet in one task, so readings move once,
as narrow rows, and the groups do not move again for the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import exact_stddev_rounded, hour_bucket, hour_of_day, round_half_away, weekday_sunday0
from stationflow.operators.dimension import attach_dimension
from stationflow.plans.staging import COUNTS

STATION_ATTRIBUTES = ["station_name", "city_district", "capacity", "latitude", "longitude"]

MART_STATION_AVAILABILITY_COLUMNS = [
    "station_id",
    *STATION_ATTRIBUTES,
    "hour_bucket",
    "avg_bikes_available",
    "avg_docks_available",
    "avg_mechanical",
    "avg_electric",
    "min_bikes",
    "max_bikes",
    "sample_count",
]
MART_DEMAND_FORECAST_COLUMNS = [
    "station_id",
    *STATION_ATTRIBUTES,
    "day_of_week",
    "hour_of_day",
    "avg_bikes_available",
    "avg_docks_available",
    "stddev_bikes",
    "observation_count",
    "first_seen",
    "last_seen",
]


def _by_station(readings: DataFrame, counts: list[str]) -> DataFrame:
    """Only the event times and the given counts of readings, dealt by station."""
    return readings.select("station_id", "updated_at", *counts).repartition("station_id")


def hourly_station_aggregates(readings: DataFrame) -> DataFrame:
    """Per (station_id, UTC hour of event time): rounded means, bike range and sample count."""
    return readings.groupBy("station_id", hour_bucket("updated_at").alias("hour_bucket")).agg(
        round_half_away(F.avg("bikes_available")).alias("avg_bikes_available"),
        round_half_away(F.avg("docks_available")).alias("avg_docks_available"),
        round_half_away(F.avg("mechanical_bikes")).alias("avg_mechanical"),
        round_half_away(F.avg("electric_bikes")).alias("avg_electric"),
        F.min("bikes_available").alias("min_bikes"),
        F.max("bikes_available").alias("max_bikes"),
        F.count(F.lit(1)).alias("sample_count"),
    )


def hourly_sums(readings: DataFrame) -> DataFrame:
    """Per (station_id, UTC hour of event time), sums from which :func:`hourly_measures` are made.

    Sums of separate sets of readings can be put together by :func:`add_hourly_sums`."""
    return readings.groupBy("station_id", hour_bucket("updated_at").alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("sample_count"),
        *[F.sum(F.col(c).cast("double")).alias(c) for c in COUNTS],
        *[F.count(c).alias(f"n_{c}") for c in COUNTS[1:]],
        F.min("bikes_available").alias("min_bikes"),
        F.max("bikes_available").alias("max_bikes"),
    )


def add_hourly_sums(parts: DataFrame) -> DataFrame:
    """One row per (station_id, hour_bucket) from any number of :func:`hourly_sums`."""
    keys, extremes = ["station_id", "hour_bucket"], {"min_bikes": F.min, "max_bikes": F.max}
    sums = [c for c in parts.columns if c not in keys]
    return parts.groupBy(*keys).agg(*[extremes.get(c, F.sum)(c).alias(c) for c in sums])


def hourly_measures(sums: DataFrame) -> DataFrame:
    """The columns of :func:`hourly_station_aggregates` from sums."""

    def mean(column: str, n: str) -> Column:
        return round_half_away(F.col(column) / F.col(n))

    return sums.select(
        "station_id",
        "hour_bucket",
        mean("bikes_available", "sample_count").alias("avg_bikes_available"),
        mean("docks_available", "n_docks_available").alias("avg_docks_available"),
        mean("mechanical_bikes", "n_mechanical_bikes").alias("avg_mechanical"),
        mean("electric_bikes", "n_electric_bikes").alias("avg_electric"),
        "min_bikes",
        "max_bikes",
        "sample_count",
    )


def mart_station_availability(stg_availability: DataFrame, stg_stations: DataFrame) -> DataFrame:
    """Hourly availability per station with current station attributes."""
    hourly = hourly_station_aggregates(_by_station(stg_availability, COUNTS))
    return attach_dimension(hourly, stg_stations, "station_id", STATION_ATTRIBUTES).select(
        *MART_STATION_AVAILABILITY_COLUMNS
    )


def weekly_profile_aggregates(readings: DataFrame) -> DataFrame:
    """Per (station_id, weekday, hour of day): unrounded means, exact rounded deviation, count, time range."""
    return readings.groupBy(
        "station_id",
        weekday_sunday0("updated_at").alias("day_of_week"),
        hour_of_day("updated_at").alias("hour_of_day"),
    ).agg(
        F.avg("bikes_available").alias("avg_bikes_available"),
        F.avg("docks_available").alias("avg_docks_available"),
        exact_stddev_rounded("bikes_available").alias("stddev_bikes"),
        F.count(F.lit(1)).alias("observation_count"),
        F.min("updated_at").alias("first_seen"),
        F.max("updated_at").alias("last_seen"),
    )


def mart_demand_forecast(stg_availability: DataFrame, stg_stations: DataFrame) -> DataFrame:
    """Weekday-by-hour availability profile per station over all history (features only)."""
    weekly = weekly_profile_aggregates(_by_station(stg_availability, COUNTS[:2]))
    return attach_dimension(weekly, stg_stations, "station_id", STATION_ATTRIBUTES).select(
        *MART_DEMAND_FORECAST_COLUMNS
    )
