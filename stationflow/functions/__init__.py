"""Column expressions shared by the jobs: casts, flags, time parts, paths and exact statistics."""

from stationflow.functions.columns import (
    EARTH_RADIUS_M,
    day_path,
    exact_stddev_rounded,
    haversine_m,
    hour_bucket,
    hour_of_day,
    hour_path,
    instant,
    iso_utc_text,
    oui_flag,
    round_half_away,
    stddev_of_sums,
    weekday_sunday0,
)

__all__ = [
    "EARTH_RADIUS_M",
    "day_path",
    "exact_stddev_rounded",
    "haversine_m",
    "hour_bucket",
    "hour_of_day",
    "hour_path",
    "instant",
    "iso_utc_text",
    "oui_flag",
    "round_half_away",
    "stddev_of_sums",
    "weekday_sunday0",
]
