"""A small hand-made feed whose every row exercises one rule, checked through all four
models and the quality suite against values worked out by hand.

Times are UTC on Sunday 2026-03-01 unless a date is given.
"""

from __future__ import annotations

import datetime as dt

import pytest
from stationflow.plans import marts, staging
from tests.builders import avail_frame, reading, station, station_frame, ts

A1 = "raw/availability/2026/03/01/10/availability_20260301_100000_000.json"
A2 = "raw/availability/2026/03/01/11/availability_20260301_110000_000.json"
A3 = "raw/availability/2026/03/01/09/availability_20260301_090000_000.json"
E10, E11, E09 = "2026-03-01T10:00:00+00:00", "2026-03-01T11:00:00+00:00", "2026-03-01T09:00:00+00:00"
D = "2026-03-01T{}:00+00:00"


@pytest.fixture(scope="module")
def feeds(spark):
    avail = avail_frame(
        spark,
        [
            reading(E10, A1, "2026-03-01 11:01", 0, "S1", 2, 8, 1, 1, "OUI", D.format("10:10"), "North"),
            reading(E10, A1, "2026-03-01 11:01", 1, "S1", 9, 1, 9, 0, "OUI", D.format("10:05"), "North"),
            reading(E10, A1, "2026-03-01 11:01", 2, "S2", 5, 5, 5, 0, "NON", D.format("10:20"), "East"),
            reading(E10, A1, "2026-03-01 11:01", 3, "S2", 7, 3, 7, 0, "oui", None, "East"),
            reading(E10, A1, "2026-03-01 11:01", 4, None, 1, 1, 1, 0, "OUI", D.format("10:00"), "South"),
            reading(E10, A1, "2026-03-01 11:01", 5, "S3", 4, None, 4, 0, None, D.format("10:30"), "West"),
            reading(E11, A2, "2026-03-01 12:01", 0, "S1", 3, 7, 1, 2, "OUI", D.format("10:50"), "North"),
            reading(E11, A2, "2026-03-01 12:01", 1, "S2", None, 4, 0, 0, "OUI", D.format("11:15"), None),
            reading(E09, A3, "2026-03-01 13:00", 0, "S1", 6, 4, 3, 3, "OUI", D.format("09:45"), "Old North"),
        ],
    )
    f1, f2 = "raw/stations/2026/02/28/stations_20260228.json", "raw/stations/2026/03/01/stations_20260301.json"
    v1, v2 = "2026-02-28T00:00:00+00:00", "2026-03-01T00:00:00+00:00"
    stations = station_frame(
        spark,
        [
            station(v1, f1, "2026-02-28 00:05", 0, "S1", "One", 10),
            station(v1, f1, "2026-02-28 00:05", 1, "S2", "Two", 10),
            station(v1, f1, "2026-02-28 00:05", 2, "S3", "Three", 0),
            station(v1, f1, "2026-02-28 00:05", 3, "S4", "Four", 12, geo=None),
            station(v2, f2, "2026-03-01 00:05", 0, "S1", "One bis", 12),
            station(v2, f2, "2026-03-01 00:05", 1, "S2", "Two closed", 0),
        ],
    )
    stg_a = staging.stg_availability(avail)
    stg_s = staging.stg_stations(stations, avail)
    return {
        "stg_availability": stg_a,
        "stg_stations": stg_s,
        "mart_station_availability": marts.mart_station_availability(stg_a, stg_s),
        "mart_demand_forecast": marts.mart_demand_forecast(stg_a, stg_s),
    }


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_stg_availability(feeds):
    got = _rows(feeds["stg_availability"], ["station_id", "ingested_at", "updated_at", "bikes_available", "docks_available", "is_renting"])
    assert got == sorted(
        [
            ("S1", ts("2026-03-01 09:00"), ts("2026-03-01 09:45"), 6, 4, True),
            ("S1", ts("2026-03-01 10:00"), ts("2026-03-01 10:10"), 2, 8, True),
            ("S1", ts("2026-03-01 11:00"), ts("2026-03-01 10:50"), 3, 7, True),
            ("S2", ts("2026-03-01 10:00"), None, 7, 3, False),
            ("S3", ts("2026-03-01 10:00"), ts("2026-03-01 10:30"), 4, None, None),
        ],
        key=repr,
    )


def test_stg_stations(feeds):
    got = _rows(feeds["stg_stations"], ["station_id", "station_name", "capacity", "city_district", "ingested_at"])
    assert got == sorted(
        [
            ("S1", "One bis", 12, "Old North", ts("2026-03-01 00:00")),
            ("S2", "Two", 10, None, ts("2026-02-28 00:00")),
            ("S4", "Four", 12, None, ts("2026-02-28 00:00")),
        ],
        key=repr,
    )


def test_mart_station_availability(feeds):
    cols = ["station_id", "station_name", "hour_bucket", "avg_bikes_available", "avg_docks_available", "avg_mechanical",
            "avg_electric", "min_bikes", "max_bikes", "sample_count"]
    got = _rows(feeds["mart_station_availability"], cols)
    assert got == sorted(
        [
            ("S1", "One bis", ts("2026-03-01 09:00"), 6, 4, 3, 3, 6, 6, 1),
            ("S1", "One bis", ts("2026-03-01 10:00"), 3, 8, 1, 2, 2, 3, 2),
            ("S2", "Two", None, 7, 3, 7, 0, 7, 7, 1),
            ("S3", None, ts("2026-03-01 10:00"), 4, None, 4, 0, 4, 4, 1),
        ],
        key=repr,
    )


def test_mart_demand_forecast(feeds):
    cols = ["station_id", "day_of_week", "hour_of_day", "avg_bikes_available", "avg_docks_available", "stddev_bikes",
            "observation_count", "first_seen", "last_seen"]
    got = _rows(feeds["mart_demand_forecast"], cols)
    t = ts
    assert got == sorted(
        [
            ("S1", 0, 9, 6.0, 4.0, None, 1, t("2026-03-01 09:45"), t("2026-03-01 09:45")),
            ("S1", 0, 10, 2.5, 7.5, 1, 2, t("2026-03-01 10:10"), t("2026-03-01 10:50")),
            ("S2", None, None, 7.0, 3.0, None, 1, None, None),
            ("S3", 0, 10, 4.0, None, None, 1, t("2026-03-01 10:30"), t("2026-03-01 10:30")),
        ],
        key=repr,
    )


def test_laws(feeds):
    stg_rows = feeds["stg_availability"].count()
    hourly = feeds["mart_station_availability"].collect()
    weekly = feeds["mart_demand_forecast"].collect()
    assert sum(r.sample_count for r in hourly) == stg_rows
    assert sum(r.observation_count for r in weekly) == stg_rows
    assert all(r.min_bikes <= r.avg_bikes_available <= r.max_bikes for r in hourly)
    assert isinstance(weekly[0].first_seen, (dt.datetime, type(None)))
