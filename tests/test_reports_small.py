"""Small hand-made feeds for reports whose rules are easiest to see row by row.

Station codes, names and districts are made up for the test.  Times are UTC.
"""

from __future__ import annotations

import datetime as dt

import pytest

from stationflow.plans import reports, staging
from tests.builders import avail_frame, reading, station, station_frame

F1 = "raw/stations/2026/03/01/stations_20260301.json"
F2 = "raw/stations/2026/03/02/stations_20260302.json"
V = "2026-03-0{}T08:00:00+00:00"


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, 8, 0)


def test_capacity_changes_cover_null_transitions_and_skip_first_sightings(spark):
    rows = [
        # S1: 20 -> 20 (no change) -> 25 -> unknown -> 25
        station(V.format(1), F1, "2026-03-01 09:00", 0, "S1", "First", 20),
        station(V.format(2), F1, "2026-03-02 09:00", 0, "S1", "First", 20),
        station(V.format(3), F2, "2026-03-03 09:00", 0, "S1", "First", 25),
        station(V.format(4), F2, "2026-03-04 09:00", 0, "S1", "First", None),
        station(V.format(5), F2, "2026-03-05 09:00", 0, "S1", "First", 25),
        # S2 appears once, then skips a version: compared with its previous sighting.
        station(V.format(2), F1, "2026-03-02 09:00", 1, "S2", "Second", 10),
        station(V.format(5), F2, "2026-03-05 09:00", 1, "S2", "Second", 12),
        # A later load of the same version wins over an earlier copy with another capacity.
        station(V.format(3), F2, "2026-03-03 08:30", 1, "S2", "Second", 99),
        station(V.format(3), F2, "2026-03-03 08:10", 1, "S2", "Second", 50),
        # Records without a code or a readable version time are not compared.
        station(V.format(4), F2, "2026-03-04 09:00", 2, None, "Nameless", 30),
        station("not a time", F2, "2026-03-04 09:00", 3, "S1", "First", 40),
    ]
    typed = staging.type_stations(station_frame(spark, rows))
    got = sorted(tuple(r) for r in reports.station_capacity_changes(typed).collect())
    assert got == [
        ("S1", at(2), at(3), 20, 25, 5),
        ("S1", at(3), at(4), 25, None, None),
        ("S1", at(4), at(5), None, 25, None),
        ("S2", at(2), at(3), 10, 99, 89),
        ("S2", at(3), at(5), 99, 12, -87),
    ]


@pytest.fixture()
def profile_feed(spark):
    e1, e2 = "2026-03-01T10:00:00+00:00", "2026-03-01T11:00:00+00:00"
    a1 = "raw/availability/2026/03/01/10/availability_20260301_100000_000.json"
    a2 = "raw/availability/2026/03/01/11/availability_20260301_110000_000.json"
    due = "2026-03-01T10:{}:00+00:00"
    avail = avail_frame(
        spark,
        [
            reading(e1, a1, "2026-03-01 10:01", 0, "S1", 4, due=due.format("05"), district="North"),
            reading(e2, a2, "2026-03-01 11:01", 0, "S1", 8, due=due.format("50"), district="North"),
            reading(e1, a1, "2026-03-01 10:01", 1, "S2", 1, due=due.format("10"), district="North"),
            # No station row: its readings form the null district and carry no fill ratio.
            reading(e1, a1, "2026-03-01 10:01", 2, "S9", 3, due=due.format("15"), district=None),
            # No event time: left out.
            reading(e2, a2, "2026-03-01 11:01", 1, "S2", 7, due=None, district="North"),
        ],
    )
    stations = station_frame(
        spark,
        [
            station(e1, "raw/stations/2026/03/01/stations_20260301.json", "2026-03-01 10:02", 0, "S1", "First", 20),
            station(e1, "raw/stations/2026/03/01/stations_20260301.json", "2026-03-01 10:02", 1, "S2", "Second", 10),
        ],
    )
    return staging.stg_availability(avail), staging.stg_stations(stations, avail)


def test_district_profile_rolls_station_cells_up(profile_feed):
    stg, dim = profile_feed
    got = {(r.city_district, r.day_of_week, r.hour_of_day): r for r in reports.district_daily_profile(stg, dim).collect()}
    assert set(got) == {("North", 0, 10), (None, 0, 10)}
    north = got[("North", 0, 10)]
    assert (north.stations, north.readings) == (2, 3)
    assert north.avg_bikes_available == pytest.approx((4 + 8 + 1) / 3)
    assert north.avg_fill_ratio == pytest.approx((4 / 20 + 8 / 20 + 1 / 10) / 3)
    unknown = got[(None, 0, 10)]
    assert (unknown.stations, unknown.readings, unknown.avg_bikes_available, unknown.avg_fill_ratio) == (1, 1, 3.0, None)
