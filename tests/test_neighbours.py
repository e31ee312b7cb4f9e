"""Nearest stations against a brute-force comparison of every pair (made-up positions)."""

from __future__ import annotations

import math
import random

import pytest

from stationflow.functions import EARTH_RADIUS_M
from stationflow.plans.neighbours import _first_grid, nearest_stations


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def _brute(points, k):
    out = {}
    for s, a in points.items():
        if a is None:
            continue
        others = sorted(((_haversine(a, b), t) for t, b in points.items() if t != s and b is not None))
        out[s] = [(t, d) for d, t in others[:k]]
    return out


def _positions():
    rng = random.Random(5)
    points = {f"C{i:03d}": (48.85 + rng.uniform(-0.05, 0.05), 2.35 + rng.uniform(-0.08, 0.08)) for i in range(120)}
    points.update({f"H{i:03d}": (48.8600, 2.3500) for i in range(40)})
    points.update({"FAR1": (43.30, 5.37), "FAR2": (43.31, 5.38), "LONE": (51.5, -0.12), "NOPOS": None})
    return points


def _check(spark, points, cell_deg):
    rows = [(s, p[0] if p else None, p[1] if p else None) for s, p in points.items()]
    stations = spark.createDataFrame(rows, "station_id string, latitude double, longitude double")
    got = {}
    for r in nearest_stations(stations, k=5, cell_deg=cell_deg).collect():
        got.setdefault(r.station_id, []).append((r.rank, r.neighbour_id, r.distance_m))
    expected = _brute(points, 5)
    assert set(got) == set(expected)
    for s, nbrs in expected.items():
        mine = sorted(got[s])
        assert [n for _, n, _ in mine] == [t for t, _ in nbrs], s
        assert all(abs(d - e) < 1e-6 for (_, _, d), (_, e) in zip(mine, nbrs))
        assert [r for r, _, _ in mine] == list(range(1, len(nbrs) + 1))


@pytest.mark.parametrize("cell_deg", [None, 0.001, 0.5])
def test_matches_brute_force(spark, cell_deg):
    _check(spark, _positions(), cell_deg)


@pytest.mark.parametrize("cell_deg", [None, 0.6])
def test_neighbours_across_the_180th_meridian(spark, cell_deg):
    rng = random.Random(8)
    points = {f"E{i:02d}": (-17 + rng.uniform(-0.3, 0.3), 180 - rng.uniform(0, 0.5)) for i in range(20)}
    points |= {f"W{i:02d}": (-17 + rng.uniform(-0.3, 0.3), -180 + rng.uniform(0, 0.5)) for i in range(20)}
    _check(spark, points, cell_deg)


def test_one_stray_position_leaves_the_first_grid_fine(spark):
    rng = random.Random(9)
    city = [(48.8 + rng.uniform(0, 0.1), 2.3 + rng.uniform(0, 0.1)) for _ in range(2000)]
    grids = [_first_grid(spark.createDataFrame(rows, "lat double, lon double")) for rows in (city, [*city, (0.0, 0.0)])]
    assert grids[0] == grids[1] > 10
