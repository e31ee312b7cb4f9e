"""Approximate summaries stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from stationflow import jobs
from tests.conftest import table_set


def test_distinct_stations_within_five_percent(spark):
    folder = table_set("sf0.01")
    approx = jobs.approx_distinct_stations_hourly(spark, folder)
    valid = jobs.availability_valid(spark, folder).where(F.col("updated_at").isNotNull())
    exact = valid.groupBy(F.date_trunc("hour", "updated_at").alias("hour_bucket")).agg(
        F.count_distinct("station_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = approx.join(exact, "hour_bucket").collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        assert r.readings == r.n
        assert abs(r.approx_stations - r.exact) <= 0.05 * r.exact


def test_percentile_ranks_within_one_percent(spark):
    folder = table_set("sf0.01")
    approx = {r.city_district: r for r in jobs.approx_bikes_quantiles_by_district(spark, folder).collect()}
    values = {}
    for r in jobs.availability_enriched(spark, folder).select("city_district", "bikes_available").collect():
        values.setdefault(r.city_district, []).append(r.bikes_available)
    assert set(approx) == set(values)
    for district, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[district]
        assert row.readings == n and row.p10 <= row.p50 <= row.p90
        for q, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_bounds(spark):
    folder = table_set("sf0.01")
    top = jobs.approx_top_stations_by_rows(spark, folder).collect()
    counts = {r.stationcode: r.c for r in jobs.availability_typed(spark, folder).where(F.col("station_id").isNotNull())
              .groupBy(F.col("station_id").alias("stationcode")).agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(counts.values())
    listed = {r.stationcode for r in top}
    assert all(code in listed for code, c in counts.items() if c > 0.01 * n) or len(listed) == 20
    assert all(abs(r.approx_rows - counts[r.stationcode]) <= 0.001 * n for r in top)
    unlisted_max = max((c for code, c in counts.items() if code not in listed), default=0)
    assert all(counts[r.stationcode] >= unlisted_max - 0.002 * n for r in top)
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
