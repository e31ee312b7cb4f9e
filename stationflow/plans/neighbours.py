"""Exact k-nearest stations by great-circle distance, without comparing all pairs.

Stations are first collapsed into *sites* (distinct coordinates), keeping the
site's station count and its few smallest station ids: at most ``k + 1`` ids
of any site can ever be chosen, so a site holding a large share of the
stations costs no more than any other.  Sites are bucketed on a lat/lon grid
that closes at the 180th meridian, fine enough that its fullest cell holds few
sites, and each site is compared only with the sites in the 3 x 3 block of cells
around its own.  A site is settled once the sites found inside its block
already hold enough stations and the farthest one needed is closer than any
point outside the block can be (a lower bound from the haversine formula).
Unsettled sites -- isolated ones -- retry on a grid with cells four times as wide,
so each round emits nine cell keys per pending site however far its
neighbours are (each round starts from a checkpointed table, so lineage does
not grow).  The result is exact, ties
broken by the smaller neighbour id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions import EARTH_RADIUS_M, haversine_m
from stationflow.session import shared_root

# Most sites in a cell of the first grid when its cell size is derived from the data.
SITES_PER_CELL = 32
# Grids are numbered: grid g has 2^g columns around the globe.  The finest has cells of about half a metre.
FINEST_GRID = 26


def _sites(stations: DataFrame, k: int) -> DataFrame:
    located = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    counts = located.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("lat", "lon").orderBy("station_id")
    smallest = (
        located.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= k + 1)
        .groupBy("lat", "lon")
        .agg(F.array_sort(F.collect_list("station_id")).alias("ids"))
    )
    return counts.join(smallest, ["lat", "lon"]).withColumn("site", F.struct("lat", "lon"))


def _row(lat: str, grid: Column) -> Column:
    return F.floor((F.col(lat) + 90) * F.pow(F.lit(2.0), grid) / 360)


def _column(lon: str, grid: Column) -> Column:
    columns = F.pow(F.lit(2.0), grid)
    return F.pmod(F.floor((F.col(lon) + 180) * columns / 360), columns.cast("bigint"))


def _first_grid(sites: DataFrame) -> int:
    """The coarsest grid on which no cell holds more than SITES_PER_CELL sites."""
    cells = sites.select("lat", "lon", F.explode(F.sequence(F.lit(1), F.lit(FINEST_GRID))).alias("grid"))
    cells = cells.groupBy("grid", _row("lat", F.col("grid")).alias("row"), _column("lon", F.col("grid")).alias("column"))
    fullest = cells.count().groupBy("grid").agg(F.max("count").alias("most"))
    return fullest.where(F.col("most") <= SITES_PER_CELL).agg(F.min("grid")).first()[0] or FINEST_GRID


def _outside_bound_m(cell_deg: float, max_abs_lat: float) -> float:
    """Smallest possible distance from a site to any other site outside its block of cells."""
    step = math.radians(cell_deg)
    along_meridian = EARTH_RADIUS_M * step
    cos_max = math.cos(math.radians(min(90.0, max_abs_lat)))
    along_parallel = 2 * EARTH_RADIUS_M * math.asin(min(1.0, cos_max * math.sin(min(step, math.pi) / 2)))
    return min(along_meridian, along_parallel)


def nearest_stations(stations: DataFrame, k: int = 5, cell_deg: float | None = None) -> DataFrame:
    """For each located station, its ``k`` nearest other stations: ``station_id, rank, neighbour_id, distance_m``."""
    shared_root(stations.sparkSession)
    sites = _sites(stations, k).checkpoint()
    stats = sites.agg(
        F.count(F.lit(1)).alias("sites"),
        F.min("lat").alias("lat0"),
        F.max("lat").alias("lat1"),
        F.min("lon").alias("lon0"),
        F.max("lon").alias("lon1"),
        F.max(F.abs("lat")).alias("max_abs_lat"),
    ).first()
    schema = "station_id string, rank int, neighbour_id string, distance_m double"
    if not stats or not stats["sites"]:
        return stations.sparkSession.createDataFrame([], schema)
    extent = max(stats["lat1"] - stats["lat0"], stats["lon1"] - stats["lon0"], 1e-9)
    grid = _first_grid(sites) if cell_deg is None else max(1, min(FINEST_GRID, int(math.log2(360 / cell_deg))))

    pending = sites.select("site", "lat", "lon", "n")
    settled = []
    while True:
        cell = 360 / 2**grid
        covers_all = grid == 1 or cell >= extent
        bound = _outside_bound_m(cell, stats["max_abs_lat"])
        others = sites.select(
            F.col("site").alias("t_site"), F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"),
            F.col("n").alias("t_n"), F.col("ids").alias("t_ids"),
            _row("lat", F.lit(grid)).alias("t_row"), _column("lon", F.lit(grid)).alias("t_column"),
        )
        row, column = _row("lat", F.lit(grid)), _column("lon", F.lit(grid))
        # the columns beside the first and last are each other
        columns = F.array_distinct(F.array(*[F.pmod(column + F.lit(i), F.lit(2**grid)) for i in (-1, 0, 1)]))
        block = pending.select("site", "lat", "lon", "n", F.explode(F.sequence(row - 1, row + 1)).alias("t_row")).withColumn(
            "t_column", F.explode(columns)
        )
        need = F.greatest(F.lit(0), F.lit(k) - (F.col("n") - 1))
        w = Window.partitionBy("site").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        pairs = (
            block.join(others, ["t_row", "t_column"])
            .where(F.col("site") != F.col("t_site"))
            .withColumn("d", haversine_m("lat", "lon", "t_lat", "t_lon"))
            .withColumn("need", need)
            .withColumn("cum", F.sum("t_n").over(w))
            .persist()
        )
        threshold = pairs.groupBy("site").agg(F.min(F.when(F.col("cum") >= F.col("need"), F.col("d"))).alias("d_star"))
        status = (
            pending.select("site", need.alias("need"))
            .join(threshold, "site", "left")
            .withColumn(
                "done",
                (F.col("need") == 0) | (F.col("d_star").isNotNull() & (F.col("d_star") < F.lit(bound))) | F.lit(covers_all),
            )
            .persist()
        )
        done = status.where("done").select("site", "d_star")
        chosen = (
            pairs.join(done, "site")
            .where((F.col("need") > 0) & (F.col("d_star").isNull() | (F.col("d") <= F.col("d_star"))))
            .select("site", "t_ids", "d")
            .checkpoint()
        )
        settled.append(chosen)
        remaining = status.where(~F.col("done")).select("site")
        if covers_all or remaining.isEmpty():
            break
        # Each round starts from stored rows, so plans do not grow with the number of rounds.
        pending = pending.join(remaining, "site", "left_semi").checkpoint()
        pairs.unpersist()
        status.unpersist()
        grid = max(1, grid - 2)

    chosen = settled[0]
    for part in settled[1:]:
        chosen = chosen.unionByName(part)
    own = sites.select("site", F.col("ids").alias("t_ids"), F.lit(0.0).alias("d"))
    candidates = own.unionByName(chosen).select("site", F.explode("t_ids").alias("neighbour_id"), "d")
    members = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id", F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).alias("site")
    )
    ranked = members.join(candidates, "site").where(F.col("station_id") != F.col("neighbour_id"))
    w = Window.partitionBy("station_id").orderBy(F.col("d").asc(), F.col("neighbour_id").asc())
    out = ranked.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return out.select("station_id", "rank", "neighbour_id", F.col("d").alias("distance_m"))
