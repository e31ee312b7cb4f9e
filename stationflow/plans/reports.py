"""Operational reports over the staged availability series and station dimension.

Every report is a function of DataFrames.  Per-station sequence logic
(episodes, deltas, rolling windows) partitions by station only after the
per-run deduplication, so a station's window holds at most one row per run:
its size grows with the length of history, not with how many raw records a
busy station sends.  Aggregates run as partial/final hash aggregates, and
joins to the station dimension rely on adaptive execution to broadcast it
after measuring its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions import haversine_m, hour_bucket, hour_of_day, weekday_sunday0
from stationflow.operators.dimension import attach_dimension
from stationflow.operators.islands import carry_forward, label_islands, previous_value
from stationflow.operators.latest import latest_per_key, top_n_per_key
from stationflow.plans.staging import load_order, station_content_order

_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6


def _hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / _HOUR_US


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))


def _run_day() -> Column:
    """Chunk for per-station sequence windows: a station's runs of one day share a task."""
    return F.to_date("ingested_at")


def timed(stg: DataFrame) -> DataFrame:
    """Readings with a known event time."""
    return stg.where(F.col("updated_at").isNotNull())


def availability_enriched(stg: DataFrame, stations: DataFrame) -> DataFrame:
    """Every reading with the current attributes of its station (nulls without a match)."""
    return attach_dimension(
        stg.select("station_id", "ingested_at", "updated_at", "bikes_available", "docks_available"),
        stations,
        "station_id",
        ["station_name", "city_district", "capacity", "latitude", "longitude"],
    ).select(
        "station_id", "ingested_at", "updated_at", "bikes_available", "docks_available",
        "station_name", "city_district", "capacity", "latitude", "longitude",
    )


def time_parts(stg: DataFrame) -> DataFrame:
    """Hour bucket, weekday (0 = Sunday) and hour of day of each reading, in UTC."""
    return stg.select(
        "station_id",
        "ingested_at",
        "updated_at",
        hour_bucket("updated_at").alias("hour_bucket"),
        weekday_sunday0("updated_at").alias("day_of_week"),
        hour_of_day("updated_at").alias("hour_of_day"),
    )


def rolling_24h_availability(stg: DataFrame) -> DataFrame:
    """Trailing 24-hour count and mean of bikes at every timed reading, window (t - 24 h, t].

    The window runs per station and UTC day of the reading instead of over a
    station's whole history: every reading is placed in its own day and, as a
    halo copy, in the next day, so a day's rows see the previous 24 hours.  Only
    the own-day rows are kept, so each reading appears once and each window task
    holds at most two days of one station."""
    micros = F.unix_micros("updated_at")
    copies = timed(stg).select(
        "station_id",
        "ingested_at",
        "updated_at",
        "bikes_available",
        micros.alias("__t"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("__halo"),
    ).withColumn("__day", F.floor(F.col("__t") / F.lit(_DAY_US)) + F.col("__halo"))
    w = Window.partitionBy("station_id", "__day").orderBy("__t").rangeBetween(-_DAY_US + 1, 0)
    return copies.select(
        "station_id",
        "ingested_at",
        "updated_at",
        "bikes_available",
        F.count(F.lit(1)).over(w).alias("readings_24h"),
        F.avg("bikes_available").over(w).alias("mean_24h"),
        "__halo",
    ).where(F.col("__halo") == 0).drop("__halo")


def district_empty_rankings(enriched: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC day, the districts whose readings most often showed an empty station."""
    daily = (
        enriched.where(F.col("updated_at").isNotNull() & F.col("city_district").isNotNull())
        .groupBy(F.to_date("updated_at").alias("day"), "city_district")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg((F.col("bikes_available") == 0).cast("double")).alias("empty_share"),
        )
    )
    ranked = top_n_per_key(daily, ["day"], [F.col("empty_share").desc(), F.col("city_district").asc()], top)
    return ranked.select("day", "rank", "city_district", "readings", "empty_share")


def _fold(c: Column) -> Column:
    """Trim surrounding white space and fold case for a loose text comparison."""
    return F.upper(F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")))


def latest_reading(stg: DataFrame) -> DataFrame:
    """Each station's reading from its latest run."""
    return latest_per_key(stg, ["station_id"], [F.col("ingested_at").desc()])


def cross_feed_station_reconciliation(stg: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare each station's latest availability record with its station-feed description."""
    a = latest_reading(stg).select(
        "station_id",
        F.col("station_name").alias("a_name"),
        F.col("latitude").alias("a_lat"),
        F.col("longitude").alias("a_lon"),
    )
    s = stations.select(
        "station_id",
        F.col("station_name").alias("s_name"),
        F.col("latitude").alias("s_lat"),
        F.col("longitude").alias("s_lon"),
    )
    both = a.join(s, "station_id", "inner")
    return both.select(
        "station_id",
        (F.col("a_name") == F.col("s_name")).alias("name_exact"),
        (_fold(F.col("a_name")) == _fold(F.col("s_name"))).alias("name_loose"),
        haversine_m("a_lat", "a_lon", "s_lat", "s_lon").alias("distance_m"),
    )


def empty_episodes(stg: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive runs with no bike, and when bikes came back."""
    rows = stg.select("station_id", "ingested_at", "bikes_available")
    labelled = label_islands(
        rows, ["station_id"], "ingested_at", F.col("bikes_available") == 0, chunk=_run_day(),
        next_when=F.col("bikes_available") > 0, next_of=F.col("ingested_at"), next_col="next_positive_at",
    )
    return (
        labelled.where(F.col("island").isNotNull())
        .groupBy("station_id", "island")
        .agg(
            F.min("ingested_at").alias("start_at"),
            F.max_by("next_positive_at", "ingested_at").alias("end_at"),
            F.count(F.lit(1)).alias("runs"),
        )
        .select(
            "station_id",
            "start_at",
            "end_at",
            "runs",
            _hours_between(F.col("end_at"), F.col("start_at")).alias("duration_h"),
        )
    )


def station_current_status(stg: DataFrame, stations: DataFrame) -> DataFrame:
    """Live board: latest reading per station with capacity, fill ratio and status."""
    latest = latest_reading(stg).select(
        "station_id", "ingested_at", "updated_at", "bikes_available", "docks_available", "electric_bikes", "is_renting"
    )
    joined = attach_dimension(latest, stations, "station_id", ["station_name", "city_district", "capacity"])
    status = (
        F.when(F.col("bikes_available") == 0, "empty")
        .when((F.col("bikes_available") > 0) & (F.col("docks_available") == 0), "full")
        .otherwise("normal")
    )
    return joined.select(
        "station_id", "ingested_at", "updated_at", "bikes_available", "docks_available", "electric_bikes",
        "is_renting", "station_name", "city_district", "capacity",
        status.alias("status"),
        _ratio(F.col("bikes_available"), F.col("capacity")).alias("fill_ratio"),
    )


def distinct_readings(stg: DataFrame) -> DataFrame:
    """Physical readings: a stale reading repeated across runs counted once."""
    return (
        timed(stg)
        .groupBy("station_id", "updated_at")
        .agg(
            F.max_by("bikes_available", "ingested_at").alias("bikes_available"),
            F.max_by("docks_available", "ingested_at").alias("docks_available"),
            F.count(F.lit(1)).alias("runs_seen"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def stale_sensor_episodes(stg: DataFrame) -> DataFrame:
    """Stretches of two or more consecutive runs that repeat the same event time."""
    rows = stg.select("station_id", "ingested_at", "updated_at")
    labelled = label_islands(
        rows, ["station_id"], "ingested_at", F.col("updated_at").isNotNull(), value=F.col("updated_at"),
        chunk=_run_day(),
    )
    return (
        labelled.where(F.col("island").isNotNull())
        .groupBy("station_id", "island")
        .agg(
            F.first("updated_at").alias("updated_at"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.count(F.lit(1)).alias("runs"),
        )
        .where(F.col("runs") >= 2)
        .select(
            "station_id",
            "updated_at",
            "first_ingested_at",
            "last_ingested_at",
            "runs",
            _hours_between(F.col("last_ingested_at"), F.col("updated_at")).alias("stale_hours"),
        )
    )


def reading_lag_by_run(stg: DataFrame) -> DataFrame:
    """Per run, how old its readings were: max and mean lag, late and future-dated counts."""
    lag = _seconds_between(F.col("ingested_at"), F.col("updated_at"))
    return stg.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("updated_at").alias("timed"),
        F.max(lag).alias("max_lag_s"),
        F.avg(lag).alias("mean_lag_s"),
        F.count_if(lag > 3600).alias("late_readings"),
        F.count_if(lag < 0).alias("future_readings"),
    )


def run_instants(records: DataFrame) -> DataFrame:
    """Distinct envelope instants of raw records (different offsets of one instant count once)."""
    return records.select(F.col("ingested_at").try_cast("timestamp").alias("run_at")).where(F.col("run_at").isNotNull()).distinct()


def missing_runs(records: DataFrame) -> DataFrame:
    """UTC hours between the first and last run in which no run landed.

    The hour grid is generated from the one-row span of run times, so its size
    is the number of hours covered, independent of the record volume."""
    runs = run_instants(records).select(hour_bucket("run_at").alias("hour_start")).distinct()
    span = runs.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return grid.join(runs, "hour_start", "left_anti")


def snapshot_completeness(stg: DataFrame) -> DataFrame:
    """Per run: stations reporting, stations known so far, new and missing stations.

    The running total is taken over per-run counts (one row per run), so the
    single ordered window is as long as the run history, not the data."""
    first_seen = stg.groupBy("station_id").agg(F.min("ingested_at").alias("ingested_at"))
    new_per_run = first_seen.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("new_stations"))
    per_run = stg.groupBy("ingested_at").agg(F.count_distinct("station_id").alias("stations_reporting"))
    joined = per_run.join(new_per_run, "ingested_at", "left").fillna(0, ["new_stations"])
    cumulative = Window.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "ingested_at",
        "stations_reporting",
        F.sum("new_stations").over(cumulative).alias("known_stations"),
        F.col("new_stations").cast("bigint").alias("new_stations"),
    ).select(
        "ingested_at",
        "stations_reporting",
        "known_stations",
        "new_stations",
        (F.col("known_stations") - F.col("stations_reporting")).alias("missing_stations"),
    )


def _file_duplicates(records: DataFrame, feed: str) -> DataFrame:
    distinct_rows = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("source_file")
        .agg(
            F.count_distinct("loaded_at").alias("loads"),
            F.count_distinct("ingested_at").alias("envelopes"),
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where((F.col("loads") > 1) | (F.col("distinct_rows") < F.col("row_count")))
        .select(F.lit(feed).alias("feed"), "source_file", "loads", "envelopes", "row_count", "distinct_rows")
    )


def duplicate_loads_report(avail_records: DataFrame, station_records: DataFrame) -> DataFrame:
    """Raw files loaded more than once or holding identical copies of rows."""
    return _file_duplicates(avail_records, "availability").unionByName(_file_duplicates(station_records, "stations"))


def _loads(records: DataFrame, feed: str) -> DataFrame:
    return records.select(
        F.lit(feed).alias("feed"), "source_file", "ingested_at", "loaded_at"
    ).distinct().withColumn("run_at", F.col("ingested_at").try_cast("timestamp"))


def load_latency_report(avail_records: DataFrame, station_records: DataFrame) -> DataFrame:
    """Per loaded file: delay from run time to load time, and whether it arrived out of order.

    A load is out of order when the same feed has a load with a later run time
    and an earlier load time.  The earliest load time of all later runs is a
    suffix minimum over the per-run minima (one row per run), joined back to
    the loads, so no load is compared with every other load."""
    loads = _loads(avail_records, "availability").unionByName(_loads(station_records, "stations"))
    per_run = loads.groupBy("feed", "run_at").agg(F.min("loaded_at").alias("first_load"))
    later_runs = Window.partitionBy("feed").orderBy(F.col("run_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_run = per_run.withColumn("later_first_load", F.min("first_load").over(later_runs)).select(
        "feed", "run_at", "later_first_load"
    )
    joined = loads.join(per_run, ["feed", "run_at"], "left")
    return joined.select(
        "feed",
        "source_file",
        "run_at",
        "loaded_at",
        _seconds_between(F.col("loaded_at"), F.col("run_at")).alias("delay_s"),
        F.coalesce(F.col("later_first_load") < F.col("loaded_at"), F.lit(False)).alias("out_of_order"),
    )


def quarantine_reason() -> Column:
    """Why an availability record fails validation, null when it passes."""
    return (
        F.when(F.col("stationcode").isNull(), F.lit("null_station"))
        .when(F.col("numbikesavailable").isNull(), F.lit("null_bikes"))
    )


def record_quarantine(records: DataFrame) -> DataFrame:
    """Availability records lacking a station code or bike count, with the reason."""
    return records.select(
        "source_file", "pos", "loaded_at", "stationcode", quarantine_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


def station_history_scd2(typed_stations: DataFrame) -> DataFrame:
    """Validity periods of each station's attributes, closures included.

    One version per (station, envelope instant), then consecutive versions with
    equal attributes (null equals null) merge into one period."""
    versions = latest_per_key(
        typed_stations.where(F.col("station_id").isNotNull()),
        ["station_id", "ingested_at"],
        [*load_order(), *station_content_order()],
    ).select("station_id", "station_name", "capacity", "latitude", "longitude", "ingested_at")
    w = Window.partitionBy("station_id").orderBy("ingested_at")
    attrs = ["station_name", "capacity", "latitude", "longitude"]
    same = None
    for a in attrs:
        cond = F.lag(a, 1).over(w).eqNullSafe(F.col(a))
        same = cond if same is None else same & cond
    first = F.row_number().over(w) == 1
    starts = versions.withColumn("__start", (first | ~same).cast("int"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    periods = (
        starts.withColumn("__period", F.sum("__start").over(running))
        .groupBy("station_id", "__period")
        .agg(
            *[F.min_by(a, "ingested_at").alias(a) for a in attrs],
            F.min("ingested_at").alias("valid_from"),
        )
    )
    pw = Window.partitionBy("station_id").orderBy("valid_from")
    return periods.withColumn("valid_to", F.lead("valid_from", 1).over(pw)).select(
        "station_id", *attrs, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def district_hourly_availability(mart: DataFrame) -> DataFrame:
    """Hourly availability rolled up per district (a null district is its own group)."""
    return (
        mart.where(F.col("hour_bucket").isNotNull())
        .groupBy("city_district", "hour_bucket")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.sum("sample_count").alias("readings"),
            F.sum("avg_bikes_available").alias("bikes"),
            F.sum("capacity").alias("capacity"),
            F.count_if(F.col("max_bikes") == 0).alias("empty_stations"),
        )
    )


def network_run_totals(stg: DataFrame) -> DataFrame:
    """Network-wide totals per run."""
    return stg.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("bikes_available").alias("bikes"),
        F.sum("electric_bikes").alias("electric"),
        F.sum("docks_available").alias("docks"),
        F.count_if(F.col("bikes_available") == 0).alias("empty_stations"),
        F.count_if(F.col("docks_available") == 0).alias("full_stations"),
    )


def empty_full_share_daily(stg: DataFrame) -> DataFrame:
    """Per station and UTC day: share of readings with no bike and with no free dock."""
    return (
        timed(stg)
        .groupBy("station_id", F.to_date("updated_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg((F.col("bikes_available") == 0).cast("double")).alias("empty_share"),
            F.avg((F.col("docks_available") == 0).cast("double")).alias("full_share"),
        )
    )


def rebalancing_candidates(latest: DataFrame, stations: DataFrame, top: int = 5) -> DataFrame:
    """Per district, the emptiest and fullest stations of the latest run, whose readings are ``latest``."""
    with_dim = latest.select("station_id", "bikes_available").join(
        stations.where(F.col("city_district").isNotNull()).select("station_id", "city_district", "capacity"),
        "station_id",
        "inner",
    ).withColumn("fill_ratio", _ratio(F.col("bikes_available"), F.col("capacity")))
    empty = top_n_per_key(with_dim, ["city_district"], [F.col("fill_ratio").asc(), F.col("station_id").asc()], top)
    full = top_n_per_key(with_dim, ["city_district"], [F.col("fill_ratio").desc(), F.col("station_id").asc()], top)
    cols = ["city_district", "kind", "rank", "station_id", "bikes_available", "capacity", "fill_ratio"]
    return empty.withColumn("kind", F.lit("empty")).select(*cols).unionByName(
        full.withColumn("kind", F.lit("full")).select(*cols)
    )


def bike_flow_hourly(stg: DataFrame) -> DataFrame:
    """Bike arrivals and departures per station and hour from run-to-run changes."""
    rows = previous_value(
        stg.select("station_id", "ingested_at", "bikes_available"),
        ["station_id"], ["ingested_at"], F.col("bikes_available"), "previous_bikes", chunk=_run_day(),
    )
    deltas = rows.select(
        "station_id",
        "ingested_at",
        (F.col("bikes_available") - F.col("previous_bikes")).alias("delta"),
    ).where(F.col("delta").isNotNull())
    return deltas.groupBy("station_id", hour_bucket("ingested_at").alias("hour_bucket")).agg(
        F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0)).cast("bigint").alias("arrivals"),
        F.coalesce(F.sum(F.when(F.col("delta") < 0, -F.col("delta"))), F.lit(0)).cast("bigint").alias("departures"),
        F.count(F.lit(1)).alias("transitions"),
    )


def station_outage_periods(stg: DataFrame) -> DataFrame:
    """Periods when a station was uninstalled or not renting (null flags count as in service)."""
    out = F.coalesce(~F.col("is_installed"), F.lit(False)) | F.coalesce(~F.col("is_renting"), F.lit(False))
    rows = stg.select("station_id", "ingested_at", out.alias("out"))
    labelled = label_islands(
        rows, ["station_id"], "ingested_at", F.col("out"), chunk=_run_day(),
        next_when=~F.col("out"), next_of=F.col("ingested_at"), next_col="next_in_service",
    )
    return (
        labelled.where(F.col("island").isNotNull())
        .groupBy("station_id", "island")
        .agg(
            F.min("ingested_at").alias("outage_start"),
            F.max_by("next_in_service", "ingested_at").alias("outage_end"),
            F.count(F.lit(1)).alias("runs"),
        )
        .select("station_id", "outage_start", "outage_end", "runs")
    )


def station_uptime_daily(stg: DataFrame) -> DataFrame:
    """Per station and UTC day of the run: share of runs installed, renting and returning."""
    in_service = F.coalesce(F.col("is_installed") & F.col("is_renting") & F.col("is_returning"), F.lit(False))
    return (
        stg.groupBy("station_id", F.to_date("ingested_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("runs"), F.count_if(in_service).alias("in_service_runs"))
        .withColumn("uptime", F.col("in_service_runs").cast("double") / F.col("runs").cast("double"))
    )


def electric_share_by_district_daily(stg: DataFrame, stations: DataFrame) -> DataFrame:
    """Share of available bikes that are electric, per district and UTC day."""
    rows = attach_dimension(
        timed(stg).select("station_id", "updated_at", "mechanical_bikes", "electric_bikes"),
        stations,
        "station_id",
        ["city_district"],
    )
    counted = F.col("mechanical_bikes").isNotNull() & F.col("electric_bikes").isNotNull()
    agg = rows.groupBy("city_district", F.to_date("updated_at").alias("day")).agg(
        F.count_if(counted).alias("readings"),
        F.coalesce(F.sum(F.when(counted, F.col("electric_bikes"))), F.lit(0)).cast("bigint").alias("electric"),
        F.coalesce(F.sum(F.when(counted, F.col("mechanical_bikes"))), F.lit(0)).cast("bigint").alias("mechanical"),
    )
    return agg.withColumn("electric_share", _ratio(F.col("electric"), F.col("electric") + F.col("mechanical")))


def consistency_report(stg: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station, readings whose counts contradict each other or the station's capacity."""
    rows = attach_dimension(stg, stations, "station_id", ["capacity"])
    b, d, m, e = (F.col(c) for c in ["bikes_available", "docks_available", "mechanical_bikes", "electric_bikes"])
    over = (b + d) > F.col("capacity")
    mismatch = m.isNotNull() & e.isNotNull() & b.isNotNull() & ((m + e) != b)
    negative = (b < 0) | (d < 0) | (m < 0) | (e < 0)
    return rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(over).alias("over_capacity"),
        F.count_if(mismatch).alias("parts_mismatch"),
        F.count_if(negative).alias("negative"),
    )


def orphan_readings(stg: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations that report availability but have no row in the station dimension."""
    orphans = stg.join(stations.select("station_id"), "station_id", "left_anti")
    return orphans.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.max_by("station_name", "ingested_at").alias("last_name"),
    )


def station_feed_diff(typed_stations: DataFrame) -> DataFrame:
    """Per station-feed version: stations, and how many were added, removed or changed.

    Version numbers come from the distinct instants (one row per version).  Each
    version's stations are joined with the previous version's on
    (station, version number), so stations are compared only with themselves."""
    instants = typed_stations.select("ingested_at").where(F.col("ingested_at").isNotNull()).distinct()
    versions = instants.withColumn("v", F.row_number().over(Window.orderBy("ingested_at")))
    members = latest_per_key(
        typed_stations.where(F.col("station_id").isNotNull()),
        ["ingested_at", "station_id"],
        [*load_order(), *station_content_order()],
    ).join(versions, "ingested_at").select(
        "v", "station_id", F.struct("station_name", "capacity", "longitude", "latitude").alias("attrs")
    )
    previous = members.select((F.col("v") + 1).alias("v"), "station_id", F.col("attrs").alias("prev_attrs"))
    paired = members.join(previous, ["v", "station_id"], "full_outer")
    names = ["station_name", "capacity", "longitude", "latitude"]
    differs = None
    for n in names:
        c = ~F.col(f"attrs.{n}").eqNullSafe(F.col(f"prev_attrs.{n}"))
        differs = c if differs is None else differs | c
    counts = paired.groupBy("v").agg(
        F.count_if(F.col("attrs").isNotNull()).alias("stations"),
        F.count_if(F.col("attrs").isNotNull() & F.col("prev_attrs").isNull()).alias("added"),
        F.count_if(F.col("attrs").isNull() & F.col("prev_attrs").isNotNull()).alias("removed"),
        F.count_if(F.col("attrs").isNotNull() & F.col("prev_attrs").isNotNull() & differs).alias("changed"),
    )
    return versions.join(counts, "v", "left").select(
        F.col("ingested_at").alias("version_at"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["stations", "added", "removed", "changed"]],
    )


def weekly_profile_median(stg: DataFrame) -> DataFrame:
    """Exact lower median of bikes per station, weekday and hour of day.

    ``percentile_disc(0.5)`` is the smallest value with at least half of the
    readings at or below it.  The aggregate keeps one count per distinct value
    and merges partial counts across the shuffle, so a group's state is bounded
    by the station's range of bike counts, not by the length of its history."""
    return (
        timed(stg)
        .groupBy(
            "station_id",
            weekday_sunday0("updated_at").alias("day_of_week"),
            hour_of_day("updated_at").alias("hour_of_day"),
        )
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY bikes_available)").cast("bigint").alias("median_bikes"),
        )
    )


def peak_demand_hour(stg: DataFrame) -> DataFrame:
    """Per station, the UTC hour of day with the lowest mean bike count (ties to the earlier hour)."""
    hourly = timed(stg).groupBy("station_id", hour_of_day("updated_at").alias("hour_of_day")).agg(
        F.avg("bikes_available").alias("avg_bikes")
    )
    w = Window.partitionBy("station_id")
    with_count = hourly.withColumn("hours_observed", F.count(F.lit(1)).over(w))
    return latest_per_key(with_count, ["station_id"], [F.col("avg_bikes").asc(), F.col("hour_of_day").asc()]).select(
        "station_id", "hour_of_day", "avg_bikes", "hours_observed"
    )


def hourly_rollup_cube(mart: DataFrame) -> DataFrame:
    """Hourly readings and bikes at station, district and network level in one pass (a rollup)."""
    rolled = (
        mart.where(F.col("hour_bucket").isNotNull())
        .rollup("hour_bucket", "city_district", "station_id")
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("stations"),
            F.sum("sample_count").alias("readings"),
            F.sum("avg_bikes_available").alias("bikes"),
        )
    )
    level = F.when(F.col("gid") == 0, "station").when(F.col("gid") == 1, "district").when(F.col("gid") == 3, "network")
    return rolled.withColumn("level", level).where(F.col("level").isNotNull()).select(
        "level", "hour_bucket", "city_district", "station_id", "stations", "readings", "bikes"
    )


def daily_station_summary(stg: DataFrame) -> DataFrame:
    """Per station and UTC day: readings, bike range and means, hours with data."""
    return (
        timed(stg)
        .groupBy("station_id", F.to_date("updated_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("bikes_available").alias("min_bikes"),
            F.max("bikes_available").alias("max_bikes"),
            F.avg("bikes_available").alias("avg_bikes"),
            F.avg("docks_available").alias("avg_docks"),
            F.count_distinct(F.hour("updated_at")).alias("hours_with_data"),
        )
    )


def hourly_gap_fill(mart: DataFrame) -> DataFrame:
    """Complete hourly series per station, carrying the last known hourly mean forward."""
    rows = mart.where(F.col("hour_bucket").isNotNull()).select("station_id", "hour_bucket", "avg_bikes_available")
    spans = rows.groupBy("station_id").agg(F.min("hour_bucket").alias("lo"), F.max("hour_bucket").alias("hi"))
    grid = spans.select("station_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_bucket"))
    filled = grid.join(rows, ["station_id", "hour_bucket"], "left")
    carried = carry_forward(
        filled, ["station_id"], ["hour_bucket"], F.col("avg_bikes_available"), "bikes_available",
        chunk=F.to_date("hour_bucket"),
    )
    return carried.select(
        "station_id",
        "hour_bucket",
        "bikes_available",
        F.col("avg_bikes_available").isNull().alias("carried"),
    )


def station_asof_enrichment(stg: DataFrame, valid_stations: DataFrame) -> DataFrame:
    """Each reading with the station version current at its run time (an as-of join).

    Versions and readings of a station are merged into one time-ordered stream
    (a version sorts before a reading at the same instant) and the latest
    version is carried forward; no reading is paired with every version."""
    versions = latest_per_key(
        valid_stations,
        ["station_id", "ingested_at"],
        [*load_order(), *station_content_order()],
    ).select(
        "station_id",
        F.col("ingested_at").alias("t"),
        F.lit(0).alias("kind"),
        F.struct(F.col("station_name"), F.col("capacity"), F.col("ingested_at").alias("version_at")).alias("version"),
        F.lit(None).cast("bigint").alias("bikes_available"),
    )
    readings = stg.select(
        "station_id",
        F.col("ingested_at").alias("t"),
        F.lit(1).alias("kind"),
        F.lit(None).cast(versions.schema["version"].dataType).alias("version"),
        "bikes_available",
    )
    merged = carry_forward(
        versions.unionByName(readings), ["station_id"], ["t", "kind"], F.col("version"), "current", chunk=F.to_date("t")
    )
    return merged.where(F.col("kind") == 1).select(
        "station_id",
        F.col("t").alias("ingested_at"),
        "bikes_available",
        F.col("current.station_name").alias("station_name"),
        F.col("current.capacity").alias("capacity"),
        F.col("current.version_at").alias("version_at"),
        _ratio(F.col("bikes_available"), F.col("current.capacity")).alias("fill_ratio"),
    )


def station_capacity_changes(typed_stations: DataFrame) -> DataFrame:
    """Per station, every change of declared capacity between consecutive station-feed
    versions in which the station appears; a capacity that becomes or stops being null
    also counts, to surface data errors next to real dock expansions.

    Each version contributes one record per station (the one the feed diff compares), so
    the per-station window holds one row per version: it grows with the number of
    versions, never with how many raw copies a station's records have."""
    members = latest_per_key(
        typed_stations.where(F.col("station_id").isNotNull() & F.col("ingested_at").isNotNull()),
        ["ingested_at", "station_id"],
        [*load_order(), *station_content_order()],
    ).select("station_id", "ingested_at", "capacity")
    previous = F.lag(F.struct(F.col("ingested_at").alias("at"), F.col("capacity").alias("capacity"))).over(
        Window.partitionBy("station_id").orderBy("ingested_at")
    )
    return (
        members.withColumn("prev", previous)
        .where(F.col("prev").isNotNull() & ~F.col("capacity").eqNullSafe(F.col("prev.capacity")))
        .select(
            "station_id",
            F.col("prev.at").alias("previous_at"),
            F.col("ingested_at").alias("changed_at"),
            F.col("prev.capacity").alias("previous_capacity"),
            "capacity",
            (F.col("capacity") - F.col("prev.capacity")).alias("capacity_delta"),
        )
    )


def district_daily_profile(stg: DataFrame, stations: DataFrame) -> DataFrame:
    """Per district, weekday (0 = Sunday) and UTC hour of day over all history: stations
    seen, readings, mean bikes and mean fill ratio (bikes over the station's current
    capacity, over the readings whose station has one).  Readings without an event time
    are left out; stations without a dimension row form the null district.

    Readings are first summed per (station, weekday, hour) -- at most 168 rows per station,
    so a busy station collapses map-side -- and only those sums meet the dimension."""
    cells = stg.where(F.col("updated_at").isNotNull()).groupBy(
        "station_id",
        weekday_sunday0("updated_at").alias("day_of_week"),
        hour_of_day("updated_at").alias("hour_of_day"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("bikes_available").alias("bikes"))
    with_dim = attach_dimension(cells, stations, "station_id", ["city_district", "capacity"])
    has_capacity = F.col("capacity").isNotNull()
    return with_dim.groupBy("city_district", "day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("n").alias("readings"),
        (F.sum("bikes") / F.sum("n")).alias("avg_bikes_available"),
        (F.sum(F.when(has_capacity, F.col("bikes") / F.col("capacity"))) / F.sum(F.when(has_capacity, F.col("n")))).alias(
            "avg_fill_ratio"
        ),
    )
