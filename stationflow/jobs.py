"""Job entry points: each takes a session and the folder holding the stored
tables, and returns the job's result as a lazy DataFrame.

These are the functions a scheduler calls.  They only wire table readers to
the transforms in :mod:`stationflow.plans`, :mod:`stationflow.sources` and
:mod:`stationflow.streaming`, where the work is described.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.plans import forecast, incremental, landing, marts, neighbours, planning, profile, quality, refresh, reports, sketches, staging
from stationflow.session import configure, scratch_dir
from stationflow.sinks import tables
from stationflow.sources import landed, raw
from stationflow.sources.tables import avail_records, landed_files, station_records


def _stg(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    records = avail_records(spark, base_dir)
    stations = station_records(spark, base_dir)
    return staging.stg_availability(records), staging.stg_stations(stations, records)


# ---- staging steps -------------------------------------------------------

def availability_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every availability record cast and renamed, before any filter or dedup."""
    return staging.availability_typed(avail_records(configure(spark), base_dir))


def availability_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Availability records with both a station code and a bike count."""
    return staging.availability_valid(avail_records(configure(spark), base_dir))


def stations_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station record cast and renamed, before any filter or ranking."""
    return staging.type_stations(station_records(configure(spark), base_dir))


def stations_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station records with a code and a strictly positive capacity."""
    return staging.stations_valid(station_records(configure(spark), base_dir))


def stations_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest valid version of each station, without district."""
    return staging.stations_latest(station_records(configure(spark), base_dir))


def district_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest district per station code from the unfiltered availability feed."""
    return staging.district_lookup(avail_records(configure(spark), base_dir))


# ---- models --------------------------------------------------------------

def stg_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, deduplicated availability series."""
    return staging.stg_availability(avail_records(configure(spark), base_dir))


def stg_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current station dimension with district."""
    configure(spark)
    return staging.stg_stations(station_records(spark, base_dir), avail_records(spark, base_dir))


def mart_station_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly availability per station."""
    return marts.mart_station_availability(*_stg(spark, base_dir))


def mart_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday-by-hour availability profile per station."""
    return marts.mart_demand_forecast(*_stg(spark, base_dir))


# ---- reports on the staged series -----------------------------------------

def availability_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with the current attributes of their station."""
    return reports.availability_enriched(*_stg(spark, base_dir))


def time_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour bucket, weekday and hour of day of each reading."""
    return reports.time_parts(stg_availability(spark, base_dir))


def rolling_24h_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 24-hour mean of available bikes at every reading."""
    return reports.rolling_24h_availability(stg_availability(spark, base_dir))


def district_empty_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day, the ten districts where stations were most often empty."""
    return reports.district_empty_rankings(availability_enriched(spark, base_dir))


def cross_feed_station_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's latest availability record compared with its description."""
    return reports.cross_feed_station_reconciliation(*_stg(spark, base_dir))


def empty_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of consecutive runs in which a station had no bike."""
    return reports.empty_episodes(stg_availability(spark, base_dir))


def station_current_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live board of each station's latest reading."""
    return reports.station_current_status(*_stg(spark, base_dir))


def distinct_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physical readings, stale repeats counted once."""
    return reports.distinct_readings(stg_availability(spark, base_dir))


def stale_sensor_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches where a station kept sending the same reading."""
    return reports.stale_sensor_episodes(stg_availability(spark, base_dir))


def reading_lag_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, how old the readings were when fetched."""
    return reports.reading_lag_by_run(stg_availability(spark, base_dir))


def missing_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which no availability run landed."""
    return reports.missing_runs(avail_records(configure(spark), base_dir))


def snapshot_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, stations reporting, new and missing."""
    return reports.snapshot_completeness(stg_availability(spark, base_dir))


def duplicate_loads_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw files loaded more than once or holding identical rows."""
    configure(spark)
    return reports.duplicate_loads_report(avail_records(spark, base_dir), station_records(spark, base_dir))


def load_latency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loaded file, the delay from run to load and out-of-order arrival."""
    configure(spark)
    return reports.load_latency_report(avail_records(spark, base_dir), station_records(spark, base_dir))


def station_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity periods of each station's attributes."""
    return reports.station_history_scd2(staging.type_stations(station_records(configure(spark), base_dir)))


def station_asof_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with the station version current at their run time."""
    configure(spark)
    stg = staging.stg_availability(avail_records(spark, base_dir))
    return reports.station_asof_enrichment(stg, staging.stations_valid(station_records(spark, base_dir)))


def district_hourly_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly availability per district from the station-hour mart."""
    return reports.district_hourly_availability(mart_station_availability(spark, base_dir))


def network_run_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network-wide totals per run."""
    return reports.network_run_totals(stg_availability(spark, base_dir))


def empty_full_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and day, the share of empty and full readings."""
    return reports.empty_full_share_daily(stg_availability(spark, base_dir))


def rebalancing_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district, the emptiest and fullest stations of the latest run."""
    latest = staging.latest_run_readings(avail_records(configure(spark), base_dir))
    return reports.rebalancing_candidates(latest, stg_stations(spark, base_dir))


def rebalancing_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Truck moves within each district for the latest run, nearest pairs first."""
    latest = staging.latest_run_readings(avail_records(configure(spark), base_dir))
    return planning.rebalancing_moves(latest, stg_stations(spark, base_dir))


def unmet_demand_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures lost while stations stood empty, per station and hour of day."""
    return planning.unmet_demand_estimate(stg_availability(spark, base_dir))


def station_hourly_local_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly availability per station by the operator's local time."""
    return planning.station_hourly_local_time(mart_station_availability(spark, base_dir))


def mart_restatement_report(spark: SparkSession, base_dir: str, loaded_before: str = "2026-03-09 00:00:00") -> DataFrame:
    """Station-hours before a time (UTC) that records loaded since then have restated."""
    avail, stations = avail_records(configure(spark), base_dir), station_records(spark, base_dir)
    known = F.col("loaded_at") < F.lit(loaded_before).cast("timestamp")
    before, after = (
        marts.mart_station_availability(staging.stg_availability(a), staging.stg_stations(s, a)) for a, s in [(avail.where(known), stations.where(known)), (avail, stations)]
    )
    return planning.mart_restatement_report(before, after, loaded_before)


def bike_flow_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated bike arrivals and departures per station and hour."""
    return reports.bike_flow_hourly(stg_availability(spark, base_dir))


def station_outage_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods when a station was uninstalled or not renting."""
    return reports.station_outage_periods(stg_availability(spark, base_dir))


def station_uptime_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and day, the share of runs fully in service."""
    return reports.station_uptime_daily(stg_availability(spark, base_dir))


def electric_share_by_district_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of available bikes that are electric, per district and day."""
    return reports.electric_share_by_district_daily(*_stg(spark, base_dir))


def consistency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, readings whose counts contradict each other or the capacity."""
    return reports.consistency_report(*_stg(spark, base_dir))


def orphan_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations reporting availability with no dimension row."""
    return reports.orphan_readings(*_stg(spark, base_dir))


def station_feed_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station-feed version, stations added, removed or changed."""
    return reports.station_feed_diff(staging.type_stations(station_records(configure(spark), base_dir)))


def station_capacity_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, each change of declared capacity between station-feed versions."""
    return reports.station_capacity_changes(staging.type_stations(station_records(configure(spark), base_dir)))


def district_daily_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district, weekday and hour of day: readings, mean bikes and mean fill ratio."""
    return reports.district_daily_profile(*_stg(spark, base_dir))


def weekly_profile_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median bike count per station, weekday and hour."""
    return reports.weekly_profile_median(stg_availability(spark, base_dir))


def peak_demand_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, the hour of day with the fewest bikes on average."""
    return reports.peak_demand_hour(stg_availability(spark, base_dir))


def hourly_rollup_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly bikes and readings at network, district and station level."""
    return reports.hourly_rollup_cube(mart_station_availability(spark, base_dir))


def daily_station_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and day: readings, bike range, means and hours with data."""
    return reports.daily_station_summary(stg_availability(spark, base_dir))


def hourly_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete hourly series per station with the last mean carried forward."""
    return reports.hourly_gap_fill(mart_station_availability(spark, base_dir))


def record_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set aside availability records lacking a station code or bike count, with the reason.

    The failing rows are written to a quarantine table, the others to the table that staging goes on with."""
    records, root = avail_records(configure(spark), base_dir), scratch_dir(spark, "quarantine")
    tables.overwrite(staging.availability_valid(records), f"{root}/availability_valid")
    return tables.materialize(spark, reports.record_quarantine(records), f"{root}/avail_records")


# ---- data-quality checks ----------------------------------------------------

def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts per typed availability column."""
    return quality.check_not_null(availability_typed(spark, base_dir))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated station codes in the raw station records and in the dimension."""
    configure(spark)
    return quality.check_unique(stations_typed(spark, base_dir), stg_stations(spark, base_dir))


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time parts in range and flags in OUI or NON."""
    return quality.check_accepted_values(time_parts(spark, base_dir), avail_records(spark, base_dir))


# ---- landed documents -------------------------------------------------------

def flatten_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record of every landed document."""
    return landed.flatten_records(landed_files(configure(spark), base_dir))


def availability_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Availability records of the landed documents in the declared schema."""
    return landed.availability_feed(landed_files(configure(spark), base_dir))


def station_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station records of the landed documents in the declared schema."""
    return landed.station_feed(landed_files(configure(spark), base_dir))


def landed_stg_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """The availability staging series built straight from landed documents."""
    docs = landed_files(configure(spark), base_dir)
    return staging.stg_availability(landed.availability_records_from_landed(docs))


def landed_stg_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station dimension built straight from landed documents of both feeds."""
    docs = landed_files(configure(spark), base_dir)
    return staging.stg_stations(landed.station_records_from_landed(docs), landed.availability_records_from_landed(docs))


def landed_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, loads, records and repeated loads per feed and day."""
    return landed.landed_file_inventory(landed_files(configure(spark), base_dir))


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undeclared record keys and declared keys that records lack."""
    return landed.schema_drift_report(landed_files(configure(spark), base_dir))


def json_number_coercion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How numeric fields arrive in landed documents."""
    return landed.json_number_coercion_report(landed_files(configure(spark), base_dir))


def check_non_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files whose current version holds no records."""
    return landed.check_non_empty(landed_files(configure(spark), base_dir))


def document_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate landed documents; quarantine the invalid ones and load only valid ones.

    The checked documents are stored once; invalid ones then go to a quarantine
    table with their reason and valid ones to the raw tables, both read from
    that stored copy.  The validation result itself is returned."""
    docs = landed_files(configure(spark), base_dir)
    root = scratch_dir(spark, "document_validation")
    checked = tables.materialize(spark, landed.validate_documents(docs), f"{root}/validated")
    tables.overwrite(checked.where(~checked.valid).select("source_file", "loaded_at", "reason", "body"), f"{root}/quarantine")
    raw.write_raw_tables(checked.where(checked.valid).select("source_file", "loaded_at", "body"), f"{root}/raw")
    return checked.select(*landed.VALIDATION_COLUMNS)


def raw_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load landed documents into the two raw tables and summarise each raw row."""
    docs = landed_files(configure(spark), base_dir)
    paths = raw.write_raw_tables(docs, scratch_dir(spark, "raw"), mode="overwrite")
    parts = [raw.raw_summary(tables.read(spark, paths[feed]), feed) for feed in raw.RAW_TABLES]
    return parts[0].unionByName(parts[1])


# ---- landing ----------------------------------------------------------------

def snapshot_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed availability file, its envelope summary."""
    return landing.snapshot_envelope(avail_records(configure(spark), base_dir))


def landing_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour- and day-partitioned landing paths of every run."""
    return landing.landing_paths(avail_records(configure(spark), base_dir))


def _land(spark: SparkSession, documents: DataFrame, name: str) -> DataFrame:
    root = scratch_dir(spark, name)
    written = landing.land_documents(documents, f"{root}/landing", name)
    return tables.materialize(spark, written, f"{root}/manifest")


def ingest_availability_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every fetched availability file as one JSON envelope in its hour folder."""
    return _land(spark, landing.availability_documents(avail_records(configure(spark), base_dir)), "availability")


def ingest_station_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land station runs as one JSON document per day file, the day's last run winning."""
    return _land(spark, landing.station_documents(station_records(configure(spark), base_dir)), "stations")


# ---- publishing and incremental maintenance ---------------------------------

def full_refresh(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild and publish staging and both marts, then run the quality suite.

    Tables published before in ``warehouse`` are replaced; without one, a new folder is used."""
    configure(spark)
    return refresh.full_refresh(spark, avail_records(spark, base_dir), station_records(spark, base_dir), warehouse or scratch_dir(spark, "warehouse"))


def quality_report(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the four relations, then run the seventeen declared checks on them."""
    configure(spark)
    published = refresh.publish(spark, avail_records(spark, base_dir), station_records(spark, base_dir), warehouse or scratch_dir(spark, "warehouse"))
    return refresh.run_quality(published)


def landed_full_refresh(spark: SparkSession, base_dir: str, warehouse: str | None = None, loaded_before: tuple[str, ...] = ("2026-03-01 18:00:00",)) -> DataFrame:
    """From landed files to published marts: load the raw tables, stage from them, publish and check.

    Runs once for the files loaded before each given time (UTC) and then for all; every run adds the files that the
    raw tables in ``warehouse`` lack and replaces the marts.  Returns the hourly mart as any session finds it."""
    files = landed_files(configure(spark), base_dir)
    warehouse = warehouse or scratch_dir(spark, "warehouse")
    for end in loaded_before:
        refresh.landed_refresh(spark, files.where(F.col("loaded_at") < F.lit(end).cast("timestamp")), warehouse)
    return refresh.landed_refresh(spark, files, warehouse).store.read("mart_station_availability")


def mart_releases(spark: SparkSession, base_dir: str, warehouse: str | None = None, loaded_before: tuple[str, ...] = ("2026-03-09 00:00:00",)) -> DataFrame:
    """Publish a release of the records loaded before each given time (UTC), then one of all records.

    Returns the rows of every relation of every release, read back from ``warehouse``, and which release is live."""
    avail, stations = avail_records(configure(spark), base_dir), station_records(spark, base_dir)
    warehouse = warehouse or scratch_dir(spark, "warehouse")
    for end in loaded_before:
        known = F.col("loaded_at") < F.lit(end).cast("timestamp")
        refresh.publish(spark, avail.where(known), stations.where(known), warehouse)
    return refresh.release_report(refresh.publish(spark, avail, stations, warehouse).store)


def station_dim_merge(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert station files into a stored current-station table, one load day at a time.

    A later run with the same ``warehouse`` merges only files that are new."""
    return incremental.station_dim_merge(spark, station_records(configure(spark), base_dir), warehouse or scratch_dir(spark, "station_dim"))


def mart_incremental_refresh(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Keep the hourly mart current batch by batch, recomputing only touched station-hours.

    A later run with the same ``warehouse`` goes on where the last one ended."""
    configure(spark)
    root = warehouse or scratch_dir(spark, "incremental_mart")
    return incremental.mart_incremental_refresh(spark, avail_records(spark, base_dir), station_records(spark, base_dir), root)


def profile_incremental_refresh(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Keep the weekday-by-hour profile current from each load day, without rereading earlier ones.

    A later run with the same ``warehouse`` goes on where the last one ended."""
    configure(spark)
    root = warehouse or scratch_dir(spark, "profile")
    return profile.profile_incremental_refresh(spark, avail_records(spark, base_dir), station_records(spark, base_dir), root)


def mart_partitioned_export(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the hourly mart partitioned by UTC day, replacing the days it holds, and report each partition."""
    path = f"{warehouse or scratch_dir(spark, 'export')}/mart_station_availability"
    incremental.export_partitioned(mart_station_availability(spark, base_dir), path)
    return incremental.partition_report(spark, path)


def backfill_hour_range(
    spark: SparkSession, base_dir: str, start: str = "2026-03-05 00:00:00", end: str = "2026-03-07 00:00:00", warehouse: str | None = None
) -> DataFrame:
    """Rebuild the stored hourly mart for the hours in ``[start, end)`` (UTC) only.

    Works on the mart that :func:`mart_partitioned_export` keeps in ``warehouse``, which is exported first if it is
    not there; only the day partitions that the range touches are rewritten."""
    configure(spark)
    root = scratch_dir(spark, "backfill")
    stg_a, stg_s = _stg(spark, base_dir)
    stg_a = tables.materialize(spark, stg_a, f"{root}/stg_availability")
    stg_s = tables.materialize(spark, stg_s, f"{root}/stg_stations")
    path = f"{warehouse or root}/mart_station_availability"
    if not tables.exists(spark, path):
        incremental.export_partitioned(marts.mart_station_availability(stg_a, stg_s), path)
    return incremental.backfill_hours(spark, stg_a, stg_s, path, start, end, f"{root}/backfill_staging")


# ---- sketches and neighbours -------------------------------------------------

def approx_distinct_stations_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct reporting stations per event-time hour."""
    return sketches.approx_distinct_stations_hourly(availability_valid(spark, base_dir))


def approx_bikes_quantiles_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of available bikes per district."""
    return sketches.approx_bikes_quantiles_by_district(availability_enriched(spark, base_dir))


def approx_top_stations_by_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station codes with the most raw availability rows."""
    return sketches.approx_top_stations_by_rows(avail_records(configure(spark), base_dir))


def station_nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each station, its five nearest other stations by great-circle distance."""
    return neighbours.nearest_stations(stg_stations(spark, base_dir), k=5)


# ---- learned models ----------------------------------------------------------

def demand_forecast_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast hourly bike availability per station for the last two days of history."""
    return forecast.forecast_last_days(stg_availability(spark, base_dir))


def forecast_accuracy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and day of the forecast window, the error of the hourly forecast."""
    return forecast.forecast_accuracy(stg_availability(spark, base_dir))


def empty_risk_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk that each station is empty at its next run, learned from history."""
    return forecast.empty_risk(*_stg(spark, base_dir))
