"""Staging: typed, validated and deduplicated views of the raw feed records.

* ``stg_availability`` -- one reading per (station, run): the freshest record
  of each station in each envelope.  Overlapping pages, refetched runs and
  files loaded twice collapse here; readings are never merged across runs.
* ``stg_stations`` -- the current station dimension: the latest version with a
  positive capacity of each station, plus its district taken from the
  availability feed (the station feed has none).

Every step is a plain function of DataFrames so it can be reused by the
batch refresh, the streaming refresh and the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import instant, oui_flag
from stationflow.operators.dimension import attach_dimension
from stationflow.operators.latest import latest_per_key

STG_AVAILABILITY_COLUMNS = [
    "station_id",
    "station_name",
    "docks_available",
    "bikes_available",
    "mechanical_bikes",
    "electric_bikes",
    "is_installed",
    "is_renting",
    "is_returning",
    "updated_at",
    "latitude",
    "longitude",
    "ingested_at",
]
STATION_COLUMNS = ["station_id", "station_name", "capacity", "latitude", "longitude", "ingested_at"]
STG_STATIONS_COLUMNS = ["station_id", "station_name", "capacity", "latitude", "longitude", "city_district", "ingested_at"]


# What measures over time need of a reading, in the order in which they break ties between copies.
COUNTS = ["bikes_available", "docks_available", "mechanical_bikes", "electric_bikes"]


def load_order() -> list:
    """Tie order among copies of one record: later load, greater file name, lower array position."""
    return [F.col("loaded_at").desc(), F.col("source_file").desc(), F.col("pos").asc()]


def reading_content_order() -> list:
    """Final tie-break between non-identical copies that agree on every ranking key, so that a
    rerun always keeps the same row: larger counts and set values first, then names."""
    return [
        F.col("bikes_available").desc_nulls_last(),
        F.col("docks_available").desc_nulls_last(),
        F.col("mechanical_bikes").desc_nulls_last(),
        F.col("electric_bikes").desc_nulls_last(),
        F.col("is_installed").desc_nulls_last(),
        F.col("is_renting").desc_nulls_last(),
        F.col("is_returning").desc_nulls_last(),
        F.col("station_name").asc_nulls_last(),
        F.col("latitude").desc_nulls_last(),
        F.col("longitude").desc_nulls_last(),
    ]


def station_content_order() -> list:
    """Final tie-break between non-identical station copies that agree on every ranking key."""
    return [
        F.col("station_name").asc_nulls_last(),
        F.col("capacity").desc_nulls_last(),
        F.col("latitude").desc_nulls_last(),
        F.col("longitude").desc_nulls_last(),
    ]


def station_version_order() -> list:
    """Rank of station versions: latest envelope time, then load order, then content."""
    return [F.col("ingested_at").desc(), *load_order(), *station_content_order()]


def type_availability(records: DataFrame) -> DataFrame:
    """Cast and rename availability records into the staging shape, keeping lineage columns."""
    return records.select(
        "source_file",
        "pos",
        "loaded_at",
        F.col("stationcode").alias("station_id"),
        F.col("name").alias("station_name"),
        F.col("numdocksavailable").cast("bigint").alias("docks_available"),
        F.col("numbikesavailable").cast("bigint").alias("bikes_available"),
        F.col("mechanical").cast("bigint").alias("mechanical_bikes"),
        F.col("ebike").cast("bigint").alias("electric_bikes"),
        oui_flag("is_installed").alias("is_installed"),
        oui_flag("is_renting").alias("is_renting"),
        oui_flag("is_returning").alias("is_returning"),
        instant("duedate").alias("updated_at"),
        F.col("coordonnees_geo.lat").cast("double").alias("latitude"),
        F.col("coordonnees_geo.lon").cast("double").alias("longitude"),
        instant("ingested_at").alias("ingested_at"),
    )


def availability_typed(records: DataFrame) -> DataFrame:
    """Every availability record typed, before any filter (identification columns first)."""
    return type_availability(records).select("source_file", "pos", *STG_AVAILABILITY_COLUMNS)


def valid_availability(typed: DataFrame) -> DataFrame:
    """Readings that carry both a station code and a bike count; every other null stays."""
    return typed.where(F.col("station_id").isNotNull() & F.col("bikes_available").isNotNull())


def availability_valid(records: DataFrame) -> DataFrame:
    return valid_availability(availability_typed(records))


def reading_order() -> list:
    """Rank of a station's readings in one run: latest event time first (a missing time ranks first),
    then the later load, the greater file name and the lower position."""
    return [F.col("updated_at").desc_nulls_first(), *load_order(), *reading_content_order()]


def dedup_readings(valid: DataFrame) -> DataFrame:
    """One reading per (station, run), the first under :func:`reading_order`."""
    return latest_per_key(valid, ["station_id", "ingested_at"], reading_order())


def reading_counts(records: DataFrame) -> DataFrame:
    """The readings of :func:`stg_availability` with their counts and load order, but no names, positions or flags.

    Copies that only those could tell apart have the same counts, so they need not travel with the readings."""
    valid = valid_availability(type_availability(records))
    return dedup_counts(valid.select("station_id", "ingested_at", "updated_at", "loaded_at", "source_file", "pos", *COUNTS))


def dedup_counts(counts: DataFrame) -> DataFrame:
    """One row of :func:`reading_counts` per (station, run), the one that :func:`dedup_readings` would keep."""
    order = [F.col("updated_at").desc_nulls_first(), *load_order(), *[F.col(c).desc_nulls_last() for c in COUNTS]]
    return latest_per_key(counts, ["station_id", "ingested_at"], order)


def stg_availability(records: DataFrame) -> DataFrame:
    """The clean availability series, one row per (station_id, ingested_at)."""
    return dedup_readings(valid_availability(type_availability(records))).select(*STG_AVAILABILITY_COLUMNS)


def latest_run_readings(records: DataFrame) -> DataFrame:
    """The rows of :func:`stg_availability` of the latest run; records of other runs are left out before the dedup."""
    valid = valid_availability(type_availability(records))
    last = valid.agg(F.max("ingested_at").alias("ingested_at"))  # one row
    return dedup_readings(valid.join(F.broadcast(last), "ingested_at")).select(*STG_AVAILABILITY_COLUMNS)


def type_stations(records: DataFrame) -> DataFrame:
    """Cast and rename station records into the dimension shape, keeping lineage columns."""
    return records.select(
        "source_file",
        "loaded_at",
        "pos",
        F.col("stationcode").alias("station_id"),
        F.col("name").alias("station_name"),
        F.col("capacity").cast("bigint").alias("capacity"),
        F.col("coordonnees_geo.lat").cast("double").alias("latitude"),
        F.col("coordonnees_geo.lon").cast("double").alias("longitude"),
        instant("ingested_at").alias("ingested_at"),
    )


def valid_stations(typed: DataFrame) -> DataFrame:
    """Station versions with a code and a strictly positive capacity.

    Applied before ranking, so a station that closes (capacity 0) keeps its
    last positive version."""
    return typed.where(F.col("station_id").isNotNull() & (F.col("capacity") > 0))


def stations_valid(records: DataFrame) -> DataFrame:
    return valid_stations(type_stations(records))


def latest_station_versions(valid: DataFrame) -> DataFrame:
    """Per station the version with the latest envelope time (then load order)."""
    return latest_per_key(valid, ["station_id"], station_version_order())


def stations_latest(records: DataFrame) -> DataFrame:
    return latest_station_versions(stations_valid(records)).select(*STATION_COLUMNS)


def district_lookup(avail_records: DataFrame) -> DataFrame:
    """Latest district per station code over all availability records, by load time.

    No validity filter: a newest null district hides older values, and the null
    code forms a group of its own."""
    rows = avail_records.select(
        F.col("stationcode").alias("station_id"),
        F.col("nom_arrondissement_communes").alias("city_district"),
        "loaded_at",
        "source_file",
        "pos",
    )
    order = [*load_order(), F.col("city_district").asc_nulls_last()]
    return latest_per_key(rows, ["station_id"], order).select("station_id", "city_district")


def stg_stations(station_records: DataFrame, avail_records: DataFrame) -> DataFrame:
    """The current station dimension with its district, one row per station."""
    stations = stations_latest(station_records)
    districts = district_lookup(avail_records).where(F.col("station_id").isNotNull())
    return attach_dimension(stations, districts, "station_id", ["city_district"]).select(*STG_STATIONS_COLUMNS)
