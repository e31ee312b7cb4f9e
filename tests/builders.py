"""Small hand-built record tables for tests (all names, codes and places are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

AVAIL_SCHEMA = (
    "ingested_at string, source_file string, loaded_at timestamp, pos int, stationcode string, name string, "
    "is_installed string, capacity bigint, numdocksavailable bigint, numbikesavailable bigint, mechanical bigint, "
    "ebike bigint, is_renting string, is_returning string, duedate string, coordonnees_geo struct<lon: double, lat: double>, "
    "nom_arrondissement_communes string, code_insee_commune string, station_opening_hours string"
)
STATION_SCHEMA = (
    "ingested_at string, source_file string, loaded_at timestamp, pos int, stationcode string, name string, "
    "capacity bigint, coordonnees_geo struct<lon: double, lat: double>, station_opening_hours string"
)


def ts(text: str) -> dt.datetime:
    """A UTC wall-clock time given as 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt)


def reading(
    envelope: str, file: str, loaded: str, pos: int, code, bikes, docks=5, mech=None, ebike=0,
    renting="OUI", due=None, district="North", installed="OUI", returning="OUI", name=None, geo=(2.0, 48.0),
) -> dict:
    return {
        "ingested_at": envelope,
        "source_file": file,
        "loaded_at": ts(loaded),
        "pos": pos,
        "stationcode": code,
        "name": name if name is not None else (f"Reading {code}" if code else None),
        "is_installed": installed,
        "capacity": 20,
        "numdocksavailable": docks,
        "numbikesavailable": bikes,
        "mechanical": mech if mech is not None else bikes,
        "ebike": ebike,
        "is_renting": renting,
        "is_returning": returning,
        "duedate": due,
        "coordonnees_geo": None if geo is None else {"lon": geo[0], "lat": geo[1]},
        "nom_arrondissement_communes": district,
        "code_insee_commune": "75000",
        "station_opening_hours": None,
    }


def station(envelope: str, file: str, loaded: str, pos: int, code, name, capacity, geo=(2.1, 48.1)) -> dict:
    return {
        "ingested_at": envelope,
        "source_file": file,
        "loaded_at": ts(loaded),
        "pos": pos,
        "stationcode": code,
        "name": name,
        "capacity": capacity,
        "coordonnees_geo": None if geo is None else {"lon": geo[0], "lat": geo[1]},
        "station_opening_hours": None,
    }


AVAIL_COLUMNS = [
    "ingested_at", "source_file", "loaded_at", "pos", "stationcode", "name", "is_installed", "capacity",
    "numdocksavailable", "numbikesavailable", "mechanical", "ebike", "is_renting", "is_returning", "duedate",
    "coordonnees_geo", "nom_arrondissement_communes", "code_insee_commune", "station_opening_hours",
]
STATION_COLUMNS = ["ingested_at", "source_file", "loaded_at", "pos", "stationcode", "name", "capacity", "coordonnees_geo", "station_opening_hours"]


def avail_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in AVAIL_COLUMNS) for r in rows], AVAIL_SCHEMA)


def station_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in STATION_COLUMNS) for r in rows], STATION_SCHEMA)
