"""Declared shapes of the two bike-share feeds and their containers."""

from __future__ import annotations

from pyspark.sql import types as T

GEO = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

# Declared availability record fields, in feed order.
AVAILABILITY_FIELDS = [
    "stationcode",
    "name",
    "is_installed",
    "capacity",
    "numdocksavailable",
    "numbikesavailable",
    "mechanical",
    "ebike",
    "is_renting",
    "is_returning",
    "duedate",
    "coordonnees_geo",
    "nom_arrondissement_communes",
    "code_insee_commune",
    "station_opening_hours",
]

# Declared station record fields, in feed order.
STATION_FIELDS = ["stationcode", "name", "capacity", "coordonnees_geo", "station_opening_hours"]

# Integer-valued fields of each feed.
AVAILABILITY_INTEGER_FIELDS = ["capacity", "numdocksavailable", "numbikesavailable", "mechanical", "ebike"]
STATION_INTEGER_FIELDS = ["capacity"]

AVAILABILITY_RECORD = T.StructType(
    [
        T.StructField(name, GEO if name == "coordonnees_geo" else (T.LongType() if name in AVAILABILITY_INTEGER_FIELDS else T.StringType()))
        for name in AVAILABILITY_FIELDS
    ]
)
STATION_RECORD = T.StructType(
    [
        T.StructField(name, GEO if name == "coordonnees_geo" else (T.LongType() if name in STATION_INTEGER_FIELDS else T.StringType()))
        for name in STATION_FIELDS
    ]
)

# Landing-zone path prefixes that pick the feed of a document.
FEED_PREFIXES = {"availability": "raw/availability/", "stations": "raw/stations/"}
