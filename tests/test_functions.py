"""Small cases for the column helpers, JSON decoding and quality checks."""

from __future__ import annotations

import datetime as dt

import pytest

from stationflow.functions import exact_stddev_rounded, hour_of_day, instant, iso_utc_text, oui_flag, weekday_sunday0
from stationflow.operators.quality import accepted_values, run_checks, unique
from stationflow.session import configure


def test_offsets_are_honoured_and_time_parts_use_utc(spark):
    row = (
        spark.createDataFrame([("2026-03-01T00:30:00+02:00",)], "t string")
        .select(instant("t").alias("ts"))
        .select("ts", weekday_sunday0("ts").alias("dow"), hour_of_day("ts").alias("hod"))
        .first()
    )
    assert row.ts == dt.datetime(2026, 2, 28, 22, 30)
    assert (row.dow, row.hod) == (6, 22)


def test_unreadable_time_is_null(spark):
    assert spark.createDataFrame([("not a time",)], "t string").select(instant("t")).first()[0] is None


def test_flag_is_exact(spark):
    rows = spark.createDataFrame([("OUI",), ("oui",), (" OUI",), ("NON",), (None,)], "f string").select(oui_flag("f")).collect()
    assert [r[0] for r in rows] == [True, False, False, False, None]


def test_rounded_deviation_is_exact_on_halves(spark):
    df = spark.createDataFrame([(5,), (4,), (4,), (4,)], "x bigint")
    assert df.agg(exact_stddev_rounded("x")).first()[0] == 1
    assert spark.createDataFrame([(5,)], "x bigint").agg(exact_stddev_rounded("x")).first()[0] is None


def test_iso_text_adds_fraction_only_when_present(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 10, 0),), (dt.datetime(2026, 3, 1, 10, 0, 0, 123456),)], "t timestamp")
    assert [r[0] for r in df.select(iso_utc_text("t")).collect()] == [
        "2026-03-01T10:00:00+00:00",
        "2026-03-01T10:00:00.123456+00:00",
    ]


def test_unique_counts_repeated_values_once(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "v string")
    row = run_checks(df, "m", [unique("v")]).first()
    assert (row.failures, row.passed) == (1, False)


def test_accepted_values_counts_distinct_outsiders_and_passes_null(spark):
    df = spark.createDataFrame([(0,), (7,), (7,), (8,), (None,)], "v int")
    row = run_checks(df, "m", [accepted_values("v", range(7))]).first()
    assert (row.failures, row.passed) == (2, False)


def test_local_addresses_open_in_every_form(tmp_path):
    from stationflow.sinks.storage import arrow_filesystem

    for address in (str(tmp_path), f"file:{tmp_path}", f"file://{tmp_path}"):
        fs, path = arrow_filesystem(address)
        assert path == str(tmp_path) and fs.get_file_info(path).is_file is False


@pytest.mark.parametrize("given, used", [("128m", 32 << 20), ("16m", 16 << 20)])
def test_jobs_limit_what_one_task_reads(spark, given, used):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, given)
        configure(spark)
        assert spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() == used
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize("given, used", [("64m", 16 << 20), ("8m", 8 << 20)])
def test_jobs_limit_what_shuffled_parts_are_joined_to(spark, given, used):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, given)
        configure(spark)
        assert spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key)) == used
    finally:
        spark.conf.set(key, before)
