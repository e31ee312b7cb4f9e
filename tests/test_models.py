"""Held-out quality of the learned models."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.plans import forecast
from tests.conftest import table_set


@pytest.mark.parametrize("table_set_name", ["sf0.001", "sf0.01"])
def test_forecast_beats_or_matches_the_profile_baseline(spark, table_set_name):
    folder = table_set(table_set_name)
    stg = jobs.stg_availability(spark, folder)
    predicted = jobs.demand_forecast_model(spark, folder)
    targets = forecast.hourly_targets(stg)
    window = forecast.last_dates(targets, 2)
    test_rows = targets.where(F.col("day") >= F.lit(window[0]))
    train = stg.where(F.col("updated_at") < F.lit(window[0]).cast("timestamp"))
    profiles, overall = forecast.fit_profiles(train, window[0])
    baseline = forecast._predictions(test_rows, profiles, overall).select("station_id", "hour_bucket", "target", "p_profile")
    joined = baseline.join(predicted, ["station_id", "hour_bucket"], "left")
    row = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("predicted_bikes").alias("predicted"),
        F.min("predicted_bikes").alias("lowest"),
        F.avg(F.abs(F.col("predicted_bikes") - F.col("target"))).alias("model"),
        F.avg(F.abs(F.col("p_profile") - F.col("target"))).alias("baseline"),
    ).first()
    assert row.n == row.predicted == predicted.count()
    assert row.lowest >= 0
    assert row.model <= row.baseline + 1e-9


def test_empty_risk_separates_held_out_runs(spark):
    scored = jobs.empty_risk_classifier(spark, table_set("sf0.01"))
    held = scored.where("held_out AND empty_next IS NOT NULL").withColumn("label", F.col("empty_next").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="empty_risk", labelCol="label").evaluate(held)
    assert auc > 0.8
    assert scored.count() == jobs.stg_availability(spark, table_set("sf0.01")).count()


def test_empty_risk_is_scored_after_the_session_observed_a_query(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    scored = jobs.empty_risk_classifier(spark, table_set("sf0.001"))
    assert scored.where("empty_risk BETWEEN 0 AND 1").count() == scored.count() > 0


def _reads_only_stored_rows(df) -> bool:
    return "avail_records" not in df._jdf.queryExecution().toString()


def test_models_deduplicate_the_history_once(spark):
    folder = table_set("sf0.001")
    assert _reads_only_stored_rows(jobs.empty_risk_classifier(spark, folder))
    assert _reads_only_stored_rows(jobs.demand_forecast_model(spark, folder))


def test_accuracy_report_deduplicates_the_history_once(spark):
    assert _reads_only_stored_rows(jobs.forecast_accuracy_report(spark, table_set("sf0.001")))
