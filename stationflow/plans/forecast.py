"""Learned models over the availability history.

**Hourly forecast.**  The target of a station-hour is the mean bike count of
its readings.  Candidate predictors are seasonal profiles learned with
grouped means -- per station, weekday and hour; per station and hour of day;
per station -- plus a blend and a recent-level adjustment.  The candidate is
chosen on a validation window (the last two days before the forecast
window), refitted on all training history, and applied to the forecast
window.  The baseline profile (station-weekday-hour mean, falling back to the
station mean and then the global mean) is one of the candidates, and ties
go to it.  Fitting is a handful of grouped aggregates over the history and
prediction is a join with profile tables bounded by stations x 168 hours.

**Empty risk.**  A logistic regression (Spark ML, distributed) estimates the
probability that a station has no bike at its next run from its current
reading, recent change, fill ratio and time of day.  The last two days are
held out for evaluation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import hour_bucket, hour_of_day, weekday_sunday0
from stationflow.operators.dimension import attach_dimension
from stationflow.operators.islands import previous_value
from stationflow.sinks.storage import Scratch

# Days of history right before a window that measure a station's recent level.
RECENT_DAYS = 3
# Length of the forecast window and of the validation window, in UTC dates.
HORIZON_DAYS = 2

CANDIDATES = ["profile", "hour_profile", "blend", "recent_level"]


def store_history(readings: DataFrame) -> DataFrame:
    """What the forecast reads of the history, stored once with each station's readings together.

    The forecast goes over the history several times, and each time would otherwise deduplicate it anew."""
    history = readings.where(F.col("updated_at").isNotNull()).select("station_id", "updated_at", "bikes_available")
    return Scratch(readings.sparkSession, "forecast").store(history.repartition("station_id"), "history", keep=True)


def hourly_targets(readings: DataFrame) -> DataFrame:
    """Per (station, UTC hour of event time): the unrounded mean bike count, with its calendar parts."""
    return (
        readings.where(F.col("updated_at").isNotNull())
        .groupBy("station_id", hour_bucket("updated_at").alias("hour_bucket"))
        .agg(F.avg("bikes_available").alias("target"))
        .withColumn("day_of_week", weekday_sunday0("hour_bucket"))
        .withColumn("hour_of_day", hour_of_day("hour_bucket"))
        .withColumn("day", F.to_date("hour_bucket"))
    )


def last_dates(targets: DataFrame, n: int) -> list[dt.date]:
    """The last ``n`` UTC dates that have readings (one small driver-side list)."""
    rows = targets.select("day").distinct().orderBy(F.col("day").desc()).limit(n).collect()
    return sorted(r.day for r in rows)


def fit_profiles(train: DataFrame, recent_from: dt.date) -> tuple[dict[str, DataFrame], float]:
    """Grouped-mean profiles of the training readings, and the global mean."""
    t = train.where(F.col("updated_at").isNotNull()).select(
        "station_id",
        "bikes_available",
        weekday_sunday0("updated_at").alias("day_of_week"),
        hour_of_day("updated_at").alias("hour_of_day"),
        F.to_date("updated_at").alias("day"),
    )
    profiles = {
        "sdh": t.groupBy("station_id", "day_of_week", "hour_of_day").agg(F.avg("bikes_available").alias("m_sdh")),
        "sh": t.groupBy("station_id", "hour_of_day").agg(F.avg("bikes_available").alias("m_sh")),
        "s": t.groupBy("station_id").agg(
            F.avg("bikes_available").alias("m_s"),
            F.avg(F.when(F.col("day") >= F.lit(recent_from), F.col("bikes_available"))).alias("m_recent"),
        ),
    }
    overall = t.agg(F.avg("bikes_available")).first()[0]
    return profiles, float(overall) if overall is not None else 0.0


def _predictions(rows: DataFrame, profiles: dict[str, DataFrame], overall: float) -> DataFrame:
    joined = (
        rows.join(profiles["sdh"], ["station_id", "day_of_week", "hour_of_day"], "left")
        .join(profiles["sh"], ["station_id", "hour_of_day"], "left")
        .join(profiles["s"], ["station_id"], "left")
    )
    g = F.lit(overall)
    baseline = F.coalesce(F.col("m_sdh"), F.col("m_s"), g)
    hourly = F.coalesce(F.col("m_sh"), F.col("m_s"), g)
    exprs: dict[str, Column] = {
        "profile": baseline,
        "hour_profile": hourly,
        "blend": (baseline + hourly) / 2,
        "recent_level": hourly + F.coalesce(F.col("m_recent") - F.col("m_s"), F.lit(0.0)),
    }
    return joined.select("*", *[F.greatest(F.lit(0.0), e).alias(f"p_{name}") for name, e in exprs.items()])


def choose_candidate(readings: DataFrame, targets: DataFrame, window_start: dt.date) -> str:
    """The candidate with the lowest mean absolute error on the validation window before ``window_start``."""
    val_start = window_start - dt.timedelta(days=HORIZON_DAYS)
    train = readings.where(F.col("updated_at") < F.lit(val_start).cast("timestamp"))
    profiles, overall = fit_profiles(train, val_start - dt.timedelta(days=RECENT_DAYS))
    val = targets.where((F.col("day") >= F.lit(val_start)) & (F.col("day") < F.lit(window_start)))
    scored = _predictions(val, profiles, overall)
    errors = scored.agg(*[F.avg(F.abs(F.col(f"p_{c}") - F.col("target"))).alias(c) for c in CANDIDATES]).first()
    if errors is None or errors[CANDIDATES[0]] is None:
        return CANDIDATES[0]
    return min(CANDIDATES, key=lambda c: (errors[c], CANDIDATES.index(c)))


def forecast_last_days(readings: DataFrame) -> DataFrame:
    """Forecast the mean bike count of every station-hour on the last two dates with readings,
    using only readings before the first of those dates."""
    return _forecast(store_history(readings))


def _forecast(readings: DataFrame) -> DataFrame:
    targets = hourly_targets(readings)
    window = last_dates(targets, HORIZON_DAYS)
    if not window:
        return targets.select("station_id", "hour_bucket", F.lit(None).cast("double").alias("predicted_bikes")).limit(0)
    start = window[0]
    candidate = choose_candidate(readings, targets, start)
    train = readings.where(F.col("updated_at") < F.lit(start).cast("timestamp"))
    profiles, overall = fit_profiles(train, start - dt.timedelta(days=RECENT_DAYS))
    test = targets.where(F.col("day") >= F.lit(start))
    return _predictions(test, profiles, overall).select(
        "station_id", "hour_bucket", F.col(f"p_{candidate}").alias("predicted_bikes")
    )


def risk_features(stg: DataFrame, stations: DataFrame) -> DataFrame:
    """Per reading: features known at the run, and whether the station's next run shows no bike."""
    rows = attach_dimension(stg, stations, "station_id", ["capacity"])
    # Previous and next reading per station, windowed per station and day.
    day = F.unix_date(F.to_date("ingested_at"))
    rows = previous_value(rows, ["station_id"], ["ingested_at"], F.col("bikes_available"), "__prev_bikes", chunk=day)
    rows = previous_value(
        rows, ["station_id"], [F.col("ingested_at").desc()], F.col("bikes_available"), "__next_bikes", chunk=-day
    )
    hour = hour_of_day("ingested_at").cast("double")
    fill = F.coalesce(
        F.col("bikes_available") / F.col("capacity"),
        F.col("bikes_available") / F.greatest(F.lit(1), F.col("bikes_available") + F.coalesce(F.col("docks_available"), F.lit(0))),
    )
    return rows.select(
        "station_id",
        "ingested_at",
        "bikes_available",
        (F.col("__next_bikes") == 0).cast("double").alias("label"),
        F.col("bikes_available").cast("double").alias("f_bikes"),
        (F.col("bikes_available") == 0).cast("double").alias("f_empty"),
        F.least(F.col("bikes_available"), F.lit(3)).cast("double").alias("f_low"),
        fill.cast("double").alias("f_fill"),
        F.coalesce(F.col("bikes_available") - F.col("__prev_bikes"), F.lit(0)).cast("double").alias("f_delta"),
        F.sin(hour * (2 * 3.141592653589793 / 24)).alias("f_hsin"),
        F.cos(hour * (2 * 3.141592653589793 / 24)).alias("f_hcos"),
        F.coalesce(F.col("is_renting").cast("double"), F.lit(1.0)).alias("f_renting"),
    )


FEATURES = ["f_bikes", "f_empty", "f_low", "f_fill", "f_delta", "f_hsin", "f_hcos", "f_renting"]


def empty_risk(stg: DataFrame, stations: DataFrame) -> DataFrame:
    """Train on all but the last two days and score every reading with its empty-next-run risk.

    Columns: ``station_id, ingested_at, bikes_available, empty_risk, empty_next, held_out``.  A history
    too short to learn from gives null risks."""
    # Deduplicating the history is the costly step, so it runs once; all else reads what it stored.
    with Scratch(stg.sparkSession, "empty-risk") as work:
        readings = work.store(stg.select("station_id", "ingested_at", "bikes_available", "docks_available", "is_renting"), "readings")
        data = work.store(risk_features(readings, stations).fillna(0.0, subset=FEATURES), "features", keep=True)
    cutoff = data.agg(F.max("ingested_at")).first()[0]
    split = F.lit(cutoff and cutoff - dt.timedelta(days=HORIZON_DAYS)).cast("timestamp")
    keys = ["station_id", "ingested_at", "bikes_available"]
    outcome = [(F.col("label") == 1.0).alias("empty_next"), (F.col("ingested_at") > split).alias("held_out")]
    train = data.where((F.col("ingested_at") <= split) & F.col("label").isNotNull())
    if train.isEmpty():
        return data.select(*keys, F.lit(None).cast("double").alias("empty_risk"), *outcome)
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(train).select("label", "features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001).fit(examples)
    return data.select(*keys, _probability(model.coefficients.toArray(), model.intercept).alias("empty_risk"), *outcome)


def _probability(weights, intercept: float) -> Column:
    """The logistic model as a column.

    A fitted model carries its training summary, and with it the session, into the tasks that apply it; once the
    session has observed a query, that cannot be sent."""
    margin = sum((F.col(name) * F.lit(float(w)) for name, w in zip(FEATURES, weights)), F.lit(0.0)) + F.lit(float(intercept))
    return 1 / (1 + F.exp(-margin))


def forecast_accuracy(readings: DataFrame) -> DataFrame:
    """Per station and UTC date of the forecast window: hours forecast, mean absolute error,
    bias (mean of forecast minus observed) and root-mean-square error of the hourly forecast
    against the observed hourly mean bike counts.

    Forecasts and observations meet on (station, hour): one row per station-hour on each
    side, so the join and the per-station-day aggregate are bounded by stations x 48 hours."""
    history = store_history(readings)
    observed = hourly_targets(history).select("station_id", "hour_bucket", "day", "target")
    err = F.col("predicted_bikes") - F.col("target")
    return (
        _forecast(history)
        .join(observed, ["station_id", "hour_bucket"])
        .groupBy("station_id", "day")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.avg(F.abs(err)).alias("mae"),
            F.avg(err).alias("bias"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
        )
    )
