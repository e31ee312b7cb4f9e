"""Typed column helpers.

Each helper returns a ``Column`` built only from Spark's built-in functions,
so every expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6_371_008.8


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(c: str | Column) -> Column:
    """ISO-8601 text with an offset (``+01:00``, ``Z``, optional fraction) to a UTC instant.

    Text that is not a timestamp gives null rather than failing the job.
    """
    return _col(c).try_cast("timestamp")


def oui_flag(c: str | Column) -> Column:
    """Feed flag decode: exactly ``OUI`` is true, any other text false, null stays null."""
    return _col(c) == F.lit("OUI")


def round_half_away(c: str | Column) -> Column:
    """Round a number half away from zero to a whole ``BIGINT`` (2.5 gives 3, -2.5 gives -3)."""
    return F.round(_col(c)).cast("bigint")


def hour_bucket(c: str | Column) -> Column:
    """Floor an instant to its UTC hour."""
    return F.date_trunc("hour", _col(c))


def weekday_sunday0(c: str | Column) -> Column:
    """Weekday of an instant in UTC, 0 for Sunday up to 6 for Saturday."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def hour_of_day(c: str | Column) -> Column:
    """UTC hour of an instant, 0 to 23."""
    return F.hour(_col(c)).cast("int")


def exact_stddev_rounded(c: str | Column) -> Column:
    """Aggregate: sample standard deviation of an integer column, rounded half away from zero.

    Computed from exact integer moments, ``sqrt((n*sum(x^2) - sum(x)^2) / (n*(n-1)))``,
    so values that sit exactly on a half (5, 4, 4, 4 gives 0.5) round up instead of
    falling just below it as a floating-point running variance can.  Null with fewer
    than two values.
    """
    x = _col(c).cast("bigint")
    return stddev_of_sums(F.count(x), F.sum(x), F.sum(x * x))


def stddev_of_sums(n: Column, total: Column, squares: Column) -> Column:
    """The deviation of :func:`exact_stddev_rounded` from a count, a sum and a sum of squares."""
    s1 = total.cast("decimal(38,0)")
    numerator = n.cast("decimal(38,0)") * squares.cast("decimal(38,0)") - s1 * s1
    variance = numerator.cast("double") / (n * (n - 1)).cast("double")
    return F.when(n >= 2, round_half_away(F.sqrt(variance)))


def haversine_m(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in metres between two positions given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def iso_utc_text(c: str | Column) -> Column:
    """An instant as ISO-8601 text in UTC: ``yyyy-MM-ddTHH:mm:ss+00:00``, with a
    six-digit fraction only when the instant has microseconds."""
    ts = _col(c)
    has_fraction = (F.unix_micros(ts) % 1_000_000) != 0
    return F.when(
        has_fraction, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    ).otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssxxx"))


def hour_path(c: str | Column, feed: str = "availability") -> Column:
    """Hour-partitioned landing path of a run:
    ``raw/<feed>/YYYY/MM/DD/HH/<feed>_YYYYMMDD_HHMMSS.json`` (UTC, fraction dropped)."""
    ts = _col(c)
    return F.concat(
        F.lit(f"raw/{feed}/"),
        F.date_format(ts, "yyyy/MM/dd/HH"),
        F.lit(f"/{feed}_"),
        F.date_format(ts, "yyyyMMdd_HHmmss"),
        F.lit(".json"),
    )


def day_path(c: str | Column, feed: str = "stations") -> Column:
    """Day-partitioned landing path of a run: ``raw/<feed>/YYYY/MM/DD/<feed>_YYYYMMDD.json`` (UTC)."""
    ts = _col(c)
    return F.concat(
        F.lit(f"raw/{feed}/"),
        F.date_format(ts, "yyyy/MM/dd"),
        F.lit(f"/{feed}_"),
        F.date_format(ts, "yyyyMMdd"),
        F.lit(".json"),
    )
