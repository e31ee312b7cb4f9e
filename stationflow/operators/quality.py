"""Declarative data-quality checks.

Each check counts failures:

* ``not_null`` -- rows where the column is null;
* ``unique`` -- distinct non-null values that occur in more than one row;
* ``accepted_values`` -- distinct non-null values outside the allowed list
  (null passes).

All checks on one relation are evaluated in a single aggregate pass (the
``unique`` check adds one grouped pass), and the results are returned as
rows ``(model, column_name, check_name, failures, passed)``.

A relation that is being written can be checked on the way (:func:`watch`, then
:func:`watched_checks`): rows that break a rule are counted as they pass, and the
stored table is read again only for ``unique`` and for values found unacceptable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One check on one column; ``values`` is the allowed list of ``accepted_values``."""

    column: str
    name: str
    values: Sequence = field(default_factory=tuple)


def not_null(column: str) -> Check:
    return Check(column, "not_null")


def unique(column: str) -> Check:
    return Check(column, "unique")


def accepted_values(column: str, values: Sequence) -> Check:
    return Check(column, "accepted_values", tuple(values))


def _broken(check: Check) -> Column:
    """Whether a row breaks a rule that can be told from the row alone."""
    c = F.col(check.column)
    if check.name == "not_null":
        return c.isNull()
    if check.name == "accepted_values":
        return F.coalesce(~c.isin(list(check.values)), F.lit(False))
    raise ValueError(f"not a check of single rows: {check.name}")


def _failure_expr(check: Check) -> Column:
    if check.name == "accepted_values":
        return F.count_distinct(F.when(_broken(check), F.col(check.column)))
    return F.count_if(_broken(check))


def watch(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, Observation]:
    """``df`` and an observation that counts, while ``df`` is written, the rows that break each check."""
    seen = Observation()
    counts = [F.count_if(_broken(c)).alias(f"c{i}") for i, c in enumerate(checks) if c.name != "unique"]
    return df.observe(seen, F.count(F.lit(1)).alias("rows"), *counts), seen


def watched_checks(stored: DataFrame, seen: Observation, model: str, checks: Sequence[Check]) -> DataFrame:
    """The rows of :func:`run_checks` for a relation watched while ``stored`` was written."""
    counts = seen.get
    known, open_ = [], []
    for i, c in enumerate(checks):
        broken = counts.get(f"c{i}")
        if broken is None or (broken and c.name == "accepted_values"):
            open_.append(c)
        else:
            known.append((model, c.column, c.name, broken, broken == 0))
    schema = "model string, column_name string, check_name string, failures bigint, passed boolean"
    report = stored.sparkSession.createDataFrame(known, schema)
    return report.unionByName(run_checks(stored, model, open_)) if open_ else report


def run_checks(df: DataFrame, model: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df`` and return one row per check."""
    parts = []
    simple = [c for c in checks if c.name != "unique"]
    if simple:
        aggs = [_failure_expr(c).cast("bigint").alias(f"c{i}") for i, c in enumerate(simple)]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c.column}', '{c.name}', c{i}" for i, c in enumerate(simple))
        parts.append(wide.selectExpr(f"stack({len(simple)}, {stack}) as (column_name, check_name, failures)"))
    for c in checks:
        if c.name == "unique":
            col = F.col(c.column)
            repeated = (
                df.where(col.isNotNull())
                .groupBy(col)
                .agg(F.count(F.lit(1)).alias("n"))
                .agg(F.count_if(F.col("n") > 1).cast("bigint").alias("failures"))
            )
            parts.append(repeated.select(F.lit(c.column).alias("column_name"), F.lit("unique").alias("check_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(model).alias("model"),
        "column_name",
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def require_non_empty(df: DataFrame, what: str) -> None:
    """Guard: raise before any write when ``df`` holds no rows."""
    if df.isEmpty():
        raise ValueError(f"refusing to write an empty {what}")
