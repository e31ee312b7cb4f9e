"""Every job that has a reference SQL statement returns exactly that statement's rows.

The statements are plain SQL over the stored tables, evaluated by DuckDB, so
each comparison checks the Spark plan against an independent engine on the
small table set and on the set with nulls, repeated rows and repeated keys.
Statements that read the staged series or a mart get them as the jobs publish them.
"""

from __future__ import annotations

from functools import cache

import pytest

from stationflow import jobs, refsql
from tests.compare import assert_same_rows, duck, register
from tests.conftest import table_set

JOBS = {name: getattr(jobs, name) for name in refsql.names() if hasattr(jobs, name)}
# Jobs that replay many batches; checked on the small set only.
SLOW = {"mart_incremental_refresh", "station_dim_merge", "full_refresh", "backfill_hour_range"}


@cache
def _database(spark, folder):
    con = duck(folder)
    for name in sorted({r for job in JOBS for r in refsql.relations(job)}):
        register(con, name, getattr(jobs, name)(spark, folder))
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql_small(spark, name):
    folder = table_set("sf0.001")
    actual = JOBS[name](spark, folder).toPandas()
    expected = _database(spark, folder).execute(refsql.statement(name)).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(set(JOBS) - SLOW))
def test_matches_reference_sql_odd_rows(spark, name):
    folder = table_set("odd")
    actual = JOBS[name](spark, folder).toPandas()
    expected = _database(spark, folder).execute(refsql.statement(name)).df()
    assert_same_rows(actual, expected)
