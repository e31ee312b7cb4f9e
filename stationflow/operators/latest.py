"""Top-1 per key: keep the winning row of every group under a total order.

Written as ``row_number() = 1`` so Catalyst plans it as a ``WindowGroupLimit``
on both sides of the shuffle: each map task forwards only its local winner per
key, which keeps a hot key (one station holding a large share of the rows)
from flooding a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys``: the first row under ``order`` (null keys form one group)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def top_n_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group under ``order``, numbered 1..n in ``rank_col``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window).cast("int")).where(F.col(rank_col) <= n)
