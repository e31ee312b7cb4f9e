"""Fact-to-dimension joins.

The station dimension holds one row per station, so it grows with the
network (thousands of rows), never with the reading history.  Joins to it
are plain equi-joins: adaptive execution measures the materialised
dimension at run time and broadcasts it when it is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``, falling back to a
sort-merge join otherwise, so the broadcast is always behind a measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def attach_dimension(facts: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Left-join ``columns`` of a dimension unique on ``key``; unmatched facts get nulls."""
    return facts.join(dimension.select(key, *columns), key, "left")
