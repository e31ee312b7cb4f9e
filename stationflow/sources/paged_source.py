"""A paginated feed as a Spark data source: ``spark.read.format("paged_feed").option("feed", name).load()``.

Planning asks for the first page, which states the total; every slice of the rest is an input partition of its
own that one task fetches.  :func:`stationflow.sources.paged.paged_scan` is the choice for very many feeds, since
it also asks for the first pages in parallel; this one puts a feed into plain ``spark.read`` and SQL.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from stationflow.sources.paged import RECORD_SCHEMA, Fetch, MissingTotal, fetch_range


class Slice(InputPartition):
    """Positions ``[start, end)`` of a feed; ``held`` are records that planning has received already."""

    def __init__(self, feed: str, start: int, end: int, held: list | None = None):
        self.feed, self.start, self.end, self.held = feed, start, end, held


class PagedFeedReader(DataSourceReader):
    def __init__(self, fetch: Fetch, options: dict):
        self.fetch = fetch
        self.feeds = [name.strip() for name in options["feed"].split(",") if name.strip()]
        self.page_size = int(options.get("pageSize", 100))
        self.span = self.page_size * int(options.get("pagesPerTask", 8))

    def partitions(self) -> list[Slice]:
        slices = []
        for feed in self.feeds:
            page = self.fetch(feed, 0, self.page_size)
            if page.get("total_count") is None:
                raise MissingTotal(f"first page of {feed} has no total_count")
            total = int(page["total_count"])
            held = (page.get("results") or [])[:total]
            slices.append(Slice(feed, 0, len(held), held))
            if held:
                slices += [Slice(feed, k, min(k + self.span, total)) for k in range(len(held), total, self.span)]
        return slices

    def read(self, partition: Slice) -> Iterator[tuple]:
        found = enumerate(partition.held) if partition.held is not None else fetch_range(self.fetch, partition.feed, partition.start, partition.end, self.page_size)
        for pos, record in found:
            yield partition.feed, pos, json.dumps(record, ensure_ascii=False)


def register_paged_feed(spark: SparkSession, fetch: Fetch, name: str = "paged_feed") -> None:
    """Make ``fetch`` readable as the format ``name``: one row per record with feed, pos and record (JSON text).

    Options: ``feed`` (one name, or several with commas), ``pageSize`` and ``pagesPerTask``.  A missing total or an
    error of ``fetch``, which must be picklable, fails the read; an empty page ends its slice."""

    class PagedFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return RECORD_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return PagedFeedReader(fetch, self.options)

    spark.dataSource.register(PagedFeed)
