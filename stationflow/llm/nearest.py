"""Approximate nearest neighbours over posting lists of even size.

A bounded sample is halved again and again at the median of its widest direction, which gives clusters
of equal size; their means are the centroids.  A vector that would fill a list with its
copies is a centroid by itself, and each query also visits the nearest of these, since the means of other
lists can be nearer than all that the lists hold.  Every vector is stored in the list of its nearest centroid
and, near a border, in those of others about as near.  A query visits the lists whose centroids are
nearly as near as the nearest one.  Both find centroids by a walk over a graph of neighbouring centroids
that each worker holds in memory.

Lists are tables, joined with the queries that visit them.  A list that has grown far beyond the others
is split, and so are the queries that meet there, so every task compares two groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.sinks.storage import Scratch

SAMPLE_ROWS = 20_000  # the centroids are fitted on so many vectors at most
LIST_ROWS = 200  # vectors to a list, as long as MOST_LISTS allows it
MOST_LISTS = 8192
COPIES = 4  # lists that may hold the same vector
NEAR_BORDER = 1.05  # a vector also joins lists whose centroids are so many times as far as the nearest
VISITED = 64  # lists that a query may visit
NEAR_QUERY = 1.25  # and how many times as far as the nearest their centroids may be
LEAST_VISITED = 8  # lists that a query visits whatever their distance
GROUP_ROWS = 2000  # vectors, or queries, that one comparison holds


class Centroids(NamedTuple):
    points: np.ndarray
    neighbours: np.ndarray  # of each centroid, others near it and a few far ones
    frequent: int  # so many centroids, the first ones, are vectors with many copies


def halve(points: np.ndarray, parts: int) -> list[np.ndarray]:
    """Cut points into ``parts`` groups of equal size, always at the median of the widest direction."""
    if parts <= 1 or len(points) < 2:
        return [points]
    centred = points - points.mean(axis=0)
    direction = np.ones(points.shape[1])
    for _ in range(8):  # power iteration
        direction = centred.T @ (centred @ direction)
        direction /= max(np.linalg.norm(direction), 1e-300)
    order = np.argsort(centred @ direction, kind="stable")
    cut = len(points) * (parts // 2) // parts
    return halve(points[order[:cut]], parts // 2) + halve(points[order[cut:]], parts - parts // 2)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two small matrices."""
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def build_centroids(sample: np.ndarray, lists: int, degree: int = 24) -> Centroids:
    distinct, place, copies = np.unique(sample, axis=0, return_inverse=True, return_counts=True)
    frequent = copies >= max(2, len(sample) / lists)
    others = sample[~frequent[place.ravel()]]
    parts = halve(others, max(1, round(lists * len(others) / len(sample))))
    points = np.stack([*distinct[frequent], *(part.mean(axis=0) for part in parts if len(part))])
    n = len(points)
    near = min(degree, n - 1)
    neighbours = np.zeros((n, near + min(8, n)), dtype=np.int64)
    far = np.random.default_rng(5).integers(0, n, (n, min(8, n)))  # long edges, so no region is cut off
    for k in range(0, n, 1024):
        order = np.argsort(squares(points[k : k + 1024], points), axis=1)[:, 1 : near + 1]
        neighbours[k : k + 1024] = np.concatenate([order, far[k : k + 1024]], axis=1)
    return Centroids(points, neighbours, int(frequent.sum()))


def walk(index: Centroids, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest centroids of each vector and their distances, nearest first.

    All vectors walk at once: each looks at the neighbours of the nearest centroid that it has not left
    yet and keeps the best ones seen, until it has left all that it keeps."""
    n, rows = len(index.points), np.arange(len(vectors))[:, None]
    width = min(width, n)
    seen = np.zeros((len(vectors), n), dtype=bool)
    begin = np.linspace(0, n - 1, min(n, max(width, 16))).astype(np.int64)
    seen[:, begin] = True
    near = squares(vectors, index.points[begin])
    order = np.argsort(near, axis=1, kind="stable")[:, :width]
    ids, near = begin[order], np.take_along_axis(near, order, axis=1)
    left = np.zeros(ids.shape, dtype=bool)
    while not left.all():
        best = np.argmin(np.where(left, np.inf, near), axis=1)[:, None]
        np.put_along_axis(left, best, True, axis=1)
        new = index.neighbours[np.take_along_axis(ids, best, axis=1)[:, 0]]
        fresh = ~seen[rows, new]
        seen[rows, new] = True
        far = ((index.points[new] - vectors[:, None, :]) ** 2).sum(axis=2)
        # a centroid listed twice among the neighbours counts once
        ranked = np.sort(new * np.int64(64) + np.arange(new.shape[1]), axis=1)
        twice = np.zeros(new.shape, dtype=bool)
        np.put_along_axis(twice, ranked[:, 1:] % 64, ranked[:, 1:] // 64 == ranked[:, :-1] // 64, axis=1)
        far = np.where(fresh & ~twice, far, np.inf)
        ids, near, left = np.concatenate([ids, new], 1), np.concatenate([near, far], 1), np.concatenate([left, np.isinf(far)], 1)
        order = np.argsort(near, axis=1, kind="stable")[:, :width]
        ids, near, left = (np.take_along_axis(x, order, axis=1) for x in (ids, near, left))
        left |= np.isinf(near)
    return ids, np.sqrt(near)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that take part: finite, not null and not zero in all, and of the most
    common length."""
    held = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    good = held.where("NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity')) AND exists(vector, x -> x <> 0)")
    common = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (common["n"] if common else 0))


def _stacked(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _placed(vectors: DataFrame, index: Centroids, width: int, ratio: float, least: int = 1) -> DataFrame:
    """One row per vector and list: of its ``width`` nearest centroids, the first ``least`` and those within
    ``ratio`` times the distance of the nearest; if ``least`` is above 1, also its ``least`` nearest frequent vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(index)  # at most MOST_LISTS centroids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                held = _stacked(part.column("vector"))
                ids, far = walk(shared.value, held, width)
                row, place = np.nonzero((far <= far[:, :1] * ratio) | (np.arange(far.shape[1]) < least))
                chosen = np.stack([row, ids[row, place]], axis=1)
                if least > 1 and shared.value.frequent:
                    nearest_copies = np.argsort(squares(held, shared.value.points[: shared.value.frequent]), axis=1)[:, :least]
                    more = np.stack([np.repeat(np.arange(len(held)), nearest_copies.shape[1]), nearest_copies.ravel()], axis=1)
                    chosen = np.unique(np.concatenate([chosen, more]), axis=0)
                row = pa.array(chosen[:, 0])
                yield pa.RecordBatch.from_arrays([part.column("vec_id").take(row), part.column("vector").take(row), pa.array(chosen[:, 1])], ["vec_id", "vector", "list"])

    return vectors.mapInArrow(run, "vec_id bigint, vector array<double>, list bigint")


def _compare(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest vectors of each query within one group, in double precision."""
    ids = vectors.column("vec_id").to_numpy()
    order = np.argsort(ids)
    ids, held = ids[order], _stacked(vectors.column("vector").combine_chunks())[order] if len(order) else None
    found = []
    if held is not None:
        for query, vector in zip(queries.column("vec_id").to_pylist(), _stacked(queries.column("vector").combine_chunks())):
            far = np.sqrt(((held - vector) ** 2).sum(axis=1))
            far[ids == query] = np.inf
            edge = np.partition(far, min(k, len(far)) - 1)[min(k, len(far)) - 1]
            some = np.flatnonzero((far <= edge) & np.isfinite(far))
            best = some[np.argsort(far[some], kind="stable")][:k]  # ties to the smaller id, as ids ascend
            found.append((np.full(len(best), query), ids[best], far[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table({"query_id": columns[0].astype(np.int64), "vec_id": columns[1].astype(np.int64), "score": columns[2]})


def _search(asked: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each query among those that share a list with it."""

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / GROUP_ROWS).alias(name))

    sizes = parts(stored, "v_parts").join(parts(asked, "q_parts"), "list")

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Deal a list's rows to parts, and repeat each for all parts of the other side."""
        placed = rows.join(sizes, "list").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_parts")))
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_parts") - 1))
        return placed.withColumn(other, every).select("list", "v", "q", "vec_id", "vector")

    left, right = (x.groupBy("list", "v", "q") for x in (spread(asked, "q", "v"), spread(stored, "v", "q")))
    found = left.cogroup(right).applyInArrow(lambda a, b: _compare(a, b, k), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    single = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return single.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query vector by Euclidean distance, found approximately.

    ``vectors`` has vec_id (not null) and embedding; other columns are not read.  ``queries`` is a condition
    on vec_id that picks the query rows; all other rows are candidates, and so are the other queries.
    Returns query_id, rank (from 1), vec_id and score (the exact distance), ties by vec_id; a query with
    fewer candidates has fewer rows.  Null or zero vectors, vectors with null or non-finite components and
    those of another length than most take no part.  Rows that share a vec_id count as one, the nearest."""
    spark = vectors.sparkSession
    with Scratch(spark, "nearest") as scratch:
        good = scratch.store(usable(vectors), "vectors")
        n = good.count()
        sample = good.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
        lists = int(min(max(1, n // LIST_ROWS), MOST_LISTS, max(1, len(sample) // 8)))
        index = build_centroids(np.stack(sample.to_list()) if len(sample) else np.zeros((1, 1)), lists)

        # of equal vectors only those with the least ids can be among the k nearest, one more if the query is one of them
        order = Window.partitionBy("vector").orderBy("vec_id")
        distinct = good.withColumn("nth", F.dense_rank().over(order)).where(F.col("nth") <= k + 1).drop("nth")
        stored = scratch.store(_placed(distinct, index, COPIES, NEAR_BORDER), "lists")
        asking = good.where(queries)
        asked = scratch.store(_placed(asking, index, VISITED, NEAR_QUERY, LEAST_VISITED), "queries")
        found = scratch.store(_search(asked, stored, k), "result", keep=True)

        # a query whose lists are nearly empty visits all lists
        full = found.groupBy("query_id").count().where(F.col("count") >= min(k, n - 1)).select(F.col("query_id").alias("vec_id"))
        short = scratch.store(asking.join(full, "vec_id", "left_anti"), "short")
        if short.isEmpty():
            return found
        everywhere = short.withColumn("list", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(len(index.points) - 1).cast("bigint"))))
        again = scratch.store(_search(everywhere, stored, k), "result-of-all-lists", keep=True)
        return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(again).transform(lambda x: scratch.store(x, "results", keep=True))
