"""Mine hard negatives: for an anchor and each of its best matches, the best rows of other labels that score
clearly below the match.

Anchors meet all rows block by block, and of every block only what can still count goes on: first each
anchor's best rows of its own label, then, with its positives known, the best rows of other labels within each
positive's window.  Pair scores are sorted by anchor, descending score and id while they are shuffled, so a
single pass over each sorted partition sees an anchor's rows from the highest score down: a positive opens a
window, and negatives go to the windows that they fall into.  No anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.sinks.storage import Scratch

BLOCK_VALUES = 1 << 22  # vector components of one side that a task compares
TOGETHER = 1 << 22  # scores that it holds at once

PAIR = "anchor_id bigint, score bigint, negative boolean, other_id bigint"
MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, their components scaled and rounded down."""
    held = vectors.selectExpr("CAST(vec_id AS bigint) AS vec_id", "CAST(label AS string) AS label", "CAST(embedding AS array<double>) AS vector")
    finite = "NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    good = held.where(f"vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND {finite}")
    good = good.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return good.select("vec_id", "row.label", F.transform("row.vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def best_first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, highest first, ties to the earlier place."""
    some = np.arange(len(scores))
    if len(scores) > count:
        some = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return some[np.argsort(-scores[some], kind="stable")][:count]


def _compared(choose: Callable[[dict, np.ndarray, np.ndarray], np.ndarray], negative: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores a block of anchors against a block of rows; ``choose`` gets an anchor, all its scores and which
    rows carry another label, and returns the places of the rows to keep."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")  # so that an earlier place is a smaller id
        ids = rows.column("vec_id").to_numpy()
        held, asking = (x.column("vector").combine_chunks().flatten().to_numpy().reshape(x.num_rows, -1) if x.num_rows else None for x in (rows, anchors))
        found = [(np.zeros(0, np.int64),) * 3]
        if held is not None and asking is not None:
            labels = np.unique(np.concatenate([x.column("label").to_numpy().astype(str) for x in (rows, anchors)]), return_inverse=True)[1]
            each = anchors.drop_columns(["vector"]).to_pylist()
            step = max(1, TOGETHER // len(ids))
            for begin in range(0, len(each), step):
                for k, scores in enumerate(asking[begin : begin + step] @ held.T, begin):
                    kept = choose(each[k], np.where(ids == each[k]["vec_id"], np.nan, scores), labels[: len(ids)] != labels[len(ids) + k])
                    found.append((np.full(len(kept), each[k]["vec_id"]), scores[kept].astype(np.int64), ids[kept]))
        anchor, score, other = (np.concatenate(x) for x in zip(*found))
        return pa.table({"anchor_id": anchor, "score": score, "negative": np.full(len(anchor), negative), "other_id": other})

    return run


def _meet(anchors: DataFrame, rows: DataFrame, choose: Callable, negative: bool) -> DataFrame:
    """Compare all anchors with all rows, one block of each at a time."""
    spark, dims = rows.sparkSession, rows.select(F.size("vector")).first()[0]
    fit = max(1, BLOCK_VALUES // dims)
    row_blocks = max(-(-rows.count() // fit), 2 * spark.sparkContext.defaultParallelism)
    anchor_blocks = max(1, -(-anchors.count() // fit))

    def dealt(side: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        placed = side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(m - 1).cast("bigint"))))

    left = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("anchor_block", "row_block")
    right = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("anchor_block", "row_block")
    return left.cogroup(right).applyInArrow(_compared(choose, negative), PAIR)


def hand_out(rows: Iterator[tuple[int, int, bool, int]], negatives: int, low: int, high: int) -> Iterator[tuple]:
    """Negatives of each positive, from rows (anchor, score, negative, id) sorted by anchor and falling score.

    Held at any time are only the windows of the current anchor's positives."""
    anchor, windows = None, []
    for own, score, negative, other in rows:
        if own != anchor:
            anchor, windows = own, []
        if not negative:
            windows.append([other, score, 0])
            continue
        for window in windows:
            positive, best, given = window
            if given < negatives and low * best <= 100 * score <= high * best:
                window[2] += 1
                yield own, positive, given + 1, other, best, score


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best rows of
    other labels whose score is ``low`` to ``high`` percent of the positive's.

    ``vectors`` has vec_id, label and embedding; other columns are not read.  ``anchors`` is a condition on
    vec_id.  A score is the inner product of the vectors, their components times ``scale`` rounded down, so it
    is a whole number (exact below 2**53); ties go to the smaller vec_id.  Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score; fewer rows where fewer qualify.  Rows with a null
    vec_id, label or vector, or with null or non-finite components, take no part, nor do vectors of another
    length than most.  Of rows that share a vec_id the one with the least label and vector counts."""
    spark = vectors.sparkSession
    with Scratch(spark, "hard-negatives") as scratch:
        rows = scratch.store(usable(vectors, scale), "rows")
        lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
        if lengths is None:
            return spark.createDataFrame([], MINED)
        rows = rows.where(F.size("vector") == lengths["n"])
        asking = scratch.store(rows.where(anchors), "anchors")

        def best_of_label(anchor: dict, scores: np.ndarray, other_label: np.ndarray) -> np.ndarray:
            some = np.flatnonzero(~other_label & ~np.isnan(scores))
            return some[best_first(scores[some], positives)]

        order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
        matches = _meet(asking, rows, best_of_label, negative=False).withColumn("nth", F.row_number().over(order))
        matches = scratch.store(matches.where(F.col("nth") <= positives).drop("nth"), "positives")

        def best_of_windows(anchor: dict, scores: np.ndarray, other_label: np.ndarray) -> np.ndarray:
            kept = [np.zeros(0, np.int64)]
            for best in anchor["wanted"]:
                some = np.flatnonzero(other_label & (100 * scores >= low * best) & (100 * scores <= high * best))
                kept.append(some[best_first(scores[some], negatives)])
            return np.unique(np.concatenate(kept))

        wanted = matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("wanted"))
        asking = scratch.store(asking.join(wanted, "vec_id"), "anchors-with-positives")
        others = _meet(asking, rows, best_of_windows, negative=True)

        def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
            mined = hand_out(pairs, negatives, low, high)
            names = [field.split()[0] for field in MINED.split(", ")]
            while some := [row for _, row in zip(range(10_000), mined)]:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32() if n == "rank" else pa.int64()) for n, x in zip(names, zip(*some))], names)

        ranked = matches.union(others).repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "other_id")
        return scratch.store(ranked.mapInArrow(stream, MINED), "mined", keep=True)
