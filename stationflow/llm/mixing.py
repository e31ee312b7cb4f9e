"""Mix sources of documents to target weights.

The mix holds a given number of words.  Every source gets a share by its weight, but no more than
``max_epochs`` times its own size; what is cut there goes to the other sources by weight until no
share is above its limit (capped water-filling).  A source's documents are then repeated: all of
them as often as fits, and for the rest a random part of them once more.

All steps are DataFrame operations.  The water level is found from running sums over the sources,
so no loop is needed, and the random part of a source is cut at an exact running sum of sizes in a
seeded order, which two-level sums spread over many tasks even if one source holds most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.sinks.storage import Scratch

# Characters that separate words.
WORD = r"[^\x20\x09-\x0D]+"

# Parts of a source whose sums are taken apart from each other.
PARTS = 1024


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))


def fill_targets(sources: DataFrame, max_epochs: float, share: float = 1.0) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): each source's words in the mix.

    The mix has ``share`` of all sizes.  Sources are taken in the order of the level at which they
    reach their limit; the first k are full at the final level, for the least k that leaves the
    next source below its own limit.  A source without words, or with weight 0, gets 0.  Where all
    limits together fall short of the mix, every source gets its limit."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = F.when(F.col("weight") > 0, cap / F.col("weight"))
    order = Window.orderBy(F.col("_level").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    left = total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    ranked = (
        sources.withColumns({"_cap": F.when(F.col("weight") > 0, cap).otherwise(0.0), "_level": level})
        .withColumn("_fair", left / F.sum(F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)).over(onward))
        # the common level: that of the first source which stays below its limit
        .withColumn("_nth", F.row_number().over(order))
        .withColumn("_final", F.min(F.when(F.col("_fair") <= F.col("_level"), F.struct("_nth", "_fair"))).over(everything)["_fair"])
    )
    target = F.when(F.col("_final").isNull(), F.col("_cap")).otherwise(F.least(F.col("_cap"), F.col("_final") * F.col("weight")))
    return ranked.withColumn("target", F.coalesce(target, F.lit(0.0)).cast("double")).drop("_cap", "_level", "_fair", "_nth", "_final")


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    max_epochs: float = 3.0,
    share: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are not read.  Returns one
    row per document: doc_id, source, size (words), source_size, target (its source's), copies and
    taken (``size * copies``).  ``copies`` is at most ``max_epochs`` rounded up.  The result depends
    on the rows and the seed alone.  A null or empty text has size 0 and is taken 0 times; null is
    a source of its own; an empty table gives an empty result."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "mix")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = scratch.store(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("draw")), "sizes", keep=True
    ).withColumn("part", F.pmod(F.shiftrightunsigned("draw", 40), F.lit(PARTS)).cast("int"))

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = fill_targets(cycled_weights(sources, weights), max_epochs, share).drop("weight")
    plan = plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    plan = scratch.store(plan.withColumn("room", (F.col("epochs") - F.floor("epochs")) * F.col("source_size")), "targets", keep=True)

    # The last round takes documents in the seeded order while they fit, then shorter ones into the gap that is left.
    first = scratch.store(_with_running_sum(sized, plan).withColumn("more", F.col("upto") <= F.col("room")), "first", keep=True)
    gap = first.groupBy("source").agg((F.first("room") - F.sum(F.when(F.col("more"), F.col("size")).otherwise(0))).alias("room"))
    short = _with_running_sum(first.where("NOT more AND size > 0").select("doc_id", "source", "size", "draw", "part"), gap, fitting=True)
    second = short.where(F.col("upto") - F.col("size") / 2 < F.col("room")).select(F.col("doc_id").alias("_id"), F.col("draw").alias("_draw"), F.lit(1).alias("_second"))

    copies = F.floor("epochs") + (F.col("more") | F.col("_second").isNotNull()).cast("long")
    return (
        first.alias("d")
        .join(plan.drop("room").alias("p"), F.expr("d.source <=> p.source"))
        .join(second.distinct(), F.expr("d.doc_id <=> _id AND d.draw = _draw"), "left")
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(F.lit(0)).cast("long"))
        .select("doc_id", "d.source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def _with_running_sum(rows: DataFrame, rooms: DataFrame, fitting: bool = False) -> DataFrame:
    """Add ``room`` (its source's, from ``rooms``) and ``upto``: the sum of sizes in the source up to this row.

    The order is the seeded one.  Sums are taken within parts of a source and added to the sum of all
    parts before, so a large source is spread over many tasks.  ``fitting`` leaves out rows that are
    longer than the room."""
    rows = rows.alias("r").join(rooms.select("source", "room").alias("s"), F.expr("r.source <=> s.source")).select("r.*", "room")
    if fitting:
        rows = rows.where("size <= room")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    parts = parts.select("source", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("base"))
    upto = Window.partitionBy("source", "part").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("within", F.sum("size").over(upto))
        .alias("r")
        .join(parts.alias("p"), F.expr("r.source <=> p.source AND r.part = p.part"))
        .select("r.*", (F.col("base") + F.col("within")).alias("upto"))
        .drop("within")
    )


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as :func:`mix` takes it, with its columns.

    Rows that share a doc_id are all taken as often as the one taken most."""
    taken = mix(docs, **options).where("copies > 0").groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("copies").alias("_mixed_copies"))
    repeated = docs.join(taken, docs["doc_id"] == taken["_mixed_id"])
    return repeated.withColumn("_mixed_copy", F.explode(F.sequence(F.lit(1), F.col("_mixed_copies")))).select(*[docs[c] for c in docs.columns])
