"""Near-duplicate documents by MinHash, with every link confirmed on the full word-shingle sets.

1. Documents with equal shingle sets form a class; only its smallest document goes on.
2. One-permutation signatures are cut into bands; documents that agree in a band share a bucket.
3. In each bucket all members are paired with one hub, the member with the most company over all of
   its buckets, which in a family of copies is the original.  This star has as many pairs as members.
4. Pairs are confirmed on their texts, and the links give connected components.
5. A bucket may still hold documents of different components that are similar to each other but not
   to the hub.  Documents are described by their differences from the most popular of their hubs: the
   shingles that only one of the two has.  Two documents with the same hub can only be similar if they
   share enough of these, and at least one if the hub is not similar to both, so only such pairs are
   compared.  Members of a bucket with another hub than its own share little with it but a common passage,
   such as a licence.  They are compared with documents that share one of their rarest shingles, which
   every similar one does and a common passage never makes.  Either way no group is written out as pairs,
   and no link within a bucket is lost.

With 32 bands of 4 values, two documents at a similarity of 0.8 share no bucket once in ten million
cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.components import components
from stationflow.llm.shingles import HASH_BITS, set_digests, shingle_codes, signatures, text_borders
from stationflow.llm.words import bounded_batches, mixed, slices
from stationflow.sinks.storage import Scratch

BANDS, BAND_SIZE = 32, 4
BINS = BANDS * BAND_SIZE
# Bins in which two documents must agree at least for their pair to be confirmed: at a similarity of
# 0.8 they agree in 102 on average, with a deviation of 4.5.
LEAST_AGREEING = 64

# Keys from here on stand for rows whose doc_id is null or has several texts.
OWN_KEYS = 1 << 62

_SIGNED = pa.schema(
    [("id", pa.int64()), ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))]
)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel().view(np.int64)))


def _with_keys(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, doc_id, text): the given id, and one that each different text has for itself."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    digest = F.xxhash64("text")
    several = rows.where("id IS NOT NULL").groupBy("id").agg(F.min(digest).alias("low"), F.max(digest).alias("high")).where("low <> high")
    several = scratch.store(several.select("id", F.lit(True).alias("several")), "repeated-ids", keep=True)
    own = F.xxhash64("id", "text").bitwiseAND(F.lit(OWN_KEYS - 1)) + F.lit(OWN_KEYS)
    return rows.join(several, "id", "left").select("id", F.when(F.col("several") | F.col("id").isNull(), own).otherwise(F.col("id")).alias("doc_id"), "text")


def _sign(docs: DataFrame, shingle: int) -> DataFrame:
    """(id, doc_id, n_shingles, set digest, band keys, sketch of 4 bits per bin) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            codes = shingle_codes(part.column("text"), shingle)
            borders = text_borders(codes, part.num_rows)
            values = signatures(codes, part.num_rows, BINS)
            bands = np.zeros((part.num_rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_SIZE):
                bands = mixed(bands * np.uint64(31) + values[:, k::BAND_SIZE])
            nibbles = (mixed(values) >> np.uint64(60)).reshape(part.num_rows, BINS // 16, 16)
            sketch = np.bitwise_or.reduce(nibbles << (np.arange(16, dtype=np.uint64) * np.uint64(4)), axis=2)
            digests = set_digests(codes, borders)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("doc_id"), pa.array(np.diff(borders)), pa.array(digests[0]), pa.array(digests[1]), _lists(bands), _lists(sketch)], schema=_SIGNED
            )

    schema = "id bigint, doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch array<bigint>"
    return docs.mapInArrow(run, schema)


def _rarest(texts: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """(doc_id, shingle): so many of each text's rarest shingles that any two similar texts share one.

    A text lacks at most a share of 1 - threshold of its shingles in a similar one, so one more than that is enough
    as long as all texts rank shingles alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            codes = shingle_codes(part.column("text"), shingle)
            sizes = np.diff(text_borders(codes, part.num_rows))
            owners = pa.array(np.repeat(np.arange(part.num_rows), sizes))
            hashes = (codes & np.uint64((1 << HASH_BITS) - 1)).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(owners), pa.array(hashes), pa.array(np.repeat(sizes, sizes))], ["doc_id", "shingle", "n"])

    every = texts.select("doc_id", "text").mapInArrow(run, "doc_id bigint, shingle bigint, n bigint")
    held_by = every.groupBy("shingle").agg(F.count("*").alias("held_by"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("held_by", "shingle"))
    ranked = every.join(held_by, "shingle").withColumn("nth", rank)
    return ranked.where(F.col("nth") <= F.col("n") - F.ceil(F.col("n") * threshold - 1e-6) + 1).select("doc_id", "shingle", "held_by").where("held_by > 1").drop("held_by")


def _alike(a: str, b: str) -> Column:
    """Whether the sketches agree in enough bins."""
    differ = F.lit(0)
    for k in range(BINS // 16):
        x = F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return differ <= BINS - LEAST_AGREEING


def _may_link(a: str, b: str, threshold: float) -> Column:
    """Whether sizes and sketches leave room for a similarity of ``threshold``."""
    sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
    return (F.least(*sizes) >= F.greatest(*sizes) * F.lit(threshold)) & _alike(a, b)


def compare(pairs: DataFrame, texts: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """For pairs (a, b) of document ids: ``linked``, whether their shingle sets have the similarity
    ``threshold``, and ``differing``, the shingles that only one of them has."""
    percent = round(threshold * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text_a"):
            a, b = (shingle_codes(part.column(f"text_{x}"), shingle) for x in "ab")
            differing = np.setxor1d(a, b, assume_unique=True)
            in_a, in_b, at = (text_borders(x, part.num_rows) for x in (a, b, differing))
            both_sizes = np.diff(in_a) + np.diff(in_b)
            shared, union = (both_sizes - np.diff(at)) // 2, (both_sizes + np.diff(at)) // 2
            linked = (100 * shared >= percent * union) & (union > 0)
            hashes = (differing & np.uint64((1 << HASH_BITS) - 1)).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(linked), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(hashes))], ["a", "b", "linked", "differing"])

    left, right = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    both = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(run, "a bigint, b bigint, linked boolean, differing array<bigint>")


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose sets of ``shingle``-word shingles have a Jaccard similarity of ``threshold``.

    ``docs`` needs doc_id and text; other columns are not read.  A-Z count as a-z.  Returns one row for
    every row: doc_id, n_shingles, component_id (the smallest doc_id that can be reached over links) and
    kept (true for the document with that id).  A text with fewer words than a shingle has its whole
    sequence as its set; texts without words are linked with nothing.  Every row is a document of its own,
    also where ids are null or repeated.  Where a group has no id at all, component_id is null and one text
    is kept; rows with the same id and text are kept or left together.  Ids must lie below 2**62.
    ``threshold`` should be 0.8 or more, since pairs below it may share no band."""
    spark = docs.sparkSession
    bounded_batches(spark)
    with Scratch(spark, "near-duplicates") as scratch:
        keyed = _with_keys(docs, scratch)
        signed = scratch.store(_sign(keyed, shingle), "signed", keep=True)
        classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("leader"))
        leaders = signed.join(classes.select("set_a", "set_b", F.col("leader").alias("doc_id")), ["set_a", "set_b", "doc_id"], "left_semi")
        leaders = scratch.store(leaders.select("doc_id", "n_shingles", "bands", "sketch").dropDuplicates(["doc_id"]), "leaders")

        entries = leaders.select("doc_id", F.explode("bands").alias("bucket"))
        company = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        entries = scratch.store(entries.join(company, "bucket"), "entries")
        popular = entries.groupBy("doc_id").agg(F.sum("n").alias("company"))
        hubs = entries.join(popular, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", F.struct("company", "doc_id")).alias("hub"))
        hubs = scratch.store(hubs, "hubs")
        stars = entries.join(hubs, "bucket").where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
        sketches = leaders.select("doc_id", "n_shingles", "sketch")
        stars = (
            stars.join(sketches.alias("x"), F.col("a") == F.col("x.doc_id"))
            .join(sketches.alias("y"), F.col("b") == F.col("y.doc_id"))
            .where(_alike("x", "y"))
            .select("a", "b")
        )
        texts = keyed.select("doc_id", "text")
        stars = scratch.store(compare(stars, texts, shingle, threshold), "stars")
        links = stars.where("linked").select("a", "b")
        found = scratch.store(components(links, scratch), "star-components")

        # What the stars may have missed lies between different components.
        place = found.select(F.col("node").alias("doc_id"), "component")
        placed = entries.join(place, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).join(hubs, "bucket")
        placed = scratch.store(placed.select("bucket", "doc_id", "component", "hub"), "placed")
        order = "x.component <> y.component AND (y.component = y.hub_component OR x.doc_id < y.doc_id)"
        pair = [F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")]

        # each document is described by its difference from the hub with the most company
        best = stars.join(popular.withColumnRenamed("doc_id", "b"), "b").groupBy(F.col("a").alias("doc_id"))
        best = best.agg(F.max_by(F.struct("b", "differing"), F.struct("company", "b")).alias("best")).select("doc_id", F.col("best.b").alias("top"), "best.differing")
        described = placed.select("doc_id", "component").distinct().join(best, "doc_id", "left").withColumn("top", F.coalesce("top", "doc_id"))
        top_place = described.select(F.col("doc_id").alias("top"), F.col("component").alias("hub_component"))
        described = scratch.store(described.join(top_place, "top"), "described")
        apart = described.where("component <> hub_component")
        near = described.join(apart.select("top").distinct(), "top", "left_semi").withColumn("n_differing", F.size("differing"))
        near = scratch.store(near.withColumn("shingle", F.explode("differing")).drop("differing"), "near")
        commonest = Window.partitionBy("doc_id").orderBy(F.desc("held_by"), "shingle")
        near = near.join(near.groupBy("top", "shingle").agg(F.count("*").alias("held_by")), ["top", "shingle"]).where("held_by > 1")
        near = near.withColumn("nth", F.row_number().over(commonest)).join(sketches, "doc_id")
        # a document at the threshold to this one lacks at most so many of its differences, so they share one of the rarest
        near = near.where(F.col("nth") >= F.col("n_differing") - F.col("n_shingles") * ((1 - threshold) / threshold) - 1e-6)
        near = scratch.store(near, "ranked")
        # a pair at the threshold shares so many differences, so the rarest of them is not among the commonest of either
        needed = F.ceil(
            (F.col("x.n_differing") + F.col("y.n_differing") - (F.col("x.n_shingles") + F.col("y.n_shingles")) * ((1 - threshold) / (1 + threshold))) / 2 - 1e-6
        )
        sharing = (
            near.where("component <> hub_component")
            .alias("x")
            .join(near.alias("y"), ["top", "shingle"])
            .where(order)
            .where(F.least("x.nth", "y.nth") >= needed)
            .where(_may_link("x", "y", threshold))
            .select(*pair)
            .distinct()
        )

        # members of a bucket that are described by another hub than its own are compared by their rarest shingles
        tops = described.select("doc_id", "top")
        members = placed.select("bucket", "doc_id", "component", "hub").join(tops, "doc_id").join(tops.toDF("hub", "hub_top"), "hub")
        members = scratch.store(members.drop("hub").withColumn("stranger", F.col("top") != F.col("hub_top")), "members")
        met = members.join(members.where("stranger").select("bucket").distinct(), "bucket", "left_semi")
        met = scratch.store(met.groupBy("doc_id").agg(F.min("component").alias("component"), F.min("top").alias("top"), F.max("stranger").alias("stranger")), "met")
        rare = scratch.store(_rarest(texts.join(met.select("doc_id"), "doc_id", "left_semi"), shingle, threshold).join(met, "doc_id").join(sketches, "doc_id"), "rare")
        others = (
            rare.where("stranger")
            .alias("x")
            .join(rare.alias("y"), F.col("x.shingle") == F.col("y.shingle"))
            .where("x.component <> y.component AND x.top <> y.top AND (NOT y.stranger OR x.doc_id < y.doc_id)")
            .where(_may_link("x", "y", threshold))
            .select(*pair)
            .distinct()
        )
        rest = scratch.store(sharing.union(others).distinct(), "rest")
        more = scratch.store(compare(rest, texts, shingle, threshold).where("linked").select("a", "b"), "more-links")
        final = scratch.store(components(links.union(more), scratch, "all-components"), "final", keep=True)

    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("leader"))
    placed = classes.join(final, F.col("leader") == F.col("node"), "left").select("set_a", "set_b", F.coalesce("component", "leader").alias("component"))
    result = signed.where("n_shingles > 0").join(placed, ["set_a", "set_b"]).select("id", "doc_id", "n_shingles", "component")
    result = result.union(signed.where("n_shingles = 0").select("id", "doc_id", "n_shingles", F.col("doc_id").alias("component")))
    # a group may hold rows with keys of their own, whose ids count as well
    named = result.where(F.col("doc_id") >= OWN_KEYS).groupBy("component").agg(F.min("id").alias("least_id"))
    found = F.least(F.when(F.col("component") < OWN_KEYS, F.col("component")), F.col("least_id"))
    result = result.join(named, "component", "left").withColumn("component_id", found)
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull() & (F.col("doc_id") == F.col("component")))
    return result.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", kept.alias("kept"))
