"""Find passages that occurred before in the corpus, and take them out.

Text is cut into units, the units are normalised and hashed, the digests are grouped over the whole
corpus, the earliest occurrence of each stays and the others are removed, with their offsets in the
original text.  Lines would be the plain choice of unit, but repeated passages often begin and end
inside a line, so the units are runs of ``UNIT`` words that text itself selects: of any ``SPAN``
neighbouring runs the one with the least hash.  Equal passages select equal units wherever they stand,
any passage of ``UNIT + SPAN - 1`` = 50 words holds one.  Units that occur again only tell where to look:
around them all windows of 50 words are hashed and grouped over the corpus in turn, so a passage counts as
repeated wherever it occurred before, also if the earliest text with a part of it has been cut or edited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.words import bounded_batches, characters_before, scan, slices, window_starts, windows
from stationflow.sinks.storage import Scratch

UNIT, SPAN = 35, 16
# Shortest passage that is taken out, in words.
LEAST_WORDS = UNIT + SPAN - 1


def selected_units(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Indices of the runs that have the least hash among some ``SPAN`` neighbours of the same text.

    A text with fewer runs than that selects its least one."""
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64)
    # the least hash of each SPAN neighbours by doubling; SPAN is a power of two
    held, width = hashes, 1
    while width < min(SPAN, n):
        if len(held) <= width:
            break
        held = np.minimum(held[:-width], held[width:])
        width *= 2
    first = np.flatnonzero(np.concatenate(([True], owners[1:] != owners[:-1])))
    size = np.diff(np.append(first, n))
    picked = np.zeros(n, dtype=bool)
    if width == SPAN:
        begins = np.flatnonzero(owners[: len(held)] == owners[SPAN - 1 : SPAN - 1 + len(held)])
        for k in range(SPAN):
            picked[begins[hashes[begins + k] == held[begins]] + k] = True
    least = np.minimum.reduceat(hashes, first)
    few = np.repeat(size < SPAN, size)
    picked |= few & (hashes == np.repeat(least, size))
    return np.flatnonzero(picked)


def _units(docs: DataFrame) -> DataFrame:
    """(doc_id, word, digest): the selected units, by the index of their first word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = scan(part.column("text"))
            starts = window_starts(words, UNIT)
            owners = words.text_of()[starts]
            hashes = windows(words.key, UNIT)[starts]
            picked = selected_units(hashes, owners)
            ids = part.column("doc_id").take(pa.array(owners[picked]))
            at = (starts - words.first[owners])[picked].astype(np.int32)
            yield pa.RecordBatch.from_arrays([ids, pa.array(at), pa.array(hashes[picked].view(np.int64))], ["doc_id", "word", "digest"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, word int, digest bigint")


def _windows(docs: DataFrame, units: DataFrame, size: int) -> DataFrame:
    """(doc_id, word, digest): all runs of ``size`` words around the given units, by the index of their first word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = scan(part.column("text"))
            units = part.column("units")
            owners = np.repeat(np.arange(part.num_rows), units.value_lengths().to_numpy(zero_copy_only=False))
            unit = words.first[owners] + units.flatten().to_numpy(zero_copy_only=False)
            low, high = np.maximum(unit + UNIT - size, words.first[owners]), np.minimum(unit, words.first[owners + 1] - size)
            some = low <= high
            n = len(words.key) + 1
            around = np.cumsum(np.bincount(low[some], minlength=n) - np.bincount(high[some] + 1, minlength=n))
            at = np.flatnonzero(around)
            owners = words.text_of()[at]
            hashes = windows(words.key, size)[at]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owners)), pa.array((at - words.first[owners]).astype(np.int32)), pa.array(hashes.view(np.int64))], ["doc_id", "word", "digest"]
            )

    asked = units.groupBy("doc_id").agg(F.collect_list("word").alias("units"))
    return docs.join(asked, "doc_id").select("doc_id", "text", "units").mapInArrow(run, "doc_id bigint, word int, digest bigint")


def _repeats(places: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``places`` (doc_id, word, digest) whose digest occurs more than once, with the ``first`` place of each."""
    firsts = places.groupBy("digest").agg(F.min(F.struct("doc_id", "word")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # stored, so that Spark knows their size: few are broadcast, and of many a frequent digest's rows are split
    return places.join(scratch.store(firsts, name), "digest")


def _offsets(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs of words (doc_id, begin, end, first_doc_id) as passages with offsets in code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = scan(part.column("text"))
            chars = characters_before(words.data)
            runs = part.column("runs")
            owners = np.repeat(np.arange(part.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
            begin, end, first = runs.flatten().flatten()
            begin, end = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (begin, end))
            zero = chars[words.text_at[owners]]
            start = chars[words.start[words.first[owners] + begin]] - zero
            stop = chars[words.end[words.first[owners] + end - 1]] - zero
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owners)), pa.array(start), pa.array(stop), pa.array(end - begin), first], ["doc_id", "start", "end", "n_words", "first_doc_id"]
            )

    asked = runs.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end", "first_doc_id")).alias("runs"))
    schema = "doc_id bigint, start bigint, end bigint, n_words bigint, first_doc_id bigint"
    return docs.join(asked, "doc_id").select("doc_id", "text", "runs").mapInArrow(run, schema)


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of ``least_words`` words or more that occurred before, in order of doc_id and position.

    ``docs`` needs doc_id (not null, one row each) and text; other columns are not read.  A-Z count as
    a-z and any white space as one space.  Returns one row per passage: doc_id, start and end (offsets
    in code points, end exclusive), n_words, and first_doc_id, where its first part occurs first.  The
    earliest occurrence gives no row, nor does a null, empty or short text.  ``least_words`` below 50
    is allowed, but such passages are not always found."""
    spark = docs.sparkSession
    bounded_batches(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    with Scratch(spark, "passages") as scratch:
        units = scratch.store(_units(docs), "units")
        size = max(least_words, UNIT)
        held = scratch.store(_windows(docs, _repeats(units, scratch, "first-units"), size), "windows")
        again = _repeats(held, scratch, "first-windows").where(F.struct("doc_id", "word") != F.col("first"))

        # windows that overlap or touch form a passage
        order = Window.partitionBy("doc_id").orderBy("word")
        opens = F.coalesce(F.col("word") > F.lag("word").over(order) + size, F.lit(True)).cast("int")
        numbered = again.select("doc_id", "word", F.col("first.doc_id").alias("first_id")).withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
        runs = numbered.groupBy("doc_id", "run").agg(F.min("word").alias("begin"), (F.max("word") + size).alias("end"), F.min_by("first_id", "word").alias("first_doc_id"))
        return scratch.store(_offsets(docs, runs), "passages", keep=True)


def remove_passages(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with its repeated passages cut out of ``text``; all rows and other columns stay.

    Each passage leaves a single space.  A text that holds nothing else becomes blank."""
    spans = repeated_passages(docs, **options).groupBy(F.col("doc_id").alias("_cut_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    # the pieces between the passages: each begins where the passage before it ends
    begins = F.concat(F.array(F.lit(0).cast("bigint")), F.col("_cuts")["end"])
    ends = F.concat(F.col("_cuts")["start"], F.array(F.length("text").cast("bigint")))
    pieces = F.transform(F.arrays_zip(begins.alias("b"), ends.alias("e")), lambda x: F.substring(F.col("text"), x["b"].cast("int") + 1, F.greatest(x["e"] - x["b"], F.lit(0)).cast("int")))
    cut = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.concat_ws(" ", pieces))
    joined = docs.join(spans, docs["doc_id"] == spans["_cut_id"], "left")
    return joined.select(*[cut.alias("text") if c == "text" else docs[c] for c in docs.columns])
