"""Find stretches of words that repeat with a fixed period, and collapse each to its first round.

Comparing a text with itself gives a table whose cells say how many words up to here equal those ``lag``
words before.  A run of period q is a long match on the diagonal of lag q.  The table is kept sparse: for each
word the latest earlier occurrence of the block of words that begins there says which diagonal goes on, its
match length grows with every word that keeps the lag, and a diagonal that ends with enough words gives a run.

Blocks of 1, 2, 4, ... words find the periods up to their own size.  Within a run, a block at least as long
as the period has its latest earlier occurrence exactly one period before, so one diagonal per word and block
size is enough, however often a single word occurs, and no multiple of a period is taken for a period.
Blocks that occur once are dropped, so ordinary text is done after a few sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationflow.llm.words import Words, bounded_batches, mixed, scan, slices

LEAST_WORDS = 6
LEAST_REPEATS = 4

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def diagonals(lags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the stretches that keep one lag; 0 means no lag."""
    changes = np.flatnonzero(np.diff(lags, prepend=0, append=0))
    first = changes[changes < len(lags)]
    first = first[lags[first] > 0]
    return first, changes[np.searchsorted(changes, first) + 1] - 1


def find_runs(keys: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Runs among ``keys`` as rows (start, length, period), by start and period."""
    if least_repeats < 3:
        raise ValueError("a run must hold its period three times at least")
    found = [np.zeros((0, 3), np.int64)]
    at, blocks, size = np.arange(len(keys)), keys, 1
    while len(at):
        order = np.argsort(blocks[at], kind="stable")
        held = blocks[at][order]
        same = held[1:] == held[:-1]
        later, earlier = at[order[1:][same]], at[order[:-1][same]]
        lags = np.zeros(len(keys), np.int64)
        lags[later] = later - earlier
        lags[(lags <= size // 2) | (lags > size)] = 0
        first, last = diagonals(lags)
        period = lags[first]
        length = last - first + size + period
        enough = length >= np.maximum(least_words, least_repeats * period)
        found.append(np.stack([first - period, length, period], axis=1)[enough])

        again = np.zeros(len(keys) + size, dtype=bool)
        again[later] = again[earlier] = True
        at = np.flatnonzero(again[: len(keys)] & again[size:])
        longer = np.zeros(len(keys), np.uint64)
        longer[at] = mixed(blocks[at] * np.uint64(3) + blocks[at + size] + np.uint64(size))
        blocks, size = longer, 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: Words, runs: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, less those that a run holds after its first period."""
    n = len(words.key)
    dropped = np.bincount(runs[:, 0] + runs[:, 2], minlength=n + 1) - np.bincount(runs[:, 0] + runs[:, 1], minlength=n + 1)
    kept = np.flatnonzero(np.cumsum(dropped)[:n] == 0)
    texts = words.text_of()[kept]
    # the byte behind a word is white space as long as its text goes on, and becomes the space before the next word
    joined = np.append(texts[1:] == texts[:-1], False)[: len(kept)]
    edges = np.zeros(len(words.data) + 2, np.int64)
    edges[words.start[kept]] += 1
    np.subtract.at(edges, words.end[kept] + joined, 1)
    held = np.cumsum(edges)[: len(words.data)] > 0
    out = words.data.copy()
    out[words.end[kept][joined]] = 32
    before = np.concatenate(([0], np.cumsum(held)))
    offsets = before[words.text_at].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(out[held]))


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """The periodic runs of every text, and the text without their repeats.

    A run is a stretch of words of which those ``period`` words apart are equal, with no smaller period, of
    ``least_words`` words and ``least_repeats`` (3 or more) periods at least, that no neighbouring word extends.
    ``docs`` needs doc_id and text; other columns are not read.  Returns one row for every row: doc_id, runs
    (start and length in words, period; by start, then period) and collapsed, the words joined by one space
    less those that a run holds after its first period.  Words are compared exactly.  A null, empty or blank
    text has no runs and an empty ``collapsed``; null and repeated doc_ids are rows like any other."""
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = scan(part.column("text"), fold_case=False)
            texts = words.text_of()
            runs = find_runs(mixed(words.key + mixed(texts.astype(np.uint64))), least_words, least_repeats)
            owners = texts[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
            borders = np.searchsorted(owners, np.arange(part.num_rows + 1)).astype(np.int32)
            fields = [pa.array(x) for x in (runs[:, 0] - words.first[owners], runs[:, 1], runs[:, 2])]
            held = pa.ListArray.from_arrays(pa.array(borders), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), held, without_repeats(words, runs)], ["doc_id", "runs", "collapsed"])

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(run, f"doc_id bigint, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document: number of runs, the one that repeats most often, and digests of all runs and of the collapsed text."""
    best = "array_max(transform(runs, r -> struct(r.length / r.period AS times, -r.start AS start, -r.period AS period, r.length AS length)))"
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return found.selectExpr("*", f"{best} AS best").selectExpr(
        "doc_id",
        "CAST(size(runs) AS bigint) AS n_runs",
        "-best.start AS start",
        "best.length AS length",
        "-best.period AS period",
        "1000 * best.length DIV -best.period AS exponent_milli",
        f"sha2({listed}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
