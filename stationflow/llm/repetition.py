"""Quality rules on repetition within a text, by a suffix array over its words.

The suffixes of all texts of a slice are sorted at once by prefix doubling; a word counts as different
in each text, so no match crosses from one text to another.  The longest prefix that a suffix shares
with a neighbour in that order is the longest repeated passage that begins there.  The union of these
spans is that of all maximal repeated substrings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationflow.llm.words import Words, bounded_batches, characters_before, mixed, scan, slices, span_keys

WINDOW = 8  # words of the shortest repeat that counts

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SCHEMA = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("covered_fraction", pa.float64()), ("longest_repeat", pa.int64()), ("kept", pa.bool_())]
)


def _first_of_groups(*sorted_columns: np.ndarray) -> np.ndarray:
    """For each row of sorted columns, the index of the first row that equals it."""
    new = np.zeros(len(sorted_columns[0]), dtype=bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def suffix_ranks(items: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... items; the last entry orders them fully.

    Each rank is the place of the first suffix with the same beginning, and one more entry, below all
    others, stands for the end.  Only suffixes that still tie with another are sorted again."""
    n = len(items)
    order = np.argsort(items)
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order], rank[n] = _first_of_groups(items[order]), -1
    levels, width = [rank], 1
    tied = order
    while True:
        place = rank[tied]  # ascending
        sizes = np.bincount(place, minlength=1) if len(place) else np.zeros(1, np.int64)
        tied = tied[sizes[place] > 1]
        if not len(tied):
            return levels
        place, after = rank[tied], rank[np.minimum(tied + width, n)]
        again = np.argsort((place << 32) + after + 1)
        tied, place, after = tied[again], place[again], after[again]
        rank = rank.copy()
        rank[tied] = place + _first_of_groups(place, after) - _first_of_groups(place)
        levels.append(rank)
        width *= 2


def repeat_lengths(items: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run from there that occurs at another position too."""
    n = len(items)
    if not n:
        return np.zeros(0, np.int64)
    levels = suffix_ranks(items)
    order = np.argsort(levels[-1][:n])
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, dtype=np.int64)
    alike = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[alike], b[alike]
    length = np.zeros(len(alike), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = np.minimum(a + length, n), np.minimum(b + length, n)
        length += (levels[k][x] == levels[k][y]).astype(np.int64) << k
    common[alike] = length
    out = np.zeros(n, dtype=np.int64)
    out[order[1:]] = common
    out[order[:-1]] = np.maximum(out[order[:-1]], common)
    return out


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in one of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _per_text(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[borders[1:]] - sums[borders[:-1]]


def repeated_lines(words: Words) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line of the text."""
    data, at = words.data, words.text_at
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(at, breaks, side="right") - 1
    start = np.concatenate([at[:-1], breaks + 1])
    text = np.concatenate([np.arange(len(at) - 1), owner])
    order = np.lexsort((start, text))
    start, text = start[order], text[order]
    end = np.append(start[1:] - 1, 0)
    last = np.append(text[1:] != text[:-1], True)
    end[last] = at[text[last] + 1]
    said = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    key = mixed(span_keys(data, start[said], end[said]) + mixed(text[said].astype(np.uint64)))
    ranked = np.argsort(key, kind="stable")
    again = ranked[1:][key[ranked[1:]] == key[ranked[:-1]]]
    return np.bincount(text[said][again], minlength=len(at) - 1)


def repetition_rules(docs: DataFrame, most_covered: float = 0.35, longest: int = 200, least_words: int = 20) -> DataFrame:
    """Judge every text by how much it repeats itself.

    ``docs`` needs doc_id and text; other columns are not read.  Returns one row per row: doc_id, n_words,
    word_chars (code points in words), n_symbols (of ``#*$%&|<>``), n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words in 8-word windows found twice or more), base_failed
    (fewer than ``least_words`` words, or over 30 % of them in such windows), covered_fraction (share of
    the characters of all words that lie in repeated passages of 8 words or more), longest_repeat (words)
    and kept: not failed, at most ``most_covered`` covered, and no repeat over ``longest`` words.  A
    null or empty text has no words and fails."""
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = scan(part.column("text"), fold_case=False)
            n, borders = len(words.start), words.first
            counts = np.diff(borders)
            lengths = repeat_lengths(mixed(words.key + mixed(words.text_of().astype(np.uint64))))
            long = np.flatnonzero(lengths >= WINDOW)
            repeated = _per_text(_covered(long, np.full(len(long), WINDOW), n), borders)
            chars = characters_before(words.data)
            size = chars[words.end] - chars[words.start]
            total = _per_text(size, borders)
            covered = _per_text(np.where(_covered(long, lengths[long], n), size, 0), borders) / np.maximum(total, 1)
            most = np.zeros(part.num_rows, dtype=np.int64)
            np.maximum.at(most, words.text_of()[long], lengths[long])
            failed = (counts < least_words) | (100 * repeated > 30 * counts)
            symbols = _per_text(_SYMBOL[words.data], words.text_at)
            kept = ~failed & (covered <= most_covered) & (most <= longest)
            columns = [counts, total, symbols, repeated_lines(words), repeated, failed, covered, most, kept]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], schema=_SCHEMA)

    schema = (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, covered_fraction double, longest_repeat bigint, kept boolean"
    )
    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(run, schema)
