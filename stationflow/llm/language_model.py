"""Score texts with a hidden Markov language model trained on the corpus.

A text is its words, A-Z lower-cased, and an end mark.  A latent state moves from word to word and emits
word classes: each common word is a class of its own, all others share classes by their last letters, and
within such a class a word has its share of the smoothed corpus counts.  So the model knows every word of
the corpus, while what workers hold in memory stays bounded: words are common by their share of all
tokens, and at most 1 / share words can reach a share.  Rare words meet their counts in a join.

Baum-Welch: each pass sums expected counts over all training texts in parallel and re-estimates the model.
The score of a text is its exact likelihood by the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.words import Words, bounded_batches, mixed, scan, slices
from stationflow.sinks.storage import Scratch

STATES = 8
PASSES = 6
COUNTED_SHARE = 1e-6  # workers hold the counts of words with this share of all tokens: a million at most
CLASS_SHARE = 1e-5  # and words with this share are classes of their own: a hundred thousand at most
SHAPES = 1024  # classes of all other words
PASSAGE = 256  # training cuts long texts into sequences of so many tokens
SMOOTHING = 0.1  # added to every count
_TOGETHER = 1 << 20  # tokens that a task works on at once


def shapes(words: Words, some: np.ndarray) -> np.ndarray:
    """The class that each of some words would share, by its last three bytes."""
    last = np.zeros(len(some), dtype=np.uint64)
    for k in (1, 2, 3):
        at = words.end[some] - k
        held = np.where(at >= words.start[some], words.data[np.maximum(at, 0)], 0)
        last = last * np.uint64(256) + np.where((held >= 65) & (held <= 90), held + 32, held).astype(np.uint64)
    return (mixed(last) % np.uint64(SHAPES)).astype(np.int32)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, shape, n) of all texts, words as 64-bit keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> pa.RecordBatch:
            key, shape, n = (np.concatenate(c) for c in zip(*held))
            distinct, first, place = np.unique(key, return_index=True, return_inverse=True)
            return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(shape[first]), pa.array(np.bincount(place, weights=n).astype(np.int64))], ["word", "shape", "n"])

        for part in slices(batches):
            words = scan(part.column("text"))
            key, first, n = np.unique(words.key, return_index=True, return_counts=True)
            held.append((key, shapes(words, first), n))
            size += len(key)
            if size > 2_000_000:
                yield merged()
                held, size = [], 0
        if held:
            yield merged()

    rows = docs.select("text").mapInArrow(run, "word bigint, shape int, n bigint")
    return rows.groupBy("word").agg(F.min("shape").alias("shape"), F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """What workers know of words: counts and classes of the common ones, in order of their keys.

    Classes: first the common words by falling count, then the shapes, then the end mark."""

    key: np.ndarray
    n: np.ndarray
    word_class: np.ndarray  # -1 for words that share a class
    mass: np.ndarray  # smoothed tokens of each class

    @property
    def own(self) -> int:
        return len(self.mass) - SHAPES - 1


def build_vocabulary(counts: DataFrame, texts: int) -> tuple[Vocabulary, int, int]:
    """The vocabulary, the number of tokens and that of distinct tokens; ``texts`` end marks were seen."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = total[0] + texts, total[1] + (texts > 0)
    common = counts.where(F.col("n") >= max(1.0, COUNTED_SHARE * tokens)).select("word", "n").toPandas()
    key, n = common["word"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    order = np.argsort(key)
    key, n = key[order], n[order]
    limit = max(2.0, CLASS_SHARE * tokens)
    own = np.flatnonzero(n >= limit)
    own = own[np.lexsort((key[own], -n[own]))]
    word_class = np.full(len(key), -1, dtype=np.int32)
    word_class[own] = np.arange(len(own))
    shared = np.zeros(SHAPES)
    for shape, mass in counts.where(F.col("n") < limit).groupBy("shape").agg(F.sum(F.col("n") + SMOOTHING)).collect():
        shared[shape] = mass
    # a shared class also has room for one word that the corpus lacks
    mass = np.concatenate([n[own] + SMOOTHING, shared + SMOOTHING, [texts + SMOOTHING]])
    return Vocabulary(key, n, word_class, mass), tokens, distinct


_CODED = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("learnt", pa.bool_()), ("classes", pa.list_(pa.int32())), ("rare", pa.list_(pa.int64())), ("n_known", pa.int64()), ("known", pa.float64()), ("within", pa.float64())]
)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts as word classes.

    ``rare`` lists the words whose counts workers do not hold.  Of the others, ``n_known`` and ``known`` are
    the number and the sum of log10 of the smoothed counts, with the end mark.  ``within`` is log10 of
    the shares within shared classes, as far as known: rare words still lack their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        end, log_mass = len(v.mass) - 1, np.log10(v.mass)
        for part in slices(batches):
            words = scan(part.column("text"))
            key, first, place = np.unique(words.key, return_index=True, return_inverse=True)
            at = np.minimum(np.searchsorted(v.key, key), max(len(v.key) - 1, 0))
            common = v.key[at] == key if len(v.key) else np.zeros(len(key), dtype=bool)
            count = np.log10(np.where(common, v.n[at], 1) + SMOOTHING) * common if len(v.key) else np.zeros(len(key))
            word_class = np.where(common, v.word_class[at], -1) if len(v.key) else np.full(len(key), -1)
            shares = word_class < 0
            word_class = np.where(shares, v.own + shapes(words, first), word_class)
            within = np.where(shares, count - log_mass[word_class], 0.0)
            rare = ~common[place]

            def per_text(values: np.ndarray) -> np.ndarray:
                sums = np.concatenate(([0], np.cumsum(values)))
                return sums[words.first[1:]] - sums[words.first[:-1]]

            closed = np.insert(word_class[place], words.first[1:], end).astype(np.int32)
            borders = words.first + np.arange(len(words.first))
            rare_at = np.concatenate(([0], np.cumsum(per_text(rare))))
            seen = v.mass[end] > SMOOTHING
            columns = [
                part.column("row"), part.column("doc_id"), part.column("learnt"),
                pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(closed)),
                pa.ListArray.from_arrays(pa.array(rare_at.astype(np.int32)), pa.array(words.key[rare].view(np.int64))),
                pa.array(per_text(~rare).astype(np.int64) + int(seen)),
                pa.array(per_text(count[place]) + log_mass[end]),
                pa.array(per_text(within[place]).astype(float)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=_CODED)

    return docs.mapInArrow(run, "row bigint, doc_id bigint, learnt boolean, classes array<int>, rare array<bigint>, n_known bigint, known double, within double")


class Model(NamedTuple):
    start: np.ndarray  # of each state
    move: np.ndarray  # from state to state
    emit: np.ndarray  # of each class (rows) by each state


def first_model(mass: np.ndarray, states: int) -> Model:
    """States that prefer random words and last for a while, so that passes can tell them apart."""
    noise = np.random.default_rng(11).normal(0, 0.5, (len(mass), states))
    emit = mass[:, None] * np.exp(noise)
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def _lanes(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences by falling length, their lengths, and how many are still running at each step."""
    size = np.diff(at)
    order = np.argsort(-size, kind="stable")
    size = size[order]
    running = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
    return order, size, running


def log_likelihood(model: Model, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Natural log of the likelihood of each sequence ``classes[at[i]:at[i + 1]]``; all advance together."""
    order, _, running = _lanes(at)
    begin, total = at[:-1][order], np.zeros(len(order))
    for t, n in enumerate(running):
        state = np.broadcast_to(model.start, (n, len(model.start))) if t == 0 else state[:n] @ model.move
        state = state * model.emit[classes[begin[:n] + t]]
        scale = state.sum(axis=1)
        state = state / scale[:, None]
        total[:n] += np.log(scale)
    out = np.zeros(len(order))
    out[order] = total
    return out


def expected_counts(model: Model, classes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of all sequences (the forward and backward recursions)."""
    order, _, running = _lanes(at)
    begin, states = at[:-1][order], len(model.start)
    forward, scales, seen = [], [], []
    for t, n in enumerate(running):
        seen.append(classes[begin[:n] + t])
        state = (np.broadcast_to(model.start, (n, states)) if t == 0 else forward[-1][:n] @ model.move) * model.emit[seen[-1]]
        scales.append(state.sum(axis=1, keepdims=True))
        forward.append(state / scales[-1])
    moves, shares = np.zeros((states, states)), [None] * len(running)
    after = np.ones((0, states))
    for t in range(len(running) - 1, -1, -1):
        back = np.ones((running[t], states))
        if t + 1 < len(running):
            n = running[t + 1]
            ahead = model.emit[seen[t + 1]] * after / scales[t + 1]
            back[:n] = ahead @ model.move.T
            moves += forward[t][:n].T @ ahead
        after = back
        shares[t] = forward[t] * back
    every, share = np.concatenate(seen), np.concatenate(shares)
    emissions = np.stack([np.bincount(every, weights=share[:, k], minlength=len(model.emit)) for k in range(states)], axis=1)
    return shares[0].sum(axis=0), moves * model.move, emissions


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    at = column.offsets.to_numpy()
    return column.flatten().to_numpy(), at - at[0]


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join small batches until they hold many tokens, so that many sequences advance together."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += len(batch.column("classes").flatten())
        if size >= _TOGETHER:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def train(coded: DataFrame, mass: np.ndarray, states: int = STATES, passes: int = PASSES) -> Model:
    """Baum-Welch over the rows of ``coded``; ``mass`` has the smoothed tokens of each class."""
    model, names = first_model(mass, states), [f"s{k}" for k in range(states)]
    prior = (mass / mass.sum())[:, None]
    for _ in range(passes):
        shared = coded.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums = None
            for batch in _gathered(batches):
                classes, at = _flat(batch.column("classes"))
                cuts = np.concatenate([np.arange(a, b, PASSAGE) for a, b in zip(at[:-1], at[1:])] + [at[-1:]])
                found = np.concatenate([np.atleast_2d(x) for x in expected_counts(shared.value, classes, cuts)])
                sums = found if sums is None else sums + found
            if sums is not None:
                used = np.flatnonzero(sums.any(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(sums[used, k]) for k in range(states))], ["place", *names])

        rows = coded.select("classes").mapInArrow(run, "place bigint, " + ", ".join(f"{n} double" for n in names))
        summed = rows.groupBy("place").agg(*(F.sum(n).alias(n) for n in names)).toPandas()  # one row per class and state
        counts = np.zeros((1 + states + len(mass), states))
        counts[summed["place"].to_numpy(np.int64)] = summed[names].to_numpy()
        start, move, emit = counts[0] + 1, counts[1 : 1 + states] + 1, counts[1 + states :] + 100 * prior
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
        shared.unpersist()
    return model


def score_texts(docs: DataFrame, learn_from: str = "true") -> DataFrame:
    """Train on the documents that meet the condition ``learn_from`` (on doc_id) and score all of them.

    ``docs`` needs doc_id and text; other columns are not read.  Returns one row per row: doc_id, n_tokens,
    n_known (tokens that occur in the training texts), train_tokens, base_score (log10 probability by
    smoothed word counts alone) and score (by the hidden Markov model).  A null or empty text is the end
    mark alone."""
    spark = docs.sparkSession
    bounded_batches(spark)
    scratch = Scratch(spark, "language-model")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.expr(learn_from).alias("learnt"), "text")
    learnt = docs.where(learn_from)
    counts = scratch.store(count_words(learnt), "counts")
    vocabulary, tokens, distinct = build_vocabulary(counts, learnt.count())
    coded = scratch.store(encode(rows, vocabulary), "coded", keep=True)

    rare = coded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("rare_log"))
    rare = scratch.store(rare, "rare", keep=True)
    scratch.drop("counts")

    shared = spark.sparkContext.broadcast(train(coded.where("learnt"), vocabulary.mass))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            classes, at = _flat(batch.column("classes"))
            found = log_likelihood(shared.value, classes, at) / np.log(10)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "doc_id", "n_known", "known", "within")), pa.array(np.diff(at).astype(np.int64)), pa.array(found)], ["row", "doc_id", "n_known", "known", "within", "n_tokens", "found"])

    scored = coded.select("row", "doc_id", "n_known", "known", "within", "classes").mapInArrow(
        run, "row bigint, doc_id bigint, n_known bigint, known double, within double, n_tokens bigint, found double"
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("known") + rare_log - F.col("n_tokens") * float(np.log10(tokens + SMOOTHING * (distinct + 1)))).alias("base_score"),
        (F.col("found") + F.col("within") + rare_log).alias("score"),
    )
