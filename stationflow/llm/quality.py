"""Quality classifier learnt from trusted positive documents and unlabelled web text.

No negative labels are needed.  With the share pi of good documents in the unlabelled text, the risk of
a classifier is that of positives called bad, plus that of unlabelled text called good less what its
good part adds to it.  That last difference cannot be negative, so its estimate is held at 0 where it
would fall below (the non-negative unbiased risk).  With logistic loss the minimiser is the probability
of being good, and Newton steps reach it in a few passes; each pass sums gradients over all rows in
parallel, and only those sums reach the driver.

What the classifier sees of a text is its make-up (kinds of characters, repetition, length) and its language:
how much more often its words, pairs of neighbouring words and runs of four bytes occur in trusted text than in
all text.  These are counted over the whole corpus in tables of fixed size, at hashed places.  Each half of the
corpus is described by the counts of the other half, so no text is judged by words that it brought in itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.words import Words, bounded_batches, mixed, scan, slices, window_starts
from stationflow.sinks.storage import Scratch

# Shares of a text's bytes that its features are made of.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"#*$%&@^~=+_", b"|\\/<>{}[]", b".,;:'\"()-", b"\n"]
GRAMS = 3  # words, pairs of words, runs of four bytes
PLACES = 1 << 14  # of each kind's table; different grams may share a place
WORD_TEACHERS = 200_000  # about so many trusted documents, at most, show which grams trusted text prefers
N_FEATURES = 2 * (len(_CLASSES) + 3) + 2 + GRAMS
_BINS = 200


def _per_text(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[borders[1:]] - sums[borders[:-1]]


def grams(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of gram: the places of all grams in reading order, and where each text's grams begin."""
    shift = np.uint64(64 - PLACES.bit_length() + 1)
    pairs = mixed(words.key[:-1] * np.uint64(3) + words.key[1:])
    inner = window_starts(words, 2)
    held = [(words.key, words.first), (pairs[inner], np.searchsorted(inner, words.first))]
    data = words.data.astype(np.uint32)
    runs = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24 if len(data) > 3 else data[:0]
    runs = runs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    # a run that crosses into the next text belongs to none
    size = np.diff(words.text_at)
    whole = np.arange(len(runs)) + 4 <= np.repeat(words.text_at[1:], size)[: len(runs)]
    held.append((runs[whole], np.concatenate(([0], np.cumsum(np.maximum(size - 3, 0))))))
    return [((key >> shift).astype(np.int64), first) for key, first in held]


def features(words: Words, half: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """One row of numbers per text: shares of kinds of characters and of recurring words, as they are and
    on a scale that tells little from none, the length, and the mean of ``ratios[half]`` over the text's grams
    of each kind.  All are 0 for an empty text."""
    size = np.maximum(np.diff(words.text_at), 1)
    count = np.maximum(np.diff(words.first), 1)
    shares = []
    for kind in _CLASSES:
        member = np.zeros(256, dtype=bool)
        member[list(kind)] = True
        shares.append(_per_text(member[words.data], words.text_at) / size)
    owner = words.text_of()
    key = mixed(words.key + mixed(owner.astype(np.uint64)))
    twice = np.zeros(len(key), dtype=bool)
    twice[1:] = key[1:] == key[:-1]
    shares.append(_per_text(twice, words.first) / count)
    pairs = mixed(key[:-1] * np.uint64(3) + key[1:]) if len(key) else key
    order = np.argsort(pairs)
    again = np.zeros(len(key), dtype=bool)
    again[order[1:]] = pairs[order[1:]] == pairs[order[:-1]]
    shares.append(_per_text(again, words.first) / count)
    shares.append(np.minimum(_per_text(words.end - words.start, words.first) / count / 50, 1.0))
    shares = np.stack(shares, axis=1)
    length = np.log1p(np.diff(words.first))[:, None] / 10
    language = []
    for kind, (place, first) in enumerate(grams(words)):
        of = np.repeat(half, np.diff(first))
        language.append(_per_text(ratios[of, kind, place], first) / np.maximum(np.diff(first), 1))
    return np.concatenate([shares, shares / (shares + 0.01), length, length**2, np.stack(language, axis=1)], axis=1)


def count_grams(marked: DataFrame) -> np.ndarray:
    """Grams of trusted texts and of all texts: counts by half, kind and place."""
    shape = (2, 2, GRAMS, PLACES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, dtype=np.int64)
        for part in slices(batches):
            half, trusted = (part.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("half", "trusted"))
            for kind, (place, first) in enumerate(grams(scan(part.column("text")))):
                group = np.repeat(half * 2 + trusted, np.diff(first))
                found = np.bincount(group * PLACES + place, minlength=4 * PLACES).reshape(2, 2, PLACES)
                counts[0, :, kind] += found[:, 1]
                counts[1, :, kind] += found.sum(axis=1)
        trusted, every = counts.reshape(2, -1)
        used = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(trusted[used]), pa.array(every[used])], ["place", "trusted", "every"])

    rows = marked.select("text", "half", "trusted").mapInArrow(run, "place bigint, trusted bigint, every bigint")
    summed = rows.groupBy("place").agg(F.sum("trusted").alias("trusted"), F.sum("every").alias("every")).toPandas()  # one row per place
    counts = np.zeros((2, 2 * GRAMS * PLACES))
    counts[:, summed["place"].to_numpy(np.int64)] = summed[["trusted", "every"]].to_numpy(float).T
    return counts.reshape(shape)


def gram_ratios(counts: np.ndarray) -> np.ndarray:
    """Log of how much more often trusted text has a gram than all text, by half, kind and place.

    A half gets the ratios of the other one.  Each place counts as if trusted text had as many further grams as
    there are places, spread like all text, so few trusted texts say little."""
    trusted, every = counts[:, ::-1]
    share = (every + 1) / (every.sum(axis=-1, keepdims=True) + PLACES)
    return np.log((trusted / share + PLACES) / (trusted.sum(axis=-1, keepdims=True) + PLACES))


def _describe(rows: DataFrame, ratios: np.ndarray) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(ratios)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = features(scan(part.column("text")), part.column("half").to_numpy(), shared.value)
            at = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("learnt"), pa.ListArray.from_arrays(at, pa.array(found.ravel()))], ["doc_id", "learnt", "features"])

    return rows.mapInArrow(run, "doc_id bigint, learnt boolean, features array<double>")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    rows = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, N_FEATURES)
    return np.concatenate([rows, np.ones((len(rows), 1))], axis=1)


def softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, z)


def chance(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))


def _sums(x: np.ndarray, trusted: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What a Newton step and the class prior need, summed over rows.

    For unlabelled rows (all) and for trusted ones: count, loss of the call "bad", sum of rows, gradient,
    curvature, and a histogram of scores."""
    z = x @ weights
    p = chance(z)
    out = []
    for rows in (np.ones(len(x), dtype=bool), trusted):
        xr, pr = x[rows], p[rows]
        curve = (xr * (pr * (1 - pr))[:, None]).T @ xr
        seen = np.histogram(pr, bins=_BINS, range=(0, 1))[0]
        out.append(np.concatenate([[len(xr), softplus(z[rows]).sum()], xr.sum(axis=0), pr @ xr, curve.ravel(), seen]))
    return np.concatenate(out)


def _gather(described: DataFrame, weights: np.ndarray) -> list[dict]:
    d = N_FEATURES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
                total = total + _sums(_matrix(batch), trusted, weights)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    summed = described.select("features", "trusted").mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    rows = np.zeros(2 * (2 + 2 * d + d * d + _BINS))
    for place, value in summed.collect():  # as many rows as there are sums
        rows[place] = value
    found = []
    for part in rows.reshape(2, -1):
        n = max(part[0], 1.0)
        cuts = np.cumsum([2, d, d, d * d])
        _, mean, gradient, curve, seen = np.split(part / n, cuts)
        found.append({"n": part[0], "loss": part[1] / n, "mean": mean, "gradient": gradient, "curve": curve.reshape(d, d), "seen": seen})
    return found


def class_prior(unlabelled: np.ndarray, trusted: np.ndarray, n_trusted: float) -> float:
    """Share of good documents in unlabelled text, from two histograms of scores.

    Above any score, unlabelled text holds at least pi times the share of trusted text that lies there.
    The least ratio over all scores estimates pi; scores with too few trusted rows do not count."""
    above_u, above_t = (np.cumsum(h[::-1]) for h in (unlabelled, trusted))
    enough = above_t * n_trusted >= min(200.0, 0.5 * n_trusted)
    margin = 1 / np.sqrt(np.maximum(above_t[enough] * n_trusted, 1.0))
    return float(np.clip(np.min(above_u[enough] / above_t[enough] * (1 + margin)), 0.01, 0.99)) if n_trusted and enough.any() else 0.5


def fit(described: DataFrame, steps: int = 10, ridge: float = 0.01) -> tuple[np.ndarray, float]:
    """Weights and class prior; ``described`` has features and trusted (boolean) of the rows to learn from.

    The first half of the steps separates trusted from unlabelled text with a prior of 0.5, which is
    enough to estimate the prior that the other half uses.  A step that makes the part of the risk that
    cannot be negative fall below 0 went too far and is halved.  Without trusted rows all weights stay 0,
    so every score is 0.5."""
    weights = sound = np.zeros(N_FEATURES + 1)
    prior = 0.5
    for step in range(steps + 1):
        unlabelled, trusted = _gather(described, weights)
        if not trusted["n"]:
            break
        if step == 0:
            moments = 4 * unlabelled["curve"]  # all scores are 0.5, so the curvature is a quarter of them
            penalty = ridge * np.diag(np.append(np.diag(moments)[:-1], 0.0)) + 1e-9 * np.eye(len(weights))
        if step == steps // 2:
            prior = class_prior(unlabelled["seen"], trusted["seen"], trusted["n"])
        if step >= steps // 2:
            # risk = prior * E_t[loss(good)] + max(0, E_u[loss(bad)] - prior * E_t[loss(bad)])
            if unlabelled["loss"] < prior * trusted["loss"]:
                weights = (weights + sound) / 2
                continue
        sound = weights
        gradient = unlabelled["gradient"] - prior * trusted["mean"] + penalty @ weights
        move = np.linalg.solve(unlabelled["curve"] + penalty, gradient)
        size = np.sqrt(move @ moments @ move)  # mean change of the log-odds
        weights = weights - move * min(1.0, 2.0 / max(size, 1e-12))
    return sound, prior


def classify(docs: DataFrame, trusted: DataFrame, learn_from: str = "true", threshold: float = 0.3) -> DataFrame:
    """Score every document by its chance to be good.

    All texts count for what is common; which words trusted text prefers is learnt from WORD_TEACHERS of the
    trusted documents, and the classifier is then fitted on all of them.

    ``docs`` needs doc_id (not null) and text; other columns are not read.  ``trusted`` lists doc_ids of
    good documents.  ``learn_from`` is a condition on doc_id: only documents that meet it are learnt from,
    with or without trust.  Returns doc_id, score (0 to 1) and predicted (1 from ``threshold`` on) for every
    row; a null text counts as empty."""
    spark = docs.sparkSession
    bounded_batches(spark)
    scratch = Scratch(spark, "quality")
    marks = trusted.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lit(True).alias("trusted")).distinct()
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = rows.withColumn("learnt", F.coalesce(F.expr(learn_from), F.lit(False))).withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))
    # few enough to be sent to all workers, so that texts stay where they are
    teachers = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1e6 * WORD_TEACHERS / max(marks.count(), 1))
    taught = rows.where("learnt").join(F.broadcast(teachers), "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    described = scratch.store(_describe(rows, gram_ratios(count_grams(taught))), "features", keep=True)
    learnt = described.where("learnt").join(marks, "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    weights, _ = fit(scratch.store(learnt, "learnt"))
    scratch.drop("learnt")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = chance(_matrix(batch) @ weights)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return described.mapInArrow(run, "doc_id bigint, score double, predicted int")
