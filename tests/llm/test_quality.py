"""The quality classifier: what it sees of language, and its sums against direct computations."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from stationflow.llm import quality
from stationflow.llm.words import scan

SLOTS = [["the", "a", "one"], ["old", "red", "small", "quiet"], ["dog", "baker", "river", "child"], ["sees", "meets", "follows"], ["every", "this", "that"], ["house", "bridge", "garden", "road"]]


def sentence(rng: random.Random) -> list[str]:
    return [w for _ in range(rng.randint(3, 8)) for w in map(rng.choice, SLOTS)]


def test_tells_sentences_from_their_shuffled_words(spark):
    rng, texts = random.Random(3), []
    for k in range(1200):
        words = sentence(rng)
        if k % 3 == 0:
            rng.shuffle(words)
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    trusted = docs.where("doc_id % 3 <> 0 AND doc_id < 800").select("doc_id")
    found = {r.doc_id: r.score for r in quality.classify(docs, trusted, "doc_id < 800").collect()}
    good, shuffled = ([found[k] for k in range(800, 1200) if (k % 3 == 0) == bad] for bad in (False, True))
    assert np.mean([g > s for g in good for s in shuffled]) > 0.98


def test_odd_rows(spark):
    rng = random.Random(4)
    rows = [(k, " ".join(sentence(rng)), 1, "x") for k in range(60)]
    rows += [(60, None, 1, None), (61, "", 1, None), (62, "word " * 1_000_000, 1, None), (5, "another text", 1, "x"), rows[7], (None, "no id", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, trusted int, half string").repartition(3)
    found = quality.classify(docs, docs.where("doc_id < 30").select("doc_id"), "doc_id % 5 <> 0").collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert len({r.score for r in found if r.doc_id in (60, 61)}) == 1
    assert {r.score for r in quality.classify(docs, docs.where("false").select("doc_id")).collect()} == {0.5}


def test_grams_stay_within_their_texts():
    texts = ["ab cd ef", "", "xyz", None, "Äb cd"]
    together = quality.grams(scan(pa.array(texts)))
    for k, text in enumerate(texts):
        for (place, first), (alone, _) in zip(together, quality.grams(scan(pa.array([text], pa.string())))):
            assert place[first[k] : first[k + 1]].tolist() == alone.tolist()
    assert [np.diff(first).tolist() for _, first in together] == [[3, 0, 1, 0, 2], [2, 0, 0, 0, 1], [5, 0, 0, 0, 3]]


def test_a_half_is_described_by_the_other_half():
    counts = np.zeros((2, 2, quality.GRAMS, quality.PLACES))
    counts[:, 0, 0, 7] = 1000, 1000  # only trusted text of the first half has this gram
    counts[1, 0, 0, 8] = 1000
    ratios = quality.gram_ratios(counts)
    assert ratios[1, 0, 7] > 0 > ratios[1, 0, 8] and not ratios[0].any()


def test_risk_and_gradient():
    rng = np.random.default_rng(2)
    d = quality.N_FEATURES + 1
    x, trusted, weights = rng.normal(size=(50, d)), rng.random(50) < 0.4, rng.normal(size=d) / 5
    prior = 0.6

    def parts(w: np.ndarray) -> list[list[np.ndarray]]:
        return [np.split(p / p[0], np.cumsum([2, d, d, d * d])) for p in quality._sums(x, trusted, w).reshape(2, -1)]

    def risk(w: np.ndarray) -> float:
        bad, good = np.log1p(np.exp(x @ w)), np.log1p(np.exp(-(x @ w)))
        return prior * good[trusted].mean() + bad.mean() - prior * bad[trusted].mean()

    every, some = parts(weights)
    assert every[0][1] == pytest.approx(np.log1p(np.exp(x @ weights)).mean())
    step = 1e-5 * np.eye(d)
    slope = [(risk(weights + e) - risk(weights - e)) / 2e-5 for e in step]
    assert every[2] - prior * some[1] == pytest.approx(np.array(slope), abs=1e-6)


def test_class_prior_of_a_known_mixture():
    rng = np.random.default_rng(6)
    good, bad = rng.beta(6, 2, 200_000), rng.beta(2, 6, 200_000)
    for share in (0.3, 0.7):
        n = int(share * 200_000)
        unlabelled, trusted = (np.histogram(s, quality._BINS, (0, 1))[0] / len(s) for s in (np.concatenate([good[:n], bad[n:]]), good))
        assert quality.class_prior(unlabelled, trusted, 200_000) == pytest.approx(share, abs=0.05)
