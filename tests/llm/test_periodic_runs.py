"""Periodic runs against a direct search of all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from stationflow.llm.periodic_runs import find_runs, periodic_runs, run_digests
from stationflow.llm.words import mixed


def direct(words: list, least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) by trying every period at every place."""
    found = []
    for period in range(1, len(words) // times + 1):
        k = period
        while k < len(words):
            first = k
            while k < len(words) and words[k] == words[k - period]:
                k += 1
            start, length = first - period, k - first + period
            smaller = any(all(words[start + j] == words[start + j - p] for j in range(p, length)) for p in range(1, period))
            if length >= max(least, times * period) and not smaller:
                found.append((start, length, period))
            k += k == first
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng: random.Random, n: int) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(n)]
    for _ in range(rng.randint(0, 3)):
        if n:
            begin, period = rng.randrange(n), rng.randint(1, 12)
            for k in range(begin + period, min(n, begin + rng.randint(2, 7) * period)):
                words[k] = words[k - period]
    return words


def test_all_runs_are_found():
    rng = random.Random(8)
    for _ in range(1500):
        words = repetitive(rng, rng.randint(0, 70))
        assert list(map(tuple, find_runs(mixed(np.array(words, dtype=np.uint64) + np.uint64(9))).tolist())) == direct(words)
    with pytest.raises(ValueError):
        find_runs(np.zeros(3, np.uint64), least_repeats=2)


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(9)
    texts = [None, "", " \n", "a " * 200_000, "A a A a A a A a", "é é\té\né  é é é ü"]
    texts += [" ".join(f"w{w}" for w in repetitive(rng, rng.randint(0, 90))) for _ in range(150)]
    rows = [(None if k % 10 == 1 else k % 120, t, [1], "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs array<int>, collapsed string").repartition(2)
    expected = []
    for doc, text, *_ in rows:
        words = (text or "").split()
        runs = [(0, len(words), 1)] if len(words) > 1000 else direct(words)
        repeats = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((doc or -1, runs, " ".join(w for k, w in enumerate(words) if k not in repeats)))
    found = [(r.doc_id or -1, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert periodic_runs(docs.where("doc_id < 0")).count() == 0


def test_digests_pick_the_run_that_repeats_most(spark):
    docs = spark.createDataFrame([(1, "x a b a b a b a b y c c c c c c c z d d d d d d d"), (2, "a b")], "doc_id bigint, text string")
    most, none = run_digests(periodic_runs(docs)).orderBy("doc_id").collect()
    assert tuple(most)[:6] == (1, 3, 10, 7, 1, 7000)
    assert most.runs_sha256 == hashlib.sha256(b"1,8,2\n10,7,1\n18,7,1\n").hexdigest()
    assert most.collapsed_sha256 == hashlib.sha256(b"x a b y c z d").hexdigest()
    assert tuple(none)[1:6] == (0, None, None, None, None)
