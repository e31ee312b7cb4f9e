"""Hard negatives against a full comparison of all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from stationflow.llm import hard_negatives
from stationflow.llm.hard_negatives import hand_out


def mined(rows: list[tuple], is_anchor) -> set[tuple]:
    ids, labels = [r[0] for r in rows], [r[2] for r in rows]
    whole = np.floor(256 * np.array([r[1] for r in rows], dtype=float))
    found = set()
    for a in filter(lambda k: is_anchor(ids[k]), range(len(rows))):
        scores = (whole @ whole[a]).astype(int)
        order = [k for k in sorted(range(len(rows)), key=lambda k: (-scores[k], ids[k])) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            inside = [k for k in order if labels[k] != labels[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            found |= {(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(inside[:3], 1)}
    return found


@pytest.mark.parametrize("block", [64, 1 << 22])
def test_matches_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block)  # small blocks cut anchors and rows into several
    rng = np.random.default_rng(3)
    points = rng.integers(-3, 4, (300, 4)) / 4  # a coarse grid, so many scores tie
    points[::3] = points[0]  # a third of all vectors are equal
    rows = [(k, p.tolist(), int(rng.integers(0, 3))) for k, p in enumerate(points)]
    odd = [(900, None, 1), (901, [None] * 4, 1), (902, [float("nan")] * 4, 1), (903, [1.0], 1), (904, [1.0] * 4, None), (None, [1.0] * 4, 1), rows[7], rows[10]]
    vectors = spark.createDataFrame([(*r, 5, "x") for r in rows + odd], "vec_id bigint, embedding array<double>, label int, score int, vector string")
    found = hard_negatives.hard_negatives(vectors, "vec_id % 10 = 0")
    assert found.count() == len(expected := mined(rows, lambda k: k % 10 == 0)) > 100
    assert set(map(tuple, found.collect())) == expected
    assert hard_negatives.hard_negatives(vectors.where("vec_id > 900"), "vec_id = 903").count() == 0
    assert hard_negatives.hard_negatives(vectors.where("vec_id < 0"), "true").count() == 0


def test_windows_open_and_fill_in_one_pass():
    rows = [(1, 100, False, 8), (1, 96, True, 2), (1, 95, True, 3), (1, 60, False, 9), (1, 57, True, 4), (1, 49, True, 5), (2, 90, True, 6)]
    assert list(hand_out(iter(rows), 2, 50, 95)) == [(1, 8, 1, 3, 100, 95), (1, 8, 2, 4, 100, 57), (1, 9, 1, 4, 60, 57), (1, 9, 2, 5, 60, 49)]
