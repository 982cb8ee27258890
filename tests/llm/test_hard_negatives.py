"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlake.llm import hard_negatives
from loanlake.llm.hard_negatives import mine_hard_negatives, score_bounds


def plain(rows):
    seen = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            seen[i] = (label, [math.floor(256 * x) for x in vector])
    found = []
    for anchor, (label, vector) in seen.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in seen.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fitting, 1)]
    return sorted(found)


@pytest.fixture
def rows():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    vectors = (centres[draw.integers(0, 6, 400)] + 0.6 * draw.normal(size=(400, 12))) * draw.choice([0.1, 1, 3], (400, 1))
    rows = [(i, int(draw.integers(0, 4)), v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows[20:30] = [(20 + k, k % 2, rows[3][2]) for k in range(10)]  # equal vectors: ties
    nan = float("nan")
    return rows + [(400, None, rows[0][2]), (401, 1, None), (402, 1, [nan] * 12), (403, 1, [None] * 12), (None, 1, rows[0][2]),
                   (410, 2, [0.0] * 12), (420, 2, [float("inf")] * 12), (430, 1, []), (440, 9, rows[1][2])]


@pytest.mark.parametrize("block, window", [(4096, 1024), (7, 16)])
def test_equals_all_pairs(spark, rows, monkeypatch, block, window):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "WINDOW_ROWS", window)
    table = spark.createDataFrame(rows + rows[:50], "id long, label int, vector array<float>").repartition(3)
    found = mine_hard_negatives(table, F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == plain(rows)


def test_bounds_hold():
    draw = np.random.default_rng(2)
    vectors = np.floor(256 * np.r_[draw.normal(size=(200, 8)), np.ones((50, 8)) + 0.05 * draw.normal(size=(50, 8))])
    norms, directions = np.linalg.norm(vectors, axis=1), hard_negatives._directions(8)
    angles = np.arccos(np.clip(vectors @ directions.T / norms[:, None], -1, 1)).astype(np.float32).astype(float)
    narrow = 0
    for start in range(0, 250, 5):
        part = slice(start, start + 5)
        low, high = score_bounds(angles, norms, angles[part], norms[part])
        scores = vectors @ vectors[part].T
        assert (low[:, None] <= scores).all() and (scores <= high[:, None]).all()
        narrow += (high < 0.9 * norms * norms[part].max()).sum()
    assert narrow > 1000


def test_no_rows(spark):
    empty = spark.createDataFrame([], "id long, label int, vector array<float>")
    assert mine_hard_negatives(empty, F.col("id") % 10 == 0).collect() == []
