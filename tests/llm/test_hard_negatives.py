"""Mined negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from opinio.llm import hard_negatives as mining


def _by_comparison(rows):
    """All negatives, from the scores of all pairs."""
    rows = [(i, np.floor(np.array(v, float) * 256).astype(int), label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, va, la in (r for r in rows if r[0] % 10 == 0):
        scored = sorted(((-int(va @ v), i, label) for i, v, label in rows if i != a))
        positives = [(i, -s) for s, i, label in scored if label == la][:5]
        for p, ps in positives:
            near = [(i, -s) for s, i, label in scored if label != la and 80 * ps <= -100 * s <= 100 * ps][:5]
            out |= {(a, p, rank, n, ps, ns) for rank, (n, ns) in enumerate(near, 1)}
    return out


def _mined(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("clash"))
    found = mining.hard_negatives(table, F.col("vec_id") % 10 == 0)
    return found.collect()


def test_same_negatives_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS_PER_BLOCK", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 20))
    x = (centres[rng.integers(0, 6, 300)] + rng.normal(size=(300, 20)) * 0.7).astype(np.float32) / 4
    x[50:60] = x[40]
    rows = [(i, [float(c) for c in v], int(rng.integers(0, 4))) for i, v in enumerate(x)]
    rows += [(1000, None, 1), (1010, [1.0, None], 1), (1020, [float("nan")] * 20, 1), (1030, [float("inf")] * 20, 2),
             (1040, [0.5] * 20, None), (1050, [0.0] * 20, 3), (1060, [-1.0] * 20, 9)]
    found = _mined(spark, rows)
    assert len(found) == len(set(found)) > 300
    assert set(map(tuple, found)) == _by_comparison(rows)


def test_no_rows_single_rows_and_large_components(spark):
    assert _mined(spark, []) == []
    assert _mined(spark, [(0, [1.0], 1)]) == []
    # The components are beyond what doubles multiply exactly.
    big = [(0, [1e6, 1.0], 1), (1, [1e6, 3.0], 1), (2, [1e6, 2.0], 2), (3, [1e6], 2), (4, [1e30, 0.0], 2)]
    assert [tuple(r)[:4] for r in sorted(_mined(spark, big))] == [(0, 1, 1, 2), (0, 1, 2, 3)]


@pytest.mark.parametrize("width", [1, 2, 7, 64])
def test_summaries_bound_all_products(width):
    x = np.floor(np.random.default_rng(width).normal(size=(40, width)) * 256)
    exact = x @ x.T
    for means, devs in mining.segment_summaries(x):
        assert (np.abs(exact - means @ means.T) <= devs @ devs.T + 1e-6).all()
