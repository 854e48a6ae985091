"""The curve's defining property, and shards of equal size."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from opinio.llm.hilbert_shards import curve_shards, hilbert_index


@pytest.mark.parametrize("dimensions, bits", [(2, 1), (2, 3), (3, 2), (4, 1), (1, 4)])
def test_curve_passes_each_cell_once_and_steps_to_neighbours(spark, dimensions, bits):
    side = 1 << bits
    cells = spark.range(side ** dimensions).select(*[
        F.floor(F.col("id") / side ** i % side).alias(f"x{i}") for i in range(dimensions)])
    rows = sorted((r[-1], tuple(r[:-1])) for r in cells.select("*", hilbert_index([F.col(c) for c in cells.columns], bits))
                  .collect())
    assert [r[0] for r in rows] == list(range(side ** dimensions))
    for (_, a), (_, b) in zip(rows, rows[1:]):
        assert sum(abs(x - y) for x, y in zip(a, b)) == 1


@pytest.mark.parametrize("n", [0, 3, 7, 1003])
def test_shards_have_equal_counts_and_gapless_slots(documents, n):
    rows = [(i if i % 9 else None, None if i % 7 == 0 else "t" * (i % 50)) for i in range(n)]
    docs = documents(rows, shard=["clash"] * n, lang=[("en", "fr", None)[i % 3] for i in range(n)])
    found = curve_shards(docs, ["lang", "doc_id"], 7, ["doc_id", "text"]).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in found))) == sorted(map(str, rows))
    counts = Counter(r.shard for r in found)
    assert sum(counts.values()) == n and (not n or max(counts.values()) - min(counts[s] for s in range(7)) <= 1)
    for s, count in counts.items():
        assert sorted(r.slot for r in found if r.shard == s) == list(range(count))
