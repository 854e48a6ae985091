"""Approximate per-brand statistics stay within their error bounds."""

from __future__ import annotations

import math

from opinio.jobs import store, topic


def test_confidence_percentiles_are_within_one_percent_of_rank(spark, data_dir, duck):
    got = {r["Entity"]: r for r in store.confidence_percentiles_approx(spark, data_dir).collect()}
    scores = {}
    for entity, score in duck.execute(
            "SELECT Entity, Confidence_Score FROM scored_comments WHERE job = 'lr' AND Entity IS NOT NULL"
    ).fetchall():
        scores.setdefault(entity, []).append(score)
    assert set(got) == set(scores)
    for entity, values in scores.items():
        values.sort()
        n = len(values)
        assert got[entity]["n"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[entity][col]]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_distinct_terms_are_within_ten_percent(spark, data_dir):
    words = topic.valid_records(spark, data_dir).where("Entity IS NOT NULL").select("Entity", "filtered_words")
    exact = {}
    for r in words.collect():
        exact.setdefault(r["Entity"], set()).update(t for t in r["filtered_words"] if t != "")
    got = {r["Entity"]: r["distinct_terms"] for r in topic.distinct_terms_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for entity, terms in exact.items():
        assert abs(got[entity] - len(terms)) <= 0.1 * len(terms)
