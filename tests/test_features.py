"""Term counts and vocabularies against plain counting, and their plans."""

from __future__ import annotations

from collections import Counter

from opinio.operators import features

# Invented token lists, with an empty token, repeats, and rows without tokens.
DOCS = [["a", "b", "a", ""], [], None, ["b"], ["a", "a", "c"], ["", ""]]


def _docs(spark):
    return spark.createDataFrame(list(enumerate(DOCS)), "id long, filtered_words array<string>")


def test_token_runs_count_each_row(spark):
    got = {(r["id"], r["term"]): r["count"] for r in features.token_runs(_docs(spark), ["id"]).collect()}
    assert got == {(i, t): n for i, d in enumerate(DOCS) for t, n in Counter(d or []).items()}


def test_vocabulary_ranks_by_count_then_term(spark):
    rows = features.fit_vocabulary(_docs(spark), vocab_size=3).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [("a", 4, 2, 1), ("", 3, 2, 2), ("b", 2, 2, 3)]


def test_term_features_are_made_without_a_shuffle(spark):
    terms = spark.createDataFrame([("a", 0.5), ("", 0.0)], "term string, idf double")
    found = features.tfidf(_docs(spark), terms, ["id"])
    assert sorted((r["id"], r["term"], r["tf"], r["tfidf"]) for r in found.collect()) == [
        (0, "", 1, 0.0), (0, "a", 2, 1.0), (4, "a", 2, 1.0), (5, "", 2, 0.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
