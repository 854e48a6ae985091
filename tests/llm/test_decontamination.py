"""Benchmark matches against a search of every window in every text."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from opinio.llm.decontamination import benchmark_matches, decontaminate, matched_words


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        n = min(10, len(other))
        windows = {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                found.add(str(item))
                hit |= set(range(i, i + n))
    return len(own), len(hit), sorted(found)


def test_matches_equal_brute_force(spark, documents):
    rng = random.Random(3)
    def draw(n):
        return [rng.choice("abcde") for _ in range(n)]
    items = [(i, " ".join(draw(n))) for i, n in enumerate((10, 11, 14, 30, 30, 9, 6))]
    items += [(7, "Ünder, 9 Lives!"), (8, None), (9, ""), (10, "..."), (3, "x y"), (None, "q")]
    texts = [None, "", "?", "ünder 9 LIVES", "x-y", "x", " ".join(draw(4000))]
    for _, text in items[:7]:
        cut = text.split()
        texts += [" ".join(draw(5) + cut + draw(5)), " ".join(cut[1:]), " ".join(cut[:12] + ["z"] + cut[12:]), text]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(texts, n_words=["clash"] * len(texts))
    for pass_words in (10**6, 20):
        found = benchmark_matches(docs, bench, pass_words=pass_words).select(
            "doc_id", "n_words", matched_words(F.col("matches")), F.array_sort(F.array_distinct("matches.item")))
        for doc, n, hit, got in found.collect():
            want = brute_force(texts[doc], [x for x in items if x[0] is not None])
            assert (n, hit, [x for x in got if x is not None]) == want, texts[doc]
    clean = decontaminate(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, t in enumerate(texts) if not brute_force(t, items)[1]}
    assert decontaminate(docs, bench.limit(0)).count() == len(texts)
    assert decontaminate(docs.limit(0), bench).count() == 0


def test_texts_that_repeat_one_word(spark, documents):
    """Thousands of equal windows on both sides (made-up texts) are one match."""
    items = [(1, "no " * 1000), (2, "no " * 999 + "yes"), (3, "yes " * 20)]
    docs = documents(["no " * 100_000, "no " * 9 + "yes", "no " * 50 + "yes " * 12])
    found = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = {r.doc_id: sorted((m.item, m.start, m.words) for m in r.matches) for r in found.collect()}
    assert rows == {0: [("1", 0, 100_000), ("2", 0, 100_000)], 1: [("2", 0, 10)],
                    2: [("1", 0, 50), ("2", 0, 51), ("3", 50, 12)]}
