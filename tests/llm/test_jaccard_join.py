"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from opinio.llm import jaccard_join


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


def edited(rng, words, share):
    return [rng.choice("xyz") + str(rng.random()) if rng.random() < share else w for w in words]


@pytest.mark.parametrize("long_list, common", [(32, 24), (4, 3), (2, 1000)])
def test_components_equal_all_pairs(documents, monkeypatch, spark, long_list, common):
    monkeypatch.setattr(jaccard_join, "LONG_LIST", long_list)
    monkeypatch.setattr(jaccard_join, "COMMON", common)
    rng = random.Random(5)
    base = [[f"w{rng.randrange(400)}" for _ in range(n)] for n in (7, 30, 60, 200)]
    passage = [f"p{i}" for i in range(50)]
    texts = [None, "", " \n ", "one", "ONE", "one two", "a b c d e", "a b c d e f", "É b"]
    for words in base:
        texts += [" ".join(words)] * 3
        texts += [" ".join(edited(rng, words, share)) for share in (0.01, 0.02, 0.03, 0.05) for _ in range(9)]
    texts += [" ".join(passage + [f"q{rng.randrange(9999)}" for _ in range(rng.choice((3, 12, 40, 90)))])
              for _ in range(60)]
    rng.shuffle(texts)
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    found = jaccard_join.near_duplicate_classes(documents(rows).repartition(3))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_empty_table_and_clashing_columns(documents):
    docs = documents([(7, "a b"), (None, "a b"), (3, "c")], component_id=["x", None, "z"], row=["1", "2", "3"])
    assert set(map(tuple, jaccard_join.near_duplicate_classes(docs).collect())) == {(7, 1, 7), (None, 1, 7), (3, 1, 3)}
    assert jaccard_join.near_duplicate_classes(docs.limit(0)).collect() == []


def test_one_row_of_each_class_stays_however_the_input_is_split(documents):
    texts = ["a b c d e f g h i j k", "a b c d e f g h i j k", "A b c d e f g h i j k l", "other words here", None, None, ""]
    rows = [(i % 5, t) for i, t in enumerate(texts)] + [(0, texts[0])] * 3 + [(None, "other words here")] + [(4, None)]
    docs = documents(rows, lang=["en"] * len(rows))
    kept = {tuple(sorted(map(str, jaccard_join.drop_near_duplicates(docs.repartition(n)).collect()))) for n in (1, 3)}
    assert len(kept) == 1
    left = [r["text"] for r in jaccard_join.drop_near_duplicates(docs).collect()]
    assert sum(bool(t) and t.lower().startswith("a b") for t in left) == 1
    assert left.count("other words here") == 1 and left.count(None) == 3 and left.count("") == 1
