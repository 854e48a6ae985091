"""Exact likelihoods against sums over all paths, and unigram scores against plain counting."""

from __future__ import annotations

import itertools
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from opinio.llm import hidden_markov
from opinio.llm.hidden_markov import MarkovModel, _Smoothed, score_texts


def test_forward_recursion_sums_over_all_paths():
    model = MarkovModel.initial(np.array([3.0, 1, 7, 2]), 3)
    texts = [[1, 2, 0, 3, 1], [2], [0, 0]]
    found = model.log_likelihood(np.array(sum(texts, [])), np.array([0, 5, 6, 8]))
    for text, log in zip(texts, found):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for a, b, x in zip(path, path[1:], text[1:]):
                p *= model.step[a, b] * model.emit[x, b]
            total += p
        assert log == pytest.approx(math.log(total))


def test_expected_counts_weigh_all_paths():
    model = MarkovModel.initial(np.array([3.0, 1, 7, 2]), 3)
    texts = [[2], [1, 2, 0, 3, 1], [], [0, 0]]
    starts, steps, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for text in filter(None, texts):
        paths = list(itertools.product(range(3), repeat=len(text)))
        p = np.array([model.start[path[0]] * math.prod(model.step[a, b] for a, b in zip(path, path[1:]))
                      * math.prod(model.emit[x, k] for x, k in zip(text, path)) for path in paths])
        for path, share in zip(paths, p / p.sum()):
            starts[path[0]] += share
            for a, b in zip(path, path[1:]):
                steps[a, b] += share
            for x, k in zip(text, path):
                emits[x, k] += share
    found = model.expected_counts(np.array(sum(texts, [])), np.array([0, 1, 6, 6, 8]))
    for a, b in zip(found, (starts, steps, emits)):
        assert a == pytest.approx(b)


def test_training_on_short_texts_works_on_their_tokens_alone():
    model, texts = MarkovModel.initial(np.array([3.0, 1, 7, 2]), 8), 4000
    tracemalloc.start()
    starts, _, _ = model.expected_counts(np.tile([1, 2], texts), np.arange(texts + 1) * 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Two tokens a text, 8 bytes a state: not the room of whole segments.
    assert starts.sum() == pytest.approx(texts) and peak < 4 << 20


@pytest.mark.parametrize("looked_up", [1000, 5])
def test_scores(documents, looked_up):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(("red", "blue")) + " " + rng.choice(("cat", "dog")) for _ in range(rng.randrange(60)))
             for _ in range(80)] + [None, "", "new WORDS\tred", "rare", "rare x"]
    held = {i for i in range(len(texts)) if i % 5 == 2}
    docs = documents(texts, score=["clash"] * len(texts))
    rows = score_texts(docs, F.col("doc_id") % 5 == 2, symbols=3, looked_up=looked_up).collect()
    tokens = {i: [*re.findall(r"[^ \t-\r]+", (t or "").lower()), None] for i, t in enumerate(texts)}
    count = Counter(w for i, ws in tokens.items() if i not in held for w in ws)
    total = sum(count.values())
    assert len(rows) == len(texts)
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(words), total)
        assert r.n_known == sum(count[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words))
    long = [r for r in rows if r.held_out and r.n_tokens > 20]
    assert sum(r.score for r in long) > sum(r.base_score for r in long)  # colour and animal take turns
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0
    assert score_texts(docs, F.lit(True)).where("n_known > 0").count() == 0


def test_rare_words_have_states(documents):
    # Made-up texts in which a word of one kind always follows one of the other; only two words are sent to the tasks.
    rng = random.Random(3)
    texts = [" ".join(f"a{rng.randrange(5)} b{rng.randrange(5)}" for _ in range(30)) for _ in range(60)]
    rows = score_texts(documents(texts), F.col("doc_id") % 5 == 2, symbols=2, rounds=16).where("held_out").collect()
    assert len(rows) == 12 and all(r.score > r.base_score + 15 for r in rows)


def test_probabilities_of_all_words_add_up_to_one():
    rng = np.random.default_rng(1)
    counts, joined = rng.uniform(0, 40, (7, 3)), rng.uniform(5, 9, (4, 3))
    # Five tied words and an unknown one; symbol 0 holds their occurrences.
    tied, distinct = (int(counts[0].sum()), 5), 6 + 4 + 5
    model = _Smoothed.of(np.ones(3) / 3, np.ones((3, 3)) / 3, counts, joined.sum(0), distinct, tied)
    total = model.model.emit[1:].sum(0) + model.model.emit[0] * (sum(tied) + 1) + model.emissions(joined).sum(0)
    assert total == pytest.approx(np.ones(3))


def test_texts_of_several_kinds_gain_much_over_counts(documents):
    # Made-up texts in two vocabularies, with the registered settings.
    rng = random.Random(6)
    texts = [" ".join(f"{'xy'[i % 2]}{int(rng.paretovariate(0.6)) % 3000}" for _ in range(80)) for i in range(300)]
    rows = score_texts(documents(texts), F.col("doc_id") % 7 == 2).where("held_out").collect()
    assert sum(r.score - r.base_score for r in rows) > 0.1 * sum(r.n_tokens for r in rows)


def test_every_round_covers_all_texts(documents, monkeypatch):
    starts, sum_expected = [], hidden_markov._sum_expected

    def watched(*args):
        own, words = sum_expected(*args)
        starts.append(own.loc[hidden_markov._STARTS].sum())
        return own, words
    monkeypatch.setattr(hidden_markov, "_sum_expected", watched)
    score_texts(documents(["red cat blue dog " * 250] * 600), F.lit(False))
    assert len(starts) > 1 and starts == pytest.approx([600] * len(starts))
