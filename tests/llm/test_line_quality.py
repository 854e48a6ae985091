"""The line field against all label sequences, and its scores of texts it has not seen."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from opinio.llm.line_quality import Lines, LineField, fit_line_field, gradient, text_quality
from opinio.llm.words import text_column

TEXTS = ["One line", "", None, "A b\n\n  \nc $$ d\nE E E\nlast", "\n\n", "x\ny"]


@pytest.fixture
def lines():
    return Lines.of(text_column(pa.array(TEXTS)))


def _parameters(lines):
    return np.random.default_rng(5).normal(size=3 * lines.features.shape[1] + 5)


def _chances(v, lines, text):
    """The log probability of each label sequence of one text, from the definition of the field."""
    f = LineField.of(v)
    x = lines.features[lines.offsets[text]:lines.offsets[text + 1]].astype(float)
    out = {}
    for labels in product((0, 1), repeat=len(x)):
        total = 0.0
        for t, y in enumerate(labels):
            near = x[t] @ f.weights[0] + f.bias
            near += x[t - 1] @ f.weights[1] if t else 0
            near += x[t + 1] @ f.weights[2] if t + 1 < len(x) else 0
            total += y * near + (f.pairs[labels[t - 1], y] if t else 0)
        out[labels] = total
    norm = np.logaddexp.reduce(list(out.values()))
    return {labels: total - norm for labels, total in out.items()}


def test_marginals_match_all_label_sequences(lines):
    assert np.diff(lines.offsets).tolist() == [1, 0, 0, 4, 0, 2]
    v = _parameters(lines)
    good, pairs = LineField.of(v).marginals(lines)
    for text in (0, 3, 5):
        start = lines.offsets[text]
        chances = _chances(v, lines, text)
        for t in range(lines.offsets[text + 1] - start):
            assert good[start + t] == pytest.approx(sum(np.exp(p) for y, p in chances.items() if y[t]), abs=1e-5)
            if t:
                assert pairs[start + t, 0, 1] == pytest.approx(
                    sum(np.exp(p) for y, p in chances.items() if y[t - 1:t + 1] == (0, 1)), abs=1e-5)


def test_gradient_matches_differences(lines):
    v, labels = _parameters(lines), np.array([1, 0, 1, 0, 1, 1])

    def mean(v):
        # Texts 0 and 5 are good and text 3 isn't; the others have no lines.
        chances = {t: _chances(v, lines, t)[(labels[t],) * int(np.diff(lines.offsets)[t])] for t in (0, 3, 5)}
        sizes = np.diff(lines.offsets)
        return (chances[0] / sizes[0] + chances[5] / sizes[5]) / 4 + chances[3] / sizes[3] / 2 - 5e-4 * v @ v

    found = gradient(v, lines, labels)
    for i in np.random.default_rng(1).choice(len(v), 12).tolist() + list(range(len(v) - 5, len(v))):
        step = np.eye(len(v))[i] * 1e-5
        assert found[i] == pytest.approx((mean(v + step) - mean(v - step)) / 2e-5, abs=1e-4)


def test_long_texts_of_opposite_lines_have_marginals():
    lines = Lines.of(text_column(pa.array(["a b c\n" * 3000 + "$$ $$\n" * 3000])))
    v = np.zeros(3 * lines.features.shape[1] + 5)
    v[0], v[5 + "!\"#$".index("$")] = 80, -80
    good, _ = LineField.of(v).marginals(lines)
    assert np.isfinite(good).all() and good[0] > 0.99 and good[-1] < 0.01


def test_unseen_texts_are_told_apart(spark, documents):
    rng = np.random.default_rng(2)
    words = np.array([f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)])

    def text(good):
        # Made-up lines; bad ones have signs after some of their words.
        return "\n".join(" ".join(w + ("" if good or rng.random() < 0.5 else "%%") for w in rng.choice(words, 12)) for _ in range(4))

    marks = [i % 3 > 0 for i in range(240)]
    docs = documents([text(m) for m in marks], good=[str(int(m)) for m in marks], score=["clash"] * 240)
    field = fit_line_field(docs, docs.where("doc_id < 160").select("doc_id", F.col("good").cast("int").alias("quality")))
    scored = text_quality(docs.where("doc_id >= 160").union(docs.where("doc_id = 160")), field).collect()
    assert len(scored) == 81 and all((r.score >= 0.5) == (r.good == "1") for r in scored)
    odd = text_quality(documents([None, "", "\n \n", "x" * 3_000_000, "1\n" * 200_000]), field).collect()
    assert len({r.score for r in odd[:3]}) == 1 and all(0 <= r.score <= 1 for r in odd)


def test_without_labels_or_rows(documents):
    docs = documents(["a", "b"])
    field = fit_line_field(docs, docs.withColumn("quality", F.lit(None).cast("int")))
    assert [r.score for r in text_quality(docs, field).collect()] == [0.5, 0.5]
    assert text_quality(docs.limit(0), field).count() == 0
