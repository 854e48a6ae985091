"""The corpus pipeline on a small table whose outcome is known."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

# Invented words and documents.
WORDS = ("river stone market bridge winter engine letter garden school island copper silver forest harbour "
         "window candle mirror ladder basket button circle travel").split()


def _text(seed: int, words: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage = _text(900, 30)
    texts = [_text(i) for i in range(40)]
    texts += [texts[0], texts[1] + " river", _text(901) + " " + passage + " " + _text(902), None,
              _text(903) + " write to jane@example.org now"]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == corpus_pipeline.COLUMNS
        left[name] = {r["doc_id"] for r in docs.collect()}
    clean = set(range(2, 40))
    known, single, unseen, redacted = left.values()
    assert known == set(range(45)) - {43}
    assert clean <= single and len(single) == 42 and len(single & {0, 40}) == 1 and len(single & {1, 41}) == 1
    assert unseen == single - {42} and redacted == unseen
    assert docs.where("doc_id = 44").first()["text"].endswith("write to <email> now")


def test_run_returns_token_ids(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.count() == 41 and found.where("size(ids) = 0").count() == 0
