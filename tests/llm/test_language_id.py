"""Language identification: probabilities, held-out accuracy, rejection and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from opinio.llm.language_id import _CHARACTERS, fit_language_models, identify_language, learn_from

# Invented vocabularies; texts are random draws from them.
WORDS = {
    "aa": "the house and garden were quiet when morning light came through every window".split(),
    "bb": "das haus und der garten waren still als morgens licht durch jedes fenster kam".split(),
    "cc": "дом и сад были тихи когда утренний свет прошёл через каждое окно".split(),
}


def _texts(seed: int, count: int, words: int = 12) -> list[tuple[str, str]]:
    draw = np.random.default_rng(seed)
    return [(" ".join(draw.choice(WORDS[lang], words)), lang) for lang in WORDS for _ in range(count)]


@pytest.fixture(scope="module")
def models(spark):
    return learn_from(spark.createDataFrame(_texts(1, 80), "text string, lang string"), F.lit(True))


def test_held_out_texts_get_their_language(spark, models):
    rows = spark.createDataFrame(_texts(2, 40), "text string, lang string")
    found = identify_language(rows, models).collect()
    assert all(r["lang"] == r["lang_pred"] and r["accepted"] and 0.5 < r["score"] <= 1 for r in found)


def test_next_characters_have_probabilities_that_add_up_to_one(spark):
    sample = spark.createDataFrame([("aa", "abab abba baab")], "lang string, text string")
    fitted = fit_language_models(sample, sample, order=3)
    for context in (" ", " a", " ab", " bb", " ba"):
        chance = {}
        for following in "ab z":
            codes = np.array([ord(c) for c in context + following], np.uint64)
            ends, order = np.array([len(codes) - 1]), np.array([min(len(codes), 3)])
            chance[following] = float(np.exp(fitted.window_scores(codes, ends, order))[0, 0])
        # Every character that wasn't seen is as likely as z.
        others = (_CHARACTERS - 3) * chance.pop("z")
        assert sum(chance.values()) + others == pytest.approx(1)


def test_texts_of_no_known_language_are_rejected(spark, models):
    # Invented strings of letters that none of the vocabularies has together.
    texts = [("xq zvxk qqjz kxvq jzqx vkqz xjqk zzxq " * 5,), ("漢字仮名交文" * 20,)]
    found = identify_language(spark.createDataFrame(texts, "text string"), models).collect()
    assert [r["accepted"] for r in found] == [False, False]


def test_odd_rows_have_defined_results(spark, models):
    long = " ".join(WORDS["bb"]) + " "
    rows = spark.createDataFrame(
        [(None, "x", 1.0), ("", "x", 1.0), ("12 -- 34", None, None), (long * 40_000, "x", 1.0), ("HOUSE GARDEN light", "x", 1.0),
         ("HOUSE GARDEN light", "x", 1.0)], "text string, lang_pred string, score double")
    found = identify_language(rows, models)
    assert found.columns == ["lang_pred", "score", "accepted"]
    assert [r["lang_pred"] for r in found.collect()] == ["und", "und", "und", "bb", "aa", "aa"]
    assert identify_language(rows.limit(0), models).count() == 0


def test_without_labels_everything_is_unknown(spark):
    rows = spark.createDataFrame([("house", None)], "text string, lang string")
    found = identify_language(rows, learn_from(rows, F.lit(True))).first()
    assert (found["lang_pred"], found["score"], found["accepted"]) == ("und", 0.0, False)
