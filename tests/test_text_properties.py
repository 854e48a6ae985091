"""Property tests: cleaning equals Python's rule, tokenizing equals MLlib's Tokenizer."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from opinio.functions.text import clean_text, strip_non_letters, tokenize

# Every whitespace character Python knows, letters, digits, punctuation, accents,
# other scripts, an emoji and two zero-width characters.
ALPHABET = st.sampled_from(
    list("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000")
    + list("aZqK09,.!?'\"-_\u00e9\u00df\u00c7\u00f1\u4e2d\u6587\u0416")
    + ["\U0001F354", "\u200b", "\ufeff"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=40)


def _producer_clean(text: str) -> str:
    return re.sub(r"[^a-zA-Z\s]", "", text).lower()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_cleaning_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["c"] for r in df.select(clean_text(F.col("t")).alias("c")).collect()]
    assert got == [_producer_clean(t) for t in texts]
    stripped = [r["s"] for r in df.select(strip_non_letters(F.col("t")).alias("s")).collect()]
    assert stripped == [re.sub(r"[^a-zA-Z\s]", "", t) for t in texts]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_tokenize_matches_mllib(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = Tokenizer(inputCol="t", outputCol="m").transform(df).select(tokenize(F.col("t")).alias("w"), "m")
    for row in out.collect():
        assert row["w"] == row["m"]
