"""Cleaning, tokenizing and stop-word removal."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from opinio.functions.text import (ENGLISH_STOP_WORDS, add_filtered_words, clean_text,
                                   strip_non_letters, tokenize)


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("Great fries, GREAT price!", "great fries great price"),
    ("I don't like the fries", "i dont like the fries"),
    ("Not good - cold fries", "not good  cold fries"),
    ("100%", ""),
    ("café", "caf"),
    ("good,bad", "goodbad"),
    ("a\u00a0b\u3000c\u2028d", "a\u00a0b\u3000c\u2028d"),
    ("x\x1cy\x85z", "x\x1cy\x85z"),
    ("emoji 🍔 here", "emoji  here"),
    (None, ""),
])
def test_clean_text(spark, text, expected):
    assert _one(spark, clean_text, text) == expected


def test_strip_keeps_case_and_is_idempotent(spark):
    once = _one(spark, strip_non_letters, " Tab\there, ÜBER!  ")
    assert once == " Tab\there BER  "
    assert _one(spark, strip_non_letters, once) == once


@pytest.mark.parametrize("text,expected", [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb\nc", ["a", "b", "c"]),
    ("a\u00a0b", ["a\u00a0b"]),
    ("A\x0bB\x0cC\rD", ["a", "b", "c", "d"]),
    ("x\x1cy", ["x\x1cy"]),
])
def test_tokenize_edge_cases(spark, text, expected):
    assert _one(spark, tokenize, text) == expected


def test_tokenize_matches_mllib_tokenizer_on_topic_texts(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/training_comments.parquet").where("Content IS NOT NULL")
    cleaned = rows.select(clean_text(F.col("Content")).alias("c"))
    mllib = Tokenizer(inputCol="c", outputCol="m").transform(cleaned)
    diff = mllib.where(~(tokenize(F.col("c")) == F.col("m")))
    assert diff.count() == 0


def test_stop_words_keep_order_repeats_and_empty_token(spark):
    df = spark.createDataFrame([("i dont like the  fries fries",), ("the and of",)], "c string")
    out = [r["filtered_words"] for r in add_filtered_words(df, "c").collect()]
    assert out == [["dont", "like", "", "fries", "fries"], []]


def test_stop_list_is_the_english_default(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181
