"""Strict parsers, score arithmetic, shares and cards."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opinio.functions.parse import parse_bigint, parse_count, parse_iso_date, parse_us_date
from opinio.functions.scores import argmax, share_percent, softmax, summary_card


def _eval(spark, expr, values, ddl="t string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r["r"] for r in df.select(expr(F.col("t")).alias("r")).collect()]


def test_parse_bigint(spark):
    values = ["42", " 42", "+7", "-3", "007", "17a", "1e3", "n/a", "", None, "9" * 25, "1.0", "\t5\n"]
    assert _eval(spark, parse_bigint, values) == [42, 42, 7, -3, 7, None, None, None, None, None,
                                                 None, None, 5]


def test_parse_count(spark):
    assert _eval(spark, parse_count, ["12", "1.2K", "1.3K", "", None, " 12", "99999999999", "0"]) == \
        [12, None, None, None, None, None, None, 0]


def test_parse_dates(spark):
    values = ["2024-06-01", "6/1/2024", "2024-02-31", "yesterday", "", None, "2024-6-1", " 2024-06-01"]
    assert _eval(spark, parse_iso_date, values) == [dt.date(2024, 6, 1)] + [None] * 7
    assert _eval(spark, parse_us_date, ["6/1/2024", "06/01/2024", "2/31/2024", "2024-06-01", "6/1/24"]) == \
        [dt.date(2024, 6, 1), dt.date(2024, 6, 1), None, None, None]


def test_softmax_does_not_overflow(spark):
    df = spark.createDataFrame([([1000.0, 0.0, 0.0, 0.0],), ([0.7, 0.1, 0.1, 0.1],)], "m array<double>")
    rows = df.select(softmax(F.col("m")).alias("s"), argmax(F.col("m")).alias("k")).collect()
    assert rows[0]["s"] == pytest.approx([1.0, 0.0, 0.0, 0.0])
    assert sum(rows[1]["s"]) == pytest.approx(1.0)
    assert [r["k"] for r in rows] == [0, 0]


def test_argmax_ties_go_to_lowest_index(spark):
    df = spark.createDataFrame([([0.0, 2.0, 2.0, 1.0],)], "m array<double>")
    assert df.select(argmax(F.col("m")).alias("k")).first()["k"] == 1


@pytest.mark.parametrize("n,total,share", [(23, 160, 14.38), (201, 20000, 1.01), (0, 0, None),
                                           (2, 3, 66.67), (1, 3, 33.33), (1, 8, 12.5)])
def test_share_rounds_halves_up(spark, n, total, share):
    df = spark.createDataFrame([(n, total)], "n bigint, t bigint")
    assert df.select(share_percent(F.col("n"), F.col("t")).alias("s")).first()["s"] == share


def test_summary_card(spark):
    df = spark.createDataFrame([(2, 66.67), (0, 0.0), (0, None)], "n bigint, s double")
    cards = [r["c"] for r in df.select(summary_card(F.col("n"), F.col("s")).alias("c")).collect()]
    assert cards == ["#2 (66.67%)", "#0 (0.00%)", "#0 (n/a)"]
