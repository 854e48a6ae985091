"""Decoding, validity and encoding of the topic's JSON messages."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from opinio.functions.messages import build_message, decode_messages, encode_message
from opinio.schema import CLEANED, TOPIC_SCHEMA


def records(spark, payloads):
    rows = [(None, None if p is None else p.encode("utf-8"), "comment_feed", 0, i,
             dt.datetime(2024, 1, 1, 0, 0, i), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


# Invented messages in the topic's format, for the test only.
GOOD = {"ID": 7, "Entity": "KFC", "Content": "Great fries, GREAT price!",
        "Cleaned Content": "great fries great price", "ID_Comment": "c7", "ID_User": "u7",
        "Comment_Like": "12", "Date": "2024-06-01"}


def test_reasons_and_typed_fields(spark):
    payloads = [json.dumps(GOOD), "{oops", None, json.dumps({**GOOD, "Cleaned Content": None}),
                json.dumps({k: v for k, v in GOOD.items() if k != "Cleaned Content"}),
                json.dumps({**GOOD, "ID": "8"}), json.dumps({**GOOD, "ID": None}),
                json.dumps({**GOOD, "Comment_Like": 12, "Date": "6/1/2024"}),
                json.dumps({**GOOD, "Comment_Like": "1.2K", "Cleaned Content": "", "Sentiment": "x"}),
                "[1, 2]"]
    rows = decode_messages(records(spark, payloads)).orderBy("offset").collect()
    assert [r["reason"] for r in rows] == [None, "not_json", "empty_record", "missing_cleaned_content",
                                          "missing_cleaned_content", None, "missing_id", None, None,
                                          "not_json"]
    assert rows[0]["ID"] == 7 and rows[0]["Comment_Like"] == 12 and rows[0]["Date"] == dt.date(2024, 6, 1)
    assert rows[5]["ID"] == 8
    assert rows[7]["Comment_Like"] == 12 and rows[7]["Date"] is None
    assert rows[8]["Comment_Like"] is None and rows[8][CLEANED] == ""


def test_encode_round_trip_keeps_unicode_and_nulls(spark):
    payloads = [json.dumps({**GOOD, "Content": "Ça va 🍔\n\"ok\"", "ID_User": None})]
    decoded = decode_messages(records(spark, payloads))
    enc = decoded.select(encode_message(F.col("ID"), F.col("Entity"), F.col("Content"),
                                        F.col(f"`{CLEANED}`"), F.col("ID_Comment"), F.col("ID_User"),
                                        F.col("Comment_Like"), F.col("Date")).alias("json"))
    message = json.loads(enc.first()["json"])
    assert message == {**GOOD, "Content": "Ça va 🍔\n\"ok\"", "ID_User": None, "Comment_Like": 12}
    again = decode_messages(records(spark, [enc.first()["json"]])).first()
    assert again["Content"] == "Ça va 🍔\n\"ok\"" and again["ID_User"] is None


def test_build_message_rejects_bad_ids_and_fills_empty(spark):
    rows = [("1", " 42", "KFC", "Hi, there!", None, "u", "3", "2024-01-01"),
            ("2", "17a", "KFC", "x", "c", "u", "3", "2024-01-01"),
            ("3", None, "KFC", "x", "c", "u", "3", "2024-01-01"),
            ("4", "5", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "_c0 string, ID string, Entity string, Content string, "
                                     "ID_Comment string, ID_User string, Comment_Like string, Date string")
    out = {r["ID"]: json.loads(r["message"]) for r in build_message(df).collect()}
    assert set(out) == {42, 5}
    assert out[42]["Cleaned Content"] == "hi there" and out[42]["ID_Comment"] == ""
    assert out[5] == {"ID": 5, "Entity": "", "Content": "", "Cleaned Content": "", "ID_Comment": "",
                      "ID_User": "", "Comment_Like": "", "Date": ""}


def test_only_one_whole_object_is_valid(spark):
    good = json.dumps(GOOD)
    bad = [good + " trailing", good + good, good + "," + good, good.replace('"', "'"), f"[{good}]", "7", "", "null",
           good.replace('"12"', "NaN"), good[:-1]]
    fine = [" " + good + "\n", json.dumps({**GOOD, "ID": "\u00a07\u2003"}), json.dumps({**GOOD, "Comment_Like": "12\n"})]
    rows = decode_messages(records(spark, bad + fine)).orderBy("offset").collect()
    assert [r.reason for r in rows] == ["not_json"] * len(bad) + [None] * len(fine)
    assert [(r.ID, r.Comment_Like) for r in rows[-3:]] == [(7, 12), (7, 12), (7, None)]
