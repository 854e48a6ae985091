"""The topic's JSON messages: decoding, validity and encoding.

A record is valid when its payload is a JSON object whose ``ID`` parses as
a 64-bit integer and whose ``Cleaned Content`` is present (empty text is
valid).  Everything is decoded first as text and then parsed strictly, so
a bad field becomes NULL without losing the other fields of the record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.functions.parse import parse_bigint, parse_count, parse_iso_date
from opinio.functions.text import clean_text
from opinio.schema import CLEANED, MESSAGE_TEXT_SCHEMA

REJECT_REASONS = ["empty_record", "not_json", "missing_id", "missing_cleaned_content"]
# A payload is parsed as the first of two elements.  Only one whole JSON object leaves the second intact.
_END_FIELD = "_end"
MESSAGE_PARSE_SCHEMA = T.ArrayType(T.StructType(
    MESSAGE_TEXT_SCHEMA.fields + [T.StructField(_END_FIELD, T.StringType(), True)]))
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(value: Column) -> Column:
    """The payload as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_messages(records: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Decode topic records into typed comment fields plus a reject reason.

    Keeps ``partition``, ``offset``, ``timestamp`` and the columns ``also`` of each record and
    adds ``payload``, the eight message fields and ``reason`` (NULL for a
    valid record).  Works on batch and streaming DataFrames alike.
    """
    payload = payload_text(F.col("value"))
    data = F.from_json(F.concat(F.lit("["), payload, F.lit(f',{{"{_END_FIELD}":"1"}}]')), MESSAGE_PARSE_SCHEMA, _STRICT)
    # The one-element inline makes each record's JSON parse once: predicates
    # on the decoded fields cannot be pushed below a generator, whereas a
    # plain projection would let the optimizer copy the parse into each one.
    decoded = records.select(
        *also, "partition", "offset", "timestamp",
        F.inline(F.array(F.struct(payload.alias("payload"), data.alias("_data")))),
    )
    d = F.get("_data", F.lit(0))
    is_object = (F.size("_data") == 2) & d.isNotNull() & F.get("_data", F.lit(1))[_END_FIELD].eqNullSafe("1")
    fields = decoded.select(
        *also, "partition", "offset", "timestamp", "payload",
        F.coalesce(is_object, F.lit(False)).alias("_is_object"),
        parse_bigint(d["ID"]).alias("ID"),
        d["Entity"].alias("Entity"),
        d["Content"].alias("Content"),
        d[CLEANED].alias(CLEANED),
        d["ID_Comment"].alias("ID_Comment"),
        d["ID_User"].alias("ID_User"),
        parse_count(d["Comment_Like"]).alias("Comment_Like"),
        parse_iso_date(d["Date"]).alias("Date"),
    )
    reason = (F.when(F.col("payload").isNull(), F.lit("empty_record"))
              .when(~F.col("_is_object"), F.lit("not_json"))
              .when(F.col("ID").isNull(), F.lit("missing_id"))
              .when(F.col(f"`{CLEANED}`").isNull(), F.lit("missing_cleaned_content")))
    return fields.withColumn("reason", reason).drop("_is_object")


def valid_messages(records: DataFrame) -> DataFrame:
    """Decoded records that can be scored, without the reject bookkeeping."""
    return decode_messages(records).where(F.col("reason").isNull()).drop("reason", "payload")


def rejected_messages(records: DataFrame) -> DataFrame:
    """Records that cannot be scored, with the first reason that applies."""
    return (decode_messages(records).where(F.col("reason").isNotNull())
            .select("partition", "offset", "timestamp", "payload", "reason"))


def encode_message(ID: Column, entity: Column, content: Column, cleaned: Column,
                   id_comment: Column, id_user: Column, likes: Column, date: Column) -> Column:
    """One comment as the topic's JSON message; NULL fields are written as null."""
    return F.to_json(F.struct(
        ID.alias("ID"), entity.alias("Entity"), content.alias("Content"),
        cleaned.alias(CLEANED), id_comment.alias("ID_Comment"), id_user.alias("ID_User"),
        likes.alias("Comment_Like"), F.date_format(date, "yyyy-MM-dd").alias("Date"),
    ), {"ignoreNullFields": "false"})


def build_message(export_rows: DataFrame) -> DataFrame:
    """Publishable messages from the export read by header name.

    Rows whose ID is not an integer are rejected; other NULL fields become
    '' as the original CSV reader yields, and the cleaned text is added.
    """
    text = {name: F.coalesce(F.col(name), F.lit("")) for name in
            ["Entity", "Content", "ID_Comment", "ID_User", "Comment_Like", "Date"]}
    parsed = export_rows.select(parse_bigint(F.col("ID")).alias("ID"),
                                *[v.alias(k) for k, v in text.items()])
    message = F.to_json(F.struct(
        F.col("ID"), F.col("Entity"), F.col("Content"),
        clean_text(F.col("Content")).alias(CLEANED),
        F.col("ID_Comment"), F.col("ID_User"), F.col("Comment_Like"), F.col("Date"),
    ), {"ignoreNullFields": "false"})
    return parsed.where(F.col("ID").isNotNull()).select("ID", message.alias("message"))
