"""Jobs over the comment export (``comment_rows``): typing, checks, preparation and publishing.

``comment_rows`` holds the export read by header name with every field a
string.  The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.messages import build_message
from opinio.jobs.common import table
from opinio.operators import prepare
from opinio.session import fresh_dir
from opinio.sources import export as export_io
from opinio.sources import topic as topic_io

SHUFFLE_SEED = 7

# SQL spellings of the strict parsers (one regex dialect shared with Java).
_ID_SQL = ("TRY_CAST(NULLIF(regexp_extract(ID, '^[ \\t\\n\\x0b\\x0c\\r]*([+-]?[0-9]+)[ \\t\\n\\x0b\\x0c\\r]*$', 1), '')"
           " AS BIGINT)")
_LIKES_SQL = "CASE WHEN regexp_full_match(Comment_Like, '[0-9]+') THEN TRY_CAST(Comment_Like AS INTEGER) END"
_ISO_DATE_SQL = "CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END"
_US_DATE_SQL = ("CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
                "THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END")
_STRIP_SQL = ("regexp_replace(coalesce(Content, ''), '[^A-Za-z\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}"
              "\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]', '', 'g')")


def rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment export as read by header name, every field a string."""
    return table(spark, data_dir, "comment_rows")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export typed by column name, written once as Parquet and read from there."""
    typed = prepare.typed_comments(rows(spark, data_dir))
    return export_io.to_columnar(typed, fresh_dir(spark, "comments-typed"))


CSV_SCAN_SQL = f"""
SELECT _c0, {_ID_SQL} AS ID, Entity, coalesce(Content, '') AS Content, ID_Comment, ID_User,
       {_LIKES_SQL} AS Comment_Like, {_ISO_DATE_SQL} AS Date
FROM comment_rows
"""


def drop_index_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export without its saved row index."""
    return prepare.drop_index_column(rows(spark, data_dir))


DROP_INDEX_COLUMN_SQL = """
SELECT ID, Entity, Content, ID_Comment, ID_User, Comment_Like, Date FROM comment_rows
"""


def cast_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment ID parsed as a 64-bit integer, with a validity flag."""
    return prepare.cast_id(rows(spark, data_dir))


CAST_ID_SQL = f"""
SELECT _c0, ID AS ID_text, {_ID_SQL} AS ID, ({_ID_SQL}) IS NOT NULL AS valid FROM comment_rows
"""


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment dates under the default (yyyy-MM-dd) and month-first (M/d/yyyy) formats."""
    return prepare.parse_dates(rows(spark, data_dir))


PARSE_DATE_SQL = f"""
SELECT _c0, {_ISO_DATE_SQL} AS date_iso, {_US_DATE_SQL} AS date_us FROM comment_rows
"""


def date_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment date as midnight of that day, without time zone."""
    return prepare.dates_to_timestamps(rows(spark, data_dir))


DATE_TO_TIMESTAMP_SQL = f"""
SELECT _c0, CAST({_ISO_DATE_SQL} AS TIMESTAMP) AS ts FROM comment_rows
"""


def parse_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like counts as integers; abbreviated or blank counts stay NULL."""
    return prepare.parse_likes(rows(spark, data_dir))


PARSE_LIKES_SQL = f"""
SELECT _c0, {_LIKES_SQL} AS Comment_Like FROM comment_rows
"""


def strip_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment text with every character but ASCII letters and whitespace deleted."""
    return prepare.stripped_text(rows(spark, data_dir))


STRIP_NON_LETTERS_SQL = f"""
SELECT _c0, {_STRIP_SQL} AS stripped FROM comment_rows
"""


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned text the models read: non-letters deleted, then lowercased."""
    return prepare.cleaned_text(rows(spark, data_dir))


CLEAN_TEXT_SQL = f"""
SELECT _c0, lower({_STRIP_SQL}) AS cleaned FROM comment_rows
"""


def entities_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brands per comment date, dates grouped as written."""
    return prepare.entities_per_date(rows(spark, data_dir))


ENTITIES_PER_DATE_SQL = """
SELECT Date, CAST(count(DISTINCT Entity) AS BIGINT) AS n_entities
FROM comment_rows WHERE Date IS NOT NULL GROUP BY Date
"""


def complete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comments of dates on which every brand of the export has a comment."""
    return prepare.complete_dates(rows(spark, data_dir))


COMPLETE_DATES_SQL = """
WITH k AS (SELECT count(DISTINCT Entity) AS k FROM comment_rows),
     d AS (SELECT Date FROM comment_rows WHERE Date IS NOT NULL GROUP BY Date
           HAVING count(DISTINCT Entity) = (SELECT k FROM k))
SELECT _c0, ID, Entity, Content, ID_Comment, ID_User, Comment_Like, Date
FROM comment_rows WHERE Date IN (SELECT Date FROM d)
"""


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per brand, largest first."""
    return prepare.entity_counts(rows(spark, data_dir))


ENTITY_COUNTS_SQL = """
SELECT Entity, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Entity ASC) AS INTEGER) AS rank
FROM comment_rows WHERE Entity IS NOT NULL GROUP BY Entity
"""


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random but repeatable order of the export (seed 7)."""
    return prepare.shuffle_rows(rows(spark, data_dir), SHUFFLE_SEED)


def shuffle_within_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export by date, in random but repeatable order within each date (seed 7)."""
    return prepare.shuffle_within_date(rows(spark, data_dir), SHUFFLE_SEED)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five comments by comment number."""
    return prepare.preview_rows(rows(spark, data_dir))


PREVIEW_ROWS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_ID_SQL} ASC NULLS LAST, _c0 ASC) AS INTEGER) AS rank,
         _c0, {_ID_SQL} AS ID, Entity, Content
  FROM comment_rows) WHERE rank <= 5
"""


def build_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON message per exported comment with an integer ID, cleaned text added."""
    return build_message(rows(spark, data_dir))


def publish_comment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one JSON message per exported comment, publish them and read them back."""
    sink = fresh_dir(spark, "published")
    topic_io.publish_messages(build_message(rows(spark, data_dir)), sink)
    published = spark.read.text(sink)
    parsed = F.from_json(F.col("value"), "ID bigint")
    return published.select(parsed["ID"].alias("ID"), F.col("value").alias("message"))


def prepare_brand_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV file set per brand and read the files back by header name."""
    out = fresh_dir(spark, "brand-exports")
    export_io.write_brand_exports(rows(spark, data_dir), out)
    return export_io.read_brand_exports(spark, out)


PREPARE_BRAND_EXPORTS_SQL = """
SELECT ID, Entity, Content, ID_Comment, ID_User, Comment_Like, Date
FROM comment_rows WHERE Entity IS NOT NULL
"""
