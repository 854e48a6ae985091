"""Preparation of the comment export: typing, date coverage, ordering.

The export is read by header name with every field a string; these steps
type it, summarise brands per date and put rows in a repeatable order for
publishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.functions.parse import (date_to_timestamp, parse_bigint, parse_count,
                                    parse_iso_date, parse_us_date)
from opinio.functions.text import clean_text, strip_non_letters
from opinio.operators.ordering import number_rows, seeded_key
from opinio.schema import EXPORT_FIELDS, EXPORT_INDEX


def typed_comments(rows: DataFrame) -> DataFrame:
    """Typed comment columns, looked up by name; bad values become NULL.

    Content NULL becomes '' (what a CSV reader yields for an empty field);
    other text is copied unchanged.
    """
    return rows.select(
        F.col(EXPORT_INDEX),
        parse_bigint(F.col("ID")).alias("ID"),
        F.col("Entity"),
        F.coalesce(F.col("Content"), F.lit("")).alias("Content"),
        F.col("ID_Comment"),
        F.col("ID_User"),
        parse_count(F.col("Comment_Like")).alias("Comment_Like"),
        parse_iso_date(F.col("Date")).alias("Date"),
    )


def drop_index_column(rows: DataFrame) -> DataFrame:
    """Every export field except the saved row index, still as strings."""
    return rows.select(*EXPORT_FIELDS)


def cast_id(rows: DataFrame) -> DataFrame:
    """Each row's ID as given, parsed as a 64-bit integer, and whether it parsed."""
    parsed = parse_bigint(F.col("ID"))
    return rows.select(EXPORT_INDEX, F.col("ID").alias("ID_text"), parsed.alias("ID"),
                       parsed.isNotNull().alias("valid"))


def parse_dates(rows: DataFrame) -> DataFrame:
    """Each row's date under the default (yyyy-MM-dd) and the month-first (M/d/yyyy) format."""
    return rows.select(EXPORT_INDEX, parse_iso_date(F.col("Date")).alias("date_iso"),
                       parse_us_date(F.col("Date")).alias("date_us"))


def dates_to_timestamps(rows: DataFrame) -> DataFrame:
    """Each row's date as midnight of that day, without time zone."""
    return rows.select(EXPORT_INDEX, date_to_timestamp(parse_iso_date(F.col("Date"))).alias("ts"))


def parse_likes(rows: DataFrame) -> DataFrame:
    """Each row's like count as an integer when it is plain digits."""
    return rows.select(EXPORT_INDEX, parse_count(F.col("Comment_Like")).alias("Comment_Like"))


def stripped_text(rows: DataFrame) -> DataFrame:
    """Each row's text with all but ASCII letters and whitespace deleted."""
    return rows.select(EXPORT_INDEX, strip_non_letters(F.col("Content")).alias("stripped"))


def cleaned_text(rows: DataFrame) -> DataFrame:
    """Each row's cleaned text: stripped, then lowercased."""
    return rows.select(EXPORT_INDEX, clean_text(F.col("Content")).alias("cleaned"))


def entities_per_date(rows: DataFrame) -> DataFrame:
    """Distinct non-null brands per date text, dates grouped as written."""
    return (rows.where(F.col("Date").isNotNull()).groupBy("Date")
            .agg(F.count_distinct("Entity").cast("bigint").alias("n_entities")))


def complete_dates(rows: DataFrame, k: int | None = None) -> DataFrame:
    """Rows of the dates on which exactly ``k`` brands have comments.

    ``k`` defaults to the number of distinct brands of the whole export,
    i.e. dates on which every brand appears.
    """
    if k is None:
        k = rows.agg(F.count_distinct("Entity")).first()[0]
    full = entities_per_date(rows).where(F.col("n_entities") == k).select("Date")
    return rows.join(full, "Date", "left_semi").select(EXPORT_INDEX, *EXPORT_FIELDS)


def entity_counts(rows: DataFrame) -> DataFrame:
    """Rows per non-null brand, ranked largest first, ties by name."""
    counts = rows.where(F.col("Entity").isNotNull()).groupBy("Entity").agg(F.count(F.lit(1)).alias("n"))
    ranked = number_rows(counts, [F.col("n").desc(), F.col("Entity").asc()], name="rank")
    return ranked.select("Entity", F.col("n").cast("bigint"), F.col("rank").cast("int"))


def shuffle_rows(rows: DataFrame, seed: int = 7) -> DataFrame:
    """A repeatable permutation 1..n of the rows, the same on any cluster."""
    key = seeded_key(seed, EXPORT_INDEX)
    ranked = number_rows(rows.withColumn("_key", key), [F.col("_key"), F.col(EXPORT_INDEX)],
                         name="shuffle_rank")
    return ranked.select(EXPORT_INDEX, "shuffle_rank")


def shuffle_within_date(rows: DataFrame, seed: int = 7) -> DataFrame:
    """Rows by date ascending (NULL last), in repeatable random order within a date."""
    keyed = rows.select(EXPORT_INDEX, parse_iso_date(F.col("Date")).alias("Date"),
                        seeded_key(seed, EXPORT_INDEX).alias("_key"))
    ranked = number_rows(keyed, [F.col("Date").asc_nulls_last(), F.col("_key"), F.col(EXPORT_INDEX)],
                         name="position")
    return ranked.select(EXPORT_INDEX, "Date", "position")


def preview_rows(rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ID (NULL last), ties by row index."""
    typed = rows.select(EXPORT_INDEX, parse_bigint(F.col("ID")).alias("ID"), "Entity", "Content")
    top = typed.orderBy(F.col("ID").asc_nulls_last(), F.col(EXPORT_INDEX)).limit(n)
    ranked = number_rows(top, [F.col("ID").asc_nulls_last(), F.col(EXPORT_INDEX)], name="rank",
                         num_partitions=1)
    return ranked.select(F.col("rank").cast("int"), EXPORT_INDEX, "ID", "Entity", "Content")
