"""Shared helpers of the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinio.sources.tables import read_table

# The four sentiment labels in display order, as SQL values.
LABELS_SQL = "('Positive'), ('Negative'), ('Neutral'), ('Irrelevant')"
LABELS_IN_SQL = "('Positive', 'Negative', 'Neutral', 'Irrelevant')"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return read_table(spark, data_dir, name)


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's records, spread over all cores for the text-heavy steps."""
    return read_table(spark, data_dir, "comment_messages", spread_out=True)
