"""Alerts when a brand draws far more negative comments on a day than in the week before.

All and negative comments are counted per brand and UTC day of arrival.  Each
trigger publishes the scores of all days, and adds newly risen alerts to an
output of their own.  An alert is raised once per brand and day.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.functions.messages import valid_messages
from opinio.operators.linear import TermModel
from opinio.sources.store import path_exists
from opinio.sources.versions import Version, Versions
from opinio.streaming.scoring import score_rows
from opinio.streaming.totals import start_totals

BASE_DAYS = 7
LEAST_SCORE = 3.0
ALERT_SCHEMA = ("Entity string, day date, n bigint, negative bigint, base_n bigint, base_negative bigint, score double, "
                "alert boolean")


def daily_negatives(scored: DataFrame) -> DataFrame:
    """(Entity, day, n, negative) of scored records; the day is the UTC day of arrival.  Null brands are left out."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("source_timestamp") / 86400).cast("int"))
    return scored.where(F.col("Entity").isNotNull()).groupBy("Entity", day.alias("day")).agg(
        F.count("*").alias("n"), F.count_if(F.col("Predicted_Sentiment") == "Negative").alias("negative"))


def scored_days(days: DataFrame, base_days: int = BASE_DAYS, least: float = LEAST_SCORE) -> DataFrame:
    """Compare each day with the ``base_days`` calendar days before it.

    The score says by how many standard deviations the share of negative
    comments is above that of the days before, to which one negative
    and one other comment are added.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("Entity").orderBy(number).rangeBetween(-base_days, -1)
    rows = days.withColumns({"base_n": F.coalesce(F.sum("n").over(before), F.lit(0)),
                             "base_negative": F.coalesce(F.sum("negative").over(before), F.lit(0))})
    n, negative, base, low = (F.col(c).cast("double") for c in ("n", "negative", "base_n", "base_negative"))
    base, low = base + 2, low + 1
    score = (negative * base - n * low) / F.sqrt(n * low * (base - low))
    return rows.withColumn("score", score).withColumn("alert", F.col("score") >= least)


def start_alerts(records: DataFrame, model: TermModel | PipelineModel, out: str, alerts: str, checkpoint: str,
                 available_now: bool = False, interval: str = "1 minute"):
    """Publish the scores of all brands and days at ``out``, and add each new alert to the Parquet table ``alerts``."""
    def count(batch: DataFrame) -> DataFrame:
        return daily_negatives(score_rows(batch.sparkSession, valid_messages(batch), "lr", model))

    def notify(version: Version) -> None:
        """Add the alerts that haven't been raised yet."""
        spark = records.sparkSession
        risen = spark.read.schema(ALERT_SCHEMA).parquet(version.path).where("alert")
        if path_exists(spark, alerts):
            risen = risen.join(spark.read.schema(ALERT_SCHEMA).parquet(alerts), ["Entity", "day"], "left_anti")
        if not risen.isEmpty():
            risen.repartition(1).write.mode("append").parquet(alerts)

    return start_totals(records, out, checkpoint, ["Entity", "day"], ["n", "negative"], count, scored_days, notify,
                        available_now, interval)


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """The scores of all brands and days as of the last trigger; empty before the first one."""
    current = Versions(spark, out).current()
    return spark.read.schema(ALERT_SCHEMA).parquet(current.path) if current else spark.createDataFrame([], ALERT_SCHEMA)
