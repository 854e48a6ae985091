"""Live all-time sentiment summary per brand from a scored stream.

A streaming aggregation keeps one state row per brand (NULL brands form
one group) with a count per label; the state lives in the query's own
checkpoint and has no watermark, because the counts are all-time and a
late row counts like any other.  In ``complete`` mode each trigger emits
the whole summary; shares are a projection of the counts.

Each trigger publishes a new version of the summary (``sources.versions``),
so readers never find one that is half written.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.functions.messages import valid_messages
from opinio.functions.scores import share_percent
from opinio.operators.linear import TermModel
from opinio.operators.reports import label_counts
from opinio.schema import DISPLAY_ORDER
from opinio.sources.versions import Versions
from opinio.streaming.scoring import score_rows
from opinio.streaming.totals import start_totals

SUMMARY_INTERVAL = "2 seconds"
SUMMARY_SCHEMA = "Entity string, label string, n bigint, total bigint, share double"


def summary_counts(scored_stream: DataFrame, job: str = "lr") -> DataFrame:
    """The streaming aggregation: label counts and total per brand for one job."""
    return label_counts(scored_stream.where(F.col("job") == job), DISPLAY_ORDER).drop("rows")


def summary_rows(counts: DataFrame) -> DataFrame:
    """(Entity, label, n, total, share) rows from the per-brand counts."""
    long = counts.unpivot(["Entity", "total"], list(DISPLAY_ORDER), "label", "n")
    return long.select("Entity", "label", F.col("n").cast("bigint"), F.col("total").cast("bigint"),
                       share_percent(F.col("n"), F.col("total")).alias("share"))


def complete_summary(rows: DataFrame, brands: DataFrame) -> DataFrame:
    """The summary of the listed brands: all labels of each ``Entity`` of ``brands``, also those without comments."""
    every = brands.select("Entity").distinct().withColumn("label", F.explode(F.array(*map(F.lit, DISPLAY_ORDER))))
    none = F.lit(0).cast("bigint")
    return every.join(rows, ["Entity", "label"], "left").select(
        "Entity", "label", F.coalesce("n", none).alias("n"), F.coalesce("total", none).alias("total"), "share")


def start_summary(scored_stream: DataFrame, out: str, checkpoint: str, job: str = "lr",
                  available_now: bool = False, interval: str = SUMMARY_INTERVAL):
    """Add a version of the summary to ``out`` on every trigger; see ``read_summary``."""
    versions = Versions(scored_stream.sparkSession, out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        """Publish the counts of this trigger."""
        versions.publish(summary_rows(batch).repartition(1).write.parquet)

    writer = (summary_counts(scored_stream, job).writeStream.outputMode("complete")
              .queryName(f"summary-{job}").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_topic_summary(records: DataFrame, model: TermModel | PipelineModel, out: str, checkpoint: str, kind: str = "lr",
                        brands: DataFrame | None = None, available_now: bool = False, interval: str = SUMMARY_INTERVAL):
    """Keep the summary of a topic's own records at ``out``, of all or only the listed ``brands`` (column ``Entity``)."""
    def count(batch: DataFrame) -> DataFrame:
        scored = score_rows(batch.sparkSession, valid_messages(batch), kind, model)
        scored = scored if brands is None else scored.join(brands.select("Entity").distinct(), "Entity", "left_semi")
        return summary_rows(label_counts(scored, DISPLAY_ORDER).drop("rows"))

    def shares(totals: DataFrame) -> DataFrame:
        total = F.sum("n").over(Window.partitionBy("Entity"))
        return totals.withColumn("total", total).withColumn("share", share_percent(F.col("n"), F.col("total")))

    return start_totals(records, out, checkpoint, ["Entity", "label"], ["n"], count, shares, None, available_now, interval)


def read_summary(spark: SparkSession, out: str) -> DataFrame:
    """The newest summary in ``out``; empty before the first one."""
    current = Versions(spark, out).current()
    return spark.read.schema(SUMMARY_SCHEMA).parquet(current.path) if current else spark.createDataFrame([], SUMMARY_SCHEMA)
