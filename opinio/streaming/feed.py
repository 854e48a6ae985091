"""The dashboard's feed, kept live: the newest labelled comments of each brand.

Every micro-batch contributes at most ``k`` comments per brand.  These are merged
with the feed so far, and the result is published as its next version, so
what is kept never grows with a brand's comments.  Merging the same records again
changes nothing, so neither a replayed batch nor a restart from the earliest
record can alter the feed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.functions.messages import valid_messages
from opinio.operators.linear import TermModel
from opinio.sources.versions import Versions
from opinio.streaming.scoring import score_rows

FEED_LENGTH = 20
FEED_INTERVAL = "2 seconds"
FEED_SCHEMA = ("Entity string, rank int, ID bigint, Content string, Predicted_Sentiment string, Confidence_Score double, "
               "source_timestamp timestamp, source_partition int, source_offset bigint")


def newest(rows: DataFrame, k: int, time: str = "source_timestamp", partition: str = "source_partition",
           offset: str = "source_offset") -> DataFrame:
    """The ``k`` newest rows of each brand, ranked from 1.

    Spark cuts each task's rows to ``k`` per brand before it shuffles them, so a
    brand with most of the comments makes no large group.
    """
    order = Window.partitionBy("Entity").orderBy(F.desc(time), F.desc(partition), F.desc(offset))
    return rows.where(F.col("Entity").isNotNull()).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def start_feed(records: DataFrame, model: TermModel | PipelineModel, out: str, checkpoint: str, k: int = FEED_LENGTH,
               available_now: bool = False, interval: str = FEED_INTERVAL, kind: str = "lr"):
    """Keep the feed at ``out`` up to date with a topic stream; see ``read_feed``."""
    versions = Versions(records.sparkSession, out)
    columns = [part.split()[0] for part in FEED_SCHEMA.split(", ")]

    def refresh(batch: DataFrame, batch_id: int) -> None:
        """Merge the newest comments of a micro-batch into the feed; only these are scored."""
        spark = batch.sparkSession
        recent = newest(valid_messages(batch), k, "timestamp", "partition", "offset")
        rows, current = score_rows(spark, recent, kind, model).withColumn("rank", F.lit(0)), versions.current()
        if current:
            rows = rows.select(*columns).union(spark.read.schema(FEED_SCHEMA).parquet(current.path).select(*columns))
        rows = newest(rows.dropDuplicates(["source_partition", "source_offset"]), k)
        versions.publish(rows.select(*columns).repartition(1).write.parquet, after=current)

    writer = records.writeStream.queryName("feed").option("checkpointLocation", checkpoint).foreachBatch(refresh)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_feed(spark: SparkSession, out: str) -> DataFrame:
    """The feed as of the last micro-batch: rank 1 is a brand's newest comment.  Empty before the first one."""
    current = Versions(spark, out).current()
    rows = spark.read.schema(FEED_SCHEMA).parquet(current.path) if current else spark.createDataFrame([], FEED_SCHEMA)
    return rows.select("Entity", "rank", "ID", "Content", "Predicted_Sentiment", "Confidence_Score")
