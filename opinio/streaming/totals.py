"""Running totals of a topic, brought up to date with each micro-batch.

Each batch is scored like any other table, so a model of any size can be used,
and only its totals are added to those so far.  The result is published as
a new version that notes the batch.  A batch that runs again is therefore
not counted twice, and a stream that starts from the earliest record with a new
checkpoint starts new totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.sources.versions import Version, Versions


def start_totals(records: DataFrame, out: str, checkpoint: str, keys: Sequence[str], sums: Sequence[str],
                 count: Callable[[DataFrame], DataFrame], finish: Callable[[DataFrame], DataFrame],
                 then: Callable[[Version], None] | None = None, available_now: bool = False, interval: str = "2 seconds"):
    """Publish ``finish(totals)`` at ``out`` on every trigger.

    ``count`` makes rows with ``keys`` and ``sums`` from a batch of records; ``finish`` must
    keep these columns.  ``then`` is called with each new version, and again for a batch that is repeated.
    """
    versions = Versions(records.sparkSession, out)

    def add(batch: DataFrame, batch_id: int) -> None:
        spark, current = batch.sparkSession, versions.current()
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        known = current is not None and current.note["stream"] == stream
        if not known or current.note["batch"] < batch_id:
            rows = count(batch).select(*keys, *sums)
            if known:
                rows = rows.union(spark.read.parquet(current.path).select(*keys, *sums))
            totals = rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
            current = versions.publish(finish(totals).repartition(1).write.parquet, {"stream": stream, "batch": batch_id}, after=current)
        if then is not None:
            then(current)

    writer = records.writeStream.queryName("totals").option("checkpointLocation", checkpoint).foreachBatch(add)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
