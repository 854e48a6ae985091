"""The comment topic: subscribing, decoding and publishing.

In production the topic is Kafka (``format("kafka")``, which needs the
``spark-sql-kafka`` package on the classpath).  The same records can also
be read from a folder of Parquet files holding the Kafka record columns,
which is how the jobs run offline; both give the same streaming schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.messages import payload_text
from opinio.schema import TOPIC_SCHEMA


# Most records (Kafka) or files of one micro-batch, so that a backlog is worked off in bounded steps.
KAFKA_BATCH, FILE_BATCH = 5_000_000, 1000


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                      topic: str | Sequence[str] | None = None, file_glob: str | None = None,
                      max_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """An unbounded stream of topic records, starting at the earliest record.

    ``fmt='kafka'``: ``source`` is the bootstrap server list and ``topic``
    the topic name, or several.  ``fmt='parquet'``: ``source`` is a folder of record
    files; new files are picked up as they arrive, and ``topic`` selects records by theirs.  ``max_per_trigger``
    bounds each micro-batch (offsets for Kafka, files for Parquet); a backlog takes several.
    """
    reader, topics = spark.readStream, [topic] if isinstance(topic, str) else topic
    if fmt == "kafka":
        reader = (reader.format("kafka").option("kafka.bootstrap.servers", source)
                  .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest"))
        reader = reader.option("maxOffsetsPerTrigger", max_per_trigger or KAFKA_BATCH)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    reader = reader.schema(TOPIC_SCHEMA).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    reader = reader.option("maxFilesPerTrigger", max_per_trigger or FILE_BATCH)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    records = reader.load(source)
    return records.where(F.col("topic").isin(list(topics))) if topics else records


def record_text(records: DataFrame) -> DataFrame:
    """Each record's arrival metadata and its payload as UTF-8 text."""
    return records.select("partition", "offset", "timestamp", payload_text(F.col("value")).alias("text"))


def publish_messages(messages: DataFrame, sink: str, fmt: str = "text",
                     topic: str | None = None, options: dict | None = None) -> None:
    """Publish one record per message (column ``message``).

    ``fmt='kafka'`` writes keyless records to ``topic`` at the servers in
    ``sink``; ``fmt='text'`` writes one JSON line per message to a folder;
    ``fmt='parquet'`` writes records that ``read_topic_stream`` can read.
    """
    values = messages.select(F.col("message").alias("value"))
    if fmt == "kafka":
        writer = (values.write.format("kafka").option("kafka.bootstrap.servers", sink)
                  .option("topic", topic))
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save()
        return
    if fmt == "parquet":
        # The upper bits of a row's number are its task's, the lower ones count within the task.
        number = F.monotonically_increasing_id()
        columns = {"key": F.lit(None), "value": F.encode("value", "utf-8"), "topic": F.lit(topic),
                   "partition": F.shiftright(number, 33), "offset": number.bitwiseAND(F.lit((1 << 33) - 1)),
                   "timestamp": F.current_timestamp(), "timestampType": F.lit(0)}
        values.select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA]).write.mode("error").parquet(sink)
        return
    values.write.mode("error").text(sink)
