"""Streaming jobs run to completion over a data folder.

The topic is the ``comment_messages`` table read as a file stream; the
scored stream is the ``scored_comments`` table read the same way.  Each
job runs with the ``availableNow`` trigger -- it processes everything the
source holds and stops -- under its own checkpoint in the work folder,
and the result is read back from its sink.  In production the same
functions run with a processing-time trigger until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinio.jobs.topic import fixed_model
from opinio.schema import STORE_SCHEMA
from opinio.session import fresh_dir
from opinio.sources import store as store_io
from opinio.sources.topic import read_topic_stream, record_text
from opinio.streaming import scoring, summary

TOPIC_TABLE = "comment_messages"
STORE_TABLE = "scored_comments"


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, dict]:
    """Where to stream a table from: its folder of part files, or its single file.

    A single-file table is streamed by watching the data folder with a file
    name filter; a folder-form table is streamed from the folder itself.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if _is_folder(spark, path):
        return path, {"recursiveFileLookup": "true"}
    return data_dir, {"pathGlobFilter": f"{name}.parquet"}


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment topic of a data folder as an unbounded stream of records."""
    source, options = table_stream_source(spark, data_dir, TOPIC_TABLE)
    return read_topic_stream(spark, source, options=options)


def await_done(query) -> None:
    """Wait until a run-to-completion query has finished, however long it takes; fail if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record with its arrival metadata and payload text, via a checkpointed stream."""
    sink, checkpoint = fresh_dir(spark, "topic-text"), fresh_dir(spark, "checkpoint-topic-text")
    query = (record_text(topic_stream(spark, data_dir)).writeStream.format("parquet")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    await_done(query)
    return spark.read.schema("partition int, offset bigint, timestamp timestamp, text string").parquet(sink)


def run_scoring(spark: SparkSession, data_dir: str, kinds: tuple[str, ...], store: str,
                rejects: str) -> None:
    """Run the scoring jobs of ``kinds`` (each under its own checkpoint) into one store."""
    model = fixed_model(spark, data_dir)
    queries = []
    for kind in kinds:
        job = scoring.ScoringJob(job=kind, kind=kind, model=model, store=store, rejects=rejects)
        queries.append(scoring.start_scoring(topic_stream(spark, data_dir), job,
                                             fresh_dir(spark, f"checkpoint-{kind}"), available_now=True))
    for query in queries:
        await_done(query)


def stream_score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed scoring job over the whole topic; the store's rows afterwards."""
    store, rejects = fresh_dir(spark, "store"), fresh_dir(spark, "rejects")
    run_scoring(spark, data_dir, ("lr",), store, rejects)
    return store_io.read_store(spark, store)


def stream_score_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-vs-rest scoring job over the whole topic; its compact rows in the store."""
    store, rejects = fresh_dir(spark, "store"), fresh_dir(spark, "rejects")
    run_scoring(spark, data_dir, ("svm",), store, rejects)
    return store_io.read_store(spark, store).select(
        "ID", "Entity", "Content", "Predicted_Sentiment", "Confidence_Score", "source_timestamp",
        "source_partition", "source_offset", "job", "batch_id")


def stream_reject_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records the scoring job set aside, with the reason, while the rest were stored."""
    store, rejects = fresh_dir(spark, "store"), fresh_dir(spark, "rejects")
    run_scoring(spark, data_dir, ("lr",), store, rejects)
    return scoring.read_rejects(spark, rejects).select(*scoring.REJECT_COLUMNS)


def shared_store_two_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both scoring jobs run at the same time into one store; the store afterwards."""
    store, rejects = fresh_dir(spark, "store"), fresh_dir(spark, "rejects")
    run_scoring(spark, data_dir, ("lr", "svm"), store, rejects)
    return store_io.read_store(spark, store)


def scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored scored comments of a data folder as a stream."""
    source, options = table_stream_source(spark, data_dir, STORE_TABLE)
    return spark.readStream.schema(STORE_SCHEMA).options(**options).parquet(source)


def stream_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live all-time summary of the logistic job's scored stream, once it has caught up."""
    out, checkpoint = fresh_dir(spark, "summary"), fresh_dir(spark, "checkpoint-summary")
    await_done(summary.start_summary(scored_stream(spark, data_dir), out, checkpoint, job="lr",
                                     available_now=True))
    return summary.read_summary(spark, out)


def live_topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live all-time summary of the topic itself, scored on the way, once it has caught up."""
    out, checkpoint = fresh_dir(spark, "summary"), fresh_dir(spark, "checkpoint-summary")
    await_done(summary.start_topic_summary(topic_stream(spark, data_dir), fixed_model(spark, data_dir), out, checkpoint,
                                           available_now=True))
    return summary.read_summary(spark, out)


STREAM_SOURCE_SQL = """
SELECT "partition", "offset", "timestamp", decode(value) AS text FROM comment_messages
"""

STREAM_REJECT_INVALID_SQL = """
WITH raw AS (SELECT "partition", "offset", "timestamp", decode(value) AS v FROM comment_messages),
r AS (
  SELECT *, CASE
    WHEN v IS NULL THEN 'empty_record'
    WHEN NOT CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END THEN 'not_json'
    WHEN TRY_CAST(NULLIF(regexp_extract(json_extract_string(v, '$.ID'),
           '^[ \\t\\n\\x0b\\x0c\\r]*([+-]?[0-9]+)[ \\t\\n\\x0b\\x0c\\r]*$', 1), '') AS BIGINT) IS NULL
      THEN 'missing_id'
    WHEN json_extract_string(v, '$."Cleaned Content"') IS NULL THEN 'missing_cleaned_content'
  END AS reason FROM raw)
SELECT "partition", "offset", "timestamp", v AS payload, reason FROM r WHERE reason IS NOT NULL
"""

STREAM_SENTIMENT_SUMMARY_SQL = """
WITH s AS (SELECT * FROM scored_comments WHERE job = 'lr'),
ents AS (SELECT DISTINCT Entity FROM s),
labels(label) AS (VALUES ('Positive'), ('Negative'), ('Neutral'), ('Irrelevant')),
n AS (SELECT e.Entity, l.label, count(s.job) AS n
      FROM ents e CROSS JOIN labels l
      LEFT JOIN s ON s.Entity IS NOT DISTINCT FROM e.Entity AND s.Predicted_Sentiment = l.label
      GROUP BY ALL),
t AS (SELECT Entity, sum(n) AS total FROM n GROUP BY Entity)
SELECT n.Entity, n.label, CAST(n.n AS BIGINT) AS n, CAST(t.total AS BIGINT) AS total,
       CASE WHEN t.total = 0 THEN NULL ELSE floor((20000 * n.n + t.total) / (2 * t.total)) / 100.0 END AS share
FROM n JOIN t ON n.Entity IS NOT DISTINCT FROM t.Entity
"""
