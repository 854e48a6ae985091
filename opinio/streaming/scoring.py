"""The scoring jobs: topic -> decode -> score -> store, with rejects.

Each micro-batch is decoded once.  Records that cannot be scored (no
payload, not a JSON object, no integer ID, no cleaned text) go to the
reject folder with their reason; the rest are scored and written to the
store.  Both writes overwrite their ``job=<job>/batch_id=<n>`` folder, so
a micro-batch that Spark re-runs after a failure replaces its first write.
With the checkpoint, a restarted job resumes after its last committed
batch: every valid record is stored exactly once.

The logistic job stores the full row (ID, brand, text, label, confidence,
comment and user IDs, likes, date and the arrival key).  The one-vs-rest
job stores the compact row and a constant confidence of 100.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.messages import decode_messages
from opinio.functions.text import add_filtered_words, clean_text
from opinio.operators.linear import TermModel, score_logistic, score_one_vs_rest
from opinio.plans.calibration import CalibratedModel
from opinio.plans.training import apply_model
from opinio.schema import CLEANED
from opinio.sources import store as store_io
from opinio.sources.served import ServedStore
from opinio.sources.tables import spread
from opinio.sources.versions import found_paths, on_path

FULL_COLUMNS = ["ID", "Entity", "Content", "Predicted_Sentiment", "Confidence_Score", "ID_Comment",
                "ID_User", "Comment_Like", "Date"]
COMPACT_COLUMNS = ["ID", "Entity", "Content", "Predicted_Sentiment", "Confidence_Score"]
# Folder beside the rejects with what was repaired, and the mark of a finished repair.
REPAIRS, DONE = "_repairs", "_DONE"
REJECT_COLUMNS = ["partition", "offset", "timestamp", "payload", "reason"]


def score_rows(spark: SparkSession, valid: DataFrame, kind: str,
               model: TermModel | PipelineModel | CalibratedModel) -> DataFrame:
    """Score decoded valid records and project the row a job stores.

    ``kind='lr'`` gives the full row, ``'svm'`` the compact one; both end
    with the record's arrival key, and its topic if it is known.
    """
    if isinstance(model, TermModel):
        tokens = add_filtered_words(valid, CLEANED)
        scored = score_logistic(tokens, spark, model) if kind == "lr" else score_one_vs_rest(tokens, spark, model)
    elif isinstance(model, CalibratedModel):
        scored = model.apply(valid)
    else:
        scored = apply_model(model, valid, kind)
    columns = FULL_COLUMNS if kind == "lr" else COMPACT_COLUMNS
    return scored.select(*columns, F.col("timestamp").alias("source_timestamp"),
                         F.col("partition").alias("source_partition"),
                         F.col("offset").alias("source_offset"), *_topic(valid))


def _topic(records: DataFrame) -> list[str]:
    """The column that tells topics apart, if the records have it."""
    return ["topic"] if "topic" in records.columns else []


def rescore(spark: SparkSession, rows: DataFrame, model: TermModel) -> DataFrame:
    """Store rows labelled again from their ``Content`` (null counts as empty); ``old_sentiment`` is the stored label."""
    columns = [c for c in rows.columns if c not in ("Predicted_Sentiment", "Confidence_Score")]
    texts = rows.select(*columns, F.col("Predicted_Sentiment").alias("old_sentiment"),
                        clean_text(F.coalesce("Content", F.lit(""))).alias(CLEANED))
    return score_logistic(add_filtered_words(texts, CLEANED), spark, model).select(
        *columns, "old_sentiment", "Predicted_Sentiment", "Confidence_Score")


def write_batch(scored: DataFrame, store: str | ServedStore, job: str, batch_id: int, rows: int) -> None:
    """Store the scored rows of one micro-batch, replacing any earlier write of it."""
    if isinstance(store, ServedStore):
        store.add(scored.withColumns({"job": F.lit(job), "batch_id": F.lit(batch_id).cast("bigint")}))
    else:
        store_io.write_batch(scored, store, job, batch_id, rows=rows)


@dataclass
class ScoringJob:
    """One scoring job: its name, model and output shape.

    ``kind`` is ``'lr'`` (full rows, probability confidence) or ``'svm'``
    (compact rows, confidence 100).  The model is either a ``TermModel``
    or a fitted ``PipelineModel`` of the same kind, for ``'lr'`` also with corrected confidence.  Scored rows go to
    ``store``, the folder of a Parquet store or a ``ServedStore``, or to ``sink`` if given: a function of a
    micro-batch's store rows, which must replace the rows of a replayed batch
    (``sources.documents.write_documents`` does, by key).
    """

    job: str
    kind: str
    model: TermModel | PipelineModel | CalibratedModel
    store: str | ServedStore | None
    rejects: str
    sink: Callable[[DataFrame], None] | None = None

    def score(self, spark: SparkSession, valid: DataFrame) -> DataFrame:
        """Score decoded valid records and project this job's stored row."""
        return score_rows(spark, valid, self.kind, self.model)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Decode, split, score and store one micro-batch (idempotent per batch id)."""
        spark = batch.sparkSession
        decoded = decode_messages(spread(batch), _topic(batch)).persist()
        try:
            rejects = decoded.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS, *_topic(batch))
            rejects.write.mode("overwrite").parquet(store_io.batch_path(self.rejects, self.job, batch_id))
            valid = decoded.where(F.col("reason").isNull())
            scored = self.score(spark, valid)
            if self.sink is not None:
                self.sink(scored.withColumns({"job": F.lit(self.job), "batch_id": F.lit(batch_id).cast("bigint")}))
            else:
                write_batch(scored, self.store, self.job, batch_id, valid.count())
        finally:
            decoded.unpersist()


def scored_records(records: DataFrame, kind: str, model: TermModel | PipelineModel | CalibratedModel) -> DataFrame:
    """The valid records of a topic stream with their scores and ``job`` (the kind), as a stream.

    For live aggregates: a query over it counts each record once under its own
    checkpoint, whatever the scoring job replays into its store.
    """
    decoded = decode_messages(records)
    return score_rows(records.sparkSession, decoded.where(F.col("reason").isNull()), kind, model).withColumn(
        "job", F.lit(kind))


def start_scoring(records: DataFrame, job: ScoringJob, checkpoint: str,
                  available_now: bool = False, interval: str | None = None):
    """Start the scoring stream over ``records`` (a streaming topic DataFrame).

    ``available_now`` processes what the topic holds and stops; otherwise
    the job runs until stopped, every ``interval`` if given.
    """
    writer = (records.writeStream.queryName(f"score-{job.job}")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(job.write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def read_rejects(spark: SparkSession, rejects: str, job: str | None = None) -> DataFrame:
    """Every rejected record of one or all jobs that has not been repaired since, with its topic; empty when there is none."""
    schema = "partition int, offset bigint, timestamp timestamp, payload string, reason string, topic string"
    if not store_io.path_exists(spark, rejects):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema + ", job string, batch_id bigint").option("basePath", rejects).parquet(rejects)
    if job is not None:
        rows = rows.where(F.col("job") == job)
    done = [path.rsplit("/", 1)[0] for path in found_paths(spark, f"{rejects}/{REPAIRS}/job={job or '*'}/batch_id=*/{DONE}")]
    if done:
        repaired = spark.read.schema("source_partition int, source_offset bigint, topic string, job string").option(
            "basePath", f"{rejects}/{REPAIRS}").parquet(*done)
        rows = rows.join(repaired, (rows["partition"] == repaired["source_partition"]) & (rows["job"] == repaired["job"])
                         & (rows["offset"] == repaired["source_offset"]) & rows["topic"].eqNullSafe(repaired["topic"]), "left_anti")
    return rows.select(*REJECT_COLUMNS, "topic")


def replay_rejects(spark: SparkSession, job: ScoringJob) -> int | None:
    """Repair the job's rejected records that lack only the cleaned text, and add them to its store.

    They are scored like all others and stored as one batch below 0, where no
    stream writes; its number is returned, or None if nothing can be repaired.
    The scored rows are first written beside the rejects.  A replay that was
    broken off is finished from there by the next one, under the same
    number, so no record is stored twice.  Once they are in the store, ``read_rejects``
    leaves the records out.
    """
    repairs = f"{job.rejects}/{REPAIRS}/job={job.job}"
    ready, done = (found_paths(spark, f"{repairs}/batch_id=*/{mark}") for mark in ("_SUCCESS", DONE))
    begun = {path.rsplit("/", 1)[0] for path in ready} - {path.rsplit("/", 1)[0] for path in done}
    if begun:
        plan = begun.pop()
    else:
        plan = f"{repairs}/batch_id={_free_number(spark, job)}"
        rejected = read_rejects(spark, job.rejects, job.job).where("reason = 'missing_cleaned_content'")
        records = decode_messages(rejected.withColumn("value", F.encode("payload", "utf-8")), ["topic"])
        cleaned = records.where("ID is not null and Content is not null").withColumn(CLEANED, clean_text(F.col("Content")))
        job.score(spark, cleaned).write.mode("overwrite").parquet(plan)
    rows, batch_id = spark.read.parquet(plan), int(plan.rsplit("=", 1)[1])
    count = rows.count()
    if count:
        write_batch(rows, job.store, job.job, batch_id, count)
    on_path(spark, f"{plan}/{DONE}", lambda fs, p: fs.create(p).close())
    return batch_id if count else None


def _free_number(spark: SparkSession, job: ScoringJob) -> int:
    """The first number below 0 that neither the job's store nor an earlier replay has used."""
    rows = job.store.read() if isinstance(job.store, ServedStore) else store_io.read_store(spark, job.store)
    used = rows.where(F.col("job") == job.job).agg(F.min("batch_id")).first()[0] or 0
    replays = [int(p.rsplit("=", 1)[1]) for p in found_paths(spark, f"{job.rejects}/{REPAIRS}/job={job.job}/batch_id=*")]
    return min([used, 0, *replays]) - 1
