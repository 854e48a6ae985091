"""A logistic text model that keeps learning from comments that arrive with their true sentiment.

Each micro-batch is first predicted with the model as it is, and only then learned.
The model is a term table: idf, a weight per class and term, and the intercepts in the
row without a term.  Spark sums the errors per term, and each weight takes a step
along its gradient that shrinks as more gradients have gone through it.

The table is published as a new version after each micro-batch, with the number
of the batch.  A batch that Spark runs again after a restart is therefore not learned twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.messages import decode_messages
from opinio.functions.text import add_filtered_words
from opinio.operators.features import token_runs
from opinio.operators.linear import TermModel, score_logistic
from opinio.schema import CLEANED, LABELS_BY_INDEX, VOCAB_SIZE
from opinio.sources.store import path_exists
from opinio.sources.versions import Version, Versions

RATE = 0.05
PREDICTION_SCHEMA = "partition int, offset bigint, true_label string, Predicted_Sentiment string, stream string, batch_id bigint"


def labelled_records(records: DataFrame, labels: list[str] = LABELS_BY_INDEX) -> DataFrame:
    """The valid records whose payload names one of the labels as ``Sentiment``, with ``true_label`` and its index ``label``."""
    decoded = decode_messages(records).where(F.col("reason").isNull())
    named = decoded.withColumn("true_label", F.get_json_object("payload", "$.Sentiment"))
    index = F.array_position(F.array(*map(F.lit, labels)), F.col("true_label")) - 1
    return named.withColumn("label", index.cast("int")).where(F.col("label") >= 0)


def term_model(table: DataFrame, labels: list[str] = LABELS_BY_INDEX) -> TermModel:
    """The model of a term table that has its intercepts in the row without a term."""
    intercepts = table.where("term is null").select(F.posexplode("weights").alias("class_index", "intercept"))
    return TermModel.from_tables(table, intercepts.withColumn("label", F.get(F.array(*map(F.lit, labels)), "class_index")))


def learned(table: DataFrame, scored: DataFrame, rate: float = RATE, most_terms: int = VOCAB_SIZE) -> DataFrame:
    """The term table after one step on ``scored`` rows (``score_logistic`` with ``label`` and ``filtered_words``).

    Words that the model doesn't know yet join it with the largest idf, the most frequent first, while there is room.
    """
    errors = F.transform("probabilities", lambda p, k: F.when(F.col("label") == k, 1.0).otherwise(0.0) - p)
    rows = scored.select("filtered_words", errors.alias("errors")).persist()
    try:
        classes = range(len(LABELS_BY_INDEX))
        sums = [F.sum(F.col("count") * F.col("errors")[k]) for k in classes]
        terms = token_runs(rows, ["errors"]).groupBy("term").agg(F.array(*sums).alias("g"), F.sum("count").alias("count"))
        every = rows.agg(F.array(*[F.sum(F.col("errors")[k]) for k in classes]).alias("g")).where("g[0] is not null")
        steps = terms.unionByName(every.withColumns({"term": F.lit(None).cast("string"), "count": F.lit(0).cast("bigint")}))
        room, idf = most_terms - table.count() + 1, table.agg(F.max("idf")).first()[0] or 1.0
        new = terms.join(table, "term", "left_anti").orderBy(F.desc("count"), "term").limit(max(room, 0)).select("term")
        zeros = F.array(*[F.lit(0.0)] * len(classes))
        grown = table.unionByName(new.withColumns({"idf": F.lit(idf), "weights": zeros, "squares": zeros}))
        joined = grown.alias("t").join(steps.alias("s"), F.col("t.term").eqNullSafe(F.col("s.term")), "left")
        gradient = F.transform(F.coalesce("g", zeros), lambda g: g * F.coalesce("idf", F.lit(1.0)))
        joined = joined.select("t.*", gradient.alias("g")).withColumn("squares", F.zip_with("squares", "g", lambda s, g: s + g * g))
        step = F.zip_with("g", "squares", lambda g, s: rate * g / F.sqrt(s + 1))
        out = joined.select("term", "idf", F.zip_with("weights", step, lambda w, d: w + d).alias("weights"), "squares")
        return out.checkpoint()
    finally:
        rows.unpersist()


def start_learning(records: DataFrame, table: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                   interval: str = "1 minute"):
    """Predict and learn a topic's labelled records; the model starts as ``table`` (``model_to_term_table``).

    If ``out`` has a model already, learning goes on from there.
    """
    spark = records.sparkSession
    versions = Versions(spark, f"{out}/model")
    if versions.current() is None:
        blank = F.transform("weights", lambda w: F.lit(0.0))
        versions.publish(table.withColumn("squares", blank).write.parquet)

    def learn(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stream, current = session.sparkContext.getLocalProperty("sql.streaming.queryId"), versions.current()
        if current.note.get("stream") == stream and current.note["batch"] >= batch_id:
            return
        known = session.read.parquet(current.path)
        scored = score_logistic(add_filtered_words(labelled_records(batch), CLEANED), session, term_model(known))
        scored.select("partition", "offset", "true_label", "Predicted_Sentiment").write.mode("overwrite").parquet(
            f"{out}/predictions/stream={stream}/batch_id={batch_id}")
        versions.publish(learned(known, scored).write.parquet, {"stream": stream, "batch": batch_id}, after=current)

    writer = records.writeStream.queryName("learning").option("checkpointLocation", checkpoint).foreachBatch(learn)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def learned_model(spark: SparkSession, out: str) -> TermModel:
    """The model as of the last micro-batch, for scoring jobs."""
    current: Version = Versions(spark, f"{out}/model").current()
    return term_model(spark.read.parquet(current.path))


def read_predictions(spark: SparkSession, out: str) -> DataFrame:
    """What was predicted for each record before it was learned, with its stream and micro-batch."""
    path = f"{out}/predictions"
    if not path_exists(spark, path):
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    return spark.read.schema(PREDICTION_SCHEMA).parquet(path)


def accuracy_by_batch(spark: SparkSession, out: str) -> DataFrame:
    """For each micro-batch the number of labelled records and the share that was predicted rightly."""
    right = F.avg((F.col("true_label") == F.col("Predicted_Sentiment")).cast("double"))
    return read_predictions(spark, out).groupBy("stream", "batch_id").agg(F.count("*").alias("records"), right.alias("accuracy"))
