"""Streaming jobs: stream equals batch, restarts add nothing, rejects never stop a batch."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from opinio.jobs import streams, topic
from opinio.schema import TOPIC_SCHEMA
from opinio.session import fresh_dir
from opinio.sources import store as store_io
from opinio.sources.topic import read_topic_stream
from opinio.sources.versions import Versions
from opinio.streaming import scoring, summary
from tests.compare import canon_rows


def _model(spark, data_dir):
    return topic.fixed_model(spark, data_dir)


def _write_topic_parts(spark, data_dir, folder, parts):
    records = spark.read.parquet(f"{data_dir}/comment_messages.parquet")
    bucket = F.pmod(F.col("offset"), F.lit(parts))
    for k in range(parts):
        records.where(bucket == k).write.parquet(f"{folder}/part-{k}")


def _run(spark, folder, job, checkpoint):
    stream = read_topic_stream(spark, folder, max_per_trigger=2, options={"recursiveFileLookup": "true"})
    streams.await_done(scoring.start_scoring(stream, job, checkpoint, available_now=True))


def test_stream_over_several_batches_equals_batch_scoring(spark, data_dir):
    folder = fresh_dir(spark, "test-topic")
    _write_topic_parts(spark, data_dir, folder, 4)
    store, rejects, checkpoint = (fresh_dir(spark, n) for n in ("st", "rj", "ck"))
    job = scoring.ScoringJob("lr", "lr", _model(spark, data_dir), store, rejects)
    _run(spark, folder, job, checkpoint)
    stored = store_io.read_store(spark, store)
    assert stored.select("batch_id").distinct().count() >= 2
    batch = topic.score_logistic(spark, data_dir)
    got = stored.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
                        "ID", "Entity", "Predicted_Sentiment", "Confidence_Score")
    want = batch.select("partition", "offset", "ID", "Entity", "Predicted_Sentiment", "Confidence_Score")
    assert canon_rows(got.collect()) == canon_rows(want.collect())
    # A restart over the same topic finds nothing new and stores nothing twice.
    _run(spark, folder, job, checkpoint)
    assert store_io.read_store(spark, store).count() == stored.count()
    assert scoring.read_rejects(spark, rejects).count() == 28


def test_bad_records_are_rejected_and_the_rest_stored(spark, data_dir):
    folder = fresh_dir(spark, "test-topic")
    # Invented records for the test only: one good message and three bad ones.
    good = {"ID": 1, "Entity": "KFC", "Content": "Nice", "Cleaned Content": "nice", "ID_Comment": "c",
            "ID_User": "u", "Comment_Like": "1", "Date": "2024-01-01"}
    payloads = [json.dumps(good), "{oops", None, json.dumps({k: v for k, v in good.items() if k != "Cleaned Content"})]
    rows = [(None, None if p is None else p.encode(), "t", 0, i, dt.datetime(2024, 1, 1), 0)
            for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(folder)
    store, rejects, checkpoint = (fresh_dir(spark, n) for n in ("st", "rj", "ck"))
    job = scoring.ScoringJob("svm", "svm", _model(spark, data_dir), store, rejects)
    _run(spark, folder, job, checkpoint)
    assert [r["ID"] for r in store_io.read_store(spark, store).collect()] == [1]
    reasons = sorted(r["reason"] for r in scoring.read_rejects(spark, rejects).collect())
    assert reasons == ["empty_record", "missing_cleaned_content", "not_json"]


def test_two_jobs_share_one_store(spark, data_dir):
    df = streams.shared_store_two_jobs(spark, data_dir)
    counts = {r["job"]: r["count"] for r in df.groupBy("job").count().collect()}
    assert counts == {"lr": 3472, "svm": 3472}
    assert df.groupBy("job", "source_partition", "source_offset").count().where("count > 1").count() == 0
    svm = df.where("job = 'svm'")
    assert svm.where("ID_Comment IS NOT NULL OR Comment_Like IS NOT NULL OR Date IS NOT NULL").count() == 0
    assert {r["Confidence_Score"] for r in svm.select("Confidence_Score").distinct().collect()} == {100.0}


def test_summary_stream_equals_batch_counts_and_survives_restart(spark, data_dir):
    scored = spark.read.parquet(f"{data_dir}/scored_comments.parquet")
    folder = fresh_dir(spark, "test-scored")
    half = F.pmod(F.col("source_offset"), F.lit(2))
    scored.where(half == 0).write.parquet(f"{folder}/a")
    out, checkpoint = fresh_dir(spark, "sum"), fresh_dir(spark, "sum-ck")

    def run():
        src = (spark.readStream.schema(store_io.STORE_SCHEMA).option("recursiveFileLookup", "true")
               .parquet(folder))
        streams.await_done(summary.start_summary(src, out, checkpoint, available_now=True))

    run()
    scored.where(half == 1).write.parquet(f"{folder}/b")
    run()
    run()
    got = summary.read_summary(spark, out)
    lr = scored.where("job = 'lr'")
    total = {r["Entity"]: r["t"] for r in lr.groupBy("Entity").agg(
        F.count_if(F.col("Predicted_Sentiment").isin("Positive", "Negative", "Neutral", "Irrelevant")).alias("t")
    ).collect()}
    rows = got.collect()
    assert len(rows) == 4 * len(total)
    assert all(r["total"] == total[r["Entity"]] for r in rows)
    w = Window.partitionBy("Entity")
    check = got.withColumn("s", F.sum("n").over(w)).where(F.col("s") != F.col("total"))
    assert check.count() == 0


def test_resume_after_an_uncommitted_batch_stores_each_record_once(spark, data_dir):
    import glob
    import os
    folder = fresh_dir(spark, "test-topic")
    records = spark.read.parquet(f"{data_dir}/comment_messages.parquet")
    records.where("offset % 2 = 0").write.parquet(f"{folder}/a")
    store, rejects, checkpoint = (fresh_dir(spark, n) for n in ("st", "rj", "ck"))
    job = scoring.ScoringJob("lr", "lr", _model(spark, data_dir), store, rejects)
    _run(spark, folder, job, checkpoint)
    # Simulate a crash after the sink wrote the last batch but before its commit.
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    records.where("offset % 2 = 1").write.parquet(f"{folder}/b")
    _run(spark, folder, job, checkpoint)
    stored = store_io.read_store(spark, store)
    assert stored.count() == 3472
    assert stored.groupBy("source_partition", "source_offset").count().where("count > 1").count() == 0


def test_streams_score_with_trained_pipelines(spark, data_dir):
    from opinio.jobs import models
    from opinio.plans import training
    folder = fresh_dir(spark, "test-topic")
    spark.read.parquet(f"{data_dir}/comment_messages.parquet").write.parquet(folder)
    for kind in ("lr", "svm"):
        model = models.fitted_model(spark, data_dir, kind)
        store, rejects, checkpoint = (fresh_dir(spark, n) for n in ("st", "rj", "ck"))
        job = scoring.ScoringJob(kind, kind, model, store, rejects)
        _run(spark, folder, job, checkpoint)
        stored = store_io.read_store(spark, store)
        assert stored.count() == 3472
        decoded = topic.valid_records(spark, data_dir).select("partition", "offset", "Cleaned Content")
        batch = training.apply_model(model, decoded, kind).select(
            F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
            "Predicted_Sentiment", "Confidence_Score")
        got = stored.select("source_partition", "source_offset", "Predicted_Sentiment", "Confidence_Score")
        assert canon_rows(got.collect()) == canon_rows(batch.collect())


def test_an_empty_topic_leaves_an_empty_store(spark, data_dir):
    folder = fresh_dir(spark, "test-topic")
    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(folder)
    store, rejects, checkpoint = (fresh_dir(spark, n) for n in ("st", "rj", "ck"))
    job = scoring.ScoringJob("lr", "lr", _model(spark, data_dir), store, rejects)
    _run(spark, folder, job, checkpoint)
    assert store_io.read_store(spark, store).count() == 0
    assert scoring.read_rejects(spark, rejects).count() == 0


def test_live_summary_of_the_topic_equals_the_stored_labels(spark, small_dir):
    live = {(r["Entity"], r["label"]): r["n"] for r in streams.live_topic_summary(spark, small_dir).where("n > 0").collect()}
    stored = streams.stream_score_logistic(spark, small_dir).groupBy("Entity", "Predicted_Sentiment").count()
    assert live == {(r[0], r[1]): r[2] for r in stored.collect()}


def test_summary_readers_see_only_complete_versions(spark):
    out = fresh_dir(spark, "sum")
    assert summary.read_summary(spark, out).count() == 0
    row = ("A", "Positive", 1, 1, 100.0)  # invented counts
    Versions(spark, out).publish(spark.createDataFrame([row], summary.SUMMARY_SCHEMA).write.parquet)

    def stopped(folder):
        spark.createDataFrame([], summary.SUMMARY_SCHEMA).write.parquet(folder)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        Versions(spark, out).publish(stopped)
    assert [tuple(r) for r in summary.read_summary(spark, out).collect()] == [row]


def test_a_scoring_job_can_write_to_another_sink(spark, small_dir):
    folder = fresh_dir(spark, "test-topic")
    spark.read.parquet(f"{small_dir}/comment_messages.parquet").write.parquet(folder)
    kept = {}

    def sink(rows):  # stands in for a document store: one entry a key
        for r in rows.collect():
            kept[r["job"], r["source_partition"], r["source_offset"]] = r["Predicted_Sentiment"]

    job = scoring.ScoringJob("lr", "lr", _model(spark, small_dir), None, fresh_dir(spark, "rj"), sink)
    _run(spark, folder, job, fresh_dir(spark, "ck"))
    assert len(kept) == topic.valid_records(spark, small_dir).count() > 0
