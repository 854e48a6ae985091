"""Streams that keep small results current: feed, alerts and repaired rejects."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pytest

from opinio.functions.messages import valid_messages
from opinio.jobs import streams, topic
from opinio.jobs.common import topic_records
from opinio.operators.linear import TermModel
from opinio.schema import TOPIC_SCHEMA
from opinio.session import fresh_dir
from opinio.sources import store as store_io
from opinio.sources.served import ServedStore
from opinio.sources.topic import read_topic_stream
from opinio.streaming import alerts, feed, scoring, summary
from tests.compare import canon_rows


def _scored(spark, data_dir):
    valid = valid_messages(topic_records(spark, data_dir)).where("Entity is not null")
    return scoring.score_rows(spark, valid, "lr", topic.fixed_model(spark, data_dir)).collect()


def test_feed_is_the_same_however_the_stream_is_cut(spark, small_dir):
    rows = defaultdict(list)
    for r in _scored(spark, small_dir):
        rows[r.Entity].append(r)
    want = []
    for brand, found in rows.items():
        found.sort(key=lambda r: (r.source_timestamp, r.source_partition, r.source_offset), reverse=True)
        want += [(brand, i, r.ID, r.Content, r.Predicted_Sentiment, r.Confidence_Score) for i, r in enumerate(found[:5], 1)]
    source, out = fresh_dir(spark, "test-topic"), fresh_dir(spark, "test-feed")
    topic_records(spark, small_dir).repartition(4).write.parquet(source)
    model = topic.fixed_model(spark, small_dir)
    # The second run starts from the earliest record again.
    for files in (1, 3):
        records = read_topic_stream(spark, source, max_per_trigger=files)
        streams.await_done(feed.start_feed(records, model, out, fresh_dir(spark, "test-checkpoint"), k=5, available_now=True))
        assert canon_rows(feed.read_feed(spark, out).collect()) == canon_rows(want)


def _publish(spark, source, messages, time=dt.datetime(2024, 1, 1), topic_name="t"):
    rows = [(None, json.dumps(m).encode(), topic_name, 0, i, time, 0) for i, m in enumerate(messages)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def test_an_alert_is_raised_once(spark, small_dir):
    # Made-up comments: on the third day all are negative.
    source, out, raised, checkpoint = (fresh_dir(spark, f"test-{name}") for name in ("topic", "scores", "alerts", "checkpoint"))

    def add(day, text, count):
        _publish(spark, source, [{"ID": 1, "Entity": "A", "Cleaned Content": text}] * count, dt.datetime(2024, 5, day, 23, 59))

    model = topic.fixed_model(spark, small_dir)
    labels = {label: model.terms[model.weights[:, i].argmax()] for i, label in enumerate(model.labels)}
    add(1, f"{labels['Neutral']} " * 9, 20), add(3, f"{labels['Negative']} " * 9, 15)
    for _ in range(2):
        streams.await_done(alerts.start_alerts(read_topic_stream(spark, source), model, out, raised, checkpoint, available_now=True))
        add(3, f"{labels['Negative']} " * 9, 1)
    assert [(r.Entity, r.day.day, r.n) for r in spark.read.parquet(raised).collect()] == [("A", 3, 15)]
    assert alerts.read_scores(spark, out).where("alert").first().n == 16


def test_live_summary_with_a_model_that_is_too_large_to_send(spark, small_dir):
    small = topic.fixed_model(spark, small_dir)
    tables = [spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("model_terms", "sentiment_classes")]
    large = TermModel.from_tables(*tables, max_terms=100)
    assert large.large is not None
    out = [fresh_dir(spark, "test-summary") for _ in range(2)]
    for path, model in zip(out, (small, large)):
        streams.await_done(summary.start_topic_summary(streams.topic_stream(spark, small_dir), model, path,
                                                       fresh_dir(spark, "test-checkpoint"), available_now=True))
    found = [canon_rows(summary.read_summary(spark, path).collect()) for path in out]
    assert found[0] == found[1] and found[0]


@pytest.mark.parametrize("served", [False, True])
def test_rejects_are_repaired_once(spark, small_dir, served):
    # Made-up messages without cleaned text; only the first two can be repaired.
    payloads = [{"ID": 1, "Content": "Good soup"}, {"ID": 2, "Content": ""}, {"ID": 3}, {"Content": "x"}, {"ID": 4, "Cleaned Content": "x"}]
    records = [(None, json.dumps(p).encode(), "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, p in enumerate(payloads)]
    source, rejects, path = (fresh_dir(spark, f"test-{name}") for name in ("topic", "rejects", "store"))
    spark.createDataFrame(records, TOPIC_SCHEMA).write.parquet(source)
    store = ServedStore(spark, path) if served else path
    job = scoring.ScoringJob("lr", "lr", topic.fixed_model(spark, small_dir), store, rejects)
    streams.await_done(scoring.start_scoring(read_topic_stream(spark, source), job, fresh_dir(spark, "test-checkpoint"), True))

    def stored():
        return sorted((r.source_offset, r.batch_id) for r in (store.read() if served else store_io.read_store(spark, path)).collect())

    assert stored() == [(4, 0)]

    # The first replay stops after it has stored the rows.
    marks = scoring.on_path
    scoring.on_path = lambda *args: (_ for _ in ()).throw(InterruptedError)
    try:
        with pytest.raises(InterruptedError):
            scoring.replay_rejects(spark, job)
    finally:
        scoring.on_path = marks
    assert scoring.replay_rejects(spark, job) == -1
    assert scoring.replay_rejects(spark, job) is None
    assert stored() == [(0, -1), (1, -1), (4, 0)]
    assert sorted((r.offset, r.reason) for r in scoring.read_rejects(spark, rejects).collect()) == [
        (2, "missing_cleaned_content"), (3, "missing_id")]
