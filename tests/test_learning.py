"""Calibration and online learning."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from opinio.functions.text import add_filtered_words
from opinio.jobs import models, streams, topic
from opinio.operators.features import term_divergence
from opinio.operators.linear import score_logistic
from opinio.plans import training
from opinio.plans.calibration import CalibratedModel, calibration_error
from opinio.schema import CLEANED, LABELS_BY_INDEX, TOPIC_SCHEMA
from opinio.session import fresh_dir
from opinio.sources.topic import read_topic_stream
from opinio.streaming import learning
from opinio.streaming.scoring import score_rows


def test_corrected_confidence_is_closer_to_the_truth_and_keeps_the_order(spark, data_dir):
    path = fresh_dir(spark, "test-model")
    found = models.calibrate_confidence(spark, data_dir, path).persist()
    assert calibration_error(found, "Confidence_Score") < 2 / 3 * calibration_error(found, "raw")
    rows = found.orderBy("raw").collect()
    scores = [r.Confidence_Score for r in rows]
    assert scores == sorted(scores) and 0 <= scores[0] < scores[-1] <= 100
    # A scoring job that loads the saved model stores the corrected percentages.
    valid = topic.valid_records(spark, data_dir).drop("words", "filtered_words").limit(50)
    scored = score_rows(spark, valid, "lr", CalibratedModel.load(spark, path)).collect()
    assert len(scored) == 50 and {r.Confidence_Score for r in scored} != {100.0}


def test_a_missing_class_stops_calibration(spark, tmp_path):
    rows = [(i, "A", LABELS_BY_INDEX[i % 5 - 1 if i % 5 else 0], "good soup") for i in range(40)]
    spark.createDataFrame(rows, "sample_id long, Entity string, Sentiment string, Content string").write.parquet(
        str(tmp_path / "training_comments.parquet"))
    with pytest.raises(training.MissingClassError):
        models.calibrate_confidence(spark, str(tmp_path))


def _table(spark):
    # A made-up model that knows two words and prefers Neutral.
    rows = [("soup", 2.0, [0.0, 0.5, 0.0, 0.0]), ("bad", 1.0, [0.0, 0.0, 0.3, 0.0]), (None, None, [0.2, 0.0, 0.0, 0.0])]
    return spark.createDataFrame(rows, "term string, idf double, weights array<double>")


def _records(spark, texts, first=0):
    """Made-up topic records from texts and their true labels."""
    rows = [(None, json.dumps({"ID": i, CLEANED: t, "Sentiment": s}).encode(), "t", 0, i, dt.datetime(2024, 1, 1), 0)
            for i, (t, s) in enumerate(texts, first)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1)


def test_one_step_follows_the_gradient(spark):
    table = _table(spark).withColumn("squares", F.transform("weights", lambda w: F.lit(0.0)))
    texts = [("soup soup new", "Negative"), ("bad", "Neutral"), ("", "Positive")]
    rows = add_filtered_words(learning.labelled_records(_records(spark, texts)), CLEANED)
    scored = score_logistic(rows, spark, learning.term_model(table))
    found = {r.term: np.array(r.weights) for r in learning.learned(table, scored).collect()}
    start = {r.term: (r.idf or 1.0, np.array(r.weights)) for r in table.collect()}
    start |= {"new": (2.0, np.zeros(4)), "": (2.0, np.zeros(4))}
    counts = [{"soup": 2, "new": 1}, {"bad": 1}, {"": 1}]
    gradient = {term: np.zeros(4) for term in start}
    for tokens, (_, label) in zip(counts, texts):
        known = {t: n for t, n in tokens.items() if t in ("soup", "bad")}
        margin = start[None][1] + sum((n * start[t][0] * start[t][1] for t, n in known.items()), np.zeros(4))
        error = np.eye(4)[LABELS_BY_INDEX.index(label)] - np.exp(margin) / np.exp(margin).sum()
        gradient[None] += error
        for t, n in tokens.items():
            gradient[t] += n * start[t][0] * error
    assert set(found) == set(start)
    for term, g in gradient.items():
        np.testing.assert_allclose(found[term], start[term][1] + learning.RATE * g / np.sqrt(g * g + 1), rtol=1e-9)


def test_predictions_come_first_and_repeated_feedback_is_learned(spark):
    source, out, checkpoint = (fresh_dir(spark, f"test-{name}") for name in ("topic", "learning", "checkpoint"))
    texts = [("soup", "Irrelevant"), ("never heard", "Negative"), ("soup", "unknown"), ("soup", None)]
    for part in range(12):
        _records(spark, texts, 10 * part).write.mode("append").parquet(source)

    def run():
        stream = read_topic_stream(spark, source, max_per_trigger=1)
        streams.await_done(learning.start_learning(stream, _table(spark), out, checkpoint, available_now=True))

    run()
    rows = learning.read_predictions(spark, out).orderBy("batch_id", "offset").collect()
    assert len(rows) == 24 and [r.Predicted_Sentiment for r in rows[:2]] == ["Positive", "Neutral"]
    assert [r.Predicted_Sentiment for r in rows[-2:]] == ["Irrelevant", "Negative"]
    accuracy = [r.accuracy for r in learning.accuracy_by_batch(spark, out).orderBy("batch_id").collect()]
    assert accuracy[0] == 0 and accuracy[-1] == 1
    weights = learning.learned_model(spark, out).weights
    run()
    assert np.array_equal(np.sort(weights, 0), np.sort(learning.learned_model(spark, out).weights, 0))


def test_divergence_of_equal_disjoint_and_empty_corpora(spark):
    def docs(*texts):
        return spark.createDataFrame([(t.split(),) for t in texts], "filtered_words array<string>")

    assert term_divergence(docs("a b", "a"), docs("a a b")).agg(F.sum("divergence")).first()[0] == pytest.approx(0)
    apart = term_divergence(docs("a b"), docs("c")).orderBy("rank").collect()
    assert [(r.term, r.rank) for r in apart] == [("c", 1), ("a", 2), ("b", 3)]
    assert sum(r.divergence for r in apart) == pytest.approx(1)
    assert {r.divergence for r in term_divergence(docs("a b"), docs("")).collect()} == {None}
