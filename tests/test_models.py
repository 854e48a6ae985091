"""Training, evaluation, persistence and export of the classifiers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from opinio.jobs import models
from opinio.operators.linear import TermModel, score_logistic
from opinio.functions.text import add_filtered_words
from opinio.plans import training
from opinio.schema import CLEANED
from opinio.session import fresh_dir


def test_missing_class_fails_before_fitting(spark):
    # Invented training rows for the test only: no Irrelevant row.
    rows = [(i, "KFC", label, f"text {i}") for i, label in
            enumerate(["Neutral", "Positive", "Negative"] * 4, start=1)]
    df = spark.createDataFrame(rows, "sample_id bigint, Entity string, Sentiment string, Content string")
    with pytest.raises(training.MissingClassError):
        training.training_split(df)


def test_label_index_is_exact(spark):
    rows = [(1, "Neutral", "a"), (2, "positive", "b"), (3, None, "c"), (5, "Irrelevant", None),
            (10, "Negative", "d")]
    df = spark.createDataFrame(rows, "sample_id bigint, Sentiment string, Content string")
    out = {r["sample_id"]: (r["label"], r["usable"], r["holdout"])
           for r in training.label_index(df).collect()}
    assert out == {1: (0, True, False), 2: (None, False, False), 3: (None, False, False),
                   5: (3, False, True), 10: (2, True, True)}


@pytest.fixture(scope="module")
def evaluation(spark, data_dir):
    return {(r["model"], r["label"]): r for r in models.holdout_evaluation(spark, data_dir).collect()}


def test_holdout_accuracy_beats_the_majority_class(evaluation):
    for model in ("lr", "svm"):
        overall = evaluation[(model, "all")]
        largest = max(evaluation[(model, x)]["support"] for x in ["Neutral", "Positive", "Negative", "Irrelevant"])
        accuracy = overall["correct"] / overall["support"]
        assert accuracy >= 0.6
        assert accuracy > largest / overall["support"] + 0.15
        assert overall["precision"] == overall["recall"] == pytest.approx(accuracy)


def test_logistic_predictions_and_confidence(spark, data_dir):
    rows = models.train_logistic_model(spark, data_dir).collect()
    assert rows and all(25 <= r["Confidence_Score"] <= 100 for r in rows)
    assert all(r["Predicted_Sentiment"] == ["Neutral", "Positive", "Negative", "Irrelevant"][r["prediction"]]
               for r in rows)


def test_svm_confidence_is_constant(spark, data_dir):
    rows = models.train_svm_model(spark, data_dir).collect()
    assert {r["Confidence_Score"] for r in rows} == {100.0}


def test_saved_and_loaded_models_agree(spark, data_dir):
    rows = models.model_roundtrip(spark, data_dir).collect()
    assert rows
    for r in rows:
        assert r["prediction_saved"] == r["prediction_loaded"]
        assert r["confidence_loaded"] == pytest.approx(r["confidence_saved"], rel=1e-12)


def test_loaded_model_keeps_stages_and_scores_a_stream(spark, data_dir):
    model = models.fitted_model(spark, data_dir, "lr")
    path = fresh_dir(spark, "test-model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    assert [type(s).__name__ for s in loaded.stages] == [type(s).__name__ for s in model.stages]
    assert loaded.stages[-1].getMaxIter() == 100 and loaded.stages[-1].getTol() == 1e-6
    folder = fresh_dir(spark, "text-stream")
    spark.createDataFrame([("great food",)], f"`{CLEANED}` string").write.json(folder)
    stream = spark.readStream.schema(f"`{CLEANED}` string").json(folder)
    assert loaded.transform(stream).isStreaming


def test_term_table_reproduces_the_model_margins(spark, data_dir):
    model = models.fitted_model(spark, data_dir, "lr")
    table = models.model_to_term_table(spark, data_dir)
    intercept_row = table.where(F.col("term").isNull()).first()
    classes = spark.createDataFrame([(k, f"c{k}", k, float(b)) for k, b in enumerate(intercept_row["weights"])],
                                    "class_index int, label string, display_rank int, intercept double")
    terms = TermModel.from_tables(table.where(F.col("term").isNotNull()), classes)
    _, holdout = training.training_split(spark.read.parquet(f"{data_dir}/training_comments.parquet"))
    mllib = model.transform(holdout).select("sample_id", "rawPrediction", "prediction", CLEANED)
    ours = score_logistic(add_filtered_words(mllib, CLEANED), spark, terms).collect()
    assert ours
    for r in ours:
        raw = np.asarray(r["rawPrediction"].toArray())
        assert np.allclose(r["margins"], raw, rtol=1e-9, atol=1e-9)
        assert r["prediction"] == int(r["prediction"]) and r["prediction"] == int(np.argmax(raw))


def test_vocabulary_ties_break_by_term(spark, data_dir):
    vocab = models.fit_vocabulary(spark, data_dir).orderBy("rank").collect()
    for a, b in zip(vocab, vocab[1:]):
        assert (a["count"], b["term"]) >= (b["count"], a["term"])
    assert vocab[0]["rank"] == 1 and len({r["term"] for r in vocab}) == len(vocab)


def test_idf_formula(spark, data_dir):
    n_docs = models.corpus(spark, data_dir).count()
    for r in models.fit_idf(spark, data_dir).limit(50).collect():
        assert r["idf"] == pytest.approx(np.log((n_docs + 1) / (r["df"] + 1)))
