"""Term-table scoring against a brute-force version, and MLlib parity of the trained path."""

from __future__ import annotations

import math

import numpy as np
import pytest

from opinio.functions.messages import valid_messages
from opinio.functions.text import add_filtered_words
from opinio.jobs import topic
from opinio.schema import CLEANED
from opinio.operators.linear import TermModel, score_logistic, score_one_vs_rest


def brute_margins(model_rows, classes, tokens):
    table = {r["term"]: (r["idf"], r["weights"]) for r in model_rows}
    out = [c["intercept"] for c in classes]
    for t in tokens:
        if t in table:
            idf, w = table[t]
            out = [o + idf * wk for o, wk in zip(out, w)]
    return out


def test_margins_and_probabilities_match_brute_force(spark, data_dir):
    scored = topic.score_logistic(spark, data_dir)
    words = topic.remove_stop_words(spark, data_dir)
    rows = scored.join(words, ["partition", "offset"]).collect()
    model_rows = spark.read.parquet(f"{data_dir}/model_terms.parquet").collect()
    classes = spark.read.parquet(f"{data_dir}/sentiment_classes.parquet").orderBy("class_index").collect()
    labels = [c["label"] for c in classes]
    assert len(rows) == 3472
    for r in rows:
        m = brute_margins(model_rows, classes, r["filtered_words"])
        assert r["margins"] == m
        top = max(m)
        e = [math.exp(x - top) for x in m]
        p = [x / sum(e) for x in e]
        assert r["probabilities"] == pytest.approx(p, rel=1e-12)
        assert r["prediction"] == m.index(top)
        assert r["Predicted_Sentiment"] == labels[m.index(top)]
        assert r["Confidence_Score"] == pytest.approx(100 * max(p), rel=1e-12)
        assert 25 <= r["Confidence_Score"] <= 100


def test_unknown_terms_get_the_intercepts(spark, data_dir):
    model = TermModel.from_tables(spark.read.parquet(f"{data_dir}/model_terms.parquet"),
                                  spark.read.parquet(f"{data_dir}/sentiment_classes.parquet"))
    df = spark.createDataFrame([(["zzzz", "qqqq"],), ([],), (None,)], "filtered_words array<string>")
    rows = score_logistic(df, spark, model).collect()
    assert rows[0]["margins"] == list(model.intercepts) == rows[1]["margins"]
    assert rows[0]["Predicted_Sentiment"] == "Positive"
    assert rows[2]["margins"] is None


def test_a_model_too_large_to_collect_scores_the_same(spark, data_dir):
    tables = [spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("model_terms", "sentiment_classes")]
    terms = [r.term for r in tables[0].where("term is not null").limit(30).collect()]
    rows = [(i, None if i == 5 else [terms[(i * k) % 30] for k in range(i)]) for i in range(20)]
    df = spark.createDataFrame(rows, "n int, filtered_words array<string>")
    scored = [{r.n: r.margins for r in score_logistic(df, spark, TermModel.from_tables(*tables, **limit)).collect()}
              for limit in ({}, {"max_terms": 10})]
    assert scored[0].keys() == scored[1].keys()
    for n, margins in scored[0].items():
        assert scored[1][n] == (margins if margins is None else pytest.approx(margins))


def test_one_vs_rest_confidence_options(spark, data_dir):
    model = TermModel.from_tables(spark.read.parquet(f"{data_dir}/model_terms.parquet"),
                                  spark.read.parquet(f"{data_dir}/sentiment_classes.parquet"))
    df = spark.createDataFrame([(["great", "fresh", "le"],)], "filtered_words array<string>")
    const = score_one_vs_rest(df, spark, model).first()
    soft = score_one_vs_rest(df, spark, model, confidence="softmax").first()
    assert const["Confidence_Score"] == 100.0
    m = np.array(soft["margins"])
    p = np.exp(m - m.max()) / np.exp(m - m.max()).sum()
    assert soft["Confidence_Score"] == pytest.approx(100 * p[soft["prediction"]])


def test_softmax_scores_laws(spark, data_dir):
    rows = topic.softmax_scores(spark, data_dir).join(topic.score_svm_ovr(spark, data_dir),
                                                      ["partition", "offset"]).collect()
    for r in rows:
        s = r["scores"]
        assert all(0 <= x <= 1 for x in s) and sum(s) == pytest.approx(1.0)
        assert int(np.argmax(s)) == int(np.argmax(r["margins"]))


def test_scoring_plan_has_no_shuffle(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/comment_messages.parquet")
    tokens = add_filtered_words(valid_messages(records), CLEANED)
    scored = score_logistic(tokens, spark, topic.fixed_model(spark, data_dir))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "ArrowEvalPython" in plan


def test_trained_model_scoring_stays_in_the_jvm(spark, data_dir):
    from opinio.jobs import models
    from opinio.plans import training
    model = models.fitted_model(spark, data_dir, "lr")
    records = spark.read.parquet(f"{data_dir}/comment_messages.parquet")
    scored = training.apply_model(model, valid_messages(records), "lr")
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("ArrowEvalPython", "BatchEvalPython", "PythonUDF"))
    assert "Exchange" not in plan


def test_jvm_scoring_equals_the_arrow_scoring(spark, data_dir):
    tokens = topic.remove_stop_words(spark, data_dir)
    model = topic.fixed_model(spark, data_dir)
    cols = ["partition", "offset", "margins", "probabilities", "prediction", "Predicted_Sentiment"]
    arrow = {(r["partition"], r["offset"]): r for r in score_logistic(tokens, spark, model).select(*cols).collect()}
    jvm = score_logistic(tokens, spark, model, key=["partition", "offset"]).select(*cols)
    plan = jvm._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan
    rows = jvm.collect()
    assert len(rows) == len(arrow) == 3472
    for r in rows:
        a = arrow[(r["partition"], r["offset"])]
        assert r["margins"] == a["margins"] and r["prediction"] == a["prediction"]
        assert r["probabilities"] == pytest.approx(a["probabilities"], rel=1e-12)



def test_model_is_broadcast_once_per_application(spark, data_dir):
    model = TermModel.from_tables(spark.read.parquet(f"{data_dir}/model_terms.parquet"),
                                  spark.read.parquet(f"{data_dir}/sentiment_classes.parquet"))
    df = spark.createDataFrame([(["great"],)], "filtered_words array<string>")
    first = score_logistic(df, spark, model).first()["margins"]
    second = score_logistic(df, spark, model).first()["margins"]
    assert first == second and len(model._udfs) == 1
