"""Jobs of the whole product: what reaches the store, whatever is run again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from opinio.jobs import models, store, topic
from opinio.plans import training
from opinio.schema import STORE_COLUMNS
from opinio.session import fresh_dir
from tests.compare import canon_rows


def _same(a, b):
    assert canon_rows(a.collect()) == canon_rows(b.collect())


def test_tuning_marks_the_best_strength(spark, data_dir):
    path = fresh_dir(spark, "model")
    rows = models.tune_classifier(spark, data_dir, path).collect()
    train, _ = training.training_split(models.training_rows(spark, data_dir))
    right = {s: sum(r["correct"] for r in rows if r["strength"] == s) for s in models.STRENGTHS}
    best = max(right, key=lambda s: (right[s], -s))
    assert len(rows) == 12 and {r["strength"] for r in rows if r["chosen"]} == {best}
    assert sum(r["support"] for r in rows if r["chosen"]) == train.count()
    assert training.load_model(spark, path).stages[-1].getRegParam() == best
    one_class = train.where("label != 3 or sample_id % 5 = 1").withColumn("fold", F.col("sample_id") % 5)
    with pytest.raises(training.MissingClassError):
        training.cross_validate(one_class, [0.0])
