"""Honest confidence: a logistic model together with a correction of its percentages.

An isotonic regression learns from labelled comments that the model has not
seen how often each confidence level is right.  The correction never falls
as the raw confidence rises, so it changes no ranking.  It is saved with the model,
and scoring jobs that load both store the corrected percentages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.plans.training import apply_model
from opinio.sources.versions import Versions

# Rows that are averaged before the regression, so that single comments don't make steps of their own.
ROWS_PER_LEVEL = 40


@dataclass(frozen=True)
class CalibratedModel:
    """A fitted logistic pipeline and the correction of its confidence."""

    pipeline: PipelineModel
    correction: IsotonicRegressionModel

    def apply(self, df: DataFrame) -> DataFrame:
        """``apply_model`` with the corrected ``Confidence_Score``; ``raw`` is the model's own percentage."""
        scored = apply_model(self.pipeline, df).withColumnRenamed("Confidence_Score", "raw")
        corrected = self.correction.transform(scored)
        return corrected.withColumn("Confidence_Score", F.least(F.greatest("_corrected", F.lit(0.0)), F.lit(100.0))).drop("_corrected")

    def save(self, path: str) -> None:
        """Save both parts as the newest version at ``path``."""
        def write(folder: str) -> None:
            self.pipeline.write().save(f"{folder}/pipeline")
            self.correction.write().save(f"{folder}/correction")

        Versions(SparkSession.active(), path).publish(write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CalibratedModel:
        """The newest version at ``path``."""
        folder = Versions(spark, path).current().path
        return cls(PipelineModel.read().session(spark).load(f"{folder}/pipeline"),
                   IsotonicRegressionModel.read().session(spark).load(f"{folder}/correction"))


def calibrate(model: PipelineModel, labelled: DataFrame) -> CalibratedModel:
    """Learn the correction from ``labelled`` rows (cleaned text and ``label``) that the model was not fitted to.

    Levels of about ``ROWS_PER_LEVEL`` rows are averaged first.  Without rows
    the correction leaves the confidence as it is.
    """
    scored = apply_model(model, labelled).select(
        F.col("Confidence_Score").alias("raw"), F.when(F.col("prediction_index") == F.col("label"), 100.0).otherwise(0.0).alias("right"))
    rows = scored.count()
    levels = max(1, min(1000, rows // ROWS_PER_LEVEL))
    cuts = scored.approxQuantile("raw", [i / levels for i in range(1, levels)], 1 / (4 * levels)) if levels > 1 else []
    level = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("raw"))) if cuts else F.lit(0)
    means = scored.groupBy(level.alias("level")).agg(F.avg("raw").alias("raw"), F.avg("right").alias("right"),
                                                     F.count("*").cast("double").alias("rows")).drop("level")
    if not rows:
        means = labelled.sparkSession.createDataFrame([(0.0, 0.0, 1.0), (100.0, 100.0, 1.0)], "raw double, right double, rows double")
    fitted = IsotonicRegression(featuresCol="raw", labelCol="right", weightCol="rows", predictionCol="_corrected").fit(means)
    return CalibratedModel(model, fitted)


def calibration_error(scored: DataFrame, score: str) -> float:
    """How far the percentages are from the share of right predictions, summed over ten levels of ``score``."""
    right = F.when(F.col("prediction") == F.col("label"), 100.0).otherwise(0.0)
    levels = scored.groupBy(F.least(F.floor(F.col(score) / 10), F.lit(9)).alias("level")).agg(F.abs(F.sum(right) - F.sum(score)).alias("e"))
    return levels.agg(F.sum("e")).first()[0] or 0.0
