"""Training, evaluating, saving and exporting the two text classifiers.

Both models share the feature stages of the deployed pipelines:
``Tokenizer`` -> ``StopWordsRemover`` -> ``CountVectorizerModel`` ->
``IDF`` on the cleaned text, followed by multinomial logistic regression
or four one-vs-rest linear SVMs.  The vocabulary is chosen with a
deterministic tie order (``operators.features.fit_vocabulary``) and handed
to MLlib with ``CountVectorizerModel.from_vocabulary``.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.functions.scores import label_of, top_percent
from opinio.functions.text import add_filtered_words, clean_text, stop_words_stage, tokenizer_stage
from opinio.operators.features import fit_vocabulary
from opinio.schema import CLEANED, LABELS_BY_INDEX, MAX_ITER, TOLERANCE, VOCAB_SIZE
from opinio.sources.versions import Versions

HOLDOUT_MODULUS = 5


class MissingClassError(ValueError):
    """A class has no usable training row; the models always have four classes."""


def label_index(training: DataFrame, labels: list[str] = LABELS_BY_INDEX) -> DataFrame:
    """Add ``label`` (class index, exact match), ``usable`` and ``holdout``."""
    mapping = F.create_map(*[x for i, name in enumerate(labels) for x in (F.lit(name), F.lit(i))])
    label = F.when(F.col("Sentiment").isNotNull(), mapping[F.col("Sentiment")]).cast("int")
    return (training.withColumn("label", label)
            .withColumn("usable", F.col("label").isNotNull() & F.col("Content").isNotNull())
            .withColumn("holdout", (F.col("sample_id") % HOLDOUT_MODULUS) == 0))


def check_classes(indexed: DataFrame, num_classes: int = len(LABELS_BY_INDEX)) -> dict[int, int]:
    """Count usable training rows per class and fail when a class has none."""
    rows = (indexed.where(F.col("usable") & ~F.col("holdout")).groupBy("label").count().collect())
    counts = {r["label"]: r["count"] for r in rows}
    missing = [k for k in range(num_classes) if counts.get(k, 0) == 0]
    if missing:
        names = [LABELS_BY_INDEX[k] if k < len(LABELS_BY_INDEX) else str(k) for k in missing]
        raise MissingClassError(f"no usable training row for class(es) {names}")
    return counts


def training_split(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, holdout) rows with the cleaned text; fails when a class is missing."""
    indexed = label_index(training)
    check_classes(indexed)
    usable = indexed.where("usable").withColumn(CLEANED, clean_text(F.col("Content")))
    return usable.where(~F.col("holdout")), usable.where(F.col("holdout"))


def feature_stages(train: DataFrame, vocab_size: int = VOCAB_SIZE) -> list:
    """The four feature stages, with the vocabulary fitted on ``train``."""
    docs = add_filtered_words(train.select(CLEANED), CLEANED)
    vocab_df = fit_vocabulary(docs, vocab_size=vocab_size).select("term", "rank")
    vocabulary = [r["term"] for r in vocab_df.orderBy("rank").collect()]
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="filtered_words",
                                                   outputCol="raw_features")
    return [tokenizer_stage(CLEANED, "words"), stop_words_stage("words", "filtered_words"),
            counter, IDF(inputCol="raw_features", outputCol="features", minDocFreq=0)]


def logistic_classifier(max_iter: int = MAX_ITER, tol: float = TOLERANCE, strength: float = 0.0) -> LogisticRegression:
    """Multinomial logistic regression with an L2 penalty; without one by default, as in the deployed model."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, tol=tol,
                              regParam=strength, elasticNetParam=0.0, fitIntercept=True,
                              standardization=True, family="multinomial")


def svm_classifier(max_iter: int = MAX_ITER, tol: float = TOLERANCE, parallelism: int = 4) -> OneVsRest:
    """Four one-vs-rest hinge-loss models, trained side by side."""
    svc = LinearSVC(featuresCol="features", labelCol="label", maxIter=max_iter, tol=tol,
                    regParam=0.0, fitIntercept=True, standardization=True, threshold=0.0)
    return OneVsRest(classifier=svc, featuresCol="features", labelCol="label",
                     predictionCol="svm_prediction", parallelism=parallelism)


def fit_text_model(train: DataFrame, kind: str = "lr", vocab_size: int = VOCAB_SIZE,
                   max_iter: int = MAX_ITER, tol: float = TOLERANCE, strength: float = 0.0) -> PipelineModel:
    """Fit the whole pipeline: features plus the ``lr`` (L2 ``strength``) or ``svm`` classifier."""
    classifier = logistic_classifier(max_iter, tol, strength) if kind == "lr" else svm_classifier(max_iter, tol)
    train = train.select(CLEANED, "label").persist()
    try:
        return Pipeline(stages=[*feature_stages(train, vocab_size), classifier]).fit(train)
    finally:
        train.unpersist()


def cross_validate(rows: DataFrame, strengths: Sequence[float], fold: str = "fold",
                   parallelism: int = 4) -> list[tuple[float, int, int, int]]:
    """(strength, fold, rows, rightly predicted rows) of logistic models, each fitted without its fold.

    ``rows`` has the cleaned text, ``label`` and the fold's number.  Features are fitted
    once for each fold, and the models of all strengths use them.  A fold that
    leaves a class without rows to fit on is an error before anything is fitted.
    """
    counts = {(r[fold], r["label"]): r["count"] for r in rows.groupBy(fold, "label").count().collect()}
    folds = sorted({f for f, _ in counts})
    for left_out in folds:
        if {k for f, k in counts if f != left_out} != set(range(len(LABELS_BY_INDEX))):
            raise MissingClassError(f"a class has no row to fit on without fold {left_out}")
    found = []
    for left_out in folds:
        inside = F.col(fold) != left_out
        train = rows.where(inside).select(CLEANED, "label").persist()
        features = Pipeline(stages=feature_stages(train)).fit(train)
        fitted_on = features.transform(train).select("features", "label").persist()
        held_out = features.transform(rows.where(~inside)).select("features", "label").persist()

        def correct(strength: float) -> int:
            model = logistic_classifier(strength=strength).fit(fitted_on)
            return model.transform(held_out).where(F.col("prediction") == F.col("label")).count()

        try:
            size = held_out.count()
            with ThreadPool(parallelism) as pool:
                right = pool.map(inheritable_thread_target(rows.sparkSession)(correct), strengths)
            found += [(s, left_out, size, n) for s, n in zip(strengths, right)]
        finally:
            for df in (train, fitted_on, held_out):
                df.unpersist()
    return found


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model as the newest version at ``path``; earlier versions stay for the jobs that use them."""
    Versions(SparkSession.active(), path.rstrip("/")).publish(lambda folder: model.write().save(folder))


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """The newest version at ``path``, or the model that is saved right there."""
    current = Versions(spark, path.rstrip("/")).current()
    return PipelineModel.read().session(spark).load(current.path if current else path)


def prediction_column(kind: str) -> str:
    """Name of the predicted-class column of an ``lr`` or ``svm`` pipeline."""
    return "prediction" if kind == "lr" else "svm_prediction"


def apply_model(model: PipelineModel, df: DataFrame, kind: str = "lr",
                labels: list[str] = LABELS_BY_INDEX) -> DataFrame:
    """Score rows carrying the cleaned text; adds prediction, label and confidence.

    Logistic confidence is 100 times the top probability; the SVM's is 100.
    """
    scored = model.transform(df)
    pred = F.col(prediction_column(kind)).cast("int")
    if kind == "lr":
        confidence = top_percent(vector_to_array(F.col("probability")))
    else:
        confidence = F.lit(100.0)
    return (scored.withColumn("prediction_index", pred)
            .withColumn("Predicted_Sentiment", label_of(F.col("prediction_index"), labels))
            .withColumn("Confidence_Score", confidence))


def per_class_metrics(predictions: DataFrame, model_name: str,
                      labels: list[str] = LABELS_BY_INDEX) -> DataFrame:
    """Support, predicted, correct, precision and recall per label, plus 'all'."""
    rows = []
    for i, name in enumerate(labels):
        rows.append(F.struct(F.lit(name).alias("label"),
                             F.count_if(F.col("label") == i).alias("support"),
                             F.count_if(F.col("prediction_index") == i).alias("predicted"),
                             F.count_if((F.col("label") == i) & (F.col("prediction_index") == i)).alias("correct")))
    rows.append(F.struct(F.lit("all").alias("label"), F.count(F.lit(1)).alias("support"),
                         F.count(F.lit(1)).alias("predicted"),
                         F.count_if(F.col("label") == F.col("prediction_index")).alias("correct")))
    wide = predictions.agg(F.array(*rows).alias("m"))
    long = wide.select(F.inline("m"))
    return long.select(F.lit(model_name).alias("model"), "label",
                       F.col("support").cast("bigint"), F.col("predicted").cast("bigint"),
                       F.col("correct").cast("bigint"),
                       F.try_divide(F.col("correct"), F.col("predicted")).cast("double").alias("precision"),
                       F.try_divide(F.col("correct"), F.col("support")).cast("double").alias("recall"))


def model_to_term_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """A fitted logistic pipeline as (term, idf, weights[k]) plus an intercept row.

    The weights apply to the unscaled TF-IDF features (MLlib reports its
    coefficients in the original feature space).  The extra row has a NULL
    term and NULL idf and holds the intercepts.  The table is as large as
    the vocabulary, which the cap bounds.
    """
    counter = next(s for s in model.stages if isinstance(s, CountVectorizerModel))
    idf_model = next(s for s in model.stages if s.__class__.__name__ == "IDFModel")
    lr_model = model.stages[-1]
    coef = lr_model.coefficientMatrix.toArray()          # (classes, terms)
    idf = idf_model.idf.toArray()
    vocab = counter.vocabulary
    rows = [(vocab[j], float(idf[j]), [float(x) for x in coef[:, j]]) for j in range(len(vocab))]
    rows.append((None, None, [float(x) for x in np.asarray(lr_model.interceptVector.toArray())]))
    schema = T.StructType([T.StructField("term", T.StringType(), True),
                           T.StructField("idf", T.DoubleType(), True),
                           T.StructField("weights", T.ArrayType(T.DoubleType()), True)])
    return spark.createDataFrame(rows, schema)
