"""Jobs that train, evaluate, save and export the text classifiers.

Training rows come from ``training_comments``: label 0 Neutral,
1 Positive, 2 Negative, 3 Irrelevant (exact match), rows without label or
text are unusable, and ``sample_id % 5 = 0`` is held out.  A fitted model
is kept for the lifetime of the session, so jobs that need the same model
from the same rows fit it once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.messages import decode_messages as decode
from opinio.functions.text import ENGLISH_STOP_WORDS, add_filtered_words, clean_text
from opinio.jobs.common import table, topic_records
from opinio.operators import features
from opinio.plans import training
from opinio.plans.calibration import calibrate
from opinio.schema import CLEANED
from opinio.session import fresh_dir

_FITTED: dict[tuple, PipelineModel] = {}


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training comments."""
    return table(spark, data_dir, "training_comments")


def fitted_model(spark: SparkSession, data_dir: str, kind: str) -> PipelineModel:
    """The ``lr`` or ``svm`` pipeline fitted on the usable non-holdout rows (once per session and content)."""
    rows = training_rows(spark, data_dir)
    content = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, *content, kind)
    if key not in _FITTED:
        train, _ = training.training_split(rows)
        _FITTED[key] = training.fit_text_model(train, kind)
    return _FITTED[key]


def holdout_predictions(spark: SparkSession, data_dir: str, kind: str,
                        model: PipelineModel | None = None) -> DataFrame:
    """The usable holdout rows scored by the fitted ``lr`` or ``svm`` model."""
    _, holdout = training.training_split(training_rows(spark, data_dir))
    model = model or fitted_model(spark, data_dir, kind)
    return training.apply_model(model, holdout, kind)


def training_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class index, usability and holdout flag of each training row; fails if a class is missing."""
    indexed = training.label_index(training_rows(spark, data_dir))
    training.check_classes(indexed)
    return indexed.select("sample_id", "label", "usable", "holdout")


TRAINING_LABEL_INDEX_SQL = """
SELECT sample_id,
       CAST(CASE Sentiment WHEN 'Neutral' THEN 0 WHEN 'Positive' THEN 1 WHEN 'Negative' THEN 2
                           WHEN 'Irrelevant' THEN 3 END AS INTEGER) AS label,
       coalesce(Sentiment IN ('Neutral', 'Positive', 'Negative', 'Irrelevant'), false)
         AND Content IS NOT NULL AS usable,
       sample_id % 5 = 0 AS holdout
FROM training_comments
"""


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered tokens of the cleaned training texts that form the vocabulary corpus."""
    rows = training_rows(spark, data_dir).where(
        F.col("Content").isNotNull() & F.col("Sentiment").isNotNull()
        & (F.col("sample_id") % training.HOLDOUT_MODULUS != 0))
    cleaned = rows.select(clean_text(F.col("Content")).alias(CLEANED))
    return add_filtered_words(cleaned, CLEANED)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent terms of the training corpus with a deterministic tie order."""
    return features.fit_vocabulary(corpus(spark, data_dir))


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and idf of every vocabulary term."""
    docs = corpus(spark, data_dir)
    return features.fit_idf(docs, features.fit_vocabulary(docs))


_SEP = "[ \\t\\n\\x0b\\x0c\\r]"
_STOPS = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_CLEAN = ("lower(regexp_replace(Content, '[^A-Za-z\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}"
          "\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]', '', 'g'))")
CORPUS_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS doc, {_CLEAN} AS low FROM training_comments
              WHERE Content IS NOT NULL AND Sentiment IS NOT NULL AND sample_id % 5 <> 0),
st AS (SELECT doc, low, regexp_replace(low, '{_SEP}+$', '') AS st FROM docs),
words AS (SELECT doc, CASE WHEN low = '' THEN [''] WHEN st = '' THEN []::VARCHAR[]
                           ELSE regexp_split_to_array(st, '{_SEP}') END AS words FROM st),
filtered AS (SELECT doc, list_filter(words, lambda w: NOT list_contains({_STOPS}, lower(w))) AS fw
             FROM words),
tokens AS (SELECT doc, unnest(fw) AS term FROM filtered),
freq AS (SELECT term, count(*) AS count, count(DISTINCT doc) AS doc_freq FROM tokens GROUP BY term)
"""

FIT_VOCABULARY_SQL = CORPUS_SQL + """
SELECT term, CAST(count AS BIGINT) AS count, CAST(doc_freq AS BIGINT) AS doc_freq, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY count DESC, term ASC) AS INTEGER) AS rank FROM freq)
WHERE rank <= 262144
"""


def _prediction_rows(predictions: DataFrame) -> DataFrame:
    return predictions.select("sample_id", "label", F.col("prediction_index").alias("prediction"),
                              "Predicted_Sentiment", "Confidence_Score")


def train_logistic_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the logistic text model and save it to ``path``, for scoring jobs; its predictions on the holdout rows."""
    model = fitted_model(spark, data_dir, "lr")
    training.save_model(model, path or fresh_dir(spark, "model-lr"))
    return _prediction_rows(holdout_predictions(spark, data_dir, "lr", model))


def train_svm_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the one-vs-rest SVM text model and save it to ``path``; its predictions on the holdout rows."""
    model = fitted_model(spark, data_dir, "svm")
    training.save_model(model, path or fresh_dir(spark, "model-svm"))
    return _prediction_rows(holdout_predictions(spark, data_dir, "svm", model))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class support, precision and recall, and accuracy, of both models on the holdout rows."""
    lr = training.per_class_metrics(holdout_predictions(spark, data_dir, "lr"), "lr")
    svm = training.per_class_metrics(holdout_predictions(spark, data_dir, "svm"), "svm")
    return lr.unionByName(svm)


STRENGTHS = [0.0, 0.01, 0.1]


def tune_classifier(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Choose the L2 strength of the logistic model by cross-validation and save the chosen model to ``path``.

    Accuracy of each strength and fold, with the chosen strength marked.
    """
    train, _ = training.training_split(training_rows(spark, data_dir))
    rows = train.withColumn("fold", (F.col("sample_id") % training.HOLDOUT_MODULUS).cast("int"))
    found = {(s, f): (n, right) for s, f, n, right in training.cross_validate(rows, STRENGTHS)}
    best = max(STRENGTHS, key=lambda s: (sum(right for (x, _), (_, right) in found.items() if x == s), -s))
    training.save_model(training.fit_text_model(train, "lr", strength=best), path or fresh_dir(spark, "model-tuned"))
    out = []
    for strength in STRENGTHS:
        for fold in range(1, training.HOLDOUT_MODULUS):
            n, right = found.get((strength, fold), (0, 0))
            out.append((strength, fold, n, right, right / n if n else None, strength == best))
    return spark.createDataFrame(out, "strength double, fold int, support bigint, correct bigint, accuracy double, "
                                      "chosen boolean")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout predictions of the fitted model and of the same model saved and loaded again."""
    model = fitted_model(spark, data_dir, "lr")
    path = fresh_dir(spark, "model-roundtrip")
    model.write().save(path)
    loaded = PipelineModel.read().session(spark.newSession()).load(path)
    _, holdout = training.training_split(training_rows(spark, data_dir))
    first = training.apply_model(model, holdout, "lr").select(
        "sample_id", CLEANED, "label", F.col("prediction_index").alias("prediction_saved"),
        F.col("Confidence_Score").alias("confidence_saved"))
    both = training.apply_model(loaded, first, "lr")
    return both.select("sample_id", "prediction_saved",
                       F.col("prediction_index").alias("prediction_loaded"), "confidence_saved",
                       F.col("Confidence_Score").alias("confidence_loaded"))


def model_to_term_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted logistic model as a term table of idf and per-class weights plus intercepts."""
    return training.model_to_term_table(spark, fitted_model(spark, data_dir, "lr"))


def fit_and_score_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model on the labelled comments and score every valid topic record."""
    model = fitted_model(spark, data_dir, "lr")
    decoded = decode(topic_records(spark, data_dir))
    valid = decoded.where(F.col("reason").isNull()).select("partition", "offset", CLEANED)
    scored = training.apply_model(model, valid, "lr")
    return scored.select("partition", "offset", F.col("prediction_index").alias("prediction"),
                         "Predicted_Sentiment", "Confidence_Score")


def calibrate_confidence(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit a model on three fifths of the labelled comments and its correction on another; scores of the last fifth.

    Both are saved to ``path`` for scoring jobs.
    """
    indexed = training.label_index(training_rows(spark, data_dir)).where("usable")
    rows = indexed.withColumn("fold", F.col("sample_id") % training.HOLDOUT_MODULUS).withColumn(
        CLEANED, clean_text(F.col("Content")))
    fitted_on = rows.where("fold >= 2")
    training.check_classes(fitted_on)
    model = calibrate(training.fit_text_model(fitted_on), rows.where("fold = 1"))
    model.save(path or fresh_dir(spark, "model-calibrated"))
    scored = model.apply(rows.where("fold = 0").select("sample_id", "label", CLEANED))
    return scored.select("sample_id", "label", F.col("prediction_index").alias("prediction"), "raw", "Confidence_Score")


def term_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words differ most in frequency between the training comments and those of the topic."""
    topic = add_filtered_words(decode(topic_records(spark, data_dir)).where(F.col("reason").isNull()), CLEANED)
    return features.term_divergence(corpus(spark, data_dir), topic, ("train_count", "topic_count"))


TERM_DRIFT_SQL = CORPUS_SQL + f""",
raw AS (SELECT decode(value) AS v FROM comment_messages),
obj AS (SELECT v FROM raw WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END),
cleaned AS (SELECT lower(json_extract_string(v, '$."Cleaned Content"')) AS low FROM obj
            WHERE TRY_CAST(NULLIF(regexp_extract(json_extract_string(v, '$.ID'), '^{_SEP}*([+-]?[0-9]+){_SEP}*$', 1), '') AS BIGINT)
                  IS NOT NULL AND json_extract_string(v, '$."Cleaned Content"') IS NOT NULL),
trimmed AS (SELECT low, regexp_replace(low, '{_SEP}+$', '') AS st FROM cleaned),
seen AS (SELECT unnest(CASE WHEN low = '' THEN [''] WHEN st = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(st, '{_SEP}') END) AS term
         FROM trimmed),
here AS (SELECT term, count(*) AS count FROM seen WHERE NOT list_contains({_STOPS}, term) GROUP BY term),
both_sides AS (SELECT coalesce(f.term, h.term) AS term, coalesce(f.count, 0) AS train_count, coalesce(h.count, 0) AS topic_count
               FROM freq f FULL JOIN here h ON f.term = h.term),
shares AS (SELECT *, train_count / NULLIF(sum(train_count) OVER (), 0) AS p, topic_count / NULLIF(sum(topic_count) OVER (), 0) AS q
           FROM both_sides),
parts AS (SELECT term, CAST(train_count AS BIGINT) AS train_count, CAST(topic_count AS BIGINT) AS topic_count,
                 (CASE WHEN p = 0 THEN 0 ELSE p * log2(p / ((p + q) / 2)) END
                  + CASE WHEN q = 0 THEN 0 ELSE q * log2(q / ((p + q) / 2)) END) / 2 AS divergence FROM shares)
SELECT *, row_number() OVER (ORDER BY divergence DESC NULLS LAST, term) AS rank FROM parts
"""
