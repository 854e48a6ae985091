"""Jobs over the comment topic (``comment_messages``): decoding, text features and fixed-model scores.

Every job decodes the topic's records (``functions.messages``) and works
on the valid ones, re-sent records included: the topic is never
deduplicated by ``ID``.  Scores use the fixed linear model of the
``model_terms`` and ``sentiment_classes`` tables.  The ``*_SQL`` constants
state the exact results in plain SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.messages import decode_messages as decode, encode_message
from opinio.functions.scores import share_percent, softmax
from opinio.functions.text import ENGLISH_STOP_WORDS, add_filtered_words
from opinio.jobs.common import LABELS_SQL, table, topic_records
from opinio.operators import features
from opinio.operators.linear import TermModel, score_logistic as score_lr, score_one_vs_rest
from opinio.plans.training import per_class_metrics
from opinio.schema import CLEANED, DISPLAY_ORDER
from opinio.streaming.scoring import score_rows

KEY = ["partition", "offset"]


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded valid records with their tokens and stop-word-filtered tokens."""
    decoded = decode(topic_records(spark, data_dir))
    valid = decoded.where(F.col("reason").isNull()).drop("reason", "payload")
    return add_filtered_words(valid, CLEANED)


def fixed_model(spark: SparkSession, data_dir: str) -> TermModel:
    """The fixed linear model of the data folder (term table and class table)."""
    return TermModel.from_tables(table(spark, data_dir, "model_terms"),
                                 table(spark, data_dir, "sentiment_classes"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded into typed fields, with its reject reason (NULL when valid)."""
    return decode(topic_records(spark, data_dir)).drop("payload")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of each valid record's cleaned text, as the models' first stage splits them."""
    return valid_records(spark, data_dir).select(*KEY, "words")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without English stop words, order and repeats kept."""
    return valid_records(spark, data_dir).select(*KEY, "filtered_words")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each vocabulary term per valid record (sparse raw features)."""
    return features.term_counts(valid_records(spark, data_dir), table(spark, data_dir, "model_terms"), KEY)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts weighted by the vocabulary's inverse document frequency."""
    return features.tfidf(valid_records(spark, data_dir), table(spark, data_dir, "model_terms"), KEY)


def top_terms_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's ten most used words after cleaning and stop-word removal."""
    docs = valid_records(spark, data_dir).where(F.col("Entity").isNotNull())
    return features.top_terms(docs, "Entity", 10)


def distinct_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate vocabulary size of each brand's comments."""
    docs = valid_records(spark, data_dir).where(F.col("Entity").isNotNull())
    return features.distinct_terms(docs, "Entity")


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records serialised back into the topic's message form."""
    decoded = decode(topic_records(spark, data_dir)).where(F.col("reason").isNull())
    message = encode_message(F.col("ID"), F.col("Entity"), F.col("Content"), F.col(f"`{CLEANED}`"),
                             F.col("ID_Comment"), F.col("ID_User"), F.col("Comment_Like"), F.col("Date"))
    return decoded.select(*KEY, message.alias("json"))


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins, probabilities, prediction, label and confidence of the fixed logistic model."""
    scored = score_lr(valid_records(spark, data_dir), spark, fixed_model(spark, data_dir))
    return scored.select(*KEY, "ID", "Entity", "margins", "probabilities", "prediction",
                         "Predicted_Sentiment", "Confidence_Score")


def score_svm_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four one-vs-rest margins, the winning class and the constant confidence of 100."""
    scored = score_one_vs_rest(valid_records(spark, data_dir), spark, fixed_model(spark, data_dir))
    return scored.select(*KEY, "ID", "Entity", "margins", "prediction", "Predicted_Sentiment",
                         "Confidence_Score")


def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax of the one-vs-rest margins, an uncalibrated confidence."""
    scored = score_one_vs_rest(valid_records(spark, data_dir), spark, fixed_model(spark, data_dir))
    return scored.select(*KEY, softmax(F.col("margins")).alias("scores"))


def score_at_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning class's softmax score, as a percentage, for the one-vs-rest model."""
    scored = score_one_vs_rest(valid_records(spark, data_dir), spark, fixed_model(spark, data_dir),
                               confidence="softmax")
    return scored.select(*KEY, "prediction", "Confidence_Score")


def _valid_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decode(topic_records(spark, data_dir))
    return decoded.where(F.col("reason").isNull()).drop("reason", "payload")


def project_scored_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row the logistic job stores for each valid record, scored in batch."""
    return score_rows(spark, _valid_decoded(spark, data_dir), "lr", fixed_model(spark, data_dir))


def project_scored_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact row the one-vs-rest job stores for each valid record, scored in batch."""
    return score_rows(spark, _valid_decoded(spark, data_dir), "svm", fixed_model(spark, data_dir))


def flagship_brand_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand and sentiment, how many topic comments the fixed model gives it and the share."""
    docs = valid_records(spark, data_dir).where(F.col("Entity").isNotNull())
    scored = score_lr(docs, spark, fixed_model(spark, data_dir))
    label = F.col("Predicted_Sentiment")
    wide = scored.groupBy("Entity").agg(*[F.count_if(label == x).alias(x) for x in DISPLAY_ORDER],
                                        F.count(F.lit(1)).alias("total"))
    long = wide.unpivot(["Entity", "total"], list(DISPLAY_ORDER), "label", "n")
    return long.select("Entity", "label", F.col("n").cast("bigint"), F.col("total").cast("bigint"),
                       share_percent(F.col("n"), F.col("total")).alias("share"))


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that pushed each brand's comments most towards each label they got."""
    docs = valid_records(spark, data_dir).where(F.col("Entity").isNotNull())
    scored = score_lr(docs, spark, fixed_model(spark, data_dir))
    return features.driving_terms(scored, table(spark, data_dir, "model_terms"), "Entity", 10)


def topic_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the fixed model labels the records that arrive with their true sentiment."""
    model = fixed_model(spark, data_dir)
    truth = F.array_position(F.array(*map(F.lit, model.labels)), F.get_json_object("payload", "$.Sentiment")) - 1
    known = (decode(topic_records(spark, data_dir)).where(F.col("reason").isNull())
             .withColumn("label", truth.cast("int")).where(F.col("label") >= 0))
    scored = score_lr(add_filtered_words(known, CLEANED), spark, model)
    return per_class_metrics(scored.withColumnRenamed("prediction", "prediction_index"), "lr", list(model.labels)).drop("model")


# ---------------------------------------------------------------- equivalent SQL
_SEP = "[ \\t\\n\\x0b\\x0c\\r]"
_STOPS = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_ID_TEXT = "json_extract_string(v, '$.ID')"

DECODED_SQL = f"""
WITH raw AS (SELECT "partition", "offset", "timestamp", decode(value) AS v FROM comment_messages),
obj AS (SELECT * FROM raw WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END),
dec AS (
  SELECT "partition", "offset", "timestamp",
         TRY_CAST(NULLIF(regexp_extract({_ID_TEXT}, '^{_SEP}*([+-]?[0-9]+){_SEP}*$', 1), '') AS BIGINT) AS ID,
         json_extract_string(v, '$.Entity') AS Entity,
         json_extract_string(v, '$.Content') AS Content,
         json_extract_string(v, '$."Cleaned Content"') AS cc
  FROM obj),
valid AS (SELECT * FROM dec WHERE ID IS NOT NULL AND cc IS NOT NULL),
tok AS (SELECT *, lower(cc) AS low, regexp_replace(lower(cc), '{_SEP}+$', '') AS st FROM valid),
words AS (SELECT *, CASE WHEN low = '' THEN ['']
                         WHEN st = '' THEN []::VARCHAR[]
                         ELSE regexp_split_to_array(st, '{_SEP}') END AS words FROM tok),
filtered AS (SELECT *, list_filter(words, lambda w: NOT list_contains({_STOPS}, lower(w))) AS filtered_words
             FROM words)
"""

_MARGINS_SQL = DECODED_SQL + """,
tokens AS (SELECT "partition", "offset", unnest(filtered_words) AS term FROM filtered),
sums AS (SELECT t."partition", t."offset",
                sum(m.idf * m.weights[1]) AS s0, sum(m.idf * m.weights[2]) AS s1,
                sum(m.idf * m.weights[3]) AS s2, sum(m.idf * m.weights[4]) AS s3
         FROM tokens t JOIN model_terms m ON m.term = t.term GROUP BY ALL),
b AS (SELECT max(intercept) FILTER (WHERE class_index = 0) AS b0,
             max(intercept) FILTER (WHERE class_index = 1) AS b1,
             max(intercept) FILTER (WHERE class_index = 2) AS b2,
             max(intercept) FILTER (WHERE class_index = 3) AS b3 FROM sentiment_classes),
margins AS (SELECT f.*, [b0 + coalesce(s0, 0), b1 + coalesce(s1, 0), b2 + coalesce(s2, 0),
                         b3 + coalesce(s3, 0)] AS margins
            FROM filtered f LEFT JOIN sums USING ("partition", "offset") CROSS JOIN b),
pred AS (SELECT *, CAST(list_position(margins, list_max(margins)) - 1 AS INTEGER) AS prediction FROM margins),
labelled AS (SELECT p.*, k.label AS Predicted_Sentiment
             FROM pred p JOIN sentiment_classes k ON k.class_index = p.prediction)
"""

TOKENIZE_SQL = DECODED_SQL + """
SELECT "partition", "offset", words FROM filtered
"""

REMOVE_STOP_WORDS_SQL = DECODED_SQL + """
SELECT "partition", "offset", filtered_words FROM filtered
"""

TERM_COUNTS_SQL = DECODED_SQL + """,
tokens AS (SELECT "partition", "offset", unnest(filtered_words) AS term FROM filtered)
SELECT t."partition", t."offset", t.term, CAST(count(*) AS BIGINT) AS count
FROM tokens t WHERE t.term IN (SELECT term FROM model_terms) GROUP BY ALL
"""

TFIDF_SQL = DECODED_SQL + """,
tokens AS (SELECT "partition", "offset", unnest(filtered_words) AS term FROM filtered),
c AS (SELECT "partition", "offset", term, count(*) AS tf FROM tokens GROUP BY ALL)
SELECT c."partition", c."offset", c.term, CAST(c.tf AS BIGINT) AS tf, c.tf * m.idf AS tfidf
FROM c JOIN model_terms m ON m.term = c.term
"""

TOP_TERMS_PER_BRAND_SQL = DECODED_SQL + """,
tokens AS (SELECT Entity, unnest(filtered_words) AS term FROM filtered WHERE Entity IS NOT NULL),
c AS (SELECT Entity, term, count(*) AS count FROM tokens WHERE term <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY Entity ORDER BY count DESC, term ASC) AS rank FROM c)
SELECT Entity, CAST(rank AS INTEGER) AS rank, term, CAST(count AS BIGINT) AS count FROM r WHERE rank <= 10
"""

SCORE_SVM_OVR_SQL = _MARGINS_SQL + """
SELECT "partition", "offset", ID, Entity, margins, prediction, Predicted_Sentiment,
       CAST(100.0 AS DOUBLE) AS Confidence_Score
FROM labelled
"""

FLAGSHIP_BRAND_SENTIMENT_SQL = _MARGINS_SQL + f""",
ents AS (SELECT Entity, count(*) AS total FROM labelled WHERE Entity IS NOT NULL GROUP BY Entity),
labels(label) AS (VALUES {LABELS_SQL}),
n AS (SELECT e.Entity, l.label, e.total, count(x.Entity) AS n
      FROM ents e CROSS JOIN labels l
      LEFT JOIN labelled x ON x.Entity = e.Entity AND x.Predicted_Sentiment = l.label
      GROUP BY ALL)
SELECT Entity, label, CAST(n AS BIGINT) AS n, CAST(total AS BIGINT) AS total,
       floor((20000 * n + total) / (2 * total)) / 100.0 AS share
FROM n
"""

PROJECT_SCORED_COMPACT_SQL = _MARGINS_SQL + """
SELECT ID, Entity, Content, Predicted_Sentiment, CAST(100.0 AS DOUBLE) AS Confidence_Score,
       "timestamp" AS source_timestamp, "partition" AS source_partition, "offset" AS source_offset
FROM labelled
"""

SENTIMENT_DRIVERS_SQL = _MARGINS_SQL + """,
said AS (SELECT Entity, prediction, Predicted_Sentiment AS label, unnest(filtered_words) AS term
          FROM labelled WHERE Entity IS NOT NULL),
n AS (SELECT Entity, prediction, label, term, count(*) AS occurrences FROM said WHERE term <> '' GROUP BY ALL),
c AS (SELECT n.*, n.occurrences * m.idf * m.weights[n.prediction + 1] AS contribution
      FROM n JOIN model_terms m ON m.term = n.term),
r AS (SELECT *, row_number() OVER (PARTITION BY Entity, label ORDER BY contribution DESC, term ASC) AS rank
      FROM c WHERE contribution > 0)
SELECT Entity, label, CAST(rank AS INTEGER) AS rank, term, CAST(occurrences AS BIGINT) AS occurrences, contribution
FROM r WHERE rank <= 10
"""

TOPIC_ACCURACY_SQL = _MARGINS_SQL + """,
truth AS (SELECT "partition", "offset", json_extract_string(v, '$.Sentiment') AS truth FROM obj),
used AS (SELECT truth, Predicted_Sentiment AS predicted FROM labelled JOIN truth USING ("partition", "offset")
         WHERE truth IN (SELECT label FROM sentiment_classes)),
n AS (SELECT k.label, (SELECT count(*) FROM used WHERE truth = k.label) AS support,
             (SELECT count(*) FROM used WHERE predicted = k.label) AS predicted,
             (SELECT count(*) FROM used WHERE truth = k.label AND predicted = k.label) AS correct
      FROM sentiment_classes k
      UNION ALL SELECT 'all', count(*), count(*), count(*) FILTER (WHERE truth = predicted) FROM used)
SELECT label, support, predicted, correct, correct / nullif(predicted, 0) AS "precision", correct / nullif(support, 0) AS recall
FROM n
"""
