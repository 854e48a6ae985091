"""Linear text models held as a term table, and scoring with them.

A linear model over TF-IDF features is fully described by one row per
vocabulary term -- ``(term, idf, weights[k])`` -- plus one intercept per
class: ``margin[k] = intercept[k] + sum over tokens of idf * weights[k]``.
Both the fixed model of the dashboard and any trained logistic model
(see ``plans.training.model_to_term_table``) take this form.

Scoring is a narrow projection.  The term table is bounded by the
vocabulary cap, checked before it is broadcast once per executor; each
task then looks up its tokens in Arrow batches and sums the weights with
numpy.  There is no shuffle, so the same expression scores a batch table
or a stream and scales with the number of comments alone.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.functions.scores import argmax, label_of, softmax, top_percent
from opinio.schema import LABELS_BY_INDEX, VOCAB_SIZE
from opinio.session import work_root


@dataclass(frozen=True, eq=False)
class TermModel:
    """A linear model as terms, idf-scaled weights and intercepts."""

    terms: tuple[str, ...]
    weights: np.ndarray          # (terms, classes), already multiplied by idf
    intercepts: np.ndarray       # (classes,)
    labels: tuple[str, ...] = tuple(LABELS_BY_INDEX)
    # (term, weights) rows of a model that is too large to collect; ``terms`` is empty then.
    large: DataFrame | None = None
    # The scoring UDF per Spark application: the model is broadcast once,
    # not once per query or micro-batch.
    _udfs: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def num_classes(self) -> int:
        """Number of classes, one margin each."""
        return len(self.intercepts)

    @classmethod
    def from_tables(cls, model_terms: DataFrame, classes: DataFrame,
                    max_terms: int = VOCAB_SIZE) -> "TermModel":
        """Load ``model_terms(term, idf, weights)`` and ``sentiment_classes``.

        At most ``max_terms + 1`` rows ever leave the cluster.  A larger
        table stays there, and scoring joins it.
        """
        rows = (model_terms.where(F.col("term").isNotNull()).select("term", "idf", "weights")
                .limit(max_terms + 1).collect())
        large = None
        if len(rows) > max_terms:
            rows = []
            large = model_terms.where(F.col("term").isNotNull()).select("term", F.transform(
                "weights", lambda w: w * F.col("idf")).alias("weights"))
        class_rows = classes.select("class_index", "label", "intercept").orderBy("class_index").collect()
        if [r["class_index"] for r in class_rows] != list(range(len(class_rows))):
            raise ValueError("class indexes must be 0..k-1")
        k = len(class_rows)
        weights = np.zeros((len(rows), k))
        for i, r in enumerate(rows):
            if len(r["weights"]) != k:
                raise ValueError(f"term {r['term']!r} has {len(r['weights'])} weights, expected {k}")
            weights[i] = np.asarray(r["weights"], dtype=float) * float(r["idf"])
        return cls(terms=tuple(r["term"] for r in rows), weights=weights,
                   intercepts=np.array([float(r["intercept"]) for r in class_rows]),
                   labels=tuple(r["label"] for r in class_rows), large=large)

    def table(self, spark: SparkSession) -> DataFrame:
        """The model as a (term, weights) table with idf folded into the weights."""
        if self.large is not None:
            return self.large
        rows = [(t, [float(x) for x in w]) for t, w in zip(self.terms, self.weights)]
        return spark.createDataFrame(rows, "term string, weights array<double>")

    def margins_column(self, spark: SparkSession, tokens: Column) -> Column:
        """Class margins of each row's token array (NULL tokens give NULL)."""
        app = spark.sparkContext.applicationId
        if app not in self._udfs:
            self._udfs[app] = _margins_udf(spark, self)
        return self._udfs[app](tokens)


# Models kept in Arrow/numpy form by each Python worker, most recent last.
_WORKER_CACHE: dict[str, tuple] = {}
_WORKER_CACHE_SIZE = 4


def _lookup_tables(key: str, bc) -> tuple:
    """Per-process cache of the broadcast model in Arrow/numpy form (a few models at most)."""
    cached = _WORKER_CACHE.pop(key, None)
    if cached is None:
        terms, weights, intercepts = bc.value
        padded = np.vstack([weights, np.zeros((1, weights.shape[1]))])
        cached = (pa.array(terms, type=pa.string()), padded, intercepts)
        while len(_WORKER_CACHE) >= _WORKER_CACHE_SIZE:
            _WORKER_CACHE.pop(next(iter(_WORKER_CACHE)))
    _WORKER_CACHE[key] = cached
    return cached


def _margins_udf(spark: SparkSession, model: TermModel):
    bc = spark.sparkContext.broadcast((list(model.terms), model.weights, model.intercepts))
    key = uuid.uuid4().hex

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def margins(tokens: pa.Array) -> pa.Array:
        """Intercepts plus the summed weights of each row's known tokens, for one Arrow batch."""
        terms, padded, intercepts = _lookup_tables(key, bc)
        if isinstance(tokens, pa.ChunkedArray):
            tokens = tokens.combine_chunks()
        n, k = len(tokens), len(intercepts)
        flat = pc.list_flatten(tokens)
        rows = pc.list_parent_indices(tokens).to_numpy(zero_copy_only=False)
        ids = pc.index_in(flat, value_set=terms).fill_null(len(padded) - 1)
        contrib = padded[ids.to_numpy(zero_copy_only=False)]
        out = np.empty((n, k))
        for c in range(k):
            out[:, c] = intercepts[c] + np.bincount(rows, weights=contrib[:, c], minlength=n)
        offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
        mask = tokens.is_null()
        return pa.ListArray.from_arrays(offsets, pa.array(out.ravel()), mask=mask)

    return margins


def softmax_columns(df: DataFrame, margins_col: str, out_col: str) -> DataFrame:
    """Add the softmax of an array column, each exponential computed once per row.

    Staged projections keep the optimizer from inlining the exponentials
    into the normalising lambda, where they would be recomputed per element.
    """
    top = F.array_max(F.col(margins_col))
    staged = (df.withColumn("_top", top)
              .withColumn("_exps", F.transform(F.col(margins_col), lambda x: F.exp(x - F.col("_top"))))
              .withColumn("_total", F.aggregate(F.col("_exps"), F.lit(0.0).cast("double"), lambda a, x: a + x)))
    return (staged.withColumn(out_col, F.transform(F.col("_exps"), lambda x: x / F.col("_total")))
            .drop("_top", "_exps", "_total"))


def _with_margins(df: DataFrame, spark: SparkSession, model: TermModel, tokens_col: str,
                  key: list[str] | None) -> DataFrame:
    if key:
        return margins_by_join(df, spark, model, key, tokens_col)
    if model.large is not None:
        work_root(spark)
        numbered = df.withColumn("_record", F.monotonically_increasing_id()).checkpoint()
        return margins_by_join(numbered, spark, model, ["_record"], tokens_col).drop("_record")
    return df.withColumn("margins", model.margins_column(spark, F.col(tokens_col)))


def score_logistic(df: DataFrame, spark: SparkSession, model: TermModel,
                   tokens_col: str = "filtered_words", key: list[str] | None = None) -> DataFrame:
    """Add margins, softmax probabilities, prediction, label and confidence.

    With ``key`` (columns that identify a record) the margins come from
    JVM operators (``margins_by_join``) instead of the Arrow UDF.
    """
    scored = softmax_columns(_with_margins(df, spark, model, tokens_col, key), "margins", "probabilities")
    return (scored
            .withColumn("prediction", argmax(F.col("margins")))
            .withColumn("Predicted_Sentiment", label_of(F.col("prediction"), list(model.labels)))
            .withColumn("Confidence_Score", top_percent(F.col("probabilities"))))


def score_one_vs_rest(df: DataFrame, spark: SparkSession, model: TermModel,
                      tokens_col: str = "filtered_words",
                      confidence: str = "constant", key: list[str] | None = None) -> DataFrame:
    """Add the one-vs-rest margins, the winning class, its label and a confidence.

    ``confidence='constant'`` stores 100 for every row, as the deployed job
    does; ``'softmax'`` stores 100 times the softmax score of the winning
    class, an uncalibrated alternative.  ``key`` selects the JVM-only
    margins, as in ``score_logistic``.
    """
    scored = (_with_margins(df, spark, model, tokens_col, key)
              .withColumn("prediction", argmax(F.col("margins")))
              .withColumn("Predicted_Sentiment", label_of(F.col("prediction"), list(model.labels))))
    if confidence == "constant":
        return scored.withColumn("Confidence_Score", F.lit(100.0))
    if confidence == "softmax":
        return scored.withColumn("Confidence_Score",
                                 F.get(softmax(F.col("margins")), F.col("prediction")) * 100.0)
    raise ValueError(f"unknown confidence option {confidence!r}")


def margins_by_join(df: DataFrame, spark: SparkSession, model: TermModel, key: list[str],
                    tokens_col: str = "filtered_words") -> DataFrame:
    """Add ``margins`` computed with JVM operators only: explode, join, group, join back.

    Each token is joined to the model's term table (broadcast unless it was
    too large to collect), contributions are summed per record and
    joined back to the records, which keeps records without a known term
    (they get the intercepts).  It costs two shuffles of the records where
    the Arrow form costs none, so it is meant for clusters without Python
    workers.  ``key`` must identify a record.
    """
    k = model.num_classes
    terms = model.table(spark)
    if model.large is None:
        terms = F.broadcast(terms)
    tokens = df.select(*key, F.explode(tokens_col).alias("term"))
    sums = (tokens.join(terms, "term").groupBy(*key)
            .agg(*[F.sum(F.col("weights")[c]).alias(f"_s{c}") for c in range(k)]))
    margins = F.when(F.col(tokens_col).isNotNull(), F.array(*[
        F.lit(float(model.intercepts[c])) + F.coalesce(F.col(f"_s{c}"), F.lit(0.0)) for c in range(k)]))
    return (df.join(sums, key, "left").withColumn("margins", margins)
            .drop(*[f"_s{c}" for c in range(k)]))
