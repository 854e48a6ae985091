"""Corpus statistics and sparse features in long form.

A comment's features are (term, count) pairs, counted within its row.  A
corpus's vocabulary is (term, count, doc_freq), which adds these up.
Grouping by term is skew-safe because Spark combines partial counts inside
each task before the shuffle, so even the most frequent term ships one row
per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.operators.ordering import number_rows
from opinio.schema import VOCAB_SIZE
from opinio.session import work_root

# Largest term table joined by broadcast; larger ones are joined by shuffle.
TERM_BROADCAST_ROWS = VOCAB_SIZE


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def token_runs(docs: DataFrame, keep: Sequence[str] = (), tokens_col: str = "filtered_words") -> DataFrame:
    """(keep..., term, count): the distinct tokens of each row and how often it has them.

    A row's tokens are already together, so they are sorted and counted
    within the row and nothing is shuffled.
    """
    tokens = docs.where(F.size(tokens_col) > 0).select(*keep, F.array_sort(tokens_col).alias("_sorted"))
    # Equal tokens are neighbours; a run ends where the next token differs or none follows.
    last = F.filter(F.sequence(F.lit(1), F.size("_sorted")),
                    lambda i: F.coalesce(F.get("_sorted", i) != F.get("_sorted", i - 1), F.lit(True)))
    runs = tokens.withColumn("_ends", last).select(*keep, F.explode(F.transform("_ends", lambda end, i: F.struct(
        F.get("_sorted", end - 1).alias("term"),
        (end - F.coalesce(F.get("_ends", i - 1), F.lit(0))).cast("bigint").alias("count")))).alias("_run"))
    return runs.select(*keep, "_run.term", "_run.count")


def term_frequencies(docs: DataFrame, tokens_col: str = "filtered_words") -> DataFrame:
    """(term, count, doc_freq) over all documents; every row is a document."""
    return (token_runs(docs, tokens_col=tokens_col).groupBy("term")
            .agg(F.sum("count").alias("count"), F.count("*").alias("doc_freq")))


def fit_vocabulary(docs: DataFrame, tokens_col: str = "filtered_words",
                   vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """The ``vocab_size`` most frequent terms, rank 1 first, ties by term.

    Terms are ranked by a distributed sort, so no task merges the candidates
    of all others.  Ties break by term, so the ranks are the same under any
    partitioning (MLlib's own vocabulary breaks them arbitrarily).
    """
    ranked = number_rows(term_frequencies(docs, tokens_col), [F.col("count").desc(), F.col("term").asc()], name="rank")
    return ranked.where(F.col("rank") <= vocab_size).select("term", "count", "doc_freq", F.col("rank").cast("int"))


def fit_idf(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Document frequency and idf = ln((N + 1) / (df + 1)) of each vocabulary term."""
    n_docs = docs.count()
    return vocabulary.select("term", F.col("doc_freq").alias("df"),
                             F.log((F.lit(n_docs) + 1) / (F.col("doc_freq") + 1)).alias("idf"))


def term_divergence(first: DataFrame, second: DataFrame, names: tuple[str, str] = ("first_count", "second_count")) -> DataFrame:
    """Every term of two corpora with its counts and its part in their Jensen-Shannon divergence, rank 1 for the largest.

    All parts add up to 0 for equal distributions and to 1 for corpora without a
    common term.  They are null if a corpus has no tokens.  Ties go by term.
    """
    counts = [term_frequencies(docs).select("term", F.col("count").alias(name)) for docs, name in zip((first, second), names)]
    work_root(first.sparkSession)
    terms = counts[0].join(counts[1], "term", "full").select(
        "term", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in names]).checkpoint()
    sizes = terms.agg(*[F.sum(name) for name in names]).first()
    if all(sizes):
        p, q = (F.col(name) / size for name, size in zip(names, sizes))
        middle = (p + q) / 2
        parts = [F.when(share > 0, share * F.log2(share / middle)).otherwise(0.0) for share in (p, q)]
        divergence = (parts[0] + parts[1]) / 2
    else:
        divergence = F.lit(None).cast("double")
    return number_rows(terms.withColumn("divergence", divergence), [F.desc_nulls_last("divergence"), F.asc("term")], name="rank")


def term_counts(docs: DataFrame, terms: DataFrame, key: Sequence[str],
                tokens_col: str = "filtered_words") -> DataFrame:
    """(key..., term, count) for each document and vocabulary term it contains."""
    vocab = bounded_broadcast(terms.select("term").distinct(), TERM_BROADCAST_ROWS)
    return token_runs(docs, key, tokens_col).join(vocab, "term", "left_semi").select(*key, "term", "count")


def tfidf(docs: DataFrame, terms: DataFrame, key: Sequence[str],
          tokens_col: str = "filtered_words") -> DataFrame:
    """(key..., term, tf, tfidf) with tfidf = tf * idf and no normalisation."""
    idf = bounded_broadcast(terms.select("term", "idf"), TERM_BROADCAST_ROWS)
    return (token_runs(docs, key, tokens_col).join(idf, "term")
            .select(*key, "term", F.col("count").alias("tf"), (F.col("count") * F.col("idf")).alias("tfidf")))


def top_terms(docs: DataFrame, group: str = "Entity", k: int = 10, salt_buckets: int = 32,
              tokens_col: str = "filtered_words") -> DataFrame:
    """The ``k`` most frequent non-empty terms per group, ties by term.

    Ranking is done in two exact steps so that no task holds all terms of
    a large group: first the top ``k`` within each (group, hash bucket of
    the term), then the top ``k`` of those candidates per group.
    """
    tokens = docs.select(group, F.explode(tokens_col).alias("term")).where(F.col("term") != "")
    counts = tokens.groupBy(group, "term").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    order = [F.col("count").desc(), F.col("term").asc()]
    bucket = F.pmod(F.xxhash64("term"), F.lit(salt_buckets))
    local = (counts.withColumn("_bucket", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_bucket", "_r"))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(group, F.col("rank").cast("int"), "term", "count")


def driving_terms(scored: DataFrame, terms: DataFrame, group: str = "Entity", k: int = 10) -> DataFrame:
    """The ``k`` model terms that added most to the winning margins, per group and predicted label.

    ``scored`` comes from ``score_logistic`` and ``terms`` is the model's term
    table.  A term's contribution is its occurrences times idf and weight of
    the label; only positive ones count.  Ties go by term.
    """
    weights = bounded_broadcast(terms.where("term != ''").select("term", "idf", "weights"), TERM_BROADCAST_ROWS)
    label = [group, "prediction", "Predicted_Sentiment"]
    counts = (token_runs(scored, label).groupBy(*label, "term").agg(F.sum("count").alias("occurrences"))
              .join(weights, "term"))
    counts = counts.withColumn("contribution", F.col("occurrences") * F.col("idf") * F.get("weights", "prediction"))
    order = Window.partitionBy(group, "prediction").orderBy(F.desc("contribution"), "term")
    ranked = counts.where("contribution > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(group, F.col("Predicted_Sentiment").alias("label"), "rank", "term", "occurrences", "contribution")


def distinct_terms(docs: DataFrame, group: str = "Entity", rsd: float = 0.02,
                   tokens_col: str = "filtered_words") -> DataFrame:
    """Approximate number of distinct non-empty terms per group (HyperLogLog++)."""
    tokens = docs.select(group, F.explode(tokens_col).alias("term")).where(F.col("term") != "")
    return (tokens.groupBy(group)
            .agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms")))
