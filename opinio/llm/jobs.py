"""Corpus jobs over a folder of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.decontamination import benchmark_matches, matched_words
from opinio.llm.filter_audit import audit_filters, text_failures, with_later_copies
from opinio.llm.hilbert_shards import curve_shards
from opinio.llm.hidden_markov import score_texts
from opinio.llm.jaccard_join import near_duplicate_classes
from opinio.llm.language_id import identify_language, learn_from
from opinio.llm.line_quality import fit_line_field, text_quality
from opinio.llm.personal_data import KINDS, find_personal_data
from opinio.llm.piece_transducer import encode_pieces
from opinio.llm.url_filter import filter_urls
from opinio.sources.tables import read_table

SHARDS = 40
# Least quality of the documents to keep.
GOOD_ENOUGH = 0.3
# Action, host and start of the path.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def fold(key: str, folds: int) -> Column:
    """A row's fold by the CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 40 shards of equal row counts along a Hilbert curve over source, language and length."""
    text = F.col("text").cast("binary")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"), "source", "lang")
    shards = curve_shards(rows, ["source", "lang", "size"], SHARDS, ["doc_id", "text_crc32"])
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve", "source", "lang")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts of the well-formed kinds and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and in those of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item"))
    hit = matched_words(F.col("matches"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document, by its distinct five-word shingles."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, and whether they decode to the same text (``▁`` counts as a space)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.xxhash64(F.translate(F.coalesce(
        "text", F.lit("")), "▁", " ")).alias("hash"), "text")
    encoded = encode_pieces(docs, restored=True)
    return encoded.select("doc_id", "n_tokens", "ids", (F.xxhash64("restored") == F.col("hash")).alias("restored"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    models = learn_from(docs, ~held_out)
    found = identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), models)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules and by the words of its host and path."""
    return filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), URL_RULES)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under models of six sevenths of them."""
    return score_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), fold("doc_id", 7) == 2)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, step by step, in all 120 orders."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text", *[failed.alias(f) for f, failed in text_failures(F.col("text")).items()])
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = with_later_copies(docs, "doc_id", "text", "E").join(labels, "doc_id", "left")
    return audit_filters(rows, {f: F.col(f) for f in "ABCDE"}, F.col("lang"), F.col("quality") == 1, F.col("toxic") == 1)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    field = fit_line_field(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return text_quality(docs.withColumn("held_out", held_out), field).withColumn(
        "predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))
