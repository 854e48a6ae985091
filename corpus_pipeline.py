"""A training corpus from raw documents: filtered, without copies, benchmarks or personal data, and tokenised.

Each stage takes ``(spark, docs, data_dir)`` and returns a table.  ``run``
writes each result to the checkpoint folder and hands it to the next stage,
so that a lost executor costs no more than the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.decontamination import decontaminate
from opinio.llm.jaccard_join import drop_near_duplicates
from opinio.llm.language_id import identify_language, learn_from
from opinio.llm.personal_data import find_personal_data, redacted
from opinio.llm.piece_transducer import encode_pieces
from opinio.session import fresh_dir
from opinio.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text fits one of the labelled languages; ``lang`` becomes the one that it fits best."""
    models = learn_from(docs, F.lit(True))
    found = identify_language(docs.withColumn("_copy", F.col("text")), models, "_copy")
    return found.where("accepted").withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs).select(COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark")).select(COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    found = find_personal_data(docs)
    text = redacted(F.col("text"), F.col("spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the whole texts."""
    return encode_pieces(docs, keep=["doc_id", "lang", "source"], text="text")


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_class),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("token ids", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
