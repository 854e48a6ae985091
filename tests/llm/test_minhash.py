"""Fingerprints against true similarities."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from opinio.llm import components
from opinio.llm.jaccard_join import _sets
from opinio.llm.minhash import fingerprint, likeness, near_copy_classes, signatures
from opinio.llm.words import text_column
from opinio.session import BATCH_BYTES, BATCH_CONF, small_batches


def test_likeness_estimates_similarity_and_copies_are_found(documents):
    rng = random.Random(4)
    base = [f"w{rng.randrange(10**6)}" for _ in range(900)]
    half = base[:600] + [f"v{rng.randrange(10**6)}" for _ in range(300)]
    texts = [" ".join(base), " ".join(half), " ".join(base).upper(), " ".join(base[:-20]), None, "", "a b", "c d"]
    docs = documents(texts, fingerprint=["clash"] * len(texts)).withColumn("f", fingerprint("text"))
    rows = {r.doc_id: r for r in docs.crossJoin(docs.where("doc_id = 0").select(F.col("f").alias("g")))
            .select("doc_id", "f", likeness(F.col("f"), F.col("g")).alias("near")).collect()}
    assert rows[0].near == 1 and abs(rows[1].near - 0.5) < 0.2 and rows[2].near == 1 and rows[3].near > 0.85
    assert rows[4].f == rows[5].f != rows[6].f and rows[6].near < 0.1
    assert {(d, c) for d, (c, _) in _classes(docs).items() if d != c} == {(2, 0), (3, 0)}
    assert near_copy_classes(docs.limit(0)).count() == 0


def _classes(docs):
    rows = docs.withColumn("text_hash", F.xxhash64("text")).join(near_copy_classes(docs), "text_hash")
    return {r.doc_id: (r.class_id, r.class_size) for r in rows.collect()}


def test_links_between_texts_that_are_unlike_the_first_of_their_bands(documents):
    rng = random.Random(8)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    # Made-up texts: all share a long passage, which makes them 0.70 alike; only the two of a pair reach 0.76.
    passage, texts = words(800), []
    for _ in range(40):
        common = passage + words(40)
        texts += [" ".join(common + words(130)), " ".join(common + words(130))]
    assert _classes(documents(texts)) == {i: (i - i % 2, 2) for i in range(80)}


def test_working_memory_is_a_small_part_of_a_batch():
    texts = text_column(pa.array([" ".join(str(i * j) for j in range(300)) for i in range(3000)]))
    signatures(texts[:1])  # tables that are made once
    for work in (lambda: signatures(texts), lambda: sum(len(hashes) for _, hashes, _, _ in _sets(texts, 5))):
        tracemalloc.start()
        work()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 16 << 20


def test_python_gets_long_rows_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    before = spark.conf.get(BATCH_CONF, None)
    with small_batches(spark):
        rows = spark.range(0, 5000, 1, 1).select(F.repeat(F.lit("x"), 4000).alias("text"))
        assert rows.mapInArrow(sizes, "n long").agg(F.max("n")).first()[0] < 1.1 * BATCH_BYTES
    assert spark.conf.get(BATCH_CONF, None) == before


@pytest.mark.parametrize("most", [0, components.SMALL_GRAPH])
def test_components_of_small_and_of_spread_graphs(spark, monkeypatch, most):
    monkeypatch.setattr(components, "SMALL_GRAPH", most)
    links = [(i, i + 3) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7), (None, 5), (100, 90)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, (i - 1) % 3 + 1) for i in range(4, 43)] + [(95, 90), (100, 90)]
