"""MinHash fingerprints of texts, and classes of near copies found by their bands.

A fingerprint has the least value of each of many universal hash functions over
a text's word shingles.  Two texts agree in a component with the probability of their
Jaccard similarity, so the share of equal components estimates it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.llm.components import connected_components
from opinio.llm.jaccard_join import MEMBERS, SET_BYTES, Verifier, indexed_links, members
from opinio.llm.words import SPACED, mix, shingles, split_words, text_blocks, text_column
from opinio.session import small_batches, work_root

PERMUTATIONS = 64
SHINGLE_WORDS = 5
PERCENT = 75
# Components of a band; a pair of similarity 0.75 shares one of 16 bands of 4 with a probability of 0.998.
BAND = 4
_HEX = 4  # hexadecimal digits of a component

_RANDOM = np.random.default_rng(77)
_FACTORS = _RANDOM.integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)


def signatures(texts: pa.Array) -> np.ndarray:
    """For each text of a ``text_column`` its components (16 bits each); texts without words have zeros."""
    out = np.zeros((len(texts), PERMUTATIONS), np.uint16)
    for at, end in text_blocks(texts, SET_BYTES):
        out[at:end] = _components(*shingles(split_words(texts[at:end], SPACED), SHINGLE_WORDS))
    return out


def _components(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    out = np.zeros((len(offsets) - 1, PERMUTATIONS), np.uint16)
    full = np.flatnonzero(np.diff(offsets))
    starts = offsets[full]
    x = hashes >> np.uint64(32)
    # Multiply-shift hashing of 32-bit values: the upper half of a * x + b.
    for k in range(PERMUTATIONS if len(full) else 0):
        least = np.minimum.reduceat(x * _FACTORS[k] + _SHIFTS[k], starts)
        out[full, k] = (least >> np.uint64(32)).astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(16)
    return out


def _bands(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """For each text a hash of each band's number and components."""
    values = np.ascontiguousarray(_components(hashes, offsets)).view(np.uint64)
    keys = mix(values + mix(np.arange(1, values.shape[1] + 1, dtype=np.uint64)))
    cuts = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys.reshape(-1).view(np.int64)))


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a whole text in hexadecimal; null counts as empty."""
    found = signatures(text_column(text))
    joined = found.astype(">u2").tobytes().hex()
    width = PERMUTATIONS * _HEX
    return pa.array([joined[i * width:(i + 1) * width] for i in range(len(found))], pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of equal components of two fingerprints; null if either is null."""
    known = pc.and_(pc.is_valid(a), pc.is_valid(b))
    x, y = (np.frombuffer("".join(f.filter(known).to_pylist()).encode(), f"S{_HEX}").reshape(-1, PERMUTATIONS) for f in (a, b))
    out = np.zeros(len(a))
    known = known.to_numpy(zero_copy_only=False)
    out[known] = (x == y).mean(1)
    return pa.array(out, mask=~known)


def near_copy_classes(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``text_hash, class_id, class_size`` for the texts (by ``xxhash64``) of all classes with more than one row.

    Two texts link if they share a band and their shingle sets have a Jaccard
    similarity of ``percent`` or more; classes are what links connect.
    ``class_id`` is the least ``doc_id`` of a class and ``class_size`` its number of rows.
    Texts without words link with nothing.
    """
    work_root(docs.sparkSession)  # where checkpoints go
    texts = docs.select(F.col("doc_id").alias("row"), "text")
    with small_batches(docs.sparkSession):
        rows = texts.select("row", F.xxhash64("text").alias("key"), "text").mapInArrow(
            partial(members, size=SHINGLE_WORDS, more=_bands), f"{MEMBERS}, bands array<long>").where("set is not null").checkpoint()
        verifier = Verifier(texts, rows, SHINGLE_WORDS, percent)
        # Copies have one entry; the least and the greatest set tell whether several sets share a band.
        bands = rows.select("set", "bands").dropDuplicates(["set"]).select("set", F.explode("bands").alias("list"))
        band = Window.partitionBy("list")
        entries = (bands.withColumn("leader", F.min("set").over(band)).withColumn("last", F.max("set").over(band))
                   .where("leader < last").drop("last").checkpoint())
        # One comparison for each set connects most groups; only lists that it leaves in several parts need more.
        first = entries.groupBy("set").agg(F.min("leader").alias("a")).where("a < set").select("a", F.col("set").alias("b"))
        links = verifier.links(first).checkpoint()
        known = connected_components(links)
        roots = known.withColumnRenamed("node", "set")
        parts = entries.join(roots, "set", "left").groupBy("list").agg(
            F.min(F.coalesce("root", "set")).alias("lo"), F.max(F.coalesce("root", "set")).alias("hi")).where("lo < hi")
        left = entries.join(parts, "list", "left_semi").select("set").distinct().checkpoint()
        if not left.isEmpty():
            # Texts may share bands because of a common passage. An index of rarer shingles finds their links without comparing all.
            more = indexed_links(verifier.texts_of(left), verifier, known)
            roots = connected_components(links.union(more)).withColumnRenamed("node", "set")
    copies = rows.groupBy("key", "set").agg(F.min("row").alias("row"), F.count("*").alias("n"))
    copies = copies.join(roots, "set", "left").select("key", "row", "n", F.coalesce("root", "set").alias("root"))
    classes = copies.groupBy("root").agg(F.min("row").alias("class_id"), F.sum("n").alias("class_size")).where("class_size > 1")
    return copies.join(classes, "root").select(F.col("key").alias("text_hash"), "class_id", "class_size")
