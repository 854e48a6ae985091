"""Near-duplicate classes by an exact Jaccard join over word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold; the join finds the connected components of all links.

* **Ordered sets.**  Every set is put in one global order: shingles by hash,
  with those that many documents share moved to the end.  Two sets that link
  must share a shingle among the first of each (the prefix), so only prefixes
  enter the index.
* **Blocks.**  The index is cut into blocks of hash ranges.  A shingle's list
  in a block names the sets that hold it and its position in each.  Equal sets
  are one entry, so thousands of copies cost no more than one.  Entries whose
  positions leave too few further shingles for a link skip each other.
* **Answers from similar sets.**  A long list (a dense group, such as thousands
  of edited copies) isn't compared pair by pair.  All its sets are first
  compared with one leader.  Sets that link to it are in its component, so
  their own links within it need no search.  What remains are pairs across
  components, and of those only pairs that the triangle inequality of the
  Jaccard distance leaves open.
* **Checks.**  Candidates pass a parity sketch of one bit a shingle, which
  bounds the size of the symmetric difference from below and so never drops
  a link, and then an exact comparison of the two sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.llm.components import connected_components
from opinio.llm.words import SPACED, distinct_by_text, mix, shingles, split_words, text_blocks, text_column
from opinio.session import small_batches, work_root

SHINGLE_WORDS = 5
PERCENT = 75
# Lists longer than this are compared through leaders.
LONG_LIST = 32
# Shingles that more sets than this hold move to the end of the order ...
COMMON = 24
# ... if there are at most so many of them (8 bytes each, broadcast); else only the most frequent.
MOST_COMMON = 2_000_000
# Largest number of text hashes that are broadcast to select texts; more are joined by a shuffle.
MOST_KEYS = 2_000_000
# Shingles of a block of the index, which a task holds at once; there are more blocks if the input is larger.
BLOCK_SHINGLES = 4_000_000
# Bytes of text whose sets are made together: numpy needs some 25 times as much, beside the batch that Spark sent.
SET_BYTES = 1 << 18

# Common shingles are told apart by five bytes of their hash: they only set the order, which any choice leaves exact.
_DROPPED_BITS = np.uint64(24)
MEMBERS = "row long, key long, n_shingles long, set long, sketch binary"
_ENTRY = np.dtype([("hash", "<u8"), ("set", "<i8"), ("n", "<i4"), ("place", "<i4")])


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: index of the first, distinct shingles, their offsets, and a hash of each set."""
    texts = text_column(column)
    for at, end in text_blocks(texts, SET_BYTES):
        hashes, offsets = distinct_by_text(*shingles(split_words(texts[at:end], SPACED), size))
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes), out=sums[1:])
        whole = mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64))
        yield at, hashes, offsets, whole.view(np.int64)


def _sketch(hashes: np.ndarray) -> bytes:
    """Parity of the number of shingles that fall on each bit; as many bits as a power of two over the set's size."""
    bits = max(64, 1 << int(len(hashes) - 1).bit_length())
    odd = np.bincount((hashes >> np.uint64(7)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _least_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Shared shingles that sets of sizes a and b need: 100 * shared >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def members(batches, size, more=None):
    """Size, hash and sketch of each text's set, and a further column ``more`` from the shingles and their offsets."""
    for batch in batches:
        for at, hashes, offsets, whole in _sets(batch.column(2), size):
            n = np.diff(offsets)
            columns = [batch.column(0).slice(at, len(n)), batch.column(1).slice(at, len(n)), pa.array(n),
                       pa.array(whole, mask=n == 0),
                       pa.array([_sketch(hashes[a:b]) if b > a else None for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())]
            columns += [more(hashes, offsets)] if more else []
            yield pa.RecordBatch.from_arrays(columns, ["row", "key", "n_shingles", "set", "sketch", "more"][:len(columns)])


def _short_hashes(batches, size, blocks):
    """The upper five bytes of all shingle hashes, packed by block, to count in how many documents each occurs."""
    for batch in batches:
        for _, hashes, offsets, whole in _sets(batch.column(0), size):
            _, first = np.unique(whole, return_index=True)
            once = np.zeros(len(whole), bool)
            once[first] = True
            short = hashes[np.repeat(once, np.diff(offsets))] >> _DROPPED_BITS
            yield from _packed(short, short.view(np.uint8).reshape(-1, 8)[:, :5], blocks)


def _packed(keys, rows, blocks):
    """Rows as bytes for each block; a block is a range of hashes after mixing."""
    block = (mix(keys) % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[order], np.arange(blocks + 1))
    rows = rows[order]
    full = np.flatnonzero(np.diff(cuts))
    if len(full):
        yield pa.RecordBatch.from_arrays(
            [pa.array(full.astype(np.int32)), pa.array([rows[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())],
            ["block", "rows"])


def _unpacked(batches, dtype) -> dict[int, np.ndarray]:
    parts: dict[int, list[bytes]] = {}
    for batch in batches:
        for block, rows in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            parts.setdefault(block, []).append(rows)
    return {block: np.frombuffer(b"".join(rows), dtype) for block, rows in parts.items()}


def _frequent(batches, least):
    for rows in _unpacked(batches, np.uint8).values():
        hashes = np.zeros((len(rows) // 5, 8), np.uint8)
        hashes[:, :5] = rows.reshape(-1, 5)
        hashes = hashes.view(np.uint64).reshape(-1)
        values, counts = np.unique(hashes, return_counts=True)
        values, counts = values[counts > least], counts[counts > least]
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["hash", "n"])


def _prefixes(batches, size, percent, blocks, common):
    """Index entries of the first shingles of each distinct set, packed by block."""
    common = common.value
    for batch in batches:
        for _, hashes, offsets, whole in _sets(batch.column(0), size):
            n = np.diff(offsets)
            owner = np.repeat(np.arange(len(n)), n)
            late = np.zeros(len(hashes), bool)
            if len(common):
                short = hashes >> _DROPPED_BITS
                late = common[np.minimum(np.searchsorted(common, short), len(common) - 1)] == short
            # Sets are sorted by hash; a stable sort moves the common shingles of each behind its others.
            order = np.argsort(owner * 2 + late, kind="stable")
            place = np.arange(len(hashes)) - offsets[owner]
            _, first = np.unique(whole, return_index=True)
            length = np.zeros(len(n), np.int64)
            length[first] = (n - (-(-percent * n // 100)) + 1)[first]
            keep = place < np.where(n > 0, length, 0)[owner]
            rows = np.empty(int(keep.sum()), _ENTRY)
            rows["hash"], rows["set"] = hashes[order][keep], whole[owner[keep]]
            rows["n"], rows["place"] = n[owner[keep]], place[keep]
            yield from _packed(rows["hash"], rows, blocks)


def _lists(batches, percent, long_list):
    """Candidate pairs from short lists, and the entries of long ones."""
    for rows in _unpacked(batches, _ENTRY).values():
        rows = rows[np.lexsort((rows["set"], rows["n"], rows["hash"]))]
        new = np.ones(len(rows), bool)
        new[1:] = (rows["hash"][1:] != rows["hash"][:-1]) | (rows["set"][1:] != rows["set"][:-1])
        rows = rows[new]
        starts = np.flatnonzero(np.concatenate([[True], rows["hash"][1:] != rows["hash"][:-1]]))
        length = np.diff(np.append(starts, len(rows)))
        left = np.repeat(starts + length, length) - np.arange(len(rows))
        short = np.repeat(length <= long_list, length)
        found = []
        for step in range(1, long_list):
            a = np.flatnonzero(short & (left > step))
            if not len(a):
                break
            # At the first shingle that a linking pair shares, enough shingles are left in both sets.
            n, rest = rows["n"].astype(np.int64), rows["n"].astype(np.int64) - rows["place"]
            a = a[np.minimum(rest[a], rest[a + step]) >= _least_overlap(n[a], n[a + step], percent)]
            pair = np.stack([rows["set"][a], rows["set"][a + step]], 1)
            found.append(np.unique(np.sort(pair, 1), axis=0))
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        yield _batch(None, pairs[:, 0], pairs[:, 1], np.zeros(len(pairs), np.int32))
        long = rows[~short]
        yield _batch(long["hash"].copy().view(np.int64), long["set"], long["place"], long["n"])


def _batch(lists, a, b, n):
    def column(x):
        return pa.array(x.astype(np.int64)) if x is not None else pa.nulls(len(n), pa.int64())
    return pa.RecordBatch.from_arrays([column(lists), column(a), column(b), pa.array(n, pa.int32())],
                                      ["list", "a", "b", "n"])


def _may_link(batches, percent):
    """Pairs whose sketches leave the needed overlap possible."""
    for batch in batches:
        keep = []
        sizes = [batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3)]
        for na, nb, x, y in zip(*sizes, batch.column(4).to_pylist(), batch.column(5).to_pylist()):
            a, b = (np.frombuffer(s, np.uint64) for s in (x, y))
            while len(a) != len(b):  # the longer one is folded to the bits of the shorter
                a, b = (a, b) if len(a) > len(b) else (b, a)
                a = a[:len(a) // 2] ^ a[len(a) // 2:]
            apart = int(np.bitwise_count(a ^ b).sum())
            keep.append((int(na) + int(nb) - apart) // 2 >= _least_overlap(int(na), int(nb), percent))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _set_bytes(batches, size):
    for batch in batches:
        for at, hashes, offsets, whole in _sets(batch.column(0), size):
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole), pa.array([hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])],
                                           pa.binary())], ["set", "hashes"])


def _overlaps(batches):
    for batch in batches:
        shared, union = [], []
        for x, y in zip(batch.column(2), batch.column(3)):
            a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([a, b]))
            shared.append(int((both[1:] == both[:-1]).sum()))
            union.append(len(both) - shared[-1])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shared, pa.int64()),
                                          pa.array(union, pa.int64())], ["a", "b", "shared", "total"])


class Verifier:
    """Exact overlaps of pairs of sets, whose texts are read again for just the sets in question."""

    def __init__(self, docs: DataFrame, members: DataFrame, size: int, percent: int):
        self.docs, self.members, self.size, self.percent = docs, members, size, percent
        # One document stands for all copies of a set.
        self.sets = members.where("set is not null").groupBy("set").agg(
            F.min("row").alias("row"), F.min("key").alias("key"), F.first("n_shingles").alias("n"),
            F.first("sketch").alias("sketch")).checkpoint()

    def texts_of(self, wanted: DataFrame) -> DataFrame:
        """A text of each set in ``wanted``, and its exact copies."""
        keys = self.sets.join(wanted, "set", "left_semi").select("key").checkpoint()
        if keys.count() <= MOST_KEYS:
            keys = F.broadcast(keys)
        return self.docs.join(keys, F.xxhash64("text") == F.col("key"), "left_semi").select("text")

    def overlaps(self, pairs: DataFrame, filtered: bool = True) -> DataFrame:
        """``a, b, shared, total``; with ``filtered``, pairs that certainly don't link are left out."""
        if filtered:
            for side in ("a", "b"):
                pairs = pairs.join(self.sets.select(F.col("set").alias(side), F.col("n").alias(f"n_{side}"),
                                                    F.col("sketch").alias(f"sketch_{side}")), side)
            pairs = pairs.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(
                partial(_may_link, percent=self.percent), "a long, b long")
        pairs = pairs.checkpoint()
        content = self.texts_of(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()).mapInArrow(
            partial(_set_bytes, size=self.size), "set long, hashes binary").dropDuplicates(["set"])
        for side in ("a", "b"):
            pairs = pairs.join(content.select(F.col("set").alias(side), F.col("hashes").alias(f"hashes_{side}")), side)
        return pairs.select("a", "b", "hashes_a", "hashes_b").mapInArrow(
            _overlaps, "a long, b long, shared long, total long")

    def links(self, pairs: DataFrame) -> DataFrame:
        found = self.overlaps(pairs)
        return found.where(F.col("shared") * 100 >= F.col("total") * self.percent).select("a", "b")


def long_list_links(entries: DataFrame, links: DataFrame, verifier: Verifier) -> DataFrame:
    """All links that connect further components within long lists."""
    percent = verifier.percent
    # All sets of a list against one leader: the member with the fewest rare shingles, such as the original of edited copies.
    leaders = entries.groupBy("list").agg(F.min(F.struct("place", "set"))["set"].alias("leader"))
    led = entries.join(leaders, "list")
    stars = led.where("set != leader").select(F.col("leader").alias("a"), F.col("set").alias("b")).distinct()
    distance = verifier.overlaps(stars, filtered=False).checkpoint()
    links = links.union(distance.where(F.col("shared") * 100 >= F.col("total") * percent).select("a", "b")).checkpoint()
    roots = connected_components(links)
    # Distances are whole thousandths, so that rounding can be allowed for.
    placed = (led.join(distance.select(F.col("a").alias("leader"), F.col("b").alias("set"),
                                       (1000 - 1000 * F.col("shared") / F.col("total")).alias("far")),
                       ["leader", "set"], "left")
              .join(roots.withColumnRenamed("node", "set"), "set", "left")
              .select("list", "set", "n", "place", F.coalesce("far", F.lit(0.0)).alias("far"),
                      F.coalesce("root", "set").alias("root")).checkpoint())
    # Lists whose sets are all in one component are done. In the others, the largest component isn't compared with itself.
    open_lists = placed.groupBy("list").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi")
    placed = placed.join(open_lists.select("list"), "list", "left_semi")
    sizes = placed.groupBy("list", "root").count()
    largest = sizes.groupBy("list").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    placed = placed.join(largest, "list")
    few = placed.where("root != largest").select("list", *[F.col(c).alias(f"{c}_b") for c in ("set", "n", "place", "far", "root")])
    pairs = placed.join(few, "list").where(
        (F.col("root") != F.col("root_b")) & (F.abs(F.col("far") - F.col("far_b")) <= 1000 - 10 * percent + 1)
        & ((100 + percent) * F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b"))
           >= percent * (F.col("n") + F.col("n_b"))))
    pairs = pairs.select(F.least("set", "set_b").alias("a"), F.greatest("set", "set_b").alias("b")).distinct()
    return links.union(verifier.links(pairs))


def indexed_links(texts: DataFrame, verifier: Verifier, roots: DataFrame | None = None) -> DataFrame:
    """Links that connect all components among the sets of ``texts``, which are some or all texts of the verifier.

    ``roots`` (``node, root``) tells which sets are known to be in one component; no links are looked for within it.
    """
    spark, size, percent = texts.sparkSession, verifier.size, verifier.percent
    shingles_in_all = verifier.members.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")), -(-shingles_in_all // BLOCK_SHINGLES))
    counted = (texts.mapInArrow(partial(_short_hashes, size=size, blocks=blocks), "block int, rows binary")
               .repartition(blocks, "block").mapInArrow(partial(_frequent, least=COMMON), "hash long, n long"))
    common = counted.orderBy(F.desc("n"), "hash").limit(MOST_COMMON).select("hash").toArrow().to_pandas()["hash"].to_numpy()
    common = spark.sparkContext.broadcast(np.sort(common.astype(np.int64).view(np.uint64)))
    found = (texts.mapInArrow(partial(_prefixes, size=size, percent=percent, blocks=blocks, common=common),
                              "block int, rows binary")
             .repartition(blocks, "block")
             .mapInArrow(partial(_lists, percent=percent, long_list=LONG_LIST), "list long, a long, b long, n int")
             .checkpoint())
    pairs = found.where("list is null").select("a", "b").distinct()
    entries = found.where("list is not null").select("list", F.col("a").alias("set"), "n", F.col("b").alias("place"))
    if roots is not None:
        for side in ("a", "b"):
            pairs = pairs.join(roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
        pairs = pairs.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
        root = F.coalesce("root", "set")
        parts = entries.join(roots.withColumnRenamed("node", "set"), "set", "left").groupBy("list").agg(
            F.min(root).alias("lo"), F.max(root).alias("hi")).where("lo < hi")
        entries = entries.join(parts, "list", "left_semi").checkpoint()
    links = verifier.links(pairs).checkpoint()
    return links if entries.isEmpty() else long_list_links(entries, links, verifier)


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` (size of its set) and ``component_id``.

    ``component_id`` is the least id that links lead to, the row's own
    included.  Sets hold the distinct runs of ``shingle_words`` words of the
    whole text, lower-cased for A-Z.  Null, empty and blank texts have no
    shingles and link with nothing.  Rows with equal ids stay separate rows;
    a null id is the component's id only if all its ids are null.  An empty
    table gives an empty result.  Other columns are not read.
    """
    work_root(docs.sparkSession)  # where checkpoints go
    texts = docs.select(F.col(id_column).alias("row"), F.col(text_column).alias("text"))
    with small_batches(docs.sparkSession):
        rows = texts.select("row", F.xxhash64("text").alias("key"), "text").mapInArrow(
            partial(members, size=shingle_words), MEMBERS).checkpoint()
        verifier = Verifier(texts, rows, shingle_words, percent)
        roots = connected_components(indexed_links(texts.select("text"), verifier))
    # The least document of each set, then of each component, and back to all documents.
    sets = verifier.sets.select("set", "row").join(roots.withColumnRenamed("node", "set"), "set", "left")
    sets = sets.select("set", "row", F.coalesce("root", "set").alias("root"))
    least = sets.groupBy("root").agg(F.min("row").alias("component_id"))
    named = sets.join(least, "root").select("set", "component_id")
    return rows.join(named, "set", "left").select(
        F.col("row").alias(id_column), "n_shingles", F.coalesce("component_id", "row").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each near-duplicate class; rows without words all stay.

    Which row stays depends on the rows' contents alone, so that tasks that run
    again, on executors with other splits of the input, choose the same.  Columns of map type aren't supported.
    """
    rows = docs.withColumn("_row", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    classes = near_duplicate_classes(rows, "_row", text_column, percent=percent)
    # Rows that are equal in all columns share a hash.
    kept = (classes.where("_row = component_id").groupBy("_row")
            .agg((F.max("n_shingles") > 0).alias("_words"), F.count("*").alias("_n")).checkpoint())
    repeated = (F.col("_n") > 1) & F.col("_words")
    single = rows.join(kept.where(~repeated).select("_row"), "_row", "left_semi")
    if not kept.where(repeated).isEmpty():
        single = single.union(rows.join(kept.where(repeated).select("_row"), "_row", "left_semi").dropDuplicates(["_row"]))
    return single.drop("_row")
