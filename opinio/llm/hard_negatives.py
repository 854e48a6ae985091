"""Hard negatives for contrastive training: rows of other labels that are nearly as close to an anchor as its positives.

Scores are exact inner products of quantised vectors.  Most pairs never get
that far: each vector is summed up by the mean and the deviation of its
segments, and the product of two segments lies within the product of their
means plus or minus that of their deviations.  Pairs whose bounds leave the
wanted range are dropped, and the others are bounded again with shorter segments.

Anchors are a chosen set of rows.  They are dealt into blocks of bounded size,
and the rows into parts, so that every block meets every part in one task.
A task holds one block and streams its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinio.session import work_root

ANCHORS_PER_BLOCK = 50_000
ROWS_PER_PART = 500_000
# Pairs that are bounded together.
_PAIRS = 1 << 21
# Vectors longer than this could have scores beyond 64 bits.
_LONGEST = 2.0**31
# Each level has segments of a quarter of the length.
_SHORTER = 4
_NOTHING = np.iinfo(np.int64).min


def quantised(column: pa.Array, scale: float, width: int | None = None) -> np.ndarray:
    """Vectors as rows of whole numbers, ``floor(scale * x)``; missing components are 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[at < width], at[at < width]] = values[at < width]
    return out


def segment_summaries(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, means and deviations of all segments, scaled so that inner products of them bound those of ``x``."""
    width = x.shape[1]
    # Covers the rounding of means and products.
    margin = 1e-5 * np.sqrt((x * x).sum(1))[:, None]
    levels, length = [], width
    while length >= 2:
        starts = np.arange(0, width, length)
        sizes = np.diff([*starts, width])
        means = np.add.reduceat(x, starts, axis=1) / sizes
        rest = x - np.repeat(means, sizes, axis=1)
        levels.append((means * np.sqrt(sizes), np.sqrt(np.add.reduceat(rest * rest, starts, axis=1)) + margin))
        length = length // _SHORTER if length >= 2 * _SHORTER else length // 2
    return levels


@dataclass
class _Vectors:
    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    levels: list = field(default_factory=list)

    @classmethod
    def read(cls, batch: pa.RecordBatch, scale: float, width: int | None = None) -> _Vectors:
        x = quantised(batch["vector"], scale, width)
        fits = np.sqrt((x * x).sum(1)) < _LONGEST
        x = x[fits]
        return cls(batch["id"].to_numpy()[fits], batch["label"].to_numpy()[fits], x, segment_summaries(x))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def pairs_within(anchors: _Vectors, chosen: slice, rows: _Vectors, low: np.ndarray, high: np.ndarray,
                 allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of the allowed pairs whose scores lie within ``low`` and ``high`` of their anchor."""
    a, r = np.arange(len(anchors.ids))[chosen], np.arange(len(rows.ids))
    for (means, devs), (row_means, row_devs) in zip(anchors.levels, rows.levels):
        middle, spread = means[a] @ row_means[r].T, devs[a] @ row_devs[r].T
        allowed = allowed & (middle + spread >= low[a, None]) & (middle - spread <= high[a, None])
        some_a, some_r = allowed.any(1), allowed.any(0)
        a, r, allowed = a[some_a], r[some_r], allowed[np.ix_(some_a, some_r)]
    scores = _products(anchors.x[a], rows.x[r])
    i, j = np.nonzero(allowed & (scores >= low[a, None]) & (scores <= high[a, None]))
    return a[i], r[j], scores[i, j]


class _Best:
    """The best rows of each range of each anchor: the highest scores, then the smallest ids."""

    def __init__(self, anchors: int, ranges: int, wanted: int) -> None:
        self.scores = np.full((anchors * ranges, wanted), _NOTHING)
        self.ids = np.full((anchors * ranges, wanted), np.iinfo(np.int64).max)

    def add(self, place: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        order = np.lexsort((ids, -scores, place))
        place, scores, ids = place[order], scores[order], ids[order]
        places, first, count = np.unique(place, return_index=True, return_counts=True)
        rank = np.arange(len(place)) - np.repeat(first, count)
        wanted = self.scores.shape[1]
        keep = rank < wanted
        row = np.repeat(np.arange(len(places)), count)[keep]
        new_scores = np.concatenate([self.scores[places], np.full((len(places), wanted), _NOTHING)], 1)
        new_ids = np.concatenate([self.ids[places], np.full((len(places), wanted), np.iinfo(np.int64).max)], 1)
        new_scores[row, wanted + rank[keep]] = scores[keep]
        new_ids[row, wanted + rank[keep]] = ids[keep]
        # The negation of the mark for nothing is the mark itself; ~ has no such value.
        best = np.lexsort((new_ids, ~new_scores), axis=1)[:, :wanted]
        self.scores[places] = np.take_along_axis(new_scores, best, 1)
        self.ids[places] = np.take_along_axis(new_ids, best, 1)


def _search(batches: Iterator[pa.RecordBatch], scale: float, wanted: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    blocks, anchors, best = [], None, None
    for batch in batches:
        kinds = batch["is_row"].to_numpy(zero_copy_only=False)
        split = int(np.searchsorted(kinds, True))
        if split:
            blocks.append(batch.slice(0, split))
        if split == batch.num_rows or not blocks and anchors is None:
            continue
        if anchors is None:
            table = pa.Table.from_batches(blocks).combine_chunks().to_batches()[0]
            anchors = _Vectors.read(table, scale)
            fits = np.isin(table["id"].to_numpy(), anchors.ids)
            ranges = len(table["low"][0])
            low, high = (np.stack(table[c].flatten().to_numpy().reshape(-1, ranges))[fits] for c in ("low", "high"))
            best = _Best(len(anchors.ids), ranges, wanted)
        rows = _Vectors.read(batch.slice(split), scale, anchors.x.shape[1])
        step = max(1, _PAIRS // max(len(rows.ids), 1))
        for at in range(0, len(anchors.ids), step):
            chosen = slice(at, at + step)
            allowed = (anchors.labels[chosen, None] == rows.labels) == same_label
            allowed &= anchors.ids[chosen, None] != rows.ids
            # What is worse than the last of the best so far is of no use any more.
            least = np.maximum(low, best.scores[:, -1].reshape(low.shape))
            open_ranges = least <= high
            lowest = np.where(open_ranges, least, np.iinfo(np.int64).max).min(1)
            highest = np.where(open_ranges, high, _NOTHING).max(1)
            a, r, scores = pairs_within(anchors, chosen, rows, lowest, highest, allowed)
            for k in range(ranges):
                inside = (scores >= least[a, k]) & (scores <= high[a, k])
                if inside.any():
                    best.add(a[inside] * ranges + k, scores[inside], rows.ids[r[inside]])
    if best is not None:
        place, rank = np.nonzero(best.scores != _NOTHING)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.ids[place // ranges]), pa.array((place % ranges).astype(np.int32)),
             pa.array(best.ids[place, rank]), pa.array(best.scores[place, rank])], ["anchor_id", "range", "id", "score"])


def best_within(anchors: DataFrame, rows: DataFrame, scale: float, wanted: int, same_label: bool,
                sizes: tuple[int, int]) -> DataFrame:
    """(anchor_id, range, rank, id, score): for each anchor and range of scores the first ``wanted`` rows.

    ``anchors`` have arrays ``low`` and ``high`` of equal length.  ``sizes`` are the
    numbers of anchors and rows, which settle how many blocks and parts there are.
    """
    blocks = -(-sizes[0] // ANCHORS_PER_BLOCK) or 1
    parts = max(-(-sizes[1] // ROWS_PER_PART), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    part, block = F.pmod(F.xxhash64("id"), F.lit(parts)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))
    no_range = F.lit(None).cast("array<long>")
    dealt = anchors.select("id", "label", "vector", "low", "high", F.lit(False).alias("is_row"), block.alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")).unionByName(
        rows.select("id", "label", "vector", no_range.alias("low"), no_range.alias("high"), F.lit(True).alias("is_row"),
                    F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), part.alias("part")))
    cell = (F.col("block") * parts + F.col("part")).cast("int")
    dealt = dealt.repartitionById(blocks * parts, cell).sortWithinPartitions("is_row", "label").drop("block", "part")
    found = dealt.mapInArrow(partial(_search, scale=scale, wanted=wanted, same_label=same_label),
                             "anchor_id long, range int, id long, score long")
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def _ceiling(a: Column, b: int) -> Column:
    return ((a + F.pmod(-a, F.lit(b))) / b).cast("long")


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 5, lowest: int = 80, highest: int = 100, scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels whose scores come close to the positive's.

    Vectors are quantised to ``floor(scale * x)``; a score is the inner product
    with the anchor.  An anchor's positives are its best rows of the same label.
    The negatives of a positive have ``lowest`` to ``highest`` percent of its
    score, and the best of them are returned in order.  Higher scores come
    first, ties go by smaller key.

    Rows take no part if their key, label, vector or a component is null, if a
    component isn't finite, or if their quantised length is 2**31 or more.  A
    vector with fewer components than another counts as 0 there.  Repeated keys
    are rows of their own, but one anchor, and never match rows of the same key.
    """
    spark = rows.sparkSession
    work_root(spark)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = usable.select(F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"), F.col(vector).alias("vector"))
    values = F.struct("label", "vector")
    anchors = usable.where(is_anchor).select(F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"),
                                             F.col(vector).alias("vector"))
    anchors = anchors.groupBy("id").agg(F.min(values).alias("v")).select("id", "v.*").checkpoint()
    sizes = anchors.count(), rows.count()
    ends = [F.array(F.lit(end).cast("long")).alias(name) for name, end in (("low", _NOTHING + 1), ("high", 2**63 - 1))]
    near = best_within(anchors.select("*", *ends), rows, scale, positives, True, sizes).select(
        "anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    listed = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("p"))
    # All anchors have ranges for the same number of positives; those beyond the last are empty.
    scores = [F.get("p", F.lit(i))["positive_score"] for i in range(positives)]
    low = F.array(*[F.coalesce(_ceiling(s * lowest, 100), F.lit(1).cast("long")) for s in scores])
    high = F.array(*[F.coalesce(-_ceiling(-s * highest, 100), F.lit(0).cast("long")) for s in scores])
    ranged = anchors.join(listed, anchors["id"] == listed["anchor_id"]).select("id", "label", "vector", low.alias("low"),
                                                                              high.alias("high"))
    far = best_within(ranged, rows, scale, negatives, False, sizes).select(
        "anchor_id", (F.col("range") + 1).alias("place"), "rank", F.col("id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                                         "negative_score")
