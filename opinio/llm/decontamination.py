"""Benchmark decontamination with suffix arrays of the training texts.

Each block of training texts is a shard with its own suffix array: the
positions of its words in the order of the word sequences that start there.
Every suffix of every benchmark text is looked up in every shard by binary
search.  All places of its first words lie next to each other there, and places that
follow each other in a text make up its longest verbatim match.  Equal suffixes
are looked up once, so texts that repeat a word thousands of times cost no more than others.

A suffix can only match if its first words are those of some benchmark
suffix.  A shard's array therefore leaves out all others, which are nearly all, before
it is sorted.  Benchmark texts are handled in blocks of a fixed size, so a
large benchmark takes more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.llm.words import ALPHANUMERIC, Words, mix, split_words, text_blocks, text_column

WINDOW_WORDS = 10
# Words that a suffix is sorted by, and so the longest window.
DEPTH = 12
# Benchmark words that are searched in one pass.
PASS_WORDS = 2_000_000
# Leading words that decide whether a suffix enters the array.
_LEAD = 3


def _sequences(hashes: np.ndarray, starts: np.ndarray, left: np.ndarray, depth: int) -> np.ndarray:
    """The next ``depth`` words of each start as byte strings that sort like the sequences; zeros after the text's end."""
    padded = np.concatenate([hashes, np.zeros(depth, np.uint64)])
    words = np.empty((len(starts), depth), ">u8")
    for k in range(depth):
        words[:, k] = np.where(left > k, padded[starts + k] | np.uint64(1), 0)
    return words.reshape(-1).view(f"S{8 * depth}") if len(starts) else np.zeros(0, f"S{8 * depth}")


def _leads(hashes: np.ndarray, count: int) -> np.ndarray:
    """Hash of each run of ``count`` words, by its first word."""
    total = np.zeros(max(0, len(hashes) - count + 1), np.uint64)
    for k in range(count):
        total = mix(total + hashes[k:k + len(total)])
    return total


class BenchmarkSuffixes:
    """Windows of some benchmark texts, ready to be searched."""

    def __init__(self, ids: list, texts: pa.Array, window: int):
        words = split_words(text_column(texts), ALPHANUMERIC)
        count = words.counts()
        length = np.minimum(count, window)
        windows = np.where(count > 0, count - length + 1, 0)
        owner = np.repeat(np.arange(len(count)), windows)
        first = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + words.offsets[owner]
        self.ids, self.hashes, self.length = ids, words.hashes, length
        # By length: the first word of each different window, and the items that hold it.
        self.windows = {}
        for n in np.unique(length[length > 0]).tolist():
            of = np.flatnonzero(length[owner] == n)
            _, place, key = np.unique(_leads(self.hashes, n)[first[of]], return_index=True, return_inverse=True)
            holds = np.unique(np.stack([key, owner[of]], 1), axis=0)
            self.windows[n] = first[of[place]], np.searchsorted(holds[:, 0], np.arange(len(place) + 1)), holds[:, 1]
        # By number of leading words: the hashes that open a window.
        self.leads = {}
        for n in {min(n, _LEAD) for n in self.windows}:
            starts = np.concatenate([w[0] for size, w in self.windows.items() if min(size, _LEAD) == n])
            self.leads[n] = np.unique(_leads(self.hashes, n)[starts])

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The matches in a shard, by text and place: text, first word, number of words and item."""
        hashes, enter = words.hashes, np.zeros(len(words.hashes), bool)
        for n, known in self.leads.items():
            lead = _leads(hashes, n)
            # Most suffixes leave at a look at 16 bits; the others are searched for.
            filled = np.zeros(1 << 16, bool)
            filled[(known >> np.uint64(48)).astype(np.int64)] = True
            maybe = np.flatnonzero(filled[(lead >> np.uint64(48)).astype(np.int64)])
            at = np.minimum(np.searchsorted(known, lead[maybe]), len(known) - 1)
            enter[maybe[known[at] == lead[maybe]]] = True
        starts = np.flatnonzero(enter)
        ends = words.offsets[1:][np.searchsorted(words.offsets, starts, side="right") - 1]
        keys = _sequences(hashes, starts, ends - starts, DEPTH)
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        found = []
        for n, (first, cuts, items) in self.windows.items():
            least = _sequences(self.hashes, first, np.full(len(first), n), DEPTH)
            lo = np.searchsorted(keys, least)
            # The end of the range: the same words followed by the greatest possible ones.
            most = np.full((len(first), DEPTH), np.iinfo(np.uint64).max, ">u8")
            most[:, :n] = np.ascontiguousarray(least).view(">u8").reshape(len(first), DEPTH)[:, :n]
            hi = np.searchsorted(keys, most.reshape(-1).view(keys.dtype), side="right")
            window, place = _ranges(lo, hi)
            at, item = _ranges(cuts[window], cuts[window + 1])
            found.append((starts[place[at]], items[item]))
        start, item = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 2
        # Windows that start at successive words of a text are one match.
        order = np.lexsort((start, item))
        start, item = start[order], item[order]
        owner = np.searchsorted(words.offsets, start, side="right") - 1
        opens = np.ones(len(start) + 1, bool)
        opens[1:-1] = (start[1:] != start[:-1] + 1) | (item[1:] != item[:-1]) | (owner[1:] != owner[:-1])
        first, last = np.flatnonzero(opens[:-1]), np.flatnonzero(opens[1:])
        size = start[last] - start[first] + self.length[item[first]]
        order = np.lexsort((item[first], start[first]))
        return tuple(x[order] for x in (owner[first], start[first], size, item[first]))


def _ranges(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [lo, hi), after the index of the range of each."""
    size = hi - lo
    return np.repeat(np.arange(len(lo)), size), np.arange(size.sum()) + np.repeat(lo - np.cumsum(size) + size, size)


_MATCH = "array<struct<start:int,words:int,item:string>>"
_MATCH_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("item", pa.string())]))


def _searched(batches, suffixes) -> Iterator[pa.RecordBatch]:
    suffixes = suffixes.value
    for batch in batches:
        texts = text_column(batch.column(batch.num_columns - 3))
        counts, parts = [], []
        for at, end in text_blocks(texts):
            words = split_words(texts[at:end], ALPHANUMERIC)
            counts.append(words.counts())
            owner, start, length, item = suffixes.matches(words)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=end - at))]).astype(np.int32)
            values = pa.StructArray.from_arrays(
                [pa.array((start - words.offsets[owner]).astype(np.int32)), pa.array(length.astype(np.int32)),
                 pa.array([suffixes.ids[i] for i in item], pa.string())], ["start", "words", "item"])
            parts.append(pa.ListArray.from_arrays(pa.array(offsets), values))
        new = pa.concat_arrays(parts).cast(_MATCH_ARROW) if parts else pa.array([], _MATCH_ARROW)
        old = batch.column(batch.num_columns - 1)
        if old.null_count < len(old):  # an earlier pass has left its matches
            new = pa.array([(a or []) + b for a, b in zip(old.to_pylist(), new.to_pylist())], _MATCH_ARROW)
        counts = pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], counts, new], batch.schema.names)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", pass_words: int = PASS_WORDS,
                      names: tuple[str, str] = ("n_words", "matches")) -> DataFrame:
    """The columns of ``docs`` with its number of words and all longest verbatim matches with benchmark texts.

    A match has at least ``window`` words, or all words of an item that has
    fewer.  It's a stretch of words in which every window is one of the item's, so a
    text that repeats itself has one long match.  Words are runs of ASCII letters, digits and non-ASCII characters,
    lower-cased for A-Z.  ``matches`` lists first word, number of words and item
    id (as text) of each.  Null and empty texts, on either side, have no words
    and match nothing; repeated items and rows are each reported.  Columns that
    are called like a result are replaced by it.
    """
    if not 1 <= window <= DEPTH:
        raise ValueError(f"a window has 1 to {DEPTH} words")
    columns = [c for c in docs.columns if c not in names]
    rows = docs.select(*[F.col(f"`{c}`") for c in columns if c != text], F.col(f"`{text}`"),
                       F.lit(0).cast("long").alias(names[0]), F.lit(None).cast(_MATCH).alias(names[1]))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    items = benchmark.select(F.col(item_id).cast("string"), F.col(item_text)).where(F.length(item_text) > 0)
    for ids, texts in _passes(items, pass_words):
        suffixes = docs.sparkSession.sparkContext.broadcast(BenchmarkSuffixes(ids, texts, window))
        rows = rows.mapInArrow(partial(_searched, suffixes=suffixes), fields)
    return rows.select(*[F.col(f"`{c}`") for c in columns], *names)


def _passes(items: DataFrame, pass_words: int) -> Iterator[tuple[list, pa.Array]]:
    """Benchmark texts in blocks of about ``pass_words`` words; at least one block, which may be empty."""
    ids, texts, size, any_block = [], [], 0, False
    for item, text in items.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text) // 2 + 1
        if size >= pass_words:
            yield ids, pa.array(texts, pa.string())
            ids, texts, size, any_block = [], [], 0, True
    if ids or not any_block:
        yield ids, pa.array(texts, pa.string())


def matched_words(matches: Column) -> Column:
    """How many words lie in at least one match."""
    in_order = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["start"].cast("long").alias("start"), (m["start"] + m["words"]).cast("long").alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(in_order, start, lambda done, m: F.struct(
        F.greatest(done["end"], m["end"]).alias("end"),
        (done["words"] + F.greatest(m["end"] - F.greatest(done["end"], m["start"]), F.lit(0))).alias("words")))["words"]


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` without any verbatim match; rows without text stay."""
    marked = benchmark_matches(docs, benchmark, window, names=("_words", "_matches"))
    return marked.where(F.size("_matches") == 0).drop("_words", "_matches")
