"""Document quality from its lines: a linear-chain conditional random field marks each line as good or bad.

A line is described by the characters it consists of, and by those of the
lines before and after it.  The field also learns how often good and bad
lines follow each other.  Its marginals come from forward and backward
recursions, which are products of 2 x 2 matrices and so can be formed for
all lines of many texts at once.  The quality of a document is the share of
its text that stands in good lines, each counted by its marginal.

Only documents are labelled, so a line has the label of its document while
the field is fitted.  Each task fits the field to its own documents, the
parameters are averaged, and the next round starts from the average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.llm.words import SPACED, split_words, text_blocks, text_column
from opinio.session import work_root

# Labelled documents of each label that the field is fitted to.
TEXTS_PER_LABEL = 4000
# Texts whose lines are described together, unless one is longer.
BLOCK_BYTES = 1 << 19
SHARDS, ROUNDS, STEPS = 8, 3, 60
PENALTY = 1e-3

_SYMBOLS = [c for c in range(33, 127) if not chr(c).isalnum()]
_KINDS = 5 + len(_SYMBOLS)
# The kind of each byte: small and capital letters, digits, white space, other characters, then each ASCII sign.
_KIND_OF = np.full(256, _KINDS, np.int64)
_KIND_OF[ord("a"):ord("z") + 1] = 0
_KIND_OF[ord("A"):ord("Z") + 1] = 1
_KIND_OF[ord("0"):ord("9") + 1] = 2
_KIND_OF[list(b" \t\n\x0b\x0c\r")] = 3
_KIND_OF[192:] = 4
_KIND_OF[_SYMBOLS] = np.arange(5, _KINDS)
# Shares of the kinds, then length, share of words that equal the one before, and share of different words.
_FEATURES = _KINDS + 3


def _repetition(column: pa.Array, starts: np.ndarray) -> np.ndarray:
    """For each line the share of words that equal the one before, and the share of different words."""
    words = split_words(column, SPACED)
    line = np.searchsorted(starts, words.starts, side="right") - 1
    total = np.maximum(np.bincount(line, minlength=len(starts)), 1)
    again = (words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1])
    order = np.lexsort((words.hashes, line))
    hashes, owner = words.hashes[order], line[order]
    copies = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    return np.stack([np.bincount(line[1:][again], minlength=len(starts)) / total,
                     1 - np.bincount(owner[1:][copies], minlength=len(starts)) / total], 1)


@dataclass
class Lines:
    """The lines of some texts that aren't blank; those of text i are ``offsets[i]`` to ``offsets[i + 1]``."""

    features: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Lines:
        """The lines of a ``text_column``."""
        if not len(column):
            return cls(np.zeros((0, _FEATURES), np.float32), np.zeros(0, np.int64), np.zeros(1, np.int64))
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
        bounds = bounds - bounds[0]
        opens = np.zeros(len(data) + 1, bool)
        opens[1:] = data == 10
        opens[bounds] = True
        opens = opens[:-1]
        starts = np.flatnonzero(opens)
        kinds = (np.cumsum(opens) - 1) * (_KINDS + 1) + _KIND_OF[data]
        counts = np.bincount(kinds, minlength=len(starts) * (_KINDS + 1)).reshape(len(starts), _KINDS + 1)[:, :_KINDS]
        sizes = counts.sum(1)
        filled = sizes > counts[:, 3]
        counts, sizes = counts[filled], sizes[filled]
        features = np.empty((len(sizes), _FEATURES), np.float32)
        np.sqrt(counts / sizes[:, None], out=features[:, :_KINDS], casting="same_kind")
        features[:, _KINDS] = np.log1p(sizes) / 5
        features[:, _KINDS + 1:] = _repetition(column, starts[filled])
        return cls(features, sizes, np.searchsorted(starts[filled], bounds))

    def first(self) -> np.ndarray:
        """For each line whether it is the first of its text."""
        first = np.zeros(len(self.sizes) + 1, bool)
        first[self.offsets] = True
        return first[:-1]


# Keeps products of strong opposite evidence apart from 0.
_LEAST = 1e-100


def running_products(m: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each place the product of all matrices from the first of its run up to it, scaled to a largest entry of 1."""
    at = np.arange(len(m))
    left = at - np.maximum.accumulate(np.where(first, at, 0))
    m, step = m.copy(), 1
    while (more := np.flatnonzero(left >= step)).size:
        a, b = m[more - step], m[more]
        product = a[:, :, :1] * b[:, :1, :] + a[:, :, 1:] * b[:, 1:, :]
        m[more] = np.maximum(product / product.max(axis=(1, 2), keepdims=True), _LEAST)
        step *= 2
    return m


@dataclass
class LineField:
    """Weights of a line's own features and of those of the lines before and after it, a bias, and scores of label pairs."""

    weights: np.ndarray
    bias: float
    pairs: np.ndarray

    @classmethod
    def of(cls, v: np.ndarray) -> LineField:
        """The field whose parameters stand one after another in ``v``."""
        return cls(v[:-5].reshape(3, _FEATURES), float(v[-5]), v[-4:].reshape(2, 2))

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """The probability that each line is good, and those of its label with the one before (0 for first lines)."""
        first = lines.first()
        own, before, after = (lines.features @ w for w in self.weights)
        score = self.bias + own
        score[1:] += np.where(first[1:], 0, before[:-1])
        score[:-1] += np.where(first[1:], 0, after[1:])
        score = np.clip(score, -200, 200)
        m = np.empty((len(score), 2, 2))
        m[:] = np.exp(self.pairs - self.pairs.max())
        m[first] = 1
        m *= np.exp(np.minimum(np.stack([-score, score], 1), 0))[:, None, :]
        forward = running_products(m, first)[:, 0]
        # From behind, each line takes the matrix of the one that follows it.
        last = np.append(first[1:], True)[:len(m)]
        follow = np.append(m[1:], np.ones((1, 2, 2)), 0)[:len(m)]
        follow[last] = 1
        backward = running_products(follow[::-1].transpose(0, 2, 1), last[::-1])[::-1].sum(1)
        both = forward * backward
        pairs = np.zeros_like(m)
        pairs[1:] = forward[:-1, :, None] * m[1:] * backward[1:, None, :]
        pairs[first] = 0
        return both[:, 1] / both.sum(1), pairs / np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)

    def quality(self, lines: Lines) -> np.ndarray:
        """The share of each text that stands in good lines; one without lines has that of a line without features."""
        total = np.concatenate([[0], np.cumsum(lines.sizes)])[lines.offsets]
        good = np.concatenate([[0], np.cumsum(lines.sizes * self.marginals(lines)[0])])[lines.offsets]
        none = 1 / (1 + np.exp(-self.bias))
        return np.clip(np.where(np.diff(total) > 0, np.diff(good) / np.maximum(np.diff(total), 1), none), 0, 1)


def gradient(v: np.ndarray, lines: Lines, good: np.ndarray) -> np.ndarray:
    """How the mean log probability of the labels changes with each parameter.

    Both labels have the same weight, and so have all texts of a label.
    """
    count = np.diff(lines.offsets)
    label = np.repeat(good, count)
    texts = np.bincount(good[count > 0].astype(int), minlength=2)
    share = np.repeat(1 / np.maximum(count * texts[good.astype(int)] * (texts > 0).sum(), 1), count)
    first = lines.first()
    marginal, pairs = LineField.of(v).marginals(lines)
    rest = (label - marginal) * share
    inner = np.where(first[1:], 0, 1)
    joined = ~first * share
    seen = np.bincount(label.astype(int), weights=joined, minlength=2)
    return np.concatenate([rest @ lines.features, (rest[1:] * inner) @ lines.features[:-1],
                           (rest[:-1] * inner) @ lines.features[1:], [rest.sum()],
                           (np.diag(seen) - np.tensordot(share, pairs, 1)).ravel()]) - PENALTY * v


def _climb(v: np.ndarray, lines: Lines, good: np.ndarray) -> np.ndarray:
    """Follow the gradient, each parameter at its own pace."""
    mean, square = np.zeros_like(v), np.zeros_like(v)
    for step in range(1, STEPS + 1):
        g = gradient(v, lines, good)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        v = v + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return v


def _joined(column: pa.Array) -> Lines:
    blocks = [Lines.of(column.slice(a, b - a)) for a, b in text_blocks(column, BLOCK_BYTES)]
    before = np.cumsum([0, *(len(b.sizes) for b in blocks)])
    return Lines(np.concatenate([b.features for b in blocks]), np.concatenate([b.sizes for b in blocks]),
                 np.concatenate([[0], *(b.offsets[1:] + n for b, n in zip(blocks, before))]))


def _fitted(batches: Iterator[pa.RecordBatch], start: np.ndarray) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if b.num_rows]
    if batches:
        table = pa.Table.from_batches(batches)
        lines = _joined(text_column(table["text"]))
        v = _climb(start, lines, table["good"].to_numpy().astype(float))
        yield pa.RecordBatch.from_arrays([pa.array([v.tolist()]), pa.array([table.num_rows])], ["v", "n"])


def fit_line_field(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "quality",
                   texts_per_label: int = TEXTS_PER_LABEL) -> LineField:
    """A field fitted to about ``texts_per_label`` texts whose label ``good`` is 1, and as many whose label is another.

    ``labels`` say which ``key`` has which label; the largest of several counts.  The
    texts are chosen by key before any text is read.  Null labels and texts are
    left out.  Without any rows, all texts have a quality of one half.
    """
    work_root(docs.sparkSession)
    known = labels.where(F.col(key).isNotNull() & F.col(good).isNotNull()).groupBy(key).agg(
        F.max((F.col(good) == 1).cast("int")).alias("good"))
    counts = {r.good: r["count"] for r in known.groupBy("good").count().collect()}
    spot = F.pmod(F.xxhash64(key), F.lit(1_000_000))
    most = {k: int(1e6 * texts_per_label / n) + 1 for k, n in counts.items()}
    # The number of chosen keys is bounded by the parameter, so they can be sent to all tasks.
    chosen = F.broadcast(known.where(spot < F.when(F.col("good") == 1, most.get(1, 0)).otherwise(most.get(0, 0))))
    chosen = docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text")).join(chosen, key).select("text", "good")
    sample = chosen.repartition(SHARDS, F.xxhash64("text", F.lit(1))).sortWithinPartitions(F.xxhash64("text")).checkpoint()
    v = np.zeros(3 * _FEATURES + 5)
    for _ in range(ROUNDS):
        found = sample.mapInArrow(partial(_fitted, start=v), "v array<double>, n long").collect()
        if found:
            v = np.average([r.v for r in found], axis=0, weights=[r.n for r in found])
    return LineField.of(v)


def _scored(batches: Iterator[pa.RecordBatch], model: LineField, at: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = text_column(batch.column(at))
        scores = [model.quality(Lines.of(column.slice(a, b - a))) for a, b in text_blocks(column, BLOCK_BYTES)]
        columns = [c for i, c in enumerate(batch.columns) if i != at]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate([np.zeros(0), *scores]))],
                                         [str(i) for i in range(len(columns) + 1)])


def text_quality(docs: DataFrame, model: LineField, text: str = "text", name: str = "score") -> DataFrame:
    """All columns but the text, and the quality of the whole text (0 to 1); a column that is called ``name`` is replaced.

    Null, empty and blank texts have no lines, and so get the score of a line that nothing is known about.
    """
    keep = [c for c in docs.columns if c not in (text, name)]
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).alias("_text"))
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]), f"`{name}` double"])
    return rows.mapInArrow(partial(_scored, model=model, at=len(keep)), fields)
