"""A hidden Markov language model, trained with Baum-Welch over Spark partitions.

Every word that occurs often enough has its own probability in each state, with
add-one smoothing.  Rarer words say too little about states: these
probabilities are tied, and each such word has its share of them by its own count.

All rounds cover all training texts.  In the first ones the states part by the most frequent
words, whose emissions are sent to the tasks.  The rounds that follow also count the states of all other words;
their emissions, once they are known, are joined to the documents that have them.  The tasks run the forward-backward recursions over their documents; the expected counts are
summed by word in Spark.  Scoring runs the scaled forward recursion over whole texts.

Word counts cover the whole training corpus.  The most frequent words are
looked up in the tasks; the counts of all others are joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.llm.words import SPACED, split_words, text_blocks, text_column
from opinio.session import work_root

STATES = 8
# Words whose emissions are sent to the tasks (8 bytes a state), and words whose counts are looked up there (16 bytes each).
SYMBOLS = 100_000
LOOKED_UP = 300_000
# Rounds in which only symbols have emissions of their own, and rounds for all words.
SYMBOL_ROUNDS, ROUNDS = 10, 1
# Occurrences from which a word has emissions of its own, unless it is among the SYMBOLS most frequent ones.
OWN_EMISSIONS = 20
# How much the overall share of a state weighs against a word's own occurrences in the first rounds.
PRIOR = 0.5
# Training cuts texts into segments of so many tokens; scoring doesn't.
SEGMENT = 64
_SEGMENTS_AT_ONCE = 4096
_END = np.uint64(0x5BD1E995)
# Stands in a text for a word whose emissions may be joined.
_JOINED = 2**32 - 1


@dataclass
class MarkovModel:
    start: np.ndarray       # by state
    step: np.ndarray        # by state and next state
    emit: np.ndarray        # by symbol and state; in training and scoring, symbol 0 is a word with tied emissions

    @classmethod
    def initial(cls, counts: np.ndarray, states: int) -> MarkovModel:
        """Unigram emissions, tilted at random so that states can part.

        States come in pairs.  A pair lasts, so that pairs part by kind of text, and its
        two states tend to take turns, so that they part by kind of word.
        """
        rng = np.random.default_rng(11)
        emit = (counts[:, None] + 1) * rng.uniform(0.5, 1.5, (len(counts), states))
        pair, same = np.arange(states) // 2, np.eye(states)
        step = rng.uniform(0.5, 1.5, (states, states)) + 10 * states * ((pair[:, None] == pair) * 1.4 - 0.8 * same)
        return cls(np.full(states, 1 / states), step / step.sum(1, keepdims=True), emit / emit.sum(0))

    def log_likelihood(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural log probability of each sequence of symbols, by the scaled forward recursion."""
        size = np.diff(offsets)
        by_size = np.argsort(-size, kind="stable")
        begin, ends = offsets[:-1][by_size], np.sort(size)
        total = np.zeros(len(size))
        # States are rows, so that numpy works along the sequences.
        by_state = np.ascontiguousarray(self.emit.T)
        ahead = np.repeat(self.start[:, None], len(size), 1)
        for t in range(int(size.max(initial=0))):
            active = len(size) - int(np.searchsorted(ends, t, side="right"))
            ahead = ahead[:, :active] * by_state.take(symbols[begin[:active] + t], 1)
            scale = ahead.sum(0)
            total[:active] += np.log(scale)
            ahead /= scale
            ahead = self.step.T @ ahead
        out = np.empty(len(size))
        out[by_size] = total
        return out

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, steps and emissions over all sequences, cut into segments."""
        pieces = -(-np.diff(offsets) // SEGMENT)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(offsets[:-1], pieces) + nth * SEGMENT
        size = np.minimum(np.repeat(offsets[1:], pieces) - begin, SEGMENT)
        # States are rows, so that numpy works along the segments.
        by_state = np.ascontiguousarray(self.emit.T)
        starts, steps, emits = np.zeros_like(self.start), np.zeros_like(self.step), np.zeros_like(by_state)
        # Longest first: the segments that reach a place are then the first ones of a block, and the first block is the largest.
        by_size = np.argsort(-size, kind="stable")
        room = np.empty((2, len(by_state), size[by_size[:_SEGMENTS_AT_ONCE]].sum()))
        for at in range(0, len(begin), _SEGMENTS_AT_ONCE):
            of = by_size[at:at + _SEGMENTS_AT_ONCE]
            active = np.searchsorted(-size[of], -np.arange(size[of[0]]))
            places = [slice(end - n, end) for n, end in zip(active, np.cumsum(active))]
            seen = symbols[np.concatenate([begin[of[:n]] + t for t, n in enumerate(active)])]
            emit, ahead = room[:, :, :len(seen)]
            for row, out in zip(by_state, emit):
                np.take(row, seen, out=out, mode="clip")
            # The first segment of a text starts like a text, the others in any state.
            opens = nth[of] == 0
            now = np.where(opens, self.start[:, None], 1 / len(self.start))
            for here, n in zip(places, active):
                now = np.multiply(now[:, :n], emit[:, here], out=ahead[:, here])
                scale = 1 / now.sum(0)
                now *= scale
                emit[:, here] *= scale
                now = self.step.T @ now
            back = np.ones((len(self.start), len(of)))
            for t in range(len(active) - 1, -1, -1):
                here, n = places[t], active[t]
                ahead[:, here] *= back[:, :n]
                if t:
                    right = emit[:, here]
                    right *= back[:, :n]
                    before = places[t - 1].start
                    steps += self.step * (ahead[:, before:before + n] @ right.T)
                    back[:, :n] = self.step @ right
            starts += ahead[:, places[0]][:, opens].sum(1)
            for total, belief in zip(emits, ahead):
                total += np.bincount(seen, belief, len(total))
        return starts, steps, np.ascontiguousarray(emits.T)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, words, counts = text_column(batch.column(0)), [], []
        for at, end in text_blocks(texts):
            w, c = np.unique(split_words(texts[at:end], SPACED).hashes, return_counts=True)
            words.append(w)
            counts.append(c)
        if not words:
            continue
        merged, back = np.unique(np.concatenate(words), return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(merged.view(np.int64)), pa.array(np.bincount(
            back, np.concatenate(counts)).astype(np.int64))], ["word", "n"])


@dataclass
class _Lookup:
    words: np.ndarray    # hashes, ascending
    counts: np.ndarray
    symbols: np.ndarray  # 0 for words whose emissions are joined


def _encoded(batches, lookup):
    """Symbols of each text and what its looked-up words add to the unigram score; hashes of all other words."""
    known = lookup.value
    for batch in batches:
        texts = text_column(batch.column(3))
        for at, end in text_blocks(texts):
            words = split_words(texts[at:end], SPACED)
            # The end of the text is a token as well.
            tokens = np.insert(words.hashes, words.offsets[1:], _END)
            offsets = words.offsets + np.arange(len(words.offsets))
            owner = np.repeat(np.arange(len(words)), np.diff(offsets))
            near = np.minimum(np.searchsorted(known.words, tokens), max(0, len(known.words) - 1))
            found = known.words[near] == tokens if len(known.words) else np.zeros(len(tokens), bool)
            symbols = np.where(found, known.symbols[near] if len(known.words) else 0, 0).astype(np.uint32)
            score = np.log10(np.where(found, known.counts[near] if len(known.words) else 0, 0) + 1.0)
            tied = np.where(symbols == 0, score, 0)
            rest = np.flatnonzero(~found)
            # Words that may have joined emissions; one that isn't looked up is at most as frequent as the last one that is.
            most = np.where(found, known.counts[near] if len(known.words) else 0, known.counts.min(initial=2**62))
            joined = (symbols == 0) & (most >= OWN_EMISSIONS)
            symbols[joined] = _JOINED
            rare = np.flatnonzero(joined)
            symbol_bytes = [symbols[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            n = end - at
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).slice(at, n) for i in range(3)), pa.array(np.diff(offsets)),
                 pa.array(np.bincount(owner, found, n).astype(np.int64)), pa.array(np.bincount(owner, score, n)),
                 pa.array(np.bincount(owner, tied, n)), pa.array(symbol_bytes, pa.binary()), _lists(tokens, rest, offsets), _lists(tokens, rare, offsets)],
                [str(i) for i in range(10)])


def _lists(tokens: np.ndarray, chosen: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The chosen tokens of each text."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(chosen, offsets).astype(np.int32)),
                                    pa.array(tokens[chosen].view(np.int64)))


_SCORES = "_row long, doc_id long, held_out boolean, n_tokens long, n_known long, unigram double, tied double"
_ENCODED = f"{_SCORES}, symbols binary, others array<long>, rare array<long>"


@dataclass
class _Smoothed:
    """A model and what turns expected counts by state into its emissions.

    Emissions of words without a symbol are divided by their count plus one, which
    is the same in all states.  Scores put it back for the whole text.
    """

    model: MarkovModel
    share: np.ndarray    # of all tokens, by state
    size: float          # tokens, distinct words and one for unknown words

    @classmethod
    def of(cls, start, step, counts: np.ndarray, rare: np.ndarray, distinct: int, tied: tuple[int, int]) -> _Smoothed:
        """From the expected counts of the symbols and the sums of the joined words' counts.

        ``tied`` says how often tied words occur and how many there are.
        """
        by_state = counts.sum(0) + rare + 1e-9
        out = cls(MarkovModel(start, step, counts), by_state / by_state.sum(), by_state.sum() + distinct + 1)
        out.model.emit = out.emissions(counts)
        # All of them together, and one unknown word.
        out.model.emit[0] = (counts[0] / out.share + tied[1] + 1) / out.size / (tied[0] + tied[1] + 1)
        return out

    def emissions(self, counts: np.ndarray) -> np.ndarray:
        return (counts / self.share + 1) / self.size

    def sequences(self, symbols: pa.Array, rare: pa.Array, found: pa.Array | None = None):
        """The model with further symbols for the joined words, these words, and the symbols and offsets of the texts.

        Without ``found``, all words that have no symbol get one with the tied emissions.
        """
        texts = symbols.to_pylist()
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in texts])]).astype(np.int64)
        out = np.frombuffer(b"".join(texts), np.uint32).astype(np.int64)
        joined_at = np.flatnonzero(out == _JOINED)
        out[joined_at] = 0
        hashes = rare.flatten().to_numpy(zero_copy_only=False)
        if found is None:
            words = np.unique(hashes)
            emissions = np.repeat(self.model.emit[:1], len(words), 0)
        else:
            joined = found.flatten()
            words, first = np.unique(joined.field(0).to_numpy(zero_copy_only=False).astype(np.int64), return_index=True)
            packed = np.frombuffer(b"".join(joined.field(1).to_pylist()), np.float16).reshape(-1, len(self.share))
            emissions = packed[first].astype(float) / self.size
        if not len(words) or not len(hashes):
            return self.model, words[:0], out, offsets
        near = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        out[joined_at] = np.where(words[near] == hashes, near + len(self.model.emit), 0)
        emit = np.concatenate([self.model.emit, emissions])
        return MarkovModel(self.model.start, self.model.step, emit), words, out, offsets


_STARTS, _TIED = -1000, -1001


def _expected(batches, model):
    """Sums over the documents of a task: emissions by symbol or (symbol 0) word, steps (-1 - state), starts, all words without a symbol."""
    smoothed, total = model.value, None

    def rows(symbols, words, sums):
        return pa.RecordBatch.from_arrays([pa.array(symbols, pa.int32()), pa.array(words, pa.int64()), *map(pa.array, sums.T.astype(np.float32))],
                                          ["symbol", "word", *(f"s{k}" for k in range(sums.shape[1]))])
    for batch in batches:
        if batch.num_rows:
            extended, words, symbols, offsets = smoothed.sequences(*batch.columns)
            starts, steps, emits = extended.expected_counts(symbols, offsets)
            own = len(smoothed.model.emit)
            emits[0] += emits[own:].sum(0)
            yield rows(np.zeros(len(words), np.int64), words, emits[own:])
            new = starts, steps, emits[:own]
            total = new if total is None else [a + b for a, b in zip(total, new)]
    if total is not None:
        starts, steps, emits = total
        seen = np.flatnonzero(emits.any(1) & (np.arange(len(emits)) > 0))
        keys = np.concatenate([[_STARTS, _TIED], -1 - np.arange(len(steps)), seen])
        yield rows(keys, np.zeros(len(keys), np.int64), np.concatenate([starts[None], emits[:1], steps, emits[seen]]))


def _scored(batches, model):
    for batch in batches:
        if batch.num_rows:
            extended, _, symbols, offsets = model.value.sequences(*batch.columns[7:])
            found = extended.log_likelihood(symbols, offsets) / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns[:7], pa.array(found)], [str(i) for i in range(8)])


def _packed(batches, share):
    """Emissions of joined words from their expected counts, times the model's size; two bytes a state, exact to 0.05 %."""
    for batch in batches:
        counts = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]], 1)
        emissions = np.clip((counts / share + 1) / (counts.sum(1, keepdims=True) + 1), 1e-7, 6e4).astype(np.float16)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in emissions], pa.binary())], ["word", "emissions"])


def _with_emissions(encoded: DataFrame, rare: DataFrame, model: _Smoothed) -> DataFrame:
    """``encoded`` and, as ``found``, the emissions of each row's words that aren't sent to the tasks."""
    packed = rare.mapInArrow(partial(_packed, share=model.share), "word long, emissions binary")
    found = (encoded.select("_row", F.explode(F.array_distinct("rare")).alias("word")).join(packed, "word")
             .groupBy("_row").agg(F.collect_list(F.struct("word", "emissions")).alias("found")))
    return encoded.join(found, "_row", "left")


def _sum_expected(encoded: DataFrame, rare: DataFrame | None, model: _Smoothed, states: int) -> tuple[pd.DataFrame, DataFrame]:
    """One pass over the texts: expected counts by symbol, and those of all other words, which stay in Spark."""
    columns = [f"s{k}" for k in range(states)]
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    # Each task sends its sums of all symbols, so there are as few tasks as keep the cores busy.
    few = encoded.sparkSession.sparkContext.defaultParallelism
    texts = (encoded.select("symbols", "rare") if rare is None
             else _with_emissions(encoded, rare, model).select("symbols", "rare", "found")).coalesce(few)
    sums = (texts.mapInArrow(partial(_expected, model=shared), ", ".join(["symbol int, word long", *(f"{c} float" for c in columns)]))
            .groupBy("symbol", "word").agg(*[F.sum(c).alias(c) for c in columns]))
    # Of the other words, only frequent ones are kept; a word's counts add up to its occurrences.
    sums = sums.where((F.col("symbol") != 0) | (sum(map(F.col, columns[1:]), F.col(columns[0])) > OWN_EMISSIONS - 0.5)).checkpoint()
    shared.destroy()  # the sums are written, so nothing reads it again
    return sums.where("symbol != 0").drop("word").toArrow().to_pandas().set_index("symbol"), sums.where("symbol = 0").drop("symbol")


def train(encoded: DataFrame, counts: np.ndarray, distinct: int, tied: tuple[int, int], states: int = STATES,
          symbol_rounds: int = SYMBOL_ROUNDS, rounds: int = ROUNDS) -> tuple[_Smoothed, DataFrame | None]:
    """Baum-Welch: the model, and the expected counts by state of the words that are joined (none if null).

    ``counts`` are those of the symbols, of which 0 stands for all other words,
    ``distinct`` is the number of all words, and ``tied`` says how often words
    without a symbol occur and how many there are.
    """
    columns = [f"s{k}" for k in range(states)]
    first = MarkovModel.initial(counts, states)
    tilt = np.random.default_rng(12).uniform(0.5, 1.5, (len(counts), states))
    start, step, shares = first.start, first.step, tilt / tilt.sum(1, keepdims=True)
    model = _Smoothed.of(start, step, counts[:, None] * shares, np.zeros(states), distinct, tied)
    tied_only = encoded.select("symbols", F.array().cast("array<long>").alias("rare"))
    rare = None
    for number in range(symbol_rounds + rounds):
        whole = number >= symbol_rounds
        own, words = _sum_expected(encoded if whole else tied_only, rare, model, states)
        if own.empty:
            continue
        step = own.reindex([-1 - k for k in range(states)]).fillna(0).to_numpy() + 0.01
        step, start = step / step.sum(1, keepdims=True), own.loc[_STARTS].to_numpy() + 0.01
        start = start / start.sum()
        found = own.reindex(range(len(counts))).fillna(0).to_numpy()
        found[0] = own.loc[_TIED].to_numpy()
        if not whole:
            # All occurrences of a word are dealt to the states as this round expects them.
            overall = found.sum(0) / max(found.sum(), 1)
            shares = (found + PRIOR * overall) / (found.sum(1, keepdims=True) + PRIOR)
            model = _Smoothed.of(start, step, counts[:, None] * shares, np.zeros(states), distinct, tied)
            continue
        sums = words.agg(F.count("*"), *map(F.sum, columns)).first()
        rare, joined = words if sums[0] else None, np.array([x or 0.0 for x in sums[1:]])
        # What the joined words don't account for belongs to the tied ones.
        found[0] = np.maximum(found[0] - joined, 0)
        model = _Smoothed.of(start, step, found, joined, distinct, (round(found[0].sum()), tied[1] - sums[0]))
    return model, rare


def score_texts(docs: DataFrame, held_out: Column, states: int = STATES, symbols: int = SYMBOLS,
                looked_up: int = LOOKED_UP, symbol_rounds: int = SYMBOL_ROUNDS, rounds: int = ROUNDS) -> DataFrame:
    """Per row: the probability of its whole text under the model and under add-one unigrams.

    The rows where ``held_out`` doesn't hold train both.  Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (the end of the text is one), ``n_known`` (seen in
    training), ``train_tokens``, and log10 probabilities ``base_score`` and ``score``.
    Null texts are empty.  Without training rows all words are unknown.
    """
    work_root(docs.sparkSession)  # where checkpoints go
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("long"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    training = rows.where(~F.col("held_out"))
    counts = training.select("text").mapInArrow(_counted, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")).checkpoint()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = training.count()
    total, distinct = words + texts, distinct + (texts > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(looked_up).toArrow().to_pandas()
    hashes = np.append(top["word"].to_numpy(np.int64).view(np.uint64), _END)
    number = np.append(top["n"].to_numpy(np.int64), texts)
    # Symbol 1 is the end of a text; the most frequent words follow.
    symbol = np.append(np.where(np.arange(len(top)) < symbols, np.arange(len(top)) + 2, 0), 1)
    if not texts:
        hashes, number, symbol = hashes[:0], number[:0], symbol[:0]
    by_hash = np.argsort(hashes)
    own = np.zeros(min(symbols, len(top)) + 2)
    np.add.at(own, symbol[symbol > 0], number[symbol > 0])
    tied = int(total - own.sum()), int(distinct - min(symbols, len(top)) - (texts > 0))
    own[0] = tied[0]
    lookup = context.broadcast(_Lookup(hashes[by_hash], number[by_hash], symbol[by_hash]))
    encoded = rows.mapInArrow(partial(_encoded, lookup=lookup), _ENCODED).checkpoint()
    model, rare = train(encoded.where("not held_out"), own, distinct, tied, states, symbol_rounds, rounds)
    known = encoded.withColumn("rare", F.array().cast("array<long>")) if rare is None else _with_emissions(encoded, rare, model)
    scored = known.select(*[c.split()[0] for c in _SCORES.split(", ")], "symbols", "rare", *["found"] * (rare is not None)).mapInArrow(
        partial(_scored, model=context.broadcast(model)), f"{_SCORES}, likelihood double")
    # Words beyond the looked-up ones get their counts by a join.
    others = (encoded.select("_row", F.explode("others").alias("word")).join(counts, "word").groupBy("_row")
              .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(others, "_row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("unigram") + more - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("likelihood") + F.col("tied") + more).alias("score"))
