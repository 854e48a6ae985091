"""Language identification with interpolated Kneser-Ney character models.

One character model per language, over the letters of single words.  All
languages share one table per n-gram order: an array of hashes in ascending
order and, beside it, each language's log probability.  A text goes to the
language with the lowest cross-entropy per character; texts that fit no
language are rejected by a limit calibrated on labelled texts that the models
haven't seen.

Training counts are made by Spark.  Scoring is one narrow pass: each block of
texts scores its distinct words once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.llm.words import LETTERS, split_words, text_blocks, text_column

ORDER = 5
# About so many labelled texts of each language are fitted, and a quarter as many calibrate the rejection.
TEXTS_PER_LANGUAGE = 1500
# Longest letter run that is one training word; longer runs are cut into pieces.
LONGEST_WORD = 40
# Share of the calibration texts that the limit accepts, and what is added to it (nats a character).
ACCEPTED, MARGIN = 0.999, 0.5
# Short texts vary more: this over the root of the number of characters is added for them.
SHORT = 8.0
UNKNOWN = "und"
_CHARACTERS = 1 << 17  # the lowest order spreads what is left over so many characters

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(codes: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n characters up to and including each end."""
    total = np.full(len(ends), n, np.uint64)
    for back in range(n - 1, -1, -1):
        total *= _FACTOR
        total += codes[ends - back]
    return total


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@dataclass
class LanguageModels:
    """Log probabilities of all languages by n-gram hash."""

    languages: list[str]
    grams: list[np.ndarray]      # by order - 1: hashes, ascending
    scores: list[np.ndarray]     # by order - 1: a row of log probabilities for each hash
    contexts: list[np.ndarray]   # by order - 1: hashes of the n - 1 characters before
    backoffs: list[np.ndarray]   # by order - 1: log weights of the next lower order after each context
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def window_scores(self, codes: np.ndarray, ends: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Log probability of the characters at ``ends``; ``order`` is the longest gram that lies within the word."""
        out = np.zeros((len(ends), len(self.languages)))
        todo = np.arange(len(ends))
        for n in range(len(self.grams), 0, -1):
            fits = order[todo] >= n
            now, later = todo[fits], todo[~fits]
            known, at = _find(self.grams[n - 1], _gram_hashes(codes, ends[now], n))
            out[now[known]] += self.scores[n - 1][at[known]]
            missed = now[~known]
            if n == 1:
                out[missed] += self.backoffs[0][0] - np.log(_CHARACTERS)
            else:
                seen, at = _find(self.contexts[n - 1], _gram_hashes(codes, ends[missed] - 1, n - 1))
                out[missed[seen]] += self.backoffs[n - 1][at[seen]]
            todo = np.concatenate([missed, later])
        return out

    def word_scores(self, lines: str) -> tuple[np.ndarray, np.ndarray]:
        """For each line's letters their log probability in every language and the number of scored characters.

        Each line holds one word.  Only letters count; whatever stands between
        them parts them like a space, and each letter run is scored with the
        space that ends it.
        """
        codes = _codes("\n" + lines.lower())
        line = np.cumsum(codes == 10) - 1
        letter = _letters()[codes]
        codes[~letter] = 32
        # Characters since the gap that opens the run, the gap included.
        gaps = np.flatnonzero(~letter)
        before = np.searchsorted(gaps, np.arange(len(codes))) - 1
        inside = np.arange(len(codes)) - gaps[np.maximum(before, 0)]
        scored = np.flatnonzero((inside > 0) & (letter | (inside > 1)))
        order = np.minimum(inside[scored] + 1, len(self.grams))
        # A line's closing gap may be the next line's opening one.
        owner = line[scored - 1]
        scores = self.window_scores(codes, scored, order)
        count = int(line[-1]) + 1
        sums = np.stack([np.bincount(owner, scores[:, k], count) for k in range(scores.shape[1])], 1)
        return sums[:-1], np.bincount(owner, minlength=count)[:-1]

    def text_scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy (nats a character) of each text in each language, and its scored characters."""
        texts = text_column(column)
        entropy, size = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for at, end in text_blocks(texts):
            words = split_words(texts[at:end], LETTERS)
            _, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            scores, counts = self.word_scores(words.lines(first))
            owner = words.owner()
            size[at:end] = np.bincount(owner, counts[back], end - at)
            for k in range(len(self.languages)):
                entropy[at:end, k] = -np.bincount(owner, scores[back, k], end - at) / np.maximum(size[at:end], 1)
        return entropy, size


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


def labelled_sample(docs: DataFrame, text: str, label: str, rows: int, seed: int = 0) -> DataFrame:
    """About ``rows`` texts of each label, chosen by a hash of the text: ``lang, text``."""
    known = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(label).alias("lang"), F.col(text).alias("text"))
    counts = known.groupBy("lang").count().collect()
    spot = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], int(1e6 * rows / r["count"]) + 1)]) \
        if counts else F.create_map(F.lit(""), F.lit(0))
    return known.where(spot < share[F.col("lang")])


def fit_language_models(labelled: DataFrame, calibration: DataFrame, order: int = ORDER) -> LanguageModels:
    """Models of all labels in ``labelled`` (``lang, text``), with limits from ``calibration`` (likewise).

    Spark counts words and n-grams; only the n-grams come to the driver.  Their
    number is bounded by the size of the sample.
    """
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{1,{LONGEST_WORD}}}"), F.lit(0)))
    words = labelled.select("lang", word.alias("word")).groupBy("lang", "word").count()
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    # The window of each character but the first, cut at the start of the word.
    gram = F.explode(F.transform(F.sequence(F.lit(2), F.length("word") + 2), lambda i: F.struct(
        F.substring(padded, F.greatest(i - order + 1, F.lit(1)), F.least(i, F.lit(order))).alias("gram"))))
    grams = (words.select("lang", "count", gram.alias("g")).groupBy("lang", "g.gram")
             .agg(F.sum("count").alias("n")).toArrow().to_pandas())
    models = _kneser_ney(grams, order)
    if models.languages:
        rows = calibration.select("lang", "text").mapInArrow(
            partial(_entropies, models=labelled.sparkSession.sparkContext.broadcast(models)), "lang string, entropy double")
        limits = {r["lang"]: r["limit"] for r in rows.groupBy("lang").agg(
            F.percentile_approx("entropy", ACCEPTED).alias("limit")).collect()}
        most = max(limits.values(), default=np.inf)
        models.limits = np.array([limits.get(x, most) + MARGIN for x in models.languages])
    return models


def _entropies(batches, models):
    for batch in batches:
        entropy, size = models.value.text_scores(batch.column(1))
        known = pa.array(size > 0)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(entropy.min(1))], ["lang", "entropy"]).filter(known)


def _kneser_ney(grams: pd.DataFrame, order: int) -> LanguageModels:
    """Interpolated Kneser-Ney estimates from the counts of each character's longest window."""
    languages = sorted(grams["lang"].unique())
    if not languages:
        return LanguageModels([], [], [], [], [])
    # By order: counts of the longest windows, and below them in how many different ways a gram is continued to the left.
    by_order: list[pd.DataFrame] = [pd.DataFrame()] * order
    longer = None
    for n in range(order, 0, -1):
        own = grams[grams["gram"].str.len() == n][["lang", "gram", "n"]]
        if longer is not None:
            left = longer[["lang"]].assign(gram=longer["gram"].str[1:], n=1)
            own = pd.concat([own, left])
        longer = own.groupby(["lang", "gram"], as_index=False)["n"].sum()
        by_order[n - 1] = longer
    models = LanguageModels(languages, [], [], [], [])
    for n, table in enumerate(by_order, 1):
        discount = 0.75
        table = table.assign(context=table["gram"].str[:-1])
        counts = table.pivot(index="gram", columns="lang", values="n").reindex(columns=languages).fillna(0)
        total = table.pivot_table(index="context", columns="lang", values="n", aggfunc="sum").reindex(columns=languages)
        kinds = table.pivot_table(index="context", columns="lang", values="n", aggfunc="count").reindex(columns=languages)
        backoff = (discount * kinds / total).fillna(1.0)
        context = counts.index.str[:-1]
        lower = np.full(counts.shape, 1 / _CHARACTERS)
        if n > 1:
            known, at = _find(models.grams[-1], _hashes(counts.index.str[1:], n - 1))
            lower = np.where(known[:, None], np.exp(models.scores[-1][at]), lower)
        share = np.maximum(counts.to_numpy() - discount, 0) / total.reindex(context).fillna(1).to_numpy()
        scores = np.log(share + backoff.reindex(context).to_numpy() * lower)
        hashes = _hashes(counts.index, n)
        by_hash = np.argsort(hashes)
        models.grams.append(hashes[by_hash])
        models.scores.append(scores[by_hash])
        hashes = _hashes(backoff.index, n - 1) if n > 1 else np.zeros(1, np.uint64)
        by_hash = np.argsort(hashes)
        models.contexts.append(hashes[by_hash])
        models.backoffs.append(np.log(backoff.to_numpy())[by_hash])
    return models


def _hashes(grams: pd.Index, n: int) -> np.ndarray:
    """Hashes of strings of n characters each."""
    if not len(grams):
        return np.zeros(0, np.uint64)
    codes = _codes("".join(grams))
    return _gram_hashes(codes, np.arange(n - 1, len(codes), n), n)


def _identified(batches, models, at):
    models = models.value
    for batch in batches:
        if not batch.num_rows:
            continue
        if models.languages:
            entropy, size = models.text_scores(batch.column(at))
            best = entropy.argmin(1)
            # How far ahead the best language is after eight characters, as a share of all.
            ahead = np.exp(-8 * (entropy - entropy.min(1)[:, None]))
            score = 1 / ahead.sum(1)
            fits = (entropy.min(1) <= models.limits[best] + SHORT / np.sqrt(np.maximum(size, 1))) & (size > 0)
            names = np.where(size > 0, np.array(models.languages, object)[best], UNKNOWN)
            score = np.where(size > 0, score, 0.0)
        else:
            names, score, fits = ([UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), np.zeros(batch.num_rows, bool))
        columns = [c for i, c in enumerate(batch.columns) if i != at]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(score), pa.array(fits)],
                                         [str(i) for i in range(len(columns) + 3)])


def identify_language(docs: DataFrame, models: LanguageModels, text: str = "text", keep: list[str] | None = None,
                      names: tuple[str, str, str] = ("lang_pred", "score", "accepted")) -> DataFrame:
    """The columns ``keep`` (default: all but the text) with language, score (0 to 1) and whether the text is accepted.

    Null texts and texts without a letter get ``und``, 0.0 and false, as do
    all texts if no label was learned.  Whole texts are read.  Kept columns
    that are called like a result are replaced by it.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != text and c not in names]
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).alias("_text"))
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]),
                        f"`{names[0]}` string, `{names[1]}` double, `{names[2]}` boolean"])
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return rows.mapInArrow(partial(_identified, models=shared, at=len(keep)), fields)


def learn_from(docs: DataFrame, usable: Column, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels:
    """Models from the ``text`` and ``lang`` of the usable rows; every fifth of these calibrates the rejection."""
    rows = docs.where(usable)
    fifth = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0
    return fit_language_models(labelled_sample(rows.where(~fifth), "text", "lang", texts_per_language),
                               labelled_sample(rows.where(fifth), "text", "lang", texts_per_language // 4))
