"""URL filter: rules first, then a classifier over segmented host names and paths.

Host names run words together (``cheappills``).  Unigram counts from the pages'
own text give each split of a name a probability, and the Viterbi algorithm
finds the best one.  The words of hosts and paths are then scored by
multinomial naive Bayes, learned from hosts that hold unwanted words and from
those the rules decide.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.llm.words import LETTERS, split_words, text_blocks, text_column

# Longest rule first decides: action, host and path.
Rule = tuple[str, str, str]
# Words of which one in a host marks it as unwanted, for learning.
UNWANTED = ["adult", "casino", "betting", "pills", "viagra", "porn", "xxx", "escort", "warez", "torrent"]
LONGEST_WORD = 20
# Least share of the text that an unwanted word counts as, so that its parts don't outweigh it in a text of any size.
UNWANTED_SHARE = 1e-5
# Word weights that are broadcast; more are joined by a shuffle.
BROADCAST_WEIGHTS = 500_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Action and text of the longest rule that fits the host or a parent domain and the start of the path."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for action, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(action).alias("verdict"), F.lit(domain + start).alias("rule"))).otherwise(found)
    return found


def _word_counts(batches):
    for batch in batches:
        texts = text_column(batch.column(0))
        for at, end in text_blocks(texts):
            words = split_words(texts[at:end], LETTERS)
            short = np.flatnonzero(words.ends - words.starts <= LONGEST_WORD)
            _, first, counts = np.unique(words.hashes[short], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.lines(short[first]).split("\n")[:-1], pa.string()),
                                              pa.array(counts)], ["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts in the first column, for words of letters up to a length."""
    return texts.mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _best_split(name: str, words: list, total: float) -> list[str]:
    """The most probable words; letters that no word covers cost more than any word."""
    ending: dict[int, list] = {}
    for word in words:
        ending.setdefault(word["end"], []).append((word["end"] - len(word["word"]), math.log(word["n"] / total)))
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1][0] - math.log(total) - 5, end - 1)]
        options += [(best[start][0] + p, start) for start, p in ending.get(end, ())]
        best.append(max(options))
    out, end = [], len(name)
    while end:
        start = best[end][1]
        # Uncovered letters in a row are one word.
        if out and end - start == 1 and out[-1][1]:
            out[-1] = (name[start] + out[-1][0], True)
        else:
            out.append((name[start:end], end - start == 1))
        end = start
    return [w for w, _ in reversed(out)]


def segment_names(names: DataFrame, counts: DataFrame, listed: Sequence[str] = ()) -> DataFrame:
    """``name, words`` for the distinct ``name`` values, split by the unigrams ``word, n`` with add-one smoothing.

    ``listed`` words count as at least ``UNWANTED_SHARE`` of the text, also if it doesn't have them.
    """
    names = names.where("name != ''").distinct()
    counts = counts.checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total += distinct + len(listed) + 1
    least = max(1.0, total * UNWANTED_SHARE)
    more = names.sparkSession.createDataFrame([(w, least) for w in listed], "word string, n double")
    counts = counts.select("word", (F.col("n") + 1.0).alias("n")).union(more).groupBy("word").agg(F.max("n").alias("n"))
    ends = F.explode(F.sequence(F.lit(1), F.length("name")))
    parts = names.select("name", ends.alias("end")).select("name", "end", F.explode(F.transform(
        F.sequence(F.lit(1), F.least("end", F.lit(LONGEST_WORD))),
        lambda n: F.substring("name", F.col("end") - n + 1, n))).alias("word"))
    known = parts.join(counts, "word").groupBy("name").agg(
        F.collect_list(F.struct("end", "word", "n")).alias("known"))

    def split(batches):
        for batch in batches:
            yield pd.DataFrame({"name": batch["name"], "words": [
                _best_split(n, w if w is not None else [], total) for n, w in zip(batch["name"], batch["known"])]})

    return names.join(known, "name", "left").mapInPandas(split, "name string, words array<string>")


def filter_urls(pages: DataFrame, rules: Sequence[Rule], unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and the ``host_words`` of each page.

    ``pages`` has ``page_id, url, html``.  The text of all pages teaches how
    names are split.  URLs without a host are allowed unless learned otherwise.
    Rows stay as they are: repeated pages and ids are each judged.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    label = F.explode(F.split("host", r"[^\p{L}]+"))
    visible = pages.select(F.regexp_replace("html", r"<[^<>]*+>", " "))
    names = segment_names(rows.select("host").distinct().select(label.alias("name")), word_counts(visible), unwanted)
    urls = rows.select("host", "path", "found").distinct().withColumn("url", F.struct("host", "path"))
    by_host = (urls.select("host").distinct().select("host", F.posexplode(F.split("host", r"[^\p{L}]+")).alias("i", "name"))
               .join(names, "name").groupBy("host").agg(F.flatten(F.transform(F.array_sort(F.collect_list(
                   F.struct("i", "words"))), lambda x: x["words"])).alias("host_words")))
    urls = urls.join(by_host, "host", "left").withColumn("host_words", F.coalesce("host_words", F.array().cast("array<string>")))
    bad = F.arrays_overlap("host_words", F.array(*map(F.lit, unwanted)))
    # Numbers in paths are one word.
    in_path = F.filter(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", " 0 "), r"[^\p{L}0]+"), lambda w: w != "")
    words = F.concat(F.col("host_words"), F.transform(in_path, lambda w: F.concat(F.lit("/"), w)))
    urls = urls.select("host", "path", "host_words", words.alias("words"),
                       F.when(bad, "block").otherwise(F.coalesce(F.col("found.verdict"), F.lit("allow"))).alias("label"))
    urls = urls.checkpoint()
    tokens = urls.select("host", "path", "label", F.explode("words").alias("word"))
    seen = tokens.groupBy("word").agg(F.count_if(F.col("label") == "block").alias("block"),
                                      F.count_if(F.col("label") == "allow").alias("allow")).checkpoint()
    block, allow, distinct = seen.agg(F.coalesce(F.sum("block"), F.lit(0)), F.coalesce(F.sum("allow"), F.lit(0)),
                                      F.count("*")).first()
    priors = {r["label"]: r["count"] for r in urls.groupBy("label").count().collect()}
    prior = math.log((priors.get("block", 0) + 1) / (priors.get("allow", 0) + 1))
    weight = F.log((F.col("block") + 1.0) / (block + distinct + 1)) - F.log((F.col("allow") + 1.0) / (allow + distinct + 1))
    weights = seen.select("word", weight.alias("weight"))
    if distinct <= BROADCAST_WEIGHTS:
        weights = F.broadcast(weights)
    scores = tokens.join(weights, "word").groupBy("host", "path").agg(F.sum("weight").alias("score"))
    judged = urls.select("host", "path", "host_words").join(scores, ["host", "path"], "left")
    verdict = F.when(F.coalesce("score", F.lit(0.0)) + prior > 0, "block").otherwise("allow")
    return rows.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), verdict).alias("verdict"), "host_words")
