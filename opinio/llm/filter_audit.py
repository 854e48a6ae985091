"""How document filters interact: what each one removes, repeats or loses in every order of applying them.

Each document has a mask with a bit for every filter that it fails.  A mask
settles what happens to its documents at each step of each order, so it stands
for a big integer with one field per step: 1 if the step removes the document.
The sum of these integers over the documents of a part holds all counts at once.
Fields are 64 bits wide, so no count can run over into the next one.

Documents are counted by part, mask and label before anything is summed, so
a part needs a few rows, however many documents it has.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_BITS = 64
# Sums over all documents of a part, over the good and over the toxic ones.
_SUMS = {"all": "documents", "good": "good", "toxic": "toxic"}
_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
           "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """Four filters of texts, true where a text fails: A few words, B repeated words, C capitals, D unusual signs.

    A null text counts as empty.  Words stand between white space and differ by case.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)).cast("long") * 100 < F.size(words).cast("long") * 80,
        "C": F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") * 100 > F.length(text).cast("long") * 10,
        "D": text.rlike("[#$%&*|]"),
    }


def with_later_copies(docs: DataFrame, key: str, text: str, name: str) -> DataFrame:
    """Replace ``text`` by its hash and add whether any row with a smaller ``key`` has the same text.

    The first row of each text is looked up by its own key, so a text with
    many copies makes no large group in the join.  A row without a key is no later copy.
    """
    rows = docs.withColumn(text, F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)))
    firsts = rows.groupBy(text).agg(F.min(key).alias(key)).withColumn("_first", F.lit(True))
    return rows.join(firsts, [key, text], "left").withColumn(
        name, F.col("_first").isNull() & F.col(key).isNotNull()).drop("_first")


def _orders(filters: str) -> list[str]:
    return ["".join(order) for order in permutations(filters)]


def packed_outcomes(filters: str, mask: int) -> int:
    """The integer of a mask: the field of step s of order o, at ``o * len(filters) + s``, is 1 if it removes the document."""
    packed = 0
    for number, order in enumerate(_orders(filters)):
        step = next((s for s, f in enumerate(order) if mask >> filters.index(f) & 1), None)
        if step is not None:
            packed |= 1 << FIELD_BITS * (number * len(filters) + step)
    return packed


def unpack(packed: int, filters: str) -> np.ndarray:
    """(order, step) counts of a sum of packed integers."""
    orders = _orders(filters)
    data = packed.to_bytes(len(orders) * len(filters) * FIELD_BITS // 8, "little")
    return np.frombuffer(data, "<i8").reshape(len(orders), len(filters))


def _report(rows: pd.DataFrame, filters: str, packed: list[int]) -> pd.DataFrame:
    sums = {name: sum(int(n) * packed[mask] for mask, n in zip(rows["mask"], rows[column])) for name, column in _SUMS.items()}
    removed, good, toxic = (unpack(sums[name], filters) for name in _SUMS)
    orders = _orders(filters)
    which = np.array([[filters.index(f) for f in order] for order in orders])
    # A filter removes all that fail it when it comes first, and what fails nothing else when it comes last.
    fails, alone, shapley = (np.zeros(len(filters), np.int64) for _ in range(3))
    fails[which[:, 0]] = removed[:, 0]
    alone[which[:, -1]] = removed[:, -1]
    np.add.at(shapley, which, removed)
    return pd.DataFrame({
        "part": rows["part"].iloc[0], "filter_order": np.repeat(orders, len(filters)),
        "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)),
        "kept": (int(rows["documents"].sum()) - removed.cumsum(1)).ravel(), "removed": removed.ravel(),
        "redundant": (fails[which] - removed).ravel(), "unique_fails": alone[which].ravel(),
        "good_lost": good.ravel(), "toxic_lost": toxic.ravel(), "shapley": shapley[which].ravel()})


def audit_filters(docs: DataFrame, failures: dict[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """One row per part, order of the filters and step, with the documents that the step keeps, removes or loses.

    ``failures`` names each filter by one letter and says which rows fail it;
    null counts as passing.  Five filters have 120 orders.  ``redundant`` are
    documents that fail the step's filter but were removed earlier,
    ``unique_fails`` those that fail no other filter, and ``shapley`` is the
    sum of what the filter removes over all orders.  ``good_lost`` and
    ``toxic_lost`` count the removed rows for which ``good`` or ``toxic`` is true.
    A null ``part`` counts as ''.  No rows give no parts.
    """
    filters = "".join(failures)
    no, yes = F.lit(0), F.lit(1)
    mask = sum((F.when(failed, F.lit(1 << i)).otherwise(no) for i, failed in enumerate(failures.values())), no)
    masks = docs.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), F.when(good, yes).otherwise(no).alias("good"),
                        F.when(toxic, yes).otherwise(no).alias("toxic"))
    counts = masks.groupBy("part", "mask").agg(F.count("*").alias("documents"), F.sum("good").alias("good"),
                                               F.sum("toxic").alias("toxic"))
    packed = [packed_outcomes(filters, m) for m in range(1 << len(filters))]

    def report(rows: pd.DataFrame) -> pd.DataFrame:
        return _report(rows, filters, packed)

    return counts.groupBy("part").applyInPandas(report, _SCHEMA)

