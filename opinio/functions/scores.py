"""Score arithmetic on arrays of class margins, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def softmax(margins: Column) -> Column:
    """exp(x - max) / sum(exp(x - max)); never overflows."""
    top = F.array_max(margins)
    exps = F.transform(margins, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def argmax(scores: Column) -> Column:
    """Zero-based index of the largest score; ties go to the lowest index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def label_of(index: Column, labels: list[str]) -> Column:
    """Label of a class index; an unknown index gives NULL."""
    return F.get(F.array(*[F.lit(x) for x in labels]), index)


def top_percent(probabilities: Column) -> Column:
    """100 times the largest probability, unrounded."""
    return F.array_max(probabilities) * 100.0


def score_at(scores: Column, index: Column) -> Column:
    """The score of one class, zero-based."""
    return F.get(scores, index)


def share_percent(n: Column, total: Column) -> Column:
    """n / total as a percentage with two decimals, halves rounded up; NULL when total is 0.

    Integer arithmetic, so the result does not depend on binary rounding:
    floor((20000 n + total) / (2 total)) / 100.
    """
    num = n.cast("bigint") * 20000 + total.cast("bigint")
    den = total.cast("bigint") * 2
    # Both are positive, so taking off the remainder first makes the division exact.
    return F.when(total > 0, (num - num % F.when(total > 0, den)) / den / 100.0).cast("double")


def summary_card(n: Column, share: Column) -> Column:
    """'#<n> (<share with two decimals>%)', or '#0 (n/a)' when the share is NULL."""
    return F.when(share.isNull(), F.lit("#0 (n/a)")).otherwise(
        F.format_string("#%d (%.2f%%)", n, share))
