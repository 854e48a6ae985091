"""The dashboard's numbers per brand, computed over the whole store.

Counts come from one grouped aggregation per brand with a conditional
count per label.  Spark aggregates partially inside each task, so however
skewed the brands are, the shuffle carries at most one row per brand per
task.  Listed brands without comments are added from the brand list and
filled with zeros.  Shares use integer arithmetic: halves round up and
the result never depends on binary rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.functions.scores import share_percent, summary_card
from opinio.operators.ordering import number_rows
from opinio.schema import DISPLAY_ORDER, STORE_COLUMNS


def label_counts(scored: DataFrame, labels: Sequence[str] = DISPLAY_ORDER,
                 group: str | Sequence[str] = "Entity") -> DataFrame:
    """One row per group value: a count column per label, ``total`` over the labels and ``rows``."""
    label = F.col("Predicted_Sentiment")
    aggs = [F.count_if(label == x).alias(x) for x in labels]
    aggs += [F.count_if(label.isin(*labels)).alias("total"), F.count(F.lit(1)).alias("rows")]
    keys = [group] if isinstance(group, str) else list(group)
    return scored.groupBy(*keys).agg(*aggs)


def with_listed_entities(counts: DataFrame, brands: DataFrame | None,
                         labels: Sequence[str] = DISPLAY_ORDER) -> DataFrame:
    """Counts per entity for the observed non-null entities plus every listed brand."""
    observed = counts.where(F.col("Entity").isNotNull())
    if brands is None:
        return observed
    listed = brands.select("Entity").distinct()
    joined = listed.join(observed, "Entity", "full_outer")
    return joined.fillna(0, subset=[*labels, "total", "rows"])


def unpivot_labels(wide: DataFrame, labels: Sequence[str] = DISPLAY_ORDER,
                   keep: Sequence[str] = ()) -> DataFrame:
    """(Entity, label, n) rows from one count column per label."""
    return wide.unpivot(["Entity", *keep], list(labels), "label", "n")


def sentiment_counts(scored: DataFrame, brands: DataFrame | None = None,
                     labels: Sequence[str] = DISPLAY_ORDER) -> DataFrame:
    """Rows per entity and label; every label appears, with 0 when absent."""
    wide = with_listed_entities(label_counts(scored, labels), brands, labels)
    return unpivot_labels(wide, labels).select("Entity", "label", F.col("n").cast("bigint"))


def sentiment_total(scored: DataFrame, brands: DataFrame | None = None,
                    labels: Sequence[str] = DISPLAY_ORDER) -> DataFrame:
    """Rows with a known label (``total``) and the rest (``unknown``) per entity."""
    wide = with_listed_entities(label_counts(scored, labels), brands, labels)
    return wide.select("Entity", F.col("total").cast("bigint"),
                       (F.col("rows") - F.col("total")).cast("bigint").alias("unknown"))


def sentiment_shares(scored: DataFrame, brands: DataFrame | None = None,
                     labels: Sequence[str] = DISPLAY_ORDER) -> DataFrame:
    """Percentage of each label among an entity's known-label rows, two decimals."""
    wide = with_listed_entities(label_counts(scored, labels), brands, labels)
    long = unpivot_labels(wide, labels, keep=["total"])
    return long.select("Entity", "label", share_percent(F.col("n"), F.col("total")).alias("share"))


def sentiment_profile(scored: DataFrame, brands: DataFrame | None = None,
                      labels: Sequence[str] = DISPLAY_ORDER) -> DataFrame:
    """One row per entity with its label counts as columns, in display order."""
    wide = with_listed_entities(label_counts(scored, labels), brands, labels)
    return wide.select("Entity", *[F.col(x).cast("bigint").alias(x) for x in labels])


def summary_cards(scored: DataFrame, brands: DataFrame | None = None,
                  labels: Sequence[str] = DISPLAY_ORDER) -> DataFrame:
    """'#n (share%)' per entity and label, '#0 (n/a)' without known labels."""
    wide = with_listed_entities(label_counts(scored, labels), brands, labels)
    long = unpivot_labels(wide, labels, keep=["total"])
    share = share_percent(F.col("n"), F.col("total"))
    return long.select("Entity", "label", summary_card(F.col("n"), share).alias("card"))


def summary_with_shares(counts_long: DataFrame) -> DataFrame:
    """Add ``share`` to (Entity, label, n, total) rows."""
    return counts_long.withColumn("share", share_percent(F.col("n"), F.col("total")))


def brand_dashboard(scored: DataFrame, brands: DataFrame, classes: DataFrame) -> DataFrame:
    """Per listed brand and class label: display rank, count, total, share and card.

    Only brands of the list are reported; stored rows of other names are
    ignored.  Labels and their display ranks come from the class table.
    """
    labels_df = classes.select("label", "display_rank")
    class_labels = [r["label"] for r in labels_df.orderBy("display_rank").collect()]
    listed = brands.select("Entity").distinct()
    counts = label_counts(scored.join(listed, "Entity", "left_semi"), class_labels)
    wide = listed.join(counts, "Entity", "left").fillna(0, subset=[*class_labels, "total", "rows"])
    long = unpivot_labels(wide, class_labels, keep=["total"])
    share = share_percent(F.col("n"), F.col("total"))
    return (long.join(F.broadcast(labels_df), "label")
            .select("Entity", "label", F.col("display_rank").cast("int"),
                    F.col("n").cast("bigint"), F.col("total").cast("bigint"),
                    share.alias("share"), summary_card(F.col("n"), share).alias("card")))


ARRIVAL_KEYS = ["source_timestamp", "source_partition", "source_offset", "job", "batch_id"]
TIE_COLUMNS = [c for c in STORE_COLUMNS if c not in ARRIVAL_KEYS + ["Entity"]]


def _tie_breakers(descending: bool, columns: list[str]) -> list:
    """Order rows tied on the arrival key by the given output columns.

    Ties that agree on every output column give identical output rows, so
    only the columns a query returns need to take part, and the scan reads
    nothing else.
    """
    return [F.col(c).desc_nulls_first() if descending else F.col(c).asc_nulls_last() for c in columns]


def arrival_order(descending: bool = False, ties: list[str] | None = None) -> list:
    """Arrival order of stored rows: the arrival key, job and batch, ascending, nulls last.

    ``descending=True`` gives exactly the reverse order (newest first, so
    NULL keys come first).  ``ties`` breaks the remaining ties.
    """
    ties = ties if ties is not None else TIE_COLUMNS
    if descending:
        return [F.col(c).desc_nulls_first() for c in ARRIVAL_KEYS] + _tie_breakers(True, ties)
    return [F.col(c).asc_nulls_last() for c in ARRIVAL_KEYS] + _tie_breakers(False, ties)


def lookup_order() -> list:
    """Newest first as the brand lookup lists rows: time, partition and offset
    descending, job ascending, batch descending, NULLs last."""
    return [F.col("source_timestamp").desc_nulls_last(), F.col("source_partition").desc_nulls_last(),
            F.col("source_offset").desc_nulls_last(), F.col("job").asc_nulls_last(),
            F.col("batch_id").desc_nulls_last()] + _tie_breakers(False, TIE_COLUMNS)


SERIES_TIES = ["ID", "Confidence_Score"]
FEED_TIES = ["ID", "Content", "Predicted_Sentiment", "Confidence_Score"]


def confidence_series(scored: DataFrame) -> DataFrame:
    """Per brand, every stored row's confidence numbered in arrival order."""
    rows = scored.where(F.col("Entity").isNotNull())
    numbered = number_rows(rows, arrival_order(ties=SERIES_TIES), within=["Entity"], name="position")
    return numbered.select("Entity", "position", "ID", "Confidence_Score")


def thinned_series(series: DataFrame, buckets: int = 200) -> DataFrame:
    """At most two points for each of a brand's ``buckets`` equal sections: its lowest and its highest score.

    ``series`` comes from ``confidence_series``.  The first of equal scores is
    taken.  Brands with no more points than sections keep them all.
    """
    sizes = series.groupBy("Entity").agg(F.max("position").alias("_points"))
    score, place = F.col("Confidence_Score"), F.col("position")
    # The exact quotient: the remainder is taken off before dividing.
    scaled = (place - 1) * buckets
    bucket = ((scaled - scaled % F.col("_points")) / F.col("_points")).cast("int")
    point = F.struct("position", "ID", "Confidence_Score")
    ends = series.join(sizes, "Entity").groupBy("Entity", bucket.alias("bucket")).agg(
        F.min_by(point, F.struct(score, place)).alias("low"), F.max_by(point, F.struct(score, -place)).alias("high"))
    return ends.select("Entity", "bucket", F.explode(F.array_distinct(F.array("low", "high"))).alias("p")).select(
        "Entity", "bucket", "p.*")


def latest_feed(scored: DataFrame) -> DataFrame:
    """Per brand, every stored row ranked newest first (the reverse of the series)."""
    rows = scored.where(F.col("Entity").isNotNull())
    numbered = number_rows(rows, arrival_order(descending=True, ties=FEED_TIES), within=["Entity"],
                           name="rank")
    return numbered.select("Entity", "rank", "ID", "Content", "Predicted_Sentiment", "Confidence_Score")


def filter_entity(scored: DataFrame, brand: str) -> DataFrame:
    """A brand's stored rows by exact, case-sensitive name."""
    return scored.where(F.col("Entity") == F.lit(brand))


def scorer_agreement(scored: DataFrame, first_job: str = "lr", second_job: str = "svm") -> DataFrame:
    """Per brand, how often two jobs gave the same label to the same topic record.

    Each job's label for a record is the one of its earliest batch; rows
    tied on the batch are ordered by label and brand, NULLs first.  The
    records are grouped by arrival key, which is unique per record, so no
    key is hot.
    """
    keyed = scored.where(F.col("source_partition").isNotNull() & F.col("source_offset").isNotNull()
                         & F.col("job").isin(first_job, second_job))
    label, entity, job = F.col("Predicted_Sentiment"), F.col("Entity"), F.col("job")
    order = F.struct(F.col("batch_id"), label.isNotNull(), label, entity.isNotNull(), entity)
    value = F.struct("Predicted_Sentiment", "Entity")
    # One grouping by record: min_by skips rows whose ordering key is NULL,
    # so each job's earliest row is picked in the same pass.
    pairs = (keyed.groupBy("source_partition", "source_offset")
             .agg(F.min_by(value, F.when(job == first_job, order)).alias("a"),
                  F.min_by(value, F.when(job == second_job, order)).alias("b"),
                  F.count_if(job == first_job).alias("has_a"),
                  F.count_if(job == second_job).alias("has_b"))
             .where((F.col("has_a") > 0) & (F.col("has_b") > 0)))
    same = (F.col("a.Predicted_Sentiment") == F.col("b.Predicted_Sentiment"))
    result = (pairs.groupBy(F.col("a.Entity").alias("Entity"))
              .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.coalesce(same, F.lit(False))).alias("agree")))
    return result.select("Entity", F.col("pairs").cast("bigint"), F.col("agree").cast("bigint"),
                         share_percent(F.col("agree"), F.col("pairs")).alias("agreement"))


def confidence_percentiles(scored: DataFrame, job: str = "lr", accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of confidence per brand.

    ``percentile_approx`` keeps a bounded sketch per brand and merges the
    partial sketches, so a hot brand costs no more memory than a cold one.
    """
    rows = scored.where((F.col("job") == job) & F.col("Entity").isNotNull())
    return (rows.groupBy("Entity")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.percentile_approx("Confidence_Score", 0.5, accuracy).alias("p50"),
                 F.percentile_approx("Confidence_Score", 0.9, accuracy).alias("p90")))


def daily_label_counts(scored: DataFrame, labels: Sequence[str] = DISPLAY_ORDER) -> DataFrame:
    """Per brand and comment date, the count of each label and its share of the day's known labels.

    Only rows with a brand and a comment date take part (the compact job
    stores no date).  One grouped aggregation with partial aggregation per
    (brand, date), so a hot brand does not concentrate in one task.
    """
    rows = scored.where(F.col("Entity").isNotNull() & F.col("Date").isNotNull())
    wide = label_counts(rows, labels, group=["Entity", "Date"])
    long = wide.unpivot(["Entity", "Date", "total"], list(labels), "label", "n")
    return long.select("Entity", "Date", "label", F.col("n").cast("bigint"), F.col("total").cast("bigint"),
                       share_percent(F.col("n"), F.col("total")).alias("share"))


def late_arrivals(scored: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Per brand, stored comments that arrived more than ``max_lag_days`` after their comment date.

    The lag is the arrival date (UTC) minus the comment date, in days.  Only
    rows with a brand, a comment date and an arrival time take part; the
    compact job stores no date.  Shares use the dashboard's rounding.
    """
    rows = scored.where(F.col("Entity").isNotNull() & F.col("Date").isNotNull()
                        & F.col("source_timestamp").isNotNull())
    # The UTC arrival date from the epoch, so the session time zone plays no part.
    day_micros = 86_400_000_000
    arrival = F.date_from_unix_date(F.floor(F.unix_micros(F.col("source_timestamp")) / day_micros).cast("int"))
    lag = F.datediff(arrival, F.col("Date"))
    counts = (rows.withColumn("_lag", lag).groupBy("Entity")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_lag") > max_lag_days).alias("late"),
                   F.max("_lag").alias("max_lag_days")))
    return counts.select("Entity", F.col("rows").cast("bigint"), F.col("late").cast("bigint"),
                         share_percent(F.col("late"), F.col("rows")).alias("late_share"),
                         F.col("max_lag_days").cast("int"))
