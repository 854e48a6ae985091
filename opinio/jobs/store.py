"""Jobs over the store of scored comments: dashboard numbers, feeds, lookups and upkeep.

Each job reads the ``scored_comments`` table of a data folder (a dump of
the store) and, where the job is about the store layout, first writes it
as a store partitioned by job, batch and brand under the work folder.
The ``*_SQL`` constants state the same results in plain SQL over the
tables; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.jobs.common import LABELS_IN_SQL, LABELS_SQL, table
from opinio.operators import reports
from opinio.operators.ordering import number_rows
from opinio.session import fresh_dir, work_root
from opinio.sources import store as store_io
from opinio.sources.served import ServedStore

LOOKUP_BRAND = "BurgerBarn"


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored scored comments with the 14 store columns."""
    return store_io.conform(table(spark, data_dir, "scored_comments"))


def load_store(spark: SparkSession, data_dir: str) -> str:
    """Write the scored table as a compacted store (one folder per brand); return its path."""
    path = fresh_dir(spark, "store")
    store_io.compact(scored(spark, data_dir), path)
    return path


def served_store(spark: SparkSession, data_dir: str) -> ServedStore:
    """The served store of the scored table; written only if the table's files have changed since the last call."""
    files = table(spark, data_dir, "scored_comments").select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.sha2(F.concat_ws(",", F.array_sort(F.collect_list(F.xxhash64(*files.columns)))), 256)).first()[0]
    store = ServedStore(spark, f"{work_root(spark)}/served-store-{state[:24]}")
    if store.versions.current() is None:
        store.publish(scored(spark, data_dir))
    return store


def own_store(spark: SparkSession, data_dir: str) -> ServedStore:
    """A served store of the scored table that no other job reads, for jobs that change it."""
    store = ServedStore(spark, fresh_dir(spark, "own-store"))
    store.publish(scored(spark, data_dir))
    return store


def scored_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both jobs' stored rows read back from a store with the one fixed schema."""
    return served_store(spark, data_dir).read()


SCORED_SCAN_SQL = """
SELECT ID, Entity, Content, Predicted_Sentiment, Confidence_Score, ID_Comment, ID_User, Comment_Like,
       Date, source_timestamp, source_partition, source_offset, job, batch_id
FROM scored_comments
"""


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored comments per brand and label; listed brands and all four labels always present."""
    return reports.sentiment_counts(scored(spark, data_dir), table(spark, data_dir, "brands"))


SENTIMENT_COUNTS_SQL = f"""
WITH ents AS (SELECT Entity FROM brands
              UNION SELECT Entity FROM scored_comments WHERE Entity IS NOT NULL),
     labels(label) AS (VALUES {LABELS_SQL})
SELECT e.Entity, l.label, CAST(count(s.Entity) AS BIGINT) AS n
FROM ents e CROSS JOIN labels l
LEFT JOIN scored_comments s ON s.Entity = e.Entity AND s.Predicted_Sentiment = l.label
GROUP BY e.Entity, l.label
"""


def sentiment_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand, stored comments with a known label and those without."""
    return reports.sentiment_total(scored(spark, data_dir), table(spark, data_dir, "brands"))


SENTIMENT_TOTAL_SQL = f"""
WITH ents AS (SELECT Entity FROM brands
              UNION SELECT Entity FROM scored_comments WHERE Entity IS NOT NULL)
SELECT e.Entity,
       CAST(count(*) FILTER (WHERE s.Predicted_Sentiment IN {LABELS_IN_SQL}) AS BIGINT) AS total,
       CAST(count(s.Entity) - count(*) FILTER (WHERE s.Predicted_Sentiment IN {LABELS_IN_SQL}) AS BIGINT)
         AS unknown
FROM ents e LEFT JOIN scored_comments s ON s.Entity = e.Entity
GROUP BY e.Entity
"""

_COUNTS_WITH_TOTAL_SQL = f"""
WITH ents AS (SELECT Entity FROM brands
              UNION SELECT Entity FROM scored_comments WHERE Entity IS NOT NULL),
     labels(label) AS (VALUES {LABELS_SQL}),
     n AS (SELECT e.Entity, l.label, count(s.Entity) AS n
           FROM ents e CROSS JOIN labels l
           LEFT JOIN scored_comments s ON s.Entity = e.Entity AND s.Predicted_Sentiment = l.label
           GROUP BY e.Entity, l.label),
     t AS (SELECT Entity, sum(n) AS total FROM n GROUP BY Entity),
     c AS (SELECT n.Entity, n.label, n.n, t.total,
                  CASE WHEN t.total = 0 THEN NULL
                       ELSE floor((20000 * n.n + t.total) / (2 * t.total)) / 100.0 END AS share
           FROM n JOIN t USING (Entity))
"""


def sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand and label, the percentage of known-label comments, halves rounded up."""
    return reports.sentiment_shares(scored(spark, data_dir), table(spark, data_dir, "brands"))


SENTIMENT_SHARES_SQL = _COUNTS_WITH_TOTAL_SQL + """
SELECT Entity, label, CAST(share AS DOUBLE) AS share FROM c
"""


def sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per brand with its four label counts in display order."""
    return reports.sentiment_profile(scored(spark, data_dir), table(spark, data_dir, "brands"))


SENTIMENT_PROFILE_SQL = _COUNTS_WITH_TOTAL_SQL + """
SELECT Entity,
       CAST(sum(n) FILTER (WHERE label = 'Positive') AS BIGINT) AS Positive,
       CAST(sum(n) FILTER (WHERE label = 'Negative') AS BIGINT) AS Negative,
       CAST(sum(n) FILTER (WHERE label = 'Neutral') AS BIGINT) AS Neutral,
       CAST(sum(n) FILTER (WHERE label = 'Irrelevant') AS BIGINT) AS Irrelevant
FROM c GROUP BY Entity
"""


def summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's '#count (share%)' texts per brand and label."""
    return reports.summary_cards(scored(spark, data_dir), table(spark, data_dir, "brands"))


SUMMARY_CARDS_SQL = _COUNTS_WITH_TOTAL_SQL + """
SELECT Entity, label,
       CASE WHEN share IS NULL THEN '#0 (n/a)'
            ELSE '#' || CAST(n AS VARCHAR) || ' (' || printf('%.2f', share) || '%)' END AS card
FROM c
"""


def brand_dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number of the dashboard per listed brand and label."""
    return reports.brand_dashboard(scored(spark, data_dir), table(spark, data_dir, "brands"),
                                   table(spark, data_dir, "sentiment_classes"))


BRAND_DASHBOARD_REPORT_SQL = """
WITH n AS (SELECT b.Entity, k.label, k.display_rank, count(s.Entity) AS n
           FROM brands b CROSS JOIN sentiment_classes k
           LEFT JOIN scored_comments s ON s.Entity = b.Entity AND s.Predicted_Sentiment = k.label
           GROUP BY b.Entity, k.label, k.display_rank),
     t AS (SELECT Entity, sum(n) AS total FROM n GROUP BY Entity),
     c AS (SELECT n.*, t.total,
                  CASE WHEN t.total = 0 THEN NULL
                       ELSE floor((20000 * n.n + t.total) / (2 * t.total)) / 100.0 END AS share
           FROM n JOIN t USING (Entity))
SELECT Entity, label, CAST(display_rank AS INTEGER) AS display_rank, CAST(n AS BIGINT) AS n,
       CAST(total AS BIGINT) AS total, CAST(share AS DOUBLE) AS share,
       CASE WHEN share IS NULL THEN '#0 (n/a)'
            ELSE '#' || CAST(n AS VARCHAR) || ' (' || printf('%.2f', share) || '%)' END AS card
FROM c
"""


# Rows that tie on the arrival key are ordered by the columns each query returns.
TIES_ASC = ", ".join(f"{c} ASC NULLS LAST" for c in reports.SERIES_TIES)
TIES_DESC = ", ".join(f"{c} DESC NULLS FIRST" for c in reports.FEED_TIES)


def brand_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand and comment date: comments per sentiment label and the label's share of the day."""
    return reports.daily_label_counts(scored(spark, data_dir))


BRAND_VOLUME_BY_DAY_SQL = f"""
WITH s AS (SELECT * FROM scored_comments WHERE Entity IS NOT NULL AND Date IS NOT NULL),
d AS (SELECT Entity, Date, count(*) FILTER (WHERE Predicted_Sentiment IN {LABELS_IN_SQL}) AS total
      FROM s GROUP BY Entity, Date),
labels(label) AS (VALUES {LABELS_SQL}),
n AS (SELECT d.Entity, d.Date, l.label, d.total, count(s.Entity) AS n
      FROM d CROSS JOIN labels l
      LEFT JOIN s ON s.Entity = d.Entity AND s.Date = d.Date AND s.Predicted_Sentiment = l.label
      GROUP BY ALL)
SELECT Entity, Date, label, CAST(n AS BIGINT) AS n, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN NULL ELSE floor((20000 * n + total) / (2 * total)) / 100.0 END AS share
FROM n
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand, how many stored comments arrived more than a day after their comment date."""
    return reports.late_arrivals(scored(spark, data_dir))


LATE_ARRIVALS_SQL = """
WITH s AS (SELECT Entity, CAST(source_timestamp AT TIME ZONE 'UTC' AS DATE) - Date AS lag
           FROM scored_comments
           WHERE Entity IS NOT NULL AND Date IS NOT NULL AND source_timestamp IS NOT NULL)
SELECT Entity, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE lag > 1) AS BIGINT) AS late,
       floor((20000 * count(*) FILTER (WHERE lag > 1) + count(*)) / (2 * count(*))) / 100.0 AS late_share,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM s GROUP BY Entity
"""


def confidence_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand, each stored comment's confidence numbered in arrival order."""
    return reports.confidence_series(scored(spark, data_dir))


CONFIDENCE_SERIES_SQL = f"""
SELECT Entity,
       row_number() OVER (PARTITION BY Entity ORDER BY source_timestamp ASC NULLS LAST,
                          source_partition ASC NULLS LAST, source_offset ASC NULLS LAST,
                          job ASC NULLS LAST, batch_id ASC NULLS LAST, {TIES_ASC}) AS position,
       ID, Confidence_Score
FROM scored_comments WHERE Entity IS NOT NULL
"""


def latest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand, every stored comment newest first with the feed's five fields."""
    return reports.latest_feed(scored(spark, data_dir))


LATEST_FEED_SQL = f"""
SELECT Entity,
       row_number() OVER (PARTITION BY Entity ORDER BY source_timestamp DESC NULLS FIRST,
                          source_partition DESC NULLS FIRST, source_offset DESC NULLS FIRST,
                          job DESC NULLS FIRST, batch_id DESC NULLS FIRST, {TIES_DESC}) AS rank,
       ID, Content, Predicted_Sentiment, Confidence_Score
FROM scored_comments WHERE Entity IS NOT NULL
"""


def filter_entity(spark: SparkSession, data_dir: str, brand: str = LOOKUP_BRAND) -> DataFrame:
    """One brand's stored rows, by exact name.

    On a store partitioned by brand, ``sources.store.read_brand`` reads only
    that brand's folders.  Here the store is a single table, so the equality
    is pushed into the Parquet scan, which skips row groups by their
    statistics; nothing is rewritten.
    """
    return reports.filter_entity(scored(spark, data_dir), brand)


FILTER_ENTITY_SQL = f"""
SELECT ID, Entity, Content, Predicted_Sentiment, Confidence_Score, ID_Comment, ID_User, Comment_Like,
       Date, source_timestamp, source_partition, source_offset, job, batch_id
FROM scored_comments WHERE Entity = '{LOOKUP_BRAND}'
"""


def brand_data_lookup(spark: SparkSession, data_dir: str, brand: str = LOOKUP_BRAND) -> DataFrame:
    """One brand's stored rows newest first, each also as a JSON record."""
    rows = served_store(spark, data_dir).read_brand(brand)
    ranked = number_rows(rows, reports.lookup_order(), name="rank")
    record = F.to_json(F.struct(*store_io.STORE_COLUMNS), {"ignoreNullFields": "false"})
    return ranked.select("rank", "ID", "Predicted_Sentiment", "Confidence_Score", record.alias("json"))


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand, how often the two scoring jobs agree on the same topic record."""
    return reports.scorer_agreement(scored(spark, data_dir))


SCORER_AGREEMENT_SQL = """
WITH k AS (SELECT * FROM scored_comments
           WHERE source_partition IS NOT NULL AND source_offset IS NOT NULL AND job IN ('lr', 'svm')),
     f AS (SELECT source_partition, source_offset, job, Predicted_Sentiment AS label, Entity,
                  row_number() OVER (PARTITION BY source_partition, source_offset, job
                                     ORDER BY batch_id, Predicted_Sentiment NULLS FIRST,
                                              Entity NULLS FIRST) AS r
           FROM k),
     p AS (SELECT a.Entity, a.label AS la, b.label AS lb
           FROM f a JOIN f b USING (source_partition, source_offset)
           WHERE a.job = 'lr' AND b.job = 'svm' AND a.r = 1 AND b.r = 1)
SELECT Entity, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE la = lb) AS BIGINT) AS agree,
       floor((20000 * count(*) FILTER (WHERE la = lb) + count(*)) / (2 * count(*))) / 100.0 AS agreement
FROM p GROUP BY Entity
"""


def confidence_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the logistic job's confidence per brand."""
    return reports.confidence_percentiles(scored(spark, data_dir))


def dedupe_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after replayed inserts were removed from it: one row per job and source record."""
    store = own_store(spark, data_dir)
    store.replace(store_io.dedupe_rows)
    return store.read()


def erase_user_comments(spark: SparkSession, data_dir: str, users: Sequence[str] = ("u9000000", "u9000037")) -> DataFrame:
    """The store after all comments of ``users`` were erased from it, with the compact rows of the same records."""
    store = own_store(spark, data_dir)
    store.erase_users(users)
    return store.read()


ERASE_USER_COMMENTS_SQL = """
WITH gone AS (SELECT source_partition, source_offset FROM scored_comments WHERE ID_User IN ('u9000000', 'u9000037'))
SELECT ID, Entity, Content, Predicted_Sentiment, Confidence_Score, ID_Comment, ID_User, Comment_Like,
       Date, source_timestamp, source_partition, source_offset, job, batch_id
FROM scored_comments s
WHERE coalesce(ID_User NOT IN ('u9000000', 'u9000037'), true)
  AND NOT EXISTS (SELECT 1 FROM gone g WHERE g.source_partition = s.source_partition AND g.source_offset = s.source_offset)
"""


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals per job, brand and label, kept with each stored micro-batch; the logistic job's are stored twice."""
    store = ServedStore(spark, fresh_dir(spark, "rolled-up-store"))
    rows = scored(spark, data_dir)
    store.add(rows)
    store.add(rows.where("job = 'lr'"))
    return store.totals()


SENTIMENT_ROLLUP_SQL = f"""
SELECT job, Entity, date_trunc('hour', source_timestamp) AS hour, Predicted_Sentiment AS label, CAST(count(*) AS BIGINT) AS n,
       avg(Confidence_Score) AS mean_confidence
FROM scored_comments WHERE Predicted_Sentiment IN {LABELS_IN_SQL} GROUP BY ALL
"""


def confidence_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's confidence line, thinned to the lowest and highest point of 200 sections."""
    return reports.thinned_series(confidence_series(spark, data_dir))


CONFIDENCE_CHART_SQL = f"""
WITH points AS ({CONFIDENCE_SERIES_SQL}),
parts AS (SELECT *, CAST((position - 1) * 200 // count(*) OVER (PARTITION BY Entity) AS INTEGER) AS bucket FROM points),
ranked AS (SELECT *, row_number() OVER (PARTITION BY Entity, bucket ORDER BY Confidence_Score, position) AS low,
                  row_number() OVER (PARTITION BY Entity, bucket ORDER BY Confidence_Score DESC, position) AS high FROM parts)
SELECT Entity, bucket, position, ID, Confidence_Score FROM ranked WHERE low = 1 OR high = 1
"""


def upsert_scored_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed store after merging every scored row, then merging them all again."""
    path = fresh_dir(spark, "keyed-store")
    rows = scored(spark, data_dir)
    store_io.upsert(spark, path, rows)
    store_io.upsert(spark, path, rows)
    return store_io.read_keyed_store(spark, path)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row as a JSON line, written to one folder per brand and read back."""
    out = fresh_dir(spark, "json-export")
    store_io.export_json(scored(spark, data_dir), out)
    return store_io.read_json_export(spark, out)
