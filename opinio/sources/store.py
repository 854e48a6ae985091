"""The store of scored comments: a Parquet table partitioned by job, batch and brand.

Layout: ``<store>/job=<job>/batch_id=<n>/Entity=<brand>/part-*.parquet``.

* Writing a micro-batch overwrites its own ``job=<job>/batch_id=<n>``
  folder, so a batch replayed after a restart replaces its first write
  instead of adding rows, and two jobs with overlapping batch numbers never
  touch each other's folders.
* The store is always read with one fixed schema: the jobs write different
  columns, and partition inference would turn a brand named ``007`` into
  a number.
* A batch rewrite is idempotent but not atomic: a reader that lists the
  folder during a rewrite can miss that batch.

Streaming with short triggers makes many small batch folders, which are
slow to list.  ``compact`` rewrites the store into its serving layout,
partitioned by brand only (``job`` and ``batch_id`` stay columns), which
is what brand lookups and upkeep jobs read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.schema import STORE_COLUMNS, STORE_PARTITIONS, STORE_SCHEMA
from opinio.session import work_root

# Folder of the empty brand name, which Spark would read back as null.  A brand of such signs only gets one more.
_EMPTY = "\u2205"


def folder_of(brand: Column) -> Column:
    """The partition value of a brand; different brands, null and the empty name have different ones."""
    return F.when(brand.rlike(rf"\A{_EMPTY}*\z"), F.concat(F.lit(_EMPTY), brand)).otherwise(brand)


def brand_of(folder: Column) -> Column:
    """The brand of a partition value."""
    return F.when(folder.rlike(rf"\A{_EMPTY}+\z"), F.substring(folder, F.lit(2), F.length(folder))).otherwise(folder)


_JOB_NAME = re.compile(r"^[A-Za-z0-9_-]+$")

# Offsets of one source partition that share a folder of the keyed (upsert) store.
OFFSETS_PER_FOLDER = 1_000_000
# Rows that one task merges and writes there; a larger batch has more tasks, also within a folder.
KEYED_ROWS = 200_000
KEYED_PARTITIONS = ["job", "source_partition", "bucket"]
KEYED_SCHEMA = T.StructType(STORE_SCHEMA.fields + [T.StructField("topic", T.StringType(), True),
                                                   T.StructField("bucket", T.LongType(), True)])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _check_job(job: str) -> str:
    if not _JOB_NAME.match(job):
        raise ValueError(f"job name {job!r} must be letters, digits, '_' or '-'")
    return job


def conform(df: DataFrame, *more: str) -> DataFrame:
    """Select the store columns and ``more`` text columns in order, adding NULL for those a job does not write."""
    fields = {f.name: f.dataType for f in STORE_SCHEMA.fields} | {c: T.StringType() for c in more}
    present = set(df.columns)
    return df.select(*[(F.col(c) if c in present else F.lit(None)).cast(fields[c]).alias(c)
                       for c in [*STORE_COLUMNS, *more]])


# Partition columns of the compacted serving layout.
SERVING_PARTITIONS = ["Entity"]


def compact(rows: DataFrame, out: str) -> None:
    """Write store rows in the serving layout, one folder per brand, to a new path ``out``.

    Range partitioning on (brand, arrival key) gives each task a run of
    consecutive brands, so the layout gets about tasks + brands files, and a
    brand with most of the rows is still split over many tasks.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = conform(rows).repartitionByRange(tasks, "Entity", "source_partition", "source_offset")
    data.withColumn("Entity", folder_of(F.col("Entity"))).write.mode("error").partitionBy(*SERVING_PARTITIONS).parquet(out)


def append(rows: DataFrame, store: str) -> None:
    """Add rows to a store in the serving layout; those that are there stay untouched."""
    data = conform(rows)
    data.withColumn("Entity", folder_of(F.col("Entity"))).write.mode("append").partitionBy(*SERVING_PARTITIONS).parquet(store)


# Most tasks that list folders; Spark starts up to 10,000, which takes longer than the listing.
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _read_folders(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """All files of a partitioned folder, listed by a few tasks a core however many folders there are."""
    before = spark.conf.get(_LISTING)
    spark.conf.set(_LISTING, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.schema(schema).option("basePath", store).parquet(store)
    finally:
        spark.conf.set(_LISTING, before)


def batch_path(store: str, job: str, batch_id: int) -> str:
    """The folder of one micro-batch of one job."""
    return f"{store.rstrip('/')}/job={_check_job(job)}/batch_id={int(batch_id)}"


# Rows per output file of a micro-batch before a brand's rows are split.
ROWS_PER_FILE = 500_000


def write_batch(df: DataFrame, store: str, job: str, batch_id: int, rows: int | None = None) -> None:
    """Write one micro-batch of a job, replacing any earlier write of it.

    Given the batch's row count, rows are clustered by brand and a salt
    bucket (one bucket per ``ROWS_PER_FILE`` rows), so each brand folder
    gets about one file per bucket instead of one per task, and a brand
    that holds most of the batch is still written by several tasks.
    """
    data = conform(df.withColumn("job", F.lit(job)).withColumn("batch_id", F.lit(batch_id)))
    data = data.drop("job", "batch_id")
    if rows is not None:
        buckets = max(1, -(-rows // ROWS_PER_FILE))
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt = F.pmod(F.xxhash64("source_partition", "source_offset", "ID"), F.lit(buckets))
        data = data.repartition(tasks, F.col("Entity"), salt)
    data = data.withColumn("Entity", folder_of(F.col("Entity")))
    data.write.mode("overwrite").partitionBy("Entity").parquet(batch_path(store, job, batch_id))


def write_batches(df: DataFrame, store: str) -> None:
    """Write many (job, batch_id) groups in one job.

    Each batch replaces any earlier write of it.  Dynamic partition
    overwrite does so for all batches at once, but only for the brands that
    a batch has; batches that had further brands before are written one by one.  A new store is written
    directly, without the staging and renaming that overwriting needs.
    Rows are clustered by batch first, so each folder gets one file; the
    task count is pinned so that adaptive execution does not merge many
    small batches into one task that writes every folder alone.
    """
    spark = df.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = conform(df).withColumn("Entity", folder_of(F.col("Entity"))).repartition(tasks, "job", "batch_id")
    if not path_exists(df.sparkSession, store):
        rows.write.mode("error").partitionBy(*STORE_PARTITIONS).parquet(store)
        return
    folders = _read_folders(spark, store, STORE_SCHEMA).select(*STORE_PARTITIONS).distinct()
    new = rows.select(*STORE_PARTITIONS).distinct()
    left = folders.join(new.select("job", "batch_id").distinct(), ["job", "batch_id"], "left_semi").exceptAll(new)
    for job, batch_id in left.select("job", "batch_id").distinct().collect():
        write_batch(df.where((F.col("job") == job) & (F.col("batch_id") == batch_id)), store, job, batch_id)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*STORE_PARTITIONS).parquet(store))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The whole store with the 14 store columns and their fixed types.

    A store that no batch has been written to yet reads as empty.
    """
    if not path_exists(spark, store):
        return spark.createDataFrame([], STORE_SCHEMA).select(*STORE_COLUMNS)
    df = _read_folders(spark, store, STORE_SCHEMA)
    return df.select(*STORE_COLUMNS).withColumn("Entity", brand_of(F.col("Entity")))


def read_brand(spark: SparkSession, store: str, brand: str) -> DataFrame:
    """One brand's rows; the filter prunes to that brand's partition folders."""
    if not path_exists(spark, store):
        return read_store(spark, store)
    df = _read_folders(spark, store, STORE_SCHEMA)
    folder = _EMPTY + brand if not brand.strip(_EMPTY) else brand
    return df.where(F.col("Entity") == F.lit(folder)).select(*STORE_COLUMNS).withColumn("Entity", F.lit(brand))


def dedupe_rows(rows: DataFrame) -> DataFrame:
    """Drop replayed inserts: one row per (job, source partition, source offset).

    A record keeps the row of its earliest batch.  Rows with a NULL part of
    the key keep one copy of each distinct row.  Rows are never merged by
    ``ID``.  Groups are one record's copies, so no group is large.
    """
    key = ["job", "source_partition", "source_offset"]
    has_key = F.col("job").isNotNull() & F.col("source_partition").isNotNull() & F.col("source_offset").isNotNull()
    keyed = rows.where(has_key)
    first = F.min_by(F.struct(*STORE_COLUMNS), F.col("batch_id"))
    kept = keyed.groupBy(*key).agg(first.alias("r")).select("r.*")
    loose = rows.where(~has_key).distinct()
    return kept.unionByName(loose)


def dedupe_store(spark: SparkSession, store: str, out: str) -> DataFrame:
    """Write a store without replayed inserts to a new path ``out``, in the serving layout, and return it.

    The old store stays as it is, so readers can be pointed to the new one
    when it is complete, and a crash loses nothing.
    """
    compact(dedupe_rows(read_store(spark, store)), out)
    return read_store(spark, out)


def upsert(spark: SparkSession, store: str, updates: DataFrame, span: int = OFFSETS_PER_FOLDER) -> None:
    """Merge rows into a store keyed by (job, topic, source partition, source offset); rows without a topic have a null one.

    The keyed store is partitioned by job, source partition and range of
    ``span`` offsets (the same at every call).  Only the folders that receive
    updates are read, merged and rewritten (copy-on-write with dynamic
    partition overwrite).  New records have the latest offsets, so a batch
    touches few folders however large the store is.  A key keeps the row of
    its largest ``batch_id``, and on a tie the incoming row.  Rows with a NULL
    key part are not stored.  Applying the same rows again changes nothing.
    """
    key = ["job", "topic", "source_partition", "source_offset"]
    incoming = (conform(updates, "topic")
                .where(F.col("job").isNotNull() & F.col("source_partition").isNotNull()
                       & F.col("source_offset").isNotNull())
                .withColumn("bucket", F.floor(F.col("source_offset") / span).cast("bigint"))
                .withColumn("_new", F.lit(1)))
    merged = incoming
    if path_exists(spark, store):
        first, last = incoming.agg(F.min("bucket"), F.max("bucket")).first()
        if first is None:
            return
        existing = _read_folders(spark, store, KEYED_SCHEMA)
        # The range prunes folders before the scan; the join leaves out those between. Only the few folder names are sent to it.
        existing = existing.where(F.col("bucket").between(first, last)).join(
            F.broadcast(incoming.select(*KEYED_PARTITIONS).distinct()), KEYED_PARTITIONS, "left_semi").withColumn("_new", F.lit(0))
        merged = incoming.unionByName(existing.select(*incoming.columns))
    latest = F.max_by(F.struct(*STORE_COLUMNS, "topic", "bucket"),
                      F.struct(F.col("batch_id"), F.col("_new")))
    work_root(spark)
    tasks = max(1, -(-merged.count() // KEYED_ROWS))
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        merged = merged.repartition(tasks, *key)
    result = merged.groupBy(*key).agg(latest.alias("r")).select("r.*").checkpoint(eager=True)
    (result.repartitionByRange(tasks, *KEYED_PARTITIONS, "source_offset", "topic").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*KEYED_PARTITIONS).parquet(store))


def read_keyed_store(spark: SparkSession, store: str, *more: str) -> DataFrame:
    """The keyed store with the 14 store columns, and ``topic`` on request; empty before the first upsert."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], KEYED_SCHEMA).select(*STORE_COLUMNS, *more)
    return _read_folders(spark, store, KEYED_SCHEMA).select(*STORE_COLUMNS, *more)


def to_json_lines(rows: DataFrame) -> DataFrame:
    """Each stored row as one JSON object with all 14 columns, NULLs written as null."""
    return rows.select("Entity", "ID", F.to_json(F.struct(*STORE_COLUMNS),
                                                 {"ignoreNullFields": "false"}).alias("json"))


def export_json(rows: DataFrame, out: str) -> None:
    """Write JSON Lines, one folder per brand (``brand=<name>``); NULL brands get their own.

    Rows are range-clustered by brand first, as in ``compact``.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = conform(rows).repartitionByRange(tasks, "Entity", "source_partition", "source_offset")
    (to_json_lines(clustered).select(folder_of(F.col("Entity")).alias("brand"), F.col("json").alias("value"))
     .write.mode("error").partitionBy("brand").text(out))


def read_json_export(spark: SparkSession, out: str) -> DataFrame:
    """The exported lines with the brand and ID parsed back from each line."""
    lines = spark.read.schema("value string, brand string").option("basePath", out).text(out)
    parsed = F.from_json(F.col("value"), "Entity string, ID bigint")
    return lines.select(parsed["Entity"].alias("Entity"), parsed["ID"].alias("ID"),
                        F.col("value").alias("json"))

