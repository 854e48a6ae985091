"""The store that dashboards read: a clean base version, and what scoring jobs have added since.

``replace`` turns everything stored so far into a new base version, for instance
without repeats, with new labels or without erased comments, and switches all
readers to it in one step.  The version notes which micro-batches it covers.
Readers take only later ones from the additions, so what a job stores while a
version is being made is neither lost nor doubled.

Each addition is one folder, ``added/write=<number>``, with one or many
micro-batches.  If a batch was written twice, its last write counts.  Hourly totals
per brand and label lie beside the rows of the base version and of each addition.
``totals`` adds them up without reading a comment.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.schema import DISPLAY_ORDER, STORE_COLUMNS, STORE_SCHEMA
from opinio.session import work_root
from opinio.sources import store as store_io
from opinio.sources.versions import Version, Versions, found_paths, on_path

TOTALS_KEY = ["job", "Entity", "hour", "label"]
TOTALS_SCHEMA = "job string, Entity string, hour timestamp, label string, batch_id bigint, n bigint, confidence double"
RECORD = ["source_partition", "source_offset"]


def hourly_totals(rows: DataFrame) -> DataFrame:
    """Rows with a known label and the sum of their confidence, per batch, brand, UTC hour of arrival and label.

    Other rows are counted with a null label, so that every batch has a row.
    """
    label = F.when(F.col("Predicted_Sentiment").isin(DISPLAY_ORDER), F.col("Predicted_Sentiment"))
    # Whole hours since 1970, so that the session's time zone doesn't matter.
    seconds = F.unix_seconds("source_timestamp")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    return rows.groupBy("job", "Entity", hour.alias("hour"), label.alias("label"), "batch_id").agg(
        F.count("*").alias("n"), F.sum("Confidence_Score").alias("confidence"))


class ServedStore:
    """A store of scored comments at ``address`` whose contents can be replaced while it is read."""

    def __init__(self, spark: SparkSession, address: str) -> None:
        self.spark = spark
        self.versions = Versions(spark, f"{address}/base")
        self.added = f"{address}/added"
        self.added_totals = f"{address}/added-totals"

    def add(self, rows: DataFrame) -> None:
        """Add micro-batches with their totals; each replaces what an earlier write of the same batch has left.

        ``rows`` have the store columns.  Nobody sees them before they are complete.
        """
        number = self._next_number()
        store_io.conform(rows).write.parquet(f"{self.added}/write={number}")
        self._write_totals(number)

    def _next_number(self) -> int:
        """Claim the next write number; no other writer can have the same."""
        taken = [int(p.rsplit("/", 1)[1]) for p in found_paths(self.spark, f"{self.added}/_claimed/*")]
        number = max(taken, default=-1) + 1
        claim, draft = f"{self.added}/_claimed/{number:012d}", f"{self.added}/_drafts/{uuid.uuid4().hex}"
        on_path(self.spark, draft, lambda fs, p: fs.create(p, False).close())
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(claim)
        on_path(self.spark, claim, lambda fs, p: fs.mkdirs(p.getParent()))
        moved = on_path(self.spark, draft, lambda fs, p: not fs.exists(target) and fs.rename(p, target))
        return number if moved else self._next_number()

    def _write_totals(self, number: int) -> None:
        totals = hourly_totals(self.spark.read.schema(STORE_SCHEMA).parquet(f"{self.added}/write={number}"))
        totals.write.mode("overwrite").parquet(f"{self.added_totals}/write={number}")

    def publish(self, rows: DataFrame) -> Version:
        """Make ``rows`` the first base version, which covers no micro-batches."""
        return self._publish(rows, {"batches": {}, "writes": -1}, None)

    def replace(self, change: Callable[[DataFrame], DataFrame]) -> Version:
        """Make ``change(all rows stored so far)`` the new base version.

        Until then, and if anything fails, readers keep the old contents.
        """
        current, complete = self.versions.current(), self._complete()
        covered = {job: list(ends) for job, ends in current.note["batches"].items()} if current else {}
        # Streams number their batches upwards and store one at a time, repairs number theirs downwards from -1.
        # So later batches lie outside of the range that a job has filled so far.
        stored = self._latest(self._later(self.added_totals, TOTALS_SCHEMA, current, complete))
        for job, first, last in stored.groupBy("job").agg(F.min("batch_id"), F.max("batch_id")).collect():
            ends = covered.get(job, [first, last])
            covered[job] = [min(first, ends[0]), max(last, ends[1])]
        claimed = len(found_paths(self.spark, f"{self.added}/_claimed/*"))
        whole = next((n for n in range(claimed) if n not in complete), claimed) - 1
        rows = self._base(current).unionByName(self._additions(current, complete))
        return self._publish(change(rows), {"batches": covered, "writes": whole}, current)

    def _publish(self, rows: DataFrame, covers: dict, after: Version | None) -> Version:
        def write(folder: str) -> None:
            store_io.compact(rows, f"{folder}/rows")
            hourly_totals(store_io.read_store(self.spark, f"{folder}/rows")).write.parquet(f"{folder}/totals")

        return self.versions.publish(write, covers, after)

    def _complete(self) -> set[int]:
        """The numbers of all finished writes; the totals are written last."""
        return {int(p.split("write=")[1].split("/")[0]) for p in found_paths(self.spark, f"{self.added_totals}/write=*/_SUCCESS")}

    def _later(self, folder: str, schema: str, version: Version | None, complete: set[int]) -> DataFrame:
        """What the given writes have added to the base version, with their numbers."""
        past = version.note["writes"] if version else -1
        paths = [f"{folder}/write={n}" for n in sorted(complete) if n > past]
        if not paths:
            return self.spark.createDataFrame([], schema).withColumn("write", F.lit(0))
        rows = self.spark.read.schema(f"{schema}, write int").option("basePath", folder).parquet(*paths)
        for job, (first, last) in (version.note["batches"] if version else {}).items():
            rows = rows.where((F.col("job") != job) | ~F.col("batch_id").between(first, last))
        return rows

    @staticmethod
    def _latest(totals: DataFrame) -> DataFrame:
        """The last write of each batch."""
        return totals.groupBy("job", "batch_id").agg(F.max("write").alias("write"))

    def _additions(self, version: Version | None, complete: set[int]) -> DataFrame:
        last = self._latest(self._later(self.added_totals, TOTALS_SCHEMA, version, complete))
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORE_SCHEMA)
        rows = self._later(self.added, fields, version, complete)
        return rows.join(last, ["job", "batch_id", "write"], "left_semi").select(*STORE_COLUMNS)

    def _base(self, version: Version | None) -> DataFrame:
        return store_io.read_store(self.spark, f"{version.path}/rows" if version else f"{self.added}/none")

    def read(self) -> DataFrame:
        """All rows as of now."""
        current = self.versions.current()
        return self._base(current).unionByName(self._additions(current, self._complete()))

    def read_brand(self, brand: str) -> DataFrame:
        """One brand's rows as of now; of the base version only its folders are read."""
        current = self.versions.current()
        later = self._additions(current, self._complete()).where(F.col("Entity") == brand)
        return store_io.read_brand(self.spark, f"{current.path}/rows", brand).unionByName(later) if current else later

    def totals(self) -> DataFrame:
        """(job, Entity, hour, label, n, mean_confidence) of all rows as of now, from the stored totals alone."""
        current = self.versions.current()
        rows = self._later(self.added_totals, TOTALS_SCHEMA, current, self._complete())
        rows = rows.join(self._latest(rows), ["job", "batch_id", "write"], "left_semi").drop("write")
        if current:
            rows = rows.unionByName(self.spark.read.schema(TOTALS_SCHEMA).parquet(f"{current.path}/totals"))
        return rows.where("label is not null").groupBy(*TOTALS_KEY).agg(
            F.sum("n").alias("n"), F.sum("confidence").alias("confidence")).select(
            *TOTALS_KEY, "n", (F.col("confidence") / F.col("n")).alias("mean_confidence"))

    def erase_users(self, users: Sequence[str]) -> list[str]:
        """Erase all comments of these users, and every other row that was scored from the same records.

        Readers switch to a version without them, then the additions that held them
        are written again.  Versions that this object has published are deleted;
        the folders of earlier runs, which still hold the comments, are returned for
        whoever looks after the storage.  What arrives meanwhile is left to the next call.
        """
        work_root(self.spark)
        theirs = F.coalesce(F.col("ID_User").isin(list(users)), F.lit(False))
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORE_SCHEMA)
        added = self._later(self.added, fields, None, self._complete())
        keys = self.read().unionByName(added.select(*STORE_COLUMNS)).where(theirs).select(*RECORD).distinct().checkpoint()

        def without(rows: DataFrame) -> DataFrame:
            return rows.where(~theirs).join(keys, RECORD, "left_anti").select(*rows.columns)

        held = added.where(theirs).select("write").union(added.join(keys, RECORD, "left_semi").select("write"))
        writes = [r.write for r in held.distinct().collect()]
        self.replace(without)
        for number in writes:
            folder = f"{self.added}/write={number}"
            rest = without(self.spark.read.schema(STORE_SCHEMA).parquet(folder)).checkpoint()
            rest.select(*STORE_COLUMNS).write.mode("overwrite").parquet(folder)
            self._write_totals(number)
        return self.versions.retire()
