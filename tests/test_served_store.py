"""A store that is cleaned, relabelled and written to while it is read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opinio.session import fresh_dir
from opinio.sources import store as store_io
from opinio.sources.served import ServedStore, hourly_totals
from opinio.sources.versions import VersionConflict, Versions, found_paths
from tests.compare import canon_rows

TIME = dt.datetime(2024, 3, 1, 10, 59, 59)


def _rows(spark, rows):
    """Made-up store rows: job, batch, offset, brand, label, user."""
    names = "job string, batch_id long, source_offset long, Entity string, Predicted_Sentiment string, ID_User string"
    return store_io.conform(spark.createDataFrame(rows, names).withColumns(
        {"source_partition": F.lit(0), "Confidence_Score": F.col("source_offset") * 1.0, "ID": F.col("source_offset"),
         "source_timestamp": F.lit(TIME) + F.make_dt_interval(secs=F.col("source_offset"))}))


@pytest.fixture
def store(spark):
    store = ServedStore(spark, fresh_dir(spark, "test-served"))
    store.publish(_rows(spark, [("lr", 0, 1, "A", "Positive", "u"), ("lr", 1, 1, "A", "Positive", "u"), ("svm", 0, 1, "A", "Neutral", None)]))
    return store


def _seen(store):
    return sorted((r.job, r.batch_id, r.source_offset, r.Predicted_Sentiment) for r in store.read().collect())


def _check_totals(store):
    fresh = hourly_totals(store.read()).where("label is not null").groupBy("job", "Entity", "hour", "label").agg(
        F.sum("n"), F.sum("confidence") / F.sum("n"))
    assert canon_rows(store.totals().collect()) == canon_rows(fresh.collect())


def test_a_failed_replacement_changes_nothing(spark, store):
    before = _seen(store)

    def fails(rows):
        return rows.withColumn("ID", F.when(F.col("source_offset") > 0, F.raise_error(F.lit("stop")).cast("long")))

    with pytest.raises(Exception, match="stop"):
        store.replace(fails)
    assert _seen(ServedStore(spark, store.versions.address.removesuffix("/base"))) == before
    store.replace(store_io.dedupe_rows)
    assert _seen(store) == [("lr", 0, 1, "Positive"), ("svm", 0, 1, "Neutral")]
    _check_totals(store)


def test_batches_that_are_stored_meanwhile_are_neither_lost_nor_doubled(spark, store):
    old = store.read()
    store.add(_rows(spark, [("lr", 2, 2, "A", "Positive", "u")]))

    def meanwhile(rows):
        store.add(_rows(spark, [("lr", 3, 3, "B", None, "u")]))
        return rows.withColumn("Predicted_Sentiment", F.lit("Negative"))

    store.replace(meanwhile)
    assert _seen(store)[2:4] == [("lr", 2, 2, "Negative"), ("lr", 3, 3, None)] and len(_seen(store)) == 5
    # Spark runs a batch again that the base version already covers, and one that it doesn't.
    store.add(_rows(spark, [("lr", 2, 2, "A", "Positive", "u")]))
    store.add(_rows(spark, [("lr", 3, 3, "B", "Neutral", "u")]))
    assert _seen(store)[2:4] == [("lr", 2, 2, "Negative"), ("lr", 3, 3, "Neutral")]
    assert [r.source_offset for r in store.read_brand("B").collect()] == [3]
    _check_totals(store)
    assert old.count() == 3
    store.replace(lambda rows: rows)
    assert len(_seen(store)) == 5
    _check_totals(store)


def test_erased_comments_are_in_no_file(spark, store):
    store.add(_rows(spark, [("lr", 2, 2, "A", "Positive", "u"), ("lr", 2, 3, "A", "Positive", "U"), ("lr", 2, 4, None, None, None)]))
    store.add(_rows(spark, [("svm", 1, 2, "A", "Positive", None), ("svm", 1, 3, "A", "Neutral", None)]))
    address = store.versions.address.removesuffix("/base")
    assert store.erase_users(["u", "nobody"]) == []
    left = [("lr", 2, 3, "Positive"), ("lr", 2, 4, None), ("svm", 1, 3, "Neutral")]
    assert _seen(store) == left
    files = found_paths(spark, f"{address}/*/*/*.parquet") + found_paths(spark, f"{address}/base/*/rows/*/*.parquet")
    kept = spark.read.schema("source_offset long, ID_User string").parquet(*[f for f in files if "totals" not in f])
    assert {r.source_offset for r in kept.collect()} == {3, 4}
    store.erase_users(["u"])
    assert _seen(store) == left
    _check_totals(store)
    # Another run can't delete what this one has written, and says so.
    assert len(ServedStore(spark, address).erase_users(["U"])) == 1


def test_writers_that_started_from_an_old_version_are_refused(spark):
    versions = Versions(spark, fresh_dir(spark, "test-versions"))
    assert versions.current() is None
    first = versions.publish(spark.range(1).write.parquet, {"a": 1})
    versions.publish(spark.range(2).write.parquet, after=first)
    with pytest.raises(VersionConflict):
        versions.publish(spark.range(3).write.parquet, after=first)
    assert versions.current().number == 1 and spark.read.parquet(versions.current().path).count() == 2
    for _ in range(4):
        versions.publish(spark.range(4).write.parquet, keep=2)
    assert versions.current().number == 5 and len(found_paths(spark, f"{versions.address}/_current/0*")) == 2
