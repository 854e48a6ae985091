"""The store: idempotent batch writes, fixed-schema reads, dedupe, upsert, exports."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from opinio.schema import STORE_COLUMNS
from opinio.session import fresh_dir
from opinio.sources import store as store_io
from opinio.operators import reports
from tests.compare import canon_rows


def _rows(spark, specs):
    """Store rows from (job, batch, partition, offset, Entity, label) tuples, invented for the test."""
    data = [(100 + off, ent, f"text {off}", label, 90.0, None, None, None, None,
             dt.datetime(2024, 1, 1, 0, 0, off % 60), part, off, job, batch)
            for job, batch, part, off, ent, label in specs]
    schema = ("ID bigint, Entity string, Content string, Predicted_Sentiment string, Confidence_Score double, "
              "ID_Comment string, ID_User string, Comment_Like int, Date date, source_timestamp timestamp, "
              "source_partition int, source_offset bigint, job string, batch_id bigint")
    return spark.createDataFrame(data, schema)


def test_replayed_batch_adds_nothing_and_jobs_keep_their_rows(spark):
    store = fresh_dir(spark, "test-store")
    lr = _rows(spark, [("lr", 0, 0, 1, "KFC", "Positive"), ("lr", 0, 0, 2, "007", "Negative")])
    svm = _rows(spark, [("svm", 0, 0, 1, "KFC", "Positive"), ("svm", 0, 0, 2, "kfc ", "Neutral")])
    store_io.write_batch(lr.drop("job", "batch_id"), store, "lr", 0)
    store_io.write_batch(svm.drop("job", "batch_id"), store, "svm", 0)
    store_io.write_batch(lr.drop("job", "batch_id"), store, "lr", 0)
    back = store_io.read_store(spark, store)
    assert back.count() == 4
    assert sorted(r["Entity"] for r in back.collect()) == ["007", "KFC", "KFC", "kfc "]
    assert dict(back.dtypes)["Entity"] == "string"


def test_bulk_write_replay_and_null_brand(spark):
    store = fresh_dir(spark, "test-store")
    rows = _rows(spark, [("lr", b, 0, b, e, "Positive") for b, e in enumerate(["A", None, "B", "A"])])
    store_io.write_batches(rows, store)
    store_io.write_batches(rows.where("batch_id < 2"), store)
    back = store_io.read_store(spark, store)
    assert canon_rows(back.collect()) == canon_rows(store_io.conform(rows).collect())


def test_many_folders_are_listed_by_few_tasks(spark):
    store, most = fresh_dir(spark, "test-store"), 4 * spark.sparkContext.defaultParallelism
    store_io.write_batches(_rows(spark, [("lr", b, 0, b, "A", "Positive") for b in range(most + 20)]), store)
    spark.sparkContext.setJobGroup("listing", "the folders of a store")
    rows = store_io.read_store(spark, store)
    spark.sparkContext.setJobGroup("other", "")
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(tracker.getStageInfo(s).numTasks for s in stages) <= most
    assert rows.count() == most + 20


def test_dedupe_keeps_earliest_batch_per_record(spark):
    rows = _rows(spark, [("lr", 3, 0, 1, "A", "Positive"), ("lr", 1, 0, 1, "A", "Negative"),
                         ("svm", 2, 0, 1, "A", "Neutral"), ("lr", 1, 0, 1, "A", "Negative")])
    out = store_io.dedupe_rows(rows).collect()
    assert sorted((r["job"], r["batch_id"], r["Predicted_Sentiment"]) for r in out) == \
        [("lr", 1, "Negative"), ("svm", 2, "Neutral")]


def test_a_rewritten_batch_keeps_no_older_brand(spark):
    store = fresh_dir(spark, "test-store")
    store_io.write_batches(_rows(spark, [("lr", 0, 0, i, brand, "Positive") for i, brand in enumerate(["A", "", None, "∅"])]
                                 + [("lr", 1, 0, 9, "A", "Positive")]), store)
    assert {r.source_offset: r.Entity for r in store_io.read_store(spark, store).where("batch_id = 0").collect()} == {
        0: "A", 1: "", 2: None, 3: "∅"}
    assert [r.source_offset for r in store_io.read_brand(spark, store, "").collect()] == [1]
    store_io.write_batches(_rows(spark, [("lr", 0, 0, 7, "", "Neutral")]), store)
    assert sorted(r.source_offset for r in store_io.read_store(spark, store).collect()) == [7, 9]


def test_dedupe_store_leaves_the_old_store(spark):
    store = fresh_dir(spark, "test-store")
    rows = _rows(spark, [("lr", 3, 0, 1, "A", "Positive"), ("lr", 1, 0, 1, "A", "Negative")])
    store_io.compact(rows, store)
    assert store_io.dedupe_store(spark, store, fresh_dir(spark, "test-deduped")).count() == 1
    assert store_io.read_store(spark, store).count() == 2


def test_upsert_keeps_latest_and_is_idempotent(spark):
    store = fresh_dir(spark, "test-keyed")
    first = _rows(spark, [("lr", 1, 0, 1, "A", "Positive"), ("lr", 1, 0, 2, "A", "Positive")])
    later = _rows(spark, [("lr", 2, 0, 1, "A", "Negative")])
    store_io.upsert(spark, store, first)
    store_io.upsert(spark, store, later)
    store_io.upsert(spark, store, first)
    out = {r["source_offset"]: r["Predicted_Sentiment"] for r in store_io.read_keyed_store(spark, store).collect()}
    assert out == {1: "Negative", 2: "Positive"}


def test_upsert_deals_the_rows_of_one_folder_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(store_io, "KEYED_ROWS", 10)
    store = fresh_dir(spark, "test-keyed")
    rows = _rows(spark, [("lr", 1, 0, i, "A", "Positive") for i in range(100)])
    for _ in range(2):
        store_io.upsert(spark, store, rows)
        found = store_io.read_keyed_store(spark, store)
        assert canon_rows(found.collect()) == canon_rows(store_io.conform(rows).collect())
        sizes = [r["count"] for r in found.groupBy(F.input_file_name()).count().collect()]
        assert len(sizes) > 4 and max(sizes) <= 40


def test_upsert_rewrites_only_the_folders_of_its_offsets(spark):
    store = fresh_dir(spark, "test-keyed")
    store_io.upsert(spark, store, _rows(spark, [("lr", 1, 0, i, "A", "Positive") for i in range(100)]), span=10)
    before = set(spark.read.parquet(store).inputFiles())
    store_io.upsert(spark, store, _rows(spark, [("lr", 2, 0, 95, "A", "Negative"), ("lr", 2, 0, 100, "A", "Neutral")]), span=10)
    after = set(spark.read.parquet(store).inputFiles())
    assert len(before) == 10 and len(before & after) == 9 and len(after) == 11
    assert store_io.read_keyed_store(spark, store).count() == 101


def test_json_export_round_trip(spark):
    out = fresh_dir(spark, "test-json")
    rows = store_io.conform(_rows(spark, [("lr", 0, 0, 1, "A", "Positive"), ("svm", 0, 0, 1, None, None)]))
    store_io.export_json(rows, out)
    back = store_io.read_json_export(spark, out).collect()
    assert len(back) == 2
    for r in back:
        obj = json.loads(r["json"])
        assert list(obj) == STORE_COLUMNS and obj["Entity"] == r["Entity"]


def test_reports_fill_listed_brands_and_ignore_unknown_labels(spark):
    rows = _rows(spark, [("lr", 0, 0, 1, "A", "Positive"), ("lr", 0, 0, 2, "A", "Positive"),
                         ("lr", 0, 0, 3, "A", "Negative"), ("lr", 0, 0, 4, "A", "Mixed"),
                         ("lr", 0, 0, 5, "A", None)])
    brands = spark.createDataFrame([("A",), ("Empty",)], "Entity string")
    counts = {(r["Entity"], r["label"]): r["n"] for r in reports.sentiment_counts(rows, brands).collect()}
    assert counts[("A", "Positive")] == 2 and counts[("A", "Negative")] == 1 and counts[("A", "Neutral")] == 0
    assert all(counts[("Empty", x)] == 0 for x in ["Positive", "Negative", "Neutral", "Irrelevant"])
    totals = {r["Entity"]: (r["total"], r["unknown"]) for r in reports.sentiment_total(rows, brands).collect()}
    assert totals == {"A": (3, 2), "Empty": (0, 0)}
    shares = {(r["Entity"], r["label"]): r["share"] for r in reports.sentiment_shares(rows, brands).collect()}
    assert shares[("A", "Positive")] == 66.67 and shares[("A", "Negative")] == 33.33
    assert shares[("Empty", "Positive")] is None
    cards = {(r["Entity"], r["label"]): r["card"] for r in reports.summary_cards(rows, brands).collect()}
    assert cards[("A", "Neutral")] == "#0 (0.00%)" and cards[("Empty", "Positive")] == "#0 (n/a)"


def test_brand_lookup_prunes_partitions(spark):
    store = fresh_dir(spark, "test-store")
    store_io.compact(_rows(spark, [("lr", 0, 0, 1, "A", "Positive"), ("lr", 0, 0, 2, "B", "Positive")]), store)
    df = store_io.read_brand(spark, store, "A")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Entity" in plan and "(Entity" in plan
    assert [r["Entity"] for r in df.collect()] == ["A"]
    assert store_io.read_brand(spark, store, "a").count() == 0
