"""The command line lists the jobs and runs one."""

from __future__ import annotations

from opinio.__main__ import available_jobs, main
from opinio.jobs import store, topic
from opinio.sources.store import read_store
from opinio.streaming.feed import read_feed
from opinio.streaming.summary import read_summary


def test_every_listed_job_is_a_dataframe_job():
    jobs = available_jobs()
    assert {"brand_dashboard_report", "score_logistic", "stream_score_logistic", "train_svm_model"} <= set(jobs)
    assert not {"rows", "scored", "fixed_model", "load_store", "run_scoring"} & set(jobs)


def test_run_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "sentiment_counts", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_a_csv_export_becomes_the_input_of_jobs(spark, tmp_path):
    # Invented comments; the first header is that of a saved row index.
    (tmp_path / "c.csv").write_text(',ID,Entity,Content,ID_Comment,ID_User,Comment_Like,Date\n'
                                    '0,7,A,"said ""hi""\nand left",c,u,3,2024-01-02\n')
    assert main(["import", str(tmp_path / "c.csv"), str(tmp_path)]) == 0
    assert main(["run", "csv_scan", str(tmp_path), "--out", str(tmp_path / "out")]) == 0
    row = spark.read.parquet(str(tmp_path / "out")).first()
    assert (row["ID"], row["Content"], row["Comment_Like"], str(row["Date"])) == (7, 'said "hi"\nand left', 3, "2024-01-02")


def test_train_then_stream_scores_the_topic(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/comment_messages.parquet").write.parquet(str(tmp_path / "topic"))
    model, out = str(tmp_path / "model"), str(tmp_path / "store")
    assert main(["train", "svm", small_dir, model]) == 0
    assert main(["stream", "svm", model, str(tmp_path / "topic"), "--store", out, "--rejects", str(tmp_path / "rejects"),
                 "--checkpoint", str(tmp_path / "checkpoint"), "--summary", str(tmp_path / "summary"), "--feed", str(tmp_path / "feed"),
                 "--once"]) == 0
    stored = read_store(spark, out).groupBy("Entity").count().collect()
    assert {r.Entity: r.total for r in read_summary(spark, str(tmp_path / "summary")).collect()} == {r.Entity: r["count"] for r in stored}
    assert read_feed(spark, str(tmp_path / "feed")).count() == sum(min(r["count"], 20) for r in stored if r.Entity is not None)
    assert read_store(spark, out).count() == topic.valid_records(spark, small_dir).count() > 0


def test_a_second_lookup_writes_nothing_and_reads_one_brand(spark, small_dir):
    first = store.served_store(spark, small_dir).versions.current()
    files = spark.read.parquet(f"{first.path}/rows").inputFiles()
    assert store.served_store(spark, small_dir).versions.current() == first
    found = store.brand_data_lookup(spark, small_dir)
    assert found.count() == store.filter_entity(spark, small_dir).count() > 0
    assert spark.read.parquet(f"{first.path}/rows").inputFiles() == files
