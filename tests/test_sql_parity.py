"""Every job that has an equivalent SQL statement gives its rows, on the sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from opinio.jobs import export, models, store, streams, topic
from tests.compare import assert_same

CASES = [
    (export, "csv_scan"), (export, "drop_index_column"), (export, "cast_id"), (export, "parse_date"),
    (export, "date_to_timestamp"), (export, "parse_likes"), (export, "strip_non_letters"),
    (export, "clean_text"), (export, "entities_per_date"), (export, "complete_dates"),
    (export, "entity_counts"), (export, "preview_rows"), (export, "prepare_brand_exports"),
    (store, "sentiment_counts"), (store, "sentiment_total"), (store, "sentiment_shares"),
    (store, "sentiment_profile"), (store, "summary_cards"), (store, "brand_dashboard_report"),
    (store, "confidence_series"), (store, "latest_feed"), (store, "filter_entity"),
    (store, "scorer_agreement"), (store, "scored_scan"),
    (store, "brand_volume_by_day"), (store, "late_arrivals"),
    (store, "erase_user_comments"), (store, "sentiment_rollup"), (store, "confidence_chart"),
    (topic, "tokenize"), (topic, "remove_stop_words"), (topic, "term_counts"), (topic, "tfidf"),
    (topic, "top_terms_per_brand"), (topic, "score_svm_ovr"), (topic, "flagship_brand_sentiment"),
    (topic, "project_scored_compact"), (topic, "sentiment_drivers"), (topic, "topic_accuracy"),
    (models, "training_label_index"), (models, "fit_vocabulary"), (models, "term_drift"),
    (streams, "stream_source"), (streams, "stream_reject_invalid"), (streams, "stream_sentiment_summary"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_its_sql(spark, duck, data_dir, module, name):
    df = getattr(module, name)(spark, data_dir)
    assert_same(df, duck, getattr(module, name.upper() + "_SQL"))


ODD_CASES = CASES


@pytest.fixture(scope="module")
def odd(data_root):
    import duckdb
    from tests.conftest import TABLES
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_root}/odd/{name}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("module,name", ODD_CASES, ids=[n for _, n in ODD_CASES])
def test_job_matches_its_sql_on_odd_rows(spark, odd, data_root, module, name):
    df = getattr(module, name)(spark, f"{data_root}/odd")
    assert_same(df, odd, getattr(module, name.upper() + "_SQL"))
