"""Export preparation on hand-built rows."""

from __future__ import annotations

from opinio.operators import prepare

SCHEMA = ("_c0 string, ID string, Entity string, Content string, ID_Comment string, ID_User string, "
          "Comment_Like string, Date string")


def _rows(spark, specs):
    return spark.createDataFrame([(str(i), str(i), e, "x", "c", "u", "1", d) for i, (e, d) in enumerate(specs)],
                                 SCHEMA)


def test_complete_dates_keep_only_dates_with_exactly_k_brands(spark):
    specs = ([(b, "2024-01-01") for b in "ABC"] + [(b, "2024-01-02") for b in "ABCD"] + [(None, "2024-01-02")]
             + [(b, "2024-01-03") for b in "ABCDE"] + [("A", None)])
    df = _rows(spark, specs)
    kept = prepare.complete_dates(df, k=4).collect()
    assert {r["Date"] for r in kept} == {"2024-01-02"} and len(kept) == 5
    # Without k, every brand of the export (five) must appear.
    assert {r["Date"] for r in prepare.complete_dates(df).collect()} == {"2024-01-03"}


def test_entities_per_date_groups_dates_as_written(spark):
    df = _rows(spark, [("A", "2024-03-05"), ("B", "3/5/2024"), (None, "2024-04-01"), ("A", "2024-03-05")])
    got = {r["Date"]: r["n_entities"] for r in prepare.entities_per_date(df).collect()}
    assert got == {"2024-03-05": 1, "3/5/2024": 1, "2024-04-01": 0}


def test_entity_counts_rank_ties_by_name(spark):
    df = _rows(spark, [("B", "d"), ("A", "d"), ("C", "d"), ("C", "d"), (None, "d")])
    got = [(r["Entity"], r["n"], r["rank"]) for r in prepare.entity_counts(df).orderBy("rank").collect()]
    assert got == [("C", 2, 1), ("A", 1, 2), ("B", 1, 3)]


def test_shuffles_are_permutations_that_respect_dates(spark):
    df = _rows(spark, [("A", d) for d in ["2024-01-02", "2024-01-01", None, "2024-01-01", "bad"]])
    ranks = sorted(r["shuffle_rank"] for r in prepare.shuffle_rows(df, 7).collect())
    assert ranks == [1, 2, 3, 4, 5]
    rows = sorted(prepare.shuffle_within_date(df, 7).collect(), key=lambda r: r["position"])
    dates = [r["Date"] for r in rows]
    assert [d.isoformat() if d else None for d in dates] == ["2024-01-01", "2024-01-01", "2024-01-02", None, None]


def test_preview_rows_smallest_ids_first(spark):
    df = spark.createDataFrame([(c, i, "E", "t", "c", "u", "1", "d") for c, i in
                                [("a", "10"), ("b", "2"), ("c", None), ("d", "2"), ("e", "x1"), ("f", "7"), ("g", "3")]],
                               SCHEMA)
    got = [(r["rank"], r["_c0"], r["ID"]) for r in prepare.preview_rows(df).orderBy("rank").collect()]
    assert got == [(1, "b", 2), (2, "d", 2), (3, "g", 3), (4, "f", 7), (5, "a", 10)]
