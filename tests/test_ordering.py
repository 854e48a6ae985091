"""Skew-safe numbering against a window brute force, with one hot group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from opinio.operators.ordering import number_rows, seeded_key


def test_numbering_matches_row_number_with_a_hot_group(spark):
    # One group holds most rows, another is tiny, and NULL is a group of its own.
    rows = [("hot", i % 97, i) for i in range(3000)] + [("cold", 5, i) for i in range(3)] + \
           [(None, 1, i) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, a int, b int")
    order = [F.col("a").asc(), F.col("b").desc()]
    got = number_rows(df, order, within=["g"], name="pos", num_partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_numbers_hold_with_columns_that_are_no_keys(spark):
    df = spark.range(0, 100_000, 1, 6).select(F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    got = number_rows(df, [F.col("k")], name="r", num_partitions=8).collect()
    assert [r.r for r in sorted(got, key=lambda r: r.k)] == list(range(1, 100_001))


def test_global_numbering_is_a_permutation(spark):
    df = spark.range(0, 1000).withColumn("k", seeded_key(7, "id"))
    got = number_rows(df, [F.col("k"), F.col("id")], name="r", num_partitions=5)
    ranks = sorted(r["r"] for r in got.collect())
    assert ranks == list(range(1, 1001))


def test_seeded_key_is_repeatable_and_seed_dependent(spark):
    df = spark.range(0, 50)
    a = [r["k"] for r in df.select(seeded_key(7, "id").alias("k")).collect()]
    b = [r["k"] for r in df.repartition(3).orderBy("id").select(seeded_key(7, "id").alias("k")).collect()]
    c = [r["k"] for r in df.select(seeded_key(8, "id").alias("k")).collect()]
    assert a == b and a != c


def test_a_hot_group_is_numbered_by_several_tasks(spark):
    rows = [("hot", i, i) for i in range(4000)] + [(f"g{i}", i, i) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, a int, b int")
    got = number_rows(df, [F.col("a").asc(), F.col("b").asc()], within=["g"], name="pos", num_partitions=8)
    tasks = got.where("g = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1
    hot = sorted(r["pos"] for r in got.where("g = 'hot'").collect())
    assert hot == list(range(1, 4001))
