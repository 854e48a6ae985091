"""Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch input over at least ``min_partitions`` tasks.

    A table stored as one unsplittable file (a single Parquet row group, a
    multi-line CSV) is read by one task, which would leave the text-heavy
    steps on one core.  Inputs that already have enough partitions, such
    as any large table on a cluster, are returned unchanged.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_table(spark: SparkSession, data_dir: str, name: str, spread_out: bool = False) -> DataFrame:
    """Read one table ``<data_dir>/<name>.parquet``.

    ``spread_out`` spreads a table held in too few files over all cores;
    it is meant for the text-heavy inputs.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if spread_out else df
