"""Skew-safe numbering of rows in a sort order, globally or within groups.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to
one task, so a brand holding a third of the store would be numbered by a
single core.  Here the rows are range-partitioned on (group, order) --
Spark samples the keys, so a hot group is split over many partitions --
and sorted within each partition.  A small table of blocks, one row per
(partition, group) pair present, gives the number of rows of the group in
earlier partitions; a row's number is that count plus its offset within
its block.  The block table has at most partitions + groups - 1 rows;
that bound is checked before the table is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinio.session import work_root

# Largest block table that is broadcast; larger ones are joined by shuffle.
BLOCK_BROADCAST_ROWS = 1_000_000


def number_rows(df: DataFrame, order: Sequence[Column], within: Sequence[str] = (),
                name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order``, restarting for each ``within`` group.

    ``order`` should make the order total up to identical rows; identical
    rows take consecutive numbers in any order.  NULL group values form
    their own group.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = [F.col(c) for c in within]
    keys = [*[c.asc_nulls_last() for c in group_cols], *order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Both uses below must see the same partitions.  A second sort would sample
    # other range bounds, so the sorted rows are written once.
    work_root(spark)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id()).checkpoint())
    blocks = (tagged.groupBy("_pid", *within)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")))
    before = Window.partitionBy(*within).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    blocks = blocks.select(*[F.col(c).alias(f"_b_{c}") for c in within], F.col("_pid").alias("_b_pid"),
                           "_first", "_before")
    # Rows are range-sorted by group first, so each partition holds a run of
    # consecutive groups: at most partitions + groups - 1 blocks.  Counting
    # the groups is a cheap aggregation, unlike counting the blocks, which
    # would sort the input a second time.
    groups = df.select(*within).distinct().count() if within else 1
    if n + groups - 1 <= BLOCK_BROADCAST_ROWS:
        blocks = F.broadcast(blocks)
    cond = [tagged["_pid"] == blocks["_b_pid"]]
    cond += [tagged[c].eqNullSafe(blocks[f"_b_{c}"]) for c in within]
    joined = tagged.join(blocks, cond, "inner")
    position = (F.col("_before") + (F.col("_rid") - F.col("_first")) + 1).cast("bigint")
    drop = ["_pid", "_rid", "_first", "_before", "_b_pid", *[f"_b_{c}" for c in within]]
    return joined.withColumn(name, position).drop(*drop)


def seeded_key(seed: int | str, *cols: str) -> Column:
    """A repeatable pseudo-random sort key from a seed and some row values.

    It depends only on the values, never on partitioning or cluster size.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)
