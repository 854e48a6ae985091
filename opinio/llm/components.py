"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Graphs of at most so many links (16 bytes each) stay in one partition, where a step needs no shuffle; larger ones are spread.
SMALL_GRAPH = 200_000


def _star(edges: DataFrame, large: bool, small: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them (edges run from the greater to the lesser node)."""
    def both(a: str, b: str, c: str, d: str):
        return F.inline(F.array(*[F.struct(F.col(x).alias("u"), F.col(y).alias("v")) for x, y in ((a, b), (c, d))]))

    edges = edges.coalesce(1) if small else edges
    pairs = edges.select(both("u", "v", "v", "u")) if large else edges
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = pairs.join(least, "u")
    moved = moved.coalesce(1) if small else moved  # else a join's result counts as spread
    moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")) if large else moved.select(both("v", "m", "u", "m"))
    return moved.where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node that isn't a root itself.

    ``links`` has two columns of one sortable type.  Null ends, loops and
    repeated links are ignored; an empty table gives an empty one.  Each
    step turns neighbourhoods into stars around their least node, so the
    number of steps grows with the logarithm of the longest chain.  Steps
    are cut by ``checkpoint``, which survives lost executors.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        a.isNotNull() & b.isNotNull() & (a != b)).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = edges.checkpoint()
    before = state(edges)
    small = before[0] <= SMALL_GRAPH  # no step adds links
    while before[0]:
        edges = _star(_star(edges, True, small), False, small).checkpoint()
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
