"""Shards of a table along a Hilbert curve over several of its columns.

Each column is cut into as many ranges of about equal row counts as the grid
has cells in one dimension.  A row's cell has a place on the Hilbert curve,
which passes all cells and always steps to a neighbour.  Runs of rows in curve
order are therefore small boxes of the grid: files written from them
have narrow minima and maxima in every column, so that filters on any of the columns skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinio.session import work_root

# Grid cells in each dimension are 2 ** BITS.
BITS = 4
ACCURACY = 1000
# The grid has at most two to this power cells, which are broadcast.
MOST_BITS = 16


def hilbert_index(cells: Sequence[Column], bits: int = BITS) -> Column:
    """Place on the curve of a grid cell, whose coordinates lie in 0 to 2 ** bits - 1."""
    n = len(cells)
    if not 1 <= n * bits <= 62:
        raise ValueError("dimensions times bits must be in 1 to 62")
    one = F.lit(1).cast("long")
    point = F.array(*[c.cast("long") for c in cells])

    # From the highest bit down, undo the turns and reflections of the sub-cubes around each coordinate.
    turns = F.array(*[F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(i).alias("axis"))
                      for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(at: Column, step: Column) -> Column:
        low = step["bit"] - one
        here, first = F.get(at, step["axis"]), F.get(at, F.lit(0))
        set_ = here.bitwiseAND(step["bit"]) != 0
        swap = first.bitwiseXOR(here).bitwiseAND(low)
        return F.transform(at, lambda v, i: v.bitwiseXOR(
            F.when(i == 0, F.when(set_, low).otherwise(swap))
            .when((i == step["axis"]) & ~set_, swap).otherwise(F.lit(0).cast("long"))))

    none = F.struct(F.array().cast("array<long>").alias("gray"), F.lit(0).cast("long").alias("last"))
    turned = F.aggregate(F.aggregate(turns, point, turn) if bits > 1 else point, none, lambda done, v: F.struct(
        F.concat(done["gray"], F.array(done["last"].bitwiseXOR(v))).alias("gray"),
        done["last"].bitwiseXOR(v).alias("last")))
    # A column bound to a lambda's variable is worked out once, however often the lambda uses it.
    return F.get(F.transform(F.array(turned), lambda t: _interleaved(t, n, bits)), F.lit(0))


def _interleaved(turned: Column, n: int, bits: int) -> Column:
    """The bits of all coordinates, highest first, after the reflection that the last coordinate gives."""
    one = F.lit(1).cast("long")
    high = F.array(*[F.lit(1 << b).cast("long") for b in range(bits - 1, -1, -1)])
    flip = F.aggregate(high, F.lit(0).cast("long"), lambda t, bit: F.when(
        turned["last"].bitwiseAND(bit) != 0, t.bitwiseXOR(bit - one)).otherwise(t))
    places = F.array(*[F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(i).alias("axis"))
                       for b in range(bits - 1, -1, -1) for i in range(n)])
    return F.get(F.transform(F.array(flip), lambda f: F.aggregate(
        places, F.lit(0).cast("long"), lambda out, p: out * 2 + F.when(
            F.get(turned["gray"], p["axis"]).bitwiseXOR(f).bitwiseAND(p["bit"]) != 0, one)
        .otherwise(F.lit(0).cast("long")))), F.lit(0))


def order_number(column: Column, kind: str) -> Column:
    """A long that sorts like the column: numbers by value, other types by the first seven bytes of their text."""
    if kind in ("tinyint", "smallint", "int", "bigint"):
        return column.cast("long")
    if kind in ("double", "float") or kind.startswith("decimal"):
        return column.try_cast("double")
    text = F.encode(F.substring(column.cast("string"), 1, 7), "utf-8")
    return F.conv(F.rpad(F.substring(F.hex(text), 1, 14), 14, "0"), 16, 10).cast("long")


def hilbert_order(df: DataFrame, columns: Sequence[str], bits: int = BITS, name: str = "curve") -> DataFrame:
    """``df`` with each row's place on the curve; null values share the first range."""
    kinds = dict(df.dtypes)
    numbers = [order_number(F.col(f"`{c}`"), kinds[c]) for c in columns]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(x, steps, ACCURACY).alias(f"c{i}") for i, x in enumerate(numbers)]).first()
    # A value's range is the number of different cuts below it.
    cells = [sum(((F.coalesce(x > F.lit(cut), F.lit(False))).cast("int") for cut in sorted(set(cuts[i] or []))), F.lit(0))
             for i, x in enumerate(numbers)]
    # The curve is worked out once for each cell of the grid, of which there are a fixed number.
    size = bits * len(columns)
    if size > MOST_BITS:
        raise ValueError(f"dimensions times bits must be at most {MOST_BITS}")
    grid = df.sparkSession.range(1 << size).select(F.col("id").alias("_cell"), hilbert_index(
        [F.shiftright("id", bits * i).bitwiseAND(F.lit((1 << bits) - 1)) for i in range(len(columns))], bits).alias(name))
    cell = sum((F.shiftleft(c.cast("long"), bits * i) for i, c in enumerate(cells)), F.lit(0).cast("long"))
    return df.withColumn("_cell", cell).join(F.broadcast(grid), "_cell").drop("_cell")


def curve_shards(df: DataFrame, columns: Sequence[str], shards: int, ties: Sequence[str], bits: int = BITS) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within each shard) in curve order.

    Shards hold as many rows as one another, or one more.  ``ties`` orders
    rows of one cell; rows that are equal there too take neighbouring slots in any order.
    Pass few and small columns: the table is sorted by range, so that no
    task depends on how many rows share a cell, and written to the
    checkpoint folder, so that numbers stay the same when executors are
    lost.  An empty table gives an empty one; ``shard``, ``slot`` and ``curve`` are replaced if present.
    """
    work_root(df.sparkSession)  # where checkpoints go
    df = hilbert_order(df.drop("shard", "slot", "curve"), columns, bits)
    order = ["curve", *ties]
    rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_row", 33)
    counts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    # One row for each partition of the sort.
    offsets = counts.select("_part", before.alias("_before"), total.alias("_total"))
    place = F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = rows.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn("_place", place)
    # The first shards have one row more if the number of rows isn't a multiple.
    each, more = F.expr(f"_total div {shards}"), F.col("_total") % shards
    long_part = (each + 1) * more
    shard = F.when(F.col("_place") < long_part, F.expr(f"_place div (_total div {shards} + 1)")).otherwise(
        more + F.floor((F.col("_place") - long_part) / F.greatest(each, F.lit(1))))
    begin = F.when(F.col("shard") < more, F.col("shard") * (each + 1)).otherwise(long_part + (F.col("shard") - more) * each)
    return (numbered.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("_place") - begin).cast("long"))
            .drop("_part", "_row", "_before", "_total", "_place"))
