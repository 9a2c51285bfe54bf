"""Row numbers and running values within a key that hold up when one key carries a third of the rows.

A window over a key sends every row of the key to one task.  Here each key is
cut into stretches of its order column: 65,536 consecutive ids, or one hour.
Windows run inside the stretches, and what came before a stretch is summed up
in a small table with one row per key and stretch.  It is one lazy plan, the
same at every size, and a hot key is spread over as many tasks as it has
stretches.

Without a key, or where the order begins with text, rows are range-partitioned
instead and numbered slice by slice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.session import checkpoint_root

_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1
STRETCH_BITS = 16
STRETCH_SECONDS = 3600


def _sorted_by(names: list[str]) -> list[Column]:
    """Sort columns by name, descending after a minus sign."""
    return [F.col(n[1:]).desc() if n[0] == "-" else F.col(n) for n in names]


def _stretched(df: DataFrame, order: list[str]) -> tuple[DataFrame, bool]:
    """Add ``_stretch``, which ascends in the direction of ``order``; False if its first column is text."""
    first, descending = order[0].lstrip("-"), order[0][0] == "-"
    kind = df.schema[first].dataType
    if isinstance(kind, T.TimestampType):
        stretch = F.floor(F.unix_micros(first) / (STRETCH_SECONDS * 1_000_000)).cast("long")
    elif isinstance(kind, (T.LongType, T.IntegerType)):
        stretch = F.shiftright(F.col(first).cast("long"), STRETCH_BITS)
    else:
        return df, False
    # Nulls come first in ascending order and last in descending order.
    none = F.lit(-(1 << 62))
    return df.withColumn("_stretch", -F.coalesce(stretch, none) if descending else F.coalesce(stretch, none)), True


def _with_earlier(df: DataFrame, keys: list[str], summary: list[Column], earlier: list[Column]) -> DataFrame:
    """Join every row with what ``earlier`` makes of the summaries of its key's earlier stretches."""
    sums = df.groupBy(*keys, "_stretch").agg(*summary)
    before = sums.select(*[F.col(k).alias(f"_of_{k}") for k in [*keys, "_stretch"]], *earlier)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*keys, "_stretch"]])
    return df.join(before, same).drop(*[f"_of_{k}" for k in [*keys, "_stretch"]])


def _before(keys: list[str]):
    return Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)


def _inside(keys: list[str], order: list[str]):
    return Window.partitionBy(*keys, "_stretch").orderBy(*_sorted_by(order))


def positions_within(df: DataFrame, keys: list[str], order: list[str],
                     name: str = "position", total: str | None = None, dtype: str = "int") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``keys`` group in ``order``.

    ``order`` columns (descending after a minus sign, as in ``-id``) must make
    rows unique within a key.  With ``total`` set,
    also add the size of each key's group.  Null keys are one group.
    """
    staged, stretched = _stretched(df, order) if keys else (df, False)
    if not stretched:
        return positions_by_range(df, keys, order, name, total, dtype)
    earlier = [F.coalesce(F.sum("_n").over(_before(keys)), F.lit(0)).alias("_offset")]
    if total:
        earlier.append(F.sum("_n").over(Window.partitionBy(*keys)).alias(total))
    out = _with_earlier(staged, keys, [F.count(F.lit(1)).alias("_n")], earlier)
    return out.withColumn(name, (F.col("_offset") + F.row_number().over(_inside(keys, order))).cast(dtype)
                          ).drop("_stretch", "_offset")


def positions_by_range(df: DataFrame, keys: list[str], order: list[str], name: str,
                        total: str | None, dtype: str) -> DataFrame:
    """Positions by range partitions.

    The numbered slices are checkpointed to the shared checkpoint folder:
    their sizes and their rows must see one and the same split, and a
    recomputation after a lost executor must not renumber rows.
    """
    checkpoint_root(df.sparkSession)
    sort_cols = [F.col(k) for k in keys] + _sorted_by(order)
    # Adaptive execution may merge neighbouring ranges, which keeps every slice
    # a contiguous run of the order.
    ranged = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_mono", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mono", _INDEX_BITS))
        .withColumn("_idx", F.col("_mono").bitwiseAND(F.lit(_INDEX_MASK)))
        .drop("_mono")
    ).checkpoint(eager=True)
    slices = ranged.groupBy("_part", *keys).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cols = [F.col(k).alias(f"_of_{k}") for k in ["_part", *keys]]
    cols += ["_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")]
    if total:
        cols.append(F.sum("_n").over(Window.partitionBy(*keys)).alias(total))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in ["_part", *keys]])
    out = ranged.join(slices.select(*cols), same).withColumn(
        name, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast(dtype)
    )
    return out.drop("_part", "_idx", "_first", "_offset", *[f"_of_{k}" for k in ["_part", *keys]])


def latest_marked_within(df: DataFrame, keys: list[str], order: list[str],
                         marked: Column, values: list[str], prefix: str = "last_") -> DataFrame:
    """For every row, ``values`` of the latest marked row at or before it within ``keys``.

    ``order`` names columns, ascending, the first one a number or a time.  Rows
    before any mark get nulls.
    """
    staged, _ = _stretched(df, order)
    mark = F.when(F.coalesce(marked, F.lit(False)), F.struct(*order, *[F.col(v).alias(f"_v_{v}") for v in values]))
    staged = staged.withColumn("_mark", mark)
    out = _with_earlier(staged, keys, [F.max("_mark").alias("_latest")],
                        [F.last("_latest", ignorenulls=True).over(_before(keys)).alias("_carried")])
    so_far = _inside(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.withColumn("_last", F.coalesce(F.last("_mark", ignorenulls=True).over(so_far), "_carried"))
    return out.withColumns({prefix + v: F.col(f"_last._v_{v}") for v in values}).drop(
        "_stretch", "_mark", "_carried", "_last")


def next_within(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``, the ``value`` of the next row in ``order`` within ``keys``; null at the last row.

    The first column of ``order`` is a number or a time, and ascends.  The first
    row of each stretch is carried backwards to the stretches before it.
    """
    staged, _ = _stretched(df, order)
    after = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(1, 1)
    first = F.min(F.struct(*order, F.col(value).alias("_value")))
    out = _with_earlier(staged, keys, [first.alias("_first")], [F.max("_first").over(after).alias("_following")])
    # Wrapped, so that a null value is told apart from no next row.
    inside = F.lead(F.struct(F.col(value).alias("_value"))).over(_inside(keys, order))
    beyond = F.when(F.col("_following").isNotNull(), F.struct("_following._value"))
    return out.withColumn(name, F.coalesce(inside, beyond)["_value"]).drop("_stretch", "_following")


def running_sum_within(df: DataFrame, keys: list[str], order: list[str], step: Column,
                       name: str) -> DataFrame:
    """Add ``name``, the sum of ``step`` up to each row in ``order`` within ``keys``.

    The first column of ``order`` is a number or a time.
    """
    staged, _ = _stretched(df, order)
    staged = staged.withColumn("_step", step)
    out = _with_earlier(staged, keys, [F.sum("_step").alias("_sum")],
                        [F.coalesce(F.sum("_sum").over(_before(keys)), F.lit(0)).alias("_offset")])
    so_far = _inside(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn(name, (F.col("_offset") + F.sum("_step").over(so_far)).cast("long")).drop(
        "_stretch", "_step", "_offset")


def running_balance_within(df: DataFrame, keys: list[str], order: list[str], up: Column,
                           name: str = "balance") -> DataFrame:
    """Running count of ``up`` rows minus the other rows, in ``order`` within ``keys``."""
    return running_sum_within(df, keys, order, F.when(up, F.lit(1)).otherwise(F.lit(-1)), name)
