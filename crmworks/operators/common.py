"""Small DataFrame building blocks used by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_scalar_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row DataFrame (an aggregate) to every row of `df`.

    The row is computed once as a scalar subquery and its value inlined into
    the projection, so there is no join at all.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*cols).alias("_one")).scalar()
    return df.withColumn("_one", packed).select(*df.columns, *[F.col("_one")[c].alias(c) for c in cols])


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rn") -> DataFrame:
    """Number rows 1..n in `order` across the whole DataFrame without a one-task window.

    Rows are range-partitioned and sorted on `order` (which should end in a
    unique tiebreak). Inside a partition `monotonically_increasing_id` counts
    up from the partition's base, so the local position is that id minus the
    base; per-partition row counts (one row per partition) give each
    partition's offset. Everything stays on the JVM side.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
              .persist())
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("_pid", "_offset")
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_pid", "_local", "_offset"))


def keyed_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rn") -> DataFrame:
    """row_number() over (partition by keys order by order), safe for a very hot key.

    A plain window puts every row of a key into one task. Here the rows are
    range-partitioned on (keys, order), so a key holding a third of the table
    spreads over many partitions; each (partition, key) slice is numbered on
    its own, and the slice sizes (one row per key and partition touched) give
    each slice its offset within the key. `order` should end in a unique
    tiebreak.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    tagged = df.repartitionByRange(n, *key_cols, *order).withColumn("_pid", F.spark_partition_id())
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*order))) \
        .persist()
    sizes = local.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    o = offsets.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_pid").alias("_opid"), "_off")
    cond = [local[k].eqNullSafe(o[f"_k_{k}"]) for k in keys] + [local["_pid"] == o["_opid"]]
    return (local.join(o, cond).withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_off", "_opid", *[f"_k_{k}" for k in keys]))


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str) -> DataFrame:
    """Fill NULLs of `value` with the last one before, within `keys` and in `order`; safe for a very hot key.

    This is an as-of join once both sides are in one table. Rows are range-
    partitioned on (keys, order); each slice of a key is filled on its own, and
    the last value of the slices before (one row for each) fills what is left.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *[F.col(k) for k in keys], *order).withColumn("_pid", F.spark_partition_id())
    slices = Window.partitionBy("_pid", *keys).orderBy(*order)
    local = tagged.withColumn(value, F.last(value, ignorenulls=True).over(slices.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_end", F.lead(F.lit(1)).over(slices).isNull()).persist()
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    ends = local.where("_end").select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_pid").alias("_opid"), *keys, "_pid", value) \
        .withColumn("_before", F.last(value, ignorenulls=True).over(earlier)).drop(*keys, "_pid", value)
    cond = [local[k].eqNullSafe(ends[f"_k_{k}"]) for k in keys] + [local["_pid"] == ends["_opid"]]
    return (local.join(ends, cond).withColumn(value, F.coalesce(value, "_before"))
            .drop("_pid", "_end", "_opid", "_before", *[f"_k_{k}" for k in keys]))


def clamp(n: int | None, default: int, low: int, high: int) -> int:
    if n is None:
        return default
    return max(low, min(high, int(n)))
