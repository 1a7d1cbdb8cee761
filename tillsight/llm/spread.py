"""Positions and running totals inside groups of any size.

A window over a whole group puts the group into one task.  Rows that are put in
the order of a uniform hash can be cut into equal slices by the hash's leading
bits instead: each slice is summed by itself and gets the total of the slices
before it, so a group holding a third of all rows is shared out over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_BITS = 8


def total_before(df: DataFrame, group: str, order: str, value: Column, into: str, ties: list[str]) -> DataFrame:
    """Append ``into``: the sum of ``value`` over the rows of the same ``group``
    that come before in the order of ``order``, a uniform 64-bit hash, then of
    ``ties``.  Null groups count as one group.  ``df`` is read twice."""
    cut = df.withColumn("_slice", F.shiftright(order, 64 - SLICE_BITS).cast("int")).withColumn("_value", value.cast("long"))
    sums = cut.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_at")).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_group", "_at", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_slice").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_at")))
        .withColumn(into, F.col("_start") + F.col("_inside"))
        .drop("_slice", "_value", "_group", "_at", "_start", "_inside")
    )
