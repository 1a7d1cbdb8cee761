"""Global percent ranks without a single-task window.

``percent_rank()`` over an unpartitioned window moves every row to one task.
The exact rank here works on the table of distinct values and their counts
(hot values collapse in the map-side partial aggregate), cuts it into ranges at
borders taken from a quantile sketch, takes running counts inside each range and
adds each range's offset, which comes from a table with one row per range.

The approximate rank needs one aggregation pass: a quantile sketch of the
values, then each row's rank is read off the sorted sketch points by a
binary-search expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_key(value: Column, descending: bool) -> Column:
    return -value if descending else value


def _sort_order(value: Column, descending: bool) -> Column:
    return value.desc() if descending else value.asc()


def exact_percent_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str,
    descending: bool = False,
    nulls_first: bool = False,
    ranges: int | None = None,
    within: str | None = None,
) -> DataFrame:
    """Append ``rank_col`` = (rows whose value sorts strictly before) / (n - 1),
    among all rows or among those with the same value of ``within``.

    Equal values tie; NULL values tie with each other and sort first or last
    as asked.  The rank is 0 when n = 1.
    """
    v = F.col(value_col)
    group = F.lit(0) if within is None else F.col(within)
    counts = df.groupBy(group.alias("_group"), value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    values = counts.filter(v.isNotNull()).withColumn("_key", _sort_key(v.cast("double"), descending))
    if ranges is None:
        ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A value's range follows from the value alone, so every branch of the plan
    # and every rerun of a task agree on it.
    shares = [i / ranges for i in range(1, ranges)]
    found = values.agg(F.percentile_approx("_key", shares or [0.5], 10_000)).first()[0] or []
    borders = sorted(set(found))
    ranged = values.withColumn("_range", _count_points_below(F.col("_key"), borders))
    in_range = Window.partitionBy("_group", "_range").orderBy(_sort_order(v, descending)).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_before_in_range", F.coalesce(F.sum("_cnt").over(in_range), F.lit(0)))
    # One row per range of a group: a tiny table.
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_group", "_range").agg(F.sum("_cnt").alias("_total")).select(
        "_group", "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset")
    )
    totals = counts.groupBy("_group").agg(
        F.sum("_cnt").alias("_n"), F.coalesce(F.sum(F.when(v.isNull(), F.col("_cnt"))), F.lit(0)).alias("_n_null")
    )
    before = F.col("_offset") + F.col("_before_in_range") + (F.col("_n_null") if nulls_first else F.lit(0))
    ranked = ranged.join(F.broadcast(offsets), ["_group", "_range"]).join(F.broadcast(totals), "_group")
    null_row = counts.filter(v.isNull()).join(F.broadcast(totals), "_group")
    null_before = F.lit(0) if nulls_first else F.col("_n") - F.col("_n_null")
    ranks = ranked.select("_group", v.alias("_value"), before.alias("_before"), "_n").unionByName(
        null_row.select("_group", v.alias("_value"), null_before.alias("_before"), "_n")
    )
    share = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(F.col("_before") / (F.col("_n") - F.lit(1)))
    ranks = ranks.select("_group", "_value", share.alias(rank_col))
    same = v.eqNullSafe(F.col("_value")) if within is None else (group == F.col("_group")) & v.eqNullSafe(F.col("_value"))
    return df.join(ranks, same, "left").drop("_group", "_value")


def _count_points_below(key: Column, points: list) -> Column:
    """Number of sorted ``points`` strictly below ``key``, as a balanced
    binary search of CASE expressions (log2(len) comparisons per row)."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key <= F.lit(points[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(points))


def approx_percent_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str,
    descending: bool = False,
    nulls_first: bool = False,
    points: int = 256,
    accuracy: int = 100_000,
) -> DataFrame:
    """Append an approximate percent rank, within about 1/points + 1/accuracy
    of the exact one, from one aggregation pass and a broadcast-free lookup."""
    v = F.col(value_col).cast("double")
    key = _sort_key(v, descending)
    probs = [i / points for i in range(1, points + 1)]
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(v).alias("n_value"),
        F.percentile_approx(key, probs, accuracy).alias("q"),
    ).collect()[0]
    n, n_value = stats["n"], stats["n_value"]
    n_null = n - n_value
    if n <= 1:
        return df.withColumn(rank_col, F.lit(0.0))
    quantiles = sorted(stats["q"] or [])
    # floor(points * r / n_value) / points estimates the share of values strictly below.
    below = _count_points_below(key, quantiles).cast("double") / F.lit(float(points)) * F.lit(float(n_value))
    before_nonnull = below + F.lit(float(n_null if nulls_first else 0))
    null_before = F.lit(0.0 if nulls_first else float(n_value))
    before = F.when(v.isNull(), null_before).otherwise(before_nonnull)
    return df.withColumn(rank_col, before / F.lit(float(n - 1)))
