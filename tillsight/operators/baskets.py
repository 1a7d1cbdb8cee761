"""Which products sell together: if-then rules over the SKUs of receipts."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import discard, stored

TASK_LINES = 200_000


def _whole(count: str) -> Column:
    """A count as a decimal whose products stay exact."""
    return F.col(count).cast("decimal(15,0)")


def receipt_baskets(lines: DataFrame) -> DataFrame:
    """The set of SKUs of each receipt: transaction_id, items.

    Lines are dealt out by receipt before sets are made of them, ``TASK_LINES`` to a
    task: sets of a whole file, most of them still in parts, would fill its memory."""
    known = lines.select("transaction_id", "sku_id").filter("transaction_id is not null and sku_id is not null")
    tasks = max(1, math.ceil(known.count() / TASK_LINES))
    return known.repartition(tasks, "transaction_id").groupBy("transaction_id").agg(F.collect_set("sku_id").alias("items"))


def _one_item_more(rows: DataFrame) -> DataFrame:
    """Every way to add one item of ``rest`` to ``items``, with the items after it as
    the new ``rest``.  Baskets that are alike from there on become one row."""
    split = rows.select("items", "rest", "basket_count", F.posexplode("rest").alias("_at", "_item")).select(
        F.concat("items", F.array("_item")).alias("items"), F.expr("slice(rest, _at + 2, size(rest))").alias("rest"), "basket_count"
    )
    return split.filter(F.size("rest") > 0).groupBy("items", "rest").agg(F.sum("basket_count").alias("basket_count"))


def frequent_sets(baskets: DataFrame, needed: int) -> DataFrame:
    """All SKU sets that at least ``needed`` of ``baskets`` hold: items (ascending), basket_count.

    Sets grow by one item at a time, and a basket is only followed while it holds a
    frequent set that could grow.  Items are added from rare to common, so that a SKU
    in very many baskets has next to nothing after it."""
    held = baskets.select("transaction_id", F.explode("items").alias("item"))
    common = F.col("basket_count") >= needed
    single = stored(held.groupBy("item").agg(F.count(F.lit(1)).alias("basket_count")).filter(common))
    ordered = held.join(single, "item").groupBy("transaction_id").agg(F.array_sort(F.collect_list(F.struct("basket_count", "item"))).alias("_held"))
    rows = ordered.filter(F.size("_held") > 1).groupBy(F.col("_held.item").alias("rest")).agg(F.count(F.lit(1)).alias("basket_count"))
    rows = rows.withColumn("items", F.array().cast("array<bigint>"))
    found, before = [single.select(F.array("item").alias("items"), "basket_count")], None
    while True:
        grown = stored(_one_item_more(rows))
        discard(before)
        counts = grown.select("items", F.explode("rest").alias("item"), "basket_count").groupBy("items", "item").agg(F.sum("basket_count").alias("basket_count"))
        sets = stored(counts.filter(common))
        if sets.isEmpty():
            discard(grown, sets)
            return reduce(DataFrame.unionByName, found)
        found.append(sets.select(F.array_sort(F.concat("items", F.array("item"))).alias("items"), "basket_count"))
        following = sets.groupBy("items").agg(F.collect_list("item").alias("_following"))
        rows = grown.join(following, "items").select("items", F.array_intersect("rest", "_following").alias("rest"), "basket_count")
        before = grown


def basket_rules(lines: DataFrame, min_share: float = 0.0001, min_baskets: int = 5, min_lift: float = 1.5) -> DataFrame:
    """Rules "who buys the antecedent also buys the consequent" from all SKU sets
    that at least ``min_baskets`` receipts and ``min_share`` of them hold.

    A basket is the set of SKUs of one receipt: repeated lines count once, and lines
    without a receipt or SKU are in none.  ``lift`` compares the confidence of a rule
    with the share of all baskets that hold its consequent."""
    baskets = receipt_baskets(lines)
    total = baskets.count()
    needed = max(min_baskets, math.ceil(Decimal(str(min_share)) * total), 1)
    sets = frequent_sets(baskets, needed)
    given = sets.select(F.col("items").alias("antecedent"), F.col("basket_count").alias("_given"))
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("basket_count").alias("_having"))
    rules = sets.filter(F.size("items") > 1).select("items", "basket_count", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent"))).join(given, "antecedent").join(single, "consequent")
    least = F.lit(Decimal(str(min_lift))).cast("decimal(7,3)")
    exact = _whole("basket_count") * F.lit(total).cast("decimal(15,0)") >= _whole("_given") * _whole("_having") * least
    confidence = F.col("basket_count").cast("double") / F.col("_given").cast("double")
    return rules.filter(exact).select(
        "antecedent",
        "consequent",
        "basket_count",
        confidence.alias("confidence"),
        (confidence / (F.col("_having").cast("double") / F.lit(float(total)))).alias("lift"),
    )
