"""Purchase facts: the priced-line fact table, per-basket group totals
(purchase history) and per customer-group purchase periods.

Shuffle plan: receipts are joined to cards on the card id and then to receipt
lines on ``transaction_id``; products and store prices are put together first and joined
as one catalog.  For the history a small catalog is joined by broadcast; to a large
one the lines travel, once there and once back.  The history aggregate and all that
looks at whole receipts group by keys that contain ``transaction_id``, so they use
the partitioning the lines have then instead of shuffling again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.exprs import ceil_ratio_steps, days_between, safe_div
from tillsight.sources.tables import SUM_MONEY, Model

# Receipt lines that one task joins and sums up, whatever their number in all.
TASK_LINES = 200_000
# Store prices that fit into every executor.
SMALL_CATALOG = 500_000

PRICED_LINE_COLUMNS = [
    "customer_id",
    "transaction_id",
    "transaction_datetime",
    "transaction_store_id",
    "sku_id",
    "group_id",
    "sku_amount",
    "sku_summ",
    "sku_summ_paid",
    "sku_discount",
    "sku_purchase_price",
    "sku_retail_price",
]


def card_receipts(m: Model) -> DataFrame:
    """Receipts of known cards, with the card owner as ``customer_id``.

    Receipts whose card is not in ``cards`` drop out.
    """

    def build():
        cards = m.cards.select("customer_card_id", "customer_id")
        return m.receipts.join(cards, "customer_card_id", "inner")

    return m.memo("card_receipts", build)


STORE_SKU = ["transaction_store_id", "sku_id"]


def _catalog(m: Model) -> DataFrame:
    """Store prices with the group of their product."""
    prices = m.store_prices.select(*STORE_SKU, "sku_purchase_price", "sku_retail_price")
    return prices.join(m.products.select("sku_id", "group_id"), "sku_id", "inner")


def _owned_receipts(m: Model) -> DataFrame:
    return card_receipts(m).select("transaction_id", "customer_id", "transaction_datetime", "transaction_store_id")


def priced_lines(m: Model) -> DataFrame:
    """Receipt lines joined to receipt, card owner, product and store price.

    A line matching two price rows appears twice; lines without a price row,
    product, receipt or known card drop out.  ``group_id`` is the product's as
    stored.
    """

    def build():
        lines = m.receipt_lines.join(_owned_receipts(m), "transaction_id", "inner")
        return lines.join(_catalog(m), STORE_SKU, "inner").select(PRICED_LINE_COLUMNS)

    return m.memo("priced_lines", build)


def line_tasks(m: Model) -> int:
    """The number of tasks that leaves ``TASK_LINES`` receipt lines to each."""
    return m.memo("line_tasks", lambda: max(m.spark.sparkContext.defaultParallelism, math.ceil(m.receipt_lines.count() / TASK_LINES)))


def _priced_by_receipt(m: Model) -> DataFrame:
    """The priced lines, dealt out by receipt with ``TASK_LINES`` to a task.

    Where the catalog is large, a task holds its part of the catalog and lets the lines
    pass: a SKU on very many lines takes no more memory than any other."""
    tasks, catalog = line_tasks(m), _catalog(m)
    receipts = _owned_receipts(m).repartition(tasks, "transaction_id")
    lines = m.receipt_lines.repartition(tasks, "transaction_id").join(receipts, "transaction_id", "inner")
    if m.store_prices.count() <= SMALL_CATALOG:
        return lines.join(F.broadcast(catalog), STORE_SKU, "inner")
    catalog = catalog.repartition(tasks, *STORE_SKU).hint("shuffle_hash")
    return lines.repartition(tasks, *STORE_SKU).join(catalog, STORE_SKU, "inner").repartition(tasks, "transaction_id")


def receipt_groups(m: Model) -> DataFrame:
    """The purchase history with all else that measures of a customer's groups
    need, so that they read the receipt lines once.

    Beside the history's columns: ``line_count``, ``discounted_lines``, the sign of
    the largest discount (``top_discount``), the smallest discount rate and number of
    5% steps covering one (``min_ratio``, ``min_step``), whether the row is the first
    of its receipt (``heads_receipt``), and for rows with discounted lines these times
    the rows, the amount paid and the list amount of the whole receipt (``basket_rows``,
    ``basket_paid``, ``basket_list``).
    """

    def build():
        pl = _priced_by_receipt(m)
        d, s = F.col("sku_discount"), F.col("sku_summ")
        nonzero = d.isNotNull() & (d != 0)
        rows = pl.groupBy("customer_id", "transaction_id", "transaction_datetime", "group_id").agg(
            F.round(F.sum(F.col("sku_purchase_price") * F.col("sku_amount")), 10)
            .cast(SUM_MONEY)
            .alias("group_cost"),
            F.sum("sku_summ").cast(SUM_MONEY).alias("group_summ"),
            F.sum("sku_summ_paid").cast(SUM_MONEY).alias("group_summ_paid"),
            F.count(F.lit(1)).alias("line_count"),
            F.count(F.when(d > 0, 1)).alias("discounted_lines"),
            F.max(F.when(d > 0, 1).when(d == 0, 0).when(d < 0, -1)).alias("top_discount"),
            F.min(F.when(nonzero, safe_div(d.cast("double"), s.cast("double")))).alias("min_ratio"),
            F.min(F.when(nonzero, ceil_ratio_steps(d, s, 20))).alias("min_step"),
        )
        receipt = Window.partitionBy("transaction_id", "customer_id", "transaction_datetime").orderBy("group_id")
        basket = Window.partitionBy("transaction_id")
        k = F.when(F.col("discounted_lines") > 0, F.col("discounted_lines"))
        in_basket = {c: F.sum(c).over(basket).cast("decimal(27,10)") for c in ("group_summ_paid", "group_summ")}
        return rows.withColumn("heads_receipt", F.row_number().over(receipt) == 1).select(
            "*",
            (k * F.count(F.lit(1)).over(basket)).alias("basket_rows"),
            (k.cast("decimal(10,0)") * in_basket["group_summ_paid"]).alias("basket_paid"),
            (k.cast("decimal(10,0)") * in_basket["group_summ"]).alias("basket_list"),
        )

    return m.memo("receipt_groups", build, store=True)


HISTORY_COLUMNS = ["customer_id", "transaction_id", "transaction_datetime", "group_id", "group_cost", "group_summ", "group_summ_paid"]


def purchase_history(m: Model) -> DataFrame:
    """Per (customer, transaction, group): cost, list amount and amount paid.

    Cost is the exact sum of purchase price x quantity, rounded half away from
    zero to 10 decimals after summing.  A NULL group forms its own group.
    """
    return receipt_groups(m).select(HISTORY_COLUMNS)


def known_receipt_groups(m: Model) -> DataFrame:
    """``receipt_groups`` of the groups in ``product_groups``."""
    return receipt_groups(m).join(m.product_groups.select("group_id").distinct(), "group_id", "left_semi")


def period_sums() -> list[Column]:
    """What purchase periods sum up over the history rows of a pair."""
    return [
        F.min("transaction_datetime").alias("first_group_purchase_date"),
        F.max("transaction_datetime").alias("last_group_purchase_date"),
        F.sum("line_count").alias("group_purchase"),
        F.max("top_discount").alias("_top_discount"),
        F.min("min_ratio").alias("_min_ratio"),
        F.min("min_step").alias("_min_step"),
    ]


def period_terms() -> dict[str, Column]:
    """Purchase interval, smallest discount rate and ``discount_step`` (the
    smallest number of 5% steps covering a line's discount rate, 0 when no line
    carries a discount) from ``period_sums``."""
    no_discount = F.col("_top_discount") == 0
    span = days_between("first_group_purchase_date", "last_group_purchase_date") + F.lit(1.0)
    return {
        "group_frequency": span / F.col("group_purchase"),
        "group_min_discount": F.when(no_discount, F.lit(0.0)).otherwise(F.col("_min_ratio")),
        "discount_step": F.when(no_discount, F.lit(0)).otherwise(F.col("_min_step")).cast("long"),
    }


PERIOD_COLUMNS = ["customer_id", "group_id", "first_group_purchase_date", "last_group_purchase_date", "group_purchase", "group_frequency", "group_min_discount"]


def purchase_periods(m: Model) -> DataFrame:
    """Per (customer, known group): first and last purchase, purchase count
    (lines, as the legacy rules count them), purchase interval in days and the
    smallest discount rate."""

    def build():
        sums = known_receipt_groups(m).groupBy("customer_id", "group_id").agg(*period_sums())
        return sums.withColumns(period_terms()).select(PERIOD_COLUMNS)

    return m.memo("purchase_periods", build)


# DuckDB statements stating what the fact queries return, over views named
# after the tables.  Tests compare the Spark results with them.
PRICED_LINES_SQL = """
SELECT c.customer_id, r.transaction_id, r.transaction_datetime, r.transaction_store_id,
       l.sku_id, p.group_id, l.sku_amount, l.sku_summ, l.sku_summ_paid, l.sku_discount,
       sp.sku_purchase_price, sp.sku_retail_price
FROM receipt_lines l
JOIN receipts r ON r.transaction_id = l.transaction_id
JOIN cards c ON c.customer_card_id = r.customer_card_id
JOIN products p ON p.sku_id = l.sku_id
JOIN store_prices sp ON sp.transaction_store_id = r.transaction_store_id AND sp.sku_id = l.sku_id
"""

PURCHASE_HISTORY_SQL = f"""
WITH pl AS ({PRICED_LINES_SQL})
SELECT customer_id, transaction_id, any_value(transaction_datetime) AS transaction_datetime, group_id,
       CAST(round(sum(sku_purchase_price * sku_amount), 10) AS DECIMAL(38,10)) AS group_cost,
       CAST(sum(sku_summ) AS DECIMAL(38,10)) AS group_summ,
       CAST(sum(sku_summ_paid) AS DECIMAL(38,10)) AS group_summ_paid
FROM pl GROUP BY customer_id, transaction_id, group_id
"""

PURCHASE_PERIODS_SQL = f"""
WITH pl AS ({PRICED_LINES_SQL})
SELECT customer_id, group_id,
       min(transaction_datetime) AS first_group_purchase_date,
       max(transaction_datetime) AS last_group_purchase_date,
       count(*) AS group_purchase,
       ((epoch_us(max(transaction_datetime)) - epoch_us(min(transaction_datetime))) / 86400e6 + 1)
           / count(*) AS group_frequency,
       CASE WHEN max(sku_discount) = 0 THEN 0.0
            ELSE min(CASE WHEN sku_discount <> 0
                          THEN sku_discount::DOUBLE / nullif(sku_summ::DOUBLE, 0) END) END
           AS group_min_discount
FROM pl WHERE group_id IN (SELECT group_id FROM product_groups)
GROUP BY customer_id, group_id
"""
