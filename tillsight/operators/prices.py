"""Dated price lists and margins at the price of the day.

Price changes are announced with the day from which they apply.  Receipt lines are
first summed per store, SKU and day, so a SKU that is on a tenth of all lines is
spread over tasks and then meets its prices with a row per day at most.  Prices
are looked up in one array per store and SKU, so no line is paired with more than
one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.exprs import month_start, safe_div
from tillsight.sources.tables import PRICE, QUANTITY, SUM_MONEY, Model, difference

LISTING = ["transaction_store_id", "sku_id"]


def _announced(changes: DataFrame) -> DataFrame:
    """One row per store, SKU and first day: the change announced last."""
    last = F.max(F.struct("price_change_id", "sku_purchase_price", "sku_retail_price")).alias("_last")
    held = changes.filter("valid_from is not null").groupBy(*LISTING, "valid_from").agg(last)
    return held.select(*LISTING, "valid_from", "_last.sku_purchase_price", "_last.sku_retail_price")


def store_price_history(changes: DataFrame) -> DataFrame:
    """Store prices as dated rows, each valid from ``valid_from`` to ``valid_to``,
    both included; the last price of a store and SKU has no end.  ``changes`` are
    announcements (price_change_id, store, SKU, valid_from, two prices); of those
    for one day the highest price_change_id holds, and those without a day never."""
    following = F.lead("valid_from").over(Window.partitionBy(*LISTING).orderBy("valid_from"))
    return _announced(changes).select(*LISTING, "valid_from", F.date_sub(following, 1).alias("valid_to"), "sku_purchase_price", "sku_retail_price")


def _cost_on(day: Column) -> Column:
    """The purchase price of the last change up to ``day``; null if none or if it names none."""
    past = F.filter("_changes", lambda change: change["valid_from"] <= day)
    return F.get(past, F.size(past) - 1)["sku_purchase_price"]


def _timed_lines(m: Model) -> DataFrame:
    """Receipt lines with the time and store of their receipt, if it has a time.
    Repeated receipts don't multiply them."""
    receipts = m.receipts.groupBy("transaction_id").agg(F.min(F.struct("transaction_datetime", "transaction_store_id")).alias("_r"))
    return m.receipt_lines.join(receipts.select("transaction_id", "_r.*").filter("transaction_datetime is not null"), "transaction_id")


def margin_restatement(m: Model, changes: DataFrame) -> DataFrame:
    """Per product group and month: the margin at the cost valid on the day of
    each receipt and at the cost valid on the analysis date.

    Every line of a timed receipt counts once.  A line without one of the costs or
    an amount paid is in ``uncosted_count`` only."""
    known = F.col("sku_amount").isNotNull() & F.col("sku_summ_paid").isNotNull()
    daily = (
        _timed_lines(m)
        .groupBy(*LISTING, F.to_date("transaction_datetime").alias("_day"))
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.count(F.when(known, 1)).alias("_known"),
            F.sum(F.when(known, F.col("sku_amount"))).cast(QUANTITY).alias("_amount"),
            F.sum(F.when(known, F.col("sku_summ_paid"))).alias("_paid"),
        )
    )
    lists = _announced(changes).groupBy(*LISTING).agg(F.sort_array(F.collect_list(F.struct("valid_from", "sku_purchase_price"))).alias("_changes"))
    priced = daily.join(lists, LISTING, "left").select(
        "*", _cost_on(F.col("_day")).cast(PRICE).alias("_then"), _cost_on(F.lit(m.analysis_time.date())).cast(PRICE).alias("_now")
    )
    # Repeated products would multiply lines.
    groups = m.products.groupBy("sku_id").agg(F.min("group_id").alias("group_id"))
    costed = F.col("_then").isNotNull() & F.col("_now").isNotNull() & (F.col("_known") > 0)
    total = priced.join(groups, "sku_id", "left").groupBy("group_id", month_start("_day").alias("sale_month")).agg(
        F.sum(F.when(costed, F.col("_known")).otherwise(0)).alias("line_count"),
        F.sum("_lines").alias("_all"),
        F.sum(F.when(costed, F.col("_paid"))).cast(SUM_MONEY).alias("paid_amount"),
        F.round(F.sum(F.when(costed, F.col("_then") * F.col("_amount"))), 10).cast(SUM_MONEY).alias("cost_then"),
        F.round(F.sum(F.when(costed, F.col("_now") * F.col("_amount"))), 10).cast(SUM_MONEY).alias("cost_now"),
    )
    return total.select(
        "group_id",
        "sale_month",
        "line_count",
        (F.col("_all") - F.col("line_count")).alias("uncosted_count"),
        "paid_amount",
        "cost_then",
        "cost_now",
        difference(F.col("paid_amount"), F.col("cost_then")).alias("margin_then"),
        difference(F.col("paid_amount"), F.col("cost_now")).alias("margin_now"),
    )


def price_change_effect(m: Model, changes: DataFrame, days: int = 28) -> DataFrame:
    """Per change of a shelf price before the analysis date: the quantity sold in the
    ``days`` before and after it, and how demand per day changed.

    Periods are cut short where another price begins, and at the analysis date.
    Changes from or to an unknown price are left out.  Each change is spread over its
    days, which meet one row of sales each, so no SKU gathers in one task."""
    today = F.lit(m.analysis_time.date())
    order = Window.partitionBy(*LISTING).orderBy("valid_from")
    history = store_price_history(changes).select("*", F.lag("valid_from").over(order).alias("_earlier"), F.lag("sku_retail_price").over(order).alias("old_price"))
    changed = history.filter((F.col("valid_from") < today) & (F.col("old_price") != F.col("sku_retail_price"))).select(
        *LISTING,
        "valid_from",
        "old_price",
        F.col("sku_retail_price").alias("new_price"),
        F.least(F.lit(days), F.datediff("valid_from", "_earlier")).alias("days_before"),
        F.least(F.lit(days), F.datediff("valid_to", "valid_from") + 1, F.datediff(today, "valid_from")).alias("days_after"),
    )
    sold = _timed_lines(m).groupBy(*LISTING, F.to_date("transaction_datetime").alias("_day")).agg(F.sum("sku_amount").alias("_amount"))
    spread = changed.select("*", F.explode(F.sequence(-F.col("days_before"), F.col("days_after") - 1)).alias("_offset")).withColumn("_day", F.date_add("valid_from", F.col("_offset")))

    def amount(side):
        return F.coalesce(F.sum(F.when(side, F.col("_amount"))), F.lit(0)).cast(SUM_MONEY)

    total = spread.join(sold, [*LISTING, "_day"], "left").groupBy(*changed.columns).agg(
        amount(F.col("_offset") < 0).alias("amount_before"), amount(F.col("_offset") >= 0).alias("amount_after")
    )
    after, before = (F.col(f"amount_{side}").cast("double") / F.col(f"days_{side}") for side in ("after", "before"))
    return total.withColumn("demand_ratio", safe_div(after, before))


# What the queries return, as DuckDB statements.
STORE_PRICE_HISTORY_SQL = """
WITH held AS (
  SELECT * FROM store_price_changes WHERE valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_store_id, sku_id, valid_from ORDER BY price_change_id DESC) = 1
)
SELECT transaction_store_id, sku_id, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY transaction_store_id, sku_id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
       sku_purchase_price, sku_retail_price
FROM held
"""

MARGIN_RESTATEMENT_SQL = f"""
WITH history AS ({STORE_PRICE_HISTORY_SQL}),
lines AS (
  SELECT p.group_id, CAST(date_trunc('month', r.transaction_datetime) AS DATE) AS sale_month, l.sku_summ_paid AS paid,
         l.sku_amount * a.sku_purchase_price AS cost_then, l.sku_amount * b.sku_purchase_price AS cost_now
  FROM receipt_lines l
  JOIN receipts r ON r.transaction_id = l.transaction_id AND r.transaction_datetime IS NOT NULL
  LEFT JOIN products p ON p.sku_id = l.sku_id
  LEFT JOIN history a ON a.transaction_store_id = r.transaction_store_id AND a.sku_id = l.sku_id
       AND CAST(r.transaction_datetime AS DATE) BETWEEN a.valid_from AND coalesce(a.valid_to, DATE '9999-01-01')
  LEFT JOIN history b ON b.transaction_store_id = r.transaction_store_id AND b.sku_id = l.sku_id
       AND (SELECT CAST(analysis_formation AS DATE) FROM as_of) BETWEEN b.valid_from AND coalesce(b.valid_to, DATE '9999-01-01')
),
marked AS (SELECT *, paid IS NOT NULL AND cost_then IS NOT NULL AND cost_now IS NOT NULL AS costed FROM lines),
total AS (
  SELECT group_id, sale_month, count(*) FILTER (costed) AS line_count, count(*) FILTER (NOT costed) AS uncosted_count,
         sum(paid) FILTER (costed) AS paid_amount, CAST(sum(cost_then) FILTER (costed) AS DECIMAL(38, 10)) AS cost_then,
         CAST(sum(cost_now) FILTER (costed) AS DECIMAL(38, 10)) AS cost_now
  FROM marked GROUP BY ALL
)
SELECT *, paid_amount - cost_then AS margin_then, paid_amount - cost_now AS margin_now FROM total
"""

PRICE_CHANGE_EFFECT_SQL = f"""
WITH history AS (
  SELECT *, lag(valid_from) OVER w AS earlier, lag(sku_retail_price) OVER w AS old_price, (SELECT CAST(analysis_formation AS DATE) FROM as_of) AS today
  FROM ({STORE_PRICE_HISTORY_SQL}) WINDOW w AS (PARTITION BY transaction_store_id, sku_id ORDER BY valid_from)
),
changed AS (
  SELECT transaction_store_id, sku_id, valid_from, old_price, sku_retail_price AS new_price,
         CAST(least(28, valid_from - earlier) AS INTEGER) AS days_before,
         CAST(least(28, valid_to - valid_from + 1, today - valid_from) AS INTEGER) AS days_after
  FROM history WHERE valid_from < today AND old_price <> sku_retail_price
),
sold AS (
  SELECT r.transaction_store_id, l.sku_id, CAST(r.transaction_datetime AS DATE) AS day, l.sku_amount
  FROM receipt_lines l JOIN receipts r USING (transaction_id)
),
total AS (
  SELECT c.*, CAST(coalesce(sum(sku_amount) FILTER (day < valid_from), 0) AS DECIMAL(38, 10)) AS amount_before,
         CAST(coalesce(sum(sku_amount) FILTER (day >= valid_from), 0) AS DECIMAL(38, 10)) AS amount_after
  FROM changed c LEFT JOIN sold s ON s.transaction_store_id = c.transaction_store_id AND s.sku_id = c.sku_id
       AND day >= valid_from - days_before AND day < valid_from + days_after
  GROUP BY ALL
)
SELECT *, (amount_after::DOUBLE / days_after) / nullif(amount_before::DOUBLE / days_before, 0) AS demand_ratio FROM total
"""
