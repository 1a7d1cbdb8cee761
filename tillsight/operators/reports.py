"""Sales reports and data-issue reports over the fact tables.

All are aggregates with map-side partial aggregation; distinct counts use
Spark's two-phase distinct aggregation, which removes duplicates before the
final shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillsight.functions.exprs import ceil_ratio_steps, month_start
from tillsight.operators.customers import CUSTOMER_PROFILES_SQL, customer_profiles, ntz_literal
from tillsight.operators.facts import (
    PRICED_LINES_SQL,
    PURCHASE_HISTORY_SQL,
    card_receipts,
    line_tasks,
    priced_lines,
    purchase_history,
)
from tillsight.sources.tables import SUM_MONEY, Model, difference


def _receipts_with_owner(m: Model) -> DataFrame:
    """All receipts with the card owner, NULL when the card is unknown."""
    cards = m.cards.select("customer_card_id", "customer_id")
    return m.receipts.join(cards, "customer_card_id", "left")


def _cost_sums(pl_rows: DataFrame):
    cost = F.round(F.sum(F.col("sku_purchase_price") * F.col("sku_amount")), 10).cast(SUM_MONEY)
    paid = F.sum("sku_summ_paid").cast(SUM_MONEY)
    return cost, paid


def store_daily_revenue(m: Model) -> DataFrame:
    """Per store and day: receipts, distinct known-card customers, revenue."""
    r = _receipts_with_owner(m).filter(F.col("transaction_datetime").isNotNull())
    return r.groupBy("transaction_store_id", F.to_date("transaction_datetime").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("receipt_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("transaction_summ").cast(SUM_MONEY).alias("revenue"),
    )


def group_monthly_sales(m: Model) -> DataFrame:
    """Per group and month over priced lines: list, paid, cost, margin, lines."""
    pl = priced_lines(m).filter(F.col("transaction_datetime").isNotNull())
    cost, paid = _cost_sums(pl)
    agg = pl.groupBy("group_id", month_start("transaction_datetime").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sku_summ").cast(SUM_MONEY).alias("list_amount"),
        paid.alias("paid_amount"),
        cost.alias("cost"),
    )
    return agg.withColumn("margin", difference(F.col("paid_amount"), F.col("cost")))


def store_group_margin(m: Model) -> DataFrame:
    """Per store and group over priced lines: paid, cost, margin, discount."""
    pl = priced_lines(m)
    cost, paid = _cost_sums(pl)
    agg = pl.groupBy("transaction_store_id", "group_id").agg(
        paid.alias("paid_amount"),
        cost.alias("cost"),
        F.sum("sku_discount").cast(SUM_MONEY).alias("discount_amount"),
    )
    return agg.select(
        "transaction_store_id",
        "group_id",
        "paid_amount",
        "cost",
        difference(F.col("paid_amount"), F.col("cost")).alias("margin"),
        "discount_amount",
    )


def _known_group_history(m: Model) -> DataFrame:
    groups = m.product_groups.select("group_id").distinct()
    return purchase_history(m).join(groups, "group_id", "left_semi")


def _by_pair(m: Model, rows: DataFrame) -> GroupedData:
    """History rows grouped by customer and group, a bounded number to a task."""
    return rows.repartition(line_tasks(m), "customer_id", "group_id").groupBy("customer_id", "group_id")


def _once_per_receipt() -> Column:
    """1 in one of the history rows that a receipt has of a group, else 0."""
    row = F.row_number().over(Window.partitionBy("transaction_id", "group_id").orderBy("customer_id"))
    return (row == 1).cast("long")


def basket_group_pairs(m: Model) -> DataFrame:
    """Pairs of distinct known groups bought in one receipt: receipts and
    customers.  A receipt yields one row per pair of its groups, so the work
    per receipt is bounded by the catalog's group count."""
    h = _known_group_history(m).select("transaction_id", "customer_id", "group_id", _once_per_receipt().alias("_receipts"))
    in_receipt = F.collect_set("group_id").over(Window.partitionBy("transaction_id"))
    pairs = h.withColumn("_groups", in_receipt).select(
        F.col("group_id").alias("group_a"),
        F.explode(F.filter("_groups", lambda other: other > F.col("group_id"))).alias("group_b"),
        "customer_id",
        "_receipts",
    )
    keys = ["group_a", "group_b", "customer_id"]
    by_customer = pairs.repartition(line_tasks(m), *keys).groupBy(*keys).agg(F.sum("_receipts").alias("_receipts"))
    return by_customer.groupBy("group_a", "group_b").agg(
        F.sum("_receipts").alias("receipt_count"), F.count("customer_id").alias("customer_count")
    )


def discount_depth_bands(m: Model) -> DataFrame:
    """Per group: priced lines per 5% discount band (exact step rounding)."""
    pl = priced_lines(m).filter(F.col("sku_discount").isNotNull() & (F.col("sku_summ") > 0))
    band = (ceil_ratio_steps("sku_discount", "sku_summ", 20) * 5).cast("int")
    return pl.groupBy("group_id", band.alias("band_percent")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sku_summ").cast(SUM_MONEY).alias("list_amount")
    )


def _timed_card_receipts(m: Model) -> DataFrame:
    return card_receipts(m).filter(F.col("transaction_datetime").isNotNull())


def customer_monthly_activity(m: Model) -> DataFrame:
    """Per customer and month: receipts, spend and distinct stores."""
    r = _timed_card_receipts(m)
    return r.groupBy("customer_id", month_start("transaction_datetime").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("receipt_count"),
        F.sum("transaction_summ").cast(SUM_MONEY).alias("spend"),
        F.count_distinct("transaction_store_id").alias("store_count"),
    )


def cohort_retention(m: Model) -> DataFrame:
    """Customers per (first-receipt month, active month) and months between."""
    active = _timed_card_receipts(m).select(
        "customer_id", month_start("transaction_datetime").alias("activity_month")
    ).distinct()
    # One row per active month of a customer: a short window per customer.
    with_cohort = active.withColumn("cohort_month", F.min("activity_month").over(Window.partitionBy("customer_id")))
    return with_cohort.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("customer_count")
    ).select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "customer_count",
    )


def card_usage(m: Model) -> DataFrame:
    """Per card owner: cards held, cards used, receipts and the last receipt."""
    per_card = m.receipts.groupBy("customer_card_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("transaction_datetime").alias("_last")
    )
    cards = m.cards.select("customer_card_id", "customer_id").join(per_card, "customer_card_id", "left")
    return cards.groupBy("customer_id").agg(
        F.count_distinct("customer_card_id").alias("card_count"),
        F.count_distinct(F.when(F.col("_n") > 0, F.col("customer_card_id"))).alias("used_card_count"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("receipt_count"),
        F.max("_last").alias("last_receipt"),
    )


def group_buyers(m: Model) -> DataFrame:
    """Per known group: distinct buyers and receipts, and amount paid."""
    h = _known_group_history(m).select("customer_id", "group_id", "group_summ_paid", _once_per_receipt().alias("_receipts"))
    agg = _by_pair(m, h).agg(F.sum("_receipts").alias("_receipts"), F.sum("group_summ_paid").alias("_paid")).groupBy("group_id").agg(
        F.count("customer_id").alias("buyer_count"),
        F.sum("_receipts").alias("receipt_count"),
        F.sum("_paid").cast(SUM_MONEY).alias("paid_amount"),
    )
    names = m.product_groups.select("group_id", "group_name")
    return agg.join(names, "group_id").select("group_id", "group_name", "buyer_count", "receipt_count", "paid_amount")


def _distinct_customers(rows: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Distinct customers per key.  Spark counts them in two steps, first per
    key and customer, which costs less here than a sketch per key."""
    return rows.groupBy(*keys).agg(F.count_distinct("customer_id").cast("double").alias(out))


def approx_group_buyers(m: Model) -> DataFrame:
    """Per known group: distinct buyers, for daily runs over the whole history."""
    h = _known_group_history(m)
    return _distinct_customers(h, ["group_id"], "estimated_buyers")


def approx_store_daily_customers(m: Model) -> DataFrame:
    """Per store and day: distinct known-card customers."""
    r = _receipts_with_owner(m).filter(F.col("transaction_datetime").isNotNull()).withColumn(
        "sale_date", F.to_date("transaction_datetime")
    )
    return _distinct_customers(r, ["transaction_store_id", "sale_date"], "estimated_customers")


def approx_check_quantiles_by_store(m: Model, accuracy: int = 10_000) -> DataFrame:
    """Per store: approximate median and 90th percentile of receipt totals
    (rank error about 1/accuracy)."""
    r = m.receipts.filter(F.col("transaction_summ").isNotNull())
    q = r.groupBy("transaction_store_id").agg(
        F.percentile_approx(F.col("transaction_summ").cast("double"), [0.5, 0.9], accuracy).alias("_q")
    )
    return q.select(
        "transaction_store_id", F.col("_q")[0].alias("median_check"), F.col("_q")[1].alias("p90_check")
    )


# ------------------------------------------------------------ data issues


def unpriced_lines(m: Model) -> DataFrame:
    """Receipt lines that fall out of purchase analytics, by store and the
    first reason: no_transaction, unknown_card, unknown_sku or no_price."""
    receipts = m.receipts.select(
        "transaction_id", "customer_card_id", "transaction_store_id", F.lit(True).alias("_has_receipt")
    )
    cards = m.cards.select("customer_card_id", F.lit(True).alias("_has_card")).distinct()
    skus = m.products.select("sku_id", F.lit(True).alias("_has_sku")).distinct()
    prices = m.store_prices.select("transaction_store_id", "sku_id", F.lit(True).alias("_has_price")).distinct()
    x = (
        m.receipt_lines.select("transaction_id", "sku_id", "sku_summ")
        .join(receipts, "transaction_id", "left")
        .join(cards, "customer_card_id", "left")
        .join(skus, "sku_id", "left")
        .join(prices, ["transaction_store_id", "sku_id"], "left")
    )
    reason = (
        F.when(F.col("_has_receipt").isNull(), "no_transaction")
        .when(F.col("_has_card").isNull(), "unknown_card")
        .when(F.col("_has_sku").isNull(), "unknown_sku")
        .when(F.col("_has_price").isNull(), "no_price")
    )
    return (
        x.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("transaction_store_id", "reason")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("sku_summ").cast(SUM_MONEY).alias("list_amount"))
    )


def price_conflicts(m: Model) -> DataFrame:
    """Store-SKU pairs with more than one price-list row."""
    return (
        m.store_prices.groupBy("transaction_store_id", "sku_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("sku_retail_price").alias("retail_price_count"),
            F.min("sku_retail_price").alias("min_retail_price"),
            F.max("sku_retail_price").alias("max_retail_price"),
        )
        .filter(F.col("row_count") > 1)
    )


def transaction_total_mismatch(m: Model) -> DataFrame:
    """Receipts whose total differs exactly from the sum paid over their lines."""
    lines = m.receipt_lines.groupBy("transaction_id").agg(
        F.sum("sku_summ_paid").cast(SUM_MONEY).alias("lines_paid"), F.count(F.lit(1)).alias("line_count")
    )
    return (
        m.receipts.select("transaction_id", "transaction_summ")
        .join(lines, "transaction_id")
        .filter(
            F.col("transaction_summ").isNotNull()
            & F.col("lines_paid").isNotNull()
            & (F.col("transaction_summ") != F.col("lines_paid"))
        )
    )


def future_transactions(m: Model) -> DataFrame:
    """Receipts without a time or timed after the analysis time."""
    t = ntz_literal(m.analysis_time)
    dtc = F.col("transaction_datetime")
    return (
        _receipts_with_owner(m)
        .filter(dtc.isNull() | (dtc > t))
        .select(
            "transaction_id",
            "customer_id",
            "transaction_datetime",
            F.when(dtc.isNull(), "no_time").otherwise("after_analysis").alias("issue"),
        )
    )


# DuckDB statements stating what the reports return.
_OWNER_SQL = "SELECT r.*, c.customer_id FROM receipts r LEFT JOIN cards c ON c.customer_card_id = r.customer_card_id"
_KNOWN_PH_SQL = f"SELECT * FROM ({PURCHASE_HISTORY_SQL}) WHERE group_id IN (SELECT group_id FROM product_groups)"

STORE_DAILY_REVENUE_SQL = f"""
SELECT transaction_store_id, transaction_datetime::DATE AS sale_date, count(*) AS receipt_count,
       count(DISTINCT customer_id) AS customer_count, CAST(sum(transaction_summ) AS DECIMAL(38,10)) AS revenue
FROM ({_OWNER_SQL}) WHERE transaction_datetime IS NOT NULL GROUP BY 1, 2
"""

GROUP_MONTHLY_SALES_SQL = f"""
SELECT group_id, date_trunc('month', transaction_datetime)::DATE AS sale_month, count(*) AS line_count,
       CAST(sum(sku_summ) AS DECIMAL(38,10)) AS list_amount, CAST(sum(sku_summ_paid) AS DECIMAL(38,10)) AS paid_amount,
       CAST(round(sum(sku_purchase_price * sku_amount), 10) AS DECIMAL(38,10)) AS cost,
       CAST(sum(sku_summ_paid) - round(sum(sku_purchase_price * sku_amount), 10) AS DECIMAL(38,10)) AS margin
FROM ({PRICED_LINES_SQL}) WHERE transaction_datetime IS NOT NULL GROUP BY 1, 2
"""

STORE_GROUP_MARGIN_SQL = f"""
SELECT transaction_store_id, group_id, CAST(sum(sku_summ_paid) AS DECIMAL(38,10)) AS paid_amount,
       CAST(round(sum(sku_purchase_price * sku_amount), 10) AS DECIMAL(38,10)) AS cost,
       CAST(sum(sku_summ_paid) - round(sum(sku_purchase_price * sku_amount), 10) AS DECIMAL(38,10)) AS margin,
       CAST(sum(sku_discount) AS DECIMAL(38,10)) AS discount_amount
FROM ({PRICED_LINES_SQL}) GROUP BY 1, 2
"""

BASKET_GROUP_PAIRS_SQL = f"""
WITH h AS ({_KNOWN_PH_SQL})
SELECT a.group_id AS group_a, b.group_id AS group_b, count(DISTINCT a.transaction_id) AS receipt_count,
       count(DISTINCT a.customer_id) AS customer_count
FROM h a JOIN h b ON a.transaction_id = b.transaction_id AND a.group_id < b.group_id GROUP BY 1, 2
"""

DISCOUNT_DEPTH_BANDS_SQL = f"""
WITH pl AS (SELECT * FROM ({PRICED_LINES_SQL}) WHERE sku_discount IS NOT NULL AND sku_summ > 0),
s AS (SELECT *, ceil(20 * sku_discount::DOUBLE / sku_summ::DOUBLE)::BIGINT AS c0 FROM pl)
SELECT group_id,
       CAST(5 * CASE WHEN (c0 - 1)::DECIMAL(12,0) * sku_summ >= 20 * sku_discount THEN c0 - 1
                     WHEN c0::DECIMAL(12,0) * sku_summ < 20 * sku_discount THEN c0 + 1 ELSE c0 END AS INTEGER)
           AS band_percent,
       count(*) AS line_count, CAST(sum(sku_summ) AS DECIMAL(38,10)) AS list_amount
FROM s GROUP BY 1, 2
"""

_TIMED_CARD_RECEIPTS_SQL = (
    "SELECT c.customer_id, r.* FROM receipts r JOIN cards c ON c.customer_card_id = r.customer_card_id "
    "WHERE r.transaction_datetime IS NOT NULL"
)

CUSTOMER_MONTHLY_ACTIVITY_SQL = f"""
SELECT customer_id, date_trunc('month', transaction_datetime)::DATE AS activity_month, count(*) AS receipt_count,
       CAST(sum(transaction_summ) AS DECIMAL(38,10)) AS spend, count(DISTINCT transaction_store_id) AS store_count
FROM ({_TIMED_CARD_RECEIPTS_SQL}) GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', transaction_datetime)::DATE AS m
           FROM ({_TIMED_CARD_RECEIPTS_SQL})),
c AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY 1)
SELECT c.cohort AS cohort_month, a.m AS activity_month,
       CAST(date_diff('month', c.cohort, a.m) AS INTEGER) AS months_since, count(*) AS customer_count
FROM a JOIN c USING (customer_id) GROUP BY 1, 2, 3
"""

CARD_USAGE_SQL = """
WITH pc AS (SELECT customer_card_id, count(*) AS n, max(transaction_datetime) AS last FROM receipts GROUP BY 1)
SELECT c.customer_id, count(DISTINCT c.customer_card_id) AS card_count,
       count(DISTINCT c.customer_card_id) FILTER (WHERE pc.n > 0) AS used_card_count,
       coalesce(sum(pc.n), 0)::BIGINT AS receipt_count, max(pc.last) AS last_receipt
FROM cards c LEFT JOIN pc USING (customer_card_id) GROUP BY 1
"""

GROUP_BUYERS_SQL = f"""
SELECT h.group_id, g.group_name, count(DISTINCT customer_id) AS buyer_count,
       count(DISTINCT transaction_id) AS receipt_count, CAST(sum(group_summ_paid) AS DECIMAL(38,10)) AS paid_amount
FROM ({_KNOWN_PH_SQL}) h JOIN product_groups g USING (group_id) GROUP BY 1, 2
"""

UNPRICED_LINES_SQL = """
WITH x AS (
  SELECT l.sku_summ, r.transaction_store_id,
         CASE WHEN r.transaction_id IS NULL THEN 'no_transaction'
              WHEN r.customer_card_id NOT IN (SELECT customer_card_id FROM cards) THEN 'unknown_card'
              WHEN l.sku_id NOT IN (SELECT sku_id FROM products WHERE sku_id IS NOT NULL) THEN 'unknown_sku'
              WHEN NOT EXISTS (SELECT 1 FROM store_prices sp WHERE sp.transaction_store_id = r.transaction_store_id
                               AND sp.sku_id = l.sku_id) THEN 'no_price' END AS reason
  FROM receipt_lines l LEFT JOIN receipts r ON r.transaction_id = l.transaction_id)
SELECT transaction_store_id, reason, count(*) AS line_count, CAST(sum(sku_summ) AS DECIMAL(38,10)) AS list_amount
FROM x WHERE reason IS NOT NULL GROUP BY 1, 2
"""

PRICE_CONFLICTS_SQL = """
SELECT transaction_store_id, sku_id, count(*) AS row_count, count(DISTINCT sku_retail_price) AS retail_price_count,
       min(sku_retail_price) AS min_retail_price, max(sku_retail_price) AS max_retail_price
FROM store_prices GROUP BY 1, 2 HAVING count(*) > 1
"""

TRANSACTION_TOTAL_MISMATCH_SQL = """
WITH l AS (SELECT transaction_id, CAST(sum(sku_summ_paid) AS DECIMAL(38,10)) AS lines_paid, count(*) AS line_count
           FROM receipt_lines GROUP BY 1)
SELECT r.transaction_id, r.transaction_summ, l.lines_paid, l.line_count
FROM receipts r JOIN l USING (transaction_id)
WHERE r.transaction_summ IS NOT NULL AND l.lines_paid IS NOT NULL AND r.transaction_summ <> l.lines_paid
"""

FUTURE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, transaction_datetime,
       CASE WHEN transaction_datetime IS NULL THEN 'no_time' ELSE 'after_analysis' END AS issue
FROM ({_OWNER_SQL})
WHERE transaction_datetime IS NULL OR transaction_datetime > (SELECT analysis_formation FROM as_of)
"""


# ------------------------------------------------------------ campaign targeting


def segment_group_penetration(m: Model) -> DataFrame:
    """Per customer segment and known group: how many of the segment's
    customers bought the group, their share of the segment and what they paid
    for it, to pick the groups a segment campaign should feature."""
    profiles = customer_profiles(m).select("customer_id", "customer_segment")
    pairs = _by_pair(m, _known_group_history(m)).agg(F.sum("group_summ_paid").alias("_paid"))
    sizes = profiles.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("segment_size"))
    per = pairs.join(profiles, "customer_id").groupBy("customer_segment", "group_id").agg(
        F.count(F.lit(1)).alias("buyer_count"), F.sum("_paid").cast(SUM_MONEY).alias("paid_amount")
    )
    # At most 28 segments: the size table is tiny.
    return per.join(F.broadcast(sizes), per["customer_segment"].eqNullSafe(sizes["customer_segment"])).select(
        per["customer_segment"],
        "group_id",
        "buyer_count",
        "segment_size",
        (F.col("buyer_count") / F.col("segment_size")).alias("penetration"),
        "paid_amount",
    )


def churn_watchlist(m: Model, per_store: int = 10) -> DataFrame:
    """Per primary store: the highest-spending customers at high churn risk
    (churn label High, average check High or Medium), at most ``per_store``
    per store, for a win-back call list.  The limit is the report's purpose."""
    at_risk = customer_profiles(m).filter(
        (F.col("customer_churn_segment") == "High")
        & F.col("customer_average_check_segment").isin("High", "Medium")
    )
    w = Window.partitionBy("customer_primary_store").orderBy(
        F.col("customer_average_check").desc_nulls_last(), "customer_id"
    )
    return (
        at_risk.select(
            "customer_primary_store",
            "customer_id",
            "customer_average_check",
            "customer_churn_rate",
            "customer_inactive_period",
            F.row_number().over(w).alias("store_rank"),
        )
        .filter(F.col("store_rank") <= per_store)
    )


SEGMENT_GROUP_PENETRATION_SQL = f"""
WITH p AS ({CUSTOMER_PROFILES_SQL}),
pairs AS (SELECT customer_id, group_id, sum(group_summ_paid) AS paid FROM ({_KNOWN_PH_SQL}) GROUP BY 1, 2),
sizes AS (SELECT customer_segment, count(*) AS segment_size FROM p GROUP BY 1),
per AS (SELECT p.customer_segment, pairs.group_id, count(*) AS buyer_count,
               CAST(sum(paid) AS DECIMAL(38,10)) AS paid_amount
        FROM pairs JOIN p USING (customer_id) GROUP BY 1, 2)
SELECT per.customer_segment, per.group_id, per.buyer_count, sizes.segment_size,
       per.buyer_count / sizes.segment_size AS penetration, per.paid_amount
FROM per JOIN sizes ON per.customer_segment IS NOT DISTINCT FROM sizes.customer_segment
"""

CHURN_WATCHLIST_SQL = f"""
WITH p AS ({CUSTOMER_PROFILES_SQL}),
r AS (SELECT customer_primary_store, customer_id, customer_average_check, customer_churn_rate,
             customer_inactive_period,
             CAST(row_number() OVER (PARTITION BY customer_primary_store
                  ORDER BY customer_average_check DESC NULLS LAST, customer_id) AS INTEGER) AS store_rank
      FROM p WHERE customer_churn_segment = 'High' AND customer_average_check_segment IN ('High', 'Medium'))
SELECT * FROM r WHERE store_rank <= 10
"""
