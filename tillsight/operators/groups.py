"""Customer-by-group measures: affinity, churn, stability, margin, discount
share and average discount, assembled into the groups table.

All measures come from one pass over the history rows, dealt out by (customer,
group), instead of expanding lines x history rows x gaps as one join would.

Skew: a customer may hold a large share of all receipts, so no step orders a
customer's whole history in one window.  Windows run over one group of a customer,
or inside (customer, day) and then over one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.exprs import days_between, safe_div
from tillsight.operators.customers import ntz_literal
from tillsight.operators.facts import (
    PRICED_LINES_SQL,
    PURCHASE_HISTORY_SQL,
    PURCHASE_PERIODS_SQL,
    card_receipts,
    known_receipt_groups,
    line_tasks,
    period_sums,
    period_terms,
    purchase_history,
    purchase_periods,
    receipt_groups,
)
from tillsight.sources.tables import SUM_MONEY, Model, difference

PAIR = ["customer_id", "group_id"]


def _receipt_positions(m: Model) -> DataFrame:
    """For each customer and receipt time in the purchase history: how many
    of the customer's distinct history receipts lie at or before it (``le``)
    and strictly before it (``lt``).

    Running counts are taken per (customer, day) and offset by the counts of
    earlier days, from a window over one row per customer-day.
    """

    def build():
        receipts = receipt_groups(m).filter(F.col("heads_receipt") & F.col("transaction_datetime").isNotNull())
        times = receipts.groupBy("customer_id", "transaction_datetime").agg(
            F.count(F.lit(1)).alias("_n")
        ).withColumn("_day", F.to_date("transaction_datetime"))
        in_day = Window.partitionBy("customer_id", "_day").orderBy("transaction_datetime")
        times = times.withColumn("_le_in_day", F.sum("_n").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        days = times.groupBy("customer_id", "_day").agg(F.sum("_n").alias("_n_day"))
        by_day = Window.partitionBy("customer_id").orderBy("_day")
        days = days.withColumn(
            "_before_day",
            F.coalesce(F.sum("_n_day").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        return times.join(days.select("customer_id", "_day", "_before_day"), ["customer_id", "_day"]).select(
            "customer_id",
            "transaction_datetime",
            (F.col("_before_day") + F.col("_le_in_day")).alias("le"),
            (F.col("_before_day") + F.col("_le_in_day") - F.col("_n")).alias("lt"),
        )

    return m.memo("receipt_positions", build)


def pair_measures(m: Model) -> DataFrame:
    """Per customer and known group: purchase periods and all sums over the
    pair's history rows, among them the mean deviations of purchase gaps.

    The rows are dealt out by pair once, ``TASK_LINES`` to a task; a customer with a
    large share of all receipts is spread over tasks by group.  Gaps that touch a
    NULL time don't count."""
    rows = known_receipt_groups(m).repartition(line_tasks(m), *PAIR)
    pair = Window.partitionBy(*PAIR)
    moment = F.col("transaction_datetime")
    before = F.lag(moment).over(pair.orderBy(moment))
    span = days_between(F.min(moment).over(pair), F.max(moment).over(pair)) + F.lit(1.0)
    margin = difference(F.col("group_summ_paid"), F.col("group_cost"))
    discounted = F.col("discounted_lines") > 0
    rows = rows.withColumn("_gap", days_between(before, moment)).withColumns(
        {"_by_line": span / F.sum("line_count").over(pair), "_by_receipt": span / F.count(F.lit(1)).over(pair)}
    )

    def deviation(interval):
        return F.avg(safe_div(F.abs(F.col("_gap") - F.col(interval)), F.col(interval)))

    sums = {
        "_avg_margin": F.avg(margin),
        "_sum_margin": F.sum(margin),
        "_distinct_paid": F.count_distinct("group_summ_paid"),
        "history_rows": F.count(F.lit(1)),
        "paid_total": F.sum("group_summ_paid"),
        "_n": F.sum("basket_rows"),
        "_paid": F.sum("basket_paid"),
        "_list": F.sum("basket_list"),
        "_own_receipts": F.count(F.when(discounted, 1)),
        "_own_paid": F.sum(F.when(discounted, F.col("group_summ_paid"))),
        "_own_list": F.sum(F.when(discounted, F.col("group_summ"))),
        "_deviation": deviation("_by_line"),
        "_deviation_by_receipt": deviation("_by_receipt"),
    }
    measures = rows.groupBy(*PAIR).agg(*period_sums(), *[total.alias(name) for name, total in sums.items()])
    # Cards without an owner have periods but no history of one customer.
    owned = {name: F.when(F.col("customer_id").isNotNull(), F.col(name)) for name in sums}
    return measures.withColumns(owned | period_terms())


def _stability(deviation: str) -> Column:
    return F.coalesce(F.col(deviation), F.lit(1.0)).alias("group_stability_rate")


def with_span_receipts(m: Model, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``span_receipts``: the customer's distinct history receipts
    (any group) timed within [first, last] purchase of the group."""
    pos = _receipt_positions(m)
    at_last = pos.select("customer_id", F.col("transaction_datetime").alias("last_group_purchase_date"), "le")
    at_first = pos.select("customer_id", F.col("transaction_datetime").alias("first_group_purchase_date"), "lt")
    j = pairs.join(at_last, ["customer_id", "last_group_purchase_date"], "left").join(
        at_first, ["customer_id", "first_group_purchase_date"], "left"
    )
    return j.withColumn("span_receipts", F.coalesce(F.col("le") - F.col("lt"), F.lit(0))).drop("le", "lt")


def group_affinity(m: Model) -> DataFrame:
    """Purchases of the group (lines) / the customer's priced receipts within
    the group's first-to-last purchase span.  Can exceed 1."""
    m.keep(receipt_groups)
    return with_span_receipts(m, purchase_periods(m)).select(
        *PAIR, safe_div(F.col("group_purchase").cast("double"), F.col("span_receipts")).alias("group_affinity_index")
    )


def group_churn(m: Model) -> DataFrame:
    """Days since the group's last purchase, in units of its purchase interval."""
    t = ntz_literal(m.analysis_time)
    return purchase_periods(m).select(
        *PAIR,
        safe_div(days_between("last_group_purchase_date", t), F.col("group_frequency")).alias("group_churn_rate"),
    )


def group_stability(m: Model) -> DataFrame:
    """Mean of |gap - interval| / interval over a pair's gaps between purchases,
    with the group's purchase interval; 1 without gaps."""
    return pair_measures(m).select(*PAIR, _stability("_deviation"))


def _margin() -> Column:
    return (F.col("_avg_margin").cast("double") * F.col("_distinct_paid")).alias("group_margin")


def group_margin(m: Model) -> DataFrame:
    """Mean of (paid - cost) over the pair's history rows times the number of
    distinct paid amounts: the total only when all paid amounts differ."""
    return pair_measures(m).select(*PAIR, _margin())


def _discount_share() -> Column:
    none = F.coalesce(F.col("_n"), F.lit(0)) == 0
    return F.when(none, F.lit(0.0)).otherwise(F.col("_n") / F.col("group_purchase")).alias("group_discount_share")


def _average_discount() -> Column:
    return safe_div(F.col("_paid").cast("double"), F.col("_list").cast("double")).alias("group_average_discount")


def group_discount_share(m: Model) -> DataFrame:
    """Discounted lines, each counted once per group in its basket, over
    purchases; 0 when none.  Other groups in a basket raise the count."""
    return pair_measures(m).select(*PAIR, _discount_share())


def group_average_discount(m: Model) -> DataFrame:
    """Paid-to-list ratio of the baskets where the group was bought on
    discount (0.9 means 10% off); NULL when there is none."""
    return pair_measures(m).select(*PAIR, _average_discount())


GROUP_PROFILE_COLUMNS = [
    "customer_id",
    "group_id",
    "group_affinity_index",
    "group_churn_rate",
    "group_stability_rate",
    "group_margin",
    "group_discount_share",
    "group_min_discount",
    "group_average_discount",
]


def group_profiles_full(m: Model) -> DataFrame:
    """The groups table plus the exact discount step and history row count
    used by reward budgets, and the purchase periods."""

    def build():
        m.keep(receipt_groups)
        t = ntz_literal(m.analysis_time)
        pairs = pair_measures(m).select(
            *PAIR,
            "first_group_purchase_date",
            "last_group_purchase_date",
            "group_purchase",
            "group_frequency",
            safe_div(days_between("last_group_purchase_date", t), F.col("group_frequency")).alias("group_churn_rate"),
            _stability("_deviation"),
            _margin(),
            _discount_share(),
            "group_min_discount",
            _average_discount(),
            "discount_step",
            "history_rows",
            "paid_total",
        )
        affinity = safe_div(F.col("group_purchase").cast("double"), F.col("span_receipts")).alias("group_affinity_index")
        rest = [c for c in pairs.columns if c not in PAIR]
        return with_span_receipts(m, pairs).select(*PAIR, affinity, *rest)

    return m.memo("group_profiles_full", build, store=True)


def group_profiles(m: Model) -> DataFrame:
    """Per customer and known group: affinity, churn, stability, margin,
    discount share, minimum discount and average discount."""
    return group_profiles_full(m).select(GROUP_PROFILE_COLUMNS)


def margin_by_period(m: Model, days: int = 100) -> DataFrame:
    """All-time group margin of the pairs last bought within ``days`` before
    the analysis time (the window selects pairs, not rows)."""
    start = ntz_literal(m.analysis_time) - F.make_dt_interval(F.lit(days))
    recent = F.col("customer_id").isNotNull() & (F.col("last_group_purchase_date") >= start)
    return pair_measures(m).filter(recent).select(*PAIR, _margin())


def last_receipts(m: Model, n: int) -> DataFrame:
    """Each customer's n most recent receipts (NULL time first, then by
    transaction id descending), via a top-k window Spark limits per partition."""
    recent = Window.partitionBy("customer_id").orderBy(
        F.col("transaction_datetime").desc_nulls_first(), F.col("transaction_id").desc()
    )
    return (
        card_receipts(m)
        .select("customer_id", "transaction_id", "transaction_datetime", F.row_number().over(recent).alias("_rn"))
        .filter(F.col("_rn") <= n)
        .drop("_rn")
    )


def margin_by_count(m: Model, n: int = 4, days: int = 100) -> DataFrame:
    """All-time group margin of the pairs touched by one of the customer's
    last n receipts that is in the history and timed in [t - days, last purchase]."""
    start = ntz_literal(m.analysis_time) - F.make_dt_interval(F.lit(days))
    in_history = purchase_history(m).select("transaction_id").distinct()
    kept = (
        last_receipts(m, n)
        .join(in_history, "transaction_id", "left_semi")
        .filter(F.col("transaction_datetime") >= start)
        .groupBy("customer_id")
        .agg(F.min("transaction_datetime").alias("_earliest"))
    )
    pairs = pair_measures(m).select(*PAIR, "last_group_purchase_date", _margin())
    recent = F.col("_earliest") <= F.col("last_group_purchase_date")
    return pairs.join(kept, "customer_id").filter(recent).select(*PAIR, "group_margin")


def _windowed_margin(m: Model, rows: DataFrame) -> DataFrame:
    pairs = purchase_periods(m).select(*PAIR)
    return (
        rows.join(pairs, PAIR, "left_semi")
        .groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(difference(F.col("group_summ_paid"), F.col("group_cost"))).cast(SUM_MONEY).alias("group_margin"),
        )
    )


def margin_by_period_windowed(m: Model, days: int = 100) -> DataFrame:
    """True margin per pair over history rows timed in [t - days, t]."""
    t = ntz_literal(m.analysis_time)
    start = t - F.make_dt_interval(F.lit(days))
    dt = F.col("transaction_datetime")
    return _windowed_margin(m, purchase_history(m).filter((dt >= start) & (dt <= t)))


def margin_by_count_windowed(m: Model, n: int = 4, days: int = 100) -> DataFrame:
    """True margin per pair over history rows in the customer's last n
    receipts and timed at or after t - days."""
    start = ntz_literal(m.analysis_time) - F.make_dt_interval(F.lit(days))
    kept = last_receipts(m, n).select("customer_id", "transaction_id")
    rows = purchase_history(m).join(kept, ["customer_id", "transaction_id"], "left_semi")
    return _windowed_margin(m, rows.filter(F.col("transaction_datetime") >= start))


def group_profiles_by_receipt(m: Model) -> DataFrame:
    """Group measures with purchases counted as receipts, the true margin sum
    and discounts scoped to the group itself.  Affinity and discount share
    never exceed 1."""
    m.keep(receipt_groups)
    t = ntz_literal(m.analysis_time)
    interval = (
        days_between("first_group_purchase_date", "last_group_purchase_date") + F.lit(1.0)
    ) / F.col("history_rows")
    pairs = pair_measures(m).select(
        *PAIR,
        "first_group_purchase_date",
        "last_group_purchase_date",
        "history_rows",
        interval.alias("group_frequency"),
        safe_div(days_between("last_group_purchase_date", t), interval).alias("group_churn_rate"),
        _stability("_deviation_by_receipt"),
        F.col("_sum_margin").cast("double").alias("group_margin"),
        safe_div(F.col("_own_receipts").cast("double"), F.col("history_rows")).alias("group_discount_share"),
        "group_min_discount",
        safe_div(F.col("_own_paid").cast("double"), F.col("_own_list").cast("double")).alias("group_average_discount"),
    )
    return with_span_receipts(m, pairs).select(
        *PAIR,
        "group_frequency",
        safe_div(F.col("history_rows").cast("double"), F.col("span_receipts")).alias("group_affinity_index"),
        "group_churn_rate",
        "group_stability_rate",
        "group_margin",
        "group_discount_share",
        "group_min_discount",
        "group_average_discount",
    )


# DuckDB statements stating what the group queries return.
_GROUP_BASE_SQL = f"""
pl AS ({PRICED_LINES_SQL}),
ph AS ({PURCHASE_HISTORY_SQL}),
pp AS ({PURCHASE_PERIODS_SQL}),
t AS (SELECT analysis_formation AS t FROM as_of)
"""

GROUP_AFFINITY_SQL = f"""
WITH {_GROUP_BASE_SQL},
span AS (
  SELECT pp.customer_id, pp.group_id, count(DISTINCT r.transaction_id) AS n
  FROM pp JOIN ph r ON r.customer_id = pp.customer_id
   AND r.transaction_datetime BETWEEN pp.first_group_purchase_date AND pp.last_group_purchase_date
  GROUP BY ALL)
SELECT pp.customer_id, pp.group_id, pp.group_purchase / nullif(coalesce(span.n, 0), 0) AS group_affinity_index
FROM pp LEFT JOIN span USING (customer_id, group_id)
"""

GROUP_CHURN_SQL = f"""
WITH {_GROUP_BASE_SQL}
SELECT customer_id, group_id,
       (epoch_us((SELECT t FROM t)) - epoch_us(last_group_purchase_date)) / 86400e6 / group_frequency
           AS group_churn_rate
FROM pp
"""

GROUP_STABILITY_SQL = f"""
WITH {_GROUP_BASE_SQL},
g AS (
  SELECT customer_id, group_id,
         (epoch_us(transaction_datetime)
          - epoch_us(lag(transaction_datetime) OVER (PARTITION BY customer_id, group_id
                                                     ORDER BY transaction_datetime NULLS LAST))) / 86400e6 AS gap
  FROM ph WHERE group_id IN (SELECT group_id FROM product_groups)),
d AS (SELECT g.customer_id, g.group_id, avg(abs(gap - pp.group_frequency) / pp.group_frequency) AS dev
      FROM g JOIN pp USING (customer_id, group_id) WHERE gap IS NOT NULL GROUP BY ALL)
SELECT pp.customer_id, pp.group_id, coalesce(d.dev, 1.0) AS group_stability_rate
FROM pp LEFT JOIN d USING (customer_id, group_id)
"""

GROUP_MARGIN_SQL = f"""
WITH {_GROUP_BASE_SQL},
m AS (SELECT customer_id, group_id,
             avg(group_summ_paid - group_cost)::DOUBLE * count(DISTINCT group_summ_paid) AS group_margin
      FROM ph GROUP BY ALL)
SELECT pp.customer_id, pp.group_id, m.group_margin FROM pp LEFT JOIN m USING (customer_id, group_id)
"""

_DISCOUNT_PAIRS_SQL = f"""
dp AS (
  SELECT l.customer_id, l.group_id, count(*) AS n,
         sum(h.group_summ_paid) AS paid, sum(h.group_summ) AS list
  FROM pl l JOIN ph h ON h.customer_id = l.customer_id AND h.transaction_id = l.transaction_id
  WHERE l.sku_discount > 0 AND l.group_id IN (SELECT group_id FROM product_groups)
  GROUP BY ALL)
"""

GROUP_DISCOUNT_SHARE_SQL = f"""
WITH {_GROUP_BASE_SQL}, {_DISCOUNT_PAIRS_SQL}
SELECT pp.customer_id, pp.group_id,
       CASE WHEN coalesce(dp.n, 0) = 0 THEN 0.0 ELSE dp.n / pp.group_purchase END AS group_discount_share
FROM pp LEFT JOIN dp USING (customer_id, group_id)
"""

GROUP_AVERAGE_DISCOUNT_SQL = f"""
WITH {_GROUP_BASE_SQL}, {_DISCOUNT_PAIRS_SQL}
SELECT pp.customer_id, pp.group_id, dp.paid::DOUBLE / nullif(dp.list::DOUBLE, 0) AS group_average_discount
FROM pp LEFT JOIN dp USING (customer_id, group_id)
"""

GROUP_PROFILES_SQL = f"""
WITH a AS ({GROUP_AFFINITY_SQL}), c AS ({GROUP_CHURN_SQL}), s AS ({GROUP_STABILITY_SQL}),
     m AS ({GROUP_MARGIN_SQL}), ds AS ({GROUP_DISCOUNT_SHARE_SQL}), ad AS ({GROUP_AVERAGE_DISCOUNT_SQL}),
     pp AS ({PURCHASE_PERIODS_SQL})
SELECT customer_id, group_id, group_affinity_index, group_churn_rate, group_stability_rate, group_margin,
       group_discount_share, group_min_discount, group_average_discount
FROM pp JOIN a USING (customer_id, group_id) JOIN c USING (customer_id, group_id)
     JOIN s USING (customer_id, group_id) JOIN m USING (customer_id, group_id)
     JOIN ds USING (customer_id, group_id) JOIN ad USING (customer_id, group_id)
"""

MARGIN_BY_PERIOD_SQL = f"""
WITH pp AS ({PURCHASE_PERIODS_SQL}), m AS ({GROUP_MARGIN_SQL})
SELECT pp.customer_id, pp.group_id, m.group_margin
FROM pp JOIN m USING (customer_id, group_id)
WHERE pp.last_group_purchase_date >= (SELECT analysis_formation FROM as_of) - INTERVAL 100 DAY
"""

_LAST4_SQL = f"""
r AS ({"SELECT c.customer_id, t.* FROM receipts t JOIN cards c ON c.customer_card_id = t.customer_card_id"}),
k AS (SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY customer_id
        ORDER BY transaction_datetime DESC NULLS FIRST, transaction_id DESC) AS rn FROM r) WHERE rn <= 4)
"""

MARGIN_BY_COUNT_SQL = f"""
WITH {_GROUP_BASE_SQL}, {_LAST4_SQL}, m AS ({GROUP_MARGIN_SQL})
SELECT pp.customer_id, pp.group_id, m.group_margin
FROM pp JOIN m USING (customer_id, group_id)
WHERE EXISTS (SELECT 1 FROM k WHERE k.customer_id = pp.customer_id
              AND k.transaction_id IN (SELECT transaction_id FROM ph)
              AND k.transaction_datetime BETWEEN (SELECT t FROM t) - INTERVAL 100 DAY
                                             AND pp.last_group_purchase_date)
"""

MARGIN_BY_PERIOD_WINDOWED_SQL = f"""
WITH {_GROUP_BASE_SQL}
SELECT ph.customer_id, ph.group_id, count(*) AS row_count,
       CAST(sum(group_summ_paid - group_cost) AS DECIMAL(38,10)) AS group_margin
FROM ph JOIN pp USING (customer_id, group_id)
WHERE ph.transaction_datetime BETWEEN (SELECT t FROM t) - INTERVAL 100 DAY AND (SELECT t FROM t)
GROUP BY ALL
"""

MARGIN_BY_COUNT_WINDOWED_SQL = f"""
WITH {_GROUP_BASE_SQL}, {_LAST4_SQL}
SELECT ph.customer_id, ph.group_id, count(*) AS row_count,
       CAST(sum(group_summ_paid - group_cost) AS DECIMAL(38,10)) AS group_margin
FROM ph JOIN pp USING (customer_id, group_id)
WHERE ph.transaction_datetime >= (SELECT t FROM t) - INTERVAL 100 DAY
  AND (ph.customer_id, ph.transaction_id) IN (SELECT (customer_id, transaction_id) FROM k)
GROUP BY ALL
"""

GROUP_PROFILES_BY_RECEIPT_SQL = f"""
WITH {_GROUP_BASE_SQL},
h AS (SELECT customer_id, group_id, count(*) AS p, sum(group_summ_paid - group_cost) AS margin
      FROM ph GROUP BY ALL),
b AS (SELECT pp.*, h.p, h.margin,
             ((epoch_us(last_group_purchase_date) - epoch_us(first_group_purchase_date)) / 86400e6 + 1) / h.p AS f
      FROM pp JOIN h USING (customer_id, group_id)),
span AS (
  SELECT b.customer_id, b.group_id, count(DISTINCT r.transaction_id) AS n
  FROM b JOIN ph r ON r.customer_id = b.customer_id
   AND r.transaction_datetime BETWEEN b.first_group_purchase_date AND b.last_group_purchase_date
  GROUP BY ALL),
g AS (
  SELECT customer_id, group_id,
         (epoch_us(transaction_datetime)
          - epoch_us(lag(transaction_datetime) OVER (PARTITION BY customer_id, group_id
                                                     ORDER BY transaction_datetime NULLS LAST))) / 86400e6 AS gap
  FROM ph),
st AS (SELECT g.customer_id, g.group_id, avg(abs(gap - b.f) / b.f) AS dev
       FROM g JOIN b USING (customer_id, group_id) WHERE gap IS NOT NULL GROUP BY ALL),
dr AS (SELECT DISTINCT customer_id, group_id, transaction_id FROM pl
       WHERE sku_discount > 0),
sc AS (SELECT ph.customer_id, ph.group_id, count(*) AS n, sum(group_summ_paid) AS paid, sum(group_summ) AS list
       FROM ph JOIN dr USING (customer_id, group_id, transaction_id) GROUP BY ALL)
SELECT b.customer_id, b.group_id, b.f AS group_frequency,
       b.p / nullif(coalesce(span.n, 0), 0) AS group_affinity_index,
       (epoch_us((SELECT t FROM t)) - epoch_us(b.last_group_purchase_date)) / 86400e6 / b.f AS group_churn_rate,
       coalesce(st.dev, 1.0) AS group_stability_rate,
       b.margin::DOUBLE AS group_margin,
       coalesce(sc.n, 0) / b.p AS group_discount_share,
       b.group_min_discount,
       sc.paid::DOUBLE / nullif(sc.list::DOUBLE, 0) AS group_average_discount
FROM b LEFT JOIN span USING (customer_id, group_id) LEFT JOIN st USING (customer_id, group_id)
       LEFT JOIN sc USING (customer_id, group_id)
"""
