"""Rewards and personal offers: reward candidates and selection, average-check
targets, visit targets and cross-sell offers.

The legacy reward rules search customer by customer, banning a group and
retrying when its depth exceeds the budget.  Filtering candidates by the
budget first and taking the best remaining group per customer picks the same
group, so the whole search is one aggregate: a minimum over a struct ordered
(affinity descending, group ascending), which Spark combines map-side.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.exprs import round_half_away_ratio, safe_div
from tillsight.operators.customers import CUSTOMER_PROFILES_SQL, customer_features_full, ntz_literal, primary_store
from tillsight.operators.facts import PRICED_LINES_SQL, PURCHASE_HISTORY_SQL, card_receipts, purchase_history
from tillsight.operators.groups import GROUP_PROFILES_SQL, group_profiles_full, last_receipts, pair_measures
from tillsight.sources.tables import SUM_MONEY, Model

PAIR = ["customer_id", "group_id"]


def _customers(m: Model) -> DataFrame:
    """The customers of the customer table (those with a receipt of a known
    card), without computing its rank-based labels."""
    return customer_features_full(m).select("customer_id")


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _dec(value) -> F.Column:
    """A parameter as an exact decimal literal."""
    return F.lit(Decimal(str(value)))


def _number(value) -> F.Column:
    return value if isinstance(value, F.Column) else F.lit(float(value))


def _legacy_budget(margin_share) -> F.Column:
    return F.col("group_margin") * _number(margin_share) / F.col("history_rows") / F.lit(100.0)


def reward_candidates(
    m: Model,
    max_churn: float = 3,
    max_discount_share: float = 70,
    margin_share: float = 30,
    banned=(),
    units: str = "legacy",
) -> DataFrame:
    """Customer-group pairs that may carry a reward, with budget and depth.

    ``units="legacy"`` compares the discount share (a fraction) with the
    limit as given and budgets margin x share / history rows / 100, as the
    legacy rules do.  ``units="percent"`` reads both limits as percents: the
    share is compared x 100 and the budget is a percent of the amount paid.
    The depth is the discount rate rounded up to a 5% step, in percent.
    """
    g = group_profiles_full(m)
    churn_ok = F.col("group_churn_rate") <= _number(max_churn)
    if units == "percent":
        share_ok = F.col("group_discount_share") * 100 < F.lit(float(max_discount_share))
        budget = safe_div(
            F.col("group_margin") * F.lit(float(margin_share)), F.col("paid_total").cast("double")
        )
    elif units == "legacy":
        share_ok = F.col("group_discount_share") < _number(max_discount_share)
        budget = _legacy_budget(margin_share)
    else:
        raise ValueError(f"unknown units {units!r}")
    keep = churn_ok & share_ok & F.col("group_min_discount").isNotNull()
    if banned:
        keep = keep & ~F.col("group_id").isin(list(banned))
    return g.filter(keep).select(
        *PAIR,
        "group_affinity_index",
        budget.alias("budget"),
        (F.col("discount_step") * 5).cast("double").alias("offer_discount_depth"),
    )


def select_reward(
    m: Model,
    max_churn: float = 3,
    max_discount_share: float = 70,
    margin_share: float = 30,
    units: str = "legacy",
) -> DataFrame:
    """Per customer of the customer table: the highest-affinity candidate
    whose depth is below its budget (ties: smaller group id), or NULLs."""
    c = reward_candidates(m, max_churn, max_discount_share, margin_share, units=units)
    fits = c.filter(F.col("offer_discount_depth") < F.col("budget"))
    best = fits.groupBy("customer_id").agg(
        F.min(
            F.struct(
                F.col("group_affinity_index").isNull().alias("a_null"),
                (-F.col("group_affinity_index")).alias("neg_a"),
                F.col("group_id").alias("g"),
                F.col("offer_discount_depth").alias("d"),
            )
        ).alias("_best")
    )
    customers = _customers(m)
    return customers.join(best, "customer_id", "left").select(
        "customer_id",
        F.col("_best.g").alias("group_id"),
        F.col("_best.d").alias("offer_discount_depth"),
    )


CAMPAIGNS = [("average_check_period", 4, 61, 25), ("average_check_count", 3, 70, 30), ("visits", 1500, 99, 15)]


def group_reward_budget_spend(m: Model, campaigns=tuple(CAMPAIGNS)) -> DataFrame:
    """Per campaign and group: customers who get a reward there, the sum of their
    budgets and the margin they have earned in the group, to check what a campaign
    costs.  A campaign is a name with the limits of ``select_reward`` (churn,
    discount share, margin share).  The groups table is read once for all."""
    terms = F.array(*[F.struct(F.lit(name).alias("campaign"), *[F.lit(float(x)).alias(c) for c, x in zip(("churn", "share", "margin"), limits)]) for name, *limits in campaigns])
    depth = (F.col("discount_step") * 5).cast("double")
    fits = (
        (F.col("group_churn_rate") <= F.col("c.churn")) & (F.col("group_discount_share") < F.col("c.share"))
        & F.col("group_min_discount").isNotNull() & (depth < _legacy_budget(F.col("c.margin")))
    )
    offered = group_profiles_full(m).withColumn("c", F.explode(terms)).filter(fits)
    order = F.struct(F.col("group_affinity_index").isNull().alias("a_null"), (-F.col("group_affinity_index")).alias("neg_a"), "group_id", _legacy_budget(F.col("c.margin")).alias("budget"))
    granted = offered.groupBy("c.campaign", "customer_id").agg(F.min(order).alias("best")).select("campaign", "customer_id", "best.group_id", "best.budget")
    earned = pair_measures(m).select(*PAIR, "_sum_margin")
    spent = granted.join(earned, PAIR, "left").groupBy("campaign", "group_id").agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum("budget").alias("budget_granted"), F.sum("_sum_margin").cast(SUM_MONEY).alias("margin_earned")
    )
    return spent.join(m.product_groups.select("group_id", "group_name"), "group_id", "left").select(
        "campaign", "group_id", "group_name", "customer_count", "budget_granted", "margin_earned",
        safe_div("budget_granted", F.col("margin_earned").cast("double")).alias("budget_share"),
    )


def reward_group_coverage(m: Model, max_churn=3, max_discount_share=70, margin_share=30) -> DataFrame:
    """Per reward group (NULL for no reward): customers and depth spread."""
    r = select_reward(m, max_churn, max_discount_share, margin_share)
    agg = r.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.min("offer_discount_depth").alias("min_depth"),
        F.max("offer_discount_depth").alias("max_depth"),
        F.avg("offer_discount_depth").alias("mean_depth"),
    )
    names = m.product_groups.select("group_id", "group_name")
    return agg.join(names, "group_id", "left").select(
        "group_id", "group_name", "customer_count", "min_depth", "max_depth", "mean_depth"
    )


def _receipt_date_range(m: Model):
    """Earliest and latest calendar dates of timed receipts (one-row aggregate)."""
    row = m.receipts.agg(
        F.min(F.to_date("transaction_datetime")).alias("lo"), F.max(F.to_date("transaction_datetime")).alias("hi")
    ).collect()[0]
    return row["lo"], row["hi"]


def _mean_target(receipts: DataFrame, factor: float) -> DataFrame:
    return receipts.groupBy("customer_id").agg(
        (F.avg("transaction_summ").cast("double") * F.lit(float(factor))).alias("required_check_measure")
    )


def target_check_by_period(m: Model, first="2021-02-05", last="2022-04-21", factor: float = 1.5,
                           whole_days: bool = False) -> DataFrame:
    """Per customer: mean receipt total within a date period x ``factor``.

    As the legacy rules, only the first applicable rule is applied: a start
    before the data moves to the first date; else an end after the data moves
    to the last date; else a start not before the end is an error.  Receipts
    count from the start's midnight to the end's midnight.  ``whole_days=True``
    applies both clamps and counts the whole last day.
    """
    first, last = _as_date(first), _as_date(last)
    lo, hi = _receipt_date_range(m)
    dtc = F.col("transaction_datetime")
    if whole_days:
        if lo is not None:
            first, last = max(first, lo), min(last, hi)
        if first > last:
            raise ValueError(f"period start {first} is after its end {last}")
        in_period = F.to_date(dtc).between(F.lit(first), F.lit(last))
    else:
        if lo is not None and first < lo:
            first = lo
        elif hi is not None and last > hi:
            last = hi
        elif first >= last:
            raise ValueError(f"period start {first} is not before its end {last}")
        start = F.lit(first.isoformat() + " 00:00:00").cast("timestamp_ntz")
        end = F.lit(last.isoformat() + " 00:00:00").cast("timestamp_ntz")
        in_period = dtc.between(start, end)
    return _mean_target(card_receipts(m).filter(in_period), factor)


def target_check_by_count(m: Model, n: int = 100, factor: float = 1.15, per_customer: bool = False) -> DataFrame:
    """Target check from the n most recent receipts of the whole chain (as the
    legacy rules do), or of each customer with ``per_customer=True``."""
    if per_customer:
        recent = last_receipts(m, n).join(
            card_receipts(m).select("transaction_id", "transaction_summ"), "transaction_id"
        )
        return _mean_target(recent, factor)
    latest = m.receipts.orderBy(
        F.col("transaction_datetime").desc_nulls_first(), F.col("transaction_id").desc()
    ).limit(n)
    cards = m.cards.select("customer_card_id", "customer_id")
    return _mean_target(latest.join(cards, "customer_card_id"), factor)


def _with_reward_names(m: Model, rows: DataFrame, reward: DataFrame) -> DataFrame:
    names = m.product_groups.select("group_id", "group_name")
    return rows.join(reward, "customer_id", "left").join(names, "group_id", "left")


def average_check_offers(
    m: Model,
    method: int = 1,
    first="2021-02-05",
    last="2022-04-21",
    n: int = 100,
    factor: float = 1.5,
    max_churn: float = 4,
    max_discount_share: float = 61,
    margin_share: float = 25,
) -> DataFrame:
    """Offers to raise the average check: target by period (method 1) or by
    the most recent receipts (method 2), reward from the best group.
    Customers without a target do not appear; those without a reward keep
    NULL group and depth."""
    if method == 1:
        target = target_check_by_period(m, first, last, factor)
    elif method == 2:
        target = target_check_by_count(m, n, factor)
    else:
        raise ValueError(f"unknown target method {method!r}; use 1 (period) or 2 (count)")
    reward = select_reward(m, max_churn, max_discount_share, margin_share)
    return _with_reward_names(m, target, reward).select(
        "customer_id", "required_check_measure", "group_name", "offer_discount_depth"
    )


def visit_targets(m: Model, start="2022-09-01", end="2022-09-30", added: int = 3) -> DataFrame:
    """Per customer: round(period days / visit interval) + ``added``, halves
    away from zero, computed exactly; NULL for a zero or NULL interval."""
    days = (_as_date(end) - _as_date(start)).days
    f = customer_features_full(m)
    # days / (span / distinct times) = days * distinct times * micros-per-day / span micros
    p = F.lit(days).cast("decimal(20,0)") * F.col("_distinct_times").cast("decimal(20,0)") * F.lit(
        86_400_000_000
    ).cast("decimal(12,0)")
    base = round_half_away_ratio(p, F.col("_span_micros"))
    customers = _customers(m)
    return customers.join(f.select("customer_id", (base + F.lit(added)).cast("int").alias("required_transactions_count")),
                          "customer_id", "left")


def visit_offers(
    m: Model,
    start="2022-09-01",
    end="2022-09-30",
    added: int = 3,
    max_churn: float = 1500,
    max_discount_share: float = 99,
    margin_share: float = 15,
) -> DataFrame:
    """Offers to raise visit frequency, for every customer."""
    targets = visit_targets(m, start, end, added)
    reward = select_reward(m, max_churn, max_discount_share, margin_share)
    return _with_reward_names(m, targets, reward).select(
        "customer_id",
        F.lit(_as_date(start)).alias("start_date"),
        F.lit(_as_date(end)).alias("end_date"),
        "required_transactions_count",
        "group_name",
        "offer_discount_depth",
    )


def visit_offer_backtest(m: Model, start="2022-09-01", end="2022-09-30", added: int = 3, max_churn: float = 1500,
                         max_discount_share: float = 99, margin_share: float = 15) -> DataFrame:
    """Replay a past visit campaign: the offers that would have been made from the
    receipts before ``start``, and how many receipts each customer then had from
    ``start`` to ``end``, both days included."""
    moment = dt.datetime.combine(_as_date(start), dt.time())
    known = m.receipts.filter(F.col("transaction_datetime") < ntz_literal(moment))
    then = m.with_tables(receipts=known, as_of=m.spark.createDataFrame([(moment,)], m.as_of.schema))
    day = F.to_date("transaction_datetime")
    visits = card_receipts(m).filter(day.between(F.lit(_as_date(start)), F.lit(_as_date(end)))).groupBy("customer_id").agg(F.count_distinct("transaction_id").alias("_n"))
    made = visit_offers(then, start, end, added, max_churn, max_discount_share, margin_share).join(visits, "customer_id", "left")
    actual = F.coalesce("_n", F.lit(0))
    return made.select(
        "customer_id", "required_transactions_count", actual.alias("actual_transactions_count"),
        (actual >= F.col("required_transactions_count")).alias("target_met"), "group_name", "offer_discount_depth",
    )


# ---------------------------------------------------------------- cross-sell


def _eligible_groups(m: Model, max_churn: float, max_stability: float) -> DataFrame:
    return group_profiles_full(m).filter(
        (F.col("group_churn_rate") <= F.lit(float(max_churn)))
        & (F.col("group_stability_rate") < F.lit(float(max_stability)))
    )


def _top_groups(m: Model, n_groups: int, max_churn: float, max_stability: float) -> list[int]:
    """The ids of the groups that cross-sell offers are made from, ``n_groups`` at most."""

    def build():
        best = _eligible_groups(m, max_churn, max_stability).orderBy(
            F.col("group_affinity_index").desc_nulls_last(), "customer_id", "group_id"
        )
        return sorted({r["group_id"] for r in best.limit(n_groups).select("group_id").collect()})

    return m.memo(("top_groups", n_groups, max_churn, max_stability), build)


def _of_groups(m: Model, rows: DataFrame, ids: list[int]) -> DataFrame:
    """Those of ``rows`` whose SKU is in one of a few groups, picked before anything is shuffled."""
    return rows.join(F.broadcast(m.products.filter(F.col("group_id").isin(ids)).select("sku_id")), "sku_id", "left_semi")


def cross_sell_groups(m: Model, n_groups: int = 3, max_churn: float = 1500, max_stability: float = 1) -> DataFrame:
    """The groups of the n best stable, not-churned customer-group rows by
    affinity, one list offered to every customer, as the legacy rules do.

    The list holds at most ``n_groups`` ids (a top-k), so it is collected and
    attached to each customer as a literal array: no cross join.
    """
    ids = _top_groups(m, n_groups, max_churn, max_stability)
    customers = _customers(m)
    if not ids:
        return customers.select("customer_id", F.lit(None).cast("long").alias("group_id")).limit(0)
    return customers.select("customer_id", F.explode(F.array(*[F.lit(i) for i in ids])).alias("group_id"))


def cross_sell_groups_per_customer(
    m: Model, n_groups: int = 3, max_churn: float = 1500, max_stability: float = 1
) -> DataFrame:
    """Each customer's own top n stable, not-churned groups by affinity."""
    w = Window.partitionBy("customer_id").orderBy(F.col("group_affinity_index").desc_nulls_last(), "group_id")
    return (
        _eligible_groups(m, max_churn, max_stability)
        .select(*PAIR, F.row_number().over(w).alias("group_rank"))
        .filter(F.col("group_rank") <= n_groups)
    )


def priced_catalog(m: Model) -> DataFrame:
    """Store price rows with both prices, their SKU's group and price margin.
    Catalog-sized: it does not grow with customers or receipts."""
    return (
        m.store_prices.filter(F.col("sku_purchase_price").isNotNull() & F.col("sku_retail_price").isNotNull())
        .join(m.products.select("sku_id", "group_id"), "sku_id")
        .select(
            "transaction_store_id",
            "sku_id",
            "group_id",
            "sku_purchase_price",
            "sku_retail_price",
            (F.col("sku_retail_price") - F.col("sku_purchase_price")).alias("margin"),
        )
    )


def _with_primary_store(m: Model, pairs: DataFrame) -> DataFrame:
    stores = primary_store(m).select("customer_id", F.col("customer_primary_store").alias("store"))
    return pairs.join(stores, "customer_id")


def best_margin_sku(m: Model, n_groups=3, max_churn=1500, max_stability=1) -> DataFrame:
    """Per cross-sell pair: the top price margin of the group at the primary
    store, then (as the legacy rules do) the largest SKU of the group with
    that margin at any store."""
    cat = priced_catalog(m).filter(F.col("group_id").isin(_top_groups(m, n_groups, max_churn, max_stability)))
    top = cat.groupBy(F.col("transaction_store_id").alias("store"), "group_id").agg(F.max("margin").alias("margin"))
    sku = cat.groupBy("group_id", "margin").agg(F.max("sku_id").alias("sku_id"))
    pairs = _with_primary_store(m, cross_sell_groups(m, n_groups, max_churn, max_stability))
    return pairs.join(top, ["store", "group_id"]).join(sku, ["group_id", "margin"]).select(*PAIR, "sku_id")


def best_margin_sku_same_store(m: Model, n_groups=3, max_churn=1500, max_stability=1) -> DataFrame:
    """Per customer's own cross-sell group: the highest-margin SKU stocked at
    the primary store, chosen within that store (ties: larger SKU id)."""
    cat = priced_catalog(m)
    best = cat.groupBy(F.col("transaction_store_id").alias("store"), "group_id").agg(
        F.max(F.struct("margin", "sku_id")).alias("_b")
    )
    pairs = _with_primary_store(m, cross_sell_groups_per_customer(m, n_groups, max_churn, max_stability))
    return pairs.join(best, ["store", "group_id"]).select(
        *PAIR, F.col("_b.sku_id").alias("sku_id"), F.col("_b.margin").alias("margin")
    )


def _sku_line_counts(m: Model, rows: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """For (customer, group, sku) rows: over the receipts where the customer
    bought the group, all lines (any SKU, priced or not) and lines of the SKU.
    With ``ids``, all rows are of these groups."""
    per_receipt = m.receipt_lines.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_all"))
    sku_lines, baskets = m.receipt_lines, purchase_history(m).select(*PAIR, "transaction_id")
    if ids is not None:
        sku_lines, baskets = _of_groups(m, sku_lines, ids), baskets.filter(F.col("group_id").isin(ids))
    per_sku = sku_lines.groupBy("transaction_id", "sku_id").agg(F.count(F.lit(1)).alias("_k"))
    x = (
        rows.select(*PAIR, "sku_id")
        .join(baskets, PAIR)
        .join(per_receipt, "transaction_id", "left")
        .join(per_sku, ["transaction_id", "sku_id"], "left")
    )
    return x.groupBy(*PAIR, "sku_id").agg(
        F.coalesce(F.sum("_all"), F.lit(0)).alias("all_lines"), F.coalesce(F.sum("_k"), F.lit(0)).alias("sku_lines")
    )


def sku_share_filter(m: Model, n_groups=3, max_churn=1500, max_stability=1, max_sku_share=150,
                     exact_share: bool = False) -> DataFrame:
    """Keep cross-sell SKUs the customer bought whose share of lines in the
    customer's baskets of the group is under ``max_sku_share`` percent.  As the
    legacy rules, the share is an integer division (0 or 100) unless
    ``exact_share=True``."""
    bm = best_margin_sku(m, n_groups, max_churn, max_stability)
    counts = _sku_line_counts(m, bm, _top_groups(m, n_groups, max_churn, max_stability))
    if exact_share:
        share_ok = F.col("sku_lines") * 100 < _dec(max_sku_share) * F.col("all_lines")
    else:
        share_ok = F.expr("sku_lines div all_lines") * 100 < F.lit(max_sku_share)
    return counts.filter((F.col("sku_lines") >= 1) & share_ok).select(*PAIR, "sku_id")


def _margin_allows(depth_fraction_num: F.Column, margin_share) -> F.Column:
    """margin_share x (retail - purchase) / retail >= step / 20, exactly; NULL
    or zero retail fails.  ``depth_fraction_num`` is the step count."""
    r, p = F.col("sku_retail_price"), F.col("sku_purchase_price")
    lhs = _dec(margin_share) * (r - p) * F.lit(20)
    rhs = depth_fraction_num.cast("decimal(12,0)") * r
    return F.when(r > 0, lhs >= rhs).when(r < 0, lhs <= rhs).otherwise(F.lit(False))


def cross_sell_offers(m: Model, n_groups=3, max_churn=1500, max_stability=1, max_sku_share=150,
                      margin_share=150) -> DataFrame:
    """Cross-sell offers: the chosen SKU when margin_share x its price margin
    rate at the primary store covers the group's discount depth (a fraction
    rounded up to 0.05), as the legacy rules compute it."""
    m.keep(group_profiles_full)
    rows = sku_share_filter(m, n_groups, max_churn, max_stability, max_sku_share)
    steps = group_profiles_full(m).select(*PAIR, "discount_step").filter(F.col("discount_step").isNotNull())
    prices = _of_groups(m, m.store_prices, _top_groups(m, n_groups, max_churn, max_stability)).select(
        F.col("transaction_store_id").alias("store"), "sku_id", "sku_purchase_price", "sku_retail_price"
    )
    x = _with_primary_store(m, rows.join(steps, PAIR)).join(prices, ["store", "sku_id"])
    held = x.filter(_margin_allows(F.col("discount_step"), margin_share))
    offers = held.groupBy("customer_id", "sku_id").agg(
        (F.min("discount_step") / F.lit(20.0)).alias("offer_discount_depth")
    )
    return offers.join(m.products.select("sku_id", "sku_name"), "sku_id").select(
        "customer_id", "sku_id", "sku_name", "offer_discount_depth"
    )


def cross_sell_offers_intent(m: Model, n_groups=3, max_churn=1500, max_stability=1, max_sku_share=150,
                             margin_share=150) -> DataFrame:
    """Cross-sell offers as evidently intended: each customer's own groups,
    the best SKU within the primary store, the exact SKU share and the depth
    in percent against margin_share percent of the margin rate."""
    m.keep(group_profiles_full)
    bm = best_margin_sku_same_store(m, n_groups, max_churn, max_stability)
    counts = _sku_line_counts(m, bm)
    shared = counts.filter(
        (F.col("sku_lines") >= 1) & (F.col("sku_lines") * 100 < _dec(max_sku_share) * F.col("all_lines"))
    ).select(*PAIR, "sku_id")
    steps = group_profiles_full(m).select(*PAIR, "discount_step").filter(F.col("discount_step").isNotNull())
    rows = shared.join(bm.select(*PAIR, "margin"), PAIR).join(steps, PAIR)
    prices = m.store_prices.select(F.col("transaction_store_id").alias("store"), "sku_id",
                                   "sku_purchase_price", "sku_retail_price")
    x = _with_primary_store(m, rows).join(prices, ["store", "sku_id"]).filter(
        (F.col("sku_retail_price") - F.col("sku_purchase_price")) == F.col("margin")
    )
    r, p = F.col("sku_retail_price"), F.col("sku_purchase_price")
    # margin_share (percent) x margin rate >= 5 x step (percent)
    lhs = _dec(margin_share) * (r - p)
    rhs = (F.col("discount_step") * 5).cast("decimal(12,0)") * r
    holds = F.when(r > 0, lhs >= rhs).when(r < 0, lhs <= rhs).otherwise(F.lit(False))
    offers = x.filter(holds).groupBy("customer_id", "sku_id").agg(
        (F.min("discount_step") * 5).cast("double").alias("offer_discount_depth")
    )
    return offers.join(m.products.select("sku_id", "sku_name"), "sku_id").select(
        "customer_id", "sku_id", "sku_name", "offer_discount_depth"
    )


# DuckDB statements stating what the offer queries return, with the example
# parameters.  Tests compare the Spark results with them.

# Exact 5% step count of one line's discount rate: the smallest k with
# k x list amount >= 20 x discount.
_LINE_STEP_SQL = """
CASE WHEN (ceil(20 * sku_discount::DOUBLE / sku_summ::DOUBLE)::BIGINT - 1)::DECIMAL(12,0) * sku_summ
          >= 20 * sku_discount THEN ceil(20 * sku_discount::DOUBLE / sku_summ::DOUBLE)::BIGINT - 1
     WHEN ceil(20 * sku_discount::DOUBLE / sku_summ::DOUBLE)::DECIMAL(12,0) * sku_summ < 20 * sku_discount
          THEN ceil(20 * sku_discount::DOUBLE / sku_summ::DOUBLE)::BIGINT + 1
     ELSE ceil(20 * sku_discount::DOUBLE / sku_summ::DOUBLE)::BIGINT END
"""

_PAIR_EXTRAS_SQL = f"""
pl AS ({PRICED_LINES_SQL}),
ph AS ({PURCHASE_HISTORY_SQL}),
gp AS ({GROUP_PROFILES_SQL}),
st AS (SELECT customer_id, group_id,
              CASE WHEN max(sku_discount) = 0 THEN 0
                   ELSE min(CASE WHEN sku_discount <> 0 AND sku_summ <> 0 THEN {_LINE_STEP_SQL} END) END AS step
       FROM pl WHERE group_id IN (SELECT group_id FROM product_groups) GROUP BY ALL),
hr AS (SELECT customer_id, group_id, count(*) AS n, sum(group_summ_paid) AS paid FROM ph GROUP BY ALL),
gpx AS (SELECT * FROM gp JOIN st USING (customer_id, group_id) JOIN hr USING (customer_id, group_id)),
prof AS ({CUSTOMER_PROFILES_SQL})
"""


def reward_candidates_sql(max_churn=3, max_discount_share=70, margin_share=30, units="legacy") -> str:
    if units == "percent":
        share = f"100 * group_discount_share < {max_discount_share}"
        budget = f"group_margin * {margin_share} / nullif(paid::DOUBLE, 0)"
    else:
        share = f"group_discount_share < {max_discount_share}"
        budget = f"group_margin * {margin_share} / n / 100"
    return f"""
WITH {_PAIR_EXTRAS_SQL}
SELECT customer_id, group_id, group_affinity_index, {budget} AS budget, step * 5.0 AS offer_discount_depth
FROM gpx WHERE group_churn_rate <= {max_churn} AND {share} AND group_min_discount IS NOT NULL
"""


def select_reward_sql(max_churn=3, max_discount_share=70, margin_share=30, units="legacy") -> str:
    return f"""
WITH rc AS ({reward_candidates_sql(max_churn, max_discount_share, margin_share, units)}),
prof AS ({CUSTOMER_PROFILES_SQL}),
best AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                  ORDER BY group_affinity_index DESC NULLS LAST, group_id) AS rn
         FROM rc WHERE offer_discount_depth < budget)
SELECT p.customer_id, b.group_id, b.offer_discount_depth
FROM prof p LEFT JOIN best b ON b.customer_id = p.customer_id AND b.rn = 1
"""


REWARD_CANDIDATES_SQL = reward_candidates_sql()
SELECT_REWARD_SQL = select_reward_sql()
SELECT_REWARD_PERCENT_UNITS_SQL = select_reward_sql(units="percent")

REWARD_GROUP_COVERAGE_SQL = f"""
WITH r AS ({SELECT_REWARD_SQL})
SELECT r.group_id, g.group_name, count(*) AS customer_count, min(offer_discount_depth) AS min_depth,
       max(offer_discount_depth) AS max_depth, avg(offer_discount_depth) AS mean_depth
FROM r LEFT JOIN product_groups g USING (group_id) GROUP BY ALL
"""

_CARD_RECEIPTS_SQL = "SELECT c.customer_id, r.* FROM receipts r JOIN cards c ON c.customer_card_id = r.customer_card_id"


def target_check_by_period_sql(first="2021-02-05", last="2022-04-21", factor=1.5, whole_days=False) -> str:
    if whole_days:
        bounds = f"greatest(DATE '{first}', lo) AS f, least(DATE '{last}', hi) AS l"
        cond = "r.transaction_datetime::DATE BETWEEN p.f AND p.l"
    else:
        bounds = (f"CASE WHEN DATE '{first}' < lo THEN lo ELSE DATE '{first}' END AS f, "
                  f"CASE WHEN DATE '{first}' < lo THEN DATE '{last}' WHEN DATE '{last}' > hi THEN hi "
                  f"ELSE DATE '{last}' END AS l")
        cond = "r.transaction_datetime BETWEEN p.f::TIMESTAMP AND p.l::TIMESTAMP"
    return f"""
WITH b AS (SELECT min(transaction_datetime)::DATE AS lo, max(transaction_datetime)::DATE AS hi FROM receipts),
p AS (SELECT {bounds} FROM b),
r AS ({_CARD_RECEIPTS_SQL})
SELECT r.customer_id, avg(r.transaction_summ)::DOUBLE * {factor} AS required_check_measure
FROM r, p WHERE {cond} GROUP BY r.customer_id
"""


def target_check_by_count_sql(n=100, factor=1.15, per_customer=False) -> str:
    if per_customer:
        return f"""
WITH r AS ({_CARD_RECEIPTS_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY customer_id
             ORDER BY transaction_datetime DESC NULLS FIRST, transaction_id DESC) AS rn FROM r)
SELECT customer_id, avg(transaction_summ)::DOUBLE * {factor} AS required_check_measure
FROM k WHERE rn <= {n} GROUP BY customer_id
"""
    return f"""
WITH k AS (SELECT * FROM receipts ORDER BY transaction_datetime DESC NULLS FIRST, transaction_id DESC LIMIT {n})
SELECT c.customer_id, avg(k.transaction_summ)::DOUBLE * {factor} AS required_check_measure
FROM k JOIN cards c ON c.customer_card_id = k.customer_card_id GROUP BY c.customer_id
"""


TARGET_CHECK_BY_PERIOD_SQL = target_check_by_period_sql()
TARGET_CHECK_BY_PERIOD_WHOLE_DAYS_SQL = target_check_by_period_sql(whole_days=True)
TARGET_CHECK_BY_COUNT_SQL = target_check_by_count_sql()
TARGET_CHECK_BY_COUNT_PER_CUSTOMER_SQL = target_check_by_count_sql(per_customer=True)

AVERAGE_CHECK_OFFERS_BY_PERIOD_SQL = f"""
WITH t AS ({target_check_by_period_sql()}), s AS ({select_reward_sql(4, 61, 25)})
SELECT t.customer_id, t.required_check_measure, g.group_name, s.offer_discount_depth
FROM t LEFT JOIN s USING (customer_id) LEFT JOIN product_groups g ON g.group_id = s.group_id
"""

AVERAGE_CHECK_OFFERS_BY_COUNT_SQL = f"""
WITH t AS ({target_check_by_count_sql()}), s AS ({select_reward_sql(3, 70, 30)})
SELECT t.customer_id, t.required_check_measure, g.group_name, s.offer_discount_depth
FROM t LEFT JOIN s USING (customer_id) LEFT JOIN product_groups g ON g.group_id = s.group_id
"""


def visit_targets_sql(start="2022-09-01", end="2022-09-30", added=3) -> str:
    return f"""
WITH r AS ({_CARD_RECEIPTS_SQL}),
f AS (SELECT customer_id,
             (DATE '{end}' - DATE '{start}')::HUGEINT * count(DISTINCT transaction_datetime) * 86400000000 AS p,
             (epoch_us(max(transaction_datetime)) - epoch_us(min(transaction_datetime)))::HUGEINT AS q
      FROM r GROUP BY customer_id)
SELECT customer_id,
       CAST(CASE WHEN q IS NULL OR q = 0 THEN NULL
                 WHEN p >= 0 THEN (2 * p + q) // (2 * q)
                 ELSE -((-2 * p + q) // (2 * q)) END + {added} AS INTEGER) AS required_transactions_count
FROM f
"""


VISIT_TARGETS_SQL = visit_targets_sql()

VISIT_OFFERS_SQL = f"""
WITH v AS ({VISIT_TARGETS_SQL}), s AS ({select_reward_sql(1500, 99, 15)})
SELECT v.customer_id, DATE '2022-09-01' AS start_date, DATE '2022-09-30' AS end_date,
       v.required_transactions_count, g.group_name, s.offer_discount_depth
FROM v LEFT JOIN s USING (customer_id) LEFT JOIN product_groups g ON g.group_id = s.group_id
"""

_CROSS_SELL_BASE_SQL = f"""
{_PAIR_EXTRAS_SQL},
el AS (SELECT * FROM gpx WHERE group_churn_rate <= 1500 AND group_stability_rate < 1),
top AS (SELECT group_id FROM el ORDER BY group_affinity_index DESC NULLS LAST, customer_id, group_id LIMIT 3),
pairs AS (SELECT DISTINCT p.customer_id, t.group_id FROM prof p CROSS JOIN top t),
cat AS (SELECT sp.transaction_store_id AS store, sp.sku_id, pr.group_id,
               sp.sku_retail_price - sp.sku_purchase_price AS margin
        FROM store_prices sp JOIN products pr USING (sku_id)
        WHERE sp.sku_retail_price IS NOT NULL AND sp.sku_purchase_price IS NOT NULL),
tm AS (SELECT store, group_id, max(margin) AS margin FROM cat GROUP BY ALL),
sk AS (SELECT group_id, margin, max(sku_id) AS sku_id FROM cat GROUP BY ALL),
bm AS (SELECT pairs.customer_id, pairs.group_id, sk.sku_id
       FROM pairs JOIN prof USING (customer_id)
       JOIN tm ON tm.store = prof.customer_primary_store AND tm.group_id = pairs.group_id
       JOIN sk ON sk.group_id = pairs.group_id AND sk.margin = tm.margin),
cnt AS (SELECT bm.customer_id, bm.group_id, bm.sku_id, count(*) AS all_lines,
               count(*) FILTER (WHERE l.sku_id = bm.sku_id) AS k
        FROM bm JOIN ph ON ph.customer_id = bm.customer_id AND ph.group_id = bm.group_id
        JOIN receipt_lines l ON l.transaction_id = ph.transaction_id GROUP BY ALL),
sf AS (SELECT customer_id, group_id, sku_id FROM cnt WHERE k >= 1 AND (k // all_lines) * 100 < 150)
"""

CROSS_SELL_GROUPS_SQL = f"WITH {_CROSS_SELL_BASE_SQL} SELECT customer_id, group_id FROM pairs"
BEST_MARGIN_SKU_SQL = f"WITH {_CROSS_SELL_BASE_SQL} SELECT customer_id, group_id, sku_id FROM bm"
SKU_SHARE_FILTER_SQL = f"WITH {_CROSS_SELL_BASE_SQL} SELECT customer_id, group_id, sku_id FROM sf"

CROSS_SELL_OFFERS_SQL = f"""
WITH {_CROSS_SELL_BASE_SQL}
SELECT sf.customer_id, sf.sku_id, pr.sku_name, min(gpx.step) / 20.0 AS offer_discount_depth
FROM sf JOIN gpx USING (customer_id, group_id) JOIN prof USING (customer_id)
JOIN store_prices sp ON sp.transaction_store_id = prof.customer_primary_store AND sp.sku_id = sf.sku_id
JOIN products pr ON pr.sku_id = sf.sku_id
WHERE gpx.step IS NOT NULL AND CASE
  WHEN sp.sku_retail_price > 0 THEN 150 * (sp.sku_retail_price - sp.sku_purchase_price) * 20
                                    >= gpx.step * sp.sku_retail_price
  WHEN sp.sku_retail_price < 0 THEN 150 * (sp.sku_retail_price - sp.sku_purchase_price) * 20
                                    <= gpx.step * sp.sku_retail_price
  ELSE false END
GROUP BY ALL
"""

_CROSS_SELL_INTENT_BASE_SQL = f"""
{_PAIR_EXTRAS_SQL},
el AS (SELECT * FROM gpx WHERE group_churn_rate <= 1500 AND group_stability_rate < 1),
own AS (SELECT * FROM (SELECT customer_id, group_id,
            CAST(row_number() OVER (PARTITION BY customer_id ORDER BY group_affinity_index DESC NULLS LAST,
                                    group_id) AS INTEGER) AS group_rank FROM el) WHERE group_rank <= 3),
cat AS (SELECT sp.transaction_store_id AS store, sp.sku_id, pr.group_id,
               sp.sku_retail_price - sp.sku_purchase_price AS margin
        FROM store_prices sp JOIN products pr USING (sku_id)
        WHERE sp.sku_retail_price IS NOT NULL AND sp.sku_purchase_price IS NOT NULL),
best AS (SELECT store, group_id, arg_max(sku_id, (margin, sku_id)) AS sku_id, max(margin) AS margin
         FROM cat GROUP BY ALL),
bm AS (SELECT own.customer_id, own.group_id, best.sku_id, best.margin
       FROM own JOIN prof USING (customer_id)
       JOIN best ON best.store = prof.customer_primary_store AND best.group_id = own.group_id),
cnt AS (SELECT bm.customer_id, bm.group_id, bm.sku_id, count(*) AS all_lines,
               count(*) FILTER (WHERE l.sku_id = bm.sku_id) AS k
        FROM bm JOIN ph ON ph.customer_id = bm.customer_id AND ph.group_id = bm.group_id
        JOIN receipt_lines l ON l.transaction_id = ph.transaction_id GROUP BY ALL),
sf AS (SELECT customer_id, group_id, sku_id FROM cnt WHERE k >= 1 AND k * 100 < 150 * all_lines)
"""

CROSS_SELL_GROUPS_PER_CUSTOMER_SQL = f"WITH {_CROSS_SELL_INTENT_BASE_SQL} SELECT * FROM own"
BEST_MARGIN_SKU_SAME_STORE_SQL = f"WITH {_CROSS_SELL_INTENT_BASE_SQL} SELECT * FROM bm"

CROSS_SELL_OFFERS_INTENT_SQL = f"""
WITH {_CROSS_SELL_INTENT_BASE_SQL}
SELECT sf.customer_id, sf.sku_id, pr.sku_name, min(gpx.step) * 5.0 AS offer_discount_depth
FROM sf JOIN bm USING (customer_id, group_id, sku_id) JOIN gpx USING (customer_id, group_id)
JOIN prof USING (customer_id)
JOIN store_prices sp ON sp.transaction_store_id = prof.customer_primary_store AND sp.sku_id = sf.sku_id
     AND sp.sku_retail_price - sp.sku_purchase_price = bm.margin
JOIN products pr ON pr.sku_id = sf.sku_id
WHERE gpx.step IS NOT NULL AND CASE
  WHEN sp.sku_retail_price > 0 THEN 150 * (sp.sku_retail_price - sp.sku_purchase_price)
                                    >= gpx.step * 5 * sp.sku_retail_price
  WHEN sp.sku_retail_price < 0 THEN 150 * (sp.sku_retail_price - sp.sku_purchase_price)
                                    <= gpx.step * 5 * sp.sku_retail_price
  ELSE false END
GROUP BY ALL
"""


def offer_overlap(m: Model, check_limits=(4, 61, 25), visit_limits=(1500, 99, 15),
                  cross_sell=(3, 1500, 1, 150, 150)) -> DataFrame:
    """Per customer: the reward group of the average-check offer (target by
    the example period) and of the visit offer, the number of cross-sell
    SKUs offered, and how many of the three kinds carry a discount, so a
    campaign can avoid stacking discounts on one customer."""
    m.keep(group_profiles_full)
    check = average_check_offers(m, 1, "2021-02-05", "2022-04-21", 100, 1.5, *check_limits).select(
        "customer_id", F.col("group_name").alias("average_check_group")
    )
    visits = visit_offers(m, "2022-09-01", "2022-09-30", 3, *visit_limits).select(
        "customer_id", F.col("group_name").alias("visit_group")
    )
    cross = cross_sell_offers(m, *cross_sell).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("cross_sell_count")
    )
    j = (
        _customers(m)
        .join(check, "customer_id", "left")
        .join(visits, "customer_id", "left")
        .join(cross, "customer_id", "left")
    )
    count = F.coalesce(F.col("cross_sell_count"), F.lit(0))
    kinds = (
        F.col("average_check_group").isNotNull().cast("int")
        + F.col("visit_group").isNotNull().cast("int")
        + (count > 0).cast("int")
    )
    return j.select(
        "customer_id", "average_check_group", "visit_group", count.alias("cross_sell_count"), kinds.alias("offer_kinds")
    )
