"""Jobs over a stored data set: each takes a session and the folder holding
the tables (one ``<name>.parquet`` per table) and returns the result
DataFrame, lazily.  Parameters default to the values the offer examples use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import baskets, campaigns, customers, facts, groups, offers, persons, prices, quality, reports
from tillsight.plans import current, loading, refresh
from tillsight.plans.lasting import TableSet, build, fingerprint, lasting_dir
from tillsight.session import job_dir
from tillsight.sources import delimited
from tillsight.sources import feed as feeds
from tillsight.sources.tables import FEED_LINES_SCHEMA, PRICE_CHANGES_SCHEMA, SCHEMAS, TABLE_ORDER, load_model
from tillsight.streaming import streams


def priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The priced-line fact table every purchase metric reads."""
    return facts.priced_lines(load_model(spark, data_dir))


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, receipt and group: cost, list amount, amount paid."""
    return facts.purchase_history(load_model(spark, data_dir))


def purchase_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and group: first/last purchase, count, interval, min discount."""
    return facts.purchase_periods(load_model(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: average check, visit interval, inactivity, churn rate."""
    return customers.customer_features(load_model(spark, data_dir))


def check_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-check labels by exact global percent rank."""
    return customers.check_segments(load_model(spark, data_dir))


def frequency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit-interval labels by exact global percent rank."""
    return customers.frequency_segments(load_model(spark, data_dir))


def approx_check_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-check labels from an approximate rank (one sketch pass)."""
    return customers.check_segments(load_model(spark, data_dir), approximate=True)


def approx_frequency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit-interval labels from an approximate rank (one sketch pass)."""
    return customers.frequency_segments(load_model(spark, data_dir), approximate=True)


def churn_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn labels by fixed thresholds."""
    return customers.churn_segments(load_model(spark, data_dir))


def store_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and store: share of receipts, last visit, rank."""
    return customers.store_shares(load_model(spark, data_dir))


def primary_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the primary store."""
    return customers.primary_store(load_model(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table with segment number and primary store."""
    return customers.customer_profiles(load_model(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and value of each customer segment."""
    return customers.segment_summary(load_model(spark, data_dir))


def store_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per primary store and label combination."""
    return customers.store_customer_segments(load_model(spark, data_dir))


def group_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and group: purchases relative to receipts in the span."""
    return groups.group_affinity(load_model(spark, data_dir))


def group_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and group: days since last purchase over the interval."""
    return groups.group_churn(load_model(spark, data_dir))


def group_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and group: relative deviation of purchase gaps."""
    return groups.group_stability(load_model(spark, data_dir))


def group_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and group: the margin measure for reward budgets."""
    return groups.group_margin(load_model(spark, data_dir))


def group_discount_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and group: share of purchases on discount."""
    return groups.group_discount_share(load_model(spark, data_dir))


def group_average_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and group: paid-to-list ratio of discounted baskets."""
    return groups.group_average_discount(load_model(spark, data_dir))


def group_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups table."""
    return groups.group_profiles(load_model(spark, data_dir))


def margin_by_period(spark: SparkSession, data_dir: str, days: int = 100) -> DataFrame:
    """All-time margin of pairs bought in the last ``days`` days."""
    return groups.margin_by_period(load_model(spark, data_dir), days)


def margin_by_count(spark: SparkSession, data_dir: str, n: int = 4, days: int = 100) -> DataFrame:
    """All-time margin of pairs touched by the customer's last ``n`` receipts."""
    return groups.margin_by_count(load_model(spark, data_dir), n, days)


def margin_by_period_windowed(spark: SparkSession, data_dir: str, days: int = 100) -> DataFrame:
    """True margin earned in the last ``days`` days."""
    return groups.margin_by_period_windowed(load_model(spark, data_dir), days)


def margin_by_count_windowed(spark: SparkSession, data_dir: str, n: int = 4, days: int = 100) -> DataFrame:
    """True margin earned in the customer's last ``n`` recent receipts."""
    return groups.margin_by_count_windowed(load_model(spark, data_dir), n, days)


def group_profiles_by_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group measures counting purchases as receipts, scoped discounts."""
    return groups.group_profiles_by_receipt(load_model(spark, data_dir))


def reward_candidates(spark: SparkSession, data_dir: str, max_churn=3, max_discount_share=70,
                      margin_share=30, banned=()) -> DataFrame:
    """Pairs that may carry a reward, with budget and depth."""
    return offers.reward_candidates(load_model(spark, data_dir), max_churn, max_discount_share, margin_share, banned)


def select_reward(spark: SparkSession, data_dir: str, max_churn=3, max_discount_share=70,
                  margin_share=30) -> DataFrame:
    """Per customer: the reward group and its discount depth."""
    return offers.select_reward(load_model(spark, data_dir), max_churn, max_discount_share, margin_share)


def select_reward_percent_units(spark: SparkSession, data_dir: str, max_churn=3, max_discount_share=70,
                                margin_share=30) -> DataFrame:
    """Reward selection with both limits read as percents."""
    return offers.select_reward(load_model(spark, data_dir), max_churn, max_discount_share, margin_share,
                                units="percent")


def reward_group_coverage(spark: SparkSession, data_dir: str, max_churn=3, max_discount_share=70,
                          margin_share=30) -> DataFrame:
    """Per reward group: customers and depth spread of a campaign."""
    return offers.reward_group_coverage(load_model(spark, data_dir), max_churn, max_discount_share, margin_share)


def target_check_by_period(spark: SparkSession, data_dir: str, first="2021-02-05", last="2022-04-21",
                           factor=1.5) -> DataFrame:
    """Per customer: period average check x factor, legacy clamping."""
    return offers.target_check_by_period(load_model(spark, data_dir), first, last, factor)


def target_check_by_period_whole_days(spark: SparkSession, data_dir: str, first="2021-02-05",
                                      last="2022-04-21", factor=1.5) -> DataFrame:
    """Per customer: period average check x factor, both clamps, whole days."""
    return offers.target_check_by_period(load_model(spark, data_dir), first, last, factor, whole_days=True)


def target_check_by_count(spark: SparkSession, data_dir: str, n=100, factor=1.15) -> DataFrame:
    """Per customer: average check of the chain's last n receipts x factor."""
    return offers.target_check_by_count(load_model(spark, data_dir), n, factor)


def target_check_by_count_per_customer(spark: SparkSession, data_dir: str, n=100, factor=1.15) -> DataFrame:
    """Per customer: average check of their own last n receipts x factor."""
    return offers.target_check_by_count(load_model(spark, data_dir), n, factor, per_customer=True)


def average_check_offers_by_period(spark: SparkSession, data_dir: str, first="2021-02-05",
                                   last="2022-04-21", factor=1.5, max_churn=4, max_discount_share=61,
                                   margin_share=25) -> DataFrame:
    """Average-check offers with the target taken over a date period."""
    return offers.average_check_offers(load_model(spark, data_dir), 1, first, last, 100, factor,
                                       max_churn, max_discount_share, margin_share)


def average_check_offers_by_count(spark: SparkSession, data_dir: str, n=100, factor=1.15, max_churn=3,
                                  max_discount_share=70, margin_share=30) -> DataFrame:
    """Average-check offers with the target taken over the latest receipts."""
    return offers.average_check_offers(load_model(spark, data_dir), 2, None, None, n, factor,
                                       max_churn, max_discount_share, margin_share)


def visit_targets(spark: SparkSession, data_dir: str, start="2022-09-01", end="2022-09-30", added=3) -> DataFrame:
    """Per customer: the number of visits to ask for in a period."""
    return offers.visit_targets(load_model(spark, data_dir), start, end, added)


def visit_offers(spark: SparkSession, data_dir: str, start="2022-09-01", end="2022-09-30", added=3,
                 max_churn=1500, max_discount_share=99, margin_share=15) -> DataFrame:
    """Visit-frequency offers for every customer."""
    return offers.visit_offers(load_model(spark, data_dir), start, end, added, max_churn, max_discount_share,
                               margin_share)


def cross_sell_groups(spark: SparkSession, data_dir: str, n_groups=3, max_churn=1500, max_stability=1) -> DataFrame:
    """The global cross-sell group list paired with every customer."""
    return offers.cross_sell_groups(load_model(spark, data_dir), n_groups, max_churn, max_stability)


def cross_sell_groups_per_customer(spark: SparkSession, data_dir: str, n_groups=3, max_churn=1500,
                                   max_stability=1) -> DataFrame:
    """Each customer's own top cross-sell groups."""
    return offers.cross_sell_groups_per_customer(load_model(spark, data_dir), n_groups, max_churn, max_stability)


def best_margin_sku(spark: SparkSession, data_dir: str, n_groups=3, max_churn=1500, max_stability=1) -> DataFrame:
    """Per cross-sell pair: the top-margin SKU, chosen by the legacy rule."""
    return offers.best_margin_sku(load_model(spark, data_dir), n_groups, max_churn, max_stability)


def best_margin_sku_same_store(spark: SparkSession, data_dir: str, n_groups=3, max_churn=1500,
                               max_stability=1) -> DataFrame:
    """Per customer's own group: the top-margin SKU at the primary store."""
    return offers.best_margin_sku_same_store(load_model(spark, data_dir), n_groups, max_churn, max_stability)


def sku_share_filter(spark: SparkSession, data_dir: str, n_groups=3, max_churn=1500, max_stability=1,
                     max_sku_share=150) -> DataFrame:
    """Cross-sell SKUs the customer bought, filtered by their line share."""
    return offers.sku_share_filter(load_model(spark, data_dir), n_groups, max_churn, max_stability, max_sku_share)


def cross_sell_offers(spark: SparkSession, data_dir: str, n_groups=3, max_churn=1500, max_stability=1,
                      max_sku_share=150, margin_share=150) -> DataFrame:
    """Cross-sell offers under the legacy rules."""
    return offers.cross_sell_offers(load_model(spark, data_dir), n_groups, max_churn, max_stability,
                                    max_sku_share, margin_share)


def cross_sell_offers_intent(spark: SparkSession, data_dir: str, n_groups=3, max_churn=1500, max_stability=1,
                             max_sku_share=150, margin_share=150) -> DataFrame:
    """Cross-sell offers with per-customer groups and percent units."""
    return offers.cross_sell_offers_intent(load_model(spark, data_dir), n_groups, max_churn, max_stability,
                                           max_sku_share, margin_share)


def pattern_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values breaking the format rules."""
    return quality.pattern_violations(load_model(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key values held by more than one row."""
    return quality.key_violations(load_model(spark, data_dir))


def orphan_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key values without a parent row."""
    return quality.orphan_violations(load_model(spark, data_dir))


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts in required columns."""
    return quality.null_violations(load_model(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per table and rule."""
    return quality.validation_summary(load_model(spark, data_dir))


def load_model_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load report: per table, rows, violations and acceptance."""
    return quality.strict_load_report(load_model(spark, data_dir))


def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day: receipts, customers, revenue."""
    return reports.store_daily_revenue(load_model(spark, data_dir))


def group_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and month: list, paid, cost, margin, lines."""
    return reports.group_monthly_sales(load_model(spark, data_dir))


def store_group_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and group: paid, cost, margin, discount."""
    return reports.store_group_margin(load_model(spark, data_dir))


def basket_group_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups bought together in one receipt."""
    return reports.basket_group_pairs(load_model(spark, data_dir))


def discount_depth_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: lines per 5% discount band."""
    return reports.discount_depth_bands(load_model(spark, data_dir))


def customer_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month: receipts, spend, stores."""
    return reports.customer_monthly_activity(load_model(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by first-receipt month and active month."""
    return reports.cohort_retention(load_model(spark, data_dir))


def card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card owner: cards held and used, receipts."""
    return reports.card_usage(load_model(spark, data_dir))


def group_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: buyers, receipts, amount paid."""
    return reports.group_buyers(load_model(spark, data_dir))


def approx_group_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: estimated distinct buyers."""
    return reports.approx_group_buyers(load_model(spark, data_dir))


def approx_store_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day: estimated distinct customers."""
    return reports.approx_store_daily_customers(load_model(spark, data_dir))


def approx_check_quantiles_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: approximate median and 90th percentile receipt total."""
    return reports.approx_check_quantiles_by_store(load_model(spark, data_dir))


def unpriced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from purchase analytics, by store and reason."""
    return reports.unpriced_lines(load_model(spark, data_dir))


def price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-SKU pairs with several price rows."""
    return reports.price_conflicts(load_model(spark, data_dir))


def transaction_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose total differs from their lines."""
    return reports.transaction_total_mismatch(load_model(spark, data_dir))


def future_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts without a time or after the analysis time."""
    return reports.future_transactions(load_model(spark, data_dir))


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.read_feed(spark, data_dir)


def parse_feed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered transactions, typed, latest delivery per transaction id."""
    return feeds.parse_feed_transactions(_feed(spark, data_dir))


def parse_feed_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered receipt lines, typed, every accepted line kept."""
    return feeds.parse_feed_receipt_lines(_feed(spark, data_dir))


def parse_feed_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered people, typed, latest delivery per customer id."""
    return feeds.parse_feed_people(_feed(spark, data_dir))


def parse_feed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered cards, typed, latest delivery per card id."""
    return feeds.parse_feed_cards(_feed(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines that fail parsing, with the first reason; also stored
    as its own table under the shared folder."""
    q = feeds.feed_quarantine(_feed(spark, data_dir))
    path = f"{job_dir(spark, 'quarantine')}/feed_quarantine"
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _tables(spark: SparkSession, data_dir: str, job: str) -> TableSet:
    return TableSet(spark, lasting_dir(spark, job, data_dir))


def _current(spark: SparkSession, data_dir: str) -> TableSet:
    """The current tables, brought up to date."""
    inputs = fingerprint(spark, data_dir, TABLE_ORDER)
    return current.update_current(load_model(spark, data_dir), _feed(spark, data_dir), _tables(spark, data_dir, "current"), inputs)


def load_current_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the given tables and all deliveries into lasting current tables, which
    ``current.current_model`` reads in any session; report their row counts."""
    return _current(spark, data_dir).row_counts(TABLE_ORDER)


def merge_feed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the current tables up to date and return the receipts."""
    return _current(spark, data_dir).read("receipts", SCHEMAS["receipts"])


def merge_feed_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the current tables up to date and return the people; delivered cards
    are in the current cards table."""
    return _current(spark, data_dir).read("people", SCHEMAS["people"])


def customer_profiles_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the current tables up to date, then make and store the customer table."""
    found, tables = _current(spark, data_dir), _tables(spark, data_dir, "customers-after-feed")
    build(tables, f"{found.folder} {found.number}", {"customers": lambda: customers.customer_profiles(current.model_of(found))})
    return tables.read("customers")


def materialize_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the four derived tables; report their row counts.  A run that was
    stopped is carried on if the given tables are still the same."""
    inputs = fingerprint(spark, data_dir, TABLE_ORDER)
    return refresh.materialize_derived(load_model(spark, data_dir), _tables(spark, data_dir, "derived"), inputs)


def offers_run(spark: SparkSession, data_dir: str, method: int = 1) -> DataFrame:
    """Build derived tables, then produce and store all three offer kinds."""
    inputs = fingerprint(spark, data_dir, TABLE_ORDER)
    return refresh.offers_run(load_model(spark, data_dir), _tables(spark, data_dir, f"offers-{method}"), inputs, method=method)


def nightly_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole nightly job: apply new deliveries to the current tables, store
    the derived tables and make all offers from these."""
    found = _current(spark, data_dir)
    return refresh.offers_run(current.model_of(found), _tables(spark, data_dir, "nightly"), f"{found.folder} {found.number}")


def export_delimited_roundtrip(spark: SparkSession, data_dir: str, sep: str = "\t") -> DataFrame:
    """Export receipts and lines as delimited text and read them back."""
    return delimited.export_delimited_roundtrip(load_model(spark, data_dir), job_dir(spark, "export"), sep)


def export_model_roundtrip(spark: SparkSession, data_dir: str, sep: str = "\t") -> DataFrame:
    """Export all eight tables as delimited text, load back, count rows."""
    return delimited.export_model_roundtrip(load_model(spark, data_dir), job_dir(spark, "export"), sep)


def stream_store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily revenue kept current from the receipts table read as a stream."""
    m = load_model(spark, data_dir)
    out = job_dir(spark, "stream-store-revenue")
    src = streams.read_stream(spark, f"{data_dir}/receipts.parquet", SCHEMAS["receipts"])
    return streams.store_daily_revenue_stream(src, m.cards, out, f"{out}/_checkpoint")


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features kept current from the receipts table read as a stream."""
    m = load_model(spark, data_dir)
    out = job_dir(spark, "stream-customer-features")
    src = streams.read_stream(spark, f"{data_dir}/receipts.parquet", SCHEMAS["receipts"])
    return streams.customer_features_stream(src, m.cards, m.analysis_time, out, f"{out}/_checkpoint")


def stream_group_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly group sales kept current from receipt lines read as a stream."""
    m = load_model(spark, data_dir)
    out = job_dir(spark, "stream-group-sales")
    src = streams.read_stream(spark, f"{data_dir}/receipt_lines.parquet", SCHEMAS["receipt_lines"])
    return streams.group_monthly_sales_stream(
        src, m.receipts, m.cards, m.products, m.store_prices, out, f"{out}/_checkpoint"
    )


def stream_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts kept current from delivered lines read as a stream."""
    m = load_model(spark, data_dir)
    out = job_dir(spark, "stream-feed")
    src = streams.read_stream(spark, f"{data_dir}/feed_lines.parquet", FEED_LINES_SCHEMA)
    return streams.feed_load_stream(src, m.receipts, out, f"{out}/_checkpoint")


def segment_group_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer segment and group: buyers, share of the segment, amount paid."""
    return reports.segment_group_penetration(load_model(spark, data_dir))


def churn_watchlist(spark: SparkSession, data_dir: str, per_store: int = 10) -> DataFrame:
    """Per store: top spenders at high churn risk, for win-back calls."""
    return reports.churn_watchlist(load_model(spark, data_dir), per_store)


def offer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: which offer kinds carry a discount, to avoid stacking them."""
    return offers.offer_overlap(load_model(spark, data_dir))


def load_model_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rows of all tables that meet the rules, put the others aside and
    count them by outcome."""
    inputs = fingerprint(spark, data_dir, TABLE_ORDER)
    return loading.load_with_quarantine(load_model(spark, data_dir), _tables(spark, data_dir, "checked"), inputs)


def _price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PRICE_CHANGES_SCHEMA).parquet(f"{data_dir}/store_price_changes.parquet")


def store_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the price lists as dated rows in a table of their own and return it."""
    tables = _tables(spark, data_dir, "prices")
    inputs = fingerprint(spark, data_dir, ["store_price_changes"])
    build(tables, inputs, {"store_price_history": lambda: prices.store_price_history(_price_changes(spark, data_dir))})
    return tables.read("store_price_history")


def margin_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and month: margin at the cost of the day and at today's cost."""
    return prices.margin_restatement(load_model(spark, data_dir), _price_changes(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """How customers moved between segments in each of the last months."""
    return customers.segment_migration(load_model(spark, data_dir), months)


def visit_offer_backtest(spark: SparkSession, data_dir: str, start="2022-09-01", end="2022-09-30", added=3,
                         max_churn=1500, max_discount_share=99, margin_share=15) -> DataFrame:
    """A past visit campaign replayed: its offers and who reached the target."""
    return offers.visit_offer_backtest(load_model(spark, data_dir), start, end, added, max_churn, max_discount_share, margin_share)


def group_reward_budget_spend(spark: SparkSession, data_dir: str, campaigns=tuple(offers.CAMPAIGNS)) -> DataFrame:
    """Per campaign and group: the reward budgets granted against the margin earned."""
    return offers.group_reward_budget_spend(load_model(spark, data_dir), campaigns)


def price_change_effect(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Per change of a shelf price: quantity sold per day before and after."""
    return prices.price_change_effect(load_model(spark, data_dir), _price_changes(spark, data_dir), days)


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which SKUs sell together, as if-then rules."""
    return baskets.basket_rules(load_model(spark, data_dir).receipt_lines)


def new_group_offers(spark: SparkSession, data_dir: str, n_groups: int = 3) -> DataFrame:
    """Per customer: groups they never bought but similar buyers do."""
    return campaigns.new_group_offers(load_model(spark, data_dir), n_groups)


def campaign_list(spark: SparkSession, data_dir: str, control_share: float = 0.1, seed: int = 1) -> DataFrame:
    """One final offer per customer, with a random control group."""
    return campaigns.campaign_list(load_model(spark, data_dir), control_share=control_share, seed=seed)


def _persons(spark: SparkSession, data_dir: str) -> TableSet:
    """The persons behind all customer ids and the cards they own, brought up to date."""
    m, tables = load_model(spark, data_dir), _tables(spark, data_dir, "persons")
    makers = {
        "persons": lambda: persons.persons(m.people, m.cards),
        "cards": lambda: persons.cards_by_person(m.cards, tables.read("persons")),
    }
    build(tables, fingerprint(spark, data_dir, ["people", "cards"]), makers)
    return tables


def unify_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer id: the person behind it.  Also stores the cards with the person
    as their owner (see ``cards_by_person``)."""
    return _persons(spark, data_dir).read("persons")


def cards_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards owned by persons, to use in place of the cards table."""
    return _persons(spark, data_dir).read("cards", SCHEMAS["cards"])
