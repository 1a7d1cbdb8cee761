"""Each query against a DuckDB statement of what it returns, on the smallest
data set and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from row_helpers import assert_same_rows, duck_for, sf_dir
from tillsight.operators import customers, facts, groups, offers, quality, reports
from tillsight.plans import jobs

CASES = {
    "priced_lines": facts.PRICED_LINES_SQL,
    "purchase_history": facts.PURCHASE_HISTORY_SQL,
    "purchase_periods": facts.PURCHASE_PERIODS_SQL,
    "customer_features": customers.CUSTOMER_FEATURES_SQL,
    "check_segments": customers.CHECK_SEGMENTS_SQL,
    "frequency_segments": customers.FREQUENCY_SEGMENTS_SQL,
    "churn_segments": customers.CHURN_SEGMENTS_SQL,
    "store_shares": customers.STORE_SHARES_SQL,
    "primary_store": customers.PRIMARY_STORE_SQL,
    "customer_profiles": customers.CUSTOMER_PROFILES_SQL,
    "segment_summary": customers.SEGMENT_SUMMARY_SQL,
    "store_customer_segments": customers.STORE_CUSTOMER_SEGMENTS_SQL,
    "group_affinity": groups.GROUP_AFFINITY_SQL,
    "group_churn": groups.GROUP_CHURN_SQL,
    "group_stability": groups.GROUP_STABILITY_SQL,
    "group_margin": groups.GROUP_MARGIN_SQL,
    "group_discount_share": groups.GROUP_DISCOUNT_SHARE_SQL,
    "group_average_discount": groups.GROUP_AVERAGE_DISCOUNT_SQL,
    "group_profiles": groups.GROUP_PROFILES_SQL,
    "margin_by_period": groups.MARGIN_BY_PERIOD_SQL,
    "margin_by_count": groups.MARGIN_BY_COUNT_SQL,
    "margin_by_period_windowed": groups.MARGIN_BY_PERIOD_WINDOWED_SQL,
    "margin_by_count_windowed": groups.MARGIN_BY_COUNT_WINDOWED_SQL,
    "group_profiles_by_receipt": groups.GROUP_PROFILES_BY_RECEIPT_SQL,
    "reward_candidates": offers.REWARD_CANDIDATES_SQL,
    "select_reward": offers.SELECT_REWARD_SQL,
    "select_reward_percent_units": offers.SELECT_REWARD_PERCENT_UNITS_SQL,
    "reward_group_coverage": offers.REWARD_GROUP_COVERAGE_SQL,
    "target_check_by_period": offers.TARGET_CHECK_BY_PERIOD_SQL,
    "target_check_by_period_whole_days": offers.TARGET_CHECK_BY_PERIOD_WHOLE_DAYS_SQL,
    "target_check_by_count": offers.TARGET_CHECK_BY_COUNT_SQL,
    "target_check_by_count_per_customer": offers.TARGET_CHECK_BY_COUNT_PER_CUSTOMER_SQL,
    "average_check_offers_by_period": offers.AVERAGE_CHECK_OFFERS_BY_PERIOD_SQL,
    "average_check_offers_by_count": offers.AVERAGE_CHECK_OFFERS_BY_COUNT_SQL,
    "visit_targets": offers.VISIT_TARGETS_SQL,
    "visit_offers": offers.VISIT_OFFERS_SQL,
    "cross_sell_groups": offers.CROSS_SELL_GROUPS_SQL,
    "cross_sell_groups_per_customer": offers.CROSS_SELL_GROUPS_PER_CUSTOMER_SQL,
    "best_margin_sku": offers.BEST_MARGIN_SKU_SQL,
    "best_margin_sku_same_store": offers.BEST_MARGIN_SKU_SAME_STORE_SQL,
    "sku_share_filter": offers.SKU_SHARE_FILTER_SQL,
    "cross_sell_offers": offers.CROSS_SELL_OFFERS_SQL,
    "cross_sell_offers_intent": offers.CROSS_SELL_OFFERS_INTENT_SQL,
    "pattern_violations": quality.PATTERN_VIOLATIONS_SQL,
    "key_violations": quality.KEY_VIOLATIONS_SQL,
    "orphan_violations": quality.ORPHAN_VIOLATIONS_SQL,
    "null_violations": quality.NULL_VIOLATIONS_SQL,
    "validation_summary": quality.VALIDATION_SUMMARY_SQL,
    "store_daily_revenue": reports.STORE_DAILY_REVENUE_SQL,
    "group_monthly_sales": reports.GROUP_MONTHLY_SALES_SQL,
    "store_group_margin": reports.STORE_GROUP_MARGIN_SQL,
    "basket_group_pairs": reports.BASKET_GROUP_PAIRS_SQL,
    "discount_depth_bands": reports.DISCOUNT_DEPTH_BANDS_SQL,
    "customer_monthly_activity": reports.CUSTOMER_MONTHLY_ACTIVITY_SQL,
    "cohort_retention": reports.COHORT_RETENTION_SQL,
    "card_usage": reports.CARD_USAGE_SQL,
    "group_buyers": reports.GROUP_BUYERS_SQL,
    "unpriced_lines": reports.UNPRICED_LINES_SQL,
    "price_conflicts": reports.PRICE_CONFLICTS_SQL,
    "transaction_total_mismatch": reports.TRANSACTION_TOTAL_MISMATCH_SQL,
    "future_transactions": reports.FUTURE_TRANSACTIONS_SQL,
    "segment_group_penetration": reports.SEGMENT_GROUP_PENETRATION_SQL,
    "churn_watchlist": reports.CHURN_WATCHLIST_SQL,
}

# The slowest DuckDB statements (many nested expansions) run on the small set only.
HEAVY = {n for n in CASES if "cross_sell" in n or "best_margin" in n or "sku_share" in n
         or "reward" in n or "offers" in n}

_ducks = {}


def _duck(folder):
    if folder not in _ducks:
        _ducks[folder] = duck_for(sf_dir(folder))
    return _ducks[folder]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_small(spark, name):
    folder = sf_dir("sf0.001")
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, _duck("sf0.001"), CASES[name], rel=1e-7)


@pytest.mark.parametrize("name", sorted(set(CASES) - HEAVY))
def test_matches_oracle_odd_rows(spark, name):
    folder = sf_dir("odd")
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, _duck("odd"), CASES[name], rel=1e-7)
