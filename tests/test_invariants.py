"""Invariants over the copy with nulls, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from row_helpers import sf_dir
from tillsight.operators import customers, facts, groups, offers
from tillsight.sources.tables import load_model


@pytest.fixture(scope="module")
def m(spark):
    return load_model(spark, sf_dir("odd"))


def test_one_profile_per_customer_and_segment_range(m):
    p = customers.customer_profiles(m)
    assert p.count() == p.select("customer_id").distinct().count()
    bad = p.filter(F.col("customer_segment").isNotNull() & ~F.col("customer_segment").between(1, 27)).count()
    assert bad == 0
    assert p.filter(F.col("customer_churn_segment").isNull() & F.col("customer_segment").isNotNull()).count() == 0


def test_history_totals_equal_priced_line_totals(m):
    pl = facts.priced_lines(m).agg(F.sum("sku_summ"), F.sum("sku_summ_paid")).collect()[0]
    ph = facts.purchase_history(m).agg(F.sum("group_summ"), F.sum("group_summ_paid")).collect()[0]
    assert pl[0] == ph[0] and pl[1] == ph[1]


def test_depths_are_whole_steps(m):
    rc = offers.reward_candidates(m, 1500, 99, 15)
    assert rc.filter((F.col("offer_discount_depth") % 5) != 0).count() == 0
    cs = offers.cross_sell_offers(m)
    assert cs.filter(F.abs(F.col("offer_discount_depth") * 20 - F.round(F.col("offer_discount_depth") * 20)) > 1e-9).count() == 0


def test_group_profiles_cover_known_groups_only(m):
    g = groups.group_profiles(m)
    known = m.product_groups.select("group_id")
    assert g.join(known, "group_id", "left_anti").count() == 0
    assert g.count() == g.select("customer_id", "group_id").distinct().count()
    assert g.filter(F.col("group_stability_rate") < 0).count() == 0


def test_every_customer_gets_one_reward_row(m):
    r = offers.select_reward(m)
    assert r.count() == customers.customer_features(m).count() == r.select("customer_id").distinct().count()
