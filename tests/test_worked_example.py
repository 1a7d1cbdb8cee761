"""One customer, one store and two groups, computed by hand."""

import pytest

from builders import D, T, model
from tillsight.operators import customers, groups, offers


@pytest.fixture(scope="module")
def m(spark):
    # SKU 1 in group 1 (cost 6, price 10); SKU 2 in group 2 (cost 15, price 20).
    return model(
        spark,
        people=[(1, "Анна", "Иванова", "anna@example.test", "+79990000000")],
        cards=[(10, 1)],
        product_groups=[(1, "Молоко"), (2, "Хлеб")],
        products=[(1, "Milk", 1), (2, "Bread", 2)],
        store_prices=[(5, 1, D(6), D(10)), (5, 2, D(15), D(20))],
        receipts=[
            (1, 10, D(29), T("2022-01-01 00:00:00"), 5),
            (2, 10, D(20), T("2022-01-11 00:00:00"), 5),
            (3, 10, D(20), T("2022-01-21 00:00:00"), 5),
        ],
        receipt_lines=[
            (1, 1, D(1), D(10), D(9), D(1)),
            (1, 2, D(1), D(20), D(20), D(0)),
            (2, 2, D(1), D(20), D(20), D(0)),
            (3, 1, D(2), D(20), D(20), D(0)),
        ],
        as_of=[(T("2022-01-31 00:00:00"),)],
    )


def test_customer_profile(m):
    p = customers.customer_profiles(m).collect()[0].asDict()
    assert p["customer_average_check"] == pytest.approx(23)
    assert p["customer_frequency"] == pytest.approx(20 / 3)
    assert p["customer_inactive_period"] == pytest.approx(10)
    assert p["customer_churn_rate"] == pytest.approx(1.5)
    assert (p["customer_average_check_segment"], p["customer_frequency_segment"], p["customer_churn_segment"]) == (
        "Low", "Rarely", "Low")
    assert p["customer_segment"] == 1
    assert p["customer_primary_store"] == 5


def test_group_measures(m):
    g = {r["group_id"]: r.asDict() for r in groups.group_profiles(m).collect()}
    one, two = g[1], g[2]
    assert one["group_affinity_index"] == pytest.approx(2 / 3)
    assert one["group_churn_rate"] == pytest.approx(10 / 10.5)
    assert one["group_stability_rate"] == pytest.approx(9.5 / 10.5)
    assert one["group_margin"] == pytest.approx(11)
    assert one["group_discount_share"] == pytest.approx(1.0)
    assert one["group_min_discount"] == pytest.approx(0.1)
    assert one["group_average_discount"] == pytest.approx(29 / 30)
    assert two["group_affinity_index"] == pytest.approx(1)
    assert two["group_churn_rate"] == pytest.approx(20 / 5.5)
    assert two["group_stability_rate"] == pytest.approx(4.5 / 5.5)
    assert two["group_margin"] == pytest.approx(5)
    assert two["group_discount_share"] == 0
    assert two["group_min_discount"] == 0
    assert two["group_average_discount"] is None


def test_intent_options(m):
    g = {r["group_id"]: r.asDict() for r in groups.group_profiles_by_receipt(m).collect()}
    assert g[1]["group_discount_share"] == pytest.approx(0.5)
    assert g[1]["group_average_discount"] == pytest.approx(0.9)
    assert g[2]["group_margin"] == pytest.approx(10)


def test_rewards(m):
    none = offers.select_reward(m, 3, 70, 30).collect()[0]
    assert none["group_id"] is None and none["offer_discount_depth"] is None
    got = offers.select_reward(m, 4, 70, 30).collect()[0]
    assert (got["group_id"], got["offer_discount_depth"]) == (2, 0.0)
    budgets = {r["group_id"]: r["budget"] for r in offers.reward_candidates(m, 4, 70, 30).collect()}
    assert budgets[2] == pytest.approx(0.75)
    assert budgets[1] == pytest.approx(1.65)


def test_visit_target(m):
    row = offers.visit_targets(m, "2022-02-01", "2022-02-21", 1).collect()[0]
    assert row["required_transactions_count"] == 4


def test_unknown_method_is_an_error(m):
    with pytest.raises(ValueError):
        offers.average_check_offers(m, method=3)
