"""The history rows that all measures of a customer's groups share."""

import math
import re

import pytest
from builders import D, T, model
from row_helpers import sf_dir
from tillsight.operators import facts, groups, offers, reports
from tillsight.sources.tables import load_model


def plan(df):
    return df._jdf.queryExecution().toString()


def test_group_measures_read_the_receipt_lines_once(spark):
    m = load_model(spark, sf_dir("sf0.001"))
    assert "receipt_lines" in plan(facts.receipt_groups(m))
    for made in (groups.group_profiles(m), groups.group_profiles_by_receipt(m)):
        assert "receipt_lines" not in plan(made)


def test_a_task_sums_up_a_bounded_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(facts, "TASK_LINES", 50)
    m = load_model(spark, sf_dir("sf0.001"))
    tasks = math.ceil(m.receipt_lines.count() / 50)
    assert tasks > spark.sparkContext.defaultParallelism
    assert facts.receipt_groups(m).rdd.getNumPartitions() == tasks
    assert groups.pair_measures(m).rdd.getNumPartitions() == tasks


def test_offers_read_stored_group_measures(spark):
    m = load_model(spark, sf_dir("sf0.001"))
    offers.cross_sell_offers(m)
    assert "group_profiles_full" not in m._unstored


def shop(spark):
    """Two stores, three groups and a customer with two cards; one price is listed twice."""
    prices = [(store, sku, D(sku), D(2 * sku)) for store in (1, 2) for sku in range(1, 7)]
    receipts = [(i, 10 + i % 4, D(5), T(f"2022-01-{1 + i % 28:02d}T10:00:00"), 1 + i % 2) for i in range(1, 41)]
    lines = [(i, 1 + (i * k) % 6, D(k), D(10 * k), D(9 * k), D(k if i % 3 else 0)) for i in range(1, 41) for k in (1, 2, 3)]
    return model(
        spark,
        cards=[(10, 1), (11, 1), (12, 2), (13, 3)],
        product_groups=[(1, "Tea"), (2, "Milk"), (3, "Bread")],
        products=[(sku, f"sku {sku}", 1 + sku % 3) for sku in range(1, 7)],
        store_prices=[*prices, prices[0]],
        receipts=receipts,
        receipt_lines=lines,
        as_of=[(T("2022-02-01T00:00:00"),)],
    )


def test_cross_sell_shuffles_only_prices_and_lines_of_its_groups(spark):
    m = shop(spark)
    made = offers.cross_sell_offers(m, n_groups=1, max_stability=100)
    assert made.count() > 0
    optimized = made._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Join LeftSemi") >= 2


def rows(df):
    return sorted(map(str, df.collect()))


def dealt_by(df, *keys):
    """The numbers of tasks among which rows are dealt out by ``keys``."""
    return set(map(int, re.findall(rf"hashpartitioning\({', '.join(key + '#[0-9]+L' for key in keys)}, (\d+)\)", plan(df))))


@pytest.mark.parametrize("measure", [facts.receipt_groups, groups.group_margin, groups.margin_by_period, groups.group_discount_share])
def test_a_large_catalog_is_joined_in_bounded_tasks_and_gives_the_same_rows(spark, monkeypatch, measure):
    m = shop(spark)
    small = rows(measure(m))
    assert small
    monkeypatch.setattr(facts, "SMALL_CATALOG", 0)
    monkeypatch.setattr(facts, "TASK_LINES", 5)
    large = measure(m.with_tables())
    assert rows(large) == small
    assert dealt_by(large, "transaction_store_id", "sku_id") == {24}


def test_group_pairs_are_counted_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(facts, "TASK_LINES", 5)
    m = shop(spark)
    made = reports.basket_group_pairs(m)
    assert dealt_by(made, "group_a", "group_b", "customer_id") == {24}
    groups_of, buyer = {}, {}
    for row in facts.purchase_history(m).collect():
        groups_of.setdefault(row.transaction_id, set()).add(row.group_id)
        buyer[row.transaction_id] = row.customer_id
    expected = set()
    for a, b in ((1, 2), (1, 3), (2, 3)):
        both = [t for t, found in groups_of.items() if {a, b} <= found]
        if both:
            expected.add((a, b, len(both), len({buyer[t] for t in both})))
    assert {tuple(row) for row in made.collect()} == expected


@pytest.mark.parametrize("report", [reports.group_buyers, reports.segment_group_penetration])
def test_buyers_are_counted_in_bounded_tasks(spark, monkeypatch, report):
    monkeypatch.setattr(facts, "TASK_LINES", 5)
    assert 24 in dealt_by(report(shop(spark)), "customer_id", "group_id")
