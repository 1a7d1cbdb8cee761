"""Dated prices, past snapshots, campaign costs and the quarantining load."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import D, T, model
from row_helpers import assert_same_rows, duck_for, sf_dir
from test_refresh import new_tables
from tillsight.operators import customers, offers, prices, quality
from tillsight.plans import jobs, loading
from tillsight.sources.tables import SCHEMAS, TABLE_ORDER, load_model


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.store_price_history, prices.STORE_PRICE_HISTORY_SQL), (jobs.margin_restatement, prices.MARGIN_RESTATEMENT_SQL)])
def test_prices_match_their_statements(spark, folder, job, sql):
    assert_same_rows(job(spark, sf_dir(folder)), duck_for(sf_dir(folder)), sql)


def test_one_price_is_valid_on_each_day(spark):
    rows = [(1, 1, 5, dt.date(2020, 1, 1), D(1), D(2)), (2, 1, 5, dt.date(2020, 1, 9), D(3), D(4)), (4, 1, 5, dt.date(2020, 1, 9), None, D(5)),
            (3, 1, 5, dt.date(2020, 1, 9), D(9), D(9)), (5, 1, 5, None, D(7), D(7)), (6, 1, 5, dt.date(2019, 5, 1), D(1), D(2))]
    columns = "price_change_id long, transaction_store_id long, sku_id long, valid_from date, sku_purchase_price decimal(20,13), sku_retail_price decimal(20,13)"
    got = prices.store_price_history(spark.createDataFrame(rows, columns)).orderBy("valid_from").collect()
    assert [(r.valid_from.isoformat(), r.valid_to and r.valid_to.isoformat(), r.sku_purchase_price) for r in got] == [
        ("2019-05-01", "2019-12-31", D(1)), ("2020-01-01", "2020-01-08", D(1)), ("2020-01-09", None, None)]


def test_snapshots_equal_profiles_made_each_month(spark):
    m = load_model(spark, sf_dir("odd"))
    starts = [dt.datetime(2023, month, 1) for month in (2, 3, 4)]
    segments = []
    for t in starts:
        then = m.with_tables(receipts=m.receipts.filter(F.col("transaction_datetime") < customers.ntz_literal(t)), as_of=spark.createDataFrame([(t,)], SCHEMAS["as_of"]))
        segments.append({r.customer_id: r.customer_segment for r in customers.customer_profiles(then).collect()})
    want = Counter()
    for t, before, now in zip(starts[1:], segments, segments[1:]):
        want.update((t.date(), before.get(c, 0), s) for c, s in now.items())
    got = {tuple(r)[:3]: r.customer_count for r in customers.segment_migration(m, months=2).collect()}
    assert got == want and len(got) > 50


def test_a_replayed_campaign_knows_nothing_of_the_future(spark):
    m = load_model(spark, sf_dir("sf0.001"))
    start = dt.datetime(2022, 9, 1)
    known = F.col("transaction_datetime") < customers.ntz_literal(start)
    then = m.with_tables(receipts=m.receipts.filter(known), as_of=spark.createDataFrame([(start,)], SCHEMAS["as_of"]))
    made = {r.customer_id: (r.required_transactions_count, r.group_name, r.offer_discount_depth) for r in offers.visit_offers(then).collect()}
    visits = Counter()
    owner = {r.customer_card_id: r.customer_id for r in m.cards.collect()}
    for r in m.receipts.collect():
        if r.transaction_datetime and start <= r.transaction_datetime < dt.datetime(2022, 10, 1):
            visits[owner.get(r.customer_card_id)] += 1
    got = offers.visit_offer_backtest(m).collect()
    assert {r.customer_id: (r.required_transactions_count, r.group_name, r.offer_discount_depth) for r in got} == made
    for r in got:
        assert r.actual_transactions_count == visits[r.customer_id]
        assert r.target_met == (None if r.required_transactions_count is None else visits[r.customer_id] >= r.required_transactions_count)


def test_campaigns_cost_what_their_rewards_do(spark):
    m = load_model(spark, sf_dir("sf0.001"))
    got = {(r.campaign, r.group_id): r for r in offers.group_reward_budget_spend(m).collect()}
    seen = 0
    for name, *limits in offers.CAMPAIGNS:
        budget = {(r.customer_id, r.group_id): r.budget for r in offers.reward_candidates(m, *limits).collect()}
        granted = [(r.customer_id, r.group_id) for r in offers.select_reward(m, *limits).collect() if r.group_id is not None]
        for group in {g for _, g in granted}:
            own, row = [p for p in granted if p[1] == group], got[name, group]
            assert row.customer_count == len(own)
            assert row.budget_granted == pytest.approx(sum(budget[p] for p in own))
            assert row.budget_share == pytest.approx(row.budget_granted / float(row.margin_earned))
            seen += 1
    assert seen == len(got) > 3


def test_accepted_rows_break_no_rule(spark):
    m, tables = load_model(spark, sf_dir("odd")), new_tables(spark)
    counts = loading.load_with_quarantine(m, tables, "a").collect()
    for name in TABLE_ORDER:
        assert sum(r.row_count for r in counts if r.table_name == name) == m.table(name).count(), name
    clean = m.with_tables(**{name: tables.read(name, SCHEMAS[name]) for name in TABLE_ORDER})
    assert quality.validation_summary(clean).collect() == []
    assert clean.receipts.count() > 0


def test_rejections_reach_the_children(spark):
    # Made-up people and cards, some of them deliberately broken.
    people = [(1, "Anna", "A", None, None), (2, "anna", "B", None, None), (3, "Eva", "C", None, None), (3, "Eva", "D", None, None),
              (4, "Ida", "E", None, None), (4, "Ida", "E", None, None), (None, "Ida", "F", None, None)]
    cards = [(10, 1), (11, 2), (12, 3), (13, 4), (14, None), (15, 99)]
    receipts = [(i, card, D(1), T("2023-01-01 00:00:00"), 1) for i, card in enumerate([10, 11, 12, 13, 14, 15, 77])] + [(0, 10, D(1), T("2023-01-01 00:00:00"), 1)] * 3
    m = model(spark, people=people, cards=cards, receipts=receipts)
    got = {(r.table_name, r.outcome): r.row_count for r in loading.load_with_quarantine(m, new_tables(spark), "a").collect()}
    assert got == {
        ("people", "accepted"): 2, ("people", "pattern"): 1, ("people", "key"): 2, ("people", "repeat"): 1, ("people", "null"): 1,
        ("cards", "accepted"): 2, ("cards", "orphan"): 3, ("cards", "null"): 1,
        ("receipts", "accepted"): 2, ("receipts", "orphan"): 5, ("receipts", "repeat"): 3,
    }
