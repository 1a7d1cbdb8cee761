"""Basket rules, effects of price changes, new groups and the campaign list."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from row_helpers import assert_same_rows, duck_for, sf_dir
from tillsight.operators import baskets, campaigns, offers, prices
from tillsight.plans import jobs
from tillsight.sources.tables import SCHEMAS, load_model


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.price_change_effect, prices.PRICE_CHANGE_EFFECT_SQL), (jobs.new_group_offers, campaigns.NEW_GROUP_OFFERS_SQL)])
def test_match_their_statements(spark, folder, job, sql):
    assert_same_rows(job(spark, sf_dir(folder)), duck_for(sf_dir(folder)), sql)


def test_new_groups_are_scored_tile_by_tile(spark, monkeypatch):
    monkeypatch.setattr(campaigns, "CELLS", 200)
    monkeypatch.setattr(campaigns, "LISTED", 300)
    assert_same_rows(jobs.new_group_offers(spark, sf_dir("sf0.001")), duck_for(sf_dir("sf0.001")), campaigns.NEW_GROUP_OFFERS_SQL)


def brute_force_rules(lines, needed, min_lift):
    held = defaultdict(set)
    for receipt, sku in lines:
        if receipt is not None and sku is not None:
            held[receipt].add(sku)
    counts = Counter(s for items in held.values() for k in range(1, len(items) + 1) for s in combinations(sorted(items), k))
    rules = {}
    for items, both in counts.items():
        for one in items if len(items) > 1 and both >= needed else ():
            rest = tuple(i for i in items if i != one)
            if both * len(held) >= min_lift * counts[rest] * counts[one,]:
                rules[rest, one] = (both, both / counts[rest], both * len(held) / (counts[rest] * counts[one,]))
    return rules


def found_rules(df):
    return {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in df.collect()}


def test_rules_of_any_size_match_brute_force(spark):
    baskets_of = [[1, 2, 3, 4]] * 4 + [[1, 2, 3]] * 2 + [[1, 5]] * 3 + [[5]] * 6 + [[6, 6, None], [None], [7, 8]]
    rows = [(n, sku, None, None, None, None) for n, skus in enumerate(baskets_of) for sku in skus] + [(None, 1, None, None, None, None)]
    lines = spark.createDataFrame(rows, SCHEMAS["receipt_lines"])
    got, want = found_rules(baskets.basket_rules(lines, 0.0001, 2, 1.5)), brute_force_rules([r[:2] for r in rows], 2, 1.5)
    assert max(len(rest) for rest, _ in got) == 3
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    assert found_rules(baskets.basket_rules(lines.union(lines), 0.0001, 2, 1.5)) == got
    assert baskets.basket_rules(lines.limit(0)).collect() == []


def test_baskets_that_hold_the_same_frequent_skus_are_followed_as_one_row(spark, monkeypatch):
    followed, extend = [], baskets._one_item_more
    monkeypatch.setattr(baskets, "_one_item_more", lambda rows: followed.append(extend(rows).count()) or extend(rows))
    held = [(n, [1, 2, 3, 100 + n]) for n in range(200)] + [(n, [1]) for n in range(200, 300)]
    found = baskets.frequent_sets(spark.createDataFrame(held, "transaction_id bigint, items array<bigint>"), 5)
    sets = {tuple(items): count for items, count in found.collect()}
    assert sets == {s: 300 if s == (1,) else 200 for k in (1, 2, 3) for s in combinations((1, 2, 3), k)}
    assert followed == [2, 1, 0]


def test_a_task_makes_baskets_of_a_bounded_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(baskets, "TASK_LINES", 100)
    rows = [(n // 3, n % 7, None, None, None, None) for n in range(3000)]
    made = baskets.receipt_baskets(spark.createDataFrame(rows, SCHEMAS["receipt_lines"]))
    assert made.rdd.getNumPartitions() == 30 and made.count() == 1000


def test_rules_of_stored_receipts_match_brute_force(spark):
    lines = load_model(spark, sf_dir("sf0.001")).receipt_lines
    got = found_rules(baskets.basket_rules(lines, min_baskets=3))
    want = brute_force_rules([tuple(r) for r in lines.select("transaction_id", "sku_id").collect()], 3, 1.5)
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_campaign_gives_each_customer_their_first_offer(spark):
    m = load_model(spark, sf_dir("sf0.001"))
    got = {r.customer_id: r for r in campaigns.campaign_list(m, control_share=0.3).collect()}
    want = {r.customer_id: ("visits", r.offer_discount_depth) for r in offers.visit_offers(m).collect() if None not in (r.offer_discount_depth, r.required_transactions_count)}
    checks = offers.average_check_offers(m, 1, "2021-02-05", "2022-04-21", 100, 1.5, 4, 61, 25).collect()
    want |= {r.customer_id: ("average_check", r.offer_discount_depth) for r in checks if r.offer_discount_depth is not None}
    crossed = sorted(offers.cross_sell_offers(m).collect(), key=lambda r: -r.sku_id)
    want |= {r.customer_id: ("cross_sell", r.offer_discount_depth) for r in crossed}
    assert {c: (r.offer_type, r.offer_discount_depth) for c, r in got.items()} == want and want
    other = {r.customer_id: r for r in campaigns.campaign_list(m, control_share=0.3, seed=2).collect()}
    assert {c: r[:-1] for c, r in other.items()} == {c: r[:-1] for c, r in got.items()}
    assert other != got


def test_exact_shares_are_drawn_from_each_group(spark):
    rows = spark.createDataFrame([(i, None if i % 5 == 0 else 1 if i % 5 < 4 else 2) for i in range(5015)] + [(-1, 3)], "id long, kind int")
    drawn = campaigns.draw_share(rows, "kind", "id", 0.1, 7, "chosen").collect()
    size, chosen = Counter(r.kind for r in drawn), Counter(r.kind for r in drawn if r.chosen)
    assert sum(size.values()) == 5016
    assert chosen == {kind: (n + 5) // 10 for kind, n in size.items() if n > 4}
    assert 150 < sum(r.chosen for r in drawn if r.id < 2500) < 350
