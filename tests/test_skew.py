"""A customer holding most receipts, with many receipts per day, repeated
times and missing times: the day-split ordered work must match the plain
whole-history statements."""

import datetime as dt
import random
import tempfile

import pytest

from builders import D, model
from row_helpers import assert_same_rows, duck_for
from tillsight.operators import customers, facts, groups
from tillsight.sources.tables import TABLE_ORDER

CASES = [
    (facts.purchase_periods, facts.PURCHASE_PERIODS_SQL),
    (groups.group_affinity, groups.GROUP_AFFINITY_SQL),
    (groups.group_stability, groups.GROUP_STABILITY_SQL),
    (groups.group_profiles, groups.GROUP_PROFILES_SQL),
    (groups.group_profiles_by_receipt, groups.GROUP_PROFILES_BY_RECEIPT_SQL),
    (customers.customer_profiles, customers.CUSTOMER_PROFILES_SQL),
    (customers.primary_store, customers.PRIMARY_STORE_SQL),
]


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up receipts: customer 1 (cards 10, 11) holds about 80% of them.
    rnd = random.Random(11)
    base = dt.datetime(2023, 1, 1, 8, 0, 0)
    receipts, lines, tid = [], [], 0
    for i in range(300):
        tid += 1
        card = rnd.choice([10, 11, 10, 11, 10, 11, 10, 11, 20, 30])
        day = rnd.randrange(0, 6)
        minute = rnd.choice([0, 0, 15, 30, 45, 90, 600])
        when = None if i % 97 == 5 else base + dt.timedelta(days=day, minutes=minute)
        receipts.append((tid, card, D(rnd.randrange(1, 500)), when, rnd.choice([1, 1, 2])))
        for _ in range(rnd.randrange(1, 4)):
            sku = rnd.randrange(1, 7)
            amount = D(rnd.choice([1, 2, "0.5"]))
            summ = D(rnd.choice([10, 20, 30]))
            disc = D(rnd.choice([0, 0, "1.5", 3]))
            lines.append((tid, sku, amount, summ, summ - disc, disc))
    m = model(
        spark,
        people=[(1, "А", "Б", None, None), (2, "В", "Г", None, None), (3, "Д", "Е", None, None)],
        cards=[(10, 1), (11, 1), (20, 2), (30, 3)],
        product_groups=[(1, "Один"), (2, "Два"), (3, "Три")],
        products=[(s, f"SKU {s}", (s - 1) // 2 + 1) for s in range(1, 7)],
        store_prices=[(st, s, D(5), D(12)) for st in (1, 2) for s in range(1, 7)],
        receipts=receipts,
        receipt_lines=lines,
        as_of=[(dt.datetime(2023, 1, 10, 0, 0, 0),)],
    )
    folder = tempfile.mkdtemp(prefix="tillsight-skew-")
    for name in TABLE_ORDER:
        m.table(name).write.parquet(f"{folder}/{name}.parquet")
    return m, duck_for(folder)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_whole_history_statement(skewed, fn, sql):
    m, duck = skewed
    assert_same_rows(fn(m), duck, sql, rel=1e-9)
