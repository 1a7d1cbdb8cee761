"""One violation per rule, and values that must pass."""

import pytest

from builders import D, T, model
from tillsight.operators import quality


@pytest.fixture(scope="module")
def m(spark):
    # Made-up people and catalog rows, each breaking or passing one format rule.
    return model(
        spark,
        people=[
            (1, "Анна", "Петрова-Водкина", "anna@mail.test", "+79991234567"),
            (2, "анна", "Иванова", "no-at-sign", "89991234567"),
            (3, "Иван\n", "IVANOV", "Upper@Case.TEST ", "+7999123456"),
            (4, None, "Ёлкин", None, None),
            (4, None, "Ёлкин", None, None),
            (None, "Пётр", "Ли", "p@l.test", "+70000000000"),
        ],
        cards=[(10, 1), (11, 99), (11, 1)],
        product_groups=[(1, "Хлеб, выпечка"), (2, "Apostrophe's"), (3, "Tab\tand (brackets) [x] {y} ~")],
        products=[(1, "Батон 😀", 1), (2, "Молоко", 7), (3, " Кефир", None)],
        store_prices=[(1, 1, D(1), D(2)), (1, 42, D(1), D(2))],
        receipts=[(1, 10, D(1), T("2023-01-01 00:00:00"), 1), (1, 12, D(1), None, 1)],
        receipt_lines=[(1, 1, D(1), D(1), D(1), D(0)), (1, 77, D(1), D(1), D(1), D(0))],
        as_of=[(T("2023-04-01 18:45:30"),)],
    )


def test_pattern_violations(m):
    got = {(r["table_name"], r["key_value"], r["column_name"]) for r in quality.pattern_violations(m).collect()}
    # A capital after a hyphen breaks the rule as the data model states it.
    assert got == {
        ("people", 1, "customer_surname"),
        ("people", 2, "customer_name"), ("people", 2, "customer_primary_email"),
        ("people", 2, "customer_primary_phone"), ("people", 3, "customer_name"),
        ("people", 3, "customer_surname"), ("people", 3, "customer_primary_email"),
        ("people", 3, "customer_primary_phone"), ("product_groups", 2, "group_name"),
        ("products", 1, "sku_name"),
    }


def test_keys_orphans_nulls(m):
    keys = {(r[0], r[1], r[2]) for r in quality.key_violations(m).collect()}
    assert keys == {("people", 4, 2), ("cards", 11, 2), ("receipts", 1, 2)}
    orphans = {(r[0], r[1], r[2]) for r in quality.orphan_violations(m).collect()}
    assert orphans == {("cards.customer_id", 99, 1), ("products.group_id", 7, 1), ("store_prices.sku_id", 42, 1),
                       ("receipts.customer_card_id", 12, 1), ("receipt_lines.sku_id", 77, 1)}
    nulls = {(r[0], r[1], r[2]) for r in quality.null_violations(m).collect()}
    assert nulls == {("people", "customer_id", 1), ("products", "group_id", 1)}


def test_strict_load_rejects(m):
    with pytest.raises(quality.LoadRejected):
        quality.strict_load(m)
    report = quality.strict_load_report(m).collect()
    assert not any(r["accepted"] for r in report)
