"""Delivery lines: parsing edge cases, quarantine reasons, and
latest-wins."""

import pytest

from builders import D, T, model
from tillsight.sources import feed as feeds
from tillsight.sources.tables import FEED_LINES_SCHEMA

# Made-up delivery lines for the test, including deliberately broken ones.
LINES = [
    (1, 1, "transactions_000001.tsv", 1, "100\t7\t12.5\t03.02.2023 9:05:07\t1"),
    (2, 1, "transactions_000001.tsv", 2, "101\t7\tNULL\tNULL\t2"),
    (3, 1, "transactions_000001.tsv", 3, "102\t7\t12,50\t03.02.2023 10:00:00\t1"),
    (4, 1, "transactions_000001.tsv", 4, "103\t7\t1.5\t30.02.2023 10:00:00\t1"),
    (5, 1, "transactions_000001.tsv", 5, "104\t7\t1.5\t2023-02-03 10:00:00\t1"),
    (6, 1, "transactions_000001.tsv", 6, ""),
    (7, 1, "transactions_000001.tsv", 7, "NULL\t7\t1.5\t03.02.2023 10:00:00\t1"),
    (8, 1, "transactions_000001.tsv", 8, "105\tx7\t1.5\t03.02.2023 10:00:00\t1"),
    (9, 2, "transactions_000002.tsv", 1, "100\t7\t13.75\t03.02.2023 9:05:07\t1"),
    (10, 1, "people_000001.tsv", 1, '500\t"Анна\tМария"\t""\tNULL\t"say ""hi"""'),
    (11, 1, "people_000001.tsv", 2, "501\t Иван\tПетров\ta@b.test"),
    (12, 1, "cards_000001.tsv", 1, "9000\t500"),
    (13, 2, "cards_000002.tsv", 1, "9000\t501"),
    (14, 1, "checks_000001.tsv", 1, "100\t1\t1\t10\t9\t1"),
    (15, 1, "checks_000001.tsv", 2, "100\t1\t1\t10\t9\t1"),
    (16, 1, "checks_000001.tsv", 3, "100\t1\t0.386\t10,5\t9\t1"),
    (17, 1, "checks_000001.tsv", 4, "101\t1\tNULL\tNULL\tNULL\tNULL"),
]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(LINES, FEED_LINES_SCHEMA)


def test_quarantine_reasons(feed):
    got = {r["line_id"]: r["reason"] for r in feeds.feed_quarantine(feed).collect()}
    assert got == {3: "bad_number", 4: "bad_timestamp", 5: "bad_timestamp", 6: "field_count",
                   7: "missing_key", 8: "bad_number", 11: "field_count", 16: "bad_number"}


def test_every_line_is_accepted_or_quarantined_once(feed):
    q = {r["line_id"] for r in feeds.feed_quarantine(feed).collect()}
    accepted = set()
    for kind in feeds.KINDS:
        accepted |= {r["line_id"] for r in feeds.checked_lines(feed, kind).filter("reason is null").collect()}
    assert not (q & accepted)
    assert q | accepted == {r[0] for r in LINES}


def test_transactions_latest_delivery_wins(feed):
    rows = {r["transaction_id"]: r for r in feeds.parse_feed_transactions(feed).collect()}
    assert set(rows) == {100, 101}
    assert rows[100]["transaction_summ"] == D("13.75") and rows[100]["batch_id"] == 2
    assert rows[100]["transaction_datetime"] == T("2023-02-03 09:05:07")
    assert rows[101]["transaction_summ"] is None and rows[101]["transaction_datetime"] is None


def test_people_text_kept_byte_for_byte(feed):
    p = feeds.parse_feed_people(feed).collect()
    assert len(p) == 1
    r = p[0]
    assert r["customer_name"] == "Анна\tМария"
    assert r["customer_surname"] == ""
    assert r["customer_primary_email"] is None
    assert r["customer_primary_phone"] == 'say "hi"'


def test_cards_and_lines(feed):
    cards = {r["customer_card_id"]: r["customer_id"] for r in feeds.parse_feed_cards(feed).collect()}
    assert cards == {9000: 501}
    lines = feeds.parse_feed_receipt_lines(feed).collect()
    assert sorted(r["line_id"] for r in lines) == [14, 15, 17]
