"""Feed parsing against a plain-Python parser of the same dialect, line by
line, over the delivered lines of the test data sets."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

import pytest

from row_helpers import sf_dir
from tillsight.plans import refresh
from tillsight.sources import feed as feeds
from tillsight.sources.tables import load_model

ROLES = {
    "people": ["id", "text", "text", "text", "text"],
    "cards": ["id", "id"],
    "transactions": ["id", "id", "amount", "time", "id"],
    "checks": ["id", "id", "amount", "amount", "amount", "amount"],
}
SCALES = {"transactions": [None, None, (24, 10), None, None],
          "checks": [None, None, (17, 10), (24, 10), (24, 10), (24, 10)]}


def split_fields(line):
    """Tab-separated fields; a quoted field may hold tabs and doubled quotes."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            quoted = not quoted
        if ch == "\t" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def value(raw):
    if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
        return raw[1:-1].replace('""', '"')
    return None if raw == "NULL" else raw


def parse_time(text):
    m = re.fullmatch(r"(\d{2})\.(\d{2})\.(\d{4}) (\d{1,2}):(\d{2}):(\d{2})", text)
    if not m or not text.isascii():
        return "bad"
    d, mo, y, h, mi, s = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return "bad"


def check(kind, line):
    roles = ROLES[kind]
    raw = split_fields(line)
    if len(raw) != len(roles):
        return "field_count", None
    vals = [value(r) for r in raw]
    if any(v is None for v, r in zip(vals, roles) if r == "id"):
        return "missing_key", None
    out = []
    bad_number = bad_time = False
    for i, (v, r) in enumerate(zip(vals, roles)):
        if r == "id":
            if not re.fullmatch(r"-?[0-9]+", v) or not -(2**63) <= int(v) < 2**63:
                bad_number = True
            else:
                out.append(int(v))
        elif r == "amount":
            if v is None:
                out.append(None)
            elif not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
                bad_number = True
            else:
                p, s = SCALES[kind][i]
                try:
                    q = Decimal(v).quantize(Decimal(1).scaleb(-s))
                except InvalidOperation:
                    bad_number = True
                    continue
                if len(q.as_tuple().digits) > p:
                    bad_number = True
                out.append(q)
        elif r == "time":
            if v is None:
                out.append(None)
            else:
                t = parse_time(v)
                bad_time = bad_time or t == "bad"
                out.append(t)
        else:
            out.append(v)
    if bad_number:
        return "bad_number", None
    if bad_time:
        return "bad_timestamp", None
    return None, out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parsing_matches_plain_python(spark, folder):
    feed = refresh.read_feed(spark, sf_dir(folder))
    rows = feed.collect()
    want_q, accepted = {}, {k: [] for k in ROLES}
    for r in rows:
        kind = r["file_name"].split("_")[0]
        reason, out = check(kind, r["line"])
        if reason:
            want_q[r["line_id"]] = reason
        else:
            accepted[kind].append((r["batch_id"], r["line_no"], r["line_id"], out))
    got_q = {r["line_id"]: r["reason"] for r in feeds.feed_quarantine(feed).collect()}
    assert got_q == want_q

    latest = {}
    for b, n, _, out in sorted(accepted["transactions"]):
        latest[out[0]] = tuple(out) + (b,)
    got = {tuple(r) for r in feeds.parse_feed_transactions(feed).collect()}
    assert got == set(latest.values())

    lines = {(lid, b, *out) for b, _, lid, out in accepted["checks"]}
    assert {tuple(r) for r in feeds.parse_feed_receipt_lines(feed).collect()} == lines

    people = {}
    for b, n, _, out in sorted(accepted["people"]):
        people[out[0]] = tuple(out)
    assert {tuple(r) for r in feeds.parse_feed_people(feed).collect()} == set(people.values())

    cards = {}
    for b, n, _, out in sorted(accepted["cards"]):
        cards[out[0]] = tuple(out)
    assert {tuple(r) for r in feeds.parse_feed_cards(feed).collect()} == set(cards.values())


def test_merge_people_keeps_stored_rows(spark):
    m = load_model(spark, sf_dir("odd"))
    feed = refresh.read_feed(spark, sf_dir("odd"))
    people, cards = refresh.merged_people(m, feed)
    delivered = {r["customer_id"]: tuple(r) for r in feeds.parse_feed_people(feed).collect()}
    stored = [tuple(r) for r in m.people.collect()]
    want = sorted([r for r in stored if r[0] not in delivered] + list(delivered.values()), key=repr)
    assert sorted((tuple(r) for r in people.collect()), key=repr) == want
    dcards = {r[0]: tuple(r) for r in feeds.parse_feed_cards(feed).collect()}
    want_cards = sorted([tuple(r) for r in m.cards.collect() if r[0] not in dcards] + list(dcards.values()))
    assert sorted(tuple(r) for r in cards.collect()) == want_cards
