"""Persons found by shared contacts, against a plain search of the whole graph."""

import re
from collections import defaultdict

import pytest

from row_helpers import sf_dir
from tillsight.operators import components, persons
from tillsight.operators.customers import customer_features
from tillsight.plans import jobs
from tillsight.sources.tables import SCHEMAS, load_model


def brute_force(people, cards):
    holders, known = defaultdict(set), defaultdict(set)
    for id_, email, phone in people:
        email, digits = (email or "").strip(" \t\r\n").lower(), re.sub("[^0-9]", "", phone or "")
        if re.fullmatch(r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}", email):
            known[id_].add(email)
        if len(digits) == 11 and digits[0] in "78":
            known[id_].add(digits[1:])
        for contact in known[id_]:
            holders[contact].add(id_)
    person = {}
    for id_ in sorted({p[0] for p in people} | set(cards)):
        todo = [id_] if id_ not in person else []
        while todo:
            one = todo.pop()
            if one not in person:
                person[one] = id_
                todo += [other for contact in known[one] for other in holders[contact]]
    return person


def found(df):
    rows = df.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    return {r.customer_id: r.person_id for r in rows}


@pytest.mark.parametrize("in_one_task", [0, 1_000_000])
def test_persons_reach_through_chains(spark, monkeypatch, in_one_task):
    monkeypatch.setattr(components, "IN_ONE_TASK", in_one_task)
    # Made-up people; neighbours in the chain share a phone or an email in different spelling.
    chain = [(100 - i, f" P{i // 2}@x.test\n" if i % 2 else f"p{i // 2}@X.test", f"8 (900) 000-{(i + 1) // 2:04}" if i % 2 else f"+7900000{(i + 1) // 2:04}") for i in range(40)]
    crowd = [(1000 + i, None, "79110000000") for i in range(300)]
    alone = [(1, "no email", "123"), (2, "no email", "123"), (3, None, None), (3, "three@x.test", None), (4, "THREE@x.test", "59000000001")]
    rows = chain + crowd + alone
    people = spark.createDataFrame([(i, None, None, email, phone) for i, email, phone in rows + rows[:5] + [(None, "p1@x.test", "79110000000")]], SCHEMAS["people"])
    cards = spark.createDataFrame([(10, 1000), (11, 5000), (12, None)], SCHEMAS["cards"])
    got = found(persons.persons(people, cards))
    assert got == brute_force(rows, [1000, 5000])
    assert set(got.values()) == {61, 1000, 1, 2, 3, 5000}
    assert found(persons.persons(people.limit(0), cards)) == {1000: 1000, 5000: 5000}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_persons_own_the_cards(spark, folder):
    m = load_model(spark, sf_dir(folder))
    got = found(jobs.unify_customers(spark, sf_dir(folder)))
    people = [tuple(r) for r in m.people.select("customer_id", "customer_primary_email", "customer_primary_phone").collect() if r[0] is not None]
    assert got == brute_force(people, [r.customer_id for r in m.cards.collect() if r.customer_id is not None])
    cards = jobs.cards_by_person(spark, sf_dir(folder))
    assert sorted(map(repr, cards.collect())) == sorted(repr(r.__class__(customer_card_id=r.customer_card_id, customer_id=got.get(r.customer_id))) for r in m.cards.collect())
    assert {r.customer_id for r in customer_features(m.with_tables(cards=cards)).collect()} <= set(got.values())
