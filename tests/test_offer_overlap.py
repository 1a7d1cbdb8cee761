"""The overlap report against the three offer queries, customer by customer."""

from row_helpers import sf_dir
from tillsight.operators import offers
from tillsight.sources.tables import load_model


def test_overlap_matches_offer_queries(spark):
    m = load_model(spark, sf_dir("sf0.01"))
    got = {r["customer_id"]: r for r in offers.offer_overlap(m).collect()}
    check = {r["customer_id"]: r["group_name"]
             for r in offers.average_check_offers(m, 1, "2021-02-05", "2022-04-21", 100, 1.5, 4, 61, 25).collect()}
    visits = {r["customer_id"]: r["group_name"]
              for r in offers.visit_offers(m, "2022-09-01", "2022-09-30", 3, 1500, 99, 15).collect()}
    cross = {}
    for r in offers.cross_sell_offers(m, 3, 1500, 1, 150, 150).collect():
        cross[r["customer_id"]] = cross.get(r["customer_id"], 0) + 1
    assert set(got) == set(visits)
    for c, r in got.items():
        assert r["average_check_group"] == check.get(c)
        assert r["visit_group"] == visits[c]
        assert r["cross_sell_count"] == cross.get(c, 0)
        expected = (check.get(c) is not None) + (visits[c] is not None) + (cross.get(c, 0) > 0)
        assert r["offer_kinds"] == expected
    assert any(r["offer_kinds"] >= 2 for r in got.values())
