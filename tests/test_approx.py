"""Sketch-based estimates against exact counts and ranks."""

from row_helpers import sf_dir
from tillsight.operators import customers, reports
from tillsight.sources.tables import load_model


def test_approx_buyers_and_customers(spark):
    m = load_model(spark, sf_dir("sf0.01"))
    exact = {r["group_id"]: r["buyer_count"] for r in reports.group_buyers(m).collect()}
    est = {r["group_id"]: r["estimated_buyers"] for r in reports.approx_group_buyers(m).collect()}
    assert set(est) == set(exact)
    for g, n in exact.items():
        assert est[g] == n if n < 1000 else abs(est[g] - n) <= 0.05 * n
    day = {(r[0], r[1]): r["customer_count"] for r in reports.store_daily_revenue(m).collect()}
    est_day = {(r[0], r[1]): r["estimated_customers"] for r in reports.approx_store_daily_customers(m).collect()}
    assert set(day) == set(est_day)
    assert all(est_day[k] == v for k, v in day.items() if v < 1000)


def test_approx_quantiles_rank_error(spark):
    m = load_model(spark, sf_dir("sf0.01"))
    totals = {}
    for r in m.receipts.filter("transaction_summ is not null").select("transaction_store_id", "transaction_summ").collect():
        totals.setdefault(r[0], []).append(float(r[1]))
    for r in reports.approx_check_quantiles_by_store(m).collect():
        vals = totals[r["transaction_store_id"]]
        n = len(vals)
        for q, v in [(0.5, r["median_check"]), (0.9, r["p90_check"])]:
            assert sum(x <= v for x in vals) >= int((q - 0.01) * n)
            assert sum(x >= v for x in vals) >= int((1 - q - 0.01) * n)
        assert r["p90_check"] >= r["median_check"]


def test_approx_segments_close_to_exact(spark):
    m = load_model(spark, sf_dir("sf0.01"))
    exact = {r["customer_id"]: r["check_rank"] for r in customers.check_segments(m).collect()}
    approx = customers.check_segments(m, approximate=True).collect()
    assert len(approx) == len(exact)
    assert max(abs(r["check_rank"] - exact[r["customer_id"]]) for r in approx) <= 0.01
    fexact = {r["customer_id"]: r["frequency_rank"] for r in customers.frequency_segments(m).collect()}
    fapprox = customers.frequency_segments(m, approximate=True).collect()
    assert max(abs(r["frequency_rank"] - fexact[r["customer_id"]]) for r in fapprox) <= 0.01
