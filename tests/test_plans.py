"""Plan checks: no Python in the hot path, no Cartesian products, and
results that do not depend on the number of partitions."""

import pytest

from row_helpers import sf_dir
from tillsight.operators import quality
from tillsight.plans import jobs
from tillsight.sources.tables import load_model

QUERIES = ["purchase_history", "customer_profiles", "group_profiles", "select_reward", "visit_offers",
           "cross_sell_offers", "basket_group_pairs", "validation_summary", "parse_feed_transactions",
           "approx_group_buyers", "group_profiles_by_receipt"]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_or_cartesian(spark, name):
    df = getattr(jobs, name)(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"]:
        assert banned not in plan, banned


def test_results_do_not_depend_on_partitions(spark):
    folder = sf_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ["3", "11"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            spark.catalog.clearCache()
            rows = jobs.customer_profiles(spark, folder).collect() + jobs.group_profiles(spark, folder).collect()
            results.append(sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows),
                                  key=repr))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_strict_load_rejects_the_test_data(spark):
    with pytest.raises(quality.LoadRejected):
        load_model(spark, sf_dir("sf0.001"), strict=True)


def test_top_k_windows_are_limited_before_the_shuffle(spark):
    from tillsight.operators import customers, groups

    m = load_model(spark, sf_dir("sf0.001"))
    for df in [customers.primary_store(m), groups.last_receipts(m, 4)]:
        assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()
