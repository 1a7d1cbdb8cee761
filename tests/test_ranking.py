"""Distributed percent ranks against a brute-force rank with ties and nulls."""

import random

import pytest

from tillsight.operators.ranking import approx_percent_rank, exact_percent_rank


def brute(values, descending, nulls_first):
    n = len(values)

    def key(v):
        if v is None:
            return (0,) if nulls_first else (2,)
        return (1, -v if descending else v)

    ks = [key(v) for v in values]
    return [0.0 if n == 1 else sum(1 for o in ks if o < k) / (n - 1) for k in ks]


@pytest.mark.parametrize("descending,nulls_first", [(False, False), (True, True), (False, True)])
def test_exact_rank_matches_brute_force(spark, descending, nulls_first):
    rnd = random.Random(7)
    values = [rnd.choice([None, 1.0, 2.5, 2.5, 3.0]) if i % 5 == 0 else round(rnd.uniform(0, 50), 1)
              for i in range(400)]
    rows = list(enumerate(values))
    df = spark.createDataFrame(rows, "id long, v double")
    got = {r["id"]: r["rk"] for r in exact_percent_rank(df, "v", "rk", descending, nulls_first, ranges=5).collect()}
    want = brute(values, descending, nulls_first)
    for i, w in enumerate(want):
        assert got[i] == pytest.approx(w)


@pytest.mark.parametrize("partitions", [3, 40])
def test_exact_rank_matches_the_window_on_many_values(spark, partitions):
    """Far more distinct values than ranges, with ties and nulls."""
    df = spark.range(120_000, numPartitions=partitions).selectExpr(
        "id", "if(id % 50 = 0, null, cast(xxhash64(id div 1.1) % 1000000007 as double) / 1000) as v"
    )
    ranked = exact_percent_rank(df, "v", "rk", descending=True, nulls_first=True, ranges=partitions)
    ranked.createOrReplaceTempView("ranked")
    wrong = spark.sql("select * from (select rk, percent_rank() over (order by v desc nulls first) as want from ranked) where abs(rk - want) > 1e-12")
    assert wrong.count() == 0 and spark.table("ranked").count() == 120_000


def test_exact_rank_single_row(spark):
    df = spark.createDataFrame([(1, 5.0)], "id long, v double")
    assert exact_percent_rank(df, "v", "rk").collect()[0]["rk"] == 0.0


def test_approx_rank_within_one_percent(spark):
    rnd = random.Random(3)
    values = [rnd.choice([None, 10.0]) if i % 7 == 0 else rnd.expovariate(0.1) for i in range(3000)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    got = {r["id"]: r["rk"] for r in approx_percent_rank(df, "v", "rk", descending=True, nulls_first=True).collect()}
    want = brute(values, True, True)
    assert max(abs(got[i] - w) for i, w in enumerate(want)) <= 0.01
