"""Exact step rounding, exact half-away rounding and day spans."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.functions.exprs import ceil_ratio_steps, days_between, round_half_away_ratio


@pytest.mark.parametrize(
    "num,den,steps",
    [("0.15", "1", 3), ("0.1", "1", 2), ("0.1000000001", "1", 3), ("15", "100", 3), ("0", "5", 0),
     ("1.5", "10", 3), ("0.0499999999", "1", 1), ("7", "20", 7), ("1", "3", 7)],
)
def test_ceil_ratio_steps_exact(spark, num, den, steps):
    df = spark.createDataFrame([(Decimal(num), Decimal(den))], "n decimal(24,10), d decimal(24,10)")
    assert df.select(ceil_ratio_steps("n", "d", 20)).collect()[0][0] == steps


def test_ceil_ratio_steps_zero_divisor(spark):
    df = spark.createDataFrame([(Decimal("1"), Decimal("0"))], "n decimal(24,10), d decimal(24,10)")
    assert df.select(ceil_ratio_steps("n", "d", 20)).collect()[0][0] is None


@pytest.mark.parametrize("p,q,r", [(29, 2, 15), (27, 2, 14), (-29, 2, -15), (10, 3, 3), (5, 3, 2), (0, 7, 0),
                                   (10**20 + 1, 2 * 10**20, 1), (10**20 - 1, 2 * 10**20, 0)])
def test_round_half_away(spark, p, q, r):
    df = spark.createDataFrame([(Decimal(p), Decimal(q))], "p decimal(38,0), q decimal(38,0)")
    assert df.select(round_half_away_ratio("p", "q")).collect()[0][0] == r


def test_days_between_fractional(spark):
    df = spark.sql("select timestamp_ntz'2023-01-01 00:00:00' a, timestamp_ntz'2023-01-02 12:00:00' b")
    assert df.select(days_between("a", "b")).collect()[0][0] == pytest.approx(1.5)
    assert df.select(days_between(F.col("b"), F.col("a"))).collect()[0][0] == pytest.approx(-1.5)
