"""Column expressions shared by the analytics: day spans, exact step rounding,
exact half-away rounding of ratios and safe division.

All are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start, end) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def days_between(start, end) -> Column:
    """Fractional days from ``start`` to ``end``: seconds / 86400."""
    return micros_between(start, end) / F.lit(MICROS_PER_DAY)


def safe_div(num, den) -> Column:
    """Division that yields NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(col(num), col(den))


def ceil_ratio_steps(num, den, steps_per_unit: int) -> Column:
    """Exact ``ceil(steps_per_unit * num / den)`` for decimal ``num`` and ``den``.

    Double or rounded-decimal division can land a hair below a step boundary
    (0.15 / 0.05 gives 2.9999...), so the candidate from double division is
    corrected with exact decimal products.  NULL when ``den`` is zero or NULL.
    Assumes a positive denominator, as list amounts are.
    """
    n = col(num).cast("decimal(24,10)")
    d = col(den).cast("decimal(24,10)")
    target = F.lit(steps_per_unit).cast("decimal(4,0)") * n  # decimal(29,10), exact
    guess = F.ceil(F.try_divide(target.cast("double"), d.cast("double")))
    g = guess.cast("decimal(12,0)")
    below = (g - F.lit(1)).cast("decimal(12,0)") * d  # exact, scale 10
    at = g * d
    fixed = (
        F.when(below >= target, guess - 1)
        .when(at < target, guess + 1)
        .otherwise(guess)
    )
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("long")).otherwise(fixed)


def round_half_away_ratio(p, q) -> Column:
    """Exact round-half-away-from-zero of the rational ``p / q`` for integral
    decimal ``p`` and positive ``q``; NULL when ``q`` is zero or NULL.

    The double quotient gives a candidate r; r is right when
    (2r - 1) q <= 2p < (2r + 1) q for p >= 0 (mirrored for p < 0).
    """
    pp = col(p).cast("decimal(38,0)")
    qq = col(q).cast("decimal(38,0)")
    ap = F.abs(pp)
    r = F.round(F.try_divide(ap.cast("double"), qq.cast("double")), 0).cast("decimal(38,0)")
    two_p = ap * F.lit(2)
    lo = (r * F.lit(2) - F.lit(1)) * qq
    hi = (r * F.lit(2) + F.lit(1)) * qq
    fixed = F.when(two_p < lo, r - 1).when(two_p >= hi, r + 1).otherwise(r)
    signed = F.when(pp < 0, -fixed).otherwise(fixed)
    return F.when(qq.isNull() | (qq <= 0), F.lit(None)).otherwise(signed).cast("long")


def month_start(ts) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def label_by_rank(rank, high: str, medium: str, low: str) -> Column:
    """Three-way label from a percent rank: >= 0.9 high, >= 0.65 medium, else low.

    Thresholds are compared exactly on the rank value given.
    """
    r = col(rank)
    return F.when(r >= 0.9, high).when(r >= 0.65, medium).when(r.isNotNull(), low)
