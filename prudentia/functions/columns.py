"""Column expressions shared by the reports.

Everything here returns a native ``Column``, so it runs inside whole-stage
code generation with no Python in the executors.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from prudentia.rules import (
    CURVE_LADDER,
    CURVE_LADDER_REST,
    HQLA_LEVELS,
    MATURITY_LADDER,
    MATURITY_LADDER_REST,
    REPRICING_LADDER,
    REPRICING_LADDER_REST,
)

INF = float("inf")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_to_maturity(date: str | Column = "date", maturity: str | Column = "maturity_date") -> Column:
    """Whole days from the reporting date to maturity; NULL without maturity."""
    return F.datediff(col_(maturity), col_(date))


def ladder(days: Column, bands, rest: str) -> Column:
    """Place ``days`` on a ladder of (label, low, high) inclusive bands.

    A band with ``low`` None is open below, so it also takes negative days.
    Days matching no band, and NULL days, get ``rest``.
    """
    expr = None
    for label, low, high in bands:
        cond = days <= high if low is None else days.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rest))


def maturity_bucket(days: Column) -> Column:
    """Liquidity ladder; overdue or unknown maturities go to '>1y'."""
    return ladder(days, MATURITY_LADDER, MATURITY_LADDER_REST)


def repricing_bucket(days: Column) -> Column:
    """Repricing ladder; overdue flows reprice at once ('0-7d')."""
    return ladder(days, REPRICING_LADDER, REPRICING_LADDER_REST)


def curve_bucket(days: Column) -> Column:
    """Yield-curve tenor from days, using the rate page's day ranges."""
    return ladder(days, CURVE_LADDER, CURVE_LADDER_REST)


def is_inflow(direction: str | Column = "direction") -> Column:
    return col_(direction) == F.lit("inflow")


def is_outflow(direction: str | Column = "direction") -> Column:
    return col_(direction) == F.lit("outflow")


def signed_amount(amount: str | Column = "amount", direction: str | Column = "direction") -> Column:
    """+amount for a flow whose direction is exactly 'inflow', else −amount."""
    a = col_(amount)
    return F.when(is_inflow(direction), a).otherwise(-a)


def haircut(hqlatype: str | Column, haircuts: dict[str, Decimal]) -> Column:
    """Haircut of an HQLA level as an exact decimal; NULL for non-HQLA rows."""
    h = col_(hqlatype)
    expr = None
    for level in HQLA_LEVELS:
        value = F.lit(Decimal(haircuts[level]))
        expr = F.when(h == level, value) if expr is None else expr.when(h == level, value)
    return expr


def is_hqla(hqlatype: str | Column = "hqlatype") -> Column:
    return col_(hqlatype).isin(*HQLA_LEVELS)


def sum_if(cond: Column, value: Column) -> Column:
    """Σ value where cond holds; NULL when nothing qualifies (coalesce later)."""
    return F.sum(F.when(cond, value))


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def dbl(c: Column) -> Column:
    return c.cast("double")


def nan_to_null(c: Column) -> Column:
    """NaN (e.g. ∞ × 0 or ∞ − ∞) becomes NULL, so no undefined value grades."""
    return F.when(~F.isnan(c), c)


def ratio_or_inf(num: Column, den: Column) -> Column:
    """num / den when den > 0, otherwise +∞ (both as doubles)."""
    return F.when(den > 0, dbl(num) / dbl(den)).otherwise(F.lit(INF))


def ratio_unguarded(num: Column, den: Column) -> Column:
    """num / den; ±∞ for a non-zero numerator over 0, NULL for 0 / 0."""
    n, d = dbl(num), dbl(den)
    return (
        F.when(d != 0, n / d)
        .when(n > 0, F.lit(INF))
        .when(n < 0, F.lit(-INF))
    )


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0."""
    return F.when(dbl(den) != 0, dbl(num) / dbl(den))


def decimal_lit(value) -> Column:
    return F.lit(Decimal(str(value)))


def bps_numerator(amount: Column, bps: Column) -> Column:
    """amount × bps as an exact decimal (amounts narrowed to 22 integer digits)."""
    return amount.cast("decimal(28,6)") * bps.cast("decimal(5,0)")


def per_10000(numerator: Column) -> Column:
    """numerator / 10,000 as an exact decimal.

    The numerator is narrowed to decimal(32,6) first, so Spark's decimal
    division result, decimal(38,12), keeps every digit instead of cutting
    the scale to 6.
    """
    return numerator.cast("decimal(32,6)") / F.lit(Decimal(10000))


def bps_exact(amount: Column, bps: Column) -> Column:
    """amount × bps / 10,000 as an exact decimal."""
    return per_10000(bps_numerator(amount, bps))


def bps_effect(amount: Column, bps: Column) -> Column:
    """amount × bps / 10,000, exact, returned as a double."""
    return dbl(bps_exact(amount, bps))


def capped_inflows(inflows: Column, outflows: Column, cap) -> Column:
    """min(inflows, cap × outflows), exact.

    Money sums are narrowed to decimal(28,2) (26 integer digits) first, so
    neither the product nor ``least``'s common type has to drop decimals to
    fit Spark's 38-digit limit.
    """
    i = inflows.cast("decimal(28,2)")
    o = outflows.cast("decimal(28,2)")
    return F.least(i.cast("decimal(38,8)"), (F.lit(Decimal(cap)) * o).cast("decimal(38,8)"))
