"""Interest-rate risk in the banking book: PV01, ΔEVE and ΔNII.

PV01 is an input; nothing is priced or discounted. ΔEVE is Σ PV01 × bps /
10,000 (the dashboard keeps that extra division), and ΔNII has the four
simplified definitions the rate pages use: total repricing gap × shock,
shortest-tenor PV01 × shock, a copy of ΔEVE for custom curves, and cash-flow
gap per curve tenor × shock.

Shock grids and curves are literal arrays exploded on per-scenario sums, so
any number of shocks costs one pass over the facts and no join. Products
are taken in exact decimals (Σ PV01 × integer bps, divided by 10,000 last)
and become doubles only for output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prudentia import rules
from prudentia.functions import columns as C
from prudentia.sources.settings import Settings
from prudentia.sources.tables import join_on_scenario

BPS = Decimal(10000)


_bps_effect = C.bps_effect


def pv01_profile(irrbb_cube: DataFrame) -> DataFrame:
    """Σ PV01 per scenario and stored tenor label; NULL tenors left out."""
    return (
        irrbb_cube.where(F.col("tenor_bucket").isNotNull())
        .groupBy("scenario_id", "tenor_bucket")
        .agg(C.dbl(F.sum("pv01")).alias("pv01"))
    )


def total_pv01(irrbb_cube: DataFrame) -> DataFrame:
    """Σ PV01 per scenario over all rows, NULL tenors included."""
    return irrbb_cube.groupBy("scenario_id").agg(F.sum("pv01").alias("total_pv01"))


def _grid(values: Sequence[int]) -> Column:
    return F.explode(F.array(*[F.lit(int(v)) for v in values]))


def eve_sensitivity(irrbb_cube: DataFrame, grid: Sequence[int] = rules.SENSITIVITY_GRID_BPS) -> DataFrame:
    """ΔEVE per scenario for each parallel shock of ``grid`` (bps)."""
    t = total_pv01(irrbb_cube).select("scenario_id", "total_pv01", _grid(grid).alias("shock_bps"))
    return t.select(
        "scenario_id",
        "shock_bps",
        C.dbl(F.col("total_pv01")).alias("total_pv01"),
        _bps_effect(F.col("total_pv01"), F.col("shock_bps")).alias("delta_eve"),
    )


def repricing_gap(cash_cube: DataFrame) -> DataFrame:
    """Σ signed amount per scenario and stored bucket; NULL buckets left out."""
    return (
        cash_cube.where(F.col("stored_bucket").isNotNull())
        .groupBy("scenario_id", F.col("stored_bucket").alias("bucket"))
        .agg(F.sum("signed").cast("decimal(38,2)").alias("gap"))
    )


def total_gap(cash_cube: DataFrame) -> DataFrame:
    """Σ signed amount over rows with a stored bucket, 0 if none, per scenario."""
    return cash_cube.groupBy("scenario_id").agg(
        C.zero_if_null(C.sum_if(F.col("stored_bucket").isNotNull(), F.col("signed"))).alias("total_gap")
    )


def nii_sensitivity(cash_cube: DataFrame, grid: Sequence[int] = rules.SENSITIVITY_GRID_BPS) -> DataFrame:
    """ΔNII per scenario and parallel shock: total repricing gap × bps / 10,000."""
    t = total_gap(cash_cube).select("scenario_id", "total_gap", _grid(grid).alias("shock_bps"))
    return t.select(
        "scenario_id",
        "shock_bps",
        C.dbl(F.col("total_gap")).alias("total_gap"),
        _bps_effect(F.col("total_gap"), F.col("shock_bps")).alias("delta_nii"),
    )


def _tenor_vector(cube: DataFrame, label_col: str, value_col: str, out: str, tenors=rules.TENORS) -> DataFrame:
    """One row per scenario with an array of Σ value per tenor (0 if absent).

    Labels other than the five tenors, and NULL, are ignored.
    """
    sums = [C.zero_if_null(C.sum_if(F.col(label_col) == t, F.col(value_col))) for t in tenors]
    return cube.groupBy("scenario_id").agg(F.array(*sums).alias(out))


def _curves(curves: Mapping[str, Sequence[float]], kind: type = int) -> Column:
    """Literal array of (curve_name, bps per tenor) structs, exploded by callers; ``kind`` is the type of the points."""
    return F.array(
        *[
            F.struct(F.lit(name).alias("curve_name"), F.array(*[F.lit(kind(b)) for b in bps]).alias("bps"))
            for name, bps in curves.items()
        ]
    )


def _shock_dot(vector: str, bps: str, n: int = len(rules.TENORS)) -> Column:
    """Σ over tenors of vector[i] × bps[i] / 10,000, exact."""
    terms = [C.bps_numerator(F.col(vector)[i], F.col(bps)[i]) for i in range(n)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return C.per_10000(total)


def custom_shock(irrbb_cube: DataFrame, curves: Mapping[str, Sequence[int]] = rules.CURVES_WITH_RESET) -> DataFrame:
    """ΔEVE per scenario and caller-defined curve (bps on the five tenors).

    delta_nii is set equal to delta_eve, as the custom-shock view defines it.
    """
    for name, bps in curves.items():
        if len(bps) != len(rules.TENORS):
            raise ValueError(f"curve {name!r} must give bps for all of {rules.TENORS}")
    v = _tenor_vector(irrbb_cube, "tenor_bucket", "pv01", "pv01s")
    s = v.select("scenario_id", "pv01s", F.inline(_curves(curves)))
    eve = C.dbl(_shock_dot("pv01s", "bps"))
    return s.select("scenario_id", "curve_name", eve.alias("delta_eve"), eve.alias("delta_nii"))


def eve_standard_shocks(irrbb_cube: DataFrame, shocks: Mapping[str, Sequence[int]] = rules.STANDARD_SHOCKS) -> DataFrame:
    """ΔEVE per scenario under the six standard supervisory shocks."""
    return custom_shock(irrbb_cube, shocks).select("scenario_id", F.col("curve_name").alias("shock_name"), "delta_eve")


def nii_standard_shocks(irrbb_cube: DataFrame, shocks: Mapping[str, Sequence[int]] = rules.STANDARD_SHOCKS) -> DataFrame:
    """ΔNII per scenario under the standard shocks from the 0-1y PV01 only."""
    v = _tenor_vector(irrbb_cube, "tenor_bucket", "pv01", "pv01s")
    s = v.select("scenario_id", "pv01s", F.inline(_curves(shocks)))
    nii = C.bps_effect(F.col("pv01s")[0], F.col("bps")[0])
    return s.select("scenario_id", F.col("curve_name").alias("shock_name"), nii.alias("delta_nii"))


def curve_shift_impact(
    irrbb_cube: DataFrame,
    cash_cube: DataFrame,
    curves: Mapping[str, Sequence[int]] = rules.CURVES_WITH_RESET,
    base_yield: Sequence[float] = rules.BASE_YIELD,
) -> DataFrame:
    """Per scenario, curve and tenor: ΔEVE from PV01, ΔNII from the cash-flow gap.

    The cash-flow gap per tenor places each flow by days to maturity on the
    rate page's day ranges (``tenor`` key of the cash-flow cube). A scenario
    present in either input gets all curves × tenors, with 0 where a side has
    no rows. shifted_yield = base_yield + shock, shock = bps / 10,000.
    """
    p = _tenor_vector(irrbb_cube, "tenor_bucket", "pv01", "pv01s")
    g = _tenor_vector(cash_cube, "tenor", "signed", "gaps")
    zero = F.array(*[F.lit(Decimal(0)) for _ in rules.TENORS])
    both = (
        p.unionByName(g, allowMissingColumns=True)
        .groupBy("scenario_id")
        .agg(F.coalesce(F.first("pv01s", ignorenulls=True), zero).alias("pv01s"), F.coalesce(F.first("gaps", ignorenulls=True), zero).alias("gaps"))
    )
    tenors = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(t).alias("tenor"), F.lit(float(y)).alias("base_yield"))
            for i, (t, y) in enumerate(zip(rules.TENORS, base_yield))
        ]
    )
    s = both.select("scenario_id", "pv01s", "gaps", F.inline(_curves(curves))).select(
        "scenario_id", "pv01s", "gaps", "curve_name", "bps", F.inline(tenors)
    )
    bps = F.element_at(F.col("bps"), F.col("i") + 1)
    pv01 = F.element_at(F.col("pv01s"), F.col("i") + 1)
    gap = F.element_at(F.col("gaps"), F.col("i") + 1)
    shock = bps.cast("double") / 10000.0
    return s.select(
        "scenario_id",
        "curve_name",
        "tenor",
        shock.alias("shock"),
        C.dbl(pv01).alias("pv01"),
        C.dbl(gap).alias("gap"),
        _bps_effect(pv01, bps).alias("delta_eve"),
        _bps_effect(gap, bps).alias("delta_nii"),
        F.col("base_yield"),
        (F.col("base_yield") + shock).alias("shifted_yield"),
    )


def irrbb_summary(
    irrbb_cube: DataFrame,
    cash_cube: DataFrame,
    balance_cube: DataFrame,
    settings: Settings = Settings(),
    grid: Sequence[int] = rules.SUMMARY_GRID_BPS,
) -> DataFrame:
    """Per scenario: total PV01, the signed maxima of ΔEVE and ΔNII over the
    parallel shocks, and ΔEVE against Tier 1 with a breach flag.

    breach is strictly above the limit and compared exactly, so a ΔEVE of
    exactly 15% of Tier 1 does not breach.
    """
    pv = total_pv01(irrbb_cube)
    gap = total_gap(cash_cube)
    t1 = balance_cube.groupBy("scenario_id").agg(C.sum_if(F.col("item") == "Tier1", F.col("amount")).alias("tier1"))
    s = (
        pv.unionByName(gap, allowMissingColumns=True)
        .unionByName(t1, allowMissingColumns=True)
        .groupBy("scenario_id")
        .agg(*[C.zero_if_null(F.sum(c)).alias(c) for c in ("total_pv01", "total_gap", "tier1")])
    )
    max_eve = F.greatest(*[C.bps_exact(F.col("total_pv01"), F.lit(int(b))) for b in grid])
    max_nii = F.greatest(*[C.bps_exact(F.col("total_gap"), F.lit(int(b))) for b in grid])
    s = s.select("scenario_id", "total_pv01", "tier1", max_eve.alias("max_eve"), max_nii.alias("max_nii"))
    limit = F.lit(settings.eve_tier1_breach_ratio)
    pct = F.when(F.col("tier1") > 0, C.dbl(F.col("max_eve")) / C.dbl(F.col("tier1"))).otherwise(F.lit(0.0))
    breach = F.when(F.col("tier1") > 0, F.col("max_eve") > limit * F.col("tier1")).otherwise(F.lit(Decimal(0)) > limit)
    return s.select(
        "scenario_id",
        C.dbl(F.col("total_pv01")).alias("total_pv01"),
        C.dbl(F.col("max_eve")).alias("max_eve"),
        C.dbl(F.col("max_nii")).alias("max_nii"),
        C.dbl(F.col("tier1")).alias("tier1"),
        pct.alias("eve_pct_tier1"),
        breach.alias("breach"),
        C.ratio_unguarded(F.col("max_eve"), F.col("tier1")).alias("eve_ratio"),
    )


def eve_outlier_test(
    position_cube: DataFrame,
    balance_cube: DataFrame,
    settings: Settings = Settings(),
    shocks: Mapping[str, Sequence[float]] = rules.STANDARD_SHOCKS,
    base_yield: Sequence[float] = rules.BASE_YIELD,
) -> DataFrame:
    """Present value of the positions' cash flows before and after each shock, and its loss against Tier 1.

    A cash flow due in t years is worth cashflow × exp(−yield × t), with the
    yield of the tenor that its days to maturity fall in. Flows due on or
    before the reporting date are worth nothing. Rows of equal days are summed
    before discounting, so the exponentials run on few rows. The loss ratio is
    0 without a loss or without positive Tier 1.
    """
    days = F.col("days")
    tenor = F.lit(len(rules.TENOR_DAYS))
    for i in reversed(range(len(rules.TENOR_DAYS))):
        tenor = F.when(days <= rules.TENOR_DAYS[i], i).otherwise(tenor)
    rows = position_cube.select("scenario_id", "cashflow", "days", tenor.alias("tenor"), F.inline(_curves(shocks, float)))
    years = days / 365
    base = F.element_at(F.array(*[F.lit(float(y)) for y in base_yield]), F.col("tenor") + 1)
    shock = F.element_at("bps", F.col("tenor") + 1) / 10000

    def value(rate: Column) -> Column:
        return F.coalesce(C.sum_if(days > 0, C.dbl(F.col("cashflow")) * F.exp(-rate * years)), F.lit(0.0))

    values = rows.groupBy("scenario_id", F.col("curve_name").alias("shock_name")).agg(
        value(base).alias("base_value"), value(base + shock).alias("shocked_value")
    )
    tier1 = balance_cube.filter(F.col("item") == "Tier1").groupBy("scenario_id").agg(C.dbl(F.sum("amount")).alias("tier1"))
    out = join_on_scenario(values, tier1, "left").withColumns(
        {"delta_eve": F.col("shocked_value") - F.col("base_value"), "tier1": F.coalesce("tier1", F.lit(0.0))}
    )
    loss = F.when(F.col("tier1") > 0, F.greatest(F.lit(0.0), -F.col("delta_eve")) / F.col("tier1")).otherwise(0.0)
    return out.select(
        "scenario_id", "shock_name", "base_value", "shocked_value", "delta_eve", "tier1", loss.alias("loss_ratio"),
        (loss > float(settings.eve_tier1_breach_ratio)).alias("breach"),
    )


def key_rate_profile(position_cube: DataFrame, points: Sequence[int] = rules.KEY_RATE_DAYS) -> DataFrame:
    """Cash flow and PV01 per scenario at each tenor point, positions split between their two neighbours.

    The nearer point gets the larger part, in proportion. Before the first and
    after the last point all goes to that one. Parts are summed as whole
    multiples of the distance between points and divided once, so that they add up
    to the totals. Points without a position have 0.
    """
    days = F.coalesce(F.greatest(F.lit(points[0]), F.least(F.lit(points[-1]), F.col("days"))), F.lit(points[0]))

    def part(i: int) -> Column:
        # (days that the point gets, distance to the neighbour on the position's side)
        here = F.when(days == points[i], F.struct(F.lit(1).alias("part"), F.lit(1).alias("width")))
        for j in (i - 1, i + 1):
            if 0 <= j < len(points):
                low, high = sorted((points[i], points[j]))
                here = here.when((days > low) & (days < high), F.struct(F.abs(days - points[j]).alias("part"), F.lit(high - low).alias("width")))
        return F.struct(F.lit(points[i]).alias("tenor_days"), F.coalesce(here, F.struct(F.lit(0).alias("part"), F.lit(1).alias("width"))).alias("share"))

    split = position_cube.select("scenario_id", "cashflow", "pv01", F.inline(F.array(*[part(i) for i in range(len(points))])))
    sums = split.groupBy("scenario_id", "tenor_days", "share.width").agg(*[F.sum(F.col(c) * F.col("share.part")).alias(c) for c in ("cashflow", "pv01")])
    return sums.groupBy("scenario_id", "tenor_days").agg(*[C.zero_if_null(F.sum(C.dbl(F.col(c)) / F.col("width"))).alias(c) for c in ("cashflow", "pv01")])
