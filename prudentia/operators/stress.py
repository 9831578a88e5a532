"""Stress tests, the KPI scorecard and daily limit monitoring.

All of these combine metrics from the four fact tables. Each fact table is
reduced to one row per scenario (:func:`scenario_metrics`), the rows are
stacked and grouped once, and stress settings are applied last as exploded
literal grids. A report therefore scans each fact table once, however many
scenarios and stress settings it covers.

The stress test scales ratios, not flows, as the stress page does: the LCR
multiplier is 1 − retail − wholesale / 2 (not clamped), NSFR is scaled by
1 − wholesale and the capital ratios are divided by 1 + RWA stress. ΔEVE and
ΔNII are the plain rate sensitivities at the shock and are the same under
base and stressed conditions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prudentia import rules
from prudentia.functions import columns as C
from prudentia.operators import capital, liquidity
from prudentia.sources.settings import Settings

#: Cash-flow cube keys the scenario metrics need.
METRIC_CASH_KEYS = ("date", "direction", "hqlatype", "stored_bucket")
BPS = Decimal(10000)


def scenario_metrics(
    cash_cube: DataFrame,
    rwa_cube: DataFrame,
    balance_cube: DataFrame,
    irrbb_cube: DataFrame,
    settings: Settings = Settings(),
    hqla_fallback: float | None = None,
) -> DataFrame:
    """One row per scenario present in any fact table with every additive input.

    Columns: presence flags ``in_cash``, ``in_capital``, ``in_irrbb``; LCR
    inputs ``hqla``, ``inflows``, ``outflows``; ``asf``, ``rsf``;
    ``total_gap`` (rows with a stored bucket); ``latest_date``, ``latest_lcr``
    (daily LCR on the greatest date); ``rwa``, ``cet1``, ``tier1``,
    ``total_capital``; ``total_pv01`` (all rows) and ``tenor_pv01`` (rows
    with a tenor). Sums are decimals.
    """
    # One pass over the cash-flow cube: day totals first, then per scenario
    # the sums and the daily LCR of the greatest day with flows. Keeping this
    # a single branch lets the plan scan the cash flows once.
    hqla_value = F.col("amount") * (F.lit(Decimal(1)) - C.haircut("hqlatype", settings.haircuts))
    days = cash_cube.groupBy("scenario_id", "date").agg(
        C.sum_if(C.is_hqla(), hqla_value).alias("hqla"),
        C.zero_if_null(C.sum_if(C.is_inflow(), F.col("amount"))).alias("inflows"),
        C.zero_if_null(C.sum_if(C.is_outflow(), F.col("amount"))).alias("outflows"),
        C.sum_if(C.is_inflow(), F.col("asf")).alias("asf"),
        C.sum_if(C.is_outflow(), F.col("rsf")).alias("rsf"),
        C.sum_if(F.col("stored_bucket").isNotNull(), F.col("signed")).alias("total_gap"),
        F.sum(F.when(C.is_inflow() | C.is_outflow(), F.col("rows"))).alias("flow_rows"),
    )
    flow_day = F.when(F.col("flow_rows") > 0, F.col("date"))
    cash = days.groupBy("scenario_id").agg(
        F.lit(True).alias("in_cash"),
        F.sum("hqla").alias("hqla"),
        F.sum("inflows").alias("inflows"),
        F.sum("outflows").alias("outflows"),
        F.sum("asf").alias("asf"),
        F.sum("rsf").alias("rsf"),
        F.sum("total_gap").alias("total_gap"),
        F.max(flow_day).alias("latest_date"),
        F.max_by(F.when(F.col("flow_rows") > 0, _day_lcr(hqla_fallback)), flow_day).alias("latest_lcr"),
    )
    cap = capital.capital_sums(rwa_cube, balance_cube).select(
        "scenario_id", F.lit(True).alias("in_capital"), "rwa", "cet1", "tier1", "total_capital"
    )
    irr = irrbb_cube.groupBy("scenario_id").agg(
        F.lit(True).alias("in_irrbb"),
        F.sum("pv01").alias("total_pv01"),
        C.sum_if(F.col("tenor_bucket").isNotNull(), F.col("pv01")).alias("tenor_pv01"),
    )
    stacked = cash.unionByName(cap, allowMissingColumns=True).unionByName(irr, allowMissingColumns=True)
    cols = [c for c in stacked.columns if c != "scenario_id"]
    out = stacked.groupBy("scenario_id").agg(*[F.max(c).alias(c) for c in cols])
    return out.select(
        "scenario_id",
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in ("in_cash", "in_capital", "in_irrbb")],
        *[c for c in cols if c not in ("in_cash", "in_capital", "in_irrbb")],
    )


def _day_lcr(hqla_fallback: float | None = None) -> Column:
    """The daily LCR of a row carrying a day's inflows and outflows."""
    return liquidity._daily_lcr_columns(hqla_fallback=hqla_fallback)[3]


def _dec(value) -> Column:
    return F.lit(Decimal(str(value)))


def _stressed(m_shock: Column, retail: Column, wholesale: Column, rwa_stress: Column) -> dict[str, Column]:
    """Stressed values of the six metrics for one setting given as columns."""
    base_lcr = F.col("latest_lcr")
    base_nsfr = F.when(F.col("in_cash"), C.ratio_or_inf(C.zero_if_null(F.col("asf")), C.zero_if_null(F.col("rsf"))))
    rwa = C.zero_if_null(F.col("rwa"))
    base_cet1 = F.when(F.col("in_capital"), C.ratio_or_inf(C.zero_if_null(F.col("cet1")), rwa))
    base_tier1 = F.when(F.col("in_capital"), C.ratio_or_inf(C.zero_if_null(F.col("tier1")), rwa))
    lcr_mult = C.dbl(F.lit(Decimal(1)) - retail - wholesale / F.lit(Decimal(2)))
    nsfr_mult = C.dbl(F.lit(Decimal(1)) - wholesale)
    rwa_div = C.dbl(F.lit(Decimal(1)) + rwa_stress)
    eve = F.when(F.col("in_irrbb"), C.bps_effect(C.zero_if_null(F.col("total_pv01")), m_shock))
    nii = F.when(F.col("in_cash"), C.bps_effect(C.zero_if_null(F.col("total_gap")), m_shock))
    return {
        "base_lcr": base_lcr,
        "stressed_lcr": C.nan_to_null(base_lcr * lcr_mult),
        "base_nsfr": base_nsfr,
        "stressed_nsfr": C.nan_to_null(base_nsfr * nsfr_mult),
        "base_cet1": base_cet1,
        "stressed_cet1": C.nan_to_null(F.when(rwa_div != 0, base_cet1 / rwa_div)),
        "base_tier1": base_tier1,
        "stressed_tier1": C.nan_to_null(F.when(rwa_div != 0, base_tier1 / rwa_div)),
        "delta_eve": eve,
        "delta_nii": nii,
    }


STRESS_COLUMNS = (
    "base_lcr", "stressed_lcr", "base_nsfr", "stressed_nsfr", "base_cet1", "stressed_cet1",
    "base_tier1", "stressed_tier1", "delta_eve", "delta_nii",
)


def stress_test(
    metrics: DataFrame,
    shock_bps: int = rules.STRESS_DEFAULTS["shock_bps"],
    retail: Decimal = rules.STRESS_DEFAULTS["retail"],
    wholesale: Decimal = rules.STRESS_DEFAULTS["wholesale"],
    rwa_stress: Decimal = rules.STRESS_DEFAULTS["rwa_stress"],
) -> DataFrame:
    """Base and stressed metrics per scenario for one stress setting.

    ``metrics`` comes from :func:`scenario_metrics`. A metric whose input
    table has no rows for the scenario is NULL; ∞ × 0 gives NULL.
    """
    cols = _stressed(F.lit(int(shock_bps)), _dec(retail), _dec(wholesale), _dec(rwa_stress))
    return metrics.select("scenario_id", *[c.alias(name) for name, c in cols.items()])


def stress_sweep(metrics: DataFrame, grid: Mapping[str, Sequence] = rules.STRESS_SWEEP_GRID) -> DataFrame:
    """Stressed metrics for every scenario × every combination of ``grid``.

    The grid (shock_bps, retail, wholesale, rwa_stress) is exploded as
    literal arrays on the per-scenario metrics: no join, no extra scan.
    """
    s = metrics
    s = s.select("*", F.explode(F.array(*[F.lit(int(v)) for v in grid["shock_bps"]])).alias("shock_bps"))
    for name in ("retail", "wholesale", "rwa_stress"):
        values = F.array(*[F.lit(Decimal(str(v))).cast("decimal(3,2)") for v in grid[name]])
        s = s.select("*", F.explode(values).alias(name))
    cols = _stressed(F.col("shock_bps"), F.col("retail"), F.col("wholesale"), F.col("rwa_stress"))
    keep = ("stressed_lcr", "stressed_nsfr", "stressed_cet1", "stressed_tier1", "delta_eve", "delta_nii")
    return s.select("scenario_id", "shock_bps", "retail", "wholesale", "rwa_stress", *[cols[k].alias(k) for k in keep])


COMPARISON_METRICS = (
    ("LCR", "base_lcr", "stressed_lcr", True, 1),
    ("NSFR", "base_nsfr", "stressed_nsfr", True, 100),
    ("CET1 Ratio", "base_cet1", "stressed_cet1", True, 100),
    ("Tier1 Ratio", "base_tier1", "stressed_tier1", True, 100),
    ("∆EVE", "delta_eve", "delta_eve", False, 1),
    ("∆NII", "delta_nii", "delta_nii", False, 1),
)


def stress_comparison(stress: DataFrame) -> DataFrame:
    """The stress test in long form: metric × (Base, Stressed).

    ``change`` = stressed − base for the four ratios (on both rows), NULL
    for ∆EVE and ∆NII. ``display_value`` scales NSFR, CET1 and Tier1 by 100
    as the stress page shows them; LCR stays unscaled.
    """
    rows = []
    for label, base, stressed, is_ratio, scale in COMPARISON_METRICS:
        change = C.nan_to_null(F.col(stressed) - F.col(base)) if is_ratio else F.lit(None).cast("double")
        for condition, source in (("Base", base), ("Stressed", stressed)):
            value = F.col(source)
            rows.append(
                F.struct(
                    F.lit(label).alias("metric"),
                    F.lit(condition).alias("condition"),
                    value.alias("value"),
                    change.alias("change"),
                    (value * F.lit(float(scale)) if scale != 1 else value).alias("display_value"),
                )
            )
    return stress.select("scenario_id", F.inline(F.array(*rows)))


def _grade(value: Column, green: float, amber: float) -> Column:
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value >= green, "green")
        .when(value >= amber, "amber")
        .otherwise("red")
    )


def kpi_scorecard(metrics: DataFrame, settings: Settings = Settings(), scenario_ids: DataFrame | None = None) -> DataFrame:
    """Six graded headline indicators per scenario.

    With ``scenario_ids`` (a one-column ``scenario_id`` frame), exactly those
    scenarios are graded, and one without fact rows gets the values of an
    empty group: every ratio +∞, PV01 and ΔEVE 0.
    """
    m = metrics
    if scenario_ids is not None:
        m = scenario_ids.select("scenario_id").distinct().join(metrics, ["scenario_id"], "left")
    z = {c: C.zero_if_null(F.col(c)) for c in ("hqla", "inflows", "outflows", "asf", "rsf", "rwa", "cet1", "tier1", "total_capital", "total_pv01", "tenor_pv01")}
    net = z["outflows"] - C.capped_inflows(z["inflows"], z["outflows"], settings.lcr_inflow_cap)
    lcr = C.ratio_or_inf(z["hqla"], net)
    nsfr = C.ratio_or_inf(z["asf"], z["rsf"])
    cet1 = C.ratio_or_inf(z["cet1"], z["rwa"])
    total = C.ratio_or_inf(z["total_capital"], z["rwa"])
    tier1_ratio = C.ratio_or_inf(z["tier1"], z["rwa"])
    pv01 = C.dbl(z["tenor_pv01"])
    eve = C.bps_effect(z["total_pv01"], F.lit(rules.KPI_EVE_SHOCK_BPS))
    t = tier1_ratio * C.dbl(z["rwa"])
    r = F.when((z["rwa"] > 0) & (t > 0), eve / t).otherwise(F.lit(0.0))
    eve_status = F.when(r <= rules.KPI_EVE_LIMIT, "green").otherwise("red")
    g = rules.KPI_GRADES
    entries = [
        ("LCR", lcr, _grade(lcr, *g["LCR"])),
        ("NSFR", nsfr, _grade(nsfr, *g["NSFR"])),
        ("CET1 Ratio", cet1, _grade(cet1, *g["CET1 Ratio"])),
        ("Total Capital Ratio", total, _grade(total, *g["Total Capital Ratio"])),
        ("Total PV01", pv01, F.lit(None).cast("string")),
        ("Delta EVE (+200bps)", eve, F.when(eve.isNull(), F.lit(None).cast("string")).otherwise(eve_status)),
    ]
    rows = F.array(
        *[F.struct(F.lit(name).alias("metric"), C.nan_to_null(v).alias("value"), s.alias("status")) for name, v, s in entries]
    )
    return m.select("scenario_id", F.inline(rows))


def limit_monitor(cash_cube: DataFrame, rwa_cube: DataFrame, balance_cube: DataFrame, limits=rules.DAILY_LIMITS) -> DataFrame:
    """Each daily ratio against its minimum; breach = value < minimum.

    LCR and NSFR come from one daily cash-flow aggregate, the capital ratios
    from the daily capital sums. A NULL value has a NULL breach; +∞ never
    breaches and −∞ always does.
    """
    daily = liquidity.daily_flows(cash_cube)
    liq = liquidity.liquidity_trend_from_flows(daily)
    cap = capital.capital_daily(rwa_cube, balance_cube).select("scenario_id", "date", "cet1_ratio", "tier1_ratio")

    def stack(df: DataFrame, wanted: set[str]) -> DataFrame:
        rows = [
            F.struct(F.lit(name).alias("limit_name"), F.col(src).alias("value"), F.lit(float(minimum)).alias("minimum"))
            for name, src, minimum in limits
            if src in wanted
        ]
        return df.select("scenario_id", "date", F.inline(F.array(*rows)))

    out = stack(liq, {"lcr", "nsfr"}).unionByName(stack(cap, {"cet1_ratio", "tier1_ratio"}))
    return out.select("*", (F.col("value") < F.col("minimum")).alias("breach"))


def limit_breach_summary(monitor: DataFrame) -> DataFrame:
    """Per scenario and limit: how often and when the daily ratio breached.

    From the daily limit monitor: ``days`` checked, ``breach_days`` (a NULL
    breach does not count), the first and last breach date (NULL without
    a breach) and the lowest daily value (NULL values skipped).
    """
    breach_date = F.when(F.col("breach"), F.col("date"))
    return monitor.groupBy("scenario_id", "limit_name").agg(
        F.max("minimum").alias("minimum"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("breach")).alias("breach_days"),
        F.min(breach_date).alias("first_breach"),
        F.max(breach_date).alias("last_breach"),
        F.min("value").alias("lowest_value"),
    )


def breach_episodes(monitor: DataFrame) -> DataFrame:
    """Runs of consecutive dates in breach per scenario and limit, from the daily limit monitor.

    Dates without a value neither end a run nor count in it; the next date that
    holds the limit ends it. All dates of a run have as many such dates before
    them, which tells the runs apart. ``ongoing`` runs have none after them.
    """
    limit = Window.partitionBy("scenario_id", "limit_name")  # one row per date
    held = F.when(F.col("breach"), 0).otherwise(1)
    days = monitor.filter(F.col("breach").isNotNull()).withColumns({"run": F.sum(held).over(limit.orderBy("date")), "runs": F.sum(held).over(limit)})
    worst = F.min(F.struct("value", "date"))
    return days.filter("breach").groupBy("scenario_id", "limit_name", "run", "runs").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("breach_days"), worst["value"].alias("worst_value"), worst["date"].alias("worst_date")
    ).select("scenario_id", "limit_name", "first_date", "last_date", "breach_days", "worst_value", "worst_date", (F.col("run") == F.col("runs")).alias("ongoing"))


def reverse_stress_test(runoff: DataFrame, funding: DataFrame, ratios: DataFrame, settings: Settings = Settings(), limits=rules.DAILY_LIMITS) -> DataFrame:
    """The smallest stress that breaks each limit, per scenario.

    ``runoff`` is the result of ``counterparty_runoff_stress``, ``funding`` of
    ``nsfr`` and ``ratios`` of ``capital_ratios``. A stress x multiplies the run-off
    rates by x, takes the share x of stable funding, or raises risk-weighted
    assets by the share x. Every ratio is monotonic in x, so the breaking point is
    solved for directly. It is 0 if the limit is broken without stress and NULL if
    no stress breaks it. The cap on inflows has to be at most 1.
    """
    minimum = {name: float(value) for name, _, value in limits}

    def rows(df: DataFrame, name: str, base: Column, breaking: Column) -> DataFrame:
        least = F.lit(minimum[name])
        stress_at = F.when(base < least, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), breaking))
        return df.select("scenario_id", F.lit(name).alias("limit_name"), least.alias("minimum"), base.alias("base_value"), F.when(breaking.isNotNull() | (base < least), stress_at).alias("breaking_stress"))

    # Net outflows exceed a level once outflows do: by more than the inflows, or by what the cap leaves.
    level = F.greatest(F.lit(0.0), F.col("hqla")) / minimum["LCR"]
    share = 1 - float(settings.lcr_inflow_cap)
    outflows = F.least(level + F.col("inflows"), level / share) if share > 0 else level + F.col("inflows")
    extra = F.col("stressed_outflows") - F.col("outflows")
    nsfr = F.col("nsfr")
    out = rows(runoff, "LCR", F.col("base_lcr"), F.when(extra > 0, (outflows - F.col("outflows")) / extra))
    out = out.unionByName(rows(funding, "NSFR", nsfr, F.when(nsfr < C.INF, 1 - minimum["NSFR"] / nsfr)))
    for name, ratio, _ in limits:
        if ratio in ratios.columns:
            out = out.unionByName(rows(ratios, name, F.col(ratio), F.when(F.col(ratio) < C.INF, F.col(ratio) / minimum[name] - 1)))
    return out
