"""Liquidity: coverage ratio (LCR), stable funding ratio (NSFR) and the gap ladder.

Operators take a cash-flow cube (see :mod:`prudentia.operators.cubes`) built on
at least the keys they list in ``*_KEYS``; one cube built on the union of
keys serves a whole report. Text matches are exact: 'Inflow' and ' outflow'
are neither an inflow nor an outflow, 'level1' is not an HQLA level.

LCR here follows the dashboard's simplified definition: all dates and
maturities count, HQLA rows also count as flows, and no run-off rates or
Level 2 caps apply.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prudentia import rules
from prudentia.functions import columns as C
from prudentia.sources.settings import Settings
from prudentia.sources.tables import bounded_broadcast, join_on_scenario

LCR_KEYS = ("direction", "hqlatype")
NSFR_KEYS = ("direction",)
COMPONENT_KEYS = ("direction", "product")
DAILY_KEYS = ("date", "direction")
GAP_KEYS = ("date", "direction", "maturity_bucket")
COUNTERPARTY_KEYS = ("direction", "counterparty")


def coverage_sums(cube: DataFrame, settings: Settings, by: Sequence[str] = ()) -> DataFrame:
    """Liquid assets after haircuts, outflows and inflows per scenario (and ``by``), 0 if absent."""
    hqla_value = F.col("amount") * (F.lit(Decimal(1)) - C.haircut("hqlatype", settings.haircuts))
    return cube.groupBy("scenario_id", *by).agg(
        C.zero_if_null(C.sum_if(C.is_hqla(), hqla_value)).alias("hqla"),
        C.zero_if_null(C.sum_if(C.is_outflow(), F.col("amount"))).alias("outflows"),
        C.zero_if_null(C.sum_if(C.is_inflow(), F.col("amount"))).alias("inflows"),
    )


def lcr(cube: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Liquidity coverage ratio per scenario (NULL scenario its own group).

    hqla = Σ amount × (1 − haircut) over Level1/2A/2B rows of either direction;
    net_outflows = outflows − min(inflows, cap × outflows);
    lcr = hqla / net_outflows, or +∞ unless net_outflows > 0.
    """
    s = coverage_sums(cube, settings)
    net = F.col("outflows") - C.capped_inflows(F.col("inflows"), F.col("outflows"), settings.lcr_inflow_cap)
    return s.select(
        "scenario_id",
        C.dbl(F.col("hqla")).alias("hqla"),
        C.dbl(F.col("outflows")).alias("outflows"),
        C.dbl(F.col("inflows")).alias("inflows"),
        C.dbl(net).alias("net_outflows"),
        C.ratio_or_inf(F.col("hqla"), net).alias("lcr"),
    )


def lcr_waterfall(cube: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """The LCR bridge as four ordered steps per scenario.

    HQLA (absolute), −outflows (relative), capped inflows (relative) and net
    outflows (total). The total is not the sum of the steps above it.
    """
    s = coverage_sums(cube, settings)
    capped = C.capped_inflows(F.col("inflows"), F.col("outflows"), settings.lcr_inflow_cap)
    def step(n: int, label: str, measure: str, value):
        return F.struct(F.lit(n).alias("step"), F.lit(label).alias("label"), F.lit(measure).alias("measure"), C.dbl(value).alias("value"))

    steps = F.array(
        step(1, "HQLA", "absolute", F.col("hqla")),
        step(2, "Outflows", "relative", -F.col("outflows")),
        step(3, "Inflows (capped)", "relative", capped),
        step(4, "Net Outflows", "total", F.col("outflows") - capped),
    )
    return s.select("scenario_id", F.inline(steps))


def hqla_composition(cube: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per scenario and HQLA level: amounts before and after haircut, shares.

    Shares divide by the scenario's total of the same column (NULL when that
    total is 0); percents are share × 100 rounded half to even, so they need
    not add up to 100.
    """
    post = F.col("amount") * (F.lit(Decimal(1)) - C.haircut("hqlatype", settings.haircuts))
    levels = (
        cube.where(C.is_hqla())
        .groupBy("scenario_id", "hqlatype")
        .agg(F.sum("amount").alias("pre"), F.sum(post).alias("post"))
    )
    w = Window.partitionBy("scenario_id")
    pre_share = C.ratio_or_null(F.col("pre"), F.sum("pre").over(w))
    post_share = C.ratio_or_null(F.col("post"), F.sum("post").over(w))
    return levels.select(
        "scenario_id",
        "hqlatype",
        C.dbl(F.col("pre")).alias("pre_haircut"),
        C.dbl(F.col("post")).alias("post_haircut"),
        pre_share.alias("pre_share"),
        post_share.alias("post_share"),
    ).select(
        "*",
        F.bround(F.col("pre_share") * 100, 0).cast("int").alias("pre_pct"),
        F.bround(F.col("post_share") * 100, 0).cast("int").alias("post_pct"),
    )


def _nsfr_sums(cube: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return cube.groupBy("scenario_id", *by).agg(
        C.zero_if_null(C.sum_if(C.is_inflow(), F.col("asf"))).alias("asf"),
        C.zero_if_null(C.sum_if(C.is_outflow(), F.col("rsf"))).alias("rsf"),
    )


def nsfr(cube: DataFrame) -> DataFrame:
    """Net stable funding ratio per scenario.

    asf = Σ amount × asf_factor over inflows, rsf = Σ amount × rsf_factor over
    outflows, NULL factors skipped; nsfr = asf / rsf, or +∞ unless rsf > 0.
    """
    s = _nsfr_sums(cube)
    return s.select(
        "scenario_id",
        C.dbl(F.col("asf")).alias("asf"),
        C.dbl(F.col("rsf")).alias("rsf"),
        C.ratio_or_inf(F.col("asf"), F.col("rsf")).alias("nsfr"),
    )


def _sides(cube: DataFrame) -> DataFrame:
    side = F.when(C.is_inflow(), F.lit("asf")).when(C.is_outflow(), F.lit("rsf"))
    return cube.where(C.is_inflow() | C.is_outflow()).withColumn("side", side)


def nsfr_components(cube: DataFrame) -> DataFrame:
    """Stable funding per scenario, side ('asf'/'rsf') and exact product text."""
    value = F.when(F.col("side") == "asf", F.col("asf")).otherwise(F.col("rsf"))
    return (
        _sides(cube)
        .groupBy("scenario_id", "side", "product")
        .agg(C.zero_if_null(F.sum(value)).alias("value"))
        .select("scenario_id", "side", "product", C.dbl(F.col("value")).alias("value"))
    )


def nsfr_mean_weights(cube: DataFrame) -> DataFrame:
    """Unweighted mean funding factor per scenario, side and product.

    mean_pct is the whole part of mean × 100, computed exactly (0.29 → 29)
    and truncated toward zero.
    """
    asf = F.col("side") == "asf"
    fsum = F.when(asf, F.col("asf_factor_sum")).otherwise(F.col("rsf_factor_sum"))
    fn = F.when(asf, F.col("asf_factor_n")).otherwise(F.col("rsf_factor_n"))
    g = _sides(cube).groupBy("scenario_id", "side", "product").agg(F.sum(fsum).alias("fsum"), F.sum(fn).alias("fn"))
    mean = F.when(F.col("fn") > 0, C.dbl(F.col("fsum")) / C.dbl(F.col("fn")))
    pct = F.when(F.col("fn") > 0, F.expr("(fsum * 100) div fn").cast("int"))
    return g.select("scenario_id", "side", "product", mean.alias("mean_factor"), pct.alias("mean_pct"))


def daily_flows(cube: DataFrame) -> DataFrame:
    """Per scenario and date with an inflow or outflow: Σ inflows and outflows.

    Also carries the day's ASF and RSF, so the daily LCR and NSFR come from
    one aggregate.
    """
    return (
        cube.where(C.is_inflow() | C.is_outflow())
        .groupBy("scenario_id", "date")
        .agg(
            C.zero_if_null(C.sum_if(C.is_inflow(), F.col("amount"))).alias("inflows"),
            C.zero_if_null(C.sum_if(C.is_outflow(), F.col("amount"))).alias("outflows"),
            C.zero_if_null(C.sum_if(C.is_inflow(), F.col("asf"))).alias("asf"),
            C.zero_if_null(C.sum_if(C.is_outflow(), F.col("rsf"))).alias("rsf"),
        )
    )


def daily_hqla(scenario_id, table: dict[int, float] | None = None, fallback: float | None = None):
    """The stand-in liquid-asset amount of the daily LCR for a scenario id."""
    table = rules.DAILY_HQLA if table is None else table
    fallback = rules.DAILY_HQLA_FALLBACK if fallback is None else fallback
    expr = None
    for sid, value in table.items():
        cond = scenario_id == F.lit(sid)
        expr = F.when(cond, F.lit(float(value))) if expr is None else expr.when(cond, F.lit(float(value)))
    return F.lit(float(fallback)) if expr is None else expr.otherwise(F.lit(float(fallback)))


def _daily_lcr_columns(cap: Decimal = rules.DAILY_INFLOW_CAP, hqla_table=None, hqla_fallback=None):
    capped = C.capped_inflows(F.col("inflows"), F.col("outflows"), cap)
    net = F.col("outflows") - capped
    hqla = daily_hqla(F.col("scenario_id"), hqla_table, hqla_fallback)
    lcr_value = F.when(net != 0, hqla / C.dbl(net)).otherwise(F.lit(C.INF))
    return capped, net, hqla, lcr_value


def lcr_daily_from_flows(daily: DataFrame, cap: Decimal = rules.DAILY_INFLOW_CAP, hqla_table=None, hqla_fallback=None) -> DataFrame:
    capped, net, hqla, lcr_value = _daily_lcr_columns(cap, hqla_table, hqla_fallback)
    return daily.select(
        "scenario_id",
        "date",
        C.dbl(F.col("inflows")).alias("inflows"),
        C.dbl(F.col("outflows")).alias("outflows"),
        C.dbl(capped).alias("capped_inflows"),
        C.dbl(net).alias("net_outflows"),
        hqla.alias("hqla"),
        lcr_value.alias("lcr"),
        C.dbl(F.col("inflows") - F.col("outflows")).alias("net_cashflow"),
    )


def lcr_daily(cube: DataFrame, cap: Decimal = rules.DAILY_INFLOW_CAP, hqla_table=None, hqla_fallback=None) -> DataFrame:
    """Daily LCR per scenario with a fixed stand-in HQLA per scenario id.

    Inflows are capped at 75% of the day's outflows; lcr is +∞ when net
    outflows are 0 (a negative net gives a negative ratio, as computed).
    """
    return lcr_daily_from_flows(daily_flows(cube), cap, hqla_table, hqla_fallback)


def nsfr_daily_from_flows(daily: DataFrame) -> DataFrame:
    return daily.select(
        "scenario_id",
        "date",
        C.dbl(F.col("asf")).alias("asf"),
        C.dbl(F.col("rsf")).alias("rsf"),
        C.ratio_or_null(F.col("asf"), F.col("rsf")).alias("nsfr"),
    )


def nsfr_daily(cube: DataFrame) -> DataFrame:
    """Daily NSFR per scenario; NULL when the day's RSF is 0."""
    return nsfr_daily_from_flows(daily_flows(cube))


def liquidity_trend(cube: DataFrame) -> DataFrame:
    """Daily LCR and NSFR side by side.

    Both ratios have the same (scenario, date) keys, so instead of joining
    two daily tables this reads them off one daily aggregate.
    """
    return liquidity_trend_from_flows(daily_flows(cube))


def liquidity_trend_from_flows(daily: DataFrame) -> DataFrame:
    _, _, _, lcr_value = _daily_lcr_columns()
    return daily.select(
        "scenario_id",
        "date",
        lcr_value.alias("lcr"),
        C.ratio_or_null(F.col("asf"), F.col("rsf")).alias("nsfr"),
    )


def lcr_latest(cube: DataFrame) -> DataFrame:
    """The daily LCR on each scenario's greatest reporting date."""
    return lcr_latest_from_daily(lcr_daily(cube))


def lcr_latest_from_daily(daily_lcr: DataFrame) -> DataFrame:
    return daily_lcr.groupBy("scenario_id").agg(
        F.max("date").alias("latest_date"), F.max_by("lcr", "date").alias("lcr")
    )


def daily_cap_factors(cube: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per scenario and date: I, O and the capped inflow m = min(I, cap × O)."""
    d = daily_flows(cube)
    return d.select(
        "scenario_id",
        "date",
        F.col("inflows").alias("day_inflows"),
        F.col("outflows").alias("day_outflows"),
        C.capped_inflows(F.col("inflows"), F.col("outflows"), settings.lcr_inflow_cap).alias("day_capped"),
    )


def capped_amount(amount, direction, day_inflows, day_capped):
    """An inflow scaled by min(I, cap × O) / I (0 unless I > 0); an outflow negated."""
    inflow = F.when(day_inflows > 0, C.dbl(amount) * C.dbl(day_capped) / C.dbl(day_inflows)).otherwise(F.lit(0.0))
    return F.when(C.is_inflow(direction), inflow).otherwise(-C.dbl(amount))


def cashflow_gap(cube: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Net capped cash flow per scenario, date and liquidity-ladder bucket.

    Sums are taken per bucket first; the day's cap factor then applies to
    those few rows through a window over (scenario, date), so only
    aggregated rows are shuffled:
    gap = Σ inflows × min(I, cap × O) / I − Σ outflows.
    """
    b = (
        cube.where(C.is_inflow() | C.is_outflow())
        .groupBy("scenario_id", "date", F.col("maturity_bucket").alias("bucket"))
        .agg(
            C.zero_if_null(C.sum_if(C.is_inflow(), F.col("amount"))).alias("b_in"),
            C.zero_if_null(C.sum_if(C.is_outflow(), F.col("amount"))).alias("b_out"),
        )
    )
    w = Window.partitionBy("scenario_id", "date")
    day_in = F.sum("b_in").over(w)
    day_out = F.sum("b_out").over(w)
    b = b.select("*", day_in.alias("i"), day_out.alias("o"))
    m = C.capped_inflows(F.col("i"), F.col("o"), settings.lcr_inflow_cap)
    scaled = F.when(F.col("i") > 0, C.dbl(F.col("b_in")) * C.dbl(m) / C.dbl(F.col("i"))).otherwise(F.lit(0.0))
    return b.select("scenario_id", "date", "bucket", (scaled - C.dbl(F.col("b_out"))).alias("gap"))


BUCKET_ORDER = [label for label, _, _ in rules.MATURITY_LADDER] + [rules.MATURITY_LADDER_REST]


def cumulative_gap(gap: DataFrame) -> DataFrame:
    """The gap ladder with its running total per scenario and date.

    Buckets run from the shortest maturity to the longest (``bucket_order``
    1 to 6); ``cumulative_gap`` adds each bucket's gap to those before it,
    so the first bucket where it turns negative is the day's survival
    horizon. The window runs over the aggregated ladder (at most six rows
    per scenario and day) and shares the ladder's (scenario, date)
    partitioning, so it adds no shuffle.
    """
    order = F.array_position(F.array(*[F.lit(b) for b in BUCKET_ORDER]), F.col("bucket")).cast("int")
    w = Window.partitionBy("scenario_id", "date").orderBy("bucket_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ladder = gap.select("scenario_id", "date", "bucket", order.alias("bucket_order"), "gap")
    return ladder.select("*", F.sum("gap").over(w).alias("cumulative_gap"))


def survival_horizon(cumulative: DataFrame) -> DataFrame:
    """Per scenario and date: the first ladder bucket where the cumulative gap turns negative.

    Takes :func:`cumulative_gap` rows. ``horizon_bucket`` / ``horizon_order``
    are NULL when the running total never goes below 0 that day;
    ``lowest_cumulative_gap`` is the day's minimum running total. The
    grouping keys equal the ladder window's, so no further shuffle is needed.
    """
    labels = F.array(*[F.lit(b) for b in BUCKET_ORDER])
    day = cumulative.groupBy("scenario_id", "date").agg(
        F.min(F.when(F.col("cumulative_gap") < 0, F.col("bucket_order"))).alias("horizon_order"),
        F.min("cumulative_gap").alias("lowest_cumulative_gap"),
    )
    return day.select(
        "scenario_id",
        "date",
        F.when(F.col("horizon_order").isNotNull(), F.element_at(labels, F.col("horizon_order"))).alias("horizon_bucket"),
        "horizon_order",
        "lowest_cumulative_gap",
    )


def counterparty_flows(cube: DataFrame) -> DataFrame:
    """Inflows and outflows per scenario and counterparty type (exact text).

    Only rows whose direction is exactly 'inflow' or 'outflow' count.
    ``net_flow`` = inflows − outflows; ``outflow_share`` = the type's share
    of the scenario's outflows (NULL when those are 0), the split a
    run-off stress by counterparty starts from.
    """
    s = (
        cube.where(C.is_inflow() | C.is_outflow())
        .groupBy("scenario_id", "counterparty")
        .agg(
            C.zero_if_null(C.sum_if(C.is_inflow(), F.col("amount"))).alias("inflows"),
            C.zero_if_null(C.sum_if(C.is_outflow(), F.col("amount"))).alias("outflows"),
        )
    )
    total = F.sum("outflows").over(Window.partitionBy("scenario_id"))
    return s.select(
        "scenario_id",
        "counterparty",
        C.dbl(F.col("inflows")).alias("inflows"),
        C.dbl(F.col("outflows")).alias("outflows"),
        C.dbl(F.col("inflows") - F.col("outflows")).alias("net_flow"),
        C.ratio_or_null(F.col("outflows"), total).alias("outflow_share"),
    )


def cashflow_gap_matrix(gap: DataFrame, dates: Sequence | None = None) -> DataFrame:
    """The gap ladder as buckets × dates with 0 in empty cells.

    One row per scenario and observed bucket, one column per date (ISO text).
    Pass ``dates`` to fix the columns; otherwise the observed dates are
    discovered by a small distinct query. ``bucket_order`` gives the ladder
    position for display.
    """
    g = gap.withColumn("day", F.date_format("date", "yyyy-MM-dd"))
    values = None if dates is None else [str(d) for d in dates]
    pivoted = g.groupBy("scenario_id", "bucket").pivot("day", values).agg(F.sum("gap"))
    day_cols = [c for c in pivoted.columns if c not in ("scenario_id", "bucket")]
    order = F.array_position(F.array(*[F.lit(x) for x in BUCKET_ORDER]), F.col("bucket")).cast("int")
    return pivoted.na.fill(0.0, subset=day_cols).select("scenario_id", "bucket", order.alias("bucket_order"), *sorted(day_cols))


RUNOFF_KEYS = ("direction", "hqlatype", "counterparty")


def counterparty_runoff_stress(cube: DataFrame, rates: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Coverage per scenario when each counterparty type withdraws more.

    ``rates`` (counterparty, runoff_rate) gives the extra share of a type's
    outflows that is withdrawn; types match exactly, and one without a rate
    withdraws nothing extra. The cap on inflows follows the stressed outflows.
    """
    named = bounded_broadcast(rates.select(F.col("counterparty").alias("_rated"), "runoff_rate"))
    rated = cube.join(named, cube["counterparty"] == F.col("_rated"), "left")
    extra = F.col("amount") * F.coalesce("runoff_rate", F.lit(Decimal(0)))
    sums = rated.groupBy("scenario_id").agg(
        C.zero_if_null(C.sum_if(C.is_outflow(), extra)).alias("extra"),
        C.zero_if_null(C.sum_if(C.is_outflow() & F.col("runoff_rate").isNull(), F.col("amount"))).alias("unrated_outflows"),
    )
    joined = join_on_scenario(coverage_sums(cube, settings), sums)
    joined = joined.withColumn("stressed", (F.col("outflows") + F.col("extra")).cast("decimal(28,4)"))
    net, stressed_net = (F.col(out) - C.capped_inflows(F.col("inflows"), F.col(out), settings.lcr_inflow_cap) for out in ("outflows", "stressed"))
    return joined.select(
        "scenario_id",
        *(C.dbl(F.col(c)).alias(c) for c in ("hqla", "outflows", "inflows", "unrated_outflows")),
        C.dbl(F.col("stressed")).alias("stressed_outflows"),
        C.dbl(stressed_net).alias("stressed_net_outflows"),
        C.ratio_or_inf(F.col("hqla"), net).alias("base_lcr"),
        C.ratio_or_inf(F.col("hqla"), stressed_net).alias("stressed_lcr"),
    )


REGULATORY_KEYS = ("date", "direction", "hqlatype", "maturity_bucket")


def regulatory_lcr(cube: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Coverage ratio per scenario and date with level caps and a horizon of 30 days.

    Only as much of Level 2A and 2B counts as the caps on their share of all
    liquid assets allow, Level 2A first. Both caps depend on the total, so they
    are solved for it: with shares a and b, Level 2 is at most a / (1 − a) of
    Level 1, and Level 2B at most b / (1 − b) of the others. A missing or negative
    stock is 0. Overdue flows and those without a maturity are not due within 30 days.
    """
    value = F.col("amount") * (F.lit(Decimal(1)) - C.haircut("hqlatype", settings.haircuts))
    stock = {level: F.greatest(F.lit(0.0), C.dbl(C.zero_if_null(C.sum_if(F.col("hqlatype") == level, value)))) for level in rules.HQLA_LEVELS}
    due = F.col("maturity_bucket").isin(*rules.LCR_HORIZON)
    sums = cube.groupBy("scenario_id", "date").agg(
        stock["Level1"].alias("level1"),
        stock["Level2A"].alias("stock_2a"),
        stock["Level2B"].alias("stock_2b"),
        C.zero_if_null(C.sum_if(C.is_inflow() & due, F.col("amount"))).alias("inflows"),
        C.zero_if_null(C.sum_if(C.is_outflow() & due, F.col("amount"))).alias("outflows"),
    )
    cap2, cap2b = (share / (1 - share) for share in (rules.LEVEL2_CAP, rules.LEVEL2B_CAP))
    room = cap2 * F.col("level1")
    sums = sums.withColumn("level2a", F.least(F.col("stock_2a"), room))
    sums = sums.withColumn("level2b", F.least(F.col("stock_2b"), room - F.col("level2a"), cap2b * (F.col("level1") + F.col("level2a"))))
    hqla = F.col("level1") + F.col("level2a") + F.col("level2b")
    net = F.col("outflows") - C.capped_inflows(F.col("inflows"), F.col("outflows"), settings.lcr_inflow_cap)
    flows = [C.dbl(value).alias(name) for name, value in (("inflows", F.col("inflows")), ("outflows", F.col("outflows")), ("net_outflows", net))]
    return sums.select("scenario_id", "date", "level1", "level2a", "level2b", hqla.alias("hqla"), *flows, C.ratio_or_inf(hqla, net).alias("lcr"))


def rolling_outflow_peak(cube: DataFrame, days: int = 30) -> DataFrame:
    """Net outflow over the last ``days`` calendar days per scenario and date with flows, and its peak so far.

    Flows are summed per date first, so the windows run over dates only.
    ``peak_date`` is the earliest date with the peak.
    """
    net = daily_flows(cube).select("scenario_id", "date", (F.col("outflows") - F.col("inflows")).cast("decimal(38,2)").alias("net"))
    by_date = Window.partitionBy("scenario_id").orderBy(F.unix_date("date"))
    rolled = net.withColumn("net_outflow_30d", F.sum("net").over(by_date.rangeBetween(1 - days, 0)).cast("decimal(38,2)"))
    peak = F.max(F.struct("net_outflow_30d", -F.unix_date("date"), "date")).over(by_date)
    return rolled.withColumn("peak", peak).select("scenario_id", "date", "net_outflow_30d", F.col("peak.net_outflow_30d").alias("peak_outflow_30d"), F.col("peak.date").alias("peak_date"))
