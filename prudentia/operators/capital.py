"""Capital adequacy: CET1, Tier 1 and total capital ratios, RWA breakdowns.

Capital items and RWA are balances, yet the headline ratios sum them across
all reporting dates, as the capital dashboard does; :func:`capital_daily`
gives the point-in-time view. Item and approach labels match exactly
('cet1' is not 'CET1', 'irb' is its own approach).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prudentia import rules
from prudentia.functions import columns as C
from prudentia.operators.cubes import balance_cube
from prudentia.sources.settings import Settings
from prudentia.sources.tables import conform_scenarios, distinct_rows

ITEM_COLUMNS = {
    "CET1": "cet1",
    "Tier1": "tier1",
    "Total Capital": "total_capital",
    "Total Assets": "total_assets",
    "Total Liabilities": "total_liabilities",
}


def capital_sums(rwa_cube: DataFrame, balance_cube: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Σ RWA and Σ of each named item per scenario (and ``by``), 0 if absent.

    The two cubes are stacked and grouped once; that is a full outer join of
    the two sides without a join, and NULL scenario ids group together.
    """
    by = list(by)
    r = rwa_cube.groupBy("scenario_id", *by).agg(F.sum("rwa").alias("rwa"))
    b = balance_cube.groupBy("scenario_id", *by).agg(
        *[C.sum_if(F.col("item") == item, F.col("amount")).alias(name) for item, name in ITEM_COLUMNS.items()]
    )
    stacked = r.unionByName(b, allowMissingColumns=True)
    measures = ["rwa", *ITEM_COLUMNS.values()]
    return stacked.groupBy("scenario_id", *by).agg(*[C.zero_if_null(F.sum(m)).alias(m) for m in measures])


def capital_ratios(rwa_cube: DataFrame, balance_cube: DataFrame) -> DataFrame:
    """Capital ratios per scenario present in either input.

    Each ratio is the item sum over Σ rwa_amount, or +∞ unless that is > 0.
    """
    s = capital_sums(rwa_cube, balance_cube)
    return s.select(
        "scenario_id",
        C.dbl(F.col("cet1")).alias("cet1"),
        C.dbl(F.col("tier1")).alias("tier1"),
        C.dbl(F.col("total_capital")).alias("total_capital"),
        C.dbl(F.col("rwa")).alias("rwa"),
        C.ratio_or_inf(F.col("cet1"), F.col("rwa")).alias("cet1_ratio"),
        C.ratio_or_inf(F.col("tier1"), F.col("rwa")).alias("tier1_ratio"),
        C.ratio_or_inf(F.col("total_capital"), F.col("rwa")).alias("total_capital_ratio"),
    )


def capital_daily(rwa_cube: DataFrame, balance_cube: DataFrame) -> DataFrame:
    """Per scenario and date in either input: RWA, items and unguarded ratios.

    Nothing is carried forward from earlier days; a ratio over zero RWA is
    ±∞, and 0 / 0 is NULL.
    """
    s = capital_sums(rwa_cube, balance_cube, by=["date"])
    return s.select(
        "scenario_id",
        "date",
        *[C.dbl(F.col(c)).alias(c) for c in ["rwa", *ITEM_COLUMNS.values()]],
        C.ratio_unguarded(F.col("cet1"), F.col("rwa")).alias("cet1_ratio"),
        C.ratio_unguarded(F.col("tier1"), F.col("rwa")).alias("tier1_ratio"),
        C.ratio_unguarded(F.col("total_capital"), F.col("rwa")).alias("total_capital_ratio"),
    )


def capital_rwa_shock(rwa_cube: DataFrame, balance_cube: DataFrame, grid: Sequence[Decimal] = rules.RWA_SHOCK_GRID) -> DataFrame:
    """Capital ratios when RWA rises by each shock of ``grid`` (fractions).

    The grid is a literal array exploded on the per-scenario sums, so any
    number of shocks costs one pass over the data.
    """
    s = capital_sums(rwa_cube, balance_cube)
    shocks = F.array(*[F.lit(Decimal(x)).cast("decimal(3,2)") for x in grid])
    s = s.select("*", F.explode(shocks).alias("rwa_shock"))
    shocked = F.col("rwa") * (F.lit(Decimal(1)) + F.col("rwa_shock"))
    return s.select(
        "scenario_id",
        "rwa_shock",
        C.dbl(shocked).alias("shocked_rwa"),
        C.ratio_or_inf(F.col("cet1"), shocked).alias("cet1_ratio"),
        C.ratio_or_inf(F.col("tier1"), shocked).alias("tier1_ratio"),
        C.ratio_or_inf(F.col("total_capital"), shocked).alias("total_capital_ratio"),
    )


def rwa_by_approach_class(rwa_cube: DataFrame) -> DataFrame:
    """Σ RWA per scenario, approach and asset class; rank 1 is the largest."""
    g = rwa_cube.groupBy("scenario_id", "approach", "asset_class").agg(C.dbl(F.sum("rwa")).alias("rwa"))
    w = Window.partitionBy("scenario_id").orderBy(F.desc("rwa"), F.asc("approach"), F.asc("asset_class"))
    return g.select("scenario_id", "approach", "asset_class", "rwa", F.row_number().over(w).cast("int").alias("rank"))


def rwa_by_approach(rwa_cube: DataFrame) -> DataFrame:
    """Σ RWA per scenario and approach; rank 1 is the largest."""
    g = rwa_cube.groupBy("scenario_id", "approach").agg(C.dbl(F.sum("rwa")).alias("rwa"))
    w = Window.partitionBy("scenario_id").orderBy(F.desc("rwa"), F.asc("approach"))
    return g.select("scenario_id", "approach", "rwa", F.row_number().over(w).cast("int").alias("rank"))


def rwa_hierarchy(rwa_cube: DataFrame) -> DataFrame:
    """RWA at total, approach and leaf level per scenario with shares.

    One grouping-sets aggregation; ``level`` comes from ``grouping_id`` so a
    NULL key is never confused with a subtotal.
    """
    g = rwa_cube.groupingSets(
        [["scenario_id"], ["scenario_id", "approach"], ["scenario_id", "approach", "asset_class"]],
        "scenario_id",
        "approach",
        "asset_class",
    ).agg(F.sum("rwa").alias("rwa"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 3, "total").when(F.col("gid") == 1, "approach").otherwise("leaf")
    total = F.max(F.when(F.col("gid") == 3, F.col("rwa"))).over(Window.partitionBy("scenario_id"))
    return g.select(
        "scenario_id",
        level.alias("level"),
        "approach",
        "asset_class",
        C.dbl(F.col("rwa")).alias("rwa"),
        C.ratio_or_null(F.col("rwa"), total).alias("share"),
    )


def output_floor(rwa_cube: DataFrame, floor_share: Decimal = rules.OUTPUT_FLOOR) -> DataFrame:
    """Basel III output floor test per scenario.

    floor = share × Σ STD RWA; binding when Σ IRB RWA < floor, compared in
    exact decimals so a value on the boundary does not bind.
    """
    s = rwa_cube.groupBy("scenario_id").agg(
        C.zero_if_null(C.sum_if(F.col("approach") == "STD", F.col("rwa"))).alias("std"),
        C.zero_if_null(C.sum_if(F.col("approach") == "IRB", F.col("rwa"))).alias("irb"),
    )
    floor = F.lit(Decimal(floor_share)) * F.col("std")
    return s.select(
        "scenario_id",
        C.dbl(F.col("std")).alias("std_rwa"),
        C.dbl(F.col("irb")).alias("irb_rwa"),
        C.dbl(floor).alias("floor"),
        (F.col("irb") < floor).alias("binding"),
    )


def derive_rwa(rwa: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Recompute each exposure's RWA and capital requirement from its inputs.

    rwa_amount = amount × risk_weight and capital_requirement = amount ×
    risk_weight × ratio (from the unrounded product), both rounded to cents
    half away from zero; ``matches_stored`` flags rows whose stored values
    agree exactly.
    """
    product = F.col("amount") * F.col("risk_weight")
    rwa_amount = F.round(product, 2).cast("decimal(18,2)")
    requirement = F.round(product * F.lit(settings.capital_requirement_ratio), 2).cast("decimal(18,2)")
    projected = rwa.select(
        "id",
        "exposure_id",
        rwa_amount.alias("rwa_amount"),
        requirement.alias("capital_requirement"),
        (rwa_amount.eqNullSafe(F.col("rwa_amount")) & requirement.eqNullSafe(F.col("capital_requirement"))).alias("matches_stored"),
    )
    # copies are alike, so they stay alike after this one-row projection
    return distinct_rows(projected)


FLOW_COLUMNS = ("new_exposures", "size_change", "weight_change")


def rwa_flow_statement(rwa: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Each month's change in risk-weighted assets per scenario, split by cause.

    An exposure stands with its latest row until a later one replaces it, so
    only months with a row change anything: every exposure gives one change
    per such month, and the months in between are filled in after summing.
    opening + new_exposures + size_change + weight_change + other_change =
    closing; what stored amounts do not explain is the other change.
    """
    last = F.max(F.struct("date", "id", "rwa_amount", "amount", "risk_weight")).alias("now")
    rows = conform_scenarios(rwa, scenarios).filter(F.col("date").isNotNull())
    monthly = rows.groupBy("scenario_id", "exposure_id", F.trunc("date", "month").alias("month")).agg(last)
    before = F.lag("now").over(Window.partitionBy("scenario_id", "exposure_id").orderBy("month"))
    now, was = F.col("now"), F.col("was")
    known = was.isNotNull()
    changes = monthly.withColumn("was", before).groupBy("scenario_id", "month").agg(
        F.sum(C.zero_if_null(now.rwa_amount) - C.zero_if_null(was.rwa_amount)).alias("change"),
        C.sum_if(~known, now.rwa_amount).alias("new_exposures"),
        C.sum_if(known, (now.amount - was.amount) * was.risk_weight).alias("size_change"),
        C.sum_if(known, now.amount * (now.risk_weight - was.risk_weight)).alias("weight_change"),
    ).checkpoint()  # one row per scenario and month, read twice below
    end = changes.agg(F.max("month")).first()[0]
    months = F.explode(F.sequence(F.min("month"), F.lit(end).cast("date"), F.expr("interval 1 month"))).alias("month")
    empty = changes.groupBy("scenario_id").agg(months)
    filled = changes.unionByName(empty, allowMissingColumns=True).groupBy("scenario_id", "month").agg(
        *[C.zero_if_null(F.sum(c)).cast("decimal(38,4)").alias(c) for c in ("change", *FLOW_COLUMNS)]
    )
    closing = F.sum("change").over(Window.partitionBy("scenario_id").orderBy("month"))
    explained = F.col("new_exposures") + F.col("size_change") + F.col("weight_change")
    out = filled.withColumn("closing", closing).select(
        "scenario_id", "month", (F.col("closing") - F.col("change")).alias("opening"), *FLOW_COLUMNS,
        (F.col("change") - explained).alias("other_change"), "closing",
    )
    return out.select(*[F.col(c) if c in ("scenario_id", "month") else F.col(c).cast("decimal(38,4)").alias(c) for c in out.columns])


STANDING_ITEMS = {"CET1": "cet1", "Tier1": "tier1", "Total Capital": "total_capital"}


def standing_exposures(rwa: DataFrame, scenarios: DataFrame) -> DataFrame:
    """What each dated row of an exposure adds to the standing amounts of its scenario.

    An exposure stands with its latest row (the largest id on equal dates) until
    a later one replaces it. ``now`` is that row, ``was`` the one it replaces.
    Unknown scenarios are in the group without one. Rows are looked at exposure
    by exposure, so that a busy date is spread over all tasks.
    """
    rows = conform_scenarios(rwa.filter(F.col("date").isNotNull()), scenarios)
    last = F.max(F.struct("id", "rwa_amount", "approach", "asset_class")).alias("now")
    daily = rows.groupBy("scenario_id", "exposure_id", "date").agg(last)
    return daily.withColumn("was", F.lag("now").over(Window.partitionBy("scenario_id", "exposure_id").orderBy("date")))


def capital_carried_forward(rwa: DataFrame, balance_sheet: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Daily capital ratios from standing positions, for each scenario and date with a row in either table.

    ``rwa`` sums the exposures that stand on the date. Each capital item has the
    sum of its postings on its own latest posting date, NULL before the first. A
    ratio is +∞ unless ``rwa`` is positive. Later rows never change earlier dates.
    """
    moved = standing_exposures(rwa, scenarios).groupBy("scenario_id", "date").agg(
        F.sum(C.zero_if_null(F.col("now.rwa_amount")) - C.zero_if_null(F.col("was.rwa_amount"))).alias("change")
    )
    postings = balance_cube(balance_sheet, scenarios, ("date", "item")).filter(F.col("date").isNotNull()).groupBy("scenario_id", "date").agg(
        *[C.sum_if(F.col("item") == item, F.col("amount")).alias(name) for item, name in STANDING_ITEMS.items()]
    )
    items = list(STANDING_ITEMS.values())
    days = moved.unionByName(postings, allowMissingColumns=True).groupBy("scenario_id", "date").agg(*[F.sum(c).alias(c) for c in ("change", *items)])
    so_far = Window.partitionBy("scenario_id").orderBy("date")  # one row per date
    standing = days.select(
        "scenario_id", "date", C.zero_if_null(F.sum("change").over(so_far)).alias("rwa"), *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in items]
    )
    ratios = [F.when(F.col(c).isNotNull(), C.ratio_or_inf(F.col(c), F.col("rwa"))).alias(f"{c}_ratio") for c in items]
    return standing.select("scenario_id", "date", *[C.dbl(F.col(c)).alias(c) for c in ("rwa", *items)], *ratios)
