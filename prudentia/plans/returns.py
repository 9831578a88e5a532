"""Regulatory returns: month-end lines per scenario, and stored scenarios run over the whole book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prudentia.functions import columns as C
from prudentia.operators import capital, liquidity, rates
from prudentia.operators.cubes import balance_cube, cashflow_cube, position_cube
from prudentia.plans.reports import pooled_facts
from prudentia.sources.settings import Settings
from prudentia.sources.tables import distinct_rows, join_on_scenario

CAPITAL_LINES = ("rwa", "cet1", "tier1", "total_capital", "cet1_ratio", "tier1_ratio", "total_capital_ratio")


def _filled(rows: DataFrame, keys: list[str], ends: list) -> DataFrame:
    """A row for each of ``keys`` and every month end from its first on; months without one have NULLs."""
    later = F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e >= F.col("first"))
    empty = rows.groupBy(*keys).agg(F.min("as_of").alias("first")).select(*keys, F.explode(later).alias("as_of"))
    return rows.unionByName(empty, allowMissingColumns=True)


def credit_lines(rwa: DataFrame, scenarios: DataFrame, ends: list, as_of) -> DataFrame:
    """Standing risk-weighted assets per scenario, approach and asset class at each month end.

    Every dated row adds its amount to its own line and takes that of the row it
    replaces from that row's line. Lines on which no exposure stands are left out.
    """
    moves = capital.standing_exposures(rwa, scenarios)
    sides = F.array(F.struct(F.col("now").alias("row"), F.lit(1).alias("sign")), F.struct(F.col("was").alias("row"), F.lit(-1).alias("sign")))
    each = moves.select("scenario_id", as_of.alias("as_of"), F.inline(sides)).filter(F.col("row").isNotNull())
    line = F.concat_ws("/", "row.approach", "row.asset_class").alias("line")
    monthly = each.groupBy("scenario_id", line, "as_of").agg(F.sum(C.zero_if_null(F.col("row.rwa_amount")) * F.col("sign")).alias("change"), F.sum("sign").alias("exposures"))
    totals = _filled(monthly, ["scenario_id", "line"], ends).groupBy("scenario_id", "line", "as_of").agg(F.sum("change").alias("change"), F.sum("exposures").alias("exposures"))
    so_far = Window.partitionBy("scenario_id", "line").orderBy("as_of")
    standing = totals.select("as_of", "scenario_id", F.lit("credit").alias("template"), "line", F.sum("change").over(so_far).alias("amount"), F.sum("exposures").over(so_far).alias("exposures"))
    return standing.filter("exposures > 0").drop("exposures")


def month_end_return(spark: SparkSession, facts: dict[str, DataFrame], scenarios: DataFrame, settings: Settings, out_dir: str) -> DataFrame:
    """Each month's return as of its latest date, beside the value in the return before.

    Liquidity and funding lines need flows on that date. Capital and credit lines
    come from what stands then. The job fails if a scenario's credit lines don't
    add up to its risk-weighted assets. Each return is a part of its own below
    ``<out>/returns``; a rerun replaces it.
    """
    dates = None
    for table in ("cashflows", "rwa", "balance_sheet"):
        part = facts[table].select("date")
        dates = part if dates is None else dates.unionByName(part)
    # One date per month; they become literals.
    ends = [r[0] for r in dates.filter("date is not null").groupBy(F.trunc("date", "month")).agg(F.max("date").alias("end")).orderBy("end").select("end").collect()]
    if not ends:
        return spark.createDataFrame([], "as_of date, scenario_id int, template string, line string, value double, previous_value double")
    as_of = F.element_at(F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e >= F.col("date")), 1)
    on_end = F.col("date").isin(ends)

    def lines(df: DataFrame, template: str, names: tuple[str, ...]) -> DataFrame:
        return df.unpivot(["as_of", "scenario_id"], list(names), "line", "value").withColumn("template", F.lit(template))

    last_days = facts["cashflows"].filter(on_end)
    cover = liquidity.regulatory_lcr(cashflow_cube(last_days, scenarios, liquidity.REGULATORY_KEYS), settings).withColumnRenamed("date", "as_of")
    funding = liquidity.nsfr_daily(cashflow_cube(last_days, scenarios, liquidity.DAILY_KEYS)).withColumnRenamed("date", "as_of")
    daily = capital.capital_carried_forward(facts["rwa"], facts["balance_sheet"], scenarios)
    latest = daily.groupBy("scenario_id", as_of.alias("as_of")).agg(F.max_by(F.struct(*CAPITAL_LINES), "date").alias("standing"))
    kept = _filled(latest, ["scenario_id"], ends).groupBy("scenario_id", "as_of").agg(F.first("standing", ignorenulls=True).alias("standing"))
    kept = kept.withColumn("standing", F.last("standing", ignorenulls=True).over(Window.partitionBy("scenario_id").orderBy("as_of"))).select("scenario_id", "as_of", "standing.*").checkpoint()
    credit = credit_lines(facts["rwa"], scenarios, ends, as_of).checkpoint()
    _check_credit(kept, credit)
    parts = [
        lines(cover, "liquidity", ("hqla", "net_outflows", "lcr")),
        lines(funding, "funding", ("asf", "rsf", "nsfr")),
        lines(kept, "capital", CAPITAL_LINES),
        credit.withColumn("value", C.dbl(F.col("amount"))).drop("amount"),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    number = F.array_position(F.array(*[F.lit(e) for e in ends]), F.col("as_of"))
    before = F.lag(F.struct(number.alias("number"), "value")).over(Window.partitionBy("scenario_id", "template", "line").orderBy("as_of"))
    full = every.withColumn("before", before).select("as_of", "scenario_id", "template", "line", "value", F.when(F.col("before.number") == number - 1, F.col("before.value")).alias("previous_value"))
    path = f"{out_dir}/returns"
    full.write.mode("overwrite").partitionBy("as_of").parquet(path)
    return spark.read.schema(full.schema).parquet(path).select(*full.columns)


def _check_credit(capitals: DataFrame, credit: DataFrame) -> None:
    sums = capitals.select("as_of", "scenario_id", "rwa").unionByName(credit.select("as_of", "scenario_id", (-C.dbl(F.col("amount"))).alias("rwa")))
    largest = F.max(F.abs("rwa"))
    wrong = sums.groupBy("as_of", "scenario_id").agg(F.sum("rwa").alias("gap"), largest.alias("size")).filter("abs(gap) > 0.005 + size * 1e-12").first()
    if wrong:
        raise ValueError(f"credit lines of scenario {wrong.scenario_id} on {wrong.as_of} are off risk-weighted assets by {-wrong.gap}")


def scenario_shock_run(facts: dict[str, DataFrame], scenarios: DataFrame, settings: Settings) -> DataFrame:
    """Headline figures of the whole book under each stored scenario's own shocks; a missing shock is 0.

    The liquidity shock raises outflows and takes its share of stable funding, the
    credit shock adds to every exposure's risk-weighted amount, and the rate shift
    revalues all positions. The book is summed once for all scenarios.
    """
    pooled = pooled_facts(facts)
    cash = cashflow_cube(pooled["cashflows"], scenarios, liquidity.LCR_KEYS).checkpoint()
    book = balance_cube(pooled["balance_sheet"], scenarios).checkpoint()
    exposures = distinct_rows(facts["rwa"], "id", [], ["rwa_amount", "amount"]).agg(F.lit(None).cast("int").alias("scenario_id"), F.sum("rwa_amount").alias("weighted"), F.sum("amount").alias("exposed"))
    shocks = {c: C.zero_if_null(F.col(c)).alias(c) for c in ("liquidity_shock", "credit_shock", "ir_shift")}
    # One row per scenario that a user has defined; the shifts become literals.
    shifted = scenarios.select("id", shocks["ir_shift"]).collect()
    moved = rates.eve_outlier_test(position_cube(pooled["irrbb"], scenarios), book, settings, {str(r.id): (float(r.ir_shift),) * 5 for r in shifted})
    moved = moved.select(F.col("shock_name").cast("int").alias("id"), "delta_eve", "loss_ratio", "breach")
    out = scenarios.select("id", "name", *shocks.values(), F.lit(None).cast("int").alias("scenario_id"))
    sums = liquidity.coverage_sums(cash, settings)
    funding = liquidity.nsfr(cash).select("scenario_id", "nsfr")
    items = book.groupBy("scenario_id").agg(*[C.sum_if(F.col("item") == item, F.col("amount")).alias(name) for item, name in (("CET1", "cet1"), ("Tier1", "tier1"))])
    for part in (sums, funding, exposures, items):
        out = join_on_scenario(out, part, "left")
    out = out.join(moved, "id", "left")
    amounts = {c: C.zero_if_null(F.col(c)) for c in ("hqla", "inflows", "outflows", "weighted", "exposed", "cet1", "tier1")}
    raised = (amounts["outflows"].cast("decimal(26,2)") * (1 + F.col("liquidity_shock") / 100).cast("decimal(10,6)")).cast("decimal(34,6)")
    net = raised - C.capped_inflows(amounts["inflows"], raised, settings.lcr_inflow_cap)
    weighted = amounts["weighted"].cast("decimal(26,2)") + (amounts["exposed"].cast("decimal(26,2)") * F.col("credit_shock").cast("decimal(7,2)")).cast("decimal(32,4)") / 10000
    return out.select(
        F.col("id").alias("scenario_id"),
        "name",
        C.ratio_or_inf(amounts["hqla"], net).alias("lcr"),
        C.nan_to_null(F.coalesce("nsfr", F.lit(C.INF)) * (1 - C.dbl(F.col("liquidity_shock")) / 100)).alias("nsfr"),
        C.dbl(weighted).alias("rwa"),
        C.ratio_or_inf(amounts["cet1"], weighted).alias("cet1_ratio"),
        C.ratio_or_inf(amounts["tier1"], weighted).alias("tier1_ratio"),
        F.coalesce("delta_eve", F.lit(0.0)).alias("delta_eve"),
        F.coalesce("loss_ratio", F.lit(0.0)).alias("loss_ratio"),
        F.coalesce("breach", F.lit(False)).alias("breach"),
    )
