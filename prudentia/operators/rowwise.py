"""Row-level projections of the fact tables and the scenario lookup.

These take rows as loaded and keep one output row per id, adding a derived
value: an HQLA value after haircut, funding weights, a signed amount, a
ladder bucket, or an inflow scaled by its day's cap. All are native column
expressions; the only join is with a small, size-checked table of day
factors for the capped flows.

Each projection keeps the id and reads only its own row, so re-sent copies
(alike in every column) stay alike after it. Copies are therefore removed
after projecting: the scan reads only the columns in use, and the
deduplicating shuffle carries only the output columns.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prudentia.functions import columns as C
from prudentia.operators import liquidity
from prudentia.sources.settings import Settings
from prudentia.sources.tables import conform_scenarios, counted_broadcast, distinct_rows


def hqla_haircut(cashflows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Value of each Level1/2A/2B row after its level's haircut, sign kept."""
    h = C.haircut("hqlatype", settings.haircuts)
    projected = cashflows.where(C.is_hqla()).select(
        "id",
        "scenario_id",
        "hqlatype",
        C.dbl(F.col("amount")).alias("amount"),
        C.dbl(h).alias("haircut"),
        C.dbl(F.col("amount") * (F.lit(Decimal(1)) - h)).alias("hqla_value"),
    )
    return distinct_rows(projected)


def funding_weights(cashflows: DataFrame) -> DataFrame:
    """ASF weight on inflows, RSF weight on outflows, 0 on the other side.

    A NULL factor on the counted side gives NULL; factors are used as
    stored, even above 1.
    """
    asf = F.when(C.is_inflow(), C.dbl(F.col("amount") * F.col("asf_factor"))).otherwise(F.lit(0.0))
    rsf = F.when(C.is_outflow(), C.dbl(F.col("amount") * F.col("rsf_factor"))).otherwise(F.lit(0.0))
    projected = cashflows.select("id", "scenario_id", "date", "product", "direction", asf.alias("asf"), rsf.alias("rsf"))
    return distinct_rows(projected)


def signed_amount(cashflows: DataFrame) -> DataFrame:
    """+amount for direction exactly 'inflow', otherwise −amount."""
    projected = cashflows.select("id", "scenario_id", "direction", C.signed_amount().cast("decimal(18,2)").alias("signed_amount"))
    return distinct_rows(projected)


def maturity_bucket(cashflows: DataFrame) -> DataFrame:
    """Liquidity-ladder bucket from days to maturity (stored bucket ignored)."""
    days = C.days_to_maturity()
    projected = cashflows.select("id", "scenario_id", "date", days.cast("int").alias("days"), C.maturity_bucket(days).alias("bucket"))
    return distinct_rows(projected)


def repricing_bucket(cashflows: DataFrame) -> DataFrame:
    """Repricing bucket from days to maturity; overdue flows in '0-7d'."""
    days = C.days_to_maturity()
    projected = cashflows.select("id", "scenario_id", days.cast("int").alias("days"), C.repricing_bucket(days).alias("repricing_bucket"))
    return distinct_rows(projected)


def curve_bucket(cashflows: DataFrame) -> DataFrame:
    """Yield-curve tenor from days to maturity and the flow's signed amount."""
    days = C.days_to_maturity()
    projected = cashflows.select(
        "id",
        "scenario_id",
        days.cast("int").alias("days"),
        C.curve_bucket(days).alias("tenor"),
        C.signed_amount().cast("decimal(18,2)").alias("signed_amount"),
    )
    return distinct_rows(projected)


def day_cap_factors(cashflows: DataFrame, scenarios: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per stored scenario id and date: the conformed id, I and min(I, cap × O).

    Day totals are taken per conformed scenario (orphan ids pooled into
    NULL), then mapped back to each stored id so rows can look them up
    without being conformed themselves.
    """
    flows = cashflows.where(C.is_inflow() | C.is_outflow())
    raw = flows.groupBy(F.col("scenario_id").alias("raw_scenario_id"), "date").agg(
        C.zero_if_null(C.sum_if(C.is_inflow(), F.col("amount"))).alias("i"),
        C.zero_if_null(C.sum_if(C.is_outflow(), F.col("amount"))).alias("o"),
    )
    mapped = conform_scenarios(raw.withColumn("scenario_id", F.col("raw_scenario_id")), scenarios)
    day = mapped.groupBy(F.col("scenario_id").alias("day_scenario_id"), F.col("date").alias("day_date")).agg(
        F.sum("i").alias("day_inflows"), F.sum("o").alias("day_outflows")
    )
    day = day.withColumn("day_capped", C.capped_inflows(F.col("day_inflows"), F.col("day_outflows"), settings.lcr_inflow_cap))
    keys = mapped.select("raw_scenario_id", "date", "scenario_id")
    cond = F.col("scenario_id").eqNullSafe(F.col("day_scenario_id")) & (F.col("date") == F.col("day_date"))
    return keys.join(day, cond).select("raw_scenario_id", "date", "scenario_id", "day_inflows", "day_capped")


def capped_cashflows(spark: SparkSession, cashflows: DataFrame, scenarios: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Each inflow or outflow after the daily inflow cap.

    An inflow becomes amount × min(I, cap × O) / I (0 unless I > 0), where I
    and O are its scenario's and day's totals; an outflow becomes −amount.

    The day factors are small (one row per scenario and date). They are
    checkpointed, counted, and broadcast only under the size limit, so the
    row-level data is never shuffled by day: a busy quarter-end day would
    otherwise land in one task.
    """
    flows = distinct_rows(cashflows.where(C.is_inflow() | C.is_outflow()), "id", ("scenario_id", "date", "direction"), ("amount",))
    factors = day_cap_factors(flows, scenarios, settings).select(
        F.col("raw_scenario_id").alias("f_raw_scenario_id"),
        F.col("date").alias("f_date"),
        F.col("scenario_id").alias("f_scenario_id"),
        "day_inflows",
        "day_capped",
    ).checkpoint()
    factors = counted_broadcast(factors)
    rows = cashflows.where(C.is_inflow() | C.is_outflow())
    cond = F.col("scenario_id").eqNullSafe(F.col("f_raw_scenario_id")) & (F.col("date") == F.col("f_date"))
    projected = rows.join(factors, cond, "left").select(
        "id",
        F.col("f_scenario_id").alias("scenario_id"),
        "date",
        "direction",
        liquidity.capped_amount(F.col("amount"), F.col("direction"), F.col("day_inflows"), F.col("day_capped")).alias("capped_amount"),
    )
    return distinct_rows(projected)


def scenario_lookup(scenarios: DataFrame) -> DataFrame:
    """Each distinct scenario name (exact text) → the largest id carrying it.

    ``description`` is that scenario's description as stored; ``name_count``
    counts the scenarios sharing the name. NULL names are left out.
    """
    return (
        scenarios.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.max("id").alias("scenario_id"),
            F.max_by("description", "id").alias("description"),
            F.count(F.lit(1)).alias("name_count"),
        )
    )
