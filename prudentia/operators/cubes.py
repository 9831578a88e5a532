"""Additive pre-aggregations ("cubes") of the fact tables.

Every report in this package is a ratio, cap or grade applied to sums. The
cubes compute those sums once, at the grain a caller asks for, and every
operator regroups a cube instead of touching rows again:

* the row-level data is scanned once, for the columns the cube reads only;
  re-sent copies are removed by a hash distinct on the row id (copies in
  one task collapse before the shuffle, and rows spread over tasks by id,
  never by a hot business key);
* the distinct rows are reduced by a two-phase hash aggregation (partial
  sums on the map side), so hot keys such as a busy quarter-end date never
  gather their rows into one task;
* scenario ids are conformed on the aggregated rows (an unknown id becomes
  NULL), so the row-level data never takes part in a join;
* all sums are exact decimals, so results do not depend on partitioning, and
  become doubles only when a ratio is formed.

A cube keeps the stored scenario id grouping until :func:`conform_scenarios`
maps it; operators then regroup by the conformed id, which merges every
orphan group into the NULL group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prudentia.functions import columns as C
from prudentia.sources.tables import conform_scenarios, distinct_rows

#: Keys a cash-flow cube can be built on, and how each is derived from a row.
CASHFLOW_KEYS: dict[str, Callable[[], Column]] = {
    "date": lambda: F.col("date"),
    "product": lambda: F.col("product"),
    "direction": lambda: F.col("direction"),
    "hqlatype": lambda: F.col("hqlatype"),
    "counterparty": lambda: F.col("counterparty"),
    # liquidity ladder from days to maturity; the stored bucket is ignored
    "maturity_bucket": lambda: C.maturity_bucket(C.days_to_maturity()),
    # stored repricing bucket label, exact text, NULL kept
    "stored_bucket": lambda: F.col("bucket"),
    # yield-curve tenor from days to maturity
    "tenor": lambda: C.curve_bucket(C.days_to_maturity()),
}

#: Stored columns each cash-flow key is derived from.
CASHFLOW_KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "date": ("date",),
    "product": ("product",),
    "direction": ("direction",),
    "hqlatype": ("hqlatype",),
    "counterparty": ("counterparty",),
    "maturity_bucket": ("date", "maturity_date"),
    "stored_bucket": ("bucket",),
    "tenor": ("date", "maturity_date"),
}

#: Stored numbers the cash-flow measures read (carried per id; unused ones are pruned).
CASHFLOW_VALUE_COLUMNS = ("amount", "asf_factor", "rsf_factor")

CASHFLOW_MEASURES = ("amount", "signed", "asf", "rsf", "asf_factor_sum", "asf_factor_n", "rsf_factor_sum", "rsf_factor_n", "rows")


def _cashflow_measures() -> list[Column]:
    amount = F.col("amount")
    return [
        F.sum(amount).alias("amount"),
        F.sum(C.signed_amount()).alias("signed"),
        F.sum(amount * F.col("asf_factor")).alias("asf"),
        F.sum(amount * F.col("rsf_factor")).alias("rsf"),
        F.sum("asf_factor").alias("asf_factor_sum"),
        F.count("asf_factor").alias("asf_factor_n"),
        F.sum("rsf_factor").alias("rsf_factor_sum"),
        F.count("rsf_factor").alias("rsf_factor_n"),
        F.count(F.lit(1)).alias("rows"),
    ]


def _regroup_measures(names: Sequence[str]) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]


def cashflow_cube(cashflows: DataFrame, scenarios: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums of cash flows per conformed scenario and ``keys``.

    ``cashflows`` holds rows as loaded; each id counts once. Measures: ``amount`` (Σ amount),
    ``signed`` (Σ ±amount, + only for direction exactly 'inflow'), ``asf`` and
    ``rsf`` (Σ amount × factor, NULL factors skipped), the factor sums and
    non-NULL counts behind unweighted means, and ``rows``.
    """
    keys = list(keys)
    grouping = ["scenario_id", "direction", *(c for k in keys for c in CASHFLOW_KEY_COLUMNS[k])]
    cashflows = distinct_rows(cashflows, "id", grouping, CASHFLOW_VALUE_COLUMNS)
    grouped = cashflows.groupBy(F.col("scenario_id"), *[CASHFLOW_KEYS[k]().alias(k) for k in keys]).agg(*_cashflow_measures())
    conformed = conform_scenarios(grouped, scenarios)
    return conformed.groupBy("scenario_id", *keys).agg(*_regroup_measures(CASHFLOW_MEASURES))


RWA_KEYS = ("date", "approach", "asset_class")


def rwa_cube(rwa: DataFrame, scenarios: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Σ stored rwa_amount per conformed scenario and ``keys``; rows as loaded, each id once."""
    keys = list(keys)
    rwa = distinct_rows(rwa, "id", ["scenario_id", *(k for k in keys if k in RWA_KEYS)], ["rwa_amount"])
    grouped = rwa.groupBy(F.col("scenario_id"), *[F.col(k) for k in keys if k in RWA_KEYS]).agg(
        F.sum("rwa_amount").alias("rwa"), F.count(F.lit(1)).alias("rows")
    )
    conformed = conform_scenarios(grouped, scenarios)
    return conformed.groupBy("scenario_id", *keys).agg(*_regroup_measures(("rwa", "rows")))


def balance_cube(balance_sheet: DataFrame, scenarios: DataFrame, keys: Sequence[str] = ("item",)) -> DataFrame:
    """Σ amount per conformed scenario and ``keys`` (date and/or item); rows as loaded, each id once."""
    keys = list(keys)
    balance_sheet = distinct_rows(balance_sheet, "id", ["scenario_id", *keys], ["amount"])
    grouped = balance_sheet.groupBy("scenario_id", *keys).agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("rows"))
    conformed = conform_scenarios(grouped, scenarios)
    return conformed.groupBy("scenario_id", *keys).agg(*_regroup_measures(("amount", "rows")))


def irrbb_cube(irrbb: DataFrame, scenarios: DataFrame, keys: Sequence[str] = ("tenor_bucket",)) -> DataFrame:
    """Σ pv01 per conformed scenario and stored tenor bucket (NULL kept); rows as loaded, each id once."""
    keys = list(keys)
    irrbb = distinct_rows(irrbb, "id", ["scenario_id", *keys], ["pv01"])
    grouped = irrbb.groupBy("scenario_id", *keys).agg(F.sum("pv01").alias("pv01"), F.count(F.lit(1)).alias("rows"))
    conformed = conform_scenarios(grouped, scenarios)
    return conformed.groupBy("scenario_id", *keys).agg(*_regroup_measures(("pv01", "rows")))


def position_cube(irrbb: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Σ cashflow and pv01 of rate-sensitive positions per conformed scenario and days to maturity; each id once."""
    irrbb = distinct_rows(irrbb, "id", ["scenario_id", "date", "maturity_date"], ["cashflow", "pv01"])
    grouped = irrbb.groupBy("scenario_id", C.days_to_maturity().alias("days")).agg(F.sum("cashflow").alias("cashflow"), F.sum("pv01").alias("pv01"))
    conformed = conform_scenarios(grouped, scenarios)
    return conformed.groupBy("scenario_id", "days").agg(*_regroup_measures(("cashflow", "pv01")))
