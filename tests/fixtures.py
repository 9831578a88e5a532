"""Small hand-built store used by the hand-worked tests.

All rows are made up for the tests; they plant the edge cases (ladder
bounds, NULL and negative maturities, NULL factors and tenors, one-sided
days, an exact 15% ΔEVE-to-Tier1 ratio) whose expected values are worked out
by hand from the formulas.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from prudentia.schemas import BALANCE_SHEET, CASHFLOWS, IRRBB, PARAMS, RWA, SCENARIOS, nullable_copy

D = dt.date
M = Decimal

CASHFLOW_ROWS = [
    (1, D(2024, 1, 1), "deposit", "retail", D(2024, 1, 8), "7d", M("600"), "inflow", "Level1", M("0.90"), M("0.05"), 1),
    (2, D(2024, 1, 1), "bond", "wholesale", D(2024, 1, 9), "30d", M("400"), "inflow", "Level2A", M("0.50"), M("0.85"), 1),
    (3, D(2024, 1, 1), "loan", "retail", D(2024, 1, 31), "30d", M("800"), "outflow", "None", M("0.00"), M("0.85"), 1),
    (4, D(2024, 1, 2), "loan", "wholesale", None, None, M("500"), "outflow", "Level2B", M("0.00"), M("1.00"), 1),
    (5, D(2024, 1, 3), "deposit", "retail", D(2024, 1, 2), "7d", M("200"), "inflow", "None", M("0.50"), M("0.05"), 1),
    (6, D(2024, 1, 4), "deposit", "wholesale", D(2025, 1, 3), "180d", M("100"), "inflow", "None", None, M("0.05"), 1),
    (7, D(2024, 1, 4), "bond", "retail", D(2025, 1, 4), "180d", M("700"), "outflow", "None", M("0.00"), M("0.05"), 1),
    (8, D(2024, 1, 1), "deposit", "retail", D(2024, 3, 31), "90d", M("300"), "inflow", "Level1", M("0.90"), M("0.05"), 2),
    (9, D(2024, 1, 1), "loan", "retail", D(2024, 4, 1), "90d", M("50"), "outflow", "None", M("0.00"), M("1.00"), None),
]

RWA_ROWS = [
    (1, D(2024, 1, 1), "E1", "corporate", "STD", M("10000"), M("1.00"), M("10000"), M("800"), 1),
    (2, D(2024, 1, 1), "E2", "mortgage", "IRB", M("20000"), M("0.35"), M("7000"), M("560"), 1),
    (3, D(2024, 1, 2), "E3", "retail", "STD", M("6000"), M("0.50"), M("3000"), M("240"), 1),
    (4, D(2024, 1, 3), "E4", "sovereign", "IRB", M("9000"), M("0.00"), M("0"), M("0"), 1),
]

BALANCE_ROWS = [
    (1, D(2024, 1, 1), "CET1", M("900"), 1),
    (2, D(2024, 1, 1), "Tier1", M("1200"), 1),
    (3, D(2024, 1, 1), "Total Capital", M("2000"), 1),
    (4, D(2024, 1, 1), "Total Assets", M("50000"), 1),
    (5, D(2024, 1, 3), "CET1", M("100"), 1),
]

IRRBB_ROWS = [
    (1, D(2024, 1, 1), "I1", M("100"), D(2024, 7, 1), "0-1y", M("1000"), None, 1),
    (2, D(2024, 1, 1), "I2", M("-100"), D(2026, 1, 1), "1-3y", M("-500"), None, 1),
    (3, D(2024, 1, 1), "I3", M("100"), D(2031, 1, 1), "5-10y", M("2000"), None, 1),
    (4, D(2024, 1, 1), "I4", M("100"), D(2040, 1, 1), "10y+", M("3000"), None, 1),
    (5, D(2024, 1, 1), "I5", M("100"), D(2028, 1, 1), None, M("500"), None, 1),
]

SCENARIO_ROWS = [
    (1, "Baseline", "test scenario", M("0"), M("0"), M("0"), None),
    (2, "Liquidity Shock", None, M("20"), M("0"), M("0"), None),
]

PARAM_ROWS = [("haircut_level2a", "0.15"), ("haircut_level2b", " 0.50"), ("lcr_inflow_cap", "0.75"), ("reporting_currency", "EUR")]


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "cashflows": spark.createDataFrame(CASHFLOW_ROWS, nullable_copy(CASHFLOWS)),
        "rwa": spark.createDataFrame(RWA_ROWS, nullable_copy(RWA)),
        "balance_sheet": spark.createDataFrame(BALANCE_ROWS, nullable_copy(BALANCE_SHEET)),
        "irrbb": spark.createDataFrame(IRRBB_ROWS, nullable_copy(IRRBB)),
        "scenarios": spark.createDataFrame(SCENARIO_ROWS, nullable_copy(SCENARIOS)),
        "params": spark.createDataFrame(PARAM_ROWS, nullable_copy(PARAMS)),
    }


def write_store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Write the hand-built tables as a store folder and return them."""
    t = tables(spark)
    for name, df in t.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return t
