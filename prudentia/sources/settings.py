"""Settings: the key-value params table as one typed row.

Values are text; a number may carry surrounding white space and some keys
hold non-numeric values. Only the settings the reports use are read; an
absent or non-numeric value falls back to its default.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prudentia.rules import DEFAULT_SETTINGS


#: What counts as a number: digits with an optional sign, point and exponent, and white space around.
NUMBER = r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*"


def _number_text():
    return F.nullif(F.regexp_extract("value", rf"^{NUMBER}$", 1), F.lit(""))


def risk_params(params: DataFrame, defaults: dict[str, Decimal] | None = None) -> DataFrame:
    """One row with a double column per setting the reports read.

    A global aggregation always yields exactly one row, whatever the table
    holds. Keys are compared exactly; text such as NaN or 1_5 is no number.
    """
    defaults = dict(DEFAULT_SETTINGS if defaults is None else defaults)
    aggs = []
    for key, default in defaults.items():
        parsed = _number_text().try_cast("double")
        aggs.append(F.coalesce(F.max(F.when(F.col("key") == key, parsed)), F.lit(float(default))).alias(key))
    return params.agg(*aggs)


def _decimal_params(params: DataFrame, defaults: dict[str, Decimal]) -> DataFrame:
    aggs = [
        F.max(F.when(F.col("key") == key, F.col("value"))).alias(key) for key in defaults
    ]
    return params.agg(*aggs)


@dataclass(frozen=True)
class Settings:
    """Typed settings, as exact decimals so that limits compare exactly."""

    haircut_level2a: Decimal = DEFAULT_SETTINGS["haircut_level2a"]
    haircut_level2b: Decimal = DEFAULT_SETTINGS["haircut_level2b"]
    lcr_inflow_cap: Decimal = DEFAULT_SETTINGS["lcr_inflow_cap"]
    eve_tier1_breach_ratio: Decimal = DEFAULT_SETTINGS["eve_tier1_breach_ratio"]
    capital_requirement_ratio: Decimal = DEFAULT_SETTINGS["capital_requirement_ratio"]
    extra: dict = field(default_factory=dict)

    @property
    def haircuts(self) -> dict[str, Decimal]:
        return {"Level1": Decimal(0), "Level2A": self.haircut_level2a, "Level2B": self.haircut_level2b}


def _parse_number(text: str | None) -> Decimal | None:
    found = re.fullmatch(NUMBER, text or "", re.ASCII)
    return Decimal(found[1]) if found else None


def load_settings(params: DataFrame) -> Settings:
    """Read the settings the reports need into a driver-side object.

    The params table is a fixed handful of rows; only the one aggregated row
    reaches the driver, and its values become literals in every plan.
    """
    defaults = DEFAULT_SETTINGS
    row = _decimal_params(params, defaults).first()
    values = {}
    for key, default in defaults.items():
        parsed = _parse_number(row[key]) if row is not None else None
        values[key] = default if parsed is None else parsed
    return Settings(**values)
