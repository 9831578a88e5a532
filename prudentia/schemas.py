"""Declared schemas of the risk store.

Every source is read with one of these explicit ``StructType``s, never with
schema inference, so a file whose columns drift fails at read time instead of
silently changing the arithmetic of a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
FACTOR = T.DecimalType(5, 2)
SENSITIVITY = T.DecimalType(10, 6)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


CASHFLOWS = _schema(
    ("id", T.LongType(), False),
    ("date", T.DateType(), False),
    ("product", T.StringType(), False),
    ("counterparty", T.StringType(), False),
    ("maturity_date", T.DateType(), True),
    ("bucket", T.StringType(), True),
    ("amount", MONEY, False),
    ("direction", T.StringType(), False),
    ("hqlatype", T.StringType(), False),
    ("asf_factor", FACTOR, True),
    ("rsf_factor", FACTOR, True),
    ("scenario_id", T.IntegerType(), True),
)

RWA = _schema(
    ("id", T.LongType(), False),
    ("date", T.DateType(), False),
    ("exposure_id", T.StringType(), False),
    ("asset_class", T.StringType(), False),
    ("approach", T.StringType(), False),
    ("amount", MONEY, False),
    ("risk_weight", FACTOR, False),
    ("rwa_amount", MONEY, False),
    ("capital_requirement", MONEY, False),
    ("scenario_id", T.IntegerType(), True),
)

IRRBB = _schema(
    ("id", T.LongType(), False),
    ("date", T.DateType(), False),
    ("instrument", T.StringType(), False),
    ("cashflow", MONEY, False),
    ("maturity_date", T.DateType(), False),
    ("tenor_bucket", T.StringType(), True),
    ("pv01", SENSITIVITY, False),
    ("rate_sensitivity", SENSITIVITY, True),
    ("scenario_id", T.IntegerType(), True),
)

BALANCE_SHEET = _schema(
    ("id", T.LongType(), False),
    ("date", T.DateType(), False),
    ("item", T.StringType(), False),
    ("amount", MONEY, False),
    ("scenario_id", T.IntegerType(), True),
)

SCENARIOS = _schema(
    ("id", T.IntegerType(), False),
    ("name", T.StringType(), False),
    ("description", T.StringType(), True),
    ("liquidity_shock", FACTOR, True),
    ("ir_shift", FACTOR, True),
    ("credit_shock", FACTOR, True),
    ("created_at", T.TimestampNTZType(), True),
)

PARAMS = _schema(
    ("key", T.StringType(), False),
    ("value", T.StringType(), False),
)

#: Table name to declared schema, in load order.
SCHEMAS: dict[str, T.StructType] = {
    "cashflows": CASHFLOWS,
    "rwa": RWA,
    "irrbb": IRRBB,
    "balance_sheet": BALANCE_SHEET,
    "scenarios": SCENARIOS,
    "params": PARAMS,
}

FACT_TABLES = ("cashflows", "rwa", "irrbb", "balance_sheet")

#: Column that identifies a row of each table; re-sent copies share it.
ROW_KEY = {
    "cashflows": "id",
    "rwa": "id",
    "irrbb": "id",
    "balance_sheet": "id",
    "scenarios": "id",
    "params": "key",
}


def nullable_copy(schema: T.StructType) -> T.StructType:
    """The same columns with every field nullable, for reading dirty files.

    The store's NOT NULL rules are checked by the quality jobs, not by the
    reader, so a raw file with a missing value must still load.
    """
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
