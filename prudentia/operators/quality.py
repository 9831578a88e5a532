"""Data quality: the store's declared constraints as a validation job.

Parquet enforces none of the store's constraints, so they are checked
here: NOT NULL columns, the three enumerations, text lengths, primary keys
and the scenario foreign key. Text is judged exactly as stored (no trimming
or recasing). Each table is checked in one pass. Every row's broken rules
are folded into one bitmask before any shuffle; a grouping by row key then
keeps the rows sent and the OR of their masks (both fixed-width, so the
aggregation stays a hash aggregation that combines map-side, and a hot key
shrinks to one row per task before the exchange). Copies of a key thereby
count once per rule, and the rows sent minus the keys give primary_key.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prudentia.schemas import FACT_TABLES, ROW_KEY, SCHEMAS
from prudentia.sources.tables import bounded_broadcast, known_scenario_ids

# NOT NULL columns per table.
NOT_NULL = {
    "cashflows": ("date", "product", "counterparty", "amount", "direction", "hqlatype"),
    "rwa": ("id", "date", "exposure_id", "asset_class", "approach", "amount", "risk_weight", "rwa_amount", "capital_requirement"),
    "irrbb": ("date", "instrument", "cashflow", "maturity_date", "pv01"),
    "balance_sheet": ("date", "item", "amount"),
    "scenarios": ("name",),
    "params": ("key", "value"),
}

# Enumerated text columns and their allowed values (exact text).
DOMAINS = {
    "cashflows": {"direction": ("inflow", "outflow"), "hqlatype": ("Level1", "Level2A", "Level2B", "None")},
    "rwa": {"approach": ("STD", "IRB")},
}

# Maximum characters of text columns; every other text column allows 50
# (scenarios.description is free text and unchecked).
LENGTH_OVERRIDES = {
    ("cashflows", "direction"): 10,
    ("cashflows", "bucket"): 20,
    ("cashflows", "hqlatype"): 20,
    ("rwa", "approach"): 20,
    ("irrbb", "tenor_bucket"): 20,
    ("params", "value"): 100,
}
DEFAULT_LENGTH = 50
UNCHECKED_LENGTH = {("scenarios", "description")}


def text_lengths(table: str) -> dict[str, int]:
    out = {}
    for f in SCHEMAS[table].fields:
        if f.dataType.typeName() == "string" and (table, f.name) not in UNCHECKED_LENGTH:
            out[f.name] = LENGTH_OVERRIDES.get((table, f.name), DEFAULT_LENGTH)
    return out


def row_rules(table: str) -> dict[str, Column]:
    """Rule name → condition that is true when a row breaks it.

    The foreign-key rule reads a ``_known_scenario_id`` column, added by
    :func:`with_scenario_check`.
    """
    rules: dict[str, Column] = {}
    for c in NOT_NULL.get(table, ()):
        rules[f"not_null:{c}"] = F.col(c).isNull()
    for c, allowed in DOMAINS.get(table, {}).items():
        rules[f"domain:{c}"] = F.col(c).isNotNull() & ~F.col(c).isin(*allowed)
    for c, n in text_lengths(table).items():
        rules[f"length:{c}"] = F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
    if table in FACT_TABLES:
        rules["foreign_key:scenario_id"] = F.col("scenario_id").isNotNull() & F.col("_known_scenario_id").isNull()
    return rules


def rule_names(table: str) -> list[str]:
    names = list(row_rules(table))
    fk = [n for n in names if n.startswith("foreign_key")]
    return [n for n in names if n not in fk] + ["primary_key"] + fk


def with_scenario_check(df: DataFrame, table: str, scenarios: DataFrame) -> DataFrame:
    """Add ``_known_scenario_id`` (NULL when the row's scenario is unknown)."""
    if table not in FACT_TABLES:
        return df
    known = bounded_broadcast(known_scenario_ids(scenarios))
    return df.join(known, df["scenario_id"] == known["_known_scenario_id"], "left")


def passing_rows(rows: DataFrame, table: str, scenarios: DataFrame) -> DataFrame:
    """The rows that break no row rule of ``table``."""
    broken = functools.reduce(lambda a, b: a | b, row_rules(table).values(), F.lit(False))
    return with_scenario_check(rows, table, scenarios).filter(~broken).select(*rows.columns)


def broken_mask(table: str) -> Column:
    """Long whose bit ``i`` is set when the row breaks the ``i``-th rule of :func:`row_rules`."""
    bits = [F.when(cond, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, cond in enumerate(row_rules(table).values())]
    return functools.reduce(lambda a, b: a.bitwiseOR(b), bits, F.lit(0).cast("long"))


def keyed_masks(raw: DataFrame, table: str, scenarios: DataFrame) -> DataFrame:
    """One row per key: ``_copies`` (rows sent) and ``_broken`` (OR of their rule masks).

    Re-sent copies are equal in every column, so the OR is the mask of any
    one of them; a key is counted once per rule it breaks.
    """
    key = ROW_KEY[table]
    masked = with_scenario_check(raw, table, scenarios).select(key, broken_mask(table).alias("_mask"))
    return masked.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"), F.bit_or("_mask").alias("_broken"))


def marked_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, copies, broken_rules) of every key that breaks a row rule or was sent more than once.

    Counts and rejects both follow from these few rows, so each table is read once.
    """
    out = None
    for table, raw in tables.items():
        keyed = keyed_masks(raw, table, tables["scenarios"]).filter("_broken <> 0 or _copies > 1")
        broken = [F.when(F.col("_broken").bitwiseAND(F.lit(1 << i)) != 0, F.lit(name)) for i, name in enumerate(row_rules(table))]
        rules = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
        part = keyed.select(F.lit(table).alias("table_name"), F.col(ROW_KEY[table]).cast("string").alias("row_key"), F.col("_copies").alias("copies"), rules.alias("broken_rules"))
        out = part if out is None else out.unionByName(part)
    return out


def violation_counts(marked: DataFrame, tables: Iterable[str]) -> DataFrame:
    """(table_name, rule, violations) for every rule of ``tables``, 0 included, from ``marked_keys``."""
    names = [F.struct(F.lit(t).alias("table_name"), F.lit(r).alias("rule"), F.lit(0).cast("bigint").alias("violations")) for t in tables for r in rule_names(t)]
    none = marked.sparkSession.range(1).select(F.inline(F.array(*names)))
    broken = marked.select("table_name", F.explode("broken_rules").alias("rule"), F.lit(1).cast("bigint").alias("violations"))
    copies = marked.select("table_name", F.lit("primary_key").alias("rule"), (F.col("copies") - 1).alias("violations"))
    return none.unionByName(broken).unionByName(copies).groupBy("table_name", "rule").agg(F.sum("violations").alias("violations"))


def validate_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts for every table given, as loaded (copies included)."""
    return violation_counts(marked_keys(tables), tables)


def reject_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, rule): each key once per rule its rows break.

    primary_key is not a row rule: copies are dropped, not rejected. Rules
    are exploded row by row before the shuffle, so only breaking rows reach
    it, and the distinct step combines a key's copies map-side.
    """
    scenarios = tables["scenarios"]
    out = None
    for table, raw in tables.items():
        key = ROW_KEY[table]
        flags = [F.when(cond, F.lit(name)) for name, cond in row_rules(table).items()]
        broken = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")
        part = (
            with_scenario_check(raw, table, scenarios)
            .select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("row_key"),
                F.explode(broken).alias("rule"),
            )
            .distinct()
        )
        out = part if out is None else out.unionByName(part)
    return out


def breaking_rows(tables: dict[str, DataFrame], scenarios: DataFrame | None = None) -> dict[str, DataFrame]:
    """The rows of each table that break a row rule, once each, with all stored columns and ``broken_rules``.

    Rows are judged before copies are dropped, so only breaking ones are shuffled.
    ``scenarios`` are those of ``tables`` unless given.
    """
    scenarios = tables["scenarios"] if scenarios is None else scenarios
    out = {}
    for table, raw in tables.items():
        flags = [F.when(cond, F.lit(name)) for name, cond in row_rules(table).items()]
        broken = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
        judged = with_scenario_check(raw, table, scenarios).select(*raw.columns, broken.alias("broken_rules"))
        out[table] = judged.filter(F.size("broken_rules") > 0).distinct()
    return out


def detach_scenarios(facts: dict[str, DataFrame], scenarios: DataFrame) -> dict[str, DataFrame]:
    """Each fact table with unknown scenario ids set to NULL and a ``changed`` flag.

    No row is dropped; a NULL id stays NULL. Rows keep their other columns.
    """
    known = known_scenario_ids(scenarios)
    out = {}
    for table, df in facts.items():
        k = bounded_broadcast(known)
        joined = df.join(k, df["scenario_id"] == k["_known_scenario_id"], "left")
        changed = F.col("scenario_id").isNotNull() & F.col("_known_scenario_id").isNull()
        cols = [F.col("_known_scenario_id").alias(c) if c == "scenario_id" else F.col(c) for c in df.columns]
        out[table] = joined.select(*cols, changed.alias("changed"))
    return out


def detach_summary(repaired: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, scenario_id, changed) over the repaired fact tables."""
    out = None
    for table, df in repaired.items():
        part = df.select(F.lit(table).alias("table_name"), "id", "scenario_id", "changed")
        out = part if out is None else out.unionByName(part)
    return out


def _plain(text: Column) -> Column:
    """``text`` without white space of any script, and with A-Z in lower case."""
    return F.translate(F.regexp_replace(text, r"(?U)\s", ""), ascii_uppercase, ascii_lowercase)


def label(column: str, labels: Sequence[str]) -> Column:
    """The one of ``labels`` that ``column`` equals but for case and white space, or else its value."""
    known = F.create_map(*[F.lit(x) for name in labels for x in ("".join(name.split()).lower(), name)])
    restored = F.coalesce(F.try_element_at(known, _plain(F.col(column))), F.col(column))
    return F.when(F.col(column).isin(*labels), F.col(column)).otherwise(restored)  # most values are right already


def with_labels(rows: DataFrame, labels: Mapping[str, Sequence[str]]) -> DataFrame:
    """``rows`` with miswritten labels restored; all other values stay."""
    return rows.withColumns({c: label(c, names) for c, names in labels.items()})


def changed_labels(rows: DataFrame, labels: Mapping[str, Sequence[str]]) -> DataFrame:
    """(id, column_name, old_value, new_value) of every value that ``with_labels`` changes, each id once."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), label(c, names).alias("new_value")) for c, names in labels.items()])
    return rows.select("id", F.inline(values)).filter(F.col("old_value") != F.col("new_value")).distinct()
