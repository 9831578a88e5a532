"""Physical-plan checks: native expressions, pushdown, pruning, shared scans."""

from __future__ import annotations

import re

import pytest

from prudentia.operators import quality
from prudentia.plans import runs
from prudentia.sources import store

PLAIN_JOBS = [
    "lcr", "nsfr", "hqla_composition", "nsfr_components", "nsfr_mean_weights", "cashflow_gap", "lcr_daily",
    "liquidity_trend", "lcr_latest", "capital_ratios", "rwa_hierarchy", "capital_daily", "capital_rwa_shock",
    "pv01_profile", "eve_sensitivity", "eve_standard_shocks", "curve_shift_impact", "irrbb_summary",
    "stress_test", "stress_sweep", "kpi_scorecard", "limit_monitor", "validate_constraints", "reject_rows",
    "hqla_haircut", "funding_weights", "maturity_bucket", "derive_rwa", "capped_cashflows",
]


def plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_in_the_plan(spark, root, name):
    p = plan(getattr(runs, name)(spark, root))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", p)


def test_scan_filters_reach_parquet(spark, root):
    df = runs.scan_cashflows(spark, root, start_date="2025-08-01", end_date="2025-08-31", scenario_id=2)
    p = plan(df)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", p).group(1)
    assert "GreaterThanOrEqual(date" in pushed and "LessThanOrEqual(date" in pushed and "EqualTo(scenario_id,2)" in pushed


def test_lcr_reads_only_the_columns_it_needs(spark, root):
    p = plan(runs.lcr(spark, root))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    cols = set(re.findall(r"(\w+):", schema))
    assert cols == {"id", "amount", "direction", "hqlatype", "scenario_id"}


def final_scans(p: str) -> list[str]:
    """Locations of the Parquet scans in the final (adaptive) plan tree."""
    tree = p.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    numbers = re.findall(r"Scan parquet\s*\((\d+)\)", tree)
    out = []
    for n in numbers:
        block = re.search(rf"\n\({n}\) Scan parquet[^\n]*\n(.*?)\n\n", p, re.S).group(1)
        out.append(re.search(r"Location: InMemoryFileIndex \[([^\]]*)\]", block).group(1))
    return out


def test_stress_test_scans_each_fact_table_once(spark, root):
    df = runs.stress_test(spark, root)
    df.collect()
    scans = final_scans(plan(df))
    for table in ("cashflows", "rwa", "irrbb", "balance_sheet"):
        assert sum(loc.endswith(f"/{table}.parquet") for loc in scans) == 1, (table, scans)


def test_capped_flows_join_their_day_factors_by_broadcast(spark, root):
    # the row-level flows must never be shuffled by day: a hot day would land in one task
    p = plan(runs.capped_cashflows(spark, root))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p and "ShuffledHashJoin" not in p


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_copies_are_removed_by_hash_aggregation(spark, root, name):
    # row-level deduplication runs in generated hash aggregates, never in a
    # sort aggregate over the row id (small per-scenario regroupings may sort)
    # the validation job checkpoints its marked keys, whose plan is the one to look at
    df = quality.marked_keys(store.read_sources(spark, root)) if name == "validate_constraints" else getattr(runs, name)(spark, root)
    p = plan(df)
    if name == "reject_rows":
        # rejects are made distinct on (table, key, rule) after the rules are exploded
        assert "SortAggregate" not in p
        return
    sort_aggs = re.findall(r"\n\(\d+\) SortAggregate\n.*?\n\n", p, re.S)
    assert not [a for a in sort_aggs if re.search(r"Keys \[\d+\]: \[[^\n]*\bid#", a)]
    assert re.search(r"HashAggregate.*\n.*\nKeys \[\d+\]: \[[^\n]*\bid#", p)


def test_only_breaking_rows_are_shuffled(spark, root):
    rows = quality.breaking_rows(store.read_sources(spark, root))["cashflows"]
    tree = rows._jdf.queryExecution().executedPlan().toString()
    shuffled = tree[tree.index("Exchange hashpartitioning") : tree.index("FileScan")]
    assert "Filter (size(" in shuffled
