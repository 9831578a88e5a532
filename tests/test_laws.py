"""Laws that tie the jobs together, checked on real data (sf0.01)."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from prudentia.operators import cubes, liquidity, quality, rowwise
from prudentia.plans import runs
from prudentia.sources.tables import read_distinct, read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def close(a, b, tol=1e-6):
    return math.isclose(a, b, rel_tol=tol, abs_tol=1e-4)


def test_components_add_up_to_nsfr(spark, root):
    totals = defaultdict(float)
    for r in runs.nsfr_components(spark, root).collect():
        totals[(r.scenario_id, r.side)] += r.value
    for r in runs.nsfr(spark, root).collect():
        assert close(totals.get((r.scenario_id, "asf"), 0.0), r.asf)
        assert close(totals.get((r.scenario_id, "rsf"), 0.0), r.rsf)


def test_hqla_levels_add_up_to_lcr_hqla(spark, root):
    post = defaultdict(float)
    for r in runs.hqla_composition(spark, root).collect():
        post[r.scenario_id] += r.post_haircut
    for r in runs.lcr(spark, root).collect():
        assert close(post.get(r.scenario_id, 0.0), r.hqla)


def test_daily_gap_equals_minus_net_outflows(spark, root):
    day = defaultdict(float)
    for r in runs.cashflow_gap(spark, root).collect():
        day[(r.scenario_id, r.date)] += r.gap
    # the gap uses the settings cap, the daily LCR its fixed 0.75; the store's cap is 0.75
    for r in runs.lcr_daily(spark, root).collect():
        assert close(day[(r.scenario_id, r.date)], -r.net_outflows)


def test_capped_rows_add_up_to_gap(spark, root):
    rows = defaultdict(float)
    for r in runs.capped_cashflows(spark, root).collect():
        rows[(r.scenario_id, r.date)] += r.capped_amount
    gap = defaultdict(float)
    for r in runs.cashflow_gap(spark, root).collect():
        gap[(r.scenario_id, r.date)] += r.gap
    assert rows.keys() == gap.keys()
    for k in rows:
        assert close(rows[k], gap[k])


def test_zero_rwa_shock_equals_capital_ratios(spark, root):
    base = {r.scenario_id: r for r in runs.capital_ratios(spark, root).collect()}
    for r in runs.capital_rwa_shock(spark, root).where(F.col("rwa_shock") == 0).collect():
        b = base[r.scenario_id]
        assert (r.cet1_ratio, r.tier1_ratio, r.total_capital_ratio) == (b.cet1_ratio, b.tier1_ratio, b.total_capital_ratio)


def test_parallel_shocks_are_antisymmetric(spark, root):
    eve = {(r.scenario_id, r.shock_name): r.delta_eve for r in runs.eve_standard_shocks(spark, root).collect()}
    for (sid, name), v in eve.items():
        if name == "Parallel Up":
            assert eve[(sid, "Parallel Down")] == -v
    sens = {(r.scenario_id, r.shock_bps): r.delta_eve for r in runs.eve_sensitivity(spark, root).collect()}
    for (sid, b), v in sens.items():
        assert sens[(sid, -b)] == -v


def test_rwa_hierarchy_levels_add_up(spark, root):
    rows = runs.rwa_hierarchy(spark, root).collect()
    total = {r.scenario_id: r.rwa for r in rows if r.level == "total"}
    by_approach = defaultdict(float)
    for r in rows:
        if r.level == "approach":
            by_approach[r.scenario_id] += r.rwa
    for sid, t in total.items():
        assert close(by_approach[sid], t)


def test_reject_rows_agree_with_violation_counts(spark, root):
    counts = {(r.table_name, r.rule): r.violations for r in runs.validate_constraints(spark, root).collect()}
    listed = defaultdict(int)
    for r in runs.reject_rows(spark, root).collect():
        listed[(r.table_name, r.rule)] += 1
    for key, n in counts.items():
        if key[1] != "primary_key":
            assert listed.get(key, 0) == n, key


def test_stress_sweep_contains_the_default_setting(spark, root):
    base = {r.scenario_id: r for r in runs.stress_test(spark, root).collect()}
    sweep = runs.stress_sweep(spark, root).where(
        (F.col("shock_bps") == 200) & (F.col("retail") == 0.2) & (F.col("wholesale") == 0.4) & (F.col("rwa_stress") == 0.1)
    )
    for r in sweep.collect():
        b = base[r.scenario_id]
        assert (r.stressed_lcr, r.stressed_nsfr, r.stressed_cet1, r.stressed_tier1) == (
            b.stressed_lcr, b.stressed_nsfr, b.stressed_cet1, b.stressed_tier1)


def test_grouping_by_scenario_equals_filtering(spark, root):
    """One pass over all scenarios gives what a filtered run gives per scenario."""
    all_lcr = {r.scenario_id: r.lcr for r in runs.lcr(spark, root).collect()}
    scenarios = read_table(spark, root, "scenarios")
    flows = read_distinct(spark, root, "cashflows")
    for sid in (1, 2):
        one = liquidity.lcr(cubes.cashflow_cube(flows.where(F.col("scenario_id") == sid), scenarios, liquidity.LCR_KEYS))
        assert one.collect()[0].lcr == all_lcr[sid]


def test_repartitioning_changes_nothing(spark, root):
    scenarios = read_table(spark, root, "scenarios")
    flows = read_distinct(spark, root, "cashflows")
    a = sorted((repr(tuple(r)) for r in liquidity.nsfr(cubes.cashflow_cube(flows, scenarios, liquidity.NSFR_KEYS)).collect()))
    b = sorted((repr(tuple(r)) for r in liquidity.nsfr(cubes.cashflow_cube(flows.repartition(37), scenarios, liquidity.NSFR_KEYS)).collect()))
    assert a == b


def test_a_hot_group_of_copies_changes_nothing(spark, root):
    """Re-sent copies of one row, as many as half the table, leave every sum unchanged."""
    scenarios = read_table(spark, root, "scenarios")
    flows = read_table(spark, root, "cashflows")
    n = flows.count()
    hot = flows.where(F.col("direction") == "outflow").limit(1)
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("_copy")).drop("_copy")
    loaded = flows.unionByName(copies).repartition(13)

    def lcr_rows(rows):
        return sorted(repr(tuple(r)) for r in liquidity.lcr(cubes.cashflow_cube(rows, scenarios, liquidity.LCR_KEYS)).collect())

    assert lcr_rows(loaded) == lcr_rows(flows)
    capped = {r.id: r.capped_amount for r in rowwise.capped_cashflows(spark, loaded, scenarios).collect()}
    plain = {r.id: r.capped_amount for r in rowwise.capped_cashflows(spark, flows, scenarios).collect()}
    assert capped == plain


def test_a_hot_group_of_breaking_copies_counts_once(spark, root):
    """Copies of one breaking row, as many as half the table, add only to primary_key."""
    sources = {t: read_table(spark, root, t) for t in ("cashflows", "scenarios")}
    flows = sources["cashflows"]
    n = flows.count()
    hot = flows.where(~F.col("direction").isin("inflow", "outflow")).limit(1)
    assert hot.count() == 1
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("_copy")).drop("_copy")
    loaded = dict(sources, cashflows=flows.unionByName(copies).repartition(13))

    def counts(tables):
        return {(r.table_name, r.rule): r.violations for r in quality.validate_constraints(tables).collect()}

    before, after = counts(sources), counts(loaded)
    assert after.pop(("cashflows", "primary_key")) == before.pop(("cashflows", "primary_key")) + n // 2
    assert after == before
    rejects = sorted(repr(tuple(r)) for r in quality.reject_rows(loaded).collect())
    assert rejects == sorted(repr(tuple(r)) for r in quality.reject_rows(sources).collect())
