"""Hand-worked cases: expected values derived by hand from the formulas."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from prudentia.plans import runs
from tests.fixtures import write_store

INF = float("inf")


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hand-store"))
    write_store(spark, root)
    return root


def by_scenario(df, key="scenario_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is b
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_lcr(spark, store):
    r = by_scenario(runs.lcr(spark, store))
    one = r[1]
    assert (one["hqla"], one["outflows"], one["inflows"], one["net_outflows"]) == (1190.0, 2000.0, 1300.0, 700.0)
    assert approx(one["lcr"], 1.7)
    # scenario 2: inflows only, so no net outflows
    assert r[2]["hqla"] == 300.0 and r[2]["net_outflows"] == 0.0 and r[2]["lcr"] == INF
    # the NULL scenario is its own group
    assert r[None]["outflows"] == 50.0 and r[None]["lcr"] == 0.0


def test_lcr_waterfall(spark, store):
    rows = {(r.scenario_id, r.step): r.value for r in runs.lcr_waterfall(spark, store).collect()}
    assert [rows[(1, s)] for s in (1, 2, 3, 4)] == [1190.0, -2000.0, 1300.0, 700.0]


def test_hqla_composition(spark, store):
    rows = {(r.scenario_id, r.hqlatype): r for r in runs.hqla_composition(spark, store).collect()}
    assert (rows[(1, "Level1")].pre_haircut, rows[(1, "Level1")].post_haircut) == (600.0, 600.0)
    assert (rows[(1, "Level2A")].pre_haircut, rows[(1, "Level2A")].post_haircut) == (400.0, 340.0)
    assert (rows[(1, "Level2B")].pre_haircut, rows[(1, "Level2B")].post_haircut) == (500.0, 250.0)
    assert sum(r.post_haircut for k, r in rows.items() if k[0] == 1) == 1190.0


def test_nsfr_and_components(spark, store):
    n = by_scenario(runs.nsfr(spark, store))[1]
    assert n["asf"] == 840.0 and n["rsf"] == 1215.0 and approx(n["nsfr"], 0.691358)
    comp = {(r.scenario_id, r.side, r.product): r.value for r in runs.nsfr_components(spark, store).collect()}
    assert comp[(1, "asf", "bond")] == 200.0 and comp[(1, "asf", "deposit")] == 640.0
    assert comp[(1, "rsf", "bond")] == 35.0 and comp[(1, "rsf", "loan")] == 1180.0


def test_nsfr_mean_weights_truncates_exactly(spark, store):
    w = {(r.scenario_id, r.side, r.product): r.mean_pct for r in runs.nsfr_mean_weights(spark, store).collect()}
    assert w[(1, "asf", "bond")] == 50 and w[(1, "asf", "deposit")] == 70
    assert w[(1, "rsf", "bond")] == 5 and w[(1, "rsf", "loan")] == 92


def test_capped_cashflows(spark, store):
    c = {r.id: r.capped_amount for r in runs.capped_cashflows(spark, store).collect()}
    assert [c[i] for i in range(1, 8)] == [360.0, 240.0, -800.0, -500.0, 0.0, 100.0, -700.0]


def test_cashflow_gap_ladder_edges(spark, store):
    g = {(r.date.day, r.bucket): r.gap for r in runs.cashflow_gap(spark, store).collect() if r.scenario_id == 1}
    assert g == {(1, "0-7d"): 360.0, (1, "8-30d"): -560.0, (2, ">1y"): -500.0, (3, ">1y"): 0.0, (4, "181-365d"): 100.0, (4, ">1y"): -700.0}


def test_daily_lcr_and_nsfr(spark, store):
    d = {r.date.day: r for r in runs.lcr_daily(spark, store).collect() if r.scenario_id == 1}
    assert [d[k].net_outflows for k in (1, 2, 3, 4)] == [200.0, 500.0, 0.0, 600.0]
    assert [d[k].lcr for k in (1, 2, 3)] == [400000.0, 160000.0, INF] and approx(d[4].lcr, 133333.333333)
    n = {r.date.day: r.nsfr for r in runs.nsfr_daily(spark, store).collect() if r.scenario_id == 1}
    assert approx(n[1], 1.088235) and n[2] == 0.0 and n[3] is None and n[4] == 0.0
    latest = by_scenario(runs.lcr_latest(spark, store))[1]
    assert latest["latest_date"] == dt.date(2024, 1, 4) and approx(latest["lcr"], 133333.333333)


def test_capital(spark, store):
    c = by_scenario(runs.capital_ratios(spark, store))[1]
    assert c["rwa"] == 20000.0 and (c["cet1_ratio"], c["tier1_ratio"], c["total_capital_ratio"]) == (0.05, 0.06, 0.10)
    f = by_scenario(runs.output_floor(spark, store))[1]
    assert (f["std_rwa"], f["irb_rwa"], f["floor"], f["binding"]) == (13000.0, 7000.0, 9425.0, True)
    daily = {r.date.day: r for r in runs.capital_daily(spark, store).collect()}
    assert approx(daily[1].cet1_ratio, 0.052941) and daily[2].cet1_ratio == 0.0 and daily[3].cet1_ratio == INF
    assert approx(daily[1].tier1_ratio, 0.070588) and daily[2].tier1_ratio == 0.0 and daily[3].tier1_ratio is None
    shock = {(r.scenario_id, float(r.rwa_shock)): r for r in runs.capital_rwa_shock(spark, store).collect()}
    s = shock[(1, 0.25)]
    assert s.shocked_rwa == 25000.0 and (s.cet1_ratio, s.tier1_ratio, s.total_capital_ratio) == (0.04, 0.048, 0.08)


def test_rate_risk(spark, store):
    p = {r.tenor_bucket: r.pv01 for r in runs.pv01_profile(spark, store).collect()}
    assert len(p) == 4 and sum(p.values()) == 5500.0
    e = {r.shock_bps: r.delta_eve for r in runs.eve_sensitivity(spark, store).collect() if r.scenario_id == 1}
    assert e[200] == 120.0 and e[-200] == -120.0
    gaps = {r.bucket: float(r.gap) for r in runs.repricing_gap(spark, store).collect() if r.scenario_id == 1}
    assert gaps == {"7d": 800.0, "30d": -400.0, "180d": -600.0}
    nii = {r.shock_bps: r.delta_nii for r in runs.nii_sensitivity(spark, store).collect() if r.scenario_id == 1}
    assert nii[200] == -4.0
    std = {r.shock_name: r.delta_eve for r in runs.eve_standard_shocks(spark, store).collect() if r.scenario_id == 1}
    assert std == {"Parallel Up": 110.0, "Parallel Down": -110.0, "Steepener": 85.0, "Flattener": 50.0, "Short Rate Up": 20.0, "Short Rate Down": -20.0}
    nstd = {r.shock_name: r.delta_nii for r in runs.nii_standard_shocks(spark, store).collect() if r.scenario_id == 1}
    assert nstd == {"Parallel Up": 20.0, "Parallel Down": -20.0, "Steepener": -5.0, "Flattener": 25.0, "Short Rate Up": 30.0, "Short Rate Down": -30.0}
    custom = {r.curve_name: (r.delta_eve, r.delta_nii) for r in runs.custom_shock(spark, store).collect() if r.scenario_id == 1}
    assert custom["Steepener"] == (85.0, 85.0) and custom["Reset"] == (0.0, 0.0)
    curve = [r for r in runs.curve_shift_impact(spark, store).collect() if r.scenario_id == 1 and r.curve_name == "Steepener"]
    assert sum(r.delta_eve for r in curve) == 85.0 and approx(sum(r.delta_nii for r in curve), -26.0)


def test_irrbb_summary_on_the_limit(spark, store):
    s = by_scenario(runs.irrbb_summary(spark, store))[1]
    assert s["max_eve"] == 180.0 and s["tier1"] == 1200.0 and s["eve_pct_tier1"] == 0.15
    assert s["breach"] is False and s["max_nii"] == 6.0


def test_stress_and_scorecard(spark, store):
    s = by_scenario(runs.stress_test(spark, store))[1]
    assert approx(s["stressed_lcr"], 80000.0) and approx(s["stressed_nsfr"], 0.414815)
    assert approx(s["stressed_cet1"], 0.045455) and approx(s["stressed_tier1"], 0.054545)
    assert s["delta_eve"] == 120.0 and s["delta_nii"] == -4.0
    k = {(r.scenario_id, r.metric): r for r in runs.kpi_scorecard(spark, store).collect()}
    assert k[(1, "LCR")].status == "green" and k[(1, "NSFR")].status == "red"
    assert k[(1, "CET1 Ratio")].status == "amber" and k[(1, "Total Capital Ratio")].status == "green"
    assert k[(1, "Total PV01")].value == 5500.0 and k[(1, "Total PV01")].status is None
    assert k[(1, "Delta EVE (+200bps)")].status == "green"


def test_cumulative_gap_runs_along_the_ladder(spark, store):
    g = {(r.date.day, r.bucket_order): (r.gap, r.cumulative_gap) for r in runs.cumulative_gap(spark, store).collect() if r.scenario_id == 1}
    assert g[(1, 1)] == (360.0, 360.0) and g[(1, 2)] == (-560.0, -200.0)
    assert g[(4, 5)] == (100.0, 100.0) and g[(4, 6)] == (-700.0, -600.0)
    assert g[(2, 6)] == (-500.0, -500.0)


def test_counterparty_flows(spark, store):
    c = {(r.scenario_id, r.counterparty): r for r in runs.counterparty_flows(spark, store).collect()}
    retail, wholesale = c[(1, "retail")], c[(1, "wholesale")]
    assert (retail.inflows, retail.outflows, retail.net_flow, retail.outflow_share) == (800.0, 1500.0, -700.0, 0.75)
    assert (wholesale.inflows, wholesale.outflows, wholesale.net_flow, wholesale.outflow_share) == (500.0, 500.0, 0.0, 0.25)
    # no outflows in the scenario: no share
    assert c[(2, "retail")].outflow_share is None
    assert c[(None, "retail")].outflow_share == 1.0


def test_limit_breach_summary(spark, store):
    s = {(r.scenario_id, r.limit_name): r for r in runs.limit_breach_summary(spark, store).collect()}
    lcr, nsfr = s[(1, "LCR")], s[(1, "NSFR")]
    assert (lcr.days, lcr.breach_days, lcr.first_breach, lcr.last_breach) == (4, 0, None, None)
    # NSFR is 0 on days 2 and 4; day 3 has no stable funding required, so no ratio and no breach
    assert (nsfr.days, nsfr.breach_days, nsfr.lowest_value) == (4, 2, 0.0)
    assert (nsfr.first_breach, nsfr.last_breach) == (dt.date(2024, 1, 2), dt.date(2024, 1, 4))


def test_survival_horizon(spark, store):
    h = {r.date.day: r for r in runs.survival_horizon(spark, store).collect() if r.scenario_id == 1}
    assert (h[1].horizon_bucket, h[1].horizon_order, h[1].lowest_cumulative_gap) == ("8-30d", 2, -200.0)
    assert (h[4].horizon_bucket, h[4].lowest_cumulative_gap) == (">1y", -600.0)
    # day 3 nets to 0 and never goes negative
    assert (h[3].horizon_bucket, h[3].horizon_order, h[3].lowest_cumulative_gap) == (None, None, 0.0)
