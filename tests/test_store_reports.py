"""Reports on a loaded store, written rejects, settings as text, run-off and pooled figures."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from prudentia import rules
from prudentia.operators import cubes, liquidity
from prudentia.plans import reports, runs
from prudentia.schemas import FACT_TABLES
from prudentia.sources import settings, store
from prudentia.sources.tables import read_table


def test_reports_run_on_a_loaded_store_without_removing_copies(spark, data_dir, scratch):
    root, out = f"{data_dir}/sf0.001", f"{scratch}/store"
    sources = store.read_sources(spark, root)
    store.load_risk_store(spark, sources, out)
    # The same rows as raw sources: those that were rejected are left out.
    for table, rows in sources.items():
        key = store.row_key(table)
        bad = spark.read.parquet(f"{out}/quarantine/{table}.parquet").select(key)
        rows.join(bad, key, "left_anti").write.parquet(f"{scratch}/raw/{table}.parquet")
    for job in (runs.lcr, runs.nsfr, runs.capital_ratios, runs.irrbb_summary, runs.stress_test):
        assert sorted(map(str, job(spark, out).collect())) == sorted(map(str, job(spark, f"{scratch}/raw").collect()))
    plan = runs.lcr(spark, out)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [id#" not in plan


def test_rejects_are_written_and_replaced(spark, data_dir):
    root = f"{data_dir}/odd"
    counts = {(r.table_name, r.rule): r.violations for r in runs.validate_constraints(spark, root).collect()}
    for _ in range(2):
        listed = runs.reject_rows(spark, root).groupBy("table_name", "rule").count().collect()
    assert {(r.table_name, r.rule): r["count"] for r in listed} == {k: n for k, n in counts.items() if n and k[1] != "primary_key"}
    rejects = spark.read.parquet(f"{store.output_dir(spark, 'validate_constraints', root)}/rejects")
    assert rejects.select(F.sum(F.size("broken_rules"))).first()[0] == sum(r["count"] for r in listed)
    whole = spark.read.parquet(f"{store.output_dir(spark, 'reject_rows', root)}/cashflows")
    assert set(read_table(spark, root, "cashflows").columns) < set(whole.columns)


@pytest.mark.parametrize(("text", "value"), [(" 0.5 ", 0.5), ("5e-1", 0.5), ("NaN", 0.75), ("Infinity", 0.75), ("1_5", 0.75), ("0.5d", 0.75), ("", 0.75), (None, 0.75)])
def test_settings_read_numbers_alike(spark, text, value):
    params = spark.createDataFrame([("lcr_inflow_cap", text)], "key string, value string")
    assert settings.risk_params(params).first()["lcr_inflow_cap"] == value
    assert settings.load_settings(params).lcr_inflow_cap == Decimal(str(value))


def test_runoff_by_counterparty(spark):
    rows = [
        (1, "retail", "100.00", "outflow", "None", 1),
        (2, "corporate", "50.00", "outflow", "None", 1),
        (3, "Retail", "10.00", "outflow", "None", 1),
        (4, "retail", "40.00", "inflow", "Level1", 1),
        (4, "retail", "40.00", "inflow", "Level1", 1),
    ]
    raw = spark.createDataFrame(rows, "id long, counterparty string, amount string, direction string, hqlatype string, scenario_id int")
    flows = raw.withColumns({"amount": F.col("amount").cast("decimal(18,2)"), "asf_factor": F.lit(None).cast("decimal(5,2)"), "rsf_factor": F.lit(None).cast("decimal(5,2)")})
    cube = cubes.cashflow_cube(flows, spark.createDataFrame([(1,)], "id int"), liquidity.RUNOFF_KEYS)
    rates = spark.createDataFrame([("retail", Decimal("0.20")), ("sovereign", Decimal("5.00"))], "counterparty string, runoff_rate decimal(5,2)")
    r = liquidity.counterparty_runoff_stress(cube, rates).first()
    # 160 out and 40 in; 100 x 20 % more is withdrawn.
    assert (r.hqla, r.outflows, r.inflows, r.unrated_outflows, r.stressed_outflows, r.stressed_net_outflows) == (40, 160, 40, 60, 180, 140)
    assert math.isclose(r.base_lcr, 40 / 120) and math.isclose(r.stressed_lcr, 40 / 140)


def test_pooled_sums_equal_those_of_all_scenarios(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    (pooled,) = runs.pooled_risk_report(spark, root).collect()
    lcr = runs.lcr(spark, root).agg(*(F.sum(c).alias(c) for c in ("hqla", "outflows", "inflows"))).first()
    assert all(math.isclose(pooled[c], lcr[c]) for c in ("hqla", "outflows", "inflows"))
    assert math.isclose(pooled.net_outflows, lcr.outflows - min(lcr.inflows, 0.75 * lcr.outflows))
    assert math.isclose(pooled.total_pv01, runs.irrbb_summary(spark, root).agg(F.sum("total_pv01")).first()[0])


def test_pooled_sums_of_empty_tables_are_zero(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    empty = {t: read_table(spark, root, t).limit(0) for t in FACT_TABLES}
    (pooled,) = reports.pooled_risk_report(empty, read_table(spark, root, "scenarios"), settings.Settings()).collect()
    assert all(pooled[c] == 0 for c in ("hqla", "outflows", "inflows", "net_outflows", "asf", "rsf", "rwa", "total_pv01", "max_eve", "max_nii"))
    assert not pooled.floor_binding and not pooled.eve_breach


def test_jobs_take_shocks_of_the_users_choice(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    total = {r.scenario_id: r.total_pv01 for r in runs.irrbb_summary(spark, root).collect()}
    shifts = runs.eve_sensitivity(spark, root, grid=[30]).collect()
    assert {r.shock_bps for r in shifts} == {30} and {r.scenario_id for r in shifts} <= set(total)
    assert all(math.isclose(r.delta_eve, total[r.scenario_id] * 30 / 10000, abs_tol=1e-6) for r in shifts)
    # A curve moves the positions whose tenor is one of its points.
    placed = runs.scan_irrbb(spark, root).where(F.col("tenor_bucket").isin(list(rules.TENORS))).agg(F.sum("pv01")).first()[0]
    curve = runs.custom_shock(spark, root, curves={"mine": [30] * 5}).collect()
    assert math.isclose(sum(r.delta_eve for r in curve), float(placed) * 30 / 10000, abs_tol=1e-6)
    calm = runs.stress_test(spark, root, shock_bps=0, retail=Decimal(0), wholesale=Decimal(0), rwa_stress=Decimal(0)).collect()
    assert all(math.isclose(r.base_nsfr, r.stressed_nsfr) for r in calm if r.base_nsfr is not None)
