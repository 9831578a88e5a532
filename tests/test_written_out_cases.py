"""Expected values written out by hand for row-level jobs, label repair, pooled and monthly figures."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from prudentia.operators import capital, cubes, quality, rates
from prudentia.plans import runs
from prudentia.sources import store
from prudentia.sources.tables import read_table
from tests.fixtures import write_store


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("written-out"))
    write_store(spark, path)
    return path


def by_id(df, column):
    return {r.id: r[column] for r in df.collect()}


def test_ladders_by_days_to_maturity(spark, root):
    # Days to maturity of the rows 1-9: 7, 8, 30, none, -1, 365, 366, 90, 91.
    assert by_id(runs.maturity_bucket(spark, root), "bucket") == {
        1: "0-7d", 2: "8-30d", 3: "8-30d", 4: ">1y", 5: ">1y", 6: "181-365d", 7: ">1y", 8: "31-90d", 9: "91-180d",
    }
    assert by_id(runs.repricing_bucket(spark, root), "repricing_bucket") == {
        1: "0-7d", 2: "8-30d", 3: "8-30d", 4: ">1y", 5: "0-7d", 6: "181-365d", 7: ">1y", 8: "31-90d", 9: "91-180d",
    }


def test_signed_amounts(spark, root):
    assert by_id(runs.signed_amount(spark, root), "signed_amount") == {1: 600, 2: 400, 3: -800, 4: -500, 5: 200, 6: 100, 7: -700, 8: 300, 9: -50}


def test_derived_rwa(spark, root):
    rows = {r.id: (r.rwa_amount, r.capital_requirement, r.matches_stored) for r in runs.derive_rwa(spark, root).collect()}
    assert rows == {1: (10000, 800, True), 2: (7000, 560, True), 3: (3000, 240, True), 4: (0, 0, True)}


def test_rwa_breakdowns_and_floor(spark, root):
    assert [(r.approach, r.rwa, r.rank) for r in runs.rwa_by_approach(spark, root).orderBy("rank").collect()] == [("STD", 13000, 1), ("IRB", 7000, 2)]
    classes = [(r.asset_class, r.rwa, r.rank) for r in runs.rwa_by_approach_class(spark, root).orderBy("rank").collect()]
    assert classes == [("corporate", 10000, 1), ("mortgage", 7000, 2), ("retail", 3000, 3), ("sovereign", 0, 4)]


def test_gap_matrix_has_the_ladder_of_each_date(spark, root):
    gaps = {(r.scenario_id, r.bucket, str(r.date)): r.gap for r in runs.cashflow_gap(spark, root).collect()}
    # On 1 January scenario 1 has 1000 in and 800 out, so inflows count with 600 / 1000.
    assert math.isclose(gaps[1, "0-7d", "2024-01-01"], 360) and math.isclose(gaps[1, "8-30d", "2024-01-01"], 240 - 800)
    rows = runs.cashflow_gap_matrix(spark, root).collect()
    cells = {(r.scenario_id, r.bucket, d): r[d] for r in rows for d in r.asDict() if d[:2] == "20" and r[d]}
    assert cells.keys() == {k for k, v in gaps.items() if v} and all(math.isclose(v, gaps[k]) for k, v in cells.items())


def test_outlier_test_discounts_by_days(spark):
    day = dt.date(2025, 7, 1)
    rows = [
        (1, day, Decimal(1000), day + dt.timedelta(365), 1),
        (1, day, Decimal(1000), day + dt.timedelta(365), 1),
        (2, day, Decimal(1000), day + dt.timedelta(730), 1),
        (3, day, Decimal(9999), day, 1),
        (4, day, Decimal(500), day, 7),
    ]
    irrbb = spark.createDataFrame(rows, "id long, date date, cashflow decimal(18,2), maturity_date date, scenario_id int").selectExpr("*", "cast(1 as decimal(10,6)) AS pv01")
    scenarios = spark.createDataFrame([(1,)], "id int")
    items = spark.createDataFrame([(1, "Tier1", Decimal(100), 1)], "id long, item string, amount decimal(18,2), scenario_id int")
    out = rates.eve_outlier_test(cubes.position_cube(irrbb, scenarios), cubes.balance_cube(items, scenarios)).collect()
    up = next(r for r in out if (r.scenario_id, r.shock_name) == (1, "Parallel Up"))
    base, shocked = 1000 * math.exp(-0.01) + 1000 * math.exp(-0.025), 1000 * math.exp(-0.03) + 1000 * math.exp(-0.065)
    assert math.isclose(up.base_value, base) and math.isclose(up.shocked_value, shocked)
    assert math.isclose(up.loss_ratio, (base - shocked) / 100) and up.breach
    # An unknown scenario counts as none; what is due today is worth nothing.
    assert {(r.base_value, r.loss_ratio, r.breach) for r in out if r.scenario_id is None} == {(0.0, 0.0, False)}
    assert len(out) == 12


def test_rwa_flows_by_cause(spark):
    d = dt.date
    rows = [
        (1, d(2025, 7, 3), "A", "100", "0.50", "50", 1),
        (2, d(2025, 7, 3), "A", "200", "0.50", "100", 1),  # same day, larger id: this one stands
        (2, d(2025, 7, 3), "A", "200", "0.50", "100", 1),
        (3, d(2025, 9, 1), "A", "300", "1.00", "301", 1),
        (4, d(2025, 9, 9), "B", "10", "1.00", "10", 1),
        (5, d(2025, 10, 1), "C", "7", "1.00", "7", None),
    ]
    text = spark.createDataFrame(rows, "id long, date date, exposure_id string, amount string, risk_weight string, rwa_amount string, scenario_id int")
    money = {c: F.col(c).cast("decimal(18,2)") for c in ("amount", "rwa_amount")}
    rwa = text.withColumns(money | {"risk_weight": F.col("risk_weight").cast("decimal(5,2)")})
    out = capital.rwa_flow_statement(rwa, spark.createDataFrame([(1,)], "id int")).orderBy("scenario_id", "month").collect()
    assert [(r.scenario_id, r.month.month, *(int(x) for x in r[2:])) for r in out] == [
        (None, 10, 0, 7, 0, 0, 0, 7),
        (1, 7, 0, 100, 0, 0, 0, 100),
        (1, 8, 100, 0, 0, 0, 0, 100),
        (1, 9, 100, 10, 50, 150, 1, 311),
        (1, 10, 311, 0, 0, 0, 0, 311),
    ]


def test_labels_lose_only_case_and_white_space(spark):
    stored = ["Inflow", " out flow ", "in", "", None, "inflow", "İnflow"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(stored)], "id long, direction string")
    labels = {"direction": ("inflow", "outflow")}
    fixed = quality.with_labels(rows, labels)
    assert [r.direction for r in fixed.orderBy("id").collect()] == ["inflow", "outflow", "in", "", None, "inflow", "İnflow"]
    changed = quality.changed_labels(rows.union(rows), labels).orderBy("id").collect()
    assert [tuple(r) for r in changed] == [(0, "direction", "Inflow", "inflow"), (1, "direction", " out flow ", "outflow")]
    assert quality.changed_labels(fixed, labels).isEmpty()


def test_repaired_tables_keep_one_row_per_id(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    changed = runs.repair_labels(spark, root).filter("table_name = 'cashflows' and column_name = 'direction'").count()
    repaired = spark.read.parquet(f"{store.output_dir(spark, 'repair_labels', root)}/cashflows")
    before = runs.scan_cashflows(spark, root)
    known = F.col("direction").isin("inflow", "outflow")
    assert repaired.count() == before.count() == repaired.select("id").distinct().count()
    assert repaired.filter(known).count() == before.filter(known).count() + changed


def test_nightly_run_equals_scorecard_without_rejected_rows(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for _ in range(2):
        got = sorted(map(str, runs.nightly_risk_run(spark, root).collect()))
    out = store.output_dir(spark, "nightly_risk_run", root)
    for table in store.SCHEMAS:
        key = store.row_key(table)
        bad = spark.read.parquet(f"{out}/quarantine/{table}.parquet").select(key)
        read_table(spark, root, table).join(bad, key, "left_anti").write.parquet(f"{scratch}/{table}.parquet")
    assert got == sorted(map(str, runs.kpi_scorecard(spark, scratch).collect()))


def test_moved_rows_leave_other_dates_files_alone(spark, scratch):
    def rows(*values):
        return spark.createDataFrame([(i, dt.date(2025, 7, day)) for i, day in values], "id long, date date")

    target = f"{scratch}/t"
    store.merge_by_key(spark, rows((1, 1), (2, 2), (3, 3)), target)
    name = F.input_file_name()
    untouched = spark.read.parquet(target).filter("id = 3").select(name).first()[0]
    store.merge_by_key(spark, rows((1, 2)), target)
    assert sorted((r.id, r.date.day) for r in spark.read.parquet(target).collect()) == [(1, 2), (2, 2), (3, 3)]
    assert spark.read.parquet(target).filter("id = 3").select(name).first()[0] == untouched
