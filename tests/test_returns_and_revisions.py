"""Month-end returns, stored scenarios over the whole book and corrected stores.

All rows written out here are made up for the tests.
"""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal as M

import pytest
from pyspark.sql import functions as F

from prudentia.operators.versions import changed_partitions, changed_rows
from prudentia.plans import returns, revisions, runs
from prudentia.sources import tables as sources
from tests.fixtures import tables, write_store


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_month_end_lines(spark, root):
    lines = {(r.as_of, r.scenario_id, r.template, r.line): r for r in runs.month_end_return(spark, root).collect()}
    ends = sorted({k[0] for k in lines})
    assert [e.month for e in ends] == [7, 8, 9]
    for (as_of, scenario, template, line), r in lines.items():
        before = lines.get((ends[ends.index(as_of) - 1], scenario, template, line)) if as_of > ends[0] else None
        assert r.previous_value == (before and before.value)
    credit = defaultdict(float)
    for (as_of, scenario, template, _), r in lines.items():
        credit[as_of, scenario] += r.value if template == "credit" else 0
    assert all(math.isclose(v, lines[(*k, "capital", "rwa")].value) for k, v in credit.items())
    standing = {(r.date, r.scenario_id): r for r in runs.capital_carried_forward(spark, root).collect()}
    cover = {(r.date, r.scenario_id): r for r in runs.regulatory_lcr(spark, root).collect()}
    funding = {(r.date, r.scenario_id): r for r in runs.nsfr_daily(spark, root).collect()}
    sources = {"capital": standing, "liquidity": cover, "funding": funding}
    known = [(r.value, sources[k[2]][k[0], k[1]][k[3]]) for k, r in lines.items() if k[2] != "credit" and (k[0], k[1]) in sources[k[2]]]
    assert len(known) > 100 and all(a == b for a, b in known)


def test_return_of_hand_store(spark, tmp_path):
    write_store(spark, str(tmp_path))
    got = {(r.scenario_id, r.template, r.line): r.value for r in runs.month_end_return(spark, str(tmp_path)).collect()}
    assert {k[2]: v for k, v in got.items() if k[0] == 1 and k[1] == "credit"} == {"STD/corporate": 10000, "IRB/mortgage": 7000, "STD/retail": 3000, "IRB/sovereign": 0}
    assert got[1, "capital", "rwa"] == 20000 and got[1, "capital", "cet1"] == 100 and got[1, "capital", "tier1"] == 1200
    assert (2, "liquidity", "lcr") not in got  # no flows on the last date


def test_credit_lines_have_to_add_up(spark):
    rows = lambda value: spark.createDataFrame([(1, 2, value)], "as_of int, scenario_id int, rwa double")
    credit = spark.createDataFrame([(1, 2, M(60)), (1, 2, M(40))], "as_of int, scenario_id int, amount decimal(38,2)")
    returns._check_credit(rows(100.0), credit)
    with pytest.raises(ValueError, match="scenario 2"):
        returns._check_credit(rows(101.0), credit)


def test_scenarios_over_the_whole_book(spark, root):
    pooled = runs.pooled_risk_report(spark, root).first()
    shocks = {r.id: r for r in spark.read.parquet(f"{root}/scenarios.parquet").collect()}
    got = runs.scenario_shock_run(spark, root).collect()
    exposed = float(runs.scan_rwa(spark, root).agg({"amount": "sum"}).first()[0])
    assert sorted(r.scenario_id for r in got) == sorted(shocks)
    for r in got:
        s = shocks[r.scenario_id]
        withdrawn, spread = float(s.liquidity_shock or 0) / 100, float(s.credit_shock or 0) / 10000
        outflows = pooled.outflows * (1 + withdrawn)
        assert r.name == s.name
        assert math.isclose(r.lcr, pooled.hqla / (outflows - min(pooled.inflows, 0.75 * outflows)))
        assert math.isclose(r.nsfr, pooled.nsfr * (1 - withdrawn))
        assert math.isclose(r.rwa, pooled.rwa + exposed * spread)
        assert math.isclose(r.cet1_ratio, pooled.cet1_ratio * pooled.rwa / r.rwa)
        assert r.delta_eve == 0 if not s.ir_shift else r.delta_eve * float(s.ir_shift) < 0
        assert r.breach == (r.loss_ratio > 0.15)


def test_versions_list_every_difference(spark, scratch):
    old = [(1, 1, "a", None), (2, 1, "b", M(1)), (3, 2, "c", M(2)), (4, 3, None, M(3)), (5, None, "e", None), (6, 2, "f", M(1))]
    new = [(1, 1, "a", None), (2, 1, "b", M(1)), (3, 2, "C", None), (4, 3, None, M(3)), (5, 2, "e", None), (7, 2, "g", M(1))]
    kind = "id long, scenario_id int, name string, amount decimal(18,2)"
    a, b = (spark.createDataFrame(rows, kind) for rows in (old, new))
    got = {(r.id, r.change, r.changed_columns) for r in changed_rows(a, b).collect()}
    assert got == {(3, "changed", "name,amount"), (5, "changed", "scenario_id"), (6, "removed", None), (7, "added", None)}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {(r.id, swapped[r.change], r.changed_columns) for r in changed_rows(b, a).collect()} == got
    assert changed_rows(a, a).count() == 0
    assert set(changed_partitions(a, b, "scenario_id")) == {2, None}
    # only the folders of partitions that differ are read
    for name, rows in (("a", a), ("b", b)):
        rows.write.partitionBy("scenario_id").parquet(f"{scratch}/{name}")
    stored = [spark.read.schema(a.schema).parquet(f"{scratch}/{name}").select(*a.columns) for name in "ab"]
    diff = changed_rows(*stored)
    assert {(r.id, r.change, r.changed_columns) for r in diff.collect()} == got
    plan = diff._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_only_rows_that_differ_are_shuffled_in_full(spark):
    rows = [(i, 1, f"name {i}") for i in range(2000)]
    a, b = (spark.createDataFrame(r, "id long, scenario_id int, name string") for r in (rows + [(None, 1, "x")], [*rows[:-1], (1999, 1, "new"), (None, 1, "x")]))
    diff = changed_rows(a, b)
    assert sorted((r.id or -1, r.change) for r in diff.collect()) == [(-1, "added"), (-1, "removed"), (1999, "changed")]
    plan = diff._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("bit_xor") and plan.count("Join LeftOuter") == 2


def test_many_keys_flag_few_other_rows(spark, monkeypatch):
    monkeypatch.setattr(sources, "KEY_WORDS", 1 << 10)
    marked = sources.with_key_mark(spark.range(40000), "id", spark.range(6000)).filter("_marked")
    assert marked.filter("id < 6000").count() == 6000
    assert marked.filter("id >= 6000").count() < 34000 * 0.03


def test_resubmission_changes_only_corrected_dates(spark, root):
    rows = runs.resubmission_report(spark, root).collect()
    assert len({(r.scenario_id, r.date, r.metric) for r in rows}) == len(rows) > 1000
    same = lambda a, b: a is b or (None not in (a, b) and math.isclose(a, b))
    assert all(same(r.submitted, r.resubmitted) for r in rows if not r.corrected_rows)
    assert any(not same(r.submitted, r.resubmitted) for r in rows)
    listed = runs.store_version_diff(spark, root).filter("table_name = 'cashflows'").groupBy("scenario_id", "date").count().collect()
    counts = {(r.scenario_id, r.date): r["count"] for r in listed}
    assert all(r.corrected_rows == counts.get((r.scenario_id, r.date), 0) for r in rows if r.metric == "NSFR")


def test_ratios_from_changes_equal_a_full_run(spark, root):
    got = {(r.scenario_id, r.date): (r.lcr, r.nsfr) for r in runs.refreshed_daily_ratios(spark, root).collect()}
    full = defaultdict(dict)
    for r in runs.resubmission_report(spark, root).filter("metric in ('LCR', 'NSFR')").collect():
        full[r.scenario_id, r.date][r.metric] = r.resubmitted
    assert got == {k: (v["LCR"], v["NSFR"]) for k, v in full.items()}


def test_changes_move_flows_between_dates(spark):
    kind = "id long, scenario_id int, date string, direction string, amount decimal(18,2), asf_factor decimal(5,2), rsf_factor decimal(5,2)"
    old = [(1, 1, "a", "inflow", M(5), M("0.5"), None), (2, 1, "a", "outflow", M(7), None, M(1)), (3, 1, "b", "outflow", M(9), None, None)]
    new = [(1, 1, "c", "inflow", M(6), M("0.5"), None), (2, 1, "a", "outflow", M(7), None, M(1)), (4, 2, "a", "inflow", M(1), None, None)]
    a, b = (spark.createDataFrame(rows, kind) for rows in (old, new))
    one = F.lit(1)
    got = revisions.with_changes(revisions.signed_daily_sums(a, one), changed_rows(a, b))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, revisions.signed_daily_sums(b, one).collect()))


def test_store_without_mistakes_stays_as_it_was(spark, tmp_path):
    write_store(spark, str(tmp_path))
    assert tables(spark)["cashflows"].count() == 9
    assert runs.store_version_diff(spark, str(tmp_path)).count() == 0
    assert all(r.submitted == r.resubmitted and r.corrected_rows == 0 for r in runs.resubmission_report(spark, str(tmp_path)).collect())
