"""Standing positions, rolling windows, episodes, caps and breaking points, worked out by hand or by plain search.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal as M

import pytest

from prudentia.operators import capital, cubes, liquidity, quantiles, rates, stress
from prudentia.plans import runs
from prudentia.schemas import BALANCE_SHEET, CASHFLOWS, IRRBB, RWA, nullable_copy
from prudentia.sources.settings import Settings
from tests.fixtures import tables

INF = float("inf")


def day(n: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(n - 1)


@pytest.fixture(scope="module")
def scenarios(spark):
    return tables(spark)["scenarios"].checkpoint()


def flows(spark, rows: list[tuple]):
    """Cash flows from (date, amount, direction, level, days to maturity, counterparty)."""
    full = [(i, d, "loan", who, None if due is None else d + dt.timedelta(due), None, M(amount), way, level, None, None, 1) for i, (d, amount, way, level, due, who) in enumerate(rows)]
    return spark.createDataFrame(full, nullable_copy(CASHFLOWS))


def test_capital_stands_until_replaced(spark, scenarios):
    rwa = [(1, day(1), "A", 100, 1), (2, day(3), "B", 50, 1), (3, day(5), "A", 10, 1), (4, day(5), "A", 30, 1), (5, day(5), "A", 30, 99)]
    rwa.append(rwa[1])  # a re-sent copy
    rows = spark.createDataFrame([(i, d, e, "bank", "STD", M(0), M(0), M(a), M(0), s) for i, d, e, a, s in rwa], nullable_copy(RWA))
    postings = [(1, day(2), "CET1", 7, 1), (2, day(2), "CET1", 8, 1), (3, day(6), "CET1", -4, 1), (4, day(4), "Tier1", 20, 1), (5, day(4), "cet1", 9, 1)]
    book = spark.createDataFrame([(i, d, item, M(a), s) for i, d, item, a, s in postings], nullable_copy(BALANCE_SHEET))
    got = {(r.scenario_id, r.date): (r.rwa, r.cet1, r.tier1, r.cet1_ratio) for r in capital.capital_carried_forward(rows, book, scenarios).collect()}
    assert got == {
        (1, day(1)): (100, None, None, None),
        (1, day(2)): (100, 15, None, 0.15),
        (1, day(3)): (150, 15, None, 0.1),
        (1, day(4)): (150, 15, 20, 0.1),
        (1, day(5)): (80, 15, 20, 15 / 80),
        (1, day(6)): (80, -4, 20, -4 / 80),
        (None, day(5)): (30, None, None, None),
    }


def test_month_ends_agree_with_flow_statement(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    closing = {(r.scenario_id, r.month): float(r.closing) for r in runs.rwa_flow_statement(spark, root).collect()}
    standing = {(r.scenario_id, r.date): r.rwa for r in runs.capital_carried_forward(spark, root).collect()}
    compared = [(standing[s, end], c) for (s, m), c in closing.items() if (s, end := (m + dt.timedelta(31)).replace(day=1) - dt.timedelta(1)) in standing]
    assert len(compared) > 10 and all(math.isclose(a, b) for a, b in compared)


def test_rolling_peak_counts_missing_days(spark, scenarios):
    rows = [(day(1), 100, "outflow"), (day(10), 30, "inflow"), (day(30), 50, "outflow"), (day(31), 10, "outflow"), (day(90), 40, "inflow"), (day(90), 1000, "Outflow")]
    cube = cubes.cashflow_cube(flows(spark, [(*r, "None", 5, "retail") for r in rows]), scenarios, liquidity.DAILY_KEYS)
    got = [tuple(r)[1:] for r in liquidity.rolling_outflow_peak(cube).orderBy("date").collect()]
    assert got == [
        (day(1), 100, 100, day(1)),
        (day(10), 70, 100, day(1)),
        (day(30), 120, 120, day(30)),
        (day(31), 30, 120, day(30)),
        (day(90), -40, 120, day(30)),
    ]


def test_breach_episodes_skip_days_without_value(spark):
    values = {1: 0.5, 2: None, 3: 0.4, 5: 0.4, 6: 1.0, 7: -INF, 8: 2.0, 9: None, 10: 0.9, 12: None}
    rows = [(1, day(d), "LCR", v, 1.0, None if v is None else v < 1) for d, v in values.items()]
    rows += [(None, day(1), "LCR", 3.0, 1.0, False), (None, day(1), "NSFR", 0.1, 1.0, True)]
    monitor = spark.createDataFrame(rows, "scenario_id int, date date, limit_name string, value double, minimum double, breach boolean")
    got = {tuple(r) for r in stress.breach_episodes(monitor).collect()}
    assert got == {
        (1, "LCR", day(1), day(5), 3, 0.4, day(3), False),
        (1, "LCR", day(7), day(7), 1, -INF, day(7), False),
        (1, "LCR", day(10), day(10), 1, 0.9, day(10), True),
        (None, "NSFR", day(1), day(1), 1, 0.1, day(1), True),
    }


@pytest.mark.parametrize("inflows", [0, 100, 5000])
def test_limits_hold_below_the_breaking_stress_and_break_above(spark, scenarios, inflows):
    cash = flows(spark, [(day(1), 900, "x", "Level1", 5, "retail"), (day(1), inflows, "inflow", "None", 5, "retail"), (day(1), 400, "outflow", "None", 5, "retail"), (day(1), 300, "outflow", "None", 5, "other")])
    cube = cubes.cashflow_cube(cash, scenarios, liquidity.RUNOFF_KEYS).checkpoint()
    rated = lambda x: liquidity.counterparty_runoff_stress(cube, spark.createDataFrame([("retail", M("0.25") * M(repr(x)))], "counterparty string, runoff_rate decimal(24,12)"))
    funding = spark.createDataFrame([(1, 1.25), (2, INF), (3, 0.5), (4, None)], "scenario_id int, nsfr double")
    ratios = spark.createDataFrame([(1, 0.09, 0.05), (2, INF, INF), (3, -1.0, 0.06)], "scenario_id int, cet1_ratio double, tier1_ratio double")
    got = {(r.limit_name, r.scenario_id): r.breaking_stress for r in stress.reverse_stress_test(rated(1.0), funding, ratios).collect()}
    x = got["LCR", 1]
    lcr = lambda x: rated(round(x, 9)).first().stressed_lcr
    assert lcr(x * (1 - 1e-6)) >= 1 > lcr(x * (1 + 1e-6))
    expected = {("NSFR", 1): 0.2, ("NSFR", 2): None, ("NSFR", 3): 0, ("NSFR", 4): None, ("CET1", 1): 1, ("CET1 with buffer", 1): 2 / 7, ("Tier1", 1): 0, ("Tier1", 2): None, ("CET1", 3): 0, ("Tier1", 3): 0}
    assert {k: got[k] for k in expected} == {k: v if v is None else pytest.approx(v) for k, v in expected.items()}


def test_level_caps_equal_a_search(spark, scenarios):
    stocks = [(60, 100, 100), (60, 10, 100), (60, 39, 3), (60, 0, 100), (0, 50, 50), (60, -5, 4), (-10, 20, 20)]
    rows = [(day(i), amount, "x", level, 5, "retail") for i, s in enumerate(stocks, 1) for level, amount in zip(("Level1", "Level2A", "Level2B"), s, strict=True)]
    cube = cubes.cashflow_cube(flows(spark, rows), scenarios, liquidity.REGULATORY_KEYS)
    settings = Settings(haircut_level2a=M(0), haircut_level2b=M(0))
    got = {r.date: (r.level2a, r.level2b, r.hqla) for r in liquidity.regulatory_lcr(cube, settings).collect()}
    for i, (one, a_stock, b_stock) in enumerate(stocks, 1):
        one, steps = max(one, 0), 4  # quarters of a unit
        fits = [
            ((one * steps + a + b) / steps, a / steps, b / steps)
            for a in range(max(a_stock, 0) * steps + 1)
            for b in range(max(b_stock, 0) * steps + 1)
            if 10 * (a + b) <= 4 * (one * steps + a + b) and 100 * b <= 15 * (one * steps + a + b)
        ]
        best, a, b = max(fits)  # of equal totals the one with most of Level 2A
        assert got[day(i)] == (pytest.approx(a, abs=0.5), pytest.approx(b, abs=0.5), pytest.approx(best, abs=0.5))
        assert got[day(i)][2] >= best - 1e-9


def test_flows_due_within_thirty_days(spark, scenarios):
    rows = [(day(1), 1, "outflow", "None", 0, "a"), (day(1), 10, "outflow", "None", 30, "a"), (day(1), 100, "outflow", "None", 31, "a"), (day(1), 1000, "outflow", "None", -1, "a"), (day(1), 10000, "outflow", "None", None, "a"), (day(1), 50, "inflow", "None", 7, "a")]
    got = liquidity.regulatory_lcr(cubes.cashflow_cube(flows(spark, rows), scenarios, liquidity.REGULATORY_KEYS)).first()
    assert (got.inflows, got.outflows, got.net_outflows, got.lcr) == (50, 11, 2.75, 0)


def test_key_rates_split_between_neighbours(spark, scenarios):
    due = [(-5, 1), (365, 2), (730, 10), (1095, 3), (7300, 100), (20000, 4)]
    rows = spark.createDataFrame([(i, day(1), "X", M(v), day(1) + dt.timedelta(d), None, M(-v), None, 1) for i, (d, v) in enumerate(due)], nullable_copy(IRRBB))
    got = {r.tenor_days: (r.cashflow, r.pv01) for r in rates.key_rate_profile(cubes.position_cube(rows, scenarios)).collect()}
    assert got == {365: (8, -8), 1095: (8, -8), 1825: (0, 0), 3650: (50, -50), 10950: (54, -54)}


def test_quantiles_are_within_half_a_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    amounts: dict = defaultdict(list)
    for r in runs.scan_cashflows(spark, root).filter("direction in ('inflow', 'outflow')").select("direction", "date", "amount").collect():
        for period in (("day", r.date), ("month", r.date.replace(day=1)), ("all", None)):
            amounts[r.direction, *period].append(float(r.amount))
    rows = runs.amount_quantiles(spark, root).collect()
    assert len(rows) == len(amounts)
    for r in rows:
        values = amounts[r.direction, r.period, None if r.period == "all" else r.period_start]
        assert r.n == len(values) and r.p50 <= r.p90 <= r.p99
        for name, q in quantiles.QUANTILES.items():
            assert sum(v <= r[name] for v in values) >= (q - 0.005) * r.n and sum(v < r[name] for v in values) <= (q + 0.005) * r.n
