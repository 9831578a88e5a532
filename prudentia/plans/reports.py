"""Page jobs: each dashboard page as one batch job writing its tables.

A page shows many tables computed from the same facts. Each job here builds
one cube per fact table at the union of the grains its tables need, cuts
its lineage with a reliable checkpoint (so each fact table is scanned once,
and a lost executor recomputes nothing upstream of the checkpoint), and
derives every table from that small cube. Tables are written under
``out_dir`` with overwrite, so a rerun replaces them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prudentia import rules
from prudentia.operators import capital, liquidity, quality, rates, rowwise, stress
from prudentia.operators.cubes import balance_cube, cashflow_cube, irrbb_cube, rwa_cube
from prudentia.schemas import FACT_TABLES
from prudentia.sources import store
from prudentia.sources.tables import distinct_rows, join_on_scenario
from prudentia.sources.settings import Settings, load_settings

LIQUIDITY_PAGE_KEYS = ("date", "direction", "hqlatype", "product", "maturity_bucket")


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _write_all(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write independent tables to ``<out_dir>/<name>`` as concurrent Spark jobs.

    Each table is a short job over the same checkpointed cube; submitting
    them from a few threads lets the scheduler run their tasks side by side
    instead of leaving executors idle between short jobs. A failed write
    raises here after the others finish.
    """
    with ThreadPoolExecutor(max_workers=min(len(tables), 8)) as pool:
        futures = [pool.submit(_write, df, f"{out_dir}/{name}") for name, df in tables.items()]
    for future in futures:
        future.result()


def _checkpoint_all(*frames: DataFrame) -> list[DataFrame]:
    """Checkpoint independent cubes concurrently (each scans its own fact table)."""
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        return list(pool.map(lambda df: df.checkpoint(), frames))


def liquidity_report(spark: SparkSession, cashflows: DataFrame, scenarios: DataFrame, settings: Settings, out_dir: str) -> DataFrame:
    """The liquidity page: headline LCR/NSFR per scenario plus its detail tables.

    Writes lcr_waterfall, hqla_composition, nsfr_components,
    nsfr_mean_weights, cashflow_gap and liquidity_trend, all from one
    checkpointed cube of the cash flows, and returns per scenario: hqla,
    net_outflows, lcr, asf, rsf, nsfr, latest_date and latest_lcr.
    """
    cube = cashflow_cube(cashflows, scenarios, LIQUIDITY_PAGE_KEYS).checkpoint()
    _write_all(
        {
            "lcr_waterfall": liquidity.lcr_waterfall(cube, settings),
            "hqla_composition": liquidity.hqla_composition(cube, settings),
            "nsfr_components": liquidity.nsfr_components(cube),
            "nsfr_mean_weights": liquidity.nsfr_mean_weights(cube),
            "cashflow_gap": liquidity.cashflow_gap(cube, settings),
            "liquidity_trend": liquidity.liquidity_trend(cube),
        },
        out_dir,
    )
    head = liquidity.lcr(cube, settings).select("scenario_id", "hqla", "net_outflows", "lcr")
    fund = liquidity.nsfr(cube)
    latest = liquidity.lcr_latest(cube).select("scenario_id", "latest_date", F.col("lcr").alias("latest_lcr"))
    out = join_on_scenario(join_on_scenario(head, fund), latest, "left")
    return out.select("scenario_id", "hqla", "net_outflows", "lcr", "asf", "rsf", "nsfr", "latest_date", "latest_lcr")


def capital_report(spark: SparkSession, rwa: DataFrame, balance_sheet: DataFrame, scenarios: DataFrame, out_dir: str) -> DataFrame:
    """The capital page: ratios and the output-floor test per scenario.

    Writes rwa_by_approach_class, rwa_hierarchy, capital_daily and
    capital_rwa_shock from one cube per input.
    """
    rc, bc = _checkpoint_all(
        rwa_cube(rwa, scenarios, ("date", "approach", "asset_class")),
        balance_cube(balance_sheet, scenarios, ("date", "item")),
    )
    _write_all(
        {
            "rwa_by_approach_class": capital.rwa_by_approach_class(rc),
            "rwa_hierarchy": capital.rwa_hierarchy(rc),
            "capital_daily": capital.capital_daily(rc, bc),
            "capital_rwa_shock": capital.capital_rwa_shock(rc, bc),
        },
        out_dir,
    )
    ratios = capital.capital_ratios(rc, bc)
    floor = capital.output_floor(rc)
    out = join_on_scenario(ratios, floor, "left")
    return out.select(
        "scenario_id",
        "rwa",
        "cet1_ratio",
        "tier1_ratio",
        "total_capital_ratio",
        F.coalesce("std_rwa", F.lit(0.0)).alias("std_rwa"),
        F.coalesce("irb_rwa", F.lit(0.0)).alias("irb_rwa"),
        F.coalesce("floor", F.lit(0.0)).alias("floor"),
        F.coalesce("binding", F.lit(False)).alias("binding"),
    )


def irrbb_report(
    spark: SparkSession,
    irrbb: DataFrame,
    cashflows: DataFrame,
    balance_sheet: DataFrame,
    scenarios: DataFrame,
    settings: Settings,
    out_dir: str,
) -> DataFrame:
    """The rate-risk page: the risk summary per scenario plus its tables.

    Writes pv01_profile, eve_sensitivity, nii_sensitivity,
    eve_standard_shocks, nii_standard_shocks and curve_shift_impact.
    """
    ic, cc, bc = _checkpoint_all(
        irrbb_cube(irrbb, scenarios),
        cashflow_cube(cashflows, scenarios, ("stored_bucket", "tenor")),
        balance_cube(balance_sheet, scenarios),
    )
    _write_all(
        {
            "pv01_profile": rates.pv01_profile(ic),
            "eve_sensitivity": rates.eve_sensitivity(ic),
            "nii_sensitivity": rates.nii_sensitivity(cc),
            "eve_standard_shocks": rates.eve_standard_shocks(ic),
            "nii_standard_shocks": rates.nii_standard_shocks(ic),
            "curve_shift_impact": rates.curve_shift_impact(ic, cc),
        },
        out_dir,
    )
    return rates.irrbb_summary(ic, cc, bc, settings)


def scenario_metrics(facts: dict[str, DataFrame], scenarios: DataFrame, settings: Settings, hqla_fallback: float | None = None) -> DataFrame:
    """Per-scenario additive inputs of the stress test and scorecard, one cube per fact table."""
    return stress.scenario_metrics(
        cashflow_cube(facts["cashflows"], scenarios, stress.METRIC_CASH_KEYS),
        rwa_cube(facts["rwa"], scenarios, ()),
        balance_cube(facts["balance_sheet"], scenarios),
        irrbb_cube(facts["irrbb"], scenarios),
        settings,
        hqla_fallback,
    )


def stress_report(spark: SparkSession, facts: dict[str, DataFrame], scenarios: DataFrame, settings: Settings, out_dir: str, **setting) -> DataFrame:
    """The stress page for one setting: writes the wide stress test, returns the comparison.

    The per-scenario metrics are checkpointed, so further settings (or a
    sweep) reuse them without scanning the facts again.
    """
    metrics = scenario_metrics(facts, scenarios, settings).checkpoint()
    wide = stress.stress_test(metrics, **setting)
    _write(wide, f"{out_dir}/stress_test")
    return stress.stress_comparison(wide)


def dashboard_refresh(spark: SparkSession, facts: dict[str, DataFrame], scenarios: DataFrame, settings: Settings, out_dir: str) -> DataFrame:
    """The home page: the graded headline indicators for every selectable name.

    A name selects the largest id among scenarios carrying it; an id with no
    fact rows gets an empty group's grades. The scorecard is written to
    ``<out>/scorecard``, replaced on each refresh, and read back.
    """
    lookup = rowwise.scenario_lookup(scenarios).select("name", "scenario_id")
    metrics = scenario_metrics(facts, scenarios, settings)
    cards = stress.kpi_scorecard(metrics, settings, scenario_ids=lookup.select("scenario_id"))
    out = lookup.join(cards, ["scenario_id"]).select("name", "scenario_id", "metric", "value", "status")
    path = f"{out_dir}/scorecard"
    _write(out, path)
    return spark.read.parquet(path)


def detach_scenarios_job(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each fact table with unknown scenario ids set to NULL; list every row.

    The repaired tables keep their other columns unchanged and go to
    ``<out>/<table>``, partitioned by scenario_id. The returned listing
    (table_name, id, scenario_id, changed) reads only ids and scenario ids.
    """
    facts = {t: distinct_rows(sources[t]) for t in FACT_TABLES}
    repaired = quality.detach_scenarios(facts, sources["scenarios"])
    for table, df in repaired.items():
        df.drop("changed").write.mode("overwrite").partitionBy("scenario_id").parquet(f"{out_dir}/{table}")
    narrow = {t: distinct_rows(sources[t], "id", ["scenario_id"]) for t in FACT_TABLES}
    return quality.detach_summary(quality.detach_scenarios(narrow, sources["scenarios"]))


def merge_by_month(spark: SparkSession, cashflows: DataFrame, target: str) -> None:
    """Merge cash flows into ``target`` one calendar month of reporting dates at a time.

    Months are merged in order, each as one batch; rows with an earlier
    date arriving later simply join their own month's batch.
    """
    months = [r[0] for r in cashflows.select(F.trunc("date", "month").alias("m")).distinct().orderBy("m").collect()]
    batches = (cashflows.where((F.col("date") >= F.lit(m)) & (F.col("date") < F.add_months(F.lit(m), 1))) for m in months)
    store.merge_batches(spark, batches, target, keys=("id",), partition_by="date")


def pooled_facts(facts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The fact tables with all rows in the group without a scenario."""
    return {t: rows.withColumn("scenario_id", F.lit(None).cast("int")) for t, rows in facts.items()}


def pooled_daily_ratios(facts: dict[str, DataFrame], scenarios: DataFrame) -> DataFrame:
    """Daily coverage, stable funding and capital ratios over all scenarios together.

    A date needs a cash flow, an exposure or a posting; a side without rows
    that day gives NULL.
    """
    pooled = pooled_facts(facts)
    flows = liquidity.daily_flows(cashflow_cube(pooled["cashflows"], scenarios, liquidity.DAILY_KEYS))
    coverage = liquidity.lcr_daily_from_flows(flows, hqla_fallback=rules.POOLED_HQLA).select("date", "net_outflows", "lcr")
    funding = liquidity.nsfr_daily_from_flows(flows).select("date", "nsfr")
    ratios = ("cet1_ratio", "tier1_ratio", "total_capital_ratio")
    capitals = capital.capital_daily(rwa_cube(pooled["rwa"], scenarios, ("date",)), balance_cube(pooled["balance_sheet"], scenarios, ("date", "item")))
    stacked = coverage.unionByName(funding, allowMissingColumns=True).unionByName(capitals.select("date", *ratios), allowMissingColumns=True)
    return stacked.groupBy("date").agg(*[F.max(c).alias(c) for c in stacked.columns if c != "date"])


def pooled_stress_test(facts: dict[str, DataFrame], scenarios: DataFrame, settings: Settings, **setting) -> DataFrame:
    """One row: base and stressed metrics over all scenarios together for one stress setting."""
    metrics = scenario_metrics(pooled_facts(facts), scenarios, settings, hqla_fallback=rules.POOLED_HQLA)
    one = scenarios.sparkSession.range(1).select(F.lit(None).cast("int").alias("scenario_id"))
    return join_on_scenario(one, stress.stress_test(metrics, **setting), "left").drop("scenario_id")


def repair_labels(facts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each fact table with miswritten labels restored, one row per id; list the values that changed."""
    _write_all({t: quality.with_labels(distinct_rows(rows), rules.LABELS[t]) for t, rows in facts.items()}, out_dir)
    listing = None
    for table, rows in facts.items():
        changed = quality.changed_labels(rows, rules.LABELS[table]).select(F.lit(table).alias("table_name"), "*")
        listing = changed if listing is None else listing.unionByName(changed)
    return listing


def nightly_risk_run(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Load the sources into ``<out>`` and grade the headline indicators from the stored rows alone.

    The scorecard goes to ``<out>/scorecard``. A rerun replaces the store, its
    quarantine and the scorecard.
    """
    store.load_risk_store(spark, sources, out_dir)
    stored = store.read_sources(spark, out_dir)
    settings = load_settings(stored["params"])
    metrics = scenario_metrics({t: stored[t] for t in FACT_TABLES}, stored["scenarios"], settings)
    path = f"{out_dir}/scorecard"
    _write(stress.kpi_scorecard(metrics, settings), path)
    return spark.read.parquet(path)


def _with_zero_row(cube: DataFrame) -> DataFrame:
    """Add a row of zero sums without keys, so that sums over no rows are 0."""
    zeros = [(F.lit(0 if isinstance(f.dataType, (T.DecimalType, T.LongType)) else None).cast(f.dataType)).alias(f.name) for f in cube.schema]
    return cube.unionByName(cube.sparkSession.range(1).select(*zeros))


def pooled_risk_report(facts: dict[str, DataFrame], scenarios: DataFrame, settings: Settings) -> DataFrame:
    """Liquidity, funding, capital and rate-risk figures with all rows in one group.

    Caps, ratios and maxima are taken once, on sums over all scenarios; they
    cannot be rebuilt from the figures per scenario. Each id counts once.
    Sums over an empty table are 0.
    """
    pooled = pooled_facts(facts)
    cash = _with_zero_row(cashflow_cube(pooled["cashflows"], scenarios, ("direction", "hqlatype", "stored_bucket"))).checkpoint()
    rwa = _with_zero_row(rwa_cube(pooled["rwa"], scenarios, ("approach",))).checkpoint()
    balance = _with_zero_row(balance_cube(pooled["balance_sheet"], scenarios)).checkpoint()
    parts = [
        liquidity.lcr(cash, settings),
        liquidity.nsfr(cash),
        capital.capital_ratios(rwa, balance).select("scenario_id", "rwa", "cet1_ratio", "tier1_ratio", "total_capital_ratio"),
        capital.output_floor(rwa).select("scenario_id", F.col("binding").alias("floor_binding")),
        rates.irrbb_summary(_with_zero_row(irrbb_cube(pooled["irrbb"], scenarios)), cash, balance, settings).select(
            "scenario_id", "total_pv01", "max_eve", "max_nii", "eve_pct_tier1", F.col("breach").alias("eve_breach")
        ),
    ]
    out = facts["cashflows"].sparkSession.range(1).select(F.lit(None).cast("int").alias("scenario_id"))
    for part in parts:
        out = join_on_scenario(out, part, "left")
    return out.drop("scenario_id")
