"""Runnable jobs over a store folder.

Each function takes a ``SparkSession`` and the folder holding the six
tables (``<root>/<table>.parquet``) and returns a lazy DataFrame; jobs that
also write tables put them in a fresh folder under the session's shared
checkpoint folder. Rows are passed on as loaded: the cube builders and
row-level projections keep each id once on just the columns they read, and
the reports work on cubes (additive pre-aggregations) so that each fact
table is scanned once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prudentia import rules
from prudentia.operators import capital, liquidity, quality, quantiles, rates, stress
from prudentia.operators.cubes import balance_cube, cashflow_cube, irrbb_cube, position_cube, rwa_cube
from prudentia.plans import reports, returns, revisions
from prudentia.schemas import CASHFLOWS, FACT_TABLES
from prudentia.sources import settings as settings_mod
from prudentia.sources import store
from prudentia.sources.tables import date_scenario_filter, distinct_rows, read_table
from prudentia.operators import rowwise
from prudentia.streaming import jobs as streaming


def _settings(spark: SparkSession, root: str) -> settings_mod.Settings:
    return settings_mod.load_settings(read_table(spark, root, "params"))


def _scenarios(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scenarios")


def _cash_cube(spark, root, keys):
    return cashflow_cube(read_table(spark, root, "cashflows"), _scenarios(spark, root), keys)


def _rwa_cube(spark, root, keys=("approach", "asset_class")):
    return rwa_cube(read_table(spark, root, "rwa"), _scenarios(spark, root), keys)


def _balance_cube(spark, root, keys=("item",)):
    return balance_cube(read_table(spark, root, "balance_sheet"), _scenarios(spark, root), keys)


def _irrbb_cube(spark, root):
    return irrbb_cube(read_table(spark, root, "irrbb"), _scenarios(spark, root))


# --- scans and settings -------------------------------------------------------


def scan_cashflows(spark: SparkSession, root: str, start_date=None, end_date=None, scenario_id=None) -> DataFrame:
    """Cash flows in declared types, optionally filtered; each id once."""
    return distinct_rows(date_scenario_filter(read_table(spark, root, "cashflows"), start_date, end_date, scenario_id))


def scan_rwa(spark: SparkSession, root: str, start_date=None, end_date=None, scenario_id=None) -> DataFrame:
    """Credit exposures in declared types, optionally filtered; each id once."""
    return distinct_rows(date_scenario_filter(read_table(spark, root, "rwa"), start_date, end_date, scenario_id))


def scan_irrbb(spark: SparkSession, root: str, scenario_id=None) -> DataFrame:
    """Rate-sensitive positions, optionally for one scenario; each id once."""
    return distinct_rows(date_scenario_filter(read_table(spark, root, "irrbb"), scenario_id=scenario_id))


def scan_balance_sheet(spark: SparkSession, root: str, scenario_id=None) -> DataFrame:
    """Capital and balance postings, optionally for one scenario; each id once."""
    return distinct_rows(date_scenario_filter(read_table(spark, root, "balance_sheet"), scenario_id=scenario_id))


def scenario_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Scenario name → the id it selects (largest id among equal names)."""
    return rowwise.scenario_lookup(_scenarios(spark, root))


def risk_params(spark: SparkSession, root: str) -> DataFrame:
    """The settings the reports read, as one typed row with defaults."""
    return settings_mod.risk_params(read_table(spark, root, "params"))


# --- row-level projections ----------------------------------------------------


def hqla_haircut(spark: SparkSession, root: str) -> DataFrame:
    return rowwise.hqla_haircut(read_table(spark, root, "cashflows"), _settings(spark, root))


def funding_weights(spark: SparkSession, root: str) -> DataFrame:
    return rowwise.funding_weights(read_table(spark, root, "cashflows"))


def signed_amount(spark: SparkSession, root: str) -> DataFrame:
    return rowwise.signed_amount(read_table(spark, root, "cashflows"))


def maturity_bucket(spark: SparkSession, root: str) -> DataFrame:
    return rowwise.maturity_bucket(read_table(spark, root, "cashflows"))


def repricing_bucket(spark: SparkSession, root: str) -> DataFrame:
    return rowwise.repricing_bucket(read_table(spark, root, "cashflows"))


def curve_bucket(spark: SparkSession, root: str) -> DataFrame:
    return rowwise.curve_bucket(read_table(spark, root, "cashflows"))


def derive_rwa(spark: SparkSession, root: str) -> DataFrame:
    return capital.derive_rwa(read_table(spark, root, "rwa"), _settings(spark, root))


def capped_cashflows(spark: SparkSession, root: str) -> DataFrame:
    return rowwise.capped_cashflows(
        spark, read_table(spark, root, "cashflows"), _scenarios(spark, root), _settings(spark, root)
    )


# --- liquidity ----------------------------------------------------------------


def lcr(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.lcr(_cash_cube(spark, root, liquidity.LCR_KEYS), _settings(spark, root))


def lcr_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.lcr_waterfall(_cash_cube(spark, root, liquidity.LCR_KEYS), _settings(spark, root))


def hqla_composition(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.hqla_composition(_cash_cube(spark, root, ("hqlatype",)), _settings(spark, root))


def nsfr(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.nsfr(_cash_cube(spark, root, liquidity.NSFR_KEYS))


def nsfr_components(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.nsfr_components(_cash_cube(spark, root, liquidity.COMPONENT_KEYS))


def nsfr_mean_weights(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.nsfr_mean_weights(_cash_cube(spark, root, liquidity.COMPONENT_KEYS))


def cashflow_gap(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.cashflow_gap(_cash_cube(spark, root, liquidity.GAP_KEYS), _settings(spark, root))


def cashflow_gap_matrix(spark: SparkSession, root: str) -> DataFrame:
    gap = liquidity.cashflow_gap(_cash_cube(spark, root, liquidity.GAP_KEYS), _settings(spark, root))
    return liquidity.cashflow_gap_matrix(gap.checkpoint())  # read for its dates, then for its values


def cumulative_gap(spark: SparkSession, root: str) -> DataFrame:
    gap = liquidity.cashflow_gap(_cash_cube(spark, root, liquidity.GAP_KEYS), _settings(spark, root))
    return liquidity.cumulative_gap(gap)


def survival_horizon(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.survival_horizon(cumulative_gap(spark, root))


def counterparty_flows(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.counterparty_flows(_cash_cube(spark, root, liquidity.COUNTERPARTY_KEYS))


def lcr_daily(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.lcr_daily(_cash_cube(spark, root, liquidity.DAILY_KEYS))


def nsfr_daily(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.nsfr_daily(_cash_cube(spark, root, liquidity.DAILY_KEYS))


def liquidity_trend(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.liquidity_trend(_cash_cube(spark, root, liquidity.DAILY_KEYS))


def lcr_latest(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.lcr_latest(_cash_cube(spark, root, liquidity.DAILY_KEYS))


def regulatory_lcr(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.regulatory_lcr(_cash_cube(spark, root, liquidity.REGULATORY_KEYS), _settings(spark, root))


def rolling_outflow_peak(spark: SparkSession, root: str) -> DataFrame:
    return liquidity.rolling_outflow_peak(_cash_cube(spark, root, liquidity.DAILY_KEYS))


def amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary of amounts per day and direction; answer all periods from the stored ones."""
    path = f"{store.output_dir(spark, 'amount_quantiles', root)}/daily_summaries"
    quantiles.daily_summaries(read_table(spark, root, "cashflows")).write.mode("overwrite").parquet(path)
    return quantiles.amount_quantiles(spark.read.parquet(path))


# --- capital --------------------------------------------------------------------


def capital_ratios(spark: SparkSession, root: str) -> DataFrame:
    return capital.capital_ratios(_rwa_cube(spark, root, ()), _balance_cube(spark, root))


def rwa_by_approach_class(spark: SparkSession, root: str) -> DataFrame:
    return capital.rwa_by_approach_class(_rwa_cube(spark, root))


def rwa_by_approach(spark: SparkSession, root: str) -> DataFrame:
    return capital.rwa_by_approach(_rwa_cube(spark, root, ("approach",)))


def rwa_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return capital.rwa_hierarchy(_rwa_cube(spark, root))


def output_floor(spark: SparkSession, root: str) -> DataFrame:
    return capital.output_floor(_rwa_cube(spark, root, ("approach",)))


def capital_daily(spark: SparkSession, root: str) -> DataFrame:
    return capital.capital_daily(_rwa_cube(spark, root, ("date",)), _balance_cube(spark, root, ("date", "item")))


def capital_rwa_shock(spark: SparkSession, root: str, grid=rules.RWA_SHOCK_GRID) -> DataFrame:
    return capital.capital_rwa_shock(_rwa_cube(spark, root, ()), _balance_cube(spark, root), grid)


def rwa_flow_statement(spark: SparkSession, root: str) -> DataFrame:
    return capital.rwa_flow_statement(read_table(spark, root, "rwa"), _scenarios(spark, root))


def capital_carried_forward(spark: SparkSession, root: str) -> DataFrame:
    return capital.capital_carried_forward(read_table(spark, root, "rwa"), read_table(spark, root, "balance_sheet"), _scenarios(spark, root))


# --- interest-rate risk ---------------------------------------------------------


def pv01_profile(spark: SparkSession, root: str) -> DataFrame:
    return rates.pv01_profile(_irrbb_cube(spark, root))


def eve_sensitivity(spark: SparkSession, root: str, grid=rules.SENSITIVITY_GRID_BPS) -> DataFrame:
    return rates.eve_sensitivity(_irrbb_cube(spark, root), grid)


def repricing_gap(spark: SparkSession, root: str) -> DataFrame:
    return rates.repricing_gap(_cash_cube(spark, root, ("stored_bucket",)))


def nii_sensitivity(spark: SparkSession, root: str, grid=rules.SENSITIVITY_GRID_BPS) -> DataFrame:
    return rates.nii_sensitivity(_cash_cube(spark, root, ("stored_bucket",)), grid)


def eve_standard_shocks(spark: SparkSession, root: str) -> DataFrame:
    return rates.eve_standard_shocks(_irrbb_cube(spark, root))


def nii_standard_shocks(spark: SparkSession, root: str) -> DataFrame:
    return rates.nii_standard_shocks(_irrbb_cube(spark, root))


def custom_shock(spark: SparkSession, root: str, curves=rules.CURVES_WITH_RESET) -> DataFrame:
    """The effect of ``curves``: for each name its basis points on the five tenors."""
    return rates.custom_shock(_irrbb_cube(spark, root), curves)


def curve_shift_impact(spark: SparkSession, root: str, curves=rules.CURVES_WITH_RESET) -> DataFrame:
    """The effect per tenor of ``curves``, given as for :func:`custom_shock`."""
    return rates.curve_shift_impact(_irrbb_cube(spark, root), _cash_cube(spark, root, ("tenor",)), curves)


def irrbb_summary(spark: SparkSession, root: str) -> DataFrame:
    return rates.irrbb_summary(
        _irrbb_cube(spark, root),
        _cash_cube(spark, root, ("stored_bucket",)),
        _balance_cube(spark, root),
        _settings(spark, root),
    )


def eve_outlier_test(spark: SparkSession, root: str) -> DataFrame:
    positions = position_cube(read_table(spark, root, "irrbb"), _scenarios(spark, root))
    return rates.eve_outlier_test(positions, _balance_cube(spark, root), _settings(spark, root))


def key_rate_profile(spark: SparkSession, root: str) -> DataFrame:
    return rates.key_rate_profile(position_cube(read_table(spark, root, "irrbb"), _scenarios(spark, root)))


# --- stress and limits -------------------------------------------------------------


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    s = _settings(spark, root)
    return stress.scenario_metrics(
        _cash_cube(spark, root, stress.METRIC_CASH_KEYS),
        _rwa_cube(spark, root, ()),
        _balance_cube(spark, root),
        _irrbb_cube(spark, root),
        s,
    )


def stress_test(spark: SparkSession, root: str, **setting) -> DataFrame:
    """Base and stressed metrics; ``setting`` as in ``stress.stress_test``."""
    return stress.stress_test(_metrics(spark, root), **setting)


def stress_comparison(spark: SparkSession, root: str, **setting) -> DataFrame:
    """The stress test with one row per metric; ``setting`` as in ``stress.stress_test``."""
    return stress.stress_comparison(stress_test(spark, root, **setting))


def stress_sweep(spark: SparkSession, root: str) -> DataFrame:
    return stress.stress_sweep(_metrics(spark, root))


def kpi_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return stress.kpi_scorecard(_metrics(spark, root), _settings(spark, root))


def limit_monitor(spark: SparkSession, root: str) -> DataFrame:
    return stress.limit_monitor(
        _cash_cube(spark, root, liquidity.DAILY_KEYS),
        _rwa_cube(spark, root, ("date",)),
        _balance_cube(spark, root, ("date", "item")),
    )


def limit_breach_summary(spark: SparkSession, root: str) -> DataFrame:
    return stress.limit_breach_summary(limit_monitor(spark, root))


def breach_episodes(spark: SparkSession, root: str) -> DataFrame:
    return stress.breach_episodes(limit_monitor(spark, root))


def reverse_stress_test(spark: SparkSession, root: str) -> DataFrame:
    """The smallest stress that breaks each limit, per scenario."""
    return stress.reverse_stress_test(counterparty_runoff_stress(spark, root), nsfr(spark, root), capital_ratios(spark, root), _settings(spark, root))


# --- run-off and all scenarios together ---


def counterparty_runoff_stress(spark: SparkSession, root: str) -> DataFrame:
    """Coverage per scenario under the stored table of run-off rates."""
    rates = spark.read.parquet(f"{root}/runoff_rates.parquet")
    return liquidity.counterparty_runoff_stress(_cash_cube(spark, root, liquidity.RUNOFF_KEYS), rates, _settings(spark, root))


def scenario_shock_run(spark: SparkSession, root: str) -> DataFrame:
    """Every stored scenario's own shocks applied to the whole book."""
    return returns.scenario_shock_run(_facts(spark, root), _scenarios(spark, root), _settings(spark, root))


def pooled_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline figures over all rows, whatever their scenario."""
    return reports.pooled_risk_report(_facts(spark, root), _scenarios(spark, root), _settings(spark, root))


def pooled_daily_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Daily ratios over all rows, whatever their scenario."""
    return reports.pooled_daily_ratios(_facts(spark, root), _scenarios(spark, root))


def pooled_stress_test(spark: SparkSession, root: str, **setting) -> DataFrame:
    """The stress test over all rows, whatever their scenario; ``setting`` as in ``stress.stress_test``."""
    return reports.pooled_stress_test(_facts(spark, root), _scenarios(spark, root), _settings(spark, root), **setting)


# --- quality and storage -------------------------------------------------------------


def validate_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Count violations per rule; write each breaking row's table, key and rules to ``<out>/rejects``."""
    out, sources = store.output_dir(spark, "validate_constraints", root), store.read_sources(spark, root)
    marked = quality.marked_keys(sources).checkpoint()
    rejects = marked.filter(F.size("broken_rules") > 0).select("table_name", "row_key", F.sort_array("broken_rules").alias("broken_rules"))
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return quality.violation_counts(marked, sources)


def reject_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the breaking rows with all columns to one quarantine table per source; list them once per rule."""
    out, listing = store.output_dir(spark, "reject_rows", root), None
    for table, rows in quality.breaking_rows(store.read_sources(spark, root)).items():
        path = f"{out}/{table}"
        rows.write.mode("overwrite").parquet(path)
        key = F.col(store.row_key(table)).cast("string").alias("row_key")
        part = spark.read.schema(rows.schema).parquet(path).select(F.lit(table).alias("table_name"), key, F.explode("broken_rules").alias("rule"))
        listing = part if listing is None else listing.unionByName(part)
    return listing


def repair_labels(spark: SparkSession, root: str) -> DataFrame:
    """Restore miswritten labels, write the repaired fact tables, list the values that changed."""
    return reports.repair_labels(_facts(spark, root), store.output_dir(spark, "repair_labels", root))


def detach_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Repair orphan scenario ids, write the repaired tables, list every row."""
    out = store.output_dir(spark, "detach_scenarios", root)
    return reports.detach_scenarios_job(spark, store.read_sources(spark, root), out)


def load_table(spark: SparkSession, root: str) -> DataFrame:
    """Append the cash flows to an empty stored table and read it back."""
    target = store.new_output_dir(spark, "load_table")
    store.append_new(spark, read_table(spark, root, "cashflows"), target)
    return store.read_stored(spark, target, CASHFLOWS)


def merge_cashflows(spark: SparkSession, root: str) -> DataFrame:
    """Merge the cash flows, one calendar month of reporting dates per batch."""
    target = store.new_output_dir(spark, "merge_cashflows")
    reports.merge_by_month(spark, read_table(spark, root, "cashflows"), target)
    return store.read_stored(spark, target, CASHFLOWS)


def load_risk_store(spark: SparkSession, root: str) -> DataFrame:
    out = store.output_dir(spark, "load_risk_store", root)
    return store.load_risk_store(spark, store.read_sources(spark, root), out)


def store_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Load the store from the sources as they are and from corrected ones; list the rows that differ."""
    return revisions.store_version_diff(spark, store.read_sources(spark, root), store.output_dir(spark, "store_version_diff", root))


def resubmission_report(spark: SparkSession, root: str) -> DataFrame:
    """Each daily ratio as first submitted and from the corrected store."""
    return revisions.resubmission_report(spark, store.read_sources(spark, root), store.output_dir(spark, "resubmission_report", root))


def refreshed_daily_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Daily liquidity ratios after corrections, from stored sums and the changed rows alone."""
    return revisions.refreshed_daily_ratios(spark, store.read_sources(spark, root), store.output_dir(spark, "refreshed_daily_ratios", root))


def month_end_return(spark: SparkSession, root: str) -> DataFrame:
    """Write each month's return of liquidity, funding, capital and credit-risk lines; list them with the previous values."""
    return returns.month_end_return(spark, _facts(spark, root), _scenarios(spark, root), _settings(spark, root), store.output_dir(spark, "month_end_return", root))


def nightly_risk_run(spark: SparkSession, root: str) -> DataFrame:
    """Load the store and grade the headline indicators from it."""
    return reports.nightly_risk_run(spark, store.read_sources(spark, root), store.output_dir(spark, "nightly_risk_run", root))


# --- page jobs ------------------------------------------------------------------------


def liquidity_report(spark: SparkSession, root: str) -> DataFrame:
    out = store.output_dir(spark, "liquidity_report", root)
    return reports.liquidity_report(
        spark, read_table(spark, root, "cashflows"), _scenarios(spark, root), _settings(spark, root), out
    )


def capital_report(spark: SparkSession, root: str) -> DataFrame:
    out = store.output_dir(spark, "capital_report", root)
    return reports.capital_report(
        spark, read_table(spark, root, "rwa"), read_table(spark, root, "balance_sheet"), _scenarios(spark, root), out
    )


def irrbb_report(spark: SparkSession, root: str) -> DataFrame:
    out = store.output_dir(spark, "irrbb_report", root)
    return reports.irrbb_report(
        spark,
        read_table(spark, root, "irrbb"),
        read_table(spark, root, "cashflows"),
        read_table(spark, root, "balance_sheet"),
        _scenarios(spark, root),
        _settings(spark, root),
        out,
    )


def _facts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in FACT_TABLES}


def stress_report(spark: SparkSession, root: str, **setting) -> DataFrame:
    """The stress page for one ``setting``, as in ``stress.stress_test``."""
    out = store.output_dir(spark, "stress_report", root)
    return reports.stress_report(spark, _facts(spark, root), _scenarios(spark, root), _settings(spark, root), out, **setting)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    out = store.output_dir(spark, "dashboard_refresh", root)
    return reports.dashboard_refresh(spark, _facts(spark, root), _scenarios(spark, root), _settings(spark, root), out)


# --- streaming --------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = store.new_output_dir(spark, name)
    return f"{base}/result", f"{base}/checkpoint"


def stream_merge_cashflows(spark: SparkSession, root: str) -> DataFrame:
    """Stream the cash flows into a stored table by id; read the table back."""
    target, ckpt = _stream_dirs(spark, "stream_merge_cashflows")
    streaming.await_all(streaming.merge_stream(spark, streaming.table_stream(spark, root, "cashflows"), target, ckpt))
    return store.read_stored(spark, target, CASHFLOWS)


def stream_lcr_daily(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = _stream_dirs(spark, "stream_lcr_daily")
    q = streaming.lcr_daily_stream(spark, streaming.table_stream(spark, root, "cashflows"), _scenarios(spark, root), target, ckpt)
    streaming.await_all(q)
    return streaming.read_result(spark, target, LCR_DAILY_COLUMNS)


def stream_cashflow_gap(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = _stream_dirs(spark, "stream_cashflow_gap")
    q = streaming.cashflow_gap_stream(
        spark, streaming.table_stream(spark, root, "cashflows"), _scenarios(spark, root), target, ckpt, _settings(spark, root)
    )
    streaming.await_all(q)
    return streaming.read_result(spark, target, ("scenario_id", "date", "bucket", "gap"))


def stream_capital_daily(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = _stream_dirs(spark, "stream_capital_daily")
    q = streaming.capital_daily_stream(
        spark,
        streaming.table_stream(spark, root, "rwa"),
        streaming.table_stream(spark, root, "balance_sheet"),
        _scenarios(spark, root),
        target,
        ckpt,
    )
    streaming.await_all(q)
    return streaming.read_result(spark, target, CAPITAL_DAILY_COLUMNS)


def stream_validate_cashflows(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream_validate_cashflows")
    qs = streaming.validate_cashflows_stream(spark, streaming.table_stream(spark, root, "cashflows"), _scenarios(spark, root), out, ckpt)
    streaming.await_all(qs)
    return streaming.validation_counts(spark, out)


LCR_DAILY_COLUMNS = ("scenario_id", "date", "inflows", "outflows", "capped_inflows", "net_outflows", "hqla", "lcr", "net_cashflow")
CAPITAL_DAILY_COLUMNS = (
    "scenario_id", "date", "rwa", "cet1", "tier1", "total_capital", "total_assets", "total_liabilities",
    "cet1_ratio", "tier1_ratio", "total_capital_ratio",
)
