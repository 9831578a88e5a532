"""Corrected sources, loaded again and compared with what was stored before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prudentia import rules
from prudentia.functions import columns as C
from prudentia.operators import capital, liquidity, quality
from prudentia.operators.cubes import balance_cube, cashflow_cube, rwa_cube
from prudentia.operators.versions import changed_rows
from prudentia.schemas import FACT_TABLES
from prudentia.sources import store

#: Metrics of the resubmission report, with the fact tables that they rest on.
METRICS = {"LCR": ("cashflows",), "NSFR": ("cashflows",), "CET1": ("rwa", "balance_sheet"), "Tier1": ("rwa", "balance_sheet"), "Total Capital": ("rwa", "balance_sheet")}


def corrected(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The sources with miswritten labels restored and unknown scenario ids set to NULL; copies stay alike."""
    labelled = {t: quality.with_labels(sources[t], rules.LABELS[t]) for t in FACT_TABLES}
    repaired = quality.detach_scenarios(labelled, sources["scenarios"])
    return sources | {t: rows.drop("changed") for t, rows in repaired.items()}


def load_versions(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Load the sources into ``<out>/old`` and the corrected ones into ``<out>/new``; a rerun replaces both."""
    store.load_risk_store(spark, sources, f"{out_dir}/old")
    store.load_risk_store(spark, corrected(sources), f"{out_dir}/new")
    return store.read_sources(spark, f"{out_dir}/old"), store.read_sources(spark, f"{out_dir}/new")


def differences(spark: SparkSession, old: dict[str, DataFrame], new: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """The fact rows that differ between two stores, written to ``<out>/differences`` and read back."""
    listing = None
    for table in FACT_TABLES:
        row = F.coalesce("now", "was")
        part = changed_rows(old[table], new[table]).select(F.lit(table).alias("table_name"), "id", row["scenario_id"].alias("scenario_id"), row["date"].alias("date"), "change", "changed_columns")
        listing = part if listing is None else listing.unionByName(part)
    path = f"{out_dir}/differences"
    listing.write.mode("overwrite").parquet(path)
    return spark.read.schema(listing.schema).parquet(path)


def store_version_diff(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Load both versions of the store and list the rows that differ, with the columns that changed."""
    return differences(spark, *load_versions(spark, sources, out_dir), out_dir)


def _daily_metrics(tables: dict[str, DataFrame], value: str) -> DataFrame:
    """The daily ratios of one store in long form."""
    scenarios = tables["scenarios"]
    flows = liquidity.daily_flows(cashflow_cube(tables["cashflows"], scenarios, liquidity.DAILY_KEYS))
    trend = liquidity.lcr_daily_from_flows(flows).select("scenario_id", "date", F.col("lcr").alias("LCR"))
    funding = liquidity.nsfr_daily_from_flows(flows).select("scenario_id", "date", F.col("nsfr").alias("NSFR"))
    ratios = capital.capital_daily(rwa_cube(tables["rwa"], scenarios, ("date",)), balance_cube(tables["balance_sheet"], scenarios, ("date", "item")))
    ratios = ratios.select("scenario_id", "date", F.col("cet1_ratio").alias("CET1"), F.col("tier1_ratio").alias("Tier1"), F.col("total_capital_ratio").alias("Total Capital"))
    parts = [df.unpivot(["scenario_id", "date"], df.columns[2:], "metric", value) for df in (trend, funding, ratios)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def signed_daily_sums(flows: DataFrame, sign: Column) -> DataFrame:
    """Inflows, outflows and weighted funding per scenario and date, each row times ``sign``, with the number of flows."""
    amount = F.col("amount") * sign
    return flows.filter(C.is_inflow() | C.is_outflow()).groupBy("scenario_id", "date").agg(
        F.sum(sign).alias("flows"),
        C.zero_if_null(C.sum_if(C.is_inflow(), amount)).alias("inflows"),
        C.zero_if_null(C.sum_if(C.is_outflow(), amount)).alias("outflows"),
        C.zero_if_null(C.sum_if(C.is_inflow(), amount * F.col("asf_factor"))).alias("asf"),
        C.zero_if_null(C.sum_if(C.is_outflow(), amount * F.col("rsf_factor"))).alias("rsf"),
    )


def with_changes(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """Daily ``sums`` after ``changes`` (rows ``was`` and ``now``): old values go out, new ones come in.

    Sums are exact decimals, so the result equals sums over all rows as they are
    now. A date on which no flow is left goes.
    """
    sides = F.array(F.struct(F.col("was").alias("row"), F.lit(-1).alias("sign")), F.struct(F.col("now").alias("row"), F.lit(1).alias("sign")))
    rows = changes.select(F.inline(sides)).filter(F.col("row").isNotNull()).select("row.*", "sign")
    every = sums.unionByName(signed_daily_sums(rows, F.col("sign")))
    return every.groupBy("scenario_id", "date").agg(*[F.sum(c).alias(c) for c in every.columns[2:]]).filter("flows > 0")


def refreshed_daily_ratios(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Daily coverage and funding ratios of the corrected store, from sums kept of the old one and the changed rows.

    The sums are written to ``<out>/daily_sums`` with the first store and brought
    up to date from the rows that differ, without summing the whole table again.
    """
    old, new = load_versions(spark, sources, out_dir)
    kept, path = signed_daily_sums(old["cashflows"], F.lit(1)), f"{out_dir}/daily_sums"
    kept.write.mode("overwrite").parquet(path)
    flows = with_changes(spark.read.schema(kept.schema).parquet(path), changed_rows(old["cashflows"], new["cashflows"]))
    return liquidity.liquidity_trend_from_flows(flows)


def resubmission_report(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Each daily ratio from the store as first loaded and as corrected, with the number of corrected rows behind it.

    Every ratio comes from one store's tables alone. A store without a row for a
    date gives NULL.
    """
    old, new = load_versions(spark, sources, out_dir)
    tables = F.create_map(*[F.lit(x) for t in FACT_TABLES for x in (t, ",".join(m for m, used in METRICS.items() if t in used))])
    changes = differences(spark, old, new, out_dir).select("scenario_id", "date", F.explode(F.split(tables[F.col("table_name")], ",")).alias("metric"))
    counts = changes.groupBy("scenario_id", "date", "metric").agg(F.count(F.lit(1)).alias("corrected_rows"))
    ratios = _daily_metrics(old, "submitted").unionByName(_daily_metrics(new, "resubmitted"), allowMissingColumns=True).withColumn("known", F.lit(True))
    rows = ratios.unionByName(counts, allowMissingColumns=True)
    merged = rows.groupBy("scenario_id", "date", "metric").agg(
        F.max("submitted").alias("submitted"), F.max("resubmitted").alias("resubmitted"), F.coalesce(F.sum("corrected_rows"), F.lit(0)).alias("corrected_rows"), F.max("known").alias("known")
    )
    path = f"{out_dir}/report"
    merged.filter("known").drop("known").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
