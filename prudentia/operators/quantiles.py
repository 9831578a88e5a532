"""Quantiles of cash-flow amounts from mergeable summaries.

A summary (a KLL sketch) is made per direction and date. Summaries can be united,
so any longer period is answered from them without reading a cash flow again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prudentia.functions import columns as C
from prudentia.sources.tables import distinct_rows

#: Size of a summary. The share of amounts below a quantile is off by about 0.13 % at most.
SUMMARY_SIZE = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(cashflows: DataFrame) -> DataFrame:
    """One summary of the amounts and their exact number ``n`` per direction and date; each id once."""
    flows = distinct_rows(cashflows, "id", ["date", "direction"], ["amount"]).filter(C.is_inflow() | C.is_outflow())
    return flows.groupBy("direction", "date").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(C.dbl(F.col("amount")), F.lit(SUMMARY_SIZE)).alias("summary"))


def amount_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles per direction for every day, every month and all days, from daily summaries alone."""
    periods = {"day": F.col("date"), "month": F.trunc("date", "month"), "all": F.lit(None).cast("date")}
    each = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in periods.items()])
    united = summaries.select("direction", "date", "n", "summary", F.inline(each)).groupBy("direction", "period", "start").agg(
        F.min("date").alias("first"), F.sum("n").alias("n"), F.kll_merge_agg_double("summary", F.lit(SUMMARY_SIZE)).alias("summary")
    )
    values = [F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return united.select("direction", "period", F.coalesce("start", "first").alias("period_start"), "n", *values)
