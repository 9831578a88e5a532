"""Reading corpus tables and cutting lineage, shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prudentia.sources.store import new_output_dir, shared_dir

#: Rows of one group that a task sums up in order.
STRETCH_ROWS = 50_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that it survives lost executors and is computed once."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` written as Parquet below the shared folder and read again, and its path; for tables that are read in part or more than once."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def with_running_sums(df: DataFrame, group: str, key: str, sizes: dict[str, str]) -> DataFrame:
    """Lay the rows of each group in a line and add how much comes before each.

    ``sizes`` names for each new column the column that it sums up. The order
    is by a hash of ``key``, so it is random but the same every time; rows with
    equal keys follow each other in any order. A group may hold any share of
    all rows: lines are cut by hash into stretches of at most about
    ``STRETCH_ROWS`` rows, which are summed first. A null group is a group too.
    """
    bits = max(0, math.ceil(math.log2(max(1, df.count() / STRETCH_ROWS))))
    place = F.xxhash64(key)
    rows = df.withColumns({"_place": place, "_stretch": F.shiftright(place, 63 - bits) if bits else F.lit(0).cast("bigint")})
    totals = rows.groupBy(group, "_stretch").agg(*(F.sum(size).alias(f"_{name}") for name, size in sizes.items()))
    before = Window.partitionBy(group).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col(group).alias("_group"), F.col("_stretch").alias("_at"), *(F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in sizes))
    joined = rows.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_stretch") == F.col("_at")))
    within = Window.partitionBy("_group", "_at").orderBy("_place", key).rowsBetween(Window.unboundedPreceding, -1)
    sums = {name: F.col(f"_{name}") + F.coalesce(F.sum(size).over(within), F.lit(0)) for name, size in sizes.items()}
    return joined.select(*df.columns, *(total.alias(name) for name, total in sums.items()))


def removed(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job wrote itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
