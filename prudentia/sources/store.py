"""Writing the risk store: append, merge by key, load with quarantine.

All outputs go to folders the caller names. Jobs that must read what they
are about to replace cut their lineage first with a reliable ``checkpoint()``
into the session's checkpoint folder (``spark.checkpoint.dir``), which must
be shared storage that every executor can reach.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prudentia.operators import quality
from prudentia.schemas import FACT_TABLES, ROW_KEY, SCHEMAS, nullable_copy
from prudentia.sources.tables import QUARANTINE, distinct_rows, path_exists, read_table, table_path

#: Files that a task keeps open at once while it writes partitions; rows of further partitions are sorted.
OPEN_FILES = 32


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    It is read from the running session; setting it is the deployment's job
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/prudentia/{name}-{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, name: str, root: str) -> str:
    """The folder of a job's output for one store; every run replaces what the last one wrote."""
    return f"{shared_dir(spark).rstrip('/')}/prudentia/{name}-{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table back in its declared column order and types."""
    return spark.read.schema(nullable_copy(schema)).parquet(path).select(*schema.fieldNames())


def append_new(spark: SparkSession, batch: DataFrame, target: str, *, key: str = "id", partition_by: str = "scenario_id") -> None:
    """Append the rows of ``batch`` whose key is not yet in ``target``.

    Re-sent copies inside the batch are written once, and appending the same
    batch twice adds nothing. Ids already stored are found with an anti-join
    against the target's key column only.
    """
    rows = distinct_rows(batch, key)
    if path_exists(spark, target):
        stored = spark.read.parquet(target).select(key)
        rows = rows.join(stored, [key], "left_anti")
    rows.write.mode("append").partitionBy(partition_by).parquet(target)


def merge_by_key(
    spark: SparkSession,
    updates: DataFrame,
    target: str,
    *,
    keys: Sequence[str] = ("id",),
    partition_by: str = "date",
    distinct: bool = True,
) -> None:
    """Upsert ``updates`` into ``target`` by ``keys``, rewriting only touched partitions.

    A new key is inserted and a known key replaces its stored row. The
    partitions rewritten are those the updates land in plus those holding
    the keys' previous rows (found by a semi-join on the key columns, unless
    the keys name the partition; then no other partition is read). The
    merged rows are checkpointed before the write, since the write replaces
    files the merge reads. Merging the same rows again changes nothing.
    ``partition_by`` holds dates or whole numbers.

    With ``distinct=False`` several update rows may share a key; together
    they replace every stored row of that key (e.g. all buckets of a day).
    Keys match NULL to NULL.
    """
    keys = list(keys)
    # Dealt by key first, so that no task sorts the rows of a whole file split to find copies.
    updates = (updates.repartition(*keys).dropDuplicates(keys) if distinct else updates).checkpoint()  # read several times below
    if not path_exists(spark, target):
        updates.write.mode("overwrite").partitionBy(partition_by).parquet(target)
        return
    stored = spark.read.schema(updates.schema).parquet(target).select(*updates.columns)
    incoming = updates.select(*[F.col(k).alias(f"_in_{k}") for k in keys])
    places = updates.select(partition_by)
    if partition_by not in keys:
        previous = stored.select(*keys, partition_by).join(incoming, null_safe_keys(stored, incoming, keys), "left_semi")
        places = places.unionByName(previous.select(partition_by))
    touched = partition_values(places, partition_by)
    affected = stored.where(in_partitions(partition_by, touched))
    kept = affected.join(incoming, null_safe_keys(affected, incoming, keys), "left_anti")
    merged = kept.unionByName(updates).checkpoint()
    remaining = set(partition_values(merged, partition_by))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(target)
    # Dynamic overwrite leaves alone what receives no rows, so partitions that
    # all keys have left are overwritten with none.
    for value in set(touched) - remaining:
        folder = f"{partition_by}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        merged.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{target}/{folder}")


def partition_values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column: one per folder, so the list is small."""
    return [r[0] for r in df.select(column).distinct().collect()]


def in_partitions(column: str, values: Sequence) -> Column:
    """Whether a row lies in one of the partitions; as literals the values prune the scan to their folders."""
    return F.col(column).isin([v for v in values if v is not None]) | (F.col(column).isNull() if None in values else F.lit(False))


def null_safe_keys(left: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on ``keys``, which ``incoming`` names with a leading ``_in_``; NULL equals NULL."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(incoming[f"_in_{k}"])
        cond = term if cond is None else cond & term
    return cond


def merge_batches(spark: SparkSession, batches: Iterable[DataFrame], target: str, **kw) -> None:
    """Merge a sequence of batches in order; late rows land under their own date."""
    for batch in batches:
        merge_by_key(spark, batch, target, **kw)


def load_risk_store(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Load raw sources into a typed store with a quarantine.

    For each table: re-sent copies are dropped (one copy stays); every kept row
    is checked against the row rules of the store (NOT NULL, domains, lengths,
    scenario foreign key). Passing rows go to ``<out>/<table>.parquet``, where
    reports read them (fact tables partitioned by scenario_id), breaking rows with
    their broken rules to ``<out>/quarantine/<table>.parquet``. Rows without copies
    go from source to store without a shuffle. Outputs are overwritten, so a rerun
    replaces rather than duplicates; ``out_dir`` must not hold the sources.
    Returns per-table counts.
    """
    counts = None
    for table, raw in sources.items():
        broken = quality.breaking_rows({table: raw}, sources["scenarios"])[table]
        ok = quality.passing_rows(distinct_rows(raw) if table in FACT_TABLES else raw.distinct(), table, sources["scenarios"])
        stored, rejected = table_path(out_dir, table), table_path(f"{out_dir}/{QUARANTINE}", table)
        if table in FACT_TABLES:
            write_by_scenario(spark, ok, stored)
        else:
            ok.write.mode("overwrite").parquet(stored)
        broken.write.mode("overwrite").parquet(rejected)
        parts = {"read": raw, "loaded": spark.read.schema(nullable_copy(ok.schema)).parquet(stored), "rejected": spark.read.schema(broken.schema).parquet(rejected)}
        each = functools.reduce(DataFrame.unionByName, [rows.agg(F.lit(name).alias("part"), F.count(F.lit(1)).alias("n")) for name, rows in parts.items()])
        read, loaded, bad = (F.sum(F.when(F.col("part") == name, F.col("n"))) for name in parts)
        c = each.agg(
            F.lit(table).alias("table_name"),
            read.alias("rows_read"),
            (read - loaded - bad).alias("copies_dropped"),
            bad.alias("rows_rejected"),
            loaded.alias("rows_loaded"),
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts.checkpoint()  # a later load replaces the files counted here


def write_by_scenario(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Write ``rows`` partitioned by scenario_id, with a file open for each scenario instead of sorting every task's rows."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, OPEN_FILES)
    try:
        rows.write.mode("overwrite").partitionBy("scenario_id").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def read_sources(spark: SparkSession, root: str, tables: Sequence[str] = tuple(SCHEMAS)) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in tables}


def row_key(table: str) -> str:
    return ROW_KEY[table]
