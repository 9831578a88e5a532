"""Reading the risk store: declared schemas, re-sent copies, orphan scenarios.

A store folder holds one Parquet dataset per table, ``<root>/<table>.parquet``
(a file or a folder of part files). Rows arrive as loaded: a re-sent row
repeats its id with every column equal, and a scenario id may name a scenario
that does not exist. The helpers here give every report the same view of
such rows: each id counts once, and an unknown scenario id counts as NULL.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prudentia.schemas import ROW_KEY, SCHEMAS, nullable_copy

#: Mark in the metadata of a key column without repeated values.
UNIQUE = "unique"

#: Largest estimated size of a side that is broadcast to the executors;
#: beyond it a lookup becomes an ordinary shuffled join.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


#: Words of 64 bits in which :func:`with_key_mark` notes keys, a power of 2. The table of words is broadcast.
KEY_WORDS = 1 << 20


#: Folder of rejected rows that a loaded store holds; its tables have each id once.
QUARANTINE = "quarantine"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table of a store folder with its declared schema.

    Tables that the loader wrote have each id once. Their key column says so,
    and ``distinct_rows`` then has nothing to do.
    """
    schema = SCHEMAS[table]
    rows = spark.read.schema(nullable_copy(schema)).parquet(table_path(root, table)).select(*schema.fieldNames())
    if not path_exists(spark, f"{root.rstrip('/')}/{QUARANTINE}"):
        return rows
    return rows.withMetadata(ROW_KEY[table], {UNIQUE: True})


def by_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt by ``key`` over all shuffle partitions.

    A grouping by the key then needs no other shuffle, and none of its tasks
    holds the keys of a whole file split, as combining before the shuffle would.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def with_key_mark(rows: DataFrame, key: str, keys: DataFrame, mark: str = "_marked") -> DataFrame:
    """``rows`` with a flag that is true for every row whose ``key`` is in ``keys``, and for few others.

    Each key sets three bits in one word of a table whose size does not depend on
    the number of keys, so it can always be broadcast and ``rows`` are never
    shuffled. A row is flagged if all bits of its key are set. Other keys may have
    set them: treat flagged rows exactly. With one bit a key, such rows would soon
    outnumber the others, as they grow with the rows times the keys. NULL is a key.
    """
    place = F.xxhash64(key)
    word = place.bitwiseAND(F.lit(KEY_WORDS - 1))
    one = F.lit(1).cast("long")
    places = [F.shiftrightunsigned(place, n).bitwiseAND(F.lit(63)).cast("int") for n in (58, 52, 46)]
    bits = functools.reduce(Column.bitwiseOR, [F.call_function("shiftleft", one, n) for n in places])
    words = keys.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_bits"))
    marked = rows.join(F.broadcast(words), word == F.col("_word"), "left")
    return marked.select(*rows.columns, F.coalesce(F.col("_bits").bitwiseAND(bits) == bits, F.lit(False)).alias(mark))


def without_copies(df: DataFrame, key: str = "id") -> DataFrame:
    """The distinct rows of ``df``, of which only those whose ``key`` repeats are shuffled.

    Of all other rows only the key is.
    """
    repeated = by_key(df.select(key), key).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    marked = with_key_mark(df, key, repeated)
    once, again = (marked.filter(c).drop("_marked") for c in (~F.col("_marked"), F.col("_marked")))
    return once.unionByName(again.distinct())


def distinct_rows(
    df: DataFrame, key: str = "id", columns: Sequence[str] | None = None, values: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key, with the key, ``columns`` and ``values``.

    Re-sent copies are alike in every column, so grouping by the key and any
    columns yields exactly one row per key, and ``max`` of any other column
    is the copies' common value. Without ``columns`` and ``values`` every column
    is kept, and only rows with a repeated key are shuffled. Otherwise
    ``columns`` become grouping columns; each of ``values`` is
    carried as ``max``. Both run as a hash aggregation with map-side
    combining, unlike ``dropDuplicates`` on the key alone, which plans a sort
    aggregate over ``first()`` buffers of every other column. A value the
    caller never uses is pruned with its column, so name fixed-width measures
    (decimals, numbers) as values and the columns always needed as columns.
    """
    if key in df.columns and df.schema[key].metadata.get(UNIQUE):
        return df if columns is None and not values else df.select(*dict.fromkeys([key, *(columns or ()), *values]))
    if columns is None and not values:
        return without_copies(df, key) if key in df.columns else df.distinct()
    grouping = [key, *(c for c in dict.fromkeys(columns or ()) if c != key)]
    if not values:
        return df.select(*grouping).distinct()
    return df.groupBy(*grouping).agg(*[F.max(v).alias(v) for v in dict.fromkeys(values)])


def read_distinct(spark: SparkSession, root: str, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a table and keep each id once (with ``columns`` only, if given)."""
    return distinct_rows(read_table(spark, root, table), ROW_KEY[table], columns)


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (file sizes for scans, bounded
    by the inputs for derived plans); no job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(dim: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast only when its estimated size is under the limit.

    The estimate comes from the optimized plan's statistics, so the check
    costs no job. A larger side is returned unchanged and joins by shuffle
    (adaptive execution may still broadcast it from runtime sizes).
    """
    return F.broadcast(dim) if estimated_bytes(dim) <= max_bytes else dim


def counted_broadcast(materialized: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark a checkpointed frame for broadcast when its counted size is under the limit.

    Plan statistics bound a join or aggregate only by its inputs, which for
    a small table derived from a large one (one row per scenario and day of
    all cash flows) is far too high. Counting a checkpointed frame is a
    cheap job over its written files; its rows times the schema's default
    row width (plus per-field overhead) is the size checked. A larger frame
    is returned unchanged and joins by shuffle, where adaptive execution
    splits skewed partitions.
    """
    width = int(materialized._jdf.schema().defaultSize()) + 8 * (len(materialized.columns) + 1)
    return F.broadcast(materialized) if materialized.count() * width <= max_bytes else materialized


def known_scenario_ids(scenarios: DataFrame) -> DataFrame:
    return scenarios.where(F.col("id").isNotNull()).select(F.col("id").alias("_known_scenario_id")).distinct()


def conform_scenarios(df: DataFrame, scenarios: DataFrame, *, broadcast: bool = True) -> DataFrame:
    """Replace scenario ids absent from ``scenarios`` by NULL.

    Apply it to aggregated rows where possible: grouping first on the stored
    id and conforming the small result keeps the row-level data out of the
    join, and a final grouping merges the orphan groups into the NULL one.
    """
    known = known_scenario_ids(scenarios)
    if broadcast:
        known = bounded_broadcast(known)
    cols = [c for c in df.columns]
    joined = df.join(known, df["scenario_id"] == known["_known_scenario_id"], "left")
    return joined.select(*[F.col("_known_scenario_id").alias(c) if c == "scenario_id" else F.col(c) for c in cols])


def date_scenario_filter(
    df: DataFrame,
    start_date: date | str | None = None,
    end_date: date | str | None = None,
    scenario_id: int | None = None,
) -> DataFrame:
    """Apply the optional inclusive date bounds and scenario equality.

    An omitted argument adds no predicate, so an omitted scenario keeps rows
    with a NULL scenario id. The predicates reach the Parquet scan.
    """
    if start_date is not None:
        df = df.where(F.col("date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        df = df.where(F.col("date") <= F.lit(end_date).cast("date"))
    if scenario_id is not None:
        df = df.where(F.col("scenario_id") == F.lit(int(scenario_id)))
    return df


def join_on_scenario(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two per-scenario results on scenario_id, NULL matching NULL.

    The right side's key is renamed first, so both sides may come from the
    same cube without ambiguous references.
    """
    r = right.withColumnRenamed("scenario_id", "_right_scenario_id")
    joined = left.join(r, left["scenario_id"].eqNullSafe(r["_right_scenario_id"]), how)
    return joined.drop("_right_scenario_id")
