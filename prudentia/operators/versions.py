"""What differs between two versions of a stored table.

Partitions are compared first, by the number of their rows and a sum of row
hashes. In those that differ, keys and row hashes are compared next. Only rows
found to differ are shuffled in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prudentia.sources.tables import by_key, with_key_mark


def _row_hash(columns: list[str]) -> Column:
    # Hashing skips NULLs, so where they are is hashed, too.
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def changed_partitions(old: DataFrame, new: DataFrame, by: str) -> list:
    """The values of the partition column ``by`` whose rows differ. There is one for each folder of the tables."""
    sums = None
    for rows, sign in ((old, -1), (new, 1)):
        part = rows.groupBy(by).agg((F.count(F.lit(1)) * sign).alias("rows"), (F.sum(_row_hash(rows.columns).cast("decimal(38,0)")) * sign).alias("hashes"))
        sums = part if sums is None else sums.unionByName(part)
    found = sums.groupBy(by).agg(F.sum("rows").alias("rows"), F.sum("hashes").alias("hashes")).filter("rows <> 0 or hashes <> 0")
    return [r[0] for r in found.select(by).collect()]


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between the versions, and NULL, which matches no key."""
    # Turning all bits of one side's hashes over makes equal rows of both sides give -1, and those of one side 0.
    hashes = old.select(key, F.bitwise_not(_row_hash(old.columns)).alias("hash")).unionByName(new.select(key, _row_hash(old.columns).alias("hash")))
    pairs = by_key(hashes, key).groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.bit_xor("hash").alias("hashes"))
    return pairs.filter((F.col("rows") != 2) | (F.col("hashes") != -1) | F.col(key).isNull()).select(key)


def changed_rows(old: DataFrame, new: DataFrame, key: str = "id", by: str = "scenario_id") -> DataFrame:
    """Rows that only one version has or that differ in a column, matched by ``key``, which is unique in both.

    ``was`` and ``now`` are the whole rows, ``change`` is added, removed or changed,
    and ``changed_columns`` names the columns of changed rows that differ. NULL
    equals NULL and nothing else.
    """
    values = changed_partitions(old, new, by)
    touched = F.col(by).isin([v for v in values if v is not None]) | (F.col(by).isNull() if None in values else F.lit(False))
    before, after = (rows.filter(F.coalesce(touched, F.lit(False))) for rows in (old, new))
    keys = changed_keys(before, after, key)
    was, now = (with_key_mark(rows, key, keys).filter("_marked").select(key, F.struct(*rows.columns).alias(name)) for rows, name in ((before, "was"), (after, "now")))
    both = was.join(now, key, "full").filter(~F.col("was").eqNullSafe(F.col("now")))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in old.columns]))
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return both.select(key, "was", "now", change.alias("change"), F.when(change == "changed", F.array_join(differing, ",")).alias("changed_columns"))
