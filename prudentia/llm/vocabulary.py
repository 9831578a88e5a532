"""Global word numbers for corpora that are handled in shards.

A shard is a run of documents that one task turns into arrays. It numbers its
own words first. The shards' vocabularies, not their texts, then meet in a
dictionary of the whole corpus, and every shard gets back one number per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prudentia.llm.tables import saved

#: UTF-8 bytes of text in a shard; a longer text is a shard of its own.
SHARD_BYTES = 8 * 1024 * 1024
#: Groups of words that are put in order, by hash.
BUCKETS = 1 << 20


def shard_ids() -> Iterator[int]:
    """Ids for the shards of the running task, unlike those of any other."""
    first = TaskContext.get().partitionId() << 32
    while True:
        yield first
        first += 1


def slices(rows: pa.RecordBatch, text: str = "text", size: int = SHARD_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose texts have about ``size`` bytes together."""
    ends = np.cumsum(pc.binary_length(rows[text]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield rows.slice(start, stop - start)
        start = stop


def numbered(words: DataFrame) -> DataFrame:
    """Save ``words`` with a ``code`` for each row, from 1 without gaps."""
    placed = saved(words.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))  # one row per task
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    code = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), part == F.col("_part")).select(*words.columns, code.alias("code"))


def in_order(word: str) -> Column:
    """A number for each different ``word``, without a table of words: its bucket and its place there."""
    bucket = F.pmod(F.xxhash64(word), F.lit(BUCKETS))
    return F.dense_rank().over(Window.partitionBy(bucket).orderBy(word)).cast("bigint") * BUCKETS + bucket


def with_codes(shards: DataFrame, words: DataFrame) -> DataFrame:
    """Add to every shard ``codes``, the global numbers of its vocabulary in order.

    ``words`` has ``shard``, ``local`` (the word's place in the shard's
    vocabulary) and ``code``.
    """
    codes = words.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("local", "code")))["code"].alias("codes"))
    return shards.join(codes, "shard", "left")


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes; the bytes of equal weight lie together, so that small numbers take little room."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()
