"""Exact search for the vectors of highest inner product, block by block.

The vectors of a segment lie in blocks, each with its largest and smallest
value in every dimension. For a query these bound the score that any vector of
a block can reach. Blocks are scored in order of their bounds, until the next
bound lies below the k-th score found. A segment and a batch of queries are of
bounded size and meet in one task; the best of all segments are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prudentia.llm.tables import read, saved

SEGMENT_ROWS, QUERY_ROWS, BLOCK_ROWS = 16_384, 1024, 128
SCALE = 1024


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The vectors as whole numbers; shorter ones are filled up with zeros."""
    rows = vectors.combine_chunks()
    lengths = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), max(1, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * SCALE)


def _best(key: tuple, queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k best vectors of one segment for each query."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(queries) and len(vectors):
        q, v = _matrix(queries["vector"]), _matrix(vectors["vector"])
        width = max(q.shape[1], v.shape[1])
        q, v = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (q, v))
        # Sums of products up to 2^53 are exact as floating-point numbers.
        if np.abs(q).max() * np.abs(v).max() * width >= 2**53:
            q, v = q.astype(np.int64), v.astype(np.int64)
        ids = vectors["id"].to_numpy()
        order = np.lexsort((ids, np.abs(v).argmax(1)))  # like vectors side by side make tight bounds
        v, ids = v[order], ids[order]
        starts = np.arange(0, len(v), BLOCK_ROWS)
        high, low = np.maximum.reduceat(v, starts), np.minimum.reduceat(v, starts)
        bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
        for own, query, bound in zip(queries["id"].to_numpy(), q, bounds, strict=True):
            scores, names = np.empty(0, v.dtype), np.empty(0, np.int64)
            for block in np.argsort(-bound, kind="stable"):
                if len(scores) == k and bound[block] < scores[-1]:
                    break
                part = slice(starts[block], starts[block] + BLOCK_ROWS)
                new, name = v[part] @ query, ids[part]
                keep = name != own
                if len(scores) == k:
                    keep &= new >= scores[-1]
                if keep.any():
                    scores, names = np.concatenate([scores, new[keep]]), np.concatenate([names, name[keep]])
                    best = np.lexsort((names, -scores))[:k]
                    scores, names = scores[best], names[best]
            found.append((np.full(len(names), own), names, scores.astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query row the k other rows of highest inner product, best first, ties by smaller id.

    Every component x counts as floor(1024 x). Rows without an id or a vector, or with a
    null or non-finite component, take no part. Rows repeating an id count once.
    Fewer than k candidates are all returned.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.filter(F.col(id_column).isNotNull() & F.col(vector).isNotNull() & finite)
    rows = saved(usable.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks")).dropDuplicates(["id"]))
    queries = rows.filter("asks")
    segments, batches = (max(1, math.ceil(df.count() / size)) for df, size in ((rows, SEGMENT_ROWS), (queries, QUERY_ROWS)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("id", "vector", part(batches).alias("batch"), every(segments).alias("segment"))
    given = rows.select("id", "vector", part(segments).alias("segment"), every(batches).alias("batch"))
    pairs = asked.groupBy("segment", "batch").cogroup(given.groupBy("segment", "batch"))
    found = pairs.applyInArrow(lambda key, q, v: _best(key, q, v, k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    return nearest(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
