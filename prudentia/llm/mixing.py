"""Interleaving sources by target weights with a Pfair schedule.

The documents of a source are cut into blocks of equal size, and time into
slots of one block. An ideal mix would serve all sources at once, each at the
rate of its weight, and share the rate of those that have run out among the
others. A block may not run before the ideal mix begins it and is due when the
ideal mix ends it. Serving the block with the earliest deadline among those
released keeps each source less than one block away from its share at any time.

Only the schedule of blocks is worked out in one place, from the sources' sizes
and exact weights. All steps on rows are DataFrame functions, and no source is
read by one task alone.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prudentia.llm.tables import read, saved, with_running_sums

#: UTF-8 bytes of a block.
BLOCK_BYTES = 64 * 1024


def schedule(weights: list[float], blocks: list[int]) -> list[list[int]]:
    """For each source the slots in which its ``blocks`` run, by relative ``weights``.

    Sources without a positive weight share the slots after all others, equally.
    """
    slots: list[list[int]] = [[] for _ in blocks]
    first = [i for i, w in enumerate(weights) if w > 0 and blocks[i]]
    last = [i for i, w in enumerate(weights) if not w > 0 and blocks[i]]
    start = 0
    for group, rate in ((first, weights), (last, [1.0] * len(weights))):
        # The ideal mix has served j blocks of source i when its clock shows j / rate[i].
        ends = sorted((blocks[i] / rate[i], i) for i in group)
        speed, clock, served, gone = sum(rate[i] for i in group), 0.0, 0.0, 0
        waiting = [(0.0, i) for i in group]
        heapify(waiting)
        due: list[tuple[float, int]] = []
        stop = start + sum(blocks[i] for i in group)
        for at in range(start, stop):
            while gone < len(ends) and served + (ends[gone][0] - clock) * speed <= at - start:
                served += (ends[gone][0] - clock) * speed
                clock = ends[gone][0]
                gone += 1
                speed = sum(rate[i] for _, i in ends[gone:])
            now = clock + (at - start - served) / speed if speed else float("inf")
            while waiting and (waiting[0][0] <= now * (1 + 1e-12) or not due):
                _, i = heappop(waiting)
                heappush(due, ((len(slots[i]) + 1) / rate[i], i))
            _, i = heappop(due)
            slots[i].append(at)
            if len(slots[i]) < blocks[i]:
                heappush(waiting, (len(slots[i]) / rate[i], i))
        start = stop
    return slots


def mixed(docs: DataFrame, weights: DataFrame, size: str, source: str = "source", key: str = "doc_id", block_size: int = BLOCK_BYTES) -> DataFrame:
    """Add to every row its ``slot`` in the mix and its ``place`` within the slot.

    Read in order of slot and place, each source is less than one block away
    from its share until it runs out; then the others go on in proportion.
    Every row stays. A null source is a source, with or without a weight;
    sources without a positive weight come after all others.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("size"))
    known = weights.groupBy(F.col("source").alias("_known")).agg(F.max("weight").alias("weight"))
    sources = sizes.join(known, F.col("source").eqNullSafe(F.col("_known")), "left").select("source", "size", "weight")
    sources = sources.orderBy("source").collect()  # one row per source
    # The last block may be empty: it takes rows without bytes at the end.
    slots = schedule([r["weight"] or 0.0 for r in sources], [(r["size"] or 0) // block_size + 1 for r in sources])
    plan = docs.sparkSession.createDataFrame([(r["source"], s) for r, s in zip(sources, slots, strict=True)], f"_source {docs.schema[source].dataType.simpleString()}, _slots array<bigint>")
    rows = with_running_sums(docs, source, key, {"_before": size})
    # A number for each block is all that the plan holds.
    rows = rows.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("_source")))
    slot = F.get("_slots", F.floor(F.col("_before") / block_size).cast("int"))
    return rows.select(*docs.columns, slot.alias("slot"), (F.col("_before") % block_size).alias("place"))


def tempered_weights(docs: DataFrame, size: str, source: str = "source", power: float = 0.5) -> DataFrame:
    """Weights that grow with a power of each source's size: 1 keeps the proportions, 0 makes all equal."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.sum(size).cast("double"), F.lit(power)).alias("weight"))


def n_bytes(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's slot in a mix in which sources count by the square root of their size."""
    docs = saved(read(spark, root, "documents").select("doc_id", "source", n_bytes().alias("n_bytes")))
    return mixed(docs, tempered_weights(docs, "n_bytes"), "n_bytes")
