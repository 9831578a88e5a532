"""Resharding a table into new capacities with the fewest bytes moved.

Old shards send their bytes along a network to new ones: what stays costs
nothing, what moves costs its size. A flow of least cost says how much every
old shard hands to every new one. The rows of an old shard lie in a line that
is cut by these amounts, and only shards that gain or lose rows are written anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prudentia.llm.tables import read, saved, with_running_sums
from prudentia.sources.store import new_output_dir

N_SHARDS = 8
#: Columns that the plan adds to a table's own.
PLANNED = ("key", "size", "old", "shard", "slot")
#: Smaller rows are dealt last, to even out what larger ones leave.
SMALL_BYTES = 2048


def cheapest_transfers(supplies: list[int], capacities: list[int], cost: list[list[int]]) -> list[list[int]]:
    """How much each supply sends to each capacity at the least total cost.

    Successive shortest paths over the residual network. The capacities must
    hold all supplies.
    """
    n, m = len(supplies), len(capacities)
    flow, left, room = [[0] * m for _ in range(n)], list(supplies), list(capacities)
    while any(left):
        # Nodes 0..n-1 are supplies, n..n+m-1 capacities.
        distance = [0 if i < n and left[i] else None for i in range(n + m)]
        came: list[int | None] = [None] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if distance[i] is not None and (distance[n + j] is None or distance[i] + cost[i][j] < distance[n + j]):
                        distance[n + j], came[n + j], changed = distance[i] + cost[i][j], i, True
                    if flow[i][j] and distance[n + j] is not None and (distance[i] is None or distance[n + j] - cost[i][j] < distance[i]):
                        distance[i], came[i], changed = distance[n + j] - cost[i][j], n + j, True
        end = min((j for j in range(m) if room[j] and distance[n + j] is not None), key=lambda j: distance[n + j])
        path = [n + end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:], strict=False))
        amount = min([left[path[0]], room[end], *(flow[b][a - n] for a, b in steps if a >= n)])
        for a, b in steps:
            if a < n:
                flow[a][b - n] += amount
            else:
                flow[b][a - n] -= amount
        left[path[0]] -= amount
        room[end] -= amount
    return flow


def transfers(supplies: list[int], capacities: list[int]) -> list[list[tuple[int, int]]]:
    """For every old shard the new ones that get its bytes, with how many; the fewest bytes move.

    Old shards whose number no new one has cost the same to move, so they are one
    supply to the flow and then served one after the other.
    """
    m = len(capacities)
    kept = [*supplies, *[0] * m][:m]
    others = supplies[m:]
    flow = cheapest_transfers([*kept, sum(others)], capacities, [[int(i != j) for j in range(m)] for i in range(m + 1)])
    out = [[(j, amount) for j, amount in enumerate(sent) if amount] for sent in flow[: len(supplies)][:m]]
    left = [[j, amount] for j, amount in enumerate(flow[m]) if amount]
    for supply in others:
        sent = []
        while supply:
            amount = min(supply, left[0][1])
            sent.append((left[0][0], amount))
            supply, left[0][1] = supply - amount, left[0][1] - amount
            if not left[0][1]:
                left.pop(0)
        out.append(sent)
    return out


def _dealt(rows: DataFrame, totals: dict[int, int], shares: dict[int, dict[int, int]]) -> DataFrame:
    """Add ``shard`` to ``rows`` (old, size, ...): the line of each old shard is cut in proportion to its ``shares``."""
    ends = []
    for old, total in totals.items():
        share = {j: n for j, n in shares[old].items() if n > 0} or dict.fromkeys(shares[old], 1)
        whole, done, at = sum(share.values()), 0, 0
        for j, n in share.items():
            done += n
            ends.append((old, at, total * done // whole, j))
            at = total * done // whole
    pieces = F.broadcast(rows.sparkSession.createDataFrame(ends, "_old int, _from bigint, _to bigint, shard int"))  # old plus new shards at most
    middle = F.col("_before") + F.floor(F.col("size") / 2)
    lines = with_running_sums(rows, "old", "key", {"_before": "size"})
    return saved(lines.join(pieces, (F.col("old") == F.col("_old")) & (middle >= F.col("_from")) & (middle < F.col("_to"))).select(*rows.columns, "shard"))


def resharded(rows: DataFrame, n_old: int, n_new: int = N_SHARDS) -> DataFrame:
    """Add to ``rows`` their new ``shard`` and ``slot``, a gapless position in it from 0.

    ``rows`` has ``key``, a positive ``size`` and ``old``, the shard from 0 to
    n_old - 1 in which a row lies. New shards get nearly equal sizes, and one flow
    over all bytes says how much each old shard hands on. Large rows are dealt
    first; the small ones of the same old shard make up for what they are off.
    """
    is_large = F.col("size") > SMALL_BYTES
    sizes: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for r in rows.groupBy("old", is_large.alias("large")).agg(F.sum("size").alias("size")).collect():  # two rows per old shard
        sizes[r["large"]][r["old"]] = r["size"]
    supplies = [sizes[True].get(i, 0) + sizes[False].get(i, 0) for i in range(n_old)]
    total = sum(supplies)
    plan = {i: dict(sent) for i, sent in enumerate(transfers(supplies, [total // n_new + (i < total % n_new) for i in range(n_new)]))}
    large = _dealt(rows.filter(is_large), sizes[True], plan)
    left = {i: dict(sent) for i, sent in plan.items()}
    for r in large.groupBy("old", "shard").agg(F.sum("size").alias("size")).collect():  # old plus new shards at most
        left[r["old"]][r["shard"]] -= r["size"]
    small = _dealt(rows.filter(~is_large), sizes[False], left)
    return with_running_sums(large.unionByName(small).withColumn("_one", F.lit(1)), "shard", "key", {"slot": "_one"}).drop("_one")


def rewrite(rows: DataFrame, moves: DataFrame, target: str) -> set[int]:
    """Write the shards that gain or lose rows below ``target``, a new folder, as ``shard=<n>``; return all others.

    ``rows`` are whole rows with ``key``, ``size`` and ``old``, which are not
    written, and ``moves`` is what ``resharded`` made of these three; keys must
    be unique. The part files of a shard, in order of their names, hold its rows
    in order of ``slot``. The shards returned keep their old files, and no other
    old file belongs to the new layout.
    """
    place, large = F.struct(F.xxhash64("key"), "key"), F.col("size") > SMALL_BYTES
    # Each new shard took a stretch of the line in which an old one's rows lie, so its ends tell the rows.
    cuts = moves.groupBy("old", large.alias("large"), "shard").agg(F.min(place).alias("first"), F.max(place).alias("last")).collect()
    changed = {n for r in cuts if r["old"] != r["shard"] for n in (r["old"], r["shard"])}
    kept = {r["old"] for r in cuts} - changed
    ends = [(r["old"], r["large"], r["shard"], *r["first"], *r["last"]) for r in cuts if r["shard"] in changed]
    key = moves.schema["key"].dataType.simpleString()
    pieces = rows.sparkSession.createDataFrame(ends, f"_old int, _large boolean, shard int, _first bigint, _first_key {key}, _last bigint, _last_key {key}")
    within = place.between(F.struct("_first", "_first_key"), F.struct("_last", "_last_key"))
    whole = rows.join(F.broadcast(pieces), (F.col("old") == F.col("_old")) & (large == F.col("_large")) & within)
    whole = whole.withColumn("_place", F.xxhash64("key")).repartitionByRange("shard", "_place", "key").sortWithinPartitions("shard", "_place", "key")
    whole.select(*(c for c in rows.columns if c not in ("key", "size", "old")), "shard").write.partitionBy("shard").parquet(target)
    return kept


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text and one for its end; null has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def _with_slots(shards: DataFrame) -> DataFrame:
    """Add to the rows of written shards their ``slot``, by where they lie in the shard's files."""
    rows = shards.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_file").agg(F.count("*").alias("n")).select(F.col("_file").alias("_of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    return rows.join(F.broadcast(starts), F.col("_file") == F.col("_of")).select(*shards.columns, (F.col("_start") + F.col("_row")).alias("slot"))


def resharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Turn the table's files into eight shards of equal size; return every document as it lies in them.

    Shards that gain or lose documents are written to the shared folder. Columns
    of the table that are named like those of the plan get an underscore there.
    """
    docs = read(spark, root, "documents")
    docs = docs.toDF(*(f"{c}_" if c.lower() in PLANNED else c for c in docs.columns))
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = sorted(r["_file"] for r in placed.select("_file").distinct().collect())  # the table's files
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(files)), "old int, _file string"))
    # Where a row lies is its key: ids may be missing or repeated.
    key = F.shiftleft(F.col("old").cast("bigint"), 40) + F.col("_row")
    rows = placed.join(numbers, "_file").select(*docs.columns, key.alias("key"), text_bytes().alias("size"), "old")
    moves = saved(resharded(saved(rows.select("key", "size", "old")), len(files)))
    target = new_output_dir(spark, "shards")
    kept = rewrite(rows, moves, target)
    content = ["doc_id", text_bytes().alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32")]
    schema = T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType())])
    written = _with_slots(spark.read.schema(schema).parquet(target)).select(*content, "shard", "slot")
    origin = moves.select("shard", F.col("slot").cast("bigint").alias("slot"), F.col("old").alias("old_shard"))
    still = rows.filter(F.col("old").isin(list(kept))).select(*content, F.col("old").alias("shard"), F.col("key").bitwiseAND((1 << 40) - 1).alias("slot"), F.col("old").alias("old_shard"))
    out = written.join(origin, ["shard", "slot"], "left").unionByName(still)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")
