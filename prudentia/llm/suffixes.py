"""Cutting long repeated strings out of texts with longest-previous-factor arrays.

A suffix repeats earlier text if its longest previous factor, the longest match
with any suffix that starts before it, reaches the minimum length. In suffix
order that match is with the nearest smaller position on one side.

Suffixes are sorted in many small arrays instead of a large one. Each string of
the minimum length is placed by its anchor, the least hash of the short strings
in it, so equal strings meet whatever surrounds them. The starts that share an
anchor form a stretch of text. Most anchors occur once, and their stretches are
never compared; equal stretches are counted; only different stretches around
the same anchor have their suffixes sorted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prudentia.llm.hashing import RANDOM, sliding_minimum, windows
from prudentia.llm.tables import read, saved

MIN_BYTES = 400
#: Bytes of the short strings that serve as anchors.
GRAM = 32
#: Positions take the low bits of an anchor's number; longer texts are read in parts.
POSITION_BITS = 20
READ_BYTES = 1 << 17
#: Text whose suffixes one task sorts at once, and the stretches around one anchor that stay together.
SORTED_BYTES, TOGETHER = 1 << 20, 1000


def stretches(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Row, start, end, anchor and whether the anchor recurs, for each stretch of ``texts``.

    A stretch holds all strings of ``length`` bytes that start in a row and share an anchor.
    """
    offsets, data = _bytes(texts)
    low = np.uint64((1 << POSITION_BITS) - 1)
    found: list[tuple[np.ndarray, ...]] = []
    i = 0
    while i < len(texts):
        # Several short texts are read at once, long ones in parts.
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + READ_BYTES, "right")) - 1)
        rows = np.repeat(np.arange(i, j), np.diff(offsets[i : j + 1]))
        step = len(rows) if j > i + 1 else (1 << POSITION_BITS) - length
        for at in range(0, len(rows) - length + 1, max(1, step)):
            part = data[offsets[i] + at : min(offsets[i] + at + step + length - 1, offsets[j])]
            grams = windows(RANDOM[part], GRAM) & ~low | np.arange(len(part) - GRAM + 1, dtype=np.uint64)
            least = sliding_minimum(grams, length - GRAM + 1)
            row = rows[at : at + len(least)]
            whole = np.flatnonzero(row == rows[at + length - 1 : at + length - 1 + len(least)])
            least, row = least[whole], row[whole]
            anchor = (least >> np.uint64(POSITION_BITS)).astype(np.int64)
            moved = np.flatnonzero(least[1:] != least[:-1]) + 1
            new = (anchor[moved] != anchor[moved - 1]) | (row[moved] != row[moved - 1])
            first = np.concatenate([np.zeros(min(1, len(least)), np.int64), moved[new]])
            recurs = np.zeros(len(first), bool)
            recurs[np.searchsorted(first, moved[~new], "right") - 1] = True
            last = np.append(first[1:], len(least))[: len(first)] - 1
            begin = offsets[i] + at - offsets[row[first]]
            found.append((row[first], begin + whole[first], begin + whole[last] + length, anchor[first], recurs))
        i = j
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.empty(0, np.int64),) * 4 + (np.empty(0, bool),)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts, and the UTF-8 bytes of all."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    return np.frombuffer(offsets, np.int64)[binary.offset : binary.offset + len(binary) + 1], np.frombuffer(data or b"", np.uint8)


def _stretches_column(text: str, length: int, with_digest: bool) -> Column:
    @F.arrow_udf("array<struct<start: int, stop: int, anchor: bigint, digest: bigint, recurs: boolean>>")
    def column(texts: pa.Array) -> pa.Array:
        row, start, stop, anchor, recurs = stretches(texts, length)
        digest = np.zeros(len(row), np.int64)
        if with_digest:
            offsets, data = _bytes(texts)
            view = memoryview(data)
            spans = zip((offsets[row] + start).tolist(), (offsets[row] + stop).tolist(), strict=True)
            digest = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans), np.uint64, len(row)).view(np.int64)
        columns = [pa.array(start, pa.int32()), pa.array(stop, pa.int32()), pa.array(anchor), pa.array(digest), pa.array(recurs)]
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "stop", "anchor", "digest", "recurs"]))

    return column(text)


def _words(data: np.ndarray, length: int) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    values, n = np.concatenate([data, np.zeros(length + 8, np.uint8)]).astype(np.uint64), 1
    while n < 8:
        values, n = values[:-n] << np.uint64(8 * n) | values[n:], 2 * n
    return values


def suffix_ranks(words: np.ndarray, length: int) -> np.ndarray:
    """The rank of each position in suffix order as far as ``length`` bytes tell; equal strings rank alike."""
    ranks, n = np.unique(words, return_inverse=True)[1], 8
    while n < length:
        step = min(n, length - n)
        ranks = np.unique(ranks[:-step] * np.int64(len(words)) + ranks[step:], return_inverse=True)[1]
        n += step
    return ranks


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Where the nearest smaller value before each one stands, or -1, found in a tree of minima."""
    depth = max(1, math.ceil(math.log2(max(1, len(values)))))
    size = 1 << depth
    tree = np.full(2 * size, np.iinfo(np.int64).max)
    tree[size : size + len(values)] = values
    for level in reversed(range(depth)):
        a = 1 << level
        tree[a : 2 * a] = np.minimum(tree[2 * a : 4 * a : 2], tree[2 * a + 1 : 4 * a : 2])
    node = np.arange(size, size + len(values))
    climbing = np.arange(len(values))
    for _ in range(depth):  # up to the first left neighbour that holds a smaller value
        x = node[climbing]
        found = (x & 1 == 1) & (tree[x - 1] < values[climbing])
        node[climbing] = np.where(found, x - 1, x >> 1)
        climbing = climbing[~found]
    node[climbing] = 0
    for _ in range(depth):  # and down to the last such value in it
        inner = np.flatnonzero((node > 0) & (node < size))
        right = 2 * node[inner] + 1
        node[inner] = np.where(tree[right] < values[inner], right, right - 1)
    return np.where(node > 0, node - size, -1)


def longest_previous_factors(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For the strings of ``length`` bytes at the rising positions ``at``: the longest common
    beginning with any of them that starts earlier, and the number of that one (-1: none).

    In suffix order the best earlier match is the nearest smaller position on one side.
    """
    words = _words(data, length)
    ranks = suffix_ranks(words, length)[at]
    order = np.argsort(ranks, kind="stable")
    factor, earlier = np.zeros(len(at), np.int64), np.full(len(at), -1)
    for line in (order, order[::-1]):
        near = previous_smaller(line)
        i, j = line[near >= 0], line[near[near >= 0]]
        match = np.full(len(i), length)
        alike = np.flatnonzero(ranks[i] != ranks[j])
        for k in range(0, length, 8):
            differ = words[at[i[alike]] + k] ^ words[at[j[alike]] + k]
            ends = differ > 0
            match[alike[ends]] = k + sum((differ[ends] >> np.uint64(8 * b) == 0).astype(np.int64) for b in range(1, 8))
            alike = alike[~ends]
        longer = match > factor[i]
        factor[i[longer]], earlier[i[longer]] = match[longer], j[longer]
    return factor, earlier


def _strings(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, bytes]:
    """The row and the position of each string to compare, in the joined bytes of all stretches.

    A stretch of a group that was dealt out lists its share of strings.
    """
    texts = table["bytes"].to_pylist()
    begins = np.cumsum([0] + [len(t) for t in texts])
    own = [np.arange(len(t) - length + 1) if s is None else np.frombuffer(s, np.int32) for t, s in zip(texts, table["starts"].to_pylist(), strict=True)]
    row = np.repeat(np.arange(len(own)), [len(s) for s in own])
    return row, begins[row] + np.concatenate(own), b"".join(texts)


def _repeats(table: pa.Table, length: int, keep_first: bool) -> pa.Table:
    """Spans of the stretches in ``table`` whose strings also start elsewhere in it, or earlier if the first one stays."""
    table = table.sort_by([("id", "ascending"), ("start", "ascending")])
    row, within, data = _strings(table, length)
    # A fingerprint tells which strings may have an equal; only stretches with such strings are sorted.
    prints = windows(RANDOM[np.frombuffer(data, np.uint8)], length)[within]
    _, kind, count = np.unique(prints, return_inverse=True, return_counts=True)
    table = table.take(pa.array(np.unique(row[count[kind] > 1])))
    if not len(table):
        return table.select(["id", "twin", "start"]).append_column("stop", table["start"])
    row, at, data = _strings(table, length)
    factor, earlier = longest_previous_factors(np.frombuffer(data, np.uint8), at, length)
    found = factor == length
    if not keep_first:
        found[earlier[found]] = True
    row, at = row[found], at[found]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (at[1:] > at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row))[: len(first)] - 1
    begins = np.cumsum([0] + [len(t) for t in table["bytes"].to_pylist()])
    start = table["start"].to_numpy()[row[first]] - begins[row[first]]
    spans = table.select(["id", "twin"]).take(pa.array(row[first]))
    return spans.append_column("start", pa.array(start + at[first], pa.int32())).append_column("stop", pa.array(start + at[last] + length, pa.int32()))


def _stretch_text(text: str, start: str, stop: str, parts: Column, length: int) -> Column:
    """Cut stretches out of their texts; those of crowded anchors are dealt out by the hash of their strings."""

    @F.arrow_udf("array<struct<part: int, bytes: binary, starts: binary>>")
    def column(texts: pa.Array, starts: pa.Array, stops: pa.Array, parts: pa.Array) -> pa.Array:
        out = []
        for text, a, b, n in zip(texts.cast(pa.binary()), starts.to_pylist(), stops.to_pylist(), parts.to_pylist(), strict=True):
            data = text.as_py()[a:b]
            if n == 1:
                out.append([{"part": 0, "bytes": data, "starts": None}])
                continue
            part = windows(RANDOM[np.frombuffer(data, np.uint8)], length) % np.uint64(n)
            out.append([{"part": int(p), "bytes": data, "starts": np.flatnonzero(part == p).astype(np.int32).tobytes()} for p in np.unique(part)])
        return pa.array(out, pa.list_(pa.struct({"part": pa.int32(), "bytes": pa.binary(), "starts": pa.binary()})))

    return column(text, start, stop, parts)


def repeated_spans(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Byte spans of ``docs`` (id, twin, text) that are covered by repeated strings; they may overlap."""
    found = lambda digest: docs.select("id", "twin", F.inline(_stretches_column("text", length, digest)))
    counts = found(False).groupBy("anchor").agg(F.count("*").alias("n"), F.max("recurs").alias("again"))
    shared = counts.filter((F.col("n") > 1) | F.col("again")).select("anchor")
    rows = saved(found(True).join(shared, "anchor", "left_semi"))
    place = F.struct("id", "start", "twin", "stop")
    kinds = saved(rows.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.min(place).alias("first"), F.max("recurs").alias("again")))
    # Equal stretches repeat as a whole.
    copies = rows.join(kinds.filter("n > 1").select("anchor", "digest", "first"), ["anchor", "digest"])
    if keep_first:
        copies = copies.filter(place != F.col("first"))
    # Different stretches around one anchor may share strings, as may one whose anchor recurs.
    crowds = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("again").alias("again")).filter((F.col("kinds") > 1) | F.col("again"))
    mixed = kinds.select("anchor", "first.*").join(crowds, "anchor")
    size = mixed.agg(F.sum(F.col("stop") - F.col("start"))).first()[0] or 0
    tasks = max(1, math.ceil(size / SORTED_BYTES))
    parts = F.ceil(F.col("kinds") / TOGETHER).cast("int")
    cut = docs.join(mixed, docs["id"].eqNullSafe(mixed["id"]) & (docs["twin"] == mixed["twin"]))
    cut = cut.select(mixed["id"], mixed["twin"], "start", "anchor", F.inline(_stretch_text("text", "start", "stop", parts, length)))
    sorted_ = cut.dropDuplicates(["id", "twin", "start", "anchor", "part"]).groupBy(F.pmod(F.xxhash64("anchor", "part"), F.lit(tasks)).alias("task"))
    kind = docs.schema["id"].dataType.simpleString()
    compared = sorted_.applyInArrow(lambda table: _repeats(table, length, keep_first), f"id {kind}, twin int, start int, stop int")
    return copies.select("id", "twin", "start", "stop").unionByName(compared)


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts.cast(pa.binary()), spans.to_pylist(), strict=True):
        if cuts is None:
            out.append(None)
            continue
        data, at, kept, n = text.as_py(), 0, [], 0
        end = -1
        for cut in sorted((c["start"], c["stop"]) for c in cuts):
            if cut[0] > end:
                n += 1
                kept.append(data[at : cut[0]])
            end = max(end, cut[1])
            at = end
        kept = b"".join(kept) + data[at:]
        out.append({"kept": kept, "n_removed": len(data) - len(kept), "n_spans": n})
    return pa.array(out, pa.struct({"kept": pa.binary(), "n_removed": pa.int64(), "n_spans": pa.int64()}))


def without_repeats(docs: DataFrame, length: int = MIN_BYTES, keep_first: bool = True, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from each text the bytes covered by strings of ``length`` bytes that occur earlier.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes. Earlier means in a row of smaller
    id, or before in the same text; with ``keep_first`` false, every occurrence
    of a repeated string goes. Matches never cross texts. Null texts count as
    empty; each of several equal rows counts as a text, and they are cut alike.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.hash(text).alias("twin"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = repeated_spans(rows, length, keep_first)
    cuts = spans.groupBy(F.col("id").alias("_id"), F.col("twin").alias("_twin")).agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))
    joined = rows.join(cuts, F.col("id").eqNullSafe(F.col("_id")) & (F.col("twin") == F.col("_twin")), "left")
    cut = F.arrow_udf(_without, "struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    left = joined.select("id", "text", cut(F.when(F.col("cuts").isNotNull(), F.col("text")), "cuts").alias("left"))
    none = F.lit(0).cast("bigint")
    return left.select(
        F.col("id").alias(id_column),
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("left.n_removed", none).alias("n_removed"),
        F.coalesce("left.n_spans", none).alias("n_spans"),
        F.coalesce("left.kept", F.col("text").cast("binary")).alias("kept"),
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once all strings of 400 bytes that occur twice are gone, first ones too."""
    left = without_repeats(read(spark, root, "documents"), keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
