"""Near-duplicate texts by Order MinHash, verified by a banded alignment.

A text is a sequence of five-word shingles. For sketches each is labelled with
how often it occurred before. A sketch is the pair of labelled shingles of least
hash, in the order of the text, so it tells apart texts with the same words in
another order. Texts that share one of their sketches are candidates. Two of them
are near duplicates if an alignment of their shingles, without labels and near the
diagonal, matches at least 0.8 of all shingles of both.

Equal texts count as one. Where many texts share a sketch, not all pairs are
compared. Of two similar texts one at least has few shingles of its own, which
no other candidate has, so only such plain texts are compared with the others,
the most connected ones first. Texts that match one of them leave the group.
At last the texts of different classes in a group are compared with each other,
so a text that is near only to one that left early joins its class, too.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prudentia.llm.hashing import ODD, RANDOM, mixed
from prudentia.llm.tables import read, saved
from prudentia.sources.tables import counted_broadcast

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Two texts of similarity 0.8 share none of 16 sketches in about one of 10 million cases.
SKETCHES = 16
#: In groups of up to so many texts every pair is compared.
SMALL_GROUP = 8
#: Texts of a larger group that are compared with the others at first, and how many times more in each round.
PIVOTS, MORE = 8, 4
#: Numbers of 64 bits that mark which shingles a text has.
MARKS = 8
#: Shingles that are aligned at once, as bits of one number.
BLOCK = 4096
SEEDS = np.random.default_rng(11).integers(0, 2**63, SKETCHES, np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: str) -> np.ndarray:
    """A number for each run of characters between white space."""
    data = np.frombuffer(text.encode(), np.uint8)
    space = np.concatenate([[True], (data == 32) | (data >= 9) & (data <= 13), [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, stop = edges[::2], edges[1::2]
    # Sums of bytes weighed by where they stand in their word.
    begin = np.concatenate([[0], start])
    place = np.arange(len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data))))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(RANDOM[data] + place.astype(np.uint64) * ODD))])
    return mixed(sums[stop] - sums[start])


def shingles(text: str) -> np.ndarray:
    """The shingles of ``text`` in order; a text of fewer words is one shingle, one without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        out = out * ODD + words[i : i + n]
    return mixed(out)


def labelled(values: np.ndarray) -> np.ndarray:
    """The shingles ``values``, told apart by how often each occurred before."""
    out = values.astype(np.uint64)
    order = np.argsort(out, kind="stable")
    ordered = out[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(out)]
    if not first.all():
        at = np.arange(len(out))
        out[order] += (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64) * RANDOM[1]
    return mixed(out)


def sketches(text: str) -> np.ndarray:
    """For each of the seeds the two shingles of least hash, combined in the order of the text."""
    values = labelled(shingles(text))
    if len(values) < 2:
        return np.repeat(values, SKETCHES) * SEEDS if len(values) else values
    least = np.empty((2, SKETCHES), np.int64)
    for i, seed in enumerate(SEEDS):
        keys = values * seed
        keys ^= keys >> np.uint64(32)
        keys *= ODD
        least[0, i] = keys.argmin()
        keys[least[0, i]] = np.uint64(2**64 - 1)
        least[1, i] = keys.argmin()
    least.sort(axis=0)
    return values[least[0]] * ODD + values[least[1]] + SEEDS


def common_length(a: np.ndarray, b: np.ndarray, width: int) -> int:
    """The length of the longest common subsequence whose places in ``a`` and ``b`` differ by up to ``width``.

    Pairs somewhat further apart may count, too. Blocks of ``a`` are compared with
    one element of ``b`` at a time: a bit of ``flat`` is 0 where one more element of
    the block makes the subsequence longer, and ``grows`` tells the next block which
    elements of ``b`` made it longer so far.
    """
    total, grows, others = 0, bytearray(len(b)), b.tolist()
    for start in range(0, len(a), BLOCK):
        part = a[start : start + BLOCK].tolist()
        places: dict[int, int] = {}
        for i, x in enumerate(part):
            places[x] = places.get(x, 0) | 1 << i
        full = flat = (1 << len(part)) - 1
        stop = min(len(b), start + len(part) + width)
        for j in range(max(0, start - width), stop):
            met = flat & places.get(others[j], 0)
            added = flat + met + grows[j]
            flat = (added | (flat - met)) & full
            grows[j] = added >> len(part)
        grows[stop:] = bytes(len(b) - stop)
        total += len(part) - flat.bit_count()
    return total


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The share of shingles that a banded alignment matches, among all of both texts.

    Matches may lie as far from the diagonal as a similarity of 0.8 allows.
    """
    if not len(a) or not len(b):
        return 0.0
    least = SIMILARITY / (1 + SIMILARITY) * (len(a) + len(b))
    if min(len(a), len(b)) < least:
        return 0.0
    width = len(a) + len(b) - 2 * least + 1
    if len(np.unique(a)) < len(a) or len(np.unique(b)) < len(b):
        n = len(np.intersect1d(labelled(a), labelled(b), assume_unique=True))  # no alignment matches more
        n = common_length(a, b, int(width)) if n >= least else n
        return n / (len(a) + len(b) - n)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= width
    i, j = i[near], j[near]
    if len(i) < least:
        return len(i) / (len(a) + len(b) - len(i))
    j = j[np.argsort(i)]
    n = len(j)
    if (j[1:] < j[:-1]).any():  # the longest rising sequence is the alignment
        tails: list[int] = []
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at : at + 1] = [x]
        n = len(tails)
    return n / (len(a) + len(b) - n)


def _sketch_column(text: Column | str) -> Column:
    @F.arrow_udf("array<bigint>")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([sketches(t.as_py() or "").view(np.int64) for t in texts], pa.list_(pa.int64()))

    return column(text)


def _is_similar(a: str, b: str) -> Column:
    @F.arrow_udf("boolean")
    def column(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left, right, strict=True)
        return pa.array([similarity(*(x.values.to_numpy() for x in pair)) >= SIMILARITY for pair in pairs], pa.bool_())

    return column(a, b)


def _shingle_column(text: str) -> Column:
    """The shingles as numbers of 32 bits, which tell those of two texts apart."""

    @F.arrow_udf("array<int>")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([(shingles(t.as_py() or "") >> np.uint64(32)).astype(np.uint32).view(np.int32) for t in texts], pa.list_(pa.int32()))

    return column(text)


def _labelled_column(shingles: str) -> Column:
    @F.arrow_udf("array<int>")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([_labels(t) for t in texts], pa.list_(pa.int32()))

    return column(shingles)


def _labels(shingles: pa.ListScalar) -> np.ndarray:
    """The labelled shingles of a text as numbers of 32 bits."""
    return (labelled(shingles.values.to_numpy().view(np.uint32)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _marks(shingles: str) -> Column:
    """For each of 64 * ``MARKS`` parts of all labelled shingles, one bit: whether the text has an odd number of them.

    Where the bits of two texts differ, one has a shingle that the other lacks.
    """

    @F.arrow_udf("array<bigint>")
    def column(texts: pa.Array) -> pa.Array:
        odd = [np.bincount(_labels(t) & (64 * MARKS - 1), minlength=64 * MARKS) & 1 for t in texts]
        return pa.array([np.packbits(bits.astype(np.uint8)).view(np.int64) for bits in odd], pa.list_(pa.int64()))

    return column(shingles)


def _room_and_marks(texts: DataFrame) -> DataFrame:
    """Each node's share of the differences that a similarity of 0.8 allows, and its marks."""
    room = (1 - SIMILARITY) / (1 + SIMILARITY)
    return texts.select("node", (F.size("shingles") * room + 1e-6).alias("room"), _marks("shingles").alias("marks"))


def _own_shingles(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """How many labelled shingles of each node in a group (sketch, node, size) of more than ``SMALL_GROUP`` no other such node has."""
    nodes = groups.filter(F.col("size") > SMALL_GROUP).select("node").distinct()
    each = texts.join(nodes, "node", "left_semi").select("node", F.explode(_labelled_column("shingles")).alias("shingle"))
    once = each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node")).filter("n = 1")
    return once.groupBy("node").agg(F.count("*").alias("own"))


def _partners(nodes: DataFrame, *more: Column) -> DataFrame:
    """The ``nodes`` as those that others of their group are compared with."""
    return nodes.select("sketch", F.col("node").alias("pivot"), F.col("spare").alias("with"), F.col("room").alias("more"), F.col("marks").alias("others"), *more)


def _most_connected(nodes: DataFrame, n: int) -> DataFrame:
    """The ``n`` nodes of most weight in each sketch's group.

    With a fixed limit, tasks drop all but their own first ``n`` of a group before the groups are gathered.
    """
    rank = F.row_number().over(Window.partitionBy("sketch").orderBy(F.desc("weight"), "node"))
    return nodes.withColumn("rank", rank).filter(F.col("rank") <= n)


def _may_be_near() -> Column:
    """Whether the shingles of their own and the marks of a node and its partner allow a similarity of 0.8."""
    differ = sum(F.bit_count(F.col("marks")[i].bitwiseXOR(F.col("others")[i])) for i in range(MARKS))
    return (F.col("node") != F.col("pivot")) & (F.col("spare") + F.col("with") >= 0) & (differ <= F.col("room") + F.col("more"))


def _aligned(met: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) among ``met`` (node, pivot) whose alignment makes them near duplicates; ``hub`` was the pivot."""
    pairs = met.groupBy(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).agg(F.min("pivot").alias("hub"))
    pairs = pairs.join(texts.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    pairs = pairs.join(texts.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    return saved(pairs.filter(_is_similar("left", "right")).select("a", "b", "hub"))


def _links_between_classes(groups: DataFrame, found: DataFrame, texts: DataFrame) -> DataFrame:
    """Near duplicates of the same group that the links ``found`` leave in different classes.

    Members of a group's largest class need no comparison with each other, so
    only the other nodes are compared with the whole group.
    """
    nodes = groups.select("sketch", "node", "spare").join(components(found), "node", "left")
    nodes = saved(nodes.withColumn("class", F.coalesce("class", "node")))
    classes = nodes.groupBy("sketch", "class").agg(F.count("*").alias("n"), F.max("spare").alias("most"))
    largest = classes.groupBy("sketch").agg(F.max(F.struct("n", "class"))["class"].alias("largest"), F.max("most").alias("most"), F.count("*").alias("classes"))
    apart = nodes.join(largest.filter("classes > 1"), "sketch").filter(F.col("spare") + F.col("most") >= 0)
    other = F.col("class") != F.col("largest")
    apart = apart.join(apart.filter(other).select("sketch").distinct(), "sketch", "left_semi")
    apart = saved(apart.join(_room_and_marks(texts), "node"))
    met = apart.join(_partners(apart.filter(other), F.col("class").alias("other")), "sketch").filter((F.col("class") != F.col("other")) & _may_be_near())
    return _aligned(met, texts)


def links(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of near duplicates among the ``groups`` (sketch, node), by ``texts`` (node, shingles).

    ``hub`` is the one of the two that others of the group were compared with.

    Two texts of n and m shingles, of which u and v are their own, share at most
    (n + m - u - v) / 2, so a similarity of 0.8 needs 9 (u + v) <= n + m. In each
    group plain nodes, with 9 u <= n, are compared with all nodes that this
    allows, unless more than (n + m) / 9 of their marks differ. Nodes that match
    one of them leave the group, as do the compared ones; while plain nodes
    remain, four times as many are taken. What is left are links between the
    classes found so far.
    """
    sizes = groups.groupBy("sketch").agg(F.count("*").alias("size"))
    groups = groups.join(sizes, "sketch")
    weights = groups.groupBy("node").agg(F.sum("size").alias("weight"))
    own = _room_and_marks(texts).join(_own_shingles(groups, texts), "node", "left")
    # A node's share of differences, and what is left of it after the shingles of its own.
    spare = own.select("node", "room", "marks", (F.col("room") - F.coalesce("own", F.lit(0))).alias("spare"))
    # Small groups may hold nodes outside the large ones; every pair of theirs is compared.
    allowed = F.when(F.col("size") > SMALL_GROUP, F.col("spare")).otherwise(float("inf")).alias("spare")
    groups = saved(groups.join(weights, "node").join(spare, "node").select("sketch", "node", "size", "weight", "room", "marks", allowed))
    crowds, pivots, found = groups.filter(F.col("size") > SMALL_GROUP), PIVOTS, None
    while not groups.isEmpty():
        chosen = _partners(_most_connected(groups.filter("spare >= 0"), max(pivots, SMALL_GROUP)))
        met = groups.join(chosen, "sketch").filter(_may_be_near()).select("sketch", "node", "pivot")
        new = _aligned(met, texts)
        found = new if found is None else found.unionByName(new)
        both = new.select("a", "b").unionByName(new.select(F.col("b").alias("a"), F.col("a").alias("b")))
        done = met.join(both, (F.col("node") == F.col("a")) & (F.col("pivot") == F.col("b"))).select("sketch", "node")
        done = done.unionByName(chosen.select("sketch", F.col("pivot").alias("node"))).distinct()
        rest = groups.join(done, ["sketch", "node"], "left_anti")
        plain = rest.groupBy("sketch").agg(F.count("*").alias("n"), F.max("spare").alias("most")).filter("n > 1 and most >= 0")
        groups, pivots = saved(rest.join(plain, "sketch", "left_semi")), MORE * pivots
    if found is None:
        return groups.select(F.col("node").alias("a"), F.col("node").alias("b"), F.col("node").alias("hub")).limit(0)
    return found.unionByName(_links_between_classes(crowds, found, texts)).groupBy("a", "b").agg(F.min("hub").alias("hub"))


def _fewer(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same nodes as ``links`` (a, b, hub), about one for each.

    A node has few hubs, but a hub may have any number of nodes. Each node is
    linked with the least of its hubs, and so are its other hubs; among the hubs
    most of these links are the same.
    """
    ends = links.select(F.when(F.col("hub") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("node"), "hub")
    ends = ends.withColumn("least", F.min("hub").over(Window.partitionBy("node")))
    pairs = F.array(*[F.struct(F.col(end).alias("a"), F.col("least").alias("b")) for end in ("node", "hub")])
    return ends.select(F.inline(pairs)).filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node is connected with, by ``links`` (a, b, hub): node and class."""
    pairs = _fewer(links)
    edges = saved(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = saved(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("class")).withColumn("class", F.least("node", "class")))
    while True:
        known = counted_broadcast(labels)
        heard = edges.join(known.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "class")
        own = labels.withColumn("was", F.col("class"))
        lower = own.unionByName(heard, allowMissingColumns=True).groupBy("node").agg(F.min("class").alias("class"), F.max("was").alias("was"))
        # A class takes over the class of its own label, which halves long chains.
        above = known.select(F.col("node").alias("class"), F.col("class").alias("above"))
        new = saved(lower.join(above, "class", "left").select("node", F.least("class", "above").alias("class"), "was"))
        labels = new.select("node", "class")
        if new.filter(F.col("class") != F.col("was")).isEmpty():
            return labels


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of every document, named by its least id.

    Returns the id, ``class`` and ``n_links_found``, the number of other texts that
    the document's text was compared with and found near. Where many texts are
    alike not all pairs are compared, so it may be near to more of its class.
    Equal texts share a class, texts without words only with equal ones; null
    counts as empty. Ids should be unique. A row without an id has no class.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.filter(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), content.alias("text"))
    keys = [F.xxhash64("text").alias("x"), F.xxhash64("text", F.lit(1)).alias("y")]  # 128 bits tell texts apart
    members = saved(rows.select("id", *keys, _sketch_column("text").alias("sketches")))
    texts = members.groupBy("x", "y").agg(F.min("id").alias("node"), F.first("sketches").alias("sketches"))
    nodes = saved(members.select("id", "x", "y").join(texts.select("x", "y", "node"), ["x", "y"]).select("id", "node"))
    groups = texts.select(F.explode("sketches").alias("sketch"), "node").distinct()
    several = groups.groupBy("sketch").agg(F.count("*").alias("n")).filter("n > 1").select("sketch")
    groups = saved(groups.join(several, "sketch", "left_semi"))
    candidates = rows.join(groups.select("node").distinct(), F.col("id") == F.col("node"), "left_semi").dropDuplicates(["id"])
    found = saved(links(groups, saved(candidates.select(F.col("id").alias("node"), _shingle_column("text").alias("shingles")))))
    degrees = found.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links_found"))
    classes = components(found)
    out = nodes.join(classes, "node", "left").join(degrees, "node", "left").select("id", F.coalesce("class", "node").alias("class"), F.coalesce("n_links_found", F.lit(0)).alias("n_links_found"))
    missing = docs.filter(F.col(id_column).isNull()).select(F.col(id_column).alias("id"), F.col(id_column).alias("class"), F.lit(0).cast("bigint").alias("n_links_found"))
    return out.unionByName(missing).withColumnRenamed("id", id_column)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's near-duplicate class and the number of links found from its text to others."""
    return near_duplicates(read(spark, root, "documents"))
