"""Phrases whose words occur together more often than apart, from suffix subtrees.

Every word starts a suffix: itself and the words after it, cut off at the
longest phrase asked for. In a tree of all suffixes each phrase is a node, and
its count is the total of the leaves below. The tree is never built whole.
Ranges of word prefixes are chosen so that the suffixes of each fit into a
task's memory, and each range gets its own subtree. Only nodes at the edges of a
range can have leaves in another one; their parts are added up at the end.

A phrase is never more frequent than its words. Words that are too rare
therefore end a suffix, just as punctuation does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prudentia.llm.tables import read, removed, saved, stored
from prudentia.llm.vocabulary import numbered, shard_ids, slices, with_codes

#: Most words of a phrase, which is also the depth of the trees.
DEPTH = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one around it has at least this percentage of its count.
COVERED_PERCENT = 80
#: Suffixes that a task holds at once, 20 bytes each.
GROUP_SUFFIXES = 2_000_000
#: Suffixes looked at per group to find where groups begin.
SAMPLES = 32
#: Ends a piece of text. No word holds it, since it is punctuation.
END = "."
ENDS = b".,;:!?\n\v\f\r"
PLAIN = bytes(ord(END) if c in ENDS else c + 32 if 65 <= c <= 90 else c for c in range(256))


def _token_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of texts in the same language, as places in a vocabulary of their own."""
    ids = shard_ids()
    for batch in batches:
        for rows in slices(batch):
            for lang in rows["lang"].unique():
                texts = rows["text"].filter(pc.equal(rows["lang"], lang)).drop_null().cast(pa.binary()).to_pylist()
                # A line break between texts ends a piece, too.
                plain = b"\n".join(texts).translate(PLAIN).replace(END.encode(), b" . ")
                words = pc.ascii_split_whitespace(pa.array([plain.decode()], pa.large_string())).flatten()
                found = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
                counts = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
                tokens = found.indices.to_numpy().astype(np.int32).tobytes()
                lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (found.dictionary.cast(pa.string()), pa.array(counts, pa.int64()))]
                yield pa.RecordBatch.from_arrays([pa.array([next(ids)], pa.int64()), pa.array([lang.as_py()], pa.string()), pa.array([tokens], pa.binary()), *lists], ["shard", "lang", "tokens", "words", "counts"])


def _starts(high: np.ndarray, low: np.ndarray, depth: int) -> np.ndarray:
    """Where sorted suffixes begin to differ in their first ``depth`` words; two words lie in each number."""
    def changes(x: np.ndarray) -> np.ndarray:
        return np.append(True, x[1:] != x[:-1])

    new = changes(high >> np.uint64(32) if depth == 1 else high)
    if depth > 2:
        new |= changes(low >> np.uint64(32) if depth == 3 else low)
    return np.flatnonzero(new)


def _sorted_suffixes(tokens: np.ndarray, codes: np.ndarray, cuts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different suffixes in order, two words to a number, with how often each occurs and its group."""
    word = np.append(codes.astype(np.uint64)[tokens], np.zeros(DEPTH - 1, np.uint64))
    parts = [word[: len(tokens)]]
    for i in range(1, DEPTH):
        parts.append(np.where(parts[-1] > 0, word[i : i + len(tokens)], np.uint64(0)))
    real = parts[0] > 0
    first, second, third, fourth = (p[real] for p in parts)
    # The cuts are sorted in, each before the suffixes equal to it.
    high = np.append(cuts[0], first << np.uint64(32) | second)
    low = np.append(cuts[1], third << np.uint64(32) | fourth)
    order = np.lexsort((low, high))
    is_cut = order < len(cuts[0])
    group, order = np.cumsum(is_cut)[~is_cut], order[~is_cut]
    high, low = high[order], low[order]
    at = _starts(high, low, DEPTH) if len(high) else np.array([], np.int64)
    return high[at], low[at], np.diff(np.append(at, len(high))), group[at]


def _each_shard(batches: Iterator[pa.RecordBatch], cuts: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for tokens, codes in zip(batch["tokens"], batch["codes"], strict=True):
            if codes.values is not None:  # else the shard has no words
                yield _sorted_suffixes(np.frombuffer(tokens.as_buffer(), np.int32), codes.values.to_numpy(), cuts)


def prefix_cuts(shards: DataFrame, group_suffixes: int) -> tuple[np.ndarray, np.ndarray]:
    """The first suffix of every group but the first, so that groups have about ``group_suffixes`` each.

    They come from suffixes at equal steps in the order of each shard. The driver
    gets 16 bytes per group.
    """
    step = max(1, group_suffixes // SAMPLES)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none, waiting = np.array([], np.uint64), step // 2
        for high, low, _, _ in _each_shard(batches, (none, none)):
            at = np.arange(waiting, len(high), step)
            waiting = (waiting - len(high)) % step if waiting < len(high) else waiting - len(high)
            yield pa.RecordBatch.from_arrays([pa.array(high[at].view(np.int64)), pa.array(low[at].view(np.int64))], ["high", "low"])

    samples = numbered(shards.mapInArrow(sample, "high bigint, low bigint").orderBy("high", "low"))
    firsts = samples.filter(F.col("code") % SAMPLES == 0).orderBy("code").toArrow()
    return firsts["high"].to_numpy().view(np.uint64), firsts["low"].to_numpy().view(np.uint64)


def _subtree(least: int) -> Callable[[pa.Table], pa.Table]:
    """A function that turns the suffixes of a group into the nodes of its subtree."""

    def nodes(rows: pa.Table) -> pa.Table:
        high, low, n = (np.concatenate([np.frombuffer(x.as_buffer(), t) for x in rows[c]]) for c, t in (("high", np.uint64), ("low", np.uint64), ("n", np.int64)))
        order = np.lexsort((low, high))
        high, low, n = high[order], low[order], n[order]
        found = []
        for depth in range(1, DEPTH + 1):
            at = _starts(high, low, depth)
            total = np.add.reduceat(n, at)
            # The first and the last node may go on in other groups.
            keep = total >= least
            keep[[0, -1]] = True
            at, total = at[keep], total[keep]
            words = np.stack([high[at] >> np.uint64(32), high[at] & np.uint64(2**32 - 1), low[at] >> np.uint64(32), low[at] & np.uint64(2**32 - 1)])
            words[depth:] = 0
            whole = words[depth - 1] > 0  # else the suffix ends before this depth
            found.append(np.vstack([words, total.astype(np.uint64)])[:, whole])
        return pa.table([pa.array(c.astype(np.int64)) for c in np.hstack(found)], ["w1", "w2", "w3", "w4", "n"])

    return nodes


def phrase_counts(shards: DataFrame, least: int, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``words`` and count ``n`` of every phrase of up to ``DEPTH`` words that occurs ``least`` times.

    ``words`` are the words' numbers, which have to be below 2**31.
    """
    cuts = prefix_cuts(shards, group_suffixes)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for high, low, n, group in _each_shard(batches, cuts):
            groups, at = np.unique(group, return_index=True)
            ends = np.append(at[1:], len(group))
            parts = [pa.array([x[a:b].tobytes() for a, b in zip(at, ends, strict=True)], pa.binary()) for x in (high, low, n.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), *parts], ["group", "high", "low", "n"])

    groups = shards.mapInArrow(dealt, "group bigint, high binary, low binary, n binary").groupBy("group")
    nodes = groups.applyInArrow(_subtree(least), "w1 bigint, w2 bigint, w3 bigint, w4 bigint, n bigint")
    counts = nodes.groupBy("w1", "w2", "w3", "w4").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return counts.select(F.filter(F.array("w1", "w2", "w3", "w4"), lambda w: w > 0).alias("words"), "n")


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(20,0)")


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with the counts ``l`` and ``r`` of their parts at the weakest cut, and its score."""
    size = F.size("words")
    cuts = phrases.filter(size > 1).select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", 1, F.col("k")), "right": F.slice("words", F.col("k") + 1, size - F.col("k"))})
    cuts = cuts.join(phrases.select(F.col("words").alias("left"), F.col("n").alias("l")), "left").join(phrases.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    cuts = cuts.withColumns({"a20": _exact("a"), "lr20": _exact("l") + _exact("r")}).withColumn("score", F.expr("a20 * 2000000 div lr20"))
    return cuts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("words", "a", "cut.l", "cut.r", "cut.score")


def covered(phrases: DataFrame, percent: int = COVERED_PERCENT) -> DataFrame:
    """The ``words`` of phrases that mostly occur inside one longer phrase."""
    inner = [(i, k) for k in range(2, DEPTH) for i in range(1, DEPTH - k + 2)]
    parts = F.filter(F.array(*(F.when(F.size("words") >= max(i + k - 1, k + 1), F.slice("words", i, k)) for i, k in inner)), lambda p: p.isNotNull())
    longest = phrases.filter(F.size("words") > 2).select(F.explode(parts).alias("words"), F.col("n").alias("longer")).groupBy("words").agg(F.max("longer").alias("longer"))
    return phrases.join(longest, "words").filter(100 * _exact("longer") >= percent * _exact("n")).select("words")


def collocations(docs: DataFrame, top: int, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Each language's ``top`` phrases by score, then count, then text.

    Words are compared without regard to the case of A to Z, and phrases don't
    reach across punctuation or lines. ``a`` counts the phrase, ``l`` and ``r``
    the parts of its weakest cut, and ``n`` all words of the language. Null texts
    are empty, a null language is ``und``, and repeated rows count each time.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    shards, path = stored(rows.mapInArrow(_token_shards, "shard bigint, lang string, tokens binary, words array<string>, counts array<bigint>"), "phrase-shards")
    entries = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("local", "word")).select("shard", "lang", "local", F.col("word.words").alias("word"), F.col("word.counts").alias("n"))
    totals = saved(entries.filter(F.col("word") != END).groupBy("lang", "word").agg(F.sum("n").alias("n")))
    dictionary = numbered(totals.filter(F.col("n") >= least).select("lang", "word"))
    # Words that are too rare have the number 0.
    words = entries.join(dictionary, ["lang", "word"], "left").select("shard", "local", F.coalesce("code", F.lit(0)).alias("code"))
    coded, coded_path = stored(with_codes(shards.select("shard", "tokens"), words).select("tokens", "codes"), "coded-shards")
    removed(docs.sparkSession, path)
    phrases = saved(phrase_counts(coded, least, group_suffixes))
    removed(docs.sparkSession, coded_path)
    kept = scored(phrases).join(covered(phrases), "words", "left_anti")
    spelled = kept.select("*", F.posexplode("words").alias("i", "code")).join(dictionary, "code")
    spelled = spelled.groupBy("words", "a", "l", "r", "score", "lang").agg(F.array_join(F.sort_array(F.collect_list(F.struct("i", "word")))["word"], " ").alias("phrase"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    sizes = totals.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(read(spark, root, "documents"), 2000)
