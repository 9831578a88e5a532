"""Filtering documents by rules that vote, with votes weighed by how often each rule is right.

Each rule looks at one property of a text and says good, bad or nothing. How
far a rule can be trusted is not set by hand: expectation maximisation
estimates, from agreements and disagreements over all documents, how often it
says what about good and about bad documents, and a document is kept if it is
more likely good than not. Documents with equal votes are alike to this, so the
estimate runs over the counts of vote patterns, which stay few however many
documents there are.

All steps are DataFrame functions; no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prudentia.llm.tables import read, saved

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8
#: Estimation ends after so many steps, or when no share moves by more than the tolerance.
STEPS, TOLERANCE = 50, 1e-4
GOOD, BAD, NONE = 1, -1, 0


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts over the whole of ``text`` to each row; null counts as empty.

    ``n_words``, ``word_chars``; ``n_symbols``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words in runs of eight
    that occur more than once in the text; and ``n_lines``, ``n_letters``,
    ``n_upper``, ``n_plain`` (words of letters, with a mark after them at most)
    and ``n_distinct``.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    rows = docs.withColumn("_words", F.array_remove(F.split(t, SPACE), ""))
    rows = rows.withColumn("_lines", F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    words = F.col("_words")
    runs = F.when(
        F.size(words) > WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))
    rows = rows.withColumn("_runs", runs)
    # Only texts that repeat a run pay for finding where: runs in order of hash stand beside their equals.
    placed = F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(
        F.array().cast("array<struct<h: bigint, i: int>>")
    )
    rows = rows.withColumn("_placed", placed)
    before = F.concat(F.array(F.lit(None).cast("bigint")), F.transform("_placed", lambda x: x["h"]))
    rows = rows.withColumn("_pairs", F.arrays_zip(F.col("_placed").alias("at"), before.alias("before"), F.slice(F.transform("_placed", lambda x: x["h"]), F.lit(2), F.size("_placed")).alias("after")))
    again = F.filter("_pairs", lambda x: x["at"].isNotNull() & (x["at"]["h"].eqNullSafe(x["before"]) | x["at"]["h"].eqNullSafe(x["after"])))
    rows = rows.withColumn("_starts", F.array_sort(F.transform(again, lambda x: x["at"]["i"])))
    # A run covers its eight words, less those that the next one covers too.
    steps = F.zip_with("_starts", F.slice("_starts", F.lit(2), F.size("_starts")), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return rows.withColumns(
        {
            "n_words": F.size(words).cast("bigint"),
            "word_chars": F.length(F.array_join(words, "")).cast("bigint"),
            "n_symbols": F.length(F.regexp_replace(t, SYMBOLS, "")).cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "n_repeat_words": F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, n: total + n),
            "n_lines": F.size("_lines").cast("bigint"),
            "n_upper": F.length(F.regexp_replace(t, r"[^\p{Lu}]+", "")).cast("bigint"),
            "n_letters": F.length(F.regexp_replace(t, r"\P{L}+", "")).cast("bigint"),
            "n_plain": F.regexp_count(t, F.lit(r"(?<!\S)\p{L}++[.,;:!?]?+(?!\S)")).cast("bigint"),
            "n_distinct": F.size(F.array_distinct(words)).cast("bigint"),
        }
    ).drop("_words", "_lines", "_runs", "_placed", "_pairs", "_starts")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(NONE).cast("int")


def votes() -> dict[str, Column]:
    """What each rule says about a row of ``with_counts``: 1 good, -1 bad, 0 nothing."""
    n, chars, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    symbols, letters, plain = F.col("n_symbols") / n, F.col("n_letters") / chars, F.col("n_plain") / n
    upper, length, distinct = F.col("n_upper") / chars, F.col("word_chars") / n, F.col("n_distinct") / n
    repeated_lines, repeated_runs = F.col("n_dup_lines") / lines, F.col("n_repeat_words") / n
    return {
        "symbols": _vote(symbols < 0.05, symbols > 0.2),
        "letters": _vote(letters > 0.94, letters < 0.9),
        "plain_words": _vote(plain > 0.9, plain < 0.7),
        "upper_case": _vote(upper < 0.1, upper > 0.4),
        "word_length": _vote(length.between(3, 7.5), (length < 2) | (length > 12)),
        "repeated_lines": _vote(repeated_lines < 0.1, repeated_lines > 0.3),
        "repeated_runs": _vote(repeated_runs < 0.05, repeated_runs > 0.2),
        "vocabulary": _vote(distinct > 0.4, (distinct < 0.2) & (n < 2000)),
    }


def _likelihoods(rules: Sequence[str], shares: dict[str, float]) -> tuple[Column, Column]:
    """The chance of a row's votes among good and among bad documents, times those documents' share."""

    def chance(kind: str, prior: float) -> Column:
        said = [F.when(F.col(r) == GOOD, shares[f"{kind}_{r}_up"]).when(F.col(r) == BAD, shares[f"{kind}_{r}_down"]).otherwise(1 - shares[f"{kind}_{r}_up"] - shares[f"{kind}_{r}_down"]) for r in rules]
        return reduce(lambda a, b: a * b, said, F.lit(prior))

    return chance("good", shares["prior"]), chance("bad", 1 - shares["prior"])


def estimate(patterns: DataFrame, rules: Sequence[str]) -> dict[str, float]:
    """How often each rule says good or bad about documents of either kind, and the share of good ones.

    ``patterns`` has a column of votes for each rule and ``n``, the number of
    documents with these votes. Rules start out as mostly silent about bad documents.
    """
    shares = {"prior": 0.9}
    for r in rules:
        shares |= {f"good_{r}_up": 0.9, f"good_{r}_down": 0.02, f"bad_{r}_up": 0.4, f"bad_{r}_down": 0.4}
    for _ in range(STEPS):
        good, bad = _likelihoods(rules, shares)
        weighed = patterns.select("*", (F.col("n") * good / (good + bad)).alias("good")).withColumn("bad", F.col("n") - F.col("good"))
        sums = [F.sum("good").alias("good"), F.sum("bad").alias("bad")]
        sums += [F.sum(F.when(F.col(r) == vote, F.col(kind)).otherwise(0.0)).alias(f"{kind}_{r}_{name}") for r in rules for kind in ("good", "bad") for vote, name in ((GOOD, "up"), (BAD, "down"))]
        row = weighed.agg(*sums).first().asDict()
        if row["good"] is None:  # no documents
            return shares
        # One document of each kind is assumed beforehand, so that no chance is 0 or 1.
        new = {k: (v + 1) / (row[k.split("_", 1)[0]] + 3) for k, v in row.items() if k not in ("good", "bad")}
        new["prior"] = (row["good"] + 1) / (row["good"] + row["bad"] + 2)
        moved = max(abs(new[k] - shares[k]) for k in new)
        shares = new
        if moved < TOLERANCE:
            break
    return shares


def judged(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with its counts and three columns of judgement.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated runs.
    ``votes``: what each rule says. ``p_good``: the chance that the document is
    good, estimated from the votes on all documents that did not fail.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rules = votes()
    rows = saved(with_counts(docs, text).drop(text)).withColumns({"base_failed": failed} | {f"_{r}": vote for r, vote in rules.items()})
    names = [f"_{r}" for r in rules]
    patterns = saved(rows.filter(~F.col("base_failed")).groupBy(*names).agg(F.count("*").alias("n")).coalesce(1))
    good, bad = _likelihoods(names, estimate(patterns, names))
    said = F.struct(*(F.col(f"_{r}").alias(r) for r in rules))
    return rows.withColumns({"p_good": good / (good + bad), "votes": said}).drop(*names)


def filtered_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its counts and whether it is kept: it did not fail and is likelier good than not."""
    rows = judged(read(spark, root, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & (F.col("p_good") >= 0.5)).alias("kept"), "p_good", "votes")
