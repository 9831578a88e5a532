"""Judging urls by rules on hosts and paths with a sort-merge range join.

With its labels reversed, a host sorts right after its parent domains, so a
rule on a host covers one interval of keys: those that begin with the rule's.
Urls and rules are cut into ranges of keys and sorted together; one sweep over
each range keeps the rules whose interval is open on a stack, the innermost on
top. A rule whose interval spans several ranges is copied into each of them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prudentia.llm.tables import read

#: Sampled keys per range; they only decide where ranges are cut.
SAMPLES = 100
ALLOW, BLOCK = "allow", "block"
#: Each rule covers its host with all subdomains, where the path begins as given.
RULES = [("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW)]


def host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty if nothing does."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if nothing does."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of range and key, rules before the urls they cover."""
    at = None
    stack: list[tuple[str, dict[str, tuple[str, str]]]] = []  # a host's key; its rules by path
    for batch in batches:
        found: list[tuple[str | None, str | None]] = []
        is_url = batch["is_url"].to_pylist()
        rows = zip(*(batch[c].to_pylist() for c in ("range", "key", "host", "path", "verdict")), is_url, strict=True)
        for part, key, host_name, url_path, verdict, url in rows:
            if part != at:
                at, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                stack[-1][1][url_path] = (host_name + url_path, verdict)
                continue
            fits = (rule for _, rules in stack for start, rule in rules.items() if url_path.startswith(start))
            found.append(max(fits, key=lambda rule: len(rule[0]), default=(None, None)))
        urls = batch.filter(pa.array(is_url, pa.bool_()))
        yield pa.RecordBatch.from_arrays([urls["id"], urls["host"], urls["path"], pa.array([r for r, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())], ["id", "host", "path", "rule", "verdict"])


def judged(urls: DataFrame, rules: DataFrame, id_column: str = "page_id", url: str = "url", default: str = ALLOW) -> DataFrame:
    """Each row's id, host and path with the longest rule that fits and its verdict.

    ``rules`` has host, path and verdict; of equal hosts and paths one rule
    counts. Rows that no rule fits get ``default`` and a null rule. Null urls and
    those without ``://`` have an empty host and path. Repeated rows stay.
    """
    spark = urls.sparkSession
    rows = urls.select(F.col(id_column).alias("id"), host(url).alias("host"), path(url).alias("path"))
    # The id ends the key, so that the copies of one url may lie in several ranges.
    rows = rows.withColumn("key", F.concat(_key("host"), "path", F.lit("\0"), F.coalesce(F.col("id").cast("string"), F.lit(""))))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = rows.select("key").sample(min(1.0, SAMPLES * ranges / max(1, urls.count())), seed=0)
    keys = sorted(r.key for r in sample.collect())
    cuts = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []

    @F.arrow_udf("int")
    def range_of(key: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, k) for k in key.to_pylist()], pa.int32())

    covers = rules.dropDuplicates(["host", "path"]).select(F.lit(None).cast(rows.schema["id"].dataType).alias("id"), "host", "path", _key("host").alias("key"), "verdict")
    last = range_of(F.concat("key", F.lit("\U0010ffff")))
    covers = covers.select(F.explode(F.sequence(range_of("key"), last)).alias("range"), "*", F.lit(False).alias("is_url"))
    parts = rows.select(range_of("key").alias("range"), "*", F.lit(None).cast("string").alias("verdict"), F.lit(True).alias("is_url"))
    ordered = parts.unionByName(covers).repartition(ranges, "range").sortWithinPartitions("range", "key", "is_url")
    swept = ordered.mapInArrow(_sweep, f"id {rows.schema['id'].dataType.simpleString()}, host string, path string, rule string, verdict string")
    return swept.select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path, the rule that fits it best and whether it may be used."""
    return judged(read(spark, root, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
