"""How filters on texts interact: what each removes alone, after others and on average over all orders.

Words are counted in a sparse document-term matrix. Its shards hold rows in
compressed form (where each row starts, its words' numbers and how often each
occurs), with one numbering of words for the whole corpus. A row's sum is the
number of its words, and its number of entries that of different words.

Documents that fail the same filters fare alike in every order. They are counted
together first, so that the orders are worked out on a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prudentia.llm.tables import read, removed, saved, stored
from prudentia.llm.vocabulary import in_order, packed, shard_ids, slices, unpacked, with_codes

#: A document fails A with fewer words than this.
LEAST_WORDS = 100
#: It fails B if less than this percentage of its words are different words.
LEAST_DISTINCT_PERCENT = 80
#: It fails C if more than this percentage of its characters are A to Z.
MOST_CAPITALS_PERCENT = 10
#: It fails D if it holds one of these.
SYMBOLS = r"[#$%&*|]"
#: E fails if a document of a smaller id has the same text. Each filter has the bit of its place here.
FILTERS = "ABCDE"


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids = shard_ids()
    for batch in batches:
        for rows in slices(batch):
            text = rows["text"].fill_null("")
            split = pc.ascii_split_whitespace(text)
            words, row = split.flatten(), pc.list_parent_indices(split).to_numpy()
            real = pc.greater(pc.binary_length(words), 0)  # white space at an end of the text leaves an empty string
            found, row = words.filter(real).dictionary_encode(), row[real.to_numpy(zero_copy_only=False)]
            width = max(1, len(found.dictionary))
            cells, counts = np.unique(row * np.int64(width) + found.indices.to_numpy(), return_counts=True)
            starts = np.searchsorted(cells, np.arange(len(rows) + 1) * np.int64(width))
            capitals = pc.multiply(pc.count_substring_regex(text, "[A-Z]").cast(pa.int64()), 100)
            shouts = pc.greater(capitals, pc.multiply(pc.utf8_length(text).cast(pa.int64()), MOST_CAPITALS_PERCENT))
            symbols = pc.match_substring_regex(text, SYMBOLS)
            fails = pc.add(pc.if_else(shouts, _bit("C"), 0), pc.if_else(symbols, _bit("D"), 0)).cast(pa.int32())
            digest = pa.array([sha256(t).digest() for t in text.cast(pa.binary()).to_pylist()], pa.binary())
            docs = pa.StructArray.from_arrays([rows["id"], rows["part"], digest, fails], ["id", "part", "digest", "fails"])
            matrix = [pa.array([packed(x.astype(np.int32))], pa.binary()) for x in (starts, cells % width, counts)]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in (docs, found.dictionary)]
            yield pa.RecordBatch.from_arrays([pa.array([next(ids)], pa.int64()), *matrix, *lists], ["shard", "starts", "columns", "counts", "docs", "words"])


def document_term_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]]:
    """Shard by shard the documents, the starts of their rows, the numbers of their words and the counts."""
    for batch in batches:
        for docs, codes, *matrix in zip(*(batch[c] for c in ("docs", "codes", "starts", "columns", "counts")), strict=True):
            starts, columns, counts = (unpacked(x.as_py(), np.int32) for x in matrix)
            yield docs.values, starts, codes.values.to_numpy()[columns] if len(columns) else np.array([], np.int64), counts


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, starts, words, counts in document_term_matrix(batches):
        sums = np.append(0, np.cumsum(counts, dtype=np.int64))
        n_words, n_distinct = np.diff(sums[starts]), np.diff(np.append(0, np.cumsum(words > 0))[starts])
        fails = docs.field("fails").to_numpy() | (n_words < LEAST_WORDS) * _bit("A") | (100 * n_distinct < LEAST_DISTINCT_PERCENT * n_words) * _bit("B")
        yield pa.RecordBatch.from_arrays([docs.field("id"), docs.field("part"), docs.field("digest"), pa.array(fails, pa.int32())], ["id", "part", "digest", "fails"])


def failures(docs: DataFrame, text: str = "text", part: str = "lang", key: str = "doc_id") -> DataFrame:
    """Each document's ``id``, ``part`` and ``fails``, the sum of the bits of the filters that it fails.

    A null text is empty and a null part is ''. Repeated rows stay. Rows without
    an id never fail E, and a row is no copy of another with the same id.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    fields = f"id:{kind},part:string,digest:binary,fails:int"
    shards, path = stored(rows.mapInArrow(_shards, f"shard bigint, starts binary, columns binary, counts binary, docs array<struct<{fields}>>, words array<string>"), "term-shards")
    words = shards.select("shard", F.posexplode("words").alias("local", "word")).select("shard", "local", in_order("word").alias("code"))
    coded = with_codes(shards.drop("words"), words)
    judged = saved(coded.mapInArrow(_judged, fields.replace(":", " ")))
    removed(docs.sparkSession, path)
    # Joined by the id of each text's first document, so that no task gathers all copies of a text.
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return judged.join(first, ["id", "digest"], "left").select("id", "part", (F.col("fails") + F.when(copy, _bit("E")).otherwise(0)).alias("fails"))


def _fates() -> list[tuple[str, int, str, int, int, int, int, int]]:
    """What happens in each step of each order to documents that fail a given set of filters."""
    out = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = _bit(name)
            for fails in range(1 << len(FILTERS)):
                hit, gone = bool(fails & bit), bool(fails & before)
                out.append(("".join(order), step, name, fails, int(not hit and not gone), int(hit and not gone), int(hit and gone), int(fails == bit)))
            before |= bit
    return out


def interactions(failed: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """For each part, order of filters and step: documents kept, removed, redundant and so on.

    ``failed`` is the result of ``failures``. ``redundant`` counts documents that
    fail the step's filter but had gone before, ``unique_fails`` those that fail
    no other filter, ``good_lost`` and ``toxic_lost`` removed ones with that label.
    ``shapley`` sums what the filter removes over all orders. If a document has
    several labels, one that says 1 is enough.
    """
    marks = labels.groupBy(F.col(key).alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    alike = saved(failed.join(marks, "id", "left").groupBy("part", "fails").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    fates = failed.sparkSession.createDataFrame(_fates(), "filter_order string, step int, filter string, fails int, kept int, removed int, redundant int, alone int")
    total = lambda fate, n: F.sum(F.col(fate) * F.col(n)).cast("bigint")
    steps = alike.join(F.broadcast(fates), "fails").groupBy("part", "filter_order", "step", "filter").agg(
        total("kept", "n").alias("kept"),
        total("removed", "n").alias("removed"),
        total("redundant", "n").alias("redundant"),
        total("alone", "n").alias("unique_fails"),
        total("removed", "good").alias("good_lost"),
        total("removed", "toxic").alias("toxic_lost"),
    )
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audited_filters(spark: SparkSession, root: str) -> DataFrame:
    """Audit five filters on all documents, by language."""
    return interactions(failures(read(spark, root, "documents")), read(spark, root, "labels"))
