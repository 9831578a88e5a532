"""From raw documents to tokens: the stages that prepare a training corpus.

Each stage takes what its predecessor kept. All but the last return documents
with the columns they came with. ``run`` writes every stage's result as Parquet
below the shared checkpoint folder and reads it again, so lost executors cost
only work of the running stage. Every run starts with the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prudentia.llm import bpe, mixing, neardups, quality, surrogates
from prudentia.llm.tables import read, removed
from prudentia.sources.store import new_output_dir


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier takes for good."""
    labels = read(spark, root, "labels").filter(~quality.held_out("doc_id"))
    return docs.filter(quality.quality("text", quality.train(docs, labels)) >= 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates, that of the least id. Documents without an id stay."""
    classes = neardups.near_duplicates(docs)
    first = classes.filter(F.col("class") == F.col("doc_id")).select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.filter(F.col("doc_id").isNull()))


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with surrogates for the personal data in their texts."""
    rows = docs.select(F.struct("*").alias("row"), surrogates.with_surrogates("text", surrogates.secret_key(spark)).alias("clean"))
    new = {"text": F.col("clean.text"), "n_chars": F.length("clean.text").cast("bigint")}
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def in_mixed_order(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, in the order of the mix of their sources, within files and from one file to the next by name."""
    rows = docs.select("doc_id", "source", mixing.n_bytes().alias("n_bytes"), F.struct("*").alias("row"))
    mix = mixing.mixed(rows, mixing.tempered_weights(rows, "n_bytes"), "n_bytes")
    return mix.orderBy("slot", "place").select("row.*")


def as_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's token ids, as little-endian unsigned 32-bit integers, and their number.

    Files are read in any order, so ``file`` and ``place`` keep where the document
    stood in those of ``docs``. In their order, tokens follow the mix.
    """
    if docs.inputFiles():
        where = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place")]
    else:  # rows that come from no file keep the order that they have
        where = [F.lit("").alias("file"), F.monotonically_increasing_id().alias("place")]
    return docs.select("doc_id", bpe.encode_text("text").alias("code"), *where).select("doc_id", "code.n_tokens", "code.ids", "file", "place")


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("source mix", in_mixed_order),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; earlier results go once they have been used."""
    docs, before = read(spark, root, "documents"), None
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            removed(spark, before)
        before = path
    return docs
