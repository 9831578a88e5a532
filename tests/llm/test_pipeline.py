"""Every stage of the corpus pipeline on odd rows, and the order that its last table keeps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up prose and junk with labels; every fifth text is good and unlabelled."""
    root = str(tmp_path_factory.mktemp("corpus"))
    junk = lambda i: "$$ click ### " * (20 + i % 7) + "BUY NOW !!! " * (i % 5)
    rows = [(i, prose(i, 150 + i % 40) if i % 2 else junk(i), "en", f"s{i % 3}", 0) for i in range(120)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(120) if i % 5], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_odd_and_no_rows(spark, docs, corpus, scratch, name):
    for i, rows in enumerate((docs, docs.limit(0))):
        rows.withColumn("n_chars", F.lit(0).cast("bigint")).write.parquet(f"{scratch}/{i}")
        given = spark.read.parquet(f"{scratch}/{i}")
        out = STAGES[name](spark, given, corpus)
        assert {r.doc_id for r in out.collect()} <= {r.doc_id for r in given.collect()}
        if name != "tokens":
            assert out.columns == given.columns
        if name in ("personal data", "source mix", "tokens"):
            assert out.count() == given.count()


def test_tokens_keep_the_mix(spark, corpus, scratch):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    mixed = corpus_pipeline.in_mixed_order(spark, docs, corpus)
    order = [r.doc_id for r in mixed.collect()]
    mixed.write.parquet(f"{scratch}/mixed")
    tokens = corpus_pipeline.as_tokens(spark, spark.read.parquet(f"{scratch}/mixed"), corpus)
    assert [r.doc_id for r in tokens.orderBy("file", "place").collect()] == order


def test_pipeline_keeps_good_texts_once(spark, corpus):
    kept = [r.doc_id for r in corpus_pipeline.run(spark, corpus).collect()]
    assert len(kept) == len(set(kept)) > 30 and sum(i % 2 for i in kept) > 0.9 * len(kept)
