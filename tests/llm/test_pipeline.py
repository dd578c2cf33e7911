"""The corpus pipeline from end to end on small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_applies_every_stage(spark, data_root):
    tables = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    docs, counts = documents, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables)
        assert docs.columns == documents.columns
        counts.append(docs.count())
    assert documents.count() > counts[0] > counts[1] > counts[2] > 0
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == [*documents.columns, "shard", "slot"]
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {r.doc_id for r in out.select("doc_id").collect()} <= kept
    sizes = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1


@pytest.fixture(scope="module")
def odd_documents(spark, data_root):
    """A few documents with NULL, empty and repeated texts and columns whose names the stages use themselves."""
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(60)
    some = documents.limit(5)
    odd = [some.withColumn(c, F.lit(None).cast(documents.schema[c].dataType)) for c in documents.columns]
    for more in (some, some.withColumn("text", F.lit("")), some.withColumn("text", F.lit(" \n")), *odd):
        documents = documents.unionByName(more)
    taken = ("_class", "_linked", "target", "source_size", "repeats", "key", "toxicity", "_toxicity", "word", "a b")
    return documents.withColumns({c: F.lit(c) for c in taken}).checkpoint()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_keep_columns_and_take_odd_rows(spark, data_root, odd_documents, name, stage):
    tables = f"{data_root}/sf0.001"
    added = ["shard", "slot"] if name == "sharding" else []
    out = stage(spark, odd_documents, tables)
    assert out.columns == [*odd_documents.columns, *added]
    rows = out.collect()
    assert rows and {(r["target"], r["_class"], r["repeats"], r["a b"]) for r in rows} == {("target", "_class", "repeats", "a b")}
    empty = stage(spark, odd_documents.limit(0), tables)
    assert empty.columns == out.columns and empty.isEmpty()
