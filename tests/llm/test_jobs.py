"""The corpus jobs and the pipeline on small tables."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import jobs

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
JOBS = {
    jobs.line_dedup: "documents", jobs.secret_scan: "documents", jobs.shard_plan: "documents", jobs.source_mix: "documents",
    jobs.toxicity: "documents", jobs.quality_rules: "documents", jobs.url_verdicts: "pages",
}


@pytest.mark.parametrize("root", [ROOT, ODD])
def test_one_row_for_each_row(spark, root):
    for job, name in JOBS.items():
        assert job(spark, root).count() == jobs.table(spark, root, name).count(), job.__name__


@pytest.mark.parametrize("root", [ROOT, ODD])
def test_searches_and_packing_run(spark, root):
    ids = jobs.table(spark, root, "documents").where("doc_id IS NOT NULL").select("doc_id").distinct().count()
    assert jobs.similar_documents(spark, root).count() == ids
    assert jobs.vector_neighbours(spark, root).where("rank = 1").count() > 0
    packed = jobs.packed_sequences(spark, root)
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n <> 1024").count()
    assert full <= 1


def test_pipeline(spark):
    docs = jobs.table(spark, ROOT, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, ROOT)
        assert after.schema.names == docs.schema.names and after.count() > 0, name
        docs = spark.createDataFrame(after.collect(), docs.schema)
    lengths = defaultdict(int)
    for r in corpus_pipeline.run(spark, ROOT).collect():
        lengths[r.sequence_id] += r.length
    assert sum(n != 1024 for n in lengths.values()) <= 1
