"""The corpus pipeline on odd tables, and the jobs over stored tables."""

from __future__ import annotations

import pytest

from starforge.llm import jobs
from starforge.session import scratch_folder

from .conftest import PROSE

pipeline = pytest.importorskip("corpus_pipeline")


def through(spark, docs):
    sizes = []
    for _, stage in pipeline.STAGES:
        folder = scratch_folder(spark, "stage")
        out = stage(spark, docs, "unused")
        if stage is not pipeline.STAGES[-1][1]:
            assert out.columns == docs.columns and [t for _, t in out.dtypes] == [t for _, t in docs.dtypes]
        out.write.parquet(folder)
        docs = spark.read.parquet(folder)
        sizes.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    return docs, sizes


def test_stages(spark, odd_docs, no_docs, make_docs, tokenizers_dir):
    # An invented password, a copy, a near copy and two bad documents.
    other = " ".join(reversed(PROSE.split())) + "."
    long = " ".join(f"{w}{i}" for i in range(40) for w in PROSE.split())
    texts = {1: f"{other} password: opensesame1", 2: long, 3: long, 4: long.replace("Tuesday7", "Monday7"), 5: "short", 6: None}
    packed, kept = through(spark, make_docs(texts))
    assert kept[0] == {1, 2, 3, 4} and kept[1] == kept[2] == kept[3] == {1, 2}
    assert packed.count() >= 2
    _, kept = through(spark, odd_docs)
    assert {4} <= kept[1] and not {1, 2, 3, 5, 6, 7} & kept[1]
    assert through(spark, no_docs)[0].count() == 0


@pytest.mark.parametrize("job", [jobs.document_token_counts, jobs.document_quality, jobs.document_secrets,
                                 jobs.document_near_duplicates, jobs.document_fingerprints, jobs.document_token_files,
                                 jobs.document_segmentations])
def test_each_document_has_its_row(spark, odd_dir, tokenizers_dir, job):
    found, documents = job(spark, odd_dir), spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert found.count() == documents.count()
    assert found.select("doc_id").exceptAll(documents.select("doc_id")).isEmpty()


def test_pipeline_runs_on_stored_documents(spark, odd_dir, tokenizers_dir):
    packed = pipeline.run(spark, odd_dir)
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").isEmpty()
    assert packed.count() > 0
