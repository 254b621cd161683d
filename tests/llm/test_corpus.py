"""Held-out accuracy of the classifiers and the whole pipeline on the test tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.conftest import data_root
from tillroll.llm import jobs
from tillroll.llm.tables import read


@pytest.mark.parametrize("job,label,least", [(jobs.document_quality, "quality", 0.95), (jobs.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, job, label, least):
    tables = str(data_root() / "sf0.01")
    scored = job(spark, tables).filter("held_out").join(read(spark, tables, "labels"), "doc_id").collect()
    assert len(scored) > 50
    assert sum(r["predicted"] == r[label] for r in scored) >= least * len(scored)


def test_pipeline_keeps_columns_and_shrinks(spark, tables_odd):
    docs = read(spark, tables_odd, "documents")
    columns, before = docs.dtypes, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, tables_odd), "stage")
        assert docs.dtypes == columns and 0 < (now := docs.count()) <= before
        before = now
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables_odd)
    assert packed.select("doc_id").distinct().count() == before
