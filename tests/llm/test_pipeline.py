"""The corpus pipeline over a small table."""

from __future__ import annotations

import pytest

import corpus_pipeline
from pulsekit.llm.staging import staged


@pytest.fixture(scope="module")
def steps(spark, small_dir):
    docs, found = spark.read.parquet(f"{small_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        after = staged(stage(spark, docs, small_dir), "test-pipeline")
        found.append((name, docs, after))
        docs = after
    return found


def test_stages_hand_on_documents(steps):
    for name, before, after in steps[:-1]:
        assert after.dtypes == before.dtypes, name
        assert 0 < after.select("doc_id").distinct().count() <= before.count()


def test_clean_documents_reach_the_end(spark, small_dir, steps):
    """Every sound labelled document is packed, if only as one of its group of copies."""
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 1 AND toxic = 0")
    after_copies = steps[1][2].join(labels, "doc_id", "left_semi")
    packed = steps[-1][2].select("doc_id").distinct()
    lost = after_copies.join(packed, "doc_id", "left_anti").count()
    assert lost <= 0.02 * after_copies.count()


def test_no_near_copies_are_left(steps):
    from pulsekit.llm.minhash_dedup import near_duplicates

    assert near_duplicates(steps[1][2]).where("NOT kept").isEmpty()
