"""Each stage's decisions take effect, and clean documents pass."""

import corpus_pipeline as pipeline
from lastleg.llm import simhash
from tests.conftest import tables


def test_stages(spark):
    folder = tables("odd")
    source = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == source.columns
        assert 0.6 * docs.count() < kept.count() <= docs.count(), name
        if name == "near_duplicates":
            groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
            assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
        docs = kept
    assert docs.where("text rlike 'AKIA[A-Z0-9]{12}'").count() == 0
    assert pipeline.run(spark, folder).count() == docs.count()


def test_empty_documents(spark):
    docs = spark.read.parquet(tables("odd") + "/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, tables("odd")).collect() == []
