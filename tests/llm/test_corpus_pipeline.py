import os

import corpus_pipeline
from reviewlens.sources.tables import load_table

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_every_stage_keeps_the_columns_and_most_documents(spark):
    docs = load_table(spark, TABLES, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, TABLES)
        assert kept.columns == docs.columns, name
        assert 0.8 * docs.count() <= kept.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), TABLES).count() == 0, name
        docs = kept


def test_run_encodes_what_is_left(spark):
    result = corpus_pipeline.run(spark, TABLES)
    assert result.columns == ["doc_id", "ids", "exact"]
    assert result.where("not exact").count() == 0
    assert result.count() == result.distinct().count()
