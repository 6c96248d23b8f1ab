"""The pipeline's stages, each on its own and one after another."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_sequences(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.dtypes == docs.dtypes, name
        assert 0 < out.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), root).count() == 0, name
    packed = corpus_pipeline.run(spark, root)
    assert packed.where("offset + length > 1024").count() == 0 < packed.count()


def test_repeated_rows_and_missing_values(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    schema = spark.read.parquet(f"{root}/documents.parquet").schema
    rows = [(1, "a text of its own with enough words", "en", None, None)] * 2 + [(None, None, None, None, None), (2, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = {r.doc_id for r in stage(spark, docs, root).collect()}
        assert got == {1, 2, None}, name
