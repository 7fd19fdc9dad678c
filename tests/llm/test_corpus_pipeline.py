"""The stages in turn on a small corpus."""

import corpus_pipeline


def test_stages_keep_the_columns_and_run_gives_tokens(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, odd)
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    rows = corpus_pipeline.run(spark, odd)
    assert rows.where("n_tokens != size(ids)").count() == 0 < rows.count()
