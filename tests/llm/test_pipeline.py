import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_token_ids(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and 0.5 * before < docs.count() <= before
    result = corpus_pipeline.run(spark, folder)
    assert result.count() == docs.count() and result.filter("size(ids) != n_tokens").isEmpty()
