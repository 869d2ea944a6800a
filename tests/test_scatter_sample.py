from pedalcast.plans import mining


def test_scatter_sample_does_not_checkpoint_labelled_rows(
    spark, odd_tables, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    checkpointed_columns = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or original_checkpoint(df),
    )
    assert not mining.pca_scatter_sample(spark, odd_tables.folder).isEmpty()
    assert "pca1" not in checkpointed_columns
