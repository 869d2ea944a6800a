from pedalcast.plans import mining
from tests.support import assert_same_rows


def test_analyzed_table_preserves_gold_month_partitions_without_shuffle(
    spark, outputs, monkeypatch, capsys
):
    key_exprs = (
        "'a' AS district",
        "id AS site_id",
        "'IN' AS direction",
        "DATE'2024-01-01' + int(id % 90) AS date",
    )
    gold_df = outputs.gold.write(
        spark.range(900).selectExpr(
            *key_exprs, "id % 13 AS amount", "sqrt(id) AS pressure"
        )
    )
    original_writer = outputs.analyzed._writer
    monkeypatch.setattr(
        outputs.analyzed, "_writer", lambda df: df.explain() or original_writer(df)
    )
    assert_same_rows(mining.publish_analysis(outputs).select(gold_df.columns), gold_df)
    plan = capsys.readouterr().out
    assert "cluster_label" in plan and "Exchange" not in plan
    february_df = outputs.analyzed.read_partitions(["2024-02"]).select(gold_df.columns)
    assert_same_rows(february_df, gold_df.filter("month(date) = 2"))
