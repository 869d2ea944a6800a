from datetime import date

from pedalcast.plans.regression import prepare_design_matrix
from tests.support import create_df


def test_design_matrix_scan_uses_predicate_pushdown_and_column_pruning(spark, capsys):
    rows = [("a", 1, "IN", date(year, 1, 1), 5, 9.0) for year in (2024, 2025)] * 500
    schema = "district string, site_id int, direction string, date date, amount int, pressure double"
    prepare_design_matrix(create_df(spark, rows, schema))[0].train_only().rows.select(
        "amount"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(split,train)" in plan
        and "ReadSchema: struct<district:string,split:string,amount:bigint>" in plan
    )
