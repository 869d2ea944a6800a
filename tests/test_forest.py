from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from pedalcast.models import bootstrap
from pedalcast.models.bootstrap import bootstrap_draws
from pedalcast.notices import NoInputError
from pedalcast.plans import regression, regression_sql
from pedalcast.plans.building import current_gold
from tests.support import assert_same_rows, collect_sorted_rows
from tests.test_regression import get_feature_names, reference_metrics


@pytest.mark.parametrize("rows", [1, 7, 100_003])
def test_bootstrap_draws_sum_to_row_count_regardless_of_partitioning(rows):
    draws = bootstrap_draws(42, 3, rows, 0, rows)
    bounds = [
        0,
        *sorted(np.random.default_rng(0).integers(rows + 1, size=9).tolist()),
        rows,
    ]
    partition_draws = [
        bootstrap_draws(42, 3, rows, start, stop) for start, stop in pairwise(bounds)
    ]
    assert draws.sum() == len(draws) == rows and np.array_equal(
        np.concatenate(partition_draws), draws
    )


def test_draws_are_multinomial_and_independent_between_trees(monkeypatch):
    monkeypatch.setattr(bootstrap, "DRAWN_TOGETHER", 2)
    draws = np.array([bootstrap_draws(42, tree, 7, 0, 7) for tree in range(8000)])
    np.testing.assert_allclose(draws.mean(axis=0), 1, atol=0.04)
    np.testing.assert_allclose(np.cov(draws.T), np.eye(7) - 1 / 7, atol=0.05)
    assert abs(np.cov(draws[1:].ravel(), draws[:-1].ravel())[0, 1]) < 0.02


def test_bootstrap_samples_row_range_without_materializing_all_draws():
    assert bootstrap_draws(
        42, 0, 10**12, 5 * 10**11, 5 * 10**11 + 10**5
    ).mean() == pytest.approx(1, abs=0.02)


def test_out_of_bag_audit_satisfies_invariants_and_reports_district_metrics(
    spark, odd_tables, outputs
):
    with pytest.raises(NoInputError):
        regression.forest_out_of_bag_audit(
            spark, odd_tables.folder, outputs.folder.path
        )
    outputs.gold.write(current_gold(spark, odd_tables.folder))
    audit = (
        regression.forest_out_of_bag_audit(
            spark, odd_tables.folder, outputs.folder.path
        )
        .toArrow()
        .to_pandas()
    )
    assert_same_rows(
        regression.forest_out_of_bag_audit(spark, odd_tables.folder), audit
    )

    train = odd_tables.frame(regression_sql.DESIGN_MATRIX).query("split == 'train'")
    key_columns = list(audit)[:5]
    assert_same_rows(audit[key_columns], train[key_columns])
    amounts_by_features = train.groupby(["district", *get_feature_names(train)]).amount
    ranges = train.assign(
        least=amounts_by_features.transform("min"),
        most=amounts_by_features.transform("max"),
    ).groupby(key_columns)
    audit_with_bounds = audit.join(
        ranges.agg({"least": "min", "most": "max"}), key_columns
    )
    assert audit_with_bounds.in_bag_prediction.between(
        audit_with_bounds.least, audit_with_bounds.most
    ).all()
    for (district, rows), metrics_row in zip(
        audit.groupby("district"),
        collect_sorted_rows(outputs.out_of_bag_metrics.read()),
    ):
        assert rows.draws.sum() == 100 * len(rows) and 35 < rows.oob_trees.mean() < 39
        assert rows.oob_prediction.between(rows.amount.min(), rows.amount.max()).all()
        expected = [len(rows), *reference_metrics(rows.amount, rows.oob_prediction)]
        assert metrics_row[0] == district and list(
            map(float, metrics_row[1:])
        ) == pytest.approx(expected)
