import numpy as np
import pytest

from pedalcast.models.isolation import IsolationForest
from pedalcast.models.trees import QuickScorer


@pytest.mark.parametrize("width", [1, 2, 256])
def test_quick_scorer_matches_tree_traversal(width):
    rng = np.random.default_rng(width)
    split_features = rng.integers(0, 12, (5, width))
    leaf_values = rng.random((5, width))
    split_thresholds = np.where(
        rng.random((5, width)) < 0.05, np.inf, rng.normal(size=(5, width)).round(1)
    )
    # Round to the same precision as the thresholds so that many values fall exactly on a split boundary.
    points = rng.normal(size=(1000, 12)).round(1)
    expected = np.zeros(1000)
    for features, thresholds, values in zip(
        split_features, split_thresholds, leaf_values
    ):
        node = np.ones(1000, int)
        while node[0] < width:
            node = 2 * node + (
                points[np.arange(1000), features[node]] > thresholds[node]
            )
        expected += values[node - width]
    np.testing.assert_allclose(
        QuickScorer(split_features, split_thresholds, leaf_values, 12)(points.T),
        expected,
        rtol=1e-13,
    )


def test_isolation_forest_scores_single_feature(spark):
    forest = IsolationForest.fit(np.random.default_rng(0).normal(size=(300, 1)))
    inlier, outlier = (
        spark.range(2).selectExpr("9D * id AS z").select(forest.score(["z"])).collect()
    )
    assert 0 < inlier[0] < outlier[0] <= 1
