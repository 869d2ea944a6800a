from functools import reduce

import numpy as np

from pedalcast.models import kmeans
from pedalcast.models.analysis import Analysis
from pedalcast.models.moments import Moments
from tests.support import with_read_counter


def test_scaling_pca_and_infinity_check_share_single_scan(spark):
    df, read_counter = with_read_counter(
        spark.range(500, numPartitions=3).selectExpr(
            "id AS a", "sqrt(id) AS b", "0.1D AS c"
        )
    )
    analysis = Analysis(df, list("abc"))
    correlation = np.corrcoef(np.arange(500), np.sqrt(np.arange(500)))[0, 1]
    np.testing.assert_allclose(
        analysis.projection.explained_pct,
        [50 + 50 * correlation, 50 - 50 * correlation],
    )
    assert (
        analysis.scaling.mean[2],
        analysis.scaling.scale[2],
        read_counter.value,
    ) == (0.1, 1.0, 500)


def test_merged_moments_are_numerically_stable_with_large_mean():
    base_values = np.random.default_rng(0).integers(100, size=(2, 1000)).astype(float)
    values = np.hstack([base_values + [[1e15], [0]], [[np.inf, 1], [1, np.nan]]])
    moments = reduce(
        Moments.merged,
        map(Moments.of, np.split(values, [0, 1, 300, 300, 1000], axis=1)),
    )
    assert (moments.rows, moments.left_out) == (1000, 2)
    np.testing.assert_allclose(
        moments.mean, base_values.mean(axis=1) + [1e15, 0], rtol=1e-14
    )
    np.testing.assert_allclose(
        moments.scatter / 1000, np.cov(base_values, ddof=0), rtol=1e-12
    )


def test_equidistant_point_is_assigned_only_to_first_centroid():
    points = np.array([[0.0], [1.0], [2.0]])
    centroids = np.array([[[0.0], [2.0], [2.0]]])
    assert kmeans._cluster_sums(points, np.ones(3), centroids)[0, :, 0].tolist() == [
        2,
        1,
        0,
    ]
