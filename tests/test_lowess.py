import numpy as np
import pyarrow as pa
import pytest

from pedalcast.operators.lowess import fit_approximate_lowess, fit_lowess_by_series
from pedalcast.plans import (
    building_sql,
    dashboard,
    dashboard_sql,
    network,
    network_sql,
    studies,
    studies_sql,
)
from tests import brute_force
from tests.support import assert_same_rows


def assert_close_to_exact_trend(trend: pa.Table, x: np.ndarray, y: np.ndarray) -> None:
    anchor, position, fitted = trend.sort_by("anchor").columns
    assert anchor.to_pylist() == list(range(50))
    np.testing.assert_allclose(position, np.linspace(x.min(), x.max(), 50))
    np.testing.assert_allclose(
        fitted,
        brute_force.lowess(x, y, position.to_numpy()),
        atol=0.01 * np.abs(y).mean(),
    )


@pytest.mark.parametrize("dataset", ["tiny_tables", "odd_tables"])
@pytest.mark.parametrize(
    "job, points_sql, series",
    [
        (network.lowess_trend, network_sql.WEATHER_POINTS, "weather_variable"),
        (
            dashboard.selection_weather_trend,
            dashboard_sql.SELECTION_SCATTER,
            "selection_id",
        ),
        (studies.district_lowess_trend, studies_sql.DISTRICT_SCATTER, "district"),
    ],
    ids=["measures", "selections", "districts"],
)
def test_trends_match_reference_lowess(
    spark, request, dataset, job, points_sql, series
):
    tables = request.getfixturevalue(dataset)
    trend = job(spark, tables.folder).toArrow()
    assert_same_rows(trend.drop_columns("fitted"), tables.query(points_sql))
    for _, points in trend.to_pandas().groupby(series):
        expected = brute_force.lowess(
            points.weather_value.to_numpy(), points.amount.to_numpy()
        )
        np.testing.assert_allclose(points.fitted, expected, rtol=1e-7, atol=1e-7)


def test_lowess_handles_short_tied_and_collinear_series(spark):
    rng = np.random.default_rng(0)
    series = [
        (np.arange(30.0), 2 * np.arange(30.0) + 1),
        (np.zeros(5), np.array([1.0, 2, 3, 4, 100])),
    ]
    for size in rng.integers(2, 14, 300):
        series.append(
            (rng.integers(0, 6, size) * 1.5, rng.integers(0, 50, size) ** 2.0)
        )
    x, y = (np.concatenate(values) for values in zip(*series))
    points = pa.table(
        {
            "id": np.repeat(np.arange(len(series)), [len(x) for x, _ in series]),
            "x": x,
            "y": y,
        }
    )
    smoothed = (
        fit_lowess_by_series(spark.createDataFrame(points), "x", "y", ["id"])
        .toArrow()
        .to_pandas()
    )
    np.testing.assert_allclose(
        smoothed.query("id == 0").fitted, smoothed.query("id == 0").y
    )
    for _, rows in smoothed.groupby("id"):
        np.testing.assert_allclose(
            rows.fitted,
            brute_force.lowess(rows.x.to_numpy(), rows.y.to_numpy()),
            atol=1e-6,
        )


def test_approximate_lowess_is_close_to_exact_fit(spark, tiny_tables):
    points = tiny_tables.frame(
        f"SELECT temp_max, amount FROM ({building_sql.GOLD}) WHERE temp_max IS NOT NULL"
    )
    trend = network.approx_row_trend(spark, tiny_tables.folder).toArrow()
    assert_close_to_exact_trend(
        trend, points.temp_max.to_numpy(), points.amount.to_numpy()
    )


def test_approximate_lowess_handles_skew_and_outliers(spark):
    rng = np.random.default_rng(0)
    x = np.concatenate([np.full(1000, 12.0), rng.normal(15, 7, 2000), [99.0]])
    y = rng.poisson(40 + 8 * np.abs(x)) * np.where(rng.random(len(x)) < 0.02, 50, 1)
    trend = fit_approximate_lowess(
        spark.createDataFrame(pa.table({"warmth": x, "riders": y})), "warmth", "riders"
    )
    assert_close_to_exact_trend(trend.toArrow(), x, y)


@pytest.mark.parametrize("rows", [0, 3])
def test_approximate_lowess_requires_two_distinct_x_values(spark, rows):
    assert fit_approximate_lowess(
        spark.range(rows).selectExpr("5D AS x", "id AS y"), "x", "y"
    ).isEmpty()
