from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from pedalcast.models import backtest, features
from pedalcast.models.features import ROW_COLUMNS, Design
from pedalcast.notices import NoInputError
from pedalcast.periods import STUDY_HOLDOUT
from pedalcast.plans import regression, regression_sql
from pedalcast.plans.building import build_gold, current_gold
from pedalcast.schemas import MEASURES, MissingColumnsError
from pedalcast.session import materialize
from pedalcast.settings import configured
from pedalcast.sources.folders import store
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, create_df


def get_feature_names(design: pd.DataFrame) -> list[str]:
    return [name for name in design if name.startswith(("dow_", "z_"))]


def fit_each_district(design: pd.DataFrame, penalty: float) -> dict[str, np.ndarray]:
    return {
        district: brute_force.least_squares(
            group[get_feature_names(design)].to_numpy(),
            group.amount.to_numpy(),
            penalty,
        )
        for district, group in design[design.split == "train"].groupby("district")
    }


def predict_each_district(
    design: pd.DataFrame, models: dict[str, np.ndarray]
) -> pd.DataFrame:
    coefficients = np.array([models[district] for district in design.district])
    prediction = coefficients[:, 0] + (
        coefficients[:, 1:] * design[get_feature_names(design)].to_numpy()
    ).sum(axis=1)
    return design[list(ROW_COLUMNS)].assign(prediction=prediction)


def make_synthetic_rows(
    rows_per_district: dict[str, int], seed: int = 0
) -> pd.DataFrame:
    """Generate Poisson counts whose mean rises with `z_warmth` and halves on `dow_off` days; `z_noise` has no effect."""
    rng = np.random.default_rng(seed)
    district = np.repeat(list(rows_per_district), list(rows_per_district.values()))
    warmth, noise = rng.normal(size=(2, len(district))).round(2)
    is_day_off = (rng.random(len(district)) < 0.3).astype(np.int32)
    return pd.DataFrame(
        {
            "id": np.arange(len(district)),
            "district": district,
            "split": np.where(np.arange(len(district)) % 2, "test", "train"),
            "amount": rng.poisson(100 * np.exp(0.4 * warmth) * 0.5**is_day_off),
            "dow_off": is_day_off,
            "z_warmth": warmth,
            "z_noise": noise,
        }
    )


def create_design(spark, pdf: pd.DataFrame, num_partitions: int = 3) -> Design:
    repartitioned_df = spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(num_partitions)
    return Design(materialize(repartitioned_df), get_feature_names(pdf))


def collect_predictions(regressor, design: Design) -> pd.DataFrame:
    return regressor(design).toArrow().sort_by("id").to_pandas()


def reference_metrics(
    y_true: pd.Series, y_pred: np.ndarray
) -> tuple[float, float, float]:
    mse = ((y_pred - y_true) ** 2).mean()
    r2_score = 1 - mse / y_true.var(ddof=0) if np.ptp(y_true) else float(mse < 1e-12)
    return r2_score, mse**0.5, (y_pred - y_true).abs().mean()


def reference_ridge_predictions(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    """Return ridge predictions for `test`, fitting the encoding, scaling and coefficients on `train` only."""
    numeric_columns = [*MEASURES, "is_weekend", "month"]
    day_categories = sorted(set(train.day_of_week))[1:]
    scale = (
        train[numeric_columns]
        .std(ddof=0)
        .where(train[numeric_columns].nunique() > 1, 1)
    )
    x_train, x_test = (
        np.column_stack(
            [
                *(pdf.day_of_week == day for day in day_categories),
                (pdf[numeric_columns] - train[numeric_columns].mean()) / scale,
            ]
        )
        for pdf in (train, test)
    )
    coefficients = brute_force.least_squares(x_train, train.amount.to_numpy(), 1.0)
    return coefficients[0] + x_test @ coefficients[1:]


def compute_holdout_r2(predictions: pd.DataFrame) -> float:
    test = predictions[predictions.split == "test"]
    return 1 - ((test.prediction - test.amount) ** 2).mean() / test.amount.var(ddof=0)


@pytest.mark.parametrize("dataset", ["tables", "odd_tables"])
@pytest.mark.parametrize(
    "job, penalty",
    [(regression.linear_regression, 0.0), (regression.ridge_regression, 1.0)],
)
def test_least_squares_matches_numpy(spark, request, dataset, job, penalty):
    data = request.getfixturevalue(dataset)
    design = data.frame(regression_sql.DESIGN_MATRIX)
    assert_same_rows(
        job(spark, data.folder),
        predict_each_district(design, fit_each_district(design, penalty)),
        1e-7,
    )


def test_ridge_effects_match_model_coefficients(spark, odd_tables):
    design = odd_tables.frame(regression_sql.DESIGN_MATRIX)
    expected = [
        (district, term, coefficient)
        for district, coefficients in fit_each_district(design, 1.0).items()
        for term, coefficient in zip(
            ["intercept", *get_feature_names(design)], coefficients
        )
    ]
    effects = (
        regression.ridge_weather_effects(spark, odd_tables.folder).toArrow().to_pandas()
    )
    assert_same_rows(
        effects, pd.DataFrame(expected, columns=["district", "term", "coefficient"])
    )
    assert (effects[effects.term == "z_pressure"].coefficient == 0).all()


@pytest.mark.parametrize("dataset", ["tables", "odd_tables"])
def test_saved_models_score_post_window_days(spark, request, dataset):
    data = request.getfixturevalue(dataset)
    models = fit_each_district(data.frame(regression_sql.DESIGN_MATRIX), 1.0)
    expected = predict_each_district(
        data.frame(regression_sql.POST_WINDOW_DESIGN_MATRIX), models
    )
    assert_same_rows(
        regression.score_new_days(spark, data.folder),
        expected.drop(columns="split"),
        1e-7,
    )


def test_weather_adjusted_growth_uses_ridge_predictions(spark, odd_tables):
    design = odd_tables.frame(regression_sql.DESIGN_MATRIX)
    predictions = predict_each_district(design, fit_each_district(design, 1.0))
    means = predictions.pivot_table(["amount", "prediction"], "district", "split")
    train_mean = means.amount.train
    test_mean = means.amount.test
    expected_mean = means.prediction.test
    growth = pd.DataFrame(
        {
            "train_mean": train_mean,
            "test_mean": test_mean,
            "expected_mean": expected_mean,
        }
    )
    growth = growth.assign(
        raw_ratio=test_mean / train_mean, adjusted_ratio=test_mean / expected_mean
    ).reset_index()
    assert_same_rows(
        regression.weather_adjusted_growth(spark, odd_tables.folder), growth
    )


@pytest.mark.parametrize(
    "job", [regression.random_forest, regression.gradient_boosting]
)
def test_tree_models_are_competitive_with_linear_baselines(spark, tables, job):
    def compute_train_sse(pdf: pd.DataFrame) -> float:
        return pdf.query("split == 'train'").eval("(prediction - amount) ** 2").sum()

    def compute_median_test_correlation(pdf: pd.DataFrame) -> float:
        district_groups = (
            group for _, group in pdf.query("split == 'test'").groupby("district")
        )
        non_constant_groups = (
            group
            for group in district_groups
            if group.prediction.std() and group.amount.std()
        )
        return np.median(
            [group.prediction.corr(group.amount) for group in non_constant_groups]
        )

    design = tables.frame(regression_sql.DESIGN_MATRIX)
    ols_predictions, ridge_predictions = (
        predict_each_district(design, fit_each_district(design, penalty))
        for penalty in (0.0, 1.0)
    )
    tree_predictions = job(spark, tables.folder).toArrow().to_pandas()
    assert_same_rows(tree_predictions[list(ROW_COLUMNS)], design[list(ROW_COLUMNS)])
    assert compute_train_sse(tree_predictions) <= compute_train_sse(ols_predictions)
    assert compute_median_test_correlation(
        tree_predictions
    ) >= 0.75 * compute_median_test_correlation(ridge_predictions)


def test_split_and_eligibility_boundaries(spark):
    def make_daily_rows(district: str, start: date, count: int) -> list[tuple]:
        return [
            (district, 1, "IN", start + timedelta(offset % 300), 5, 9.0)
            for offset in range(count)
        ]

    train_start = date(2024, 1, 1)
    test_start = date(2025, 1, 1)
    boundary_dates = [
        date(2023, 12, 31),
        date(2024, 12, 31),
        date(2025, 12, 31),
        date(2026, 1, 1),
    ]
    rows = (
        make_daily_rows("full", train_start, 500)
        + make_daily_rows("full", test_start, 500)
        + make_daily_rows("short", train_start, 500)
        + make_daily_rows("short", test_start, 499)
    )
    rows += [row for day in boundary_dates for row in make_daily_rows("edges", day, 1)]
    schema = "district string, site_id int, direction string, date date, amount int, pressure double"
    gold = create_df(spark, rows, schema)
    assert collect_sorted_rows(
        features.district_eligibility(features.build_model_rows(gold))
    ) == [
        ("edges", 1, 1, False),
        ("full", 500, 500, True),
        ("short", 500, 499, False),
    ]
    assert regression.prepare_design_matrix(gold)[0].features[6:] == [
        "z_pressure",
        "z_is_weekend",
        "z_month",
    ]
    with pytest.raises(MissingColumnsError):
        features.build_model_rows(gold.drop("pressure"))


def test_all_skipped_districts_are_written_to_findings_table(spark, tmp_path, caplog):
    rows = [(f"d{i:02d}", 1, "IN", date(2024, 1, 1), 5, 9.0) for i in range(25)]
    schema = "district string, site_id int, direction string, date date, amount int, pressure double"
    gold = create_df(spark, rows, schema)
    with configured(spark, findings_dir=str(tmp_path)):
        regression.prepare_design_matrix(gold)
    (findings_path,) = map(str, tmp_path.iterdir())
    assert findings_path in caplog.text and "(25)" in caplog.text
    assert collect_sorted_rows(spark.read.parquet(findings_path)) == [
        (row[0], 1, 0) for row in rows
    ]


@pytest.mark.parametrize("dataset, min_rows", [("tables", 500), ("odd_tables", 800)])
def test_monthly_retraining_matches_full_refit_for_each_month(
    spark, request, dataset, min_rows
):
    data = request.getfixturevalue(dataset)
    expected = []
    for district, group in data.frame(regression_sql.MODEL_ROWS).groupby("district"):
        months = group.date.astype(str).str[:7]
        is_eligible = (
            min((group.split == "train").sum(), (group.split == "test").sum())
            >= min_rows
        )
        for month, test in group[months >= "2025"].groupby(months):
            if len(train := group[months < month]) >= min_rows:
                refit_predictions = reference_ridge_predictions(train, test)
                split_sizes = (len(train), len(test))
                frozen_rmse = (
                    reference_metrics(
                        test.amount,
                        reference_ridge_predictions(group[months < "2025"], test),
                    )[1]
                    if is_eligible
                    else None
                )
                bias = (refit_predictions - test.amount).mean()
                expected.append(
                    (
                        district,
                        month,
                        *split_sizes,
                        bias,
                        *reference_metrics(test.amount, refit_predictions),
                        frozen_rmse,
                    )
                )
    holdout = replace(STUDY_HOLDOUT, min_rows=min_rows)
    result = backtest.retrain_monthly(
        regression.clean_model_rows(spark, data.folder), holdout
    )
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns), 1e-7)
    assert {row[-1] is None for row in expected} == {True, False}


def test_publish_metrics_requires_gold_table_with_measure_column(
    spark, odd_tables, outputs
):
    with pytest.raises(NoInputError):
        regression.publish_metrics(outputs)
    outputs.gold.write(current_gold(spark, odd_tables.folder).drop(*MEASURES))
    with pytest.raises(MissingColumnsError):
        regression.publish_metrics(outputs)
