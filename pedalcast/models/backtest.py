"""Expanding-window backtest that retrains each district's ridge model before every test month.

Each training set is the previous one plus one month of data. The rows are therefore aggregated once into
cross-products per district and month, and every model is solved from their cumulative sum. The observed weekdays,
feature means and scales are all derived from the same sums.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from pedalcast.functions.calendar import DAY_NAMES, year_month
from pedalcast.models.evaluation import regression_metrics
from pedalcast.models.features import NUMERIC_CALENDAR_FEATURES, TEST
from pedalcast.models.linear import RIDGE_PENALTY, cross_products, solve
from pedalcast.operators.joins import skewed_lookup_join
from pedalcast.periods import STUDY_HOLDOUT, Holdout
from pedalcast.schemas import require_measures, schema
from pedalcast.session import materialize

# Sentinel `test_month` for rows before the test period. It sorts before all real months.
INITIAL_TRAIN_PERIOD = ""
MONTHLY_MODEL_SCHEMA = schema(
    district=StringType(),
    test_month=StringType(),
    train_rows=LongType(),
    model=ArrayType(DoubleType()),
    frozen_model=ArrayType(DoubleType()),
)


def retrain_monthly(
    df: DataFrame, holdout: Holdout = STUDY_HOLDOUT, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Return backtest metrics for each district and `test_month` with enough preceding `train_rows`.

    `df` is the output of `build_model_rows`. `bias` is the mean of prediction minus amount. `frozen_rmse` is the same
    month's RMSE for the model fitted only on the initial training period, or null if the district is ineligible for it.
    """
    numeric_cols = [*require_measures(df), *NUMERIC_CALENDAR_FEATURES]
    test_month = (
        F.when(F.col("split") == TEST, year_month("date"))
        .otherwise(INITIAL_TRAIN_PERIOD)
        .alias("test_month")
    )
    selected_cols = [
        "district",
        "split",
        "date",
        "amount",
        "day_of_week",
        test_month,
        *numeric_cols,
    ]
    df = materialize(df.where(F.col("date") <= holdout.test.end).select(selected_cols))

    # Shift features by the district's first row so constants become exactly 0 and large means cause no precision loss.
    first_row = F.min(F.struct("date", F.array(*numeric_cols).alias("origin")))[
        "origin"
    ].alias("origin")
    with_origin_df = skewed_lookup_join(
        df, materialize(df.groupBy("district").agg(first_row)), ["district"], "inner"
    )
    day_dummies = [
        (F.col("day_of_week") == day).cast("double") for day in sorted(DAY_NAMES)
    ]
    terms = [
        F.lit(1.0),
        *day_dummies,
        *(F.col(name) - F.get("origin", i) for i, name in enumerate(numeric_cols)),
    ]

    def fit_district(monthly_sums: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _fit_monthly_models(monthly_sums, holdout.min_rows, penalty),
            to_arrow_schema(MONTHLY_MODEL_SCHEMA),
        )

    def predict(model_col: str) -> Column:
        return sum(term * F.get(model_col, i) for i, term in enumerate(terms))

    key_cols = ["district", "test_month"]
    sums_df = cross_products(with_origin_df, F.array(*terms, "amount"), key_cols)
    models_df = materialize(
        sums_df.groupBy("district").applyInArrow(fit_district, MONTHLY_MODEL_SCHEMA)
    )
    predictions_df = skewed_lookup_join(
        with_origin_df, models_df, key_cols, "inner"
    ).withColumn("prediction", predict("model"))
    bias = F.avg(F.col("prediction") - F.col("amount")).alias("bias")
    frozen_rmse = F.sqrt(F.avg((predict("frozen_model") - F.col("amount")) ** 2)).alias(
        "frozen_rmse"
    )
    metrics_df = regression_metrics(
        predictions_df, [*key_cols, "train_rows"], bias, frozen_rmse
    )
    return metrics_df.select(
        *key_cols,
        "train_rows",
        "test_rows",
        "bias",
        "r2_score",
        "rmse",
        "mae",
        "frozen_rmse"
    )


def _fit_monthly_models(
    monthly_sums: pa.Table, min_rows: int, penalty: float
) -> list[dict]:
    """Fit one district's models as `MONTHLY_MODEL_SCHEMA` records. Element 0 of each month's sums is its row count."""
    sums_by_month = {
        row["test_month"]: np.array(row["sums"])
        for row in monthly_sums.sort_by("test_month").to_pylist()
    }
    train_sums = sums_by_month.pop(
        INITIAL_TRAIN_PERIOD, np.zeros(len(monthly_sums["sums"][0]))
    )
    is_eligible = (
        min(train_sums[0], sum(sums[0] for sums in sums_by_month.values())) >= min_rows
    )
    common_fields = {
        "district": monthly_sums["district"][0].as_py(),
        "frozen_model": _fit_ridge(train_sums, penalty) if is_eligible else None,
    }
    models = []
    for month, sums in sums_by_month.items():
        if train_sums[0] >= min_rows:
            models.append(
                {
                    **common_fields,
                    "test_month": month,
                    "train_rows": int(train_sums[0]),
                    "model": _fit_ridge(train_sums, penalty),
                }
            )
        train_sums = train_sums + sums
    return models


def _fit_ridge(flat_sums: np.ndarray, penalty: float) -> np.ndarray | None:
    """Fit ridge on the encoded, standardized terms and return the intercept and coefficients on the input scale."""
    if not np.isfinite(flat_sums).all():
        return None
    sums = flat_sums.reshape(round(len(flat_sums) ** 0.5), -1)
    means = sums[0] / sums[0, 0]
    day_slice = slice(1, 1 + len(DAY_NAMES))
    variances = np.diag(sums) / sums[0, 0] - means**2
    scale_factors = np.where(variances > 0, variances, 1) ** -0.5
    # The alphabetically first observed weekday is the reference category. The intercept and the target are not scaled.
    scale_factors[day_slice], scale_factors[[0, -1]] = (
        np.cumsum(means[day_slice] > 0) > 1,
        1,
    )
    coefficients = solve(sums * np.outer(scale_factors, scale_factors), penalty)
    return None if coefficients is None else coefficients * scale_factors[:-1]
