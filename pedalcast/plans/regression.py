"""Per-district models of daily cyclist counts, trained on the window's earlier years and tested on its last year."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.models import (
    backtest,
    boosting,
    evaluation,
    features,
    forest,
    linear,
    poisson,
)
from pedalcast.models.features import ROW_COLUMNS, TEST, Design
from pedalcast.notices import log, report_findings
from pedalcast.operators.gold import aggregate_daily_counts
from pedalcast.periods import STUDY_HOLDOUT, STUDY_WINDOW, Holdout, Period
from pedalcast.plans.building import (
    current_gold,
    build_gold_after_window,
    build_gold_for_storage,
    resolve_gold_outputs,
)
from pedalcast.schemas import DAILY_KEY, METRICS, require_columns
from pedalcast.session import materialize, empty_dataframe
from pedalcast.sources.folders import store
from pedalcast.sources.inputs import open_inputs
from pedalcast.sources.outputs import Outputs
from pedalcast.sources.stored import CsvTable


def clean_model_rows(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the gold rows that are valid for modelling, with calendar features and their train/test split."""
    return features.build_model_rows(
        current_gold(spark, data_dir, window), Holdout.last_year_of(window)
    )


def district_eligibility(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Report which districts have enough train and test rows to be modelled."""
    return features.district_eligibility(
        clean_model_rows(spark, data_dir, window), Holdout.last_year_of(window)
    )


def design_matrix(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Build the design matrix of 17 regression features for the eligible districts."""
    return _build_current_design_matrix(spark, data_dir, window).rows


def linear_regression(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Fit one least-squares model per district and return the predictions."""
    return _predict(linear.linear_regression, spark, data_dir, window)


def ridge_regression(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Fit one ridge model per district and return the predictions."""
    return _predict(linear.ridge_regression, spark, data_dir, window)


def poisson_regression(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Fit one regularized Poisson model per district and return the predictions."""
    return _predict(poisson.poisson_regression, spark, data_dir, window)


def random_forest(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Fit one random forest per district and return the predictions."""
    return _predict(forest.random_forest, spark, data_dir, window)


def gradient_boosting(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Fit one gradient-boosted tree ensemble per district and return the predictions."""
    return _predict(boosting.gradient_boosting, spark, data_dir, window)


def baseline_metrics(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Compute per-district test metrics for two baselines that ignore weather, as a benchmark for the regressors."""
    model_input_df = materialize(
        clean_model_rows(spark, data_dir, window).select(
            "district", "split", "day_of_week", "amount"
        )
    )
    eligible_df = features.district_eligibility(
        model_input_df, Holdout.last_year_of(window)
    ).filter("eligible")
    metrics_df = evaluation.regression_metrics(
        evaluation.baseline_predictions(model_input_df), ["district", "model"]
    )
    return metrics_df.join(eligible_df, "district", "left_semi")


def ridge_weather_effects(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Estimate each district's change in daily cyclists per weekday and per standard deviation of each weather measure."""
    design = _build_current_design_matrix(spark, data_dir, window)
    return linear.coefficient_table(
        linear.fit_least_squares(design, linear.RIDGE_PENALTY), design.features
    )


def weather_adjusted_growth(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Compute each district's raw and weather-adjusted growth from the training year to the test year."""
    return evaluation.adjusted_growth(ridge_regression(spark, data_dir, window))


def score_new_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Train and save the ridge models, then return predicted and actual counts for the days after the window."""
    inputs = open_inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    train_and_save_ridge_models(
        outputs, current_gold(spark, data_dir, window), Holdout.last_year_of(window)
    )
    return score_with_ridge_models(
        outputs,
        build_gold_after_window(
            inputs, aggregate_daily_counts(inputs.counts()), window
        ),
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Evaluate five regression models per district on the stored gold table and write their test metrics."""
    return publish_metrics(
        resolve_gold_outputs(spark, data_dir, output_dir, window),
        Holdout.last_year_of(window),
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
    districts: Sequence[str] = (),
) -> DataFrame:
    """Rank the stored metrics report by R-squared, optionally filtered to the given districts."""
    return evaluation.leaderboard(
        _get_metrics_report(spark, data_dir, output_dir, window), districts
    )


def clipped_r2_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Return the stored R-squared per district and model, clipped to a minimum of -0.1 for plotting."""
    return evaluation.clipped_r2(
        _get_metrics_report(spark, data_dir, output_dir, window)
    )


def backtest_monthly_retraining(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Backtest ridge models retrained before each month of the test year against models trained only once."""
    return backtest.retrain_monthly(
        clean_model_rows(spark, data_dir, window), Holdout.last_year_of(window)
    )


def publish_boosted_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Train per-district boosted models on the stored gold table, save models and test metrics, and return the tree nodes."""
    outputs = resolve_gold_outputs(spark, data_dir, output_dir, window)
    return train_and_save_boosted_models(outputs, Holdout.last_year_of(window)).select(
        "district", F.inline("nodes")
    )


def score_boosted_stored(spark: SparkSession, output_dir: str) -> DataFrame:
    """Score the clean rows of the stored gold table with the saved boosted models, without retraining."""
    outputs = Outputs(spark, output_dir)
    predictions_df = score_with_boosted_models(
        outputs, features.build_model_rows(outputs.gold.read())
    )
    return predictions_df.select("district", *DAILY_KEY, "amount", "prediction")


def forest_out_of_bag_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Write the random forest's out-of-bag predictions and errors for the training rows of the stored gold table.

    Per-district metrics estimate the error without using the test year, and row-level results show poorly fitted days.
    """
    outputs = resolve_gold_outputs(spark, data_dir, output_dir, window)
    design, encodings_df = prepare_design_matrix(
        outputs.gold.read(), Holdout.last_year_of(window)
    )
    oob_df = outputs.out_of_bag_rows.write(forest.out_of_bag(design).drop("split"))
    predictions_df = oob_df.selectExpr(
        "district", "amount", "oob_prediction AS prediction", f"'{TEST}' AS split"
    ).dropna()
    metrics_df = evaluation.regression_metrics(
        predictions_df, ["district"]
    ).withColumnRenamed("test_rows", "judged_rows")
    _write_metrics_report(
        outputs.out_of_bag_metrics, metrics_df, encodings_df, "out-of-bag"
    )
    return oob_df


def train_and_save_boosted_models(
    outputs: Outputs,
    holdout: Holdout = STUDY_HOLDOUT,
    settings: boosting.Boosting = boosting.Boosting(),
) -> DataFrame:
    """Save one row per eligible district with its fitted trees, encoding and scaling, then evaluate the reloaded models."""
    gold_df = outputs.gold.read()
    design, encodings_df = prepare_design_matrix(gold_df, holdout)
    models_df = outputs.boosted_models.write(
        boosting.fit_ensembles(design, settings).join(encodings_df, "district")
    )
    # Unlike the split filter, the date range predicate is pushed down to the scan, which skips the other months.
    test_df = features.build_model_rows(gold_df, holdout).filter(
        holdout.test.covers("date") & (F.col("split") == TEST)
    )
    predictions_df = score_with_boosted_models(outputs, test_df)
    _write_metrics_report(
        outputs.boosted_metrics,
        evaluation.regression_metrics(predictions_df, ["district"]),
        encodings_df,
        "test",
    )
    return models_df


def score_with_boosted_models(outputs: Outputs, model_input_df: DataFrame) -> DataFrame:
    """Score rows from `build_model_rows` with the saved boosted models, skipping districts without a model."""
    models_df = outputs.boosted_models.read()
    return boosting.apply_ensembles(
        features.encode(model_input_df, models_df.drop("nodes")), models_df
    )


def publish_metrics(
    outputs: Outputs,
    holdout: Holdout = STUDY_HOLDOUT,
    regressors: Mapping[str, evaluation.Regressor] = evaluation.REGRESSORS,
) -> DataFrame:
    """Compare the regressors on the stored gold table and overwrite the metrics report."""
    design, _ = prepare_design_matrix(outputs.gold.read(), holdout)
    metrics_df = evaluation.compare_regressors(design, regressors)
    return outputs.model_metrics.write(
        metrics_df.hint("rebalance").sortWithinPartitions("district", "model")
    )


def read_metrics(outputs: Outputs) -> DataFrame:
    """Read the metrics report, ignoring column case and order, or return an empty DataFrame if it does not exist."""
    if not outputs.model_metrics.exists():
        return empty_dataframe(outputs.spark, METRICS)
    report_df = outputs.model_metrics.read()
    report_df = report_df.toDF(*(name.lower() for name in report_df.columns))
    require_columns(report_df, METRICS.names)
    return report_df.select(
        *(
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in METRICS
        )
    )


def train_and_save_ridge_models(
    outputs: Outputs, gold_df: DataFrame, holdout: Holdout = STUDY_HOLDOUT
) -> DataFrame:
    """Save one row per eligible district with its fitted ridge model, weekday encoding and scaling."""
    design, encodings_df = prepare_design_matrix(gold_df, holdout)
    models_df = linear.fit_least_squares(design, linear.RIDGE_PENALTY)
    return outputs.ridge_models.write(models_df.join(encodings_df, "district"))


def score_with_ridge_models(outputs: Outputs, gold_df: DataFrame) -> DataFrame:
    """Score the clean gold rows with the saved ridge models, skipping districts without a model."""
    models_df = outputs.ridge_models.read()
    design = features.encode(features.build_model_rows(gold_df), models_df)
    return linear.apply_weights(design, models_df).select(
        "district", *DAILY_KEY, "amount", "prediction"
    )


def prepare_design_matrix(
    gold_df: DataFrame, holdout: Holdout = STUDY_HOLDOUT
) -> tuple[Design, DataFrame]:
    """Return the design matrix for the eligible districts' train and test rows, and the encodings used to build it."""
    model_input_df = store(
        features.build_model_rows(gold_df, holdout).filter(F.isnotnull("split"))
    )
    encodings_df = materialize(features.fit_encodings(model_input_df, holdout))
    skipped_df = encodings_df.filter(~F.col("eligible")).select(
        "district", "train_rows", "test_rows"
    )
    report_findings(
        skipped_df,
        f"Skipped districts with fewer than {holdout.min_rows} train or test rows",
    )
    eligible_df = encodings_df.filter("eligible")
    return features.encode(model_input_df, eligible_df), eligible_df


def _write_metrics_report(
    report_table: CsvTable,
    metrics_df: DataFrame,
    eligible_df: DataFrame,
    evaluation_type: str,
) -> None:
    """Overwrite a report with per-district metrics and log any eligible districts that have no metrics."""
    report_df = report_table.write(
        metrics_df.hint("rebalance").sortWithinPartitions("district")
    )
    log.info(
        "The %s R², RMSE and MAE of each district are in %s",
        evaluation_type,
        *report_table.current_paths(),
    )
    report_findings(
        eligible_df.select("district").join(report_df, "district", "left_anti"),
        "Left out fits that failed",
    )


def _get_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None, window: Period
) -> DataFrame:
    """Read the metrics report from `output_dir` without training, or run the model comparison if it is None."""
    if output_dir is None:
        return model_comparison(spark, data_dir, window=window)
    return read_metrics(Outputs(spark, output_dir))


def _build_current_design_matrix(
    spark: SparkSession, data_dir: str, window: Period
) -> Design:
    return prepare_design_matrix(
        build_gold_for_storage(spark, data_dir, window), Holdout.last_year_of(window)
    )[0]


def _predict(
    regressor: evaluation.Regressor, spark: SparkSession, data_dir: str, window: Period
) -> DataFrame:
    return regressor(_build_current_design_matrix(spark, data_dir, window)).select(
        *ROW_COLUMNS, "prediction"
    )
