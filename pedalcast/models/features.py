"""Build regression features from the gold table, fitting encoding and scaling per district on training rows only."""

from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.calendar import DAY_NAMES, day_name, is_weekend
from pedalcast.models.scaling import scaling_aggregates
from pedalcast.models.vectors import is_finite
from pedalcast.operators.cleaning import filter_clean_rows
from pedalcast.operators.joins import broadcast_if_small
from pedalcast.periods import STUDY_HOLDOUT, Holdout
from pedalcast.schemas import DAILY_KEY, MEASURES, require_measures
from pedalcast.session import materialize

TRAIN = "train"
TEST = "test"
ROW_COLUMNS = ("district", "split", *DAILY_KEY, "amount")
NUMERIC_CALENDAR_FEATURES = ("is_weekend", "month")
# These errors only skip the affected district's model. Any other error, such as out of memory, fails the job.
FIT_ERRORS = (ArithmeticError, ValueError)
# The alphabetically first day in a district's training rows is its baseline, so Friday never has an indicator.
ONE_HOT_DAYS = sorted(DAY_NAMES)[1:]


def chronological_split(holdout: Holdout = STUDY_HOLDOUT) -> Column:
    """Label each row `train` or `test` by `date`, or null if the date is in neither period."""
    return F.when(holdout.train.covers("date"), TRAIN).when(
        holdout.test.covers("date"), TEST
    )


def build_model_rows(gold_df: DataFrame, holdout: Holdout = STUDY_HOLDOUT) -> DataFrame:
    """Return the clean gold rows with their `split`, measures and calendar features."""
    return (
        filter_clean_rows(gold_df)
        .withColumn("split", chronological_split(holdout))
        .select(
            *ROW_COLUMNS,
            *require_measures(gold_df),
            F.month("date").alias("month"),
            day_name("date").alias("day_of_week"),
            is_weekend("date").alias("is_weekend"),
        )
    )


def district_eligibility(df: DataFrame, holdout: Holdout = STUDY_HOLDOUT) -> DataFrame:
    """Count train and test rows per district, marking it `eligible` if both counts meet the minimum."""
    return df.groupBy("district").agg(*_eligibility_aggregates(holdout))


def fit_encodings(df: DataFrame, holdout: Holdout = STUDY_HOLDOUT) -> DataFrame:
    """Return one row per district with its eligibility and the weekdays, means and scales of its training rows.

    `seen_days` is a bitmask with one bit per day of the week, ordered alphabetically by name.
    """
    numeric_cols = [*require_measures(df), *NUMERIC_CALENDAR_FEATURES]
    train_only = (
        f"IF(split = '{TRAIN}', {name}, NULL) AS {name}"
        for name in ["day_of_week", *numeric_cols]
    )
    day_bits = " ".join(
        f"WHEN '{day}' THEN {2**bit}" for bit, day in enumerate(sorted(DAY_NAMES))
    )
    seen_days = F.expr(f"bit_or(CASE day_of_week {day_bits} END) AS seen_days")
    return (
        df.selectExpr("district", "split", *train_only)
        .groupBy("district")
        .agg(
            *_eligibility_aggregates(holdout),
            seen_days,
            *scaling_aggregates(numeric_cols),
        )
    )


def encode(df: DataFrame, encodings_df: DataFrame) -> "Design":
    """One-hot encode the weekday and standardize numeric features, dropping districts without an encoding."""
    numeric_cols = [
        name
        for name in (*MEASURES, *NUMERIC_CALENDAR_FEATURES)
        if f"mean_{name}" in encodings_df.columns
    ]
    # Clearing the lowest set bit of `seen_days` drops the baseline day.
    indicators = {
        f"dow_{day.lower()}": f"int(day_of_week = '{day}' AND bit_get(seen_days & (seen_days - 1), {bit}) = 1)"
        for bit, day in enumerate(ONE_HOT_DAYS, start=1)
    }
    z_scores = {
        f"z_{name}": f"try_divide({name} - mean_{name}, scale_{name})"
        for name in numeric_cols
    }
    features = {**indicators, **z_scores}
    encoded_df = df.join(broadcast_if_small(encodings_df), "district").selectExpr(
        *ROW_COLUMNS, *(f"{expr} AS {name}" for name, expr in features.items())
    )
    return Design(encoded_df, list(features))


class Design:
    """Design matrix for all regressors: rows with `district`, `split`, the label `amount` and numeric `features`.

    Sites in the same weather cell share a feature vector on a given day. Iterative models train on these distinct
    points instead of on rows, so their cost does not grow with the number of sites per cell. A row with an infinite
    or undefined feature gets no prediction.
    """

    def __init__(self, rows: DataFrame, features: list[str]):
        self.rows = rows
        self.features = features
        self._points: DataFrame | None = None
        self._points_lock = Lock()

    def vector(self) -> Column:
        return F.array(*self.features).cast("array<double>")

    def point_id(self) -> list[Column]:
        """Return a 128-bit hash of the features, which is cheaper to shuffle and join on than the features."""
        return [
            F.xxhash64(F.lit(half), *self.features).alias(f"point_{half}")
            for half in ("high", "low")
        ]

    def row_lot(self, seed: int) -> Column:
        """Return a seeded hash per row. Features are excluded because their low-order bits can differ between runs."""
        return F.xxhash64(
            F.lit(seed),
            *(name for name in self.rows.columns if name not in self.features),
        )

    def train_only(self) -> "Design":
        return Design(self.rows.filter(F.col("split") == TRAIN), self.features)

    @property
    def points(self) -> DataFrame:
        """Distinct `features` per district, with the count (`weight`) and summed amount (`total`) of training rows.

        The result is materialized once, even when several models access it concurrently.
        """
        with self._points_lock:
            if self._points is None:
                train_amount = F.when(
                    F.col("split") == TRAIN, F.col("amount").cast("double")
                )
                self._points = materialize(
                    self.rows.groupBy("district", *self.features)
                    .agg(
                        F.count(train_amount).cast("double").alias("weight"),
                        F.sum(train_amount).alias("total"),
                    )
                    .select(
                        "district",
                        *self.point_id(),
                        self.vector().alias("features"),
                        "weight",
                        "total",
                    )
                ).filter(is_finite("features"))
            return self._points

    def with_point_predictions(self, predictions_df: DataFrame) -> DataFrame:
        """Left join `prediction` onto all rows by district and `point_id`."""
        keyed_df = self.rows.select("*", *self.point_id())
        # Sorting is faster with a selective leading key, and `district` gets less selective as districts grow.
        joined_df = keyed_df.join(
            predictions_df, ["point_high", "point_low", "district"], "left"
        )
        return joined_df.select(*self.rows.columns, "prediction")


def district_sizes(df: DataFrame) -> DataFrame:
    """Return the row count per district as `district_size`."""
    return materialize(df.groupBy("district").agg(F.count("*").alias("district_size")))


def _eligibility_aggregates(holdout: Holdout) -> list[Column]:
    train_rows, test_rows = (
        F.count_if(F.col("split") == split) for split in (TRAIN, TEST)
    )
    is_eligible = F.least(train_rows, test_rows) >= holdout.min_rows
    return [
        train_rows.alias("train_rows"),
        test_rows.alias("test_rows"),
        is_eligible.alias("eligible"),
    ]
