"""Display labels and bounds for rainfall, anomaly flags and model scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rainfall bins in ascending order: label and inclusive upper bound in millimetres.
RAIN_BINS = {
    "0 mm": 0.0,
    "0-1 mm": 1.0,
    "1-5 mm": 5.0,
    "5-10 mm": 10.0,
    "10+ mm": float("inf"),
}
DRY_LABEL = "0 mm"

# The values of `anomaly_flag`.
ANOMALY_FLAG = -1
NORMAL_FLAG = 1

R2_FLOOR = -0.1


def rain_bin(rainfall_mm: Column | str) -> Column:
    """Return the rainfall bin label, or null for a missing value.

    The value is rounded to nine decimals, so that floating-point summation order cannot move a mean into another bin.
    """
    rounded = F.round(rainfall_mm, 9)
    return F.coalesce(
        *(
            F.when(rounded <= upper_bound, label)
            for label, upper_bound in RAIN_BINS.items()
        )
    )


def anomaly_label(flag_col: str = "anomaly_flag") -> Column:
    """Map the flag to `Anomaly` or `Normal`, or to null for any other value."""
    return F.when(F.col(flag_col) == ANOMALY_FLAG, "Anomaly").when(
        F.col(flag_col) == NORMAL_FLAG, "Normal"
    )


def clip_r2(score_col: str = "r2_score", floor: float = R2_FLOOR) -> Column:
    """Clip the score to at least `floor`, so that one poor fit does not distort a chart's scale. Null stays null."""
    return F.when(F.col(score_col) < floor, floor).otherwise(F.col(score_col))
