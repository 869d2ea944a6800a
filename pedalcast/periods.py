"""Date range types and the default ranges used by the jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    def covers(self, column: str) -> Column:
        """Return a predicate that is true when the date in `column` falls within the period."""
        return F.col(column).between(F.lit(self.start), F.lit(self.end))

    def months(self) -> list[str]:
        """Return the months that overlap the period, formatted as YYYY-MM."""
        first, last = (day.year * 12 + day.month - 1 for day in (self.start, self.end))
        return [
            f"{index // 12:04d}-{index % 12 + 1:02d}"
            for index in range(first, last + 1)
        ]

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"


@dataclass(frozen=True)
class Holdout:
    """A chronological split: models are trained on `train` and evaluated on `test`.

    A district is modelled only if it has at least `min_rows` rows in each period.
    """

    train: Period
    test: Period
    min_rows: int = 500

    @classmethod
    def last_year_of(cls, period: Period) -> "Holdout":
        """Create a split that tests on the last calendar year of `period` and trains on the earlier dates."""
        year = period.end.year
        return cls(
            Period(period.start, date(year - 1, 12, 31)),
            Period(date(year, 1, 1), period.end),
        )


HISTORY_START = date(2019, 8, 1)
STUDY_WINDOW = Period(date(2024, 1, 1), date(2025, 12, 31))
STUDY_HOLDOUT = Holdout.last_year_of(STUDY_WINDOW)
