"""Constants and types shared by all stages of a study."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS_PER_YEAR = 12

# Scores are ranked at this precision so that distributed summation order cannot break a tie.
RANK_DECIMALS = 9

TARGET = "stock_exret"


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    def contains(self, column: str = "date") -> Column:
        """Return a predicate that is true for dates within the period and null for null dates."""
        return F.col(column).between(self.start, self.end)


STUDY_PERIOD = Period(dt.date(2000, 1, 1), dt.date(2023, 12, 31))
