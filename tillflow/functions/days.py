"""Shop-local date ranges, with filters that support predicate pushdown."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillflow.functions.times import DAY, SHOP_ZONE


@dataclass(frozen=True)
class Days:
    """An inclusive range of shop-local dates from ``first`` to ``last``.

    Metrics for these dates can depend on rows up to ``margin`` outside the range, such as an order
    line created just after midnight.
    """

    first: date
    last: date
    margin: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"{self.last} is before {self.first}")

    def each(self) -> list[date]:
        return [
            self.first + offset * DAY
            for offset in range((self.last - self.first).days + 1)
        ]

    def near_text(self, column: str) -> Column:
        """Match shop-local time strings in the range or its margin. Valid ones sort chronologically."""
        return col(column).between(
            *(str(bound.replace(tzinfo=None)) for bound in self._ends())
        )

    def near_instant(self, column: str) -> Column:
        """Match timestamps in the range or its margin."""
        return col(column).between(*self._ends())

    def near_epoch_ms(self, column: str) -> Column:
        """Match client timestamps (epoch milliseconds) in the range or its margin."""
        return col(column).between(
            *(int(bound.timestamp() * 1000) for bound in self._ends())
        )

    def _ends(self) -> tuple[datetime, datetime]:
        start, last_day_start = (
            datetime.combine(day, time(), SHOP_ZONE) for day in (self.first, self.last)
        )
        return start - self.margin, last_day_start + DAY + self.margin
