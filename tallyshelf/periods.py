"""Time intervals and date ranges. All timestamps are timezone-naive and interpreted as UTC."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff, lit

from tallyshelf.functions.dates import moment

DAY = timedelta(days=1)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)


@dataclass(frozen=True)
class Period:
    """The half-open time interval [`start`, `end`). A bound of None leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def days(cls, first_date: date, last_date: date) -> Period:
        """Return the period of full days from `first_date` to `last_date`, inclusive."""
        return cls(start_of_day(first_date), start_of_day(last_date + DAY))

    @classmethod
    def days_before(cls, day: date, num_days: int) -> Period:
        """Return the period of `num_days` full days immediately before `day`."""
        return cls(start_of_day(day - num_days * DAY), start_of_day(day))

    @classmethod
    def lookback(
        cls, as_of: datetime, num_days: int, until: datetime | None = None
    ) -> Period:
        """Return the lookback window starting `num_days` days before `as_of`.

        The first day may be partial. Orders dated after `as_of` are included unless `until` is given.
        """
        if num_days < 1:
            raise ValueError(f"the lookback must be at least 1 day, not {num_days}")
        return cls(as_of - num_days * DAY, until)

    def contains(self, timestamp: Column) -> Column:
        condition = lit(True)
        if self.start is not None:
            condition &= timestamp >= moment(self.start)
        if self.end is not None:
            condition &= timestamp < moment(self.end)
        return condition


@dataclass(frozen=True)
class Calendar:
    """A range of `length` consecutive days, indexed from 0 at `first`."""

    first: date
    length: int

    @classmethod
    def spanning(cls, first_date: date, last_date: date) -> Calendar:
        if last_date < first_date:
            raise ValueError(
                f"the last date {last_date} lies before the first date {first_date}"
            )
        return cls(first_date, (last_date - first_date).days + 1)

    @classmethod
    def before(cls, day: date, length: int) -> Calendar:
        """Return the calendar of `length` days immediately before `day`."""
        return cls(day - length * DAY, length)

    @property
    def days(self) -> list[date]:
        return [self.first + index * DAY for index in range(self.length)]

    @property
    def last(self) -> date:
        return self.first + (self.length - 1) * DAY

    @property
    def period(self) -> Period:
        return Period.days(self.first, self.last)

    def split(self, chunk_size: int) -> list[Calendar]:
        """Split the calendar into consecutive chunks of at most `chunk_size` days."""
        return [
            Calendar(self.first + start * DAY, min(chunk_size, self.length - start))
            for start in range(0, self.length, chunk_size)
        ]

    def index_of(self, day: Column) -> Column:
        return datediff(day, lit(self.first))

    def day_at(self, index: Column) -> Column:
        return date_add(lit(self.first), index.cast("int"))

    def to_frame(self, spark: SparkSession, column_name: str) -> DataFrame:
        """Return a DataFrame with one row per day."""
        return spark.range(0, self.length, 1, 1).select(
            self.day_at(col("id")).alias(column_name)
        )
