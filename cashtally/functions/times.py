"""Date ranges and arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ).

`date_trunc`, `unix_micros` and `timestampdiff` convert through the session time zone and give
incorrect results around DST transitions. The expressions here use only the stored value.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashtally.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`. A bound of None leaves that side open."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.closed and self.first > self.last:
            raise ValueError(
                f"period starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def day(cls, day: date) -> "Period":
        """Return a period covering a single date."""
        return cls(day, day)

    @classmethod
    def before(cls, day: date) -> "Period":
        """Return a period covering all dates before `day`."""
        return cls(last=day - DAY)

    @property
    def closed(self) -> bool:
        """Whether both bounds are set, so the period selects a small part of a long history."""
        return bool(self.first and self.last)

    def lies_in(self, other: "Period") -> bool:
        """Return whether this period is fully contained in `other`."""
        starts_within = (other.first or date.min) <= (self.first or date.min)
        return starts_within and (self.last or date.max) <= (other.last or date.max)

    def holds(self, time: ColumnOrName) -> Column:
        """Return a predicate for `time` in the period, pushed down to Parquet as a range filter."""
        in_period = as_column(time).isNotNull()
        if self.first:
            in_period &= F.to_date(time) >= self.first
        if self.last:
            in_period &= F.to_date(time) <= self.last
        return in_period

    def days(self) -> list[date]:
        """Return every date in the period, or an empty list if it is open-ended."""
        if not self.closed:
            return []
        return [self.first + n * DAY for n in range((self.last - self.first).days + 1)]


ALL_DATES = Period()


def to_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function("div", as_column(time) - F.expr(_EPOCH), F.lit(MICROSECOND))


def floor_time(time: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval`, such as a second or an hour."""
    return as_column(time) - F.lit(MICROSECOND) * F.pmod(
        to_micros(time), interval // MICROSECOND
    )


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(time), "month")
