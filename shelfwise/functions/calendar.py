"""Date and time expressions; every "now" is an explicit argument."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: datetime) -> Column:
    """A zone-free timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def day(value: date | datetime) -> Column:
    """A date literal."""
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def midnight_days_before(as_of: datetime, days: int) -> datetime:
    """Midnight of date(as_of) minus `days` calendar days."""
    return datetime.combine(as_of.date() - timedelta(days=days), time())


def season(event_time: str | Column) -> Column:
    """Season of an event from its month: 11, 12, 1 Winter; 3-5 Summer;
    6-8 Monsoon; otherwise (2, 9, 10) Festive."""
    month = F.month(F.col(event_time) if isinstance(event_time, str) else event_time)
    return (F.when(month.isin(11, 12, 1), "Winter")
            .when(month.between(3, 5), "Summer")
            .when(month.between(6, 8), "Monsoon")
            .otherwise("Festive"))


def hours_between(earlier: Column, later: Column) -> Column:
    """Exact elapsed hours from `earlier` to `later` (zone-free timestamps)."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros.cast("double") / F.lit(3_600_000_000.0)


def seconds_between(earlier: Column, later: Column) -> Column:
    return F.timestamp_diff("SECOND", earlier, later)
