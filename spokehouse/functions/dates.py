"""Closed-form date arithmetic whose cost is independent of the length of the date range."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    floor,
    greatest,
    hour,
    least,
    lit,
    month,
    pmod,
    unix_date,
    weekday,
    when,
    year,
)

# 1970-01-01, day 0 of `unix_date`, is a Thursday (Monday = 0).
_EPOCH_WEEKDAY = 3


def business_days(start: Column | str, end: Column | str) -> Column:
    """Count the weekdays (Monday to Friday) from `start` (inclusive) to `end` (exclusive).

    Returns 0 if `end` is on or before `start`, and null if either is null.
    """
    days = greatest(_weekdays_before(end) - _weekdays_before(start), lit(0))
    return when(datediff(end, start).isNotNull(), days.cast("int"))


def lead_time() -> Column:
    """Count the business days from the order date (inclusive) to the ship date (exclusive)."""
    return business_days("OrderDate", "ShipDate")


def is_weekday(date_col: Column | str) -> Column:
    return weekday(date_col) < 5


def month_index(date_col: Column | str) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def hours_since_epoch(timestamp_col: str) -> Column:
    """Return whole hours since the epoch for a TIMESTAMP_NTZ, in any session time zone."""
    return unix_date(col(timestamp_col).cast("date")) * 24 + hour(timestamp_col)


def _weekdays_before(date_col: Column | str) -> Column:
    """Count weekdays since a reference Monday: five per full week, up to five for a partial one."""
    days = unix_date(date_col) + _EPOCH_WEEKDAY
    return floor(days / 7) * 5 + least(pmod(days, 7), lit(5))
