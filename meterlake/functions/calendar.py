"""Calendar expressions on wall-clock (zone-less) timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_boundaries(start: Column, end: Column) -> Column:
    """Number of minute boundaries crossed from ``start`` to ``end`` on the wall clock.

    Seconds play no part (10:00:59 to 10:01:01 is 1) and neither does the
    session time zone, so a clock change never distorts a duration. Negative
    when ``end`` is earlier. Both are timestamp_ntz, whose seconds since 1970 are
    those of the wall clock. They are cut towards 1970, so earlier times, which
    can have fractions, are compared field by field.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    hours = (F.hour(end) - F.hour(start)).cast("long")
    minutes = (F.minute(end) - F.minute(start)).cast("long")
    since_1970 = F.least(start, end) >= F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(since_1970, _minute(end) - _minute(start)).otherwise(days * 1440 + hours * 60 + minutes)


def _minute(t: Column) -> Column:
    """Whole minutes from 1970 to a later wall-clock time."""
    return F.call_function("div", F.unix_timestamp(t), F.lit(60))


def day_of_week_sunday0(d: Column) -> Column:
    """Weekday number with Sunday 0 through Saturday 6."""
    return (F.dayofweek(d) - 1).cast("int")


def day_name(d: Column) -> Column:
    """Full English weekday name, such as 'Monday'."""
    return F.date_format(d, "EEEE")


def year_month_label(year: Column, month: Column) -> Column:
    """'YYYY-MM' with a two-digit month."""
    return F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))
