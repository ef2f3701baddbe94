"""Calendar arithmetic on timezone-naive timestamps, independent of the session time zone.

Periods are encoded as consecutive integers, so finding the previous quarter is a subtraction. They are
formatted as labels only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    expr,
    floor,
    format_string,
    inline,
    lit,
    struct,
    to_date,
    unix_date,
    when,
    year,
)


def day_number(timestamp: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(to_date(timestamp))


def month_number(timestamp: Column | str) -> Column:
    """Return the number of months since January of year 0."""
    return year(timestamp) * 12 + F.month(timestamp) - 1


def quarter_number(timestamp: Column | str) -> Column:
    """Return the number of quarters since the start of year 0."""
    return year(timestamp) * 4 + F.quarter(timestamp) - 1


def in_months(timestamp_col: str, start_month: int, num_months: int) -> Column:
    """Build a range predicate for ``num_months`` months from ``start_month`` that supports Parquet pushdown."""
    start, end = (
        lit(f"{n // 12:04d}-{n % 12 + 1:02d}-01").cast("timestamp_ntz")
        for n in (start_month, start_month + num_months)
    )
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)


def years_back(day: Column, last_day: int | None) -> Column:
    """Bucket day numbers into trailing years: 0 for the 365 days ending on ``last_day``, 1 for the prior 365, etc."""
    return floor((lit(last_day).cast("int") - day) / 365)


def month_label(month: Column) -> Column:
    """Format a month number as ``2023-04``, preserving nulls."""
    return when(
        month.isNotNull(), format_string("%04d-%02d", floor(month / 12), month % 12 + 1)
    )


def quarter_label(quarter: Column) -> Column:
    """Format a quarter number as ``2023Q2``, preserving nulls."""
    return when(
        quarter.isNotNull(),
        format_string("%04dQ%d", floor(quarter / 4), quarter % 4 + 1),
    )


def weekday_name(date: Column | str) -> Column:
    """Return the English weekday name of a date."""
    return date_format(date, "EEEE")


def explode_grains(**periods: Column) -> Column:
    """Generate one ``(grain, period)`` row per keyword argument."""
    structs = [
        struct(lit(grain).alias("grain"), label.alias("period"))
        for grain, label in periods.items()
    ]
    return inline(array(*structs))


def explode_calendar(date: Column | str) -> Column:
    """Explode a date into ``(grain, period)`` rows for its month, quarter and weekday."""
    return explode_grains(
        year_month=month_label(month_number(date)),
        year_quarter=quarter_label(quarter_number(date)),
        day_of_week=weekday_name(date),
    )


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return expr(f"INTERVAL {count} HOURS")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to microseconds since 1970-01-01 00:00."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(20, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")
