"""Date and calendar column expressions (all JVM-side, codegen-friendly)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def utc_date(col: Column | str, data_type: T.DataType | None = None) -> Column:
    """Calendar date in UTC of a timestamp, independent of the session time zone.

    Instants (``timestamp``) are floored to whole UTC days; wall-clock values
    (``timestamp_ntz``) and dates convert directly.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, (T.TimestampNTZType, T.DateType)):
        return F.to_date(c)
    return F.date_from_unix_date(F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(MICROS_PER_DAY)).cast("int"))


def date_of(df, name: str) -> Column:
    """UTC calendar date of column ``name`` of ``df`` whatever its time type."""
    return utc_date(F.col(name), df.schema[name].dataType)


def weekday0(date_col: Column) -> Column:
    """Day of week with Monday as 0 and Sunday as 6."""
    return F.weekday(date_col)


def is_weekend(date_col: Column) -> Column:
    return F.when(F.weekday(date_col) >= 5, F.lit(1)).otherwise(F.lit(0))


def midnight_utc(date_col: Column) -> Column:
    """The instant at 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * F.lit(86400))


def calendar_columns(date_col: Column, start_col: Column) -> list[Column]:
    """Calendar features of a date: weekday (Monday 0), weekend flag, month,
    day of month, day of year and days since ``start_col``."""
    return [
        weekday0(date_col).alias("day_of_week"),
        is_weekend(date_col).alias("is_weekend"),
        F.month(date_col).alias("month"),
        F.dayofmonth(date_col).alias("day_of_month"),
        F.dayofyear(date_col).alias("day_of_year"),
        F.datediff(date_col, start_col).alias("days_since_start"),
    ]


# Holidays of the sales simulator: (month, day) pairs with a 50-unit lift;
# December 16-31 otherwise carries a 25-unit pre-holiday lift.
HOLIDAYS = ((1, 1), (7, 4), (11, 24), (12, 25))
HOLIDAY_LIFT = 50
SEASON_LIFT = 25
WEEKEND_LIFT = 15
YEARLY_AMPLITUDE = 30.0
YEAR_DAYS = 365.25


def demand_effect_columns(date_col: Column, start_col: Column) -> list[Column]:
    """Deterministic demand terms of the sales simulator for a date."""
    month, day = F.month(date_col), F.dayofmonth(date_col)
    is_holiday = F.lit(False)
    for hm, hd in HOLIDAYS:
        is_holiday = is_holiday | ((month == hm) & (day == hd))
    holiday = (F.when(is_holiday, F.lit(HOLIDAY_LIFT))
               .when((month == 12) & (day >= 16), F.lit(SEASON_LIFT))
               .otherwise(F.lit(0)))
    return [
        (F.lit(YEARLY_AMPLITUDE) * F.sin(F.lit(2.0 * 3.141592653589793) * F.dayofyear(date_col) / F.lit(YEAR_DAYS))).alias("yearly"),
        F.when(F.weekday(date_col) >= 5, F.lit(WEEKEND_LIFT)).otherwise(F.lit(0)).alias("weekend"),
        holiday.alias("holiday"),
        F.datediff(date_col, start_col).alias("days_since_start"),
    ]


def utc_literal(value: dt.datetime) -> Column:
    """A fixed instant, given as a UTC wall-clock time, as a timestamp literal."""
    micros = (value - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
