"""UTC calendar fields that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, trunc, unix_micros

from tightknit.functions.columns import ColumnOrName, int_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(micros: Column, period_micros: int) -> Column:
    """Return the number of whole periods since the Unix epoch, negative for earlier times."""
    return int_div(micros - pmod(micros, lit(period_micros)), period_micros)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's date in UTC."""
    epoch_day = period_number(unix_micros(timestamp), MICROS_PER_DAY)
    return date_from_unix_date(epoch_day.cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")
