"""Model calendar functions. Hours run from 1 to 8760, without time zone or daylight saving."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from windtally.study import HOURS_PER_DAY, HOURS_PER_YEAR

_TEST_DAY_STEP = 5


def is_valid_hour(hour: Column) -> Column:
    """Return whether the hour falls within the model year, or null if the hour is null."""
    return hour.between(1, HOURS_PER_YEAR)


def day_of_hour(hour: Column) -> Column:
    """Convert an hour of the year to its 1-based day of the year."""
    return F.ceil(hour / HOURS_PER_DAY).cast("int")


def hour_of_day(hour: Column) -> Column:
    """Convert an hour of the year to its starting hour of the day (0 to 23)."""
    return F.pmod(hour.cast("bigint") - 1, HOURS_PER_DAY).cast("int")


def hour_date(year: Column, hour: Column) -> Column:
    """Return the hour's date. Every year has 8760 hours, so a leap year ends on 30 December."""
    return F.date_add(_year_start_date(year), day_of_hour(hour) - 1)


def hour_timestamp(year: Column, hour: Column) -> Column:
    """Return the start of the hour as a timestamp without time zone."""
    return _year_start_date(year).cast("timestamp_ntz") + (hour - 1) * F.expr(
        "INTERVAL 1 HOUR"
    )


def is_test_day(hour: Column) -> Column:
    """Return whether the hour is in the test set, which consists of every fifth day.

    Whole days are held out because adjacent hours are correlated.
    """
    return day_of_hour(hour) % _TEST_DAY_STEP == 0


def _year_start_date(year: Column) -> Column:
    return F.make_date(year, F.lit(1), F.lit(1))
