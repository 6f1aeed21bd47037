"""Dates held as three integer parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_date(year: Column, month: Column, day: Column) -> Column:
    """The DATE the parts name, or null when they name no real calendar day.

    Day 31 of a 30-day month or 29 February of a common year give null rather
    than an error, whatever the session's ANSI setting.
    """
    leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    last = F.when(month == 2, F.when(leap, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    real = year.between(0, 9999) & month.between(1, 12) & (day >= 1) & (day <= last)
    return F.when(real, F.make_date(year, month, day))
