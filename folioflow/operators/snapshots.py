"""Snapshot dates: the latest one, the one before it, and rows of a date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_date(holdings: DataFrame) -> Column:
    """Scalar column: the single greatest snapshot_date of the table (null when empty).

    One global date, never per client or per date part; a max aggregate, not a
    sort.  On a table stored by snapshot_date this reads only partition values
    and the main query prunes every other partition.
    """
    return holdings.agg(F.max("snapshot_date")).scalar()


def previous_date(holdings: DataFrame, latest: Column) -> Column:
    """Scalar column: the greatest snapshot_date before ``latest``."""
    return holdings.where(F.col("snapshot_date") < latest).agg(F.max("snapshot_date")).scalar()


def at_date(holdings: DataFrame, date: Column) -> DataFrame:
    """Rows of one snapshot date; a scalar date becomes a pushed-down filter."""
    return holdings.where(F.col("snapshot_date") == date)


def latest_date_row(holdings: DataFrame, latest: Column | None = None) -> DataFrame:
    """One row (snapshot_date, year, month, day) for the latest date; none when empty."""
    date = latest if latest is not None else latest_date(holdings)
    one = holdings.sparkSession.range(1).select(date.alias("snapshot_date"))
    return one.where(F.col("snapshot_date").isNotNull()).select(
        "snapshot_date",
        F.year("snapshot_date").alias("year"),
        F.month("snapshot_date").alias("month"),
        F.dayofmonth("snapshot_date").alias("day"),
    )
