"""Trends over snapshot dates and months.

Month-level tables have one row per calendar month, so joins between them
are tiny; consecutive months are matched by an integer month index with
equi-joins rather than by an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.numbers import amount, money, total_money


def _percent(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, F.lit(100.0) * part / whole)


def month_index(year: Column, month: Column) -> Column:
    return year * 12 + (month - 1)


def in_period(holdings: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with start <= snapshot_date <= end; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("snapshot_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("snapshot_date") <= F.lit(end).cast("date"))
    return holdings.where(cond)


def monthly_mean(holdings: DataFrame, year: int | None = None) -> DataFrame:
    """Mean aum over all rows of each (year, month), optionally for one year.

    A year is asked for as a range of dates, by which the stored table is partitioned.
    """
    rows = holdings if year is None else in_period(holdings, f"{year:04d}-01-01", f"{year:04d}-12-31")
    return rows.groupBy("year", "month").agg(F.avg("aum").alias("avg_aum"))


def monthly_mean_between(holdings: DataFrame, start, end) -> DataFrame:
    """Mean aum per (year, month) over rows dated start..end, both inclusive."""
    return monthly_mean(in_period(holdings, start, end))


def daily_totals(holdings: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum of aum per snapshot date (and keys), with the date's year and month."""
    return holdings.groupBy(*keys, "snapshot_date", "year", "month").agg(F.sum("aum").alias("total_aum"))


def monthly_total_mean(holdings: DataFrame, start=None, end=None) -> DataFrame:
    """Per (year, month): number of snapshot dates and mean of their whole-portfolio totals."""
    days = daily_totals(in_period(holdings, start, end))
    return days.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("int").alias("n_dates"),
        F.avg("total_aum").alias("avg_total_aum"),
    )


def month_over_month(monthly: DataFrame, value: str = "avg_total_aum") -> DataFrame:
    """Each month's value next to the previous calendar month's (null when absent)."""
    cur = monthly.select("year", "month", value, month_index(F.col("year"), F.col("month")).alias("_m"))
    prev = monthly.select(
        (month_index(F.col("year"), F.col("month")) + 1).alias("_m"), F.col(value).alias(f"prev_{value}")
    )
    joined = cur.join(prev, "_m", "left")
    change = F.col(value) - F.col(f"prev_{value}")
    return joined.select(
        "year",
        "month",
        value,
        f"prev_{value}",
        change.alias("change"),
        _percent(change, F.col(f"prev_{value}")).alias("change_pct"),
    )


def rolling_months(monthly: DataFrame, value: str = "avg_total_aum", width: int = 3) -> DataFrame:
    """Mean of ``value`` over each month and the width-1 calendar months before it that exist."""
    anchors = monthly.select("year", "month", month_index(F.col("year"), F.col("month")).alias("_m"))
    sources = monthly.select(
        F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("_lag"),
        month_index(F.col("year"), F.col("month")).alias("_src"),
        F.col(value).alias("_v"),
    ).select((F.col("_src") + F.col("_lag")).alias("_m"), "_v")
    return (
        anchors.join(sources, "_m", "inner")
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).cast("int").alias("n_months"), F.avg("_v").alias("rolling_avg"))
    )


def label_value_by_date(holdings: DataFrame, label: str) -> DataFrame:
    """Per (snapshot_date, label): sum of aum and its share of that date's total."""
    per = holdings.groupBy("snapshot_date", label).agg(money("aum").alias("_m"))
    whole = amount(total_money("_m", Window.partitionBy("snapshot_date")))
    return per.select(
        "snapshot_date", label, amount("_m").alias("total_aum"), _percent(amount("_m"), whole).alias("share_pct")
    )


def entity_by_date(holdings: DataFrame, entity: str) -> DataFrame:
    """Per (snapshot_date, entity) with non-null entity: total aum, distinct clients, rows.

    Rows are first collapsed per client, so the distinct count needs no second
    pass over the detail rows.
    """
    per_client = (
        holdings.where(F.col(entity).isNotNull())
        .groupBy("snapshot_date", entity, "client_id")
        .agg(F.sum("aum").alias("_aum"), F.count(F.lit(1)).alias("_n"))
    )
    return per_client.groupBy("snapshot_date", entity).agg(
        F.sum("_aum").alias("total_aum"),
        F.count(F.lit(1)).alias("n_clients"),
        F.sum("_n").alias("n_rows"),
    )


def snapshot_coverage(holdings: DataFrame) -> DataFrame:
    """Per snapshot date: rows, distinct clients and total aum."""
    per_client = holdings.groupBy("snapshot_date", "client_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("aum").alias("_aum")
    )
    return per_client.groupBy("snapshot_date").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_clients"), F.sum("_aum").alias("total_aum")
    )


def missing_months(holdings: DataFrame) -> DataFrame:
    """Calendar months between the first and last snapshot month that have no snapshot."""
    present = holdings.select(month_index(F.col("year"), F.col("month")).alias("_m")).distinct()
    bounds = present.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi")).where(F.col("lo").isNotNull())
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("_m"))
    gaps = calendar.join(present, "_m", "left_anti")
    return gaps.select(
        F.floor(F.col("_m") / 12).cast("int").alias("year"), (F.col("_m") % 12 + 1).cast("int").alias("month")
    )


def client_monthly(holdings: DataFrame) -> DataFrame:
    """Per (client, year, month): dates with the client's rows and mean of its daily totals."""
    days = daily_totals(holdings, ("client_id",))
    return days.groupBy("client_id", "year", "month").agg(
        F.count(F.lit(1)).cast("int").alias("n_dates"), F.avg("total_aum").alias("avg_total_aum")
    )


def new_clients_by_month(holdings: DataFrame) -> DataFrame:
    """Per (year, month): distinct active clients and clients seen for the first time."""
    active = holdings.groupBy("year", "month", "client_id").agg(F.min("snapshot_date").alias("_d"))
    first = active.groupBy("client_id").agg(F.min(F.struct("year", "month")).alias("_first"))
    n_new = first.groupBy(F.col("_first.year").alias("year"), F.col("_first.month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_new")
    )
    n_active = active.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_active"))
    return n_active.join(n_new, ["year", "month"], "left").select(
        "year", "month", "n_active", F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new")
    )


def entity_clients_by_month(holdings: DataFrame, entity: str) -> DataFrame:
    """Distinct clients per (year, month, entity) with non-null entity."""
    pairs = holdings.where(F.col(entity).isNotNull()).select("year", "month", entity, "client_id").distinct()
    return pairs.groupBy("year", "month", entity).agg(F.count(F.lit(1)).alias("n_clients"))
