"""The reports of the holdings table, each a function of the curated table.

Every function takes the curated holdings ``h`` and, where it needs it, the
latest snapshot date as a scalar column ``latest`` (see
:func:`folioflow.operators.snapshots.latest_date`).  Results carry exactly
the documented columns, in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.numbers import amount, money, total_money
from folioflow.operators import clients, composition, trends
from folioflow.operators.quality import label_conflicts, label_variants
from folioflow.operators.snapshots import at_date, latest_date, latest_date_row, previous_date


def _latest(h: DataFrame, latest: Column | None) -> Column:
    return latest if latest is not None else latest_date(h)


def latest_snapshot(h: DataFrame, latest: Column | None = None) -> DataFrame:
    """Holdings rows dated on the single latest snapshot date."""
    return at_date(h, _latest(h, latest))


# -- composition by row counts ---------------------------------------------

def client_class_mix(h: DataFrame, latest: Column | None = None, client_id=None) -> DataFrame:
    """Each client's rows by asset class at the latest date (rows with a named asset)."""
    s = latest_snapshot(h, latest).where(F.col("asset").isNotNull())
    mix = composition.count_mix(s, "client_id", "asset_class", ("asset_class", "asset"))
    return composition.select_entity(mix, "client_id", client_id)


def client_asset_mix(h: DataFrame, latest: Column | None = None, client_id=None) -> DataFrame:
    """Each client's rows by asset name at the latest date; legacy_pct over all rows that day."""
    s = latest_snapshot(h, latest)
    mix = composition.count_mix_global_legacy(s.where(F.col("asset").isNotNull()), "client_id", "asset", s)
    return composition.select_entity(mix, "client_id", client_id)


def segment_class_mix(h: DataFrame, latest: Column | None = None, segment=None) -> DataFrame:
    """Each banking segment's rows by asset class at the latest date."""
    s = latest_snapshot(h, latest).where(F.col("segment").isNotNull())
    return composition.select_entity(composition.count_mix(s, "segment", "asset_class"), "segment", segment)


def risk_class_mix(h: DataFrame, latest: Column | None = None, risk_profile=None) -> DataFrame:
    """Each risk profile's rows by asset class at the latest date."""
    s = latest_snapshot(h, latest).where(F.col("risk_profile").isNotNull())
    mix = composition.count_mix(s, "risk_profile", "asset_class")
    return composition.select_entity(mix, "risk_profile", risk_profile)


def segment_class_mix_history(h: DataFrame) -> DataFrame:
    """The segment asset-class mix on every snapshot date."""
    rows = h.where(F.col("segment").isNotNull())
    keyed = rows.withColumn("_key", F.struct("snapshot_date", "segment"))
    mix = composition.count_mix(keyed, "_key", "asset_class")
    return mix.select(
        F.col("_key.snapshot_date").alias("snapshot_date"),
        F.col("_key.segment").alias("segment"),
        "asset_class",
        "n_rows",
        "share_pct",
        "legacy_pct",
    )


# -- composition by money --------------------------------------------------

def client_class_value_mix(h: DataFrame, latest: Column | None = None, client_id=None) -> DataFrame:
    s = latest_snapshot(h, latest)
    return composition.select_entity(composition.value_mix(s, "client_id", "asset_class"), "client_id", client_id)


def client_asset_value_mix(h: DataFrame, latest: Column | None = None, client_id=None) -> DataFrame:
    s = latest_snapshot(h, latest).where(F.col("asset").isNotNull())
    return composition.select_entity(composition.value_mix(s, "client_id", "asset"), "client_id", client_id)


def segment_class_value_mix(h: DataFrame, latest: Column | None = None, segment=None) -> DataFrame:
    s = latest_snapshot(h, latest).where(F.col("segment").isNotNull())
    return composition.select_entity(composition.value_mix(s, "segment", "asset_class"), "segment", segment)


def risk_class_value_mix(h: DataFrame, latest: Column | None = None, risk_profile=None) -> DataFrame:
    s = latest_snapshot(h, latest).where(F.col("risk_profile").isNotNull())
    mix = composition.value_mix(s, "risk_profile", "asset_class")
    return composition.select_entity(mix, "risk_profile", risk_profile)


def asset_holders_latest(h: DataFrame, latest: Column | None = None) -> DataFrame:
    """Per asset at the latest date: holders, rows, value and share of the day's value."""
    s = latest_snapshot(h, latest).where(F.col("asset").isNotNull())
    per_client = s.groupBy("asset", "client_id").agg(
        F.count(F.lit(1)).alias("_n"), money("aum").alias("_m")
    )
    per_asset = per_client.groupBy("asset").agg(
        F.count(F.lit(1)).alias("n_clients"), F.sum("_n").alias("n_rows"), total_money("_m").alias("_m")
    )
    # One row per asset name (bounded by the catalog), so a global window is cheap.
    day_total = amount(total_money("_m", Window.partitionBy()))
    return per_asset.select(
        "asset", "n_clients", "n_rows", amount("_m").alias("total_aum"), composition._percent(amount("_m"), day_total).alias("share_pct")
    )


def segment_risk_class_cube(h: DataFrame, latest: Column | None = None) -> DataFrame:
    """Counts and values by segment, risk profile and asset class with every subtotal."""
    s = latest_snapshot(h, latest).where(F.col("segment").isNotNull() & F.col("risk_profile").isNotNull())
    cube = composition.cube_counts(s, ["segment", "risk_profile", "asset_class"])
    return cube.select("segment", "risk_profile", "asset_class", "level", "n_rows", "total_aum")


def dashboard_feed(h: DataFrame, snapshot: DataFrame, latest: Column) -> DataFrame:
    """The data of all dashboard charts in one table, in the order in which they are drawn.

    ``h`` is the whole history and ``snapshot`` has at least its rows of the latest date.  A
    chart's selection is the year, client, segment or risk profile that the user picks.
    """
    monthly = monthly_mean_aum(h)
    charts = [
        monthly.select(
            F.lit("monthly").alias("chart"), F.col("year").cast("string").alias("selection"),
            F.col("month").cast("string").alias("label"), F.col("month").alias("_place"), F.col("avg_aum").alias("value"),
        )
    ]
    for chart, mix in (
        ("client_class", client_class_mix), ("client_asset", client_asset_mix), ("segment_class", segment_class_mix), ("risk_class", risk_class_mix)
    ):
        found = mix(snapshot, latest)
        selection, label = found.columns[:2]
        charts.append(found.select(F.lit(chart), F.col(selection).cast("string"), label, F.lit(0), "share_pct"))
    rows = reduce(DataFrame.union, charts)
    drawn = Window.partitionBy("chart", "selection").orderBy("_place", "label")
    return rows.select("chart", "selection", "label", F.row_number().over(drawn).alias("position"), "value")


# -- trends ----------------------------------------------------------------

def monthly_mean_aum(h: DataFrame, year: int | None = None) -> DataFrame:
    return trends.monthly_mean(h, year).orderBy("year", "month")


def monthly_mean_aum_between(h: DataFrame, start, end) -> DataFrame:
    return trends.monthly_mean_between(h, start, end).orderBy("year", "month")


def monthly_mean_total_aum(h: DataFrame, start=None, end=None) -> DataFrame:
    return trends.monthly_total_mean(h, start, end).orderBy("year", "month")


def aum_month_over_month(h: DataFrame) -> DataFrame:
    return trends.month_over_month(trends.monthly_total_mean(h))


def rolling_three_month_aum(h: DataFrame) -> DataFrame:
    return trends.rolling_months(trends.monthly_total_mean(h), width=3)


def class_value_trend(h: DataFrame) -> DataFrame:
    return trends.label_value_by_date(h, "asset_class")


def segment_aum_by_date(h: DataFrame) -> DataFrame:
    return trends.entity_by_date(h, "segment").select("snapshot_date", "segment", "total_aum", "n_clients", "n_rows")


def risk_aum_by_date(h: DataFrame) -> DataFrame:
    return trends.entity_by_date(h, "risk_profile").select(
        "snapshot_date", "risk_profile", "total_aum", "n_clients", "n_rows"
    )


def snapshot_coverage(h: DataFrame) -> DataFrame:
    return trends.snapshot_coverage(h)


def missing_months(h: DataFrame) -> DataFrame:
    return trends.missing_months(h)


def client_monthly_aum(h: DataFrame) -> DataFrame:
    return trends.client_monthly(h)


def new_clients_by_month(h: DataFrame) -> DataFrame:
    return trends.new_clients_by_month(h)


def segment_client_counts(h: DataFrame) -> DataFrame:
    return trends.entity_clients_by_month(h, "segment")


def approx_distinct_clients_by_month(h: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of active clients per month; state is a fixed-size sketch."""
    return h.groupBy("year", "month").agg(F.approx_count_distinct("client_id", rsd).cast("double").alias("n_clients"))


def approx_distinct_clients_by_segment(h: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = h.where(F.col("segment").isNotNull())
    return rows.groupBy("segment").agg(F.approx_count_distinct("client_id", rsd).cast("double").alias("n_clients"))


def approx_aum_quantiles_by_segment(h: DataFrame, latest: Column | None = None, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of position value per segment at the latest date."""
    s = latest_snapshot(h, latest).where(F.col("segment").isNotNull())
    q = F.percentile_approx("aum", [0.5, 0.9, 0.99], accuracy)
    agg = s.groupBy("segment").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return agg.select("segment", "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# -- dashboard selectors and dates -----------------------------------------

def selector_values(h: DataFrame) -> DataFrame:
    """Values offered by the dashboard's year, client, segment and risk selectors, with last_seen."""
    pairs = F.array(
        F.struct(F.lit("year").alias("dimension"), F.col("year").cast("string").alias("value")),
        F.struct(F.lit("client_id").alias("dimension"), F.col("client_id").cast("string").alias("value")),
        F.struct(F.lit("segment").alias("dimension"), F.col("segment").alias("value")),
        F.struct(F.lit("risk_profile").alias("dimension"), F.col("risk_profile").alias("value")),
    )
    stacked = h.select("snapshot_date", F.inline(pairs)).where(F.col("value").isNotNull())
    return stacked.groupBy("dimension", "value").agg(F.max("snapshot_date").alias("last_seen"))


def year_range(h: DataFrame) -> DataFrame:
    years = h.select("year").distinct()
    agg = years.agg(
        F.min("year").alias("min_year"), F.max("year").alias("max_year"), F.count("year").cast("int").alias("n_years")
    )
    return agg.where(F.col("min_year").isNotNull())


def latest_snapshot_date(h: DataFrame, latest: Column | None = None) -> DataFrame:
    return latest_date_row(h, _latest(h, latest))


def snapshot_dates_newest_first(h: DataFrame) -> DataFrame:
    """Snapshot dates with row counts, ranked newest first.

    The ranking window runs over one row per date (bounded by the calendar).
    """
    per_day = h.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n_rows"))
    rank = F.row_number().over(composition.Window.orderBy(F.col("snapshot_date").desc()))
    return per_day.select(rank.cast("int").alias("rank"), "snapshot_date", "n_rows")


# -- clients ---------------------------------------------------------------

def client_latest_portfolio(h: DataFrame, latest: Column | None = None) -> DataFrame:
    return clients.portfolio_summary(latest_snapshot(h, latest))


def top_clients_by_aum(h: DataFrame, latest: Column | None = None, k: int = 10) -> DataFrame:
    totals = latest_snapshot(h, latest).groupBy("client_id").agg(F.sum("aum").alias("total_aum"))
    return clients.top_by_value(totals, k)


def client_rank_in_segment(h: DataFrame, latest: Column | None = None) -> DataFrame:
    return clients.rank_in_group(latest_snapshot(h, latest), "segment")


def client_concentration(h: DataFrame, latest: Column | None = None) -> DataFrame:
    return clients.concentration(latest_snapshot(h, latest))


def portfolio_drift(h: DataFrame, latest: Column | None = None) -> DataFrame:
    return clients.portfolio_drift(h, _latest(h, latest))


def snapshot_diff(h: DataFrame, latest: Column | None = None) -> DataFrame:
    last = _latest(h, latest)
    return clients.snapshot_diff(h, last, previous_date(h, last))


def client_profile_history(h: DataFrame) -> DataFrame:
    return clients.profile_history(h)


def client_dimension_source(h: DataFrame) -> DataFrame:
    return clients.latest_attributes(h)


def dormant_clients(h: DataFrame, latest: Column | None = None) -> DataFrame:
    return clients.dormant_clients(h, _latest(h, latest))


def client_activity_span(h: DataFrame) -> DataFrame:
    return clients.activity_span(h)


def client_statement(h: DataFrame, client_id=None) -> DataFrame:
    return composition.select_entity(clients.statement(h), "client_id", client_id)


def client_attribute_conflicts(h: DataFrame) -> DataFrame:
    return clients.attribute_conflicts(h)


# -- curated-table audits --------------------------------------------------

def class_label_variants(h: DataFrame) -> DataFrame:
    return label_variants(h, "asset_class")


def asset_class_conflicts(h: DataFrame) -> DataFrame:
    return label_conflicts(h, "asset", "asset_class")


# -- models ----------------------------------------------------------------

def client_clusters(h: DataFrame, latest: Column | None = None, k: int = 5) -> DataFrame:
    from folioflow.operators.models import client_clusters as clusters

    return clusters(latest_snapshot(h, latest), k)


def risk_profile_classifier(h: DataFrame, latest: Column | None = None) -> DataFrame:
    from folioflow.operators.models import risk_profile_classifier as classifier

    return classifier(latest_snapshot(h, latest))


def aum_forecast(h: DataFrame, horizon: int = 6) -> DataFrame:
    from folioflow.operators.models import aum_forecast as forecast

    return forecast(h, horizon)


def client_attrition_model(h: DataFrame) -> DataFrame:
    from folioflow.operators.models import client_attrition

    return client_attrition(h)
