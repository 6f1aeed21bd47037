"""Runnable jobs over a folder of input tables.

Each job takes a session and the folder holding ``raw_holdings``,
``holding_lines`` and the three catalogs as ``<name>.parquet`` and returns a
DataFrame.  Report jobs curate the raw history lazily (on_error='drop') and
report from it in the same plan; jobs that store tables write them under a
fresh folder inside the session's shared folder (``spark.checkpoint.dir``) and
return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioflow import schemas
from folioflow.plans import audits, reports
from folioflow.plans.curation import Curation
from folioflow.plans.tables import upsert_clients
from folioflow.operators import affinity, changes, quality, risk
from folioflow.session import new_run_dir
from folioflow.sources import files, lines as line_parsing
from folioflow.sources.sinks import read_holdings, read_partitioned, read_table, write_holdings, write_partitioned, write_table
from folioflow.sources.tables import Catalogs, read_catalogs, read_holding_lines, read_inputs, read_raw_holdings


def curation(spark: SparkSession, folder: str, on_error: str = "drop") -> Curation:
    """The curation plans of the raw history and catalogs stored in folder."""
    return Curation.of(read_inputs(spark, folder), on_error=on_error)


def _holdings_and_latest(spark: SparkSession, folder: str):
    c = curation(spark, folder)
    return c.holdings, c.latest_date


def _latest_rows(spark: SparkSession, folder: str):
    """Holdings of the latest date only (for reports that read nothing else) and that date."""
    rows, (latest,) = curation(spark, folder).newest_holdings()
    return rows, latest


# -- curation --------------------------------------------------------------

def store_curation(c: Curation, holdings_path: str, quarantine_path: str, replace: str = "partitions") -> None:
    """Write the curated holdings by snapshot date and the rows that failed typing."""
    write_holdings(c.holdings_by_date, holdings_path, replace, balanced=True)
    if c.on_error == "drop":
        write_table(c.quarantine, quarantine_path, "overwrite")


def curate_holdings(spark: SparkSession, folder: str, on_error: str = "drop", target: str | None = None) -> DataFrame:
    """Curate the raw history into the holdings table stored by snapshot date."""
    run = target or new_run_dir(spark, "curate")
    c = curation(spark, folder, on_error)
    store_curation(c, f"{run}/holdings", f"{run}/quarantine")
    return read_holdings(spark, f"{run}/holdings")


def merge_batch(spark: SparkSession, raw_batch: DataFrame, catalogs: Catalogs, holdings_path: str) -> DataFrame:
    """Curate a raw batch and replace, in the stored table, exactly the dates it brings."""
    c = Curation(raw_batch, catalogs, on_error="drop")
    write_holdings(c.holdings_by_date, holdings_path, replace="partitions", balanced=True)
    return read_holdings(spark, holdings_path)


def curate_holdings_for_dates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the raw history as a batch into a stored holdings table, replacing the dates that it brings."""
    run = target or new_run_dir(spark, "merge")
    return merge_batch(spark, read_raw_holdings(spark, folder), read_catalogs(spark, folder), f"{run}/holdings")


def typed_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, deduplicated, typed and recoded rows before the catalog joins."""
    return curation(spark, folder).typed


def dedupe_raw_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Complete raw rows with long enough client ids, exact copies removed, as text."""
    return curation(spark, folder).distinct_raw


def validate_raw_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct kept raw rows that would fail typing, with the first failing column."""
    return curation(spark, folder).quarantine


def row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after each curation stage."""
    return audits.row_funnel(curation(spark, folder))


def reject_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write (replacing what is there) and return every raw row curation removes, with the first rule that removed it."""
    run = target or new_run_dir(spark, "rejects")
    write_table(audits.reject_report(curation(spark, folder)), f"{run}/rejects")
    return read_table(spark, f"{run}/rejects", schemas.QUARANTINE)


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of clean rows that a catalog lacks."""
    c = curation(spark, folder)
    keyed = Catalogs(
        assets=c._catalogs.assets,
        risk_profiles=c._catalogs.risk_profiles,
        segments=c._catalogs.segments.select(F.rtrim("segment_code").alias("segment_code"), "segment"),
    )
    return quality.unmatched_codes(c.typed, keyed)


def catalog_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog codes that occur more than once."""
    return quality.catalog_key_check(read_catalogs(spark, folder))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, distinct texts, lengths and unreadable numbers of every raw column."""
    return quality.column_profile(read_raw_holdings(spark, folder))


def near_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw rows repeated with different accounting periods."""
    return quality.near_duplicates(curation(spark, folder).distinct_raw)


def late_period_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows ingested in a month other than their accounting period."""
    return quality.late_period_rows(read_raw_holdings(spark, folder))


def ordered_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """The raw history numbered in (year, month, day, client) order, numbers read as numbers."""
    from folioflow.functions import read_decimal, read_double
    from folioflow.operators.ordering import with_position

    raw = read_raw_holdings(spark, folder)
    # The double orders numbers of any size, the decimal those that are equal as doubles.
    columns = ("ingestion_year", "ingestion_month", "ingestion_day", "client_id")
    keys = {f"_{read.__name__}_{c}": read(c) for c in columns for read in (read_double, read_decimal)}
    ordered = with_position(raw.withColumns(keys), [F.col(k).asc_nulls_last() for k in keys], "seq", drop=tuple(keys))
    return ordered.select("seq", *schemas.RAW_HOLDINGS.fieldNames())


# -- delivered files -------------------------------------------------------

def ingest_lines(spark: SparkSession, lines: DataFrame, raw_path: str, quarantine_path: str) -> DataFrame:
    """Parse delivered lines into the raw text table (replaced) and quarantine long lines."""
    write_table(line_parsing.lines_to_raw(lines), raw_path, "overwrite")
    write_table(line_parsing.long_lines(lines), quarantine_path, "overwrite")
    return read_table(spark, raw_path, schemas.INGESTED_LINES)


def ingest_holding_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Delivered CSV lines to the raw holdings text table, which a rerun replaces."""
    run = target or new_run_dir(spark, "ingest")
    return ingest_lines(spark, read_holding_lines(spark, folder), f"{run}/raw_holdings", f"{run}/long_lines")


def files_to_holdings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole job: ingest delivered lines, store the raw table, curate and store holdings.

    A rerun replaces the raw table and those snapshot dates of the holdings that the lines hold.
    """
    run = target or new_run_dir(spark, "files")
    raw = ingest_lines(spark, read_holding_lines(spark, folder), f"{run}/raw_holdings", f"{run}/long_lines")
    c = Curation(raw.select(*schemas.RAW_HOLDINGS.fieldNames()), read_catalogs(spark, folder), on_error="drop")
    store_curation(c, f"{run}/holdings", f"{run}/quarantine")
    return read_holdings(spark, f"{run}/holdings")


def load_catalogs(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Create the three catalog tables when missing, append the input rows, list what is stored.

    Without the name of an existing database, the tables are made in a new one.
    """
    run = new_run_dir(spark, "catalogs")
    if database is None:
        database = run.rsplit("/", 1)[-1].replace("-", "_")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{run}'")
    catalogs = read_catalogs(spark, folder)
    stored = []
    for name, df, code, label in (
        ("assets", catalogs.assets, "asset_code", "asset"),
        ("risk_profiles", catalogs.risk_profiles, "risk_code", "risk_profile"),
        ("segments", catalogs.segments, "segment_code", "segment"),
    ):
        table = files.load_catalog(spark, df, name, f"{run}/{name}", f"{database}.{name}")
        stored.append(
            spark.table(table).select(
                F.lit(name).alias("catalog"), F.col(code).cast("string").alias("code"), F.col(label).alias("label")
            )
        )
    return quality.union_all(stored)


# -- reports from the raw history ------------------------------------------

def latest_snapshot(spark, folder):
    """Curated rows of the latest snapshot date."""
    return reports.latest_snapshot(*_latest_rows(spark, folder))


def latest_snapshot_date(spark, folder):
    """The latest snapshot date with its year, month and day."""
    return reports.latest_snapshot_date(*_latest_rows(spark, folder))


def snapshot_dates_newest_first(spark, folder):
    """Snapshot dates ranked newest first, with row counts."""
    return reports.snapshot_dates_newest_first(curation(spark, folder).holdings)


def year_range(spark, folder):
    """First and last year of the curated history and the number of years."""
    return reports.year_range(curation(spark, folder).holdings)


def selector_values(spark, folder):
    """Dashboard selector values with the date each was last seen."""
    return reports.selector_values(curation(spark, folder).holdings)


def monthly_mean_aum(spark, folder, year=None):
    """Mean position value per month, optionally for one year."""
    return reports.monthly_mean_aum(curation(spark, folder).holdings, year)


def monthly_mean_aum_between(spark, folder, start=None, end=None):
    """Mean position value per month within a period (whole history by default)."""
    return reports.monthly_mean_aum_between(curation(spark, folder).holdings, start, end)


def monthly_mean_total_aum(spark, folder, start=None, end=None):
    """Mean of the whole portfolio's daily totals per month."""
    return reports.monthly_mean_total_aum(curation(spark, folder).holdings, start, end)


def client_class_mix(spark, folder, client_id=None):
    """Each client's rows by asset class at the latest date."""
    h, latest = _latest_rows(spark, folder)
    return reports.client_class_mix(h, latest, client_id)


def client_asset_mix(spark, folder, client_id=None):
    """Each client's rows by asset name at the latest date."""
    h, latest = _latest_rows(spark, folder)
    return reports.client_asset_mix(h, latest, client_id)


def segment_class_mix(spark, folder, segment=None):
    """Each segment's rows by asset class at the latest date."""
    h, latest = _latest_rows(spark, folder)
    return reports.segment_class_mix(h, latest, segment)


def risk_class_mix(spark, folder, risk_profile=None):
    """Each risk profile's rows by asset class at the latest date."""
    h, latest = _latest_rows(spark, folder)
    return reports.risk_class_mix(h, latest, risk_profile)


def client_class_value_mix(spark, folder, client_id=None):
    """Each client's value by asset class at the latest date."""
    h, latest = _latest_rows(spark, folder)
    return reports.client_class_value_mix(h, latest, client_id)


def client_asset_value_mix(spark, folder, client_id=None):
    """Each client's value by asset name at the latest date."""
    h, latest = _latest_rows(spark, folder)
    return reports.client_asset_value_mix(h, latest, client_id)


def segment_class_value_mix(spark, folder, segment=None):
    """Each segment's value by asset class at the latest date."""
    h, latest = _latest_rows(spark, folder)
    return reports.segment_class_value_mix(h, latest, segment)


def risk_class_value_mix(spark, folder, risk_profile=None):
    """Each risk profile's value by asset class at the latest date."""
    h, latest = _latest_rows(spark, folder)
    return reports.risk_class_value_mix(h, latest, risk_profile)


def segment_class_mix_history(spark, folder):
    """The segment asset-class mix on every snapshot date."""
    return reports.segment_class_mix_history(curation(spark, folder).holdings)


def asset_holders_latest(spark, folder):
    """Holders, rows and value of every asset at the latest date."""
    return reports.asset_holders_latest(*_latest_rows(spark, folder))


def segment_risk_class_cube(spark, folder):
    """Latest-date counts and values by segment, risk profile and class, with subtotals."""
    return reports.segment_risk_class_cube(*_latest_rows(spark, folder))


def approx_distinct_clients_by_month(spark, folder):
    """Estimated distinct active clients per month."""
    return reports.approx_distinct_clients_by_month(curation(spark, folder).holdings)


def approx_distinct_clients_by_segment(spark, folder):
    """Estimated distinct clients per segment over the whole history."""
    return reports.approx_distinct_clients_by_segment(curation(spark, folder).holdings)


def approx_aum_quantiles_by_segment(spark, folder):
    """Approximate value percentiles per segment at the latest date."""
    return reports.approx_aum_quantiles_by_segment(*_latest_rows(spark, folder))


def aum_month_over_month(spark, folder):
    """Month-over-month change of the portfolio's monthly average value."""
    return reports.aum_month_over_month(curation(spark, folder).holdings)


def rolling_three_month_aum(spark, folder):
    """Three-month moving average of the portfolio's monthly average value."""
    return reports.rolling_three_month_aum(curation(spark, folder).holdings)


def class_value_trend(spark, folder):
    """Value per asset class and its share on every snapshot date."""
    return reports.class_value_trend(curation(spark, folder).holdings)


def segment_aum_by_date(spark, folder):
    """Value, clients and rows per segment on every snapshot date."""
    return reports.segment_aum_by_date(curation(spark, folder).holdings)


def risk_aum_by_date(spark, folder):
    """Value, clients and rows per risk profile on every snapshot date."""
    return reports.risk_aum_by_date(curation(spark, folder).holdings)


def snapshot_coverage(spark, folder):
    """Rows, clients and value of every snapshot date."""
    return reports.snapshot_coverage(curation(spark, folder).holdings)


def missing_months(spark, folder):
    """Calendar months inside the history without any snapshot."""
    return reports.missing_months(curation(spark, folder).holdings)


def client_monthly_aum(spark, folder):
    """Each client's mean daily total per month."""
    return reports.client_monthly_aum(curation(spark, folder).holdings)


def new_clients_by_month(spark, folder):
    """Active and first-time clients per month."""
    return reports.new_clients_by_month(curation(spark, folder).holdings)


def segment_client_counts(spark, folder):
    """Distinct clients per segment and month."""
    return reports.segment_client_counts(curation(spark, folder).holdings)


def client_latest_portfolio(spark, folder):
    """Every client's portfolio summary at the latest date."""
    return reports.client_latest_portfolio(*_latest_rows(spark, folder))


def top_clients_by_aum(spark, folder, k=10):
    """Clients with the most value at the latest date, ties at the boundary included."""
    h, latest = _latest_rows(spark, folder)
    return reports.top_clients_by_aum(h, latest, k)


def client_rank_in_segment(spark, folder):
    """Rank and share of each client within its segment at the latest date."""
    return reports.client_rank_in_segment(*_latest_rows(spark, folder))


def client_concentration(spark, folder):
    """Concentration of each client's value in few assets at the latest date."""
    return reports.client_concentration(*_latest_rows(spark, folder))


def portfolio_drift(spark, folder):
    """Change of each client's class mix by value from its first date to the latest."""
    return reports.portfolio_drift(*_holdings_and_latest(spark, folder))


def snapshot_diff(spark, folder):
    """Positions opened, closed or changed between the two latest dates."""
    rows, (latest, _) = curation(spark, folder).newest_holdings(2)
    return reports.snapshot_diff(rows, latest)


def dormant_clients(spark, folder):
    """Clients absent from the latest snapshot, with their last date and value."""
    return reports.dormant_clients(*_holdings_and_latest(spark, folder))


def client_activity_span(spark, folder):
    """First and last appearance and activity of every client."""
    return reports.client_activity_span(curation(spark, folder).holdings)


def client_statement(spark, folder, client_id=None):
    """A client's positions and value on every snapshot date."""
    return reports.client_statement(curation(spark, folder).holdings, client_id)


def client_attribute_conflicts(spark, folder):
    """Clients carrying several risk profiles or segments on one date."""
    return reports.client_attribute_conflicts(curation(spark, folder).holdings)


def class_label_variants(spark, folder):
    """Asset-class labels that differ only in case, blanks or Unicode form."""
    return reports.class_label_variants(curation(spark, folder).holdings)


def asset_class_conflicts(spark, folder):
    """Assets appearing under more than one asset class."""
    return reports.asset_class_conflicts(curation(spark, folder).holdings)


def holdings_by_asset_class_and_month(spark, folder):
    """Value and clients of every asset class in every month."""
    return changes.class_by_month(curation(spark, folder).holdings)


def client_retention_cohorts(spark, folder):
    """Clients of each starting month who are still active in later months."""
    return changes.retention_cohorts(curation(spark, folder).holdings)


def aum_change_drivers(spark, folder):
    """Each month's change of value by clients who joined or left and positions opened, closed or revalued."""
    return changes.aum_change_drivers(curation(spark, folder).holdings)


def snapshot_revisions(spark, folder):
    """How the size and value of each snapshot date changed as further files for it arrived."""
    delivered = line_parsing.lines_to_raw(read_holding_lines(spark, folder))
    c = Curation(delivered, read_catalogs(spark, folder), on_error="drop")
    return changes.revisions(c.arrivals(delivered))


def asset_cooccurrence(spark, folder, min_clients=10):
    """Pairs of assets that clients hold together at the latest date."""
    return affinity.asset_pairs(_latest_rows(spark, folder)[0], min_clients)


def asset_recommendations(spark, folder, k=5):
    """The assets that each client never held but most likely wants, learned from all holdings."""
    return affinity.asset_recommendations(curation(spark, folder).holdings, k)


def asset_monthly_returns(spark, folder):
    """Each asset's return in every month, estimated from positions held throughout it."""
    return risk.asset_monthly_returns(curation(spark, folder).holdings)


def suspicious_position_values(spark, folder, factor=10):
    """Position values that break with the position's own past, such as a misplaced decimal point."""
    return risk.suspicious_values(curation(spark, folder).holdings, factor)


# -- jobs that store tables ------------------------------------------------

def client_value_at_risk(spark, folder, target=None):
    """Store each asset's monthly returns (replaced); return what each latest portfolio would lose in a bad month."""
    path = f"{target or new_run_dir(spark, 'risk')}/asset_monthly_returns"
    write_table(asset_monthly_returns(spark, folder), path)
    return risk.value_at_risk(_latest_rows(spark, folder)[0], read_table(spark, path))


def standardize_asset_classes(spark, folder, target=None):
    """Store the holdings with one spelling for each asset class, and the table of spellings; both are replaced."""
    run = target or new_run_dir(spark, "classes")
    stored = curate_holdings(spark, folder)
    write_table(quality.standard_labels(stored), f"{run}/asset_class_spellings")
    labels = read_table(spark, f"{run}/asset_class_spellings")
    write_holdings(quality.with_standard_labels(stored, labels), f"{run}/holdings", replace="all")
    return read_holdings(spark, f"{run}/holdings")


def reconcile_history_with_files(spark, folder):
    """Store every position of the history and of the delivered files by status; return counts per date."""
    path = f"{new_run_dir(spark, 'reconcile')}/positions"
    positions = changes.compared_positions(curation(spark, folder).holdings, files_to_holdings(spark, folder))
    write_partitioned(positions, path, "status", replace="all")
    return changes.reconciliation(spark.read.schema(positions.schema).parquet(path))


def client_profile_history(spark, folder, target=None):
    """Write (replacing what is there) and return each client's risk-profile and segment validity periods."""
    run = target or new_run_dir(spark, "profiles")
    write_table(reports.client_profile_history(curation(spark, folder).holdings), f"{run}/client_profile_history")
    return spark.read.parquet(f"{run}/client_profile_history").select(
        "client_id", "risk_profile", "segment", "valid_from", "valid_to", "is_current"
    )


def upsert_client_dimension(spark, folder, target=None):
    """Merge every client's latest profile and segment into a client table."""
    run = target or new_run_dir(spark, "clients")
    source = reports.client_dimension_source(curation(spark, folder).holdings)
    return upsert_clients(spark, source, f"{run}/clients")


def export_latest_snapshot(spark, folder, target=None):
    """Publish the latest snapshot as a folder partitioned by segment (replaced) and read it back.

    The label is also a data column: names of partition folders don't tell empty from missing.
    """
    path = f"{target or new_run_dir(spark, 'export')}/latest_snapshot"
    write_partitioned(latest_snapshot(spark, folder).withColumn("segment_label", F.col("segment")), path, "segment", replace="all")
    stored = read_partitioned(spark, path, T.StructType([*schemas.HOLDINGS.fields, T.StructField("segment_label", T.StringType())]))
    return stored.withColumn("segment", F.col("segment_label")).select(*schemas.HOLDINGS.fieldNames())


def dashboard_feed(spark, folder, target=None):
    """Write (replacing what is there) and return one table with the data of all dashboard charts."""
    path = f"{target or new_run_dir(spark, 'feed')}/dashboard_feed"
    c = curation(spark, folder)
    snapshot, (latest,) = c.newest_holdings()
    write_table(reports.dashboard_feed(c.holdings, snapshot, latest), path)
    return read_table(spark, path)


DASHBOARD_REPORTS = (
    "monthly_mean_aum",
    "client_class_mix",
    "client_asset_mix",
    "segment_class_mix",
    "risk_class_mix",
    "selector_values",
    "monthly_mean_total_aum",
)


def publish_dashboard(spark: SparkSession, raw: DataFrame, catalogs: Catalogs, out: str) -> DataFrame:
    """Curate, store holdings by date, and write every dashboard report from the stored table."""
    c = Curation(raw, catalogs, on_error="drop")
    store_curation(c, f"{out}/holdings", f"{out}/quarantine")
    stored = read_holdings(spark, f"{out}/holdings")
    for name in DASHBOARD_REPORTS:
        write_table(getattr(reports, name)(stored), f"{out}/{name}")
    return spark.read.parquet(f"{out}/segment_class_mix").select(
        "segment", "asset_class", "n_rows", "share_pct", "legacy_pct"
    )


def refresh_dashboard(spark, folder, target=None):
    """Entry point: curate and store holdings, publish the dashboard reports, return the segment mix."""
    run = target or new_run_dir(spark, "dashboard")
    inputs = read_inputs(spark, folder)
    return publish_dashboard(spark, inputs.raw, inputs.catalogs, run)


# -- models ----------------------------------------------------------------

def client_clusters(spark, folder, k=5):
    """K-means clusters of clients by their latest asset-class mix."""
    return reports.client_clusters(*_latest_rows(spark, folder), k=k)


def risk_profile_classifier(spark, folder):
    """Predicted risk profile per client from its latest mix, with mismatches flagged."""
    return reports.risk_profile_classifier(*_latest_rows(spark, folder))


def aum_forecast(spark, folder, horizon=6):
    """Monthly average portfolio value with a forecast for the coming months."""
    return reports.aum_forecast(curation(spark, folder).holdings, horizon)


def client_attrition_model(spark, folder):
    """Probability that each latest-date client is absent on the next snapshot date."""
    return reports.client_attrition_model(curation(spark, folder).holdings)
