"""Streaming curation over hand-made deliveries that arrive in several batches."""

import datetime

import pytest

from folioflow import schemas
from folioflow.session import new_run_dir
from folioflow.sources.tables import Catalogs
from folioflow.streaming.lines import StreamPaths, read_stream_holdings
from folioflow.streaming.reports import read_report, start_curation

HEADER = "ingestion_year,ingestion_month,ingestion_day,...,header"


def line(month="6", client="123456", asset="1001", aum="10", year="2024", day="28"):
    """A made-up data line in the order of the raw columns."""
    values = {
        "ingestion_year": year, "ingestion_month": month, "ingestion_day": day, "client_id": client, "asset_class": "Equities",
        "asset_code": asset, "aum": aum, "risk_code": "1", "segment_code": "AA",
    }
    return ",".join(values.get(c, "2024") for c in schemas.RAW_HOLDINGS.fieldNames())


@pytest.fixture(scope="module")
def catalogs(spark):
    return Catalogs(
        assets=spark.createDataFrame([(1001, "Fund A"), (1002, "Fund B")], schemas.ASSETS),
        risk_profiles=spark.createDataFrame([(1, "LOW")], schemas.RISK_PROFILES),
        segments=spark.createDataFrame([("AA", "Retail")], schemas.SEGMENTS),
    )


@pytest.fixture(scope="module")
def paths(spark, catalogs):
    """Four deliveries, each its own run of the stream over one checkpoint."""
    folder = new_run_dir(spark, "stream-test")
    out = StreamPaths(f"{folder}/out")
    deliveries = [
        ("a.csv", [HEADER]),
        ("b.csv", [HEADER, line("6"), line("5", aum="7"), ""]),
        ("c.csv", [HEADER, line("06"), line("6"), line("June"), line("6", asset="1002", aum="5"), line("5", aum="3")]),
        ("b.csv", [HEADER, line("6"), line("5", aum="7"), "", line("7", client="777777", aum="1") + ",more"]),
    ]
    for n, (name, lines) in enumerate(deliveries):
        arrived = datetime.datetime(2024, 7, 1 + n)
        rows = [(name, i, text, arrived) for i, text in enumerate(lines, start=1)]
        spark.createDataFrame(rows, schemas.HOLDING_LINES).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        start_curation(spark, f"{folder}/landing", catalogs, out).awaitTermination()
    return out


def test_texts_that_differ_stay_apart_across_batches(spark, paths):
    rows = read_stream_holdings(spark, paths).where("month = 6 and asset = 'Fund A'").collect()
    assert [r.aum for r in rows] == [10.0, 10.0]  # months 6 and 06; the repeated 6 is dropped


def test_unreadable_month_is_quarantined(spark, paths):
    bad = spark.read.parquet(paths.quarantine).collect()
    assert [(r.ingestion_month, r.reason) for r in bad] == [("June", "bad_ingestion_month")]


def test_latest_value_adds_rows_of_the_last_date_only(spark, paths):
    rows = read_report(spark, paths, "client_latest_aum").collect()
    assert [tuple(r) for r in rows] == [(123456, datetime.date(2024, 6, 28), 25.0)]


def test_statement_by_date(spark, paths):
    rows = read_report(spark, paths, "client_statement").orderBy("snapshot_date").collect()
    may, june = datetime.date(2024, 5, 28), datetime.date(2024, 6, 28)
    assert [tuple(r) for r in rows] == [(123456, may, 2, 1, 10.0), (123456, june, 3, 2, 25.0)]


def test_audit_has_one_row_for_each_delivery(spark, paths):
    rows = read_report(spark, paths, "file_audit").orderBy("delivered_at").collect()
    day = [datetime.datetime(2024, 7, d) for d in range(1, 5)]
    assert [tuple(r) for r in rows] == [
        ("a.csv", day[0], 1, 0, 0, 0, False),
        ("b.csv", day[1], 4, 1, 0, 2, False),
        ("c.csv", day[2], 6, 0, 0, 5, False),
        ("b.csv", day[3], 5, 1, 1, 2, True),
    ]


def test_stream_that_starts_without_rows_has_empty_reports(spark, catalogs):
    folder = new_run_dir(spark, "stream-test")
    out = StreamPaths(f"{folder}/out")
    rows = [("a.csv", 1, HEADER, datetime.datetime(2024, 7, 1))]
    spark.createDataFrame(rows, schemas.HOLDING_LINES).coalesce(1).write.parquet(f"{folder}/landing")
    start_curation(spark, f"{folder}/landing", catalogs, out).awaitTermination()
    for name in ("monthly_mean_aum", "segment_class_mix", "client_latest_aum", "client_statement", "snapshot_coverage"):
        assert read_report(spark, out, name).collect() == []
