"""Sources and sinks: CSV lines, CSV files, stored tables, reruns."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from tables import data_dir
from fixture_rows import catalogs, raw_frame
from folioflow import schemas
from folioflow.plans import jobs
from folioflow.plans.tables import read_client_dimension, upsert_clients
from folioflow.sources import files, lines

HEADER = "ingestion_year,ingestion_month,ingestion_day,client_id,asset_class,asset_code,aum,risk_code,segment_code,period_year,period_month"


def line_frame(spark, texts, name="f.csv"):
    t0 = datetime.datetime(2024, 7, 1)
    rows = [(name, i + 1, text, t0 + datetime.timedelta(microseconds=i)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.HOLDING_LINES)


def test_line_parsing(spark):
    texts = [
        HEADER,
        '2024,6,28,10000000001,"Equities, Global",1001,"30.129,16",1,RT,2024,6\r',
        '2024,6,28,10000000002,"Say ""hi""",NA,5,1,RT,2024',
        "",
        "\r",
        "2024,6,28,1,a,b,c,d,e,f,g,extra",
        "2024,6,28,10000000003,#N/A,1001,7,1,RT,2024,6",
    ]
    lines_df = line_frame(spark, texts)
    raw = lines.lines_to_raw(lines_df).orderBy("line_no").collect()
    assert len(raw) == 3
    assert raw[0].asset_class == "Equities, Global" and raw[0].aum == "30.129,16" and raw[0].period_month == "6"
    assert raw[1].asset_class == 'Say "hi"' and raw[1].asset_code is None and raw[1].period_month is None
    assert raw[2].asset_class is None
    long = lines.long_lines(lines_df).collect()
    assert [(r.line_no, r.n_fields) for r in long] == [(6, 12)]


def test_read_csv_nulls_tokens(spark, tmp_path):
    path = tmp_path / "h.csv"
    path.write_text(HEADER + "\n2024,6,28,10000000001,Equities,1001,NA,1,RT,2024,6\n2024,6,28,#N/A,Equities\n")
    rows = files.read_csv(spark, str(path)).collect()
    assert rows[0].aum is None and rows[0].client_id == "10000000001"
    assert rows[1].client_id is None and rows[1].asset_code is None


def test_merge_by_dates_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    cats = catalogs(spark)
    first = jobs.merge_batch(spark, raw_frame(spark), cats, f"{root}/h").count()
    again = jobs.merge_batch(spark, raw_frame(spark), cats, f"{root}/h").count()
    assert first == again == 10
    # A batch with one date replaces only that date.
    one_day = [("2024", "1", "15", "5001", "Fixed", "1007", "999", "1", "RT", "2024", "1")]
    merged = jobs.merge_batch(spark, raw_frame(spark, one_day), cats, f"{root}/h")
    assert merged.count() == 10
    assert merged.where(F.col("snapshot_date") == "2024-01-15").first().aum == 999.0


def test_client_dimension_merge_twice_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="dim-")
    src = spark.createDataFrame(
        [(1, "LOW", "Retail", datetime.date(2024, 1, 31)), (2, None, "Private", datetime.date(2024, 2, 29))],
        "client_id long, risk_profile string, segment string, last_seen date",
    )
    a = sorted(map(tuple, upsert_clients(spark, src, f"{root}/c").collect()))
    b = sorted(map(tuple, upsert_clients(spark, src, f"{root}/c").collect()))
    assert a == b and len(a) == 2
    older = spark.createDataFrame([(1, "HIGH", "Retail", datetime.date(2023, 1, 31)), (3, "LOW", "Retail", datetime.date(2023, 1, 31))],
                                  "client_id long, risk_profile string, segment string, last_seen date")
    merged = {r.client_id: r.risk_profile for r in upsert_clients(spark, older, f"{root}/c").collect()}
    assert merged == {1: "LOW", 2: None, 3: "LOW"}
    assert read_client_dimension(spark, f"{root}/c").count() == 3


def test_load_catalogs_twice_doubles_rows(spark):
    folder = data_dir("sf0.001")
    spark.sql("CREATE DATABASE catalogs_test")
    try:
        n = jobs.load_catalogs(spark, folder, "catalogs_test").count()
        assert n == sum(spark.read.parquet(os.path.join(folder, f"{t}.parquet")).count() for t in ("assets", "risk_profiles", "segments"))
        assert jobs.load_catalogs(spark, folder, "catalogs_test").count() == 2 * n
    finally:
        spark.sql("DROP DATABASE catalogs_test CASCADE")


def test_ordered_raw_history_positions(spark):
    folder = data_dir("sf0.001")
    out = jobs.ordered_raw_history(spark, folder)
    rows = out.collect()
    seqs = sorted(r.seq for r in rows)
    assert seqs == list(range(1, len(rows) + 1))

    def num(x):
        try:
            return float(x.strip())
        except (AttributeError, ValueError):
            return None

    def key(r):
        return tuple((v is None, v or 0.0) for v in (num(r.ingestion_year), num(r.ingestion_month), num(r.ingestion_day), num(r.client_id)))

    by_seq = sorted(rows, key=lambda r: r.seq)
    assert all(key(a) <= key(b) for a, b in zip(by_seq, by_seq[1:]))


def test_export_replaces_folder(spark, tmp_path):
    folder = data_dir("sf0.001")
    expected = sorted(map(str, jobs.latest_snapshot(spark, folder).collect()))
    for _ in range(2):
        assert sorted(map(str, jobs.export_latest_snapshot(spark, folder, str(tmp_path)).collect())) == expected


def test_jobs_run_twice_into_the_same_target_store_the_same_rows(spark, tmp_path):
    folder = data_dir("sf0.001")
    stored = [jobs.curate_holdings, jobs.curate_holdings_for_dates, jobs.client_profile_history, jobs.upsert_client_dimension, jobs.dashboard_feed]
    for job in (*stored, jobs.reject_report, jobs.ingest_holding_files, jobs.files_to_holdings):
        first, second = (sorted(map(str, job(spark, folder, target=str(tmp_path / job.__name__)).collect())) for _ in range(2))
        assert first and first == second, job.__name__


def test_empty_and_missing_segments_survive_the_export(spark, tmp_path):
    tables = catalogs(spark, segments=[("RT", ""), ("PV", None)])
    for name, table in {"raw_holdings": raw_frame(spark), **vars(tables)}.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {r.segment for r in jobs.export_latest_snapshot(spark, str(tmp_path)).collect()} == {"", None}


def test_stored_holdings_round_trip(spark):
    folder = data_dir("sf0.001")
    stored = jobs.curate_holdings(spark, folder)
    assert stored.columns == list(schemas.HOLDINGS.fieldNames())
    assert stored.count() == jobs.curation(spark, folder).holdings.count()
