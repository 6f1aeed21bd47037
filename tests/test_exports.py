"""The job from CSV exports to named tables, on made-up files."""

import pytest
from fixture_rows import ASSETS, RISKS, SEGMENTS
from folioflow.plans.exports import ExportFiles, StoredTables, load_exports
from folioflow.sources.files import read_csv, read_overlong_csv

HEADER = "ingestion_year,ingestion_month,ingestion_day,client_id,asset_class,asset_code,aum,risk_code,segment_code,period_year,period_month"


def write(path, lines, end="\n"):
    path.write_text(end.join(lines) + end, encoding="utf-8", newline="")
    return str(path)


@pytest.fixture
def exports(tmp_path):
    history = [
        HEADER,
        '2024,2,10,5001,"Fixed, ""safe""\nand long",1007,100.5,1,RT,2024,2',
        "2024,2,10,5001, Fund ,1007.0,-1,1,RT,2024,2",
        "2024,2,10,5001,NA,1007,1,1,RT,2024,2",
        "2024,2,10,5001,Fund,1007,x,1,RT,2024,2",
        "2024,2,10,5001,Fund,1007,1,1,RT,2024,2,",
        "2024,2,10,5001,Fund,1007",
    ]
    return ExportFiles(
        write(tmp_path / "history.csv", history),
        write(tmp_path / "assets.csv", ["asset_code,asset", *(f"{c}.0,{n}" for c, n in ASSETS)]),
        write(tmp_path / "risks.csv", ["risk_code,risk_profile", *(f"{c},{n}" for c, n in RISKS)]),
        write(tmp_path / "segments.csv", ["segment_code,segment", *(f"{c},{n}" for c, n in SEGMENTS)]),
    )


def test_loading_twice_into_the_same_tables_changes_nothing(spark, exports, tmp_path):
    spark.sql(f"CREATE DATABASE exports_test LOCATION '{tmp_path}/tables'")
    tables = StoredTables.within("exports_test")
    try:
        contents = []
        for _ in range(2):
            found = sorted((r.asset_class, r.asset, r.aum, r.segment) for r in load_exports(spark, exports, tables).collect())
            assert found == [(" Fund ", "Bond Fund", -1.0, "Retail"), ('Fixed, "safe"\nand long', "Bond Fund", 100.5, "Retail")]
            contents.append({name: sorted(map(str, spark.table(name).collect())) for name in vars(tables).values()})
        assert contents[0] == contents[1]
        sizes = {name.split(".")[1]: len(rows) for name, rows in contents[0].items()}
        assert sizes == {"raw_holdings": 5, "assets": 4, "risk_profiles": 2, "segments": 2, "holdings": 2, "overlong_rows": 1, "rejected_rows": 1}
        assert [r.reason for r in spark.table(tables.rejected_rows).collect()] == ["bad_aum"]
        assert spark.catalog.listColumns(tables.holdings)[-1].isPartition
    finally:
        spark.sql("DROP DATABASE exports_test CASCADE")


def test_rows_with_too_many_fields_are_told_from_short_ones(spark, tmp_path):
    fields = ["a"] * 10
    rows = [[*fields, ""], [*fields, "b", ""], [*fields, "c", "", ""], [*fields, '"d,\r\n,d"'], ["e"]]
    path = write(tmp_path / "a.csv", [HEADER, *map(",".join, rows)])
    assert [r.period_month for r in read_csv(spark, path).collect()] == [None, "d,\r\n,d", None]
    assert [r.period_month for r in read_overlong_csv(spark, path).collect()] == ["b", "c"]
