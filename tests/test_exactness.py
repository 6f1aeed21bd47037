"""Values that rounding, long numbers or stray characters must not change."""

import datetime

from pyspark.sql import functions as F

from folioflow.functions.numbers import read_bigint, read_int
from folioflow.operators.clients import portfolio_drift, snapshot_diff
from folioflow.operators.composition import value_mix
from folioflow.operators.ordering import spread_order, with_position
from folioflow.operators.quality import late_period_rows
from folioflow.plans.reports import monthly_mean_aum_between
from folioflow.schemas import RAW_HOLDINGS
from folioflow.sources.files import read_csv, read_overlong_csv
from folioflow.sources.lines import split_fields


def test_integers_are_read_from_all_their_digits(spark):
    texts = ["1007.0", "1007.0000000000000000001", "1E-25", "12.50E1", "1200E-2", "0E-9", "1.0123456789E+10", "1E30"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select("i", read_int("t").alias("a"), read_bigint("t").alias("b")).orderBy("i").collect()
    assert [r.a for r in found] == [1007, None, None, 125, 12, 0, None, None]
    assert [r.b for r in found] == [1007, None, None, 125, 12, 0, 10123456789, None]


def test_integers_with_exponents_and_stray_characters(spark):
    expected = {
        "1.0000000000000000000001E3": None,
        "1.0000000000000000000000E3": 1000,
        "10000000000000000000000001E-19": None,
        "1200.00E-2": 12,
        "1250E-2": None,
        "10000000000000000001E-19": None,
        "9.999999999999999995E-1": None,
        "0.0000000000000000000001E25": 1000,
        " +0.00012e4 ": None,
        " -0.0012e4\t": -12,
        "0.000E-40": 0,
        "\x011007": None,
        "1007\x7f": None,
        "\t1007\n": 1007,
        "1E99999999999": None,
        "1.E2": 100,
        ".": None,
        "": None,
    }
    rows = spark.createDataFrame([(t,) for t in expected], "t string")
    assert {r.t: r.n for r in rows.select("t", read_int("t").alias("n")).collect()} == expected


def test_share_is_null_when_amounts_cancel_out(spark):
    rows = spark.createDataFrame([("a", "x", 0.1), ("a", "y", 0.2), ("a", "z", -0.3), ("b", "x", 1.0)], "c string, l string, aum double")
    shares = {(r.c, r.l): r.share_pct for r in value_mix(rows, "c", "l").collect()}
    assert shares == {("a", "x"): None, ("a", "y"): None, ("a", "z"): None, ("b", "x"): 100.0}


def test_reordered_amounts_are_no_change(spark):
    days = [datetime.date(2024, 1, 31), datetime.date(2024, 2, 29)]
    rows = [(1, "c", "a", days[0], v) for v in (0.1, 0.2, 0.3)] + [(1, "c", "a", days[1], v) for v in (0.3, 0.2, 0.1)]
    rows += [(2, "c", "a", days[0], 1.0), (2, "c", "a", days[1], 2.0)]
    held = spark.createDataFrame(rows, "client_id long, asset_class string, asset string, snapshot_date date, aum double").coalesce(1)
    found = snapshot_diff(held, F.lit(days[1]), F.lit(days[0])).collect()
    assert [(r.client_id, r.status) for r in found] == [(2, "changed")]


def test_small_totals_beside_large_amounts_count(spark):
    rows = [("a", "x", 1e12), ("a", "y", -1e12), ("a", "z", 0.5), ("b", "x", 1e25), ("b", "y", None)]
    shares = {(r.c, r.l): r.share_pct for r in value_mix(spark.createDataFrame(rows, "c string, l string, aum double"), "c", "l").collect()}
    assert shares == {("a", "x"): 2e14, ("a", "y"): -2e14, ("a", "z"): 100.0, ("b", "x"): 100.0, ("b", "y"): None}


def test_a_small_change_of_a_large_position_is_reported(spark):
    days = [datetime.date(2024, 1, 31), datetime.date(2024, 2, 29)]
    rows = [(1, "c", "a", days[0], 2e10), (1, "c", "a", days[1], 20000000000.03), (2, "c", "a", days[0], 2e10), (2, "c", "a", days[1], 2e10)]
    held = spark.createDataFrame(rows, "client_id long, asset_class string, asset string, snapshot_date date, aum double")
    assert [r.client_id for r in snapshot_diff(held, F.lit(days[1]), F.lit(days[0])).collect()] == [1]


def test_drift_has_no_share_of_amounts_that_cancel_out(spark):
    days = [datetime.date(2024, m, 28) for m in (1, 2, 3)]
    rows = [(1, k, days[0], v) for k, v in (("x", 0.1), ("y", 0.2), ("z", -0.3))] + [(1, "x", days[1], 9.0)]
    rows += [(1, "x", days[2], 3.0), (1, "w", days[2], 1.0), (2, "x", days[0], 1.0), (3, "x", days[2], 1.0)]
    held = spark.createDataFrame(rows, "client_id long, asset_class string, snapshot_date date, aum double")
    found = {(r.client_id, r.asset_class): (r.first_date, r.first_share_pct, r.latest_share_pct, r.change) for r in portfolio_drift(held, F.lit(days[2])).collect()}
    latest = {"x": 75.0, "w": 25.0, "y": 0.0, "z": 0.0}
    assert found == {(1, k): (days[0], None, v, None) for k, v in latest.items()}


def test_a_year_of_nine_digits_is_a_late_row_without_a_number(spark):
    rows = [("999999999", "1", "2024", "1"), ("2024", "3", "2023", "12"), ("2024", "3", "2024", "03"), ("x", "3", "2024", "1")]
    raw = spark.createDataFrame([(y, m, "1", "c", "k", "1", "1", "1", "RT", py, pm) for y, m, py, pm in rows], RAW_HOLDINGS)
    assert sorted((r.ingestion_year, r.months_late) for r in late_period_rows(raw).collect()) == [("2024", 3), ("999999999", None)]


def test_a_key_with_a_third_of_the_rows_is_ordered_in_several_tasks(spark):
    rows = spark.range(0, 30_000, 1, 8).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows end up in one task
    try:
        parts = spread_order(rows, [F.col("k")]).select("k", F.spark_partition_id().alias("part")).where("k = 7").groupBy("part").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(parts) > 1 and max(r["count"] for r in parts) < 10_001
    assert [tuple(r) for r in with_position(rows, [F.col("k"), F.col("id")]).where("seq in (1, 10005, 10006)").select("seq", "k").orderBy("seq").collect()] == [(1, 1), (10005, 7), (10006, 8)]


def test_open_period_has_all_dates_in_order(spark):
    rows = [(1899, 5, datetime.date(1899, 5, 31), 4.0), (2020, 1, datetime.date(2020, 1, 31), 2.0)]
    held = spark.createDataFrame(rows[::-1], "year int, month int, snapshot_date date, aum double")
    assert [tuple(r) for r in monthly_mean_aum_between(held, None, None).collect()] == [(1899, 5, 4.0), (2020, 1, 2.0)]


def test_overlong_csv_rows_are_kept_apart(spark, tmp_path):
    header = ",".join(f"c{i}" for i in range(11))
    (tmp_path / "a.csv").write_text("\n".join([header, ",".join("abcdefghijk"), ",".join("ABCDEFGHIJKL"), "1,2"]) + "\n")
    assert sorted(r[0] for r in read_csv(spark, str(tmp_path)).collect()) == ["1", "a"]
    assert [r[0] for r in read_overlong_csv(spark, str(tmp_path)).collect()] == ["A"]


def test_a_stray_quote_leaves_other_fields_apart(spark):
    lines = ['a,b "x,c', '"p,q",r', '"p ""q"", s",', ",,", '"open,b']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    found = [r[0] for r in rows.orderBy("i").select(split_fields(F.col("line"))).collect()]
    assert found == [["a", 'b "x', "c"], ["p,q", "r"], ['p "q", s', None], [None, None, None], ['"open', "b"]]


def test_computed_sort_keys_are_left_out_of_the_numbered_rows(spark):
    rows = spark.createDataFrame([(str(i * 7 % 50),) for i in range(50)], "text string")
    numbered = with_position(rows.withColumn("_key", F.col("text").cast("int")), [F.col("_key")], drop=("_key",))
    assert numbered.columns == ["seq", "text"]
    assert [r.text for r in numbered.orderBy("seq").collect()] == [str(i) for i in range(50)]
