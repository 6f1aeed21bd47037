"""Curation rules on the hand-made history."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from fixture_rows import HAND_ROWS, catalogs, raw_frame
from folioflow.functions import valid_date
from folioflow.operators import cleaning
from folioflow.plans import audits, reports
from folioflow.plans.curation import Curation
from folioflow.rules import RAW_COLUMNS, CurationRules


def curation(spark, rows=None, on_error="drop", **cat):
    return Curation(raw_frame(spark, rows), catalogs(spark, **cat), on_error=on_error)


def test_row_funnel_counts(spark):
    c = curation(spark)
    funnel = {r.stage: r.n_rows for r in audits.row_funnel(c).collect()}
    assert funnel == {
        "raw": 18, "complete": 15, "long_client_id": 14, "distinct": 13, "typed": 13,
        "with_asset": 12, "with_risk": 11, "with_segment": 10,
    }
    assert c.holdings.count() == 10


def test_latest_date_is_global_after_joins(spark):
    c = curation(spark)
    row = spark.range(1).select(c.latest_date.alias("d")).first()
    assert row.d == datetime.date(2024, 2, 10)
    assert reports.latest_snapshot(c.holdings, c.latest_date).count() == 7


def test_recoding_and_segment_cut(spark):
    c = curation(spark)
    typed = {(r.client_id, r.asset_code, r.segment_code) for r in c.typed.collect()}
    assert (5001, 1020, "RT") in typed and (5001, 1115, "RT") in typed and (5002, 1115, "PV") in typed
    assert all(code not in (10007, 1015, 1022) for _, code, _ in typed)


def test_client_class_mix(spark):
    c = curation(spark)
    got = {(r.client_id, r.asset_class): (r.n_rows, round(r.share_pct, 2), round(r.legacy_pct, 2))
           for r in reports.client_class_mix(c.holdings, c.latest_date).collect()}
    assert got == {
        (5001, "Equity"): (1, 25.0, 33.33), (5001, "Fixed"): (3, 75.0, 100.0),
        (5002, "Equity"): (2, 66.67, 100.0), (5002, "Fund"): (1, 33.33, 50.0),
    }


def test_client_asset_mix_legacy_uses_all_rows(spark):
    c = curation(spark)
    got = {r.asset: (r.n_rows, round(r.share_pct, 2), round(r.legacy_pct, 2))
           for r in reports.client_asset_mix(c.holdings, c.latest_date, client_id=5001).collect()}
    assert got == {"Blue Chip": (1, 25.0, 14.29), "Bond Fund": (2, 50.0, 28.57), "Term Deposit": (1, 25.0, 14.29)}


def test_segment_and_risk_mix(spark):
    c = curation(spark)
    seg = {(r.segment, r.asset_class): (r.n_rows, round(r.share_pct, 2), round(r.legacy_pct, 2))
           for r in reports.segment_class_mix(c.holdings, c.latest_date).collect()}
    assert seg == {
        ("Retail", "Equity"): (1, 25.0, 50.0), ("Retail", "Fixed"): (3, 75.0, 150.0),
        ("Private", "Equity"): (2, 66.67, 100.0), ("Private", "Fund"): (1, 33.33, 50.0),
    }
    risk = {(r.risk_profile, r.asset_class): (r.n_rows, round(r.share_pct, 2), round(r.legacy_pct, 2))
            for r in reports.risk_class_mix(c.holdings, c.latest_date).collect()}
    assert risk == {
        ("LOW", "Equity"): (1, 20.0, 33.33), ("LOW", "Fixed"): (3, 60.0, 100.0), ("LOW", "Fund"): (1, 20.0, 33.33),
        ("HIGH", "Equity"): (2, 100.0, 200.0),
    }


def test_value_mix(spark):
    c = curation(spark)
    got = {(r.risk_profile, r.asset_class): round(r.share_pct, 2)
           for r in reports.risk_class_value_mix(c.holdings, c.latest_date).collect()}
    assert got == {("LOW", "Equity"): 42.86, ("LOW", "Fixed"): 28.57, ("LOW", "Fund"): 28.57, ("HIGH", "Equity"): 100.0}


def test_monthly_means(spark):
    c = curation(spark)
    per_row = {(r.year, r.month): r.avg_aum for r in reports.monthly_mean_aum(c.holdings).collect()}
    assert per_row == {(2023, 12): 100.0, (2024, 1): 200.0, (2024, 2): 300.0}
    totals = {(r.year, r.month): (r.n_dates, r.avg_total_aum) for r in reports.monthly_mean_total_aum(c.holdings).collect()}
    assert totals[(2024, 2)] == (2, 1200.0)
    span = reports.monthly_mean_aum_between(c.holdings, "2023-12-31", "2024-01-31").collect()
    assert {(r.year, r.month) for r in span} == {(2023, 12), (2024, 1)}


def test_doubled_catalogs_multiply_rows(spark):
    from fixture_rows import ASSETS, RISKS, SEGMENTS

    c = curation(spark, assets=ASSETS * 2, risks=RISKS * 2, segments=SEGMENTS * 2)
    assert c.holdings.count() == 80
    seg = {(r.segment, r.asset_class): round(r.share_pct, 2) for r in reports.segment_class_mix(c.holdings, c.latest_date).collect()}
    assert seg[("Retail", "Fixed")] == 75.0


def test_unreadable_amount(spark):
    rows = list(HAND_ROWS)
    rows[1] = rows[1][:6] + ("oops",) + rows[1][7:]  # made-up bad amount
    with pytest.raises(Exception, match="fails typing"):
        curation(spark, rows, on_error="fail").holdings.count()
    c = curation(spark, rows, on_error="drop")
    assert c.holdings.count() == 9
    assert [r.reason for r in c.quarantine.collect()] == ["bad_aum"]


def test_fractional_zero_code_is_an_integer(spark):
    rows = list(HAND_ROWS)
    rows[1] = rows[1][:5] + ("1007.0",) + rows[1][6:]
    assert curation(spark, rows).holdings.count() == 10


def test_impossible_date(spark):
    rows = list(HAND_ROWS)
    rows[2] = rows[2][:2] + ("30",) + rows[2][3:]  # 30 February
    with pytest.raises(Exception, match="fails typing"):
        curation(spark, rows, on_error="fail").holdings.count()
    c = curation(spark, rows)
    assert c.holdings.count() == 9
    assert [r.reason for r in c.quarantine.collect()] == ["bad_date"]


def test_null_asset_label(spark):
    from fixture_rows import ASSETS

    assets = [(code, None if code == 1020 else name) for code, name in ASSETS]
    c = curation(spark, assets=assets)
    assert c.holdings.count() == 10
    got = {r.asset_class: round(r.share_pct, 2) for r in reports.client_class_mix(c.holdings, c.latest_date, 5001).collect()}
    assert got == {"Equity": 33.33, "Fixed": 66.67}
    legacy = {r.asset: round(r.legacy_pct, 2) for r in reports.client_asset_mix(c.holdings, c.latest_date, 5001).collect()}
    assert legacy["Bond Fund"] == 28.57


def test_header_only_gives_empty_results(spark):
    c = curation(spark, rows=[])
    assert c.holdings.count() == 0
    assert reports.latest_snapshot_date(c.holdings, c.latest_date).count() == 0
    assert reports.segment_class_mix(c.holdings, c.latest_date).count() == 0
    assert reports.year_range(c.holdings).count() == 0
    assert reports.missing_months(c.holdings).count() == 0


def test_reject_report_accounts_for_every_raw_row(spark):
    c = curation(spark)
    rejects = audits.reject_report(c)
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == sorted(
        ["incomplete"] * 3 + ["short_client_id", "duplicate", "unknown_asset", "unknown_risk", "unknown_segment"]
    )
    kept_distinct = 10  # every surviving distinct raw row joins exactly once here
    assert rejects.count() + kept_distinct == len(HAND_ROWS)


def test_duplicates_spread_over_tasks(spark):
    from folioflow.operators.quality import replicate

    df = spark.createDataFrame([("a", 250_001), ("b", 3), ("c", 0)], "k string, n long")
    out = replicate(df, "n", chunk=1000)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 250_001, "b": 3}
    # Without adaptive coalescing of this tiny input, the hot row's copies land in many tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert out.where(F.col("k") == "a").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_equal_texts_meet_before_they_are_grouped(spark, capsys):
    curation(spark).distinct_raw.explain()
    plan = capsys.readouterr().out
    # Plans read upwards: nothing is grouped below the shuffle, where a task reads a whole part of a file.
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange"):]


def test_reject_report_groups_equal_texts_after_the_shuffle(spark, monkeypatch):
    together = []
    monkeypatch.setattr(audits, "each_text_together", lambda df, columns: together.append(tuple(columns)) or df.repartition(*columns))
    audits.reject_report(curation(spark)).collect()
    assert together == [RAW_COLUMNS]


def test_tasks_that_group_rows_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_A_TASK", 10)
    rows = [(*HAND_ROWS[0][:6], str(i % 300), *HAND_ROWS[0][7:]) for i in range(600)]
    distinct = curation(spark, rows).distinct_raw
    sizes = [r["count"] for r in distinct.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 300 and len(sizes) > 30 and max(sizes) < 50


def test_holdings_are_stored_by_date_after_one_shuffle(spark, capsys, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_A_TASK", 10)
    curation(spark).holdings_by_date.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1 and "rangepartitioning" in plan


def test_holdings_of_large_catalogs_are_brought_together_by_date(spark, capsys):
    c = Curation(raw_frame(spark), catalogs(spark), rules=CurationRules(broadcast_max_rows=1))
    c.holdings_by_date.explain()
    assert "REBALANCE_PARTITIONS_BY_COL" in capsys.readouterr().out
    assert c.holdings_by_date.count() == 10


def test_the_jvm_can_compile_curation(spark, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        curation(spark, on_error="drop").holdings.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM only interprets methods of 8000 bytes or more.
    assert sizes and max(sizes) < 8000


def test_duplicates_are_compared_as_whole_rows(spark, capsys):
    curation(spark).distinct_raw.explain()
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", capsys.readouterr().out)
    assert keys and all(len(k.split(", ")) == 1 for k in keys)


def test_dates_are_those_of_the_calendar(spark):
    parts = [(y, m, d) for y in (-1, 0, 1900, 2000, 2023, 2024, 9999, 10000) for m in range(14) for d in range(33)]
    found = spark.createDataFrame([*parts, (None, 1, 1)], "y int, m int, d int").select("y", "m", "d", valid_date(F.col("y"), F.col("m"), F.col("d")).cast("string").alias("date"))

    def expected(y, m, d):
        try:
            datetime.date(y or 2000, m, d)  # year 0 is a leap year, too
        except (ValueError, TypeError):
            return None
        return f"{y:04}-{m:02}-{d:02}"

    assert {r[:3]: r.date for r in found.collect()} == {p: expected(*p) for p in parts} | {(None, 1, 1): None}


def test_each_way_to_write_a_date_is_read_once(spark, capsys):
    curation(spark)._date_texts.explain()
    assert re.search(r"HashAggregate\(keys=\[ingestion_year#\d+, ingestion_month#\d+, ingestion_day#\d+\]", capsys.readouterr().out)


def test_a_task_groups_few_rows(spark, capsys):
    cleaning.each_text_together(spark.range(4_000_000), ["id"]).explain()
    assert int(re.search(r"rangepartitioning\(id#\w+ ASC NULLS FIRST, (\d+)\)", capsys.readouterr().out)[1]) > 20


def test_large_tables_are_shuffled_without_collecting_input_parts_in_memory(spark, capsys, monkeypatch):
    def n_partitions(n_rows):
        cleaning.each_text_together(spark.range(n_rows), ["id"]).explain()
        return int(re.search(r"rangepartitioning\(id#\w+ ASC NULLS FIRST, (\d+)\)", capsys.readouterr().out)[1])

    # Up to 200 partitions, Spark writes rows straight to the files of their partitions.
    assert n_partitions(80_000_000) == 200
    # Tasks that would have too many rows to group are still made smaller.
    monkeypatch.setattr(cleaning, "_MANY_ROWS", 300_000)
    assert n_partitions(80_000_000) == 401
