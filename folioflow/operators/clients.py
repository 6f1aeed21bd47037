"""Client-level reports.

Detail rows are always collapsed per (client, date, ...) before any
per-client step, so the omnibus client that holds a large share of all rows
costs no more than any other once map-side aggregation has run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.numbers import amount, money, total_money

from folioflow.operators.ordering import rank_desc


def _percent(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, F.lit(100.0) * part / whole)


def portfolio_summary(snapshot: DataFrame) -> DataFrame:
    """Per client on one date: rows, distinct assets, distinct classes, total aum."""
    fine = snapshot.groupBy("client_id", "asset_class", "asset").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("aum").alias("_aum")
    )
    return fine.groupBy("client_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count_distinct("asset").alias("n_assets"),
        F.count_distinct("asset_class").alias("n_classes"),
        F.sum("_aum").alias("total_aum"),
    )


def top_by_value(totals: DataFrame, k: int, value: str = "total_aum", key: str = "client_id") -> DataFrame:
    """Rows whose rank (1 + rows with a greater value) is at most k; ties at the boundary all stay.

    The k-th greatest value comes from a bounded top-k (each task keeps k
    rows), so only the qualifying rows are ranked.
    """
    kth = totals.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).scalar()
    top = totals.where(F.col(value) >= kth)
    ranked = top.select(key, value, F.rank().over(Window.orderBy(F.col(value).desc())).alias("rank"))
    return ranked.select(F.col("rank").cast("int").alias("rank"), key, value)


def rank_in_group(snapshot: DataFrame, group: str) -> DataFrame:
    """Per (group, client): total aum, rank by value within the group, share of the group's total."""
    totals = snapshot.where(F.col(group).isNotNull()).groupBy(group, "client_id").agg(
        money("aum").alias("_m")
    ).withColumn("total_aum", amount("_m"))
    ranked = rank_desc(totals, [group], "total_aum")
    group_total = totals.groupBy(group).agg(amount(total_money("_m")).alias("_gt"))
    return ranked.join(group_total, group).select(
        group, "client_id", "total_aum", "rank", _percent(F.col("total_aum"), F.col("_gt")).alias("share_pct")
    )


def concentration(snapshot: DataFrame) -> DataFrame:
    """Per client: distinct assets, Herfindahl index of asset shares and the largest share."""
    per_asset = snapshot.where(F.col("asset").isNotNull()).groupBy("client_id", "asset").agg(
        money("aum").alias("_m")
    )
    total = amount(total_money("_m", Window.partitionBy("client_id")))
    shares = per_asset.select("client_id", F.when(total > 0, amount("_m") / total).alias("s"))
    return shares.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.sum(F.col("s") * F.col("s")).alias("hhi"),
        F.max("s").alias("top_share"),
    )


def portfolio_drift(holdings: DataFrame, latest: Column) -> DataFrame:
    """Asset-class shares by value on each client's first date and on the latest date.

    A class missing on one of the two dates has share 0 there, unless that day's total is 0.
    """
    per_class = holdings.groupBy("client_id", "snapshot_date", "asset_class").agg(money("aum").alias("_m"))
    client, day = Window.partitionBy("client_id"), Window.partitionBy("client_id", "snapshot_date")
    on_first = F.col("snapshot_date") == F.col("first_date")
    ends = per_class.select(
        "*", F.min("snapshot_date").over(client).alias("first_date"), F.max("snapshot_date").over(client).alias("_last")
    ).where((F.col("_last") == latest) & (F.col("first_date") != latest) & (on_first | (F.col("snapshot_date") == latest)))
    ends = ends.withColumn("_whole", amount(total_money("_m", day)))
    shares = ends.select(
        "client_id", "asset_class", "first_date", on_first.alias("_on_first"),
        _percent(amount("_m"), F.col("_whole")).alias("_s"),
        F.max(F.when(on_first, F.col("_whole"))).over(client).alias("_first_whole"),
        F.max(F.when(~on_first, F.col("_whole"))).over(client).alias("_last_whole"),
    )

    def share(on_date: Column, whole: str) -> Column:
        return F.coalesce(F.max(F.when(on_date, F.col("_s"))), F.when(F.max(whole) != 0, F.lit(0.0)))

    return shares.groupBy("client_id", "asset_class", "first_date").agg(
        share(F.col("_on_first"), "_first_whole").alias("first_share_pct"),
        share(~F.col("_on_first"), "_last_whole").alias("latest_share_pct"),
    ).withColumn("change", F.col("latest_share_pct") - F.col("first_share_pct"))


def snapshot_diff(holdings: DataFrame, latest: Column, previous: Column) -> DataFrame:
    """Positions opened, closed or changed in value between two dates, in one aggregation."""
    both = (F.col("snapshot_date") == latest) | (F.col("snapshot_date") == previous)
    rows = holdings.where(previous.isNotNull() & both)
    on_prev = F.col("snapshot_date") == previous
    on_last = F.col("snapshot_date") == latest
    pos = rows.groupBy("client_id", "asset_class", "asset").agg(
        money(F.when(on_prev, F.col("aum"))).alias("_p"),
        money(F.when(on_last, F.col("aum"))).alias("_l"),
        F.max(on_prev).alias("_in_p"),
        F.max(on_last).alias("_in_l"),
    )
    prev_aum = F.when(F.col("_in_p"), amount("_p"))
    latest_aum = F.when(F.col("_in_l"), amount("_l"))
    status = (
        F.when(F.col("_in_l") & ~F.col("_in_p"), F.lit("opened"))
        .when(F.col("_in_p") & ~F.col("_in_l"), F.lit("closed"))
        .when(F.coalesce(F.col("_l.exact") != F.col("_p.exact"), F.col("_l.plain") != F.col("_p.plain")), F.lit("changed"))
    )
    return pos.select(
        "client_id", "asset_class", "asset", prev_aum.alias("prev_aum"), latest_aum.alias("latest_aum"), status.alias("status")
    ).where(F.col("status").isNotNull())


def profile_history(holdings: DataFrame) -> DataFrame:
    """Validity periods of each client's (risk_profile, segment) pair.

    Dates on which a client carries more than one pair are skipped.  Runs of
    equal pairs over the remaining dates are found with the difference of two
    row numbers (gaps and islands), on one row per client and date.
    """
    pairs = holdings.select("client_id", "snapshot_date", "risk_profile", "segment").distinct()
    per_day = pairs.groupBy("client_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.first("risk_profile").alias("risk_profile"),
        F.first("segment").alias("segment"),
    ).where(F.col("_pairs") == 1)
    by_client = Window.partitionBy("client_id").orderBy("snapshot_date")
    by_pair = Window.partitionBy("client_id", "risk_profile", "segment").orderBy("snapshot_date")
    islands = per_day.select(
        "client_id",
        "risk_profile",
        "segment",
        "snapshot_date",
        (F.row_number().over(by_client) - F.row_number().over(by_pair)).alias("_run"),
    )
    runs = islands.groupBy("client_id", "risk_profile", "segment", "_run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to")
    )
    last = F.max("valid_to").over(Window.partitionBy("client_id"))
    return runs.select(
        "client_id", "risk_profile", "segment", "valid_from", "valid_to", (F.col("valid_to") == last).alias("is_current")
    )


def latest_attributes(holdings: DataFrame) -> DataFrame:
    """Per client: last snapshot date and the smallest non-null risk profile and segment that day."""
    per_day = holdings.groupBy("client_id", "snapshot_date").agg(
        F.min("risk_profile").alias("risk_profile"), F.min("segment").alias("segment")
    )
    last = per_day.groupBy("client_id").agg(F.max_by(F.struct("risk_profile", "segment"), "snapshot_date").alias("_a"),
                                            F.max("snapshot_date").alias("last_seen"))
    return last.select("client_id", "_a.risk_profile", "_a.segment", "last_seen")


def dormant_clients(holdings: DataFrame, latest: Column) -> DataFrame:
    """Clients with no row on the latest date: last date seen and total aum that day."""
    per_day = holdings.groupBy("client_id", "snapshot_date").agg(F.sum("aum").alias("_t"))
    last = per_day.groupBy("client_id").agg(
        F.max("snapshot_date").alias("last_seen"), F.max_by("_t", "snapshot_date").alias("last_total_aum")
    )
    return last.where(F.col("last_seen") != latest)


def activity_span(holdings: DataFrame) -> DataFrame:
    """Per client: first and last snapshot date, number of dates and of rows."""
    per_day = holdings.groupBy("client_id", "snapshot_date").agg(F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy("client_id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_dates"),
        F.sum("_n").alias("n_rows"),
    )


def statement(holdings: DataFrame) -> DataFrame:
    """Per (client, date): rows, distinct non-null assets and total aum."""
    fine = holdings.groupBy("client_id", "snapshot_date", "asset").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("aum").alias("_aum")
    )
    return fine.groupBy("client_id", "snapshot_date").agg(
        F.sum("_n").alias("n_rows"), F.count("asset").alias("n_assets"), F.sum("_aum").alias("total_aum")
    )


def attribute_conflicts(holdings: DataFrame) -> DataFrame:
    """(client, date) pairs carrying more than one risk profile or segment."""
    pairs = holdings.select("client_id", "snapshot_date", "risk_profile", "segment").distinct()
    counts = pairs.groupBy("client_id", "snapshot_date").agg(
        F.count_distinct("risk_profile").alias("n_risk_profiles"), F.count_distinct("segment").alias("n_segments")
    )
    return counts.where((F.col("n_risk_profiles") > 1) | (F.col("n_segments") > 1))
