"""Reports kept current by the streaming curation.

The monthly mean folds small partial sums of each micro-batch.  Reports by snapshot date are
recomputed for the dates that a batch touched, which the date partitions prune.  The latest
value of a client and the audit of a file are updated only for what the batch brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from folioflow.operators import clients, composition, trends
from folioflow.sources import lines as line_parsing
from folioflow.sources.tables import Catalogs
from folioflow.streaming.lines import (
    StreamPaths,
    curate_batch,
    ingest_batch,
    read_batches,
    read_stream_holdings,
    start_batches,
    write_batch,
)

# Each of these batches stores the latest value of all clients, the others only of those that changed.
ALL_CLIENTS_EVERY = 20
# Parts of the audit tables; all deliveries of one file are in one part.
AUDIT_PARTS = 256

_MONTH_SUMS = T.StructType().add("year", "integer").add("month", "integer").add("aum_sum", "double").add("n", "long")
_CLIENT_LATEST = T.StructType().add("client_id", "long").add("last_date", "date").add("total_aum", "double")
_ARRIVALS = (
    T.StructType().add("file_name", "string").add("arrived_at", "timestamp_ntz").add("n_lines", "long")
    .add("n_blank", "long").add("n_long", "long").add("n_rows", "long").add("starts", "boolean").add("part", "integer")
)

# Reports with rows for each snapshot date: how they are computed, and their columns.
_BY_DATE = {
    "snapshot_coverage": (trends.snapshot_coverage, "snapshot_date date, n_rows bigint, n_clients bigint, total_aum double"),
    "client_statement": (
        clients.statement, "client_id bigint, snapshot_date date, n_rows bigint, n_assets bigint, total_aum double",
    ),
}
_AUDIT = (
    "file_name string, delivered_at timestamp_ntz, n_lines bigint, n_blank bigint, n_long bigint, n_rows bigint, "
    "is_repeat boolean"
)


def _report(paths: StreamPaths, name: str) -> str:
    return f"{paths.root}/{name}"


def _replace_parts(df: DataFrame, path: str, by: str) -> None:
    """Replace exactly the partitions that ``df`` has rows for."""
    (
        df.hint("rebalance", F.col(by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )


def update_monthly_mean(spark: SparkSession, new: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    """Add the batch's sums and counts to the mean position value of each month."""
    sums = new.groupBy("year", "month").agg(F.sum("aum").alias("aum_sum"), F.count(F.lit(1)).alias("n"))
    write_batch(sums, _report(paths, "_month_sums"), batch_id)
    known = read_batches(spark, _report(paths, "_month_sums"), _MONTH_SUMS)
    report = known.groupBy("year", "month").agg((F.sum("aum_sum") / F.sum("n")).alias("avg_aum"))
    report.write.mode("overwrite").parquet(_report(paths, "monthly_mean_aum"))


def update_dates(spark: SparkSession, new: DataFrame, paths: StreamPaths, name: str) -> None:
    """Recompute a report for the snapshot dates of the batch."""
    dates = [r[0] for r in new.select("snapshot_date").distinct().collect()]
    touched = read_stream_holdings(spark, paths).where(F.col("snapshot_date").isin(dates))
    _replace_parts(_BY_DATE[name][0](touched), _report(paths, name), "snapshot_date")


def update_segment_class_mix(spark: SparkSession, paths: StreamPaths) -> None:
    """Recompute the segment mix of the latest date."""
    holdings = read_stream_holdings(spark, paths)
    latest = holdings.agg(F.max("snapshot_date")).scalar()
    s = holdings.where((F.col("snapshot_date") == latest) & F.col("segment").isNotNull())
    composition.count_mix(s, "segment", "asset_class").write.mode("overwrite").parquet(
        _report(paths, "segment_class_mix")
    )


def _newest_of_clients(log: DataFrame) -> DataFrame:
    newest = log.groupBy("client_id").agg(F.max_by(F.struct("last_date", "total_aum"), "batch_id").alias("v"))
    return newest.select("client_id", "v.last_date", "v.total_aum")


def update_client_latest(spark: SparkSession, new: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    """Store a new row for every client of the batch: its last date and its value on that date.

    Rows for a client's last date add to its value, rows for a newer date replace it and rows
    for an older one leave it.  Earlier batches stay as they are, so a replay adds nothing twice.
    """
    path = _report(paths, "client_latest_aum")
    rows = new.groupBy("client_id", F.col("snapshot_date").alias("last_date")).agg(F.sum("aum").alias("total_aum"))
    rows = rows.withColumn("changed", F.lit(True))
    if batch_id > 0:
        since = (batch_id - 1) // ALL_CLIENTS_EVERY * ALL_CLIENTS_EVERY
        log = read_batches(spark, path, _CLIENT_LATEST).where(F.col("batch_id").between(since, batch_id - 1))
        rows = rows.unionByName(_newest_of_clients(log).withColumn("changed", F.lit(batch_id % ALL_CLIENTS_EVERY == 0)))
    client = Window.partitionBy("client_id")
    marked = rows.withColumn("newest", F.max("last_date").over(client)).withColumn("changed", F.max("changed").over(client))
    latest = marked.where("changed and last_date = newest").groupBy("client_id", "last_date").agg(F.sum("total_aum").alias("total_aum"))
    write_batch(latest, path, batch_id)


def arrivals(lines: DataFrame) -> DataFrame:
    """Line counts of each file and arrival time, and whether the file's first line came then."""
    text = line_parsing.without_carriage_return(F.col("line"))
    judged = lines.select(
        "file_name", "arrived_at", "line_no", (text == "").alias("blank"), (F.size(line_parsing.split_fields(text)) > 11).alias("long")
    )
    return judged.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("blank").alias("n_blank"),
        F.count_if(F.col("long") & ~F.col("blank")).alias("n_long"),
        F.count_if((F.col("line_no") != 1) & ~F.col("blank") & ~F.col("long")).alias("n_rows"),
        F.max(F.col("line_no") == 1).alias("starts"),
    )


def deliveries(arrived: DataFrame, *keep: str) -> DataFrame:
    """One row per delivery (arrival of a file's line 1) with its line counts.

    A line belongs to the latest delivery of its file that arrived no later than the line;
    lines before the first delivery count nowhere.  ``keep`` names columns that the file decides.
    """
    counts = ("n_lines", "n_blank", "n_long", "n_rows")
    so_far = Window.partitionBy("file_name").orderBy("arrived_at").rangeBetween(Window.unboundedPreceding, 0)
    owned = arrived.withColumn("delivered_at", F.max(F.when(F.col("starts"), F.col("arrived_at"))).over(so_far))
    found = owned.where("delivered_at is not null").groupBy("file_name", "delivered_at", *keep).agg(*(F.sum(c).alias(c) for c in counts))
    first = F.min("delivered_at").over(Window.partitionBy("file_name"))
    return found.select("file_name", "delivered_at", *counts, (F.col("delivered_at") > first).alias("is_repeat"), *keep)


def update_file_audit(spark: SparkSession, lines: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    """Recompute the deliveries of the files that the batch has lines of."""
    part = F.pmod(F.xxhash64("file_name"), F.lit(AUDIT_PARTS)).cast("int")
    write_batch(arrivals(lines).withColumn("part", part), _report(paths, "_arrivals"), batch_id, ("part",))
    known = read_batches(spark, _report(paths, "_arrivals"), _ARRIVALS)
    parts = [r[0] for r in known.where(F.col("batch_id") == batch_id).select("part").distinct().collect()]  # AUDIT_PARTS at most
    _replace_parts(deliveries(known.where(F.col("part").isin(parts)), "part"), _report(paths, "file_audit"), "part")


def start_audit(spark: SparkSession, landing: str, paths: StreamPaths, files_per_batch: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Audit deliveries as their lines arrive, without curating them."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_file_audit(spark, batch, batch_id, paths)

    return start_batches(spark, landing, paths.checkpoint, handle, files_per_batch, available_now)


STREAM_REPORTS = ("monthly_mean_aum", "segment_class_mix", "client_latest_aum", "file_audit", *_BY_DATE)


def start_curation(
    spark: SparkSession,
    landing: str,
    catalogs: Catalogs,
    paths: StreamPaths,
    reports: tuple[str, ...] = STREAM_REPORTS,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest, curate and report on arriving lines; every report is current after each batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if "file_audit" in reports:
            update_file_audit(spark, batch, batch_id, paths)
        new = curate_batch(spark, ingest_batch(spark, batch, batch_id, paths), batch_id, catalogs, paths)
        if "monthly_mean_aum" in reports:
            update_monthly_mean(spark, new, batch_id, paths)
        if "segment_class_mix" in reports:
            update_segment_class_mix(spark, paths)
        if "client_latest_aum" in reports:
            update_client_latest(spark, new, batch_id, paths)
        for name in _BY_DATE:
            if name in reports:
                update_dates(spark, new, paths, name)
        batch.unpersist()

    return start_batches(spark, landing, paths.checkpoint, handle, files_per_batch, available_now)


def read_report(spark: SparkSession, paths: StreamPaths, name: str) -> DataFrame:
    """A report as it is after the last finished batch."""
    path = _report(paths, name)
    if name == "client_latest_aum":
        log = read_batches(spark, path, _CLIENT_LATEST)
        newest = log.agg(F.max("batch_id")).scalar()
        return _newest_of_clients(log.where(F.col("batch_id") >= newest - newest % ALL_CLIENTS_EVERY))
    if name == "file_audit":
        return spark.read.schema(f"{_AUDIT}, part int").parquet(path).drop("part")
    if name in _BY_DATE:
        columns = T.StructType.fromDDL(_BY_DATE[name][1])
        return spark.read.schema(columns).parquet(path).select(*columns.fieldNames())
    return spark.read.parquet(path)
