"""Streaming ingestion and curation of delivered holdings lines.

Every table of a stream is stored by micro-batch and read with a fixed schema, so batches
without rows and columns of unreadable text are as good as any other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from folioflow import schemas
from folioflow.operators.cleaning import all_present, long_enough, with_typing
from folioflow.operators.enrich import enrich, prepared_catalogs
from folioflow.rules import HOLDINGS_COLUMNS, RAW_COLUMNS, CurationRules
from folioflow.sources import lines as line_parsing
from folioflow.sources.tables import Catalogs

# Parts of the table of rows seen so far; all rows of one ingestion month are in one part.
SEEN_PARTS = 256


def line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered lines as a stream, files taken in arrival (modification time) order."""
    reader = spark.readStream.schema(schemas.HOLDING_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start_batches(spark: SparkSession, landing: str, checkpoint: str, handle: Callable[[DataFrame, int], None],
                  files_per_batch: int | None, available_now: bool) -> StreamingQuery:
    """Hand every micro-batch of arriving lines to ``handle``, continuing where the last run stopped."""
    writer = line_stream(spark, landing, files_per_batch).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing that batch's earlier attempt."""
    keys = [*partition_by, "batch_id"]
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .hint("rebalance", *map(F.col, keys))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all micro-batches stored at ``path``, with their ``batch_id``."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)


@dataclass(frozen=True)
class StreamPaths:
    """Tables a streaming curation maintains, all under one folder."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_holdings"

    @property
    def long_lines(self) -> str:
        return f"{self.root}/long_lines"

    @property
    def seen(self) -> str:
        return f"{self.root}/distinct_raw"

    @property
    def holdings(self) -> str:
        return f"{self.root}/holdings"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def ingest_batch(spark: SparkSession, lines: DataFrame, batch_id: int, paths: StreamPaths) -> DataFrame:
    """Parse one batch of lines, store raw rows and long lines; returns the parsed raw rows."""
    lines = lines.persist()
    write_batch(line_parsing.lines_to_raw(lines), paths.raw, batch_id)
    write_batch(line_parsing.long_lines(lines), paths.long_lines, batch_id)
    lines.unpersist()
    return read_batches(spark, paths.raw, schemas.INGESTED_LINES).where(F.col("batch_id") == batch_id)


def start_ingest(spark: SparkSession, landing: str, paths: StreamPaths, files_per_batch: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Continuously parse arriving lines into the raw table and the long-line quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, paths)

    return start_batches(spark, landing, paths.checkpoint, handle, files_per_batch, available_now)


def read_ingested(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All raw rows ingested so far."""
    return read_batches(spark, paths.raw, schemas.INGESTED_LINES).drop("batch_id")


def curate_batch(spark: SparkSession, raw: DataFrame, batch_id: int, catalogs: Catalogs, paths: StreamPaths,
                 rules: CurationRules | None = None) -> DataFrame:
    """Curate one batch's raw rows against everything curated before; returns the new holdings rows.

    A row already seen in an earlier batch is dropped, however far apart its
    copies arrive.  The comparison reads only the parts of the seen rows that
    hold the batch's ingestion months, and only batches before this one, so a
    replay of the batch is compared with the same rows.
    """
    rules = rules or CurationRules()
    kept = (
        raw.select(*RAW_COLUMNS)
        .where(all_present(rules.required_columns) & long_enough("client_id", rules.min_client_id_length))
        .distinct()
        .withColumn("seen_part", F.pmod(F.xxhash64("ingestion_year", "ingestion_month"), F.lit(SEEN_PARTS)).cast("int"))
        .persist()
    )
    new = kept
    if batch_id > 0:
        parts = [r[0] for r in kept.select("seen_part").distinct().collect()]  # SEEN_PARTS at most
        seen = read_batches(spark, paths.seen, kept.schema)
        earlier = seen.where((F.col("batch_id") < batch_id) & F.col("seen_part").isin(parts))
        new = kept.join(earlier, list(RAW_COLUMNS), "left_anti")
    write_batch(new, paths.seen, batch_id, ("seen_part",))
    new = read_batches(spark, paths.seen, kept.schema).where(F.col("batch_id") == batch_id).select(*RAW_COLUMNS)
    checked = with_typing(new, rules).persist()
    write_batch(checked.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason"), paths.quarantine, batch_id)
    typed = checked.where(F.col("reason").isNull()).select(
        *[F.col(f"t_{c}").alias(c) for c in (
            "year", "month", "day", "snapshot_date", "client_id", "asset_class", "asset_code", "aum", "risk_code", "segment_code"
        )]
    )
    holdings = enrich(typed, prepared_catalogs(catalogs, rules.broadcast_max_rows)).select(*HOLDINGS_COLUMNS)
    write_batch(holdings, paths.holdings, batch_id, ("snapshot_date",))
    for df in (kept, checked):
        df.unpersist()
    return read_stream_holdings(spark, paths).where(F.col("batch_id") == batch_id)


def read_stream_holdings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All holdings curated so far by a streaming curation, with the batch that added them."""
    return read_batches(spark, paths.holdings, schemas.HOLDINGS).select(*schemas.HOLDINGS.fieldNames(), "batch_id")
