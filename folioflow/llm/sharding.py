"""Contiguous shards of nearly equal byte size.

Rows are put in order, every partition sums its sizes, and a running total over these
sums (one row a partition) turns each row's place in its partition into a place in the
whole corpus.  The corpus is then cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow.llm.shared import in_order, offsets

# What a record costs in a shard besides its text.
RECORD_OVERHEAD = 16


def text_size(text: str = "text", overhead: int = RECORD_OVERHEAD):
    """UTF-8 bytes of a text (null: none) plus the record's overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead


def shard_by_size(df: DataFrame, n_shards: int, size: str = "size", order_by: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (place in the shard, gapless from 0).

    Shards follow ``order_by`` (nulls first), and a row goes where its middle byte falls,
    so a shard's size is off the target by less than its largest row.  A null or negative
    size counts as 0; if all sizes are 0, every row is in shard 0.  Repeated rows each take
    a slot.  All columns are kept; ``df`` must not have columns named shard or slot.
    """
    rows = in_order(df.withColumn("_size", F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long")), [F.col(order_by)])
    # One row a partition: small enough to send everywhere at any corpus size.
    totals = rows.groupBy("_part").agg(F.sum("_size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = offsets(totals, ["bytes", "rows"])
    running = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("_end", F.sum("_size").over(running)).join(F.broadcast(before), "_part")
    middle = F.col("bytes_before") + F.col("_end") - F.col("_size") / 2
    cut = F.when(F.col("bytes_total") > 0, F.floor(middle / F.col("bytes_total") * n_shards)).otherwise(0)
    placed = placed.select(
        *df.columns,
        F.least(cut, F.lit(n_shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("_row")).alias("_index"),
    )
    firsts = placed.groupBy("shard").agg(F.min("_index").alias("_first"))  # n_shards rows
    return placed.join(F.broadcast(firsts), "shard").select(
        *df.columns, "shard", (F.col("_index") - F.col("_first")).alias("slot")
    )


def shard_documents(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """Which shard and slot each document goes to, with its size and text checksum."""
    sized = docs.select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = shard_by_size(sized, n_shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
