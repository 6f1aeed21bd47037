"""Global order positions without funnelling rows through one task.

A row_number() over an unpartitioned window moves every row into a single
partition.  Instead the rows are range-partitioned and sorted by the keys,
each partition counts its rows, and a row's position is its partition's
offset (a running sum over the per-partition counts, one row per partition)
plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.sources.sinks import stored


def spread_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted over all partitions, equal keys in the order of the input.

    Telling equal rows apart by their place in the input lets the range partitioner
    split a key that owns a large part of the rows over many tasks.
    """
    return df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order, "_tie").drop("_tie")


def with_position(df: DataFrame, order: list[Column], name: str = "seq", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the given order.

    A sort evaluates ``order`` at every comparison, so keys that take work to compute belong
    into columns of ``df``; those in ``drop`` are left out of the result.

    The sorted data is stored so that the counting pass and the numbering pass see
    identical partitions, also when executors are lost and tasks rerun.
    """
    columns = [c for c in df.columns if c not in drop]
    tagged = stored(
        spread_order(df, order).select(
            *columns,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        ),
        "ordered",
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: bounded by the partition count, so a broadcast is safe.
    offsets = counts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").select(
        (F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mid") - F.col("_first")) + 1).alias(name),
        *columns,
    )
    return numbered


def rank_desc(df: DataFrame, group: list[str], value: str, name: str = "rank") -> DataFrame:
    """Add ``name``: 1 + the number of rows in the same group with a greater ``value``.

    The rank is computed from global positions in (group, value desc) order, so a
    group holding most rows is still spread over many tasks: the first position
    of the group and of each tie are found with aggregations, then joined back.
    """
    key = [*group, value]
    positioned = with_position(df, [*(F.col(g).asc_nulls_first() for g in group), F.col(value).desc()], "_pos")
    tie_start = positioned.groupBy(*key).agg(F.min("_pos").alias("_tstart"))
    out = positioned.join(tie_start, key)
    if group:
        group_start = positioned.groupBy(*group).agg(F.min("_pos").alias("_gstart"))
        out = out.join(group_start, group)
        first = F.col("_gstart")
    else:
        first = F.lit(1)
    return out.select(*df.columns, (F.col("_tstart") - first + 1).cast("int").alias(name))
