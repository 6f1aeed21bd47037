"""Steps that several corpus operators share: stored tables, lookups on hot keys, row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.sources.sinks import stored

# Parts into which the rows of one key are dealt in a lookup.
SALTS = 32


def lookup(rows: DataFrame, table: DataFrame, on: Sequence[str], salt_by: Column, how: str = "left") -> DataFrame:
    """Join ``rows`` to ``table``, which has one row for each value of ``on``, null-safe keys excluded.

    A key may own a third of all rows.  Its rows are therefore dealt into SALTS parts by
    ``salt_by``, and the table's row is copied only to the parts that exist.
    """
    on = list(on)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(SALTS)).cast("int"))
    parts = salted.select(*on, "_salt").distinct().join(table, on)
    return salted.join(parts, [*on, "_salt"], how).drop("_salt")


def ordered_parts(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` cut into ordered, stored partitions, with ``_part`` (its partition).  Rows have no order within it."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "ordered")


def in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` cut into ordered, stored partitions, with ``_part`` (its partition) and ``_row``
    (its place there, from 0).

    Equal rows are told apart by their place in the input, so a value that fills a third of
    the table still spreads over many partitions.
    """
    kept = ordered_parts(df.withColumn("_tie", F.monotonically_increasing_id()), [*order, F.col("_tie")])
    within = Window.partitionBy("_part").orderBy(*order, "_tie")
    return kept.withColumn("_row", F.row_number().over(within).cast("long") - 1)


def offsets(parts: DataFrame, counts: Sequence[str]) -> DataFrame:
    """For each of ``counts``, its sum over all earlier partitions (``_before``) and over all
    (``_total``); ``parts`` has one row a partition."""
    ordered = Window.orderBy("_part")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return parts.select(
        "_part",
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in counts),
        *(F.sum(c).over(whole).alias(f"{c}_total") for c in counts),
    )
