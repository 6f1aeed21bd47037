"""Portfolio composition at one date: counts and money by entity and label.

Every report aggregates first and only then computes shares with a window
partitioned by the entity.  The window therefore sees one row per (entity,
label), never the raw rows, so a client or segment holding a large part of
the data stays cheap: map-side partial aggregation collapses it before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.numbers import amount, money, total_money


def _percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as DOUBLE, null when whole is 0 or null."""
    return F.when(whole != 0, F.lit(100.0) * part.cast("double") / whole.cast("double"))


def count_mix(rows: DataFrame, entity: str, label: str, legacy_keys: tuple[str, ...] | None = None) -> DataFrame:
    """Row counts per (entity, label) with their shares.

    ``share_pct`` is the label's share of the entity's rows.  ``legacy_pct``
    divides the count by the number of distinct ``legacy_keys`` combinations
    the entity has (the label alone by default), as the dashboard's original
    percentage did; it can exceed 100.
    """
    keys = list(dict.fromkeys([label, *(legacy_keys or (label,))]))
    fine = rows.groupBy(entity, *keys).agg(F.count(F.lit(1)).alias("n"))
    per_label = fine.groupBy(entity, label).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))
    by_entity = Window.partitionBy(entity)
    return per_label.select(
        entity,
        label,
        "n_rows",
        _percent(F.col("n_rows"), F.sum("n_rows").over(by_entity)).alias("share_pct"),
        _percent(F.col("n_rows"), F.sum("n_keys").over(by_entity)).alias("legacy_pct"),
    )


def count_mix_global_legacy(rows: DataFrame, entity: str, label: str, all_rows: DataFrame) -> DataFrame:
    """Like :func:`count_mix`, but ``legacy_pct`` divides by the row count of ``all_rows``."""
    per_label = rows.groupBy(entity, label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = all_rows.agg(F.count(F.lit(1))).scalar()
    by_entity = Window.partitionBy(entity)
    return per_label.select(
        entity,
        label,
        "n_rows",
        _percent(F.col("n_rows"), F.sum("n_rows").over(by_entity)).alias("share_pct"),
        _percent(F.col("n_rows"), total).alias("legacy_pct"),
    )


def value_mix(rows: DataFrame, entity: str | list[str], label: str, value: str = "aum") -> DataFrame:
    """Sum of ``value`` per (entity, label) and its share of the entity's total.

    Negative amounts count as they are; the share is null when the total is 0.
    """
    entities = [entity] if isinstance(entity, str) else list(entity)
    per_label = rows.groupBy(*entities, label).agg(money(value).alias("_m"))
    whole = amount(total_money("_m", Window.partitionBy(*entities)))
    return per_label.select(
        *entities,
        label,
        amount("_m").alias("total_aum"),
        _percent(amount("_m"), whole).alias("share_pct"),
    )


def select_entity(df: DataFrame, column: str, value) -> DataFrame:
    """Keep one entity's rows when a value is given; Catalyst pushes this below the window."""
    return df if value is None else df.where(F.col(column) == F.lit(value))


def cube_counts(rows: DataFrame, dims: list[str], value: str = "aum") -> DataFrame:
    """Counts and sums for every subset of ``dims``, with a ``level`` bit mask.

    Bit i of ``level`` (1, 2, 4, ...) is set when dims[i] is rolled up.  Rows are grouped to
    the finest level first, so only its groups are copied for every subset.
    """
    level = sum((F.grouping(d).cast("int") * (1 << i) for i, d in enumerate(dims)), F.lit(0))
    finest = rows.groupBy(*dims).agg(F.count(F.lit(1)).alias("_n"), money(value).alias("_m"))
    return (
        finest.cube(*dims)
        .agg(level.alias("level"), F.sum("_n").alias("n_rows"), total_money("_m").alias("_m"))
        .withColumn("total_aum", amount("_m"))
        .drop("_m")
    )
