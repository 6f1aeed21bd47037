"""Data-quality audits of the raw history, the catalogs and the curated table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions import is_decimal_text, normalize_label, read_plain_int
from folioflow.operators.enrich import broadcast_if_small
from folioflow.rules import RAW_COLUMNS
from folioflow.sources.tables import Catalogs

# Free-text columns, for which "is it a number" is not asked.
TEXT_COLUMNS = ("asset_class", "segment_code")


def column_profile(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """One row per column: rows, nulls, distinct texts, text lengths, unreadable numbers.

    The table is unpivoted to (column, text) and collapsed per distinct text
    with map-side aggregation, so each distinct value is measured once and the
    shuffle carries distinct values, not rows.
    """
    stacked = raw.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in columns]))
    )
    per_text = stacked.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("n"))
    checked = per_text.select(
        "column_name",
        "text",
        "n",
        F.length("text").alias("len"),
        F.when(F.col("column_name").isin(*TEXT_COLUMNS), F.lit(None)).otherwise(
            F.when(F.col("text").isNotNull() & ~is_decimal_text(F.col("text")), F.col("n")).otherwise(F.lit(0))
        ).alias("bad"),
    )
    return checked.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("text").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count("text").alias("n_distinct"),
        F.min("len").alias("min_length"),
        F.max("len").alias("max_length"),
        F.sum("bad").alias("n_not_number"),
    ).select(
        "column_name",
        F.col("n_rows").cast("bigint"),
        F.col("n_null").cast("bigint"),
        F.col("n_distinct").cast("bigint"),
        F.col("min_length").cast("int"),
        F.col("max_length").cast("int"),
        F.when(~F.col("column_name").isin(*TEXT_COLUMNS), F.coalesce(F.col("n_not_number"), F.lit(0))).cast("bigint").alias("n_not_number"),
    )


def near_duplicates(distinct_raw: DataFrame) -> DataFrame:
    """Groups of distinct raw rows equal in the nine non-period texts, with their size (>= 2)."""
    nine = [c for c in RAW_COLUMNS if not c.startswith("period_")]
    return (
        distinct_raw.groupBy(*nine)
        .agg(F.count(F.lit(1)).alias("n_variants"))
        .where(F.col("n_variants") >= 2)
    )


def late_period_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose ingestion month differs from their accounting period month.

    ``months_late`` is null if it is too large for an INT, as with a year of nine digits.
    """
    iy, im, py, pm = (read_plain_int(c) for c in ("ingestion_year", "ingestion_month", "period_year", "period_month"))
    late = (iy.cast("bigint") * 12 + im) - (py.cast("bigint") * 12 + pm)
    rows = raw.select(*RAW_COLUMNS, late.alias("_late"))
    return rows.where(F.col("_late").isNotNull() & (F.col("_late") != 0)).select(
        *RAW_COLUMNS, F.col("_late").try_cast("int").alias("months_late")
    )


def label_variants(holdings: DataFrame, column: str = "asset_class") -> DataFrame:
    """Stored labels whose normalized form is shared with another stored label.

    Labels are collapsed to distinct values first, so the Python normalizer
    sees each label once.
    """
    labels = holdings.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    normal = labels.select(normalize_label(F.col(column)).alias("normalized"), column, "n_rows")
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return normal.select("normalized", column, "n_rows", spellings.alias("_k")).where(F.col("_k") >= 2).drop("_k")


def standard_labels(holdings: DataFrame, column: str = "asset_class") -> DataFrame:
    """Every stored spelling of a label (``stored``) with the one that should replace it (``standard``).

    That is the commonest spelling of those with the same normalized form, on a tie the first by code points.
    """
    labels = holdings.groupBy(F.col(column).alias("stored")).agg(F.count(F.lit(1)).alias("n_rows"))
    normal = labels.select(normalize_label(F.col("stored")).alias("normalized"), "stored", "n_rows")
    commonest = Window.partitionBy("normalized").orderBy(F.desc("n_rows"), "stored")
    return normal.select("normalized", "stored", "n_rows", F.first("stored").over(commonest).alias("standard"))


def with_standard_labels(holdings: DataFrame, labels: DataFrame, column: str = "asset_class", max_broadcast: int = 100_000) -> DataFrame:
    """``holdings`` with each label replaced as ``labels`` (from :func:`standard_labels`) says."""
    changed = labels.where("stored != standard").select(F.col("stored").alias(column), "standard")
    joined = holdings.join(broadcast_if_small(changed, max_broadcast), column, "left")
    return joined.withColumn(column, F.coalesce("standard", column)).select(*holdings.columns)


def label_conflicts(holdings: DataFrame, item: str = "asset", label: str = "asset_class") -> DataFrame:
    """(item, label) pairs of items that carry two or more distinct labels, with row counts."""
    pairs = holdings.where(F.col(item).isNotNull()).groupBy(item, label).agg(F.count(F.lit(1)).alias("n_rows"))
    labels = F.count(F.lit(1)).over(Window.partitionBy(item))
    return pairs.select(item, label, "n_rows", labels.alias("_k")).where(F.col("_k") >= 2).drop("_k")


def _catalog_codes(catalogs: Catalogs) -> DataFrame:
    """(catalog, code text, label) of every catalog row, codes compared as in the joins."""
    return (
        catalogs.assets.select(F.lit("assets").alias("catalog"), F.col("asset_code").cast("string").alias("code"), F.col("asset").alias("label"))
        .unionByName(
            catalogs.risk_profiles.select(F.lit("risk_profiles").alias("catalog"), F.col("risk_code").cast("string").alias("code"), F.col("risk_profile").alias("label"))
        )
        .unionByName(
            catalogs.segments.select(F.lit("segments").alias("catalog"), F.rtrim("segment_code").alias("code"), F.col("segment").alias("label"))
        )
    )


def catalog_key_check(catalogs: Catalogs) -> DataFrame:
    """Catalog codes present in more than one row, which would multiply joined rows."""
    return (
        _catalog_codes(catalogs)
        .where(F.col("code").isNotNull())
        .groupBy("catalog", "code")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("label").alias("n_labels"))
        .where(F.col("n_rows") > 1)
    )


def unmatched_codes(typed: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Codes of typed rows absent from their catalog, each catalog checked on all rows.

    One pass: each row is flagged against the three (broadcast, de-duplicated)
    key sets, the unmatched codes are unpivoted and aggregated.
    """
    def keys(df: DataFrame, col: str, flag: str) -> DataFrame:
        return df.select(F.col(col)).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))

    flagged = (
        typed.join(keys(catalogs.assets, "asset_code", "_a"), "asset_code", "left")
        .join(keys(catalogs.risk_profiles, "risk_code", "_r"), "risk_code", "left")
        .join(keys(catalogs.segments, "segment_code", "_s"), "segment_code", "left")
    )
    misses = F.array(
        F.when(F.col("_a").isNull(), F.struct(F.lit("assets").alias("catalog"), F.col("asset_code").cast("string").alias("code"))),
        F.when(F.col("_r").isNull(), F.struct(F.lit("risk_profiles").alias("catalog"), F.col("risk_code").cast("string").alias("code"))),
        F.when(F.col("_s").isNull(), F.struct(F.lit("segments").alias("catalog"), F.col("segment_code").alias("code"))),
    )
    exploded = flagged.select("snapshot_date", F.explode(F.filter(misses, lambda m: m.isNotNull())).alias("m"))
    return exploded.groupBy(F.col("m.catalog").alias("catalog"), F.col("m.code").alias("code")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )


def replicate(df: DataFrame, count: str, chunk: int = 100_000) -> DataFrame:
    """Each row repeated ``count`` times, generated in parallel.

    A row to be repeated a huge number of times is first split into chunks of
    at most ``chunk`` copies; the chunk descriptors are redistributed
    round-robin before expansion, so one hot row never expands inside a
    single task.
    """
    n = F.col(count).cast("bigint")
    chunks = df.where(n > 0).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk).cast("bigint"))).alias("_chunk")
    )
    size = F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk)
    spread = chunks.select("*", size.alias("_size")).repartition(F.xxhash64(*df.columns, "_chunk"))
    return spread.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_size"))).alias("_i")).drop(
        "_chunk", "_size", "_i"
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
