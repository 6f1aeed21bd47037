"""Catalog joins.

Catalogs are small code lists.  Each is broadcast only after a bounded row
count proves it small; a catalog that outgrows the bound is shuffle-joined,
so the plan never ships an unbounded table to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.sources.tables import Catalogs, PreparedCatalogs


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark df for broadcast when it has at most max_rows rows.

    The check reads at most max_rows + 1 rows, so it stays cheap whatever the
    table's size.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def catalog_keys(catalogs: Catalogs) -> Catalogs:
    """Catalogs with join keys as curation compares them (segment codes right-trimmed)."""
    return Catalogs(
        assets=catalogs.assets.select("asset_code", "asset"),
        risk_profiles=catalogs.risk_profiles.select("risk_code", "risk_profile"),
        segments=catalogs.segments.select(F.rtrim("segment_code").alias("segment_code"), "segment"),
    )


def prepared_catalogs(catalogs: Catalogs, max_rows: int) -> PreparedCatalogs:
    keyed = catalog_keys(catalogs)
    tables = (keyed.assets, keyed.risk_profiles, keyed.segments)
    prepared = [broadcast_if_small(t, max_rows) for t in tables]
    return PreparedCatalogs(*prepared, broadcast=all(p is not t for p, t in zip(prepared, tables, strict=True)))


def enrich(typed: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Inner-join asset, risk-profile and segment labels, in that order.

    Unknown codes drop the row; a code repeated in a catalog repeats the row.
    """
    return (
        typed.join(catalogs.assets, "asset_code", "inner")
        .join(catalogs.risk_profiles, "risk_code", "inner")
        .join(catalogs.segments, "segment_code", "inner")
    )


def has_all_codes(typed: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Rows whose three codes all occur in their catalogs, each row once."""
    return (
        typed.join(catalogs.assets.select("asset_code"), "asset_code", "left_semi")
        .join(catalogs.risk_profiles.select("risk_code"), "risk_code", "left_semi")
        .join(catalogs.segments.select("segment_code"), "segment_code", "left_semi")
    )
