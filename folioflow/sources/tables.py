"""Reading the input tables of a holdings job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioflow import schemas


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; with a schema, columns are taken by name and cast to it."""
    df = spark.read.parquet(path)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Catalogs:
    """The three code catalogs curation joins to."""

    assets: DataFrame
    risk_profiles: DataFrame
    segments: DataFrame


@dataclass(frozen=True)
class PreparedCatalogs(Catalogs):
    """Catalogs ready to be joined; ``broadcast`` tells that joins with all of them need no shuffle."""

    broadcast: bool


@dataclass(frozen=True)
class Inputs:
    """The raw holdings history and its catalogs."""

    raw: DataFrame
    catalogs: Catalogs


def read_catalogs(spark: SparkSession, folder: str) -> Catalogs:
    return Catalogs(
        assets=read_parquet(spark, table_path(folder, "assets"), schemas.ASSETS),
        risk_profiles=read_parquet(spark, table_path(folder, "risk_profiles"), schemas.RISK_PROFILES),
        segments=read_parquet(spark, table_path(folder, "segments"), schemas.SEGMENTS),
    )


def read_raw_holdings(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "raw_holdings"), schemas.RAW_HOLDINGS)


def read_holding_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "holding_lines"), schemas.HOLDING_LINES)


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Raw holdings and catalogs stored as ``<name>.parquet`` in one folder."""
    return Inputs(raw=read_raw_holdings(spark, folder), catalogs=read_catalogs(spark, folder))
