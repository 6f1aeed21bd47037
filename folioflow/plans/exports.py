"""From exported CSV files to stored tables that the user names.

The history table is replaced by every load, schema included.  The catalog tables are created
when missing and keep their schema; a load replaces their rows.  So loading the same files into
the same tables again leaves every table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from folioflow import schemas
from folioflow.plans.curation import Curation
from folioflow.sources import files
from folioflow.sources.tables import Catalogs


@dataclass(frozen=True)
class ExportFiles:
    """Paths of the four exported tables, each one CSV file or a folder of them."""

    history: str
    assets: str
    risk_profiles: str
    segments: str


@dataclass(frozen=True)
class StoredTables:
    """Names of the tables that a load fills; a database may precede each, as in ``lake.holdings``."""

    history: str = "raw_holdings"
    assets: str = "assets"
    risk_profiles: str = "risk_profiles"
    segments: str = "segments"
    holdings: str = "holdings"
    overlong_rows: str = "overlong_rows"
    rejected_rows: str = "rejected_rows"

    @classmethod
    def within(cls, database: str) -> "StoredTables":
        """The default names within a database."""
        return cls(**{name: f"{database}.{field.default}" for name, field in cls.__dataclass_fields__.items()})


def _replace(df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> None:
    df.write.mode("overwrite").format("parquet").option("compression", "zstd").saveAsTable(table, partitionBy=list(partition_by) or None)


def load_exports(spark: SparkSession, exports: ExportFiles, tables: StoredTables) -> DataFrame:
    """Load the files, curate the history, and return the stored holdings table.

    History rows with too many fields and rows that can't be typed are stored apart.  The
    curated holdings are partitioned by snapshot date.
    """
    for name, path, table in (
        ("assets", exports.assets, tables.assets),
        ("risk_profiles", exports.risk_profiles, tables.risk_profiles),
        ("segments", exports.segments, tables.segments),
    ):
        files.create_table_if_missing(spark, table, files.CATALOG_SCHEMAS[name])
        files.append_by_name(files.read_csv(spark, path, files.CATALOG_SCHEMAS[name]), table, replace=True)
    _replace(files.read_csv(spark, exports.history), tables.history)
    _replace(files.read_overlong_csv(spark, exports.history), tables.overlong_rows)

    catalogs = Catalogs(*(spark.table(t) for t in (tables.assets, tables.risk_profiles, tables.segments)))
    curation = Curation(spark.table(tables.history), catalogs, on_error="drop")
    _replace(curation.quarantine, tables.rejected_rows)
    _replace(curation.holdings_by_date, tables.holdings, ("snapshot_date",))
    return spark.table(tables.holdings).select(*schemas.HOLDINGS.fieldNames())
