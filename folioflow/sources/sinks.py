"""Writing and reading back the stored tables.

The holdings table is Parquet partitioned by ``snapshot_date``.  Writes use
dynamic partition overwrite: a run replaces exactly the dates it brings and
leaves every other date untouched, so rerunning a batch (also after a crash
midway) converges to the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioflow import schemas
from folioflow.rules import HOLDINGS_COLUMNS
from folioflow.session import new_run_dir


def _balanced(df: DataFrame, column: str) -> DataFrame:
    # REBALANCE groups rows by the partition column and lets adaptive
    # execution split large dates into several files and merge small ones,
    # instead of one task (and one huge file) per date.
    return df.hint("rebalance", column)


def write_partitioned(df: DataFrame, path: str, column: str, replace: str = "partitions", balanced: bool = False) -> None:
    """Write df partitioned by ``column``; ``balanced`` if each of its values is in few partitions of df already.

    ``replace='partitions'`` overwrites only the partition values present in
    df; ``'all'`` replaces the whole folder; ``'none'`` appends.
    """
    writer = (df if balanced else _balanced(df, column)).write.partitionBy(column).format("parquet")
    if replace == "partitions":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
    elif replace == "all":
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save(path)
    elif replace == "none":
        writer.mode("append").save(path)
    else:
        raise ValueError(f"replace must be 'partitions', 'all' or 'none', not {replace!r}")


def write_holdings(holdings: DataFrame, path: str, replace: str = "partitions", balanced: bool = False) -> None:
    """Store curated holdings partitioned by snapshot_date."""
    write_partitioned(holdings.select(*HOLDINGS_COLUMNS), path, "snapshot_date", replace, balanced)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet folder with a fixed schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_holdings(spark: SparkSession, path: str) -> DataFrame:
    """The stored holdings table; filters on snapshot_date prune partitions."""
    return read_partitioned(spark, path, schemas.HOLDINGS)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an unpartitioned Parquet table ('overwrite' replaces content and schema, 'append' adds)."""
    df.write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    df = spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
    return df if schema is None else df.select(*schema.fieldNames())


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This cuts the lineage: rows computed once stay as they are when executors are lost.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table can be read at path."""
    try:
        spark.read.parquet(path).schema
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True
