"""CSV files and catalog tables.

``read_csv`` reads headed CSV exports with Spark's parallel CSV reader; the
text of every field is kept, and the missing-value tokens of common exports
become null.  Catalog tables are created when missing and appended to by
column name, as the load of a catalog should never drop rows already stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioflow import schemas
from folioflow.functions import read_int
from folioflow.rules import MISSING_TOKENS
from folioflow.sources.lines import split_fields


def null_tokens(df: DataFrame, columns=None) -> DataFrame:
    """String columns with missing-value tokens replaced by null."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.select(
        *[F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


# The text of a CSV row that has more or fewer fields than its schema.
_RECORD = "_record"


def _csv_text(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool) -> DataFrame:
    fields = [T.StructField(name, T.StringType()) for name in (*schema.fieldNames(), _RECORD)]
    rows = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _RECORD)
        .option("columnPruning", False)  # a pruned read doesn't count fields
        .option("multiLine", multi_line)
        .option("enforceSchema", True)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(T.StructType(fields))
        .csv(path)
    )
    too_many = F.size(split_fields(F.col(_RECORD))) > len(schema.fieldNames())
    return rows.withColumn("_overlong", F.coalesce(F.col(_RECORD).isNotNull() & too_many, F.lit(False)))


def _typed(c: str, kind: T.DataType) -> Column:
    # Exports write integer columns that have gaps as 1007.0.
    return (read_int(c) if kind == T.IntegerType() else F.col(c).cast(kind)).alias(c)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read headed CSV files by position onto ``schema`` (default: raw holdings, all text).

    Short rows are padded with nulls, doubled quotes inside quoted fields read as one quote,
    and missing-value tokens become null before any typing.  Unreadable integers are null.
    Rows with more fields than the schema are left to :func:`read_overlong_csv`.

    Quoted fields may hold line breaks (in files whose lines end in CR LF, such a break reads
    as LF).  Each file is then read by one task, so a large history
    should come as many files; without ``multi_line`` files are split, and every line is a row.
    """
    schema = schema or schemas.RAW_HOLDINGS
    cleaned = null_tokens(_csv_text(spark, path, schema, multi_line).where(~F.col("_overlong")), schema.fieldNames())
    return cleaned.select(*[_typed(f.name, f.dataType) for f in schema.fields])


def read_overlong_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """The rows that have more fields than ``schema``, as text, for quarantine; ``record`` is the whole row."""
    schema = schema or schemas.RAW_HOLDINGS
    rows = _csv_text(spark, path, schema, multi_line).where("_overlong")
    return rows.select(*schema.fieldNames(), F.col(_RECORD).alias("record"))


CATALOG_SCHEMAS = {
    "assets": schemas.ASSETS,
    "risk_profiles": schemas.RISK_PROFILES,
    "segments": schemas.SEGMENTS,
}


def create_table_if_missing(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None) -> None:
    """Create a Parquet table unless one of that name exists; existing rows stay in place.

    It lies at ``location``, or where the catalog keeps its tables.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{place}")


def append_by_name(df: DataFrame, table: str, replace: bool = False) -> None:
    """Append df to a table (or replace its rows), matching columns by name and casting to the table's types."""
    target = df.sparkSession.table(table).schema
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields]).write.insertInto(table, overwrite=replace)


def load_catalog(spark: SparkSession, df: DataFrame, name: str, location: str, table: str | None = None) -> str:
    """Create the catalog table when missing and append df's rows to it; returns the table name."""
    table = table or name
    create_table_if_missing(spark, table, CATALOG_SCHEMAS[name], location)
    append_by_name(df, table)
    return table
