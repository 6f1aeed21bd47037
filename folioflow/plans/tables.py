"""Stored tables maintained by merge: the client dimension.

The client table is Parquet partitioned by an integer ``version``.  A merge
reads the newest version, combines it with the source and writes the next
version with dynamic partition overwrite, so the table being read is never
overwritten, a failed merge leaves the previous version intact, and rerunning
the merge rewrites the same next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioflow.sources.sinks import table_exists

CLIENT_DIMENSION = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("risk_profile", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("last_seen", T.DateType()),
    ]
)


def _with_version(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    if not table_exists(spark, path):
        return None, 0
    stored = spark.read.schema(T.StructType(CLIENT_DIMENSION.fields + [T.StructField("version", T.IntegerType())])).parquet(path)
    version = stored.agg(F.max("version")).first()[0] or 0
    return stored.where(F.col("version") == version).select(*CLIENT_DIMENSION.fieldNames()), version


def read_client_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the client table."""
    current, _ = _with_version(spark, path)
    if current is None:
        return spark.createDataFrame([], CLIENT_DIMENSION)
    return current


def merge_clients(target: DataFrame, source: DataFrame) -> DataFrame:
    """Source rows for new clients and for stored clients seen again at the same or a later date."""
    t = target.select([F.col(c).alias(f"t_{c}") if c != "client_id" else F.col(c) for c in target.columns])
    s = source.select([F.col(c).alias(f"s_{c}") if c != "client_id" else F.col(c) for c in source.columns])
    joined = t.join(s, "client_id", "full")
    take = F.col("s_last_seen").isNotNull() & (
        F.col("t_last_seen").isNull() | (F.col("s_last_seen") >= F.col("t_last_seen"))
    )
    return joined.select(
        "client_id",
        *[F.when(take, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in ("risk_profile", "segment", "last_seen")],
    )


def upsert_clients(spark: SparkSession, source: DataFrame, path: str) -> DataFrame:
    """Merge source into the client table at path; returns the new version as stored."""
    current, version = _with_version(spark, path)
    if current is None:
        current = spark.createDataFrame([], CLIENT_DIMENSION)
    merged = merge_clients(current, source).withColumn("version", F.lit(version + 1))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(path)
    )
    return read_client_dimension(spark, path)
