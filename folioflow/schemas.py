"""Schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

from folioflow.rules import RAW_COLUMNS

RAW_HOLDINGS = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

HOLDING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

INGESTED_LINES = T.StructType(
    list(RAW_HOLDINGS.fields)
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

ASSETS = T.StructType([T.StructField("asset_code", T.IntegerType()), T.StructField("asset", T.StringType())])
RISK_PROFILES = T.StructType(
    [T.StructField("risk_code", T.IntegerType()), T.StructField("risk_profile", T.StringType())]
)
SEGMENTS = T.StructType([T.StructField("segment_code", T.StringType()), T.StructField("segment", T.StringType())])

HOLDINGS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("asset", T.StringType()),
        T.StructField("aum", T.DoubleType()),
        T.StructField("risk_profile", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

QUARANTINE = T.StructType(list(RAW_HOLDINGS.fields) + [T.StructField("reason", T.StringType())])
