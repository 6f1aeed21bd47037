"""Multiset comparison of Spark results with DuckDB oracle results."""

from __future__ import annotations

import datetime
import math

TABLES = ("raw_holdings", "holding_lines", "assets", "risk_profiles", "segments")


def counting_reads(df):
    """``df``, and an accumulator of how many of its rows were computed so far."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read


def duckdb_views(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(spark_rows, oracle_rows) -> tuple[bool, str]:
    """True when both row lists hold the same multiset, floats within tolerance."""
    if len(spark_rows) != len(oracle_rows):
        return False, f"row counts differ: spark {len(spark_rows)} vs oracle {len(oracle_rows)}"
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in oracle_rows), key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return False, f"first difference: spark {ra} vs oracle {rb}"
    return True, ""
