"""Row filters and typing rules of curation.

All rules are column expressions, so they run inside whole-stage codegen and
the null filter reaches the Parquet scan as pushed ``IsNotNull`` filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioflow.functions import char_code, read_bigint, read_double, read_int, valid_date, varchar
from folioflow.rules import CurationRules

# Columns checked by typing, in the order their failures are reported.
TYPED_CHECK_ORDER = (
    ("ingestion_year", "year"),
    ("ingestion_month", "month"),
    ("ingestion_day", "day"),
    ("client_id", "client_id"),
    ("asset_code", "asset_code"),
    ("aum", "aum"),
    ("risk_code", "risk_code"),
)


def all_present(columns) -> Column:
    """True when every named column is non-null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def long_enough(column: str, n: int) -> Column:
    """True when the stored text has at least n characters, blanks included."""
    return F.length(F.col(column)) >= n


def remap(c: Column, mapping: dict) -> Column:
    """Replace codes by the mapping in one pass; other values pass unchanged."""
    if not mapping:
        return c
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None else expr.when(c == F.lit(old), F.lit(new)))
    return expr.otherwise(c)


# Number columns read once per row: (raw column, parsed column, reader).
_PARSED = (
    ("ingestion_year", "_n_year", read_int),
    ("ingestion_month", "_n_month", read_int),
    ("ingestion_day", "_n_day", read_int),
    ("client_id", "_n_client_id", read_bigint),
    ("asset_code", "_n_asset_code", read_int),
    ("aum", "_n_aum", read_double),
    ("risk_code", "_n_risk_code", read_int),
)


def with_parsed_numbers(df: DataFrame) -> DataFrame:
    """Add the parsed value of every number column, each read exactly once per row.

    The values come out of a one-element ``inline`` generator.  Catalyst cannot
    push a predicate on generated columns below the generator, so filters on
    typing results never get the parse expressions inlined (and repeated) into
    them; every text is read once however often its value is used above.

    The texts are read in a step of their own below the generator.  Together with the
    filters and joins above, the code would be too long for the JVM to compile.
    """
    parsed = F.struct(*[reader(F.col(raw)).alias(name) for raw, name, reader in _PARSED])
    return df.select("*", parsed.alias("_numbers")).select(*df.columns, F.inline(F.array("_numbers")))


def typed_values(rules: CurationRules) -> dict[str, Column]:
    """Typed columns of curation, over the output of :func:`with_parsed_numbers`.

    A null value means the text was unreadable (or the date impossible).
    """
    year = F.col("_n_year")
    month = F.col("_n_month")
    day = F.col("_n_day")
    return {
        "year": year,
        "month": month,
        "day": day,
        "snapshot_date": valid_date(year, month, day),
        "client_id": F.col("_n_client_id"),
        "asset_class": varchar(F.col("asset_class"), rules.asset_class_length),
        "asset_code": remap(F.col("_n_asset_code"), rules.asset_code_remap),
        "aum": F.col("_n_aum"),
        "risk_code": F.col("_n_risk_code"),
        "segment_code": char_code(F.col("segment_code"), rules.segment_code_length),
    }


def _reason_from_typed(prefix: str) -> Column:
    expr = None
    for raw_name, typed_name in TYPED_CHECK_ORDER:
        cond = F.col(prefix + typed_name).isNull()
        label = F.lit(f"bad_{raw_name}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(F.col(prefix + "snapshot_date").isNull(), F.lit("bad_date"))


def with_typing(df: DataFrame, rules: CurationRules) -> DataFrame:
    """Raw columns plus the typed columns (prefixed ``t_``) and ``reason``.

    ``reason`` is 'bad_<column>' for the first unreadable column in check order,
    'bad_date' for an impossible date, or null when the row types.
    """
    parsed = with_parsed_numbers(df)
    typed = parsed.select(*df.columns, *[v.alias(f"t_{k}") for k, v in typed_values(rules).items()])
    return typed.withColumn("reason", _reason_from_typed("t_"))


def type_rows(df: DataFrame, rules: CurationRules, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project raw text rows to the typed, recoded columns (period columns dropped) and those of ``keep``."""
    parsed = with_parsed_numbers(df)
    return parsed.select(*[v.alias(k) for k, v in typed_values(rules).items()], *keep)


def type_valid_rows(df: DataFrame, rules: CurationRules, on_error: str) -> DataFrame:
    """The typed, recoded columns of the rows that type; with on_error='fail' the first failing row aborts the job.

    Dropping rows takes no reason: one without a value in a number column, or without a date, fails.
    """
    if on_error != "drop":
        return type_rows(enforce_typing(df, rules, on_error), rules)
    parsed = with_parsed_numbers(df).where(all_present([name for _, name, _ in _PARSED]))
    return parsed.select(*[v.alias(k) for k, v in typed_values(rules).items()]).where(F.col("snapshot_date").isNotNull())


# About the rows that one task groups.
ROWS_A_TASK = 200_000
# Tasks aren't made smaller than this to use more cores.
_FEW_ROWS = 20_000
# A task can group this many rows, where smaller tasks would take more memory elsewhere.
_MANY_ROWS = 2_500_000


def each_text_together(df: DataFrame, columns: Sequence[str], within: DataFrame | None = None) -> DataFrame:
    """``df`` with rows that are equal in ``columns`` in one partition, ready to be grouped by them.

    Grouping alone would first collect the distinct rows of each input file part in memory.
    Wide text compresses so well in Parquet that a part may hold tens of millions of rows.

    Partitions are ranges of ``columns``, and there are as many as the rows need, so a task's
    memory stays bounded.  ``within`` is a table that holds all rows of ``df`` and is cheaper
    to count.

    Up to a number of partitions, Spark writes each row straight to the file of its partition.
    With more, a task first collects the rows of its whole input part in memory.  So there are
    more only if tasks would otherwise have too many rows to group.
    """
    n_rows = (df if within is None else within).count()
    context = df.sparkSession.sparkContext
    n = max(n_rows // ROWS_A_TASK, min(n_rows // _FEW_ROWS, context.defaultParallelism)) + 1
    written_straight = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    if n > written_straight and n_rows < written_straight * _MANY_ROWS:
        n = written_straight
    return df.repartitionByRange(n, *columns)


def typing_reason_rows(df: DataFrame, rules: CurationRules) -> DataFrame:
    """Raw rows with a ``reason`` column (null when the row types)."""
    return with_typing(df, rules).select(*df.columns, "reason")


def enforce_typing(df: DataFrame, rules: CurationRules, on_error: str) -> DataFrame:
    """Keep the raw rows that type; with on_error='fail' the first failing row aborts the job."""
    checked = typing_reason_rows(df, rules)
    reason = F.col("reason")
    if on_error == "drop":
        kept = checked.where(reason.isNull())
    elif on_error == "fail":
        failure = F.raise_error(
            F.concat(F.lit("holdings row fails typing ("), reason, F.lit("): "), F.to_json(F.struct(*df.columns)))
        )
        kept = checked.where(F.when(reason.isNull(), F.lit(True)).otherwise(failure))
    else:
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    return kept.select(*df.columns)
