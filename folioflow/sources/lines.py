"""Delivered CSV lines to raw holdings rows.

Each delivered line is one row of a lines table (file name, line number,
text, arrival time).  Parsing is a column expression: split on commas outside
double quotes, strip the outer quotes of quoted fields and undouble inner
quotes, turn missing-value tokens into nulls, and assign fields to the eleven
raw columns by position.  Lines with more than eleven fields are quarantined;
shorter ones are padded with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioflow.rules import MISSING_TOKENS, RAW_COLUMNS

# A comma and the field after it, from the left: a quoted field if its quotes close, else
# everything up to the next comma.  A stray quote so spoils no other field.
_FIELD = ',("[^"]*+(?:""[^"]*+)*+"[^,]*|[^,]*)'

LINE_KEYS = ("file_name", "line_no", "arrived_at")


def without_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _missing_to_null(field: Column) -> Column:
    return F.when(~field.isin(*MISSING_TOKENS), field)


def split_fields(text: Column) -> Column:
    """Array of the line's fields, unquoted, with missing-value tokens as null."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1), lambda f: _missing_to_null(_unquote(f)))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their field arrays: header (line 1) and empty lines dropped."""
    text = without_carriage_return(F.col("line"))
    body = lines.select(*LINE_KEYS, "line", text.alias("_text")).where(
        (F.col("line_no") != 1) & (F.col("_text") != "")
    )
    return body.select(*LINE_KEYS, "line", split_fields(F.col("_text")).alias("_fields"))


def lines_to_raw(lines: DataFrame) -> DataFrame:
    """Raw holdings rows (11 texts) plus file_name, line_no and arrived_at, one per valid line."""
    parsed = parsed_lines(lines).where(F.size("_fields") <= len(RAW_COLUMNS))
    return parsed.select(
        *[F.try_element_at(F.col("_fields"), F.lit(i + 1)).alias(c) for i, c in enumerate(RAW_COLUMNS)],
        *LINE_KEYS,
    )


def long_lines(lines: DataFrame) -> DataFrame:
    """Quarantine of lines with more than eleven fields: where they came from and what they held."""
    parsed = parsed_lines(lines).where(F.size("_fields") > len(RAW_COLUMNS))
    return parsed.select(*LINE_KEYS, "line", F.size("_fields").alias("n_fields"))
