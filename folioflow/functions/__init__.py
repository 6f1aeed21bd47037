"""Column expressions: reading numbers and dates from text, and text rules."""

from folioflow.functions.dates import valid_date
from folioflow.functions.numbers import (
    is_decimal_text,
    is_integer_text,
    read_bigint,
    read_decimal,
    read_double,
    read_int,
    read_plain_int,
)
from folioflow.functions.text import char_code, normalize_label, varchar

__all__ = [
    "char_code",
    "is_decimal_text",
    "is_integer_text",
    "normalize_label",
    "read_bigint",
    "read_decimal",
    "read_double",
    "read_int",
    "read_plain_int",
    "valid_date",
    "varchar",
]
