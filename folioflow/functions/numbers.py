"""Reading numbers from exported text.

A number is decimal text: an optional sign, digits with an optional decimal
point, an optional exponent, and optional surrounding white space.  Anything
else (a comma as decimal mark, letters, 'NaN', 'Infinity') is unreadable and
reads as null.  Integer columns additionally need a zero fraction and must fit
their type, so '1007.0' and '1.0123456789E+10' are integers while '1012.5' is
not.  Every function here returns null instead of raising, so the expressions
are safe in any position of a plan, including filters Catalyst infers from
join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Characters decimal text may hold; the casts below then check the grammar.
_NUMBER_CHARS = "0123456789+-.eE \t\n\r\f\u000b"

# Wide enough for every BIGINT with 18 fractional digits to spare.
_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number_chars_only(c: Column) -> Column:
    # translate() deletes every allowed character; anything left is foreign.
    return F.translate(c, _NUMBER_CHARS, "") == F.lit("")


def is_decimal_text(c: Column | str) -> Column:
    """True when the text reads as a decimal number of any size; null for null text."""
    return _col(c).rlike(DECIMAL_TEXT)


def read_decimal(c: Column | str) -> Column:
    """The exact decimal value of decimal text, or null.

    The decimal cast accepts exactly an optional sign, digits with an optional
    point and an optional exponent, after trimming surrounding white space;
    the character check keeps out digits of other scripts.
    """
    c = _col(c)
    return F.when(_number_chars_only(c), c.try_cast(_DECIMAL))


# Digits that no BIGINT has but that a decimal value with 18 decimals may round to a whole number:
# 20 or more from the first to the last that isn't zero, or 19 that round up to a power of ten.
_TOO_LONG = r"[1-9][0-9]{18,}[1-9]|[1-9][0-9.]{19,}[1-9]|9{18}[5-9]|9[9.]{18}[5-9]"
_NOT_ZERO = "^[^eE]*[1-9]"


def _read_integral(c: Column | str, type_name: str) -> Column:
    # Plain integer text takes the cheap direct cast; only texts with a point
    # or an exponent go through the exact decimal value.  try_cast gives null
    # when the value does not fit the type.  It would skip control characters,
    # so foreign characters are ruled out first.
    c = _col(c)

    def exact(text: Column) -> Column:
        d = text.try_cast(_DECIMAL)
        return F.when((d % 1 == 0) & ~text.rlike(_TOO_LONG) & ((d != 0) | ~text.rlike(_NOT_ZERO)), d.try_cast(type_name))

    # As a function over an array, the long rule for rare texts stays out of the code made for every row.
    return F.when(_number_chars_only(c), F.coalesce(c.try_cast(type_name), F.get(F.transform(F.array(c), exact), F.lit(0))))


def read_int(c: Column | str) -> Column:
    """INT value of decimal text with a zero fraction, or null."""
    return _read_integral(c, "int")


def read_bigint(c: Column | str) -> Column:
    """BIGINT value of decimal text with a zero fraction, or null."""
    return _read_integral(c, "bigint")


def read_plain_int(c: Column | str) -> Column:
    """INT value of plain integer text (digits only, blanks allowed), or null."""
    c = _col(c)
    return F.when(F.translate(c, "0123456789+- \t\n\r\f\u000b", "") == F.lit(""), c.try_cast("int"))


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a plain integer (no point, no exponent) that fits an INT."""
    return read_plain_int(c).isNotNull()


def read_double(c: Column | str) -> Column:
    """DOUBLE value of decimal text, or null; values beyond the double range are unreadable.

    A decimal text that is valid for the decimal cast is valid for the double
    cast; the decimal check is skipped for speed and replaced by the character
    check plus the double cast, which rejects the same malformed texts apart
    from the Java suffixes the character check already excludes.
    """
    c = _col(c)
    x = F.when(_number_chars_only(c), c.try_cast("double"))
    return F.when(F.abs(x) != F.lit(float("inf")), x)


def money(c: Column | str) -> Column:
    """Aggregate of DOUBLE amounts: ``exact``, the sum of the decimal numbers they were written as, and ``plain``.

    ``exact`` is null if an amount has more than 20 digits before or 18 after the point.
    Read the sum with :func:`amount`; add up several with :func:`total_money`.
    """
    c = _col(c)
    number = c.try_cast(_DECIMAL)
    fits = F.bool_and(c.isNull() | F.coalesce(number.cast("double") == c, F.lit(False)))
    return F.struct(F.when(fits, F.try_sum(number)).alias("exact"), F.sum(c).alias("plain"))


def total_money(m: Column | str, over: WindowSpec | None = None) -> Column:
    """The sum of several sums made by :func:`money`, in a group or over a window."""
    m = _col(m)
    parts = [F.count(m["exact"]), F.count(m["plain"]), F.try_sum(m["exact"]), F.sum(m["plain"])]
    n_exact, n, exact, plain = parts if over is None else [p.over(over) for p in parts]
    return F.struct(F.when(n_exact == n, exact).alias("exact"), plain.alias("plain"))


def amount(m: Column | str) -> Column:
    """The DOUBLE value of a sum made by :func:`money`; 0 exactly if the amounts cancel out."""
    m = _col(m)
    return F.coalesce(m["exact"].cast("double"), m["plain"])
