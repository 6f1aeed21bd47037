"""Text rules of the curated table."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def varchar(c: Column, n: int) -> Column:
    """Keep the first n characters, as a VARCHAR(n) store does."""
    return F.substring(c, 1, n)


def char_code(c: Column, n: int) -> Column:
    """A CHAR(n) code: first n characters, trailing blanks not significant."""
    return F.rtrim(F.substring(c, 1, n))


def _normalize_one(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


@F.pandas_udf(T.StringType())
def normalize_label(labels: pd.Series) -> pd.Series:
    """NFC form, lower case, outer white space removed, inner runs made one space.

    Spark has no Unicode normalization function, so this runs as a vectorized
    pandas UDF; callers apply it to distinct labels only.
    """
    return labels.map(_normalize_one)
