"""A hand-made holdings history whose curated results are worked out by hand.

All rows are invented for the tests.
"""

from __future__ import annotations

from folioflow import schemas
from folioflow.rules import RAW_COLUMNS
from folioflow.sources.tables import Catalogs

# Invented positions; each row exercises one curation rule (see the comments).
HAND_ROWS = [
    ("2023", "12", "31", "5003", "Fixed", "1007", "100", "1", "RT", "2023", "12"),   # not on the latest date
    ("2024", "1", "15", "5001", "Fixed", "1007", "200", "1", "RT", "2024", "1"),
    ("2024", "2", "9", "5001", "Fixed", "1007", "400", "1", "RT", "2024", "2"),      # day 9 sorts before 10 as a number
    ("2024", "2", "10", "5001", "Fixed", "1007", "100", "1", "RT", "2024", "2"),
    ("2024", "2", "10", "5001", "Fixed", "1007", "100", "1", "RT", "2024", "2"),     # exact copy: removed
    ("2024", "2", "10", "5001", "Fixed", "10007", "100", "1", "RT", "2024", "2"),    # equal only after recoding: kept
    ("2024", "2", "10", "5001", "Fixed", "1022", "200", "1", "RT", "2024", "2"),     # recoded to 1020
    ("2024", "2", "10", "5001", "Equity", "1015", "600", "1", "RT", "2024", "2"),    # recoded to 1115
    ("2024", "2", "10", "5002", "Equity", "1115", "300", "2", "PVX", "2024", "2"),   # segment cut to PV
    ("2024", "2", "10", "5002", "Equity", "1115", "300", "2", "PVX", "2024", "1"),   # differs in period only: kept
    ("2024", "2", "10", "5.002E3", "Fund", "1001", "400", "1", "PV", "2024", "2"),   # id in scientific notation
    ("2024", "2", "11", "100", "Fund", "1001", "50", "2", "PV", "2024", "2"),        # short id: removed
    ("2024", "2", "12", "5002", "Fund", "9999", "50", "2", "PV", "2024", "2"),       # unknown asset
    ("2024", "2", "10", "5002", "Fund", "1001", "50", "9", "PV", "2024", "2"),       # unknown risk code
    ("2024", "2", "10", "5002", "Fund", "1001", "50", "2", "ZZ", "2024", "2"),       # unknown segment
    ("2024", "2", "10", "5002", "Fund", "1001", None, "2", "PV", "2024", "2"),       # missing value
    ("2024", "2", "10", "5002", "Fund", "1001", "50", "2", "PV", None, "2"),         # missing period year
    ("2024", "2", "10", "Fund", "1001", "50", "2", "PV", "2024", "2", None),         # shifted short row
]

ASSETS = [(1001, "Money Market"), (1007, "Bond Fund"), (1020, "Term Deposit"), (1115, "Blue Chip")]
RISKS = [(1, "LOW"), (2, "HIGH")]
SEGMENTS = [("RT", "Retail"), ("PV", "Private")]


def raw_frame(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else HAND_ROWS, schemas.RAW_HOLDINGS).select(*RAW_COLUMNS)


def catalogs(spark, assets=None, risks=None, segments=None) -> Catalogs:
    return Catalogs(
        assets=spark.createDataFrame(assets if assets is not None else ASSETS, schemas.ASSETS),
        risk_profiles=spark.createDataFrame(risks if risks is not None else RISKS, schemas.RISK_PROFILES),
        segments=spark.createDataFrame(segments if segments is not None else SEGMENTS, schemas.SEGMENTS),
    )
