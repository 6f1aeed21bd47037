"""Constants that define what a valid holdings row is."""

from __future__ import annotations

from dataclasses import dataclass, field

# The eleven text columns of the raw holdings history, in file order.
RAW_COLUMNS = (
    "ingestion_year",
    "ingestion_month",
    "ingestion_day",
    "client_id",
    "asset_class",
    "asset_code",
    "aum",
    "risk_code",
    "segment_code",
    "period_year",
    "period_month",
)

# Columns of the curated holdings table, in output order.
HOLDINGS_COLUMNS = (
    "year",
    "month",
    "day",
    "snapshot_date",
    "client_id",
    "asset_class",
    "asset",
    "aum",
    "risk_profile",
    "segment",
)

# Field texts that a CSV export uses for a missing value; they read as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Retired asset codes and the codes that replaced them.
ASSET_CODE_REMAP = {10007: 1007, 1015: 1115, 1022: 1020}


@dataclass(frozen=True)
class CurationRules:
    """Parameters of curation; the defaults are the production rules."""

    required_columns: tuple[str, ...] = RAW_COLUMNS
    min_client_id_length: int = 4
    asset_code_remap: dict[int, int] = field(default_factory=lambda: dict(ASSET_CODE_REMAP))
    asset_class_length: int = 100
    segment_code_length: int = 2
    # Catalogs above this many rows are shuffle-joined instead of broadcast.
    broadcast_max_rows: int = 1_000_000
