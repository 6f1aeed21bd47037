"""folioflow: Spark jobs for client investment portfolio histories.

The library turns a raw, all-text holdings history plus three code catalogs
(assets, risk profiles, banking segments) into a curated holdings table stored
by snapshot date, and reports on it: portfolio composition at the latest date,
monthly trends of assets under management, data-quality audits, incremental
streaming ingestion and a few models.  Every step is a DataFrame function so
Catalyst plans the whole job.
"""

from folioflow.rules import RAW_COLUMNS, CurationRules

__all__ = ["RAW_COLUMNS", "CurationRules"]
