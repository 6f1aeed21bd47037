"""DuckDB SQL stating what the jobs return, used to test the Spark jobs.

Each constant is one SELECT over the input tables registered as views under
their names (raw_holdings, assets, risk_profiles, segments).  The shared
curation steps are written once as CTE text and prefixed to every report.
Jobs whose result is approximate, order-dependent or parsed from CSV lines
have no oracle here; their tests use brute-force checks instead.
"""

from __future__ import annotations

_RAW = (
    "ingestion_year, ingestion_month, ingestion_day, client_id, asset_class, asset_code, aum, "
    "risk_code, segment_code, period_year, period_month"
)
_NUMBER = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUMBER}') THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"


def _int(c: str, kind: str = "INTEGER", lo: int = -(2**31), hi: int = 2**31 - 1) -> str:
    v = _num(c)
    return f"CASE WHEN ({v}) = floor({v}) AND ({v}) BETWEEN {lo} AND {hi} THEN CAST({v} AS {kind}) END"


# Curation steps shared by every oracle: kept rows, distinct rows, typing, enrichment.
CURATION_CTES = f"""
kept AS (
  SELECT {_RAW} FROM raw_holdings
  WHERE ingestion_year IS NOT NULL AND ingestion_month IS NOT NULL AND ingestion_day IS NOT NULL
    AND client_id IS NOT NULL AND asset_class IS NOT NULL AND asset_code IS NOT NULL AND aum IS NOT NULL
    AND risk_code IS NOT NULL AND segment_code IS NOT NULL AND period_year IS NOT NULL
    AND period_month IS NOT NULL AND length(client_id) >= 4
),
distinct_raw AS (SELECT DISTINCT * FROM kept),
parsed AS (
  SELECT *,
    {_int('ingestion_year')} AS p_year,
    {_int('ingestion_month')} AS p_month,
    {_int('ingestion_day')} AS p_day,
    {_int('client_id', 'BIGINT', -(2**63), 2**63 - 1)} AS p_client_id,
    {_int('asset_code')} AS p_asset_code,
    CASE WHEN isfinite({_num('aum')}) THEN {_num('aum')} END AS p_aum,
    {_int('risk_code')} AS p_risk_code
  FROM distinct_raw
),
dated AS (
  SELECT *, CASE WHEN p_year BETWEEN 0 AND 9999
    THEN TRY_CAST(printf('%04d-%02d-%02d', p_year, p_month, p_day) AS DATE) END AS p_date
  FROM parsed
),
checked AS (
  SELECT *, CASE
    WHEN p_year IS NULL THEN 'bad_ingestion_year'
    WHEN p_month IS NULL THEN 'bad_ingestion_month'
    WHEN p_day IS NULL THEN 'bad_ingestion_day'
    WHEN p_client_id IS NULL THEN 'bad_client_id'
    WHEN p_asset_code IS NULL THEN 'bad_asset_code'
    WHEN p_aum IS NULL THEN 'bad_aum'
    WHEN p_risk_code IS NULL THEN 'bad_risk_code'
    WHEN p_date IS NULL THEN 'bad_date' END AS reason
  FROM dated
),
typed AS (
  SELECT p_year AS year, p_month AS month, p_day AS day, p_date AS snapshot_date, p_client_id AS client_id,
    substr(asset_class, 1, 100) AS asset_class,
    CASE p_asset_code WHEN 10007 THEN 1007 WHEN 1015 THEN 1115 WHEN 1022 THEN 1020 ELSE p_asset_code END AS asset_code,
    p_aum AS aum, p_risk_code AS risk_code, rtrim(substr(segment_code, 1, 2)) AS segment_code
  FROM checked WHERE reason IS NULL
),
H AS (
  SELECT t.year, t.month, t.day, t.snapshot_date, t.client_id, t.asset_class, a.asset, t.aum,
         r.risk_profile, s.segment
  FROM typed t
  JOIN assets a ON t.asset_code = a.asset_code
  JOIN risk_profiles r ON t.risk_code = r.risk_code
  JOIN segments s ON t.segment_code = rtrim(s.segment_code)
),
S AS (SELECT * FROM H WHERE snapshot_date = (SELECT max(snapshot_date) FROM H))
"""


def _with(select: str) -> str:
    """Prefix the curation CTEs; a query with CTEs of its own continues the list."""
    body = select.lstrip()
    if body.startswith("WITH "):
        return f"WITH {CURATION_CTES},\n{body[5:]}"
    return f"WITH {CURATION_CTES}\n{body}"


CURATED_HOLDINGS_SQL = _with("SELECT * FROM H")
TYPED_HOLDINGS_SQL = _with("SELECT * FROM typed")
DEDUPED_RAW_SQL = _with("SELECT * FROM distinct_raw")
TYPING_FAILURES_SQL = _with(f"SELECT {_RAW}, reason FROM checked WHERE reason IS NOT NULL")

ROW_FUNNEL_SQL = f"""
WITH {CURATION_CTES},
counts AS (
  SELECT 1 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM raw_holdings) AS n_rows
  UNION ALL SELECT 2, 'complete', (SELECT count(*) FROM raw_holdings WHERE ingestion_year IS NOT NULL
    AND ingestion_month IS NOT NULL AND ingestion_day IS NOT NULL AND client_id IS NOT NULL
    AND asset_class IS NOT NULL AND asset_code IS NOT NULL AND aum IS NOT NULL AND risk_code IS NOT NULL
    AND segment_code IS NOT NULL AND period_year IS NOT NULL AND period_month IS NOT NULL)
  UNION ALL SELECT 3, 'long_client_id', (SELECT count(*) FROM kept)
  UNION ALL SELECT 4, 'distinct', (SELECT count(*) FROM distinct_raw)
  UNION ALL SELECT 5, 'typed', (SELECT count(*) FROM typed)
  UNION ALL SELECT 6, 'with_asset', (SELECT count(*) FROM typed t JOIN assets a ON t.asset_code = a.asset_code)
  UNION ALL SELECT 7, 'with_risk', (SELECT count(*) FROM typed t JOIN assets a ON t.asset_code = a.asset_code
    JOIN risk_profiles r ON t.risk_code = r.risk_code)
  UNION ALL SELECT 8, 'with_segment', (SELECT count(*) FROM H)
)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(n_rows AS BIGINT) AS n_rows FROM counts
"""

REJECTED_ROWS_SQL = f"""
WITH {CURATION_CTES},
grouped AS (SELECT {_RAW}, count(*) AS copies FROM kept GROUP BY ALL),
good AS (SELECT c.*, rtrim(substr(c.segment_code, 1, 2)) AS seg,
  CASE c.p_asset_code WHEN 10007 THEN 1007 WHEN 1015 THEN 1115 WHEN 1022 THEN 1020 ELSE c.p_asset_code END AS code
  FROM checked c WHERE reason IS NULL)
SELECT {_RAW}, 'incomplete' AS reason FROM raw_holdings
  WHERE ingestion_year IS NULL OR ingestion_month IS NULL OR ingestion_day IS NULL OR client_id IS NULL
    OR asset_class IS NULL OR asset_code IS NULL OR aum IS NULL OR risk_code IS NULL OR segment_code IS NULL
    OR period_year IS NULL OR period_month IS NULL
UNION ALL
SELECT {_RAW}, 'short_client_id' FROM raw_holdings
  WHERE ingestion_year IS NOT NULL AND ingestion_month IS NOT NULL AND ingestion_day IS NOT NULL
    AND client_id IS NOT NULL AND asset_class IS NOT NULL AND asset_code IS NOT NULL AND aum IS NOT NULL
    AND risk_code IS NOT NULL AND segment_code IS NOT NULL AND period_year IS NOT NULL
    AND period_month IS NOT NULL AND length(client_id) < 4
UNION ALL
SELECT {_RAW}, 'duplicate' FROM grouped, range(copies - 1)
UNION ALL
SELECT {_RAW}, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT {_RAW}, CASE
  WHEN NOT EXISTS (SELECT 1 FROM assets a WHERE a.asset_code = g.code) THEN 'unknown_asset'
  WHEN NOT EXISTS (SELECT 1 FROM risk_profiles r WHERE r.risk_code = g.p_risk_code) THEN 'unknown_risk'
  WHEN NOT EXISTS (SELECT 1 FROM segments s WHERE rtrim(s.segment_code) = g.seg) THEN 'unknown_segment'
  END
FROM good g
WHERE NOT EXISTS (SELECT 1 FROM assets a WHERE a.asset_code = g.code)
   OR NOT EXISTS (SELECT 1 FROM risk_profiles r WHERE r.risk_code = g.p_risk_code)
   OR NOT EXISTS (SELECT 1 FROM segments s WHERE rtrim(s.segment_code) = g.seg)
"""

UNMATCHED_CODES_SQL = _with("""
SELECT 'assets' AS catalog, CAST(asset_code AS VARCHAR) AS code, count(*) AS n_rows,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM typed t WHERE NOT EXISTS (SELECT 1 FROM assets a WHERE a.asset_code = t.asset_code) GROUP BY 1, 2
UNION ALL
SELECT 'risk_profiles', CAST(risk_code AS VARCHAR), count(*), min(snapshot_date), max(snapshot_date)
FROM typed t WHERE NOT EXISTS (SELECT 1 FROM risk_profiles r WHERE r.risk_code = t.risk_code) GROUP BY 1, 2
UNION ALL
SELECT 'segments', segment_code, count(*), min(snapshot_date), max(snapshot_date)
FROM typed t WHERE NOT EXISTS (SELECT 1 FROM segments s WHERE rtrim(s.segment_code) = t.segment_code) GROUP BY 1, 2
""")

CATALOG_DUPLICATE_CODES_SQL = """
WITH codes AS (
  SELECT 'assets' AS catalog, CAST(asset_code AS VARCHAR) AS code, asset AS label FROM assets
  UNION ALL SELECT 'risk_profiles', CAST(risk_code AS VARCHAR), risk_profile FROM risk_profiles
  UNION ALL SELECT 'segments', rtrim(segment_code), segment FROM segments
)
SELECT catalog, code, count(*) AS n_rows, count(DISTINCT label) AS n_labels
FROM codes WHERE code IS NOT NULL GROUP BY catalog, code HAVING count(*) > 1
"""

LOADED_CATALOG_ROWS_SQL = """
SELECT 'assets' AS catalog, CAST(asset_code AS VARCHAR) AS code, asset AS label FROM assets
UNION ALL SELECT 'risk_profiles', CAST(risk_code AS VARCHAR), risk_profile FROM risk_profiles
UNION ALL SELECT 'segments', segment_code, segment FROM segments
"""


def _profile_part(c: str) -> str:
    text_col = c in ("asset_class", "segment_code")
    bad = "NULL" if text_col else f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '{_NUMBER}'))"
    return (
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"count(DISTINCT {c}) AS n_distinct, CAST(min(length({c})) AS INTEGER) AS min_length, "
        f"CAST(max(length({c})) AS INTEGER) AS max_length, CAST({bad} AS BIGINT) AS n_not_number FROM raw_holdings"
    )


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_part(c.strip()) for c in _RAW.split(","))

NEAR_DUPLICATES_SQL = _with("""
SELECT ingestion_year, ingestion_month, ingestion_day, client_id, asset_class, asset_code, aum, risk_code,
       segment_code, count(*) AS n_variants
FROM distinct_raw GROUP BY ALL HAVING count(*) >= 2
""")

LATE_PERIOD_ROWS_SQL = f"""
WITH r AS (
  SELECT *,
    CASE WHEN regexp_full_match(ingestion_year, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim(ingestion_year) AS INTEGER) END AS iy,
    CASE WHEN regexp_full_match(ingestion_month, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim(ingestion_month) AS INTEGER) END AS im,
    CASE WHEN regexp_full_match(period_year, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim(period_year) AS INTEGER) END AS py,
    CASE WHEN regexp_full_match(period_month, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim(period_month) AS INTEGER) END AS pm
  FROM raw_holdings
)
SELECT {_RAW}, CAST((iy * 12 + im) - (py * 12 + pm) AS INTEGER) AS months_late
FROM r WHERE iy IS NOT NULL AND im IS NOT NULL AND py IS NOT NULL AND pm IS NOT NULL
  AND (iy * 12 + im) - (py * 12 + pm) <> 0
"""

LATEST_SNAPSHOT_SQL = _with("SELECT * FROM S")
LATEST_DATE_SQL = _with("""
SELECT max(snapshot_date) AS snapshot_date, CAST(year(max(snapshot_date)) AS INTEGER) AS year,
       CAST(month(max(snapshot_date)) AS INTEGER) AS month, CAST(day(max(snapshot_date)) AS INTEGER) AS day
FROM H HAVING max(snapshot_date) IS NOT NULL
""")
DATES_NEWEST_FIRST_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY snapshot_date DESC) AS INTEGER) AS rank, snapshot_date, n_rows
FROM (SELECT snapshot_date, count(*) AS n_rows FROM H GROUP BY 1)
""")
YEAR_RANGE_SQL = _with("""
SELECT min(year) AS min_year, max(year) AS max_year, CAST(count(DISTINCT year) AS INTEGER) AS n_years
FROM H HAVING min(year) IS NOT NULL
""")
SELECTOR_VALUES_SQL = _with("""
SELECT dimension, value, max(snapshot_date) AS last_seen FROM (
  SELECT 'year' AS dimension, CAST(year AS VARCHAR) AS value, snapshot_date FROM H
  UNION ALL SELECT 'client_id', CAST(client_id AS VARCHAR), snapshot_date FROM H
  UNION ALL SELECT 'segment', segment, snapshot_date FROM H
  UNION ALL SELECT 'risk_profile', risk_profile, snapshot_date FROM H
) WHERE value IS NOT NULL GROUP BY 1, 2
""")
MONTHLY_MEAN_AUM_SQL = _with("SELECT year, month, avg(aum) AS avg_aum FROM H GROUP BY 1, 2")
MONTHLY_MEAN_TOTAL_AUM_SQL = _with("""
SELECT year, month, CAST(count(*) AS INTEGER) AS n_dates, avg(total) AS avg_total_aum
FROM (SELECT snapshot_date, year, month, sum(aum) AS total FROM H GROUP BY 1, 2, 3) GROUP BY 1, 2
""")


def _count_mix(entity: str, label: str, where: str, legacy: str) -> str:
    return _with(f"""
SELECT {entity}, {label}, n_rows,
  100.0 * n_rows / sum(n_rows) OVER (PARTITION BY {entity}) AS share_pct,
  100.0 * n_rows / {legacy} AS legacy_pct
FROM (SELECT {entity}, {label}, count(*) AS n_rows FROM S WHERE {where} GROUP BY 1, 2) g
""")


CLIENT_CLASS_MIX_SQL = _count_mix(
    "client_id", "asset_class", "asset IS NOT NULL",
    "(SELECT count(DISTINCT (asset_class, asset)) FROM S s2 WHERE s2.client_id = g.client_id AND s2.asset IS NOT NULL)",
)
CLIENT_ASSET_MIX_SQL = _count_mix("client_id", "asset", "asset IS NOT NULL", "(SELECT count(*) FROM S)")
SEGMENT_CLASS_MIX_SQL = _count_mix(
    "segment", "asset_class", "segment IS NOT NULL",
    "(SELECT count(DISTINCT asset_class) FROM S s2 WHERE s2.segment = g.segment)",
)
RISK_CLASS_MIX_SQL = _count_mix(
    "risk_profile", "asset_class", "risk_profile IS NOT NULL",
    "(SELECT count(DISTINCT asset_class) FROM S s2 WHERE s2.risk_profile = g.risk_profile)",
)


def _value_mix(entity: str, label: str, where: str) -> str:
    return _with(f"""
SELECT {entity}, {label}, total_aum,
  CASE WHEN sum(total_aum) OVER (PARTITION BY {entity}) <> 0
       THEN 100.0 * total_aum / sum(total_aum) OVER (PARTITION BY {entity}) END AS share_pct
FROM (SELECT {entity}, {label}, sum(aum) AS total_aum FROM S WHERE {where} GROUP BY 1, 2)
""")


CLIENT_CLASS_VALUE_MIX_SQL = _value_mix("client_id", "asset_class", "TRUE")
CLIENT_ASSET_VALUE_MIX_SQL = _value_mix("client_id", "asset", "asset IS NOT NULL")
SEGMENT_CLASS_VALUE_MIX_SQL = _value_mix("segment", "asset_class", "segment IS NOT NULL")
RISK_CLASS_VALUE_MIX_SQL = _value_mix("risk_profile", "asset_class", "risk_profile IS NOT NULL")

SEGMENT_CLASS_MIX_HISTORY_SQL = _with("""
SELECT snapshot_date, segment, asset_class, n_rows,
  100.0 * n_rows / sum(n_rows) OVER (PARTITION BY snapshot_date, segment) AS share_pct,
  100.0 * n_rows / count(*) OVER (PARTITION BY snapshot_date, segment) AS legacy_pct
FROM (SELECT snapshot_date, segment, asset_class, count(*) AS n_rows FROM H WHERE segment IS NOT NULL GROUP BY 1, 2, 3)
""")
ASSET_HOLDERS_LATEST_SQL = _with("""
SELECT asset, count(DISTINCT client_id) AS n_clients, count(*) AS n_rows, sum(aum) AS total_aum,
  CASE WHEN (SELECT sum(aum) FROM S WHERE asset IS NOT NULL) <> 0
       THEN 100.0 * sum(aum) / (SELECT sum(aum) FROM S WHERE asset IS NOT NULL) END AS share_pct
FROM S WHERE asset IS NOT NULL GROUP BY asset
""")
SEGMENT_RISK_CLASS_CUBE_SQL = _with("""
SELECT segment, risk_profile, asset_class,
  CAST(grouping(segment) + 2 * grouping(risk_profile) + 4 * grouping(asset_class) AS INTEGER) AS level,
  count(*) AS n_rows, sum(aum) AS total_aum
FROM S WHERE segment IS NOT NULL AND risk_profile IS NOT NULL
GROUP BY CUBE (segment, risk_profile, asset_class)
""")
_MONTHLY_TOTALS = """(SELECT year, month, year * 12 + month - 1 AS m, avg(total) AS avg_total_aum
  FROM (SELECT snapshot_date, year, month, sum(aum) AS total FROM H GROUP BY 1, 2, 3) GROUP BY 1, 2)"""
AUM_MONTH_OVER_MONTH_SQL = _with(f"""
SELECT c.year, c.month, c.avg_total_aum, p.avg_total_aum AS prev_avg_total_aum,
  c.avg_total_aum - p.avg_total_aum AS change,
  CASE WHEN p.avg_total_aum <> 0 THEN 100.0 * (c.avg_total_aum - p.avg_total_aum) / p.avg_total_aum END AS change_pct
FROM {_MONTHLY_TOTALS} c LEFT JOIN {_MONTHLY_TOTALS} p ON p.m = c.m - 1
""")
ROLLING_THREE_MONTH_AUM_SQL = _with(f"""
SELECT c.year, c.month, CAST(count(*) AS INTEGER) AS n_months, avg(p.avg_total_aum) AS rolling_avg
FROM {_MONTHLY_TOTALS} c JOIN {_MONTHLY_TOTALS} p ON p.m BETWEEN c.m - 2 AND c.m GROUP BY 1, 2
""")
CLASS_VALUE_TREND_SQL = _with("""
SELECT snapshot_date, asset_class, total_aum,
  CASE WHEN sum(total_aum) OVER (PARTITION BY snapshot_date) <> 0
       THEN 100.0 * total_aum / sum(total_aum) OVER (PARTITION BY snapshot_date) END AS share_pct
FROM (SELECT snapshot_date, asset_class, sum(aum) AS total_aum FROM H GROUP BY 1, 2)
""")
SEGMENT_AUM_BY_DATE_SQL = _with("""
SELECT snapshot_date, segment, sum(aum) AS total_aum, count(DISTINCT client_id) AS n_clients, count(*) AS n_rows
FROM H WHERE segment IS NOT NULL GROUP BY 1, 2
""")
RISK_AUM_BY_DATE_SQL = _with("""
SELECT snapshot_date, risk_profile, sum(aum) AS total_aum, count(DISTINCT client_id) AS n_clients, count(*) AS n_rows
FROM H WHERE risk_profile IS NOT NULL GROUP BY 1, 2
""")
SNAPSHOT_COVERAGE_SQL = _with("""
SELECT snapshot_date, count(*) AS n_rows, count(DISTINCT client_id) AS n_clients, sum(aum) AS total_aum
FROM H GROUP BY 1
""")
MISSING_MONTHS_SQL = _with("""
WITH present AS (SELECT DISTINCT year * 12 + month - 1 AS m FROM H)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month
FROM (SELECT unnest(range((SELECT min(m) FROM present), (SELECT max(m) FROM present) + 1)) AS m)
WHERE m NOT IN (SELECT m FROM present)
""")
CLIENT_MONTHLY_AUM_SQL = _with("""
SELECT client_id, year, month, CAST(count(*) AS INTEGER) AS n_dates, avg(total) AS avg_total_aum
FROM (SELECT client_id, snapshot_date, year, month, sum(aum) AS total FROM H GROUP BY 1, 2, 3, 4) GROUP BY 1, 2, 3
""")
NEW_CLIENTS_BY_MONTH_SQL = _with("""
WITH firsts AS (SELECT client_id, min(snapshot_date) AS d FROM H GROUP BY 1)
SELECT year, month, count(DISTINCT client_id) AS n_active,
  (SELECT count(*) FROM firsts f WHERE year(f.d) = a.year AND month(f.d) = a.month) AS n_new
FROM H a GROUP BY year, month
""")
SEGMENT_CLIENT_COUNTS_SQL = _with("""
SELECT year, month, segment, count(DISTINCT client_id) AS n_clients FROM H WHERE segment IS NOT NULL GROUP BY 1, 2, 3
""")
CLIENT_LATEST_PORTFOLIO_SQL = _with("""
SELECT client_id, count(*) AS n_rows, count(DISTINCT asset) AS n_assets, count(DISTINCT asset_class) AS n_classes,
  sum(aum) AS total_aum FROM S GROUP BY 1
""")
TOP_CLIENTS_BY_AUM_SQL = _with("""
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY total_aum DESC) AS INTEGER) AS rank, client_id, total_aum
  FROM (SELECT client_id, sum(aum) AS total_aum FROM S GROUP BY 1)
) WHERE rank <= 10
""")
CLIENT_RANK_IN_SEGMENT_SQL = _with("""
SELECT segment, client_id, total_aum,
  CAST(rank() OVER (PARTITION BY segment ORDER BY total_aum DESC) AS INTEGER) AS rank,
  CASE WHEN sum(total_aum) OVER (PARTITION BY segment) <> 0
       THEN 100.0 * total_aum / sum(total_aum) OVER (PARTITION BY segment) END AS share_pct
FROM (SELECT segment, client_id, sum(aum) AS total_aum FROM S WHERE segment IS NOT NULL GROUP BY 1, 2)
""")
CLIENT_CONCENTRATION_SQL = _with("""
SELECT client_id, count(*) AS n_assets,
  CASE WHEN sum(v) > 0 THEN sum((v / t) * (v / t)) END AS hhi,
  CASE WHEN sum(v) > 0 THEN max(v / t) END AS top_share
FROM (SELECT client_id, asset, sum(aum) AS v, sum(sum(aum)) OVER (PARTITION BY client_id) AS t
      FROM S WHERE asset IS NOT NULL GROUP BY 1, 2)
GROUP BY 1
""")
SNAPSHOT_DIFF_SQL = _with("""
WITH d AS (SELECT max(snapshot_date) AS l FROM H),
p AS (SELECT max(snapshot_date) AS p FROM H WHERE snapshot_date < (SELECT l FROM d)),
pos AS (
  SELECT client_id, asset_class, asset,
    sum(aum) FILTER (WHERE snapshot_date = (SELECT p FROM p)) AS prev_aum,
    sum(aum) FILTER (WHERE snapshot_date = (SELECT l FROM d)) AS latest_aum,
    bool_or(snapshot_date = (SELECT p FROM p)) AS in_p, bool_or(snapshot_date = (SELECT l FROM d)) AS in_l
  FROM H WHERE (SELECT p FROM p) IS NOT NULL
    AND (snapshot_date = (SELECT p FROM p) OR snapshot_date = (SELECT l FROM d))
  GROUP BY 1, 2, 3
)
SELECT client_id, asset_class, asset, prev_aum, latest_aum,
  CASE WHEN in_l AND NOT in_p THEN 'opened' WHEN in_p AND NOT in_l THEN 'closed' ELSE 'changed' END AS status
FROM pos WHERE NOT (in_p AND in_l AND prev_aum = latest_aum)
""")
DORMANT_CLIENTS_SQL = _with("""
SELECT client_id, last_seen, last_total_aum FROM (
  SELECT client_id, snapshot_date AS last_seen, sum(aum) AS last_total_aum,
    row_number() OVER (PARTITION BY client_id ORDER BY snapshot_date DESC) AS rn
  FROM H GROUP BY client_id, snapshot_date
) WHERE rn = 1 AND last_seen <> (SELECT max(snapshot_date) FROM H)
""")
CLIENT_ACTIVITY_SPAN_SQL = _with("""
SELECT client_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
  count(DISTINCT snapshot_date) AS n_dates, count(*) AS n_rows FROM H GROUP BY 1
""")
CLIENT_STATEMENT_SQL = _with("""
SELECT client_id, snapshot_date, count(*) AS n_rows, count(DISTINCT asset) AS n_assets, sum(aum) AS total_aum
FROM H GROUP BY 1, 2
""")
CLIENT_ATTRIBUTE_CONFLICTS_SQL = _with("""
SELECT client_id, snapshot_date, count(DISTINCT risk_profile) AS n_risk_profiles, count(DISTINCT segment) AS n_segments
FROM H GROUP BY 1, 2 HAVING count(DISTINCT risk_profile) > 1 OR count(DISTINCT segment) > 1
""")
CLASS_LABEL_VARIANTS_SQL = _with("""
SELECT normalized, asset_class, n_rows FROM (
  SELECT asset_class, n_rows,
    regexp_replace(trim(lower(nfc_normalize(asset_class)), ' \t\n\r'), '\\s+', ' ', 'g') AS normalized
  FROM (SELECT asset_class, count(*) AS n_rows FROM H GROUP BY 1)
) WHERE normalized IN (
  SELECT n FROM (SELECT regexp_replace(trim(lower(nfc_normalize(asset_class)), ' \t\n\r'), '\\s+', ' ', 'g') AS n
                 FROM (SELECT DISTINCT asset_class FROM H)) GROUP BY n HAVING count(*) >= 2)
""")
ASSET_CLASS_CONFLICTS_SQL = _with("""
SELECT asset, asset_class, count(*) AS n_rows FROM H
WHERE asset IS NOT NULL AND asset IN (
  SELECT asset FROM H WHERE asset IS NOT NULL GROUP BY asset HAVING count(DISTINCT asset_class) >= 2)
GROUP BY 1, 2
""")
CLIENT_PROFILE_HISTORY_SQL = _with("""
WITH days AS (
  SELECT client_id, snapshot_date, min(risk_profile) AS risk_profile, min(segment) AS segment
  FROM (SELECT DISTINCT client_id, snapshot_date, risk_profile, segment FROM H)
  GROUP BY 1, 2 HAVING count(*) = 1
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY snapshot_date)
    - row_number() OVER (PARTITION BY client_id, risk_profile, segment ORDER BY snapshot_date) AS run
  FROM days
),
runs AS (
  SELECT client_id, risk_profile, segment, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to
  FROM islands GROUP BY client_id, risk_profile, segment, run
)
SELECT *, valid_to = max(valid_to) OVER (PARTITION BY client_id) AS is_current FROM runs
""")
CLIENT_DIMENSION_SQL = _with("""
WITH days AS (
  SELECT client_id, snapshot_date, min(risk_profile) AS risk_profile, min(segment) AS segment FROM H GROUP BY 1, 2
)
SELECT client_id, risk_profile, segment, snapshot_date AS last_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY snapshot_date DESC) AS rn FROM days
) WHERE rn = 1
""")
# Returns of assets: month ends, positions worth something at both, and their median growth.
_RETURNS_CTES = """
WITH dates AS (SELECT year, month, snapshot_date, count(DISTINCT client_id) AS n FROM H GROUP BY ALL),
ends AS (
  SELECT year, month, snapshot_date AS closing, lag(snapshot_date) OVER (ORDER BY year, month) AS previous
  FROM (SELECT * FROM dates QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY n DESC, snapshot_date DESC) = 1)
),
positions AS (
  SELECT client_id, asset, snapshot_date, CAST(sum(CAST(aum AS DECIMAL(38, 10))) AS DOUBLE) AS v
  FROM H WHERE asset IS NOT NULL GROUP BY ALL
),
R AS (
  SELECT e.year, e.month, c.asset, count(*) AS n_positions, 100 * (median(c.v / p.v) - 1) AS return_pct
  FROM ends e JOIN positions c ON c.snapshot_date = e.closing
  JOIN positions p ON p.snapshot_date = e.previous AND p.client_id = c.client_id AND p.asset = c.asset
  WHERE c.v > 0 AND p.v > 0 GROUP BY ALL
)"""
ASSET_MONTHLY_RETURNS_SQL = _with(_RETURNS_CTES + "SELECT * FROM R")
CLIENT_VALUE_AT_RISK_SQL = _with(_RETURNS_CTES + """,
months AS (SELECT DISTINCT year, month FROM R),
replayed AS (
  SELECT s.client_id, m.year, m.month, sum(s.aum * coalesce(r.return_pct, 0) / 100) AS change
  FROM S s CROSS JOIN months m LEFT JOIN R r ON r.year = m.year AND r.month = m.month AND r.asset = s.asset
  WHERE s.asset IS NOT NULL GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY change) AS k FROM replayed),
n AS (SELECT CAST(count(*) AS INTEGER) AS n_months FROM months)
SELECT t.client_id, t.total_aum, n.n_months,
  (SELECT greatest(0, -change) FROM ranked r WHERE r.client_id = t.client_id AND k = ceil(n.n_months * 5 / 100.0)),
  (SELECT greatest(0, -change) FROM ranked r WHERE r.client_id = t.client_id AND k = 1)
FROM (SELECT client_id, sum(aum) AS total_aum FROM S WHERE asset IS NOT NULL GROUP BY 1) t, n
""")
SUSPICIOUS_POSITION_VALUES_SQL = _with("""
WITH v AS (
  SELECT client_id, asset, snapshot_date, CAST(sum(CAST(aum AS DECIMAL(38, 10))) AS DOUBLE) AS total_aum FROM H GROUP BY ALL
),
judged AS (
  SELECT *, median(total_aum) OVER earlier AS usual_aum, count(*) OVER earlier AS n FROM v
  WINDOW earlier AS (PARTITION BY client_id, asset ORDER BY snapshot_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
)
SELECT client_id, asset, snapshot_date, total_aum, usual_aum FROM judged
WHERE n >= 3 AND usual_aum <> 0 AND NOT total_aum / usual_aum BETWEEN 0.1 AND 10
""")
STANDARD_ASSET_CLASSES_SQL = _with("""
WITH labels AS (
  SELECT asset_class, count(*) AS n,
    regexp_replace(trim(lower(nfc_normalize(asset_class)), ' \t\n\r'), '\\s+', ' ', 'g') AS normalized
  FROM H GROUP BY 1
),
standard AS (SELECT asset_class, first(asset_class) OVER (PARTITION BY normalized ORDER BY n DESC, asset_class) AS label FROM labels)
SELECT H.* REPLACE (label AS asset_class) FROM H JOIN standard USING (asset_class)
""")
PORTFOLIO_DRIFT_SQL = _with("""
WITH L AS (SELECT max(snapshot_date) AS l FROM H),
firsts AS (SELECT client_id, min(snapshot_date) AS f FROM H GROUP BY 1),
cl AS (
  SELECT f.client_id, f.f FROM firsts f
  WHERE f.f <> (SELECT l FROM L) AND f.client_id IN (SELECT client_id FROM S)
),
per AS (
  SELECT h.client_id, h.snapshot_date, h.asset_class, sum(h.aum) AS v
  FROM H h JOIN cl ON h.client_id = cl.client_id
  WHERE h.snapshot_date = cl.f OR h.snapshot_date = (SELECT l FROM L) GROUP BY 1, 2, 3
),
tot AS (SELECT client_id, snapshot_date, sum(v) AS t FROM per GROUP BY 1, 2),
classes AS (SELECT DISTINCT client_id, asset_class FROM per)
SELECT c.client_id, c.asset_class, cl.f AS first_date,
  CASE WHEN tf.t <> 0 THEN 100.0 * coalesce(pf.v, 0) / tf.t END AS first_share_pct,
  CASE WHEN tl.t <> 0 THEN 100.0 * coalesce(pl.v, 0) / tl.t END AS latest_share_pct,
  (CASE WHEN tl.t <> 0 THEN 100.0 * coalesce(pl.v, 0) / tl.t END)
    - (CASE WHEN tf.t <> 0 THEN 100.0 * coalesce(pf.v, 0) / tf.t END) AS change
FROM classes c JOIN cl ON c.client_id = cl.client_id
JOIN tot tf ON tf.client_id = c.client_id AND tf.snapshot_date = cl.f
JOIN tot tl ON tl.client_id = c.client_id AND tl.snapshot_date = (SELECT l FROM L)
LEFT JOIN per pf ON pf.client_id = c.client_id AND pf.asset_class = c.asset_class AND pf.snapshot_date = cl.f
LEFT JOIN per pl ON pl.client_id = c.client_id AND pl.asset_class = c.asset_class AND pl.snapshot_date = (SELECT l FROM L)
""")

ORACLES: dict[str, str] = {
    "curate_holdings": CURATED_HOLDINGS_SQL,
    "curate_holdings_for_dates": CURATED_HOLDINGS_SQL,
    "typed_holdings": TYPED_HOLDINGS_SQL,
    "dedupe_raw_holdings": DEDUPED_RAW_SQL,
    "validate_raw_holdings": TYPING_FAILURES_SQL,
    "row_funnel": ROW_FUNNEL_SQL,
    "reject_report": REJECTED_ROWS_SQL,
    "unmatched_codes": UNMATCHED_CODES_SQL,
    "catalog_key_check": CATALOG_DUPLICATE_CODES_SQL,
    "load_catalogs": LOADED_CATALOG_ROWS_SQL,
    "raw_column_profile": RAW_COLUMN_PROFILE_SQL,
    "near_duplicate_rows": NEAR_DUPLICATES_SQL,
    "late_period_rows": LATE_PERIOD_ROWS_SQL,
    "latest_snapshot": LATEST_SNAPSHOT_SQL,
    "export_latest_snapshot": LATEST_SNAPSHOT_SQL,
    "latest_snapshot_date": LATEST_DATE_SQL,
    "snapshot_dates_newest_first": DATES_NEWEST_FIRST_SQL,
    "year_range": YEAR_RANGE_SQL,
    "selector_values": SELECTOR_VALUES_SQL,
    "monthly_mean_aum": MONTHLY_MEAN_AUM_SQL,
    "monthly_mean_aum_between": MONTHLY_MEAN_AUM_SQL,
    "monthly_mean_total_aum": MONTHLY_MEAN_TOTAL_AUM_SQL,
    "client_class_mix": CLIENT_CLASS_MIX_SQL,
    "client_asset_mix": CLIENT_ASSET_MIX_SQL,
    "segment_class_mix": SEGMENT_CLASS_MIX_SQL,
    "refresh_dashboard": SEGMENT_CLASS_MIX_SQL,
    "risk_class_mix": RISK_CLASS_MIX_SQL,
    "client_class_value_mix": CLIENT_CLASS_VALUE_MIX_SQL,
    "client_asset_value_mix": CLIENT_ASSET_VALUE_MIX_SQL,
    "segment_class_value_mix": SEGMENT_CLASS_VALUE_MIX_SQL,
    "risk_class_value_mix": RISK_CLASS_VALUE_MIX_SQL,
    "segment_class_mix_history": SEGMENT_CLASS_MIX_HISTORY_SQL,
    "asset_holders_latest": ASSET_HOLDERS_LATEST_SQL,
    "segment_risk_class_cube": SEGMENT_RISK_CLASS_CUBE_SQL,
    "aum_month_over_month": AUM_MONTH_OVER_MONTH_SQL,
    "rolling_three_month_aum": ROLLING_THREE_MONTH_AUM_SQL,
    "class_value_trend": CLASS_VALUE_TREND_SQL,
    "segment_aum_by_date": SEGMENT_AUM_BY_DATE_SQL,
    "risk_aum_by_date": RISK_AUM_BY_DATE_SQL,
    "snapshot_coverage": SNAPSHOT_COVERAGE_SQL,
    "missing_months": MISSING_MONTHS_SQL,
    "client_monthly_aum": CLIENT_MONTHLY_AUM_SQL,
    "new_clients_by_month": NEW_CLIENTS_BY_MONTH_SQL,
    "segment_client_counts": SEGMENT_CLIENT_COUNTS_SQL,
    "client_latest_portfolio": CLIENT_LATEST_PORTFOLIO_SQL,
    "top_clients_by_aum": TOP_CLIENTS_BY_AUM_SQL,
    "client_rank_in_segment": CLIENT_RANK_IN_SEGMENT_SQL,
    "client_concentration": CLIENT_CONCENTRATION_SQL,
    "portfolio_drift": PORTFOLIO_DRIFT_SQL,
    "snapshot_diff": SNAPSHOT_DIFF_SQL,
    "dormant_clients": DORMANT_CLIENTS_SQL,
    "client_activity_span": CLIENT_ACTIVITY_SPAN_SQL,
    "client_statement": CLIENT_STATEMENT_SQL,
    "client_attribute_conflicts": CLIENT_ATTRIBUTE_CONFLICTS_SQL,
    "class_label_variants": CLASS_LABEL_VARIANTS_SQL,
    "asset_class_conflicts": ASSET_CLASS_CONFLICTS_SQL,
    "client_profile_history": CLIENT_PROFILE_HISTORY_SQL,
    "upsert_client_dimension": CLIENT_DIMENSION_SQL,
    "asset_monthly_returns": ASSET_MONTHLY_RETURNS_SQL,
    "client_value_at_risk": CLIENT_VALUE_AT_RISK_SQL,
    "suspicious_position_values": SUSPICIOUS_POSITION_VALUES_SQL,
    "standardize_asset_classes": STANDARD_ASSET_CLASSES_SQL,
}
