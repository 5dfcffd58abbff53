"""Reference SQL (DuckDB dialect) for the catalog jobs that need no regex.

Regex name search has no SQL statement here: DuckDB's RE2 syntax differs from
the Python patterns users type, so those jobs are checked against a direct
Python evaluation in the tests instead.
"""

CATALOG = """(SELECT row_id, kepid, kepoi_name, kepler_name, koi_disposition,
  CASE WHEN isnan(koi_period) THEN NULL ELSE koi_period END AS koi_period,
  CASE WHEN isnan(koi_duration) THEN NULL ELSE koi_duration END AS koi_duration,
  CASE WHEN isnan(koi_depth) THEN NULL ELSE koi_depth END AS koi_depth,
  CASE WHEN isnan(koi_impact) THEN NULL ELSE koi_impact END AS koi_impact,
  CASE WHEN isnan(koi_prad) THEN NULL ELSE koi_prad END AS koi_prad,
  CASE WHEN isnan(koi_teq) THEN NULL ELSE koi_teq END AS koi_teq,
  CASE WHEN isnan(koi_insol) THEN NULL ELSE koi_insol END AS koi_insol,
  CASE WHEN isnan(koi_model_snr) THEN NULL ELSE koi_model_snr END AS koi_model_snr,
  CASE WHEN isnan(koi_steff) THEN NULL ELSE koi_steff END AS koi_steff,
  CASE WHEN isnan(koi_slogg) THEN NULL ELSE koi_slogg END AS koi_slogg,
  CASE WHEN isnan(koi_srad) THEN NULL ELSE koi_srad END AS koi_srad,
  CASE WHEN isnan(koi_kepmag) THEN NULL ELSE koi_kepmag END AS koi_kepmag,
  CASE WHEN isnan(ra) THEN NULL ELSE ra END AS ra,
  CASE WHEN isnan(dec) THEN NULL ELSE dec END AS dec,
  koi_tce_plnt_num, koi_tce_delivname,
  CASE WHEN isnan(koi_score) THEN NULL ELSE koi_score END AS koi_score
FROM koi_catalog)"""

READ_CATALOG_SQL = f"SELECT * FROM {CATALOG}"

PARSE = r"""CASE WHEN regexp_full_match(regexp_replace(query, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
  THEN TRY_CAST(regexp_replace(regexp_replace(query, '^\s+|\s+$', '', 'g'), '^[+]', '') AS BIGINT) END"""

PARSE_STAR_ID_SQL = f"""
SELECT request_id, query, {PARSE} AS star_id FROM lookup_requests WHERE kind = 'kepler'"""

PLANET_COUNTS_SQL = f"""
WITH ids AS (SELECT request_id, {PARSE} AS star_id FROM lookup_requests WHERE kind = 'kepler'),
counts AS (
  SELECT kepid, count(*) AS total, count(*) FILTER (WHERE koi_disposition = 'CONFIRMED') AS confirmed,
         count(*) FILTER (WHERE koi_disposition = 'CANDIDATE') AS candidates
  FROM koi_catalog GROUP BY kepid)
SELECT i.request_id, i.star_id, coalesce(c.total, 0) AS total, coalesce(c.confirmed, 0) AS confirmed,
       coalesce(c.candidates, 0) AS candidates
FROM ids i LEFT JOIN counts c ON c.kepid = i.star_id"""

DISPOSITION_COUNTS_SQL = """
SELECT koi_disposition, count(*) AS rows, count(DISTINCT kepid) AS stars FROM koi_catalog GROUP BY koi_disposition"""

LOOKUP_STARS_SQL = """
WITH req AS (SELECT request_id, query FROM lookup_requests WHERE kind = 'star'),
hit AS (
  SELECT r.request_id, min(c.row_id) AS row_id
  FROM req r LEFT JOIN koi_catalog c ON c.kepler_name = r.query OR c.kepoi_name = r.query
  GROUP BY r.request_id)
SELECT h.request_id, h.row_id IS NOT NULL AS found, h.row_id, c.kepid, c.kepoi_name, c.kepler_name,
       c.koi_disposition
FROM hit h LEFT JOIN koi_catalog c USING (row_id)"""


def _sheet_fmt(col: str, fmt: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR {col} = 0 THEN 'N/A' ELSE printf('{fmt}', {col}) END")


def _sheet_plain(col: str, zero: bool) -> str:
    z = f" OR {col} = 0" if zero else ""
    return (f"CASE WHEN {col} IS NULL OR CAST({col} AS VARCHAR) = ''{z} THEN 'N/A' "
            f"ELSE CAST({col} AS VARCHAR) END")


_SHEET = [
    ("kepid", _sheet_plain("kepid", True)),
    ("kepoi_name", _sheet_plain("kepoi_name", False)),
    ("kepler_name", _sheet_plain("kepler_name", False)),
    ("koi_disposition", "coalesce(koi_disposition, 'Unknown')"),
    ("koi_period", _sheet_fmt("koi_period", "%.2f days")),
    ("koi_duration", _sheet_fmt("koi_duration", "%.2f hours")),
    ("koi_depth", _sheet_fmt("koi_depth", "%.0f ppm")),
    ("koi_impact", _sheet_fmt("koi_impact", "%.3f")),
    ("koi_prad", _sheet_fmt("koi_prad", "%.2f R⊕")),
    ("koi_teq", _sheet_fmt("koi_teq", "%.0f K")),
    ("koi_insol", _sheet_fmt("koi_insol", "%.1f S⊕")),
    ("koi_model_snr", _sheet_fmt("koi_model_snr", "%.1f")),
    ("koi_steff", _sheet_fmt("koi_steff", "%.0f K")),
    ("koi_slogg", _sheet_fmt("koi_slogg", "%.2f")),
    ("koi_srad", _sheet_fmt("koi_srad", "%.2f R☉")),
    ("koi_kepmag", _sheet_fmt("koi_kepmag", "%.2f")),
    ("ra", _sheet_fmt("ra", "%.6f°")),
    ("dec", _sheet_fmt("dec", "%.6f°")),
    ("koi_tce_plnt_num", _sheet_plain("koi_tce_plnt_num", True)),
    ("koi_tce_delivname", _sheet_plain("koi_tce_delivname", False)),
    ("koi_score", _sheet_fmt("koi_score", "%.3f")),
]

STAR_SHEET_SQL = "\nUNION ALL\n".join(
    f"SELECT row_id, '{name}' AS field, {expr} AS text FROM {CATALOG}" for name, expr in _SHEET)

STAR_DETAIL_PAGES_SQL = f"""
WITH sheet AS ({STAR_SHEET_SQL}),
req AS (SELECT request_id, query FROM lookup_requests WHERE kind = 'star'),
hit AS (
  SELECT r.request_id, any_value(r.query) AS query, min(c.row_id) AS row_id
  FROM req r LEFT JOIN koi_catalog c ON c.kepler_name = r.query OR c.kepoi_name = r.query
  GROUP BY r.request_id)
SELECT h.request_id, s.field, s.text FROM hit h JOIN sheet s USING (row_id)
UNION ALL
SELECT request_id, 'not_found' AS field, coalesce(query, '') AS text FROM hit WHERE row_id IS NULL"""
