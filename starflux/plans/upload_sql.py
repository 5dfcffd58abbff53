"""Reference SQL (DuckDB dialect) for validating, parsing and analysing submitted files."""

from starflux.plans.curve_sql import SUMMARY

VALIDATE_FILES_SQL = r"""
WITH lines AS (
  SELECT file_id, file_name, content,
         list_filter(list_transform(string_split(content, chr(10)), lambda x: regexp_replace(x, '\r$', '')),
                     lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g') <> '') AS kept
  FROM upload_files
), parts AS (
  SELECT file_id, file_name, content, kept,
         CASE WHEN len(kept) > 0 THEN string_split(kept[1], ',') END AS header,
         CASE WHEN len(kept) > 1 THEN list_max(list_transform(kept[2:], lambda x: len(string_split(x, ','))))
              ELSE 0 END AS widest
  FROM lines
), reasons AS (
  SELECT file_id,
         CASE WHEN file_name IS NULL OR file_name = '' THEN 'no_name'
              WHEN NOT ends_with(lower(file_name), '.csv') THEN 'not_csv'
              WHEN content IS NULL OR content = '' OR header IS NULL OR widest > len(header) THEN 'unparsable'
              WHEN NOT list_contains(header, 'flux') THEN 'no_flux' END AS reason
  FROM parts
)
SELECT file_id, reason IS NULL AS ok, reason FROM reasons"""


_NUMBER = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
_INFINITY = r"'^[+-]?(inf|infinity)$'"


def _parse(text: str) -> str:
    t = f"lower(regexp_replace({text}, '^\\s+|\\s+$', '', 'g'))"
    return (f"CASE WHEN regexp_matches({t}, {_NUMBER}) THEN CAST({t} AS DOUBLE) "
            f"WHEN regexp_matches({t}, {_INFINITY}) THEN CASE WHEN starts_with({t}, '-') "
            f"THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END")


PARSED = VALIDATE_FILES_SQL.replace("SELECT file_id, reason IS NULL AS ok, reason FROM reasons", "") + f"""
, accepted AS (
  SELECT p.file_id, f.curve_id, p.header, CASE WHEN len(p.kept) > 1 THEN p.kept[2:] ELSE [] END AS data,
         list_position(p.header, 'flux') AS fi, list_position(p.header, 'time') AS ti
  FROM parts p JOIN reasons r USING (file_id) JOIN upload_files f USING (file_id)
  WHERE r.reason IS NULL
), lines_exploded AS (
  SELECT file_id, curve_id, fi, ti, unnest(data) AS line, unnest(range(len(data))) AS seq FROM accepted
), parsed AS (
  SELECT file_id, curve_id, CAST(seq AS BIGINT) AS seq,
         CASE WHEN ti IS NOT NULL AND ti > 0 THEN {_parse("string_split(line, ',')[ti]")} END AS time,
         {_parse("string_split(line, ',')[fi]")} AS flux,
         ti IS NULL OR ti = 0 AS no_time_field
  FROM lines_exploded
)"""

READ_CURVES_SQL = PARSED + "\nSELECT file_id, curve_id, seq, time, flux FROM parsed"

INGEST_UPLOAD_FILES_SQL = PARSED + """
, filled AS (
  SELECT file_id, CASE WHEN no_time_field THEN CAST(seq AS DOUBLE) ELSE time END AS time, flux FROM parsed
), counts AS (
  SELECT file_id, count(*) AS n_points,
         count(*) FILTER (WHERE time IS NOT NULL AND isfinite(time) AND flux IS NOT NULL AND isfinite(flux)) AS n_kept
  FROM filled GROUP BY file_id
)
SELECT f.file_id, f.curve_id, r.reason IS NULL AS ok, r.reason,
       CASE WHEN r.reason IS NULL THEN CAST(len(CASE WHEN len(p.kept) > 1 THEN p.kept[2:] ELSE [] END) AS BIGINT) END
         AS n_points,
       CASE WHEN r.reason IS NULL THEN coalesce(c.n_kept, 0) END AS n_kept
FROM upload_files f JOIN reasons r USING (file_id) JOIN parts p USING (file_id) LEFT JOIN counts c USING (file_id)"""

ANALYZE_UPLOAD_FILES_SQL = PARSED + """
, curve_points AS (
  SELECT file_id AS upload_id, curve_id, seq,
         CASE WHEN no_time_field THEN CAST(seq AS DOUBLE) ELSE time END AS time, flux
  FROM parsed
  WHERE (no_time_field OR (time IS NOT NULL AND isfinite(time))) AND flux IS NOT NULL AND isfinite(flux)
)""" + SUMMARY.replace("WITH distinct_points AS", ", distinct_points AS", 1) + """
SELECT r.file_id, r.reason IS NULL AS ok,
       CASE WHEN r.reason IS NULL AND s.upload_id IS NULL THEN 'no_points' ELSE r.reason END AS reason,
       CASE WHEN s.detected THEN 'Exoplanet Detected' WHEN s.upload_id IS NOT NULL THEN 'No Exoplanet Detected' END
         AS result,
       s.detected, s.detection_confidence, s.min_flux, s.avg_flux, s.count, s.estimated_period, s.transit_depth,
       s.transit_duration
FROM reasons r LEFT JOIN summary s ON s.upload_id = r.file_id"""
