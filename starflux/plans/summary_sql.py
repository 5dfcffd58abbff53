"""Reference SQL (DuckDB dialect) for the summary-derived jobs."""

from starflux.plans.catalog_sql import CATALOG
from starflux.plans.curve_sql import SUMMARY

CURRENT = SUMMARY + """
, versions AS (SELECT curve_id, max(upload_id) AS upload_id FROM curve_points GROUP BY curve_id)
, current_summary AS (
  SELECT v.curve_id, v.upload_id, coalesce(s.detected, false) AS detected,
         CASE WHEN s.count IS NULL THEN 0e0 ELSE s.detection_confidence END AS detection_confidence,
         s.min_flux, s.avg_flux, s.count, s.estimated_period, s.transit_depth, s.transit_duration
  FROM versions v LEFT JOIN summary s USING (upload_id)
)"""

REFRESH_CURRENT_SUMMARIES_SQL = CURRENT + "\nSELECT * FROM current_summary"

WRITE_CURVES_SQL = SUMMARY.split("\n, upper AS")[0] + "\nSELECT upload_id, curve_id, seq, time, flux FROM clean"

INTERPRET_SQL = CURRENT + """
SELECT curve_id, detection_confidence,
       CASE WHEN coalesce(detection_confidence, 0) >= 50
            THEN 'High detection probability. Periodic dips suggest a likely transit.'
            ELSE 'Low detection probability. Flux variations may be due to stellar activity.' END AS interpretation
FROM current_summary"""


def _report(source: str, key: str) -> str:
    return f"""
, lines AS (
  SELECT {key}, 1 AS k, 'Generated on' AS label, '2026-07-01 00:00:00' AS text FROM {source}
  UNION ALL SELECT {key}, 2, 'Detection Status',
         CASE WHEN detected THEN 'Exoplanet Detected' ELSE 'No Exoplanet Detected' END FROM {source}
  UNION ALL SELECT {key}, 3, 'Detection Confidence', printf('%.2f%%', coalesce(detection_confidence, 0)) FROM {source}
  UNION ALL SELECT {key}, 4, 'Average Flux', CASE WHEN avg_flux IS NULL THEN 'N/A' ELSE printf('%.6f', avg_flux) END
         FROM {source}
  UNION ALL SELECT {key}, 5, 'Minimum Flux', CASE WHEN min_flux IS NULL THEN 'N/A' ELSE printf('%.6f', min_flux) END
         FROM {source}
  UNION ALL SELECT {key}, 6, 'Data Points Analyzed', CAST(coalesce(count, 0) AS VARCHAR) FROM {source}
  UNION ALL SELECT {key}, 7, 'Estimated Period', printf('%.6f', estimated_period) FROM {source}
         WHERE estimated_period IS NOT NULL AND estimated_period <> 0
  UNION ALL SELECT {key}, 8, 'Transit Depth', printf('%.6f', transit_depth) FROM {source}
         WHERE transit_depth IS NOT NULL AND transit_depth <> 0
  UNION ALL SELECT {key}, 9, 'Transit Duration', printf('%.6f', transit_duration) FROM {source}
         WHERE transit_duration IS NOT NULL AND transit_duration <> 0
  UNION ALL SELECT {key}, 10, 'Interpretation',
         CASE WHEN coalesce(detection_confidence, 0) >= 50
              THEN 'High detection probability. Periodic dips suggest a likely transit.'
              ELSE 'Low detection probability. Flux variations may be due to stellar activity.' END FROM {source}
)
SELECT {key}, CAST(row_number() OVER (PARTITION BY {key} ORDER BY k) AS INTEGER) AS line_no, label, text FROM lines"""


ANALYSIS_REPORT_SQL = SUMMARY + _report("summary", "upload_id")

CURRENT_ANALYSIS_REPORTS_SQL = CURRENT + _report("current_summary", "curve_id")

CATALOG_PERIOD_MATCH_SQL = CURRENT + f"""
SELECT s.curve_id, c.row_id, s.estimated_period, c.koi_period, s.estimated_period / c.koi_period AS ratio
FROM current_summary s JOIN {CATALOG} c ON c.kepid = s.curve_id
WHERE s.estimated_period IS NOT NULL AND c.koi_period IS NOT NULL AND c.koi_period <> 0"""

DETECTIONS_WITHOUT_KOI_SQL = CURRENT + """
SELECT s.curve_id, s.detected, s.detection_confidence, s.estimated_period,
       (SELECT count(*) FROM koi_catalog c WHERE c.kepid = s.curve_id) AS catalog_rows
FROM current_summary s
WHERE (s.detected OR s.estimated_period IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM koi_catalog c WHERE c.kepid = s.curve_id
                  AND c.koi_disposition IN ('CONFIRMED', 'CANDIDATE'))"""

APPROX_DISTINCT_STARS_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(DISTINCT curve_id) AS stars,
       count(DISTINCT upload_id) AS versions, count(*) AS rows
FROM curve_points GROUP BY 1"""

CURRENT_SUMMARIES_SQL = REFRESH_CURRENT_SUMMARIES_SQL
