"""Reference SQL (DuckDB dialect) for the photometry jobs.

The clipping rounds are unrolled by a loop over the round number, one CTE per
round, mirroring the definition: each round's median and population standard
deviation are taken over the points the previous round kept.
"""

from starflux.plans.curve_sql import CLEAN_POINTS

MASK = 1130799
ROUNDS = 5
SIGMA = "5e0"

MASKED = f"""
WITH distinct_pixels AS (
  SELECT DISTINCT ON (product_id, cadence, pixel) product_id, kepid, cadence, time, quality, pixel,
         in_aperture, pixel_flux
  FROM target_pixels
), masked AS (
  SELECT * FROM distinct_pixels WHERE (quality & {MASK}) = 0
), aperture AS (
  SELECT product_id, max(kepid) AS kepid, cadence, max(time) AS time,
         sum(CASE WHEN in_aperture AND NOT isnan(pixel_flux) THEN pixel_flux END) AS flux
  FROM masked GROUP BY product_id, cadence
)"""


def _rounds() -> str:
    parts = ["""
, r0 AS (SELECT product_id, kepid, cadence, time, flux, true AS k, NULL::DOUBLE AS lo, NULL::DOUBLE AS hi
         FROM aperture WHERE flux IS NOT NULL AND NOT isnan(flux))"""]
    for i in range(1, ROUNDS + 1):
        parts.append(f"""
, b{i} AS (SELECT product_id, median(flux) FILTER (WHERE k) AS m, stddev_pop(flux) FILTER (WHERE k) AS s
          FROM r{i - 1} GROUP BY product_id)
, r{i} AS (SELECT r.product_id, r.kepid, r.cadence, r.time, r.flux,
                  r.k AND r.flux >= b.m - {SIGMA} * b.s AND r.flux <= b.m + {SIGMA} * b.s AS k,
                  b.m - {SIGMA} * b.s AS lo, b.m + {SIGMA} * b.s AS hi
           FROM r{i - 1} r JOIN b{i} b USING (product_id))""")
    parts.append(f"""
, clipped AS (SELECT product_id, kepid, cadence, time, flux, lo AS lower, hi AS upper FROM r{ROUNDS}
              WHERE flux >= lo AND flux <= hi)
, normalized AS (
  SELECT c.product_id, c.kepid, c.cadence, c.time, CASE WHEN m.med <> 0 THEN c.flux / m.med END AS flux
  FROM clipped c JOIN (SELECT product_id, median(flux) AS med FROM clipped GROUP BY product_id) m USING (product_id)
)""")
    return "".join(parts)


PIXEL_CURVES = MASKED + _rounds()

MASK_QUALITY_SQL = MASKED + "\nSELECT * FROM masked"

APERTURE_PHOTOMETRY_SQL = MASKED + "\nSELECT * FROM aperture"

REMOVE_OUTLIERS_SQL = PIXEL_CURVES + "\nSELECT product_id, cadence, time, flux, lower, upper FROM clipped"

NORMALIZE_FLUX_SQL = PIXEL_CURVES + "\nSELECT * FROM normalized"

CURVE_SERIES_SQL = PIXEL_CURVES + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY cadence) AS rn FROM normalized)
SELECT product_id, list(time ORDER BY cadence) FILTER (WHERE rn <= 500) AS times,
       list(flux ORDER BY cadence) FILTER (WHERE rn <= 500) AS fluxes, avg(flux) AS avg_line
FROM ranked GROUP BY product_id"""

STAR_IDS = r"""
ids AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(regexp_replace(query, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
    THEN TRY_CAST(regexp_replace(regexp_replace(query, '^\s+|\s+$', '', 'g'), '^[+]', '') AS BIGINT) END AS star_id
  FROM lookup_requests WHERE kind = 'kepler'
)"""

SELECT_PRODUCT_SQL = f"""
WITH {STAR_IDS}
SELECT i.star_id, min(p.product_id) AS product_id, min(p.product_id) IS NOT NULL AS found
FROM ids i LEFT JOIN target_products p ON p.kepid = i.star_id AND p.mission = 'Kepler'
WHERE i.star_id IS NOT NULL GROUP BY i.star_id"""

MAGNITUDE = r"""CASE WHEN regexp_full_match(regexp_replace(magnitude, '^\s+|\s+$', '', 'g'),
  '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  THEN TRY_CAST(regexp_replace(magnitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END"""

PIXELS_TO_PROFILE_SQL = PIXEL_CURVES + f"""
, {STAR_IDS}
, chosen AS (
  SELECT i.star_id, min(p.product_id) AS product_id FROM ids i
  LEFT JOIN target_products p ON p.kepid = i.star_id AND p.mission = 'Kepler'
  WHERE i.star_id IS NOT NULL GROUP BY i.star_id
), ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY cadence) AS rn FROM normalized)
, stats AS (
  SELECT product_id, count(*) AS data_points, min(time) AS time_start, max(time) AS time_end,
         avg(flux) AS mean, min(flux) AS min, max(flux) AS max, stddev_pop(flux) AS std,
         list(time ORDER BY cadence) FILTER (WHERE rn <= 500) AS times,
         list(flux ORDER BY cadence) FILTER (WHERE rn <= 500) AS fluxes
  FROM ranked GROUP BY product_id
), counts AS (
  SELECT kepid, count(*) AS total, count(*) FILTER (WHERE koi_disposition = 'CONFIRMED') AS confirmed,
         count(*) FILTER (WHERE koi_disposition = 'CANDIDATE') AS candidates
  FROM koi_catalog GROUP BY kepid
)
SELECT c.star_id, c.product_id IS NOT NULL AS found, p.ra, p.dec, {MAGNITUDE.replace('magnitude', 'p.magnitude')} AS magnitude,
       CASE WHEN c.product_id IS NOT NULL THEN coalesce(s.data_points, 0) END AS data_points,
       s.time_start, s.time_end,
       CASE WHEN c.product_id IS NOT NULL THEN coalesce(k.total, 0) END AS total,
       CASE WHEN c.product_id IS NOT NULL THEN coalesce(k.confirmed, 0) END AS confirmed,
       CASE WHEN c.product_id IS NOT NULL THEN coalesce(k.candidates, 0) END AS candidates,
       s.mean, s.min, s.max, s.std,
       CASE WHEN c.product_id IS NOT NULL THEN coalesce(s.times, []) END AS times,
       CASE WHEN c.product_id IS NOT NULL THEN coalesce(s.fluxes, []) END AS fluxes
FROM chosen c LEFT JOIN target_products p ON p.product_id = c.product_id
LEFT JOIN stats s ON s.product_id = c.product_id
LEFT JOIN counts k ON k.kepid = c.star_id"""

STAR_PROFILE_TAIL = f"""
, stats AS (
  SELECT curve_id, count(*) AS data_points, min(time) AS time_start, max(time) AS time_end, avg(flux) AS mean,
         min(flux) AS min, max(flux) AS max, stddev_pop(flux) AS std
  FROM cur GROUP BY curve_id
), firsts AS (
  SELECT p.kepid, p.ra, p.dec, {MAGNITUDE.replace('magnitude', 'p.magnitude')} AS magnitude
  FROM target_products p
  JOIN (SELECT kepid, min(product_id) AS product_id FROM target_products WHERE mission = 'Kepler' GROUP BY kepid) f
    USING (product_id)
), counts AS (
  SELECT kepid, count(*) AS total, count(*) FILTER (WHERE koi_disposition = 'CONFIRMED') AS confirmed,
         count(*) FILTER (WHERE koi_disposition = 'CANDIDATE') AS candidates
  FROM koi_catalog GROUP BY kepid
)
SELECT s.curve_id, f.ra, f.dec, f.magnitude, s.data_points, s.time_start, s.time_end,
       coalesce(k.total, 0) AS total, coalesce(k.confirmed, 0) AS confirmed, coalesce(k.candidates, 0) AS candidates,
       s.mean, s.min, s.max, s.std
FROM stats s LEFT JOIN firsts f ON f.kepid = s.curve_id LEFT JOIN counts k ON k.kepid = s.curve_id"""

PIXEL_QUALITY_SUMMARY_SQL = f"""
WITH per_pixel AS (
  SELECT product_id, cadence, pixel, count(*) AS copies, max(quality) AS quality, bool_or(in_aperture) AS in_aperture,
         any_value(pixel_flux) AS pixel_flux, bool_or((quality & {MASK}) <> 0) AS bad
  FROM target_pixels GROUP BY product_id, cadence, pixel
), per_cadence AS (
  SELECT product_id, cadence, sum(copies - 1) AS repeated, bool_or(bad) AS masked,
         count(*) FILTER (WHERE NOT bad AND (pixel_flux IS NULL OR isnan(pixel_flux))) AS missing,
         bool_or(NOT bad) AS kept,
         sum(CASE WHEN NOT bad AND in_aperture AND NOT isnan(pixel_flux) THEN pixel_flux END) AS flux
  FROM per_pixel GROUP BY product_id, cadence
), aperture AS (
  SELECT product_id, NULL AS kepid, cadence, NULL AS time, flux FROM per_cadence WHERE kept
){_rounds()}
SELECT c.product_id, count(*) AS cadences, count(*) FILTER (WHERE c.masked) AS masked,
       sum(c.repeated) AS repeated_rows, sum(c.missing) AS missing_pixels,
       count(*) FILTER (WHERE c.kept AND c.flux IS NULL) AS empty_cadences,
       count(*) FILTER (WHERE c.kept AND c.flux IS NOT NULL AND NOT (c.flux >= r.lo AND c.flux <= r.hi)) AS clipped
FROM per_cadence c LEFT JOIN r{ROUNDS} r USING (product_id, cadence)
GROUP BY c.product_id"""

CURRENT_CLEAN = CLEAN_POINTS + """
, cur AS (
  SELECT c.* FROM clean c
  JOIN (SELECT curve_id, max(upload_id) AS upload_id FROM curve_points GROUP BY curve_id) m
    USING (curve_id, upload_id)
)"""

STAR_PROFILE_SQL = CURRENT_CLEAN + STAR_PROFILE_TAIL

PIXEL_UPLOAD_CONSISTENCY_SQL = PIXEL_CURVES.replace(
    "FROM target_pixels", "FROM target_pixels WHERE product_id IN (SELECT min(product_id) FROM target_products "
    "WHERE mission = 'Kepler' GROUP BY kepid)") + """
, px AS (SELECT kepid AS curve_id, count(flux) AS pixel_points, stddev_pop(flux) AS pixel_std
         FROM normalized GROUP BY kepid)
""" + CURRENT_CLEAN.replace("WITH distinct_points AS", ", distinct_points AS") + """
, med AS (SELECT upload_id, median(flux) AS m FROM cur GROUP BY upload_id)
, up AS (SELECT c.curve_id, count(*) AS upload_points,
                stddev_pop(CASE WHEN med.m <> 0 THEN c.flux / med.m END) AS upload_std
         FROM cur c JOIN med USING (upload_id) GROUP BY c.curve_id)
SELECT curve_id, pixel_points, pixel_std, upload_points, upload_std FROM px JOIN up USING (curve_id)"""

KEPLER_LIGHTCURVE_REQUESTS_SQL = PIXELS_TO_PROFILE_SQL.replace(
    "SELECT c.star_id, c.product_id IS NOT NULL AS found,",
    ", profile AS (SELECT c.star_id, c.product_id IS NOT NULL AS found,") + r"""
)
, req AS (
  SELECT request_id, query, regexp_replace(query, '^\s+|\s+$', '', 'g') AS trimmed,
         CASE WHEN regexp_full_match(regexp_replace(query, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
           THEN TRY_CAST(regexp_replace(regexp_replace(query, '^\s+|\s+$', '', 'g'), '^[+]', '') AS BIGINT)
         END AS star_id
  FROM lookup_requests WHERE kind = 'kepler'
), answered AS (
  SELECT r.request_id, r.star_id,
         CASE WHEN r.trimmed IS NULL OR r.trimmed = '' THEN 'no_id'
              WHEN r.star_id IS NULL OR NOT coalesce(p.found, false) THEN 'no_data' ELSE 'ok' END AS status,
         p.*
  FROM req r LEFT JOIN profile p ON p.star_id = r.star_id
)
SELECT request_id, star_id, status,
       CASE WHEN status = 'ok' THEN data_points END AS data_points,
       CASE WHEN status = 'ok' THEN total END AS total,
       CASE WHEN status = 'ok' THEN confirmed END AS confirmed,
       CASE WHEN status = 'ok' THEN candidates END AS candidates,
       CASE WHEN status = 'ok' THEN mean END AS mean,
       CASE WHEN status = 'ok' THEN std END AS std,
       CASE WHEN status = 'ok' THEN times END AS times,
       CASE WHEN status = 'ok' THEN fluxes END AS fluxes
FROM answered"""
