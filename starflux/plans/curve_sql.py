"""Reference SQL (DuckDB dialect) stating what the curve jobs return.

Each constant is a self-contained query over views named like the stored
tables (``curve_points``, ``detectors``). Tests run them in DuckDB and compare
with the Spark jobs; they are a specification, not an execution path.
"""

CLEAN_POINTS = """
WITH distinct_points AS (
  SELECT DISTINCT ON (upload_id, seq) upload_id, curve_id, seq, time, flux FROM curve_points
), filled AS (
  SELECT upload_id, curve_id, seq,
         CASE WHEN count(time) OVER (PARTITION BY upload_id) = 0 THEN CAST(seq AS DOUBLE) ELSE time END AS time,
         flux,
         count(time) OVER (PARTITION BY upload_id) = 0 AS filled
  FROM distinct_points
), clean AS (
  SELECT upload_id, curve_id, seq, time, flux,
         row_number() OVER (PARTITION BY upload_id ORDER BY time, seq) - 1 AS pos
  FROM filled
  WHERE time IS NOT NULL AND NOT isnan(time)
    AND flux IS NOT NULL AND NOT isnan(flux) AND NOT isinf(flux)
)"""

UPPER_SET_STATS = CLEAN_POINTS + """
, upper AS (
  SELECT upload_id, count(*) AS n, quantile_cont(flux, 0.8e0) AS upper_q FROM clean GROUP BY upload_id
), stats AS (
  SELECT c.upload_id, u.n, u.upper_q, median(c.flux) AS baseline,
         greatest(stddev_pop(c.flux), 1e-6) AS noise
  FROM clean c JOIN upper u USING (upload_id)
  WHERE c.flux >= u.upper_q
  GROUP BY c.upload_id, u.n, u.upper_q
)"""

DIPS = UPPER_SET_STATS + """
, flagged AS (
  SELECT c.*, s.n, s.baseline, s.baseline - 3e0 * s.noise AS threshold,
         c.flux < s.baseline - 3e0 * s.noise AS below
  FROM clean c JOIN stats s USING (upload_id)
  WHERE s.n >= 10
), starts AS (
  SELECT *, below AND NOT coalesce(lag(below) OVER (PARTITION BY upload_id ORDER BY pos), false) AS is_start
  FROM flagged
), runs AS (
  SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY upload_id ORDER BY pos
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dip_no
  FROM starts
), dips AS (
  SELECT upload_id, any_value(curve_id) AS curve_id, CAST(dip_no AS INTEGER) AS dip_no, count(*) AS n_points,
         arg_min(time, pos) AS start, arg_max(time, pos) AS "end",
         arg_min(time, {'f': flux, 'p': pos}) AS center,
         max(baseline) - min(flux) AS depth
  FROM runs WHERE below GROUP BY upload_id, dip_no
), gaps AS (
  SELECT *, center - lag(center) OVER (PARTITION BY upload_id ORDER BY center) AS gap FROM dips
), params AS (
  SELECT upload_id, median(gap) AS period, median(depth) AS depth, median("end" - start) AS duration
  FROM gaps GROUP BY upload_id
), transit AS (
  SELECT b.upload_id, b.curve_id, round(p.period, 6) AS period, round(p.depth, 6) AS depth,
         round(p.duration, 6) AS duration
  FROM (SELECT upload_id, any_value(curve_id) AS curve_id FROM clean GROUP BY upload_id) b
  LEFT JOIN params p USING (upload_id)
)"""

DETECTOR = "(SELECT * FROM detectors WHERE model_id = 'flux-lr-2026a')"

PROBA = "1e0 / (1e0 + exp(-(d.coef * ((c.flux - d.mean) / d.scale) + d.intercept)))"

SUMMARY = DIPS + f"""
, base AS (
  SELECT c.upload_id, any_value(c.curve_id) AS curve_id, count(*) AS cnt, min(c.flux) AS mn,
         avg(c.flux) AS av, 100e0 * avg({PROBA}) AS conf
  FROM clean c, {DETECTOR} d GROUP BY c.upload_id
), summary AS (
  SELECT b.upload_id, b.curve_id, b.conf >= 50e0 AS detected, round(b.conf, 2) AS detection_confidence,
         round(b.mn, 6) AS min_flux, round(b.av, 6) AS avg_flux, b.cnt AS count,
         t.period AS estimated_period, t.depth AS transit_depth, t.duration AS transit_duration
  FROM base b JOIN transit t USING (upload_id)
)"""

CLEAN_CURVES_SQL = CLEAN_POINTS + "\nSELECT * FROM clean"

FILL_TIME_SQL = CLEAN_POINTS + "\nSELECT * FROM filled"

CURRENT_CURVES_SQL = CLEAN_POINTS + """
SELECT c.* FROM clean c
JOIN (SELECT curve_id, max(upload_id) AS upload_id FROM curve_points GROUP BY curve_id) m
  USING (curve_id, upload_id)"""

NAN_TO_NULL_SQL = """
SELECT upload_id, curve_id, seq, CASE WHEN isnan(time) THEN NULL ELSE time END AS time,
       CASE WHEN isnan(flux) THEN NULL ELSE flux END AS flux, received_at
FROM curve_points"""

ESTIMATE_BASELINE_SQL = UPPER_SET_STATS + "\nSELECT upload_id, n, upper_q, baseline FROM stats"

ESTIMATE_NOISE_SQL = UPPER_SET_STATS + "\nSELECT upload_id, noise FROM stats"

FLAG_DIPS_SQL = DIPS + "\nSELECT upload_id, seq, pos, threshold, below FROM flagged"

SEGMENT_DIPS_SQL = DIPS + "\nSELECT upload_id, seq, pos, CAST(dip_no AS INTEGER) AS dip_no FROM runs WHERE below"

MEASURE_DIPS_SQL = DIPS + """
SELECT upload_id, curve_id, dip_no, n_points, start, "end", center, "end" - start AS duration, depth FROM dips"""

TRANSIT_PARAMETERS_SQL = DIPS + "\nSELECT * FROM transit"

CURVE_SUMMARY_SQL = SUMMARY + "\nSELECT * FROM summary"

FLUX_STATS_SQL = CLEAN_POINTS + """
SELECT upload_id, any_value(curve_id) AS curve_id, avg(flux) AS mean, min(flux) AS min, max(flux) AS max,
       stddev_pop(flux) AS std
FROM clean GROUP BY upload_id"""

TIME_COVERAGE_SQL = CLEAN_POINTS + """
SELECT upload_id, any_value(curve_id) AS curve_id, count(*) AS data_points, min(time) AS start, max(time) AS "end"
FROM clean GROUP BY upload_id"""

SCALE_FLUX_SQL = CLEAN_POINTS + f"""
SELECT c.upload_id, c.seq, (c.flux - d.mean) / d.scale AS z FROM clean c, {DETECTOR} d"""

SCORE_POINTS_SQL = CLEAN_POINTS + f"""
SELECT c.upload_id, c.seq, {PROBA} AS proba FROM clean c, {DETECTOR} d"""

DETECT_SQL = CLEAN_POINTS + f"""
, conf AS (
  SELECT c.upload_id, any_value(c.curve_id) AS curve_id, 100e0 * avg({PROBA}) AS detection_confidence
  FROM clean c, {DETECTOR} d GROUP BY c.upload_id
)
SELECT upload_id, curve_id, detection_confidence, detection_confidence >= 50e0 AS detected,
       CASE WHEN detection_confidence >= 50e0 THEN 'Exoplanet Detected' ELSE 'No Exoplanet Detected' END AS result
FROM conf"""

DETECT_THRESHOLD_SWEEP_SQL = CLEAN_POINTS + f"""
, conf AS (
  SELECT c.upload_id, 100e0 * avg({PROBA}) AS confidence FROM clean c, {DETECTOR} d GROUP BY c.upload_id
)
SELECT CAST(t.threshold AS INTEGER) AS threshold, count(c.confidence) AS n_uploads,
       count(c.confidence) / (SELECT count(*) FROM conf) AS share
FROM range(0, 101, 5) t(threshold) LEFT JOIN conf c ON c.confidence >= t.threshold
GROUP BY t.threshold"""

CURVE_PREVIEW_SQL = CLEAN_POINTS + """
SELECT upload_id, pos, time, flux, avg(flux) OVER (PARTITION BY upload_id) AS avg_line
FROM clean WHERE pos < 200"""

CURRENT_CURVE_PREVIEWS_SQL = CLEAN_POINTS + """
, cur AS (
  SELECT c.* FROM clean c
  JOIN (SELECT curve_id, max(upload_id) AS upload_id FROM curve_points GROUP BY curve_id) m
    USING (curve_id, upload_id)
)
SELECT curve_id, pos, time, flux, avg(flux) OVER (PARTITION BY curve_id) AS avg_line
FROM cur WHERE pos < 200"""

VERSION_VERDICT_CHANGES_SQL = SUMMARY + """
, ordered AS (
  SELECT curve_id, upload_id, detected, detection_confidence,
         lag(upload_id) OVER (PARTITION BY curve_id ORDER BY upload_id) AS previous_upload_id,
         lag(detected) OVER (PARTITION BY curve_id ORDER BY upload_id) AS previous_detected,
         lag(detection_confidence) OVER (PARTITION BY curve_id ORDER BY upload_id) AS previous_confidence
  FROM summary
)
SELECT curve_id, upload_id, previous_upload_id, detected, detection_confidence, previous_confidence
FROM ordered WHERE previous_upload_id IS NOT NULL AND detected <> previous_detected"""

DETECTOR_BACKTEST_SQL = CLEAN_POINTS + """
, cur AS (
  SELECT c.* FROM clean c
  JOIN (SELECT curve_id, max(upload_id) AS upload_id FROM curve_points GROUP BY curve_id) m
    USING (curve_id, upload_id)
), conf AS (
  SELECT d.model_id, c.curve_id,
         100e0 * avg(1e0 / (1e0 + exp(-(d.coef * ((c.flux - d.mean) / d.scale) + d.intercept)))) AS confidence
  FROM cur c, detectors d GROUP BY d.model_id, c.curve_id
)
SELECT d.model_id, count(c.confidence) AS n_curves, count(c.confidence) FILTER (WHERE c.confidence >= 50e0) AS n_detected,
       avg(c.confidence) AS mean_confidence
FROM detectors d LEFT JOIN conf c USING (model_id) GROUP BY d.model_id"""

UPLOAD_QUALITY_REPORT_SQL = """
WITH per_upload AS (
  SELECT upload_id, count(*) AS rows, min(received_at) AS first_received, max(received_at) AS last_received
  FROM curve_points GROUP BY upload_id
), d AS (
  SELECT DISTINCT ON (upload_id, seq) upload_id, curve_id, seq, time, flux FROM curve_points
), t AS (
  SELECT *, count(time) OVER (PARTITION BY upload_id) > 0 AS has_time FROM d
), k AS (
  SELECT *, (time IS NOT NULL OR NOT has_time) AND flux IS NOT NULL AND NOT isnan(flux) AND NOT isinf(flux) AS kept,
         CASE WHEN has_time THEN time ELSE CAST(seq AS DOUBLE) END AS kt
  FROM t
), tie AS (
  SELECT *, kept AND count(*) FILTER (WHERE kept) OVER (PARTITION BY upload_id, kt) > 1 AS tied FROM k
)
SELECT upload_id, any_value(curve_id) AS curve_id, p.rows, p.rows - count(*) AS repeated, count(*) AS points,
       count(*) FILTER (WHERE has_time AND time IS NULL) AS no_time,
       count(*) FILTER (WHERE flux IS NULL OR isnan(flux) OR isinf(flux)) AS bad_flux,
       count(*) FILTER (WHERE kept) AS kept, count(*) FILTER (WHERE tied) AS tied,
       p.first_received, p.last_received
FROM tie JOIN per_upload p USING (upload_id)
GROUP BY upload_id, p.rows, p.first_received, p.last_received"""

LABEL_POINTS_SQL = CLEAN_POINTS + """
, s AS (SELECT avg(flux) AS m, stddev_pop(flux) AS sd FROM clean)
SELECT upload_id, seq, flux, CAST(flux < m - 0.75e0 * (sd + 1e-8) AS INTEGER) AS label FROM clean, s"""

FIT_SCALER_SQL = CLEAN_POINTS + """
SELECT count(*) AS n, avg(flux) AS mean,
       CASE WHEN stddev_pop(flux) = 0 THEN 1e0 ELSE stddev_pop(flux) END AS scale
FROM clean"""

CURVE_GAPS_SQL = CLEAN_POINTS + """
, steps AS (
  SELECT upload_id, curve_id, pos, lag(time) OVER (PARTITION BY upload_id ORDER BY pos) AS gap_start,
         time AS gap_end
  FROM clean
), med AS (
  SELECT upload_id, median(gap_end - gap_start) AS median_step FROM steps WHERE gap_start IS NOT NULL
  GROUP BY upload_id
), gaps AS (
  SELECT s.*, m.median_step FROM steps s JOIN med m USING (upload_id)
  WHERE s.gap_start IS NOT NULL AND s.gap_end - s.gap_start > 5e0 * m.median_step
)
SELECT upload_id, curve_id, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY pos) AS INTEGER) AS gap_no,
       gap_start, gap_end, gap_end - gap_start AS duration, median_step
FROM gaps"""
