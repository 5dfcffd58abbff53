"""Curve, transit, detector and summary jobs against their reference SQL."""

from __future__ import annotations

import pytest

from starflux.plans import curve_jobs as cj
from starflux.plans import curve_sql as sql
from tests.conftest import SF
from tests.frames import assert_same, spark_pdf

CASES = [
    (cj.clean_curves, sql.CLEAN_CURVES_SQL, ["upload_id", "seq"], 0),
    (cj.fill_time, sql.FILL_TIME_SQL, ["upload_id", "seq"], 0),
    (cj.current_curves, sql.CURRENT_CURVES_SQL, ["curve_id", "seq"], 0),
    (cj.nan_to_null, sql.NAN_TO_NULL_SQL, ["upload_id", "seq"], 0),
    (cj.estimate_baseline, sql.ESTIMATE_BASELINE_SQL, ["upload_id"], 0),
    (cj.estimate_noise, sql.ESTIMATE_NOISE_SQL, ["upload_id"], 0),
    (cj.flag_dips, sql.FLAG_DIPS_SQL, ["upload_id", "seq"], 0),
    (cj.segment_dips, sql.SEGMENT_DIPS_SQL, ["upload_id", "seq"], 0),
    (cj.measure_dips, sql.MEASURE_DIPS_SQL, ["upload_id", "dip_no"], 0),
    (cj.transit_parameters, sql.TRANSIT_PARAMETERS_SQL, ["upload_id"], 0),
    (cj.curve_summary, sql.CURVE_SUMMARY_SQL, ["upload_id"], 0),
    (cj.flux_stats, sql.FLUX_STATS_SQL, ["upload_id"], 0),
    (cj.time_coverage, sql.TIME_COVERAGE_SQL, ["upload_id"], 0),
    (cj.upload_quality_report, sql.UPLOAD_QUALITY_REPORT_SQL, ["upload_id"], 0),
    (cj.scale_flux, sql.SCALE_FLUX_SQL, ["upload_id", "seq"], 0),
    (cj.score_points, sql.SCORE_POINTS_SQL, ["upload_id", "seq"], 0),
    (cj.detect, sql.DETECT_SQL, ["upload_id"], 0),
    (cj.detect_threshold_sweep, sql.DETECT_THRESHOLD_SWEEP_SQL, ["threshold"], 0),
    (cj.detector_backtest, sql.DETECTOR_BACKTEST_SQL, ["model_id"], 0),
    (cj.curve_preview, sql.CURVE_PREVIEW_SQL, ["upload_id", "pos"], 0),
    (cj.current_curve_previews, sql.CURRENT_CURVE_PREVIEWS_SQL, ["curve_id", "pos"], 0),
    (cj.version_verdict_changes, sql.VERSION_VERDICT_CHANGES_SQL, ["upload_id"], 0),
    (cj.label_points, sql.LABEL_POINTS_SQL, ["upload_id", "seq"], 0),
    (cj.fit_scaler, sql.FIT_SCALER_SQL, [], 0),
]


@pytest.mark.parametrize("job,query,keys,max_bad", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, job, query, keys, max_bad):
    actual = spark_pdf(job(spark, SF))
    expected = duck.execute(query).df()
    # Rounded outputs may differ by one unit in the last place at exact ties.
    assert_same(actual, expected, keys, rel=1e-9, abs_=1.01e-6, max_bad=max_bad)
