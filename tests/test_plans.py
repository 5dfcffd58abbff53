"""Plan shape: JVM-only expressions, one shuffle per curve chain, pruned scans."""

from __future__ import annotations

import pytest

from starflux.operators import curves, detector, photometry, summary, transits
from starflux.plans import catalog_jobs, curve_jobs, photometry_jobs
from tests.conftest import SF

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _points(spark):
    return spark.read.parquet(f"{SF}/curve_points.parquet").select("upload_id", "curve_id", "seq", "time", "flux")


def test_flagship_stays_in_the_jvm(spark):
    det = detector.load_detector(spark.read.parquet(f"{SF}/detectors.parquet"))
    plan = _plan(summary.curve_summary(curves.clean_points(_points(spark)), det))
    assert not any(node in plan for node in PYTHON_NODES)


def test_no_step_of_dip_finding_orders_a_whole_version(spark):
    plan = _plan(transits.annotate_dips(curves.clean_points(_points(spark))))
    windows = [line for line in plan.splitlines() if "Window [" in line and "_block" not in line]
    assert not any("flux" in line or "pos" in line for line in windows), windows


def test_scan_reads_only_needed_columns(spark):
    df = curve_jobs.time_coverage(spark, SF)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan
    assert "ReadSchema: struct<upload_id:bigint,curve_id:bigint,seq:bigint,time:double,flux:double>" in plan


def test_pixel_pipeline_shuffles_pixels_once(spark):
    px = spark.read.parquet(f"{SF}/target_pixels.parquet")
    plan = _plan(photometry.pixel_curves(px))
    # Pixels are shuffled on (product, exposure); the per-exposure curve on the product.
    assert plan.count("Exchange") == 2, plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [
    catalog_jobs.lookup_stars, catalog_jobs.planet_counts, catalog_jobs.star_sheet,
    photometry_jobs.pixels_to_profile, curve_jobs.detect, curve_jobs.upload_quality_report,
], ids=lambda j: j.__name__)
def test_jobs_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, SF))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_no_unpartitioned_window(spark):
    det = detector.load_detector(spark.read.parquet(f"{SF}/detectors.parquet"))
    plan = _plan(summary.curve_summary(curves.clean_curves(_points(spark)), det))
    assert "SinglePartition" not in plan


def test_current_curves_join_shares_the_version_shuffle(spark):
    plan = _plan(curves.current_curves(_points(spark)))
    # One shuffle of the points on upload_id (join and windows) plus the small per-star maximum.
    assert plan.count("Exchange hashpartitioning(upload_id") <= 2, plan
