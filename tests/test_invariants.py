"""Edge cases on small made-up curves and invariants of the curve jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starflux.operators import curves, detector, summary, transits
from starflux.plans import curve_jobs, curve_sql
from tests.conftest import ODD, SF
from tests.frames import assert_same, spark_pdf

SCHEMA = "upload_id long, curve_id long, seq long, time double, flux double"
DET = detector.Detector("t", 1.0, 0.01, -3.0, -2.0)


def _curve(spark, fluxes, times=None, upload_id=1):
    times = times if times is not None else [float(i) for i in range(len(fluxes))]
    return spark.createDataFrame([(upload_id, 7, i, float(t), float(f)) for i, (t, f) in enumerate(zip(times, fluxes))], SCHEMA)


def _params(spark, fluxes, times=None):
    return transits.transit_parameters(curves.clean_curves(_curve(spark, fluxes, times))).first().asDict()


def test_nine_points_have_no_parameters(spark):
    p = _params(spark, [1.0] * 4 + [0.9] + [1.0] * 4)
    assert (p["period"], p["depth"], p["duration"]) == (None, None, None)
    s = summary.curve_summary(curves.clean_curves(_curve(spark, [1.0] * 4 + [0.9] + [1.0] * 4)), DET).first()
    assert s["count"] == 9 and s["min_flux"] == 0.9


def test_equal_points_have_floor_noise_and_no_dip(spark):
    noise = transits.estimate_noise(curves.clean_curves(_curve(spark, [1.0] * 10))).first()["noise"]
    assert noise == 1e-6
    assert _params(spark, [1.0] * 10)["depth"] is None


def test_single_point_dip(spark):
    p = _params(spark, [1.0, 1, 1, 1, 0.99, 1, 1, 1, 1, 1])
    assert p["period"] is None and p["depth"] == pytest.approx(0.01) and p["duration"] == 0.0


def test_two_dips(spark):
    p = _params(spark, [1.0, 1, 0.99, 0.99, 1, 1, 1, 1, 1, 0.98])
    assert p["period"] == 7.0 and p["depth"] == pytest.approx(0.015) and p["duration"] == 0.5


def test_time_gap_does_not_split_a_dip(spark):
    times = [0.0, 1, 2, 3, 4, 500, 501, 502, 503, 504, 505]
    fluxes = [1.0, 1, 1, 1, 0.95, 0.95, 1, 1, 1, 1, 1]
    dips = transits.measure_dips(transits.annotate_dips(curves.clean_curves(_curve(spark, fluxes, times))))
    rows = dips.collect()
    assert len(rows) == 1 and rows[0]["n_points"] == 2 and rows[0]["duration"] == 496.0


def test_missing_time_column_uses_positions(spark):
    pts = spark.createDataFrame([(1, 7, 0, None, 1.0), (1, 7, 1, None, None), (1, 7, 2, None, 1.0)], SCHEMA)
    assert [r["time"] for r in curves.clean_curves(pts).orderBy("pos").collect()] == [0.0, 2.0]


def test_repeated_rows_and_order_do_not_matter(spark):
    pts = spark.read.parquet(f"{ODD}/curve_points.parquet").select("upload_id", "curve_id", "seq", "time", "flux")
    shuffled = pts.unionByName(pts.where(F.col("seq") % 5 == 0)).repartition(11, F.rand(3))
    a = sorted(map(tuple, curves.clean_curves(pts).collect()))
    b = sorted(map(tuple, curves.clean_curves(shuffled).collect()))
    assert a == b


def test_time_shift_leaves_parameters_unchanged(spark):
    pts = spark.read.parquet(f"{SF}/curve_points.parquet").select("upload_id", "curve_id", "seq", "time", "flux")
    shifted = pts.withColumn("time", F.col("time") + 1000.0)
    a = {r["upload_id"]: r for r in transits.transit_parameters(curves.clean_curves(pts)).collect()}
    b = {r["upload_id"]: r for r in transits.transit_parameters(curves.clean_curves(shifted)).collect()}
    for k in a:
        for c in ("period", "depth", "duration"):
            if a[k][c] is None:
                assert b[k][c] is None
            else:
                assert b[k][c] == pytest.approx(a[k][c], abs=2e-6)


def test_inject_transit_statistics_and_rerun(spark):
    clean = curve_jobs.clean_curves(spark, SF)
    inj = curves.inject_transit(clean)
    both = clean.join(inj.withColumnRenamed("flux", "new"), ["upload_id", "seq"]).where("injected")
    r = both.agg(F.count(F.lit(1)), F.avg(F.col("flux") - F.col("new")),
                 F.stddev_pop(F.col("flux") - F.col("new"))).first()
    assert r[0] > 200
    assert abs(r[1] - 0.004) < 1e-4 and abs(r[2] - 0.0005) < 1e-4
    again = curves.inject_transit(clean.repartition(5))
    assert sorted(map(tuple, inj.collect())) == sorted(map(tuple, again.collect()))
    outside = clean.join(inj.withColumnRenamed("flux", "new"), ["upload_id", "seq"]).where(~F.col("injected"))
    assert outside.where(F.col("flux") != F.col("new")).count() == 0


def test_fitted_detector_is_at_the_optimum(spark):
    train = curve_jobs.training_set(spark, SF).persist()
    det = detector.fit_detector(train)
    n, m, s = detector._training_stats(train)
    cut = m - 0.75 * (s + 1e-8)
    r = train.agg(F.avg(det.proba(F.col("flux"))), F.avg((F.col("flux") < cut).cast("double"))).first()
    assert math.isclose(r[0], r[1], abs_tol=1e-9)
    train.unpersist()


def test_one_label_value_fails(spark):
    with pytest.raises(ValueError):
        detector.fit_detector(_curve(spark, [1.0] * 20))


@pytest.mark.parametrize("job,query,keys", [
    (curve_jobs.clean_curves, curve_sql.CLEAN_CURVES_SQL, ["upload_id", "seq"]),
    (curve_jobs.curve_summary, curve_sql.CURVE_SUMMARY_SQL, ["upload_id"]),
    (curve_jobs.measure_dips, curve_sql.MEASURE_DIPS_SQL, ["upload_id", "dip_no"]),
    (curve_jobs.upload_quality_report, curve_sql.UPLOAD_QUALITY_REPORT_SQL, ["upload_id"]),
    (curve_jobs.current_curves, curve_sql.CURRENT_CURVES_SQL, ["curve_id", "seq"]),
], ids=lambda x: getattr(x, "__name__", None))
def test_odd_tables_match_reference_sql(spark, duck_odd, job, query, keys):
    assert_same(spark_pdf(job(spark, ODD)), duck_odd.execute(query).df(), keys, abs_=1.01e-6)


def test_current_or_default(spark):
    uploads = spark.createDataFrame(
        [(1, 7, 0, 0.0, 1.0), (1, 7, 1, 1.0, 1.0), (2, 7, 0, 0.0, float("nan")), (3, 8, 0, 0.0, 2.0)], SCHEMA)
    defaults = spark.createDataFrame([(7, 0, 5.0, 0.5), (9, 0, 1.0, 0.9), (9, 1, 0.0, 0.8)],
                                     "curve_id long, seq long, time double, flux double")
    got = sorted(map(tuple, curves.current_or_default(uploads, defaults).collect()))
    # Star 7's latest version has no clean point, so its default is used; 8 keeps its upload.
    assert got == [(7, 0, 5.0, 0.5, 0), (8, 0, 0.0, 2.0, 0), (9, 0, 1.0, 0.9, 1), (9, 1, 0.0, 0.8, 0)]


def test_report_omits_zero_duration_and_numbers_without_gaps(spark):
    import datetime as dt

    from starflux.operators import reports

    s = summary.curve_summary(curves.clean_curves(_curve(spark, [1.0, 1, 1, 1, 0.99, 1, 1, 1, 1, 1])), DET)
    lines = reports.analysis_report(s, dt.datetime(2026, 3, 4, 5, 6, 7)).orderBy("line_no").collect()
    labels = [r["label"] for r in lines]
    assert labels == ["Generated on", "Detection Status", "Detection Confidence", "Average Flux", "Minimum Flux",
                      "Data Points Analyzed", "Transit Depth", "Interpretation"]
    assert [r["line_no"] for r in lines] == list(range(1, 9))
    assert lines[0]["text"] == "2026-03-04 05:06:07"
    assert lines[6]["text"] == "0.010000"


def test_star_sheet_zero_and_null_values(spark):
    from starflux.operators import reports
    from starflux.sources.catalog import CATALOG_SCHEMA

    # Made-up catalog row: zero score, null disposition, empty name.
    row = {f.name: None for f in CATALOG_SCHEMA.fields}
    row.update(row_id=1, kepid=5, kepoi_name="K00005.01", kepler_name="", koi_score=0.0, koi_period=2.675,
               koi_depth=1234.5, ra=291.0)
    df = spark.createDataFrame([tuple(row[f.name] for f in CATALOG_SCHEMA.fields)], CATALOG_SCHEMA)
    got = {r["field"]: r["text"] for r in reports.star_sheet(df).collect()}
    assert got["koi_score"] == "N/A" and got["kepler_name"] == "N/A" and got["koi_disposition"] == "Unknown"
    assert got["koi_period"] in ("2.67 days", "2.68 days")
    assert got["koi_depth"] in ("1234 ppm", "1235 ppm") and got["ra"] == "291.000000°"
    assert len(got) == 21
