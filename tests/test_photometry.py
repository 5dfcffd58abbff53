"""Photometry jobs against their reference SQL, plus edge cases on made-up pixels."""

from __future__ import annotations

import pytest

from starflux.operators import photometry as ph
from starflux.plans import photometry_jobs as pj
from starflux.plans import photometry_sql as sql
from tests.conftest import SF
from tests.frames import assert_same, spark_pdf


@pytest.mark.parametrize("job,query,keys", [
    (pj.mask_quality, sql.MASK_QUALITY_SQL, ["product_id", "cadence", "pixel"]),
    (pj.aperture_photometry, sql.APERTURE_PHOTOMETRY_SQL, ["product_id", "cadence"]),
    (pj.remove_outliers, sql.REMOVE_OUTLIERS_SQL, ["product_id", "cadence"]),
    (pj.normalize_flux, sql.NORMALIZE_FLUX_SQL, ["product_id", "cadence"]),
    (pj.curve_series, sql.CURVE_SERIES_SQL, ["product_id"]),
    (pj.select_product, sql.SELECT_PRODUCT_SQL, ["star_id"]),
    (pj.pixels_to_profile, sql.PIXELS_TO_PROFILE_SQL, ["star_id"]),
    (pj.star_profile, sql.STAR_PROFILE_SQL, ["curve_id"]),
    (pj.pixel_quality_summary, sql.PIXEL_QUALITY_SUMMARY_SQL, ["product_id"]),
    (pj.pixel_upload_consistency, sql.PIXEL_UPLOAD_CONSISTENCY_SQL, ["curve_id"]),
], ids=lambda x: getattr(x, "__name__", None))
def test_matches_reference_sql(spark, duck, job, query, keys):
    assert_same(spark_pdf(job(spark, SF)), duck.execute(query).df(), keys, rel=1e-9, abs_=1e-9)


def _curve(spark, fluxes):
    rows = [(1, 5, i, float(i), f) for i, f in enumerate(fluxes)]
    return spark.createDataFrame(rows, "product_id long, kepid long, cadence long, time double, flux double")


def test_hidden_outlier_removed_in_later_round(spark):
    # Made-up curve: 40 points near 100 with one moderate and one huge spike.
    base = [100.0 + (0.5 if i % 2 else -0.5) for i in range(40)]
    base[10] = 110.0
    base[20] = 10000.0
    kept = {r["cadence"] for r in ph.remove_outliers(_curve(spark, base)).collect()}
    assert 20 not in kept
    assert 10 not in kept
    assert len(kept) == 38


def test_one_round_keeps_moderate_point(spark):
    base = [100.0 + (0.5 if i % 2 else -0.5) for i in range(40)]
    base[10] = 110.0
    base[20] = 10000.0
    kept = {r["cadence"] for r in ph.remove_outliers(_curve(spark, base), max_iters=1).collect()}
    assert 20 not in kept and 10 in kept


def test_aperture_ignores_nan_and_outside_pixels(spark):
    nan = float("nan")
    rows = [(1, 5, 0, 0.0, 0, 0, True, 1.0), (1, 5, 0, 0.0, 0, 1, True, nan), (1, 5, 0, 0.0, 0, 2, False, 50.0),
            (1, 5, 1, 1.0, 0, 0, True, nan), (1, 5, 1, 1.0, 0, 1, False, 3.0),
            (1, 5, 2, 2.0, 32, 0, True, 9.0), (1, 5, 3, 3.0, 128, 0, True, 4.0), (1, 5, 3, 3.0, 128, 0, True, 4.0)]
    px = spark.createDataFrame(rows, "product_id long, kepid long, cadence long, time double, quality int, "
                                     "pixel int, in_aperture boolean, pixel_flux double")
    got = {r["cadence"]: r["flux"] for r in ph.aperture_photometry(ph.mask_quality(px)).collect()}
    assert got == {0: 1.0, 1: None, 3: 4.0}


def test_parse_magnitude(spark):
    df = spark.createDataFrame([(" 12.5 ",), ("12.5 mag",), ("nan",), ("",), (None,), ("1e1",), ("-.5",)], "m string")
    got = [r[0] for r in df.select(ph.parse_magnitude(df["m"])).collect()]
    assert got == [12.5, None, None, None, None, 10.0, -0.5]


def test_large_products_match_regular_plan(spark):
    from starflux.operators import large_products as lp

    px = spark.read.parquet(f"{SF}/target_pixels.parquet")
    ids = lp.large_product_ids(px, 100)
    assert len(ids) > 5

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    a, b = rows(lp.pixel_curves(px, [])), rows(lp.pixel_curves(px, ids))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:4] == y[:4] and (x[4] == y[4] or abs(x[4] - y[4]) <= 1e-12)
    norm = lp.pixel_curves(px, [])
    fa, fb = rows(lp.first_points(norm, 50, [])), rows(lp.first_points(norm, 50, ids))
    assert [(r[0], r[1], r[2], r[3], r[8], r[9]) for r in fa] == [(r[0], r[1], r[2], r[3], r[8], r[9]) for r in fb]
    for x, y in zip(fa, fb):
        assert x[4:8] == pytest.approx(y[4:8], rel=1e-12)
    qa = rows(ph.pixel_quality_summary(px, bounds=lambda c: lp.clip_bounds(c, [])))
    qb = rows(ph.pixel_quality_summary(px, bounds=lambda c: lp.clip_bounds(c, ids)))
    assert qa == qb


def test_kepler_requests_match_reference_sql(spark, duck):
    assert_same(spark_pdf(pj.kepler_lightcurve_answers(spark, SF)),
                duck.execute(sql.KEPLER_LIGHTCURVE_REQUESTS_SQL).df(), ["request_id"], rel=1e-9, abs_=1e-9)
