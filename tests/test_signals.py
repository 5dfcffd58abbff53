"""Trends, folded searches, planted transits, predicted transits and sky positions against plain evaluation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starflux.operators import ranking, sky, transits


def _curve(spark, curves):
    """Clean points of made-up curves: ``{id: (times, fluxes)}``."""
    rows = [(k, k, i, float(t), float(f), i) for k, (ts, fs) in curves.items()
            for i, (t, f) in enumerate(zip(ts, fs, strict=True))]
    return spark.createDataFrame(rows, "upload_id long, curve_id long, seq long, time double, flux double, pos long")


def test_exact_median(spark):
    rng = np.random.default_rng(3)
    values = {k: np.round(rng.normal(size=size), digits) for k, (size, digits) in enumerate(
        [(1, 3), (2, 3), (3, 1), (4, 9), (9, 1), (2500, 1), (2501, 9), (20000, 9)])}
    rows = [(k, float(v)) for k, vs in values.items() for v in vs] + [(0, None), (99, None)]
    df = spark.createDataFrame(rows, "k long, v double").repartition(5)
    got = {r["k"]: r["median"] for r in ranking.exact_median(df, "k", "v").collect()}
    assert got == pytest.approx({k: float(np.median(v)) for k, v in values.items()}, abs=1e-12)


def _candidates(spark, rows):
    return spark.createDataFrame(rows, "row_id long, kepid long, koi_period double, koi_duration double, epoch double, "
                                       "koi_depth double")


def test_crossmatch_at_the_poles_and_the_end_of_the_scale(spark):
    arcsec = 1 / 3600
    products = spark.createDataFrame(
        [(1, 10, 0.0, 0.0), (2, 20, 45.0, 90.0 - 10 * arcsec), (3, 30, 100.0, 60.0), (4, 40, None, 1.0),
         (5, 50, float("nan"), 1.0)], "product_id long, kepid long, ra double, dec double")
    catalog = spark.createDataFrame(
        [(10, 360 - 30 * arcsec, 0.0), (10, 360 - 30 * arcsec, 0.0), (10, 0.001 * arcsec, 0.0), (11, 61 * arcsec, 0.0),
         (21, 225.0, 90.0 - 20 * arcsec), (31, 100.0 + 100 * arcsec, 60.0), (40, None, 1.0)],
        "kepid long, ra double, dec double")
    got = {(r["product_id"], r["kepid"]): (r["separation"], r["same_star"]) for r in sky.crossmatch(products, catalog).collect()}
    assert got.keys() == {(1, 10), (2, 21), (3, 31)}
    assert got[1, 10] == (pytest.approx(0.001, abs=1e-6), True)
    assert got[2, 21] == (pytest.approx(30, abs=1e-5), False)
    assert got[3, 31][0] == pytest.approx(50, abs=1e-3)
