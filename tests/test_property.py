"""Summaries of hand-worked curves, and properties that hold for every curve."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starflux.operators import curves, detector, summary

DET = detector.Detector("t", 1.0, 0.004, -3.0, -2.0)
SCHEMA = "upload_id long, curve_id long, seq long, time double, flux double"
FIGURES = ("count", "min_flux", "estimated_period", "transit_depth", "transit_duration")

flux_value = st.one_of(st.sampled_from([1.0, 1.0005, 0.9995, 0.99, 0.985, 1.001]), st.just(float("nan")), st.none())
curve = st.lists(st.tuples(st.one_of(st.integers(0, 40).map(float), st.none()), flux_value), min_size=1, max_size=40)


def summaries(spark, rows, block_rows=1000):
    clean = curves.clean_points(spark.createDataFrame(rows, SCHEMA), block_rows=block_rows)
    found = summary.curve_summary(clean, DET, block_rows=block_rows).collect()
    return {r["upload_id"]: r for r in found}


def dipped(n, dips):
    return [(float(i), dips.get(i, 1.0)) for i in range(n)]


@pytest.mark.parametrize("points, expected", [
    # Dips at 2-3 and at 9: centers 2 and 9, depths 0.01 and 0.02, lengths 1 and 0.
    (dipped(10, {2: 0.99, 3: 0.99, 9: 0.98}), (10, 0.98, 7.0, 0.015, 0.5)),
    # One dip has a depth and a duration but no period; its center is the lowest point.
    (dipped(12, {5: 0.99, 6: 0.97, 7: 0.99}), (12, 0.97, None, 0.03, 2.0)),
    # Centers 1, 5, 11: the median of the steps 4 and 6 is 5.
    (dipped(15, {1: 0.99, 5: 0.98, 11: 0.97}), (15, 0.97, 5.0, 0.02, 0.0)),
    # Nine points are too few to look for dips.
    (dipped(9, {4: 0.9}), (9, 0.9, None, None, None)),
    # A level curve has none.
    (dipped(20, {}), (20, 1.0, None, None, None)),
])
@pytest.mark.parametrize("block_rows", [1000, 5])
def test_hand_worked_curves(spark, points, expected, block_rows):
    got = summaries(spark, [(0, 7, i, t, f) for i, (t, f) in enumerate(points)], block_rows)[0]
    assert tuple(got[c] for c in FIGURES) == pytest.approx(expected, abs=1e-9)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(curve, min_size=1, max_size=8), st.integers(1, 1000))
def test_copies_row_order_and_time_origin_do_not_matter(spark, drawn, shift):
    rows = [(u, 100 + u, i, t, f) for u, points in enumerate(drawn) for i, (t, f) in enumerate(points)]
    plain = summaries(spark, rows)
    later = [(u, c, i, None if t is None else t + shift, f) for u, c, i, t, f in reversed(rows)]
    moved = summaries(spark, later + later[::2])
    spread = summaries(spark, rows, 5)
    assert plain.keys() == moved.keys() == spread.keys()
    for u, row in plain.items():
        for name in (*FIGURES, "avg_flux", "detected", "detection_confidence"):
            assert moved[u][name] == pytest.approx(row[name], abs=1.01e-6), name
            assert spread[u][name] == pytest.approx(row[name], abs=1.01e-6), name


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5)), min_size=1, max_size=400),
       st.integers(1, 9))
def test_rank_within_matches_row_number(spark, rows, parts):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from starflux.operators import ranking

    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g long, v long, u long")
    got = sorted(tuple(r) for r in ranking.rank_within(df, "g", ["v", "u"], "rk", parts=parts).collect())
    w = Window.partitionBy("g").orderBy("v", "u")
    expected = sorted(tuple(r) for r in df.withColumn("rk", (F.row_number().over(w) - 1).cast("long")).collect())
    assert got == expected
