"""Plans that spread a version over many tasks give the same results as one task per version."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starflux.operators import curves, detector, ranking, summary, transits
from tests.conftest import ODD, SF


def _points(spark, root):
    return spark.read.parquet(f"{root}/curve_points.parquet").select(
        "upload_id", "curve_id", "seq", "time", "flux")


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("root", [SF, ODD], ids=["sf0.01", "odd"])
def test_summaries_are_the_same_in_any_blocks(spark, root):
    clean = curves.clean_points(_points(spark, root))
    det = detector.load_detector(spark.read.parquet(f"{root}/detectors.parquet"))
    whole = {r["upload_id"]: r.asDict() for r in summary.curve_summary(clean, det).collect()}
    blocks = {r["upload_id"]: r.asDict() for r in summary.curve_summary(clean, det, block_rows=7).collect()}
    assert whole.keys() == blocks.keys()
    for k, a in whole.items():
        assert blocks[k] == pytest.approx(a, abs=1.01e-6), k


def test_clean_and_dips_equal(spark):
    pts = _points(spark, SF)
    expected = _rows(curves.clean_curves(pts))
    assert _rows(curves.clean_points(pts)) == expected
    assert _rows(curves.clean_points(pts, block_rows=50)) == expected
    clean = curves.clean_points(pts)
    cols = ["upload_id", "seq", "pos", "below", "dip_no"]
    whole, blocks = transits.annotate_dips(clean), transits.annotate_dips(clean, block_rows=5)
    assert _rows(whole.select(*cols)) == _rows(blocks.select(*cols))


def test_dips_that_cross_blocks(spark):
    """Made-up curves: one dip over several blocks, dips that end or begin at an edge, and none."""
    def level(dips):
        return [0.9 if i in dips else 1.0 + i % 3 / 1e6 for i in range(40)]

    shapes = {1: range(3, 22), 2: [4, 5, 9, 10, 11, 39], 3: [0, 14, 15, 24, 25, 26], 4: []}
    rows = [(u, u, i, float(i), f, i) for u, dips in shapes.items() for i, f in enumerate(level(dips))]
    clean = spark.createDataFrame(rows, "upload_id long, curve_id long, seq long, time double, flux double, pos long")
    dips = transits.measure_dips(transits.annotate_dips(clean, q=0.5, block_rows=5)).where("depth > 0.05")
    found = sorted((r.upload_id, r.start, r.end) for r in dips.collect())
    assert found == [(1, 3, 21), (2, 4, 5), (2, 9, 11), (2, 39, 39), (3, 0, 0), (3, 14, 15), (3, 24, 26)]


def test_exact_quantile(spark):
    """Made-up groups: many ties, a large group, single values."""
    rng = np.random.default_rng(1)
    groups = {0: rng.normal(size=5000), 1: np.round(rng.normal(size=3000), 1), 2: np.array([4.0]), 3: np.arange(7.0)}
    df = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values] + [(9, None)], "k long, v double")
    for q in (0.0, 0.3, 0.8, 1.0):
        got = {r.k: (r.x, r.n) for r in ranking.exact_quantile(df, "k", "v", q, "x", n=F.count("v")).collect()}
        assert got == {k: (pytest.approx(np.quantile(v, q), abs=1e-12), len(v)) for k, v in groups.items()}


def test_rank_within_matches_row_number(spark):
    # Made-up groups: one group much larger than the others, many tied values.
    rows = [(0 if i % 3 else (i % 7), i % 11, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, v long, u long")
    got = ranking.rank_within(df, "g", ["v", "u"], "rk", parts=13)
    w = Window.partitionBy("g").orderBy("v", "u")
    expected = df.withColumn("rk", (F.row_number().over(w) - 1).cast("long"))
    assert _rows(got.select("g", "v", "u", "rk")) == _rows(expected.select("g", "v", "u", "rk"))


def test_fill_time_equal(spark):
    pts = _points(spark, ODD)
    assert _rows(curves.timed_points(pts)) == _rows(curves.fill_time(pts))


def test_valid_points_are_the_clean_ones(spark):
    pts = _points(spark, ODD)
    current = curves.current_versions(pts)
    assert _rows(curves.valid_points(pts)) == _rows(curves.clean_curves(pts).drop("pos"))
    expected = _rows(curves.current_curves(pts))
    assert _rows(curves.valid_points(pts, current)) == sorted((r[:-1] for r in expected), key=repr)
    assert _rows(curves.clean_points(pts, current, block_rows=50)) == expected


def test_number_within_cuts_large_groups_and_drops_copies(spark):
    # Made-up groups: one much larger than the others, many tied values, one outlier, every row twice.
    rows = [(0 if i % 3 else (i % 7), 1e9 if i == 5 else float(i % 11), i) for i in range(3000)]
    df = spark.createDataFrame(rows * 2, "g long, v double, u long")
    expected = []
    for group in range(7):
        inside = sorted(((v, u) for g, v, u in rows if g == group))
        expected += [(group, v, u, rank) for rank, (v, u) in enumerate(inside)]
    assert _rows(ranking.number_within(df, "g", ["v", "u"], "rk", 100)) == sorted(expected, key=repr)


def test_curve_gaps_match_sql_in_any_blocks(spark, duck):
    from starflux.plans import curve_sql
    from tests.frames import assert_same, spark_pdf

    pts = _points(spark, SF)
    regular = curves.curve_gaps(pts)
    assert_same(spark_pdf(regular), duck.execute(curve_sql.CURVE_GAPS_SQL).df(), ["upload_id", "gap_no"])
    spread = curves.curve_gaps(pts, block_rows=50)
    assert _rows(regular) == _rows(spread)


def test_levels_of_tied_values_come_from_one_count(spark):
    rng = np.random.default_rng(8)
    fluxes = {1: rng.integers(0, 9, 2500) / 4, 2: 5000 + rng.normal(size=2501), 3: [2.0] * 12, 4: [1.0, 3.0], 5: rng.normal(size=301)}
    clean = spark.createDataFrame([(k, float(v)) for k, f in fluxes.items() for v in f], "upload_id long, flux double")
    for q in (0.5, 0.8, 1.0):
        levels = transits.version_levels(clean, q)
        got = {r["upload_id"]: r for r in levels.collect()}
        for k, f in fluxes.items():
            upper = np.sort(f)[np.sort(f) >= got[k]["upper_q"]]
            assert (got[k]["n"], got[k]["baseline"]) == (len(f), np.median(upper))
            assert got[k]["upper_q"] == pytest.approx(np.quantile(f, q), rel=1e-12)
            assert got[k]["noise"] == pytest.approx(max(np.std(upper), 1e-6), rel=1e-9)
    # One sketch finds the values to count: the points are not gone through again for the median.
    assert levels._jdf.queryExecution().optimizedPlan().toString().count("percentile_approx(") == 1
