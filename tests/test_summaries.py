"""Stored summaries, reports and cross-table jobs."""

from __future__ import annotations

import json
import re

import pytest

from starflux.plans import curve_sql
from starflux.plans import summary_jobs as sj
from starflux.plans import summary_sql as sql
from tests.conftest import SF
from tests.frames import assert_same, spark_pdf

_NUM = re.compile(r"-?\d+(?:\.\d+)?")


def _texts_close(a: str, b: str) -> bool:
    """Equal, or equal up to one unit in the last printed digit (rounding of ties)."""
    if a == b:
        return True
    na, nb = _NUM.findall(a), _NUM.findall(b)
    if len(na) != len(nb) or _NUM.sub("#", a) != _NUM.sub("#", b):
        return False
    for x, y in zip(na, nb):
        decimals = len(x.split(".")[1]) if "." in x else 0
        if abs(float(x) - float(y)) > 1.01 * 10 ** (-decimals):
            return False
    return True


@pytest.mark.parametrize("job,query,keys", [
    (sj.refresh_current_summaries, sql.REFRESH_CURRENT_SUMMARIES_SQL, ["curve_id"]),
    (sj.current_summaries, sql.REFRESH_CURRENT_SUMMARIES_SQL, ["curve_id"]),
    (sj.write_curves, sql.WRITE_CURVES_SQL, ["upload_id", "seq"]),
    (sj.interpret, sql.INTERPRET_SQL, ["curve_id"]),
    (sj.catalog_period_match, sql.CATALOG_PERIOD_MATCH_SQL, ["curve_id", "row_id"]),
    (sj.detections_without_koi, sql.DETECTIONS_WITHOUT_KOI_SQL, ["curve_id"]),
    (sj.approx_distinct_stars, sql.APPROX_DISTINCT_STARS_SQL, ["day"]),
], ids=lambda x: getattr(x, "__name__", None))
def test_matches_reference_sql(spark, duck, job, query, keys):
    assert_same(spark_pdf(job(spark, SF)), duck.execute(query).df(), keys, abs_=1.01e-6)


@pytest.mark.parametrize("job,query,key", [
    (sj.analysis_report, sql.ANALYSIS_REPORT_SQL, "upload_id"),
    (sj.current_analysis_reports, sql.CURRENT_ANALYSIS_REPORTS_SQL, "curve_id"),
], ids=lambda x: getattr(x, "__name__", None))
def test_reports_match_reference_sql(spark, duck, job, query, key):
    keys = [key, "line_no"]
    actual = spark_pdf(job(spark, SF)).sort_values(keys).reset_index(drop=True)
    expected = duck.execute(query).df().sort_values(keys).reset_index(drop=True)
    assert len(actual) == len(expected)
    assert (actual[keys + ["label"]].values == expected[keys + ["label"]].values).all()
    bad = [(a, b) for a, b in zip(actual["text"], expected["text"]) if not _texts_close(a, b)]
    assert not bad, bad[:5]


def test_refresh_recomputes_only_changed_stars(spark, tmp_path):
    det = sj._detector(spark, SF)
    points = sj._points(spark, SF)
    path = str(tmp_path / "summaries")
    first = {r["curve_id"]: r.asDict() for r in sj.refresh_summaries(points, det, path).collect()}
    # A made-up newer version for one star: it must be the only recomputed row.
    star = sorted(first)[0]
    newer = spark.createDataFrame([(10**15, star, i, float(i), 1.0 + (0.01 if i == 5 else 0.0))
                                   for i in range(12)], "upload_id long, curve_id long, seq long, time double, "
                                                        "flux double")
    second = {r["curve_id"]: r.asDict() for r in
              sj.refresh_summaries(points.unionByName(newer), det, path).collect()}
    assert set(second) == set(first)
    assert second[star]["upload_id"] == 10**15 and second[star]["count"] == 12
    for k in first:
        if k != star:
            assert second[k] == first[k]
    third = {r["curve_id"]: r.asDict() for r in
             sj.refresh_summaries(points.unionByName(newer), det, path).collect()}
    assert third == second


def test_refresh_equals_a_new_store(spark, tmp_path):
    """Late points, another detector and a removed star; all made up for the test."""
    schema = "upload_id long, curve_id long, seq long, time double, flux double"
    old = [(s, s, i, float(i), 0.98 if i == 4 else 1.0) for s in (1, 2, 3) for i in range(12)]
    late = [(1, 1, i, float(i), 0.97 if i == 14 else 1.0) for i in range(12, 17)]
    first, second = (sj.detector.Detector("m", 1.0, 0.004, coef, -2.0) for coef in (-3.0, 3.0))
    used = str(tmp_path / "used")
    assert sj.refresh_summaries(spark.createDataFrame(old, schema), first, used).count() == 3
    now = spark.createDataFrame([r for r in old if r[0] != 2] + late, schema)
    for det in (first, second):
        rows = sorted(sj.refresh_summaries(now, det, used).collect())
        assert rows == sorted(sj.refresh_summaries(now, det, str(tmp_path / f"new{det.coef}")).collect())
        assert [(r["curve_id"], r["count"]) for r in rows] == [(1, 17), (3, 12)]


def test_fitted_detectors_keep_text_ids(spark, tmp_path):
    rows = [(1, 1, i, float(i), 0.99 if 40 <= i < 50 else 1.0 + 0.0001 * (i % 3)) for i in range(200)]
    training = spark.createDataFrame(rows, "upload_id long, curve_id long, seq long, time double, flux double")
    none = spark.createDataFrame([], "model_id string, mean double, scale double, coef double, intercept double")
    for trained in (True, False):
        for name in ("007", "o'k"):
            row = sj.train_or_load(none, lambda: training, name, str(tmp_path / "d")).first()
            assert (row["model_id"], row["trained"]) == (name, trained)


def test_export_json_has_every_key(spark, duck):
    got = spark_pdf(sj.export_json(spark, SF))
    expected = duck.execute(sql.REFRESH_CURRENT_SUMMARIES_SQL).df().set_index("curve_id")
    keys = {"curve_id", "detected", "detection_confidence", "min_flux", "avg_flux", "count",
            "estimated_period", "transit_depth", "transit_duration"}
    assert len(got) == len(expected)
    for cid, text in zip(got["curve_id"], got["json"]):
        rec = json.loads(text)
        assert set(rec) == keys
        assert rec["curve_id"] == cid
        assert rec["count"] == (None if expected.loc[cid, "count"] != expected.loc[cid, "count"]
                                else int(expected.loc[cid, "count"]))
        assert "NaN" not in text and "Infinity" not in text


def test_approx_quantiles_within_rank_bound(spark, duck):
    got = spark_pdf(sj.approx_flux_quantiles(spark, SF))
    clean = duck.execute(curve_sql.CLEAN_CURVES_SQL).df()
    by_upload = {u: sorted(g["flux"]) for u, g in clean.groupby("upload_id")}
    assert len(got) == 9 * len(by_upload)
    for u, q, v in zip(got["upload_id"], got["q"], got["value"]):
        vals = by_upload[u]
        n = len(vals)
        ranks = [i for i, x in enumerate(vals) if x == v]
        assert ranks, (u, q, v)
        assert min(abs(r - q * (n - 1)) for r in ranks) <= 0.01 * n + 1


def test_approx_baseline_within_rank_bound(spark, duck):
    got = spark_pdf(sj.approx_baseline(spark, SF))
    clean = duck.execute(curve_sql.CLEAN_CURVES_SQL).df()
    by_upload = {u: sorted(g["flux"]) for u, g in clean.groupby("upload_id")}
    assert len(got) == len(by_upload)
    for u, n, uq, b in zip(got["upload_id"], got["n"], got["upper_q"], got["baseline"]):
        vals = by_upload[u]
        assert n == len(vals)
        r = [i for i, x in enumerate(vals) if x == uq]
        assert min(abs(i - 0.8 * (n - 1)) for i in r) <= 0.01 * n + 1
        top = [x for x in vals if x >= uq]
        m = len(top)
        rb = [i for i, x in enumerate(top) if x == b]
        assert min(abs(i - 0.5 * (m - 1)) for i in rb) <= 0.01 * m + 1


def test_train_or_load_reuses_complete_detector(spark, tmp_path):
    dets = spark.read.parquet(f"{SF}/detectors.parquet")
    training = sj.curves.clean_curves(sj._points(spark, SF))
    out = sj.train_or_load(dets, lambda: training, "flux-lr-2026a", str(tmp_path / "d")).collect()
    assert len(out) == 1 and out[0]["trained"] is False and out[0]["coef"] == -3.62


def test_train_or_load_fits_missing_detector(spark, tmp_path):
    # Made-up training curve with a clear dip; the stored row is half written.
    rows = [(1, 1, i, float(i), 0.99 if 40 <= i < 50 else 1.0 + 0.0001 * (i % 3)) for i in range(200)]
    training = spark.createDataFrame(rows, "upload_id long, curve_id long, seq long, time double, flux double")
    dets = spark.createDataFrame([("m1", 1.0, None, -1.0, 0.0)],
                                 "model_id string, mean double, scale double, coef double, intercept double")
    store = str(tmp_path / "d")
    out = sj.train_or_load(dets, lambda: training, "m1", store).collect()[0]
    assert out["trained"] is True and out["coef"] < 0
    again = sj.train_or_load(dets, lambda: training, "m1", store).collect()[0]
    assert again["trained"] is False and again["coef"] == out["coef"]


def test_curve_store_replaces_only_written_versions(spark, tmp_path):
    from starflux.sources import store

    schema = "upload_id long, curve_id long, seq long, time double, flux double"
    path = str(tmp_path / "curves")
    v1 = [(1, 7, 0, 1.0, 1.0), (1, 7, 1, 0.0, 1.0), (2, 8, 0, 0.0, 2.0)]
    store.write_versions(spark.createDataFrame(v1, schema), path)
    store.write_versions(spark.createDataFrame(v1, schema), path)
    assert store.read_versions(spark, path).count() == 3
    store.write_versions(spark.createDataFrame([(1, 7, 5, 3.0, 0.5)], schema), path)
    got = sorted(map(tuple, store.read_versions(spark, path).collect()))
    assert got == [(1, 7, 5, 3.0, 0.5), (2, 8, 0, 0.0, 2.0)]


def test_a_version_that_loses_its_last_clean_point_is_emptied(spark, tmp_path):
    from starflux.sources import store

    path = str(tmp_path / "curves")
    rows = spark.createDataFrame([(1, 7, 0, 1.0, 1.0), (2, 8, 0, 0.0, 2.0)],
                                 "upload_id long, curve_id long, seq long, time double, flux double")
    versions = rows.select("upload_id", "curve_id")
    store.write_versions(rows, path, versions=versions)
    store.write_versions(rows.where("upload_id = 2"), path, versions=versions)
    assert [tuple(r) for r in store.read_versions(spark, path).collect()] == [(2, 8, 0, 0.0, 2.0)]


def test_json_lines_go_to_the_given_folder(spark, tmp_path):
    path = str(tmp_path / "summaries")
    records = sj.export_json(spark, SF, path)
    written = spark.read.text(path).select("value")
    assert sorted(r[0] for r in written.collect()) == sorted(r["json"] for r in records.collect())
