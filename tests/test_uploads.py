"""Raw file validation, parsing, ingestion and analysis against a direct Python reading."""

from __future__ import annotations

import math
import re

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starflux.operators import detector
from starflux.plans import curve_sql
from starflux.plans import upload_jobs as uj
from starflux.sources import uploads
from tests.conftest import SF
from tests.frames import assert_same, spark_pdf

_NUMBER = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _lines(content):
    lines = [x[:-1] if x.endswith("\r") else x for x in content.split("\n")]
    return [x for x in lines if re.sub(r"^\s+|\s+$", "", x) != ""]


def py_reason(name, content):
    if name is None or name == "":
        return "no_name"
    if not name.lower().endswith(".csv"):
        return "not_csv"
    if content is None or content == "":
        return "unparsable"
    lines = _lines(content)
    if not lines:
        return "unparsable"
    header = lines[0].split(",")
    if any(len(x.split(",")) > len(header) for x in lines[1:]):
        return "unparsable"
    if "flux" not in header:
        return "no_flux"
    return None


def py_number(text):
    if text is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", text).lower()
    if _NUMBER.match(t):
        return float(t)
    if re.match(r"^[+-]?(inf|infinity)$", t):
        return -math.inf if t.startswith("-") else math.inf
    return None


def py_points(content, fill_time=False):
    lines = _lines(content)
    header = lines[0].split(",")
    fi = header.index("flux")
    ti = header.index("time") if "time" in header else None
    out = []
    for seq, line in enumerate(lines[1:]):
        f = line.split(",")
        flux = py_number(f[fi]) if fi < len(f) else None
        if ti is None:
            t = float(seq) if fill_time else None
        else:
            t = py_number(f[ti]) if ti < len(f) else None
        out.append((seq, t, flux))
    return out


@pytest.fixture(scope="module")
def files():
    return pd.read_parquet(f"{SF}/upload_files.parquet")


def test_validate_files(spark, files):
    got = spark_pdf(uj.validate_files(spark, SF)).set_index("file_id")
    assert len(got) == len(files)
    for r in files.itertuples():
        reason = py_reason(r.file_name, r.content)
        assert got.loc[r.file_id, "reason"] == reason, (r.file_name, r.content[:80] if r.content else r.content)
        assert got.loc[r.file_id, "ok"] == (reason is None)


def test_read_curves(spark, files):
    rows = []
    for r in files.itertuples():
        if py_reason(r.file_name, r.content) is None:
            cid = None if pd.isna(r.curve_id) else int(r.curve_id)
            rows += [(r.file_id, cid, s, t, f) for s, t, f in py_points(r.content)]
    expected = pd.DataFrame(rows, columns=["file_id", "curve_id", "seq", "time", "flux"])
    assert_same(spark_pdf(uj.read_curves(spark, SF)), expected, ["file_id", "seq"])


def test_ingest_report_and_store(spark, files, tmp_path):
    base = spark.read.parquet(f"{SF}/curve_points.parquet").select("upload_id")
    path = str(tmp_path / "store")
    report = spark_pdf(uj.ingest_files(spark.read.parquet(f"{SF}/upload_files.parquet"), base, path))
    report = report.set_index("file_id")
    n_new = 0
    for r in files.itertuples():
        reason = py_reason(r.file_name, r.content)
        row = report.loc[r.file_id]
        assert row["reason"] == reason
        if reason is None:
            pts = py_points(r.content, fill_time=True)
            kept = sum(1 for _, t, f in pts if t is not None and f is not None
                       and math.isfinite(t) and math.isfinite(f))
            assert row["n_points"] == len(pts) and row["n_kept"] == kept
            n_new += 1 if pts else 0
        else:
            assert pd.isna(row["n_points"]) and pd.isna(row["n_kept"])
    stored = spark.read.parquet(f"{path}/points")
    top = base.agg({"upload_id": "max"}).first()[0]
    assert stored.select("upload_id").distinct().count() == n_new
    assert stored.agg({"upload_id": "min"}).first()[0] > top
    before = stored.count()
    uj.ingest_files(spark.read.parquet(f"{SF}/upload_files.parquet"), base, path).collect()
    assert spark.read.parquet(f"{path}/points").count() == before
    quarantined = spark.read.parquet(f"{path}/quarantine").count()
    assert quarantined == sum(1 for r in files.itertuples() if py_reason(r.file_name, r.content))


def test_analyze_upload_files(spark, files, tmp_path):
    det = detector.load_detector(spark.read.parquet(f"{SF}/detectors.parquet"))
    got = spark_pdf(uj.analyze_files(spark.read.parquet(f"{SF}/upload_files.parquet"), det,
                                     str(tmp_path / "clean"))).set_index("file_id")
    rows = []
    for r in files.itertuples():
        if py_reason(r.file_name, r.content) is None:
            for s, t, f in py_points(r.content, fill_time=True):
                if t is not None and f is not None and math.isfinite(t) and math.isfinite(f):
                    rows.append((r.file_id, 0, s, t, f))
    pts = pd.DataFrame(rows, columns=["upload_id", "curve_id", "seq", "time", "flux"])
    con = duckdb.connect()
    con.register("curve_points", pts)
    con.execute(f"CREATE VIEW detectors AS SELECT * FROM read_parquet('{SF}/detectors.parquet')")
    expected = con.execute(curve_sql.CURVE_SUMMARY_SQL).df().set_index("upload_id")
    for r in files.itertuples():
        reason = py_reason(r.file_name, r.content)
        row = got.loc[r.file_id]
        if reason is None and r.file_id not in expected.index:
            reason = "no_points"
        assert row["reason"] == reason
        if reason is None:
            e = expected.loc[r.file_id]
            assert row["count"] == e["count"] and row["detected"] == e["detected"]
            assert math.isclose(row["avg_flux"], e["avg_flux"], abs_tol=1.01e-6)
            assert row["result"] == ("Exoplanet Detected" if e["detected"] else "No Exoplanet Detected")
        else:
            assert pd.isna(row["count"]) and row["result"] is None


@pytest.mark.parametrize("name,content,reason", [
    ("A.CSV", "time,flux\n1,2\n", None),
    ("a.txt", "time,flux\n1,2\n", "not_csv"),
    ("b.csv ", "time,flux\n1,2\n", "not_csv"),
    ("c.csv.bak", "time,flux\n1,2\n", "not_csv"),
    (None, "time,flux\n1,2\n", "no_name"),
    ("", "time,flux\n1,2\n", "no_name"),
    ("d.csv", "", "unparsable"),
    ("e.csv", None, "unparsable"),
    ("f.csv", "time,flux\n1,2,3\n", "unparsable"),
    ("g.csv", "time,Flux\n1,2\n", "no_flux"),
    ("h.csv", "time, flux\n1,2\n", "no_flux"),
    ("i.csv", "time;flux\n1;2\n", "no_flux"),
    ("j.csv", "time,flux\r\n1,2\r\n\r\n3\r\n", None),
])
def test_validate_edge_cases(spark, name, content, reason):
    df = spark.createDataFrame([(1, 7, name, content)], "file_id long, curve_id long, file_name string, "
                                                        "content string")
    got = uploads.validate_files(df).collect()[0]
    assert got["reason"] == reason and got["ok"] == (reason is None)


def test_parse_values(spark):
    # Made-up file text exercising blanks, nan, n/a, inf, exponents and short lines.
    content = "flux,x\n 1.5 ,a\nnan,b\nn/a,c\n\ninf,d\n-INF,e\n2e-1,f\n-,g\n\n"
    df = spark.createDataFrame([(1, None, "f.csv", content)], "file_id long, curve_id long, file_name string, "
                                                            "content string")
    pts = uploads.read_curves(df).orderBy("seq").collect()
    assert [r["seq"] for r in pts] == list(range(7))
    assert [r["flux"] for r in pts] == [1.5, None, None, math.inf, -math.inf, 0.2, None]
    assert all(r["time"] is None for r in pts)
    filled = uploads.parse_points(uploads.checked_files(df), fill_time=True).orderBy("seq").collect()
    assert [r["time"] for r in filled] == [float(i) for i in range(7)]


def test_validate_files_matches_reference_sql(spark, duck):
    from starflux.plans import upload_sql

    assert_same(spark_pdf(uj.validate_files(spark, SF)), duck.execute(upload_sql.VALIDATE_FILES_SQL).df(),
                ["file_id"])


def test_files_from_path_and_csv_store(spark, tmp_path):
    from starflux.operators import curves
    from starflux.sources import store

    # Made-up raw files written for the test.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.CSV").write_text("flux,time\n1.0,0\n0.99,1\n\n1.0,2\r\n")
    (tmp_path / "in" / "b.txt").write_text("time,flux\n0,1\n")
    (tmp_path / "in" / "c.csv").write_text("time,Flux\n0,1\n")
    files = uploads.files_from_path(spark, str(tmp_path / "in"))
    reasons = {r["file_name"]: r["reason"] for r in uploads.checked_files(files).collect()}
    assert reasons == {"a.CSV": None, "b.txt": "not_csv", "c.csv": "no_flux"}
    pts = uploads.parse_points(uploads.checked_files(files)).orderBy("seq").collect()
    assert [(r["seq"], r["time"], r["flux"]) for r in pts] == [(0, 0.0, 1.0), (1, 1.0, 0.99), (2, 2.0, 1.0)]
    clean = curves.clean_curves(uploads.parse_points(uploads.checked_files(files))
                                .withColumnRenamed("file_id", "upload_id").drop("uploaded_at"))
    out = str(tmp_path / "csv_store")
    store.write_versions(clean, out, fmt="csv")
    store.write_versions(clean, out, fmt="csv")
    back = store.read_versions(spark, out, fmt="csv").orderBy("seq").collect()
    assert [(r["seq"], r["flux"]) for r in back] == [(0, 1.0), (1, 0.99), (2, 1.0)]


@pytest.mark.parametrize("job,query,keys", [
    ("read_curves", "READ_CURVES_SQL", ["file_id", "seq"]),
    ("ingest_upload_files", "INGEST_UPLOAD_FILES_SQL", ["file_id"]),
    ("analyze_upload_files", "ANALYZE_UPLOAD_FILES_SQL", ["file_id"]),
])
def test_upload_jobs_match_reference_sql(spark, duck, job, query, keys):
    from starflux.plans import upload_sql

    actual = spark_pdf(getattr(uj, job)(spark, SF))
    assert_same(actual, duck.execute(getattr(upload_sql, query)).df(), keys, abs_=1.01e-6)


def test_publish_takes_the_newest_file_then_a_version_then_the_default(spark, tmp_path):
    """Files and points are made up for the test."""
    day = "2026-01-0{} 00:00:00"
    flat = "time,flux\n" + "\n".join(f"{i},1.0" for i in range(12))
    files = spark.createDataFrame([
        (1, 10, "a.csv", day.format(1), flat), (2, 10, "b.csv", day.format(3), "time,flux\n0,5.0\n1,7.0"),
        (3, 10, "c.txt", day.format(4), flat),             # newer, but rejected
        (4, 20, "d.txt", day.format(1), flat),             # rejected; the star has a version
        (5, 30, "e.txt", day.format(1), flat),             # rejected; the star has nothing else
        (6, 40, "f.csv", day.format(1), "time,flux\n0,n/a"),  # readable without a clean point
        (7, None, "g.csv", day.format(1), flat),
    ], "file_id long, curve_id long, file_name string, uploaded_at string, content string")
    files = files.withColumn("uploaded_at", F.col("uploaded_at").cast("timestamp"))
    points = spark.createDataFrame(
        [(u, c, i, float(i), float(u)) for u, c in ((1, 10), (2, 20), (3, 20), (4, 40), (5, 50)) for i in range(3)],
        "upload_id long, curve_id long, seq long, time double, flux double")
    det = detector.Detector("m", 1.0, 0.004, -3.0, -2.0)
    path = str(tmp_path / "published")
    first = sorted(map(tuple, uj.publish_files(files, points, det, path).collect()))
    got = {r[0]: (*r[1:4], r[8], r[7]) for r in first}
    assert got == {10: ("file", 2, None, 2, 6.0), 20: ("version", None, 3, 3, 3.0), 30: ("default", None, None, 200, 0.99958),
                   40: ("file", 6, None, None, None), 50: ("version", None, 5, 3, 5.0)}
    assert [r[4:6] for r in first if r[0] == 40] == [(False, 0.0)]
    stored = spark.read.parquet(f"{path}/ingested/points").count()
    assert sorted(map(tuple, uj.publish_files(files, points, det, path).collect())) == first
    assert spark.read.parquet(f"{path}/ingested/points").count() == stored
    assert spark.read.parquet(f"{path}/summaries").count() == 5
