"""Streaming jobs on made-up arrival files: exactly-once storage across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starflux.operators import curves, detector, summary
from starflux.streaming import pixels, points, requests

POINT_SCHEMA = "upload_id long, curve_id long, seq long, time double, flux double, received_at timestamp"
T0 = dt.datetime(2026, 1, 1)


def _write(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "*"))


def _points(upload, star, seqs, hours, flux=1.0):
    return [(upload, star, s, float(s), flux if s != 5 else flux - 0.01, T0 + dt.timedelta(hours=hours))
            for s in seqs]


def test_points_exactly_once_across_restart(spark, tmp_path):
    land, root = str(tmp_path / "land"), str(tmp_path / "store")
    schema = spark.createDataFrame([], POINT_SCHEMA).schema
    first = _points(1, 10, range(0, 12), 0) + _points(1, 10, [3, 4], 0)  # copies inside a file
    _write(spark, first, POINT_SCHEMA, land, "a")
    _write(spark, _points(2, 10, range(0, 6), 1), POINT_SCHEMA, land, "b")
    det = detector.Detector("t", 1.0, 0.01, -3.0, -2.0)
    q = points.stream_points(_stream(spark, land, schema), root, det=det, track_versions=True)
    q.awaitTermination()
    assert points.stored_points(spark, root).count() == 18
    # After a stop: a repeated file, a late point of version 1 and more of version 2.
    _write(spark, _points(1, 10, [3, 4, 12], 50) + _points(2, 10, range(6, 12), 2), POINT_SCHEMA, land, "c")
    q = points.stream_points(_stream(spark, land, schema), root, det=det, track_versions=True)
    q.awaitTermination()
    stored = points.stored_points(spark, root)
    assert stored.count() == 13 + 12
    assert stored.groupBy("upload_id", "seq").count().where("count > 1").count() == 0
    live = {r["upload_id"]: r.asDict() for r in points.live_summaries(spark, root).collect()}
    batch = {r["upload_id"]: r.asDict() for r in
             summary.curve_summary(curves.clean_curves(stored.drop("received_at")), det).collect()}
    for k, v in batch.items():
        assert {c: live[k][c] for c in live[k]} == {c: v[c] for c in live[k]}
    latest = points.latest_uploads(spark, root).first()
    assert (latest["latest_upload_id"], latest["versions"], latest["latest_points"]) == (2, 2, 12)
    assert latest["last_received"] == T0 + dt.timedelta(hours=50)


def test_request_counts_across_restart(spark, tmp_path):
    land, root = str(tmp_path / "land"), str(tmp_path / "store")
    schema_s = "request_id long, asked_at timestamp, kind string, query string"
    schema = spark.createDataFrame([], schema_s).schema
    rows = [(i, T0 + dt.timedelta(minutes=20 * i), "search" if i % 2 else "star", " " if i % 3 == 0 else "x")
            for i in range(10)]
    _write(spark, rows[:6], schema_s, land, "a")
    requests.stream_request_counts(_stream(spark, land, schema), root).awaitTermination()
    _write(spark, rows[6:] + [(99, T0, "star", None)], schema_s, land, "b")  # a late request
    requests.stream_request_counts(_stream(spark, land, schema), root).awaitTermination()
    got = {(r["window_start"], r["kind"]): (r["requests"], r["blank"])
           for r in requests.request_counts(spark, root).collect()}
    df = spark.createDataFrame(rows + [(99, T0, "star", None)], schema_s)
    blank = F.col("query").isNull() | (F.trim("query") == "")
    expected = {(r[0], r[1]): (r[2], r[3]) for r in df.groupBy(F.window("asked_at", "1 hour").start, "kind")
                .agg(F.count(F.lit(1)), F.count_if(blank)).collect()}
    assert got == expected


def test_pixel_photometry_counts_repeated_cadence_once(spark, tmp_path):
    land, root = str(tmp_path / "land"), str(tmp_path / "store")
    schema_s = ("product_id long, kepid long, cadence long, time double, quality int, pixel int, "
                "in_aperture boolean, pixel_flux double")
    schema = spark.createDataFrame([], schema_s).schema
    cad = [(1, 5, 0, 0.0, 0, p, p < 2, 10.0 + p) for p in range(4)]
    _write(spark, cad + [(1, 5, 1, 1.0, 32, 0, True, 9.0)], schema_s, land, "a")
    _write(spark, cad + [(1, 5, 2, 2.0, 0, 0, False, 3.0)], schema_s, land, "b")
    pixels.stream_pixel_photometry(_stream(spark, land, schema), root).awaitTermination()
    got = {r["cadence"]: r["flux"] for r in pixels.pixel_photometry(spark, root).collect()}
    assert got == {0: 21.0, 2: None}


@pytest.fixture(autouse=True)
def _no_active_streams(spark):
    yield
    for q in spark.streams.active:
        q.stop()
