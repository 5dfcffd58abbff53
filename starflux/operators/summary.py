"""Per-version summaries: verdict, flux statistics, coverage and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflux.functions.columns import is_finite, round_half_up
from starflux.operators import curves, ranking, transits
from starflux.operators.detector import DEFAULT_THRESHOLD, Detector

SUMMARY_COLUMNS = ("detected", "detection_confidence", "min_flux", "avg_flux", "count",
                   "estimated_period", "transit_depth", "transit_duration")


def curve_summary(clean: DataFrame, det: Detector, threshold: float = DEFAULT_THRESHOLD,
                  digits: bool = True, block_rows: int = ranking.BLOCK_ROWS) -> DataFrame:
    """One row per version with at least one clean point.

    ``detected`` compares the unrounded confidence (``100 * mean(proba)``) with
    ``threshold``; the confidence is rounded to 2 decimals, ``min_flux`` and
    ``avg_flux`` to 6, and the transit parameters come from
    ``transits.transit_parameters``.
    """
    r = round_half_up if digits else (lambda c, d: c)
    found = transits.transit_parameters(
        clean, digits=6 if digits else None, block_rows=block_rows, _conf=F.avg(det.proba(F.col("flux"))) * 100.0,
        _min=F.min("flux"), _avg=F.avg("flux"), count=F.count(F.lit(1)))
    return found.select(
        "upload_id", "curve_id",
        (F.col("_conf") >= F.lit(threshold)).alias("detected"),
        r(F.col("_conf"), 2).alias("detection_confidence"),
        r(F.col("_min"), 6).alias("min_flux"),
        r(F.col("_avg"), 6).alias("avg_flux"),
        "count",
        F.col("period").alias("estimated_period"),
        F.col("depth").alias("transit_depth"),
        F.col("duration").alias("transit_duration"))


def flux_stats(clean: DataFrame) -> DataFrame:
    """Mean, min, max and population std of flux per version (not rounded)."""
    return clean.groupBy("upload_id").agg(
        F.max("curve_id").alias("curve_id"),
        F.avg("flux").alias("mean"), F.min("flux").alias("min"),
        F.max("flux").alias("max"), F.stddev_pop("flux").alias("std"))


def time_coverage(clean: DataFrame) -> DataFrame:
    """Point count and time range per version."""
    return clean.groupBy("upload_id").agg(
        F.max("curve_id").alias("curve_id"),
        F.count(F.lit(1)).alias("data_points"),
        F.min("time").alias("start"), F.max("time").alias("end"))


def upload_quality_report(points: DataFrame) -> DataFrame:
    """Per version: rows, repeated rows, points, missing times, bad flux, kept, tied.

    Built from aggregations only (no window holds a version): copies are
    counted by grouping on ``(upload_id, seq)``, whether a version has any time
    by a per-version aggregate, and ties by grouping kept points on
    ``(upload_id, time)``. Every step aggregates map-side first, so a version
    with a large share of the rows is spread over many tasks.
    """
    per_upload = points.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    distinct = points.groupBy("upload_id", "seq").agg(
        F.max("curve_id").alias("curve_id"), F.first("time").alias("time"), F.first("flux").alias("flux"))
    has_time = distinct.groupBy("upload_id").agg((F.count("time") > 0).alias("_has_time"))
    d = distinct.join(has_time, "upload_id")
    kept = (F.col("time").isNotNull() & ~F.isnan("time") | ~F.col("_has_time")) & is_finite(F.col("flux"))
    kept_time = F.when(F.col("_has_time"), F.col("time")).otherwise(F.col("seq").cast("double"))
    d = d.withColumn("_kept", kept).withColumn("_kt", kept_time)
    per_point = d.groupBy("upload_id").agg(
        F.max("curve_id").alias("curve_id"),
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("_has_time") & F.col("time").isNull()).alias("no_time"),
        F.count_if(~is_finite(F.col("flux"))).alias("bad_flux"),
        F.count_if(F.col("_kept")).alias("kept"))
    ties = (d.where("_kept").groupBy("upload_id", "_kt").agg(F.count(F.lit(1)).alias("_c"))
            .groupBy("upload_id").agg(F.sum(F.when(F.col("_c") > 1, F.col("_c")).otherwise(0)).alias("tied")))
    return per_point.join(per_upload, "upload_id").join(ties, "upload_id", "left").select(
        "upload_id", "curve_id", "rows", (F.col("rows") - F.col("points")).alias("repeated"),
        "points", "no_time", "bad_flux", "kept", F.coalesce(F.col("tied"), F.lit(0)).cast("long").alias("tied"),
        "first_received", "last_received")


def with_fallback(versions: DataFrame, summaries: DataFrame) -> DataFrame:
    """Left-join summaries to ``(curve_id, upload_id)`` rows; a version without a
    clean point gets detected false, confidence 0.0 and null statistics."""
    s = summaries.drop("curve_id")
    out = versions.join(s, "upload_id", "left")
    missing = F.col("count").isNull()
    return out.select(
        "curve_id", "upload_id",
        F.when(missing, F.lit(False)).otherwise(F.col("detected")).alias("detected"),
        F.when(missing, F.lit(0.0)).otherwise(F.col("detection_confidence")).alias("detection_confidence"),
        "min_flux", "avg_flux", "count", "estimated_period", "transit_depth", "transit_duration")


def current_summaries(points: DataFrame, det: Detector) -> DataFrame:
    """One summary per star for its latest version (fallback row when it has no clean point)."""
    versions = curves.current_versions(points)
    return with_fallback(versions, curve_summary(curves.clean_points(points, versions), det))
