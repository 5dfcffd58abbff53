"""Jobs over uploaded curve versions: cleaning, transits, detection and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflux.operators import curves, detector, ranking, summary, transits
from starflux.sources import tables


def _points(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "curve_points",
                             "upload_id", "curve_id", "seq", "time", "flux")


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return curves.valid_points(_points(spark, root))


def current_valid(spark: SparkSession, root: str) -> DataFrame:
    """Clean points of each star's latest version, without their positions."""
    points = _points(spark, root)
    return curves.valid_points(points, curves.current_versions(points))


def _annotated(spark: SparkSession, root: str) -> DataFrame:
    return transits.annotate_dips(clean_curves(spark, root))


def _summaries(spark: SparkSession, root: str) -> DataFrame:
    return summary.curve_summary(clean_curves(spark, root), _detector(spark, root))


def _detector(spark: SparkSession, root: str, model_id: str = detector.DEFAULT_MODEL_ID):
    return detector.load_detector(tables.detectors(spark, root), model_id)


def clean_curves(spark: SparkSession, root: str) -> DataFrame:
    """Clean, ordered points of every uploaded version."""
    return curves.clean_points(_points(spark, root))


def fill_time(spark: SparkSession, root: str) -> DataFrame:
    """Distinct points with a time axis filled for versions that had none."""
    return curves.timed_points(_points(spark, root))


def current_curves(spark: SparkSession, root: str) -> DataFrame:
    """Clean points of each star's latest version."""
    points = _points(spark, root)
    return curves.clean_points(points, curves.current_versions(points))


def current_annotated(spark: SparkSession, root: str) -> DataFrame:
    """Clean points of each star's latest version with threshold, flag and dip number."""
    return transits.annotate_dips(current_curves(spark, root))


def nan_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Every stored point with NaN time or flux replaced by null."""
    return curves.nan_to_null_points(tables.curve_points(spark, root))


def inject_transit(spark: SparkSession, root: str) -> DataFrame:
    """Clean curves with a synthetic box transit between times 8 and 10."""
    return curves.inject_transit(_valid(spark, root))


def estimate_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Per version: point count, 0.8 quantile of flux and the baseline above it."""
    return transits.estimate_baseline(_valid(spark, root))


def estimate_noise(spark: SparkSession, root: str) -> DataFrame:
    """Per version: noise of the brightest fifth of points."""
    return transits.estimate_noise(_valid(spark, root))


def flag_dips(spark: SparkSession, root: str) -> DataFrame:
    """Per point: threshold and below flag, for versions of 10 points or more."""
    return transits.flag_dips(clean_curves(spark, root))


def segment_dips(spark: SparkSession, root: str) -> DataFrame:
    """Below-threshold points numbered by dip."""
    return transits.segment_dips(_annotated(spark, root))


def measure_dips(spark: SparkSession, root: str) -> DataFrame:
    """One row per dip with start, end, center, duration and depth."""
    return transits.measure_dips(_annotated(spark, root))


def transit_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Per version: transit period, depth and duration."""
    return transits.transit_parameters(clean_curves(spark, root))


def curve_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per version: verdict, confidence, flux statistics and transit parameters."""
    return _summaries(spark, root)


def flux_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per version: mean, min, max and population std of clean flux."""
    return summary.flux_stats(_valid(spark, root))


def time_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per version: clean point count and time range."""
    return summary.time_coverage(_valid(spark, root))


def upload_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per version: repeated rows, missing times, bad flux, kept and tied points."""
    pts = tables.read_table(spark, root, "curve_points",
                            "upload_id", "curve_id", "seq", "time", "flux", "received_at")
    return summary.upload_quality_report(pts)


def scale_flux(spark: SparkSession, root: str) -> DataFrame:
    """Per clean point: flux standardised with the stored detector's statistics."""
    return detector.scale_flux(_valid(spark, root), _detector(spark, root))


def score_points(spark: SparkSession, root: str) -> DataFrame:
    """Per clean point: transit probability under the stored detector."""
    return detector.score_points(_valid(spark, root), _detector(spark, root))


def detect(spark: SparkSession, root: str) -> DataFrame:
    """Per version: confidence and verdict under the stored detector."""
    return detector.detect(_valid(spark, root), _detector(spark, root))


def detect_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Detected versions at each confidence threshold 0, 5, ..., 100.

    One aggregation computes all 21 counts at once; no per-threshold copies.
    """
    conf = detector.detect(_valid(spark, root), _detector(spark, root)).select("detection_confidence")
    thresholds = list(range(0, 101, 5))
    counts = conf.agg(F.count("detection_confidence").alias("_all"),
                      *[F.count_if(F.col("detection_confidence") >= t).alias(f"t{t}") for t in thresholds])
    stacked = ", ".join(f"{t}, t{t}" for t in thresholds)
    return counts.selectExpr(f"stack({len(thresholds)}, {stacked}) AS (threshold, n_uploads)", "_all").select(
        F.col("threshold").cast("int"), F.col("n_uploads").cast("long"),
        F.try_divide(F.col("n_uploads").cast("double"), F.col("_all").cast("double")).alias("share"))


def detector_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per stored detector: stars flagged on their current curve and mean confidence.

    Each detector is a handful of literals, so all detectors score the same
    scan of current points in one aggregation (one column per detector).
    """
    dets = detector.all_detectors(tables.detectors(spark, root))
    cur = current_valid(spark, root)
    per_star = cur.groupBy("curve_id").agg(
        *[(F.avg(d.proba(F.col("flux"))) * 100.0).alias(f"c{i}") for i, d in enumerate(dets)])
    aggs = []
    for i, _ in enumerate(dets):
        aggs += [F.count(f"c{i}").alias(f"n{i}"), F.count_if(F.col(f"c{i}") >= 50.0).alias(f"d{i}"),
                 F.avg(f"c{i}").alias(f"m{i}")]
    rows = per_star.agg(*aggs)
    per_detector = F.array(*[
        F.struct(F.lit(d.model_id).alias("model_id"), F.col(f"n{i}").alias("n_curves"),
                 F.col(f"d{i}").alias("n_detected"), F.col(f"m{i}").alias("mean_confidence"))
        for i, d in enumerate(dets)])
    result = rows.select(F.inline(per_detector))
    all_ids = tables.detectors(spark, root).select("model_id")
    return all_ids.join(result, "model_id", "left").select(
        "model_id",
        F.coalesce(F.col("n_curves"), F.lit(0)).cast("long").alias("n_curves"),
        F.coalesce(F.col("n_detected"), F.lit(0)).cast("long").alias("n_detected"),
        F.col("mean_confidence").cast("double"))


def curve_preview(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    """First ``n`` clean points of each version with the average of those points."""
    pts = ranking.first_within(_valid(spark, root), "upload_id", ["time", "seq"], n, "pos")
    w = Window.partitionBy("upload_id")
    return pts.select("upload_id", "pos", "time", "flux", F.avg("flux").over(w).alias("avg_line"))


def current_curve_previews(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    """First ``n`` clean points of each star's current curve with their average."""
    pts = ranking.first_within(current_valid(spark, root), "curve_id", ["time", "seq"], n, "pos")
    w = Window.partitionBy("curve_id")
    return pts.select("curve_id", "pos", "time", "flux", F.avg("flux").over(w).alias("avg_line"))


def version_verdict_changes(spark: SparkSession, root: str) -> DataFrame:
    """Versions whose verdict differs from the star's previous summarised version."""
    s = _summaries(spark, root)
    w = Window.partitionBy("curve_id").orderBy("upload_id")
    s = s.select("curve_id", "upload_id", "detected", "detection_confidence",
                 F.lag("upload_id").over(w).alias("previous_upload_id"),
                 F.lag("detected").over(w).alias("_prev_detected"),
                 F.lag("detection_confidence").over(w).alias("previous_confidence"))
    return s.where(F.col("previous_upload_id").isNotNull() & (F.col("detected") != F.col("_prev_detected"))).select(
        "curve_id", "upload_id", "previous_upload_id", "detected", "detection_confidence",
        "previous_confidence")


def label_points(spark: SparkSession, root: str) -> DataFrame:
    """Training points with their rule label."""
    return detector.label_points(_valid(spark, root))


def fit_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Training mean and population spread of clean flux."""
    return detector.fit_scaler(_valid(spark, root))


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Training points: all clean points, flux divided by their version's median."""
    return detector.relative_flux(_valid(spark, root))


def fit_detector(spark: SparkSession, root: str, model_id: str = "fitted") -> DataFrame:
    """Train the logistic detector on the clean points of all versions, each scaled by its median flux."""
    det = detector.fit_detector(training_set(spark, root), model_id=model_id)
    return det.to_df(spark)


def curve_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Interruptions of every version: steps over five times its median step."""
    return curves.curve_gaps(_points(spark, root))
