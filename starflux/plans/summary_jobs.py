"""Jobs that keep stores or combine summaries with the catalog and requests.

Stores live under the shared folder named by ``spark.checkpoint.dir``; each is
keyed by the folder of the input tables, so different inputs never mix.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.functions.columns import utc_date
from starflux.operators import catalog as cat
from starflux.operators import curves, detector, reports, summary
from starflux.plans import catalog_jobs, curve_jobs, photometry_jobs
from starflux.session import ensure_checkpoint_dir, store_dir, work_dir
from starflux.sources import store, tables
from starflux.sources.catalog import read_catalog
from starflux.sources.detector_store import known_detectors, save_detector

# Stamp printed on reports when no generation time is given, so reruns give identical lines.
REPORT_TIME = dt.datetime(2026, 7, 1, 0, 0, 0)
SUMMARY_COLUMNS = ("curve_id", "upload_id", "detected", "detection_confidence", "min_flux", "avg_flux",
                   "count", "estimated_period", "transit_depth", "transit_duration")


def _points(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "curve_points", "upload_id", "curve_id", "seq", "time", "flux")


def _detector(spark: SparkSession, root: str, model_id: str = detector.DEFAULT_MODEL_ID) -> detector.Detector:
    return detector.load_detector(tables.detectors(spark, root), model_id)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_catalog(spark, tables.table_path(root, "koi_catalog"))


def refresh_summaries(points: DataFrame, det: detector.Detector, store_path: str) -> DataFrame:
    """Bring the stored per-star summaries up to date and return those of the stars in ``points``.

    ``basis`` is a checksum of what a summary rests on: the current version, its
    points and the detector. Only stars whose stored basis is missing or differs
    are recomputed (their points are selected by a semi-join before cleaning) and
    upserted by ``curve_id``, so the result is the one a new store would give.
    """
    spark = points.sparkSession
    content = points.groupBy("curve_id", "upload_id").agg(
        F.sum(F.xxhash64("seq", "time", "flux").cast("decimal(38,0)")).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    numbers = [F.lit(float(x)) for x in (det.mean, det.scale, det.coef, det.intercept)]
    cur = curves.current_versions(points).join(content, ["curve_id", "upload_id"]).select(
        "curve_id", "upload_id", F.xxhash64("upload_id", F.col("_sum").cast("string"), "_n", *numbers).alias("basis"))
    ensure_checkpoint_dir(spark)
    cur = cur.checkpoint(eager=True)
    stored = store.read_keyed(spark, store_path)
    stale = cur
    if stored is not None:
        stale = cur.join(stored.select("curve_id", "basis"), ["curve_id", "basis"], "left_anti")
    if stale.take(1):
        clean = curves.clean_points(points, stale.select("upload_id", "curve_id"))
        fresh = summary.with_fallback(stale, summary.curve_summary(clean, det))
        store.upsert(fresh.join(stale.select("curve_id", "basis"), "curve_id"), store_path, "curve_id")
    kept = store.read_keyed(spark, store_path)
    return kept.join(cur.select("curve_id"), "curve_id", "left_semi").select(*SUMMARY_COLUMNS)


def refresh_current_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Up-to-date summary of each star's latest version, kept in a summary store."""
    return refresh_summaries(_points(spark, root), _detector(spark, root),
                             store_dir(spark, "star_summaries", root))


def current_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The per-star current summaries (same rows as the store holds)."""
    return summary.current_summaries(_points(spark, root), _detector(spark, root)).select(*SUMMARY_COLUMNS)


def export_json(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Current star summaries as JSON records with explicit nulls, also written as JSON lines.

    The lines go to the folder ``path``, which must not exist yet (default: one in the shared work folder).
    """
    rows = refresh_current_summaries(spark, root).drop("upload_id")
    store.export_json(rows, path or work_dir(spark, "summaries-json"))
    return store.json_records(rows, "curve_id")


def write_curves(spark: SparkSession, root: str) -> DataFrame:
    """Store every version's clean curve (replacing those versions) and read it back."""
    path = store_dir(spark, "curve_versions", root)
    points = _points(spark, root)
    store.write_versions(curves.valid_points(points), path,
                         versions=points.select("upload_id", "curve_id").distinct())
    return store.read_versions(spark, path)


def train_or_load(detectors: DataFrame, training: Callable[[], DataFrame], model_id: str,
                  store_path: str) -> DataFrame:
    """Reuse a complete stored detector, else fit one on the points ``training`` gives and store it.

    Stored detectors are the given table plus the store at ``store_path``; a
    row with a missing number counts as absent. A fitted detector is appended,
    never replacing a complete one.
    """
    spark = detectors.sparkSession
    hit = known_detectors(detectors, store_path).where(F.col("model_id") == model_id).collect()
    if hit:
        r = hit[0]
        return spark.createDataFrame([(r["model_id"], r["mean"], r["scale"], r["coef"], r["intercept"], False)],
                                     "model_id string, mean double, scale double, coef double, "
                                     "intercept double, trained boolean")
    det = detector.fit_detector(training(), model_id=model_id)
    save_detector(spark, det, store_path)
    return det.to_df(spark).withColumn("trained", F.lit(True))


def train_or_load_detector(spark: SparkSession, root: str,
                           model_id: str = detector.DEFAULT_MODEL_ID) -> DataFrame:
    """The stored detector ``model_id`` when complete, otherwise a newly trained one."""
    def training() -> DataFrame:
        return detector.relative_flux(curves.valid_points(_points(spark, root)))

    return train_or_load(tables.detectors(spark, root), training, model_id,
                         store_dir(spark, "fitted_detectors", root))


def retrain_and_rescore(spark: SparkSession, root: str, model_id: str = "retrained") -> DataFrame:
    """Fit and store a new detector, and score every star's current curve with it and with the one in use."""
    path = store_dir(spark, "fitted_detectors", root)
    save_detector(spark, detector.fit_detector(curve_jobs.training_set(spark, root), model_id), path)
    new = detector.load_detector(known_detectors(tables.detectors(spark, root), path), model_id)
    old = _detector(spark, root).proba(F.col("flux"))
    scored = detector.relative_flux(curve_jobs.current_valid(spark, root).withColumn("_old", old))
    return scored.groupBy("curve_id", "upload_id").agg(
        (F.avg("_old") * 100.0).alias("old_confidence"),
        (F.avg(new.proba(F.col("flux"))) * 100.0).alias("new_confidence")).select(
        "curve_id", "upload_id", "old_confidence",
        (F.col("old_confidence") >= detector.DEFAULT_THRESHOLD).alias("old_detected"), "new_confidence",
        (F.col("new_confidence") >= detector.DEFAULT_THRESHOLD).alias("new_detected"))


def interpret(spark: SparkSession, root: str) -> DataFrame:
    """Plain-language interpretation of each star's current summary."""
    return reports.interpret(refresh_current_summaries(spark, root))


def analysis_report(spark: SparkSession, root: str, generated_at=REPORT_TIME) -> DataFrame:
    """Numbered report lines of every uploaded version's summary."""
    s = summary.curve_summary(curves.clean_points(_points(spark, root)), _detector(spark, root))
    return reports.analysis_report(s, generated_at, key="upload_id")


def current_analysis_reports(spark: SparkSession, root: str, generated_at=REPORT_TIME) -> DataFrame:
    """Report lines of every star's current summary, kept in a report table.

    The table holds each star's lines with a checksum of the summary they
    describe; only stars whose summary differs are upserted.
    """
    s = refresh_current_summaries(spark, root)
    lines = reports.analysis_report(s, generated_at, key="curve_id")
    path = store_dir(spark, "star_reports", root)
    stored = store.read_keyed(spark, path)
    changed = s.select("curve_id", F.xxhash64(*SUMMARY_COLUMNS).alias("basis"))
    if stored is not None:
        changed = changed.join(stored.select("curve_id", "basis"), ["curve_id", "basis"], "left_anti")
    if changed.take(1):
        per_star = (lines.join(changed, "curve_id").groupBy("curve_id", "basis")
                    .agg(F.sort_array(F.collect_list(F.struct("line_no", "label", "text"))).alias("lines")))
        store.upsert(per_star, path, "curve_id")
    return lines


def catalog_period_match(spark: SparkSession, root: str) -> DataFrame:
    """Each star's estimated period against the periods of its catalog entries."""
    s = refresh_current_summaries(spark, root).where(F.col("estimated_period").isNotNull())
    c = _catalog(spark, root).where(F.col("koi_period").isNotNull() & (F.col("koi_period") != 0)).select(
        F.col("kepid").alias("curve_id"), "row_id", "koi_period")
    return s.join(c, "curve_id").select(
        "curve_id", "row_id", "estimated_period", "koi_period",
        (F.col("estimated_period") / F.col("koi_period")).alias("ratio"))


def detections_without_koi(spark: SparkSession, root: str) -> DataFrame:
    """Stars detected or showing a period that have no confirmed or candidate entry."""
    s = refresh_current_summaries(spark, root).where(
        F.col("detected") | F.col("estimated_period").isNotNull())
    counts = cat.star_counts(_catalog(spark, root)).withColumnRenamed("kepid", "curve_id")
    out = s.join(counts, "curve_id", "left")
    return out.where(F.coalesce(F.col("confirmed") + F.col("candidates"), F.lit(0)) == 0).select(
        "curve_id", "detected", "detection_confidence", "estimated_period",
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("catalog_rows"))


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per request kind: requests, answered and unanswered."""
    req = tables.lookup_requests(spark, root).select("request_id", "kind")
    search = catalog_jobs.search_catalog_batch(spark, root).select("request_id").distinct()
    star = catalog_jobs.lookup_stars(spark, root).where("found").select("request_id")
    kepler = photometry_jobs.kepler_lightcurve_answers(spark, root).where(F.col("status") == "ok").select(
        "request_id")
    answered = search.unionByName(star).unionByName(kepler)
    return reports.request_outcomes(req, answered)


def approx_flux_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate flux deciles of every version (rank error about n / accuracy).

    ``percentile_approx`` merges per-partition sketches, so a hot version is
    aggregated in parallel instead of in one task.
    """
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    clean = curves.valid_points(_points(spark, root))
    agg = clean.groupBy("upload_id").agg(F.percentile_approx("flux", qs, accuracy).alias("_v"))
    return agg.select("upload_id", F.posexplode("_v").alias("_i", "value")).select(
        "upload_id", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "value")


def approx_baseline(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 0.8 quantile and baseline of every version, from sketches."""
    clean = curves.valid_points(_points(spark, root))
    upper = clean.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("flux", 0.8, accuracy).alias("upper_q"))
    top = clean.join(upper, "upload_id").where(F.col("flux") >= F.col("upper_q"))
    base = top.groupBy("upload_id").agg(F.percentile_approx("flux", 0.5, accuracy).alias("baseline"))
    return upper.join(base, "upload_id").select("upload_id", "n", "upper_q", "baseline")


def approx_distinct_stars(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of arrival: approximate distinct stars and versions, exact rows."""
    pts = tables.read_table(spark, root, "curve_points", "curve_id", "upload_id", "received_at")
    return pts.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.approx_count_distinct("curve_id", rsd).alias("stars"),
        F.approx_count_distinct("upload_id", rsd).alias("versions"),
        F.count(F.lit(1)).alias("rows"))
