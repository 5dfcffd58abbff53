"""Jobs over submitted raw files: validation, parsing, ingestion and analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.functions.columns import is_finite
from starflux.operators import curves, detector, ranking, summary
from starflux.session import ensure_checkpoint_dir, store_dir, work_dir
from starflux.sources import store, tables, uploads


def _files(spark: SparkSession, root: str) -> DataFrame:
    return tables.upload_files(spark, root)


def validate_files(spark: SparkSession, root: str) -> DataFrame:
    """Accepted flag and rejection reason of every submitted file."""
    return uploads.validate_files(_files(spark, root))


def read_curves(spark: SparkSession, root: str) -> DataFrame:
    """Points of every accepted file, columns bound by header name."""
    return uploads.read_curves(_files(spark, root))


def ingest_files(files: DataFrame, base_points: DataFrame, store_path: str) -> DataFrame:
    """Validate, parse and add each new accepted file as a curve version.

    Layout under ``store_path``: ``points`` (with the ``file_id`` each version
    came from) and ``quarantine`` (rejected files
    and their reason). Files already in the store are skipped, so a rerun adds
    nothing; a failed run leaves no partial version because each table is
    written by one job. New versions are numbered upwards from the largest
    existing id in the order of their file ids.
    Returns one row per file with its counts.
    """
    spark = files.sparkSession
    checked = uploads.checked_files(files)
    points = uploads.parse_points(checked, fill_time=True)
    kept = is_finite(F.col("time")) & is_finite(F.col("flux"))
    counts = points.groupBy("file_id").agg(F.count_if(kept).alias("n_kept"))
    report = checked.join(counts, "file_id", "left").select(
        "file_id", "curve_id", "ok", "reason",
        F.when(F.col("ok"), F.size("data").cast("long")).alias("n_points"),
        F.when(F.col("ok"), F.coalesce(F.col("n_kept"), F.lit(0)).cast("long")).alias("n_kept"))

    points_path, quarantine_path = f"{store_path}/points", f"{store_path}/quarantine"
    stored = spark.read.parquet(points_path) if store.path_exists(spark, points_path) else None
    accepted = checked.where(F.col("ok") & (F.size("data") > 0)).select("file_id")
    if stored is not None:
        accepted = accepted.join(stored.select("file_id").distinct(), "file_id", "left_anti")
    if accepted.take(1):
        top = base_points.agg(F.max("upload_id")).first()[0] or 0
        if stored is not None:
            top = max(top, stored.agg(F.max("upload_id")).first()[0] or 0)
        numbered = ranking.rank_within(accepted.withColumn("all", F.lit(1)), "all", ["file_id"])
        fresh = points.join(numbered, "file_id").select(
            (F.lit(top + 1) + F.col("rank")).alias("upload_id"),
            "curve_id", "seq", "time", "flux", F.col("uploaded_at").alias("received_at"), "file_id")
        fresh.write.mode("append").parquet(points_path)

    rejected = checked.where(~F.col("ok")).select("file_id", "file_name", "reason", "uploaded_at")
    if store.path_exists(spark, quarantine_path):
        rejected = rejected.join(spark.read.parquet(quarantine_path).select("file_id"), "file_id", "left_anti")
    if rejected.limit(1).count():
        rejected.write.mode("append").parquet(quarantine_path)
    return report


def ingest_upload_files(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the submitted files into the curve store under the shared folder."""
    base = tables.read_table(spark, root, "curve_points", "upload_id")
    return ingest_files(_files(spark, root), base, store_dir(spark, "ingested", root))


def analyze_files(files: DataFrame, det: detector.Detector, store_path: str | None = None) -> DataFrame:
    """Verdict-page values for every submitted file.

    Each accepted file is one curve (its ``file_id`` is the version key).
    Files without a clean point get reason 'no_points'; rejected files keep
    their reason; both have null summary columns. When ``store_path`` is
    given, the cleaned curves are stored there, partitioned by file.
    """
    checked = uploads.checked_files(files)
    points = uploads.parse_points(checked, fill_time=True).withColumnRenamed("file_id", "upload_id")
    clean = curves.order_points(points)
    if store_path is not None:
        store.write_versions(clean, store_path)
    s = summary.curve_summary(clean, det).drop("curve_id").withColumnRenamed("upload_id", "file_id")
    out = checked.select("file_id", "ok", "reason").join(s, "file_id", "left")
    reason = F.when(F.col("ok") & F.col("count").isNull(), F.lit(uploads.NO_POINTS)).otherwise(F.col("reason"))
    good = F.col("ok") & F.col("count").isNotNull()
    result = F.when(good, F.when(F.col("detected"), F.lit(detector.DETECTED_TEXT))
                    .otherwise(F.lit(detector.NOT_DETECTED_TEXT)))
    cols = ["detected", "detection_confidence", "min_flux", "avg_flux", "count", "estimated_period",
            "transit_depth", "transit_duration"]
    return out.select("file_id", "ok", reason.alias("reason"), result.alias("result"),
                      *[F.when(good, F.col(c)).alias(c) for c in cols])


def analyze_upload_files(spark: SparkSession, root: str) -> DataFrame:
    """Validate, parse, clean, score and summarise every submitted file."""
    det = detector.load_detector(tables.detectors(spark, root))
    return analyze_files(_files(spark, root), det, work_dir(spark, "analyzed-files"))


def default_curves(stars: DataFrame) -> DataFrame:
    """A made curve with one transit for each ``curve_id``: 200 points, a tenth of a day apart."""
    number = F.col("seq")
    numbered = stars.select("curve_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(199).cast("long"))).alias("seq"))
    return numbered.select("curve_id", "seq", (number / 10.0).alias("time"),
                           F.when(number.between(80, 100), 0.996).otherwise(1.0).alias("flux"))


def choose_current(files: DataFrame, points: DataFrame) -> DataFrame:
    """Which curve is each star's current one: ``curve_id, source, file_id, upload_id``.

    The newest readable file comes first, then the latest stored version; a star
    that has only rejected files gets the default curve.
    """
    checked = uploads.checked_files(files).where("curve_id IS NOT NULL")
    newest = checked.groupBy("curve_id").agg(F.max(F.when(F.col("ok"), F.struct("uploaded_at", "file_id"))).alias("f"))
    both = newest.select("curve_id", "f.file_id").join(curves.current_versions(points), "curve_id", "full")
    is_file = F.col("file_id").isNotNull()
    return both.select(
        "curve_id", F.when(is_file, "file").when(F.col("upload_id").isNotNull(), "version").otherwise("default")
        .alias("source"), "file_id", F.when(~is_file, F.col("upload_id")).alias("upload_id"))


def publish_files(files: DataFrame, points: DataFrame, det: detector.Detector, store_path: str) -> DataFrame:
    """Take in new files and bring every star's current curve and summary up to date.

    Under ``store_path`` are the ingested and the rejected files (see
    ``ingest_files``), ``curves`` with each star's current clean curve (its key
    ``upload_id`` holds the star's id) and ``summaries``. Returns the summaries of
    all stars in ``files`` and ``points``. A second run changes nothing.
    """
    spark = files.sparkSession
    ingest_files(files, points.select("upload_id"), f"{store_path}/ingested")
    ensure_checkpoint_dir(spark)
    current = choose_current(files, points).checkpoint(eager=True)
    columns = ["upload_id", "curve_id", "seq", "time", "flux"]
    versions = current.where("source = 'version'").select("upload_id", "curve_id")
    clean = curves.valid_points(points, versions).select(*columns).unionByName(
        default_curves(current.where("source = 'default'")).withColumn("upload_id", F.col("curve_id")))
    if store.path_exists(spark, f"{store_path}/ingested/points"):
        taken = spark.read.parquet(f"{store_path}/ingested/points").join(
            current.where("source = 'file'").select("file_id"), "file_id", "left_semi")
        clean = clean.unionByName(curves.order_points(taken).select(*columns))
    stars = current.select("curve_id", F.col("curve_id").alias("upload_id"))
    curve_path, summary_path = f"{store_path}/curves", f"{store_path}/summaries"
    store.write_versions(clean.withColumn("upload_id", F.col("curve_id")), curve_path, versions=stars)

    stored = store.read_versions(spark, curve_path).join(stars, ["upload_id", "curve_id"], "left_semi")
    fresh = summary.with_fallback(stars, summary.curve_summary(curves.clean_points(stored), det))
    fresh = current.join(fresh.drop("upload_id"), "curve_id")
    fresh = fresh.withColumn("basis", F.xxhash64(*fresh.columns)).checkpoint(eager=True)
    changed, kept = fresh, store.read_keyed(spark, summary_path)
    if kept is not None:
        changed = fresh.join(kept.select("curve_id", "basis"), ["curve_id", "basis"], "left_anti")
    if changed.take(1):
        store.upsert(changed, summary_path, "curve_id")
    return fresh.drop("basis")


def publish_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every star's current curve, taken from files, stored versions or a default, with its summary."""
    return publish_files(_files(spark, root), tables.curve_points(spark, root),
                         detector.load_detector(tables.detectors(spark, root)),
                         store_dir(spark, "published", root))
