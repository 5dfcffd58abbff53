"""Jobs over pixel products: photometry, pixel-curve profiles and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.functions.columns import trim_ws
from starflux.operators import catalog as cat
from starflux.operators import curves, large_products as lp, photometry as ph, ranking, reports
from starflux.session import ensure_checkpoint_dir, large_product_cadences, work_dir
from starflux.sources import store, tables
from starflux.sources.catalog import read_catalog

PROFILE_COLUMNS = ("star_id", "found", "ra", "dec", "magnitude", "data_points", "time_start", "time_end",
                   "total", "confirmed", "candidates", "mean", "min", "max", "std", "times", "fluxes")


def _pixels(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "target_pixels", *ph.PIXEL_COLUMNS)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_catalog(spark, tables.table_path(root, "koi_catalog"))


def _star_ids(spark: SparkSession, root: str) -> DataFrame:
    req = tables.lookup_requests(spark, root).where(F.col("kind") == "kepler")
    return cat.parse_star_ids(req)


def mask_quality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pixel rows of exposures with good quality flags."""
    return ph.mask_quality(_pixels(spark, root))


def aperture_photometry(spark: SparkSession, root: str) -> DataFrame:
    """Per exposure, the summed flux of the aperture pixels."""
    return ph.aperture_photometry(ph.mask_quality(_pixels(spark, root)))


def remove_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Exposures kept by iterative five-sigma clipping, with the final bounds."""
    pixels = _pixels(spark, root)
    ids = lp.large_product_ids(pixels, large_product_cadences(spark))
    curve = ph.aperture_photometry(ph.mask_quality(pixels))
    return lp.remove_outliers(curve, ids).select(
        "product_id", "cadence", "time", "flux", "lower", "upper")


def normalize_flux(spark: SparkSession, root: str) -> DataFrame:
    """Clipped exposures divided by the product's median flux."""
    pixels = _pixels(spark, root)
    return lp.pixel_curves(pixels, lp.large_product_ids(pixels, large_product_cadences(spark)))


def curve_series(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the first 500 normalised points as arrays and the curve mean."""
    pixels = _pixels(spark, root)
    ids = lp.large_product_ids(pixels, large_product_cadences(spark))
    fp = lp.first_points(lp.pixel_curves(pixels, ids), 500, ids)
    return fp.select("product_id", "times", "fluxes", F.col("mean").alias("avg_line"))


def select_product(spark: SparkSession, root: str) -> DataFrame:
    """Per requested star id, its first Kepler pixel product."""
    return ph.select_product(tables.target_products(spark, root), _star_ids(spark, root))


def pixel_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product: flagged, repeated, missing, empty and clipped exposure counts."""
    pixels = _pixels(spark, root)
    ids = lp.large_product_ids(pixels, large_product_cadences(spark))
    return ph.pixel_quality_summary(pixels, bounds=lambda c: lp.clip_bounds(c, ids))


def profiles_for(spark: SparkSession, root: str, star_ids: DataFrame, n: int = 500) -> DataFrame:
    """Pixel-derived profile of each distinct star id.

    Only the chosen products' pixels enter the photometry (a semi-join before
    the per-exposure aggregation), so unrequested products cost only the scan.
    """
    products = tables.target_products(spark, root)
    chosen = ph.select_product(products, star_ids)
    pids = chosen.where("found").select("product_id")
    stored = _pixels(spark, root)
    ids = lp.large_product_ids(stored, large_product_cadences(spark))
    pixels = stored.join(pids, "product_id", "left_semi")
    stats = lp.first_points(lp.pixel_curves(pixels, ids), n, ids)
    meta = products.select("product_id", "ra", "dec", ph.parse_magnitude(F.col("magnitude")).alias("magnitude"))
    counts = cat.star_counts(_catalog(spark, root)).withColumnRenamed("kepid", "star_id")
    found = F.col("found")
    out = (chosen.join(meta, "product_id", "left").join(stats, "product_id", "left")
           .join(counts, "star_id", "left"))
    when_found = (lambda c, default=None: F.when(found, F.coalesce(F.col(c), F.lit(default))
                                                 if default is not None else F.col(c)))
    return out.select(
        "star_id", "found",
        when_found("ra").alias("ra"), when_found("dec").alias("dec"), when_found("magnitude").alias("magnitude"),
        when_found("data_points", 0).cast("long").alias("data_points"),
        when_found("time_start").alias("time_start"), when_found("time_end").alias("time_end"),
        when_found("total", 0).cast("long").alias("total"),
        when_found("confirmed", 0).cast("long").alias("confirmed"),
        when_found("candidates", 0).cast("long").alias("candidates"),
        when_found("mean").alias("mean"), when_found("min").alias("min"), when_found("max").alias("max"),
        when_found("std").alias("std"),
        F.when(found, F.coalesce(F.col("times"), F.array().cast("array<double>"))).alias("times"),
        F.when(found, F.coalesce(F.col("fluxes"), F.array().cast("array<double>"))).alias("fluxes"))


def pixels_to_profile(spark: SparkSession, root: str) -> DataFrame:
    """Pixel-derived profile of every star id typed in a pixel-curve request."""
    return profiles_for(spark, root, _star_ids(spark, root))


def profile_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Display texts of every found pixel-derived profile."""
    return reports.profile_sheet(pixels_to_profile(spark, root).where("found"))


def kepler_lightcurve_answers(spark: SparkSession, root: str) -> DataFrame:
    """Every pixel-curve request answered: status and the profile when found."""
    req = _star_ids(spark, root)
    profiles = profiles_for(spark, root, req)
    joined = req.join(profiles, "star_id", "left")
    blank = trim_ws(F.col("query"))
    status = (F.when(blank.isNull() | (blank == ""), F.lit("no_id"))
              .when(F.col("star_id").isNull() | ~F.coalesce(F.col("found"), F.lit(False)), F.lit("no_data"))
              .otherwise(F.lit("ok")))
    joined = joined.withColumn("status", status)
    ok = F.col("status") == "ok"
    cols = ["data_points", "total", "confirmed", "candidates", "mean", "std", "times", "fluxes"]
    return joined.select("request_id", "star_id", "status", *[F.when(ok, F.col(c)).alias(c) for c in cols])


def kepler_lightcurve_requests(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Answers to pixel-curve requests; each answer is also written as a JSON line.

    The lines go to the folder ``path``, which must not exist yet (default: one in the shared work folder).
    """
    ensure_checkpoint_dir(spark)
    answers = kepler_lightcurve_answers(spark, root).checkpoint()
    store.export_json(answers, path or work_dir(spark, "kepler-answers"))
    return answers


def star_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every star with a current uploaded curve."""
    pts = tables.read_table(spark, root, "curve_points", "upload_id", "curve_id", "seq", "time", "flux")
    cur = curves.valid_points(pts, curves.current_versions(pts))
    stats = cur.groupBy("curve_id").agg(
        F.count(F.lit(1)).alias("data_points"), F.min("time").alias("time_start"),
        F.max("time").alias("time_end"), F.avg("flux").alias("mean"), F.min("flux").alias("min"),
        F.max("flux").alias("max"), F.stddev_pop("flux").alias("std"))
    products = tables.target_products(spark, root)
    firsts = ph.first_products(products).join(
        products.select("product_id", "ra", "dec", ph.parse_magnitude(F.col("magnitude")).alias("magnitude")),
        "product_id").withColumnRenamed("kepid", "curve_id")
    counts = cat.star_counts(_catalog(spark, root)).withColumnRenamed("kepid", "curve_id")
    out = stats.join(firsts, "curve_id", "left").join(counts, "curve_id", "left")
    return out.select(
        "curve_id", "ra", "dec", "magnitude", "data_points", "time_start", "time_end",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("total", "confirmed", "candidates")],
        "mean", "min", "max", "std")


def pixel_upload_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per star: scatter of its pixel-derived curve against its current uploaded curve."""
    products = tables.target_products(spark, root)
    pids = ph.first_products(products).select("product_id")
    stored = _pixels(spark, root)
    ids = lp.large_product_ids(stored, large_product_cadences(spark))
    pixels = stored.join(pids, "product_id", "left_semi")
    px = lp.pixel_curves(pixels, ids).groupBy("kepid").agg(
        F.count("flux").alias("pixel_points"), F.stddev_pop("flux").alias("pixel_std"))
    pts = tables.read_table(spark, root, "curve_points", "upload_id", "curve_id", "seq", "time", "flux")
    cur = curves.valid_points(pts, curves.current_versions(pts))
    med = ranking.exact_median(cur, "upload_id", "flux", "_med")
    rel = cur.join(med, "upload_id").select(
        "curve_id", F.when(F.col("_med") != 0, F.col("flux") / F.col("_med")).alias("rel"))
    up = rel.groupBy("curve_id").agg(F.count(F.lit(1)).alias("upload_points"),
                                     F.stddev_pop("rel").alias("upload_std"))
    return px.withColumnRenamed("kepid", "curve_id").join(up, "curve_id").select(
        "curve_id", "pixel_points", "pixel_std", "upload_points", "upload_std")
