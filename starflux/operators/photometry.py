"""Pixel photometry: quality masking, aperture sums, sigma clipping, normalisation.

Pixel rows are shuffled once on ``(product_id, cadence)``: de-duplication and
the per-exposure aperture sum both run in that partitioning. The much smaller
per-exposure curve is then shuffled on ``product_id`` for the per-product
statistics (clipping rounds, medians, first points).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflux.functions.columns import is_finite, trim_ws

# The photometry library's 'default' quality bitmask: attitude tweak, safe mode,
# coarse point, earth point, desaturation event, manual exclude, impulsive
# outlier, argabrightening, straylight and similar flags.
DEFAULT_BITMASK = 1130799
DEFAULT_SIGMA = 5.0
DEFAULT_MAX_ITERS = 5
PIXEL_COLUMNS = ("product_id", "kepid", "cadence", "time", "quality", "pixel", "in_aperture", "pixel_flux")
_PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _by_product() -> Window:
    return Window.partitionBy("product_id")


def distinct_pixels(pixels: DataFrame) -> DataFrame:
    """One row per ``(product_id, cadence, pixel)``; repeated rows are identical copies."""
    w = Window.partitionBy("product_id", "cadence").orderBy("pixel")
    prev = F.lag("pixel").over(w)
    return (pixels.withColumn("_prev_pixel", prev)
            .where(F.col("_prev_pixel").isNull() | (F.col("_prev_pixel") != F.col("pixel")))
            .drop("_prev_pixel"))


def is_good_quality(bitmask: int = DEFAULT_BITMASK) -> Column:
    return F.col("quality").bitwiseAND(F.lit(bitmask)) == 0


def mask_quality(pixels: DataFrame, bitmask: int = DEFAULT_BITMASK) -> DataFrame:
    """Distinct pixel rows of exposures whose quality flags miss ``bitmask``."""
    return distinct_pixels(pixels.select(*PIXEL_COLUMNS).where(is_good_quality(bitmask)))


def aperture_photometry(masked: DataFrame) -> DataFrame:
    """Per exposure: summed flux of aperture pixels, ignoring null and NaN.

    Null when no aperture pixel has a value; pixels outside the aperture
    never count.
    """
    value = F.when(F.col("in_aperture") & ~F.isnan("pixel_flux"), F.col("pixel_flux"))
    return masked.groupBy("product_id", "cadence").agg(
        F.max("kepid").alias("kepid"), F.max("time").alias("time"), F.sum(value).alias("flux")
    ).select("product_id", "kepid", "cadence", "time", "flux")


def clip_bounds(curve: DataFrame, sigma: float = DEFAULT_SIGMA, max_iters: int = DEFAULT_MAX_ITERS) -> DataFrame:
    """Add the final two-sided clipping bounds ``lower`` and ``upper`` per product.

    Each round takes the median and population std of the points still kept
    and keeps those within ``median +- sigma * std``. The rounds are unrolled
    as chained windows over the product; once a round changes nothing, later
    rounds reproduce the same bounds, which equals stopping early.
    """
    w = _by_product()
    df = curve.where(F.col("flux").isNotNull() & ~F.isnan("flux"))
    kept = F.lit(True)
    helpers: list[str] = []
    for i in range(max_iters):
        values = F.when(kept, F.col("flux"))
        m, s, lo, hi, k = f"_m{i}", f"_s{i}", f"_lo{i}", f"_hi{i}", f"_k{i}"
        df = df.withColumn(m, F.median(values).over(w)).withColumn(s, F.stddev_pop(values).over(w))
        df = (df.withColumn(lo, F.col(m) - F.lit(sigma) * F.col(s))
              .withColumn(hi, F.col(m) + F.lit(sigma) * F.col(s)))
        df = df.withColumn(k, kept & (F.col("flux") >= F.col(lo)) & (F.col("flux") <= F.col(hi)))
        kept = F.col(k)
        helpers += [m, s, lo, hi, k]
    last = max_iters - 1
    return (df.withColumn("lower", F.col(f"_lo{last}")).withColumn("upper", F.col(f"_hi{last}"))
            .drop(*helpers))


def remove_outliers(curve: DataFrame, sigma: float = DEFAULT_SIGMA,
                    max_iters: int = DEFAULT_MAX_ITERS) -> DataFrame:
    """Points inside the final clipping bounds, with the bounds."""
    b = clip_bounds(curve, sigma, max_iters)
    return b.where((F.col("flux") >= F.col("lower")) & (F.col("flux") <= F.col("upper")))


def normalize_flux(clipped: DataFrame) -> DataFrame:
    """Divide by the product's median flux; null when that median is 0."""
    med = F.median("flux").over(_by_product())
    return clipped.withColumn("_med", med).select(
        "product_id", "kepid", "cadence", "time",
        F.when(F.col("_med") != 0, F.col("flux") / F.col("_med")).alias("flux"))


def pixel_curves(pixels: DataFrame, bitmask: int = DEFAULT_BITMASK, sigma: float = DEFAULT_SIGMA,
                 max_iters: int = DEFAULT_MAX_ITERS) -> DataFrame:
    """Mask, aperture-sum, clip and normalise: the normalised curve of every product."""
    curve = aperture_photometry(mask_quality(pixels, bitmask))
    return normalize_flux(remove_outliers(curve, sigma, max_iters))


def parse_magnitude(c: Column) -> Column:
    """Header magnitude text trimmed and read as a plain number (else null)."""
    t = trim_ws(c)
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))


def first_products(products: DataFrame, mission: str = "Kepler") -> DataFrame:
    """``(kepid, product_id)``: each star's smallest product id of ``mission`` (exact text)."""
    return (products.where(F.col("mission") == mission)
            .groupBy("kepid").agg(F.min("product_id").alias("product_id")))


def select_product(products: DataFrame, star_ids: DataFrame, mission: str = "Kepler") -> DataFrame:
    """Per distinct star id: its first product of ``mission``, or found false."""
    ids = star_ids.select("star_id").where(F.col("star_id").isNotNull()).distinct()
    firsts = first_products(products, mission)
    return ids.join(firsts, ids["star_id"] == firsts["kepid"], "left").select(
        "star_id", "product_id", F.col("product_id").isNotNull().alias("found"))


def first_points(curve: DataFrame, n: int, key: str = "product_id", order: str = "cadence") -> DataFrame:
    """Per ``key``: the first ``n`` points in ``order`` as aligned ``times`` and ``fluxes``
    arrays, plus whole-curve count, time range and flux statistics."""
    w = Window.partitionBy(key).orderBy(order)
    ranked = curve.withColumn("_rn", F.row_number().over(w))
    head = F.when(F.col("_rn") <= n, F.struct(F.col(order).alias("o"), F.col("time").alias("t"),
                                              F.col("flux").alias("f")))
    agg = ranked.groupBy(key).agg(
        F.count(F.lit(1)).alias("data_points"),
        F.min("time").alias("time_start"), F.max("time").alias("time_end"),
        F.avg("flux").alias("mean"), F.min("flux").alias("min"), F.max("flux").alias("max"),
        F.stddev_pop("flux").alias("std"),
        F.sort_array(F.collect_list(head)).alias("_head"))
    return agg.select(
        key, "data_points", "time_start", "time_end", "mean", "min", "max", "std",
        F.transform("_head", lambda x: x["t"]).alias("times"),
        F.transform("_head", lambda x: x["f"]).alias("fluxes"))


def curve_series(normalized: DataFrame, n: int = 500) -> DataFrame:
    """Per product: first ``n`` points as arrays and the whole-curve mean flux."""
    fp = first_points(normalized, n)
    return fp.select("product_id", "times", "fluxes", F.col("mean").alias("avg_line"))


def pixel_quality_summary(pixels: DataFrame, bitmask: int = DEFAULT_BITMASK, sigma: float = DEFAULT_SIGMA,
                          max_iters: int = DEFAULT_MAX_ITERS, bounds=None) -> DataFrame:
    """Per product: cadences, masked cadences, repeated rows, missing pixels,
    empty cadences and clipped cadences.

    ``bounds`` computes the clipping bounds of the kept exposures (default
    ``clip_bounds``; pass a size-routed version for very large products).
    """
    px = pixels.select(*PIXEL_COLUMNS)
    per_pixel = px.groupBy("product_id", "cadence", "pixel").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("quality").alias("quality"),
        F.max("in_aperture").alias("in_aperture"), F.max("kepid").alias("kepid"), F.max("time").alias("time"),
        F.first("pixel_flux").alias("pixel_flux"),
        F.max(F.col("quality").bitwiseAND(F.lit(bitmask)) != 0).alias("_bad"))
    good = ~F.col("_bad")
    missing = good & (F.col("pixel_flux").isNull() | F.isnan("pixel_flux"))
    value = F.when(good & F.col("in_aperture") & ~F.isnan("pixel_flux"), F.col("pixel_flux"))
    per_cadence = per_pixel.groupBy("product_id", "cadence").agg(
        F.sum(F.col("_copies") - 1).alias("_repeated"),
        F.max(F.col("_bad")).alias("_masked"),
        F.count_if(missing).alias("_missing"),
        F.max(good).alias("_kept"),
        F.max("kepid").alias("kepid"), F.max("time").alias("time"),
        F.sum(value).alias("flux"))
    kept = per_cadence.where("_kept")
    bounds_fn = bounds or (lambda c: clip_bounds(c, sigma, max_iters))
    limits = bounds_fn(kept).select("product_id", "cadence", "lower", "upper")
    cad = per_cadence.join(limits, ["product_id", "cadence"], "left")
    clipped = F.col("_kept") & F.col("flux").isNotNull() & ~((F.col("flux") >= F.col("lower"))
                                                             & (F.col("flux") <= F.col("upper")))
    return cad.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("cadences"),
        F.count_if(F.col("_masked")).alias("masked"),
        F.sum("_repeated").cast("long").alias("repeated_rows"),
        F.sum("_missing").cast("long").alias("missing_pixels"),
        F.count_if(F.col("_kept") & F.col("flux").isNull()).alias("empty_cadences"),
        F.count_if(F.coalesce(clipped, F.lit(False))).alias("clipped"))


def finite_or_null(c: Column) -> Column:
    return F.when(is_finite(c), c)
