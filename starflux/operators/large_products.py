"""Pixel products with too many exposures for one task, and routing by size.

The regular photometry plan computes clipping rounds, the normalising median
and the first points with windows over a product, so each product runs in one
task. Products with more than ``hot_cadences`` exposures take this path:
every round's median is an exact selection (``ranking.exact_median``), its
spread a grouped aggregate, and the per-product bounds (one row per large
product) are broadcast back. Each round is checkpointed, so the plan stays
linear in the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflux.operators import photometry as ph
from starflux.operators import ranking
from starflux.session import ensure_checkpoint_dir

DEFAULT_HOT_CADENCES = 2_000_000
MOST_LARGE = 10_000
KEY = "product_id"


def large_product_ids(pixels: DataFrame, hot_cadences: int | None = DEFAULT_HOT_CADENCES) -> list[int]:
    """Ids of the largest products with more than about ``hot_cadences`` exposures, ``MOST_LARGE`` at most.

    Decided once from the pixel scan by an approximate distinct count of
    exposures per product, combined before the shuffle. Both plans are exact, so a product near the cut-off may go
    either way without changing results.
    """
    if hot_cadences is None:
        return []
    sizes = pixels.groupBy(KEY).agg(F.approx_count_distinct("cadence", 0.02).alias("_n"))
    largest = sizes.where(F.col("_n") > hot_cadences).orderBy(F.desc("_n"), KEY).limit(MOST_LARGE)
    return [r[KEY] for r in largest.select(KEY).collect()]


def split_products(curve: DataFrame, ids: list[int]) -> tuple[DataFrame, DataFrame | None]:
    """``(regular, large)`` rows of ``curve`` for the given large product ids."""
    if not ids:
        return curve, None
    inside = F.col(KEY).isin(ids)
    return curve.where(~inside), curve.where(inside)


def clip_bounds_large(curve: DataFrame, sigma: float = ph.DEFAULT_SIGMA,
                      max_iters: int = ph.DEFAULT_MAX_ITERS) -> DataFrame:
    """``photometry.clip_bounds`` for large products (same columns)."""
    ensure_checkpoint_dir(curve.sparkSession)
    df = curve.where(F.col("flux").isNotNull() & ~F.isnan("flux")).withColumn("_k", F.lit(True))
    for _ in range(max_iters):
        kept = df.where("_k")
        med = ranking.exact_median(kept, KEY, "flux", "_m")
        spread = kept.groupBy(KEY).agg(F.stddev_pop("flux").alias("_s"))
        bounds = med.join(spread, KEY).select(
            KEY, (F.col("_m") - F.lit(sigma) * F.col("_s")).alias("lower"),
            (F.col("_m") + F.lit(sigma) * F.col("_s")).alias("upper"))
        df = df.drop("lower", "upper").join(F.broadcast(bounds), KEY)
        df = df.withColumn("_k", F.col("_k") & (F.col("flux") >= F.col("lower"))
                           & (F.col("flux") <= F.col("upper"))).checkpoint(eager=True)
    return df.drop("_k")


def normalize_large(clipped: DataFrame) -> DataFrame:
    """``photometry.normalize_flux`` for large products."""
    med = ranking.exact_median(clipped, KEY, "flux", "_med")
    return clipped.join(F.broadcast(med), KEY).select(
        KEY, "kepid", "cadence", "time", F.when(F.col("_med") != 0, F.col("flux") / F.col("_med")).alias("flux"))


def first_points_large(curve: DataFrame, n: int) -> DataFrame:
    """``photometry.first_points`` for large products."""
    ranked = ranking.rank_within(curve, KEY, ["cadence"], "_rn")
    head = F.when(F.col("_rn") < n, F.struct(F.col("cadence").alias("o"), F.col("time").alias("t"),
                                            F.col("flux").alias("f")))
    agg = ranked.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("data_points"),
        F.min("time").alias("time_start"), F.max("time").alias("time_end"),
        F.avg("flux").alias("mean"), F.min("flux").alias("min"), F.max("flux").alias("max"),
        F.stddev_pop("flux").alias("std"),
        F.sort_array(F.collect_list(head)).alias("_head"))
    return agg.select(
        KEY, "data_points", "time_start", "time_end", "mean", "min", "max", "std",
        F.transform("_head", lambda x: x["t"]).alias("times"),
        F.transform("_head", lambda x: x["f"]).alias("fluxes"))


# ------------------------------------------------------------------ routing

def clip_bounds(curve: DataFrame, ids: list[int], **kw) -> DataFrame:
    regular, large = split_products(curve, ids)
    out = ph.clip_bounds(regular, **kw)
    return out if large is None else out.unionByName(clip_bounds_large(large, **kw))


def remove_outliers(curve: DataFrame, ids: list[int]) -> DataFrame:
    b = clip_bounds(curve, ids)
    return b.where((F.col("flux") >= F.col("lower")) & (F.col("flux") <= F.col("upper")))


def normalized_curves(curve: DataFrame, ids: list[int]) -> DataFrame:
    """Clip and normalise every product's exposure curve, large products spread."""
    regular, large = split_products(curve, ids)
    out = ph.normalize_flux(ph.remove_outliers(regular))
    if large is None:
        return out
    b = clip_bounds_large(large)
    clipped = b.where((F.col("flux") >= F.col("lower")) & (F.col("flux") <= F.col("upper")))
    return out.unionByName(normalize_large(clipped))


def pixel_curves(pixels: DataFrame, ids: list[int]) -> DataFrame:
    """Mask, aperture-sum, clip and normalise, large products spread."""
    return normalized_curves(ph.aperture_photometry(ph.mask_quality(pixels)), ids)


def first_points(curve: DataFrame, n: int, ids: list[int]) -> DataFrame:
    regular, large = split_products(curve, ids)
    out = ph.first_points(regular, n)
    return out if large is None else out.unionByName(first_points_large(large, n))
