"""Matching of positions on the sky."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflux.functions.columns import is_finite


def _placed(df: DataFrame) -> DataFrame:
    """Rows with finite ``ra`` and ``dec`` (degrees) and their direction ``x, y, z`` of length 1."""
    ra, dec = F.radians("ra"), F.radians("dec")
    return df.where(is_finite(F.col("ra")) & is_finite(F.col("dec"))).select(
        "*", (F.cos(dec) * F.cos(ra)).alias("x"), (F.cos(dec) * F.sin(ra)).alias("y"), F.sin(dec).alias("z"))


def crossmatch(products: DataFrame, catalog: DataFrame, radius: float = 60.0) -> DataFrame:
    """Pairs of products and catalog stars at most ``radius`` arcseconds apart.

    Directions are points on a sphere, cut into cubes a few radii wide. A star is
    filed under every cube it can reach and a product under its own, so pairs come
    from one equality join that knows neither poles nor an end of the ra scale.
    """
    chord = 2 * math.sin(math.radians(radius / 3600) / 2)
    side = max(8 * chord, 1e-9)

    def cell(value: Column) -> Column:
        return F.floor(value / side).cast("long")

    def reach(axis: str) -> Column:
        slack = chord * 1.001 + 1e-12
        return F.sequence(cell(F.col(axis) - slack), cell(F.col(axis) + slack))

    stars = _placed(catalog.select("kepid", "ra", "dec").distinct())
    for axis in "xyz":
        stars = stars.withColumn(f"c{axis}", F.explode(reach(axis)))
    stars = stars.select("kepid", "cx", "cy", "cz", *(F.col(a).alias(f"s{a}") for a in "xyz"))
    looked = _placed(products.select("product_id", F.col("kepid").alias("product_kepid"), "ra", "dec"))
    looked = looked.select("product_id", "product_kepid", "x", "y", "z", *(cell(F.col(a)).alias(f"c{a}") for a in "xyz"))
    apart = F.sqrt(sum(((F.col(a) - F.col(f"s{a}")) ** 2 for a in "xyz"), F.lit(0.0)))
    separation = F.degrees(2 * F.asin(F.least(apart / 2, F.lit(1.0)))) * 3600
    return (looked.join(stars, ["cx", "cy", "cz"]).withColumn("separation", separation)
            .where(F.col("separation") <= radius).groupBy("product_id", "kepid")
            .agg(F.max("product_kepid").alias("product_kepid"), F.min("separation").alias("separation"))
            .withColumn("same_star", F.col("kepid") == F.col("product_kepid")))
