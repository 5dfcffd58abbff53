"""Curve points: de-duplication, time filling, cleaning and version selection.

A curve version is identified by ``upload_id``; a point by ``(upload_id, seq)``.
``timed_points``, ``valid_points`` and ``clean_points`` spread a version over as many
tasks as its size needs. ``fill_time`` and ``clean_curves`` give the same rows with
windows over ``upload_id``: a chain of per-version steps then needs a single shuffle,
but one task per version.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflux.functions.columns import is_finite, nan_to_null
from starflux.operators import ranking

POINT_COLUMNS = ("upload_id", "curve_id", "seq", "time", "flux")


def _by_upload() -> Window:
    return Window.partitionBy("upload_id")


def distinct_points(points: DataFrame) -> DataFrame:
    """Keep one row per ``(upload_id, seq)``.

    Rows that repeat a key are identical copies, so any one of them may stay.
    Uses a window over the version ordered by ``seq`` instead of a separate
    aggregation, so that it shares the version shuffle with what follows.
    """
    w = _by_upload().orderBy("seq")
    prev = F.lag("seq").over(w)
    return (points.withColumn("_prev_seq", prev)
            .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
            .drop("_prev_seq"))


def fill_time(points: DataFrame) -> DataFrame:
    """Give a time axis to versions uploaded without a time column.

    A version lacks a time column when every one of its rows has a null time;
    its time becomes ``seq`` (the file row position, taken before any drop).
    Versions with some time keep their values, nulls included. Flux is
    untouched. Adds ``filled``.
    """
    d = distinct_points(points.select(*POINT_COLUMNS))
    has_time = F.count("time").over(_by_upload()) > 0
    return d.select(
        "upload_id", "curve_id", "seq",
        F.when(has_time, F.col("time")).otherwise(F.col("seq").cast("double")).alias("time"),
        "flux",
        (~has_time).alias("filled"),
    )


def clean_curves(points: DataFrame) -> DataFrame:
    """Clean, ordered curves: one row per kept point with its position ``pos``.

    Steps: de-duplicate, fill missing time columns, drop points with null time
    or with null / NaN / infinite flux, then number the points of each version
    from 0 in ``(time, seq)`` order.
    """
    filled = fill_time(points)
    kept = filled.where(F.col("time").isNotNull() & ~F.isnan("time") & is_finite(F.col("flux")))
    w = _by_upload().orderBy("time", "seq")
    return kept.select(
        "upload_id", "curve_id", "seq", "time", "flux",
        (F.row_number().over(w) - 1).cast("long").alias("pos"),
    )


def _timed_rows(points: DataFrame) -> DataFrame:
    """``fill_time`` with repeated rows still in. Only rows without a time ask whether their version has any."""
    rows = points.select(*POINT_COLUMNS)
    timed = rows.where("time IS NOT NULL")
    versions = timed.select("upload_id", F.lit(True).alias("_timed")).distinct()
    untimed = F.col("_timed").isNull()
    bare = rows.where("time IS NULL").join(versions, "upload_id", "left").select(
        "upload_id", "curve_id", "seq", F.when(untimed, F.col("seq").cast("double")).alias("time"), "flux",
        untimed.alias("filled"))
    return timed.withColumn("filled", F.lit(False)).unionByName(bare)


def _valid_rows(points: DataFrame, versions: DataFrame | None) -> DataFrame:
    rows = _timed_rows(points).drop("filled").where(
        F.col("time").isNotNull() & ~F.isnan("time") & is_finite(F.col("flux")))
    return rows if versions is None else rows.join(versions, ["upload_id", "curve_id"], "left_semi")


def timed_points(points: DataFrame) -> DataFrame:
    """The rows of ``fill_time``, with no version held in one task."""
    return _timed_rows(points).dropDuplicates(["upload_id", "seq"])


def valid_points(points: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """The points of ``clean_curves`` without their positions, for steps that need no order.

    ``versions`` (``upload_id, curve_id``) limits the result to some versions.
    """
    return _valid_rows(points, versions).dropDuplicates(["upload_id", "seq"])


def clean_points(points: DataFrame, versions: DataFrame | None = None,
                 block_rows: int = ranking.BLOCK_ROWS) -> DataFrame:
    """The rows of ``clean_curves``, of some ``versions`` only if given (see ``valid_points``).

    Versions of more than ``block_rows`` points are ordered in blocks, one task each.
    """
    counted = points.select("upload_id", F.coalesce("time", F.col("seq").cast("double")).alias("time"))
    return ranking.number_within(_valid_rows(points, versions), "upload_id", ["time", "seq"], "pos", block_rows, counted)


def curve_gaps(points: DataFrame, factor: float = 5.0, block_rows: int = ranking.BLOCK_ROWS) -> DataFrame:
    """Interruptions of each version: steps between consecutive clean points
    longer than ``factor`` times the version's median step.

    One row per gap: ``upload_id``, ``curve_id``, ``gap_no`` (1-based in time
    order), ``gap_start``, ``gap_end``, ``duration`` and ``median_step``.
    A version whose median step is 0 (mostly repeated times) reports every
    positive step. Steps are taken in blocks of positions; the last point of a
    block is also the first of the next.
    """
    blocks = F.sequence(F.floor(F.col("pos") / block_rows), F.floor((F.col("pos") + 1) / block_rows))
    within = Window.partitionBy("upload_id", "_block").orderBy("pos")
    steps = clean_points(points, block_rows=block_rows).withColumn("_block", F.explode(blocks)).select(
        "upload_id", "curve_id", "pos", F.lag("time").over(within).alias("gap_start"), F.col("time").alias("gap_end"))
    steps = steps.where("gap_start IS NOT NULL").withColumn("duration", F.col("gap_end") - F.col("gap_start"))
    medians = ranking.exact_median(steps, "upload_id", "duration", "median_step")
    gaps = steps.join(medians, "upload_id").where(F.col("duration") > F.lit(factor) * F.col("median_step"))
    numbered = ranking.number_within(gaps, "upload_id", ["pos"], "_number", block_rows,
                                     points.select("upload_id", F.col("seq").alias("pos")))
    return numbered.select("upload_id", "curve_id", (F.col("_number") + 1).cast("int").alias("gap_no"),
                           "gap_start", "gap_end", "duration", "median_step")


def order_points(points: DataFrame) -> DataFrame:
    """Keep points with finite time and flux and number them by ``(time, seq)``.

    For curves whose time axis is already settled (for example parsed files
    whose time was filled from the line position).
    """
    kept = points.where(is_finite(F.col("time")) & is_finite(F.col("flux")))
    w = _by_upload().orderBy("time", "seq")
    return kept.select(
        "upload_id", "curve_id", "seq", "time", "flux",
        (F.row_number().over(w) - 1).cast("long").alias("pos"),
    )


def current_versions(points: DataFrame) -> DataFrame:
    """``(curve_id, upload_id)`` of each star's latest version (largest id).

    A grouped max with map-side partial aggregation, so a star with many rows
    costs one small partial row per input partition.
    """
    return points.groupBy("curve_id").agg(F.max("upload_id").alias("upload_id"))


def current_points(points: DataFrame) -> DataFrame:
    """Raw rows of each star's latest version only.

    Joined on ``upload_id`` (then checked on ``curve_id``), so the join's
    shuffle is the same one the per-version windows need next.
    """
    cur = current_versions(points).withColumnRenamed("curve_id", "_cur_star")
    return (points.join(cur, "upload_id")
            .where(F.col("curve_id") == F.col("_cur_star"))
            .drop("_cur_star"))


def current_curves(points: DataFrame) -> DataFrame:
    """Clean points of each star's latest version; older versions never appear."""
    return clean_curves(current_points(points))


def current_or_default(uploads: DataFrame, defaults: DataFrame) -> DataFrame:
    """Clean points of each star's latest version, or its default curve.

    ``defaults`` holds fallback clean curves (``curve_id, seq, time, flux``) for
    stars; a star whose latest version has no clean point, or that has no
    upload at all, gets its default curve (cleaned the same way). The anti-join
    is on ``curve_id`` only.
    """
    current = current_curves(uploads).select("curve_id", "seq", "time", "flux", "pos")
    fallback = clean_curves(defaults.select(
        F.col("curve_id").alias("upload_id"), "curve_id", "seq", "time", "flux"))
    fallback = fallback.join(current.select("curve_id").distinct(), "curve_id", "left_anti")
    return current.unionByName(fallback.select("curve_id", "seq", "time", "flux", "pos"))


def nan_to_null_points(points: DataFrame) -> DataFrame:
    """NaN time or flux becomes null; every row (copies included) is kept."""
    return points.select(
        "upload_id", "curve_id", "seq",
        nan_to_null(F.col("time")).alias("time"),
        nan_to_null(F.col("flux")).alias("flux"),
        "received_at",
    )


def _unit_uniform(*cols) -> F.Column:
    """A uniform draw in (0, 1) fixed by the hash of ``cols``."""
    bits = F.pmod(F.xxhash64(*cols), F.lit(1 << 53))
    return (bits.cast("double") + 0.5) / float(1 << 53)


def inject_transit(clean: DataFrame, start: float = 8.0, end: float = 10.0,
                   depth: float = 0.004, jitter: float = 0.0005, seed: int = 42) -> DataFrame:
    """Subtract a box-shaped transit of ``depth`` plus normal jitter.

    The jitter is a Box-Muller draw from two hashes of ``(upload_id, seq, seed)``,
    so results do not depend on partitioning, ordering or reruns.
    """
    u1 = _unit_uniform(F.col("upload_id"), F.col("seq"), F.lit(seed), F.lit(1))
    u2 = _unit_uniform(F.col("upload_id"), F.col("seq"), F.lit(seed), F.lit(2))
    normal = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
    inside = F.col("time").between(start, end)
    return clean.select(
        "upload_id", "curve_id", "seq", "time",
        F.when(inside, F.col("flux") - (F.lit(depth) + F.lit(jitter) * normal))
         .otherwise(F.col("flux")).alias("flux"),
        inside.alias("injected"),
    )
