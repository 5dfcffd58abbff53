"""Transit estimation: baseline, noise, dip flags, dip segments and parameters.

One plan serves versions of any size. Quantiles and medians are selected from counts
of the values near them, so no step orders a version by flux. Dips are numbered in blocks of
positions; what each block says about its edges joins the dips that cross them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflux.functions.columns import lerp, round_half_up
from starflux.operators import ranking
from starflux.session import kept

DEFAULT_Q = 0.8
DEFAULT_FLOOR = 1e-6
DEFAULT_N_SIGMA = 3.0
DEFAULT_MIN_POINTS = 10


def version_levels(clean: DataFrame, q: float = DEFAULT_Q, floor: float = DEFAULT_FLOOR) -> DataFrame:
    """One row per version: ``n``, ``upper_q``, ``baseline`` and ``noise``.

    ``upper_q`` is the linearly interpolated ``q`` quantile of flux; the upper set
    holds the points with ``flux >= upper_q``. ``baseline`` is its median and
    ``noise`` its population standard deviation, raised to ``floor``. All of them come
    from one count of the values from just below the quantile upwards.
    """
    ordered = Window.partitionBy("upload_id").orderBy(F.col("_v").asc_nulls_first())
    place = F.lit(q) * (F.col("_n") - 1)

    def holds(rank: Column) -> Column:
        return (F.col("_to") - F.col("_c") <= rank) & (rank < F.col("_to"))

    high = F.when(holds(F.ceil(place)), F.col("_v")).otherwise(F.col("_next"))
    quantile = F.when(holds(F.floor(place)), lerp(F.col("_v"), high, place - F.floor(place)))
    counts = (ranking.counted_from(clean, "upload_id", "flux", q).withColumn("_next", F.lead("_v").over(ordered))
              .withColumn("upper_q", F.first(quantile, ignorenulls=True).over(ordered)))
    skipped = F.when(F.col("_v") >= F.col("upper_q"), F.col("_to") - F.col("_c"))
    upper = counts.withColumn("_skipped", F.first(skipped, ignorenulls=True).over(ordered)).where("_v >= upper_q")
    # The median of the upper set lies between the points numbered half its size and one more.
    size, upto = F.col("_n") - F.col("_skipped"), F.col("_to") - F.col("_skipped")
    middle = F.when((2 * upto >= size) & (2 * (upto - F.col("_c")) <= size), F.col("_v"))
    above = F.col("_v") - F.col("upper_q")
    levels = upper.groupBy("upload_id").agg(
        F.max("_n").alias("n"), F.max("upper_q").alias("upper_q"), ((F.min(middle) + F.max(middle)) / 2.0).alias("baseline"),
        (F.sum(F.col("_c") * above) / F.sum("_c")).alias("_mean"),
        (F.sum(F.col("_c") * above * above) / F.sum("_c")).alias("_square"))
    noise = F.sqrt(F.greatest(F.col("_square") - F.col("_mean") * F.col("_mean"), F.lit(0.0)))
    return levels.select("upload_id", "n", "upper_q", "baseline", F.greatest(noise, F.lit(floor)).alias("noise"))


def estimate_baseline(clean: DataFrame, q: float = DEFAULT_Q) -> DataFrame:
    """One row per version: ``n``, ``upper_q`` and ``baseline``."""
    return version_levels(clean, q).drop("noise")


def estimate_noise(clean: DataFrame, q: float = DEFAULT_Q, floor: float = DEFAULT_FLOOR) -> DataFrame:
    """One row per version: ``noise`` of its upper set."""
    return version_levels(clean, q, floor).select("upload_id", "noise")


def _flagged(clean: DataFrame, levels: DataFrame, n_sigma: float, min_points: int) -> DataFrame:
    """Every point with its version's levels, ``threshold`` and ``below``."""
    threshold = F.when(F.col("n") >= min_points, F.col("baseline") - F.lit(n_sigma) * F.col("noise"))
    return (clean.join(levels, "upload_id").withColumn("threshold", threshold)
            .withColumn("below", F.coalesce(F.col("flux") < F.col("threshold"), F.lit(False))))


def flag_dips(clean: DataFrame, n_sigma: float = DEFAULT_N_SIGMA, q: float = DEFAULT_Q,
              floor: float = DEFAULT_FLOOR, min_points: int = DEFAULT_MIN_POINTS) -> DataFrame:
    """Points of versions with at least ``min_points`` points, with threshold and flag."""
    clean = kept(clean)
    return _flagged(clean, kept(version_levels(clean, q, floor)), n_sigma, min_points).where(F.col("n") >= min_points).select(
        "upload_id", "seq", "pos", "threshold", "below")


def _annotated(clean: DataFrame, q: float, floor: float, n_sigma: float, min_points: int, block_rows: int) -> DataFrame:
    """``annotate_dips`` of points that are cheap to read several times."""
    levels = kept(version_levels(clean, q, floor))
    within = Window.partitionBy("upload_id", "_block").orderBy("pos")
    begins = F.col("below") & ~F.lag("below", 1, False).over(within)

    def counted(levels: DataFrame) -> DataFrame:
        return (_flagged(clean, levels, n_sigma, min_points)
                .withColumn("_block", F.floor(F.col("pos") / block_rows)).withColumn("_begins", begins.cast("long"))
                .withColumn("_run", F.sum("_begins").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    # Only versions with several blocks are read again for their edges; these versions and blocks are few enough to broadcast.
    blocks = counted(F.broadcast(levels.where(F.col("n") > block_rows))).groupBy("upload_id", "_block").agg(
        F.sum("_begins").alias("_runs"), F.min_by("below", "pos").alias("_first"), F.max_by("below", "pos").alias("_last"))
    order = Window.partitionBy("upload_id").orderBy("_block")
    goes_on = F.col("_first") & F.lag("_last", 1, False).over(order)
    earlier = blocks.withColumn("_joined", goes_on.cast("long")).select(
        "upload_id", "_block", (F.sum("_runs").over(order) - F.col("_runs") - F.sum("_joined").over(order)).alias("_earlier"))
    numbered = counted(levels).join(F.broadcast(earlier), ["upload_id", "_block"], "left")
    dip_no = F.when(F.col("below"), F.col("_run") + F.coalesce("_earlier", F.lit(0).cast("long")))
    return numbered.withColumn("dip_no", dip_no).drop("_block", "_begins", "_run", "_earlier")

def annotate_dips(clean: DataFrame, q: float = DEFAULT_Q, floor: float = DEFAULT_FLOOR, n_sigma: float = DEFAULT_N_SIGMA,
                  min_points: int = DEFAULT_MIN_POINTS, block_rows: int = ranking.BLOCK_ROWS) -> DataFrame:
    """Per point: its version's levels, ``threshold``, ``below`` and ``dip_no`` (1-based, null off-dip).

    Versions with fewer than ``min_points`` points get null threshold and no
    dips. A dip is a maximal run of consecutive ``below`` points in ``pos``
    order; time gaps never split it. Runs are counted within blocks of ``block_rows``
    positions, and a run at the end of a block goes on in the next one.
    """
    return _annotated(kept(clean), q, floor, n_sigma, min_points, block_rows)


def segment_dips(annotated: DataFrame) -> DataFrame:
    """One row per below-threshold point with its dip number."""
    return annotated.where(F.col("dip_no").isNotNull()).select(
        "upload_id", "seq", "pos", F.col("dip_no").cast("int").alias("dip_no"))


def measure_dips(annotated: DataFrame) -> DataFrame:
    """One row per dip: point count, start, end, center, duration and depth.

    ``center`` is the time of the first point (in curve order) with the dip's
    minimum flux; ``depth`` is the baseline minus that minimum.
    """
    dips = annotated.where(F.col("dip_no").isNotNull()).groupBy("upload_id", "dip_no").agg(
        F.max("curve_id").alias("curve_id"),
        F.count(F.lit(1)).alias("n_points"),
        F.min_by("time", "pos").alias("start"),
        F.max_by("time", "pos").alias("end"),
        F.min_by("time", F.struct("flux", "pos")).alias("center"),
        (F.max("baseline") - F.min("flux")).alias("depth"))
    return dips.select("upload_id", "curve_id", F.col("dip_no").cast("int").alias("dip_no"),
                       "n_points", "start", "end", "center",
                       (F.col("end") - F.col("start")).alias("duration"), "depth")


def typical_dips(dips: DataFrame, digits: int | None = 6, block_rows: int = ranking.BLOCK_ROWS) -> DataFrame:
    """One row per version with dips: ``period``, ``depth`` and ``duration``.

    Period is the median gap between the centers of consecutive dips (null with
    one dip only); depth and duration are medians over dips. Gaps are taken in blocks
    of dips; the last dip of a block is also the first of the next.
    """
    dips = kept(dips)
    blocks = F.sequence(F.floor(F.col("dip_no") / block_rows), F.floor((F.col("dip_no") + 1) / block_rows))
    within = Window.partitionBy("upload_id", "_block").orderBy("dip_no")
    gaps = dips.select("upload_id", "dip_no", "center", F.explode(blocks).alias("_block")).select(
        "upload_id", F.lit("period").alias("what"), (F.col("center") - F.lag("center").over(within)).alias("value"))
    sizes = dips.select("upload_id", F.explode(F.array(*(
        F.struct(F.lit(c).alias("what"), F.col(c).alias("value")) for c in ("depth", "duration")))).alias("s"))
    medians = ranking.exact_median(gaps.union(sizes.select("upload_id", "s.*")), ["upload_id", "what"], "value")
    values = {c: F.max(F.when(F.col("what") == c, F.col("median"))) for c in ("period", "depth", "duration")}
    return medians.groupBy("upload_id").agg(
        *((v if digits is None else round_half_up(v, digits)).alias(c) for c, v in values.items()))


def transit_parameters(clean: DataFrame, q: float = DEFAULT_Q, floor: float = DEFAULT_FLOOR,
                       n_sigma: float = DEFAULT_N_SIGMA, min_points: int = DEFAULT_MIN_POINTS,
                       digits: int | None = 6, block_rows: int = ranking.BLOCK_ROWS, **measures: Column) -> DataFrame:
    """One row per version: ``period``, ``depth``, ``duration`` (rounded), and ``measures`` of its points.

    All three are null for versions with fewer than ``min_points`` points or
    without a dip. ``measures`` are aggregates over the clean points.
    """
    clean = kept(clean)
    dips = measure_dips(_annotated(clean, q, floor, n_sigma, min_points, block_rows))
    versions = clean.groupBy("upload_id").agg(F.max("curve_id").alias("curve_id"), *(c.alias(n) for n, c in measures.items()))
    return versions.join(typical_dips(dips, digits, block_rows), "upload_id", "left").select(
        "upload_id", "curve_id", "period", "depth", "duration", *measures)
