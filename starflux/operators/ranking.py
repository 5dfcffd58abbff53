"""Exact ranks and medians inside groups too large for one task.

The per-version window plan sends each curve version to one task. A version
holding a large share of all points would then run in a single task. For such
groups, ranks are computed over a range-partitioned sort instead: the group is
spread over many sorted partitions, each row's rank is its index inside its
partition plus the number of the group's rows in earlier partitions. The
per-(partition, group) offsets table has at most one row per partition and
group slice, so it is small and broadcast.

Range partitioning samples its input; the sorted rows (with their partition id
and index) are checkpointed once, so the offsets and the ranks are computed
from the same materialised data and a lost executor recomputes nothing
inconsistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflux.functions.columns import lerp
from starflux.session import ensure_checkpoint_dir

_SHIFT = 1 << 33
BLOCK_ROWS = 2_000_000
MOST_BLOCKS = 1000


def _parts(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def number_within(df: DataFrame, key: str, order: list[str], out: str, block_rows: int = BLOCK_ROWS,
                  counted: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the 0-based rank of each row within its ``key`` group in ``order``.

    The last ``order`` column tells the rows of a group apart: rows that repeat it are
    copies, of which one stays. A group of more than ``block_rows`` rows is cut into
    blocks at quantiles of the first ``order`` column, so no task sorts a whole one;
    any other group is one block. What is broadcast has at most two entries per
    ``block_rows`` rows of ``df``. ``counted`` is a plain table with the same groups and
    first ``order`` column, and no fewer rows; sizes and quantiles come from it, which
    spares computing ``df`` for them.
    """
    first, last = order[0], order[-1]
    counted = df if counted is None else counted
    large = counted.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_rows)
    grid = F.expr(f"array({', '.join(f'{i / MOST_BLOCKS}D' for i in range(1, MOST_BLOCKS))})")
    marks = counted.join(F.broadcast(large), key).groupBy(key).agg(
        F.percentile_approx(first, grid, 10 * MOST_BLOCKS).alias("_grid"), F.max("_n").alias("_n"))
    blocks = F.least(F.ceil(F.col("_n") / block_rows), F.lit(MOST_BLOCKS)).cast("int")
    cuts = marks.select(key, F.transform(
        F.sequence(F.lit(1), blocks - 1),
        lambda i: F.get("_grid", F.floor(i * MOST_BLOCKS / blocks).cast("int") - 1)).alias("_cuts"))
    passed = F.size(F.filter("_cuts", lambda c: c < F.col(first)))
    cut = df.join(F.broadcast(cuts), key, "left").withColumn(
        "_block", F.when(F.col("_cuts").isNotNull(), passed).otherwise(0))
    sizes = cut.where("_cuts IS NOT NULL").groupBy(key, "_block").agg(F.count_distinct(last).alias("_size"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(key, "_block", F.sum("_size").over(earlier).alias("_before"))
    within = Window.partitionBy(key, "_block").orderBy(*order)
    single = (cut.join(F.broadcast(before), [key, "_block"], "left").withColumn("_previous", F.lag(last).over(within))
              .where(F.col("_previous").isNull() | (F.col("_previous") != F.col(last))))
    rank = F.row_number().over(within) - 1 + F.coalesce("_before", F.lit(0).cast("long"))
    return single.withColumn(out, rank).select(*df.columns, out)


def first_within(df: DataFrame, key: str, order: list[str], n: int, out: str) -> DataFrame:
    """The first ``n`` rows of each ``key`` group in ``order``, numbered from 0 as ``out``.

    Spark keeps at most ``n`` rows of a group per partition before the shuffle.
    """
    ranked = df.withColumn(out, F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where(F.col(out) <= n).withColumn(out, (F.col(out) - 1).cast("long"))


def rank_within(df: DataFrame, key: str, order: list[str], out: str = "rank",
                parts: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based rank of each row within its ``key`` group in ``order``.

    ``order`` must be a total order within a group (end it with a unique column).
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = (df.repartitionByRange(_parts(df, parts), key, *order)
                 .sortWithinPartitions(key, *order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_li", F.monotonically_increasing_id()
                             - F.spark_partition_id().cast("long") * F.lit(_SHIFT))
                 .checkpoint(eager=True))
    stats = sorted_df.groupBy("_pid", key).agg(F.min("_li").alias("_first"), F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0))).drop("_c")
    ranked = sorted_df.join(F.broadcast(stats), ["_pid", key])
    return ranked.withColumn(out, (F.col("_li") - F.col("_first") + F.col("_before")).cast("long")).drop(
        "_pid", "_li", "_first", "_before")


def _counted_near(df: DataFrame, keys: list[str], value: str, around: list[float], measures: dict[str, Column],
                  whole: int = 0, accuracy: int = 1000) -> DataFrame:
    """Distinct values between two quantiles, with the number of rows up to each.

    A mergeable sketch gives the quantiles ``around`` a wanted one; only rows between
    them are counted by value. Lower rows are counted together as value null. Groups of fewer
    than ``whole`` rows are counted in full. ``measures`` are further aggregates per group.
    """
    rows = df.where(F.col(value).isNotNull())
    near = rows.groupBy(*keys).agg(F.percentile_approx(value, around, accuracy).alias("_e"), F.count(F.lit(1)).alias("_n"),
                                   *(c.alias(name) for name, c in measures.items()))
    rows = rows.select(*keys, F.col(value).alias("_v")).join(near, keys)
    inside = F.when((F.col("_v") >= F.col("_e")[0]) | (F.col("_n") < whole), F.col("_v"))
    counts = rows.where((F.col("_v") <= F.col("_e")[1]) | (F.col("_n") < whole)).groupBy(*keys, inside.alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"), *(F.max(c).alias(c) for c in ("_n", *measures)))
    upto = F.sum("_c").over(Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first()))
    return counts.withColumn("_to", upto)


def counted_from(df: DataFrame, key: str, value: str, q: float) -> DataFrame:
    """Distinct values ``_v`` per ``key`` from just below quantile ``q`` upwards, in whole for small groups.

    ``_c`` rows have the value, ``_to`` rows have it or a lower one, and ``_n`` rows are in the
    group. Lower rows are counted together as value null. Nulls are ignored.
    """
    return _counted_near(df, [key], value, [max(q - 0.02, 0.0), 1.0], {}, 300, 100)


def exact_quantile(df: DataFrame, key: str, value: str, q: float, out: str, **measures: Column) -> DataFrame:
    """Exact, linearly interpolated quantile ``q`` of ``value`` per ``key``, with no group held in memory.

    ``measures`` are further aggregates of the group. Nulls are ignored, and groups without a value are absent.
    """
    near = _counted_near(df, [key], value, [max(q - 0.002, 0.0), min(q + 0.002, 1.0)], measures, 1000)
    place = F.lit(q) * (F.col("_n") - 1)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_to") - F.col("_c") <= rank) & (rank < F.col("_to")), F.col("_v")))

    found = near.groupBy(key).agg(at(F.floor(place)).alias("_low"), at(F.ceil(place)).alias("_high"),
                                  F.max(place - F.floor(place)).alias("_part"), *(F.max(c).alias(c) for c in measures))
    return found.select(key, lerp(F.col("_low"), F.col("_high"), F.col("_part")).alias(out), *measures)


def exact_median(df: DataFrame, key: str | list[str], value: str, out: str = "median", **measures: Column) -> DataFrame:
    """Exact median of ``value`` per ``key``, nulls ignored, with no group held in memory.

    ``measures`` are further aggregates of the group. Groups without a value are absent from the result.
    """
    keys = [key] if isinstance(key, str) else key
    near = _counted_near(df, keys, value, [0.498, 0.502], measures)
    # Of n values in order, the median lies between number n / 2 and number n / 2 + 1.
    middle = (2 * F.col("_to") >= F.col("_n")) & (2 * (F.col("_to") - F.col("_c")) <= F.col("_n"))
    return near.where(middle).groupBy(*keys).agg(((F.min("_v") + F.max("_v")) / 2.0).alias(out),
                                                 *(F.max(c).alias(c) for c in measures))
