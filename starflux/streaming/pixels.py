"""Streaming aperture photometry over arriving pixel rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.operators.photometry import DEFAULT_BITMASK, PIXEL_COLUMNS, is_good_quality
from starflux.streaming import ledger

PIXEL_KEYS = ["product_id", "cadence", "pixel"]
STORE_BUCKETS = 64


def stream_pixel_photometry(stream: DataFrame, root: str, bitmask: int = DEFAULT_BITMASK,
                            available_now: bool = True):
    """Per micro-batch: keep new good-quality pixel rows (each pixel of a cadence
    once, across batches) and log per-exposure partial aperture sums.

    Stored pixel rows are partitioned by a hash bucket of ``(product_id,
    cadence)`` and the batch id, so the repeat check reads only the buckets the
    batch touches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64("product_id", "cadence"), F.lit(STORE_BUCKETS)).cast("int")
        good = batch.select(*PIXEL_COLUMNS).where(is_good_quality(bitmask)).withColumn("bucket", bucket)
        buckets = sorted(r[0] for r in good.select("bucket").distinct().collect())
        fresh = ledger.new_rows(good, f"{root}/pixels", batch_id, PIXEL_KEYS, buckets)
        ledger.write_batch(fresh, f"{root}/pixels", batch_id, by=("bucket",))
        stored = spark.read.parquet(f"{root}/pixels").where(F.col("batch_id") == batch_id)
        value = F.when(F.col("in_aperture") & ~F.isnan("pixel_flux"), F.col("pixel_flux"))
        partial = stored.groupBy("product_id", "cadence").agg(
            F.max("kepid").alias("kepid"), F.max("time").alias("time"),
            F.sum(value).alias("flux_sum"), F.count(value).alias("flux_n"))
        ledger.write_batch(partial, f"{root}/cadences", batch_id)

    return ledger.run(stream, handle, f"{root}/checkpoint", "pixel_photometry", available_now)


def pixel_photometry(spark: SparkSession, root: str) -> DataFrame:
    """Final per-exposure curve: partial sums combined over batches."""
    log = spark.read.parquet(f"{root}/cadences")
    agg = log.groupBy("product_id", "cadence").agg(
        F.max("kepid").alias("kepid"), F.max("time").alias("time"),
        F.sum("flux_sum").alias("_s"), F.sum("flux_n").alias("_n"))
    return agg.select("product_id", "kepid", "cadence", "time",
                      F.when(F.col("_n") > 0, F.col("_s")).alias("flux"))
