"""Batch-keyed tables: the idempotent sink shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.sources.store import path_exists


def write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as partition ``batch_id`` of the table at ``path``, replacing it.

    ``by`` names extra partition columns placed before ``batch_id`` (for
    example a hash bucket of a key, so readers can prune by bucket).
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").partitionBy(*by, "batch_id").parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches earlier than ``batch_id`` (partition pruning on batch_id)."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id)


def read_all(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def new_rows(batch: DataFrame, store_path: str, batch_id: int, keys: list[str],
             buckets: list[int] | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is neither repeated in it nor stored by an earlier batch.

    Deterministic for a given batch, so a replay computes the same rows. With
    ``buckets`` (the store's bucket values the batch touches) only those
    bucket partitions of the store are read.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(keys)
    prior = read_before(spark, store_path, batch_id)
    if prior is not None and buckets is not None:
        prior = prior.where(F.col("bucket").isin(buckets))
    if prior is not None:
        fresh = fresh.join(prior.select(*keys), keys, "left_anti")
    return fresh


def run(stream: DataFrame, handler, checkpoint: str, name: str, available_now: bool = True):
    """Start ``stream`` with ``handler`` as its ``foreachBatch`` sink."""
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
