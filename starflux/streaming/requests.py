"""Streaming request counts per hour and kind (native windowed streaming state)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflux.functions.columns import trim_ws
from starflux.streaming import ledger


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Requests and blank requests per (UTC hour, kind); no row is dropped for lateness."""
    blank = F.col("query").isNull() | (trim_ws(F.col("query")) == "")
    return stream.groupBy(F.window("asked_at", "1 hour").alias("w"), "kind").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(blank).alias("blank"))


def stream_request_counts(stream: DataFrame, root: str, available_now: bool = True):
    """Run the hourly counts in update mode; each batch logs the changed windows."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), "kind", "requests", "blank")
        ledger.write_batch(rows, f"{root}/counts", batch_id)

    q = (hourly_counts(stream).writeStream.outputMode("update").queryName("request_counts")
         .option("checkpointLocation", f"{root}/checkpoint").foreachBatch(handle))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final counts: the latest logged value of every (window_start, kind)."""
    log = spark.read.parquet(f"{root}/counts")
    w = Window.partitionBy("window_start", "kind").orderBy(F.col("batch_id").desc())
    return (log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("window_start", "kind", F.col("requests").cast("long"), F.col("blank").cast("long")))
