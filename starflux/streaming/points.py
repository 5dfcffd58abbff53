"""Streaming curve points: exact-once ingestion, live summaries and latest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflux.operators import curves, summary
from starflux.operators.detector import Detector
from starflux.streaming import ledger

POINT_KEYS = ["upload_id", "seq"]
STORE_BUCKETS = 64
STORED_COLUMNS = ["upload_id", "curve_id", "seq", "time", "flux", "received_at"]


def _paths(root: str) -> dict[str, str]:
    return {"points": f"{root}/points", "summaries": f"{root}/summaries", "versions": f"{root}/versions",
            "checkpoint": f"{root}/checkpoint"}


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("upload_id"), F.lit(STORE_BUCKETS)).cast("int")


def ingest_batch(batch: DataFrame, batch_id: int, root: str) -> tuple[DataFrame, list[int]]:
    """Store the batch's new points (raw, NaN and null kept).

    The store is partitioned by a hash bucket of ``upload_id`` and the batch
    id, so de-duplication against earlier batches reads only the buckets this
    batch touches. Returns the stored new points and those buckets.
    """
    paths = _paths(root)
    rows = batch.select(*STORED_COLUMNS).withColumn("bucket", _bucket())
    buckets = sorted(r[0] for r in rows.select("bucket").distinct().collect())
    fresh = ledger.new_rows(rows, paths["points"], batch_id, POINT_KEYS, buckets)
    ledger.write_batch(fresh, paths["points"], batch_id, by=("bucket",))
    stored = batch.sparkSession.read.parquet(paths["points"])
    return stored.where(F.col("batch_id") == batch_id).drop("batch_id"), buckets


def stream_points(stream: DataFrame, root: str, det: Detector | None = None,
                  track_versions: bool = False, available_now: bool = True):
    """Ingest a stream of curve points into ``root``; optionally keep live summaries
    (with ``det``) and the per-star version ledger.

    Per micro-batch: new points are those whose ``(upload_id, seq)`` was not
    stored before (copies inside the batch count once) and are appended as the
    batch's partition. With a detector, every version that received points is
    re-summarised from all of its stored points (late points included) and the
    new summary is logged for the batch. With ``track_versions``, the batch's
    per-(star, version) point counts and latest arrival are logged; totals are
    sums over batches.
    """
    paths = _paths(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh, buckets = ingest_batch(batch, batch_id, root)
        if det is not None:
            touched = fresh.select("upload_id").distinct()
            stored = spark.read.parquet(paths["points"]).where(
                (F.col("batch_id") <= batch_id) & F.col("bucket").isin(buckets))
            pts = stored.join(touched, "upload_id", "left_semi").select(*curves.POINT_COLUMNS)
            s = summary.curve_summary(curves.clean_points(pts), det)
            ledger.write_batch(s, paths["summaries"], batch_id)
        if track_versions:
            inc = fresh.groupBy("curve_id", "upload_id").agg(
                F.count(F.lit(1)).alias("points"), F.max("received_at").alias("last_received"))
            ledger.write_batch(inc, paths["versions"], batch_id)

    return ledger.run(stream, handle, paths["checkpoint"], "points", available_now)


def stored_points(spark: SparkSession, root: str) -> DataFrame:
    """The ingested points: one row per distinct ``(upload_id, seq)``."""
    return spark.read.parquet(_paths(root)["points"]).select(*STORED_COLUMNS)


def live_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Latest logged summary of every version."""
    log = spark.read.parquet(_paths(root)["summaries"])
    w = Window.partitionBy("upload_id").orderBy(F.col("batch_id").desc())
    return (log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("upload_id", "curve_id", "detected", "detection_confidence", "count", "estimated_period",
                    "transit_depth", "transit_duration"))


def latest_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Per star: latest version, number of versions, points of the latest, last arrival."""
    log = spark.read.parquet(_paths(root)["versions"])
    per_version = log.groupBy("curve_id", "upload_id").agg(
        F.sum("points").alias("points"), F.max("last_received").alias("last_received"))
    return per_version.groupBy("curve_id").agg(
        F.max("upload_id").alias("latest_upload_id"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by("points", "upload_id").cast("long").alias("latest_points"),
        F.max("last_received").alias("last_received"))
