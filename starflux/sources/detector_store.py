"""Stored detectors: the given table, and those fitted later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.operators.detector import Detector
from starflux.sources.store import path_exists

NUMBERS = ("mean", "scale", "coef", "intercept")
_SCHEMA = "model_id string, mean double, scale double, coef double, intercept double, fitted_at timestamp"


def save_detector(spark: SparkSession, det: Detector, path: str) -> None:
    """Append a fitted detector; rows of others, and earlier fits, stay as they are."""
    det.to_df(spark).withColumn("fitted_at", F.current_timestamp()).write.mode("append").parquet(path)


def known_detectors(detectors: DataFrame, path: str) -> DataFrame:
    """The latest complete row of each ``model_id`` in the table ``detectors`` and the store at ``path``."""
    columns = ["model_id", *NUMBERS, "fitted_at"]
    spark = detectors.sparkSession
    if "fitted_at" not in detectors.columns:
        detectors = detectors.withColumn("fitted_at", F.lit(None).cast("timestamp"))
    known = detectors.select(*columns)
    if path_exists(spark, path):
        known = known.unionByName(spark.read.schema(_SCHEMA).parquet(path))
    latest = known.dropna(subset=list(NUMBERS)).groupBy("model_id").agg(
        F.max(F.struct("fitted_at", *NUMBERS)).alias("d"))
    return latest.select("model_id", *(f"d.{c}" for c in (*NUMBERS, "fitted_at")))
