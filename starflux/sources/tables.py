"""Typed access to the stored Parquet tables.

Each table lives at ``{root}/{name}.parquet``. Readers project only the
columns a caller asks for, so Parquet scans prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "curve_points",
    "upload_files",
    "koi_catalog",
    "koi_epochs",
    "target_products",
    "target_pixels",
    "lookup_requests",
    "detectors",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read one stored table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def curve_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "curve_points")


def koi_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "koi_catalog")


def target_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "target_products")


def target_pixels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "target_pixels")


def lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lookup_requests")


def detectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detectors")


def upload_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "upload_files")
