"""Writers for stored outputs: JSON records and version-partitioned curve tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.session import ensure_checkpoint_dir


def json_records(df: DataFrame, key: str) -> DataFrame:
    """``(key, json)``: each row as a JSON object with nulls written out.

    NaN and infinities never reach the text: doubles that are not finite are
    written as null.
    """
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype in ("double", "float"):
            c = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
        cols.append(c.alias(name))
    return df.select(F.col(key), F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines with explicit nulls (NaN and infinity as null) to the new folder ``path``."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype in ("double", "float"):
            c = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
        elif dtype.startswith("array<double"):
            c = F.transform(c, lambda x: F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x))
        cols.append(c.alias(name))
    df.select(*cols).write.option("ignoreNullFields", "false").json(path)


def write_versions(curves: DataFrame, path: str, fmt: str = "parquet", buckets: int = 64,
                   versions: DataFrame | None = None) -> None:
    """Store clean curves clustered by version, replacing only the versions written.

    Parquet stores are hash-bucketed by ``upload_id`` and merged bucket by
    bucket (``upsert``): versions in the input replace their stored rows,
    versions absent from it keep theirs, writing the same input twice gives
    the same rows, and rows within each file are sorted by
    ``(upload_id, time, seq)``. ``versions`` (``upload_id, curve_id``) lists all
    versions that are written: one without a clean point loses its stored rows
    and is kept as a single row without ``seq``, which readers skip. CSV exports
    are written one folder per version with dynamic partition overwrite.
    """
    rows = curves.select("upload_id", "curve_id", "seq", "time", "flux")
    if fmt == "parquet":
        if versions is not None:
            rows = versions.select("upload_id", "curve_id").join(rows.drop("curve_id"), "upload_id", "left")
        upsert(rows, path, "upload_id", buckets, sort=["upload_id", "time", "seq"])
        return
    spark = curves.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (rows.repartition("upload_id").sortWithinPartitions("upload_id", "time", "seq")
         .write.mode("overwrite").partitionBy("upload_id").option("header", True).format(fmt).save(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_versions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        schema = "curve_id long, seq long, time double, flux double, upload_id long"
        return spark.read.schema(schema).option("header", True).csv(path).select(
            "upload_id", "curve_id", "seq", "time", "flux")
    return spark.read.parquet(path).where("seq IS NOT NULL").select("upload_id", "curve_id", "seq", "time", "flux")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def bucket_of(key: str, buckets: int):
    """Stable bucket number of a key column, used to partition keyed stores."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert(rows: DataFrame, path: str, key: str, buckets: int = 64, sort: list[str] | None = None) -> None:
    """Merge ``rows`` into the keyed table at ``path`` (insert or replace by ``key``).

    The table is partitioned by a hash bucket of ``key``; only the buckets
    holding a changed key are rewritten (dynamic partition overwrite), each
    with its unchanged rows plus the new ones. The merged rows are written to
    the checkpoint folder first, so the overwrite never reads its own target.
    If a run stops midway, a bucket holds either its old or its new rows, and
    rerunning the job brings it up to date. A key may have many rows (all of
    them are replaced); ``sort`` orders the rows within each written file.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    new = rows.withColumn("bucket", bucket_of(key, buckets)).checkpoint(eager=True)
    if path_exists(spark, path):
        old = spark.read.parquet(path)
        touched = new.select("bucket").distinct()
        keep = (old.join(touched, "bucket", "left_semi")
                .join(new.select(key), key, "left_anti")
                .select(*new.columns))
        merged = keep.unionByName(new).checkpoint(eager=True)
    else:
        merged = new
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        out = merged.hint("rebalance", F.col("bucket"))  # large buckets get several tasks
        if sort:
            out = out.sortWithinPartitions(*sort)
        out.write.mode("overwrite").partitionBy("bucket").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The keyed table at ``path`` without its bucket column, or None if absent."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).drop("bucket")
