"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library is tuned for. AQE re-plans joins and coalesces or splits
# shuffle partitions at run time; skew-join handling splits hot join keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starflux",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stores and lineage cuts live under it so that every executor can read
    them after a failure. It must be set by the deployment.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; stores need a shared folder")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/starflux-{name}-{uuid.uuid4().hex[:12]}"


def store_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A stable store folder (kept across runs) under the shared folder.

    ``source`` (the input tables' folder) is folded into the name, so stores
    built from different inputs never mix.
    """
    if source is None:
        return f"{checkpoint_root(spark)}/starflux-store/{name}"
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/starflux-store/{name}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder from the session settings."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/checkpoints")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, for plans that read it several times.

    Later steps read only the columns they need, and Spark knows the size of what it joins.
    """
    path = work_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


LARGE_PRODUCT_KEY = "starflux.largeProductCadences"
DEFAULT_LARGE_PRODUCT_CADENCES = 2_000_000


def large_product_cadences(spark: SparkSession) -> int | None:
    """Exposure count above which a pixel product is spread over many tasks
    (session setting ``starflux.largeProductCadences``; ``off`` disables it)."""
    value = spark.conf.get(LARGE_PRODUCT_KEY, str(DEFAULT_LARGE_PRODUCT_CADENCES))
    return None if value == "off" else int(value)
