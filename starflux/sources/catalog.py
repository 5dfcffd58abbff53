"""Reading the planet-candidate catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflux.functions.columns import nan_to_null

# Measures of a catalog row, all doubles (days, hours, ppm, Earth radii, kelvin,
# Earth insolation, signal-to-noise, kelvin, log g, solar radii, magnitude,
# degrees, degrees, score).
MEASURES = ("koi_period", "koi_duration", "koi_depth", "koi_impact", "koi_prad", "koi_teq",
            "koi_insol", "koi_model_snr", "koi_steff", "koi_slogg", "koi_srad", "koi_kepmag",
            "ra", "dec", "koi_score")

CATALOG_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("kepid", T.LongType()),
     T.StructField("kepoi_name", T.StringType()), T.StructField("kepler_name", T.StringType()),
     T.StructField("koi_disposition", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES[:-1]]
    + [T.StructField("koi_tce_plnt_num", T.IntegerType()),
       T.StructField("koi_tce_delivname", T.StringType()),
       T.StructField("koi_score", T.DoubleType())])

CATALOG_COLUMNS = tuple(f.name for f in CATALOG_SCHEMA.fields)


def typed_catalog(df: DataFrame) -> DataFrame:
    """Cast the known columns to their types and turn NaN measures into null.

    Texts are kept exactly as stored (no trimming or re-casing). Unknown
    columns pass through after the known ones.
    """
    known = []
    for f in CATALOG_SCHEMA.fields:
        if f.name not in df.columns:
            known.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        else:
            c = c.try_cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = nan_to_null(c)
        known.append(c.alias(f.name))
    extra = [c for c in df.columns if c not in CATALOG_COLUMNS]
    return df.select(*known, *extra)


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet",
                 missing_ok: bool = False) -> DataFrame:
    """Load the catalog with typed columns and NaN as null.

    ``fmt`` is ``parquet`` or ``csv`` (header line, values parsed by name; a
    CSV catalog without ``row_id`` gets file order from the scan). An
    unreadable source raises, unless ``missing_ok`` is set, which gives an
    empty table with the catalog schema.
    """
    try:
        if fmt == "csv":
            raw = spark.read.option("header", True).csv(path)
            if "row_id" not in raw.columns:
                raw = raw.withColumn("row_id", F.monotonically_increasing_id())
        else:
            raw = spark.read.parquet(path)
        return typed_catalog(raw)
    except Exception:
        if missing_ok:
            return spark.createDataFrame([], CATALOG_SCHEMA)
        raise
