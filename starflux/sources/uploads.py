"""Raw uploaded files: validation, header-bound parsing and ingestion.

A submitted file is one row (``file_id``, ``curve_id``, ``file_name``,
``uploaded_at``, ``content``). Everything here is row-local array work
(``split``, ``filter``, ``posexplode``): validating and parsing files needs no
shuffle, so it scales with the number of files and executors.

Rules: lines end at LF with one trailing CR removed; blank lines are ignored;
the header is the first remaining line; columns bind by exact header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflux.functions.columns import trim_ws

_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = r"^[+-]?(inf|infinity)$"

NO_NAME, NOT_CSV, UNPARSABLE, NO_FLUX, NO_POINTS = "no_name", "not_csv", "unparsable", "no_flux", "no_points"


def parse_number(c: Column) -> Column:
    """Trimmed text as a double: decimal or exponent form, 'inf' as infinity.

    Blank, non-numeric ('n/a', '-') and 'nan' (any case) give null.
    """
    t = F.lower(trim_ws(c))
    return (F.when(t.rlike(_NUMBER), t.try_cast("double"))
            .when(t.rlike(_INFINITY), F.when(t.startswith("-"), F.lit(float("-inf")))
                  .otherwise(F.lit(float("inf")))))


def with_lines(files: DataFrame) -> DataFrame:
    """Add ``header`` (field array) and ``data`` (array of non-blank data lines)."""
    lines = F.transform(F.split(F.col("content"), "\n"), lambda x: F.regexp_replace(x, "\r$", ""))
    kept = F.filter(lines, lambda x: trim_ws(x) != "")
    return (files.withColumn("_lines", F.when(F.col("content").isNotNull(), kept))
            .withColumn("header", F.split(F.try_element_at(F.col("_lines"), F.lit(1)), ",", -1))
            .withColumn("data", F.when(F.size("_lines") > 1,
                                       F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(1))))
                        .otherwise(F.array().cast("array<string>")))
            .drop("_lines"))


def _reason() -> Column:
    name = F.col("file_name")
    widest = F.aggregate(F.col("data"), F.lit(0), lambda acc, x: F.greatest(acc, F.size(F.split(x, ",", -1))))
    unparsable = (F.col("content").isNull() | (F.col("content") == "") | F.col("header").isNull()
                  | (widest > F.size("header")))
    return (F.when(name.isNull() | (name == ""), F.lit(NO_NAME))
            .when(~F.lower(name).endswith(".csv"), F.lit(NOT_CSV))
            .when(unparsable, F.lit(UNPARSABLE))
            .when(~F.array_contains(F.col("header"), "flux"), F.lit(NO_FLUX)))


def validate_files(files: DataFrame) -> DataFrame:
    """``(file_id, ok, reason)``; the first failing check names the reason."""
    v = with_lines(files).withColumn("reason", _reason())
    return v.select("file_id", F.col("reason").isNull().alias("ok"), "reason")


def checked_files(files: DataFrame) -> DataFrame:
    """Files with ``header``, ``data``, ``ok`` and ``reason`` columns."""
    v = with_lines(files).withColumn("reason", _reason())
    return v.withColumn("ok", F.col("reason").isNull())


def parse_points(checked: DataFrame, fill_time: bool = False) -> DataFrame:
    """One row per non-blank data line of accepted files.

    ``seq`` is the 0-based data-line position. Flux binds to the field named
    exactly 'flux' and time to the field named exactly 'time'; without a time
    field, time is null, or ``seq`` when ``fill_time`` is set. Missing fields
    of short lines give null.
    """
    stamp = F.col("uploaded_at") if "uploaded_at" in checked.columns else F.lit(None).cast("timestamp")
    ok = checked.where("ok").select(
        "file_id", "curve_id", stamp.alias("uploaded_at"), "data",
        F.array_position("header", "flux").cast("int").alias("_fi"),
        F.array_position("header", "time").cast("int").alias("_ti"))
    rows = ok.select("file_id", "curve_id", "uploaded_at", "_fi", "_ti",
                     F.posexplode("data").alias("seq", "_line"))
    fields = F.split(F.col("_line"), ",", -1)
    time_text = F.when(F.col("_ti") > 0, F.try_element_at(fields, F.col("_ti")))
    time = parse_number(time_text)
    if fill_time:
        time = F.when(F.col("_ti") > 0, time).otherwise(F.col("seq").cast("double"))
    return rows.select(
        "file_id", "curve_id", F.col("seq").cast("long").alias("seq"), time.alias("time"),
        parse_number(F.try_element_at(fields, F.col("_fi"))).alias("flux"), "uploaded_at")


def read_curves(files: DataFrame) -> DataFrame:
    """Points of every accepted file: ``(file_id, curve_id, seq, time, flux)``."""
    return parse_points(checked_files(files)).drop("uploaded_at")


def files_from_path(spark, path: str, pattern: str | None = None) -> DataFrame:
    """Raw files in storage as submitted-file rows.

    ``file_id`` is a hash of the full path, ``file_name`` the last path
    component, ``uploaded_at`` the modification time and ``content`` the file
    decoded as UTF-8; ``curve_id`` is null (no star was named). Each file is
    one row, so validation and parsing stay row-local.
    """
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    raw = reader.load(path)
    return raw.select(
        F.xxhash64("path").alias("file_id"), F.lit(None).cast("long").alias("curve_id"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("uploaded_at"),
        F.col("content").cast("string").alias("content"))
