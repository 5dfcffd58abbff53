"""Display texts: result cards, detail sheets, profile sheets and analysis reports.

All formatting is JVM-side (``format_string``, ``date_format``); row-to-lines
reports use ``posexplode`` of a filtered array of label/text structs, so each
report line is produced in the same pass as its summary row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflux.functions.columns import fmt_or

HIGH_TEXT = "High detection probability. Periodic dips suggest a likely transit."
LOW_TEXT = "Low detection probability. Flux variations may be due to stellar activity."

# Detail-sheet fields in display order, with their printf format; None marks
# fields shown as plain text.
SHEET_FIELDS = (
    ("kepid", None),
    ("kepoi_name", None),
    ("kepler_name", None),
    ("koi_disposition", None),
    ("koi_period", "%.2f days"),
    ("koi_duration", "%.2f hours"),
    ("koi_depth", "%.0f ppm"),
    ("koi_impact", "%.3f"),
    ("koi_prad", "%.2f R⊕"),
    ("koi_teq", "%.0f K"),
    ("koi_insol", "%.1f S⊕"),
    ("koi_model_snr", "%.1f"),
    ("koi_steff", "%.0f K"),
    ("koi_slogg", "%.2f"),
    ("koi_srad", "%.2f R☉"),
    ("koi_kepmag", "%.2f"),
    ("ra", "%.6f°"),
    ("dec", "%.6f°"),
    ("koi_tce_plnt_num", None),
    ("koi_tce_delivname", None),
    ("koi_score", "%.3f"),
)


def interpretation(confidence: Column) -> Column:
    """Plain-language reading of a (rounded) confidence; null counts as 0."""
    return F.when(F.coalesce(confidence, F.lit(0.0)) >= 50.0, F.lit(HIGH_TEXT)).otherwise(F.lit(LOW_TEXT))


def interpret(summaries: DataFrame, key: str = "curve_id") -> DataFrame:
    return summaries.select(key, "detection_confidence",
                            interpretation(F.col("detection_confidence")).alias("interpretation"))


def search_cards(rows: DataFrame) -> DataFrame:
    """Result cards for search matches (rows carry the catalog columns)."""
    disp = F.col("koi_disposition")
    name = F.when(F.col("kepler_name").isNull() | (F.col("kepler_name") == ""), F.col("kepoi_name")) \
        .otherwise(F.col("kepler_name"))
    status = F.when(disp.isNull() | (disp == ""), F.lit("Unknown")).otherwise(disp)
    status_class = F.regexp_replace(F.lower(disp), "^([^ ]*) ", "$1-")
    return rows.select(
        "request_id", "rank", name.alias("name"), "kepoi_name", status.alias("status"),
        status_class.alias("status_class"),
        fmt_or(F.col("koi_period"), "%.2f days", "Unknown").alias("period_text"),
        fmt_or(F.col("koi_depth"), "%.0f ppm", "Unknown").alias("depth_text"))


def _sheet_text(field: str, fmt: str | None) -> Column:
    c = F.col(field)
    if field == "koi_disposition":
        return F.coalesce(c, F.lit("Unknown"))
    if fmt is not None:
        return fmt_or(c, fmt, "N/A")
    text = c.cast("string")
    missing = c.isNull() | (text == "")
    if field in ("kepid", "koi_tce_plnt_num"):
        missing = missing | (c == 0)
    return F.when(missing, F.lit("N/A")).otherwise(text)


def star_sheet(catalog: DataFrame) -> DataFrame:
    """One ``(row_id, field, text)`` row per detail-sheet field of each catalog row."""
    items = F.array(*[F.struct(F.lit(f).alias("field"), _sheet_text(f, fmt).alias("text"))
                      for f, fmt in SHEET_FIELDS])
    return catalog.select("row_id", F.explode(items).alias("_i")).select(
        "row_id", "_i.field", "_i.text")


def profile_sheet(profiles: DataFrame, key: str = "star_id") -> DataFrame:
    """Display texts of star profiles; null or zero shows as an em dash, counts as numbers."""
    dash = "—"

    def num(c: str, fmt: str) -> Column:
        return fmt_or(F.col(c), fmt, dash)

    rng = F.when(F.col("time_start").isNull() | F.col("time_end").isNull()
                 | (F.col("time_start") == 0) | (F.col("time_end") == 0), F.lit(dash)) \
        .otherwise(F.format_string("%.2f - %.2f", F.col("time_start"), F.col("time_end")))
    points = F.when(F.col("data_points").isNull() | (F.col("data_points") == 0), F.lit(dash)) \
        .otherwise(F.col("data_points").cast("string"))
    count = (lambda c: F.coalesce(F.col(c), F.lit(0)).cast("string"))
    return profiles.select(
        key, num("ra", "%.6f°").alias("ra_text"), num("dec", "%.6f°").alias("dec_text"),
        num("magnitude", "%.2f").alias("magnitude_text"), points.alias("points_text"),
        rng.alias("range_text"), count("total").alias("total_text"),
        count("confirmed").alias("confirmed_text"), count("candidates").alias("candidates_text"),
        num("mean", "%.6f").alias("mean_text"), num("min", "%.6f").alias("min_text"),
        num("max", "%.6f").alias("max_text"), num("std", "%.6f").alias("std_text"))


def request_outcomes(requests: DataFrame, answered: DataFrame) -> DataFrame:
    """Per kind of request, how many are among the ``request_id`` values of ``answered``, which are unique."""
    known = answered.select("request_id", F.lit(True).alias("_answered"))
    return requests.join(known, "request_id", "left").groupBy("kind").agg(
        F.count(F.lit(1)).alias("requests"), F.count("_answered").alias("answered")
    ).withColumn("unanswered", F.col("requests") - F.col("answered"))


def analysis_report(summaries: DataFrame, generated_at, key: str = "upload_id") -> DataFrame:
    """Numbered ``(label, text)`` report lines for each summary row.

    Period, depth and duration lines appear only when non-null and non-zero;
    the numbering has no gaps.
    """
    stamp = F.date_format(F.lit(generated_at).cast("timestamp"), "yyyy-MM-dd HH:mm:ss")
    status = F.when(F.col("detected"), F.lit("Exoplanet Detected")).otherwise(F.lit("No Exoplanet Detected"))
    conf = F.format_string("%.2f%%", F.coalesce(F.col("detection_confidence"), F.lit(0.0)))

    def line(label: str, text: Column, keep: Column | None = None) -> Column:
        return F.struct(F.lit(label).alias("label"), text.alias("text"),
                        (keep if keep is not None else F.lit(True)).alias("keep"))

    def opt(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != 0)

    lines = F.array(
        line("Generated on", stamp),
        line("Detection Status", status),
        line("Detection Confidence", conf),
        line("Average Flux", fmt_or(F.col("avg_flux"), "%.6f", "N/A", zero_is_missing=False)),
        line("Minimum Flux", fmt_or(F.col("min_flux"), "%.6f", "N/A", zero_is_missing=False)),
        line("Data Points Analyzed", F.coalesce(F.col("count"), F.lit(0)).cast("string")),
        line("Estimated Period", F.format_string("%.6f", F.col("estimated_period")), opt("estimated_period")),
        line("Transit Depth", F.format_string("%.6f", F.col("transit_depth")), opt("transit_depth")),
        line("Transit Duration", F.format_string("%.6f", F.col("transit_duration")), opt("transit_duration")),
        line("Interpretation", interpretation(F.col("detection_confidence"))),
    )
    kept = F.filter(lines, lambda x: x["keep"])
    return summaries.select(key, F.posexplode(kept).alias("_n", "_l")).select(
        key, (F.col("_n") + 1).cast("int").alias("line_no"),
        F.col("_l.label").alias("label"), F.col("_l.text").alias("text"))
