"""Jobs over the planet-candidate catalog and the logged lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.operators import catalog as cat
from starflux.operators import reports
from starflux.sources import tables
from starflux.sources.catalog import CATALOG_COLUMNS, read_catalog as _read_catalog

DEFAULT_QUERY = "kepler-1"


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return _read_catalog(spark, tables.table_path(root, "koi_catalog"))


def _requests(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return tables.lookup_requests(spark, root).where(F.col("kind") == kind)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with typed columns and NaN measures as null."""
    return _catalog(spark, root)


def search_catalog(spark: SparkSession, root: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """First twenty catalog rows matching one name query."""
    return cat.search_catalog(_catalog(spark, root), query)


def search_catalog_batch(spark: SparkSession, root: str) -> DataFrame:
    """Name-search matches of every logged search request."""
    return cat.search_catalog_batch(_catalog(spark, root), _requests(spark, root, "search"))


def lookup_stars(spark: SparkSession, root: str) -> DataFrame:
    """Exact-name resolution of every star-detail request."""
    return cat.lookup_stars(_catalog(spark, root), _requests(spark, root, "star"))


def parse_star_id(spark: SparkSession, root: str) -> DataFrame:
    """Typed star id of every pixel-curve request."""
    return cat.parse_star_ids(_requests(spark, root, "kepler"))


def planet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entry counts for the star of every pixel-curve request."""
    ids = cat.parse_star_ids(_requests(spark, root, "kepler")).select("request_id", "star_id")
    return cat.planet_counts(_catalog(spark, root), ids).select(
        "request_id", "star_id", "total", "confirmed", "candidates")


def disposition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows and distinct stars per disposition text."""
    return cat.disposition_counts(_catalog(spark, root))


def search_cards(spark: SparkSession, root: str) -> DataFrame:
    """Result cards of every search match."""
    catalog = _catalog(spark, root)
    hits = cat.search_requests(catalog, _requests(spark, root, "search"))
    rows = hits.join(catalog, "row_id")
    return reports.search_cards(rows)


def star_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Detail-sheet texts of every catalog row."""
    return reports.star_sheet(_catalog(spark, root))


def star_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    """Detail sheet of the candidate named by each star-detail request, or not-found."""
    catalog = _catalog(spark, root)
    requests = _requests(spark, root, "star")
    found = cat.lookup_stars(catalog, requests).select("request_id", "found", "row_id")
    sheet = reports.star_sheet(catalog)
    hits = found.where("found").join(sheet, "row_id").select("request_id", "field", "text")
    misses = (found.where(~F.col("found")).join(requests.select("request_id", "query"), "request_id")
              .select("request_id", F.lit("not_found").alias("field"),
                      F.coalesce(F.col("query"), F.lit("")).alias("text")))
    return hits.unionByName(misses)


def batch_catalog_search(spark: SparkSession, root: str) -> DataFrame:
    """Every search request answered with its match count and matches as JSON.

    The JSON array is built once per distinct normalised query and joined
    back to the requests.
    """
    catalog = _catalog(spark, root)
    requests = _requests(spark, root, "search").select(
        "request_id", cat.normalize_query(F.col("query")).alias("normalized"))
    matches = cat.match_queries(catalog, requests)
    record = F.struct(*[F.col(c) for c in CATALOG_COLUMNS])
    per_query = (matches.join(catalog, "row_id")
                 .groupBy("normalized")
                 .agg(F.count(F.lit(1)).cast("int").alias("n_results"),
                      F.sort_array(F.collect_list(F.struct("rank", record.alias("r")))).alias("_hits")))
    per_query = per_query.select(
        "normalized", "n_results",
        F.to_json(F.transform("_hits", lambda h: h["r"]), {"ignoreNullFields": "false"}).alias("results_json"))
    return requests.join(per_query, "normalized", "left").select(
        "request_id", "normalized",
        F.coalesce(F.col("n_results"), F.lit(0)).cast("int").alias("n_results"),
        F.coalesce(F.col("results_json"), F.lit("[]")).alias("results_json"))


def search_request_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised search queries ranked by demand, with match counts."""
    catalog = _catalog(spark, root)
    req = _requests(spark, root, "search").select(
        cat.normalize_query(F.col("query")).alias("normalized"), "asked_at").where(
        F.col("normalized").isNotNull() & (F.col("normalized") != ""))
    stats = req.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("requests"), F.min("asked_at").alias("first_asked"),
        F.max("asked_at").alias("last_asked"))
    counts = cat.match_queries(catalog, req).groupBy("normalized").agg(
        F.count(F.lit(1)).cast("int").alias("n_results"))
    return stats.join(counts, "normalized", "left").select(
        "normalized", "requests", F.coalesce(F.col("n_results"), F.lit(0)).cast("int").alias("n_results"),
        "first_asked", "last_asked")
