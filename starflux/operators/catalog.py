"""Catalog search, exact lookup and per-star counts.

Name search follows the catalog web search: the query is trimmed and
lower-cased and used as a Python regular expression, found anywhere in the
lower-cased ``kepler_name`` or ``kepoi_name``; the first ``limit`` matches in
``row_id`` order are returned. Spark's ``rlike`` uses Java regex syntax and
fails the job on an invalid pattern, so patterns are tried in ``mapInPandas`` with
Python's ``re``: an invalid pattern simply matches nothing.

Queries and names meet in a join on pieces of text. A query without regex syntax
(most typed names) is such a piece itself; a pattern is tried only on the names that
hold a text it requires. Patterns that require no text, or one that very many names
hold, are tried on the catalog in ``row_id`` order until they have their matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflux.functions.columns import parse_long, trim_ws
from starflux.session import kept

DEFAULT_LIMIT = 20
QUERY_BLOCK = 20_000
COMMON_ROWS = 10_000
LONGEST_PIECE = 24
MOST_LETTERS = 100

SYNTAX = frozenset(".^$*+?{}[]\\|()")
# One step of a simple pattern: a wildcard, an anchor or a given character, perhaps repeated.
STEP = re.compile(r"(?:(?P<wild>\.|\\[dswDSW])|[$^]|\\(?P<escaped>[^\w\s])|(?P<char>[^.^$*+?{}\[\]\\|()]))"
                  r"(?P<repeat>[*+?]*)", re.DOTALL)
PIECES = f"""array_distinct(flatten(transform(filter(array(kepler, kepoi), t -> t != ''), t -> flatten(
    transform(sequence(1, length(t)), i -> transform(
        sequence(1, least({LONGEST_PIECE}, length(t) - i + 1)), n -> substring(t, i, n)))))))"""


def normalize_query(c):
    """Trimmed of white space and lower-cased (null stays null)."""
    return F.lower(trim_ws(c))


def _compiled(pattern: str) -> re.Pattern | None:
    try:
        return re.compile(pattern)
    except (re.error, RecursionError, OverflowError):
        return None


def required_pieces(pattern: str, letters: list[str]) -> list[str]:
    """Texts of which every match of ``pattern`` holds at least one; empty if none are known.

    The stretch with the most given characters is taken. It may span one wildcard, which
    is written out with each of ``letters``, the characters that the names consist of.
    """
    steps, at = [], 0
    while at < len(pattern):
        step = STEP.match(pattern, at)
        if step is None:  # a group, class, count or alternative
            return []
        char = step["char"] or step["escaped"] or ("" if step["wild"] else None)
        steps.append(None if step["repeat"] else char)
        at = step.end()
    best, most = [], (0, 0)
    for start in range(len(steps)):
        given = wild = 0
        for end in range(start, min(start + LONGEST_PIECE, len(steps))):
            if steps[end] is None or (not steps[end] and (wild or not letters)):
                break
            given, wild = given + bool(steps[end]), wild + (not steps[end])
            if (given, -wild) > most and given:
                best, most = steps[start:end + 1], (given, -wild)
    if "" in best:
        return ["".join(c or letter for c in best) for letter in letters]
    return ["".join(best)] if best else []


def _split_queries(letters: list[str]):
    """``(normalized, piece, whole)`` of each valid query; ``whole`` if the piece is all there is to find."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for q in batch["normalized"]:
                if len(q) <= LONGEST_PIECE and not SYNTAX.intersection(q):
                    out.append((q, q, True))
                elif _compiled(q):
                    out.extend((q, piece, False) for piece in required_pieces(q, letters) or [None])
            yield pd.DataFrame(out, columns=["normalized", "piece", "whole"]).astype({"whole": bool})
    return split


def _try_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows whose names match their query; rows of one query stand together."""
    query = search = None
    for batch in batches:
        hits = []
        for q, *names in batch[["normalized", "kepler", "kepoi"]].itertuples(index=False):
            if q != query:
                query, search = q, re.compile(q).search
            hits.append(any(isinstance(n, str) and search(n) is not None for n in names))
        yield batch.loc[hits, ["normalized", "row_id"]]


def _try_all(patterns: list[str], limit: int):
    """Tries ``patterns`` on a task's names, sorted by ``row_id``, until each has ``limit`` matches."""
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        searches = {q: p.search for q in patterns if (p := _compiled(q))}
        found = dict.fromkeys(searches, 0)
        for batch in batches:
            out = []
            for row_id, *names in batch.itertuples(index=False):
                texts = [n for n in names if isinstance(n, str)]
                for q in [q for q, search in searches.items() if any(search(t) for t in texts)]:
                    out.append((q, row_id))
                    found[q] += 1
                    if found[q] == limit:
                        del searches[q]
            yield pd.DataFrame(out, columns=["normalized", "row_id"]).astype({"row_id": "int64"})
    return match


def _holders(names: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` pieces with the names that hold them.

    A name has about a hundred pieces, which Spark does not reckon with: it would take them for a small
    table and broadcast them all.
    """
    pieces = names.select("row_id", "entry", F.explode(F.expr(PIECES)).alias("piece"))
    return pieces.join(asked.hint("merge"), "piece")


def _names(catalog: DataFrame) -> DataFrame:
    return catalog.select("row_id", F.lower("kepler_name").alias("kepler"), F.lower("kepoi_name").alias("kepoi"))


def _search_all(names: DataFrame, queries: DataFrame, limit: int, block: int) -> DataFrame | None:
    """Matches of ``queries`` (at most ``limit`` per task) from a pass over all names for every ``block`` of them."""
    blocks = -(-queries.count() // block)
    ordered = names.select("row_id", "kepler", "kepoi").sortWithinPartitions("row_id")
    found = None
    for part in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("normalized"), F.lit(blocks)) == part)
        matches = ordered.mapInPandas(_try_all([r[0] for r in own.collect()], limit), "normalized string, row_id long")
        found = matches if found is None else found.unionAll(matches)
    return found


def _first_matches(found: DataFrame, limit: int) -> DataFrame:
    w = Window.partitionBy("normalized").orderBy("row_id")
    return (found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= limit)
            .select("normalized", "rank", "row_id"))


def match_queries(catalog: DataFrame, queries: DataFrame, limit: int = DEFAULT_LIMIT,
                  block: int = QUERY_BLOCK, common: int = COMMON_ROWS) -> DataFrame:
    """``(normalized, rank, row_id)`` for up to ``limit`` matches per distinct query.

    ``queries`` has a column ``normalized`` (already trimmed and lower-cased).
    Patterns whose required text stands in more than ``common`` rows are tried on the whole
    catalog; about ``block`` of these at a time pass through the Spark driver.
    """
    tasks = 2 * catalog.sparkSession.sparkContext.defaultParallelism
    # ``entry`` tells catalog rows of equal ``row_id`` apart.
    names = kept(_names(catalog).repartition(tasks).withColumn("entry", F.monotonically_increasing_id()))
    letters = [r[0] for r in names.select(F.concat_ws("", "kepler", "kepoi").alias("text")).where("text != ''").select(
        F.explode(F.expr("transform(sequence(1, length(text)), i -> substring(text, i, 1))"))
    ).distinct().limit(MOST_LETTERS + 1).collect()]
    wanted = kept(queries.select("normalized").where("normalized != ''").distinct().mapInPandas(
        _split_queries(letters if len(letters) <= MOST_LETTERS else []), "normalized string, piece string, whole boolean"))
    asked = wanted.where("piece IS NOT NULL").groupBy("piece").agg(F.max("whole").alias("whole"))
    holders = kept(_holders(names, asked))
    found = holders.where("whole").select(F.col("piece").alias("normalized"), "row_id")

    patterns = wanted.where("NOT whole").select("normalized", "piece")
    sizes = holders.groupBy("piece").agg(F.count(F.lit(1)).alias("rows"))
    hard = kept(patterns.join(sizes, "piece", "left").groupBy("normalized").agg(
        F.count("piece").alias("pieces"), F.sum("rows").alias("rows"))
        .where((F.col("pieces") == 0) | (F.col("rows") > common)).select("normalized"))
    candidates = (patterns.join(hard, "normalized", "left_anti").join(holders, "piece")
                  .select("normalized", "row_id", "entry").distinct().join(names, ["row_id", "entry"])
                  .repartition("normalized").sortWithinPartitions("normalized"))
    found = found.unionAll(candidates.mapInPandas(_try_candidates, "normalized string, row_id long"))
    rest = _search_all(names, hard, limit, block)
    return _first_matches(found if rest is None else found.unionAll(rest), limit)


def search_requests(catalog: DataFrame, requests: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """``(request_id, normalized, rank, row_id)`` for each request's matches."""
    req = requests.select("request_id", normalize_query(F.col("query")).alias("normalized"))
    matches = match_queries(catalog, req, limit)
    return req.join(matches, "normalized")


def search_catalog(catalog: DataFrame, query: str | None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The first ``limit`` catalog rows (by row_id) matching one free-text query."""
    spark = catalog.sparkSession
    q = spark.createDataFrame([(query,)], "query string").select(
        normalize_query(F.col("query")).alias("normalized"))
    found = _search_all(_names(catalog), q.where("normalized != ''"), limit, QUERY_BLOCK)
    if found is None:  # nothing is asked for
        found = q.select("normalized", F.lit(None).cast("long").alias("row_id")).limit(0)
    return _first_matches(found, limit).join(catalog, "row_id").select(
        "rank", "row_id", "kepid", "kepoi_name", "kepler_name", "koi_disposition")


def search_catalog_batch(catalog: DataFrame, requests: DataFrame, limit: int = DEFAULT_LIMIT,
                         columns: tuple[str, ...] = ("kepid", "kepoi_name", "kepler_name",
                                                     "koi_disposition")) -> DataFrame:
    """One row per (request, match): request id, rank and the catalog row."""
    hits = search_requests(catalog, requests, limit)
    return hits.join(catalog.select("row_id", *columns), "row_id").select(
        "request_id", "rank", "row_id", *columns)


def lookup_stars(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Exact-name lookup: the lowest-row_id row whose kepler_name or kepoi_name equals the query.

    Case-sensitive and untrimmed. Written as an equi-join on the exploded
    names (an OR join would plan as a nested loop).
    """
    names = (catalog.select("row_id", F.explode(F.array("kepler_name", "kepoi_name")).alias("name"))
             .where(F.col("name").isNotNull())
             .groupBy("name").agg(F.min("row_id").alias("row_id")))
    hit = requests.select("request_id", F.col("query")).join(
        names, F.col("query") == F.col("name"), "left")
    rows = catalog.select("row_id", "kepid", "kepoi_name", "kepler_name", "koi_disposition")
    return hit.join(rows, "row_id", "left").select(
        "request_id", F.col("row_id").isNotNull().alias("found"), "row_id", "kepid",
        "kepoi_name", "kepler_name", "koi_disposition")


def parse_star_ids(requests: DataFrame) -> DataFrame:
    """``(request_id, query, star_id)``: the typed id as a 64-bit integer or null."""
    return requests.select("request_id", "query", parse_long(F.col("query")).alias("star_id"))


def star_counts(catalog: DataFrame) -> DataFrame:
    """Per kepid: all catalog rows, exact 'CONFIRMED' rows and exact 'CANDIDATE' rows."""
    d = F.col("koi_disposition")
    return catalog.groupBy("kepid").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(d == "CONFIRMED").alias("confirmed"),
        F.count_if(d == "CANDIDATE").alias("candidates"))


def planet_counts(catalog: DataFrame, ids: DataFrame, id_col: str = "star_id") -> DataFrame:
    """``ids`` left-joined to the per-star counts; unknown or null ids count 0."""
    counts = star_counts(catalog)
    out = ids.join(counts, ids[id_col] == counts["kepid"], "left").drop("kepid")
    for c in ("total", "confirmed", "candidates"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return out


def disposition_counts(catalog: DataFrame) -> DataFrame:
    """Rows and distinct host stars per exact disposition text (null included)."""
    return catalog.groupBy("koi_disposition").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("kepid").alias("stars"))
