"""Finds benchmark passages in training documents.

A benchmark item is the set of its windows of consecutive words. These windows
form a hash set that every task holds while it scans the words of its documents.
A window counts only if its words are equal, never by a hash alone. The set is
bounded: a larger benchmark is searched in several scans.
"""

from __future__ import annotations

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.llm.common import checkpointed, small
from starflux.sources.tables import read_table

# Letters and digits; every character beyond ASCII counts as a letter.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SET_SIZE = 50_000
HITS = "array<struct<start:int,size:int,window:string>>"


def normal_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; a null text has none."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _starts(size: int) -> Column:
    return F.when(F.col("n_words") >= size, F.sequence(F.lit(1), F.col("n_words") - size + 1)).otherwise(
        F.array().cast("array<int>"))


def _window(start: Column, size: Column | int) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def item_windows(benchmark: DataFrame, length: int = 13) -> DataFrame:
    """``item_id, size, window`` for all windows; an item of fewer words is one window."""
    items = benchmark.select(F.col("item_id").cast("string"), normal_words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(length)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    return items.select("item_id", "size", F.explode(F.transform(starts, lambda i: _window(i, F.col("size"))))
                        .alias("window")).distinct()


def _places(size: int, known: list[str]) -> Column:
    """Where in the document a window of ``size`` words is one of ``known``."""
    starts = F.filter(_starts(size), lambda i: _window(i, size).isin(known))
    return F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.lit(size).alias("size"), _window(i, size).alias("window")))


def find_contamination(documents: DataFrame, benchmark: DataFrame, length: int = 13) -> DataFrame:
    """Measure how much of every document stands in a benchmark.

    ``documents`` needs ``doc_id`` (unique) and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    n_words, n_hit, item_ids, contaminated``: ``n_hit`` counts the words inside
    any occurring window, ``item_ids`` lists the items with such windows, sorted
    as text, and a document is contaminated if at least a twentieth of its words
    are hit. Null and empty texts have no words, an item without words or id is
    never found, and an empty benchmark hits nothing.
    """
    windows = checkpointed(item_windows(benchmark, length))
    distinct = windows.select("size", "window").distinct()
    parts = max(1, ceil(distinct.count() / SET_SIZE))
    found = documents.select("doc_id", normal_words(F.col("text")).alias("words"), F.array().cast(HITS).alias("hits"))
    found = found.withColumn("n_words", F.size("words"))
    for part in range(parts):
        known = distinct.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).collect()
        found = found.withColumn("hits", F.concat("hits", *(
            _places(size, [w.window for w in known if w.size == size]) for size in sorted({w.size for w in known}))))
        if part + 1 < parts:
            found = checkpointed(found)
    inside = F.flatten(F.transform("hits", lambda h: F.sequence(h.start, h.start + h.size - 1)))
    found = checkpointed(found.select(
        "doc_id", "n_words", F.size(F.array_distinct(inside)).alias("n_hit"),
        F.array_distinct(F.transform("hits", lambda h: h.window)).alias("windows")))
    items = (found.where("n_hit > 0").select("doc_id", F.explode("windows").alias("window"))
             .join(small(windows.select("item_id", "window")), "window")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return found.join(items, "doc_id", "left").select(
        "doc_id", "n_words", "n_hit", F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.expr("n_hit > 0 AND 20 * n_hit >= n_words").alias("contaminated"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark contamination of every document by windows of 13 words."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                        F.col("n_hit").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
