"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Only fingerprints that pass a pigeonring filter get the full distance check. Four
16-bit segments form a ring. If two fingerprints differ in at most two bits, some
chain of consecutive segments stays within its proportional budget at every
length: no difference in the first segment, at most one in the first two and in
the first three. A fingerprint without a partner on any such chain is alone.

The distance check lists no pairs. Two fingerprints differ in at most two bits
exactly if flipping at most one bit in each can make them equal, so each one is
filed under itself and its 64 neighbours, and those in one file are linked to the
file's smallest. A group of n close fingerprints takes 65 n rows. Joins are merge
joins by hint, because any side here can grow with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.llm.common import checkpointed, id_texts
from starflux.sources.tables import read_table

_SLICE = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; 0 if it has no words.

    A-Z are lower-cased and words are runs without ASCII white space. A text of
    fewer words than ``shingle`` is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    count = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for first in range(0, count, _SLICE):
        part = words[first:min(first + _SLICE, count) + width - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(width)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def work(batches):
        for batch in batches:
            values = np.array([simhash(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])
    return work


def _chains(fingerprint: Column) -> Column:
    """Keys of which two fingerprints share one if a chain of theirs stays in budget.

    The first segment must be equal and the next two differ in at most one bit,
    hence in at most one of their four bytes, which the key leaves out.
    """
    keys = []
    for start in range(4):
        turned = F.shiftleft(fingerprint, 16 * start)
        if start:
            turned = turned.bitwiseOR(F.shiftrightunsigned(fingerprint, 64 - 16 * start))
        for byte in range(4):
            mask = 0xFFFFFFFFFFFF0000 & ~(0xFF << (16 + 8 * byte))
            keys.append(F.struct(F.lit(4 * start + byte).alias("chain"),
                                 turned.bitwiseAND(F.lit(mask - (1 << 64))).alias("value")))
    return F.array(*keys)


def _neighbours(fingerprint: Column, distance: int) -> Column:
    bits = F.sequence(F.lit(0), F.lit(63))
    one = F.lit(1).cast("long")
    if distance == 2:
        flipped = F.transform(bits, lambda b: F.struct(
            F.lit(-1).alias("bit"), fingerprint.bitwiseXOR(F.call_function("shiftleft", one, b)).alias("near")))
        return F.concat(F.array(F.struct(F.lit(-1).alias("bit"), fingerprint.alias("near"))), flipped)
    return F.transform(bits, lambda b: F.struct(
        b.alias("bit"), fingerprint.bitwiseOR(F.call_function("shiftleft", one, b)).alias("near")))


def links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a > b`` that connect all distinct ``fingerprint`` values at most ``distance`` bits apart."""
    if distance not in (1, 2):
        raise ValueError("fingerprints can be linked at one or two differing bits")
    chained = fingerprints.select("fingerprint", F.explode(_chains(F.col("fingerprint"))).alias("k"))
    chained = chained.select("fingerprint", "k.chain", "k.value")
    shared = chained.groupBy("chain", "value").count().where("count > 1").drop("count")
    candidates = chained.join(shared.hint("merge"), ["chain", "value"]).select("fingerprint").distinct()
    filed = candidates.select("fingerprint", F.explode(_neighbours(F.col("fingerprint"), distance)).alias("k"))
    filed = filed.select("fingerprint", "k.bit", "k.near")
    smallest = filed.groupBy("bit", "near").agg(F.min("fingerprint").alias("b"), F.count(F.lit(1)).alias("n"))
    return (filed.join(smallest.where("n > 1").drop("n").hint("merge"), ["bit", "near"]).where("fingerprint > b")
            .select(F.col("fingerprint").alias("a"), "b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges ``a > b``: each node ``a`` with its smallest reachable ``b``.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to the smallest one it knows, then does so with its smaller ones.
    Long chains shrink quickly and no step holds a component in one task.
    Smallest nodes of a component have no row.
    """
    edges, before = checkpointed(edges), None
    while True:
        state = edges.select(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("m"))
        larger = (both.where("other > node").join(least.hint("merge"), "node")
                  .select(F.col("other").alias("a"), F.least("node", "m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        tied = larger.join(least.hint("merge"), "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
            .alias("e")).select("e.*")
        edges = checkpointed(tied.where("a > b").distinct())


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked at ``distance`` bits or fewer.

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored, and so are rows without an id. Returns ``doc_id, fingerprint, component_id``: the fingerprint as a
    signed 64-bit integer and the smallest id reachable over links. Texts without
    words, null ones included, share fingerprint 0 and form a group like any
    other. An empty table gives an empty result.
    """
    marked = checkpointed(id_texts(documents).mapInArrow(
        _fingerprints(shingle), "doc_id long, fingerprint long"))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    tied = components(links(distinct.select("fingerprint"), distance))
    rooted = (distinct.join(tied.withColumnRenamed("a", "fingerprint").hint("merge"), "fingerprint", "left")
              .select("fingerprint", "first", F.coalesce("b", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest.hint("merge"), "root").select("fingerprint", "component_id")
    return marked.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint of 3-word shingles and its group at two differing bits."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
