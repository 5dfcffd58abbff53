"""Near-duplicate documents by word shingles, found with MinHash and odd sketches.

Every text is reduced to MinHash samples of its shingle set. Texts that agree in a
whole band of samples are candidates. The samples are also folded into a parity
bitmap, the odd sketch: the number of bits in which two bitmaps differ estimates how
many samples differ, most precisely for similar sets. Candidates that this estimate
cannot rule out are compared by their full shingle sets.

Pairs inside a band are not listed. Each text is first compared with the hubs of its
bands only, those that share most bands with others: where texts were copied from one
original, this is it. The few texts that this leaves outside the group of a hub then
meet the other texts of their bands block by block: an index of the block's shingles
finds all similar sets at once, and one link per group is kept.
Equal sets count as one text throughout.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.llm.common import checkpointed, find_words, id_texts, text_bytes
from starflux.llm.hashing import hash_shingles, hash_words
from starflux.llm.repeats import spread, whole_texts
from starflux.llm.rolling import mixed
from starflux.llm.simhash import components
from starflux.sources.tables import read_table

# Two sets of similarity 0.8 agree in no band once in three million times.
BANDS, ROWS, SKETCH_BITS = 64, 7, 1024
SAMPLES = BANDS * ROWS

_RANDOM = np.random.default_rng(11)
_FACTOR = _RANDOM.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSET = _RANDOM.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_SLICE = 1 << 16
_BUCKET = 1 << 18


def shingle_sets(raw: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """The distinct hashed word shingles of back-to-back texts, A-Z lower-cased, sorted."""
    lowered = raw + np.uint8(32) * ((raw >= 65) & (raw <= 90))
    start, end, words = find_words(lowered, bounds)
    codes = hash_words(lowered, start, end)
    sets = []
    for first, last in zip(words, words[1:]):
        own = min(width, last - first)
        sets.append(np.unique(hash_shingles(codes[first:last], own)) if own else codes[:0])
    return sets


def samples(shingles: np.ndarray) -> np.ndarray:
    """The MinHash samples of one set that is not empty."""
    least = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    step = max(1, _SLICE // SAMPLES)
    for first in range(0, len(short), step):
        np.minimum(least, (short[first:first + step, None] * _FACTOR + _OFFSET).min(0), out=least)
    return least


def fold(least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of rows of MinHash samples."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(least), 1))
    wide = least.astype(np.uint64)
    for row in range(ROWS):
        keys = mixed(keys ^ (wide[:, row::ROWS] + np.uint64(1) << np.uint64(20)))
    places = mixed(wide + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    flat = places.astype(np.int64) + np.arange(len(least))[:, None] * SKETCH_BITS
    odd = np.bincount(flat.ravel(), minlength=len(least) * SKETCH_BITS) & 1
    sketch = np.packbits(odd.astype(np.uint8).reshape(-1, 64), axis=1, bitorder="little").view("<i8")
    return keys.view(np.int64), sketch.reshape(len(least), -1)


def most_odd_bits(similarity: float, margin: float = 6.0) -> int:
    """How many sketch bits of two sets at least this similar differ at most.

    ``margin`` is the number of standard deviations allowed for chance.
    """
    apart = 2 * SAMPLES * (1 - similarity)
    share = math.exp(-2 * apart / SKETCH_BITS)
    from_samples = 4 * SAMPLES * similarity * (1 - similarity) * share ** 2
    from_folding = SKETCH_BITS / 4 * (1 - share ** 2)
    return math.ceil(SKETCH_BITS / 2 * (1 - share) + margin * math.sqrt(from_samples + from_folding))


def _sketches(width: int):
    def work(batches):
        for batch in batches:
            ids = batch.column(0)
            for rows, raw, bounds in whole_texts(*text_bytes(batch.column(1))):
                sets = shingle_sets(raw, bounds, width)
                keys, sketch = fold(np.stack([samples(s) if len(s) else np.zeros(SAMPLES, np.uint32) for s in sets]))
                content = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.record_batch([
                    ids.slice(rows[0], len(rows)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(content, pa.binary()),
                    pa.FixedSizeListArray.from_arrays(keys.ravel(), BANDS).cast(pa.list_(pa.int64())),
                    pa.FixedSizeListArray.from_arrays(sketch.ravel(), SKETCH_BITS // 64).cast(pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "content", "bands", "sketch"])
    return work


def _set_rows(width: int):
    def work(batches):
        for batch in batches:
            for rows, raw, bounds in whole_texts(*text_bytes(batch.column(1))):
                sets = shingle_sets(raw, bounds, width)
                ends = np.cumsum([0, *map(len, sets)])
                flat = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.record_batch([batch.column(0).slice(rows[0], len(rows)),
                                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], ["node", "shingles"])
    return work


def _likely(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``a, b`` that the sizes and odd sketches of both sets do not rule out."""
    one, other = (sketches.select(F.col("node").alias(side), F.struct("n_shingles", "sketch").alias(f"{side}_"))
                  for side in "ab")
    pairs = pairs.join(one.hint("merge"), "a").join(other.hint("merge"), "b")
    differing: Column = F.aggregate(F.zip_with("a_.sketch", "b_.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                                    F.lit(0), lambda total, n: total + n)
    small, large = (f("a_.n_shingles", "b_.n_shingles") for f in (F.least, F.greatest))
    return pairs.where((small >= similarity * large) & (differing <= most_odd_bits(similarity))).drop("a_", "b_")


def _buckets(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """``node, bucket``: texts with the same strongest hub lie together, up to about ``_BUCKET`` shingles in a bucket."""
    homes = members.groupBy("node").agg(F.max("hub").alias("hub")).select("node", F.col("hub.node").alias("home"))
    homes = homes.join(sketches.select("node", "n_shingles").hint("merge"), "node")
    parts = homes.groupBy("home").agg(F.ceil(F.sum("n_shingles") / _BUCKET).alias("parts"))
    return homes.join(parts.hint("merge"), "home").select(
        "node", F.xxhash64("home", F.pmod(F.xxhash64("node"), "parts")).alias("bucket"))


def _compare(percent: int):
    """Compare pairs tile by tile; the sets of a tile come before its pairs."""
    def work(batches):
        tile, sets = None, {}
        for batch in batches:
            similar = []
            for row, (own, a, b) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True)):
                if own != tile:
                    tile, sets = own, {}
                if a is None:
                    sets[b] = batch.column(3)[row].values.to_numpy().view(np.uint64).copy()
                    continue
                small, large = sorted((sets[a], sets[b]), key=len)
                places = np.minimum(np.searchsorted(large, small), len(large) - 1)
                both = np.count_nonzero(large[places] == small)
                if 100 * both >= percent * (len(small) + len(large) - both):
                    similar.append((a, b))
            left, right = zip(*similar, strict=True) if similar else ((), ())
            yield pa.record_batch([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])
    return work


def _confirmed(pairs: DataFrame, texts: DataFrame, buckets: DataFrame, width: int, similarity: float) -> DataFrame:
    """Pairs whose full shingle sets are similar enough.

    All pairs between two buckets are compared in one place, a tile, to which each set
    is sent once, however many pairs it is in.
    """
    one, other = (buckets.toDF(side, f"{side}_bucket").hint("merge") for side in "ab")
    tiled = checkpointed(pairs.join(one, "a").join(other, "b").select(
        F.xxhash64("a_bucket", "b_bucket").alias("tile"), "a", "b"))
    sent = tiled.select("tile", F.explode(F.array("a", "b")).alias("node")).distinct()
    asked = sent.select(F.col("node").alias("doc_id")).distinct()
    sets = texts.join(asked, "doc_id", "left_semi").mapInArrow(_set_rows(width), "node long, shingles array<long>")
    rows = sent.join(sets.hint("merge"), "node").selectExpr("tile", "CAST(NULL AS LONG) AS a", "node AS b", "shingles")
    rows = rows.union(tiled.selectExpr("*", "CAST(NULL AS ARRAY<LONG>) AS shingles"))
    return (rows.repartition("tile").sortWithinPartitions("tile", F.col("a").asc_nulls_first())
            .mapInArrow(_compare(round(100 * similarity)), "a long, b long"))


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs whose texts are in different groups."""
    return (pairs.join(groups.toDF("a", "a_group").hint("merge"), "a").join(groups.toDF("b", "b_group").hint("merge"), "b")
            .where("a_group != b_group").select("a", "b"))


def _grouped(sketches: DataFrame, links: DataFrame) -> DataFrame:
    """``node, group``: every text with the hub of its hub, as far as ``links`` (text, hub) lead.

    Texts of one group are linked; texts of different groups may be too, which costs
    comparisons but no link.
    """
    first, second = links.toDF("node", "hub"), links.toDF("hub", "top")
    tied = first.join(second.hint("merge"), "hub", "left").select("node", F.coalesce("top", "hub").alias("group"))
    return checkpointed(sketches.select("node").join(tied.hint("merge"), "node", "left")
                        .select("node", F.coalesce("group", "node").alias("group")))


def similar_documents(documents: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar enough.

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are ignored,
    and so are rows without an id. Two documents are linked if their sets have at least
    ``similarity`` (in whole percent) of their union in common. Words are runs without
    ASCII white space, with A-Z lower-cased; a text of fewer words than ``width`` is one
    shingle. A text without words, a null one included, is linked with nothing.

    Returns ``doc_id, n_shingles, component_id``: the size of the set and the smallest id
    reachable over links. An empty table gives an empty result.
    """
    texts = id_texts(documents)
    marked = checkpointed(texts.mapInArrow(_sketches(width), "doc_id long, n_shingles long, content binary, "
                                                             "bands array<long>, sketch array<long>"))
    contents = checkpointed(marked.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("node")))
    sketches = marked.join(contents.select(F.col("node").alias("doc_id")).hint("merge"), "doc_id", "left_semi").select(
        F.col("doc_id").alias("node"), "n_shingles", "bands", "sketch")

    filed = sketches.select("node", F.explode("bands").alias("band"))
    shared = filed.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = checkpointed(filed.join(shared.hint("merge"), "band"))
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    sketches = checkpointed(sketches.drop("bands").join(company.hint("merge"), "node"))
    members = members.join(sketches.select("node", "company").hint("merge"), "node")
    hubs = members.groupBy("band").agg(F.max(F.struct("company", "node")).alias("hub"))
    members = checkpointed(members.join(hubs.hint("merge"), "band").select("band", "node", "hub"))

    near = members.where("node != hub.node").select(F.col("node").alias("a"), F.col("hub.node").alias("b"), "hub").distinct()
    buckets = checkpointed(_buckets(members, sketches))
    pairs = checkpointed(_likely(near, sketches, similarity))
    nearest = pairs.groupBy("a").agg(F.max("hub").alias("hub")).select("a", F.col("hub.node").alias("b"))
    links = checkpointed(_confirmed(nearest, texts, buckets, width, similarity))
    groups = _grouped(sketches, links)
    further = _apart(pairs.drop("hub").join(nearest.hint("merge"), ["a", "b"], "left_anti"), groups)
    links = links.union(_confirmed(further, texts, buckets, width, similarity))
    links = links.union(_across(members, groups, sketches, texts, width, similarity))
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    rooted = contents.join(components(links).toDF("node", "group").hint("merge"), "node", "left")
    found = marked.select("doc_id", "n_shingles", "content").join(rooted.hint("merge"), "content", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("group", "node", "doc_id").alias("component_id"))


def _own_shingles(nodes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``node, own``: how many shingles of each text no other one of ``nodes`` has, where there are any."""
    sets = texts.join(nodes.toDF("doc_id"), "doc_id", "left_semi").mapInArrow(
        _set_rows(width), "node long, shingles array<long>").select("node", F.explode("shingles").alias("shingle"))
    alone = sets.groupBy("shingle").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("n")).where("n = 1")
    return alone.groupBy("node").agg(F.count(F.lit(1)).alias("own"))


def _links_between_groups(percent: int):
    """Links from the ``outside`` texts of a tile to its other texts, as few as join the same groups."""
    def work(tile: pa.Table) -> pa.Table:
        batch = tile.combine_chunks()
        node, group, outside = (batch[c].to_numpy() for c in ("node", "group", "outside"))
        sets = [s.values.to_numpy() for s in batch["shingles"]]
        size = np.array([len(s) for s in sets])
        inside = np.flatnonzero(~outside)
        shingles, owner = np.concatenate([sets[i] for i in inside]), np.repeat(inside, size[inside])
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        left, right = [], []
        for row in np.flatnonzero(outside):
            first = np.searchsorted(shingles, sets[row])
            count = np.searchsorted(shingles, sets[row], "right") - first
            both = np.bincount(owner[spread(first, count)], minlength=len(node))
            similar = np.flatnonzero(~outside & (group != group[row]) & (100 * both >= percent * (size[row] + size - both)))
            joined, at = np.unique(group[similar], return_index=True)
            left += [node[row]] * len(at)
            right += node[similar[at]].tolist()
            group = np.where(np.isin(group, joined), group[row], group)
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})
    return work


def _across(members: DataFrame, groups: DataFrame, sketches: DataFrame, texts: DataFrame, width: int,
            similarity: float) -> DataFrame:
    """Links between texts that share a band but are in different groups, none of them the band's hub.

    One text of each such pair is outside the group of the hub. These texts are few; a
    block of them and a block of texts they share bands with form a tile, to which each
    set is sent once. A shingle that only one text has is missing in every partner, which
    bounds the similarity. Most texts far from their hub are ruled out by that alone.
    """
    grouped = members.join(groups.hint("merge"), "node")
    mixed_bands = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    grouped = checkpointed(grouped.join(mixed_bands.select("band").hint("merge"), "band"))
    own = _own_shingles(grouped.select("node").distinct(), texts, width)
    sized = (sketches.select("node", "n_shingles").join(own.hint("merge"), "node", "left")
             .where(F.coalesce("own", F.lit(0)) <= (1 - similarity) * F.col("n_shingles")).select("node"))
    home = groups.select(F.col("node").alias("hub_node"), F.col("group").alias("home"))
    able = checkpointed(grouped.where("node != hub.node").join(sized.hint("merge"), "node")
                        .withColumn("hub_node", F.col("hub.node")).join(home.hint("merge"), "hub_node")
                        .select("band", "node", "hub", "group", (F.col("group") != F.col("home")).alias("outside")))
    strangers = able.where("outside")
    asking = checkpointed(strangers.select("node", "group").distinct()
                          .join(_buckets(strangers, sketches).hint("merge"), "node").withColumnRenamed("bucket", "block"))
    blocks = (strangers.join(asking.select("node", "block").hint("merge"), "node").groupBy("band", "block")
              .agg(F.min("group").alias("low"), F.max("group").alias("high")))
    asked = (able.select("band", "node", "group").join(blocks.hint("merge"), "band")
             .where("low != group OR high != group").select("block", "node", "group").distinct())
    asked = checkpointed(asked.join(_buckets(able, sketches).hint("merge"), "node"))
    asking = asking.join(asked.select("block", "bucket").distinct().hint("merge"), "block")
    sent = checkpointed(asked.withColumn("outside", F.lit(False)).unionByName(asking.withColumn("outside", F.lit(True))))
    sets = (texts.join(sent.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
            .mapInArrow(_set_rows(width), "node long, shingles array<long>"))
    return (sent.join(sets.hint("merge"), "node").groupBy("block", "bucket")
            .applyInArrow(_links_between_groups(round(100 * similarity)), "a long, b long"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near-duplicates at four fifths of its 4-word shingles, and whether it stays."""
    found = similar_documents(read_table(spark, root, "documents"), width=4, similarity=0.8)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
