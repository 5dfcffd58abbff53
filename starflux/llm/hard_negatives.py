"""Hard negatives for training embeddings: near misses just below each positive.

An anchor's positives are its best rows of the same label. A negative of another label
is hard if its score lies in a window below a positive's score. Both searches are
threshold joins between a block of anchors and a block of rows:

1. Only leading dimensions are indexed. The norms of what is left out bound how much
   the other dimensions can add, so most rows are ruled out by partial scores.
2. Rows that remain are scored in full.
3. The threshold starts high and is lowered until every window holds enough rows. What
   a block has found raises the threshold for the next one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflux.llm.common import checkpointed
from starflux.sources.tables import read_table

ANCHOR_BLOCK, ROW_BLOCK = 8192, 16384
_ANCHORS, _ROWS = 512, 4096
_EXACT = float(1 << 53)
_INDEXED = 0.9
_PAIRS = 1 << 18


def _tails(vectors: np.ndarray, head: int) -> np.ndarray:
    """Norms of what lies beyond the first ``head`` dimensions, never rounded down."""
    return np.sqrt((vectors[:, head:] ** 2).sum(1)) * (1 + 1e-9)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of paired whole-number vectors, exact also beyond 53 bits."""
    bound = np.sqrt((a ** 2).sum(1) * (b ** 2).sum(1)).max(initial=0)
    if bound < _EXACT:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    return np.einsum("ij,ij->i", a.astype(np.int64), b.astype(np.int64))


def _first(found: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` rows (anchor, window, score, id) of every window, best score first."""
    found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
    new = np.r_[True, (found[0, 1:] != found[0, :-1]) | (found[1, 1:] != found[1, :-1])][:found.shape[1]]
    start = np.flatnonzero(new)
    rank = np.arange(found.shape[1]) - np.repeat(start, np.diff(np.r_[start, found.shape[1]]))
    return found[:, rank < count]


def _scored(anchors, part, who, row, ids, first, low, high, allowed) -> np.ndarray:
    """Anchor, window, score and id of the pairs that are allowed and fall into a window."""
    usable = allowed(who, row + first)
    who, row = who[usable], row[usable]
    score = _products(anchors[who], part[row])
    pair, window = np.nonzero((score[:, None] >= low[who]) & (score[:, None] <= high[who]))
    return np.stack([who[pair], window, score[pair], ids[row[pair] + first]])


def fill_windows(anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
                 allowed, count: int) -> np.ndarray:
    """The first ``count`` rows of every window of every anchor, best score first, ties by id.

    ``anchors`` and ``rows`` hold whole numbers. Window ``j`` of anchor ``i`` takes scores
    from ``low[i, j]`` to ``high[i, j]``; an empty one has ``low > high``. ``allowed(i, r)``
    says which pairs count. Returns the columns anchor, window, score and id.
    """
    best = np.zeros((4, 0), np.int64)
    energy = np.cumsum((rows ** 2).sum(0))
    head = min(rows.shape[1], int(np.searchsorted(energy, _INDEXED * energy[-1])) + 1) if len(energy) else 0
    anchor_tail = _tails(anchors, head)
    low = np.maximum(low, -_tails(anchors, 0)[:, None] * _tails(rows, 0).max(initial=0) - 1)
    for first in range(0, len(rows), _ROWS):
        part = rows[first:first + _ROWS]
        most = anchors[:, :head] @ part[:, :head].T + anchor_tail[:, None] * _tails(part, head) + 1e-3
        unfilled, above = low <= high, np.full(len(anchors), np.inf)
        for wanted in (16 * count, 256 * count, len(part)):
            floor = np.where(unfilled, low, np.inf).min(1)
            threshold = floor
            if wanted < len(part):
                threshold = np.maximum(floor, np.partition(most, -wanted, axis=1)[:, -wanted])
            who, row = np.nonzero((most >= threshold[:, None]) & (most < above[:, None]))
            for some in range(0, len(who), _PAIRS):
                pairs = who[some:some + _PAIRS], row[some:some + _PAIRS]
                best = _first(np.c_[best, _scored(anchors, part, *pairs, ids, first, low, high, allowed)], count)
            above = np.minimum(above, threshold)
            sure = best[:, best[2] >= above[best[0]]]
            unfilled &= np.bincount(sure[0] * low.shape[1] + sure[1], minlength=low.size).reshape(low.shape) < count
            if not unfilled.any() or (threshold == floor).all():
                break
        window = best[0] * low.shape[1] + best[1]
        full = np.flatnonzero(np.bincount(window, minlength=low.size) >= count)
        low.ravel()[full] = best[2, np.searchsorted(window, full, "right") - 1]
    return best


def _matrix(column: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Lists of numbers as rows of a matrix, dimensions in ``order``, missing ones 0."""
    column = column.combine_chunks()
    length = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), len(order)))
    out[np.repeat(np.arange(len(column)), length),
        np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)] = column.flatten().to_numpy()
    return out[:, order]


def _join(order: np.ndarray, same_label: bool, least: int, count: int):
    def work(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, ids = _matrix(right["vector"], order), right["vec_id"].to_numpy()
        labels, found = right["group"].to_numpy(), []
        for first in range(0, left.num_rows if len(ids) else 0, _ANCHORS):
            some = left.slice(first, _ANCHORS)
            own, group = some["vec_id"].to_numpy(), some["group"].to_numpy()
            scores = some["scores"].combine_chunks()
            width = np.diff(scores.offsets.to_numpy())
            high = np.full((len(own), max(1, width.max())), -np.inf)
            high[np.arange(high.shape[1]) < width[:, None]] = scores.flatten().to_numpy()
            if same_label:
                low, high = np.full((len(own), 1), -np.inf), np.full((len(own), 1), np.inf)
            else:
                low = np.where(np.isfinite(high), np.ceil(np.where(np.isfinite(high), high, 0) * least / 100), np.inf)
            anchors = _matrix(some["vector"], order)

            def allowed(who, row, own=own, group=group):
                return ((group[who] == labels[row]) == same_label) & (own[who] != ids[row])

            best = fill_windows(anchors, rows, ids, low, high, allowed, count)
            found.append(np.stack([own[best[0]], *best[1:]]))
        columns = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
        return pa.table([pa.array(c) for c in columns], ["anchor_id", "place", "score", "vec_id"])
    return work


def _searched(anchors: DataFrame, rows: DataFrame, order: np.ndarray, same_label: bool, least: int, count: int,
              sizes: tuple[int, int]) -> DataFrame:
    """``anchor_id, place, score, vec_id, rank``: the first ``count`` rows of each window, over all blocks."""
    anchor_blocks, row_blocks = sizes
    keys = ["anchor_block", "row_block"] + ["group"] * same_label

    def spread(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks).cast("long"))

    # New column identities, since anchors and rows come from one table.
    left = (anchors.select(*(F.col(c).alias(c) for c in anchors.columns))
            .withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", spread(row_blocks)))
    right = rows.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", spread(anchor_blocks))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _join(order, same_label, least, count), "anchor_id long, place long, score long, vec_id long")
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        least: int = 80, scale: int = 256) -> DataFrame:
    """For every anchor and each of its positives, the hardest negatives.

    ``embeddings`` needs ``vec_id`` (unique), ``embedding`` (numbers) and ``label``; other
    columns are ignored. ``anchors`` says which rows are anchors. Rows without an id or label, without a
    vector, or with a null or non-finite component take no part. Components become
    whole numbers, ``floor(scale * x)``; a shorter vector counts as followed by zeros. A score
    is the inner product with the anchor; higher ones come first, ties by smaller id.

    The positives of an anchor are its first ``positives`` other rows of the same label. The
    negatives of a positive are the first ``negatives`` rows of other labels that score at most
    as much as the positive and at least ``least`` percent of it. Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``. An anchor without
    positives or a positive without negatives has no row.
    """
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    bad = F.exists("embedding", lambda x: F.coalesce(F.isnan(x) | (F.abs(x.cast("double")) == float("inf")), F.lit(True)))
    rows = checkpointed(embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad).select(
        F.col("vec_id").cast("long"), F.xxhash64("label").alias("group"), vector.alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor")))
    weights = (rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum(F.col("col").cast("double") ** 2).alias("weight"))
               .collect())
    order = np.zeros(max((r.pos for r in weights), default=-1) + 1)
    for r in weights:
        order[r.pos] = -r.weight
    order = np.argsort(order, kind="stable")
    size = rows.select(F.count_if("anchor").alias("anchors"), F.count(F.lit(1)).alias("rows")).first()
    sizes = max(1, -(-size.anchors // ANCHOR_BLOCK)), max(1, -(-size.rows // ROW_BLOCK))

    asked, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    none = asked.withColumn("scores", F.array().cast("array<long>"))
    chosen = checkpointed(_searched(none, rows, order, True, 0, positives, sizes))
    listed = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("list"))
    windows = asked.join(listed, "vec_id").select("vec_id", "group", "vector", F.col("list.score").alias("scores"))
    hard = _searched(windows, rows, order, False, least, negatives, sizes)
    return (hard.select("anchor_id", (F.col("place") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"),
                        F.col("score").alias("negative_score"))
            .join(chosen.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                                F.col("score").alias("positive_score")), ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Every seventh row gets the next label first, so that rows of different labels can be
    close, as they are where labels are noisy.
    """
    rows = read_table(spark, root, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
