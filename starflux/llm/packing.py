"""Packs tokenised documents into as few training sequences as possible.

Where a piece goes depends only on its length and on its rank among pieces of that
length, so the packing is planned from the number of pieces per length: a table of
at most ``capacity`` rows, however large the corpus. Pieces longer than a third of a
sequence fit at most twice into one and are matched greedily, the longest first,
each with the longest partner that still fits. Shorter pieces then fill what is
left, the longest first, each into the smallest gap that takes it.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.llm.common import checkpointed, id_texts
from starflux.llm.sharding import number_slots
from starflux.llm.tokens import token_ids
from starflux.sources.tables import read_table


def _pieces(folder: str, capacity: int, keep_ids: bool):
    def work(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(token_ids(text or "", folder), np.uint32(0)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[start:end]
                    rows.append((doc, piece, start, end - start, zlib.crc32(part.tobytes()), part if keep_ids else None))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
    return work


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length.

    Returns rows ``length, rank, each, sequence, offset``: from ``rank`` on, pieces
    of that length go to ``sequence`` and those after it, ``each`` to a sequence,
    the first at ``offset``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    ranks, rows = np.zeros(capacity + 1, np.int64), []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    used, third = 0, capacity // 3

    def place(length: int, pieces: int, each: int, first: int, offset: int) -> None:
        rows.append((length, ranks[length], each, first, offset))
        ranks[length] += pieces
        left[length] -= pieces

    for long in range(capacity, third, -1):
        partner = min(capacity - long, long)
        while left[long]:
            while partner > third and left[partner] < 1 + (partner == long):
                partner -= 1
            if partner <= third:
                count, gap = int(left[long]), capacity - long
                place(long, count, 1, used, 0)
            else:
                count = int(left[long] // 2 if partner == long else min(left[long], left[partner]))
                gap = capacity - long - partner
                place(long, count, 1, used, 0)
                place(partner, count, 1, used, long)
            gaps[gap].append((used, count))
            used += count
    for short in range(third, 0, -1):
        gap = short
        while left[short]:
            while gap < capacity and not gaps[gap]:
                gap += 1
            each = gap // short
            if gaps[gap]:
                first, count = gaps[gap].pop()
            else:
                first, count = used, -(-int(left[short]) // each)
                used += count
            full = min(count, int(left[short]) // each)
            if full:
                place(short, full * each, each, first, capacity - gap)
                gaps[gap - each * short].append((first, full))
            rest = min(int(left[short]), each - 1) if full < count else 0
            if rest:
                place(short, rest, each, first + full, capacity - gap)
                gaps[gap - rest * short].append((first + full, 1))
            if full + bool(rest) < count:
                gaps[gap].append((first + full + bool(rest), count - full - bool(rest)))
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _assign(plan: np.ndarray):
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def work(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            after = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 3] + after // row[:, 2]),
                 pa.array(row[:, 4] + after % row[:, 2] * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])
    return work


def pack_documents(documents: DataFrame, tokenizers: str | None = None, capacity: int = 2048,
                   keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are ignored,
    and so are rows without an id. Every document ends with token 0; a null text
    counts as empty, so it is that token alone. Only documents longer than a
    sequence are cut, into full pieces after a first one that may be shorter.
    ``tokenizers`` is the vocabulary folder (default: environment variable
    ``TOKENIZER_DIR``), which every executor must have.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, ids,
    sequence_id, offset``. ``ids`` holds the tokens with ``keep_ids``, else null.
    Pieces lie in their sequence without gaps. An empty table gives an empty result.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    pieces = checkpointed(id_texts(documents).mapInArrow(_pieces(folder, capacity, keep_ids), schema))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranked = number_slots(pieces, "length", ["doc_id", "piece"], "rank").withColumn("rank", F.col("rank").cast("long"))
    return ranked.mapInArrow(_assign(plan_packing(counts, capacity)), schema + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents")).drop("ids")
