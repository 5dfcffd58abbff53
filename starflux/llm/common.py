"""Shared helpers: lineage cuts, size-checked broadcasts, and text as NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflux.session import ensure_checkpoint_dir

BROADCAST_ROWS = 200_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def id_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all rows that have an id."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else unchanged.

    Counting reads at most ``rows + 1`` rows of each partition, so pass a
    checkpointed or stored table.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as UTF-8: the bytes of all rows and the n + 1 row bounds (null: empty)."""
    column = column.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_blocks(bounds: np.ndarray, size: int = 1 << 20):
    """Ranges of whole rows, each of about ``size`` bytes or of one longer row."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last
        first = last


def find_words(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without ASCII white space) of back-to-back texts.

    Returns each word's first byte and end, and the bounds that give the words
    of each text.
    """
    gap = np.ones(len(raw) + 1, dtype=bool)
    gap[:-1] = _SPACE[raw]
    before = np.ones(len(raw), dtype=bool)
    before[1:] = gap[:-2]
    inner = bounds[(bounds > 0) & (bounds < len(raw))]
    before[inner] = True
    after = gap[1:].copy()
    after[inner - 1] = True
    starts = np.flatnonzero(before & ~gap[:-1])
    ends = np.flatnonzero(after & ~gap[:-1]) + 1
    return starts, ends, np.searchsorted(starts, bounds)
