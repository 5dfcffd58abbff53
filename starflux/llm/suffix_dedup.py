"""Removal of repeated byte strings by a depth-limited suffix sort.

Suffixes are ordered only through their first ``length`` bytes, most significant
digit first. The first digit is the anchor of a run of neighbouring suffixes, the
second is everything the run covers, and runs that still share a digit but differ
are split into single suffixes whose last digit is the whole window. Suffixes
that stay equal through all digits are exactly the repeated windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.llm.common import row_blocks, text_bytes
from starflux.llm.repeats import covered, with_repeats
from starflux.llm.rolling import BYTE_CODES
from starflux.sources.tables import read_table

_BLOCK = 1 << 20


def _byte_reader(length: int):
    """Blocks of whole texts; a text longer than a block is cut with enough overlap."""
    def read(raw, bounds):
        for first, last in row_blocks(bounds, _BLOCK):
            part = bounds[first:last + 1]
            if part[-1] - part[0] > _BLOCK:
                for skip in range(0, int(part[-1] - part[0]), _BLOCK):
                    piece = raw[part[0] + skip:min(part[0] + skip + _BLOCK + length - 1, part[-1])]
                    yield np.array([first]), np.array([skip]), BYTE_CODES[piece], np.array([0, len(piece)])
            else:
                yield (np.arange(first, last), np.zeros(last - first, np.int64),
                       BYTE_CODES[raw[part[0]:part[-1]]], part - part[0])
    return read


def _cut(length: int):
    def work(batches):
        for batch in batches:
            raw, bounds = text_bytes(batch.column(1))
            removed, spans, kept = [], [], []
            for row in range(batch.num_rows):
                text = raw[bounds[row]:bounds[row + 1]]
                runs, starts = batch.column(2)[row], batch.column(3)[row]
                if runs.is_valid:
                    gone = covered(len(text), length, runs, starts)
                    edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                    text = text[~gone]
                else:
                    edges = np.zeros(0, np.int64)
                kept.append(text.tobytes())
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
                removed.append(int((edges[1::2] - edges[::2]).sum()))
            yield pa.record_batch([
                batch.column(0), pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ], ["doc_id", "n_bytes", "n_removed", "kept", "spans"])
    return work


def remove_repeated_bytes(documents: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere.

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored, and so are rows without an id. Texts are read as UTF-8, a null text as an empty one. All copies of
    a repeated string go, the first included; strings are judged on the input.

    Returns ``doc_id, n_bytes, n_removed, kept, spans``: ``kept`` is what is
    left, as bytes because a cut may split a character, and ``spans`` the maximal
    removed stretches. Texts shorter than ``length`` come back whole, an empty
    table gives an empty result.
    """
    found = with_repeats(documents, _byte_reader(length), length, length // 2, earlier_only=False)
    return found.mapInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, kept binary, "
                                          "spans array<struct<start: long, end: long>>")


def repeated_bytes_report(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 400-byte strings takes from each document."""
    cut = remove_repeated_bytes(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
