"""Removal of repeated word sequences over a compacted de Bruijn graph.

Every ``length`` consecutive words are an edge of the graph. Neighbouring edges
that share an anchor form a path, so most edges are never handled singly: a path
that an earlier document holds unbranched is repeated as a whole. Paths that
branch are split into their edges, which are joined with the earliest document
holding each edge. Positions in the source text say which words to cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.llm.common import find_words
from starflux.llm.hashing import hash_words
from starflux.llm.repeats import covered, whole_texts, with_repeats
from starflux.sources.tables import read_table


def _read_words(raw, bounds):
    for rows, part, ends in whole_texts(raw, bounds):
        start, end, words = find_words(part, ends)
        yield rows, np.zeros(len(rows), np.int64), hash_words(part, start, end), words


def _cut(length: int):
    def work(batches):
        for batch in batches:
            counts, removed, kept = [], [], []
            for row, text in enumerate(batch.column(1).fill_null("").to_pylist()):
                words = text.encode().split()
                counts.append(len(words))
                runs, starts = batch.column(2)[row], batch.column(3)[row]
                if runs.is_valid:
                    gone = covered(len(words), length, runs, starts)
                    words = [words[i] for i in np.flatnonzero(~gone)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])
    return work


def remove_repeated_passages(documents: DataFrame, length: int = 13) -> DataFrame:
    """Cut every word covered by ``length`` words in a row that an earlier document holds.

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored, and so are rows without an id. Earlier means a smaller ``doc_id``, so the first holder keeps its
    passage. Words are runs without ASCII white space, a null text has none;
    passages are judged on the input.

    Returns ``doc_id, n_words, n_removed, kept``; ``kept`` has the remaining
    words joined by single spaces. Texts of fewer than ``length`` words come back
    whole, an empty table gives an empty result.
    """
    found = with_repeats(documents, _read_words, length, (length + 1) // 2, earlier_only=True)
    return found.mapInArrow(_cut(length), "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages_report(spark: SparkSession, root: str) -> DataFrame:
    """What removing 13-word passages of earlier documents takes from each document."""
    cut = remove_repeated_passages(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
