"""Distributed search for windows of tokens that occur more than once.

1. Every text is cut into runs of windows (see ``rolling``); a range-partitioned
   sort brings equal runs side by side. The sort key ends with the text's id, so
   a run that a large share of all texts contains spreads over many partitions.
2. A run equal to its neighbour is repeated as a whole. Where runs share only
   their anchor, their windows are hashed one by one, counted, and joined back.
3. What was found returns to each text as lists of window positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflux.llm.common import checkpointed, id_texts, row_blocks, text_bytes
from starflux.llm.rolling import Sequence, mixed, runs

# Splits a batch of texts into sequences: (row of each, its first token, codes, bounds).
Reader = Callable[[np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]

_WHOLE, _OPEN = 1, 2


def _run_rows(read: Reader, length: int, gram: int):
    def work(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, skipped, codes, bounds in read(*text_bytes(batch.column(1))):
                head, count, key, body = runs(Sequence(codes), bounds, length, gram)
                owner = np.searchsorted(bounds, head, "right") - 1
                head = head - bounds[owner] + skipped[owner]
                yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(body.view(np.int64)),
                                       pa.array(ids[rows[owner]]), pa.array((head << 12) | count)],
                                      ["key", "body", "doc_id", "run"])
    return work


def _whole_groups(batches):
    """Batches of sorted runs, cut so that runs with one anchor stay together."""
    held = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(x) for x in zip(held, columns, strict=True)]
        if not len(columns[0]):
            continue
        cut = np.searchsorted(columns[0], columns[0][-1])
        if cut:
            yield [c[:cut] for c in columns], False
        held = [c[cut:] for c in columns]
    if held is not None:
        yield held, True


def _settle(earlier_only: bool):
    """Mark runs that repeat as a whole, and those whose windows must be compared singly.

    The first and last anchor of a partition may continue in the next one, so
    their runs are always compared singly too.
    """
    def work(batches):
        outermost = True
        for (key, body, doc, run), last in _whole_groups(batches):
            n = len(key)
            new_key = np.r_[True, key[1:] != key[:-1]]
            new_body = new_key | np.r_[True, body[1:] != body[:-1]]
            body_first = np.flatnonzero(new_body)
            body_of = np.cumsum(new_body) - 1
            key_of = np.cumsum(new_key) - 1
            bodies = np.bincount(key_of[body_first])
            branching = bodies[key_of] > 1
            if outermost:
                branching |= key_of == 0
                outermost = False
            if last:
                branching |= key_of == key_of[-1]
            if earlier_only:
                whole = doc > doc[body_first][body_of]
                single = branching & ~whole
            else:
                whole = np.diff(np.r_[body_first, n])[body_of] > 1
                single = branching & new_body
            found = np.flatnonzero(whole | single)
            state = whole[found] * _WHOLE + single[found] * _OPEN
            yield pa.record_batch([pa.array(doc[found]), pa.array((run[found] << 2) | state)], ["doc_id", "run"])
    return work


def _unpacked(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return packed >> 14, (packed >> 2) & 4095, packed & 3


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for ``count`` values each."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _window_rows(read: Reader, length: int):
    def work(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            marks = batch.column(2)
            for rows, skipped, codes, bounds in read(*text_bytes(batch.column(1))):
                sequence, out = Sequence(codes), []
                for place, row in enumerate(rows):
                    if not marks[int(row)].is_valid:
                        continue
                    head, count, state = _unpacked(marks[int(row)].values.to_numpy())
                    there = bounds[place + 1] - bounds[place] - length + 1
                    head = head - skipped[place]
                    mine = (state & _OPEN > 0) & (head >= 0) & (head < there)
                    at = spread(head[mine], count[mine])
                    out.append((np.full(len(at), ids[row]), at + skipped[place], at + bounds[place],
                                np.repeat(1 + (state[mine] & _WHOLE), count[mine])))
                if out:
                    doc, start, at, weight = (np.concatenate(x) for x in zip(*out, strict=True))
                    value = mixed(sequence.stretches(at, at + length))
                    yield pa.record_batch([pa.array(value.view(np.int64)), pa.array(doc), pa.array(start),
                                           pa.array(weight)], ["value", "doc_id", "start", "weight"])
    return work


def with_repeats(documents: DataFrame, read: Reader, length: int, gram: int, earlier_only: bool) -> DataFrame:
    """``doc_id, text, runs, starts``: where each text holds repeated windows.

    ``runs`` packs stretches of repeated windows (see ``covered``), ``starts``
    lists single ones. With ``earlier_only`` a window counts as repeated if a text with
    a smaller id holds it, otherwise if it occurs at any other place.
    """
    texts = id_texts(documents)
    found = (texts.mapInArrow(_run_rows(read, length, gram), "key long, body long, doc_id long, run long")
             .repartitionByRange("key", "body", "doc_id", "run")
             .sortWithinPartitions("key", "body", "doc_id", "run")
             .mapInArrow(_settle(earlier_only), "doc_id long, run long"))
    marks = checkpointed(found.groupBy("doc_id").agg(F.collect_list("run").alias("runs")))
    branching = marks.select("doc_id", F.filter("runs", lambda r: r.bitwiseAND(_OPEN) > 0).alias("runs"))
    singles = (texts.join(branching, "doc_id", "left")
               .select("doc_id", F.when(F.size("runs") > 0, F.col("text")).alias("text"), "runs")
               .mapInArrow(_window_rows(read, length), "value long, doc_id long, start long, weight long"))
    if earlier_only:
        shared = (singles.groupBy("value").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                  .where("first < last").select("value", "first"))
        repeated = singles.join(shared, "value").where("doc_id > first")
    else:
        shared = singles.groupBy("value").agg(F.sum("weight").alias("n")).where("n > 1").select("value")
        repeated = singles.join(shared, "value")
    starts = repeated.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    return (texts.join(marks.join(starts, "doc_id", "left"), "doc_id", "left")
            .select("doc_id", "text", "runs", "starts"))


def covered(size: int, length: int, marks: pa.Scalar, starts: pa.Scalar) -> np.ndarray:
    """Which of ``size`` tokens lie in a repeated window of ``length`` tokens."""
    edge = np.zeros(size + 1, np.int64)
    if marks.is_valid:
        head, count, state = _unpacked(marks.values.to_numpy())
        whole = state & _WHOLE > 0
        np.add.at(edge, head[whole], 1)
        np.add.at(edge, head[whole] + count[whole] - 1 + length, -1)
    if starts.is_valid:
        start = starts.values.to_numpy()
        np.add.at(edge, start, 1)
        np.add.at(edge, start + length, -1)
    return np.cumsum(edge[:-1]) > 0


def whole_texts(raw: np.ndarray, bounds: np.ndarray, size: int = 1 << 20):
    """Blocks of whole texts: (their rows, raw bytes, bounds from 0)."""
    for first, last in row_blocks(bounds, size):
        part = bounds[first:last + 1]
        yield np.arange(first, last), raw[part[0]:part[-1]], part - part[0]
