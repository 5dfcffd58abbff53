"""Counts over whole texts that tell prose from junk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflux.llm.common import find_words, text_bytes
from starflux.llm.hashing import hash_words
from starflux.llm.repeats import whole_texts
from starflux.llm.rolling import Sequence, mixed, window_starts

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_same_words", "n_upper", "n_exclaims", "n_digits")
REPEAT_WORDS = 8

_BLANKS = b" \t\n\x0b\x0c\r"


def _lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip(_BLANKS)]
    return len(lines), len(lines) - len(set(lines))


def _seen_twice(values: np.ndarray) -> np.ndarray:
    _, places, times = np.unique(values, return_inverse=True, return_counts=True)
    return times[places] > 1


def _block_counts(raw: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    def per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][ends])

    start, end, words = find_words(raw, bounds)
    codes = hash_words(raw, start, end)
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(words))
    own = codes + mixed(owner + np.uint64(1))
    same = np.r_[False, own[1:] == own[:-1]] if len(own) else np.zeros(0, bool)
    at = window_starts(words, REPEAT_WORDS)
    at = at[_seen_twice(Sequence(codes).windows(REPEAT_WORDS)[at] + mixed(owner[at] + np.uint64(1)))]
    edge = np.zeros(len(codes) + 1, np.int64)
    edge[at] += 1
    edge[at + REPEAT_WORDS] -= 1
    lines = np.array([_lines(raw[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])], np.int64).reshape(-1, 2)
    blank = np.isin(raw, np.frombuffer(_BLANKS, np.uint8))
    return [np.diff(words), per_text(~blank & (raw & 0xC0 != 0x80), bounds),
            per_text(np.isin(raw, np.frombuffer(b"#*$%&|<>", np.uint8)), bounds), lines[:, 0], lines[:, 1],
            per_text(np.cumsum(edge[:-1]) > 0, words),
            np.bincount(owner[np.unique(own, return_index=True)[1]].astype(np.int64), minlength=texts),
            per_text(same, words), per_text((raw >= 65) & (raw <= 90), bounds), per_text(raw == 33, bounds),
            per_text((raw >= 48) & (raw <= 57), bounds)]


def _count(batches):
    for batch in batches:
        raw, bounds = text_bytes(batch.column(1))
        parts = [_block_counts(part, ends) for _, part, ends in whole_texts(raw, bounds)]
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts, strict=True)] or [[]] * len(COUNTS)
        yield pa.record_batch([batch.column(0), batch.column(2), *(pa.array(c, pa.int64()) for c in columns)],
                              ["doc_id", "stratum", *COUNTS])


def count_text(documents: DataFrame, stratum: str | None = None) -> DataFrame:
    """``doc_id``, ``stratum`` and the columns ``COUNTS`` of every whole text; a null text counts as empty.

    ``stratum`` is the column of that name as text, empty where null or not asked for.
    Words are runs without ASCII white space. ``n_repeat_words`` are words in
    8-word windows found twice or more in the text, ``n_dup_lines`` lines with a
    word that equal an earlier one, ``n_same_words`` words equal to the one before.
    """
    group = F.col(stratum).cast("string") if stratum else F.lit(None).cast("string")
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                            F.coalesce(group, F.lit("")).alias("stratum")).mapInArrow(
        _count, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))


def rates() -> dict[str, Column]:
    """Scale-free statistics over the columns of ``count_text``."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / words,
        "exclaims": F.col("n_exclaims") / words,
        "capitals": F.col("n_upper") / chars,
        "digits": F.col("n_digits") / chars,
        "repeated_lines": F.col("n_dup_lines") / lines,
        "repeated_words": F.col("n_repeat_words") / words,
        "doubled_words": F.col("n_same_words") / words,
        "old_words": 1 - F.col("n_distinct_words") / words,
    }
