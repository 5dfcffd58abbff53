"""Token ids against the full tokenizer, exact coverage of documents, and packing density."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starflux.llm.packing import pack_documents, plan_packing
from starflux.llm.tokens import VOCABULARY, token_ids

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, VOCABULARY + ".json"))


def test_token_ids(tokenizer, texts):
    odd = ["", " ", "  ", " a", "a ", "a  b", "a \n b", "a b c  d", "it's 12'30 we'll", "a <|endoftext|> b", "é\u0085 x",
           "tab\tx \ty", "\x1c \x1d", "a\r\n b", " 　", "x" * 300, "日本 語 \U0001f600 \U0001f600"]
    for text in [*odd, *(t for t in texts.values() if t)]:
        assert token_ids(text, FOLDER).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:40]


@pytest.mark.parametrize("capacity", [64, 2048])
def test_pieces_cover_documents_and_sequences(documents, texts, tokenizer, capacity):
    rows = pack_documents(documents, capacity=capacity, keep_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
    for i, text in texts.items():
        parts = sorted(pieces[i], key=lambda r: r.piece)
        assert sum((p.ids for p in parts), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.piece for p in parts] == list(range(len(parts)))
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert all(p.length == capacity for p in parts[1:])
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= capacity


def filled(plan, counts, capacity):
    """Tokens per sequence under a plan, checking that every piece has a place of its own."""
    taken = defaultdict(list)
    for length, count in counts.items():
        steps = [row for row in plan if row[0] == length]
        for rank in range(count):
            _, first, each, sequence, offset = [s for s in steps if s[1] <= rank][-1]
            taken[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
    for spans in taken.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    return taken


def test_plans_are_valid_and_dense():
    rng = random.Random(4)
    for capacity in (1, 2, 3, 10, 100):
        for _ in range(30):
            counts = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(rng.randint(1, 25))}
            used = len(filled(plan_packing(counts, capacity), counts, capacity))
            assert used <= 11 / 9 * max(1, sum(k * n for k, n in counts.items()) / capacity, sum(
                n for k, n in counts.items() if 2 * k > capacity), (sum(
                    n for k, n in counts.items() if 3 * k > capacity) + 1) // 2) * 1.15 + 1
    assert len(filled(plan_packing({60: 50, 40: 50}, 100), {60: 50, 40: 50}, 100)) == 50


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
