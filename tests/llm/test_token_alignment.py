"""Aligned tokens against a walk over both tokenizations, one byte range at a time."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from starflux.llm import token_alignment
from starflux.llm.token_alignment import align_tokens
from starflux.llm.tokens import SPECIAL, ranks, token_ids

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def walk(first, second):
    """Overlapping pairs and groups of two lists of (id, bytes)."""
    links, groups, at, other, end, other_end = [], [([first[0][0]], [second[0][0]])], 0, 0, len(first[0][1]), len(second[0][1])
    while True:
        links.append((first[at][0], second[other][0]))
        both = end == other_end
        if both and at + 1 == len(first):
            return links, groups
        if both:
            groups.append(([], []))
        step, other_step = end <= other_end, other_end <= end
        if step:
            at += 1
            end += len(first[at][1])
            groups[-1][0].append(first[at][0])
        if other_step:
            other += 1
            other_end += len(second[other][1])
            groups[-1][1].append(second[other][0])


def expected(texts, tokenizer):
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    spelled = {i: b for b, i in ranks(FOLDER).items()}
    counts, found = Counter(), {}
    for doc, text in texts.items():
        first = [(i, spelled[i]) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids] if text else []
        second = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
                  for i in (model.encode(text) if text else []) for p in [model.id_to_piece(i)]]
        if text and b"".join(b for _, b in second) == b" " + text.encode():
            found[doc] = len(first), len(second), *walk(first, second)
            counts.update(found[doc][2])
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    out = dict.fromkeys(texts, (0, 0, 0, 0, 0, 0, ""))
    for doc, (n, m, links, groups) in found.items():
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out[doc] = (n, m, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                    sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest())
    return out


@pytest.mark.parametrize("sizes", [(1 << 21, 64), (300, 2)])
def test_counts_equal_a_plain_walk(spark, documents, texts, tokenizer, monkeypatch, sizes):
    """Also with many small runs, which several merges share."""
    monkeypatch.setattr(token_alignment, "_BLOCK", sizes[0])
    monkeypatch.setattr(token_alignment, "RUNS_PER_MERGE", sizes[1])
    odd = {9001: SPECIAL + " a", 9002: "▁x", 9003: "<0x41> <s>", 9004: "\x00\r\n\t", 9005: "  two  blanks  "}
    more = spark.createDataFrame([(i, t, "x", 1, None) for i, t in odd.items()], documents.schema)
    found = {r[0]: tuple(r)[1:] for r in align_tokens(documents.union(more)).collect()}
    assert found == expected(texts | odd, tokenizer)


def test_empty_table(spark):
    assert not align_tokens(spark.createDataFrame([], "doc_id long, text string")).collect()


@pytest.mark.parametrize("text", ["x" + " " * 5000 + "y", "\n" * 3000, " " * 2000 + SPECIAL + "　" * 1500 + "z",
                                  "a" + "\t\n " * 700 + "\n1", "\x1c" * 1200 + "b"])
@pytest.mark.parametrize("special", [True, False])
def test_long_blanks_have_the_tokenizers_ids(tokenizer, text, special):
    tokenizer.encode_special_tokens = not special
    assert token_ids(text, FOLDER, special).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_millions_of_blanks():
    assert len(token_ids("a" + " " * 2_000_000 + "b", FOLDER)) > 1
    assert len(token_ids("\n" * 2_000_000, FOLDER)) > 1
