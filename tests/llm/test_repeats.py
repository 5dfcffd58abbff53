"""Repeated strings and passages against brute force over small tables."""

from __future__ import annotations

from collections import Counter

from starflux.llm.substring_dedup import remove_repeated_passages
from starflux.llm.suffix_dedup import remove_repeated_bytes


def uncovered(tokens, hit_starts, length):
    gone = set()
    for start in hit_starts:
        gone.update(range(start, start + length))
    return [t for i, t in enumerate(tokens) if i not in gone]


def test_repeated_bytes_match_brute_force(documents, texts):
    length = 60
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k:k + length] for b in raw.values() for k in range(len(b) - length + 1))
    got = {r.doc_id: r for r in remove_repeated_bytes(documents, length).collect()}
    assert got.keys() == raw.keys()
    for i, b in raw.items():
        hits = [k for k in range(len(b) - length + 1) if seen[b[k:k + length]] > 1]
        kept = bytes(uncovered(b, hits, length))
        assert bytes(got[i].kept) == kept
        assert (got[i].n_bytes, got[i].n_removed) == (len(b), len(b) - len(kept))
        assert sum(s.end - s.start for s in got[i].spans) == got[i].n_removed
        assert all(a.end < b.start for a, b in zip(got[i].spans, got[i].spans[1:]))


def test_long_text_is_cut_in_pieces(spark, monkeypatch):
    from starflux.llm import suffix_dedup

    monkeypatch.setattr(suffix_dedup, "_BLOCK", 1000)
    unique = "".join(chr(0x4E00 + i) for i in range(3000))
    rows = [(1, unique + "A" + unique[900:1500]), (2, unique[100:2500])]
    got = {r.doc_id: r.n_removed for r in
           remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()}
    assert got == {1: 3 * 2400 + 3 * 600, 2: 3 * 2400}


def test_repeated_passages_match_brute_force(documents, texts):
    length = 13
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k:k + length]), i)
    got = {r.doc_id: r for r in remove_repeated_passages(documents, length).collect()}
    assert got.keys() == words.keys()
    for i, w in words.items():
        hits = [k for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < i]
        kept = uncovered(w, hits, length)
        assert got[i].kept == b" ".join(kept).decode()
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(w) - len(kept))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0


def test_long_words_of_alternating_letters_differ(spark):
    """Words whose letters follow the parity of the place's set bits defeat hashes that only add up letters."""
    odd = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    even = odd.translate(str.maketrans("ab", "ba"))
    tail = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"{odd} {tail}"), (2, f"{even} {tail}"), (3, f"{odd} {tail}")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in got.collect()} == {1: 0, 2: 0, 3: 13}
