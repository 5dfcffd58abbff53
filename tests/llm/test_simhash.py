"""Fingerprints and groups against direct evaluation."""

from __future__ import annotations

import random

import xxhash

from starflux.llm.simhash import components, links, near_duplicates


def direct_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_documents_match_direct_evaluation(documents, texts):
    prints = {i: direct_simhash(t) for i, t in texts.items()}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = groups(prints, pairs)
    got = {r.doc_id: r for r in near_duplicates(documents).collect()}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == expected


def test_links_connect_exactly_the_close_fingerprints(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1, 1 << 63}
    for value in list(values):
        for _ in range(rng.randint(0, 6)):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            if rng.random() < 0.3:
                value ^= 1 << rng.randrange(64)
            values.add(value)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    frame = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    for distance in (1, 2):
        close = [(a, b) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= distance]
        tied = {r.a: r.b for r in components(links(frame, distance)).collect()}
        assert {s: tied.get(s, s) for s in signed} == groups(signed, close)


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 700).selectExpr("id as a", "id - 1 as b")
    assert {(r.a, r.b) for r in components(edges).collect()} == {(i, 0) for i in range(1, 700)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
