"""Contamination against brute force over small tables."""

from __future__ import annotations

import random
import re

import pytest

from starflux.llm import decontamination
from starflux.llm.decontamination import find_contamination


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        parts = plain_words(item_text)
        size = min(13, len(parts))
        for k in range(len(parts) - size + 1) if parts else ():
            for at in range(len(words) - size + 1):
                if words[at:at + size] == parts[k:k + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("set_size", [50_000, 7])
def test_matches_brute_force(spark, documents, texts, monkeypatch, set_size):
    monkeypatch.setattr(decontamination, "SET_SIZE", set_size)
    rng = random.Random(2)
    longer = [t for t in texts.values() if t and len(t.split()) > 60]
    items = [("i10", "Éa B-c, d"), ("i2", "one"), ("i3", None), ("i4", "..."), ("i5", "")]
    for k in range(12):
        words = rng.choice(longer).split()
        at = rng.randrange(len(words) - 40)
        items.append((f"j{k}", ", ".join(words[at:at + rng.choice([5, 13, 14, 40])]).upper().replace("É", "é")))
    items.append(("copy", items[-1][1]))
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated)
           for r in find_contamination(documents, table).collect()}
    assert got == {i: brute_force(t, items) for i, t in texts.items()}
    assert any(r[3] for r in got.values())


def test_empty_tables(spark, documents, texts):
    none = spark.createDataFrame([], "item_id string, text string")
    assert {r.n_hit for r in find_contamination(documents, none).collect()} == {0}
    assert find_contamination(spark.createDataFrame([], "doc_id long, text string"), none).count() == 0


@pytest.mark.parametrize("set_size", [50_000, 2])
def test_rows_without_an_id_stay_apart(spark, monkeypatch, set_size):
    monkeypatch.setattr(decontamination, "SET_SIZE", set_size)
    rows = spark.createDataFrame([(None, "a b c"), (None, "x y z"), (None, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([("1", "a b"), ("2", "c"), ("3", "q r"), ("4", "s"), ("5", "t u v")], "item_id string, text string")
    assert sorted(r.n_hit for r in find_contamination(rows, items).collect()) == [0, 3, 3]
