"""Near-duplicate groups against a comparison of all shingle sets."""

import random
import re

from starflux.llm import odd_sketch
from starflux.llm.odd_sketch import most_odd_bits, similar_documents
from tests.llm.conftest import ODD_TEXTS, prose


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    own = min(width, len(words))
    return frozenset(" ".join(words[i:i + own]) for i in range(len(words) - own + 1)) if own else frozenset()


def expected(texts, width):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                first, second = sorted((find(a), find(b)))
                root[second] = first
    return {i: (len(s), find(i)) for i, s in sets.items()}


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def groups(spark, texts, width):
    rows = [(i, t, 0, "x") for i, t in texts.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id int, band string").repartition(3)
    found = similar_documents(frame, width).collect()
    assert len(found) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    texts = list(ODD_TEXTS) * 2 + ["a b", "A b", "a b c", "B A"]
    for words in (6, 30, 90, 200):
        base = prose(rng, words)
        texts += [base, base.upper()] + [edited(rng, base, rng.randint(0, max(1, words // 18))) for _ in range(25)]
    chain = prose(rng, 100).split(" ")
    for _ in range(12):  # neighbours are similar, the ends are not
        chain = chain[5:] + prose(rng, 5).split(" ")
        texts.append(" ".join(chain))
    texts = dict(zip(rng.sample(range(-300, 3000), len(texts)), texts, strict=True))
    found, wanted = groups(spark, texts, 4), expected(texts, 4)
    assert found == wanted
    assert len({c for _, c in wanted.values()}) < len(wanted) - 60


def test_texts_outside_a_large_group_are_linked_to_it_once(spark, monkeypatch):
    rng = random.Random(3)
    base = prose(rng, 150)
    later = edited(rng, base, 3)
    copies = [edited(rng, text, edits) for text, edits in ((base, 1), (later, 1), (later, 2)) for _ in range(60)]
    texts = dict(enumerate([base, *copies]))
    links = []

    def components(edges):
        links.append(edges.distinct().count())
        return found_components(edges)

    found_components = odd_sketch.components
    monkeypatch.setattr(odd_sketch, "components", components)
    assert groups(spark, texts, 4) == expected(texts, 4)
    assert links[0] < 2 * len(texts)


def test_empty_table_and_sketch_limit(spark):
    assert not similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect()
    assert most_odd_bits(1.0) == 0 < most_odd_bits(0.9) < most_odd_bits(0.8) < 512
