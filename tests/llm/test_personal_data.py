"""Spans against Python's regular expressions, and disclosing terms on an invented corpus."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from starflux.llm.personal_data import KINDS, disclosing_terms, pattern_spans, sanitise
from tests.llm.conftest import prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        twice = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), KINDS.index(kind), m.end()) for kind, pattern in PLAIN.items()
             for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return sorted(found)


def test_spans_match_plain_patterns(spark):
    """Invented addresses and numbers, whole, damaged and run together."""
    rng = random.Random(9)
    bits = ["a.b@c.de", "a@b", "x_y@c.de_f@g.hi", "@", ".", "1.2.3.4", "1.2.3.4.5.6.7.8", "001.2.03.255", "256.1.1.1",
            "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "+1 (555) 010-9999", "+44 20 7946 0958",
            "+1 2", "é", "\U0001f600", " ", "  ", "-", "9", "00", "word", "\n", "+", "5500 0000 0000 0004"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", "7" * 30000, "a" * 30000 + " @", "1.2.3.4 " * 400, "x@y.z" * 300]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    spans = frame.select("doc_id", pattern_spans(F.coalesce("text", F.lit(""))).alias("spans")).collect()
    for r in spans:
        assert [(s.start, s.rank, s.end) for s in r.spans] == plain_spans(texts[r.doc_id]), texts[r.doc_id][:200]


def corpus():
    """An invented code name stands beside one address; copies of one text hold another."""
    rng = random.Random(6)
    rows = [prose(rng, 40) for _ in range(400)]
    for i in range(8):
        rows[i] = f"{prose(rng, 20)} Zorblat* wrote from z.orb@mail.example to the team {prose(rng, 20)}"
    rows[8] = f"Zorblat again, {prose(rng, 9)}"
    copied = f"{prose(rng, 30)} solo@mail.example {prose(rng, 30)}"
    rows[20:60] = [copied] * 40
    for i in range(100, 300):
        rows[i] += " wrote from to the team"
    return rows


def test_disclosing_terms_are_hidden(spark):
    rows = corpus()
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(rows)], "doc_id long, text string, spans string")
    assert [r.term for r in disclosing_terms(frame).collect()] == ["Zorblat"]
    got = {r.doc_id: r for r in sanitise(frame).collect()}
    assert len(got) == len(rows)
    assert got[8].text == rows[8].replace("Zorblat", "[TERM]")
    assert got[0].text == rows[0].replace("Zorblat", "[TERM]").replace("z.orb@mail.example", "[EMAIL]")
    assert got[30].text == rows[30].replace("solo@mail.example", "[EMAIL]")
    assert all(got[i].text == rows[i] for i in range(60, 400))


def test_copies_count_once_and_common_words_do_not_matter(spark):
    """Invented texts full of common words; near copies of one text hold both addresses."""
    rng = random.Random(4)
    common = [prose(rng, 1) + "x" for _ in range(60)]

    def text(middle):
        return " ".join(rng.sample(common, 50)) + f" {middle} " + prose(rng, 20)

    rows = [text("plain") for _ in range(300)]
    rows += [text("Quibber knows q@mail.example") for _ in range(5)]
    copied = text("Wumpus met q@mail.example and lone@mail.example").split(" ")
    rows += [" ".join([*copied[:k], f"edit{k}", *copied[k + 1:]]) for k in range(45)] + [" ".join(copied)] * 55
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {r.term for r in disclosing_terms(frame).collect()} == {"Quibber", "knows"}


def test_parts_of_an_address_disclose_it(spark):
    """An invented name is also part of the invented address beside it."""
    rng = random.Random(5)
    rows = [prose(rng, 40) for _ in range(200)]
    rows[:6] = [f"{prose(rng, 20)} Smith: j.smith@corp.example smith {prose(rng, 20)}" for _ in range(6)]
    rows[6] = f"Smith left, {prose(rng, 9)}"
    got = {r.doc_id: r for r in sanitise(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert got[6].text == rows[6].replace("Smith", "[TERM]")
    assert got[0].text == rows[0].replace("Smith: j.smith@corp.example smith", "[TERM]: [EMAIL] [TERM]")
    assert [s.value for s in got[0].spans] == ["Smith", "j.smith@corp.example", "smith"]


def test_odd_and_empty_tables(spark, documents, texts):
    got = {r.doc_id: r for r in sanitise(documents).collect()}
    assert got.keys() == texts.keys()
    assert all(got[i].text == t for i, t in texts.items())
    assert sanitise(spark.createDataFrame([], "doc_id long, text string")).count() == 0
