"""Text counts against plain Python, limits against their guarantee, and held-out accuracy."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from starflux.llm.quality_model import score_quality
from starflux.llm.quality_rules import binomial_tail, judge_documents, select_limits
from starflux.llm.text_stats import COUNTS, count_text
from tests.llm.conftest import prose


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(hit),
            "n_distinct_words": len(set(words)), "n_same_words": sum(a == b for a, b in zip(words, words[1:])),
            "n_upper": len(re.findall("[A-Z]", text)), "n_exclaims": text.count("!"),
            "n_digits": len(re.findall("[0-9]", text))}


def test_counts(documents, texts, spark):
    got = {r.doc_id: {c: r[c] for c in COUNTS} for r in count_text(documents).collect()}
    assert got == {i: plain_counts(t) for i, t in texts.items()}
    lines = "a b\nA! #5\n\n a b\na b\r\na b\n" * 2
    row = count_text(spark.createDataFrame([(1, lines)], "doc_id long, text string")).first()
    assert {c: row[c] for c in COUNTS} == plain_counts(lines)


def test_binomial_tail_is_exact():
    for hits, trials, share in ((0, 50, 0.1), (3, 40, 0.05), (40, 40, 0.5), (12, 300, 0.02)):
        exact = sum(math.comb(trials, k) * share ** k * (1 - share) ** (trials - k) for k in range(hits + 1))
        assert binomial_tail(hits, trials, share) == pytest.approx(exact, rel=1e-9)


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented good prose and three kinds of junk, in a large and a small language."""
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(5000):
        words = prose(rng, rng.randint(30, 60)).split(" ")
        kind = rng.choice(["good"] * 7 + ["symbols", "shout", "echo"])
        if kind == "symbols":
            words = [w + "##" for w in words]
        elif kind == "shout":
            words = [w.upper() + "!!" for w in words]
        elif kind == "echo":
            words = [w for w in words[:5] for _ in range(8)]
        rows.append((i, " ".join(words), None if i % 50 == 0 else "aa", kind))
        labels.append((i, int(kind == "good"), "clash"))
    return (spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, text string"),
            {r[0]: r[3] for r in rows})


def test_rules_reject_junk_and_spare_good_documents(labelled):
    documents, labels, kinds = labelled
    kept = {r.doc_id: r.kept for r in judge_documents(documents, labels, loss=0.05).collect()}
    assert kept.keys() == kinds.keys()
    good = [i for i, k in kinds.items() if k == "good"]
    assert sum(not kept[i] for i in good) <= 0.05 * len(good)
    large = [i for i, k in kinds.items() if k != "good" and i % 50]
    assert not any(kept[i] for i in large)
    few = [i for i, k in kinds.items() if k == "symbols" and i % 50 == 0]
    assert all(kept[i] for i in few)  # too few labels for a guarantee, so only the base rule holds


def test_limits_need_enough_labels(spark):
    counted = count_text(spark.createDataFrame([(i, "a b c") for i in range(30)], "doc_id long, text string"))
    [row] = select_limits(counted.selectExpr("*", "1 AS quality"))
    assert set(row.values()) == {"", None}


def test_best_safe_limit(spark):
    """Made-up labels: 86 good documents suffice, and a limit that loses too many good ones is never taken."""
    def limit(good, bad, strata=4):
        texts = [(f"{'w ' * 100}{'# ' * n}", q) for rates, q in ((good, 1), (bad, 0)) for n in rates]
        rows = [(i, text, q, str(s)) for s in range(strata) for i, (text, q) in enumerate(texts)]
        frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, lang string")
        counted = frame.selectExpr("lang AS stratum", "quality", "100L AS n_words", "1L AS n_lines", "200L AS word_chars",
                                   "CAST(regexp_count(text, '#') AS LONG) AS n_symbols", "0L AS n_exclaims", "0L AS n_upper",
                                   "0L AS n_digits", "0L AS n_dup_lines", "0L AS n_repeat_words", "0L AS n_same_words",
                                   "100L AS n_distinct_words")
        return {row["limit"] for row in select_limits(counted)}

    assert limit([0] * 86, [45] * 9) == {4.0}
    assert limit([0] * 85, [45] * 9) == {None}
    assert limit([0] * 300 + [25] * 60, [22] * 90 + [45] * 9) == {4.0}


def test_held_out_accuracy(labelled):
    documents, labels, kinds = labelled
    rows = [r for r in score_quality(documents, labels).collect() if r.held_out]
    right = sum((r.score >= 0.3) == (kinds[r.doc_id] == "good") for r in rows)
    assert len(rows) > 800 and right / len(rows) > 0.97


def test_scores_without_usable_labels(documents, texts, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(documents, none).collect()} == {0.5}
    one_kind = spark.createDataFrame([(i, 1) for i in texts], "doc_id long, quality int")
    assert all(r.score > 0.9 for r in score_quality(documents, one_kind).collect())


def test_odd_and_empty_documents(documents, texts, spark):
    labels = spark.createDataFrame([(None, None), (1, None)], "doc_id long, quality int")
    judged = judge_documents(documents, labels, stratum="kept").collect()
    assert sorted(r.doc_id for r in judged) == sorted(texts)
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert judge_documents(empty, labels).count() == 0
    assert score_quality(empty, labels).count() == 0
