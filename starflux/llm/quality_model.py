"""A quality classifier made of few readable rules.

Shallow trees find conditions on text statistics that tell good documents from
bad ones. Each path from a root is a rule, a conjunction of such conditions. A
lasso logistic regression over all rules keeps the few that matter, and these are
compiled into one Spark column, so scoring is a projection over the statistics.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.llm.common import checkpointed
from starflux.llm.text_stats import count_text, rates
from starflux.sources.tables import read_table

Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctions; ``score`` needs the columns of ``count_text``."""

    rules: tuple[tuple[tuple[Condition, ...], float], ...]
    intercept: float

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def statistics() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {**rates(), "words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words}


def _holds(rule: tuple[Condition, ...]) -> Column:
    values = statistics()
    parts = [values[name] <= limit if sign == "<=" else values[name] > limit for name, sign, limit in rule]
    both = parts[0]
    for part in parts[1:]:
        both = both & part
    return both


def tree_paths(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """All paths of the trees in a forest's ``toDebugString``, inner ones included."""
    paths, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, (names[int(found[2])], found[3], float(found[4]))))
            paths.add(tuple(sorted(c for _, c in path)))
        elif line.lstrip().startswith("Tree"):
            path = []
    return paths


def fit_rules(labelled: DataFrame, max_rows: int = 50_000, trees: int = 20, depth: int = 3,
              penalty: float = 0.0005) -> RuleModel:
    """Fit a rule model to ``quality`` (0 or 1) over the columns of ``count_text``.

    At most ``max_rows`` rows are used, chosen by a hash of ``doc_id``. Without
    both labels the score is constant: their share of 1, or one half without rows.
    """
    values = statistics()
    sample = checkpointed(labelled.where("quality IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
                          .withColumn("label", F.col("quality").cast("double")))
    rows, good = sample.select(F.count(F.lit(1)), F.sum("label")).first()
    if not rows or good in (0, rows):
        share = (good + 0.5) / (rows + 1) if rows else 0.5
        return RuleModel((), math.log(share / (1 - share)))
    named = sample.select("label", *(c.alias(n) for n, c in values.items()))
    features = VectorAssembler(inputCols=list(values), outputCol="features").transform(named)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=1)
    rules = sorted(tree_paths(forest.fit(features).toDebugString, list(values)))
    if not rules:
        return RuleModel((), math.log(good / (rows - good)))
    held = sample.select("label", *(_holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    matrix = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(matrix)
    weighted = tuple((r, float(w)) for r, w in zip(rules, fitted.coefficients, strict=True) if w)
    return RuleModel(weighted, float(fitted.intercept))


def score_quality(documents: DataFrame, labels: DataFrame, holdout: int = 5) -> DataFrame:
    """Score every document with rules learnt from the labelled ones.

    ``documents`` needs ``doc_id`` (unique) and ``text``, ``labels`` needs
    ``doc_id`` and ``quality``; other columns are ignored. Documents whose id, as
    text, has a CRC-32 divisible by ``holdout`` are never learnt from.

    Returns ``doc_id, held_out, score``; the score is the chance of label 1. A
    null text counts as empty, an empty table gives an empty result.
    """
    counted = checkpointed(count_text(documents))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % holdout == 0
    known = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    model = fit_rules(counted.where(~held_out).join(known, "doc_id"))
    return counted.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it passes at 0.3."""
    scored = score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
