"""Quality rules whose strictness keeps the loss of good documents under a stated risk.

Every rule rejects documents with too high a rate of something, such as symbols
per word. All rules tighten together: at strictness ``limit`` each allows ``limit``
times its usual rate. So one number judges a document, its highest rate in units of
what is usual. Per stratum, exact binomial tests on labelled documents go from the
mildest limit down, as long as they show that fewer than the allowed share of good
documents is rejected. Such a sequence needs no correction of its own; those of all
strata together are wrong with probability ``error`` at most (Bonferroni). Of the limits
shown to be safe, the one that best tells bad from good is taken. With a loss and an
error of 5 % and four strata, 86 good labels in a stratum are enough.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.llm.common import checkpointed
from starflux.llm.text_stats import count_text, rates
from starflux.sources.tables import read_table

# Rates at which ordinary prose becomes suspect, as common web-text filters set them.
USUAL = {"symbols": 0.1, "exclaims": 0.1, "capitals": 0.3, "repeated_lines": 0.3, "repeated_words": 0.2,
         "doubled_words": 0.05}
LIMITS = (10.0, 8.0, 6.0, 5.0, 4.0, 3.0, 2.5, 2.0, 1.6, 1.3, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)

BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


def binomial_tail(hits: int, trials: int, share: float) -> float:
    """P(X <= hits) for ``trials`` draws that each hit with probability ``share``."""
    if hits >= trials:
        return 1.0
    k = np.arange(hits + 1)
    steps = np.log((trials - k[:-1]) / (k[:-1] + 1)) + math.log(share / (1 - share))
    logs = trials * math.log1p(-share) + np.r_[0.0, np.cumsum(steps)]
    return float(np.exp(logs).sum())


def excess() -> Column:
    """A document's highest rate over the columns of ``count_text``, in units of the usual one."""
    found = rates()
    return F.greatest(*(found[rule] / usual for rule, usual in USUAL.items()))


def select_limits(labelled: DataFrame, loss: float = 0.05, error: float = 0.05) -> list[dict]:
    """Per stratum, the best safe limit of ``excess`` (None: no limit is safe).

    ``labelled`` has the columns of ``count_text`` and ``quality`` (1: good). Only
    counts per stratum reach the driver.
    """
    measured = labelled.select("stratum", (F.col("quality") == 1).alias("good"), excess().alias("excess"))
    over = [F.count_if((F.col("excess") > limit) & (F.col("good") == good)).alias(f"{limit} {good}")
            for limit in LIMITS for good in (True, False)]
    strata = measured.groupBy("stratum").agg(F.count_if("good").alias("total"), *over).collect()
    level = error / max(1, len(strata))
    chosen = []
    for row in strata:
        safe = itertools.takewhile(lambda x: binomial_tail(row[f"{x} True"], row["total"], loss) <= level, LIMITS)
        chosen.append({"stratum": row["stratum"],
                       "limit": max(safe, default=None, key=lambda x: row[f"{x} False"] - row[f"{x} True"])})
    return chosen


def judge_documents(documents: DataFrame, labels: DataFrame, stratum: str = "lang", loss: float = 0.05,
                    error: float = 0.05) -> DataFrame:
    """Judge every document by the base rule and by risk-controlled rules.

    ``documents`` needs ``doc_id`` (unique), ``text`` and the ``stratum`` column,
    ``labels`` needs ``doc_id`` and ``quality`` (1: good, 0: bad); other columns are
    ignored. A document fails the base rule with fewer than 20 words or with more
    than 30 % of its words in repeated 8-word windows.

    Returns ``doc_id``, the counts of ``count_text``, ``base_failed`` and
    ``kept``. Where a stratum has too few good labels for a guarantee, or none,
    its documents are judged by the base rule only; a null stratum is one like
    any other. A null text counts as empty, an empty table gives an empty result.
    """
    spark = documents.sparkSession
    counted = checkpointed(count_text(documents, stratum))
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    limits = spark.createDataFrame(select_limits(counted.join(known, "doc_id"), loss, error), "stratum string, limit double")
    judged = counted.join(limits, "stratum", "left").withColumn("base_failed", F.expr(BASE_FAILED))
    kept = ~F.col("base_failed") & F.coalesce(excess() <= F.col("limit"), F.lit(True))
    return judged.withColumn("kept", kept).drop("stratum", "limit")


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
