"""Finds and hides personal data, and terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. Then
the corpus tells which other words disclose them: a word that mostly occurs together
with one such value says almost as much as the value itself. The pointwise mutual
information of word and value, log2 P(value | word) / P(value), measures this.
Copies of one document are no independent evidence, so all documents that are alike
count as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.llm.common import checkpointed, small
from starflux.llm.simhash import components
from starflux.sources.tables import read_table

# The possessive forms match what plain greedy ones would, in time linear in the text.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
TERM = r"[\p{L}\p{M}\p{N}_'-]+"

# Texts are alike if all min-hashes of one band are equal: nearly always if they share
# four fifths of their word triples, hardly ever below a fifth.
BANDS, BAND_SIZE, SKETCH_SIZE = 16, 4, 64

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    length = F.length(_digits(value))
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": length.between(14, 19) & _luhn(_digits(value)), "phone": length.between(10, 15),
            "term": F.lit(True)}[kind]


def _matches(text: Column, kind: str, pattern: Column) -> Column:
    """Spans of all matches: what lies between matches gives their positions."""
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state.at + F.length(match.gap)
        end = begin + F.length(match.value)
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        match.value.alias("value"))
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value"))
    spans = F.aggregate(pairs, start, step, lambda state: state.spans)
    return F.when(F.size(found) > 0, F.filter(spans, lambda s: _valid(kind, s.value))).otherwise(F.array().cast(_SPANS))


def pattern_spans(text: Column) -> Column:
    """Spans ``start, rank, end, value`` of all personal data, in code points, in order."""
    none = F.array().cast(_SPANS)
    found = {kind: _matches(text, kind, F.lit(pattern)) for kind, pattern in PATTERNS.items()}
    numbers = F.when(text.rlike("[0-9]"), F.concat(found["ip"], found["card"], found["phone"])).otherwise(none)
    return F.array_sort(F.concat(F.when(text.contains("@"), found["email"]).otherwise(none), numbers))


def _text(documents: DataFrame) -> Column:
    return F.coalesce(documents["text"].cast("string"), F.lit(""))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with blanks in place of all spans, so that what is left keeps its position."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state.at + 1, span.start - state.at)
        blank = F.repeat(F.lit(" "), span.end - F.greatest(state.at, span.start))
        return F.struct(F.greatest(state.at, span.end).alias("at"), F.concat(state.out, gap, blank).alias("out"))

    end = F.aggregate(spans, start, step)
    return F.when(F.size(spans) > 0, F.concat(end.out, F.substring(text, end.at + 1, F.length(text)))).otherwise(text)


def _sketch(words: str) -> Column:
    """The smallest hashes of a text's word triples."""
    triples = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(F.sort_array(F.array_distinct(triples)), 1, SKETCH_SIZE)


def _bands(sketch: str) -> Column:
    """Keys of which two texts share one if they are alike.

    A min-hash is the hash nearest to a fixed mask, by exclusive or.
    """
    masks = [F.lit((k * 0x9E3779B97F4A7C15 & (1 << 64) - 1) - (1 << 63)) for k in range(1, BANDS * BAND_SIZE + 1)]
    bands = F.array(*(F.array(*masks[k:k + BAND_SIZE]) for k in range(0, len(masks), BAND_SIZE)))
    return F.transform(bands, lambda band: F.xxhash64(F.get(band, F.lit(0)), F.transform(
        band, lambda mask: F.array_min(F.transform(sketch, lambda h: h.bitwiseXOR(mask))))))


def _alike(texts: DataFrame) -> DataFrame:
    """``node, group`` of all texts that are not alone: texts that are alike have one ``group``.

    ``texts`` has ``node``, a hash of the text, and its ``words``.
    """
    sketches = checkpointed(texts.select("node", _sketch("words").alias("sketch")))
    filed = checkpointed(sketches.select("node", _bands("sketch").alias("bands"))).select(
        "node", F.explode("bands").alias("band"))
    least = filed.groupBy("band").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n"))
    least = small(checkpointed(least.where("n > 1").drop("n")))
    links = checkpointed(filed.join(least, "band").select(F.col("node").alias("a"), "b").distinct())
    return checkpointed(links.select("a").distinct().join(components(links.where("a > b")), "a", "left")
                        .select(F.col("a").alias("node"), F.coalesce("b", "a").alias("group")))


def _count(rows: DataFrame, *keys: str) -> DataFrame:
    """``n`` per ``keys``: the number of rows, those of one ``group`` counted once."""
    counts = rows.groupBy(*keys, "group").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*keys).agg(F.sum(F.when(F.col("group").isNull(), F.col("n")).otherwise(1)).alias("n"))


def disclosing_terms(documents: DataFrame, certainty: float = 0.5, bits: float = 3.0, evidence: int = 3) -> DataFrame:
    """Terms that give away a personal value: ``term, bits``.

    A term discloses a value if at least the share ``certainty`` of the documents
    with the term hold the value, if that is ``bits`` more than the value's own
    frequency tells, and if ``evidence`` documents or more show it. Documents that
    are alike, equal or nearly so, count as one throughout. Terms are looked for
    outside the values only, so a value cannot vouch for its own parts.
    """
    texts = documents.select(_text(documents).alias("text")).withColumn("node", F.xxhash64("text"))
    holders = texts.select("node", pattern_spans(F.col("text")).alias("spans")).where(F.size("spans") > 0)
    values = checkpointed(holders).select("node", F.explode("spans.value").alias("value"))
    values = checkpointed(values.select("node", F.lower("value").alias("value")).distinct())
    shared = values.groupBy("value").count().where(F.col("count") >= evidence).select("value")
    values = checkpointed(values.join(small(checkpointed(shared)), "value"))
    if not values.take(1):
        return values.select(F.col("value").alias("term"), F.lit(0.0).alias("bits"))
    texts = texts.withColumn("spans", pattern_spans(F.col("text"))).withColumn("rest", _blanked(F.col("text"), F.col("spans")))
    texts = texts.select("node", F.regexp_extract_all("rest", F.lit(TERM), F.lit(0)).alias("words"))
    groups = small(_alike(texts))
    texts = texts.join(groups, "node", "left").select("node", "group", F.array_distinct("words").alias("terms"))
    shared = _count(values.join(groups, "node", "left"), "value").where(F.col("n") >= evidence)
    values = checkpointed(values.join(small(checkpointed(shared.withColumnRenamed("n", "n_value"))), "value"))
    pairs = texts.join(small(values), "node").select("group", "value", "n_value", F.explode("terms").alias("term"))
    pairs = checkpointed(_count(pairs, "value", "n_value", "term").where(F.col("n") >= evidence)
                         .withColumnRenamed("n", "n_both"))
    wanted = small(checkpointed(pairs.select("term").distinct()))
    uses = _count(texts.select("group", F.explode("terms").alias("term")).join(wanted, "term"), "term")
    total = _count(documents.select(F.xxhash64(_text(documents)).alias("node")).join(groups, "node", "left")).first().n
    share = F.col("n_both") / F.col("n")
    told = F.log2(share * F.lit(float(total)) / F.col("n_value"))
    return (pairs.join(uses, "term").where((share >= certainty) & (told >= bits))
            .groupBy("term").agg(F.max(told).alias("bits")))


def _hidden(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans count once."""
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state.at + 1, span.start - state.at)
        out = F.when(span.start >= state.at, F.concat(state.out, gap, F.get(names, span.rank))).otherwise(state.out)
        return F.struct(F.greatest(state.at, span.end).alias("at"), out.alias("out"))

    end = F.aggregate(spans, start, step)
    return F.when(F.size(spans) > 0, F.concat(end.out, F.substring(text, end.at + 1, F.length(text)))).otherwise(text)


def sanitise(documents: DataFrame, certainty: float = 0.5, bits: float = 3.0, evidence: int = 3) -> DataFrame:
    """Hide personal data and disclosing terms in every text.

    ``documents`` needs ``doc_id`` (unique) and ``text``. Returns all its columns,
    ``text`` with each finding replaced by its kind, such as ``[EMAIL]``, and
    ``spans`` with the findings (``start, rank, end, value``; code points of the
    original text; ``rank`` counts in ``KINDS``); a column of that name is replaced.
    A null text stays null and has no spans. See ``disclosing_terms`` for the limits.
    """
    text = _text(documents)
    found = documents.withColumn("spans", pattern_spans(text))
    terms = checkpointed(disclosing_terms(documents, certainty, bits, evidence))
    if terms.take(1):
        found = found.withColumn("_rest", _blanked(text, F.col("spans")))
        words = F.array_distinct(F.regexp_extract_all("_rest", F.lit(TERM), F.lit(0)))
        held = (found.select("doc_id", F.explode(words).alias("term")).join(small(terms), "term")
                .groupBy("doc_id").agg(F.array_join(F.sort_array(F.collect_set("term")), r"\E|\Q").alias("_terms")))
        pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}\p{N}_'-])(?:\Q"), F.col("_terms"), F.lit(r"\E)(?![\p{L}\p{M}\p{N}_'-])"))
        more = F.when(F.col("_terms").isNotNull(), _matches(F.col("_rest"), "term", pattern)).otherwise(
            F.array().cast(_SPANS))
        found = (found.join(held, "doc_id", "left").withColumn("spans", F.array_sort(F.concat("spans", more)))
                 .drop("_terms", "_rest"))
    return found.withColumn("text", F.when(F.col("text").isNotNull(), _hidden(F.col("text"), F.col("spans"))))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s.rank), s.start.cast("string"), s.end.cast("string"))), ",")


def document_findings(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and disclosing terms found in every document."""
    found = sanitise(read_table(spark, root, "documents", "doc_id", "text"))
    counts = [F.size(F.expr(f"filter(spans, s -> s.rank = {rank})")).cast("long").alias(f"n_{kind}")
              for rank, kind in enumerate(PATTERNS)]
    base = F.filter("spans", lambda s: s.rank < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
