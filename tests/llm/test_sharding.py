from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from starflux.llm.sharding import shard_documents, shard_of


def test_documents_get_gapless_slots(documents, texts):
    rows = shard_documents(documents, [1.0, 1.0, 2.0]).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_weights_and_growth(spark):
    keys = spark.range(20000).select(
        shard_of(F.col("id"), [1.0, 1.0, 2.0]).alias("old"), shard_of(F.col("id"), [1.0, 1.0, 2.0, 1.0]).alias("new"))
    rows = keys.collect()
    sizes = Counter(r.old for r in rows)
    assert abs(sizes[2] / 20000 - 0.5) < 0.02 and abs(sizes[0] / 20000 - 0.25) < 0.02
    moved = [r for r in rows if r.old != r.new]
    assert {r.new for r in moved} == {3} and abs(len(moved) / 20000 - 0.2) < 0.02


def test_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (7, None), (7, None)], "doc_id long, text string")
    got = shard_documents(rows, [1.0] * 4).collect()
    assert len(got) == 4
    assert len({(r.shard, r.slot) for r in got}) == 4
    assert shard_documents(rows.limit(0), [1.0]).count() == 0
