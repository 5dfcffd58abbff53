"""Stable assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflux.sources.tables import read_table


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard that wins the record with this key.

    Every shard draws a number from the key and its own index; the smallest draw
    per weight wins. A new shard therefore takes records only into itself, and a
    removed one hands out only its own. A null key is a key like any other.
    """
    if not weights or any(w <= 0 for w in weights):
        raise ValueError("each shard needs a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        draws.append(F.struct((-F.log(unit) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws)).getField("shard") if len(draws) > 1 else F.lit(0)


def number_slots(records: DataFrame, group: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    Rows are ranked inside hash buckets of the ``order`` columns, as many as the
    session has shuffle partitions, and each bucket starts where the one before
    it ends, so no task holds a whole group. Rows equal in ``order`` take
    neighbouring slots in any order.
    """
    buckets = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = records.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
               .select(F.col(group).alias("_group"), F.col("_bucket").alias("_place"),
                       F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    ranked = dealt.withColumn("_rank", within)
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_place"))
    return (ranked.join(offsets, same)
            .withColumn(slot, F.col("_rank") - 1 + F.col("_before"))
            .drop("_bucket", "_rank", "_group", "_place", "_before"))


def shard_documents(documents: DataFrame, weights: list[float]) -> DataFrame:
    """Place every document in a shard and give it a slot there.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Only
    the id decides the shard. Returns ``doc_id, size, text_crc32, shard, slot``:
    ``size`` is the text's UTF-8 bytes plus one, a null text counts as empty, and
    slots have no gaps. An empty table gives an empty result.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    placed = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), shard_of(F.col("doc_id"), weights).alias("shard"))
    return number_slots(placed, "shard", ["doc_id", "size", "text_crc32"])


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents over eight equal shards, and where each would lie with a ninth."""
    placed = shard_documents(read_table(spark, root, "documents"), [1.0] * 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         shard_of(F.col("doc_id"), [1.0] * 9).alias("grown_shard"))
