"""Assigns rows to shards by jump consistent hashing.

The shard follows from the key and the number of shards alone, without a ring table.
With one shard more, a row either stays or moves into the new shard, so appending a
shard to n moves about one row in n + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 40
#: Rows that one task numbers at a time, on average.
ROWS_PER_BLOCK = 1_000
ROW_OVERHEAD = 16


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key. NULL keys all share one shard.

    A key sits in shard 0 while there is one shard. Each step draws the number of shards
    at which the key moves next and stops once that lies beyond ``shards``.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def step(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(float(2**53))
        moved = F.struct(state["next"].alias("at"), F.floor((state["next"] + 1) / draw).cast("long").alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda s: s["at"]).cast("int")


def number_within(df: DataFrame, shard: str, order: str, slot: str = "slot") -> DataFrame:
    """Numbers the rows of every shard from 0 without gaps.

    No shard is sorted in one task: rows fall into blocks by a hash of all their columns,
    each block is numbered by itself, and block offsets come from a small table of counts.
    """
    blocks = 1 + df.count() // (SHARDS * ROWS_PER_BLOCK)
    rows = df.withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), *df.columns), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(shard, "_block").agg(F.count(F.lit(1)).alias("_n"))
        .select(shard, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(shard, "_block").orderBy(order)
    numbered = rows.withColumn("_rank", F.row_number().over(within) - 1)
    return numbered.join(offsets, [shard, "_block"]).withColumn(slot, F.col("_rank") + F.col("_before")).drop("_block", "_rank", "_before")


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document with its shard, its place in the shard and its next shard.

    Sizes count the UTF-8 bytes of the text (none for NULL) and a fixed overhead. Texts
    are read for size and checksum only and are never shuffled. Repeated keys share a
    shard and get places of their own; other columns of the input are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return number_within(sized, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
