"""Sharding a corpus by extendible hashing: only oversized buckets split.

Every row has a 63-bit hash. The directory starts with as many leading bits as the corpus needs
shards; a bucket over the byte limit splits on its next bit, again and again, until each bucket
fits or holds a single row. The rest of the directory is left alone, so shards keep their names
while the corpus grows.

A row's size is that of its text in UTF-8; null and empty texts count as 0. A text above the
limit gets a shard of its own. The low bits of the hash come from the row's place, so even
identical rows spread over shards. An empty table gives no shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import checkpointed
from tessera.operators.joins import broadcast_if_small

SHARD_BYTES = 64 << 20
HASH_BITS = 63
PLACE_BITS = 31


def row_key(*content: Column) -> Column:
    """A row's hash: 32 bits from its content, then 31 bits from its place."""
    high = F.shiftrightunsigned(F.xxhash64(*content), 32)
    low = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - PLACE_BITS)
    return F.shiftleft(high, PLACE_BITS).bitwiseOR(low)


def _prefix(key: Column, bits: int) -> Column:
    # A shift by all 63 bits leaves 0: the one bucket of an empty prefix.
    return F.shiftright(key, HASH_BITS - bits)


def build_directory(keyed: DataFrame, limit: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """Buckets of `keyed` (key, bytes) as rows (entry, leaves), and the bits of an entry.

    `leaves` lists the buckets below an entry: bits, prefix, bytes and rows of each."""
    total = keyed.agg(F.sum("bytes")).first()[0] or 0
    first = min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total) / limit))))
    bits, rows, levels = first, keyed, []
    while True:
        buckets = checkpointed(
            rows.groupBy(_prefix(F.col("key"), bits).alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        )
        over = (F.col("bytes") > limit) & (F.col("rows") > 1) & F.lit(bits < HASH_BITS)
        levels.append(buckets.where(~over).withColumn("bits", F.lit(bits)))
        split = buckets.where(over).select(F.col("prefix").alias("split"))
        if split.isEmpty():
            break
        inside = _prefix(F.col("key"), bits) == F.col("split")
        rows = checkpointed(rows.join(broadcast_if_small(split), inside, "left_semi"))
        bits += 1
    leaves = levels[0]
    for level in levels[1:]:
        leaves = leaves.unionByName(level)
    entry = F.expr(f"shiftright(prefix, bits - {first})").alias("entry")
    return leaves.groupBy(entry).agg(F.collect_list(F.struct("bits", "prefix", "bytes", "rows")).alias("leaves")), first


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Per document: doc_id, bytes, shard (its hash prefix in binary), shard_bytes and shard_rows."""
    keyed = checkpointed(
        docs.select(
            "doc_id",
            F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("bytes"),
            row_key(F.col("doc_id"), F.col("text")).alias("key"),
        )
    )
    directory, first = build_directory(keyed.select("key", "bytes"), limit)
    leaf = F.element_at(
        F.filter("leaves", lambda x: F.call_function("shiftright", F.col("key"), F.lit(HASH_BITS) - x["bits"]) == x["prefix"]), 1
    )
    return (
        keyed.join(broadcast_if_small(checkpointed(directory)), _prefix(F.col("key"), first) == F.col("entry"))
        .withColumn("leaf", leaf)
        .select(
            "doc_id",
            "bytes",
            F.when(F.col("leaf.bits") == 0, "").otherwise(F.lpad(F.bin("leaf.prefix"), F.col("leaf.bits"), F.lit("0"))).alias("shard"),
            F.col("leaf.bytes").alias("shard_bytes"),
            F.col("leaf.rows").alias("shard_rows"),
        )
    )
