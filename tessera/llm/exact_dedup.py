"""Exact duplicates of whole texts, found by a counting Bloom filter in two passes.

The first pass hashes every text and marks the filter positions that two or more texts hit.
The second pass tests every text: one that misses a marked position is certainly unique and
passes straight through. Only the possibly repeated rows are shuffled and compared by SHA-256.

The filter has 16 bits for each row, up to MAX_FILTER_BITS (32 MB). On larger inputs it lets
more unique rows into the shuffle; results stay exact.

Texts are equal when they are identical after each run of ASCII white space became one space.
A null text counts as empty, and all empty texts are equal. Of equal texts the row with the
smallest doc_id stays; rows without doc_id come last, and of rows with the same doc_id one
stays. Empty tables give empty results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import SPACE, checkpointed, packed

BITS_PER_ROW = 16
MIN_FILTER_BITS = 1 << 16
MAX_FILTER_BITS = 1 << 28


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", " ")


def _positions(key: Column, bits: int) -> list[Column]:
    low = key.bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned(key, 32)
    return [F.pmod(low, F.lit(bits)), F.pmod(high + low * 3, F.lit(bits))]


def repeated_filter(keys: DataFrame, rows: int, max_bits: int = MAX_FILTER_BITS) -> np.ndarray:
    """Filter words marking the positions that at least two rows of `keys` (one long column) hit."""
    bits = MIN_FILTER_BITS
    while bits < min(rows * BITS_PER_ROW, max_bits):
        bits *= 2
    key = F.col(keys.columns[0])
    marked = (
        keys.select(F.explode(F.array(*_positions(key, bits))).alias("position"))
        .groupBy("position")
        .count()
        .where("count > 1")
        .groupBy(F.shiftright("position", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(position % 64 as int)))").alias("bits"))
        .toPandas()
    )
    out = np.zeros(bits // 64, dtype=np.int64)
    out[marked["word"].to_numpy(dtype=np.int64)] = marked["bits"].to_numpy(dtype=np.int64)
    return out


def _maybe_repeated(df: DataFrame, marks: np.ndarray, key: str) -> Column:
    """True for rows whose filter positions are all marked."""
    shared = df.sparkSession.sparkContext.broadcast(marks)

    @F.pandas_udf("boolean")
    def test(first: pd.Series, second: pd.Series) -> pd.Series:
        found = np.ones(len(first), dtype=bool)
        for p in (first.to_numpy(dtype=np.int64), second.to_numpy(dtype=np.int64)):
            found &= (shared.value[p >> 6] >> (p & 63)) & 1 == 1
        return pd.Series(found)

    return test(*_positions(F.col(key), len(marks) * 64))


def _order(doc_id: Column, tie: Column) -> Column:
    return F.struct(doc_id.isNull(), doc_id, tie)


def duplicate_groups(docs: DataFrame, max_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256."""
    hashed = checkpointed(
        docs.select("doc_id", normalised(F.col("text")).alias("text")).select(
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            F.xxhash64("text").alias("key"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    marks = repeated_filter(hashed.select("key"), hashed.count(), max_bits)
    tested = hashed.withColumn("repeated", _maybe_repeated(hashed, marks, "key"))
    single = tested.where(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    again = tested.where("repeated")
    # Checkpointed, so that the join shuffles both sides itself and can split a hot group.
    groups = checkpointed(
        again.groupBy("text_sha256").agg(F.min(_order(F.col("doc_id"), F.col("row"))).alias("first"), F.count("*").alias("group_size"))
    )
    compared = again.join(groups, "text_sha256").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
    return single.unionByName(compared)


def drop_duplicates(docs: DataFrame, max_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """The rows of `docs` that stay, whole. Repeated rows are reduced in each task before the shuffle."""
    rows = packed(docs).withColumn("key", F.xxhash64(normalised(F.col("doc.text"))))
    keys = checkpointed(rows.select("key"))
    marks = repeated_filter(keys, keys.count(), max_bits)
    tested = rows.withColumn("repeated", _maybe_repeated(rows, marks, "key"))
    again = (
        tested.where("repeated")
        .groupBy(F.sha2(normalised(F.col("doc.text")), 256))
        .agg(F.min_by("doc", _order(F.col("doc.doc_id"), F.col("doc.text"))).alias("doc"))
    )
    return tested.where(~F.col("repeated")).select("doc.*").unionByName(again.select("doc.*"))
