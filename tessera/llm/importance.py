"""Draws the documents that resemble a target corpus: importance resampling on hashed words.

Every document and every target text is a bag of word runs, hashed into buckets. A bucket gains by
the log ratio of its share in the target to its share in the documents. A document's weight is the
sum of the gains of its features, looked up in one array. A random number that depends on the
doc_id alone is added (Gumbel noise), and the documents of highest score are drawn: that is a draw
without replacement in proportion to exp(weight).

The lowest score that is drawn is found without a global sort. Each partition names the median of
its remaining keys; the median of these, weighted by how many keys remain, splits all keys, and the
side without the wanted place, at least a quarter of them, is left out of the next pass. Only the
drawn documents are then sorted.

A null text has no features and weight 0. A null doc_id counts as empty text in the random number
and comes last among equal scores; repeated rows are drawn one by one. Without documents or
features nothing is drawn, and an empty target prefers rare words. Extra columns do not matter.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import byte_table, checkpointed, packed
from tessera.operators.ranking import global_row_number
from tessera.session import ship_package

BUCKETS = 10_000
# Features are runs of 1 to LONGEST_RUN words.
LONGEST_RUN = 1
# Shorter documents are never drawn.
MIN_WORDS = 20
# Per cent of the remaining documents that are drawn.
PERCENT = 10
SEED = 2024
# Features whose bucket a task remembers.
REMEMBERED = 500_000

_WORDS = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyz")
_LAST = (1 << 63) - 1


class Buckets(dict):
    """The bucket of each feature."""

    def __init__(self, buckets: int, longest: int):
        self.buckets, self.longest = buckets, longest

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.buckets
        if len(feature) <= 40 and len(self) < REMEMBERED:
            self[feature] = bucket
        return bucket

    def of(self, text: bytes | None) -> tuple[int, np.ndarray]:
        """Number of words of a text, and the buckets of its features."""
        words = (text or b"").translate(_WORDS).split()
        runs = [b" ".join(words[i : i + n]) for n in range(2, self.longest + 1) for i in range(len(words) - n + 1)]
        features = words + runs
        return len(words), np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = Buckets(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                total += np.bincount(found.of(text)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    ship_package(texts.sparkSession)
    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, rounded down."""
    total_s, total_t = float(source.sum() + len(source)), float(target.sum() + len(target))
    pairs = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1.0) * total_s / ((s + 1.0) * total_t))) for s, t in pairs], np.int64)


def _scored(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """`doc` with n_words, n_features, weight and score."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = Buckets(len(shared.value), longest)
        for batch in texts:
            rows = []
            for text in batch.cast(pa.binary()).to_pylist():
                n, buckets = found.of(text)
                rows.append((n, len(buckets), int(shared.value[buckets].sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc.doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0**32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    measured = docs.withColumn("m", weigh("doc.text")).withColumn("noise", noise)
    return measured.select("doc", "m.*", (F.col("m.weight") + F.col("noise")).alias("score"))


class Key(NamedTuple):
    """Place of a row in the order of the draw; no two rows share one."""

    score: int
    doc_id: int
    row: int


def _up_to(columns: list[np.ndarray], key: Key) -> int:
    """Number of rows of sorted key columns that are not beyond `key`."""
    a, b, c = columns
    return int(((a < key[0]) | ((a == key[0]) & ((b < key[1]) | ((b == key[1]) & (c <= key[2]))))).sum())


def _weighted_median(medians: list) -> Key:
    ordered = sorted((Key(r.score, r.doc_id, r.row), r.n) for r in medians)
    passed, half = 0, sum(n for _, n in ordered) / 2
    for key, n in ordered:
        passed += n
        if passed >= half:
            return key
    raise ValueError("no keys remain")


def _halves(keys: DataFrame, after: Key, pivot: Key, last: Key) -> tuple[list, list]:
    """Size and lower median of each partition's keys in (after, pivot], and of those in (pivot, last]."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held)
            columns = [table[c].to_numpy() for c in Key._fields]
            ends = [_up_to(columns, k) for k in (after, pivot, last)]
            found = [(side, b - a, (a + b - 1) // 2) for side, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            sides, sizes, middles = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.record_batch([sides, sizes, *(c[middles] for c in columns)], ["side", "n", *Key._fields])

    rows = keys.mapInArrow(split, "side long, n long, score long, doc_id long, row long").collect()
    return [r for r in rows if r.side == 0], [r for r in rows if r.side == 1]


def key_at(keys: DataFrame, place: int) -> Key:
    """The key at a place (from 1) in the order of all keys; `keys` is sorted within its partitions."""
    low, high = Key(-_LAST, -_LAST, -_LAST), Key(_LAST, _LAST, _LAST)
    medians, _ = _halves(keys, low, high, high)
    while True:
        # Of two keys or more the pivot is never the last one, so that each pass leaves some out.
        pivot = _weighted_median(medians)
        below, above = _halves(keys, low, pivot, high)
        n = sum(r.n for r in below)
        if place == n:
            return pivot
        if place < n:
            high, medians = pivot, below
        else:
            low, medians, place = pivot, above, place - n


def _ranked(docs: DataFrame, target: DataFrame, min_words: int, percent: int, buckets: int, longest: int, seed: int) -> DataFrame:
    """`docs` (one struct doc) with n_words, n_features, weight, score and, where drawn, rank."""
    gains = bucket_gains(bucket_counts(docs.select("doc.text"), buckets, longest), bucket_counts(target, buckets, longest))
    place = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    scored = _scored(docs, gains, longest, seed).withColumn("doc_id", F.col("doc.doc_id").cast("long"))
    scored = checkpointed(scored.sortWithinPartitions(*place).withColumn("row", F.monotonically_increasing_id()))
    enough = F.col("n_words") >= min_words
    count = scored.where(enough).count() * percent // 100
    key = [k.alias(c) for k, c in zip((-F.col("score"), F.coalesce("doc_id", F.lit(_LAST)), F.col("row")), Key._fields)]
    drawn = F.lit(False)
    if count:
        last = key_at(scored.where(enough).select(*key), count)
        drawn = enough & (F.struct(*key) <= F.struct(*[F.lit(v).cast("long").alias(c) for c, v in last._asdict().items()]))
    winners = global_row_number(scored.where(drawn), [*place, F.col("row")], "rank")
    rest = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return winners.unionByName(rest).select("doc", "n_words", "n_features", "weight", "score", "rank")


def importance_report(
    docs: DataFrame,
    target: DataFrame,
    min_words: int = MIN_WORDS,
    percent: int = PERCENT,
    buckets: int = BUCKETS,
    longest: int = LONGEST_RUN,
    seed: int = SEED,
) -> DataFrame:
    """Per document: doc_id, n_words, n_features, weight, score, and its rank in the draw (null: not drawn)."""
    ranked = _ranked(packed(docs.select("doc_id", "text")), target, min_words, percent, buckets, longest, seed)
    return ranked.select("doc.doc_id", "n_words", "n_features", "weight", "score", "rank")


def resample(
    docs: DataFrame,
    target: DataFrame,
    min_words: int = MIN_WORDS,
    percent: int = PERCENT,
    buckets: int = BUCKETS,
    longest: int = LONGEST_RUN,
    seed: int = SEED,
) -> DataFrame:
    """The drawn documents, whole, with the columns of `docs`."""
    return _ranked(packed(docs), target, min_words, percent, buckets, longest, seed).where("rank is not null").select("doc.*")
