"""Compares the vocabulary of sources: how far each pair of sources is apart, and each source's own words.

Terms are words of letters. A language keeps the terms that enough of its documents hold. Within a
language every source, and the language as a whole, gives each kept term a share: its smoothed
relative frequency in billionths, as a whole number. All arithmetic is exact.

Each source keeps its terms as arrays (term id, count), sorted and cut into blocks of ids. A task
takes one block of one unordered pair of sources: a galloping search finds the terms that both
have, and the task adds up the differences for these and for the terms of one side only. Terms that
neither has all differ by the same amount, which is added at the end. A large vocabulary thus
becomes more tasks, not larger ones.

Null text, lang and source count as empty. Repeated rows count as documents of their own. A source
without kept terms is compared all the same; a language without kept terms has distances of 0 and
no own terms. Extra columns do not matter; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import byte_table, written
from tessera.operators.joins import broadcast_if_small
from tessera.session import ship_package

# A language keeps the terms that this many of its documents hold.
MIN_DOCUMENTS = 30
# Added to each count before shares are taken.
SMOOTHING = 5
# Own terms listed for each source.
TOP_TERMS = 50
# Term ids in a block, about.
BLOCK_TERMS = 100_000
# Text counted by a task before it hands on what it has; bounds its memory.
HELD_BYTES = 32_000_000

_LETTERS = byte_table(b"abcdefghijklmnopqrstuvwxyz")
_COUNTS = ["lang", "source", "term", "n", "documents"]


def _as_rows(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """Each group's terms with their counts, and one row without a term for the group itself."""
    for (lang, source), (counts, documents) in groups.items():
        terms = pa.array([None, *counts], pa.binary()).cast(pa.string())
        n = pa.array([0, *counts.values()], pa.int64())
        held = pa.array([0, *(documents[t] for t in counts)], pa.int64())
        yield pa.record_batch([pa.repeat(lang, len(n)), pa.repeat(source, len(n)), terms, n, held], _COUNTS)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups, held = {}, 0
    for batch in batches:
        for lang, source, text in zip(*(batch[i].to_pylist() for i in range(3))):
            counts, documents = groups.setdefault((lang, source), (Counter(), Counter()))
            words = text.translate(_LETTERS).split()
            counts.update(words)
            documents.update(set(words))
            held += len(text)
            if held > HELD_BYTES:
                yield from _as_rows(groups)
                groups, held = {}, 0
    yield from _as_rows(groups)


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by lang and source; a null term stands for the group itself."""
    ship_package(docs.sparkSession)
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    rows = docs.select(*filled).withColumn("text", F.col("text").cast("binary"))
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _digits(n, total):
    """The three places of 1000 n / total in base 1000, so that no product leaves 64 bits."""
    for _ in range(3):
        n = n * 1000
        yield n // total
        n = n % total


def share(n: np.ndarray | int, total: int, terms: int, smoothing: int = SMOOTHING) -> np.ndarray | int:
    """1 + floor(10**9 (n + smoothing) / (total + smoothing * terms))."""
    a, b, c = _digits(n + smoothing, total + smoothing * terms)
    return 1 + a * 1_000_000 + b * 1000 + c


def _share(n: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """`share` as a column."""
    n, total = n + smoothing, total + terms * smoothing
    places = []
    for _ in range(3):
        places.append(F.call_function("div", n * 1000, total))
        n = (n * 1000) % total
    return 1 + places[0] * 1_000_000 + places[1] * 1000 + places[2]


def shared_places(short: np.ndarray, long: np.ndarray, step: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that two sorted arrays share stand in each of them.

    Galloping: for every `step` values of the shorter array the end of the search in the longer one
    is found by doubling, going on from the last hit."""
    places, start = np.empty(len(short), np.int64), 0
    for i in range(0, len(short), step):
        sought, reach = short[i : i + step], step
        while start + reach < len(long) and long[start + reach] < sought[-1]:
            reach *= 2
        places[i : i + step] = start + np.searchsorted(long[start : start + reach + 1], sought)
        start = int(places[i : i + step][-1])
    inside = np.flatnonzero(places < len(long))
    found = inside[long[places[inside]] == short[inside]]
    return found, places[found]


def present_distance(first: tuple, second: tuple, terms: int, smoothing: int) -> tuple[int, int]:
    """Sum of the share differences over the terms that either side has, and the number of these terms.

    Each side is (sorted term ids, counts, sum of the counts over all blocks)."""
    small, large = sorted((first, second), key=lambda side: len(side[0]))
    p, q = (share(counts, total, terms, smoothing) for _, counts, total in (small, large))
    in_small, in_large = shared_places(small[0], large[0])
    both = np.abs(p[in_small] - q[in_large]).sum()
    only_small = np.abs(np.delete(p, in_small) - share(0, large[2], terms, smoothing)).sum()
    only_large = np.abs(np.delete(q, in_large) - share(0, small[2], terms, smoothing)).sum()
    return int(both + only_small + only_large), len(p) + len(q) - len(in_small)


def _pair_distances(vectors: DataFrame, groups: DataFrame, smoothing: int) -> DataFrame:
    """lang, source, item and their distance, in both directions."""
    one = groups.select("lang", F.col("source").alias("first"), F.col("total").alias("total_1"), "terms")
    two = groups.select("lang", F.col("source").alias("second"), F.col("total").alias("total_2"))
    pairs = one.join(broadcast_if_small(two), "lang").where("first < second")

    def side(name: str) -> DataFrame:
        joined = vectors.withColumnRenamed("source", name).join(broadcast_if_small(pairs), ["lang", name])
        # Named anew, so that Spark tells the columns of the two sides apart.
        return joined.toDF(*joined.columns)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        row = (left if left.num_rows else right).drop_columns(["ids", "counts"]).to_pylist()[0]
        sides = []
        for table, total in ((left, row["total_1"]), (right, row["total_2"])):
            arrays = [table[c].combine_chunks().flatten().to_numpy() if table.num_rows else np.zeros(0, np.int64) for c in ("ids", "counts")]
            sides.append((*arrays, total))
        value, present = present_distance(*sides, row["terms"], smoothing)
        return pa.table({"lang": [row["lang"]], "first": [row["first"]], "second": [row["second"]], "value": [value], "present": [present]})

    keys = ["lang", "first", "second", "block"]
    blocks = side("first").groupBy(*keys).cogroup(side("second").groupBy(*keys)).applyInArrow(
        compare, "lang string, first string, second string, value long, present long"
    )
    summed = blocks.groupBy("lang", "first", "second").agg(F.sum("value").alias("value"), F.sum("present").alias("present"))
    first, second = (_share(F.lit(0), F.col(t), F.col("terms"), smoothing) for t in ("total_1", "total_2"))
    whole = F.when(F.col("terms") == 0, 0).otherwise(
        F.coalesce("value", F.lit(0)) + (F.col("terms") - F.coalesce("present", F.lit(0))) * F.abs(first - second)
    )
    compared = pairs.join(summed, ["lang", "first", "second"], "left").withColumn("value", whole)
    both = F.explode(F.array(F.struct(F.col("first").alias("source"), F.col("second").alias("item")),
                             F.struct(F.col("second").alias("source"), F.col("first").alias("item"))))
    return compared.select("lang", "value", both.alias("p")).select("lang", "p.source", "p.item", "value")


def compare_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    smoothing: int = SMOOTHING,
    top: int = TOP_TERMS,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """lang, source, part, item, value and rank: distances to the other sources of the language
    (part pair), and the terms that the source uses most beyond the language's share (part term)."""
    counts = written(term_counts(docs))
    known = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    known = written(known.where(F.col("documents") >= min_documents).drop("documents"))
    langs = known.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    blocks = (known.groupBy("lang").count().agg(F.max("count")).first()[0] or 0) // block_terms + 1
    known = known.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    known = known.withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")))
    kept = written(counts.join(known, ["lang", "term"]))

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = written(groups.fillna(0))

    pair = F.struct("id", "n")
    vectors = kept.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(pair)).alias("v"))
    vectors = vectors.select("lang", "source", "block", F.col("v.id").cast("array<long>").alias("ids"), F.col("v.n").alias("counts"))
    distances = _pair_distances(vectors, groups, smoothing).withColumn("part", F.lit("pair"))

    own = _share(F.col("n"), F.col("total"), F.col("terms"), smoothing)
    usual = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"), smoothing)
    terms = kept.join(broadcast_if_small(groups), ["lang", "source"]).where("n > 0").withColumn("value", own - usual)
    terms = terms.where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    best = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    ranked = distances.withColumn("rank", F.row_number().over(order)).unionByName(best)
    return ranked.select("lang", "source", "part", "item", "value", "rank")
