"""Near duplicates by SimHash, found through an inverted index over byte positions.

A fingerprint has one bit for each bit of the XXH64 hash (seed 42) of the text's word shingles: it
is set when more than half of the shingles have it. Texts whose fingerprints differ in at most two
bits are linked, and so is whatever a chain of links joins.

Two differing bits touch at most two of a fingerprint's eight bytes, so linked fingerprints share
at least six bytes in place. Of the four pairs of byte positions at least two are then equal, so
the index lists fingerprints by the bytes of each two pairs. Fingerprints that meet in a list are
compared: pairs with fewer than six equal bytes are dropped, the others verified bit by bit.

Lists above LIST_LIMIT fingerprints are not compared pair by pair. Each of their members is filed
under itself and its 64 neighbours at one bit; members that share such a key differ in at most two
bits, and any two members at most two bits apart share one. Linking each to the smallest under the
key therefore joins exactly the same groups.

Copies share a fingerprint and count once. Null and blank texts have fingerprint 0 and are linked
like others. A component is named by its smallest doc_id; null ids are passed over, and a component
without ids has a null name. Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import checkpointed, packed
from tessera.llm.components import components
from tessera.operators.joins import broadcast_if_small
from tessera.session import ship_package

LIST_LIMIT = 32
SHARED_BYTES = 6
LINK_BITS = 2
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text, as a signed 64-bit number."""
    tokens = text.translate(LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = (ends - [len(t) + 1 for t in tokens]).tolist()
    last = (ends[min(shingle, len(tokens)) - 1 :] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, last)], dtype=np.uint64)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """`docs` packed as doc, beside the fingerprint of its text."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch), pa.int64())

    return packed(docs).withColumn("fingerprint", fingerprints(F.col("doc.text")))


def _masks() -> list[int]:
    """Fingerprint masks for each two of the four pairs of byte positions, as signed numbers."""
    pairs = [0xFFFF << shift for shift in (0, 16, 32, 48)]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(pairs, 2)]


def _shared_bytes(a: Column, b: Column) -> Column:
    other = a.bitwiseXOR(b)
    return sum((other.bitwiseAND(F.lit(int(np.uint64(255 << s).astype(np.int64)))) == 0).cast("int") for s in range(0, 64, 8))


def links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that join all of the distinct `fingerprints` at most two bits apart."""
    x = F.col("fingerprint")
    postings = fingerprints.select("fingerprint", F.posexplode(F.array(*[x.bitwiseAND(F.lit(m)) for m in _masks()])).alias("place", "bytes"))
    lists = checkpointed(postings.groupBy("place", "bytes").agg(F.count("*").alias("length")).where("length > 1"))
    shared = checkpointed(postings.join(lists, ["place", "bytes"]))
    short = shared.where(F.col("length") <= LIST_LIMIT).groupBy("place", "bytes").agg(F.collect_list("fingerprint").alias("members"))
    pairs = short.select(F.explode("members").alias("a"), "members").select("a", F.explode("members").alias("b")).where("a < b").distinct()
    near = pairs.where(_shared_bytes(F.col("a"), F.col("b")) >= SHARED_BYTES).where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= LINK_BITS
    )
    flips = F.array(F.lit(0).cast("long"), *[F.lit(int(np.uint64(1 << b).astype(np.int64))) for b in range(64)])
    long = shared.where(F.col("length") > LIST_LIMIT).select("fingerprint").distinct()
    filed = long.select(F.col("fingerprint").alias("a"), F.explode(flips).alias("flip")).select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("key"))
    least = checkpointed(filed.groupBy("key").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return near.unionByName(filed.join(least, "key").where("a != b").select("a", "b"))


def near_groups(fingerprints: DataFrame) -> DataFrame:
    """For each fingerprint in `fingerprints` (doc_id, fingerprint): its component_id and the component's rows."""
    distinct = checkpointed(fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    roots = components(links(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    rooted = checkpointed(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    named = checkpointed(rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("n").alias("rows")))
    return checkpointed(rooted.join(named, "root").select("fingerprint", "root", "component_id", "rows"))


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id."""
    rows = checkpointed(with_fingerprint(docs.select("doc_id", "text"), shingle).select("doc.doc_id", "fingerprint"))
    groups = near_groups(rows).select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The rows of `docs` that stay, whole: of each component, the one with the smallest doc_id."""
    rows = checkpointed(with_fingerprint(docs, shingle))
    groups = near_groups(rows.select("doc.doc_id", "fingerprint")).where("rows > 1").select("fingerprint", "root")
    tagged = rows.join(broadcast_if_small(groups), "fingerprint", "left")
    order = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("doc.text"))
    first = tagged.where(F.col("root").isNotNull()).groupBy("root").agg(F.min_by("doc", order).alias("doc"))
    return tagged.where(F.col("root").isNull()).select("doc.*").unionByName(first.select("doc.*"))
