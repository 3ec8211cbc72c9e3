"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of `links` (a, b), root being the smallest node of its component.

    Alternates large-star and small-star steps: each joins a node's neighbours to the smallest of
    them, until the links are stars around the roots. The number of steps grows with the logarithm
    of the longest chain. Links from a node to itself are ignored.
    """
    ordered = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low")
    links, before = checkpointed(ordered.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = checkpointed(both.groupBy("high").agg(F.min("low").alias("least")))
        large = checkpointed(
            both.join(least, "high")
            .where("low > high")
            .select(F.col("low").alias("high"), F.least("least", "high").alias("low"))
            .distinct()
        )
        least = checkpointed(large.groupBy("high").agg(F.min("low").alias("least")))
        small = large.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = checkpointed(small.unionByName(least.select("high", F.col("least").alias("low"))).distinct())
