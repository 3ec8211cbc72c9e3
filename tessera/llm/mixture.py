"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

Documents are hashed into blocks, BLOCKS to a source, so that a block is about a thousandth of
its source at every input size. A mix is then planned on blocks alone:

1. Each source gets a target: its share of all words by weight, at most MAX_REPEATS times what
   it has; what a source cannot take is shared among the others by weight.
2. A source gives each block as many whole times as its target holds it, and some blocks once
   more, drawn from large to small so that the rest comes out near zero.
3. A binary tree splits the source quotas (numbers of block draws) among output shards. At each
   node the left child gets half of the draws, and how many of each source is a draw from the
   multivariate hypergeometric distribution, so quotas are exact and shards mixed at random.
4. Each shard takes the next blocks of every source's permuted order; shards hold disjoint draws.
   Rows are shuffled inside their shard.

Everything is a DataFrame expression. Random choices are hashes of the seed, so reruns agree.

A null text has no words. Documents without words take part in blocks but add nothing. A null
source is a source of its own, the last in order. Rows that are equal in doc_id and text share a
block. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import checkpointed, packed, words
from tessera.operators.joins import broadcast_if_small

BLOCKS = 1024
MAX_REPEATS = 3
SHARD_LEVELS = 4
WEIGHTS = (1, 2, 3)


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on `parts` alone."""
    return F.xxhash64(*parts).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))


def _block(doc_id: Column, text: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(BLOCKS)).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds target to a table of sources (source, source_size), one row each.

    Weights repeat over the sources in order of code points, null last. With some sources full,
    the others share what is left by weight; the level (words for each unit of weight) at which
    all words are given out is the largest of the levels found by filling sources one by one.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full = F.col("source_size") * F.lit(float(max_repeats))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    by_ratio = Window.orderBy(F.col("full") / F.col("weight"), "place")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    given = F.coalesce(F.sum("full").over(before), F.lit(0.0))
    weighed = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - given) / (F.sum("weight").over(everything) - weighed)
    return (
        sizes.withColumn("place", F.row_number().over(order))
        .withColumn("weight", weight)
        .withColumn("full", full)
        .withColumn("level", level)
        .withColumn("target", F.least("full", F.col("weight") * F.max("level").over(everything)))
        .select("source", "place", "source_size", "target")
    )


def _drawn_once_more(seed: int) -> Column:
    """Of a source's blocks (largest first), those that fill `rest`, what whole repeats leave of the target."""

    def step(state: Column, block: Column) -> Column:
        size = -block["minus_size"]
        chance = _uniform(F.lit(seed), F.lit("more"), F.col("place"), block["block"])
        fits = (size <= state["rest"]) & (chance * state["left"] < state["rest"])
        nearest = (size >= state["left"]) & (size > state["rest"]) & (size < state["rest"] * 2)
        take = (size > 0) & (fits | nearest)
        return F.struct(
            F.when(take, state["rest"] - size).otherwise(state["rest"]).alias("rest"),
            (state["left"] - size).alias("left"),
            F.when(take, F.concat(state["chosen"], F.array(block["block"]))).otherwise(state["chosen"]).alias("chosen"),
        )

    start = F.struct(
        F.col("rest").alias("rest"), F.col("source_size").cast("double").alias("left"), F.array().cast("array<int>").alias("chosen")
    )
    return F.aggregate("blocks", start, step, lambda state: state["chosen"])


def _left_quotas(seed: int) -> Column:
    """How many draws of each source go to the left half of a node: a multivariate-hypergeometric draw."""

    def source(state: Column, quota: Column) -> Column:
        def draw(inner: Column, i: Column) -> Column:
            chance = _uniform(F.lit(seed), F.col("node"), F.size(state["taken"]), i)
            left = F.when(chance * inner["all"] < inner["slots"], 1).otherwise(0).cast("long")
            return F.struct(
                (inner["all"] - 1).alias("all"), (inner["slots"] - left).alias("slots"), (inner["taken"] + left).alias("taken")
            )

        start = F.struct(state["all"].alias("all"), state["slots"].alias("slots"), F.lit(0).cast("long").alias("taken"))
        items = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(F.array().cast("array<bigint>"))
        done = F.aggregate(items, start, draw)
        return F.struct(
            done["all"].alias("all"),
            done["slots"].alias("slots"),
            F.concat(state["taken"], F.array(done["taken"])).alias("taken"),
        )

    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(total.alias("all"), F.floor(total / 2).cast("long").alias("slots"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate("quotas", start, source, lambda state: state["taken"])


def split_quotas(quotas: DataFrame, levels: int = SHARD_LEVELS, seed: int = 0) -> DataFrame:
    """Splits quotas (place, quota), places counted from 1, among 2**levels shards: (shard, place, quota)."""
    nodes = quotas.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "quota"))), lambda x: x["quota"]).alias("quotas")).select(
        F.lit(1).alias("node"), "quotas"
    )
    for _ in range(levels):
        halves = checkpointed(nodes.withColumn("left", _left_quotas(seed)))
        right = F.zip_with("quotas", "left", lambda a, b: a - b)
        nodes = halves.select((F.col("node") * 2).alias("node"), F.col("left").alias("quotas")).unionByName(
            halves.select((F.col("node") * 2 + 1).alias("node"), right.alias("quotas"))
        )
    shard = (F.col("node") - F.lit(1 << levels)).alias("shard")
    return nodes.select(shard, F.posexplode("quotas").alias("i", "quota")).select("shard", (F.col("i") + 1).alias("place"), "quota")


def _plan(sized: DataFrame, weights: Sequence[float], levels: int, seed: int) -> DataFrame:
    """One row for each block of a source: its source's size and target, and the shards that take it."""
    blocks = checkpointed(sized.groupBy("source", "block").agg(F.sum("size").alias("size")))
    per_source = blocks.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("minus_size"), "block"))).alias("blocks"),
    )
    targets = source_targets(per_source.select("source", "source_size"), weights)
    joined = per_source.drop("source_size").join(
        targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0).cast("int")
    sources = checkpointed(
        joined.withColumn("whole", whole)
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
        .withColumn("more", _drawn_once_more(seed))
        .select("source", "place", "source_size", "target", "whole", "more", F.col("blocks.block").alias("blocks"))
    )
    times = F.col("whole") + F.array_contains("more", F.col("block")).cast("int")
    order = Window.partitionBy("place").orderBy(F.xxhash64(F.lit(seed), "block", "time"), "block", "time")
    draws = (
        sources.select("place", "whole", "more", F.explode("blocks").alias("block"))
        .withColumn("times", times)
        .where("times > 0")
        .select("place", "block", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("time"))
        .withColumn("draw", F.row_number().over(order).cast("long"))
    )
    draws = checkpointed(draws)
    quotas = sources.select("place").join(draws.groupBy("place").agg(F.count("*").alias("n")), "place", "left")
    shards = split_quotas(quotas.select("place", F.coalesce("n", F.lit(0)).cast("long").alias("quota")), levels, seed)
    until = Window.partitionBy("place").orderBy("shard")
    ranges = (
        shards.withColumn("end", F.sum("quota").over(until))
        .where("quota > 0")
        .select("place", "shard", F.explode(F.sequence(F.col("end") - F.col("quota") + 1, F.col("end"))).alias("draw"))
    )
    dealt = draws.join(ranges, ["place", "draw"]).groupBy("place", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    names = sources.select("source", "place", "source_size", "target", F.explode("blocks").alias("block"))
    return checkpointed(names.join(dealt, ["place", "block"], "left").drop("place"))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "plan_source").withColumnRenamed("block", "plan_block")
    same = F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("block") == F.col("plan_block"))
    return rows.join(broadcast_if_small(plan), same)


def mixture_report(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, levels: int = SHARD_LEVELS, seed: int = 0
) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken (words the mix takes) and the shards that hold it."""
    text = F.col("text")
    sized = checkpointed(
        docs.select(
            "doc_id",
            "source",
            F.size(words(text)).cast("long").alias("size"),
            _block(F.col("doc_id"), text, seed).alias("block"),
        )
    )
    plan = _plan(sized, weights, levels, seed)
    shards = F.coalesce("shards", F.array().cast("array<int>"))
    return _with_plan(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size(shards)).alias("taken"), shards.alias("shards")
    )


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, levels: int = SHARD_LEVELS, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of `docs`, each as often as the mix takes it, dealt and shuffled by output shard."""
    text = F.col("doc.text")
    rows = packed(docs).select(
        "doc", F.col("doc.source").alias("source"), _block(F.col("doc.doc_id"), text, seed).alias("block")
    )
    sized = rows.select("source", "block", F.size(words(text)).cast("long").alias("size"))
    plan = _plan(sized, weights, levels, seed)
    taken = _with_plan(rows, plan).select("doc", F.posexplode("shards").alias("time", "shard"))
    local = F.xxhash64(F.lit(seed), "doc.doc_id", "time")
    # A second key spreads each shard over several tasks.
    part = F.pmod(local, F.lit(16))
    return taken.repartition("shard", part).sortWithinPartitions("shard", local).select("doc.*")
