"""Data-quality and drift reports, each a small table computed with aggregates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import ntz_literal, whole_hours
from tessera.operators.joins import broadcast_if_small
from tessera.operators.ranking import global_row_number, global_running_sum, row_number_within


def null_profile(df: DataFrame) -> DataFrame:
    """Null share of every column that has nulls (NaN counts as a value). One aggregate."""
    n = F.count(F.lit(1))
    agg = df.agg(n.alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = agg.unpivot(["_rows"], df.columns, "column_name", "_nulls")
    return long.where(F.col("_nulls") > 0).select(
        "column_name", (F.col("_nulls") / F.col("_rows")).cast("double").alias("null_fraction")
    )


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count, share and rank of each distinct non-null value (most frequent first, ties by
    value in code-point order). The rank window runs over distinct values only."""
    x = F.col(column).cast("string")
    counts = df.where(x.isNotNull()).groupBy(x.alias("value")).agg(F.count("*").cast("long").alias("count"))
    total = df.select(F.count(F.col(column))).scalar()
    ranked = global_row_number(counts, [F.col("count").desc(), F.col("value")], "rank")
    return ranked.select("value", "count", (F.col("count") / total).cast("double").alias("share"), F.col("rank").cast("int"))


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Counts in `bins` equal-width bins between min and max (the last bin holds max);
    one bin when min = max. Empty bins are kept. Null and NaN are ignored."""
    spark = df.sparkSession
    x = F.col(column).cast("double")
    vals = df.select(x.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    stats = vals.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if lo == hi:
        return vals.agg(F.count("*").cast("long").alias("count")).select(
            F.lit(0).alias("bin"), F.lit(lo).alias("lower"), F.lit(lo).alias("upper"), "count"
        )
    w = (hi - lo) / bins
    # Rounding can put a value beside its bin: the printed lower edges decide.
    near = F.greatest(F.floor((F.col("_x") - F.lit(lo)) / F.lit(w)).cast("int") - 1, F.lit(0))
    above = sum((((near + i) < bins) & (F.col("_x") >= F.lit(lo) + (near + i) * F.lit(w))).cast("int") for i in (1, 2))
    b = F.least(near + above, F.lit(bins - 1))
    counts = vals.groupBy(b.alias("bin")).agg(F.count("*").cast("long").alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, non-null count and row count of every column of every table (one aggregate
    per table)."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
        types = F.create_map(*[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
        long = agg.unpivot(["_rows"], df.columns, "column_name", "non_null")
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                types[F.col("column_name")].alias("data_type"),
                F.col("non_null").cast("long"),
                F.col("_rows").cast("long").alias("rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def head_sample(df: DataFrame, order_col: str, n: int = 20) -> DataFrame:
    """The n rows with the smallest `order_col`, in order (a top-k: per-partition heaps
    merged on one task, never a full sort)."""
    return df.orderBy(order_col).limit(n)


def freshness(groups: DataFrame, latest: dict[str, DataFrame], as_of: _dt.datetime) -> DataFrame:
    """Age of each group's newest source data against its declared freshness ('Nd' or 'static')."""
    spark = groups.sparkSession
    latest_rows = None
    for source, frame in latest.items():
        row = frame.select(F.lit(source).alias("source_table"), F.max(F.col(frame.columns[0])).cast("timestamp_ntz").alias("latest_at"))
        latest_rows = row if latest_rows is None else latest_rows.unionByName(row)
    age = whole_hours(F.col("latest_at"), ntz_literal(as_of))
    days = F.regexp_extract(F.col("freshness"), r"^(\d+)d$", 1)
    stale = F.when(F.col("freshness") == F.lit("static"), F.lit(False)).when(
        days != F.lit(""), age > days.cast("long") * F.lit(24)
    )
    return groups.join(F.broadcast(latest_rows), "source_table", "left").select(
        "group_name", "source_table", "freshness", "latest_at", age.alias("age_hours"), stale.alias("stale")
    )


def psi_bins(max_power: int = 10) -> list[tuple[int, int, int | None]]:
    """Doubling bins [1,2), [2,4), ..., [2**(p-1), 2**p), then [2**p, inf)."""
    return [(i, 2**i, 2 ** (i + 1) if i < max_power else None) for i in range(max_power + 1)]


def population_stability(counts: DataFrame, floor_share: float = 1e-4) -> DataFrame:
    """PSI of a positive number between two populations over doubling bins.

    `counts` holds, for each value, its rows in either population (value, baseline, current).
    Bins are found with integer comparisons; shares of 0 become `floor_share`."""
    bins = psi_bins()
    reached = sum((F.when(F.col("value") >= F.lit(lower), 1).otherwise(0) for _, lower, _ in bins[1:]), F.lit(0))
    binned = counts.groupBy(reached.alias("bin")).agg(F.sum("baseline").alias("_p"), F.sum("current").alias("_q"))
    grid = counts.sparkSession.createDataFrame([(i, lower) for i, lower, _ in bins], "bin int, lower bigint")
    everything = Window.partitionBy()  # one row for each bin

    def share(c: str) -> Column:
        found = F.col(c) / F.nullif(F.sum(c).over(everything), F.lit(0))
        return F.when(found > 0, found).otherwise(F.lit(floor_share))

    shares = grid.join(binned, "bin", "left").select(
        "bin", "lower", share("_p").alias("baseline_share"), share("_q").alias("current_share")
    )
    p, q = F.col("baseline_share"), F.col("current_share")
    return shares.withColumn("contribution", (q - p) * F.log(q / p)).withColumn("psi", F.sum("contribution").over(everything))


def ks_statistic(counts: DataFrame) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov d of a number, from its `counts` (value, baseline, current).

    The distance of the two distribution functions, times both sizes, is one running sum of
    whole numbers in value order, computed range-partitioned (see tessera.operators.ranking)."""
    sizes = counts.agg(F.sum("baseline"), F.sum("current")).first()
    nb, nc = sizes[0] or 0, sizes[1] or 0
    if nb == 0 or nc == 0:
        return counts.sparkSession.createDataFrame([(None, nb, nc)], "d double, n_baseline bigint, n_current bigint")
    whole = "decimal(38,0)"
    step = F.col("baseline").cast(whole) * F.lit(nc) - F.col("current").cast(whole) * F.lit(nb)
    summed = global_running_sum(counts.select("value", step.cast(whole).alias("_step")), [F.col("value")], "_step", "_distance")
    return summed.agg((F.max(F.abs("_distance")).cast("double") / F.lit(float(nb)) / F.lit(float(nc))).alias("d")).select(
        "d", F.lit(nb).cast("long").alias("n_baseline"), F.lit(nc).cast("long").alias("n_current")
    )


def ks_by_group(values: DataFrame, group: str) -> DataFrame:
    """For each `group`: d, the greatest distance between the distribution functions of its two samples.

    `values` holds (group, value, baseline), baseline telling the samples apart. A group without rows
    in one of them has a null d. Ranks are found over many tasks, however large a group is."""
    own = F.struct(F.col(group), F.col("baseline"))
    ranked = row_number_within(values.select(group, "value", "baseline", own.alias("_sample")), "_sample", [F.col("value")], "_own")
    ranked = row_number_within(ranked.drop("_sample"), group, [F.col("value"), F.col("baseline"), F.col("_own")], "_all")
    base, current = (F.max(F.when(F.col("baseline") == b, F.col("_own"))) for b in (True, False))
    # At each value: how many rows of either sample lie at or below it.
    steps = ranked.groupBy(group, "value").agg(base.alias("_b"), current.alias("_c"), F.max("_all").alias("_all"))
    below, above = F.coalesce("_b", F.col("_all") - F.col("_c")), F.coalesce("_c", F.col("_all") - F.col("_b"))
    sizes = values.groupBy(group).agg(F.count_if("baseline").alias("_nb"), F.count_if(~F.col("baseline")).alias("_nc"))
    joined = steps.select(group, below.alias("_b"), above.alias("_c")).join(broadcast_if_small(sizes), group)
    distance = F.abs(F.try_divide("_b", "_nb") - F.try_divide("_c", "_nc"))
    return joined.groupBy(group).agg(F.max(distance).alias("d"))
