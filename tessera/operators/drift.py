"""Drift of every feature between two periods, from stored profiles.

A profile sums up each column of a table once: its rows and nulls, a KLL quantile sketch of its
numbers, or the count of each of its texts. Periods are compared by their profiles alone, so a period
is read once, however often it serves as baseline, and a profile's size hardly grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tessera.operators.monitor import ks_by_group

# Size of the sketches: ranks are off by about 0.002 at most; small tables are kept whole.
SKETCH_SIZE = 2000
# Quantiles that stand for each distribution when two are compared.
POINTS = 1000


def column_profiles(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: feature, rows, missing and, for numbers, their sketch; for texts and flags, one row
    for each value with its count n (and one without a value)."""
    numbers = [c for c in columns if isinstance(table.schema[c].dataType, NumericType)]
    size = F.count(F.lit(1))

    def summary(c: str) -> Column:
        sketch = F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH_SIZE)) if c in numbers else F.lit(None).cast("binary")
        return F.struct(F.lit(c).alias("feature"), size.alias("rows"), F.count_if(F.col(c).isNull()).alias("missing"), sketch.alias("sketch"))

    # Sketches are drawn at random: kept, so that every comparison of a profile sees the same ones.
    whole = table.agg(F.array(*map(summary, columns)).alias("all")).select(F.inline("all")).checkpoint()
    texts = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns if c not in numbers]
    if not texts:
        return whole.withColumns({"value": F.lit(None).cast("string"), "n": F.lit(None).cast("long")})
    values = table.select(F.inline(F.array(*texts))).where("value is not null").groupBy("feature", "value").agg(F.count("*").alias("n"))
    return whole.unionByName(values, allowMissingColumns=True)


def _number_drift(sides: dict[str, DataFrame]) -> DataFrame:
    """Per feature: d, the greatest distance of the sketched distribution functions."""
    # Evenly spaced quantiles stand for the rows of a period.
    shares = F.lit([(i + 0.5) / POINTS for i in range(POINTS)])
    points = [
        df.where("sketch is not null and rows > missing").select(
            "feature", F.explode(F.kll_sketch_get_quantile_double("sketch", shares)).alias("value"), F.lit(name == "baseline").alias("baseline")
        )
        for name, df in sides.items()
    ]
    return ks_by_group(points[0].unionByName(points[1]), "feature")


def compare_profiles(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Per feature: drift and the share of nulls in either profile.

    Drift is the greatest distance between the distribution functions of numbers, and half the sum of
    the differences in share of texts and flags. It is null where a period has no values."""
    sides = {"baseline": baseline, "current": current}

    def pair(condition: str, keys: list[str], columns: Sequence[str]) -> DataFrame:
        first, second = (df.where(condition).select(*keys, *[F.col(c).alias(f"{name}_{c}") for c in columns]) for name, df in sides.items())
        return first.join(second, keys, "full")

    whole = pair("value is null", ["feature"], ("rows", "missing"))
    known = {name: F.col(f"{name}_rows") - F.col(f"{name}_missing") for name in sides}
    texts = pair("value is not null", ["feature", "value"], ("n",)).join(whole.select("feature", *[k.alias(f"{n}_known") for n, k in known.items()]), "feature")
    shares = [F.try_divide(F.coalesce(f"{name}_n", F.lit(0)), f"{name}_known") for name in sides]
    text_drift = texts.groupBy("feature").agg((F.sum(F.abs(shares[0] - shares[1])) / 2).alias("text_drift"))
    both = (known["baseline"] > 0) & (known["current"] > 0)
    drift = F.when(both, F.coalesce("text_drift", "d"))
    missing = [F.try_divide(f"{name}_missing", f"{name}_rows").alias(f"{name}_missing") for name in sides]
    return whole.join(text_drift, "feature", "left").join(_number_drift(sides), "feature", "left").select("feature", drift.alias("drift"), *missing)
