"""Exact and approximate quantiles that never gather a column into one task.

Spark's exact ``percentile``/``median`` aggregates merge a map of every distinct value
into a single buffer, which does not scale to a continuous column with billions of
rows. ``exact_quantiles`` instead:

0. aggregates (value, count) pairs; when there are at most `final_limit` distinct values
   (ages, ratings, counts), those pairs answer every quantile at once. Otherwise it
   narrows in on the wanted ranks:
1. sketch ~1000 approximate quantiles (``percentile_approx``) of the current range;
2. bucket the values by those cut points (``Bucketizer``, a binary search per row) and
   count per bucket — a table of at most ~1000 rows;
3. keep only the bucket that holds the wanted rank and repeat inside it, until the
   candidate range has few distinct values; then rank those (value, count) pairs.

Every step is a distributed aggregate; the driver only sees cut points and bucket
counts, both bounded by the sketch size, plus at most `final_limit` value counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_POINTS = 1000
FINAL_LIMIT = 100_000


def _values(df: DataFrame, column: str) -> DataFrame:
    x = F.col(column).cast("double")
    return df.select(x.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))


def _small_counts(values: DataFrame, final_limit: int) -> list[tuple[float, int]] | None:
    """Sorted (value, count) pairs when there are at most `final_limit` distinct values."""
    rows = values.groupBy("_x").count().limit(final_limit + 1).collect()
    if len(rows) > final_limit:
        return None
    return sorted((float(r["_x"]), int(r["count"])) for r in rows)


def _kth_of_counts(pairs: list[tuple[float, int]], k: int) -> float:
    acc = 0
    for v, c in pairs:
        acc += c
        if acc > k:
            return v
    raise ValueError("rank outside the value range")


def _kth(values: DataFrame, k: int, final_limit: int, sketch_points: int, known_large: bool = False) -> float:
    """The k-th smallest (0-based) value of the single-column frame `values` (_x)."""
    lo, hi = -math.inf, math.inf
    base = 0  # number of values below the current range
    current = values
    while True:
        pairs = None if known_large else _small_counts(current, final_limit)
        known_large = False
        if pairs is not None:
            return _kth_of_counts(pairs, k - base)
        probs = [i / sketch_points for i in range(1, sketch_points)]
        cuts = current.agg(F.percentile_approx("_x", probs, 10 * sketch_points).alias("c")).first()["c"]
        splits = sorted(set(float(c) for c in cuts if lo < c < hi))
        if not splits:
            # One value fills nearly all of the range: it holds the rank, or the rank lies above it.
            edge = float(current.agg(F.min("_x")).first()[0])
            equal = current.where(F.col("_x") == F.lit(edge)).count()
            if k < base + equal:
                return edge
            base, lo = base + equal, edge
            current = current.where(F.col("_x") > F.lit(edge))
            continue
        edges = [lo] + splits + [hi]
        bucketizer = Bucketizer(splits=[-math.inf] + splits + [math.inf], inputCol="_x", outputCol="_b")
        per_bucket = bucketizer.transform(current).groupBy("_b").count().collect()
        acc = base
        chosen = None
        for row in sorted(per_bucket, key=lambda r: r["_b"]):
            if acc + row["count"] > k:
                chosen = int(row["_b"])
                break
            acc += row["count"]
        if chosen is None:
            raise ValueError("rank outside the value range")
        lo_new, hi_new = edges[chosen], edges[chosen + 1]
        base = acc
        # Bucket b holds [edges[b], edges[b+1]); the last bucket also holds its upper edge.
        cond = F.col("_x") >= F.lit(lo_new) if lo_new != -math.inf else F.lit(True)
        if hi_new != math.inf:
            cond = cond & (F.col("_x") < F.lit(hi_new))
        current = current.where(cond)
        lo, hi = lo_new, hi_new


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    final_limit: int = FINAL_LIMIT,
    sketch_points: int = SKETCH_POINTS,
) -> tuple[list[float | None], int]:
    """Exact quantiles of a numeric column, interpolated linearly at q * (n - 1).

    Nulls and NaN are ignored. Returns (values, n); values are None when n is 0.
    q = 0.5 gives the median: the mean of the two middle values when n is even.
    """
    vals = _values(df, column)
    pairs = _small_counts(vals, final_limit)
    n = sum(c for _, c in pairs) if pairs is not None else vals.count()
    if n == 0:
        return [None for _ in probabilities], 0
    cache: dict[int, float] = {}

    def kth(k: int) -> float:
        if k not in cache:
            cache[k] = (
                _kth_of_counts(pairs, k) if pairs is not None else _kth(vals, k, final_limit, sketch_points, known_large=True)
            )
        return cache[k]

    out = []
    for q in probabilities:
        pos = q * (n - 1)
        lo_k = int(math.floor(pos))
        hi_k = min(lo_k + 1, n - 1)
        frac = pos - lo_k
        v_lo = kth(lo_k)
        out.append(v_lo if frac == 0 or hi_k == lo_k else v_lo + (kth(hi_k) - v_lo) * frac)
    return out, n


def exact_median(df: DataFrame, column: str) -> float | None:
    return exact_quantiles(df, column, [0.5])[0][0]


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float], relative_error: float = 0.001):
    """Approximate quantiles (Greenwald-Khanna via percentile_approx), one pass, bounded memory.

    Returns a one-row-per-quantile DataFrame (quantile, value, n).
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    vals = _values(df, column)
    agg = vals.agg(
        F.percentile_approx("_x", list(probabilities), accuracy).alias("_v"),
        F.count("*").alias("n"),
    )
    wanted = F.array(*[F.struct(F.lit(float(q)).alias("quantile"), F.lit(i).alias("i")) for i, q in enumerate(probabilities)])
    return agg.select("_v", "n", F.explode(wanted).alias("q")).select(
        "q.quantile",
        F.get("_v", F.col("q.i")).alias("value"),
        F.col("n").cast("long").alias("n"),
    )
