"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast after an explicit row-count check.
BROADCAST_ROW_LIMIT = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when `df` has at most `max_rows` rows; reads at most max_rows + 1 of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast only when a count proves it small; otherwise leave the
    join strategy to Spark (sort-merge, or AQE's runtime switch to broadcast)."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
