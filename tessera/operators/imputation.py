"""Schema-driven imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tessera.operators.quantiles import exact_median


def is_count_column(name: str) -> bool:
    return name.endswith("_count") or name.startswith("total_") or name.startswith("event_vector_")


def impute_by_pattern(df: DataFrame) -> DataFrame:
    """Fill by column name: counts (``*_count``, ``total_*``, ``event_vector_*``) with 0;
    then numeric columns whose name mentions review or sentiment with the exact median of
    their non-null values; these become doubles, as a median may lie between two whole numbers.
    Other columns keep their nulls."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    counts = [c for c in df.columns if is_count_column(c)]
    filled = df.select(*[F.coalesce(F.col(c), F.lit(0)).cast(df.schema[c].dataType).alias(c) if c in counts else F.col(c) for c in df.columns])
    medians = {}
    for c in df.columns:
        if c in numeric and c not in counts and ("review" in c or "sentiment" in c):
            medians[c] = exact_median(filled, c)
    return filled.select(
        *[
            F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double")).alias(c) if c in medians else F.col(c)
            for c in df.columns
        ]
    )
