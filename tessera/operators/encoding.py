"""Type-driven encoding of a feature table into named numeric features (long form)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StringType


def auto_encode(table: DataFrame, key_col: str = "user_id") -> DataFrame:
    """(key, feature, value) for every row and generated feature.

    Arrays c give c_0, c_1, ... (as many as the longest array); text columns c give
    c_<value> for each distinct non-null value (1.0 when equal, 0.0 otherwise or when
    null); booleans give 1.0/0.0; numeric columns keep their name. Null numbers and a
    null array's elements give null. The unpivot is row-wise.
    """
    cols, flags = [], []
    for f in table.schema.fields:
        if f.name == key_col:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, ArrayType):
            width = table.select(F.max(F.size(c))).first()[0] or 0
            cols += [F.get(c, i).cast("double").alias(f"{f.name}_{i}") for i in range(width)]
        elif isinstance(f.dataType, StringType):
            values = [r["v"] for r in table.where(c.isNotNull()).select(c.alias("v")).distinct().orderBy("v").collect()]
            if values:
                flags.append((f.name, values))
        elif isinstance(f.dataType, BooleanType):
            cols.append(c.cast("double").alias(f.name))
        elif isinstance(f.dataType, NumericType):
            cols.append(c.cast("double").alias(f.name))
    names = table.select(*cols).columns if cols else []
    single = [F.struct(F.lit(n).alias("feature"), c.alias("value")) for n, c in zip(names, cols)]

    def flagged(name: str, values: list[str]) -> Column:
        return F.transform(
            F.lit(values),
            lambda v: F.struct(
                F.concat(F.lit(f"{name}_"), v).alias("feature"),
                F.coalesce((F.col(name) == v).cast("double"), F.lit(0.0)).alias("value"),
            ),
        )

    groups = ([F.array(*single)] if single else []) + [flagged(name, values) for name, values in flags]
    long = table.select(F.col(key_col), F.explode(F.concat(*groups)).alias("_f"))
    return long.select(key_col, F.col("_f.feature").alias("feature"), F.col("_f.value").cast("double").alias("value"))
