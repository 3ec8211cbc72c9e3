"""Global ranks and running sums without a single-partition window.

A window with ORDER BY but no PARTITION BY moves every row to one task. Here the rows
are range-partitioned on the ordering (Spark samples the boundaries), each partition
is sorted and numbered locally, and the per-partition row counts — one small row per
partition — give every partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small


def _partitioned(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed (to the shared checkpoint folder) so that the numbering and the
    # per-partition counts read the very same partitions.
    return df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()


def _offsets(parted: DataFrame, value: Column) -> DataFrame:
    per_part = parted.groupBy("_pid").agg(F.sum(value).alias("_part_total"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select("_pid", F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_offset"))


def global_row_number(df: DataFrame, order: Sequence[Column], out_col: str = "row_number", partitions: int | None = None) -> DataFrame:
    """1-based position of every row in `order` (which should be a total order)."""
    parted = _partitioned(df, order, partitions)
    local = Window.partitionBy("_pid").orderBy(*order)
    numbered = parted.withColumn("_local", F.row_number().over(local))
    offsets = broadcast_if_small(_offsets(parted, F.lit(1)), 100_000)
    return numbered.join(offsets, "_pid").withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_pid", "_local", "_offset"
    )


def row_number_within(
    df: DataFrame, group: str, order: Sequence[Column], out_col: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """1-based position of every row within its `group`, in `order` (which should be a total order).

    Rows are range-partitioned on group and order, so a large group spreads over many tasks.
    Only a group that goes on from an earlier partition needs an offset: one a partition at most."""
    parted = _partitioned(df, [F.col(group), *order], partitions)
    local = Window.partitionBy("_pid", group).orderBy(*order)
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = parted.groupBy(group, "_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(group, "_pid", F.sum("_n").over(before).alias("_offset")).where("_offset is not null")
    numbered = parted.withColumn("_local", F.row_number().over(local)).join(F.broadcast(offsets), [group, "_pid"], "left")
    return numbered.select(*df.columns, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast("long").alias(out_col))


def global_running_sum(df: DataFrame, order: Sequence[Column], value: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Running sum of `value` in `order`, rows up to and including the current one."""
    parted = _partitioned(df, order, partitions)
    local = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = parted.withColumn("_local", F.sum(value).over(local))
    offsets = broadcast_if_small(_offsets(parted, F.col(value)), 100_000)
    return summed.join(offsets, "_pid").withColumn(out_col, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")
