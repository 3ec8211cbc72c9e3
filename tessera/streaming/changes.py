"""A table kept as a log of changes that merges itself, so that reading it never gets slower.

Each batch of a stream appends the rows it changed as one piece. After every FANOUT batches their
pieces are merged into one, after FANOUT merged pieces these as well, and so on: of n batches at most
FANOUT - 1 pieces a level are read, about log(n) levels. A merged piece holds the latest row of each
key. It counts once it is complete; until then, and for readers that began before, the pieces it was
made from stay. They are not deleted: remove pieces that lie within a larger one as your retention
rules say. A batch that runs again writes its pieces anew, with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import complete_versions, write_table

FANOUT = 10


def pieces(spark: SparkSession, root: str, first: int = 0, last: int | None = None) -> list[str]:
    """Folders that hold all changes of the batches from `first` to `last`: of pieces within each other the largest."""
    found = {}
    for folder in complete_versions(spark, f"{root.rstrip('/')}/*"):
        start, end = map(int, folder.split("/")[-2].split("-"))
        if start >= first and (last is None or end <= last):
            found[start, -end] = max(folder, found.get((start, -end), ""))
    chosen, reached = [], -1
    for (_, end), folder in sorted(found.items()):
        if -end > reached:
            chosen.append(folder)
            reached = -end
    return chosen


def latest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for each key."""
    others = [c for c in changes.columns if c not in (*keys, "batch_id")]
    latest = F.max(F.struct("batch_id", *others)).alias("_row")
    return changes.groupBy(*keys).agg(latest).select(*keys, "_row.*").select(changes.columns)


def append_changes(rows: DataFrame, root: str, keys: Sequence[str], batch_id: int, fanout: int = FANOUT) -> None:
    """Adds the rows that a batch changed, one for each key, and merges what is due."""
    write_table(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{root}/{batch_id}-{batch_id}")
    spark, span = rows.sparkSession, 1
    while (batch_id + 1) % (span * fanout) == 0:
        starts = range(batch_id + 1 - span * fanout, batch_id + 1, span)
        parts = [folder for start in starts for folder in pieces(spark, root, start, start + span - 1)]
        write_table(latest_rows(spark.read.parquet(*parts), keys), f"{root}/{starts[0]}-{batch_id}")
        span *= fanout


def read_changes(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The current table: the latest row of each key, with the batch_id that wrote it."""
    return latest_rows(spark.read.parquet(*pieces(spark, root)), keys)
