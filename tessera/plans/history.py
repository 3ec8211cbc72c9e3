"""The activity group by day: a table that each run extends by the days with new arrivals."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import EVENT_TYPES, dataset_path
from tessera.functions.columns import ntz_literal
from tessera.operators import daily, sessions
from tessera.sources.tables import latest_version, read_table, version_path


def feature_history(
    spark: SparkSession, data_dir: str, until: _dt.datetime | None = None, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """The activity group as it stood at the end of each day on which events arrived (before `until`).

    The table is partitioned by day. A run writes the first day whose arrivals changed and those after
    it, from the stored summaries of all hours that nothing new arrived for; earlier days stay as they
    are. If rows have left the log, all days are written anew. With a new event type, its column is null on the days written before."""
    log = read_table(spark, data_dir, "user_events")
    if until is not None:
        log = log.where(F.col("ingested_at") < ntz_literal(until))
    path = dataset_path(spark, data_dir, "activity_by_day")
    previous = latest_version(spark, path, inside="/days")
    days = daily.arrival_days(log, event_types).checkpoint()
    written = days.select("day", "rows", F.lit(None).cast("string").alias("run")).limit(0)
    if previous is not None:
        before = spark.read.parquet(f"{previous}/days")
        if before.join(days.select("day", F.col("rows").alias("now")), "day", "left").where("now is null or now < rows").isEmpty():
            written = before
        else:
            previous = None
    since = days.join(written, ["day", "rows"], "left_anti").agg(F.min("day")).first()[0]
    if since is None:
        # Nothing arrived since the last run, or ever.
        today = _dt.date.today()
        return read_history(spark, path) if previous else daily.daily_activity(daily.hour_versions(log, today), days, today)

    version = version_path(path)
    run = version.rpartition("/")[2]

    def versions(events: DataFrame) -> DataFrame:
        return daily.hour_versions(events, since, event_types)

    stored = None if previous is None else spark.read.parquet(f"{previous}/hours")
    if stored is None or set(sessions.count_columns(event_types)) - set(stored.columns):
        hours = versions(log)
    else:
        standing = stored.where("_until is null").withColumn("_as_of", F.date_sub(F.lit(since), 1))
        arrived = log.where(daily.arrival_day() >= F.lit(since))
        hours = sessions.refresh_summaries(standing, log, arrived, versions)
    hours.write.parquet(f"{version}/hours")
    rows = daily.daily_activity(spark.read.parquet(f"{version}/hours"), days, since, event_types)
    # Large days are cut into several files, small ones share a task.
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(f"{path}/rows/run={run}")
    # Written last: it says which run holds each day, so a run that failed is never read.
    listed = written.where(F.col("day") < F.lit(since)).unionByName(
        days.where(F.col("day") >= F.lit(since)).select("day", "rows", F.lit(run).alias("run"))
    )
    listed.coalesce(1).write.parquet(f"{version}/days")
    return read_history(spark, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history at `path`, each day from the run that wrote it last, with the columns of the latest run.

    A filter on `day` prunes the folders to read."""
    version = latest_version(spark, path, inside="/days")
    # One entry for each run that still holds days: its first and last one.
    runs = spark.read.parquet(f"{version}/days").groupBy("run").agg(F.min("day"), F.max("day")).collect()
    newest = spark.read.parquet(f"{path}/rows/run={version.rpartition('/')[2]}")
    columns = [c for c in newest.columns if c != "day"]
    table = spark.read.schema(newest.schema.add("run", "string")).parquet(f"{path}/rows")
    held = F.lit(False)
    for run, first, last in runs:
        held = held | ((F.col("run") == run) & F.col("day").between(F.lit(first), F.lit(last)))
    return table.where(held).select("day", *columns)
