"""The activity group as each day's run would have published it, for all days in one pass.

Events arrive late, so a day adds to the past as well. What a user did is summed up in stretches of
time: hours, days, blocks of 32 days, everything. A stretch has one version for each day on which
something in it arrived, merged from the versions of its parts that were in force that day. Late events
so cost new versions of a few small stretches, not of the user's whole history, and a user with very
many events is spread over their hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import EVENT_TYPES, SESSION_GAP_MINUTES
from tessera.functions.columns import MICROS_PER_DAY, div_toward_zero, epoch_micros
from tessera.operators import sessions

MODE = sessions.COMPAT
# Hours in a day and in a block of days; each divides the next.
STRETCHES = (24, 24 * 32)


def arrival_day() -> Column:
    return F.to_date("ingested_at")


def arrival_days(events: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """One row for each day with arrivals: its rows, and the latest event time and the types seen by its end."""
    known = F.when(F.col("event_type").isin(*event_types), F.col("event_type"))
    days = events.groupBy(arrival_day().alias("day")).agg(
        F.count("*").alias("rows"), F.max(epoch_micros("ts")).alias("latest_us"), F.collect_set(known).alias("types")
    )
    # A row for each calendar day, so one task can hold them all.
    so_far = Window.orderBy("day")
    return days.select(
        "day", "rows", F.max("latest_us").over(so_far).alias("latest_us"),
        F.array_distinct(F.flatten(F.collect_list("types").over(so_far))).alias("types"),
    )


def _in_force(parts: DataFrame) -> DataFrame:
    """Each part once for every version (_as_of) of its stretch in which it is in force."""
    changes = parts.withColumn("_changes", F.collect_set("_as_of").over(Window.partitionBy("_user", "_bucket")))
    holds = F.filter("_changes", lambda d: (d >= F.col("_as_of")) & (F.col("_until").isNull() | (d < F.col("_until"))))
    return changes.withColumn("_as_of", F.explode(holds)).drop("_changes", "_until")


def _until_next(versions: DataFrame) -> DataFrame:
    following = Window.partitionBy("_user", "_bucket").orderBy("_as_of")
    return versions.withColumn("_until", F.lead("_as_of").over(following))


def hour_versions(events: DataFrame, since, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Versions of each user's hours: one for each day from `since` on, and one for all that arrived before."""
    before = F.date_sub(F.lit(since), 1)
    dated = events.withColumn("_as_of", F.greatest(arrival_day(), before))
    parts = _in_force(sessions.bucketed(dated, extra=["event_type", "_as_of"]).withColumn("_until", F.lit(None).cast("date")))
    in_order = Window.partitionBy("_user", "_bucket", "_as_of").orderBy(F.col("_us").asc_nulls_last())
    gaps = parts.withColumn("_gap_us", F.col("_us") - F.lag("_us").over(in_order))
    summary = sessions.summary_of("event_type", MODE, SESSION_GAP_MINUTES, event_types)
    return _until_next(gaps.groupBy("_user", "_bucket", "_as_of").agg(*summary))


def _merge(versions: DataFrame, stretch: Column, event_types: Sequence[str]) -> DataFrame:
    """Versions of longer stretches from those of their parts."""
    parts = _in_force(versions.withColumn("_bucket", stretch))
    in_order = Window.partitionBy("_user", "_bucket", "_as_of").orderBy(F.col("_first_us").asc_nulls_last())
    joined = sessions.add_border(parts.withColumn("_before", F.lag("_last_us").over(in_order)), F.col("_before"), MODE, SESSION_GAP_MINUTES)
    sums = [*sessions.count_columns(event_types), "_gap_sum", "_breaks"]
    return _until_next(joined.groupBy("_user", "_bucket", "_as_of").agg(
        *[F.sum(c).alias(c) for c in sums], F.min("_first_us").alias("_first_us"), F.max("_last_us").alias("_last_us")
    ))


def daily_activity(hours: DataFrame, days: DataFrame, since, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """The activity group of every user on each of the `days` from `since` on, from the versions of all hours.

    A user's row holds from the day their first event arrived. Counts of an event type are null for
    everyone until its first event arrives, like a column that was not there yet."""
    users = hours
    for width in STRETCHES:
        # Buckets are numbered by hour all the way: a stretch carries its first hour.
        users = _merge(users, F.floor(F.col("_bucket") / F.lit(width)) * F.lit(width), event_types)
    users = _merge(users, F.lit(0).cast("long"), event_types).withColumn("session_count", F.col("_breaks") + 1)
    listed = days.where(F.col("day") >= F.lit(since)).select(F.collect_list(F.struct("day", "latest_us", "types"))).scalar()
    holds = F.filter("_days", lambda d: (d["day"] >= F.col("_as_of")) & (F.col("_until").isNull() | (d["day"] < F.col("_until"))))
    rows = users.withColumn("_days", listed).withColumn("_on", F.explode(holds))
    counts = sessions.count_columns(event_types)
    idle = div_toward_zero(F.col("_on.latest_us") - F.col("_last_us"), MICROS_PER_DAY)
    return rows.select(
        F.col("_on.day").alias("day"),
        F.col("_user").alias("user_id"),
        *counts[:3],
        "session_count",
        sessions.session_length(MODE).alias("avg_session_length"),
        F.coalesce(idle, F.lit(0)).cast("long").alias("last_active_days"),
        *[F.when(F.array_contains("_on.types", t), F.col(f"event_vector_{t}")).alias(f"event_vector_{t}") for t in event_types],
    )
