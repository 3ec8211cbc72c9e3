"""Features as they stood at given moments, so that a model never learns from what came later.

Everything a user did is summed up in pieces that add up: events by hour, reviews by time. A running
total over a user's pieces, with the asked moments placed between them, gives all moments at once.
Only the hour in which a moment falls is looked at event by event. A user with very many events has
one row for each active hour in the running total, so no task holds their whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import SESSION_GAP_MINUTES, TEXT_VECTOR_DIM
from tessera.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, div_toward_zero, epoch_micros, surrogate_id
from tessera.operators import sessions
from tessera.operators.materialize import ACTIVITY_COLUMNS, REVIEW_COLUMNS
from tessera.operators.profile import USER_TABLE_COLUMNS, prepare_user_table
from tessera.operators.text import text_features


def totals_as_of(pieces: DataFrame, moments: DataFrame, sums: Sequence[str], latest: str) -> DataFrame:
    """`moments` (_user, _at, ...) with the sums of the user's `pieces` (_user, _at, ...) up to and at _at.

    `latest` is the greatest value of that column so far. All are null where no piece came before."""
    placed = pieces.withColumn("_moment", F.lit(False)).unionByName(moments.withColumn("_moment", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("_user").orderBy("_at", "_moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {c: F.sum(c).over(so_far) for c in sums} | {latest: F.max(latest).over(so_far)}
    return placed.withColumns(totals).where("_moment").select(*moments.columns, *totals)


def activity_as_of(events: DataFrame, moments: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """The activity group of each (user_id, at) in `moments`, from the user's events up to and at that time.

    Events without a time never count. Users without an earlier event have no row."""
    mode, hour, counts = sessions.COMPAT, F.lit(MICROS_PER_HOUR), sessions.count_columns()
    sums = [*counts, "_gap_sum", "_breaks"]
    asked = moments.distinct().select(F.col("user_id").alias("_user"), "at", epoch_micros("at").alias("_at_us"))
    asked = asked.withColumn("_bucket", F.floor(F.col("_at_us") / hour))

    timed = sessions.events_with_gaps(events.where(F.col("ts").isNotNull()))
    summary = sessions.summary_of("event_type", mode, gap_minutes)
    hours = sessions.join_buckets(timed.groupBy("_user", "_bucket").agg(*summary), mode, gap_minutes)
    # Whole hours before the moment's own one.
    pieces = hours.select("_user", F.col("_bucket").alias("_at"), *sums, "_last_us")
    before = totals_as_of(pieces, asked.withColumn("_at", F.col("_bucket") - 1), sums, "_last_us")

    begun = asked.join(timed, ["_user", "_bucket"]).where("_us <= _at_us").groupBy("_user", "at").agg(*summary)
    earlier = before.select("_user", "at", "_at_us", *[F.col(c).alias(f"{c}_before") for c in [*sums, "_last_us"]])
    both = sessions.add_border(earlier.join(begun, ["_user", "at"], "left"), F.col("_last_us_before"), mode, gap_minutes)
    whole = {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0)) for c in sums}
    whole["_last_us"] = F.greatest("_last_us", "_last_us_before")
    merged = both.withColumns(whole).where(F.col("_last_us").isNotNull()).withColumn("session_count", F.col("_breaks") + 1)
    measures = {
        "avg_session_length": sessions.session_length(mode),
        "last_active_days": div_toward_zero(F.col("_at_us") - F.col("_last_us"), MICROS_PER_DAY),
    }
    return merged.withColumns(measures).select(F.col("_user").alias("user_id"), "at", *ACTIVITY_COLUMNS)


def reviews_as_of(review_table: DataFrame, lexicon: DataFrame, moments: DataFrame, dim: int = TEXT_VECTOR_DIM) -> DataFrame:
    """The review group of each (user_id, at) in `moments`, from the user's reviews up to and at that time.

    Reviews without a time never count, missing ratings are left out of number and mean.
    Users without an earlier review have no row."""
    columns = ["review_id", "user_id", "rating", "text_length", "review_time", "review_text"]
    scored = text_features(review_table.where("review_time is not null").select(*columns), lexicon, "review_id", "review_text", "_score", "_vec", dim)
    vector = [f"_v{i}" for i in range(dim)]
    pieces = scored.groupBy(F.col("user_id").alias("_user"), epoch_micros("review_time").alias("_at")).agg(
        F.count("*").alias("_reviews"),
        F.count("rating").alias("total_reviews"),
        F.coalesce(F.sum("rating"), F.lit(0.0)).alias("_rating"),
        F.sum("text_length").alias("_length"),
        F.sum("_score").alias("_score"),
        *[F.sum(F.get("_vec", F.lit(i))).alias(c) for i, c in enumerate(vector)],
    ).withColumn("_last", F.col("_at"))
    sums = ["_reviews", "total_reviews", "_rating", "_length", "_score", *vector]
    asked = moments.distinct().select(F.col("user_id").alias("_user"), "at", epoch_micros("at").alias("_at"))
    totals = totals_as_of(pieces, asked, sums, "_last").where(F.col("_last").isNotNull())
    measures = {
        "avg_rating": F.coalesce(F.try_divide("_rating", "total_reviews"), F.lit(0.0)),
        "avg_text_length": F.col("_length") / F.col("_reviews"),
        "avg_sentiment_score": F.col("_score") / F.col("_reviews"),
        "topic_vector": F.array(*[F.col(c) / F.col("_reviews") for c in vector]).cast("array<float>"),
        "last_review_days": div_toward_zero(F.col("_at") - F.col("_last"), MICROS_PER_DAY),
    }
    return totals.withColumns(measures).select(F.col("_user").alias("user_id"), "at", *REVIEW_COLUMNS)


def training_rows_as_of(labels: DataFrame, accounts: DataFrame, activity: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per label (user_id, labeled_at, churned) of a known account, with all features as they stood then.

    `activity` and `reviews` hold their groups as of (user_id, at). A user without earlier events or
    reviews has counts and means of 0, and no recency or text vector. Profile values are not filled."""
    owned = accounts.join(labels, surrogate_id("id") == F.col("user_id"))
    rows = prepare_user_table(owned, F.col("labeled_at"), ["labeled_at", "churned", "created_at"])
    rows = rows.withColumn("account_age_days", F.when(F.col("created_at") <= F.col("labeled_at"), F.col("account_age_days")))
    for group in (activity, reviews):
        rows = rows.join(group.withColumnRenamed("at", "labeled_at"), ["user_id", "labeled_at"], "left")
    unfilled = {"last_active_days", "last_review_days", "topic_vector"}
    groups = [F.col(c) if c in unfilled else F.coalesce(c, F.lit(0)).alias(c) for c in (*ACTIVITY_COLUMNS, *REVIEW_COLUMNS)]
    return rows.select("user_id", "labeled_at", "churned", *[c for c in USER_TABLE_COLUMNS if c != "user_id"], *groups)
