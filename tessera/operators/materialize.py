"""Label group and the wide training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.config import EVENT_TYPES

ACTIVITY_COLUMNS = (
    "total_events",
    "purchase_count",
    "add_to_cart_count",
    "session_count",
    "avg_session_length",
    "last_active_days",
    *[f"event_vector_{t}" for t in EVENT_TYPES],
)
REVIEW_COLUMNS = (
    "avg_rating",
    "total_reviews",
    "avg_text_length",
    "avg_sentiment_score",
    "topic_vector",
    "last_review_days",
)
ZERO_FILLED_COUNTS = ("total_events", "purchase_count", "add_to_cart_count", "session_count", "total_reviews")
ZERO_FILLED_MEANS = ("avg_session_length", "avg_rating", "avg_text_length", "avg_sentiment_score")
MAX_FILLED = ("last_active_days", "last_review_days")


def churn_labels(outcomes: DataFrame) -> DataFrame:
    """Label group: the latest observed outcome per user; at equal times churn (1) wins.

    max(struct(labeled_at, churned)) is a partial aggregate, so users observed many
    times are combined map-side."""
    latest = (
        outcomes.where(F.col("churned").isNotNull())
        .groupBy("user_id")
        .agg(F.max(F.struct(F.col("labeled_at"), F.col("churned"))).alias("_last"))
    )
    return latest.select("user_id", F.col("_last.churned").cast("long").alias("churned"))


def join_feature_groups(profile: DataFrame, activity: DataFrame, reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Profile rows left-joined to the other groups on user_id, before any fill.

    Each group has one row per user; AQE turns a join into a broadcast when a side is
    small at run time and splits skewed partitions otherwise."""
    return profile.join(activity, "user_id", "left").join(reviews, "user_id", "left").join(labels, "user_id", "left")


def training_dataset(profile: DataFrame, activity: DataFrame, reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """The wide training table: one row per profile row with activity, review and label
    columns; counts and means of users without activity or reviews become 0, recency
    columns take their maximum over the joined rows, vectors and the label stay null."""
    joined = join_feature_groups(profile, activity, reviews, labels)
    # Maxima over the joined rows: the groups' rows whose user has a profile (semi joins
    # on the key only, instead of a second full join).
    keys = profile.select("user_id")
    maxima = {
        "last_active_days": activity.join(keys, "user_id", "left_semi").select(F.max("last_active_days")).scalar(),
        "last_review_days": reviews.join(keys, "user_id", "left_semi").select(F.max("last_review_days")).scalar(),
    }
    filled = {}
    for c in ZERO_FILLED_COUNTS:
        filled[c] = F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    for c in ZERO_FILLED_MEANS:
        filled[c] = F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c)
    for c in MAX_FILLED:
        filled[c] = F.coalesce(F.col(c), maxima[c]).cast("long").alias(c)
    ordered = [*profile.columns, *ACTIVITY_COLUMNS, *REVIEW_COLUMNS, "churned"]
    return joined.select(*[filled.get(c, F.col(c)) for c in ordered])
