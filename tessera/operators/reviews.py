"""Review table preparation, reviewer-to-account assignment and review measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import TEXT_VECTOR_DIM
from tessera.functions.columns import (
    MICROS_PER_DAY,
    div_toward_zero,
    epoch_micros,
    epoch_seconds_to_ntz,
    md5_mod,
    nan_to_null,
    surrogate_id,
    tokens,
    word_count,
)
from tessera.operators.joins import broadcast_if_small
from tessera.operators.quantiles import exact_median
from tessera.operators.text import mean_vector, text_features

REVIEW_TABLE_COLUMNS = (
    "review_id",
    "user_id",
    "product_id",
    "review_text",
    "summary",
    "rating",
    "review_time",
    "helpful_yes",
    "total_votes",
    "helpful_ratio",
    "text_length",
    "category",
)

# Date layouts accepted for review_time text when epoch seconds are missing.
REVIEW_DATE_FORMATS = ("MM dd, yyyy", "yyyy-MM-dd")


# Vote columns some exports lack; an absent one reads as 0.
OPTIONAL_VOTE_COLUMNS = ("helpful_yes", "total_vote")


def ensure_vote_columns(reviews: DataFrame) -> DataFrame:
    missing = [c for c in OPTIONAL_VOTE_COLUMNS if c not in reviews.columns]
    return reviews.withColumns({c: F.lit(0).cast("long") for c in missing}) if missing else reviews


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id (repeated rows of a review are exact copies)."""
    return ensure_vote_columns(reviews).dropDuplicates(["review_id"])


def entity_index(
    keys: DataFrame,
    key_col: str = "user_id",
    tie_col: str = "id",
    prefix_len: int = 3,
) -> DataFrame:
    """Dense 0-based position of every row in (key, tie) order, without a global window.

    Rows are grouped by the first `prefix_len` characters of the key: the order of
    prefixes agrees with the order of keys, so a row's position is the number of rows
    in smaller prefix groups plus its rank inside its own group. The per-prefix count
    table is small (16**prefix_len rows for hexadecimal keys) and is broadcast after a
    size check; the rank window is partitioned by prefix, spreading the work evenly
    when keys are hash-derived.
    """
    k = keys.withColumn("_prefix", F.substring(F.col(key_col), 1, prefix_len))
    counts = k.groupBy("_prefix").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_prefix",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    w = Window.partitionBy("_prefix").orderBy(F.col(key_col), F.col(tie_col))
    ranked = k.withColumn("_rank", F.row_number().over(w) - 1)
    return ranked.join(broadcast_if_small(offsets), "_prefix").select(
        *[c for c in keys.columns], (F.col("_offset") + F.col("_rank")).cast("long").alias("position")
    )


def account_index(accounts: DataFrame) -> DataFrame:
    """(id, user_id, position): accounts numbered from 0 in surrogate-key order, then id."""
    return entity_index(accounts.select("id", surrogate_id("id").alias("user_id")))


def assign_reviewers(reviews: DataFrame, accounts: DataFrame, reviewer_col: str = "reviewer_id") -> DataFrame:
    """Adds `position` and `user_id`: the account at MD5(reviewer) mod N in account order.

    The join is on position; a prolific reviewer makes that key hot, which AQE's skew
    join splits at run time.
    """
    index = account_index(accounts)
    n = accounts.select(F.count("*")).scalar()
    with_pos = reviews.withColumn("position", md5_mod(reviewer_col, n))
    return with_pos.join(index.select("position", "user_id"), "position", "left")


def review_user_mapping(reviews: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per reviewer: position, assigned account and distinct reviews written."""
    per_reviewer = reviews.groupBy("reviewer_id").agg(F.count_distinct("review_id").cast("long").alias("reviews"))
    return assign_reviewers(per_reviewer, accounts).select("reviewer_id", "position", "user_id", "reviews")


def prepare_review_table(reviews: DataFrame, accounts: DataFrame, rating_median: float | None = None, fill_ratings: bool = True) -> DataFrame:
    """Raw reviews -> review table: one row per review_id, assigned to an account,
    text filled, rating imputed with the exact median, votes filled, time and ratios derived.

    With fill_ratings=False missing ratings stay null."""
    base = distinct_reviews(reviews).withColumn("_rating", nan_to_null("overall"))
    if rating_median is None and fill_ratings:
        rating_median = exact_median(base, "_rating")
    rating = F.col("_rating") if rating_median is None else F.coalesce(F.col("_rating"), F.lit(rating_median))
    yes = F.coalesce(F.col("helpful_yes"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("total_vote"), F.lit(0)).cast("long")
    text = F.coalesce(F.col("review_text"), F.lit(""))
    assigned = assign_reviewers(base, accounts)
    return assigned.select(
        F.col("review_id").cast("long"),
        F.col("user_id"),
        F.col("asin").alias("product_id"),
        text.alias("review_text"),
        F.coalesce(F.col("summary"), F.lit("")).alias("summary"),
        rating.cast("double").alias("rating"),
        epoch_seconds_to_ntz("unix_review_time").alias("review_time"),
        yes.alias("helpful_yes"),
        total.alias("total_votes"),
        F.when(total > 0, yes / total).otherwise(F.lit(0.0)).alias("helpful_ratio"),
        F.length(text).cast("long").alias("text_length"),
        F.lit("general").alias("category"),
    )


def user_review_features(review_table: DataFrame, lexicon: DataFrame, dim: int = TEXT_VECTOR_DIM) -> DataFrame:
    """Review group: one row per reviewing user with rating and length means, mean
    sentiment, mean text vector and days since the user's last review.

    Scoring and hashing are row-wise; the per-user aggregate is partial, so a user with
    very many reviews is combined map-side before the shuffle.
    """
    scored = text_features(
        review_table.select("review_id", "user_id", "rating", "text_length", "review_time", "review_text"),
        lexicon, "review_id", "review_text", "_score", "_vec", dim,
    )
    anchor = review_table.select(F.max(epoch_micros("review_time"))).scalar()
    per_user = scored.groupBy("user_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count("rating").cast("long").alias("total_reviews"),
        F.avg("text_length").alias("avg_text_length"),
        F.avg("_score").alias("avg_sentiment_score"),
        mean_vector("_vec", dim).alias("topic_vector"),
        F.max(epoch_micros("review_time")).alias("_last_us"),
    )
    return per_user.select(
        "user_id",
        F.coalesce("avg_rating", F.lit(0.0)).alias("avg_rating"),
        "total_reviews",
        F.coalesce("avg_text_length", F.lit(0.0)).alias("avg_text_length"),
        F.coalesce("avg_sentiment_score", F.lit(0.0)).alias("avg_sentiment_score"),
        "topic_vector",
        F.coalesce(div_toward_zero(anchor - F.col("_last_us"), MICROS_PER_DAY), F.lit(0)).cast("long").alias("last_review_days"),
    )


def mean_embedding(review_table: DataFrame, dim: int = TEXT_VECTOR_DIM) -> DataFrame:
    """Per user: component-wise mean of the reviews' hashed vectors, and the review count."""
    vec = text_features(review_table.select("review_id", "user_id", "review_text"), None, "review_id", "review_text", None, "_vec", dim)
    return vec.groupBy("user_id").agg(mean_vector("_vec", dim).alias("topic_vector"), F.count("*").cast("long").alias("reviews"))


def normalize_review_time(reviews: DataFrame) -> DataFrame:
    """One timestamp per review: epoch seconds when present, else the date text; with its source."""
    base = distinct_reviews(reviews)
    parsed = [
        F.try_to_timestamp(F.col("review_time"), F.lit(fmt)) for fmt in REVIEW_DATE_FORMATS
    ]
    # midnight of the parsed calendar date, independent of the session time zone
    text_time = F.to_date(F.coalesce(*parsed)).cast("timestamp_ntz")
    unix_time = epoch_seconds_to_ntz("unix_review_time")
    return base.select(
        F.col("review_id").cast("long"),
        F.coalesce(unix_time, text_time).alias("review_time"),
        F.when(unix_time.isNotNull(), F.lit("unix")).when(text_time.isNotNull(), F.lit("text")).alias("time_source"),
    )


def review_text_metrics(reviews: DataFrame) -> DataFrame:
    """Per review: word count, helpful / (total + 1) and whole days before the latest review."""
    base = distinct_reviews(reviews)
    latest = base.select(F.max("unix_review_time")).scalar()
    yes = F.coalesce(F.col("helpful_yes"), F.lit(0))
    total = F.coalesce(F.col("total_vote"), F.lit(0))
    return base.select(
        F.col("review_id").cast("long"),
        word_count("review_text").alias("word_count"),
        (yes / (total + F.lit(1))).cast("double").alias("helpfulness"),
        div_toward_zero(latest - F.col("unix_review_time"), 86400).alias("days_before_latest"),
    )


def review_dispersion(review_table: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per user: mean and sample deviation of rating, length and sentiment; word totals; helpfulness."""
    prepared = review_table.select(
        "review_id", "user_id", "rating", "text_length", "review_text",
        word_count("review_text").alias("_words"),
        (F.col("helpful_yes") / (F.col("total_votes") + F.lit(1))).cast("double").alias("_helpful"),
    )
    scored = text_features(prepared, lexicon, "review_id", "review_text", "_score", None)
    return scored.groupBy("user_id").agg(
        F.avg("rating").alias("rating_mean"),
        F.stddev_samp("rating").alias("rating_std"),
        F.avg("text_length").alias("length_mean"),
        F.stddev_samp("text_length").alias("length_std"),
        F.avg("_score").alias("sentiment_mean"),
        F.stddev_samp("_score").alias("sentiment_std"),
        F.avg("_words").alias("words_mean"),
        F.sum("_words").cast("long").alias("words_total"),
        F.avg("_helpful").alias("helpfulness_mean"),
    )


def lexicon_coverage(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per calendar month (UTC): tokens of its reviews, how many the lexicon knows, and their share.

    Tokens are counted per month before the lexicon is joined, so a frequent token is one row."""
    base = distinct_reviews(reviews).where(F.col("unix_review_time").isNotNull())
    month = F.trunc(F.to_date(epoch_seconds_to_ntz("unix_review_time")), "month")
    counted = (
        base.select(month.alias("month"), F.explode_outer(tokens("review_text")).alias("token"))
        .groupBy("month", "token")
        .agg(F.count("token").alias("_n"))
    )
    known = lexicon.select("token", F.lit(True).alias("_known")).distinct()
    monthly = counted.join(known, "token", "left").groupBy("month").agg(
        F.sum("_n").alias("tokens"), F.sum(F.when(F.col("_known"), F.col("_n")).otherwise(0)).alias("covered")
    )
    return monthly.withColumn("coverage", F.when(F.col("tokens") > 0, F.col("covered") / F.col("tokens")))


def sentiment_drift(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean sentiment per calendar month (UTC) and its change from the previous month.

    The month window runs over one row per month — a table bounded by the time span."""
    base = distinct_reviews(reviews).where(F.col("unix_review_time").isNotNull())
    scored = text_features(base.select("review_id", "unix_review_time", "review_text"), lexicon, "review_id", "review_text", "_score", None).withColumn(
        "month", F.trunc(F.to_date(epoch_seconds_to_ntz("unix_review_time")), "month")
    )
    monthly = scored.groupBy("month").agg(F.count("*").cast("long").alias("reviews"), F.avg("_score").alias("avg_sentiment"))
    w = Window.orderBy("month")
    return monthly.select("month", "reviews", "avg_sentiment", (F.col("avg_sentiment") - F.lag("avg_sentiment").over(w)).alias("change"))
