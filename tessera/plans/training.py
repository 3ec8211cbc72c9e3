"""Training rows without leakage, and churn models tested as they would have been used.

Every label sees only what was known at its time: `leak_free_training_set`. The tests over time read
that table and fit on earlier months only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import EVENT_TYPES, dataset_path
from tessera.operators import backtest, history, reviews
from tessera.plans.features import TRAINING_INPUTS
from tessera.sources.tables import input_fingerprint, read_table, reuse_or_build, write_table


def as_of_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_frame({name: read_table(spark, data_dir, name) for name in TRAINING_INPUTS})


def training_frame(raw: dict[str, DataFrame]) -> DataFrame:
    """The training set from the raw tables, given by name."""
    labels = raw["churn_outcomes"].where("churned is not null").select("user_id", "labeled_at", F.col("churned").cast("int")).distinct()
    moments = labels.select("user_id", F.col("labeled_at").alias("at"))
    review_table = reviews.prepare_review_table(raw["product_reviews"], raw["user_accounts"], fill_ratings=False)
    return history.training_rows_as_of(
        labels,
        raw["user_accounts"],
        history.activity_as_of(raw["user_events"], moments),
        history.reviews_as_of(review_table, raw["sentiment_lexicon"], moments),
    )


def leak_free_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per observed label with every feature as it stood at the label's time."""
    inputs = input_fingerprint(spark, data_dir, TRAINING_INPUTS)
    return write_table(as_of_frame(spark, data_dir), dataset_path(spark, data_dir, "leak_free_training_set"), inputs)


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored training set; built first when its input files have changed."""
    inputs = input_fingerprint(spark, data_dir, TRAINING_INPUTS)
    return reuse_or_build(spark, dataset_path(spark, data_dir, "leak_free_training_set"), inputs, lambda: as_of_frame(spark, data_dir))


def backtest_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month but the first: how well a model fitted on all earlier months ranks that month's users."""
    return backtest.walk_forward(current_rows(spark, data_dir))


def model_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month but the first: how a model fitted once, on the first month, does as it ages."""
    return backtest.decay(current_rows(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

def _leak_free_sql() -> str:
    from tessera.plans.features import PREPARE_USER_TABLE_SQL
    from tessera.plans.reviews import _SCORES_SQL, _TOKENS_SQL, PREPARE_REVIEW_TABLE_SQL

    types = ",\n".join(f"  count(*) FILTER (WHERE event_type = '{t}') AS event_vector_{t}" for t in EVENT_TYPES)
    return f"""
WITH users AS ({PREPARE_USER_TABLE_SQL}),
l AS (SELECT DISTINCT user_id, labeled_at, churned FROM churn_outcomes JOIN users USING (user_id) WHERE churned IS NOT NULL),
moments AS (SELECT DISTINCT user_id, labeled_at FROM l),
ev AS (SELECT DISTINCT ON (event_id) event_id, user_id, ts, event_type FROM user_events WHERE ts IS NOT NULL),
seen AS (
  SELECT m.user_id, labeled_at, ts, event_type,
         coalesce((epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY m.user_id, labeled_at ORDER BY ts, event_id))) // 1000000 % 86400, 0) AS secs
  FROM moments m JOIN ev ON ev.user_id = m.user_id AND ts <= labeled_at
),
a AS (
  SELECT user_id, labeled_at, count(event_type) AS total_events,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_count,
         1 + count(*) FILTER (WHERE secs > 1800) AS session_count,
         sum(secs) / 60.0 / (1 + count(*) FILTER (WHERE secs > 1800)) AS avg_session_length,
         (epoch_us(labeled_at) - epoch_us(max(ts))) // 86400000000 AS last_active_days,
{types}
  FROM seen GROUP BY user_id, labeled_at
),
rt AS ({PREPARE_REVIEW_TABLE_SQL}),
{_SCORES_SQL},
stars AS (SELECT DISTINCT review_id, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS stars FROM product_reviews),
h AS (
  SELECT review_id, ('0x' || substr(md5(tok), 1, 8))::BIGINT % 16 AS i, CASE WHEN substr(md5(tok), 9, 1) <= '7' THEN 1 ELSE -1 END AS s
  FROM (SELECT review_id, unnest({_TOKENS_SQL}) AS tok FROM rt)
),
raw AS (SELECT rt.review_id, g.i, coalesce(sum(h.s), 0) AS v
        FROM rt CROSS JOIN range(16) g(i) LEFT JOIN h ON h.review_id = rt.review_id AND h.i = g.i GROUP BY ALL),
vec AS (SELECT review_id, list(CASE WHEN len > 0 THEN v / len ELSE 0.0 END ORDER BY i) AS vec
        FROM raw JOIN (SELECT review_id, sqrt(sum(v * v)) AS len FROM raw GROUP BY review_id) USING (review_id) GROUP BY review_id),
reviewed AS (
  SELECT m.user_id, labeled_at, coalesce(avg(stars), 0.0) AS avg_rating, count(stars) AS total_reviews,
         avg(text_length) AS avg_text_length, avg(score) AS avg_sentiment_score,
         [{", ".join(f"CAST(avg(vec[{i}]) AS FLOAT)" for i in range(1, 17))}] AS topic_vector,
         (epoch_us(labeled_at) - epoch_us(max(review_time))) // 86400000000 AS last_review_days
  FROM moments m JOIN rt ON rt.user_id = m.user_id AND review_time <= labeled_at
  JOIN scores USING (review_id) JOIN stars USING (review_id) JOIN vec USING (review_id)
  GROUP BY m.user_id, labeled_at
)
SELECT l.user_id, l.labeled_at, l.churned, age, gender, location, income, education, loyalty_status,
       CASE WHEN created_at <= l.labeled_at THEN (epoch_us(l.labeled_at) - epoch_us(created_at)) // 86400000000 END AS account_age_days,
       premium, device,
       {", ".join(c if c == "last_active_days" else f"coalesce({c}, 0) AS {c}" for c in history.ACTIVITY_COLUMNS)},
       coalesce(avg_rating, 0) AS avg_rating, coalesce(total_reviews, 0) AS total_reviews,
       coalesce(avg_text_length, 0) AS avg_text_length, coalesce(avg_sentiment_score, 0) AS avg_sentiment_score,
       topic_vector, last_review_days
FROM l JOIN users USING (user_id)
JOIN (SELECT substr(md5(CAST(id AS VARCHAR)), 1, 12) AS user_id, created_at FROM user_accounts) USING (user_id)
LEFT JOIN a USING (user_id, labeled_at) LEFT JOIN reviewed USING (user_id, labeled_at)
"""


LEAK_FREE_TRAINING_SET_SQL = _leak_free_sql()
