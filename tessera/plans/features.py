"""Feature-group jobs: read the raw tables from a folder, build, write to the store.

Every job takes (spark, data_dir) plus its parameters. Jobs that produce a group or
table overwrite it under the offline store (see tessera.config.store_dir) and return
the table as read back, so downstream jobs scan Parquet instead of replaying lineage.
"""

from __future__ import annotations

import datetime as _dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import DEFAULT_ACCOUNT_AS_OF, EVENT_TYPES, dataset_path
from tessera.operators import materialize, profile, reviews, sessions
from tessera.session import side_by_side
from tessera.sources.tables import (
    input_fingerprint,
    read_table,
    current_table,
    write_if_absent,
    write_table,
)

GROUPS = ("user_profile_features", "user_activity_features", "user_review_features", "churn_labels")

# Raw tables the training table is derived from.
TRAINING_INPUTS = ("user_accounts", "user_events", "product_reviews", "churn_outcomes", "sentiment_lexicon")

# Columns of the training table, in order.
TRAINING_COLUMNS = (
    "user_id", "age", "gender", "location", "income", "education", "loyalty_status", "account_age_days", "premium",
    "device", *materialize.ACTIVITY_COLUMNS, *materialize.REVIEW_COLUMNS, "churned",
)


# ---------------------------------------------------------------- lazy builders


def user_table_frame(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_ACCOUNT_AS_OF) -> DataFrame:
    return profile.prepare_user_table(read_table(spark, data_dir, "user_accounts"), as_of)


def profile_frame(spark: SparkSession, data_dir: str, imputer: profile.ProfileImputer | None = None) -> DataFrame:
    return profile.user_profile_features(user_table_frame(spark, data_dir), imputer)


def activity_frame(spark: SparkSession, data_dir: str, mode: str = sessions.COMPAT) -> DataFrame:
    return sessions.activity_measures(read_table(spark, data_dir, "user_events"), mode=mode)


def review_table_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.prepare_review_table(
        read_table(spark, data_dir, "product_reviews"), read_table(spark, data_dir, "user_accounts")
    )


def review_group_frame(spark: SparkSession, data_dir: str, review_table: DataFrame | None = None) -> DataFrame:
    table = review_table if review_table is not None else review_table_frame(spark, data_dir)
    return reviews.user_review_features(table, read_table(spark, data_dir, "sentiment_lexicon"))


def labels_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize.churn_labels(read_table(spark, data_dir, "churn_outcomes"))


# ---------------------------------------------------------------- jobs that write


def prepare_user_table(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_ACCOUNT_AS_OF) -> DataFrame:
    """Raw accounts -> user_table (surrogate key, conformed names, account age, premium)."""
    return write_table(user_table_frame(spark, data_dir, as_of), dataset_path(spark, data_dir, "user_table"))


def user_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile group: imputed profile attributes, one row per account."""
    user_table = prepare_user_table(spark, data_dir)
    return write_table(profile.user_profile_features(user_table), dataset_path(spark, data_dir, "user_profile_features"))


def user_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity group with the historical session rule (gaps wrap at 24 h)."""
    return write_table(activity_frame(spark, data_dir, sessions.COMPAT), dataset_path(spark, data_dir, "user_activity_features"))


def user_activity_features_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity group with exact elapsed gaps and first-to-last session lengths."""
    return write_table(
        activity_frame(spark, data_dir, sessions.ELAPSED), dataset_path(spark, data_dir, "user_activity_features_elapsed")
    )


def prepare_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews -> review_table (assigned account, filled text, ratings, votes, time)."""
    return write_table(review_table_frame(spark, data_dir), dataset_path(spark, data_dir, "review_table"))


def user_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review group: rating/length/sentiment means, mean text vector, review recency."""
    table = prepare_review_table(spark, data_dir)
    return write_table(review_group_frame(spark, data_dir, table), dataset_path(spark, data_dir, "user_review_features"))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label group: the latest observed churn outcome per user (training only)."""
    return write_table(labels_frame(spark, data_dir), dataset_path(spark, data_dir, "churn_labels"))


def build_groups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Builds and writes the four groups side by side; returns them as read back."""
    return side_by_side(spark, {
        "user_profile_features": partial(user_profile_features, spark, data_dir),
        "user_activity_features": partial(user_activity_features, spark, data_dir),
        "user_review_features": partial(user_review_features, spark, data_dir),
        "churn_labels": partial(churn_labels, spark, data_dir),
    })


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide training table: the four groups joined on user_id, gaps filled."""
    fingerprint = input_fingerprint(spark, data_dir, TRAINING_INPUTS)
    g = build_groups(spark, data_dir)
    table = materialize.training_dataset(
        g["user_profile_features"], g["user_activity_features"], g["user_review_features"], g["churn_labels"]
    )
    write_table(g["user_review_features"].select("user_id"), dataset_path(spark, data_dir, "reviewing_users"), fingerprint)
    return write_table(table, dataset_path(spark, data_dir, "training_dataset"), fingerprint)


def training_table_with_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table plus `_has_review` (whether the user had a review-group row)."""
    table = current_training_table(spark, data_dir)
    fingerprint = input_fingerprint(spark, data_dir, TRAINING_INPUTS)
    users = current_table(spark, dataset_path(spark, data_dir, "reviewing_users"), fingerprint)
    marked = table.join(users.withColumn("_has_review", F.lit(True)), "user_id", "left")
    return marked.withColumn("_has_review", F.coalesce("_has_review", F.lit(False)))


def current_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table as training_dataset returns it.

    Jobs that only read the training table (snapshots, models, reports) reuse the one
    already written when its input files are unchanged, and build it otherwise."""
    path = dataset_path(spark, data_dir, "training_dataset")
    fingerprint = input_fingerprint(spark, data_dir, TRAINING_INPUTS)
    table = current_table(spark, path, fingerprint)
    if table is None:
        training_dataset(spark, data_dir)
        table = current_table(spark, path, fingerprint)
    return table


def group_columns(spark: SparkSession, data_dir: str, group: str) -> list[str]:
    """The features of a group, from the plan that builds it."""
    frames = {
        "user_profile_features": lambda: user_table_frame(spark, data_dir, DEFAULT_ACCOUNT_AS_OF),
        "user_activity_features": lambda: activity_frame(spark, data_dir, sessions.COMPAT),
        "user_review_features": lambda: review_group_frame(spark, data_dir),
        "churn_labels": lambda: labels_frame(spark, data_dir),
    }
    return [c for c in frames[group]().columns if c != "user_id"]


def build_missing_groups(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Builds every feature group whose table is missing or incomplete; finished groups
    are left alone, whichever job wrote them, so a stopped run resumes where it stopped.

    Returns one row per group: rows of its table after the run and whether this run built it.
    """
    root = store or dataset_path(spark, data_dir)
    builders = {
        "user_profile_features": lambda: profile_frame(spark, data_dir),
        "user_activity_features": lambda: activity_frame(spark, data_dir, sessions.COMPAT),
        "user_review_features": lambda: review_group_frame(spark, data_dir),
        "churn_labels": lambda: labels_frame(spark, data_dir),
    }
    report = []
    for name, build in builders.items():
        table, built = write_if_absent(spark, f"{root}/{name}", build)
        report.append((name, table.count(), built))
    return spark.createDataFrame(report, "group_name string, rows bigint, built boolean")


def impute_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined feature table filled by column-name pattern (counts 0, review and
    sentiment numbers their exact medians); other columns keep their nulls."""
    from tessera.operators.imputation import impute_by_pattern as fill

    g = build_groups(spark, data_dir)
    joined = materialize.join_feature_groups(
        g["user_profile_features"], g["user_activity_features"], g["user_review_features"], g["churn_labels"]
    )
    ordered = [*g["user_profile_features"].columns, *materialize.ACTIVITY_COLUMNS, *materialize.REVIEW_COLUMNS, "churned"]
    return fill(joined.select(*ordered))


def train_only_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile group whose age and income medians come from training users only."""
    from tessera.plans.models import split_frame

    split = write_table(split_frame(spark, data_dir), dataset_path(spark, data_dir, "split"))
    train_users = split.where(F.col("split") == "train").select("user_id")
    user_table = prepare_user_table(spark, data_dir)
    fitted = profile.ProfileImputer.fit(user_table.join(train_users, "user_id", "left_semi"))
    return fitted.transform(user_table)


def auto_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table encoded by column type into named numeric features, long form."""
    from tessera.operators.encoding import auto_encode as encode

    return encode(current_training_table(spark, data_dir))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of each categorical profile column, in code-point order, with counts."""
    return profile.category_vocabulary(profile_frame(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (one view per table name) stating what the
# jobs above return; the tests compare each job with its statement.

_EVENT_VECTOR_SQL = ",\n".join(f"  count(*) FILTER (WHERE event_type = '{t}') AS event_vector_{t}" for t in EVENT_TYPES)

PREPARE_USER_TABLE_SQL = """
SELECT substr(md5(CAST(id AS VARCHAR)), 1, 12) AS user_id,
       age, gender, region AS location,
       CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
       education, loyalty_status,
       CAST(trunc((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(created_at)) / 86400000000.0) AS BIGINT) AS account_age_days,
       coalesce(loyalty_status IN ('Gold', 'Silver'), false) AS premium,
       device
FROM user_accounts
"""

USER_PROFILE_FEATURES_SQL = f"""
WITH t AS ({PREPARE_USER_TABLE_SQL}),
m AS (SELECT median(CAST(age AS DOUBLE)) AS age_m, median(income) AS income_m FROM t)
SELECT user_id,
       coalesce(CAST(age AS DOUBLE), age_m) AS age,
       coalesce(gender, 'Unknown') AS gender,
       coalesce(location, 'Unknown') AS location,
       coalesce(income, income_m) AS income,
       coalesce(education, 'Unknown') AS education,
       coalesce(loyalty_status, 'Unknown') AS loyalty_status,
       coalesce(account_age_days, 0) AS account_age_days,
       premium,
       coalesce(device, 'Unknown') AS device
FROM t, m
"""

_ACTIVITY_BASE_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) event_id, user_id, ts, event_type FROM user_events),
anchor AS (SELECT max(ts) AS a FROM user_events),
g AS (
  SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, event_id) AS prev
  FROM ev WHERE user_id IS NOT NULL
)
"""

USER_ACTIVITY_FEATURES_SQL = _ACTIVITY_BASE_SQL + f"""
, s AS (
  SELECT *, CASE WHEN ts IS NULL OR prev IS NULL THEN 0
                 ELSE ((epoch_us(ts) - epoch_us(prev)) // 1000000) % 86400 END AS secs
  FROM g
)
SELECT user_id,
  count(event_type) AS total_events,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
  count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_count,
  1 + count(*) FILTER (WHERE secs > 1800) AS session_count,
  sum(secs) / 60.0 / (1 + count(*) FILTER (WHERE secs > 1800)) AS avg_session_length,
  coalesce(CAST((epoch_us(any_value(a)) - epoch_us(max(ts))) // 86400000000 AS BIGINT), 0) AS last_active_days,
{_EVENT_VECTOR_SQL}
FROM s, anchor GROUP BY user_id
"""

USER_ACTIVITY_FEATURES_ELAPSED_SQL = _ACTIVITY_BASE_SQL + f"""
, s AS (
  SELECT *, CASE WHEN ts IS NULL OR prev IS NULL THEN NULL ELSE epoch_us(ts) - epoch_us(prev) END AS gap_us
  FROM g
)
SELECT user_id,
  count(event_type) AS total_events,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
  count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_count,
  1 + count(*) FILTER (WHERE gap_us > 1800000000) AS session_count,
  (coalesce(epoch_us(max(ts)) - epoch_us(min(ts)), 0) - coalesce(sum(gap_us) FILTER (WHERE gap_us > 1800000000), 0))
    / 60000000.0 / (1 + count(*) FILTER (WHERE gap_us > 1800000000)) AS avg_session_length,
  coalesce(CAST((epoch_us(any_value(a)) - epoch_us(max(ts))) // 86400000000 AS BIGINT), 0) AS last_active_days,
{_EVENT_VECTOR_SQL}
FROM s, anchor GROUP BY user_id
"""

CHURN_LABELS_SQL = """
SELECT user_id, CAST(arg_max(churned, (labeled_at, churned)) AS BIGINT) AS churned
FROM churn_outcomes WHERE churned IS NOT NULL GROUP BY user_id
"""

# The review table, scores and hashed vectors as the review-job statements define them.
def _review_group_sql() -> str:
    from tessera.plans.reviews import _SCORES_SQL, _TOKENS_SQL, PREPARE_REVIEW_TABLE_SQL

    return f"""
rt AS ({PREPARE_REVIEW_TABLE_SQL}),
{_SCORES_SQL},
rtk AS (SELECT review_id, user_id, {_TOKENS_SQL} AS toks FROM rt),
rtu AS (SELECT review_id, unnest(toks) AS tok FROM rtk),
h AS (
  SELECT review_id, ('0x' || substr(md5(tok), 1, 8))::BIGINT % 16 AS i,
         CASE WHEN substr(md5(tok), 9, 1) <= '7' THEN 1 ELSE -1 END AS s
  FROM rtu
),
raw AS (SELECT rtk.review_id, rtk.user_id, g.i, coalesce(sum(h.s), 0) AS v
        FROM rtk CROSS JOIN range(16) g(i) LEFT JOIN h ON h.review_id = rtk.review_id AND h.i = g.i
        GROUP BY ALL),
nrm AS (SELECT review_id, sqrt(sum(v * v)) AS len FROM raw GROUP BY review_id),
vec AS (SELECT raw.user_id, raw.i, CASE WHEN len > 0 THEN v / len ELSE 0.0 END AS x FROM raw JOIN nrm USING (review_id)),
tv AS (SELECT user_id, list(CAST(m AS FLOAT) ORDER BY i) AS topic_vector
       FROM (SELECT user_id, i, avg(x) AS m FROM vec GROUP BY user_id, i) GROUP BY user_id),
ranchor AS (SELECT max(review_time) AS a FROM rt),
rg AS (
  SELECT rt.user_id,
         coalesce(avg(rating), 0.0) AS avg_rating,
         count(rating) AS total_reviews,
         coalesce(avg(text_length), 0.0) AS avg_text_length,
         coalesce(avg(score), 0.0) AS avg_sentiment_score,
         any_value(tv.topic_vector) AS topic_vector,
         coalesce(CAST((epoch_us(any_value(a)) - epoch_us(max(review_time))) // 86400000000 AS BIGINT), 0) AS last_review_days
  FROM rt JOIN scores USING (review_id) LEFT JOIN tv USING (user_id), ranchor
  GROUP BY rt.user_id
)"""


USER_REVIEW_FEATURES_SQL = "WITH " + _review_group_sql() + "\nSELECT * FROM rg"

_EVENT_VECTOR_COLUMNS = ", ".join(f"a.event_vector_{t}" for t in EVENT_TYPES)

TRAINING_DATASET_SQL = f"""
WITH p AS ({USER_PROFILE_FEATURES_SQL}),
a AS ({USER_ACTIVITY_FEATURES_SQL}),
l AS ({CHURN_LABELS_SQL}),
{_review_group_sql()},
j AS (SELECT p.*, a.* EXCLUDE (user_id), rg.* EXCLUDE (user_id), l.churned
      FROM p LEFT JOIN a USING (user_id) LEFT JOIN rg USING (user_id) LEFT JOIN l USING (user_id)),
mx AS (SELECT max(last_active_days) AS la, max(last_review_days) AS lr FROM j)
SELECT user_id, age, gender, location, income, education, loyalty_status, account_age_days, premium, device,
       coalesce(total_events, 0) AS total_events, coalesce(purchase_count, 0) AS purchase_count,
       coalesce(add_to_cart_count, 0) AS add_to_cart_count, coalesce(session_count, 0) AS session_count,
       coalesce(avg_session_length, 0.0) AS avg_session_length, coalesce(last_active_days, la) AS last_active_days,
       {", ".join(f"event_vector_{t}" for t in EVENT_TYPES)},
       coalesce(avg_rating, 0.0) AS avg_rating, coalesce(total_reviews, 0) AS total_reviews,
       coalesce(avg_text_length, 0.0) AS avg_text_length, coalesce(avg_sentiment_score, 0.0) AS avg_sentiment_score,
       topic_vector, coalesce(last_review_days, lr) AS last_review_days, churned
FROM j, mx
"""


def _joined_groups_sql() -> str:
    return f"""
p AS ({USER_PROFILE_FEATURES_SQL}),
a AS ({USER_ACTIVITY_FEATURES_SQL}),
l AS ({CHURN_LABELS_SQL}),
{_review_group_sql()},
j AS (SELECT p.*, a.* EXCLUDE (user_id), rg.* EXCLUDE (user_id), l.churned
      FROM p LEFT JOIN a USING (user_id) LEFT JOIN rg USING (user_id) LEFT JOIN l USING (user_id))"""


IMPUTE_BY_PATTERN_SQL = f"""
WITH {_joined_groups_sql()},
m AS (SELECT median(avg_sentiment_score) AS ms, median(last_review_days) AS mr FROM j)
SELECT user_id, age, gender, location, income, education, loyalty_status, account_age_days, premium, device,
       coalesce(total_events, 0) AS total_events, coalesce(purchase_count, 0) AS purchase_count,
       coalesce(add_to_cart_count, 0) AS add_to_cart_count, coalesce(session_count, 0) AS session_count,
       avg_session_length, last_active_days,
       {", ".join(f"coalesce(event_vector_{t}, 0) AS event_vector_{t}" for t in EVENT_TYPES)},
       avg_rating, coalesce(total_reviews, 0) AS total_reviews, avg_text_length,
       coalesce(avg_sentiment_score, ms) AS avg_sentiment_score, topic_vector,
       coalesce(CAST(last_review_days AS DOUBLE), mr) AS last_review_days, churned
FROM j, m
"""

CATEGORY_VOCABULARY_SQL = f"""
WITH p AS ({USER_PROFILE_FEATURES_SQL}),
v AS (
  SELECT 'gender' AS column_name, gender AS value FROM p UNION ALL SELECT 'location', location FROM p
  UNION ALL SELECT 'education', education FROM p UNION ALL SELECT 'loyalty_status', loyalty_status FROM p
  UNION ALL SELECT 'device', device FROM p
),
c AS (SELECT column_name, value, count(*) AS count FROM v GROUP BY ALL)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS index, count
FROM c
"""
