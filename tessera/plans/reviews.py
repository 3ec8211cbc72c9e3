"""Review jobs beyond the review group: scoring, vectors, mapping, metrics, topics, CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.config import dataset_path, new_version
from tessera.operators import reviews, text, topics
from tessera.sources.tables import read_table, write_table


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment score of each distinct review."""
    rv = reviews.distinct_reviews(read_table(spark, data_dir, "product_reviews")).select("review_id", "review_text")
    scored = text.text_features(rv, read_table(spark, data_dir, "sentiment_lexicon"), "review_id", "review_text", "score", None)
    return scored.select("review_id", "score")


def mean_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: mean hashed text vector of the user's reviews and their count."""
    from tessera.plans.features import review_table_frame

    return reviews.mean_embedding(review_table_frame(spark, data_dir))


def review_user_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's assigned account (MD5 of the reviewer code mod the account count)."""
    return reviews.review_user_mapping(read_table(spark, data_dir, "product_reviews"), read_table(spark, data_dir, "user_accounts"))


def normalize_review_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One timestamp per review from epoch seconds or the date text, with its source."""
    return reviews.normalize_review_time(read_table(spark, data_dir, "product_reviews"))


def review_text_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review: words, smoothed helpfulness, days before the latest review."""
    return reviews.review_text_metrics(read_table(spark, data_dir, "product_reviews"))


def review_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: mean and spread of rating, length and sentiment; words; helpfulness."""
    from tessera.plans.features import review_table_frame

    return reviews.review_dispersion(review_table_frame(spark, data_dir), read_table(spark, data_dir, "sentiment_lexicon"))


def topic_words(spark: SparkSession, data_dir: str, texts: DataFrame) -> DataFrame:
    """Leading words of the topics found in `texts` (id, tokens); each text's topic shares go to a table of their own."""
    words, shares = topics.fit_topics(texts)
    write_table(shares, dataset_path(spark, data_dir, "topic_shares"))
    return write_table(words, dataset_path(spark, data_dir, "topic_words"))


def sentiment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review sentiment per month and its change from the previous month."""
    return reviews.sentiment_drift(read_table(spark, data_dir, "product_reviews"), read_table(spark, data_dir, "sentiment_lexicon"))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of review tokens that the sentiment lexicon knows, per month."""
    return reviews.lexicon_coverage(read_table(spark, data_dir, "product_reviews"), read_table(spark, data_dir, "sentiment_lexicon"))


def review_topics(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Topic of each review and each user's most common topic, by k-means over the
    reviews' hashed text vectors."""

    from tessera.plans.features import review_table_frame

    return topics.review_topics(review_table_frame(spark, data_dir), k=k)


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the raw reviews as CSV with a header and reads them back with the declared schema."""
    from tessera.sources.csv import read_csv, write_csv

    rv = read_table(spark, data_dir, "product_reviews")
    path = dataset_path(spark, data_dir, "csv_export", new_version())
    write_csv(rv, path)
    return read_csv(spark, path, rv.schema)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the jobs above return.

LEXICON_COVERAGE_SQL = r"""
WITH r AS (
  SELECT DISTINCT review_id, review_text, date_trunc('month', make_timestamp(unix_review_time * 1000000))::DATE AS month
  FROM product_reviews WHERE unix_review_time IS NOT NULL
),
t AS (SELECT month, unnest(regexp_extract_all(lower(review_text), '[\p{L}\p{N}'']+')) AS token FROM r),
n AS (
  SELECT month, count(*) AS tokens, count(*) FILTER (WHERE token IN (SELECT token FROM sentiment_lexicon)) AS covered
  FROM t GROUP BY month
)
SELECT month, coalesce(tokens, 0)::BIGINT AS tokens, coalesce(covered, 0)::BIGINT AS covered, covered / tokens AS coverage
FROM (SELECT DISTINCT month FROM r) LEFT JOIN n USING (month)
"""

_TOKENS_SQL = r"regexp_extract_all(lower(coalesce(review_text, '')), '[\p{L}\p{N}'']+')"

# MD5 of the reviewer code as a 128-bit number modulo n, by Horner's rule on 32-bit digits.
_REVIEWER_POSITION_SQL = "(" * 4 + "CAST(0 AS HUGEINT)" + "".join(
    f" * 4294967296 + ('0x' || substr(md5(reviewer_id), {8 * i + 1}, 8))::BIGINT) % n" for i in range(4)
)

_ACCOUNT_POSITIONS_SQL = """
acc AS (
  SELECT substr(md5(CAST(id AS VARCHAR)), 1, 12) AS user_id,
         row_number() OVER (ORDER BY substr(md5(CAST(id AS VARCHAR)), 1, 12), id) - 1 AS position
  FROM user_accounts
),
n AS (SELECT count(*) AS n FROM user_accounts)
"""

REVIEW_USER_MAPPING_SQL = f"""
WITH {_ACCOUNT_POSITIONS_SQL},
rv AS (SELECT reviewer_id, count(DISTINCT review_id) AS reviews FROM product_reviews GROUP BY reviewer_id),
p AS (SELECT reviewer_id, reviews, CAST({_REVIEWER_POSITION_SQL} AS BIGINT) AS position FROM rv, n)
SELECT reviewer_id, position, acc.user_id, reviews FROM p LEFT JOIN acc USING (position)
"""

PREPARE_REVIEW_TABLE_SQL = f"""
WITH {_ACCOUNT_POSITIONS_SQL},
r AS (SELECT DISTINCT ON (review_id) * FROM product_reviews),
med AS (SELECT median(overall) FILTER (WHERE NOT isnan(overall)) AS m FROM r),
p AS (SELECT r.*, CAST({_REVIEWER_POSITION_SQL} AS BIGINT) AS position FROM r, n)
SELECT review_id, acc.user_id, asin AS product_id,
       coalesce(review_text, '') AS review_text, coalesce(summary, '') AS summary,
       CASE WHEN overall IS NULL OR isnan(overall) THEN m ELSE overall END AS rating,
       make_timestamp(unix_review_time * 1000000) AS review_time,
       coalesce(helpful_yes, 0) AS helpful_yes, coalesce(total_vote, 0) AS total_votes,
       CASE WHEN coalesce(total_vote, 0) > 0 THEN coalesce(helpful_yes, 0) / coalesce(total_vote, 0) ELSE 0.0 END AS helpful_ratio,
       length(coalesce(review_text, '')) AS text_length,
       'general' AS category
FROM p LEFT JOIN acc USING (position), med
"""

_SCORES_SQL = f"""
r AS (SELECT DISTINCT ON (review_id) review_id, review_text FROM product_reviews),
t AS (SELECT review_id, {_TOKENS_SQL} AS toks FROM r),
u AS (SELECT review_id, unnest(toks) AS tok, unnest(range(len(toks))) AS pos FROM t),
k AS (SELECT u.*, l.valence, l.kind FROM u LEFT JOIN sentiment_lexicon l ON l.token = u.tok),
w AS (
  SELECT *, lag(kind, 1) OVER q AS k1, lag(valence, 1) OVER q AS v1, lag(kind, 2) OVER q AS k2, lag(kind, 3) OVER q AS k3
  FROM k WINDOW q AS (PARTITION BY review_id ORDER BY pos)
),
c AS (
  SELECT review_id,
         sum(CASE WHEN kind = 'word'
                  THEN (valence + sign(valence) * CASE WHEN k1 = 'booster' THEN coalesce(v1, 0) ELSE 0 END)
                       * CASE WHEN k1 = 'negator' OR k2 = 'negator' OR k3 = 'negator' THEN -0.74 ELSE 1 END
                  ELSE 0 END) AS s
  FROM w GROUP BY review_id
),
scores AS (SELECT r.review_id, coalesce(s, 0) / sqrt(coalesce(s, 0) * coalesce(s, 0) + 15) AS score FROM r LEFT JOIN c USING (review_id))
"""

SCORE_SENTIMENT_SQL = f"WITH {_SCORES_SQL} SELECT review_id, score FROM scores"

MEAN_EMBEDDING_SQL = f"""
WITH rt AS ({PREPARE_REVIEW_TABLE_SQL}),
t AS (SELECT review_id, user_id, {_TOKENS_SQL} AS toks FROM rt),
u AS (SELECT review_id, unnest(toks) AS tok FROM t),
h AS (
  SELECT review_id, ('0x' || substr(md5(tok), 1, 8))::BIGINT % 16 AS i,
         CASE WHEN substr(md5(tok), 9, 1) <= '7' THEN 1 ELSE -1 END AS s
  FROM u
),
raw AS (SELECT t.review_id, t.user_id, g.i, coalesce(sum(h.s), 0) AS v
        FROM t CROSS JOIN range(16) g(i) LEFT JOIN h ON h.review_id = t.review_id AND h.i = g.i
        GROUP BY ALL),
nrm AS (SELECT review_id, sqrt(sum(v * v)) AS len FROM raw GROUP BY review_id),
vec AS (SELECT raw.user_id, raw.review_id, raw.i, CASE WHEN len > 0 THEN v / len ELSE 0.0 END AS x FROM raw JOIN nrm USING (review_id))
SELECT user_id, list(CAST(m AS FLOAT) ORDER BY i) AS topic_vector, any_value(reviews) AS reviews
FROM (SELECT user_id, i, avg(x) AS m, count(*) AS reviews FROM vec GROUP BY user_id, i) GROUP BY user_id
"""

NORMALIZE_REVIEW_TIME_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) * FROM product_reviews),
p AS (
  SELECT review_id, make_timestamp(unix_review_time * 1000000) AS unix_time,
         CAST(coalesce(try_strptime(review_time, '%m %d, %Y'), try_strptime(review_time, '%Y-%m-%d')) AS DATE) AS text_date
  FROM r
)
SELECT review_id, coalesce(unix_time, CAST(text_date AS TIMESTAMP)) AS review_time,
       CASE WHEN unix_time IS NOT NULL THEN 'unix' WHEN text_date IS NOT NULL THEN 'text' END AS time_source
FROM p
"""

REVIEW_TEXT_METRICS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (review_id) * FROM product_reviews),
mx AS (SELECT max(unix_review_time) AS m FROM r)
SELECT review_id,
       CAST(coalesce(len(regexp_extract_all(review_text, '\S+')), 0) AS BIGINT) AS word_count,
       coalesce(helpful_yes, 0) / (coalesce(total_vote, 0) + 1.0) AS helpfulness,
       CAST(trunc((m - unix_review_time) / 86400.0) AS BIGINT) AS days_before_latest
FROM r, mx
"""

SENTIMENT_DRIFT_SQL = f"""
WITH {_SCORES_SQL},
r2 AS (SELECT DISTINCT ON (review_id) review_id, unix_review_time FROM product_reviews WHERE unix_review_time IS NOT NULL),
m AS (
  SELECT CAST(date_trunc('month', make_timestamp(unix_review_time * 1000000)) AS DATE) AS month,
         count(*) AS reviews, avg(score) AS avg_sentiment
  FROM r2 JOIN scores USING (review_id) GROUP BY ALL
)
SELECT month, reviews, avg_sentiment, avg_sentiment - lag(avg_sentiment) OVER (ORDER BY month) AS change FROM m
"""

REVIEW_DISPERSION_SQL = rf"""
WITH rt AS ({PREPARE_REVIEW_TABLE_SQL}),
{_SCORES_SQL}
SELECT rt.user_id,
       avg(rating) AS rating_mean, stddev_samp(rating) AS rating_std,
       avg(text_length) AS length_mean, stddev_samp(text_length) AS length_std,
       avg(score) AS sentiment_mean, stddev_samp(score) AS sentiment_std,
       avg(len(regexp_extract_all(review_text, '\S+'))) AS words_mean,
       CAST(sum(len(regexp_extract_all(review_text, '\S+'))) AS BIGINT) AS words_total,
       avg(helpful_yes / (total_votes + 1.0)) AS helpfulness_mean
FROM rt JOIN scores USING (review_id) GROUP BY rt.user_id
"""
