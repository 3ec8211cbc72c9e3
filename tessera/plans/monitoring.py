"""Data-quality, registry and drift jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import DEFAULT_DRIFT_SPLIT, DEFAULT_FRESHNESS_AS_OF, dataset_path, shared_dir
from tessera.functions.columns import epoch_seconds_to_ntz, ntz_literal
from tessera.operators import drift, monitor, registry, sessions
from tessera.operators.quantiles import approx_quantiles
from tessera.plans import features
from tessera.sources.tables import RAW_TABLES, input_fingerprint, read_table, reuse_or_build


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of every training-table column that has nulls."""
    return monitor.null_profile(features.current_training_table(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str, column: str = "loyalty_status", table: str = "user_accounts") -> DataFrame:
    """Count, share and rank of each distinct value of a categorical column."""
    return monitor.value_distribution(read_table(spark, data_dir, table), column)


def histogram(spark: SparkSession, data_dir: str, column: str = "income", table: str = "user_accounts") -> DataFrame:
    """Counts of a numeric column in 50 equal-width bins."""
    return monitor.histogram(read_table(spark, data_dir, table), column)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every column of the eight input tables, with row counts."""
    return monitor.table_summary({t: read_table(spark, data_dir, t) for t in RAW_TABLES})


def head_sample(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n accounts in id order."""
    return monitor.head_sample(read_table(spark, data_dir, "user_accounts"), "id", n)


def freshness_report(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """Newest source data of each feature group against its declared freshness."""
    groups = read_table(spark, data_dir, "feature_registry").select("group_name", "source_table", "freshness").distinct()
    latest = {
        "user_table": read_table(spark, data_dir, "user_accounts").select("updated_at"),
        "event_logs": read_table(spark, data_dir, "user_events").select("ts"),
        "review_table": read_table(spark, data_dir, "product_reviews").select(
            epoch_seconds_to_ntz("unix_review_time").alias("review_time")
        ),
        "target_table": read_table(spark, data_dir, "churn_outcomes").select("labeled_at"),
    }
    return monitor.freshness(groups, latest, as_of)


def _period_counts(spark: SparkSession, data_dir: str, split_at: _dt.datetime) -> DataFrame:
    """How many users have each number of events (value) before and from `split_at` (baseline, current).

    One pass over the log; the result has a row for each distinct number and is checkpointed."""
    shared_dir(spark)
    ev = read_table(spark, data_dir, "user_events").select("event_id", "user_id", "event_type", "ts")
    ev = ev.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull() & F.col("ts").isNotNull()).distinct()
    cut = ntz_literal(split_at)
    per_user = ev.groupBy("user_id").agg(F.count_if(F.col("ts") < cut).alias("b"), F.count_if(F.col("ts") >= cut).alias("c"))
    periods = F.array(
        F.struct(F.col("b").alias("value"), F.lit(1).alias("baseline"), F.lit(0).alias("current")),
        F.struct(F.col("c").alias("value"), F.lit(0).alias("baseline"), F.lit(1).alias("current")),
    )
    values = per_user.select(F.inline(periods)).where("value > 0")
    return values.groupBy("value").agg(F.sum("baseline").alias("baseline"), F.sum("current").alias("current")).checkpoint()


def drift_psi(spark: SparkSession, data_dir: str, split_at: _dt.datetime = DEFAULT_DRIFT_SPLIT) -> DataFrame:
    """PSI of users' event counts between the periods before and from `split_at`."""
    return monitor.population_stability(_period_counts(spark, data_dir, split_at))


def drift_ks(spark: SparkSession, data_dir: str, split_at: _dt.datetime = DEFAULT_DRIFT_SPLIT) -> DataFrame:
    """Two-sample KS statistic of users' event counts between the two periods."""
    return monitor.ks_statistic(_period_counts(spark, data_dir, split_at))


def _period_profile(spark: SparkSession, data_dir: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Stored profile of every feature, built from the events and reviews of the days `start` to `end` alone."""

    def build() -> DataFrame:
        def within(c: str) -> Column:
            return (F.col(c) >= ntz_literal(str(start))) & (F.col(c) < ntz_literal(str(end + _dt.timedelta(days=1))))

        activity = sessions.activity_measures(read_table(spark, data_dir, "user_events").where(within("ts")))
        review_table = features.review_table_frame(spark, data_dir).where(within("review_time"))
        users = features.user_table_frame(spark, data_dir).join(activity.select("user_id"), "user_id", "left_semi")
        profiles = None
        for table in (users, activity, features.review_group_frame(spark, data_dir, review_table)):
            found = drift.column_profiles(table, [c for c in table.columns if c not in ("user_id", "topic_vector")])
            profiles = found if profiles is None else profiles.unionByName(found)
        return profiles

    inputs = input_fingerprint(spark, data_dir, ("user_accounts", "user_events", "product_reviews", "sentiment_lexicon"))
    return reuse_or_build(spark, dataset_path(spark, data_dir, "profiles", f"{start}_{end}"), inputs, build)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    baseline: tuple[_dt.date, _dt.date] = (_dt.date(2024, 1, 1), _dt.date(2024, 3, 31)),
    current: tuple[_dt.date, _dt.date] = (_dt.date(2024, 4, 1), _dt.date(2024, 6, 30)),
) -> DataFrame:
    """Drift and share of nulls of every feature between two periods (first and last day of each)."""
    return drift.compare_profiles(*[_period_profile(spark, data_dir, *period) for period in (baseline, current)])


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of events per user (one sketch pass)."""
    activity = features.activity_frame(spark, data_dir)
    q = approx_quantiles(activity, "total_events", [0.5, 0.9, 0.99], relative_error=0.001)
    return q.select("quantile", F.col("value").cast("long").alias("value"), "n")


def approx_profile_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of age and income (one sketch pass each)."""
    accounts = read_table(spark, data_dir, "user_accounts")
    parts = [
        approx_quantiles(accounts, c, [0.5], relative_error=0.001).select(
            F.lit(c).alias("column_name"), F.col("value").cast("double").alias("median"), "n"
        )
        for c in ("age", "income")
    ]
    return parts[0].unionByName(parts[1])


def validate_raw_schemas(spark: SparkSession, data_dir: str, fail: bool = True) -> DataFrame:
    """Expected columns and types of the raw inputs, found type and status per column.

    A missing or mistyped required column raises before anything runs (fail=False
    returns the report instead)."""
    report = registry.validate_schemas({t: read_table(spark, data_dir, t) for t in registry.EXPECTED_SCHEMAS}, spark)
    if fail:
        registry.raise_on_schema_errors(report)
    return report


def registry_projection(spark: SparkSession, data_dir: str, group: str = "user_profile_features") -> DataFrame:
    """One group's keys and declared features cut from its table, typed by the registry."""
    reg = read_table(spark, data_dir, "feature_registry")
    source = _group_table(spark, data_dir, group, reg)
    return registry.project(reg, group, source)


def _group_table(spark: SparkSession, data_dir: str, group: str, reg: DataFrame) -> DataFrame:
    if not registry.group_exists(reg, group):
        raise ValueError(f"unknown feature group {group!r}")
    builders = {
        "user_profile_features": features.profile_frame,
        "user_activity_features": features.activity_frame,
        "user_review_features": features.review_group_frame,
        "churn_labels": features.labels_frame,
    }
    if group not in builders:
        raise ValueError(f"no builder for feature group {group!r}")
    return builders[group](spark, data_dir)


def registry_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the built groups against the registry: missing and lossy features, null and repeated keys."""
    reg = read_table(spark, data_dir, "feature_registry")
    groups = features.build_groups(spark, data_dir)
    return registry.conformance(reg, groups)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the jobs above return.

VALUE_DISTRIBUTION_SQL = """
WITH c AS (SELECT loyalty_status AS value, count(*) AS count FROM user_accounts WHERE loyalty_status IS NOT NULL GROUP BY 1)
SELECT value, count, count / sum(count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank
FROM c
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT id, income AS x FROM user_accounts WHERE income IS NOT NULL AND NOT isnan(income)),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(50) r(i)),
b AS (SELECT max(bin) AS bin FROM v, s, g WHERE x >= lo + bin * ((hi - lo) / 50) GROUP BY id)
SELECT g.bin, lo + g.bin * ((hi - lo) / 50) AS lower, lo + (g.bin + 1) * ((hi - lo) / 50) AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
FROM g, s
"""

HEAD_SAMPLE_SQL = "SELECT * FROM user_accounts ORDER BY id LIMIT 20"

FRESHNESS_REPORT_SQL = """
WITH latest AS (
  SELECT 'user_table' AS source_table, max(updated_at) AS latest_at FROM user_accounts
  UNION ALL SELECT 'event_logs', max(ts) FROM user_events
  UNION ALL SELECT 'review_table', make_timestamp(max(unix_review_time) * 1000000) FROM product_reviews
  UNION ALL SELECT 'target_table', max(labeled_at) FROM churn_outcomes
),
g AS (SELECT DISTINCT group_name, source_table, freshness FROM feature_registry)
SELECT group_name, source_table, freshness, latest_at,
       CAST(trunc((epoch_us(TIMESTAMP '2024-07-02 00:00:00') - epoch_us(latest_at)) / 3600000000.0) AS BIGINT) AS age_hours,
       CASE WHEN freshness = 'static' THEN false
            WHEN regexp_matches(freshness, '^[0-9]+d$')
            THEN trunc((epoch_us(TIMESTAMP '2024-07-02 00:00:00') - epoch_us(latest_at)) / 3600000000.0)
                 > CAST(rtrim(freshness, 'd') AS BIGINT) * 24 END AS stale
FROM g LEFT JOIN latest USING (source_table)
"""

_PERIOD_COUNTS_SQL = """
ev AS (SELECT DISTINCT ON (event_id) * FROM user_events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL),
pu AS (SELECT user_id, count(*) FILTER (WHERE ts < TIMESTAMP '2024-04-01') AS b,
              count(*) FILTER (WHERE ts >= TIMESTAMP '2024-04-01') AS c FROM ev GROUP BY user_id)
"""

DRIFT_PSI_SQL = f"""
WITH {_PERIOD_COUNTS_SQL},
bins AS (SELECT CAST(i AS INTEGER) AS bin, CAST(2 ** i AS BIGINT) AS lower FROM range(11) r(i)),
binned AS (
  SELECT CASE WHEN b > 0 THEN least(CAST(floor(log2(b) + 1e-9) AS INTEGER), 10) END AS bb,
         CASE WHEN c > 0 THEN least(CAST(floor(log2(c) + 1e-9) AS INTEGER), 10) END AS cb
  FROM pu
),
sh AS (
  SELECT bin, lower,
         (SELECT count(*) FROM binned WHERE bb = bin) / (SELECT count(bb) FROM binned) AS p,
         (SELECT count(*) FROM binned WHERE cb = bin) / (SELECT count(cb) FROM binned) AS q
  FROM bins
),
f AS (SELECT bin, lower, CASE WHEN p = 0 THEN 0.0001 ELSE p END AS p, CASE WHEN q = 0 THEN 0.0001 ELSE q END AS q FROM sh)
SELECT bin, lower, p AS baseline_share, q AS current_share, (q - p) * ln(q / p) AS contribution,
       sum((q - p) * ln(q / p)) OVER () AS psi
FROM f
"""

DRIFT_KS_SQL = f"""
WITH {_PERIOD_COUNTS_SQL},
vals AS (SELECT DISTINCT v FROM (SELECT b AS v FROM pu WHERE b > 0 UNION ALL SELECT c FROM pu WHERE c > 0)),
n AS (SELECT count(*) FILTER (WHERE b > 0) AS nb, count(*) FILTER (WHERE c > 0) AS nc FROM pu),
d AS (
  SELECT abs((SELECT count(*) FROM pu WHERE b > 0 AND b <= v) / nb - (SELECT count(*) FROM pu WHERE c > 0 AND c <= v) / nc) AS diff
  FROM vals, n
)
SELECT (SELECT max(diff) FROM d) AS d, nb AS n_baseline, nc AS n_current FROM n
"""


def _null_profile_sql() -> str:
    columns = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in features.TRAINING_COLUMNS)
    return f"""
WITH td AS ({features.TRAINING_DATASET_SQL}),
t AS (SELECT {columns} FROM td),
u AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(features.TRAINING_COLUMNS)})))
SELECT column_name, count(*) FILTER (WHERE v IS NULL) / count(*) AS null_fraction
FROM u GROUP BY column_name HAVING count(*) FILTER (WHERE v IS NULL) > 0
"""


NULL_PROFILE_SQL = _null_profile_sql()
