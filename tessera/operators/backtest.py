"""Churn models tested over time: fitted on the past, judged on what followed.

Rows are labels with the features known at their time (user_id, labeled_at, churned, ...). Months
are calendar months of labeled_at. All that a model learns, category lists and fills included, comes
from the months it is fitted on, so later rows never change an earlier month's result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import ml
from tessera.operators.monitor import ks_by_group
from tessera.operators.quantiles import exact_median

# Unknown values of these take the median. Recency without any event or review becomes 0, like the
# counts: such users churn less than those who fell silent, so a long time would mislead the model.
MEDIAN_FILLED = ("age", "income", "account_age_days")
# Fitting reads its rows in a fixed order, in partitions of about this size, so that it can be repeated.
PARTITION_ROWS = 100_000


@dataclass(frozen=True)
class PastModel:
    """A churn model with everything it learned from its training rows."""

    fills: dict[str, float]
    vocabulary: dict[str, list[str]]
    model: object

    @classmethod
    def fit(cls, rows: DataFrame, count: int) -> PastModel:
        """A logistic regression on `rows`, which number `count` and hold both classes."""
        rows = rows.repartition(count // PARTITION_ROWS + 1, "user_id").sortWithinPartitions("user_id", "labeled_at", "churned").cache()
        fills = {c: exact_median(rows, c) or 0.0 for c in MEDIAN_FILLED}
        learned = cls(fills, ml.categorical_vocabulary(rows), None)
        model = ml.logistic_regression(count).fit(ml.as_vectors(learned.matrix(rows)))
        rows.unpersist()
        return cls(fills, learned.vocabulary, model)

    def matrix(self, rows: DataFrame) -> DataFrame:
        """month, features and label of each row."""
        filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(v)) for c, v in self.fills.items()}
        marked = rows.withColumn("_has_review", F.col("last_review_days").isNotNull()).withColumns(filled)
        return ml.model_matrix(marked, vocab=self.vocabulary, keep=("month",))

    def score(self, rows: DataFrame) -> DataFrame:
        return ml.score(self.model, self.matrix(rows), keep=("month", "label"))


def _by_month(rows: DataFrame) -> tuple[DataFrame, list]:
    """Rows with their month, and one entry (month, rows, positives) for each."""
    rows = rows.withColumn("month", F.trunc(F.to_date("labeled_at"), "month"))
    counts = rows.groupBy("month").agg(F.count("*").alias("rows"), F.count_if(F.col("churned") == 1).alias("positives"))
    return rows, sorted(counts.collect())


def walk_forward(rows: DataFrame) -> DataFrame:
    """For every month but the first, a model fitted on all earlier months scores that month's rows.

    month, train_rows, test_rows, positives and auc; null where the training or the test rows hold one class only."""
    rows, months = _by_month(rows)
    report, seen, churned = [], 0, 0
    for month, size, positives in months:
        if seen:
            auc = None
            if 0 < churned < seen and 0 < positives < size:
                model = PastModel.fit(rows.where(F.col("month") < F.lit(month)), seen)
                auc = ml.auc_of(model.score(rows.where(F.col("month") == F.lit(month))))
            report.append((month, seen, size, positives, auc))
        seen, churned = seen + size, churned + positives
    return rows.sparkSession.createDataFrame(report, "month date, train_rows long, test_rows long, positives long, auc double")


def decay(rows: DataFrame) -> DataFrame:
    """A model fitted on the first month scores all later ones.

    Per later month: rows, churn_rate, mean_probability, auc (null if it holds one class only) and
    score_drift, the greatest distance between the distribution functions of its scores and those of
    the earliest scored month. Without both classes in the first month the last three are null."""
    spark = rows.sparkSession
    rows, months = _by_month(rows)
    later = spark.createDataFrame([(m, n, p / n) for m, n, p in months[1:]], "month date, rows long, churn_rate double")
    if len(months) < 2 or not 0 < months[0].positives < months[0].rows:
        unknown = F.lit(None).cast("double")
        return later.withColumns({c: unknown for c in ("mean_probability", "auc", "score_drift")})
    first, second = months[0].month, months[1].month
    model = PastModel.fit(rows.where(F.col("month") == F.lit(first)), months[0].rows)
    scored = model.score(rows.where(F.col("month") > F.lit(first))).checkpoint()
    samples = scored.select("month", F.col("probability").alias("value"), F.lit(False).alias("baseline"))
    baseline = scored.where(F.col("month") == F.lit(second)).select(
        F.explode(F.array(*[F.lit(m.month) for m in months[1:]])).alias("month"), F.col("probability").alias("value"), F.lit(True).alias("baseline")
    )
    drift = ks_by_group(samples.unionByName(baseline), "month").withColumnRenamed("d", "score_drift")
    means = scored.groupBy("month").agg(F.avg("probability").alias("mean_probability"))
    joined = later.join(means, "month").join(ml.auc_by_group(scored, "month"), "month").join(drift, "month")
    return joined.select("month", "rows", "churn_rate", "mean_probability", "auc", "score_drift")
