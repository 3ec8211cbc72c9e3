"""User table preparation and the profile feature group."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.config import CATEGORICAL_PROFILE_COLUMNS, DEFAULT_ACCOUNT_AS_OF
from tessera.functions.columns import nan_to_null, ntz_literal, surrogate_id, whole_days
from tessera.operators.quantiles import exact_median

USER_TABLE_COLUMNS = (
    "user_id",
    "age",
    "gender",
    "location",
    "income",
    "education",
    "loyalty_status",
    "account_age_days",
    "premium",
    "device",
)

PREMIUM_TIERS = ("Gold", "Silver")


def account_age_days(created_at: str = "created_at", as_of: _dt.datetime | Column = DEFAULT_ACCOUNT_AS_OF):
    """Whole 24-hour periods from account opening to `as_of`; null when unknown."""
    return whole_days(F.col(created_at), as_of if isinstance(as_of, Column) else ntz_literal(as_of))


def premium_flag(loyalty_col: str = "loyalty_status"):
    """True exactly for the premium tiers as written; anything else, null included, is false."""
    return F.coalesce(F.col(loyalty_col).isin(*PREMIUM_TIERS), F.lit(False))


def prepare_user_table(
    accounts: DataFrame, as_of: _dt.datetime | Column = DEFAULT_ACCOUNT_AS_OF, keep: Sequence[str] = ()
) -> DataFrame:
    """Raw account records -> user table keyed by the surrogate user id (row-wise, no shuffle).

    Columns named in `keep` are carried along."""
    return accounts.select(
        surrogate_id("id").alias("user_id"),
        F.col("age").cast("long").alias("age"),
        F.col("gender"),
        F.col("region").alias("location"),
        nan_to_null("income").cast("double").alias("income"),
        F.col("education"),
        F.col("loyalty_status"),
        account_age_days("created_at", as_of).cast("long").alias("account_age_days"),
        premium_flag("loyalty_status").alias("premium"),
        F.col("device"),
        *keep,
    )


@dataclass(frozen=True)
class ProfileImputer:
    """Fitted profile fills: exact medians of age and income (None when a column has no value)."""

    age_median: float | None
    income_median: float | None
    unknown: str = "Unknown"

    @classmethod
    def fit(cls, user_table: DataFrame) -> "ProfileImputer":
        return cls(exact_median(user_table, "age"), exact_median(user_table, "income"))

    def transform(self, user_table: DataFrame) -> DataFrame:
        def fill_num(c: str, value: float | None):
            x = F.col(c).cast("double")
            return (F.coalesce(x, F.lit(value)) if value is not None else x).alias(c)

        cols = {
            "age": fill_num("age", self.age_median),
            "income": fill_num("income", self.income_median),
            "account_age_days": F.coalesce(F.col("account_age_days"), F.lit(0)).cast("long").alias("account_age_days"),
        }
        for c in CATEGORICAL_PROFILE_COLUMNS:
            cols[c] = F.coalesce(F.col(c), F.lit(self.unknown)).alias(c)
        return user_table.select(*[cols.get(c, F.col(c)) for c in USER_TABLE_COLUMNS])


def user_profile_features(user_table: DataFrame, imputer: ProfileImputer | None = None) -> DataFrame:
    """Profile group: one imputed row per user. Fit the imputer on training rows only
    (see ProfileImputer.fit) to keep test rows from shaping the fills."""
    imputer = imputer or ProfileImputer.fit(user_table)
    return imputer.transform(user_table)


def category_vocabulary(profile: DataFrame, columns=CATEGORICAL_PROFILE_COLUMNS) -> DataFrame:
    """Vocabulary of each categorical column: value, 0-based index in code-point order, count.

    One partial aggregate over (column, value) pairs; the rank window is partitioned by
    column over distinct values only.
    """
    from pyspark.sql import Window

    long_form = profile.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_p")
    ).select("_p.column_name", "_p.value")
    counts = long_form.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("value").cast("binary"))
    return counts.select(
        "column_name",
        "value",
        (F.row_number().over(w) - 1).cast("int").alias("index"),
        F.col("count").cast("long"),
    )
