"""Rule-based churn risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import clip01
from tessera.operators.quantiles import exact_quantiles

RISK_THRESHOLD = 0.6
IDLE_WEIGHT, ACTIVITY_WEIGHT, SENTIMENT_WEIGHT = 0.4, 0.3, 0.3
IDLE_HORIZON_DAYS = 365.0


def churn_risk_score(training: DataFrame) -> DataFrame:
    """risk = 0.4 clip(idle days / 365) + 0.3 (1 - clip(events / p90)) + 0.3 clip((1 - sentiment) / 2).

    p90 is the exact, interpolated 90th percentile of total_events over all rows (found
    with the distributed rank search); a null input counts as 0 in its term, and the
    activity ratio counts as 0 when p90 is 0.
    """
    (p90,), _ = exact_quantiles(training, "total_events", [0.9])
    idle = F.coalesce(clip01(F.col("last_active_days") / F.lit(IDLE_HORIZON_DAYS)), F.lit(0.0))
    ratio = F.lit(0.0) if not p90 else F.coalesce(clip01(F.col("total_events") / F.lit(float(p90))), F.lit(0.0))
    low_activity = F.lit(1.0) - ratio
    if p90 is None:
        low_activity = F.lit(1.0)
    sentiment = F.coalesce(clip01((F.lit(1.0) - F.col("avg_sentiment_score")) / F.lit(2.0)), F.lit(0.0))
    risk = F.lit(IDLE_WEIGHT) * idle + F.lit(ACTIVITY_WEIGHT) * low_activity + F.lit(SENTIMENT_WEIGHT) * sentiment
    return training.select(
        "user_id", risk.alias("risk_score"), (risk > F.lit(RISK_THRESHOLD)).cast("int").alias("risk_label")
    )
