"""Model matrix, deterministic split, MLlib churn models and their metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import CATEGORICAL_PROFILE_COLUMNS, EVENT_TYPES, TEXT_VECTOR_DIM
from tessera.functions.columns import unit_uniform
from tessera.operators.joins import broadcast_if_small
from tessera.operators.quantiles import _kth
from tessera.operators.ranking import global_row_number, row_number_within

NUMERIC_FEATURES = (
    "age",
    "income",
    "account_age_days",
    "premium",
    "total_events",
    "purchase_count",
    "add_to_cart_count",
    "session_count",
    "avg_session_length",
    "last_active_days",
    *[f"event_vector_{t}" for t in EVENT_TYPES],
    "avg_rating",
    "total_reviews",
    "avg_text_length",
    "avg_sentiment_score",
    "last_review_days",
)
COUNT_FEATURES = (
    "total_events",
    "purchase_count",
    "add_to_cart_count",
    "session_count",
    "total_reviews",
    *[f"event_vector_{t}" for t in EVENT_TYPES],
)
SPLIT_SEED = 42
TEST_SHARE = 0.2


def categorical_vocabulary(df: DataFrame, columns: Sequence[str] = CATEGORICAL_PROFILE_COLUMNS) -> dict[str, list[str]]:
    """Distinct non-null values of each column in code-point order.

    One distinct aggregate over (column, value) pairs for all columns together."""
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])).alias("p")
    ).select("p.c", "p.v").where(F.col("v").isNotNull()).distinct()
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    for r in pairs.collect():
        vocab[r["c"]].append(r["v"])
    for c in columns:
        # code-point order: Python orders str by code point
        vocab[c].sort()
    return vocab


def one_hot(value: Column, vocabulary: list[str]) -> Column:
    """1.0 at the place of `value` in the vocabulary, 0.0 elsewhere: one array comparison for any number of values."""
    return F.transform(F.lit(vocabulary), lambda v: value.eqNullSafe(v).cast("double"))


def model_matrix(
    training: DataFrame,
    labelled_only: bool = True,
    vocab: dict[str, list[str]] | None = None,
    dim: int = TEXT_VECTOR_DIM,
    keep: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Numeric feature array and label per training row, after the columns in `keep`.

    Expects the training table with its `_has_review` marker. Order: has_reviewed, the
    numeric columns, topic_vector's components, then one flag per categorical value.
    Null counts and a missing topic_vector become zeros; other nulls stay null.
    """
    rows = training.where(F.col("churned").isNotNull()) if labelled_only else training
    if vocab is None:
        vocab = categorical_vocabulary(rows)
    parts: list[Column] = [F.col("_has_review").cast("double")]
    for c in NUMERIC_FEATURES:
        x = F.col(c).cast("double")
        parts.append(F.coalesce(x, F.lit(0.0)) if c in COUNT_FEATURES else x)
    tv = F.col("topic_vector")
    parts += [F.coalesce(F.get(tv, i).cast("double"), F.lit(0.0)) for i in range(dim)]
    flags = [one_hot(F.col(c), values) for c, values in vocab.items() if values]
    return rows.select(*keep, F.concat(F.array(*parts), *flags).alias("features"), F.col("churned").cast("int").alias("label"))


def feature_places(vocab: dict[str, list[str]], dim: int = TEXT_VECTOR_DIM) -> dict[str, tuple[int, int]]:
    """For each input column, where its numbers start in the feature array and how many they are."""
    sizes = {"has_reviewed": 1, **dict.fromkeys(NUMERIC_FEATURES, 1), "topic_vector": dim, **{c: len(v) for c, v in vocab.items()}}
    places, start = {}, 0
    for name, size in sizes.items():
        places[name] = (start, size)
        start += size
    return places


def stratified_split(matrix: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Per label, the round(test_share * n) rows with the smallest u go to 'test'.

    u = first 13 hex digits of md5('<seed>:split:<user_id>') / 2**52, ties by user_id.
    Instead of a window per label (one task per class), the cut-off (u, user_id) of each
    class is found with the distributed rank search of tessera.operators.quantiles, and
    every row is compared with it.
    """
    keyed = matrix.select("user_id", "label", unit_uniform(seed, "split", "user_id").alias("_u"))
    sizes = {r["label"]: r["count"] for r in keyed.groupBy("label").count().collect()}
    cutoffs = {}
    for lab, n in sizes.items():
        k = int(math.floor(test_share * n + 0.5))
        if k == 0:
            continue
        part = keyed.where(F.col("label").eqNullSafe(F.lit(lab)))
        cut = _kth(part.select(F.col("_u").alias("_x")), k - 1, 100_000, 1000)
        below = part.where(F.col("_u") < F.lit(cut)).count()
        # rows tied at the cut-off u: the k - below smallest user_ids go to test
        ties = part.where(F.col("_u") == F.lit(cut)).select("user_id").orderBy("user_id").limit(k - below).collect()
        cutoffs[lab] = (cut, ties[-1]["user_id"])
    is_test = F.lit(False)
    for lab, (cu, cid) in cutoffs.items():
        before = (F.col("_u") < F.lit(cu)) | ((F.col("_u") == F.lit(cu)) & (F.col("user_id") <= F.lit(cid)))
        is_test = is_test | (F.col("label").eqNullSafe(F.lit(lab)) & before)
    return keyed.select("user_id", "label", F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def as_vectors(matrix: DataFrame) -> DataFrame:
    """MLlib input: remaining nulls in the feature array become 0 (MLlib rejects them)."""
    return matrix.withColumn(
        "features_vec", array_to_vector(F.transform("features", lambda x: F.coalesce(x, F.lit(0.0))))
    )


def logistic_regression(n_train: int, max_iter: int = 500, c: float = 1.0) -> LogisticRegression:
    """L2-penalised logistic regression of strength C on the summed log-loss, unscaled
    features: MLlib averages the loss, so regParam = 1 / (C * n)."""
    return LogisticRegression(
        featuresCol="features_vec", labelCol="label", maxIter=max_iter, regParam=1.0 / (c * max(n_train, 1)),
        elasticNetParam=0.0, standardization=False, family="binomial",
    )


def random_forest(num_trees: int = 100, max_depth: int = 10, seed: int = SPLIT_SEED) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features_vec", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
        featureSubsetStrategy="sqrt", seed=seed, cacheNodeIds=True,
    )


def boosted_trees(rounds: int = 100, max_depth: int = 6, step: float = 0.3, seed: int = SPLIT_SEED) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features_vec", labelCol="label", maxIter=rounds, maxDepth=max_depth, stepSize=step,
        lossType="logistic", seed=seed,
    )


def score(model, rows: DataFrame, keep: Sequence[str] = ("user_id", "label")) -> DataFrame:
    """Churn probability and class (probability > 0.5) of each row."""
    scored = model.transform(as_vectors(rows))
    p = vector_to_array("probability").getItem(1)
    return scored.select(*keep, p.alias("probability"), (p > F.lit(0.5)).cast("int").alias("prediction"))


def auc_of(scored: DataFrame, score_col: str = "probability", label_col: str = "label") -> float | None:
    """Exact area under the ROC curve (ties count one half); None if a class is empty."""
    counts = {r[0]: r[1] for r in scored.groupBy(label_col).count().collect()}
    if not counts.get(1) or not counts.get(0):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.select(F.col(score_col).cast("double"), F.col(label_col).cast("double"))))


def auc_by_group(scored: DataFrame, group: str) -> DataFrame:
    """Exact area under the ROC curve of each group's rows (probability, label); null if a class is empty.

    From the positives' mean ranks. The ranks are found over many tasks, however large a group is."""
    ranked = row_number_within(scored.select(group, "probability", "label"), group, [F.col("probability")], "rank")
    tied = ranked.groupBy(group, "probability").agg(
        F.count_if(F.col("label") == 1).alias("p"),
        F.count_if(F.col("label") == 0).alias("n"),
        ((F.min("rank") + F.max("rank")) / 2).alias("rank"),
    )
    positives, negatives = F.sum("p").cast("double"), F.sum("n").cast("double")
    above = F.sum(F.col("p") * F.col("rank")) - positives * (positives + 1) / 2
    return tied.groupBy(group).agg(F.try_divide(above, positives * negatives).alias("auc"))


def permutation_importance(model, rows: DataFrame, places: dict[str, tuple[int, int]], seed: int = SPLIT_SEED) -> DataFrame:
    """Per column in `places`: how much the model's AUC on `rows` falls once its values are shuffled.

    Rows stand in a ring in random order, and each takes the column's numbers from the next one.
    All columns are shuffled and scored in one pass. A column that never varies has importance 0."""
    order = [F.xxhash64(F.lit(seed), "user_id", "label", "features"), F.col("user_id")]
    placed = global_row_number(rows.select("user_id", "label", "features"), order, "place").checkpoint()
    following = F.pmod(F.col("place") - 2, F.lit(max(1, placed.count()))) + 1
    ring = placed.join(placed.select(following.alias("place"), F.col("features").alias("other")), "place")
    shuffled = [F.struct(F.lit(name).alias("feature"), F.lit(start).alias("start"), F.lit(size).alias("size"))
                for name, (start, size) in {"": (0, 0), **places}.items()]
    start, end = F.col("c.start"), F.col("c.start") + F.col("c.size")
    mixed = F.concat(
        F.slice("features", F.lit(1), start), F.slice("other", start + 1, F.col("c.size")), F.slice("features", end + 1, F.size("features"))
    )
    tried = ring.select("label", "features", "other", F.explode(F.array(*shuffled)).alias("c"))
    scored = score(model, tried.select("label", F.col("c.feature").alias("feature"), mixed.alias("features")), keep=("feature", "label"))
    # One row for each column, and one, without a name, for nothing shuffled.
    whole = F.max(F.when(F.col("feature") == "", F.col("auc"))).over(Window.partitionBy())
    areas = auc_by_group(scored, "feature").withColumn("whole", whole).where("feature != ''")
    return areas.select("feature", (F.col("whole") - F.col("auc")).alias("importance"), F.col("whole").alias("auc"))


def roc_auc(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """One row: auc, positives, negatives."""
    spark = scored.sparkSession
    counts = {r[0]: r[1] for r in scored.groupBy(label_col).count().collect()}
    auc = auc_of(scored, score_col, label_col)
    return spark.createDataFrame(
        [(auc, int(counts.get(1, 0)), int(counts.get(0, 0)))], "auc double, positives bigint, negatives bigint"
    )


def classification_report(pairs: DataFrame, truth_col: str, pred_col: str) -> DataFrame:
    """Precision, recall, F1 and support per class (0, 1), accuracy, macro and weighted
    averages. Built from the 2x2 confusion counts, one small aggregate."""
    t, p = F.col(truth_col), F.col(pred_col)
    c = pairs.agg(
        F.count_if((t == 1) & (p == 1)).alias("tp"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 0) & (p == 0)).alias("tn"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
    )

    def div(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def f1(pr: Column, rc: Column) -> Column:
        return F.when(pr + rc > 0, F.lit(2.0) * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = div(tp + tn, n)
    rows = [
        F.struct(F.lit("0").alias("class"), p0.alias("precision"), r0.alias("recall"), f1(p0, r0).alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("class"), p1.alias("precision"), r1.alias("recall"), f1(p1, r1).alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), n.alias("support")),
        F.struct(
            F.lit("macro avg").alias("class"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
            ((f1(p0, r0) + f1(p1, r1)) / 2).alias("f1"), n.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("class"), div(p0 * s0 + p1 * s1, n).alias("precision"),
            div(r0 * s0 + r1 * s1, n).alias("recall"), div(f1(p0, r0) * s0 + f1(p1, r1) * s1, n).alias("f1"),
            n.alias("support"),
        ),
    ]
    return c.select(F.explode(F.array(*rows)).alias("r")).select(
        F.col("r.class").alias("class"),
        F.col("r.precision").cast("double").alias("precision"),
        F.col("r.recall").cast("double").alias("recall"),
        F.col("r.f1").cast("double").alias("f1"),
        F.col("r.support").cast("long").alias("support"),
    )


def confusion(scored: DataFrame) -> DataFrame:
    """Accuracy and confusion counts of (label, prediction) rows."""
    t, p = F.col("label"), F.col("prediction")
    return scored.agg(
        F.count_if((t == 1) & (p == 1)).cast("long").alias("tp"),
        F.count_if((t == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((t == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((t == 1) & (p == 0)).cast("long").alias("fn"),
    ).withColumn("accuracy", (F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")))


def balanced_weights(matrix: DataFrame) -> DataFrame:
    """weight = n / (2 * n_label): the classes' weights each sum to n / 2.

    Class counts form a table of one row per class, broadcast after a size check."""
    counts = matrix.groupBy("label").agg(F.count("*").alias("_n_label"))
    n = matrix.select(F.count("*")).scalar()
    return matrix.join(broadcast_if_small(counts, 1000), "label").select(
        "user_id", "label", (n / (F.lit(2.0) * F.col("_n_label"))).alias("weight")
    )
