"""Review topics: clusters of the reviews' text vectors, and topics that can be read as words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import TEXT_VECTOR_DIM
from tessera.operators.text import text_features
from tessera.session import ship_package


# Words listed for each topic.
TOP_WORDS = 10
# The most frequent words that topics are made of, each found in at least MIN_TEXTS texts.
VOCABULARY_SIZE = 20_000
MIN_TEXTS = 5
TEXTS_A_PARTITION = 20_000
# What each topic has in a text, and each word in a topic, before anything is counted.
TEXT_PRIOR = 0.3
WORD_PRIOR = 0.05
# How often a text's shares are improved before its words are counted.
SHARE_STEPS = 10
# Words looked at together, which bounds the memory of a task.
WORDS_AT_ONCE = 1 << 14
# Counts are added up as whole numbers of this part, so that their order does not change the sum.
UNIT = 2.0**-20
def review_topics(review_table: DataFrame, k: int = 8, seed: int = 42, dim: int = TEXT_VECTOR_DIM) -> DataFrame:
    """Topic per review (k-means cluster of its vector) and the user's most common topic.

    Returns review_id, user_id, topic, user_topic. The user's topic is an arg-max over
    partial (user, topic) counts, ties to the smaller topic.
    """
    vec = text_features(review_table.select("review_id", "user_id", "review_text"), None, "review_id", "review_text", None, "_vec", dim)
    vec = vec.withColumn("_features", array_to_vector("_vec"))
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="topic").fit(vec)
    assigned = model.transform(vec).select("review_id", "user_id", F.col("topic").cast("int"))
    per_user = assigned.groupBy("user_id", "topic").agg(F.count("*").alias("_n"))
    favourite = per_user.groupBy("user_id").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("topic").alias("t"))).getField("t").alias("user_topic")
    )
    return assigned.join(favourite, "user_id", "left").select("review_id", "user_id", "topic", "user_topic")


def _slices(words: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of neighbouring texts with about WORDS_AT_ONCE words: which texts, their words, counts and sizes."""
    ends = np.cumsum(sizes)
    first = begin = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, begin + WORDS_AT_ONCE, side="right")))
        end = int(ends[last - 1])
        yield slice(first, last), words[begin:end], counts[begin:end], sizes[first:last]
        first, begin = last, end


def _likelihood(given: np.ndarray, shares: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The probability of each word (model, word) in a text with these topic shares."""
    return sum(given[:, k] * np.repeat(shares[:, k], sizes, axis=1) for k in range(given.shape[1]))


def _topic_shares(given: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's topic shares (model, topic, text), and the probability of its words under them (model, word).

    `given` has the probability of every word of the texts in each topic (model, topic, word)."""
    starts = np.cumsum(sizes) - sizes
    shares = np.full((*given.shape[:2], len(sizes)), 1 / given.shape[1], given.dtype)
    for _ in range(SHARE_STEPS):
        parts = given * (counts / _likelihood(given, shares, sizes))[:, None]
        found = shares * np.add.reduceat(parts, starts, axis=2) + np.float32(TEXT_PRIOR)
        shares = found / found.sum(axis=1, keepdims=True)
    return shares, _likelihood(given, shares, sizes)


def _count_words(counted: DataFrame, models: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each word stands for each topic in all texts (model, topic, word), and each model's log-likelihood."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, fit = np.zeros(models.shape), np.zeros(len(models))
        flat = total.reshape(-1, models.shape[2])
        for batch in batches:
            sizes = batch["words"].value_lengths().to_numpy()
            words, counts = batch["words"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.float32)
            for _, w, c, n in _slices(words, counts, sizes):
                given = models[:, :, w]
                shares, likely = _topic_shares(given, c, n)
                parts = given * np.repeat(shares, n, axis=2) * (c / likely)[:, None]
                for row, part in zip(flat, parts.reshape(len(flat), -1)):
                    row += np.bincount(w, part, len(row))
                fit += (c * np.log(likely)).sum(axis=1, dtype=float)
        sums = np.rint(np.concatenate([total.ravel(), fit]) / UNIT).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

    per_task = counted.select("words", "counts").mapInArrow(count, "sums binary").rdd
    sums = per_task.map(lambda row: np.frombuffer(row.sums, np.int64)).treeReduce(np.add) * UNIT
    return sums[: models.size].reshape(models.shape), sums[models.size :]


def _word_probabilities(counts: np.ndarray) -> np.ndarray:
    return ((counts + WORD_PRIOR) / (counts + WORD_PRIOR).sum(axis=2, keepdims=True)).astype(np.float32)


def fit_topics(texts: DataFrame, topics: int = 4, seeds: Sequence[int] = (1, 2, 3, 4), rounds: int = 25) -> tuple[DataFrame, DataFrame]:
    """Finds topics in `texts` (id, tokens) by latent Dirichlet allocation over word counts.

    Returns the leading words (topic, rank from 1, word, weight) and each text's topic shares (id,
    topic_shares). A single start may merge two topics, so the likeliest model of several `seeds` is taken;
    all are fitted together, with one pass over all texts a round. Words that stand in fewer than MIN_TEXTS
    texts say nothing about topics and are left out. The same data gives the same topics."""
    spark = texts.sparkSession
    ship_package(spark)
    filled = texts.where(F.size("tokens") > 0).cache()
    pairs = filled.select("id", F.explode(F.array_distinct("tokens")).alias("word")).groupBy("word").count()
    known = pairs.where(F.col("count") >= MIN_TEXTS).orderBy(F.col("count").desc(), "word").limit(VOCABULARY_SIZE)
    vocabulary = [r.word for r in known.collect()]
    if not vocabulary:
        return (spark.createDataFrame([], "topic int, rank int, word string, weight double"),
                texts.select("id", F.lit(None).cast("array<double>").alias("topic_shares")).limit(0))
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="tokens", outputCol="features").transform(filled)
    vector = F.unwrap_udt("features")
    counted = vectors.select("id", vector["indices"].alias("words"), vector["values"].cast("array<float>").alias("counts"))
    counted = counted.repartition(filled.count() // TEXTS_A_PARTITION + 1, "id").sortWithinPartitions("id").cache()
    with_words = counted.where(F.size("words") > 0)

    models = _word_probabilities(np.stack([np.random.default_rng(s).gamma(100, 0.01, (topics, len(vocabulary))) for s in seeds]))
    for _ in range(rounds):
        counts, fit = _count_words(with_words, models)
        models = _word_probabilities(counts)
    best = models[[int(np.argmax(fit))]]

    @F.pandas_udf("array<double>")
    def shares_of(words: pd.Series, counts: pd.Series) -> pd.Series:
        sizes = words.str.len().to_numpy()
        shares = np.zeros((len(words), topics))
        some = np.flatnonzero(sizes)
        if len(some):
            for texts, w, c, n in _slices(np.concatenate(words.to_list()), np.concatenate(counts.to_list()), sizes[some]):
                shares[some[texts]] = _topic_shares(best[:, :, w], c, n)[0][0].T
        return pd.Series(list(shares))

    weights = [(k, word, float(p)) for k in range(topics) for word, p in zip(vocabulary, best[0, k])]
    words = spark.createDataFrame(weights, "topic int, word string, weight double")
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.col("weight").desc(), "word"))
    leading = words.select("topic", rank.alias("rank"), "word", "weight").where(F.col("rank") <= TOP_WORDS)
    return leading, counted.select("id", shares_of("words", "counts").alias("topic_shares"))
