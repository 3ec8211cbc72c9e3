"""Corpus jobs (spark, data_dir) -> DataFrame over the tables documents, labels, pages and benchmark.

Each runs one operator with its production settings over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import new_version, store_path
from tessera.llm import (
    divergence,
    exact_dedup,
    html_extraction,
    importance,
    language_model,
    licences,
    mixture,
    quality,
    sentencepiece_codec,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from tessera.sources.tables import read_table


def _fold(folds: int) -> Column:
    """True for the documents that models do not learn from: one fold of `folds`."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == 2


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_extraction.extract_pages(read_table(spark, data_dir, "pages"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    return sentencepiece_codec.encode_documents(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), _fold(4))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"), _fold(7))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_report(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output shard of every document."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources by weight takes."""
    return mixture.mixture_report(read_table(spark, data_dir, "documents"))


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and its rank if it is drawn."""
    return importance.importance_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as files of token ids and returns the index of these files."""
    return token_files.write_tokens(read_table(spark, data_dir, "documents"), store_path(spark, "tokens", new_version()))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and each source's own terms."""
    return divergence.compare_sources(read_table(spark, data_dir, "documents"))
