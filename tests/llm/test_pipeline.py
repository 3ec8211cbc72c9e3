"""The corpus pipeline from raw documents to tokens. All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
# Columns that share names with those the operators use themselves.
CLASHING = "key string, score string, fingerprint string, root string, block string, size string, shards string"
WORDS = [a + b for a in "ba ke li mo nu ra so ti".split() for b in "dan fer gol hin jus kam".split()]


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def save(spark, folder, docs, labels):
    extra = [F.lit("x").alias(c.split()[0]) for c in CLASHING.split(", ")]
    spark.createDataFrame(docs, SCHEMA).select("*", *extra).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_remove_toxic_texts_and_copies_and_keep_the_rest(spark, tmp_path):
    insult = "You are a worthless idiot. "
    texts = {i: prose(i) for i in range(200)}
    toxic = {i: prose(i) + ". " + insult + prose(i + 5000) for i in range(200, 260)}
    copies = {300: texts[1].replace(" ", "\n", 3), 301: texts[2], 302: texts[2]}
    near = {310: texts[3].upper()}
    odd = {320: None, 321: "", 322: " \t", 323: prose(323, 30_000)}
    rows = [(i, t, "en", ("a", "b", None)[i % 3], None) for i, t in (texts | toxic | copies | near | odd).items()]
    rows += [rows[5], (None, prose(999), None, None, None)]
    labels = [(i, None, int(i in toxic)) for i in [*texts, *toxic] if i % 2] + [(7, 1, None), (None, 1, 1)]
    folder = save(spark, tmp_path, rows, labels)

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for place, (name, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        path = f"{folder}/stage{place}"
        stage(spark, docs, folder).write.parquet(path)
        result = spark.read.parquet(path)
        assert result.columns == docs.columns, name
        docs = result
        kept.append(sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda i: (i is None, i)))
    clean = [*texts, *copies, *near, *odd, None]
    assert kept[0] == [*range(6), 5, *range(6, 200), *clean[200:]]
    # Null, empty and blank texts: the blank one is a single space once white space is normalised.
    assert kept[1] == [*texts, 310, 320, 322, 323, None]
    assert kept[2] == [*texts, 320, 323, None]

    result = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(result) <= set(kept[2]) and len(result) > 100
    assert all(r.text == texts[i] and r.n_tokens == len(r.tokens) for i, r in result.items() if i in texts)


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_empty_documents_give_an_empty_result(spark, tmp_path, labels):
    assert corpus_pipeline.run(spark, save(spark, tmp_path, [], labels)).count() == 0
