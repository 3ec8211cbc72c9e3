"""Topics in words, found again in made-up texts."""

import random

import numpy as np

from tessera.operators import topics

THEMES = ["boat wave sail anchor harbour mast tide rope deck keel", "flour oven yeast crust dough butter sugar whisk bake icing",
          "pawn rook bishop castle check queen gambit opening endgame clock"]


def test_planted_topics_come_apart_again(spark):
    rng = random.Random(3)
    common = "the and of it was".split()
    rows = [(i, [rng.choice(common) if rng.random() < 0.2 else rng.choice(THEMES[i % 3 if rng.random() < 0.8 else rng.randint(0, 2)].split())
                 for _ in range(rng.randint(8, 30))]) for i in range(300)]
    texts = spark.createDataFrame([*rows, (998, []), (999, None)], "id long, tokens array<string>")
    words, shares = topics.fit_topics(texts, topics=3, seeds=(1, 2, 3))
    found = sorted(tuple(r) for r in words.collect())
    assert [r[1] for r in found] == [*range(1, 11)] * 3
    per_topic = [{w for t, _, w, _ in found if t == topic} for topic in range(3)]
    themes = [max(range(3), key=lambda k: len(words & set(THEMES[k].split()))) for words in per_topic]
    assert sorted(themes) == [0, 1, 2] and all(len(w & set(THEMES[k].split())) >= 9 for w, k in zip(per_topic, themes))
    right = sum(themes[max(range(3), key=lambda k: r.topic_shares[k])] == r.id % 3 for r in shares.collect())
    assert right > 280
    again, _ = topics.fit_topics(texts.repartition(5), topics=3, seeds=(1, 2, 3))
    assert [r[:3] for r in found] == [tuple(r)[:3] for r in sorted(again.collect())]


def test_texts_without_words_have_no_topics(spark):
    words, shares = topics.fit_topics(spark.createDataFrame([(1, [])], "id long, tokens array<string>"))
    assert words.count() == shares.count() == 0


def test_texts_are_cut_between_runs_of_words(spark, monkeypatch):
    monkeypatch.setattr(topics, "WORDS_AT_ONCE", 5)
    sizes = np.array([2, 9, 1, 3, 1, 4])
    words = np.arange(sizes.sum())
    runs = list(topics._slices(words, words, sizes))
    assert [(t.start, t.stop) for t, *_ in runs] == [(0, 1), (1, 2), (2, 5), (5, 6)]
    assert np.concatenate([w for _, w, _, _ in runs]).tolist() == words.tolist()
