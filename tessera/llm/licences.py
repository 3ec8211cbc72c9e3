"""Finds licence notices with a passage classifier that licence templates confirm.

A multinomial logistic regression over hashed word 1- to 3-grams is trained on the notices below,
in full and in parts, and on sentences that use the same words without granting anything. Such
sentences form the class "unknown". Its bar is calibrated on them: a family must be likelier than
the likeliest family of any held-out unknown sentence.

Passages are stretches of words, wherever lines break: each holds most word pairs of one notice
within STRETCH times that notice's length, and counts when the classifier finds the notice's family
in it. Of passages that overlap, the one with the most word pairs stays, then the shortest.

Of each notice so many word pairs are cues that no passage can pass the comparison without one.
They are the longest pairs, as these are the rarest elsewhere. Texts without a cue are left out at
once. Null and blank texts have no notices; an empty table gives an empty result.
Everything runs as DataFrame expressions and Spark ML stages.
"""

from __future__ import annotations

import math
import re
from itertools import groupby, pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import checkpointed

UNKNOWN = "unknown"
FEATURES = 1 << 11
TEMPLATE_SHARE = 0.6
STRETCH = 2
# Words shown on either side of a notice, as far as they are on its lines.
MARGIN = 20
# A word with all that stands before it, or what follows the last word.
PIECE = r"[^\p{L}\p{N}]*+(?:[\p{L}\p{N}][\p{L}\p{N}.-]*+|\z)"

# Notices of common licence families, in their usual wording.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction; copyright notice shall be included",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is released under the Apache 2.0 license",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation",
        "Released under the GPL license",
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "Licensed under the GNU Affero General Public License, version 3",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met",
        "Licensed under the BSD 3-Clause License",
        "Released under the 2-clause BSD license",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "Public-Domain": (
        "This work has been dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
        "Licensed under CC0 1.0 Universal Public Domain Dedication",
    ),
    "All-Rights-Reserved": ("All rights reserved.", "Copyright 2020 Example Company. All rights reserved."),
}

# Sentences that use the words of notices without granting or reserving anything.
OTHER = (
    "She lost her driving licence on the way to the station.",
    "The city issued a new license to the restaurant on Monday.",
    "He is licensed to practise medicine in three states.",
    "Copyright law was discussed at the conference.",
    "The court ruled on a copyright dispute between two publishers.",
    "The song entered the public domain last year.",
    "Poetic licence lets the author bend the facts.",
    "A fishing license is required at the lake.",
    "The plan would redistribute income between the regions.",
    "Bus drivers need a license and a clean record.",
    "The agency may revoke a license at any time.",
    "Which license should I choose for my project?",
    "Their licence to operate the mine expires in June.",
    "The garden was dedicated to the memory of the founders.",
    "The minister defended the redistribution of seats in the north.",
    "Software licensing costs rose by a tenth this year.",
    "The company licensed its patents to a rival.",
    "The team is dedicated to better public transport.",
    "Voting rights were reserved for members of the club.",
    "The gun license was denied after a second review.",
)


def cues() -> list[tuple[str, str]]:
    """Word pairs of which every passage that passes the comparison with a notice has one."""
    found = set()
    for text in (text for texts in NOTICES.values() for text in texts):
        tokens = [w.strip(".-") for w in re.findall(r"[^\W_][\w.-]*", text.lower())]
        pairs = sorted(set(pairwise(tokens)), key=lambda pair: (-len("".join(pair)), pair))
        found.update(pairs[: len(pairs) - math.ceil(len(pairs) * TEMPLATE_SHARE) + 1])
    return sorted(found)


def _cued(text: Column) -> Column:
    # Grouped by first word, so that most words of a text are passed over quickly.
    pairs = groupby(cues(), key=lambda pair: pair[0])
    starts = [rf"{re.escape(first)}[^\p{{L}}\p{{N}}]++(?:{'|'.join(re.escape(second) for _, second in group)})" for first, group in pairs]
    return F.lower(text).rlike(rf"(?<![a-z0-9])(?:{'|'.join(starts)})")


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))


def _plain(text: Column) -> Column:
    """The words of a text, one for each piece that has one."""
    return F.array_remove(F.transform(_pieces(F.lower(text)), lambda w: F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[.-]+$", "")), "")


def _grams(tokens: Column, n: int) -> Column:
    """The distinct runs of n tokens."""
    spots = F.when(F.size(tokens) >= n, F.sequence(F.lit(1), F.size(tokens) - (n - 1))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(spots, lambda i: F.concat_ws(" ", F.slice(tokens, i, n))))


def _with_grams(rows: DataFrame) -> DataFrame:
    return rows.withColumn("grams", F.concat(*[_grams(F.col("tokens"), n) for n in (1, 2, 3)]))


def train(spark: SparkSession) -> tuple[PipelineModel, float]:
    """The classifier, and the probability that a family must exceed."""
    notices = [(family, text) for family, texts in NOTICES.items() for text in texts]
    rows = spark.createDataFrame(notices + [(UNKNOWN, text) for text in OTHER], "family string, text string")
    held_out = (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held_out")
    rows = checkpointed(rows.coalesce(1).select("*", _plain(F.col("text")).alias("tokens"), held_out))
    held_out = rows.where((F.col("family") == UNKNOWN) & F.col("held_out"))
    # Parts of notices, since texts often hold only the beginning or lack it.
    size = F.size("tokens")
    parts = F.array(
        F.col("tokens"),
        F.slice("tokens", F.lit(1), F.greatest(F.lit(1), size - 1)),
        F.slice("tokens", F.when(size > 3, 2).otherwise(1), size),
    )
    training = rows.where((F.col("family") != UNKNOWN) | ~F.col("held_out")).select("family", F.explode(parts).alias("tokens"))
    model = Pipeline(
        stages=[
            StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
            HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
            LogisticRegression(maxIter=25, regParam=0.002, family="multinomial"),
        ]
    ).fit(checkpointed(_with_grams(training)))
    likeliest = classify(held_out, model).agg(F.max(F.when(F.col("found") != UNKNOWN, F.col("probability_found")))).first()[0]
    return model, max(0.5, likeliest or 0.0)


def classify(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds found (a family or "unknown") and probability_found to rows with tokens."""
    labels = next(stage for stage in model.stages if isinstance(stage, StringIndexerModel)).labels
    scored = rows.withColumn("family", F.lit(UNKNOWN)) if "family" not in rows.columns else rows
    scored = model.transform(_with_grams(scored)).withColumn("probabilities", vector_to_array("probability"))
    return scored.withColumn("probability_found", F.array_max("probabilities")).withColumn(
        "found", F.coalesce(F.get(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int")), F.lit(UNKNOWN))
    )


def passages(texts: DataFrame) -> DataFrame:
    """Stretches of `texts` (key, text) that hold most word pairs of one notice.

    Gives key, family, n_pairs (how many it holds), first and last (places of its words) and tokens."""
    notices = [(i, family, text) for i, (family, text) in enumerate((f, t) for f, texts in NOTICES.items() for t in texts)]
    known = texts.sparkSession.createDataFrame(notices, "notice int, family string, notice_text string")
    known = known.withColumn("known_tokens", _plain(F.col("notice_text"))).withColumn("known_pairs", _grams(F.col("known_tokens"), 2))
    known = known.select("notice", "family", F.size("known_tokens").alias("length"), F.size("known_pairs").alias("size"), F.explode("known_pairs").alias("pair"))
    read = texts.select("key", _plain(F.col("text")).alias("tokens"))
    following = F.slice("tokens", F.lit(2), F.size("tokens"))
    pairs = read.select("key", F.posexplode(F.zip_with("tokens", following, lambda a, b: F.concat_ws(" ", a, b))).alias("first", "pair"))
    # Places are counted in lengths of the notice, so that one window fits all notices.
    ahead = Window.partitionBy("key", "notice").orderBy(F.col("first") / F.col("length")).rangeBetween(0, STRETCH)
    hits = pairs.join(F.broadcast(known), "pair").withColumn("held", F.collect_list(F.struct("pair", "first")).over(ahead))
    hits = hits.withColumn("distinct", F.array_distinct("held.pair")).where(F.size("distinct") >= F.col("size") * TEMPLATE_SHARE)
    # A pair that comes again belongs to the next notice.
    ends = F.transform("distinct", lambda pair: F.element_at("held.first", F.array_position("held.pair", pair).cast("int")))
    found = hits.select("key", "family", F.size("distinct").alias("n_pairs"), "first", (F.array_max(ends) + 1).alias("last"))
    # Checkpointed, so that tokens are computed once and not inside later expressions.
    return checkpointed(found.join(read, "key").withColumn("tokens", F.slice("tokens", F.col("first") + 1, F.col("last") - F.col("first") + 1)))


def _apart(found: Column) -> Column:
    """The structs of `found`, in their order, that overlap none taken before."""

    def add(taken: Column, x: Column) -> Column:
        clash = F.exists(taken, lambda t: (t["first"] <= x["last"]) & (x["first"] <= t["last"]))
        return F.when(clash, taken).otherwise(F.concat(taken, F.array(x)))

    return F.aggregate(found, F.filter(found, lambda x: F.lit(False)), add)


def _shown(pieces: Column, x: Column) -> Column:
    """The line on which the passage `x` begins, and its text with the rest of its lines."""
    start = F.array_join(F.slice(pieces, F.lit(1), x["first"] + 1), "")
    before = F.array_join(F.slice(pieces, F.greatest(x["first"] + 1 - MARGIN, F.lit(1)), F.least(x["first"] + 1, F.lit(MARGIN + 1))), "")
    inside = F.array_join(F.slice(pieces, x["first"] + 2, x["last"] - x["first"]), "")
    after = F.array_join(F.slice(pieces, x["last"] + 2, F.lit(MARGIN)), "")
    return F.struct(
        (F.length(start) - F.length(F.translate(start, "\n", ""))).alias("line"),
        x["family"].alias("family"),
        x["probability"].alias("probability"),
        F.concat(F.substring_index(before, "\n", -1), inside, F.substring_index(after, "\n", 1)).alias("notice"),
    )


def find_licences(docs: DataFrame) -> DataFrame:
    """One row for each notice: doc_id, line (from 0), family, probability and the notice's text."""
    model, bar = train(docs.sparkSession)
    texts = docs.where(_cued(F.col("text"))).select(F.monotonically_increasing_id().alias("key"), "doc_id", "text")
    texts = checkpointed(texts)
    near = passages(texts).withColumnRenamed("family", "notice_family")
    found = classify(near, model).where((F.col("found") == F.col("notice_family")) & (F.col("probability_found") > bar))
    ranked = F.struct(
        (-F.col("n_pairs")).alias("rank"),
        (F.col("last") - F.col("first")).alias("length"),
        "first",
        "last",
        F.col("found").alias("family"),
        F.col("probability_found").alias("probability"),
    )
    taken = found.groupBy("key").agg(F.sort_array(F.collect_list(ranked)).alias("ranked")).select("key", _apart(F.col("ranked")).alias("taken"))
    shown = F.transform(F.array(_pieces(F.col("text"))), lambda pieces: F.transform("taken", lambda x: _shown(pieces, x)))
    return texts.join(taken, "key").select("doc_id", F.inline(F.element_at(shown, 1)))
