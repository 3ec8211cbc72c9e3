"""Corpus operators against brute force, exact round trips and small cases. All texts are made up."""

import hashlib
import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, html_extraction, language_model, licences, mixture, quality, sharding, simhash, toxicity
from tessera.llm import sentencepiece_codec as codec
from tessera.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string"
WORDS = "the river rose by noon and old mill gate stood open while rain fell on lower fields all night".split()


def prose(i: int, n: int) -> str:
    return " ".join(WORDS[(i * 7 + j * j + j // 3) % len(WORDS)] + ("" if (i + j) % 5 else str(i)) for j in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with copies, nulls, ties, a long text and columns named like results."""
    texts = [prose(i, 20 + i) for i in range(40)]
    texts += [texts[3].replace(" ", "  "), texts[3].replace(" ", "\n"), texts[3], "", None, " \t ", "ab", "AB", "x" * 3000, prose(5, 5000)]
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], None, "7", "no") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[7], None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def test_exact_groups_equal_brute_force(docs):
    texts = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in docs.collect()]
    groups = {}
    for doc_id, text in texts:
        groups.setdefault(hashlib.sha256(text.encode()).hexdigest(), []).append(doc_id)
    for bits in (1 << 28, 64):  # a filter that is full lets all rows into the shuffle
        got = rows_of(exact_dedup.duplicate_groups(docs, bits))
        assert len(got) == len(texts)
        for r in got:
            ids = groups[r["text_sha256"]]
            assert r["group_size"] == len(ids) and r["keep_id"] == min((i for i in ids if i is not None), default=None)
        assert sum(r["kept"] for r in got) == len(groups)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_components_join_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 102), (102, 101), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs):
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    got = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in rows_of(simhash.near_duplicates(docs))}
    assert set(got) == {(i, f"{brute_fingerprint(t):016x}") for i, t in texts}
    assert simhash.drop_near_duplicates(docs).count() == len({c for c in got.values()})


def test_links_of_long_lists_join_the_same_groups(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 6)
    values = {int(b) ^ (1 << int(rng.integers(63))) ^ (1 << int(rng.integers(63))) for b in base for _ in range(40)}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")

    def groups():
        got = {r.node: r.root for r in components(simhash.links(table)).collect()}
        return {v: got.get(v, v) for v in values}

    root = {v: v for v in values}
    for _ in range(len(values)):
        new = {a: min(root[b] for b in values if (a ^ b).bit_count() <= 2) for a in values}
        if new == root:
            break
        root = new
    assert groups() == root
    monkeypatch.setattr(simhash, "LIST_LIMIT", 1)
    assert groups() == root


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_counts_and_probabilities(docs, order):
    held_out = F.col("doc_id") % 4 == 2
    got = rows_of(language_model.score_texts(docs, held_out, 4000, order))

    def read(t):
        return [None, *re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]

    data = [(r.doc_id, read(r.text), r.doc_id is not None and r.doc_id % 4 == 2) for r in docs.collect()]
    # Runs that end at a token of the text; the end before a text is the first word of its runs.
    seen = Counter(tuple(ws[i - k : i + 1]) for _, ws, out in data if not out for i in range(1, len(ws)) for k in range(min(i + 1, order)))
    words = {run: c for run, c in seen.items() if len(run) == 1}
    n, once = sum(words.values()), sum(c == 1 for c in words.values())
    unknown = min(max(once, 1), 0.5 * n + 1) / (n + 1)

    def chance(state, w):
        if not state:
            return (1 - unknown) * seen[(w,)] / n if seen[(w,)] else unknown
        shorter = chance(state[1:], w)
        return (seen[(*state, w)] + language_model.PRIOR * shorter) / (seen[state] + language_model.PRIOR)

    want = []
    for doc_id, ws, out in data:
        base = sum(math.log10((seen[(w,)] + 1) / (n + len(words) + 1)) for w in ws[1:])
        score = sum(math.log10(chance(tuple(ws[max(0, i - order + 1) : i]), ws[i])) for i in range(1, len(ws)))
        want.append((doc_id or -1, out, len(ws) - 1, sum(seen[(w,)] > 0 for w in ws[1:]), n, round(base, 4), round(score, 4)))
    assert sorted((r["doc_id"] or -1, r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4), round(r["score"], 4)) for r in got) == sorted(want)


def test_tokens_equal_the_library_and_decode_to_the_text(docs):
    path = f"{codec.os.environ['TOKENIZER_DIR']}/{codec.MODEL}"
    library, pieces = sentencepiece.SentencePieceProcessor(model_file=path), codec.load_pieces(path)
    texts = ["", " ", "  x  y ", "a\n\tb", "ﬁ é 漢字かな 😀😀 " + "a" * 50, "z" * 300 + " é", "<s> <0x0A>\x00"]
    for text, ids in zip(texts, codec.encode_texts(texts, pieces, {})):
        assert ids.tolist() == library.encode(text) and codec.decode_ids(ids, pieces.texts) == text
    got = {(r["doc_id"], r["text"]): r["tokens"] for r in rows_of(codec.encode_documents(docs))}
    assert got == {(r.doc_id, r.text): None if r.text is None else library.encode(r.text) for r in docs.collect()}


def test_quality_counts_equal_brute_force(docs):
    def counts(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text), len(lines) - len(set(lines)), len(repeated)

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = rows_of(quality.quality_report(docs))
    assert Counter((r["doc_id"], *(r[n] for n in names)) for r in got) == Counter((r.doc_id, *counts(r.text)) for r in docs.collect())
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_quality_limits_follow_the_group(spark):
    plain = [(i, prose(i, 60), "en", "notes") for i in range(30)]
    tables = [(100 + i, " | ".join(prose(i, 60).split()), "en", "tables") for i in range(300)]
    stray = [(500, " | ".join(prose(9, 60).split()), "en", "notes")]
    plain += [(1000 + i, prose(i, 61), "en", "notes") for i in range(300)]
    frame = spark.createDataFrame(plain + tables + stray, "doc_id long, text string, lang string, source string")
    dropped = {r.doc_id for r in quality.quality_report(frame).where("not kept and not base_failed").collect()}
    assert dropped == {500}


def test_quality_verdicts_do_not_depend_on_the_size_of_the_group(spark):
    plain = [(i, prose(i, 60), "en", "notes") for i in range(330)]
    for size in (200, 199, 20, 2, 1):
        tables = [(1000 + i, " | ".join(prose(i, 60).split()), "en", "tables") for i in range(size)]
        frame = spark.createDataFrame(plain + tables, "doc_id long, text string, lang string, source string")
        assert {r.doc_id for r in quality.quality_report(frame).where("not kept and not base_failed").collect()} == set()


def test_targets_share_all_words_and_stop_at_three_times(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 5), ("c", 500), ("d", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixture.source_targets(sizes).collect()}
    assert got["a"] == 30 and got[None] == 15 and got["d"] == 0
    assert got["b"] == pytest.approx(588) and got["c"] == pytest.approx(882)


def test_mixture_nears_its_targets(spark):
    rows = [(i, prose(i, 5 + i % 50), f"s{i % 4}") for i in range(1200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mixture.mixture_report(frame)
    first, again = sorted(report.collect()), sorted(mixture.mixture_report(frame.repartition(5)).collect())
    assert first == again and all(r.taken <= 3 * r.size for r in first)
    for r in report.join(frame, "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.01)
    assert mixture.mix(frame).count() == sum(len(r.shards) for r in first)


def test_quotas_split_exactly(spark):
    quotas = {1: 50, 2: 0, 3: 7, 4: 200}
    rows = mixture.split_quotas(spark.createDataFrame(list(quotas.items()), "place int, quota long"), 3).collect()
    assert {p: sum(r.quota for r in rows if r.place == p) for p in quotas} == quotas
    shards = Counter()
    for r in rows:
        shards[r.shard] += r.quota
    assert max(shards.values()) - min(shards.values()) <= 1


def test_shards_fit_and_only_full_buckets_split(docs):
    got = rows_of(sharding.assign_shards(docs, 4000))
    assert len(got) == docs.count()
    for shard in {r["shard"] for r in got}:
        rows = [r for r in got if r["shard"] == shard]
        assert sum(r["bytes"] for r in rows) == rows[0]["shard_bytes"] and (rows[0]["shard_bytes"] <= 4000 or len(rows) == 1)
        assert not any(other != shard and other.startswith(shard) for other in {r["shard"] for r in got})


def test_licences_need_a_notice(spark):
    texts = ["Once.\nReleased under the MIT License.\nEnd", "He lost his driving license in March.", "All rights reserved.", None, "",
             "Licensed under CC BY-NC 4.0.", "Copyright disputes fill the public domain of gossip."]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.family) for r in found} == {(0, 1, "MIT"), (2, 0, "All-Rights-Reserved"), (5, 0, "CC-BY-NC")}


MIT_TEXT = """MIT License

Copyright (c) 2020 Example Company

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""


def test_licences_are_found_across_and_inside_lines(spark):
    long_line = f"{prose(1, 3000)} Released under the MIT License. {prose(2, 3000)}"
    twice = "All rights reserved.\nAll rights reserved."
    texts = [MIT_TEXT, BSD_TEXT, f"import os\n{GPL_HEADER}", long_line, twice]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [
        (0, 4, "MIT"), (1, 0, "BSD"), (2, 1, "GPL"), (3, 0, "MIT"), (4, 0, "All-Rights-Reserved"), (4, 1, "All-Rights-Reserved"),
    ]
    notices = {r.doc_id: r.notice for r in found}
    assert notices[1] == BSD_TEXT.strip() and "Released under the MIT License." in notices[3] and len(notices[3]) < 400


def test_licences_need_no_particular_word(spark):
    texts = ["Published under CC BY 4.0.", "Available under CC BY-SA 4.0", "The account was published under her name."]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.family) for r in found} == {(0, "CC-BY"), (1, "CC-BY-SA")}


def test_toxicity_learns_word_beginnings_and_generalises(spark):
    # "grolb" is an invented insult with changing endings.
    rows = [(i, prose(i, 30) + (f" you grolb{chr(97 + i % 20)}x {prose(i + 1, 5)}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held_out = F.col("doc_id") % 4 == 2
    got = toxicity.score_toxicity(frame, frame.select("doc_id", "toxic"), held_out).join(frame.select("doc_id", "toxic"), "doc_id").collect()
    assert all(r.predicted == r.toxic for r in got)


def test_clauses_are_read_in_context():
    lexicon = toxicity.Lexicon(set())
    alone, aimed, denied, reported = (
        toxicity.events(t, lexicon).tolist() for t in ("an idiot", "you idiot", "you are not an idiot", "he said you idiot")
    )
    assert len({tuple(x) for x in (alone, aimed, denied, reported)}) == 4
    assert toxicity.events("you. idiot", lexicon).tolist() == alone and not toxicity.events(None, lexicon).any()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two\n <b>th</b>ree<p>Four</article><footer>End</footer>", "A & B\n\nOne two three\n\nFour"),
        ("<main><p title='a>b'>Yes.</p><script>if (a<b) {}</script><!-- <p>no</p> --><p>Also</p></main><div class='comments'><p>I like it.</p></div>", "Yes.\n\nAlso"),
        ("<article><p>One <svg class='icon' href=\"a>b\" />two.</p><p>Three<svg/>.</p><svg><text>no</text></svg><p>Four.</p></article>", "One two.\n\nThree.\n\nFour."),
        *[(f"<article><p>One.</p>{broken}<p>Two.</p></article><footer>End</footer>", "One.\n\nTwo.")
          for broken in ("<!-->", "<!--->", "<!-- x --!>", "<object data='a'>", "<noscript>", "<svg><svg><text>a</text></svg><text>b</text></svg>",
                         "<object><object>a</object>b</object>", "<div class='notice'>Closed on Monday.</div>")],
        (f"<table><tr><td><a>Home</a> <a>News</a></td><td><h1>Rain</h1><p>{prose(1, 40)}.</p></td></tr></table>", f"Rain\n\n{prose(1, 40)}."),
    ],
)
def test_articles_come_without_their_surroundings(html, text):
    assert html_extraction.main_text(html, html_extraction.default_field()) == text


def test_pages_of_a_table(spark):
    article = "<nav><a>Home</a></nav><article>{}</article><footer>End</footer>"
    paragraphs = "".join(f"<p>{prose(i, 30)}.</p>" for i in range(3000))
    rows = [(1, "u", None), (2, "u", ""), (3, None, article.format("<p>Rain.</p>")), (3, None, article.format("<p>Rain.</p>")), (4, "v", article.format(paragraphs))]
    pages = spark.createDataFrame([(*r, "x", 7) for r in rows], "page_id long, url string, html string, text string, n_chars int")
    got = sorted(tuple(r) for r in html_extraction.extract_pages(pages).fillna("", ["url"]).collect())
    long = "\n\n".join(f"{prose(i, 30)}." for i in range(3000))
    assert got == [(1, "u", "", 0), (2, "u", "", 0), (3, "", "Rain.", 5), (3, "", "Rain.", 5), (4, "v", long, len(long))]
    assert html_extraction.extract_pages(pages.limit(0)).count() == 0


def test_page_labels_are_the_likeliest():
    field = html_extraction.default_field()
    page = html_extraction.blocks("<div>Menu</div><div class='content'><p>Rain fell.</p><ul><li>x</li></ul></div><footer>End</footer>")
    scores = html_extraction._scores(page, field, {})
    def total(labels):
        agree = sum(field.agree[a.parent == b.parent] for (a, x), (b, y) in pairwise(zip(page, labels)) if x == y)
        return sum(s for s, label in zip(scores, labels) if label) + agree
    options = [[bool(i >> k & 1) for k in range(len(page))] for i in range(1 << len(page))]
    assert html_extraction.decode(page, field, {}) == max(options, key=total)


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    never = F.lit(False)
    for result in (
        exact_dedup.duplicate_groups(empty), exact_dedup.drop_duplicates(empty), simhash.near_duplicates(empty),
        simhash.drop_near_duplicates(empty), language_model.score_texts(empty, never), codec.encode_documents(empty),
        quality.quality_report(empty), mixture.mixture_report(empty), mixture.mix(empty), sharding.assign_shards(empty),
        licences.find_licences(empty), toxicity.score_toxicity(empty, labels, never), toxicity.drop_toxic(empty, labels),
    ):
        assert result.count() == 0
