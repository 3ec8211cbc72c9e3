"""Importance resampling against a brute-force version."""

import hashlib
import math
import re
import zlib
from collections import Counter

from corpora import documents, prose

from tessera.llm import importance


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute(docs, target, min_words, percent, buckets, longest):
    def count(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, longest)[1])

    s, t = count(d.text for d in docs), count(target)
    total_s, total_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in range(buckets)}
    out = []
    for d in docs:
        n, found = features(d.text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found)
        h = int(hashlib.sha256(f"2024:{'' if d.doc_id is None else d.doc_id}".encode()).hexdigest()[:8], 16)
        out.append([d.doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    long = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = long[: len(long) * percent // 100]
    return sorted(map(repr, [(*r, i + 1) for i, r in enumerate(drawn)] + [(*r, None) for r in out if not any(r is d for d in drawn)]))


def test_draw_equals_brute_force(spark):
    docs = documents(spark)
    target = spark.createDataFrame([(prose(3, 40),), (None,), ("Mill GATE été 7",)], "text string")
    for options in ((20, 10, 10_000, 1), (5, 50, 97, 2), (1, 100, 50, 3), (0, 1, 10, 1)):
        got = importance.importance_report(docs, target, *options)
        want = brute(docs.collect(), [r.text for r in target.collect()], *options)
        assert sorted(repr(tuple(r)) for r in got.collect()) == want


def test_drawn_documents_keep_their_columns(spark):
    docs = documents(spark)
    drawn = importance.resample(docs, docs.select("text"), min_words=10, percent=30)
    ids = importance.importance_report(docs, docs.select("text"), min_words=10, percent=30).where("rank is not null").select("doc_id")
    assert drawn.schema == docs.schema and drawn.exceptAll(docs).count() == 0
    assert sorted(drawn.select("doc_id").collect(), key=repr) == sorted(ids.collect(), key=repr)


def test_ties_and_single_keys_have_exact_places(spark):
    keys = sorted([(s % 5, s % 3, s) for s in range(101)])
    table = spark.createDataFrame(keys, "score long, doc_id long, row long").repartition(7).sortWithinPartitions("score", "doc_id", "row").cache()
    assert [importance.key_at(table, n) for n in (1, 2, 50, 100, 101)] == [keys[n - 1] for n in (1, 2, 50, 100, 101)]


def test_empty_tables(spark):
    docs = documents(spark)
    assert importance.importance_report(docs.limit(0), docs).count() == 0
    assert importance.importance_report(docs, docs.limit(0)).count() == docs.count()
