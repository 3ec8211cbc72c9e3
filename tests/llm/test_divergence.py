"""Comparison of sources against a brute-force version."""

import re
from collections import Counter, defaultdict

import numpy as np
from corpora import documents

from tessera.llm import divergence


def brute(rows, least, smoothing, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        lang, source = r.lang or "", r.source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        counts[lang, source].update(words)
        held[lang].update(set(words))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        groups[None] = sum(groups.values(), Counter())
        p = {}
        for s, c in groups.items():
            total = sum(c[t] for t in kept) + smoothing * len(kept)
            p[s] = {t: 1 + 10**9 * (c[t] + smoothing) // total for t in kept}
        for s, c in groups.items():
            if s is None:
                continue
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o not in (None, s)]
            own = [(p[None][t] - p[s][t], t.encode()) for t in kept if c[t] and p[s][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_sources_compare_as_by_brute_force(spark):
    docs = documents(spark)
    rows = docs.collect()
    for least, smoothing, top, block in ((3, 5, 50, 100_000), (1, 1, 4, 5), (10_000, 5, 50, 7)):
        got = divergence.compare_sources(docs, least, smoothing, top, block).collect()
        want = brute(rows, least, smoothing, top)
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_shares_stay_exact_beyond_64_bits():
    n, total = 7 * 10**14 + 11, 9 * 10**14
    assert divergence.share(n, total, 3) == 1 + 10**9 * (n + 5) // (total + 15)


def test_galloping_search_finds_all_shared_values():
    rng = np.random.default_rng(1)
    for n, m, step in ((0, 9, 4), (1, 1, 4), (40, 5000, 3), (3000, 3500, 256)):
        a, b = (np.unique(rng.integers(0, 6000, k)) for k in (n, m))
        in_a, in_b = divergence.shared_places(a, b, step)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_empty_table(spark):
    assert divergence.compare_sources(documents(spark).limit(0)).count() == 0
