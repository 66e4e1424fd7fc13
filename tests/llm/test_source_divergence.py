"""Differences between sources, against sums over all terms in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from channelscope.llm import source_divergence

RNG = random.Random(4)


def expected(rows, least, top):
    uses, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        words = re.findall("[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        uses[lang, source].update(words)
        langs[lang].update(words)
        docs[lang].update(set(words))
    kept = {lang: [w for w in docs[lang] if docs[lang][w] >= least] for lang in docs}

    def shares(lang, counts):
        total = sum(counts[w] for w in kept[lang]) + 2 * len(kept[lang])
        return {w: 1 + 10**9 * (counts[w] + 2) // total for w in kept[lang]}

    found = set()
    for (lang, source), counts in uses.items():
        p, q = shares(lang, counts), shares(lang, langs[lang])
        terms = [(w, (p[w] - q[w]) ** 2 // (p[w] + q[w])) for w in kept[lang] if counts[w] and p[w] > q[w]]
        pairs = []
        for (other_lang, other), other_counts in uses.items():
            if other_lang == lang and other != source:
                q = shares(lang, other_counts)
                pairs.append((other, sum((p[w] - q[w]) ** 2 // (p[w] + q[w]) for w in kept[lang])))
        for part, items, last in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:last]
            found |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return found


def test_differences_equal_sums_over_all_terms(spark, monkeypatch):
    words = ["river", "Stone", "é", "über", "paper", "green", "日本", "a", "b", "c1d"]
    rows = [
        (RNG.choice(["en", "de", None]), RNG.choice(["x", "y", "z", None]),
         " ".join(RNG.choice(words[:RNG.randint(1, 10)]) for _ in range(RNG.randint(0, 30))))
        for _ in range(200)
    ]
    rows += [("fr", "x", None), ("fr", "y", ""), ("fr", "z", "rare words"), ("en", "empty", "12 ."), ("en", "x", "green " * 99_999)]
    rows += rows[:5]
    docs = spark.createDataFrame([(*x, 1, 2) for x in rows], "lang string, source string, text string, n int, term int")
    # Small slices, so that there are several.
    monkeypatch.setattr(source_divergence, "_SLICE_TERMS", 4)
    found = source_divergence.source_differences(docs, least_documents=3, top=4).collect()
    assert {tuple(x) for x in found} == expected(rows, 3, 4) and len(found) == len(expected(rows, 3, 4))
    assert source_divergence.source_differences(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_large_counts():
    counts, total, terms = [0, 10**6, 10**12, 5 * 10**14 + 1], 10**15, 10**8
    expected = [1 + 10**9 * (x + 2) // (total + 2 * terms) for x in counts]
    assert source_divergence.shares(np.array(counts), total, terms).tolist() == expected
