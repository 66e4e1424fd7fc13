"""Near words from the permuterm index, against a search of all pairs."""

from __future__ import annotations

import random

from channelscope.llm import spelling_variants

RNG = random.Random(8)


def near(a, b):
    """One inserted, deleted or replaced character apart."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, ratio=5):
    found = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(others, key=lambda x: (-counts[x], x)) for w, others in found.items() if others}
    forms = {w: x for w, x in best.items() if counts[x] >= ratio * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(found[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_groups_equal_a_search_of_all_pairs(spark):
    # Few letters, so that words repeat them and have many neighbours.
    counts = {"".join(RNG.choice("abé") for _ in range(RNG.randint(5, 8))): RNG.choice([1, 5, 5, 30, 900]) for _ in range(500)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(x) for x in spelling_variants.group_spellings(words).collect()} == expected(counts)


def test_forms_lead_to_the_last_one(spark):
    counts = {"aaaaaa": 1, "aaaaab": 5, "aaaabb": 25, "aaabbb": 125, "aabbbb": 625, "abbbbb": 3125, "zzzzzz": 4}
    found = spelling_variants.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {x.word: x.root for x in found.collect()} == {w: w if w[0] == "z" else "abbbbb" for w in counts}
    assert spelling_variants.group_spellings(found.select("word", "n").limit(0)).count() == 0


def test_words_of_texts(spark):
    long = "Straße " * 50_000
    rows = [(1, None), (2, ""), (3, "Window, WINDOW window"), (3, "window wInDow"), (4, "ÉCLAIR éclair " * 3), (5, long)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, word string, n int")
    assert {tuple(x) for x in spelling_variants.word_counts(docs).collect()} == {("window", 5), ("straße", 50_000)}
    assert spelling_variants.word_counts(docs, least_count=3).count() == 4
    assert spelling_variants.word_counts(docs.limit(0)).count() == 0
