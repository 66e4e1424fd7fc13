"""The text operators against plain Python on small rows made up for the tests.

``ODD`` holds a null, an empty text, one without words, a very long one, repeated
rows, a repeated id and a null id.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from channelscope.llm import (
    byte_bpe, decontamination, html_text, language, license_scan, line_quality, quality_model, shingle_join,
    token_counts, warc,
)
from channelscope.llm.pre_tokens import character_kinds, pre_tokens
from channelscope.llm.vocabulary import SPLIT_PATTERN, split_at_spaces

RNG = random.Random(5)
WORDS = ["river", "stone", "Éclair", "light", "of", "the", "an", "window", "paper", "green", "12", "über", "run"]


def prose(count):
    return " ".join(RNG.choice(WORDS) + RNG.choice(["", "", ",", ".", "\n"]) for _ in range(count))


LONG = prose(20_000)
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, LONG), (5, prose(300)), (5, prose(40)), (6, "a b"), (6, "a b"), (None, prose(30))]


@pytest.fixture(scope="module")
def odd(spark):
    # ``score`` and ``n_words`` clash with names that operators add.
    return spark.createDataFrame([(i, t, "x", 7) for i, t in ODD], "doc_id long, text string, score string, n_words int")


@pytest.fixture(scope="module")
def nothing(odd):
    return odd.limit(0)


def counted(rows):
    return Counter(map(tuple, rows))


def test_language_of_held_out_texts(spark, odd, nothing):
    # Two made-up languages with different endings.
    def text(ending):
        return " ".join("".join(RNG.choice("bdgklmnprst") + RNG.choice("aeo") for _ in range(2)) + ending for _ in range(40))

    rows = [(i, text("ung" if i % 2 else "ción"), "de" if i % 2 else "es") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id < 40").union(docs.limit(1).selectExpr("1L", "null", "'fr'")))
    assert set(profiles) == {"de", "es"}
    found = language.identify_languages(docs.where("doc_id >= 40"), profiles)
    assert found.where("lang <> lang_pred").count() == 0
    blank = language.identify_languages(odd, profiles).where("text is null or trim(text) rlike '^\\\\s*$'").collect()
    assert {(r.lang_pred, r.score) for r in blank} == {("und", 0.0)} and len(blank) == 3
    assert language.learn_profiles(nothing.selectExpr("text", "text as lang")) == {}
    assert language.identify_languages(nothing, profiles).count() == 0


def test_quality_model_on_held_out_texts(spark, odd, nothing):
    rows = [(i, prose(60) if i % 3 else prose(20).upper() + "!! " * 20, int(i % 3 > 0)) for i in range(300)]
    docs = quality_model.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    model = quality_model.fit_quality(docs.where("doc_id < 200"))
    scored = quality_model.score_quality(docs.where("doc_id >= 200"), model)
    assert scored.where("predicted <> label").count() <= 2
    scores = [r.score for r in quality_model.score_quality(quality_model.with_statistics(odd), model).collect()]
    assert len(scores) == len(ODD) and all(0 <= x <= 1 for x in scores)
    unfitted = quality_model.fit_quality(docs.limit(0))
    assert {r.score for r in quality_model.score_quality(docs, unfitted).collect()} == {0.5}


def test_isotonic_means_never_fall():
    totals, counts = np.array([3.0, 1, 0, 4, 0]), np.array([4.0, 4, 0, 5, 2])
    levels = quality_model.pooled(totals, counts)
    assert list(levels) == sorted(levels) and levels[0] == pytest.approx(0.5)


def line_figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_line_figures_equal_a_plain_count(spark, odd, nothing):
    more = [(20, "one two three four five " * 3), (21, "#a | b\n#a | b\n\n$5 <b>"), (22, "x " * 30)]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    cleaned = line_quality.clean_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert counted(cleaned.collect()) == counted((i, *line_figures(t)) for i, t in ODD + more)
    assert line_quality.clean_lines(nothing).count() == 0


def test_failing_lines_go_and_texts_that_lose_much_are_rejected(spark):
    good = "This is a plain sentence about rivers, stones and the light in the window.\n" \
           "Another one follows it, and nothing in it repeats what came before."
    menu = "Home | News | Sport | Weather | Shop | Travel | More"
    rows = spark.createDataFrame([(1, f"{menu}\n{good}"), (2, f"{menu}\n{menu} | Map\nWe accept all cookies here.")], "doc_id long, text string")
    first, second = line_quality.clean_lines(rows).orderBy("doc_id").collect()
    assert (first.clean_text, first.kept) == (good, True)
    assert (second.clean_text, second.kept) == ("", False)


def test_menus_with_an_item_a_line_and_phrases_of_other_languages_go(spark):
    good = "Ein Satz steht für sich.\nUne phrase se tient seule, sans rien de plus.\nTitel ohne Punkt\nNoch ein Satz, der auf den Titel folgt."
    menu = ["Start", "News und Sport", "Wetter", "Über uns", "Kontakt"]
    texts = ["\n".join([*menu, good]), f"{good}\nAlle Rechte vorbehalten\nTous droits réservés", "\n".join([*menu[:4], good])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Four short lines are no menu yet.
    assert [r.clean_text for r in line_quality.clean_lines(rows).orderBy("doc_id").collect()] == [good, good, texts[2]]


def brute_components(docs, size=4, percent=85):
    def own(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets, names = [own(t) for _, t in docs], list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                names = [names[b] if x == names[a] else x for x in names]
    lowest = {n: min((i for (i, _), m in zip(docs, names) if m == n and i is not None), default=None) for n in names}
    return counted((i, len(s), lowest[n] if s else i) for (i, _), s, n in zip(docs, sets, names))


def test_components_equal_all_pairs(spark, odd, nothing):
    base = [prose(120).split(" ") for _ in range(4)]
    docs = list(ODD)
    for i in range(10, 130):  # near copies with up to six changed words, some of them linked in chains
        words = list(base[i % 4])
        for _ in range(RNG.randint(0, 6)):
            words[RNG.randrange(len(words))] = f"w{RNG.randint(0, 5)}"
        docs.append((i, " ".join(words)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert counted(shingle_join.similar_documents(table).collect()) == brute_components(docs)
    assert counted(shingle_join.similar_documents(table, 5, 80).collect()) == brute_components(docs, 5, 80)
    assert shingle_join.similar_documents(nothing).count() == 0


def test_corpus_drops_copies_with_a_fifth_appended(spark, tmp_path):
    words = [f"w{i}" for i in range(120)]
    rows = [(1, " ".join(words[:100])), (2, " ".join(words)), (3, " ".join(words[:70] + words[:0:-1]))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {1, 3}  # 1 and 2 share 96 of 116 shingles


def test_blocks_of_a_group_give_the_same_components(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "LONG_LIST", 2)
    monkeypatch.setattr(shingle_join, "BLOCK", 7)
    test_components_equal_all_pairs(spark, None, spark.createDataFrame([], "doc_id long, text string"))


def test_passages_equal_a_plain_search(spark, odd, nothing):
    items = [("q1", prose(30)), ("q2", "Short item"), ("q3", None), ("q4", LONG[2000:2200]), ("q1", prose(12)), (None, prose(15))]
    docs = ODD + [(30, f"x {items[0][1].upper()} y"), (31, "a short, item! here"), (32, prose(20) + " " + items[5][1])]

    def words(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())

    expected = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            terms = words(passage)
            size = min(10, len(terms))
            parts = {tuple(terms[i:i + size]) for i in range(len(terms) - size + 1)} if terms else set()
            places = [i for i in range(len(own) - size + 1) if size and tuple(own[i:i + size]) in parts]
            hit |= {i + k for i in places for k in range(size)}
            found |= {item} if places and item else set()
        expected.append((doc_id, len(own), len(hit), ",".join(sorted(found))))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_contamination(table, benchmark)
    assert counted((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in found.collect()) == counted(expected)
    assert decontamination.find_contamination(nothing, benchmark).count() == 0
    assert decontamination.find_contamination(table, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_near_passages_equal_a_plain_search(spark):
    letters = [f"w{i}" for i in range(14)]
    items = [(f"q{i}", " ".join(RNG.choices(letters, k=RNG.randint(3, 7)))) for i in range(12)]
    docs = [(i, " ".join(RNG.choices(letters, k=RNG.randint(0, 40)))) for i in range(60)]
    size, slop = 4, 1
    counts = Counter(word for _, text in docs for word in text.split())

    def near(words, phrase):
        rarest = min(range(len(phrase)), key=lambda k: (counts[phrase[k]], k))
        return any(
            all(word in words[max(0, at + k - rarest - slop):max(0, at + k - rarest + slop + 1)] for k, word in enumerate(phrase))
            for at, found in enumerate(words) if found == phrase[rarest]
        )

    def windows(text):
        words = text.split()
        return [words[i:i + size] for i in range(max(1, len(words) - size + 1))]

    expected = {i: [q for q, item in sorted(items) if any(near(text.split(), x) for x in windows(item))] for i, text in docs}
    found = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), size, slop
    )
    assert {r.doc_id: r["items"] for r in found.collect()} == expected and any(expected.values())


def test_license_automata(spark, odd):
    texts = {
        "It is licensed under the terms of the Apache License, Version 2.0.": {"apache-2.0"},
        "licensed under the Apache License 2.0": {"apache-2.0"},
        "licensed under the old Apache License 2.0": set(),
        "Copyright (c) 2020 by Some One. All rights reserved.": {"copyright-notice", "reserved"},
        "All rights are reserved": set(),
        "under CC BY terms, GNU General Public License": {"cc-by", "gpl"},
    }
    scanner = license_scan.LicenseScanner(license_scan.PHRASES, license_scan.TEMPLATES)
    assert {text: {label for _, label in scanner.scan(text)[1]} for text in texts} == texts
    assert license_scan.scan_licenses(odd).where("size(places) > 0").count() == 0


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
BSD_START = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_ADVERTS = """3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement: This product includes software
   developed by the organization.
"""
BSD_NAMES = """* Neither the name of the copyright holder nor the names of its contributors
  may be used to endorse or promote products derived from this software without
  specific prior written permission.
"""
BSD_AUTHOR = """3. The name of the author may not be used to endorse or promote products derived
   from this software without specific prior written permission.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS “AS IS”
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software
Foundation, either version 3 of the License, or (at your option) any later version."""


# The changed words are made up for the test.
@pytest.mark.parametrize("text, labels, changed", [
    (MIT_TEXT, {"mit-text"}, ("shall be included", "may be included")),
    (BSD_START + BSD_END, {"bsd-2-clause-text"}, ("must retain", "should retain")),
    (BSD_START + BSD_NAMES + BSD_END, {"bsd-3-clause-text"}, ("specific prior", "any prior")),
    (BSD_START + BSD_AUTHOR + BSD_END, {"bsd-3-clause-author-text"}, ("may not be", "may be")),
    (BSD_START + BSD_ADVERTS + BSD_NAMES + BSD_END, {"bsd-4-clause-text"}, ("must\n   display", "may display")),
    (GPL_NOTICE, {"gpl", "gpl-3.0"}, ("Public", "Private")),
    (GPL_NOTICE.replace("version 3", "version 2"), {"gpl", "gpl-2.0"}, ("Public", "Private")),
])
def test_license_texts_are_matched_whole(text, labels, changed):
    scanner = license_scan.LicenseScanner(license_scan.PHRASES, license_scan.TEMPLATES)
    assert {label for _, label in scanner.scan(f"Before it. {text} After it.")[1]} == labels
    assert changed[0] in text and scanner.scan(text.replace(*changed))[1] == []


def test_token_counts_equal_plain_dynamic_programming():
    ranks = {bytes([b]): b for b in range(256)} | {w: 256 + i for i, w in enumerate([b"ab", b"abc", b"bc", b"cab", b"aa", b"aaa"])}
    costs = token_counts.unigram_costs(ranks)

    def best(word):
        table = [0]
        for end in range(1, len(word) + 1):
            table.append(min(table[start] + costs[word[start:end]] for start in range(end) if word[start:end] in costs))
        return table[-1] % (1 << 32)

    words = ["".join(RNG.choice("abcé") for _ in range(RNG.randint(1, 12))) for _ in range(300)] + ["a" * 5000]
    assert token_counts.TokenCounter(costs).count(words) == {w: best(w.encode()) for w in words}


def small_vocabulary():
    merges = [b"th", b"the", b" th", b" the", b"er", b"iv", b"riv", b"river", b" river", b"an", b" an", b"\xc3\xa9"]
    return {bytes([b]): b for b in range(256)} | {token: 256 + i for i, token in enumerate(merges)}


def test_bpe_equals_the_library_and_round_trips(spark, odd, nothing):
    ranks = small_vocabulary()
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.decode_ids(byte_bpe.encode_texts(odd, ranks), ranks).collect()
    assert counted((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in encoded) == counted(
        (i, tuple(plain.encode_ordinary(t or "")), (t or "").encode()) for i, t in ODD
    )
    assert byte_bpe.encode_texts(nothing, ranks).count() == 0


def test_pre_tokens_equal_the_pattern():
    pieces = [*" \n\t\r\0\x1c\x85'aBéж漢٣²1.!", "  ", "\u00a0", "\u2028", "'s", "'T", "'re", "'ve", "'ll", "'m", "'d", "😀", "\u0301"]
    kinds, split = character_kinds(), regex.compile(SPLIT_PATTERN).findall
    for _ in range(2_000):
        texts = ["".join(RNG.choices(pieces, k=RNG.randint(0, 12))) for _ in range(RNG.randint(1, 5))]
        words, found = pre_tokens(texts, kinds)
        assert [[words[i] for i in text] for text in found] == [split(text) for text in texts]
        assert len(set(words)) == len(words)


def test_pre_tokens_of_a_block_take_the_memory_of_a_part():
    texts, kinds = pd.Series([LONG[i:] for i in range(40)] + [None, ""]), character_kinds()
    words, found = byte_bpe._block_words(texts, kinds)
    split = regex.compile(SPLIT_PATTERN).findall
    assert [[words[i] for i in text] for text in found] == [split(x or "") for x in texts]
    assert len(set(words)) == len(words)

    tracemalloc.start()
    byte_bpe._block_words(texts, kinds)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * sum(len(x or "") for x in texts)


@pytest.mark.parametrize("operator", [lambda docs: byte_bpe.encode_texts(docs, small_vocabulary()), shingle_join.similar_documents])
def test_long_texts_reach_python_in_small_batches(spark, nothing, operator):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    operator(nothing)
    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [batch["text"].str.len().sum()]})

    assert max(x["size"] for x in texts.mapInPandas(sizes, "size long").collect()) < 7_000_000


def test_parts_between_spaces_split_alike():
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=small_vocabulary(), special_tokens={})
    for _ in range(20_000):
        text = "".join(RNG.choice(" \n\t a'sé1!\0\x1c ") for _ in range(RNG.randint(0, 9)))
        assert [x for part in split_at_spaces(text) for x in plain.encode_ordinary(part)] == plain.encode_ordinary(text)


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://b", ""), (5, "u", "WARC/1.1\r\n\r\n\r\n"), (None, "u", "z")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w")
    found = {r.record_id: r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    assert all(r.gap_reason is None for r in found.values()) and len(found) == len(rows)
    assert (found["<urn:page:1>"].record_type, found["<urn:page:1>"].refers_to) == ("revisit", "<urn:page:2>")
    assert (found["<urn:page:3>"].record_type, found["<urn:page:4>"].record_type) == ("revisit", "response")
    assert bytes(found["<urn:page:5>"].payload) == rows[4][2].encode()


def archive_record(payload):
    return (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{payload}>\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n{payload}\r\n\r\n").encode()


@pytest.mark.parametrize("packed", [False, True])
def test_salvage_finds_records_after_damage(packed):
    # The second record is deliberately corrupted for the test.
    parts = [archive_record(x) for x in ("one", "two two two", "three")]
    parts = [gzip.compress(x) for x in parts] if packed else parts
    broken = bytes([parts[1][0] ^ 255]) + parts[1][1:-9] + b"?" * 5
    rows = list(warc.salvage(parts[0] + broken + parts[2]))
    assert [r.get("record_id") for r in rows] == ["<one>", None, "<three>"]
    assert (rows[1]["offset"], rows[1]["length"]) == (len(parts[0]), len(broken))
    assert list(warc.salvage(b"")) == []


def test_gzip_members_with_several_records_and_digests_in_hex():
    def record(name, digest):
        return archive_record(name).replace(b"Content-Length", f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Length".encode())

    sha1 = hashlib.sha1(b"one").digest()
    digests = [sha1.hex(), sha1.hex().upper(), base64.b32encode(sha1).decode().lower()]
    data = b"".join(record("one", x) for x in digests)
    assert [r.get("gap_reason") for r in warc.salvage(data)] == [None] * 3
    assert [r.get("record_id") for r in warc.salvage(gzip.compress(data) + gzip.compress(record("two", "no digest")))] == ["<one>"] * 3 + [None]
    # A member longer than the pieces it is read in, with a damaged record made up for the test.
    long = archive_record("".join(RNG.choices("0123456789abcdef", k=300_000)))
    rows = list(warc.salvage(gzip.compress(long + b"?" + data[1:] + long) + gzip.compress(long)))
    assert [("record_id" in r) for r in rows] == [True, False, True, True, True, True]


def test_page_text_without_site_template(spark):
    notice = "<div><p>We moved to a new office.</p></div>"
    rows = [(i, f"http://site.example/{i}", f"<body><nav>Menu {i}</nav>{notice}<div><h1>Title {i}</h1><p>Text&nbsp;of\n <b>pa</b>ge {i} &amp; more</div>") for i in range(6)]
    rows += [(10, None, None), (11, "x", ""), (12, "http://other.example/", notice),
             (13, "http://other.example/", "<article>In <i>it</i>.<div class='ad'>Buy</div></article><p>Out")]
    texts = dict(html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), 5).select("page_id", "text").collect())
    assert texts[3] == "Title 3 Text of page 3 & more"
    assert [texts[i] for i in (10, 11, 12, 13)] == ["", "", "We moved to a new office.", "In it."]


@pytest.mark.parametrize("page, text", [
    ('<div class="layout has-sidebar"><p>Text</div>', "Text"),
    ('<main class="with-sidebar"><p>Text</main>', "Text"),
    ('<article class="post tag-social social"><p>Text</article>', "Text"),
    ('<div class="sidebar"><ul><li>Out</ul><div id=x><article><p>Text</article></div></div>', "Text"),
    ('<p>Text<div title="class=x" class="wide Site_Footer"><ul><li>Out</ul>Out</div><b id=menu>Out</b>', "Text"),
    ('<p>Text <span class=ad>Out</span>goes on<div role="navigation">Out', "Text goes on"),
    ('<p>Text<div class="related"><aside><article>Out</article></aside></div>', "Text"),
    ('<article><p>Text</p><ol class="comment-list"><li><article class="comment-body">Out</article></ol></article>', "Text"),
    ('<main><p>Text</main><div id=comments><article>Out, and at length</article></div>', "Text"),
    ('<article>Text</article><article class="comment">Out</article><section class="related-posts"><article>Out</article></section>', "Text"),
    ('<form id=page><header>Out</header><div><p>Text</p><form>Out</form></div></form>', "Text"),
    ('<form><article>Text</article></form><form><label>Out</label></form>', "Text"),
    ('<p>Text<form><p>Your name</p></form>', "Text"),
    ('<head><meta name=x><title>Out</title><style>Out</style><p>Text', "Text"),
    ('<html><head><title>Out</title> <div>Text</div>', "Text"),
    ('<head><title>Out</title>Text', "Text"),
])
def test_only_whole_names_drop_an_element(page, text):
    assert " ".join(x for x in html_text.page_blocks(page)[0] if x) == text


def test_copies_of_a_page_are_no_template(spark):
    def page(i, words):
        return f"<body><nav>Menu {i}</nav><div><p>Made by us.</p></div><div><p>{words}</p></div>"

    rows = [(i, "http://site.example/", page(i, "One text")) for i in range(30)]
    rows += [(i, "http://site.example/", page(i, f"Text {i}")) for i in range(30, 60)]
    # On 20 of 300 pages: too few of them for a template.
    rows += [(i, "http://big.example/", page(i, f"Text {i}</p><ul><li>Quoted</ul><p>") if i < 120 else page(i, f"Text {i}")) for i in range(100, 400)]
    texts = dict(html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    assert [texts[i] for i in (0, 29, 30, 100, 399)] == ["One text", "One text", "Text 30", "Text 100 Quoted", "Text 399"]


def test_payload_digest(spark):
    found = spark.createDataFrame([("é",)], "x string").select(warc.base32_sha1("x")).first()[0]
    assert found == base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()
