"""Finds license wording in texts with token automata built from templates.

A template is license wording in lower case with three kinds of markup:

* ``[[ ... ]]`` - optional words; they may be left out;
* ``{a|b c}`` - replaceable words; one of the alternatives stands here;
* ``{1-6}`` - replaceable text of one to six words of any kind.

Everything else is mandatory and must match word for word.  Punctuation and
case don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm.storage import read_table

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARKUP = re.compile(r"(\[\[|\]\]|\{[^}]*\})")

# Phrases that point at a license by themselves, with their labels.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

_AS_IS = "{as is|“as is”|‘as is’}"
_MIT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files [[the {software|“software”|‘software’}]] to deal in the software without restriction "
    "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
    "copies of the software and to permit persons to whom the software is furnished to do so subject to the "
    "following conditions the above copyright notice and this permission notice [[including the next paragraph]] "
    "shall be included in all copies or substantial portions of the software "
    f"the software is provided {_AS_IS} without warranty of any kind express or implied including but not limited to "
    "the warranties of merchantability fitness for a particular purpose and {noninfringement|non infringement} "
    "in no event shall {1-20} be liable for any claim damages or other liability whether in an action of contract "
    "tort or otherwise arising from out of or in connection with the software or the use or other dealings in the "
    "software"
)
# The conditions of the BSD licenses are numbered, lettered or only marked.
_BSD_START = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met "
    "[[{1|a|i}]] redistributions of source code must retain the above copyright notice this list of conditions and "
    "the following disclaimer "
    "[[{2|b|ii}]] redistributions in binary form must reproduce the above copyright notice this list of conditions "
    "and the following disclaimer in the documentation and or other materials provided with the distribution "
)
_BSD_ADVERTS = (
    "[[{3|c|iii}]] all advertising materials mentioning features or use of this software must display the following "
    "{acknowledgement|acknowledgment} this product includes software developed by {1-30} "
)
_BSD_NAMES = (
    "[[{3|4|c|d|iii|iv}]] neither the {name|names} of {1-20} nor the names of {its|their|any|other} contributors may "
    "be used to endorse or promote products derived from this software without specific prior written permission "
)
_BSD_AUTHOR = (
    "[[{3|c|iii}]] the name of {1-20} may not be used to endorse or promote products derived from this software "
    "without specific prior written permission "
)
_BSD_END = (
    f"this software is provided by {{1-20}} {_AS_IS} and any express or implied warranties including but not limited "
    "to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event "
    "shall {1-20} be liable for any direct indirect incidental special exemplary or consequential damages including "
    "but not limited to procurement of substitute goods or services loss of use data or profits or business "
    "interruption however caused and on any theory of liability whether in contract strict liability or tort "
    "including negligence or otherwise arising in any way out of the use of this software even if advised of the "
    "possibility of such damage"
)
_GPL = (
    "{licensed under|redistribute it and or modify it under} [[the terms of]] the [[gnu]] general public license "
    "[[as published by the free software foundation]] [[either]] version "
)

# Notices that name one license, and whole license texts.
TEMPLATES = {
    "apache-2.0": "licensed under [[the terms of]] the apache license [[version]] 2.0",
    "mit": "{released|licensed|distributed|available} under [[the terms of]] the mit license",
    "mit-text": _MIT,
    "bsd-2-clause-text": _BSD_START + _BSD_END,
    "bsd-3-clause-text": _BSD_START + _BSD_NAMES + _BSD_END,
    "bsd-3-clause-author-text": _BSD_START + _BSD_AUTHOR + _BSD_END,
    "bsd-4-clause-text": _BSD_START + _BSD_ADVERTS + _BSD_NAMES + _BSD_END,
    "gpl-3.0": _GPL + "3",
    "gpl-2.0": _GPL + "2",
    "cc-by-4.0": "licensed under [[a]] {cc by|creative commons attribution} [[international]] 4.0",
    "cc-by-sa-4.0": "licensed under [[a]] {cc by sa|creative commons attribution sharealike} 4.0",
    "cc-by-nc-4.0": "licensed under [[a]] {cc by nc|creative commons attribution noncommercial} 4.0",
    "copyright-notice": "copyright [[c]] {1-8} all rights reserved",
}


def words_of(text: str | None) -> list[bytes]:
    """Words in order; A to Z are lower-cased, other letters stay."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


@dataclass
class TokenAutomaton:
    """States joined by words, by any word (``None``) or by nothing (``skips``)."""

    steps: list[dict[bytes | None, set[int]]] = field(default_factory=lambda: [{}])
    skips: list[set[int]] = field(default_factory=lambda: [set()])
    end: int = 0

    @classmethod
    def compile(cls, template: str) -> TokenAutomaton:
        made = cls()
        opened: list[int] = []
        for part in _MARKUP.split(template):
            if part == "[[":
                opened.append(made.end)
            elif part == "]]":
                made.skips[opened.pop()].add(made.end)
            elif choice := re.fullmatch(r"\{(\d+)-(\d+)\}", part):
                made._add_any(int(choice[1]), int(choice[2]))
            elif part.startswith("{"):
                made._add_choice(part[1:-1].split("|"))
            else:
                made._add_words(words_of(part))
        return made

    def _state(self) -> int:
        self.steps.append({})
        self.skips.append(set())
        return len(self.steps) - 1

    def _add_words(self, words: list[bytes | None]) -> None:
        for word in words:
            after = self._state()
            self.steps[self.end].setdefault(word, set()).add(after)
            self.end = after

    def _add_any(self, least: int, most: int) -> None:
        self._add_words([None] * least)
        starts = []
        for _ in range(most - least):
            starts.append(self.end)
            self._add_words([None])
        for start in starts:
            self.skips[start].add(self.end)

    def _add_choice(self, choices: list[str]) -> None:
        start, ends = self.end, []
        for choice in choices:
            self.end = start
            self._add_words(words_of(choice))
            ends.append(self.end)
        self.end = self._state()
        for end in ends:
            self.skips[end].add(self.end)

    def _reach(self, states: set[int]) -> set[int]:
        found, todo = set(states), list(states)
        while todo:
            new = self.skips[todo.pop()] - found
            found |= new
            todo += new
        return found

    def first_words(self) -> set[bytes]:
        return {word for state in self._reach({0}) for word in self.steps[state]}

    def accepts_from(self, words: list[bytes], start: int) -> bool:
        """Whether the template stands in ``words`` from ``start`` on."""
        states = self._reach({0})
        for word in words[start:start + len(self.steps)]:
            if self.end in states:
                return True
            states = self._reach({
                after for state in states for key in (word, None) for after in self.steps[state].get(key, ())
            })
            if not states:
                return False
        return self.end in states


class LicenseScanner:
    """Runs many automata over a text, each only where its first word stands."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.phrases = set(phrases)
        self.by_first: dict[bytes, list[tuple[str, TokenAutomaton]]] = {}
        for label, template in [*phrases.items(), *templates.items()]:
            automaton = TokenAutomaton.compile(template)
            for word in automaton.first_words():
                self.by_first.setdefault(word, []).append((label, automaton))

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, str]]]:
        """Number of words, and every place (first word, label) in order."""
        words = words_of(text)
        if self.by_first.keys().isdisjoint(words):
            return len(words), []
        return len(words), [
            (place, label)
            for place, word in enumerate(words) if word in self.by_first
            for label, automaton in self.by_first[word] if automaton.accepts_from(words, place)
        ]


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
) -> DataFrame:
    """``docs`` with ``n_words`` and ``places``: every (word, label) where a
    phrase or template stands, words counted from 0.  Null texts have no words;
    columns of those two names are replaced."""
    scanner = LicenseScanner(phrases, templates)

    @F.pandas_udf("n_words long, places array<struct<word: long, label: string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [scanner.scan(x) for x in texts]
            yield pd.DataFrame({
                "n_words": [n for n, _ in found],
                "places": [[{"word": w, "label": x} for w, x in places] for _, places in found],
            })

    return (
        docs.withColumn("_scan", scan("text"))
        .withColumns({"n_words": F.col("_scan.n_words"), "places": F.col("_scan.places")})
        .drop("_scan")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document.

    The score is 1 where a whole notice or grant is found, 0.5 where only a
    phrase points at a license, else 0.
    """
    base = F.filter("places", lambda x: x["label"].isin(*PHRASES))
    found = scan_licenses(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")

    def listed(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    return found.withColumn("_base", base).select(
        "doc_id",
        "n_words",
        F.size("_base").cast("long").alias("n_base"),
        F.array_min("_base.word").alias("first_word"),
        F.array_max("_base.word").alias("last_word"),
        listed(F.col("_base")).alias("base_labels"),
        listed(F.col("places")).alias("labels"),
        F.when(F.size("places") > F.size("_base"), 1.0).when(F.size("places") > 0, 0.5).otherwise(0.0).alias("score"),
    )
