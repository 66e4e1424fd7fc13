"""Language identification with rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams (one to three
letters, words padded with a space) by rank.  A text is ranked the same way and
gets the language whose profile is nearest by out-of-place distance: the sum of
rank differences, an n-gram missing from the profile counting as the profile's
length (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.llm.storage import id_bucket, read_table

PROFILE_LENGTH = 300
UNDETERMINED = "und"

_SPACE = 32
_LETTERS_AT_ONCE = 1_000_000


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Lower-case code of every letter by code point; a space for the rest."""
    codes = np.full(0x110000, _SPACE, np.uint64)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            codes[point] = ord(letter.lower()[0])
    return codes


def _letters(text: str) -> np.ndarray:
    """Letter codes of ``text`` with one space before, between and after words;
    empty if it has no letter."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.concatenate(([_SPACE], _letter_codes()[points], [_SPACE])).astype(np.uint64)
    blank = codes == _SPACE
    codes = codes[~blank | np.concatenate(([True], ~blank[:-1]))]
    return codes if len(codes) > 1 else codes[:0]


def _ngrams(codes: np.ndarray) -> np.ndarray:
    """Every n-gram of one to three letters as a number: 21 bits per letter."""
    pairs = (codes[:-1] << np.uint64(21)) | codes[1:]
    triples = (pairs[:-1] << np.uint64(21)) | codes[2:]
    return np.concatenate((codes[codes != _SPACE], pairs, triples))


def _ranked(grams: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The most frequent n-grams, best first; equal counts go by n-gram."""
    return grams[np.argsort(-counts, kind="stable")[:length]]


def learn_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH) -> dict[str, np.ndarray]:
    """Profiles of every language in ``labelled`` (text, lang).

    Rows without text or language teach nothing.  N-grams are counted within
    each partition first; only ``length`` n-grams per language reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting: dict[str, list[np.ndarray]] = {}

        def settle(lang: str) -> None:
            grams, counts = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            if lang in totals:
                known, before = totals[lang]
                grams, place = np.unique(np.concatenate((known, grams)), return_inverse=True)
                counts = np.bincount(place, np.concatenate((before, counts))).astype(np.int64)
            totals[lang] = grams, counts

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                waiting.setdefault(lang, []).append(_ngrams(_letters(text)))
                if sum(map(len, waiting[lang])) > _LETTERS_AT_ONCE:
                    settle(lang)
        for lang in list(waiting):
            settle(lang)
        for lang, (grams, counts) in totals.items():
            yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts})

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        labelled.select("text", "lang").dropna()
        .mapInPandas(count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= length)
        .select("lang", "rank", "gram")
        .toPandas()
    )
    return {
        lang: rows.sort_values("rank")["gram"].to_numpy(np.uint64)
        for lang, rows in top.groupby("lang")
    }


class ProfileMatcher:
    """Finds the nearest of some profiles; ties go to the first language by name."""

    def __init__(self, profiles: dict[str, np.ndarray], length: int = PROFILE_LENGTH):
        self.languages = sorted(profiles)
        self.length = length
        self.grams = np.unique(np.concatenate([profiles[x] for x in self.languages] or [np.empty(0, np.uint64)]))
        # One more column, for n-grams that are in no profile.
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), -1, np.int64)
        for row, lang in enumerate(self.languages):
            self.ranks[row, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def match(self, text: str | None) -> tuple[str, float]:
        """Language and score: 1 when all ranks agree, 0 when no n-gram is shared."""
        codes = _letters(text or "")
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0
        own = _ranked(*np.unique(_ngrams(codes), return_counts=True), self.length)
        place = np.searchsorted(self.grams, own)
        place[self.grams[np.minimum(place, len(self.grams) - 1)] != own] = len(self.grams)
        ranks = self.ranks[:, place]
        apart = np.where(ranks < 0, self.length, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        nearest = int(apart.argmin())
        return self.languages[nearest], float(1 - apart[nearest] / (self.length * len(own)))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from the whole ``text``.

    A text that is null or has no letter gets ``und`` and 0, as does every text
    when there are no profiles.  Columns of those two names are replaced.
    """
    matcher = ProfileMatcher(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def match(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([matcher.match(x) for x in texts], columns=["lang_pred", "score"])

    return (
        docs.withColumn("_language", match("text"))
        .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
        .drop("_language")
    )


def learned_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Profiles learned from the three quarters of ``docs`` not held out."""
    return learn_profiles(docs.where(id_bucket("doc_id", 4) != 2))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), learned_profiles(docs))
    return found.select("doc_id", (id_bucket("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
