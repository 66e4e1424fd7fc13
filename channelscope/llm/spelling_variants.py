"""Groups words with their spelling variants by a permuterm index.

A word marked with a terminator is turned so that each of its places comes last in
one rotation.  Two words that differ by one replaced character then have rotations
that agree in all but their last character, and a word with a character more has one
that begins with a whole rotation of the other.  So every near word is found under a
shared prefix, and a prefix has at most one word for each character and one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.llm.storage import stored

WORD_PATTERN = "[A-Za-z\\u00C0-\\u00FF]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# How much more often than a variant its form occurs.
LEAST_RATIO = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(
    docs: DataFrame, pattern: str = WORD_PATTERN, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT
) -> DataFrame:
    """``word`` and ``n``, its occurrences in ``text``, of words that are long and
    frequent enough.  Only A to Z are lower-cased; a null text has no words."""
    words = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(pattern), F.lit(0))
    return (
        docs.select(F.explode(words).alias("word")).where(F.length("word") >= least_length)
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    )


def _rotations(word: Column) -> Column:
    """Rotations of ``word`` and its terminator, each as the ``prefix`` that near
    words share.  ``whole`` ones are all of the word; the others lack one character,
    and ``first`` tells that it doesn't repeat the one before."""
    marked = F.concat(word, F.lit("$"))

    def turned(place: Column, skipped: int) -> Column:
        """What follows ``place`` (from 1) and then what comes before it."""
        return F.concat(F.substr(marked, place + 1), F.substr(marked, F.lit(1), place - skipped))

    def lacking(place: Column) -> Column:
        repeats = F.substr(word, place, F.lit(1)) == F.substr(word, place - 1, F.lit(1))
        return F.struct(
            turned(place, 1).alias("prefix"), F.lit(False).alias("whole"), ((place == 1) | ~repeats).alias("first")
        )

    def complete(place: Column) -> Column:
        return F.struct(turned(place, 0).alias("prefix"), F.lit(True).alias("whole"), F.lit(True).alias("first"))

    places = F.sequence(F.lit(1), F.length(word))
    # The terminator itself can also be the place after which a character is missing.
    return F.concat(F.transform(places, lacking), F.transform(F.sequence(F.lit(1), F.length(word) + 1), complete))


def near_words(words: DataFrame) -> DataFrame:
    """Per row of ``words`` (distinct ``word``, ``n``): ``n_near``, how many others
    differ by one inserted, deleted or replaced character, and ``best``, the ``n``
    and ``word`` of the most frequent of them (null if none)."""
    entries = words.select("word", "n", F.explode(_rotations(F.col("word"))).alias("r")).select("word", "n", "r.*")
    member = F.struct((-F.col("n")).alias("rank"), "word", "whole", "first")
    groups = (
        entries.groupBy("prefix").agg(F.array_sort(F.collect_list(member)).alias("members"))
        .where(F.size("members") > 1)
    )

    def meets(one: Column, other: Column) -> Column:
        """Two words that lack a character differ by it.  A whole word is near one
        that lacks a character, found once however often this character repeats."""
        return (one["word"] != other["word"]) & F.when(
            one["whole"] | other["whole"], (one["whole"] != other["whole"]) & one["first"] & other["first"]
        ).otherwise(True)

    near = F.filter("members", lambda other: meets(F.col("m"), other))
    found = (
        groups.select("members", F.explode("members").alias("m"))
        .select(F.col("m.word").alias("word"), near.alias("near")).where(F.size("near") > 0)
        .groupBy("word").agg(
            F.sum(F.size("near")).alias("n_near"),
            F.min(F.struct(F.col("near")[0]["rank"].alias("rank"), F.col("near")[0]["word"].alias("word"))).alias("best"),
        )
    )
    return words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best").isNotNull(), F.struct((-F.col("best.rank")).alias("n"), "best.word")).alias("best"),
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of every row of ``forms`` (``word``, ``form``): the end
    of its chain of forms.  Each round doubles the way that all words have gone."""
    ways = forms.select("word", F.col("form").alias("root"))
    while True:
        ways = stored(ways, "word-roots")
        on = ways.select(F.col("word").alias("_word"), F.col("root").alias("further"))
        moved = ways.join(on, F.col("root") == F.col("_word"), "left")
        if moved.where("further is not null").isEmpty():
            return ways
        ways = moved.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(words: DataFrame, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """Per row of ``words`` (distinct ``word``, ``n``): its ``form``, the most
    frequent near word if that occurs ``least_ratio`` times as often (ties: the
    smallest), ``form_n``, the ``root`` that forms lead to, and ``n_near``.

    Words without such a neighbour have no form and are their own root.  Forms grow
    with every step, so no chain runs in a circle.
    """
    found = near_words(words)
    formed = stored(
        found.withColumn("is_variant", F.col("best.n") >= least_ratio * F.col("n")).select(
            "word", "n", "n_near",
            F.when(F.col("is_variant"), F.col("best.word")).alias("form"),
            F.when(F.col("is_variant"), F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
