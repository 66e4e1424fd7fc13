"""Finds benchmark passages in documents with a positional inverted index.

A phrase is a window of consecutive words of a benchmark item.  The index stores
where documents hold the rarest terms of each window, with the words around each
place.  A search shifts the lists of a window's rarest terms by their offsets in
the window, intersects them, and compares the remaining words at the places left.
Words are compared by 64-bit hash.

A near passage holds every word of a window up to ``slop`` words from its place, as
counted from the window's rarest word: words may be swapped, put in or left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm.hash_filter import HashFilter
from channelscope.llm.storage import read_table, stored
from channelscope.llm.word_hashes import PUNCTUATION, WordHasher

WINDOW = 10
# Texts whose places are found before they are passed on.
_TEXTS_AT_ONCE = 500


def _few(texts: pd.Series) -> Iterator[pd.Series]:
    """``texts`` in short pieces, so that no task holds the places of a whole batch."""
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        yield texts.iloc[start:start + _TEXTS_AT_ONCE]


def _term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` occurs in ``docs``; absent terms have no row."""
    among = docs.sparkSession.sparkContext.broadcast(HashFilter(terms, "term"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(PUNCTUATION)
        for batch in batches:
            for texts in _few(batch["text"]):
                found = np.concatenate([words[among.value(words)] for words in hasher.hashes(texts)])
                values, counts = np.unique(found, return_counts=True)
                yield pd.DataFrame({"term": values.view(np.int64), "n": counts})

    counted = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return counted.join(terms, "term", "left_semi")


def benchmark_windows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_key``, ``item_id``, ``words`` and ``windows`` of each distinct item.

    A window has its ``start`` and the offsets in the item of its two rarest terms
    in ``docs``.  Windows with a term that no document holds are left out, and so
    are items without a window.  An item shorter than ``window`` is one window.
    """

    @F.pandas_udf("array<long>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([x.view(np.int64) for x in WordHasher(PUNCTUATION).hashes(texts)], dtype=object)

    @F.pandas_udf("array<struct<start: int, rarest: int, second: int>>")
    def choose(counts: pd.Series) -> pd.Series:
        chosen = []
        for row in counts:
            length = min(window, len(row))
            parts = ((start, row[start:start + length]) for start in range(len(row) - length + 1))
            chosen.append([
                {"start": start, "rarest": start + int(order[0]), "second": start + int(order[min(1, length - 1)])}
                for start, part in parts if part.min() > 0 for order in [np.argsort(part, kind="stable")]
            ])
        return pd.Series(chosen, dtype=object)

    items = stored(
        benchmark.select("item_id", hashed("text").alias("words")).where(F.size("words") > 0).distinct()
        .withColumn("item_key", F.xxhash64("item_id", "words")),
        "items",
    )
    placed = items.select("item_key", F.posexplode("words").alias("offset", "term"))
    counts = stored(_term_counts(docs, placed.select("term").distinct()), "term-counts")
    ordered = F.array_sort(F.collect_list(F.struct("offset", F.coalesce("n", F.lit(0)).alias("n"))))
    counted = placed.join(counts, "term", "left").groupBy("item_key").agg(ordered.alias("counts"))
    windows = items.join(counted, "item_key").withColumn("windows", choose("counts.n")).drop("counts")
    return stored(windows.where(F.size("windows") > 0), "windows")


def build_index(docs: DataFrame, terms: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """A stored index of ``docs``: one row per document with ``row``, ``doc_id``,
    ``n_words`` and the ``postings`` of ``terms`` (columns ``term``, ``rarest``).

    A posting has its term and position.  Those of the rarest terms, which searches
    start from, also have the words up to ``window`` - 1 + ``slop`` before and after (0
    beyond the text); a document without any of them can't match and has no postings.
    """
    reach = window - 1 + slop
    width = 2 * reach + 1
    context = docs.sparkSession.sparkContext
    first_terms = context.broadcast(HashFilter(terms.where("rarest"), "term"))
    all_terms = context.broadcast(HashFilter(terms, "term"))

    @F.pandas_udf("n_words long, terms array<long>, positions array<long>, first array<int>, around array<long>")
    def index(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher, margin = WordHasher(PUNCTUATION), np.zeros(reach, np.uint64)
        for texts in (few for batch in batches for few in _few(batch)):
            found = []
            for words in hasher.hashes(texts):
                starts = first_terms.value(words)
                places = all_terms.value(words) if len(starts) else starts
                padded = np.concatenate((margin, words, margin)).view(np.int64)
                around = padded[starts[:, None] + np.arange(width)].ravel()
                # Which context belongs to a place, from 1; 0 for the second-rarest terms.
                first = np.where(np.isin(places, starts), np.searchsorted(starts, places) + 1, 0)
                found.append((len(words), words[places].view(np.int64), places, first.astype(np.int32), around))
            yield pd.DataFrame(found, columns=["n_words", "terms", "positions", "first", "around"])

    postings = F.transform(F.arrays_zip("i.terms", "i.positions", "i.first"), lambda p: F.struct(
        p["terms"].alias("term"), p["positions"].alias("position"),
        F.when(p["first"] > 0, F.slice("i.around", (p["first"] - 1) * width + 1, width)).alias("around"),
    ))
    return stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", index("text").alias("i"))
        .select("row", "doc_id", "i.n_words", postings.alias("postings")),
        "positional-index",
    )


def _confirmed(postings: list[dict], words: np.ndarray, windows: list[dict], window: int, slop: int) -> list[dict]:
    """Windows of one item that stand in one document, from the places where lists
    met: exact phrases, and with ``slop`` also near ones."""
    length, found = min(window, len(words)), []
    for posting in postings:
        for part in windows:
            if part["rarest"] != posting["offset"]:
                continue
            lead = window - 1 + slop - (part["rarest"] - part["start"])
            around, start = posting["around"], posting["position"] - part["rarest"] + part["start"]
            phrase = words[part["start"]:part["start"] + length]
            exact = np.array_equal(around[lead:lead + length], phrase)
            if exact or slop and all(
                word in around[max(0, place - slop):place + slop + 1] for place, word in enumerate(phrase, lead)
            ):
                found.append({"start": max(0, start), "after": start + length, "exact": exact})
    return found


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """``row``, ``item_id`` and ``matches`` (start, after, exact) of items of
    ``benchmark_windows`` that occur in documents of ``build_index``, which needs the
    same ``window`` and ``slop``.  A near match spans its window's length."""
    windows = items.select("item_key", "words", F.explode("windows").alias("w"))

    def shifted(postings: DataFrame, term: str) -> DataFrame:
        """Lists of each window's ``term``, moved to where the item would begin."""
        places = windows.select("item_key", F.col(f"w.{term}").alias("offset"), "words").distinct().select(
            "item_key", "offset", F.get("words", F.col("offset")).alias("term")
        )
        return postings.join(places, "term").withColumn("shift", F.col("position") - F.col("offset")).drop("term")

    postings = index.select("row", F.explode("postings").alias("p")).select("row", "p.*")
    second = shifted(postings.drop("around"), "second").select(
        "row", "item_key", F.explode(F.sequence(F.col("shift") - slop, F.col("shift") + slop)).alias("shift")
    )
    met = (
        shifted(postings.where("around is not null"), "rarest")
        .join(second, ["row", "item_key", "shift"], "left_semi")
        .groupBy("row", "item_key").agg(F.collect_list(F.struct("offset", "position", "around")).alias("met"))
    )

    @F.pandas_udf("array<struct<start: long, after: long, exact: boolean>>")
    def confirm(postings: pd.Series, words: pd.Series, windows: pd.Series) -> pd.Series:
        return pd.Series(
            [_confirmed(p, w, x, window, slop) for p, w, x in zip(postings, words, windows)], dtype=object
        )

    return (
        met.join(items, "item_key").select("row", "item_id", confirm("met", "words", "windows").alias("matches"))
        .where(F.size("matches") > 0)
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    benchmark phrase, or with ``slop`` inside a near passage) and ``items`` (sorted ids of
    the benchmark items found).

    Null and empty texts have no words.  Items without an id mark words but are
    not listed.
    """
    items = benchmark_windows(docs, benchmark, window)
    ranked = items.select("words", F.explode("windows").alias("w")).select(F.explode(F.array(
        F.struct(F.get("words", F.col("w.rarest")).alias("term"), F.lit(True).alias("rarest")),
        F.struct(F.get("words", F.col("w.second")).alias("term"), F.lit(False).alias("rarest")),
    )).alias("t")).select("t.*")
    terms = stored(ranked.groupBy("term").agg(F.max("rarest").alias("rarest")), "index-terms")
    index = build_index(docs, terms, window, slop)
    covered = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("matches"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda seen, m: F.struct(
            (seen["n"] + F.greatest(F.lit(0), m["after"] - F.greatest(m["start"], seen["end"]))).alias("n"),
            F.greatest(seen["end"], m["after"]).alias("end"),
        ),
        lambda seen: seen["n"],
    )
    hits = stored(
        find_passages(index, items, window, slop).groupBy(F.col("row").alias("_row")).agg(
            covered.alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
        ),
        "hits",
    )
    return index.select("row", "doc_id", "n_words").join(hits, F.col("row") == F.col("_row"), "left").select(
        "row", "doc_id", "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
