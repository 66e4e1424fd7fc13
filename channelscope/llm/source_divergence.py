"""How much the wording of sources differs, within each language.

Terms are counted per source, and the terms that enough documents of a language hold
are compared.  Every pair of sources is a task of its own: it merges the two sources'
sorted lists of term numbers and counts, finds the terms of the shorter list in the
longer one by galloping search, and prices the shared terms, those of one source only
and those of neither.  Lists are cut into slices of the vocabulary, so no task holds all
of it.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.llm.storage import read_table, stored

# A term needs this many documents of its language.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# A term's share of a source is a whole number of these parts; two occurrences are
# added to every count.
SCALE = 1_000_000_000
ADDED = 2

# Terms are runs of ASCII letters and of all that lies beyond ASCII: this table makes
# A to Z small and everything else blank.
_BYTES = bytes(ord(chr(x).lower()) if chr(x).isalpha() else 0x20 for x in range(128)) + bytes(range(128, 256))
_SLICE_TERMS = 1 << 16
_TERMS_AT_ONCE = 300_000


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every ``term`` of each ``lang`` and
    ``source``.  Each also has a row for the null term, with its number of documents,
    so that those without any terms aren't lost."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: dict[tuple, Counter] = defaultdict(Counter)
        holders: dict[tuple, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pd.DataFrame]:
            for (lang, source), terms in holders.items():
                yield pd.DataFrame({
                    "lang": lang, "source": source, "term": [term and term.decode() for term in terms],
                    "n": list(map(uses[lang, source].__getitem__, terms)), "docs": list(terms.values()),
                })
            uses.clear()
            holders.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = text.encode("utf-8", "replace").translate(_BYTES).split()
                uses[lang, source].update(terms)
                holders[lang, source].update({None, *terms})
            if sum(map(len, holders.values())) > _TERMS_AT_ONCE:
                yield from counted()
        yield from counted()

    filled = docs.select(*[F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("lang", "source", "text")])
    parts = filled.mapInPandas(count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share from its count ``n``; decimals keep the product exact."""
    product = F.lit(SCALE).cast("decimal(10,0)") * (n + ADDED).cast("decimal(20,0)")
    return 1 + F.call_function("div", product, (total + ADDED * terms).cast("decimal(20,0)"))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Like ``_share``, by long division in steps of a thousand, so that no product
    leaves 64 bits for totals below 9e15."""
    whole = total + ADDED * terms
    quotient, rest = np.divmod(np.asarray(counts, np.int64) + ADDED, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        quotient = quotient * 1000 + more
    return quotient + 1


def _priced(p: np.ndarray, q: np.ndarray) -> int:
    return int(((p - q) ** 2 // (p + q)).sum())


def slice_difference(a: tuple, b: tuple, terms: int, slice_terms: int) -> int:
    """Summed difference of two sources over a slice of ``slice_terms`` terms.

    A source is its sorted term numbers, their counts and its total of all terms;
    ``terms`` is the number of terms in all slices.
    """
    if len(a[0]) > len(b[0]):
        a, b = b, a
    (few, few_counts, few_total), (many, many_counts, many_total) = a, b
    p, q = shares(few_counts, few_total, terms), shares(many_counts, many_total, terms)
    no_p, no_q = shares([0], few_total, terms), shares([0], many_total, terms)
    places = np.searchsorted(many, few)
    shared = np.zeros(len(few), bool)
    inside = places < len(many)
    shared[inside] = many[places[inside]] == few[inside]
    only_many = np.ones(len(many), bool)
    only_many[places[shared]] = False
    absent = slice_terms - len(few) - int(only_many.sum())
    return (
        _priced(p[shared], q[places[shared]]) + _priced(p[~shared], no_q) + _priced(no_p, q[only_many])
        + absent * _priced(no_p, no_q)
    )


def source_differences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """What sets the sources of each language apart: ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks all other sources of the language by their difference over
    all its terms.  Part ``term`` ranks the ``top`` terms that the source uses more
    than the language as a whole.  A null text, language or source counts as empty;
    repeated rows count each; a source without terms still has its pairs.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = stored(
        counts.where("term is not null").groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents)
        .select("lang", "term", "lang_n").withColumn("number", F.monotonically_increasing_id()),
        "terms",
    )
    slice_of = F.pmod(F.xxhash64("term"), F.lit(kept.count() // _SLICE_TERMS + 1))
    slices = kept.groupBy("lang", slice_of.alias("slice")).agg(F.count("*").alias("slice_terms"), F.sum("lang_n").alias("n"))
    langs = slices.groupBy("lang").agg(F.sum("slice_terms").alias("terms"), F.sum("n").alias("lang_total"))
    used = stored(counts.where("term is not null").join(kept, ["lang", "term"]), "kept-counts")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = stored(
        counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]),
        "sources",
    )

    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    telling = used.join(sources, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q")
    ).where("p > q").select("lang", "source", "part", "item", _difference(F.col("p"), F.col("q")).alias("value"))

    lists = used.groupBy("lang", "source", slice_of.alias("slice")).agg(
        F.array_sort(F.collect_list(F.struct("number", "n"))).alias("list")
    ).select("lang", "source", "slice", "list.number", "list.n")
    sliced = stored(
        sources.join(slices.drop("n"), "lang").join(lists, ["lang", "source", "slice"], "left"), "term-lists"
    )

    @F.pandas_udf("long")
    def difference(rows: pd.DataFrame) -> pd.Series:
        nothing = np.empty(0, np.int64)
        return pd.Series([
            slice_difference(
                (nothing, nothing, total_a) if number_a is None else (number_a, n_a, total_a),
                (nothing, nothing, total_b) if number_b is None else (number_b, n_b, total_b), terms, slice_terms,
            ) for number_a, n_a, total_a, number_b, n_b, total_b, terms, slice_terms in rows.itertuples(index=False)
        ], dtype="int64")

    a, b = sliced.alias("a"), sliced.alias("b")
    fields = ["a.number", "a.n", "a.total", "b.number", "b.n", "b.total", "a.terms", "a.slice_terms"]
    task = F.struct(*[F.col(x).alias(f"f{i}") for i, x in enumerate(fields)])
    priced = a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.slice") == F.col("b.slice"))
                    & (F.col("a.source") < F.col("b.source"))).select(
        F.col("a.lang").alias("lang"), F.col("a.source").alias("one"), F.col("b.source").alias("other"),
        difference(task).alias("value"),
    ).groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    # A language without terms has no slices; its sources don't differ.
    c, d = sources.where("terms = 0").alias("c"), sources.where("terms = 0").alias("d")
    same = c.join(d, (F.col("c.lang") == F.col("d.lang")) & (F.col("c.source") < F.col("d.source"))).select(
        "c.lang", F.col("c.source").alias("one"), F.col("d.source").alias("other"), F.lit(0).cast("long").alias("value")
    )
    ways = F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")),
                   F.struct(F.col("other").alias("source"), F.col("one").alias("item")))
    pairs = priced.union(same).select("lang", F.explode(ways).alias("w"), "value").select(
        "lang", "w.source", F.lit("pair").alias("part"), "w.item", "value"
    )

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(telling.withColumn("rank", rank).where(F.col("rank") <= top))


def document_source_differences(spark: SparkSession, root: str) -> DataFrame:
    """Differences in wording between the sources of all documents."""
    return source_differences(read_table(spark, root, "documents"))
