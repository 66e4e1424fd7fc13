"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets of shingles that are similar enough share at least T shingles, which is
the T-occurrence problem on inverted lists.  DivideSkip (Li, Lu and Lu, 2008)
solves it by merging a set's short lists, where every answer must show up some
times, and probing the long ones by binary search for those candidates only.

Here Spark merges the short lists: each set enters those of its rarest shingles.
Sets that meet often enough form groups, and inside a group DivideSkip finds the
links.  Only the links that join two components are kept, so a large group of
near copies gives as many links as it has members.  The sets of a long list are in one
group; pairs that meet in shorter lists across groups are checked one by one.  Exact copies are one set from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.llm.components import connected_components
from channelscope.llm.hash_filter import HashFilter
from channelscope.llm.storage import bound_batches, new_folder, read_table, scratch, stored
from channelscope.llm.word_hashes import WordHasher, mixed

SHINGLE_WORDS = 4
MIN_PERCENT = 85
# Sets of a group that a task compares at once.
BLOCK = 1000
# Sets in a list from which on they are compared as a group, not pair by pair.  A pair
# is a row of some 40 bytes and a whole set some 4,000, so that 200 sets weigh about
# as much as their pairs.
LONG_LIST = 200
_BUCKETS = 1 << 18


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words make one."""
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    total = np.full(count, min(size, len(words)), np.uint64)
    for place in range(min(size, len(words))):
        total += words[place:place + count] * np.uint64(2 * place + 3)
    return np.unique(mixed(total))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def _shingle_counts(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """How many sets hold a shingle, by hash bucket: a fixed number of counts that
    order shingles from rare to common."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, total = WordHasher(), np.zeros(_BUCKETS, np.float32)
        for batch in batches:
            for words in hasher.hashes(batch["text"]):
                np.add.at(total, _bucket(shingles(words, shingle_words)), np.float32(1))
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = docs.select("text").mapInPandas(count, "total binary").rdd
    return parts.map(lambda row: np.frombuffer(row[0], np.float32)).treeAggregate(
        np.zeros(_BUCKETS, np.float32), np.add, np.add
    )


def least_shared(size: Column) -> Column:
    """Short lists in which a set must meet each set it links with."""
    return 1 + F.floor(size / 50)


def _short_lists(own: np.ndarray, counts: np.ndarray, min_percent: int) -> np.ndarray:
    """The rarest shingles of a set.  Any similar set lacks so few shingles that
    it shares ``least_shared`` of these, if it lists its own in the same order."""
    overlap = -(-min_percent * len(own) // 100)
    length = len(own) - overlap + 1 + len(own) // 50
    return own[np.argsort(counts[_bucket(own)], kind="stable")[:length]]


def shingle_sets(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (null without words), ``text_key``
    and ``rarest`` shingles of every row."""
    counts = docs.sparkSession.sparkContext.broadcast(_shingle_counts(docs, shingle_words))

    @F.pandas_udf("n_shingles long, set_id long, rarest array<long>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher, met = WordHasher(), set()
        for texts in batches:
            rows = []
            for words in hasher.hashes(texts):
                own = shingles(words, shingle_words)
                set_id = xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63) if len(own) else None
                # A task lists a set once, however many copies it meets.
                new = len(own) and set_id not in met
                rare = _short_lists(own, counts.value, min_percent).view(np.int64) if new else None
                met.add(set_id)
                rows.append((len(own), set_id, rare))
            frame = pd.DataFrame(rows, columns=["n_shingles", "set_id", "rarest"])
            yield frame.astype({"set_id": "Int64"})

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), describe("text").alias("s")).select(
        "doc_id", "text_key", "s.*"
    )


def _similar_size(a: str, b: str, min_percent: int) -> Column:
    return 100 * F.least(a, b) >= min_percent * F.greatest(a, b)


def _linked(a: np.ndarray, b: np.ndarray, probed: np.ndarray, shared: int, min_percent: int) -> bool:
    """Whether ``a`` and ``b`` are similar: ``shared`` shingles are known, those in
    ``probed`` are looked up in ``b`` by binary search."""
    places = np.minimum(np.searchsorted(b, probed), len(b) - 1)
    shared += int((b[places] == probed).sum())
    return 100 * shared >= min_percent * (len(a) + len(b) - shared)


def divide_skip_links(
    sets: list[np.ndarray], min_percent: int, sides: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links that join the components of ``sets`` (sorted arrays).

    With ``sides`` only sets of different sides are compared.
    """
    if len(sets) == 2:
        return [(0, 1)] if _linked(sets[0], sets[1], sets[0], 0, min_percent) else []
    lengths = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets)), lengths)
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, owners = every[order], owners[order]
    component = np.arange(len(sets))
    links = []
    for query, own in enumerate(sets):
        starts, ends = np.searchsorted(every, own), np.searchsorted(every, own, "right")
        by_length = np.argsort(ends - starts, kind="stable")
        needed = -(-min_percent * len(own) // 100)
        # All but needed - 1 lists are short: an answer is in one of them at least.
        short, long = by_length[:len(own) - needed + 1 + len(own) // 50], by_length[len(own) - needed + 1 + len(own) // 50:]
        merged = np.bincount(np.concatenate([owners[starts[i]:ends[i]] for i in short]), minlength=len(sets))
        merged[query:] = 0
        probed = own[long]
        least = 1 + len(own) // 50
        candidates = (merged >= least) & (component != component[query])
        if sides is not None:
            candidates &= sides != sides[query]
        for other in np.flatnonzero(candidates):
            joined = component[other] == component[query]
            if not joined and _linked(own, sets[other], probed, int(merged[other]), min_percent):
                component[component == component[other]] = component[query]
                links.append((int(other), query))
    return links


def _with_shingles(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``wanted`` (set_id, text_key, more) with the set's ``shingles``, read again
    from the texts; no text is shuffled."""
    among = docs.sparkSession.sparkContext.broadcast(HashFilter(wanted, "text_key"))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            rows = batch.iloc[among.value(batch["text_key"].to_numpy(np.int64).view(np.uint64))]
            rows = rows.drop_duplicates("text_key")
            sets = [shingles(x, shingle_words).view(np.int64) for x in hasher.hashes(rows["text"])]
            yield rows[["text_key"]].assign(shingles=pd.Series(sets, rows.index, object))

    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    found = keyed.mapInPandas(whole, "text_key long, shingles array<long>")
    return found.join(wanted, "text_key").dropDuplicates(["set_id"]).drop("text_key")


def _linked_pairs(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b, left, right) whose shingles are similar."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([
            _linked(a, b, a, 0, min_percent) for a, b in zip(
                (np.asarray(x).view(np.uint64) for x in left), (np.asarray(x).view(np.uint64) for x in right)
            )
        ], dtype=bool)

    return pairs.where(similar("left", "right")).select("a", "b")


def _group_links(members: DataFrame, min_percent: int) -> DataFrame:
    """Links inside each group of ``members`` (set_id, group_id, shingles).

    In a group of more than BLOCK sets each one first meets the group's first set, and
    those similar to it are settled by that link.  Only the others are compared with
    all: groups are dealt into blocks of about BLOCK sets, and a task compares one pair
    of blocks, never two settled ones.
    """

    def dealt_into(blocks: str) -> Column:
        return F.expr(f"cast(pmod(xxhash64(set_id), greatest({blocks}, 1)) as int)")

    def blocks_of(counted: Column) -> Column:
        return F.ceil(F.count_if(counted) / BLOCK).cast("int")

    sizes = members.groupBy("group_id").agg(blocks_of(F.lit(True)).alias("blocks")).where("blocks > 1")
    large = members.join(sizes, "group_id").withColumn("block", dealt_into("blocks"))
    first = large.where("set_id = group_id").select(
        "group_id", F.col("set_id").alias("a"), F.col("shingles").alias("left"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )
    others = large.where("set_id <> group_id").withColumnsRenamed({"set_id": "b", "shingles": "right"})
    near = stored(_linked_pairs(first.join(others, ["group_id", "block"]), min_percent), "near-first")

    settled = near.select("b").union(near.select("a")).distinct().select(F.col("b").alias("set_id"), F.lit(True).alias("settled"))
    ids = members.select("set_id", "group_id").join(settled, "set_id", "left").fillna(False, "settled")
    sizes = ids.groupBy("group_id").agg(
        blocks_of(~F.col("settled")).alias("open_blocks"), blocks_of(F.col("settled")).alias("settled_blocks")
    ).where("open_blocks > 0")
    met = F.when(F.col("settled"), 0).otherwise(F.col("settled_blocks")) + F.col("open_blocks")
    pairs = (
        ids.join(sizes, "group_id")
        .withColumn("block", F.when(F.col("settled"), F.col("open_blocks") + dealt_into("settled_blocks"))
                    .otherwise(dealt_into("open_blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
        .select("set_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.asarray(x).view(np.uint64) for x in rows["shingles"]]
        sides = rows["block"].to_numpy() if rows["low"].iat[0] != rows["high"].iat[0] else None
        ids = rows["set_id"].to_numpy()
        found = divide_skip_links(sets, min_percent, sides) if len(sets) > 1 else []
        return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype="int64")

    found = members.join(pairs, "set_id").groupBy("group_id", "low", "high").applyInPandas(compare, "a long, b long")
    return found.union(near)


def _pair_links(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    return _linked_pairs(pairs.join(left, "a").join(right, "b"), min_percent)


def _similar_sets(docs: DataFrame, rows: DataFrame, sets: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Stored links (``a``, ``b``) that join the components of similar ``sets``."""
    # Dealt by shingle once, for the lists' hubs and for the lists themselves.
    entries = rows.where("rarest is not null").select(
        F.explode("rarest").alias("shingle"), "set_id", F.col("n_shingles").alias("size")
    ).repartition("shingle")
    shared = entries.groupBy("shingle").agg(
        F.min("set_id").alias("hub"), F.max("set_id").alias("last"), F.min_by("size", "set_id").alias("hub_size"),
        (F.count("*") > LONG_LIST).alias("is_long"),
    ).where("hub <> last").drop("last")
    # Both sides grow with the documents: one plan for every size.
    lists = stored(entries.join(shared.hint("merge"), "shingle").distinct(), "short-lists")

    enough = F.col("met") >= F.least(least_shared(F.col("size")), least_shared(F.col("hub_size")))
    nearest = Window.partitionBy("set_id").orderBy(F.desc("met"), "hub")
    towards = (
        lists.where("set_id <> hub").groupBy("set_id", "size", "hub", "hub_size").agg(F.count("*").alias("met"))
        .where(enough & _similar_size("size", "hub_size", min_percent))
        .withColumn("place", F.row_number().over(nearest)).where("place = 1").select("set_id", "hub")
    )
    # All sets of a long list are one group, so that its pairs needn't be listed.
    together = lists.where("is_long and set_id <> hub").select("set_id", "hub").distinct()
    groups = stored(connected_components(towards.union(together)).toDF("set_id", "group_id"), "groups")

    grouped = lists.where("not is_long").join(groups, "set_id", "left").select(
        "shingle", "set_id", "size", F.coalesce("group_id", "set_id").alias("group_id")
    )
    a, b = grouped.alias("a"), grouped.alias("b")
    across = stored(
        a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.set_id") < F.col("b.set_id"))
               & (F.col("a.group_id") != F.col("b.group_id")) & _similar_size("a.size", "b.size", min_percent))
        .groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"),
                 F.col("a.size").alias("size"), F.col("b.size").alias("hub_size"))
        .agg(F.count("*").alias("met")).where(enough).select("a", "b"),
        "pairs",
    )
    wanted = groups.select("set_id").union(across.select("a")).union(across.select("b")).distinct()
    wanted = stored(
        sets.select("set_id", "text_key").join(wanted, "set_id").join(groups, "set_id", "left"), "wanted-sets"
    )
    whole = stored(_with_shingles(docs, wanted, shingle_words), "whole-sets")
    links = _group_links(whole.where("group_id is not null"), min_percent).union(_pair_links(across, whole, min_percent))
    return stored(links, "similar")


def similar_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Rows link when their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of ``min_percent`` (50 to 100) or more; ``component_id`` is the
    smallest doc_id that links reach.  A text without words (or null) links with
    nothing.  Repeated ids are rows of their own; a null id can link others but
    names no component.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = stored(shingle_sets(docs, shingle_words, min_percent), "shingle-sets")
    sets = rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"), F.first("n_shingles").alias("size")
    )
    path = new_folder(spark, "components")
    with scratch(spark):
        links = _similar_sets(docs, rows, sets, shingle_words, min_percent)
        found = stored(connected_components(links), "components", path)

    placed = sets.join(found, F.col("set_id") == F.col("node"), "left").select(
        F.col("set_id").alias("_set"), "first_id", F.coalesce("component", "set_id").alias("component")
    )
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(placed.join(names, "component").select("_set", "component_id"), "components")
    return rows.join(named, F.col("set_id") == F.col("_set"), "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(read_table(spark, root, "documents").select("doc_id", "text"))
