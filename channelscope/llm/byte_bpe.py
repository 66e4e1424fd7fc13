"""Byte-level BPE encoding and decoding, each distinct word encoded once.

Documents are read in blocks.  A block lists its pre-tokens by position, as
numbers: the token itself where a pre-token is one, else its place in the block's
list of other words.  The words of all blocks are shuffled by word, so that each
distinct one is encoded by a single task; the ids go back to their blocks, where
the positions put them in order.  Words and positions travel packed, many to a row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm.pre_tokens import character_kinds, pre_tokens
from channelscope.llm.storage import bound_batches, read_table, stored_by
from channelscope.llm.vocabulary import SPLIT_PATTERN, read_ranks

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
BLOCK_CHARS = 6_000_000
# Characters of a block that are split into pre-tokens at once.
SPLIT_CHARS = 500_000
# Distinct words whose ids a task remembers; beyond it, it starts afresh.
WORDS_KEPT = 500_000


def _packed_numbers(numbers: np.ndarray) -> bytes:
    """Compressed; equal bytes of all numbers stand together."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return planes.reshape(4, -1).T.copy().view("<u4").ravel()


def _blocks(texts: pd.Series, most: int) -> Iterator[slice]:
    """Consecutive rows of at most ``most`` characters, or a single row."""
    start = total = 0
    for row, size in enumerate(len(x or "") for x in texts):
        if row > start and total + size > most:
            yield slice(start, row)
            start, total = row, 0
        total += size
    if len(texts):
        yield slice(start, len(texts))


def _block_words(texts: pd.Series, kinds: np.ndarray) -> tuple[list[str], list[np.ndarray]]:
    """What ``pre_tokens`` finds in ``texts``, in the memory that a part of them takes."""
    numbers: dict[str, int] = {}
    positions = []
    for rows in _blocks(texts, SPLIT_CHARS):
        words, found = pre_tokens([x or "" for x in texts.iloc[rows]], kinds)
        own = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.uint32)
        positions += [own[x] for x in found]
    return list(numbers), positions


def _listed(docs: DataFrame, ranks: dict[bytes, int], buckets: int) -> DataFrame:
    """Per document its ``positions``, and per block and hash bucket the ``words``
    that aren't tokens, with their lengths."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, character_kinds()))
    first_place = max(ranks.values()) + 1

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, kinds = shared.value
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in _blocks(batch["text"], BLOCK_CHARS):
                found, texts = _block_words(batch["text"].iloc[rows], kinds)
                coded = [word.encode() for word in found]
                places = np.array([known.get(data, -1) for data in coded], np.int64)
                others: list[list[tuple[bytes, int]]] = [[] for _ in range(buckets)]
                for number in np.flatnonzero(places < 0).tolist():
                    others[crc32(coded[number]) % buckets].append((coded[number], number))
                for bucket in others:
                    bucket.sort()
                order = [number for bucket in others for _, number in bucket]
                places[order] = np.arange(first_place, first_place + len(order))
                # Buckets without words give no row.
                filled = [bucket for bucket in range(buckets) if others[bucket]]
                words = [[data for data, _ in others[bucket]] for bucket in filled]
                yield pd.DataFrame({
                    "block": block,
                    "doc_id": batch["doc_id"].iloc[rows].astype("Int64"),
                    "positions": [_packed_numbers(places[x]) for x in texts],
                })
                yield pd.DataFrame({
                    "block": block,
                    "bucket": filled,
                    "lengths": [_packed_numbers(np.array([len(x) for x in bucket], np.uint32)) for bucket in words],
                    "words": [zstandard.compress(b"".join(bucket)) for bucket in words],
                })
                block += 1

    schema = "block long, doc_id long, positions binary, bucket int, lengths binary, words binary"
    columns = [x.split()[0] for x in schema.split(", ")]

    def whole_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in listed(batches):
            yield frame.reindex(columns=columns).astype({"doc_id": "Int64", "bucket": "Int32"}).replace({np.nan: None})

    # Dealt by block, so that positions needn't be shuffled to meet their words.
    return stored_by(docs.select("doc_id", "text").mapInPandas(whole_rows, schema), "block", buckets, "positions")


def _encoded_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``ids`` of all words of each row, and the ``counts`` of ids per word."""
    vocabulary = words.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        seen: dict[bytes, list[int]] = {}
        current = None
        for batch in batches:
            ids, counts = [], []
            for bucket, lengths, packed in zip(batch["bucket"], batch["lengths"], batch["words"]):
                if bucket != current or len(seen) > WORDS_KEPT:
                    seen, current = {}, bucket
                data, found = zstandard.decompress(packed), []
                ends = np.cumsum(_numbers(lengths)).tolist()
                for start, end in zip([0, *ends], ends):
                    word = data[start:end]
                    if word not in seen:
                        seen[word] = encoding.encode_ordinary(word.decode())
                    found.append(seen[word])
                ids.append(_packed_numbers(np.fromiter(chain.from_iterable(found), np.uint32)))
                counts.append(_packed_numbers(np.fromiter(map(len, found), np.uint32)))
            yield pd.DataFrame({"block": batch["block"], "bucket": batch["bucket"], "ids": ids, "counts": counts})

    # All rows of a bucket, and so of a word, go to one task, one after the other.
    dealt = words.repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInPandas(encode, "block long, bucket int, ids binary, counts binary")


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and token ``ids`` of the whole text of every row of ``docs``.

    Special tokens are ordinary text.  Null and empty texts have no ids; repeated
    rows and ids each give a row.
    """
    bound_batches(docs.sparkSession)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = _listed(docs, ranks, buckets)
    first_place = max(ranks.values()) + 1

    def assemble(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        words = words.sort_values("bucket")
        ids = np.concatenate([np.arange(first_place, dtype=np.uint32), *map(_numbers, words["ids"])])
        counts = np.concatenate([np.ones(first_place, np.int64), *map(_numbers, words["counts"])]).astype(np.int64)
        starts = np.cumsum(counts) - counts
        found = []
        for packed in texts["positions"]:
            places = _numbers(packed)
            sizes = counts[places]
            steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            found.append(ids[np.repeat(starts[places], sizes) + steps].astype(np.int32))
        return pd.DataFrame({"doc_id": texts["doc_id"].astype("Int64"), "ids": found})

    texts = rows.where("positions is not null").select("block", "doc_id", "positions")
    words = _encoded_words(rows.where("words is not null").select("block", "bucket", "lengths", "words"), ranks)
    return texts.groupBy("block").cogroup(words.groupBy("block")).applyInPandas(assemble, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of its ``ids``, token by token."""
    table = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([b"".join(map(table.value.__getitem__, ids.tolist())) for ids in rows], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))


def read_vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The vocabulary in ``folder``, by default the environment's ``TOKENIZER_DIR``."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def document_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = read_vocabulary(folder)
    decoded = decode_ids(encode_texts(read_table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
