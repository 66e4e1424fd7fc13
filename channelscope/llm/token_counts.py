"""Token counts under a unigram model, with work shared between words.

A text splits into pre-tokens.  The distinct ones of a batch go into a trie over
their bytes.  The best segmentation of a prefix doesn't depend on what follows,
so its forward score is computed once, at its trie node, for all pre-tokens that
begin with it; the node where a pre-token ends holds its number of tokens.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Iterable, Iterator
from math import log

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm.storage import read_table
from channelscope.llm.vocabulary import SPLIT_PATTERN, read_ranks, split_at_spaces

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TEXTS_PER_TRIE = 4000


# Costs are whole numbers: millionths of a negative log-probability, times this,
# plus the number of tokens.  Of equally likely segmentations the shortest wins.
_PER_MILLIONTH = 1 << 32


def unigram_costs(ranks: dict[bytes, int]) -> dict[bytes, int]:
    """Costs of tokens from their frequency ranks, by Zipf's law."""
    total = log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {
        token: round((log(rank + 1) + total) * 1e6) * _PER_MILLIONTH + 1 for token, rank in ranks.items()
    }


class TrieNode:
    """A prefix: the cost of its best segmentation, and the vocabulary entries
    still open at its end, each with the cost of what precedes it."""

    __slots__ = ("after", "cost", "open")

    def __init__(self, cost: int, still_open: list[tuple[dict, int]]):
        self.after: dict[int, TrieNode] | None = None
        self.cost = cost
        self.open = still_open


class TokenCounter:
    """Counts tokens of pre-tokens; ``costs`` must hold every single byte."""

    def __init__(self, costs: dict[bytes, int]):
        # The vocabulary by byte, a token's cost under -1 at its end.
        self.vocabulary: dict = {}
        for token, cost in costs.items():
            entry = self.vocabulary
            for byte in token:
                entry = entry.setdefault(byte, {})
            entry[-1] = cost

    def _forward(self, node: TrieNode, byte: int) -> TrieNode:
        """The prefix of ``node`` and one more byte."""
        still_open = [(longer, cost) for entry, cost in node.open if (longer := entry.get(byte))]
        still_open.append((self.vocabulary[byte], node.cost))
        return TrieNode(min([cost + entry[-1] for entry, cost in still_open if -1 in entry]), still_open)

    def count(self, pieces: Iterable[str]) -> dict[str, int]:
        """Number of tokens of each distinct pre-token."""
        root, counts, forward = TrieNode(0, []), {}, self._forward
        for piece in pieces:
            node = root
            for byte in piece.encode("utf-8", "surrogatepass"):
                after = node.after
                if after is None:
                    after = node.after = {}
                step = after.get(byte)
                if step is None:
                    step = after[byte] = forward(node, byte)
                node = step
            counts[piece] = node.cost % _PER_MILLIONTH
        return counts


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``n_pieces`` (pre-tokens) and ``n_tokens`` of the whole
    ``text``; columns of these names are replaced.  Null and empty texts have 0."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(unigram_costs(ranks))

    @F.pandas_udf("n_pieces long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        split = regex.compile(SPLIT_PATTERN).findall
        counter = TokenCounter(vocabulary.value)
        for texts in batches:
            rows = []
            gc.disable()  # a trie has many nodes and no cycles
            # A part of the batch at a time keeps the trie small.
            for start in range(0, len(texts), TEXTS_PER_TRIE):
                parts = [split_at_spaces(x or "") for x in texts[start:start + TEXTS_PER_TRIE]]
                pieces = {part: split(part) for part in set().union(*parts)}
                tokens = counter.count(set().union(*pieces.values()))
                per_part = {part: sum(map(tokens.__getitem__, found)) for part, found in pieces.items()}
                rows += [
                    (sum(map(len, map(pieces.__getitem__, x))), sum(map(per_part.__getitem__, x))) for x in parts
                ]
            gc.enable()  # the worker process may serve other jobs later
            yield pd.DataFrame(rows, columns=["n_pieces", "n_tokens"])

    return (
        docs.withColumn("_count", count("text"))
        .withColumns({"n_pieces": F.col("_count.n_pieces"), "n_tokens": F.col("_count.n_tokens")})
        .drop("_count")
    )


def document_token_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token counts of every document; ``folder`` holds the vocabulary file and
    defaults to the environment's ``TOKENIZER_DIR``."""
    ranks = read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, ranks).select("doc_id", "n_pieces", "n_tokens")
