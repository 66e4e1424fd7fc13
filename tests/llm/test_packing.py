"""Documents in packed sequences, against the tokenizer itself."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from channelscope.llm import packing

RNG = random.Random(3)


@pytest.fixture(scope="module")
def vocabulary():
    return packing.read_vocabulary()


def placed_once(lengths, sequences):
    """Whether the pieces of ``sequences`` cover every document once."""
    parts = defaultdict(list)
    for row, start, length in (piece for sequence in sequences for piece in sequence):
        parts[row].append((start, length))
    for row, length in enumerate(lengths):
        at = 0
        for start, size in sorted(parts[row]):
            assert start == at and size > 0
            at += size
        assert at == length
    return True


@pytest.mark.parametrize("lengths", [
    [], [1], [2048], [5000], [700] * 500, [1100] * 333, [RNG.randint(1, 900) for _ in range(2000)],
    [int(RNG.paretovariate(0.8)) for _ in range(3000)],
])
def test_sequences_are_nearly_full(lengths):
    sequences = packing.packed(lengths, 2048)
    sizes = [sum(length for _, _, length in x) for x in sequences]
    assert placed_once(lengths, sequences) and all(0 < x <= 2048 for x in sizes)
    assert sum(2048 - x for x in sizes if x & (x - 1)) <= 0.015 * sum(lengths)


def test_differencing_gives_nearly_equal_windows():
    assert [x for x, _ in packing.near_equal_windows([8, 7, 6, 5, 4], 2)] == [14, 16]
    lengths = [RNG.randint(1, 1000) for _ in range(400)]
    windows = packing.near_equal_windows(lengths, 20)
    assert sorted(i for _, places in windows for i in places) == list(range(400))
    assert windows[-1][0] - windows[0][0] <= 5


def test_ids_equal_those_of_the_tokenizer(vocabulary):
    encoder, tokenizer = packing.TokenEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    texts = [
        "It's we'll 'RE 12,5 o'clock... «Été» Straße x\x1cy\x85z", "ΟΔΟΣ Σ ΑΣ. İstanbul é ́ 日本語、テスト 👩‍👩‍👧",
        "a<|endoftext|>b <|ENDOFTEXT|> <|", "\t\r\n", "", None, "½ ² ªº µ × ÷ _a_ a_b", " x　y﻿z",
    ]
    for text, data in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(data, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packed_documents(spark, vocabulary):
    texts = [None, "", "one two", "one two", "word " * 30_000, *(f"text {i} " * (i % 50) for i in range(300))]
    rows = [(None if i == 5 else i // 2, text, 1, "x") for i, text in enumerate(texts)]
    # ``start`` and ``ids`` clash with names of the result.
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string").coalesce(3)
    pieces = packing.pack_documents(docs, vocabulary).collect()
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = sum(len(tokenizer.encode(x or "", add_special_tokens=False).ids) + 1 for x in texts)
    assert sum(len(x.ids) // 4 for x in pieces) == expected
    sequences = defaultdict(list)
    for x in pieces:
        sequences[x.sequence_id].append((x.offset, len(x.ids) // 4))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    long = sorted((x.start, x.ids) for x in pieces if x.doc_tokens > 30_000)
    assert b"".join(ids for _, ids in long)[-4:] == np.array([packing.END_ID], "<u4").tobytes()
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0
