"""Packs documents into token sequences of a fixed capacity with little padding.

Texts longer than a sequence are cut into full ones; what is left of them, and all
shorter texts, are shared out over windows by multiway differencing (Karmarkar and
Karp, 1982).  It merges the two partial partitions whose windows differ most, the
full windows of one with the empty ones of the other, until one partition is left
with windows of nearly equal length.  A window over capacity makes the number of
windows rise.

Each task packs its documents in groups of a bounded number of tokens, so nothing is
shuffled and a rerun of a lost task gives the same sequences.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from bisect import insort
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from channelscope.llm.storage import read_table

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 2048
# Follows the ids of every document.
END_ID = 1
# Windows that a task fills together.
GROUP_WINDOWS = 1000
# Share of the space in windows that may stay empty before documents are cut.
MOST_ROOM = 0.01
_KNOWN_WORDS = 600_000

# A window: its length and the pieces in it.
Window = tuple[int, list[int]]
# A part of a document: its row in the group, the first id and the number of ids.
Piece = tuple[int, int, int]


# Parts of a word in Latin letters that the vocabulary encodes on their own.  Which
# other characters are letters depends on the version of Unicode.
_LAST_LATIN = "\u024f"
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: its own
    Latin-1 character if that can be seen, else the next one from U+0100."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    others = (chr(x) for x in count(0x100))
    return {byte: chr(byte) if byte in seen else next(others) for byte in range(256)}


class TokenEncoder:
    """Ids of texts as packed little-endian 32-bit numbers; each distinct word is
    encoded once.  White space always ends a token of the vocabulary, so the words
    of a text have the ids that the whole text has."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        if part not in self.parts:
            plain = part.isascii() and part.isalpha()
            letters = part if plain else part.encode().decode("latin-1").translate(self.letters)
            self.parts[part] = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        return self.parts[part]

    def _word(self, word: str) -> bytes:
        if max(word) > _LAST_LATIN:
            return self._whole(word)
        return self._part(word) if word.isalpha() else b"".join(map(self._part, _PARTS.findall(word)))

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        for text in texts:
            text = text or ""
            if "<|" in text:  # may hold special tokens
                yield self._whole(text)
                continue
            # A capital sigma has one small form here, also at the end of a word.
            lower = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
            words = lower.encode("utf-8", "replace").split()
            if len(self.words) > _KNOWN_WORDS:
                self.words.clear()
                self.parts.clear()
            for word in set(words).difference(self.words):
                self.words[word] = self._word(word.decode())
            yield b"".join(map(self.words.__getitem__, words))


def _merged(a: list[Window], b: list[Window], number: int) -> list[Window]:
    """Two partitions, shortest window first, as one: the longest windows of each
    stay alone or meet the shortest of the other."""
    if len(b) > 1:
        both = max(0, len(a) + len(b) - number)
        met = [(x + y, i + j) for (x, i), (y, j) in zip(a[:both], reversed(b[:both]))]
        return sorted(met + a[both:] + b[both:])
    length, pieces = b[0]
    if len(a) == number:
        shortest = a.pop(0)
        length, pieces = length + shortest[0], shortest[1] + pieces
    insort(a, (length, pieces))
    return a


def near_equal_windows(lengths: Sequence[int], number: int) -> list[Window]:
    """``lengths`` shared out over ``number`` windows at most, shortest window first."""
    # The partition whose longest and shortest window differ most comes first.
    partitions = [(-length, place, [(length, [place])]) for place, length in enumerate(lengths)]
    heapify(partitions)
    while len(partitions) > 1:
        (_, place, a), (_, _, b) = heappop(partitions), heappop(partitions)
        merged = _merged(a, b, number) if len(a) >= len(b) else _merged(b, a, number)
        shortest = merged[0][0] if len(merged) == number else 0
        heappush(partitions, (shortest - merged[-1][0], place, merged))
    return partitions[0][2] if partitions else []


def balanced_windows(lengths: Sequence[int], capacity: int, most_room: float = MOST_ROOM) -> list[list[int]]:
    """Places in ``lengths`` by window, in as few windows as hold them.

    While a window exceeds ``capacity`` their number rises, until ``most_room`` of
    the windows' space would stay empty; then some windows are left too long.
    """
    total = sum(lengths)
    number = -(-total // capacity)
    while True:
        windows = near_equal_windows(lengths, number)
        excess = sum(max(0, length - capacity) for length, _ in windows)
        number += -(-excess // capacity)
        if not excess or number * capacity * (1 - most_room) > total:
            return [pieces for _, pieces in windows]


def _taken(pieces: list[Piece], wanted: int) -> list[Piece]:
    """``wanted`` ids off the end of ``pieces``, the last of them cut if need be."""
    taken = []
    while wanted > 0 and pieces:
        row, start, length = pieces.pop()
        if length > wanted:
            pieces.append((row, start, length - wanted))
            start, length = start + length - wanted, wanted
        taken.append((row, start, length))
        wanted -= length
    return taken


def _length(pieces: list[Piece]) -> int:
    return sum(length for _, _, length in pieces)


def packed(lengths: Sequence[int], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces that hold documents of these ``lengths`` once.

    All sequences are about full but for a few whose lengths are powers of two,
    which need no padding: they take what would fill a window only partly.
    """
    full, rest = [], []
    for row, length in enumerate(lengths):
        cut = length - length % capacity
        full += [[(row, start, capacity)] for start in range(0, cut, capacity)]
        if length > cut:
            rest.append((row, cut, length - cut))
    rest.sort(key=lambda piece: piece[2])
    number, over = divmod(_length(rest), capacity)
    # One id of room per window lets nearly equal windows stay within capacity.
    more, over = divmod(over + number, capacity)
    sizes = [capacity] * more + [1 << bit for bit in reversed(range(over.bit_length())) if over >> bit & 1]
    full += [_taken(rest, size) for size in sizes if rest]
    windows = [[rest[i] for i in window] for window in balanced_windows([x[2] for x in rest], capacity)]
    # What the last windows have too much goes where there is room.
    excess = [piece for window in windows for piece in _taken(window, _length(window) - capacity)]
    for window in windows:
        window += _taken(excess, capacity - _length(window))
    return full + windows


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every row of ``docs`` (``doc_id``, ``text``) in sequences of at
    most ``capacity`` tokens.

    Per piece: ``doc_id``, ``start`` (the document's tokens before it), ``ids``
    (little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence.  ``vocabulary`` is the text of a tokenizer file.  A document is
    its text's ids and an end id, so null and empty texts have one token.  Repeated
    rows are packed each; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([END_ID], "<u4").tobytes()

    def sequences(rows: list[tuple[int, bytes]], first: int) -> pd.DataFrame:
        found = []
        for number, pieces in enumerate(packed([len(data) // 4 for _, data in rows], capacity), first):
            offset = 0
            for row, start, length in pieces:
                doc_id, data = rows[row]
                found.append((doc_id, start, data[4 * start:4 * (start + length)], len(data) // 4, number, offset))
                offset += length
        columns = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        return pd.DataFrame(found, columns=columns).astype({"doc_id": "Int64"})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TokenEncoder(shared.value)
        next_id = TaskContext.get().partitionId() << 32
        rows, size = [], 0
        for batch in batches:
            ids = batch["doc_id"].astype("Int64")
            for doc_id, data in zip(ids, encoder.encode(batch["text"])):
                rows.append((doc_id, data + end))
                size += len(data) // 4 + 1
                if size >= GROUP_WINDOWS * capacity:
                    group = sequences(rows, next_id)
                    yield group
                    next_id, rows, size = int(group["sequence_id"].iloc[-1]) + 1, [], 0
        if rows:
            yield sequences(rows, next_id)

    return docs.select("doc_id", "text").mapInPandas(
        pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def document_sequences(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a
    checksum of its token ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), read_vocabulary(folder))
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
