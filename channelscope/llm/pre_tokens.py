"""Finds the pre-tokens of many texts at once, with arrays instead of a regex.

Does what ``vocabulary.SPLIT_PATTERN`` does, from the kinds of neighbouring characters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import regex

from channelscope.llm.word_hashes import mixed

_LETTER, _NUMBER, _OTHER, _SPACE, _BORDER = range(5)
_TOKENS_AT_ONCE = 20_000


def character_kinds() -> np.ndarray:
    """The kind of every Unicode character, by code point."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    # Surrogates are no characters; a stand-in keeps the places of the others.
    characters = "".join("!" if 0xD800 <= x < 0xE000 else chr(x) for x in range(len(kinds)))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, characters):
            kinds[found.start():found.end()] = kind
    return kinds


def _starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pre-tokens and borders start."""
    start = np.ones(len(codes), bool)
    np.not_equal(kinds[1:], kinds[:-1], out=start[1:])
    # The last blank before a word stands alone, or starts the word if it is a space.
    last = np.flatnonzero((kinds[:-1] == _SPACE) & (kinds[1:] < _SPACE))
    start[last] = True
    start[last[codes[last] == ord(" ")] + 1] = False
    # 's 't 'm 'd 're 've 'll, also at the start of longer words.
    marks = np.flatnonzero((codes == ord("'")) & start)
    first, second = codes[marks + 1], codes[marks + 2]
    short = np.isin(first, [ord(x) for x in "stmd"])
    long = np.zeros(len(marks), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (first == ord(a)) & (second == ord(b))
    start[marks[short | long] + 1] = False
    start[marks[short] + 2] = True
    start[marks[long] + 3] = True
    return np.flatnonzero(start)


def _hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the characters from each start to the next."""
    ends, found = np.append(starts[1:], len(codes)), []
    for first in range(0, len(starts), _TOKENS_AT_ONCE):
        some = slice(first, first + _TOKENS_AT_ONCE)
        begin, end = starts[some][0], ends[some][-1]
        places = np.arange(begin, end) - np.repeat(starts[some], ends[some] - starts[some])
        values = (places.astype(np.uint64) << np.uint64(21)) + codes[begin:end] + np.uint64(1 << 60)
        found.append(mixed(np.add.reduceat(mixed(values), starts[some] - begin)))
    return np.concatenate(found)


def pre_tokens(texts: Sequence[str], kinds: np.ndarray) -> tuple[list[str], list[np.ndarray]]:
    """The distinct pre-tokens of ``texts``, and for each text which ones it has,
    in order.  They are told apart by 64-bit hash."""
    # A border before, between and after the texts; three at the end, so that looking
    # ahead stays inside.
    joined = "\0" + "\0".join(texts) + "\0\0\0"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kind = kinds[codes]
    borders = np.cumsum([0, *(len(x) + 1 for x in texts)])
    kind[borders] = kind[-3:] = _BORDER
    starts = _starts(codes, kind)
    hashes = _hashes(codes, starts)
    inside = kind[starts] != _BORDER
    ends = np.append(starts[1:], len(codes))[inside]
    starts = starts[inside]
    which, distinct = pd.factorize(hashes[inside])
    example = np.empty(len(distinct), np.int64)
    example[which] = np.arange(len(which))
    words = [joined[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())]
    return words, np.split(which, np.searchsorted(starts, borders[1:-1]))
