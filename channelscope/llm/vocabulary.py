"""Public byte-level vocabularies: rank files and their split pattern."""

from __future__ import annotations

import base64
import re

# The pattern that splits text into pre-tokens, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_RUN_OF_BLANKS = re.compile(r" (?:\s|\Z)|\0")
_BORDER = re.compile(r"(?<=\S)(?= \S)")


def split_at_spaces(text: str) -> list[str]:
    """``text`` cut before every single space between two words.

    The split pattern always starts a pre-token there, so the parts can be split
    one by one; as they repeat a lot, each distinct one needs it only once.
    """
    if _RUN_OF_BLANKS.search(text):
        return _BORDER.split(text)
    return text.replace(" ", "\0 ").split("\0")


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of byte tokens from a file with one base64 token and rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
