"""Byte-level BPE vocabularies from rank files, and the places where a text may be cut.

The split pattern never puts a non-space character and a following white-space
character into one match, and a match depends only on the text from its start
on. A cut before white space that follows a non-space character is therefore
stable: both sides encode on their own to exactly the tokens of the whole.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable

import regex
import tiktoken

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

# White-space runs from this length on exhaust the stack of tiktoken's own splitter.
LONG_SPACE = 100_000

STABLE_CUT = re.compile(r"\S[ \t\n\r]")


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_rank_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def encoding(rank_file: bytes) -> tiktoken.Encoding:
    """The encoder for the contents of a rank file; built once per Python worker."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def text_encoder(rank_file: bytes) -> Callable[[str], list[int]]:
    """Encodes a text to its token ids, without special tokens."""
    ranks = encoding(rank_file)
    long_space, pieces = re.compile(r"\s{%d}" % LONG_SPACE), regex.compile(SPLIT_PATTERN)

    def encode(text: str) -> list[int]:
        if len(text) < LONG_SPACE or not long_space.search(text):
            return ranks.encode_ordinary(text)
        return [i for piece in pieces.findall(text) for i in ranks._encode_single_piece(piece)]

    return encode


def last_cut(text: str, lo: int, hi: int) -> int | None:
    """The last stable cut within ``text[lo:hi]``, as the index of its white space."""
    found = None
    for found in STABLE_CUT.finditer(text, lo, hi):
        pass
    return None if found is None else found.start() + 1


def first_cut(text: str, lo: int, hi: int) -> int | None:
    found = STABLE_CUT.search(text, lo, hi)
    return None if found is None else found.start() + 1
