"""Words of many texts at once, as places in one array of bytes.

A word is a run of chosen ASCII characters and of any characters beyond ASCII,
with A-Z in lower case. In UTF-8 every byte of a character beyond ASCII is
above 127, so words can be found byte by byte without decoding a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = 0x20
_PADDING = b" " * 8
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_bytes(ascii_characters: str) -> bytes:
    """A translation table that keeps word bytes, A-Z in lower case, and turns all others into spaces."""
    kept = {*ascii_characters.encode(), *range(0x80, 0x100)}
    return bytes(b if b in kept else _SPACE for b in range(256)).translate(bytes(range(256)).lower())


LETTERS = word_bytes("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS_AND_DIGITS = word_bytes("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")


@dataclass
class Words:
    """``data[starts[i]:ends[i]]`` is word i, of text number ``text[i]``; text j begins at ``text_starts[j]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    text_starts: np.ndarray

    def eight_bytes(self, offset: int, most: int = 8) -> np.ndarray:
        """Up to ``most`` bytes of each word from ``offset`` on, as a number; zeros stand where the word has ended."""
        at = np.minimum(self.starts + offset, self.ends)
        every = np.ndarray(max(0, len(self.data) - 7), "<u8", self.data, strides=(1,))
        return every[at] & _LOW_BYTES[np.minimum(self.ends - at, most)]

    def only(self, kept: np.ndarray) -> Words:
        """The same texts with some of their words; the bytes of the others become spaces."""
        left_out = np.zeros(len(self.data) + 1, np.int8)
        left_out[self.starts[~kept]], left_out[self.ends[~kept]] = 1, -1
        letters = np.where(np.cumsum(left_out[:-1], dtype=np.int8), np.uint8(_SPACE), np.frombuffer(self.data, np.uint8))
        return Words(letters.tobytes(), self.starts[kept], self.ends[kept], self.text[kept], self.text_starts)

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """For each word the number of its value, and the distinct values as binary."""
        letters = np.frombuffer(self.data, np.uint8)
        letters = letters[letters != _SPACE]
        ends = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int64)
        values = pa.Array.from_buffers(pa.large_binary(), len(self.starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
        coded = values.dictionary_encode()
        return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def find_words(texts: list[bytes | None], table: bytes) -> Words:
    """All words of the texts, in order; a null text has none."""
    texts = [t or b"" for t in texts]
    data = (b" ".join(texts) + _PADDING).translate(table)
    inside = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    n_words = np.diff(np.searchsorted(starts, text_starts))
    return Words(data, starts, ends, np.repeat(np.arange(len(texts)), n_words), text_starts[:-1])
