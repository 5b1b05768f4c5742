"""Token counts that follow edits without encoding the whole text again.

Each document is cut at stable places (see ``bpe_vocabulary``) into segments,
the leaves of a tree whose nodes hold the sums of characters and tokens below
them. An edit touches the segments that it overlaps, plus neighbours until both
borders are stable again; only this region is encoded, and the sums above it
are updated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerspark.llm.bpe_vocabulary import first_cut, read_rank_file, text_encoder

SEGMENT_CHARS = 512

EDITS_TYPE = "array<struct<start:int,end:int,replacement:string>>"


class TokenCountTree:
    """Segment tree over one text; ``n_tokens`` always equals the count of the current text."""

    def __init__(self, text: str, count: Callable[[str], int], segment: int = SEGMENT_CHARS):
        self._count = count
        self.encoded_chars = 0
        self._parts = _segments(text, segment)
        self._leaves = 1 << max(0, len(self._parts) - 1).bit_length()
        self._parts += [""] * (self._leaves - len(self._parts))
        self._chars = [0] * self._leaves + [len(p) for p in self._parts]
        self._tokens = [0] * self._leaves + [count(p) if p else 0 for p in self._parts]
        for node in range(self._leaves - 1, 0, -1):
            self._add_up(node)

    @property
    def n_tokens(self) -> int:
        return self._tokens[1]

    @property
    def n_chars(self) -> int:
        return self._chars[1]

    @property
    def text(self) -> str:
        return "".join(self._parts)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of characters ``start`` to ``end``; positions beyond the text mean its end."""
        start = min(max(start, 0), self.n_chars)
        end = min(max(end, start), self.n_chars)
        first, before = self._leaf_at(start)
        last, past = self._leaf_at(end)
        region = self._parts[first][: start - before] + new + self._parts[last][end - past:]
        lo, hi = before, past + len(self._parts[last])
        taken = set(range(first, last + 1))
        while hi < self.n_chars and not (region and _stable(region[-1], self._parts[self._leaf_at(hi)[0]][0])):
            leaf, _ = self._leaf_at(hi)
            region += self._parts[leaf]
            hi += len(self._parts[leaf])
            taken.add(leaf)
        while lo > 0 and region and not _stable(self._parts[self._leaf_at(lo - 1)[0]][-1], region[0]):
            leaf, lo = self._leaf_at(lo - 1)
            region = self._parts[leaf] + region
            taken.add(leaf)
        for leaf in taken:
            if leaf != first and self._parts[leaf]:
                self._set(leaf, "")
        self._set(first, region)

    def _leaf_at(self, char: int) -> tuple[int, int]:
        """The segment that holds a character, and the text position where that segment starts."""
        node, start = 1, 0
        while node < self._leaves:
            node *= 2
            if char - start >= self._chars[node] and self._chars[node + 1]:
                start += self._chars[node]
                node += 1
        return node - self._leaves, start

    def _set(self, leaf: int, part: str) -> None:
        self._parts[leaf] = part
        node = leaf + self._leaves
        self._chars[node] = len(part)
        self._tokens[node] = self._count(part) if part else 0
        self.encoded_chars += len(part)
        while node > 1:
            node //= 2
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self._chars[node] = self._chars[2 * node] + self._chars[2 * node + 1]
        self._tokens[node] = self._tokens[2 * node] + self._tokens[2 * node + 1]


def _stable(before: str, after: str) -> bool:
    return not before.isspace() and after in " \t\n\r"


def _segments(text: str, size: int) -> list[str]:
    cuts = [0]
    while (cut := first_cut(text, cuts[-1] + size, len(text))) is not None:
        cuts.append(cut)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def edited_token_counts(documents: DataFrame, rank_file: str) -> DataFrame:
    """Token counts of every document before and after its ``edits``.

    ``edits`` is an array of (start, end, replacement), applied in order, each
    with positions in the text that the edits before it left. A null text is
    empty, a null replacement deletes, an edit with a null position is skipped,
    and null or empty ``edits`` leave the count as it is. Repeated rows are
    counted each on its own; columns other than ``doc_id``, ``text`` and
    ``edits`` are not read.

    Returns ``doc_id``, ``n_tokens_before``, ``n_edits`` (applied), ``n_chars``
    and ``n_tokens`` after the edits, and ``n_chars_encoded``, the characters
    that the edits caused to be encoded again.
    """
    ranks = read_rank_file(rank_file)
    names = ["n_tokens_before", "n_edits", "n_chars", "n_tokens", "n_chars_encoded"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(ranks)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column("text"), batch.column("edits")):
                tree = TokenCountTree(text.as_py() or "", lambda part: len(encode(part)))
                before, applied = tree.n_tokens, 0
                for edit in edits.as_py() or []:
                    if edit and edit["start"] is not None and edit["end"] is not None:
                        tree.replace(edit["start"], edit["end"], edit["replacement"] or "")
                        applied += 1
                rows.append((before, applied, tree.n_chars, tree.n_tokens, tree.encoded_chars))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * len(names)
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", *names])

    key = documents.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {key}", *(f"{name} long" for name in names)])
    return documents.select("doc_id", "text", "edits").mapInArrow(counted, schema)
