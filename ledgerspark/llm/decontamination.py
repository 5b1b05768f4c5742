"""Benchmark passages in training texts: found by their word windows, then cut out or dropped.

The windows of all benchmark items go to every task as one set of hashes. A
task hashes the windows of its documents, all at once, and compares the words
of each hit with those of the benchmark, so no hash decides. A benchmark too
large for one set is dealt into several, and the documents pass each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import small_batches, stored
from ledgerspark.llm.words import LETTERS_AND_DIGITS, Words, find_words

WINDOW_WORDS = 10
# Text of the benchmark items whose windows make one set; the set takes about six times as much memory.
SET_BYTES = 32 << 20
BATCH_BYTES = 4 << 20
HITS_TYPE = "array<struct<first:long,last:long,start:long,end:long>>"
_SCANNED = [("n_words", "long"), ("hits", HITS_TYPE), ("items", "array<string>")]


def _word_hashes(words: Words) -> np.ndarray:
    """Equal for equal words. Long words that differ only in the middle may share one."""
    length = words.ends - words.starts
    out = words.eight_bytes(0) * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(29)
    out += words.eight_bytes(8) * np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return (out + length.astype(np.uint64)) * np.uint64(0x94D049BB133111EB)


class WindowSet:
    """Word windows of benchmark items. An item shorter than a window is one window of its own length."""

    def __init__(self, items: list[tuple[str, bytes]], window_words: int = WINDOW_WORDS):
        self.item_ids = [i for i, _ in items]
        self.words = find_words([t for _, t in items], LETTERS_AND_DIGITS)
        n_words = np.bincount(self.words.text, minlength=len(items))
        hashes, self.by_length = _word_hashes(self.words), {}
        for length in np.unique(np.minimum(n_words[n_words > 0], window_words)).tolist():
            first, of_window = self._windows(self.words, hashes, length)
            if length < window_words:
                whole = n_words[self.words.text[first]] == length
                first, of_window = first[whole], of_window[whole]
            order = np.argsort(of_window, kind="stable")
            self.by_length[length] = of_window[order], first[order], self._slots(of_window)

    @staticmethod
    def _windows(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window that lies in one text."""
        n = max(0, len(hashes) - length + 1)
        out = np.zeros(n, np.uint64)
        for i in range(length):
            out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + n]
        first = np.flatnonzero(words.text[:n] == words.text[length - 1 :][:n])
        return first, out[first]

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        """A table that rules out most other hashes by their upper bits, at least sixteen times as long as there are hashes."""
        table = np.zeros(1 << max(10, (16 * len(hashes)).bit_length()), bool)
        table[hashes >> np.uint64(65 - len(table).bit_length())] = True
        return table

    def _items_with(self, text: bytes, of_window: int, length: int) -> frozenset[str]:
        """The items that hold a window of just these words."""
        hashes, first, _ = self.by_length[length]
        around = first[np.searchsorted(hashes, of_window, "left") : np.searchsorted(hashes, of_window, "right")]
        return frozenset(self.item_ids[self.words.text[i]] for i in around.tolist() if _window_text(self.words, i, length) == text)

    def scan(self, texts: list[bytes | None]) -> tuple[Words, np.ndarray, list[set[str]]]:
        """The words of the texts, whether each lies in a benchmark window, and the items found in each text."""
        words = find_words(texts, LETTERS_AND_DIGITS)
        hashes = _word_hashes(words)
        hit, items, known = np.zeros(len(hashes) + 1, np.int64), [set() for _ in texts], {}
        for length, (of_item, _, slots) in self.by_length.items():
            first, of_window = self._windows(words, hashes, length)
            maybe = np.flatnonzero(slots[of_window >> np.uint64(65 - len(slots).bit_length())])
            maybe = maybe[np.isin(of_window[maybe], of_item)]
            for i, value in zip(first[maybe].tolist(), of_window[maybe].tolist()):
                text = _window_text(words, i, length)
                if text not in known:
                    known[text] = self._items_with(text, value, length)
                if known[text]:
                    hit[i] += 1
                    hit[i + length] -= 1
                    items[words.text[i]] |= known[text]
        return words, np.cumsum(hit)[:-1] > 0, items


def _window_text(words: Words, first: int, length: int) -> bytes:
    return b" ".join(words.data[words.starts[first] : words.ends[first + length - 1]].split())


def _hit_runs(words: Words, hit: np.ndarray, n_texts: int) -> pa.Array:
    """Runs of hit words of each text: word numbers and bytes within the text, ends exclusive."""
    before = np.searchsorted(words.text, np.arange(n_texts + 1))
    change = np.concatenate([[True], words.text[1:] != words.text[:-1]])
    first = np.flatnonzero(hit & (change | ~np.concatenate([[False], hit[:-1]])))
    last = np.flatnonzero(hit & (np.concatenate([change[1:], [True]]) | ~np.concatenate([hit[1:], [False]])))
    text = words.text[first]
    columns = [first - before[text], last + 1 - before[text], words.starts[first] - words.text_starts[text], words.ends[last] - words.text_starts[text]]
    runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["first", "last", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n_texts + 1)), pa.int32()), runs)


def _scanned(rows: DataFrame, windows: WindowSet, keep: list[str]) -> DataFrame:
    """Adds what ``_SCANNED`` names to the columns ``keep``; hits that earlier sets left are kept and merged."""
    shared = rows.sparkSession.sparkContext.broadcast(windows)
    again = "hits" in rows.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            words, hit, items = shared.value.scan(batch.column("text").to_pylist())
            before = np.searchsorted(words.text, np.arange(batch.num_rows + 1))
            if again:
                for i, runs in enumerate(batch.column("hits").to_pylist()):
                    for run in runs:
                        hit[before[i] + run["first"] : before[i] + run["last"]] = True
                for found, earlier in zip(items, batch.column("items").to_pylist()):
                    found.update(earlier)
            columns = [pa.array(np.diff(before), pa.int64()), _hit_runs(words, hit, batch.num_rows), pa.array([sorted(i) for i in items], pa.list_(pa.string()))]
            yield pa.record_batch([*(batch.column(c) for c in keep), *columns], [*keep, *(name for name, _ in _SCANNED)])

    types = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    return rows.mapInArrow(scan, ", ".join([*types, *(f"{name} {kind}" for name, kind in _SCANNED)]))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, set_bytes: int = SET_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``hits`` and ``items`` for every row of ``documents``.

    A word is a run of ASCII letters, digits and characters beyond ASCII, A-Z
    in lower case. It is hit if it lies in any ``window_words`` consecutive
    words that an item of ``benchmark`` (``item_id``, ``text``) has too; an
    item of fewer words counts as one window, one without words as none.
    ``hits`` are the runs of hit words, by word number and by byte, ends
    exclusive; ``items`` the ids of the items found, as strings in order. Null
    and empty texts have no words, an item without an id has the id ''. Items
    may repeat, in id or text.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_sets = max(1, -(-size // set_bytes))
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    for i in range(n_sets):
        dealt = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_sets)) == i)
        windows = WindowSet([(r.item_id, bytes(r.text)) for r in dealt.toLocalIterator()], window_words)
        if i == n_sets - 1:
            return _scanned(rows, windows, ["doc_id"])
        rows = stored(_scanned(rows, windows, ["doc_id", "text"]), "benchmark-hits")


def n_hit_words(hits: Column) -> Column:
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"])


def decontamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how many words and how many benchmark items it shares, with a digest of the items."""
    n_hit = n_hit_words(F.col("hits"))
    return benchmark_hits(documents, benchmark).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, most_hit: float = 0.5) -> DataFrame:
    """``documents`` without benchmark passages: hit words go with what stands between them.

    A document in which more than ``most_hit`` of the words are hit goes as a
    whole. ``doc_id`` is expected to be unique; other columns stay, and
    ``n_chars``, if there, is set anew where the text changes.
    """
    found = benchmark_hits(documents, benchmark).where("size(hits) > 0")
    cut = found.select(F.col("doc_id").alias("__id"), "hits", (n_hit_words(F.col("hits")) > most_hit * F.col("n_words")).alias("__drop"))
    joined = documents.join(stored(cut, "benchmark-hits").withColumnRenamed("hits", "__hits"), documents["doc_id"] == F.col("__id"), "left")
    edges = F.expr("concat(array(0L), flatten(transform(__hits, h -> array(h.start, h.end))), array(cast(octet_length(text) AS LONG)))")
    gap = "cast(substring(cast(text AS BINARY), cast(__edges[2 * i] + 1 AS INT), cast(__edges[2 * i + 1] - __edges[2 * i] AS INT)) AS STRING)"
    kept = F.expr(f"array_join(transform(sequence(0, size(__hits)), i -> {gap}), '')")
    rows = joined.where(~F.coalesce("__drop", F.lit(False))).withColumn("__edges", edges)
    rows = rows.withColumn("text", F.when(F.col("__hits").isNull(), F.col("text")).otherwise(kept))
    if "n_chars" in documents.columns:
        n_chars = F.char_length("text").cast(documents.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(F.col("__hits").isNull(), F.col("n_chars")).otherwise(n_chars))
    return rows.select(documents.columns)
