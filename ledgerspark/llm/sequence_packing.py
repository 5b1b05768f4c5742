"""Packing token sequences of documents into as few fixed-size sequences as possible.

Only the histogram of piece lengths decides how well pieces fit, and it has at
most one entry per length whatever the corpus. A configuration is a multiset of
lengths that fits one sequence. The linear program over all configurations
(hold every length as often as it occurs in as few sequences as possible) is
solved by multiplicative weights: a knapsack dynamic program finds the
configurations that are worth most at the current prices, and lengths beside
which room is lost get dearer. The fractional answer is rounded down, which
places most pieces. Those left over by rounding are packed longest first, each
sequence filled as far as a subset-sum program can.
Spark then deals the pieces out to the places of the plan.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.llm.staging import stored

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
CACHED_WORDS = 300_000
WORD_END = "\0"
ROWS_PER_SALT = 100_000
PRICE_ROUNDS = 4
# The knapsack is solved again once this share of its lengths, or less, is still open.
SOLVED_AGAIN = 0.9
RESERVE = 0.05


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def word_encoder(tokenizer_json: str):
    """A function from a text to its ids as little-endian unsigned 32-bit bytes.

    Most words of a corpus repeat, and none reaches over white space. Texts are
    therefore cut at spaces and line feeds, and each distinct word is encoded
    once: normalised and split as the tokenizer's file says, then merged by its
    ranks, for all new words of a text in one call. ``WORD_END`` stands for the
    mark that the vocabulary puts at word ends; words that hold this character
    themselves go through the tokenizer as it is.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    steps = json.loads(tokenizer_json)
    split = next(s["pattern"]["Regex"] for s in steps["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
    pieces = regex.compile(split + "|\n")
    merges, ids = _merge_ranks(steps["model"])
    known: dict[str, bytes] = {"": b""}

    def learn(words: list[str]) -> None:
        # Letters turn to lower case one by one, without the rule for a sigma at a word's end.
        plain = unicodedata.normalize("NFC", "\n".join(words)).replace("\u03a3", "\u03c3").lower()
        found = pieces.findall(plain + "\n")
        merged = np.asarray(merges.encode_ordinary("".join([p if p == "\n" else p + WORD_END for p in found])), np.int64)
        breaks = np.flatnonzero(merged == merges.n_vocab - 1)
        raw, start = ids[np.delete(merged, breaks)].tobytes(), 0
        for word, end in zip(words, (4 * (breaks - np.arange(len(breaks)))).tolist()):
            known[word] = raw[start:end]
            start = end

    def encode(text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(known)
        if new:
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                known[""] = b""
                new = set(words) - {""}
            for word in [w for w in new if WORD_END in w]:
                known[word] = np.asarray(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
                new.remove(word)
            learn(list(new))
        return b"".join(map(known.__getitem__, words))

    return encode


def _merge_ranks(model: dict) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The model's merges as byte ranks, and the vocabulary's id for each rank. The last rank is a line feed on its own."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    byte_of = {chr(b if b in shown else next(others)): bytes([b]) for b in range(256)}
    mark, end = model["end_of_word_suffix"], WORD_END.encode()

    def spelled(token: str) -> bytes:
        body = token.removesuffix(mark)
        return b"".join(byte_of.get(c, b"") for c in body) + (end if body != token else b"")

    single = [bytes([b]) for b in range(256)]
    merged = (spelled("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"])
    ordered = dict.fromkeys([*(b + end for b in single), *single, *merged])
    id_of = {spelled(token): i for token, i in model["vocab"].items() if not token.startswith("<|")}
    ids = np.array([id_of[token] for token in ordered] + [0], "<u4")
    ranks = {token: rank for rank, token in enumerate(ordered)}
    line_feed = len(ranks)
    ranks[b"\n"], ranks[b"\n\n\n"] = line_feed, ranks[b"\n"]
    return tiktoken.Encoding("words", pat_str=rf"\n|[^{WORD_END}\n]+{WORD_END}", mergeable_ranks=ranks, special_tokens={}), ids


def document_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` of every piece of every document.

    Each document ends with the id 0; only a document longer than ``capacity``
    is cut, into pieces of that many tokens and a rest. A null text is empty
    and gives one piece with the closing id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    names = ["piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_json)
        for batch in batches:
            row, out = [], []
            for i, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "") + END_OF_DOCUMENT.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row.append(i)
                    out.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), *[pa.int64()] * 3])]
            if columns:
                yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), *columns], ["doc_id", *names])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {key}, piece int, start long, length long, ids_crc32 long")


class Knapsack:
    """Sequences worth most at given prices, by the dynamic program over the room that is left."""

    def __init__(self, lengths: np.ndarray, prices: np.ndarray, capacity: int):
        self._lengths, self._prices, self._capacity = lengths, prices, capacity
        self._fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
        self._value = np.zeros(capacity + 1)
        for room in range(int(lengths[0]), capacity + 1):
            n = self._fitting[room]
            self._value[room] = (prices[:n] + self._value[room - lengths[:n]]).max()

    def configuration(self, open_: np.ndarray, first: int) -> tuple[dict[int, int], int]:
        """The best configuration with the length at ``first`` and lengths that are ``open_``, and the room it leaves.

        Of equal choices the longest is taken: short pieces fill more places later.
        """
        chosen, room = {first: 1}, self._capacity - int(self._lengths[first])
        while n := int(self._fitting[room]):
            worth = np.where(open_[:n], self._prices[:n] + self._value[room - self._lengths[:n]], -1.0)
            best = n - 1 - int(worth[::-1].argmax())
            if worth[best] < 0:
                break
            chosen[best] = chosen.get(best, 0) + 1
            room -= int(self._lengths[best])
        return chosen, room


def priced_cover(lengths: np.ndarray, counts: np.ndarray, prices: np.ndarray, capacity: int):
    """Fractionally many sequences that hold every count exactly, and the share of room lost beside each length.

    Returns a list of (configuration, how often, room left) and an array.
    """
    left, lost, cover = counts.astype(float), np.zeros(len(lengths)), []
    at = np.zeros(0, np.int64)
    while left.any():
        now = np.flatnonzero(left)
        if len(now) < SOLVED_AGAIN * len(at) or not len(at):
            at, knapsack = now, Knapsack(lengths[now], prices[now], capacity)
        open_ = left[at] > 0
        chosen, room = knapsack.configuration(open_, int(np.flatnonzero(open_)[-1]))
        chosen = {int(at[i]): n for i, n in chosen.items()}
        times = min(left[i] / n for i, n in chosen.items())
        for i, n in chosen.items():
            left[i] -= n * times
            lost[i] += n * times * room / capacity
            if left[i] < 1e-9 * counts[i]:
                left[i] = 0
        cover.append((chosen, times, room))
    return cover, lost / counts


def fractional_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = PRICE_ROUNDS):
    """The cover with the fewest sequences that multiplicative weights find.

    A length's weight is its price. It grows with the room that was lost in the
    sequences of that length, so what is hard to place is placed first and in
    better company the next time.
    """
    prices, best, fewest = lengths / capacity, [], np.inf
    for _ in range(rounds):
        cover, lost = priced_cover(lengths, counts, prices, capacity)
        needed = sum(times for _, times, _ in cover)
        if needed < fewest:
            best, fewest = cover, needed
        prices = prices * np.exp(lost)
    return best, fewest


def priced_sequences(lengths: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Whole sequences of the fractional plan; takes their pieces out of ``left``.

    Multiplicities are rounded down, less a small reserve that gives the pieces
    left over by rounding all lengths to go with. Configurations that leave more
    room than the plan's average stay open, as their pieces may fit better elsewhere.
    """
    cover, needed = fractional_plan(lengths, left, capacity)
    average = capacity - float(lengths @ left) / needed
    plan = []
    for chosen, times, room in cover:
        whole = int(int(times + 1e-6) * (1 - RESERVE) + 0.5)
        if whole and room <= average + 1e-6:
            plan.append((chosen, whole))
            for i, n in chosen.items():
                left[i] -= n * whole
    return plan


def packing_plan(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[dict[int, int], int]]:
    """Configurations (length to count) and how many sequences follow each; together they hold every piece once."""
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    left = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    plan = priced_sequences(lengths, left, capacity) + _pack_rest(lengths, left, capacity)
    return [({int(lengths[i]): n for i, n in chosen.items()}, times) for chosen, times in plan]


def _pack_rest(lengths: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """The longest piece left opens a sequence, which a subset-sum program fills as far as it can be filled."""
    plan = []
    while left.any():
        first = int(np.flatnonzero(left)[-1])
        chosen = _fullest(lengths, left, capacity, first)
        times = min(int(left[i]) // n for i, n in chosen.items())
        plan.append((chosen, times))
        for i, n in chosen.items():
            left[i] -= n * times
    return plan


def _fullest(lengths: np.ndarray, left: np.ndarray, capacity: int, first: int) -> dict[int, int]:
    """The fullest sequence with the length at ``first`` that the remaining counts allow."""
    room = capacity - int(lengths[first])
    reach, full = 1, (1 << room + 1) - 1
    steps = []
    for i in range(first, -1, -1):
        n = min(int(left[i]) - (i == first), room // int(lengths[i]))
        for _ in range(max(0, n)):
            grown = (reach | reach << int(lengths[i])) & full
            if grown == reach:
                break
            steps.append((i, reach))
            reach = grown
            if reach >> room & 1:
                break
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {first: 1}
    for i, before in reversed(steps):
        if not before >> total & 1:
            chosen[i] = chosen.get(i, 0) + 1
            total -= int(lengths[i])
    return chosen


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``: which sequence holds a piece, and where.

    Pieces of a length are numbered in two steps, within salted groups and then
    across them, so no length is gathered in one task. Sequences are filled
    from offset 0 without gaps.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs: dict[int, list[tuple[int, int, int, int]]] = {n: [] for n in histogram}
    dealt, sequence = dict.fromkeys(histogram, 0), 0
    for chosen, times in packing_plan(histogram, capacity):
        offset = 0
        for length, n in chosen.items():
            runs[length].append((dealt[length], n, sequence, offset))
            dealt[length] += n * times
            offset += n * length
        sequence += times
    table = {n: np.array(r, np.int64) for n, r in runs.items()}

    salts = max(1, -(-sum(histogram.values()) // ROWS_PER_SALT))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    groups = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")
    starts = groups.select("length", "salt", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    ranked = salted.withColumn("rank", within).join(starts, ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("before"))

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length, rank):
        import pandas as pd

        out = np.zeros((len(rank), 2), np.int64)
        for n, at in length.groupby(length).indices.items():
            run = table[n][np.searchsorted(table[n][:, 0], rank.to_numpy()[at], "right") - 1]
            sequences, places = np.divmod(rank.to_numpy()[at] - run[:, 0], run[:, 1])
            out[at] = np.column_stack([run[:, 2] + sequences, run[:, 3] + places * n])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return ranked.withColumn("place", place("length", "rank")).select(*pieces.columns, "place.*")


def packed_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenizes, cuts and packs every document; one row per piece."""
    return pack(stored(document_pieces(documents, tokenizer_file, capacity), "pieces"), capacity)
