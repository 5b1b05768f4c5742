"""SimHash fingerprints of whole texts and groups of near copies.

Texts are near copies if their 64-bit fingerprints differ in few bits. Equal
fingerprints are merged first. Candidates come from blocks of fingerprint
bits: with more blocks than the radius, two near fingerprints agree in the
blocks that no differing bit hits. Within a bucket all fingerprints are
compared at once on bit planes: one machine word holds the same bit of 64
fingerprints, and carry-save counters add up the differing bits of 64 pairs
with a few bitwise operations. Rows whose pairs have all passed the radius are
abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected_components
from ledgerspark.llm.staging import broadcast_if_small, light_slices, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Blocks beyond the radius: so many blocks agree at least, and each choice of them gives a bucket.
AGREEING_BLOCKS = 2
TILE = 1024
HASHES_AT_ONCE = 1 << 16
WORDS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if more than half of the shingles' hashes have it set."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    digest, counts = partial(xxhash.xxh64_intdigest, seed=HASH_SEED), np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        some = min(HASHES_AT_ONCE, n - start)
        hashes = np.fromiter((digest(s) for _, s in zip(range(some), shingles)), "<u8", some)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a long with the 64 bits, for every row.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case; a text with fewer words than a shingle is one shingle. A null, empty
    or blank text has fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")), "<u8", batch.num_rows)
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits.view("<i8"))], ["doc_id", "fingerprint"])

    key = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(hashed, f"doc_id {key}, fingerprint long")


def block_masks(max_distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within the distance agree under one of them."""
    n = max_distance + AGREEING_BLOCKS
    edges = [round(64 * i / n) for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, AGREEING_BLOCKS)]


def near_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links that connect all of the distinct ``fingerprint`` values within the distance of each other.

    Buckets of more than ``TILE`` fingerprints are dealt out in tiles, and each
    pair of tiles is compared in a place of its own.
    """
    def signed(mask: int) -> Column:
        return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")

    masks = [F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(signed(m)).alias("bits")) for i, m in enumerate(block_masks(max_distance))]
    probes = distinct.select("fingerprint", F.explode(F.array(*masks)).alias("bucket")).select("fingerprint", "bucket.*")
    sizes = probes.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    mine = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int")
    others = F.transform(F.sequence(F.lit(0), tiles - 1), lambda j: F.struct(F.least(mine, j).alias("a"), F.greatest(mine, j).alias("b")))
    dealt = probes.join(sizes, ["mask", "bits"]).select("mask", "bits", "fingerprint", F.explode(others).alias("tiles"))
    groups = dealt.groupBy("mask", "bits", "tiles").agg(F.collect_list("fingerprint").alias("fingerprints"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("fingerprints").value_lengths()).astype(np.int64)
            for some in light_slices(batch, sizes * -(-sizes // 64), WORDS_AT_ONCE):
                column = some.column("fingerprints")
                a, b = bit_sliced_links(column.flatten().to_numpy(), np.asarray(column.value_lengths()), max_distance)
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return groups.select("fingerprints").mapInArrow(linked, "a long, b long")


def bit_sliced_links(values: np.ndarray, sizes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For groups of values that lie one after the other, links that span each group's near values."""
    values = values.view(np.uint64)
    sizes = sizes.astype(np.int64)
    words = -(-sizes // 64)
    group = np.repeat(np.arange(len(sizes)), sizes)
    lane = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first_word = np.cumsum(words) - words
    word_of = first_word[group] + lane // 64
    planes = np.zeros((64, int(words.sum())), np.uint64)
    lane_bit = np.uint64(1) << (lane % 64).astype(np.uint64)
    for bit in range(64):
        has = (values >> np.uint64(bit)) & np.uint64(1) == 1
        np.bitwise_or.at(planes[bit], word_of[has], lane_bit[has])
    used = np.zeros(planes.shape[1], np.uint64)
    np.bitwise_or.at(used, word_of, lane_bit)

    # A comparison is one value against one word of 64 values of its group.
    of = np.repeat(np.arange(len(values)), words[group])
    word = first_word[group[of]] + np.arange(len(of)) - np.repeat(np.cumsum(words[group]) - words[group], words[group])
    bits = max_distance.bit_length()
    start = (1 << bits) - 1 - max_distance
    counters = [np.full(len(of), np.uint64(0xFFFFFFFFFFFFFFFF if start >> i & 1 else 0)) for i in range(bits)]
    passed = ~used[word]
    for bit in range(64):
        carry = planes[bit][word] ^ (np.uint64(0) - ((values[of] >> np.uint64(bit)) & np.uint64(1)))
        for i in range(bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        passed |= carry
        if bit % 8 == 7:
            alive = passed != np.uint64(0xFFFFFFFFFFFFFFFF)
            # A value never passes itself, so a word with one lane left may still be only that.
            of, word, passed = of[alive], word[alive], passed[alive]
            counters = [c[alive] for c in counters]
    near = ~passed
    own = word == word_of[of]
    near[own] &= ~lane_bit[of[own]]
    kept = near != 0
    return _spanning(values.view(np.int64), of[kept], 64 * (word[kept] - first_word[group[of[kept]]]), near[kept], group)


def _spanning(values: np.ndarray, of: np.ndarray, base: np.ndarray, near: np.ndarray, group: np.ndarray):
    starts = np.searchsorted(group, group[of])
    neighbours: dict[int, int] = {}
    for i, shift, bits in zip(of.tolist(), base.tolist(), near.tolist()):
        neighbours[i] = neighbours.get(i, 0) | bits << shift
    start_of, a, b = dict(zip(of.tolist(), starts.tolist())), [], []
    while neighbours:
        seed, todo = neighbours.popitem()
        start, seen = start_of[seed], todo | 1 << (seed - start_of[seed])
        while todo:
            low = todo & -todo
            member = start + low.bit_length() - 1
            a.append(seed)
            b.append(member)
            fresh = neighbours.pop(member, 0) & ~seen
            seen |= fresh
            todo = (todo ^ low) | fresh
    return values[np.asarray(a, np.int64)], values[np.asarray(b, np.int64)]


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that near copies lead to.

    Near copies of near copies belong together. Texts without words share
    fingerprint 0 and are linked like any others. Each row is returned,
    repeated ones too.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(near_links(distinct, max_distance)).toDF("fingerprint", "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """As ``near_duplicates``, with the fingerprint as 16 hexadecimal digits."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return near_duplicates(documents).select("doc_id", digits, "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``documents`` with one document, that of the smallest ``doc_id``, of each group of near copies."""
    groups = near_duplicates(documents, shingle_words, max_distance)
    dropped = stored(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id"), "dropped")
    return documents.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(documents.columns)
