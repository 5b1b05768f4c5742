"""Removing passages that occur before, however they are cut, from whole texts.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier
in the corpus. Every such string has an anchor: the substring of ``GRAM`` bytes
with the smallest hash, so equal strings have equal anchors. Neighbouring
strings mostly share an anchor and form a segment.

1. Segments whose anchor occurs once cannot repeat. Of segments that are equal
   as a whole, all but the first go.
2. The first of each kind may still share strings with other kinds under the
   same anchor. Their suffixes are sorted by comparing prefix hashes (see
   ``suffix_sort``), and of suffixes that agree for ``LENGTH`` bytes only the
   first in text order stays.
3. An anchor with very many kinds is dealt out in tiles; the strings that are
   first in their tile meet by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import intermediate_tables, light_slices, small_batches, stored
from ledgerspark.llm.suffix_sort import HashedText, sort_suffixes

LENGTH = 100
GRAM = 24
CHUNK = 1 << 20
TILE = 1000
SORTED_AT_ONCE = 20_000


def segments(text: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first start, last start and anchor place of each segment of a text."""
    out = []
    for base in range(0, max(0, len(text) - length + 1), CHUNK):
        part = text[base : base + CHUNK + length - 1]
        grams = HashedText(part).grams(gram)
        grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(29)
        # The place in the low bits makes the first of equal hashes the smallest.
        smallest = (grams & ~np.uint64(2 * CHUNK - 1)) | np.arange(len(grams), dtype=np.uint64)
        reach, window = 1, length - gram + 1
        while 2 * reach <= window:
            smallest = np.minimum(smallest[:-reach], smallest[reach:])
            reach *= 2
        if reach < window:
            smallest = np.minimum(smallest[: reach - window], smallest[window - reach :])
        first = np.flatnonzero(np.diff(smallest, prepend=~smallest[:1]))
        last = np.append(first[1:], len(smallest)) - 1
        anchor = (smallest[first] & np.uint64(2 * CHUNK - 1)).astype(np.int64)
        content = np.fromiter((xxhash.xxh3_64_intdigest(part[a : b + length]) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(first))
        out.append((grams[anchor].view(np.int64), content.view(np.int64), first + base, last + base, anchor + base))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 5


def _segment_table(documents: DataFrame) -> DataFrame:
    names = ["anchor", "content", "start", "last", "place"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "bytes"):
            tables = [segments(t.as_py()) for t in batch.column("bytes")]
            owner = np.repeat(np.arange(len(tables)), [len(t[0]) for t in tables])
            columns = [np.concatenate(c) for c in zip(*tables)] if tables else [np.zeros(0, np.int64)] * 5
            places = [pa.array(c.astype(np.int32)) for c in columns[2:]]
            yield pa.record_batch([batch.column("doc_id").take(pa.array(owner)), *map(pa.array, columns[:2]), *places], ["doc_id", *names])

    return documents.mapInArrow(found, "doc_id long, anchor long, content long, start int, last int, place int")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of byte spans that occur before; spans may overlap or touch.

    ``documents`` has a unique long ``doc_id`` and ``bytes``.
    """
    # Every table here grows with the corpus, so none is ever broadcast.
    spark = documents.sparkSession
    later = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start"))
    with intermediate_tables(spark) as keep:
        with intermediate_tables(spark) as keep_shortly:
            with intermediate_tables(spark) as keep_first:
                table = keep_first(_segment_table(documents), "segments")
                shared = keep_first(table.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "segments")
                table = keep_shortly(table.join(shared.hint("merge"), "anchor", "left_semi"), "segments")
            at = F.struct("doc_id", "start", "last", "place")
            kinds = keep_shortly(table.groupBy("anchor", "content").agg(F.min(at).alias("first"), F.count("*").alias("n")), "segments")
            copied = kinds.where("n > 1").select("anchor", "content", "first")
            copies = table.join(copied.hint("merge"), ["anchor", "content"]).where(later)
            whole = keep(copies.select("doc_id", "start", (F.col("last") + LENGTH).alias("end")), "segments")
            many = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
            tiles = F.ceil(F.col("kinds") / TILE).cast("int")
            open_ = keep(kinds.join(many.hint("merge"), "anchor").select("anchor", "first.*", tiles.alias("tiles")), "segments")

        wanted = open_.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "last", "place", "tiles")).alias("segments"))
        sorted_ = keep(_sorted_in_tiles(documents.join(wanted.hint("merge"), "doc_id")), "segments")
        met = sorted_.where("window IS NOT NULL")
        firsts = met.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
        again = met.join(firsts.hint("merge"), "window").where(later)
        within = sorted_.where("window IS NULL")
        return stored(whole.union(within.select("doc_id", "start", "end")).union(again.select("doc_id", "start", "end")), "spans")


def _sorted_in_tiles(texts: DataFrame) -> DataFrame:
    """Repeated spans within each tile of an anchor's segments; of tiled anchors also each string that is first, with its hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("anchor", pa.int64()), ("tiles", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int32()), ("place", pa.int32()), ("text", pa.binary())])
        for batch in batches:
            segments_of = batch.column("segments")
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                data, wanted = batch.column("bytes")[i].as_py(), segments_of[i].values
                for at in range(0, len(wanted), SORTED_AT_ONCE):
                    anchor, start, last, place, tiles = wanted.slice(at, SORTED_AT_ONCE).flatten()
                    text = pa.array([data[a : b + LENGTH] for a, b in zip(start.to_pylist(), last.to_pylist())], pa.binary())
                    owner = pa.array(np.full(len(text), doc_id, np.int64))
                    yield pa.RecordBatch.from_arrays([anchor, tiles, owner, start, place, text], schema=schema)

    pieces = texts.select("doc_id", "bytes", "segments").mapInArrow(cut, "anchor long, tiles int, doc_id long, start int, place int, text binary")
    tile = F.pmod(F.xxhash64("doc_id", "start"), F.col("tiles")).alias("tile")
    row = F.struct("doc_id", "start", "place", "text")
    groups = pieces.groupBy("anchor", "tiles", tile).agg(F.sort_array(F.collect_list(row)).alias("rows"))

    def sorted_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in light_slices(batch, np.asarray(batch.column("rows").value_lengths()), SORTED_AT_ONCE):
                yield _repeats(some)

    return groups.select("tiles", "rows").mapInArrow(sorted_, "doc_id long, start int, end int, window binary")


def _repeats(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = batch.column("rows")
    group = np.repeat(np.arange(len(rows)), np.asarray(rows.value_lengths()))
    tiled = np.asarray(batch.column("tiles"))[group] > 1
    doc_id, start, place, texts = (rows.flatten().field(i) for i in range(4))
    doc_id, start, place = (np.asarray(c) for c in (doc_id, start, place))
    raw = texts.to_pylist()
    n = np.array([len(t) for t in raw], np.int64)
    text = HashedText(b"".join(raw))
    windows = n - LENGTH + 1
    segment = np.repeat(np.arange(len(raw)), windows)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    suffix = (np.cumsum(n) - n)[segment] + offset
    # Equal strings have their anchor at the same distance from the start.
    key = group[segment] * LENGTH + (place[segment] - start[segment] - offset)
    lists = np.argsort(key, kind="stable")
    order = lists[sort_suffixes(text, suffix[lists], key[lists], LENGTH)]
    one, two = order[:-1], order[1:]
    near = np.flatnonzero(key[one] == key[two])
    near = near[text.common(suffix[one[near]], suffix[two[near]], LENGTH) == LENGTH]
    near = near[text.same(suffix[one[near]], suffix[two[near]], LENGTH)]
    repeated = np.zeros(len(segment), bool)
    repeated[two[near]] = True

    at = np.flatnonzero(repeated)
    breaks = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(segment[at], prepend=-1) != 0))
    ends = np.append(breaks[1:], len(at)) - 1
    a, b = at[breaks], at[ends] if len(at) else at
    first = np.flatnonzero(~repeated & tiled[segment])
    data = text.bytes.tobytes()
    hashes = [xxhash.xxh3_128_digest(data[i : i + LENGTH]) for i in suffix[first].tolist()]
    docs = np.concatenate([doc_id[segment[a]], doc_id[segment[first]]])
    starts = np.concatenate([start[segment[a]] + offset[a], start[segment[first]] + offset[first]])
    stops = np.concatenate([start[segment[b]] + offset[b], start[segment[first]] + offset[first]]) + LENGTH
    columns = [pa.array(docs.astype(np.int64)), pa.array(starts.astype(np.int32)), pa.array(stops.astype(np.int32))]
    return pa.record_batch([*columns, pa.array([None] * len(a) + hashes, pa.binary())], ["doc_id", "start", "end", "window"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """Every document's bytes without those that a string of ``LENGTH`` bytes covers that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one; strings overlap freely and are judged on the text as it came.
    ``doc_id`` must be unique. A null text is empty; texts shorter than
    ``LENGTH`` bytes stay whole. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (separate stretches removed) and ``kept``.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"))
    spans = repeated_spans(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())])
        for batch in small_batches(batches, "bytes"):
            rows = []
            for doc_id, raw, found in zip(batch.column("doc_id").to_pylist(), batch.column("bytes"), batch.column("spans")):
                data, parts, end, n = raw.as_py(), [], 0, 0
                for span in sorted((s["start"], s["end"]) for s in found.as_py() or []):
                    if span[0] > end or not n:
                        parts.append(data[end : span[0]])
                        n += 1
                    end = max(end, span[1])
                left = b"".join([*parts, data[end:]])
                rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(left), "n_spans": n, "kept": left})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return texts.join(spans.hint("merge"), "doc_id", "left").mapInArrow(kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(documents: DataFrame) -> DataFrame:
    """As ``without_repeats``, with a digest in place of the bytes that stay."""
    return without_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
