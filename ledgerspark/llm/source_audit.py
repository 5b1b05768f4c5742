"""How far the sources of each language differ in their words.

Only terms that enough documents of a language use are compared. They are found
by refining prefixes: documents are counted per short prefix first, prefixes
below the threshold are discarded, and only terms under the others are looked at
with a longer prefix, until whole terms are counted. Rare terms, most of any
large vocabulary, are thus dropped before they are ever shuffled.

What survives a level goes to the next one as a bitmap of fixed size. Two
prefixes that share a bit are both kept, so a clash costs work but loses no
term: the last level counts whole terms as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.staging import intermediate_tables, light_slices, stored
from ledgerspark.llm.words import LETTERS, Words, find_words

MIN_DOCUMENTS = 3
PREFIX_BYTES = (4, 8, 16)
TOP_TERMS = 200
PARTS_PER_WHOLE = 1_000_000_000
BITMAP_BITS = 1 << 27
_BUCKET_BITS = 32_768
BATCH_BYTES = 8 << 20
# Bits for the number of a text in its batch; those that are left hold a hash.
TEXT_BITS = 16
# Terms times sources that are compared at once.
BLOCK_CELLS = 1 << 21
GROUP = ["lang", "source"]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of limited text and of fewer rows than ``TEXT_BITS`` can number."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(pc.fill_null(batch.column("text"), b"")))
        yield from light_slices(batch, sizes + (BATCH_BYTES >> TEXT_BITS - 1), BATCH_BYTES)


def _prefix_keys(words: Words, langs: pa.Array, n_bytes: int) -> np.ndarray:
    """A number for each word's prefix in its language, without its lowest ``TEXT_BITS`` bits."""
    coded = langs.dictionary_encode()
    out = np.array([xxhash.xxh64_intdigest(v) for v in coded.dictionary.to_pylist()], np.uint64)[coded.indices.to_numpy()][words.text]
    for at in range(0, n_bytes, 8):
        out = (out ^ words.eight_bytes(at, min(8, n_bytes - at))) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out >> np.uint64(TEXT_BITS)


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in order, and how often each occurs."""
    numbers = np.sort(numbers)
    starts = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]])[: len(numbers)])
    return numbers[starts], np.diff(starts, append=len(numbers))


def _passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys & np.uint64(8 * len(bitmap) - 1)
    return bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1


def _surviving_prefixes(texts: DataFrame, n_bytes: int, shorter: tuple | None, min_documents: int) -> np.ndarray:
    """The bitmap of language and prefix pairs that enough documents have, among those left by the level before."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            words = find_words(batch.column("text").to_pylist(), LETTERS)
            keys, text = _prefix_keys(words, batch.column("lang"), n_bytes), words.text.astype(np.uint64)
            if shorter:
                left = _passes(shorter[1].value, _prefix_keys(words, batch.column("lang"), shorter[0]))
                keys, text = keys[left], text[left]
            of_texts, _ = _distinct(text << np.uint64(64 - TEXT_BITS) | keys)
            keys, n = _distinct(of_texts & np.uint64((1 << 64 - TEXT_BITS) - 1))
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], ["key", "n"])

    counts = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    slot = F.col("key").bitwiseAND(BITMAP_BITS - 1) + 1
    kept = counts.where(F.col("n") >= min_documents).select(slot.alias("slot"))
    buckets = kept.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in buckets.toLocalIterator():
        at = (row.bucket - 1) * _BUCKET_BITS // 8
        bitmap[at : at + _BUCKET_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _term_counts(texts: DataFrame, prefix_bytes: int, survivors) -> DataFrame:
    """Occurrences and documents of every term under a surviving prefix, per language and source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            words = find_words(batch.column("text").to_pylist(), LETTERS)
            words = words.only(_passes(survivors.value, _prefix_keys(words, batch.column("lang"), prefix_bytes)))
            numbers: dict = {}
            groups = zip(*(batch.column(c).to_pylist() for c in GROUP))
            group = np.array([numbers.setdefault(g, len(numbers)) for g in groups], np.int64)
            term, values = words.distinct()
            n_terms = max(1, len(values))
            text, of_text = np.divmod(_distinct(words.text * n_terms + term)[0], n_terms)
            n_documents = _distinct(group[text] * n_terms + of_text)[1]
            pairs, n = _distinct(group[words.text] * n_terms + term)
            group, term = np.divmod(pairs, n_terms)
            langs, sources = (pa.array([g[i] for g in numbers], pa.string()).take(pa.array(group)) for i in range(2))
            terms = values.take(pa.array(term)).cast(pa.large_string()).cast(pa.string())
            yield pa.record_batch([langs, sources, terms, pa.array(n, pa.int64()), pa.array(n_documents, pa.int64())], [*GROUP, "term", "n", "n_documents"])

    counts = texts.mapInArrow(count, "lang string, source string, term string, n long, n_documents long")
    return counts.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents"))


def kept_terms(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``term``, ``n`` and ``sources`` (``source``, ``n``) for all terms that enough documents of a language have.

    A term is a run of ASCII letters and characters beyond ASCII, A-Z in lower
    case. Null text, language and source count as empty; each row is a document.
    """
    texts = _texts(documents)
    broadcast = documents.sparkSession.sparkContext.broadcast
    level = None
    for n_bytes in PREFIX_BYTES:
        level = n_bytes, broadcast(_surviving_prefixes(texts, n_bytes, level, min_documents))
    # A term's list has an entry per source at most; the audit returns the square of their number.
    terms = _term_counts(texts, *level).groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources"))
    return terms.where(F.col("n_documents") >= min_documents).drop("n_documents")


def _texts(documents: DataFrame) -> DataFrame:
    empty = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in GROUP]
    return documents.select(*empty, F.col("text").cast("binary").alias("text"))


def _share(n: Column, total: Column, n_terms: Column) -> Column:
    """One more than the parts per billion of a term, counted once more than it occurs so that none is 0."""
    parts = (n + 1).cast("decimal(20,0)") * F.lit(PARTS_PER_WHOLE).cast("decimal(10,0)")
    of = F.greatest(total + n_terms, F.lit(1)).cast("decimal(20,0)")
    return (F.call_function("div", parts, of) + 1).cast("long")


def _excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source, how far each other source is and which terms stand out.

    With p a term's smoothed share in the source and q that in the other source
    or in the whole language, both in parts per billion, the measure is
    (p - q)² / q, rounded down. ``part`` is ``pair`` (``item``: another source
    of the language; ``value``: the sum over all kept terms) or ``term``
    (``item``: a term used more than in the language as a whole), and ``rank``
    counts from the largest value, ties by ``item``. All pairs are returned and
    the first ``top_terms`` terms. A source without terms has its pairs too.
    """
    with intermediate_tables(documents.sparkSession) as keep:
        terms = keep(kept_terms(documents, min_documents), "kept-terms")
        return stored(_ranked(terms, documents, top_terms), "source-divergence")


def _ranked(terms: DataFrame, documents: DataFrame, top_terms: int) -> DataFrame:
    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("n_terms"))
    counts = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
    groups = _texts(documents).select(*GROUP).distinct().join(counts.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left")
    groups = groups.join(langs, "lang", "left").fillna(0, ["total", "lang_total", "n_terms"])
    groups = stored(groups.join(groups.groupBy("lang").agg(F.count("*").alias("n_sources")), "lang"), "sources")
    shares = counts.join(groups, GROUP).withColumn("p", _share(F.col("n"), F.col("total"), F.col("n_terms")))

    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    outstanding = shares.withColumn("q", q).where("p > q")
    outstanding = outstanding.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), _excess(F.col("p"), F.col("q")).alias("value"))
    pairs = _source_pairs(groups, shares).select(*GROUP, F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(outstanding.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def _source_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The measure between all sources of a language, summed over blocks of its terms.

    Each block holds the shares of some terms in all sources as one matrix;
    every source lends it the share of a term that it never uses.
    """
    n_blocks = F.greatest(F.ceil(F.col("n_terms") * F.col("n_sources") / BLOCK_CELLS), F.lit(1)).cast("int")
    unused = _share(F.lit(0), F.col("total"), F.col("n_terms"))
    everywhere = groups.select(*GROUP, F.lit(None).cast("string").alias("term"), unused.alias("p"), F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"))
    cells = everywhere.union(shares.select(*GROUP, "term", "p", F.pmod(F.xxhash64("term"), n_blocks).cast("int")))

    def compare(block: pa.Table) -> pa.Table:
        given = block.column("term").is_null().to_numpy()
        names = block.column("source").filter(pa.array(given)).to_pylist()
        number = {name: i for i, name in enumerate(names)}
        source = np.array([number[s] for s in block.column("source").to_pylist()])
        p = block.column("p").to_numpy()
        coded = block.column("term").combine_chunks().dictionary_encode()
        share = np.tile(np.zeros(len(names), np.int64), (len(coded.dictionary), 1))
        share[:, source[given]] = p[given]
        share[coded.indices.filter(pa.array(~given)).to_numpy(), source[~given]] = p[~given]
        values = [((share[:, [i]] - share) ** 2 // share).sum(axis=0) for i in range(len(names))]
        here, other = np.nonzero(~np.eye(len(names), dtype=bool))
        columns = [pa.array(names, pa.string()).take(pa.array(i)) for i in (here, other)]
        lang = pa.array([block.column("lang")[0].as_py()] * len(here), pa.string())
        return pa.table([lang, *columns, pa.array(np.array(values, np.int64)[here, other], pa.int64())], ["lang", "source", "other", "value"])

    blocks = cells.groupBy("lang", "block").applyInArrow(compare, "lang string, source string, other string, value long")
    return blocks.groupBy(*GROUP, "other").agg(F.sum("value").alias("value"))
