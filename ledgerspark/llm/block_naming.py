"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. The distinct blocks are sorted and
numbered, then the distinct pairs of neighbouring names are sorted and
numbered, and so on, until each text has one name. Two texts of as many blocks
get one name exactly if they are equal.

Blocks are sorted by a 64-bit hash, then by their characters. Characters only
have to be moved where a hash occurs more than once: they are compared there,
and if they differ, each gets a name of its own. So no hash decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import broadcast_if_small, stored

BLOCK_CHARS = 4096
KEY = ["doc_id", "n_chars", "hash"]


def normalized_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    # Single spaces, by far the most runs, are not matched, as they stay as they are.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def text_identities(texts: DataFrame, block_chars: int = BLOCK_CHARS, block_hash: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """Adds ``n_blocks`` and ``name``; rows agree in both exactly if their ``text`` is equal.

    ``texts`` has the columns of ``KEY`` and ``text``; one row per key is enough.
    An empty text is one empty block.
    """
    blocks = F.regexp_extract_all("text", F.lit("(?s).{1,%d}" % block_chars), F.lit(0))
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(blocks)
    pieces = texts.select(*KEY, blocks.alias("blocks"))
    # No text is without blocks. The plain explode would filter for that first, and cut every text twice.
    pieces = pieces.select(*KEY, F.size("blocks").alias("n_blocks"), F.posexplode_outer("blocks").alias("at", "block"))
    level = _named_blocks(pieces.withColumn("block_hash", block_hash("block")))
    named = level.where("n_blocks = 1").select(*KEY, "n_blocks", "name")
    width = level.agg(F.max("n_blocks")).first()[0] or 1
    reach = 1
    while reach < width:
        half = F.col("at") % 2
        pairs = level.where(F.col("n_blocks") > reach).groupBy(*KEY, "n_blocks", F.floor(F.col("at") / 2).cast("int").alias("at"))
        pairs = pairs.agg(F.max(F.when(half == 0, F.col("name"))).alias("left"), F.max(F.when(half == 1, F.col("name"))).alias("right"))
        pairs = pairs.fillna(-1, ["right"])
        level = stored(pairs.join(_numbered(pairs.select("left", "right")), ["left", "right"]).drop("left", "right"), "names")
        named = named.union(level.where((F.col("n_blocks") > reach) & (F.col("n_blocks") <= 2 * reach)).select(*KEY, "n_blocks", "name"))
        reach *= 2
    return named


def _numbered(values: DataFrame) -> DataFrame:
    """The distinct rows with a ``name`` each. They are sorted where they lie after the shuffle, so none is sampled to plan ranges."""
    names = values.distinct().sortWithinPartitions(*values.columns).withColumn("name", F.monotonically_increasing_id())
    return stored(names, "names")


def _named_blocks(pieces: DataFrame) -> DataFrame:
    """Puts a name in place of each ``block``."""
    light = stored(pieces.drop("block"), "blocks")
    repeated = stored(light.groupBy("block_hash").agg(F.count("*").alias("n")).where("n > 1").select("block_hash"), "blocks")
    compared = pieces.select("block_hash", "block").join(broadcast_if_small(repeated), "block_hash", "left_semi")
    texts_of = compared.distinct().groupBy("block_hash").agg(F.count("*").alias("n"))
    clashing = stored(texts_of.where("n > 1").select("block_hash"), "blocks")
    if clashing.isEmpty():
        return stored(light.join(_numbered(light.select("block_hash")), "block_hash").drop("block_hash"), "names")
    # Only blocks whose hash stands for several texts are named by their characters.
    clash = clashing.withColumn("clashes", F.lit(True))
    exact = pieces.join(clash, "block_hash", "left").withColumn("block", F.when(F.col("clashes"), F.col("block")).otherwise("")).drop("clashes")
    by = ["block_hash", "block"]
    return stored(exact.join(_numbered(exact.select(*by)), by).drop(*by), "names")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """For every row, the document that stays of its group of equal texts.

    Texts are equal if they are identical after each run of ASCII white space
    is one space; null counts as empty. Returns ``doc_id``, ``keep_id`` (the
    smallest ``doc_id`` of the group), ``group_size`` (in rows), ``kept`` and
    ``text_sha256`` of the normalised text. ``doc_id`` is expected to be
    unique; rows that repeat both ``doc_id`` and text are all marked alike.
    """
    texts = documents.select("doc_id", normalized_text(F.col("text")).alias("text"))
    hashed = texts.select("doc_id", F.char_length("text").alias("n_chars"), F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    hashed = stored(hashed, "texts")
    identities = text_identities(texts.withColumns({"n_chars": F.char_length("text"), "hash": F.xxhash64("text")})).distinct()
    rows = stored(hashed.join(identities, KEY, "left"), "texts")
    groups = rows.groupBy("n_blocks", "name").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("size")).where("size > 1")
    joined = rows.join(broadcast_if_small(stored(groups, "groups")), ["n_blocks", "name"], "left")
    keep = F.coalesce("first_id", "doc_id")
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == keep, F.lit(False)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without those whose text an earlier ``doc_id`` has."""
    groups = exact_duplicates(documents)
    dropped = stored(groups.where(F.col("doc_id") != F.col("keep_id")).select("doc_id"), "dropped")
    return documents.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(documents.columns)
