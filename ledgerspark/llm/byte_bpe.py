"""Byte-level BPE encoding and decoding of whole texts as a tree reduction.

A text is halved until its parts are short, the parts are encoded on their own,
and neighbours are joined by encoding a window around their border again. The
window grows on each side until it reaches a stable cut (see
``bpe_vocabulary``): no token outside it can change, so the tokens equal those
of one pass over the whole text. Decoding concatenates up the same tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.bpe_vocabulary import encoding, first_cut, last_cut, read_rank_file, text_encoder

LEAF_CHARS = 8192
LEAF_TOKENS = 8192
FIRST_WINDOW = 64

Encode = Callable[[str], list[int]]


def encode_tree(text: str, encode: Encode, leaf: int = LEAF_CHARS) -> list[int]:
    """The tokens of ``text``, equal to ``encode(text)``."""
    if len(text) <= leaf:
        return encode(text)
    middle = len(text) // 2
    left, right = encode_tree(text[:middle], encode, leaf), encode_tree(text[middle:], encode, leaf)
    return join_neighbours(text, middle, left, right, encode)


def join_neighbours(text: str, border: int, left: list[int], right: list[int], encode: Encode) -> list[int]:
    """Tokens of ``text`` from those of ``text[:border]`` and ``text[border:]``."""
    window, lo = FIRST_WINDOW, None
    while lo is None and window < border:
        lo, window = last_cut(text, border - window, border), 2 * window
    window, hi = FIRST_WINDOW, None
    while hi is None and window < len(text) - border:
        hi, window = first_cut(text, border, border + window), 2 * window
    kept_left = left[: len(left) - len(encode(text[lo:border]))] if lo is not None else []
    kept_right = right[len(encode(text[border:hi])):] if hi is not None else []
    return kept_left + encode(text[lo or 0:hi]) + kept_right


def decode_tree(ids: np.ndarray, decode: Callable[[list[int]], bytes], leaf: int = LEAF_TOKENS) -> bytes:
    """The bytes that ``ids`` stand for."""
    if len(ids) <= leaf:
        return decode(ids.tolist())
    middle = len(ids) // 2
    return decode_tree(ids[:middle], decode, leaf) + decode_tree(ids[middle:], decode, leaf)


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: ``doc_id`` and ``token_ids``, little-endian unsigned 32-bit ids.

    A null text counts as empty and has no ids. Repeated rows and null keys
    stay as they are; columns other than ``doc_id`` and ``text`` are not read.
    """
    ranks = read_rank_file(rank_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(ranks)
        for batch in batches:
            ids = [np.asarray(encode_tree(t.as_py() or "", encode), "<u4").tobytes() for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    return documents.select("doc_id", "text").mapInArrow(encoded, f"doc_id {_type(documents)}, token_ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``text_bytes``, the bytes that each row's ``token_ids`` stand for; null ids give no bytes."""
    ranks = read_rank_file(rank_file)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoding(ranks).decode_bytes
        for batch in batches:
            out = [decode_tree(np.frombuffer(x.as_py() or b"", "<u4"), decode) for x in batch.column("token_ids")]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("token_ids"), pa.array(out, pa.binary())], ["doc_id", "token_ids", "text_bytes"]
            )

    columns = encoded.select("doc_id", "token_ids")
    return columns.mapInArrow(decoded, f"doc_id {_type(encoded)}, token_ids binary, text_bytes binary")


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encodes every document, decodes the ids again and returns lengths and SHA-256 digests of both."""
    both = decode_documents(encode_documents(documents, rank_file), rank_file)
    return both.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )


def _type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()
