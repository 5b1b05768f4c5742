"""Finding secrets in whole texts through a trigram index.

For each rule a Boolean query over trigrams is derived from its regular
expression: any text that the rule matches satisfies it. A few megabytes of
texts form one index segment, with a posting list for each trigram that some
query names; intersecting and uniting the lists gives the candidates of a
rule, and only those are searched with the regular expression itself. A rule
that no trigram can stand for is run over every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import small_batches

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
MAX_STRINGS = 64
SLICE = 1 << 20
BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. A match counts if its ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    min_chars: int
    group: int = 0
    ignore_case: bool = False

    @property
    def flags(self) -> int:
        return re.ASCII | (re.IGNORECASE if self.ignore_case else 0)


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=12,
        group=2,
        ignore_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=18),
    SecretRule("hex", r"[0-9a-f]{16,}", min_chars=16),
)


# A query is a trigram, ("and", parts), ("or", parts), or None where nothing is required.
def trigram_query(pattern: str, flags: int = 0):
    """What trigrams of the lower-cased UTF-8 text every match of ``pattern`` needs."""
    return _sequence(sre_parser.parse(pattern, flags))


def _sequence(items):
    required, run = [], {""}
    for item in items:
        strings = _strings(item)
        if strings is not None and len(run) * len(strings) <= MAX_STRINGS:
            run = {a + b for a, b in product(run, strings)}
            continue
        required.append(_spelled(run))
        run = {""}
        if strings is not None:
            run = strings
        else:
            required.append(_required(item))
    return _all([*required, _spelled(run)])


def _strings(item) -> set[str] | None:
    """All strings that a node can match, if they are few."""
    op, value = item
    if op is sre.LITERAL:
        return {chr(value)}
    if op is sre.IN and all(kind is sre.LITERAL for kind, _ in value) and len(value) <= 8:
        return {chr(code) for _, code in value}
    if op is sre.SUBPATTERN:
        return _joined(value[3])
    if op is sre.BRANCH:
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts or sum(map(len, parts)) > MAX_STRINGS else set().union(*parts)
    if op is sre.MAX_REPEAT and value[0] == 0 and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else inner | {""}
    return None


def _joined(items) -> set[str] | None:
    out = {""}
    for item in items:
        strings = _strings(item)
        if strings is None or len(out) * len(strings) > MAX_STRINGS:
            return None
        out = {a + b for a, b in product(out, strings)}
    return out


def _required(item):
    op, value = item
    if op is sre.SUBPATTERN:
        return _sequence(value[3])
    if op is sre.BRANCH:
        return _any([_sequence(branch) for branch in value[1]])
    if op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[0] > 0:
        return _sequence(value[2])
    return None


def _spelled(strings: set[str]):
    grams = []
    for text in strings:
        raw = text.encode().lower()
        grams.append(_all([raw[i : i + 3] for i in range(len(raw) - 2)]))
    return _any(grams)


def _all(parts):
    parts = sorted({p for p in parts if p is not None}, key=repr)
    return None if not parts else parts[0] if len(parts) == 1 else ("and", tuple(parts))


def _any(parts):
    return None if None in parts else parts[0] if len(parts) == 1 else ("or", tuple(sorted(set(parts), key=repr)))


def query_trigrams(query) -> set[bytes]:
    if query is None:
        return set()
    return {query} if isinstance(query, bytes) else set().union(*map(query_trigrams, query[1]))


class TrigramIndex:
    """Posting lists over one batch of texts, for the trigrams of a vocabulary."""

    def __init__(self, texts: list[str], vocabulary: list[bytes], lookup: np.ndarray):
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        starts = np.cumsum([0, *(len(x) + 1 for x in raw)])
        data = np.frombuffer(b"\0".join(raw).lower(), np.uint8)
        found = []
        for lo in range(0, len(data) - 2, SLICE):
            part = data[lo : lo + SLICE + 2].astype(np.int32)
            gram = lookup[(part[:-2] << 16) | (part[1:-1] << 8) | part[2:]]
            at = np.flatnonzero(gram)
            found.append((np.searchsorted(starts, at + lo, "right") - 1) * (len(vocabulary) + 1) + gram[at])
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, int)
        text, gram = np.divmod(pairs, len(vocabulary) + 1)
        self._postings = {v: text[gram == i] for i, v in enumerate(vocabulary, 1)}
        self._every = np.arange(len(texts))

    def candidates(self, query) -> np.ndarray:
        if query is None:
            return self._every
        if isinstance(query, bytes):
            return self._postings[query]
        parts = [self.candidates(part) for part in query[1]]
        merged = parts[0]
        for part in parts[1:]:
            merged = np.intersect1d(merged, part, True) if query[0] == "and" else np.union1d(merged, part)
        return merged


def trigram_lookup(vocabulary: list[bytes]) -> np.ndarray:
    """For each possible trigram its number in the vocabulary, from 1, or 0."""
    table = np.zeros(1 << 24, np.uint8 if len(vocabulary) < 256 else np.uint16)
    for i, gram in enumerate(vocabulary, 1):
        table[int.from_bytes(gram, "big")] = i
    return table


class SecretScanner:
    """Finds the secrets of a batch of texts."""

    def __init__(self, rules: tuple[SecretRule, ...]):
        self.rules = rules
        self._queries = [trigram_query(rule.pattern, rule.flags) for rule in rules]
        self._searches = [re.compile(rule.pattern, rule.flags) for rule in rules]
        self._vocabulary = sorted(set().union(*map(query_trigrams, self._queries)))
        self._lookup = trigram_lookup(self._vocabulary)

    def spans(self, texts: list[str]) -> list[list[dict]]:
        """For each text its spans by start, then by the order of the rules."""
        index = TrigramIndex(texts, self._vocabulary, self._lookup)
        found: list[list[tuple]] = [[] for _ in texts]
        for order, (rule, query, search) in enumerate(zip(self.rules, self._queries, self._searches)):
            for i in index.candidates(query).tolist():
                for match in search.finditer(texts[i]):
                    a, b = match.span(rule.group)
                    if b - a >= rule.min_chars:
                        found[i].append((match.start(), order, match.end()))
        return [[{"kind": self.rules[k].kind, "start": a, "end": b} for a, k, b in sorted(f)] for f in found]


def find_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """``doc_id`` and ``spans`` for every document: kind, start and end in code points, end exclusive.

    Matches of one kind don't overlap, those of different kinds may. Spans are
    ordered by start, then by the order of the rules. A null or empty text has
    none. Repeated rows stay; other columns are not read.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules)
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in small_batches(batches, "text", BATCH_BYTES):
            spans = scanner.spans([t or "" for t in batch.column("text").to_pylist()])
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, span)], ["doc_id", "spans"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scanned, f"doc_id {key}, spans {SPANS_TYPE}")


def redact_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """``documents`` with ``[kind]`` in place of each secret in ``text``, and ``n_chars``, if there, set anew.

    Overlapping secrets become one mark, that of the first. Texts without
    secrets, null ones included, stay as they are.
    """

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules)
        for batch in small_batches(batches, "text", BATCH_BYTES):
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(scanner.spans([t or "" for t in texts])):
                if spans:
                    texts[i] = _masked(texts[i], spans)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch.schema.field("text").type))

    clean = documents.mapInArrow(redacted, documents.schema)
    if "n_chars" not in documents.columns:
        return clean
    return clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast(documents.schema["n_chars"].dataType), "n_chars"))


def _masked(text: str, spans: list[dict]) -> str:
    parts, end = [], 0
    for span in spans:
        if span["start"] >= end:
            parts += [text[end : span["start"]], f"[{span['kind']}]"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.concat_ws(",", parts)


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document, how many secrets of each kind it holds and where, with a digest of the places."""

    def n(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    places = span_text(F.col("spans"))
    return find_secrets(documents).select(
        "doc_id", *(n(rule.kind) for rule in SECRET_RULES), F.sha2(places, 256).alias("base_sha256"), places.alias("spans")
    )
