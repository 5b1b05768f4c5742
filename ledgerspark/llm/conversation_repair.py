"""Cheapest repair of conversations whose turns are lost, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn and then user and
assistant turns by turns. What a repair costs depends on the roles and faults of
the turns alone, so each conversation becomes a short sequence of symbols. Most
of these sequences are made of the same parts. A grammar names the most frequent
pairs of neighbours again and again (Re-Pair), and every rule is solved once: a
matrix gives, for each state before and after the part, the least cost and the
edits that reach it. All conversations then use the same matrices.

Edits are kept as ropes, pairs of the edits of a rule's two halves, and spelled
out only when needed.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import intermediate_tables, stored

RULES_PER_ROUND = 32
MAX_RULES = 256
# A pair gets a rule if it makes up at least one in so many symbols.
RARE = 1_000
SEGMENT_ROWS = 4_096

INITIALS = "sua"
OTHER, NONE = 3, 4
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
_FIRST_SYMBOL, _FIRST_RULE = 0x21, 0x100
_ORDER = ["turn", "role", "digest"]
_LEGAL = {(0, 1), (1, 2), (2, 1)}
# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
_NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 2, 3, 2, 1

Rope = str | tuple
Row = dict[int, tuple[int, Rope]]


class Part(NamedTuple):
    """What is known of a run of turns: cheapest edits by state before and after, fault counts, outer roles."""

    edits: tuple[Row, ...]
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    first: int
    last: int


def spelled(rope: Rope) -> str:
    out, todo = [], [rope]
    while todo:
        rope = todo.pop()
        if isinstance(rope, str):
            out.append(rope)
        else:
            todo += [rope[1], rope[0]]
    return "".join(out)


def _offer(best: Row, state: int, cost: int, edits: Rope) -> None:
    """Keep the cheaper edits; of equally cheap ones those whose letters sort first."""
    known = best.get(state)
    if known is None or cost < known[0] or cost == known[0] and spelled(edits) < spelled(known[1]):
        best[state] = cost, edits


def _then(before: Row, edits: tuple[Row, ...]) -> Row:
    best: Row = {}
    for middle, (cost, rope) in before.items():
        for state, (more, rest) in edits[middle].items():
            _offer(best, state, cost + more, (rope, rest) if rope and rest else rope or rest)
    return best


def _inserts() -> tuple[Row, ...]:
    """Turns put in between: none, one or two lead from any state to the others."""
    out = []
    for state in range(4):
        row: Row = {state: (0, "")}
        at = state
        for n in (1, 2):
            at = _NEXT[at]
            _offer(row, at, n * INSERT, "I" * n)
        out.append(row)
    return tuple(out)


_INSERTS = _inserts()


def _symbol_part(symbol: str) -> Part:
    initial, fault = divmod(ord(symbol) - _FIRST_SYMBOL, 4)
    rows = []
    for state in range(4):
        row: Row = {}
        _offer(row, state, DELETE, "D")
        if fault not in (BLANK, DUPLICATE):
            left = LEFT_TRUNCATED if fault == TRUNCATED else 0
            _offer(row, _NEXT[state], REROLE + left, "R")
            if initial == NONE or initial == 0 and state == START or initial in (1, 2) and _NEXT[state] == initial + 1:
                _offer(row, state if initial == NONE else initial + 1, left, "K")
        rows.append(row)
    edits = tuple(_then(inserted, tuple(rows)) for inserted in _INSERTS)
    return Part(edits, fault == BLANK, fault == DUPLICATE, fault == TRUNCATED, 0, initial, initial)


def _joined(a: Part, b: Part) -> Part:
    counts = [x + y for x, y in zip(a[1:5], b[1:5])]
    counts[3] += (a.last, b.first) not in _LEGAL
    return Part(tuple(_then(row, b.edits) for row in a.edits), *counts, a.first, b.last)


@lru_cache(maxsize=4)
def solved_rules(pairs: tuple[str, ...]) -> dict[str, Part]:
    """Every symbol and rule with its part, from the shortest rules up."""
    parts = {chr(_FIRST_SYMBOL + i): _symbol_part(chr(_FIRST_SYMBOL + i)) for i in range(4 * (NONE + 1))}
    for i, (left, right) in enumerate(pairs):
        parts[chr(_FIRST_RULE + i)] = _joined(parts[left], parts[right])
    return parts


def compressed(symbols: str, pairs: tuple[str, ...]) -> str:
    for i, pair in enumerate(pairs):
        symbols = symbols.replace(pair, chr(_FIRST_RULE + i))
    return symbols


def frequent_pairs(sequences: DataFrame) -> tuple[str, ...]:
    """The grammar's rules in order: each names a pair of symbols or of earlier rules.

    Pairs are counted over all sequences, equal ones once with their number.
    Every round names the most frequent pairs in what the rules so far leave.
    """
    shapes = stored(sequences.groupBy("symbols").agg(F.count("*").alias("n")), "shapes")
    n_symbols = shapes.agg(F.sum(F.length("symbols") * F.col("n"))).first()[0] or 0
    pairs: tuple[str, ...] = ()
    while len(pairs) < MAX_RULES:
        known = pairs

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter = Counter()
            for batch in batches:
                for symbols, n in zip(*(c.to_pylist() for c in batch.columns)):
                    left = compressed(symbols, known)
                    for pair in zip(left, left[1:]):
                        counts["".join(pair)] += n
            yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["pair", "n"])

        found = shapes.mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        worth = found.where((F.col("n") > 1) & (F.col("n") * RARE >= n_symbols)).orderBy(F.desc("n"), "pair")
        new = [row.pair for row in worth.limit(min(RULES_PER_ROUND, MAX_RULES - len(pairs))).collect()]
        if not new:
            break
        pairs += tuple(new)
    return pairs


def _typed(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    return rows.withColumn("digest", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))


def _symbol(initial: Column, fault: Column) -> Column:
    number = F.coalesce(*(F.when(initial == c, i) for i, c in enumerate(INITIALS)), F.when(initial == "", NONE), F.lit(OTHER))
    return F.char(F.lit(_FIRST_SYMBOL) + number * 4 + fault)


def _turn_symbols(turns: DataFrame) -> DataFrame:
    """One row per distinct turn with the symbols of all its copies; a later turn with equal role and text is a duplicate."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    whole = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(blank, BLANK).when(~whole, TRUNCATED).otherwise(SOUND).alias("fault")
    order = F.struct(F.col("turn").isNotNull(), "turn")
    counted = turns.select("conv_id", *_ORDER, fault).groupBy("conv_id", *_ORDER, "fault").agg(F.count("*").cast("int").alias("copies"))
    first = counted.groupBy("conv_id", "digest").agg(F.min(order).alias("first"))
    rows = counted.join(first, ["conv_id", "digest"])
    initial = F.substring("role", 1, 1)
    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    symbols = F.concat(_symbol(initial, F.when(order > F.col("first"), again).otherwise(F.col("fault"))), F.repeat(_symbol(initial, again), F.col("copies") - 1))
    return rows.select("conv_id", *_ORDER, symbols.alias("symbols"))


def _sequences(turns: DataFrame) -> DataFrame:
    """The symbols of each conversation in order, in segments; a conversation may lie in many tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, symbols, n = None, [], 0
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if first and (row[0] != first[0] or n >= SEGMENT_ROWS):
                    out.append((*first, "".join(symbols)))
                    first = None
                if not first:
                    first, symbols, n = row[:-1], [], 0
                symbols.append(row[-1])
                n += len(row[-1])
            yield _batch(out, batch.schema)
        if first:
            yield _batch([(*first, "".join(symbols))], batch.schema)

    rows = _turn_symbols(turns).sort("conv_id", *_ORDER)
    return rows.mapInArrow(cut, rows.schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema.names)


class Conversation:
    """One conversation as it streams by: first its symbols, then its turns."""

    def __init__(self, conv_id, pairs: tuple[str, ...]):
        self.conv_id, self.pairs = conv_id, pairs
        self.state: Row = {START: (0, "")}
        self.decided: list[str] = []
        self.counts, self.last_role = [0, 0, 0, 0], None
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.audit: str | None = None
        self.at, self.role_state = 0, START

    def solve(self, symbols: str) -> None:
        """Extend the cheapest edits; letters that all of them share are settled."""
        parts = solved_rules(self.pairs)
        for symbol in compressed(symbols, self.pairs):
            part = parts[symbol]
            self.state = {s: (cost, spelled(edits)) for s, (cost, edits) in _then(self.state, part.edits).items()}
            self.counts = [n + more for n, more in zip(self.counts, part[1:5])]
            self.counts[3] += self.last_role is not None and (self.last_role, part.first) not in _LEGAL
            self.last_role = part.last
            shared = os.path.commonprefix([edits for _, edits in self.state.values()])
            if shared:
                self.decided.append(shared)
                self.state = {s: (cost, edits[len(shared) :]) for s, (cost, edits) in self.state.items()}

    def settle(self) -> None:
        if self.audit is None:
            ends: Row = {}
            for state, (cost, edits) in _then(self.state, _INSERTS).items():
                if state in (START, AFTER_ASSISTANT):
                    _offer(ends, 0, cost, edits)
            self.cost, edits = ends[0]
            self.audit = "".join([*self.decided, spelled(edits)])

    def _made(self, edit: str, text: str) -> tuple[str, str, str]:
        self.role_state = _NEXT[self.role_state]
        return edit, "user" if self.role_state == AFTER_USER else "assistant", text

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        self.settle()
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._made("I", "")

    def repaired(self, turn: int | None, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """What stands in the place of the next turn: edit, role and text of each row."""
        yield from self.inserted()
        if turn is not None and turn != self.last_turn:
            self.turns, self.last_turn = self.turns + 1, turn
            self.first_turn = turn if self.first_turn is None else self.first_turn
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            if role:
                self.role_state = INITIALS.index(role[0]) + 1
            yield edit, role, text
        elif edit == "R":
            yield self._made(edit, text)

    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0


def _streamed(batches: Iterator[pa.RecordBatch], pairs: tuple[str, ...]) -> Iterator[tuple[Conversation, list, bool]]:
    """Conversations with their repaired rows, some at a time, and whether that was the end."""
    current = None
    for batch in batches:
        for conv_id, turn, role, text, symbols in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "symbols"))):
            if current is None or conv_id != current.conv_id:
                if current:
                    yield current, list(current.inserted()), True
                current = Conversation(conv_id, pairs)
            if symbols is None:
                yield current, list(current.repaired(turn, role, text)), False
            else:
                current.solve(symbols)
    if current:
        yield current, list(current.inserted()), True


def _with_symbols(turns: DataFrame, sequences: DataFrame) -> DataFrame:
    """The symbols and then the turns of each conversation, in order.

    A digest of a whole conversation can only be taken in order, so its turns
    pass one task; they stream through it and are not held.
    """
    symbols = sequences.select("conv_id", F.lit(0).alias("kind"), *_ORDER, F.lit(None).cast("string").alias("text"), "symbols")
    rows = symbols.union(turns.select("conv_id", F.lit(1), *_ORDER, "text", F.lit(None).cast("string")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *_ORDER).drop("digest", "kind")


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1_000) -> Iterator[pa.RecordBatch]:
    out = []
    for row in rows:
        out.append(row)
        if len(out) == most:
            yield _batch(out, schema)
            out = []
    yield _batch(out, schema)


def _repair(turns: DataFrame, rows_of, fields: list[tuple[str, str, pa.DataType]]) -> DataFrame:
    turns = _typed(turns)
    key = turns.schema["conv_id"].dataType.simpleString()
    with intermediate_tables(turns.sparkSession) as keep:
        sequences = keep(_sequences(turns), "sequences")
        pairs = frequent_pairs(sequences)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = next(batches, None)
            if first is not None:
                schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *((n, t) for n, _, t in fields)])
                yield from _in_batches(rows_of(_streamed(_chained(first, batches), pairs)), schema)

        names = ", ".join(f"{name} {kind}" for name, kind, _ in fields)
        return stored(_with_symbols(turns, sequences).mapInArrow(run, f"conv_id {key}, {names}"), "repaired")


def _chained(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text is one space, rows without ``conv_id`` are left out. Rows count in the
    order of ``turn``, nulls first; rows of one turn in that of their roles.
    Keeping a turn costs nothing, giving it another role 2, deleting it 3 and
    inserting an empty turn 2; blank turns and later copies must go, and a
    truncated turn that stays costs 1. Returns ``conv_id``, ``place`` (from 0),
    ``role``, ``text`` and ``edit``: K kept, R given another role, I inserted.
    A conversation may lose all its turns.
    """

    def rows(stream) -> Iterator[tuple]:
        place = 0
        for conversation, lines, ended in stream:
            for edit, role, text in lines:
                yield conversation.conv_id, place, role, text, edit
                place += 1
            place = 0 if ended else place

    return _repair(turns, rows, [("place", "long", pa.int64()), ("role", "string", pa.string()), ("text", "string", pa.string()), ("edit", "string", pa.string())])


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost and letters of the cheapest repair, and a digest of the result.

    See ``repaired_turns`` for the rules. ``gaps`` are turn numbers missing
    between the first and the last. Each turn counts by its first fault: blank,
    then duplicate, then truncated. ``illegal`` are neighbours whose roles may
    not follow each other. ``audit`` has a letter for each edit, D for deleted
    turns too; of equally cheap repairs the one whose letters sort first is
    taken. ``repaired_sha256`` is of the lines ``role:text``.
    """

    def rows(stream) -> Iterator[tuple]:
        digest, empty = hashlib.sha256(), True
        for conversation, lines, ended in stream:
            for _, role, text in lines:
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
            if ended:
                yield conversation.conv_id, conversation.gaps(), *conversation.counts, conversation.cost, conversation.audit, digest.hexdigest()
                digest, empty = hashlib.sha256(), True

    counts = [(name, "long", pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return _repair(turns, rows, [*counts, ("audit", "string", pa.string()), ("repaired_sha256", "string", pa.string())])
