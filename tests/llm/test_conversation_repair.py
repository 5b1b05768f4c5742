import hashlib
import heapq
import random
import re

import pytest

from ledgerspark.llm import conversation_repair
from ledgerspark.llm.conversation_repair import repair_report, repaired_turns

WHITE = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(rows):
    """Tries edits in the order of cost and letters until the roles are sound. Rows are role, text, fault."""
    todo, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, lines = heapq.heappop(todo)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        if (i, roles) in seen or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        seen.add((i, roles))
        for role in ("user", "assistant"):
            heapq.heappush(todo, (cost + 2, audit + "I", i, roles + role[0], (*lines, f"{role}:")))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(todo, (cost + 3, audit + "D", i + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                heapq.heappush(todo, (cost, audit + "K", i + 1, roles + role[:1], (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(todo, (cost + 2, audit + "R", i + 1, roles + new[0], (*lines, f"{new}:{text}")))


def by_definition(turns):
    rows, seen = [], set()
    for _, role, text in turns:
        fault = "blank" if not text.strip(WHITE) else "duplicate" if (role, text) in seen else "" if text.rstrip(WHITE)[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [f for _, _, f in rows]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, lines = cheapest(rows)
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest()


def conversations(seed, n, longest):
    """Made-up turns with roles out of order, repeats, blanks and missing turn numbers."""
    pick = random.Random(seed)
    out = {}
    for conv in range(n):
        turn, turns = 0, []
        for _ in range(pick.randint(1, longest)):
            turn += pick.choice([1, 1, 1, 2])
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", "", "s"])
            text = pick.choice(["Yes.", "No", "Why? ", "", " \t", "é!\n", f"It is {turn}.", f"It is {turn}", "a:b."])
            turns += [(None if pick.random() < 0.02 and not turns else turn, role, text)] * pick.choice([1, 1, 1, 1, 2, 3])
        out[conv] = turns
    return out


@pytest.mark.parametrize("segment", [4_096, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT_ROWS", segment)
    monkeypatch.setattr(conversation_repair, "RARE", 10_000)
    made = conversations(segment, 300, 9)
    rows = [(c, *t, "extra") for c, turns in made.items() for t in turns]
    random.Random(1).shuffle(rows)
    report = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert report == {c: by_definition(turns) for c, turns in made.items()}


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hello.", ""), (1, 1, "user", "Hello.", ""), (1, 2, "user", "Hi!", ""), (1, 3, "user", "Bye.", ""),
            (2, 0, None, None, ""), (None, 0, "user", "Hi.", "")]
    got = sorted(map(tuple, repaired_turns(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == [(1, 0, "system", "Be kind.", "K"), (1, 1, "user", "Hello.", "K"), (1, 2, "assistant", "", "I"), (1, 3, "user", "Hi!", "K"), (1, 4, "assistant", "Bye.", "R")]


def test_a_long_conversation(spark):
    turns = [(i, ("user", "assistant")[i % 2], f"Number {i}.") for i in range(20_000)]
    turns[7_000] = (7_000, "user", "")
    made = spark.createDataFrame([(5, *t, None) for t in turns], SCHEMA)
    row = repair_report(made).first()
    assert (row.cost, row.blank, row.illegal, len(row.audit)) == (5, 1, 0, 20_001)
    assert repair_report(made.limit(0)).count() == 0
