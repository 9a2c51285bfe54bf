"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from chatlens.llm import turn_repair

LEGAL = re.compile("(s?(ua)+)?")


def tried_edits(turns):
    """Cheapest edits of ``(initial, fault)`` turns, ties by initials, by trying all of them."""
    best = None
    # Cheapest first; an entry is (cost, initials, turns read, role initials).
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, i, roles = heapq.heappop(heap)
        if best and cost > best[0]:
            break
        if i == len(turns) and LEGAL.fullmatch(roles):
            best = min(best or (cost, audit, roles), (cost, audit, roles))
        if len(audit) < 2 * len(turns) + 2:
            for role in "ua":
                heapq.heappush(heap, (cost + 2, audit + "I", i, roles + role))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, roles + role))
    return best


def letters(turns):
    return "".join("-" if f in ("blank", "duplicate") else i.upper() if f else i for i, f in turns)


def test_edits_are_the_cheapest_of_all():
    faults = [None, "truncated", "blank"]
    every = [list(t) for n in range(3) for t in itertools.product(itertools.product("suao", faults), repeat=n)]
    chance = random.Random(3)
    every += [[(chance.choice("suao"), chance.choice([None, None, *faults])) for _ in range(chance.choice([3, 4]))]
              for _ in range(60)]
    for turns in every:
        cost, audit, _ = turn_repair.cheapest_edits(letters(turns))
        assert (cost, audit) == tried_edits(turns)[:2], turns


def test_a_very_long_conversation_takes_seconds():
    cost, audit, roles = turn_repair.cheapest_edits("u" * 200_000 + "-oA" * 1000)
    assert cost > 0 and len(roles) == 203_001 and audit.count("D") >= 1000


# Made-up turns with every kind of fault.
ODD = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 5, "user", "cut off"),
    (2, 0, "assistant", "Early."), (2, 0, "assistant", "Early."), (2, None, "user", " \n\t"), (2, 3, None, None),
    (3, 1, "system", "Only this."), (4, None, None, None), (4, None, None, None),
    (5, 1, "tool", "é?"), (5, 2, "user", "x" * 200_000 + "."), (5, 3, "user", "again. \r\n"), (5, 9, "", ""),
]


@pytest.fixture(scope="module")
def odd_turns(spark):
    return spark.createDataFrame([(*r, "clash") for r in ODD], "conv_id long, turn int, role string, text string, fault string")


def plain_report(rows):
    rows = sorted(((t is not None, t or 0, r or " ", " " if x is None else x) for _, t, r, x in rows))
    seen, turns = set(), []
    for _, _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not body else "duplicate" if (role, text) in seen
                 else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role[:1] if role[:1] in ("s", "u", "a") else "o", fault))
    numbers = {t for known, t, *_ in rows if known}
    pairs = [a[0] + b[0] for a, b in zip(turns, turns[1:])]
    cost, audit, roles = tried_edits(turns)
    left, lines, full = iter(rows), [], {"s": "system", "u": "user", "a": "assistant"}
    kept = iter(roles)
    for edit in audit:
        row = next(left) if edit != "I" else None
        if edit != "D":
            role = full[next(kept)]
            lines.append(f"{row[2] if edit == 'K' else role}:{row[3] if row else ''}")
    faults = [f for _, f in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report_equals_a_plain_one(spark, odd_turns):
    ids = spark.createDataFrame([(k,) for k in (1, 1, 2, 3, 4, 5, 77)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_report(odd_turns, ids).collect()}
    assert got.pop(77) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {k: plain_report([r for r in ODD if r[0] == k]) for k in range(1, 6)}


def test_a_large_conversation_lies_in_many_stretches(spark):
    chance = random.Random(4)
    rows = [(1, k, chance.choice(["user", "assistant"]), f"Turn {k}.") for k in range(300)]
    rows += [(2, k, r, f"{r}.") for k, r in enumerate(["user", "assistant"])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    repaired = turn_repair.repair_conversations(turns).orderBy("conv_id", "turn").collect()
    first = [r for r in repaired if r.conv_id == 1]
    assert [r.turn for r in first] == list(range(len(first)))
    assert [r.role for r in first] == ["user", "assistant"] * (len(first) // 2)
    texts = [r.text for r in first if r.text]
    assert texts == sorted(texts, key=lambda t: int(t[5:-1])) and len(texts) > 250
    assert [tuple(r)[1:] for r in repaired if r.conv_id == 2] == [(0, "user", "user."), (1, "assistant", "assistant.")]


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_report(turns, turns.select("conv_id")).count() == 0
    assert turn_repair.repair_conversations(turns).count() == 0
