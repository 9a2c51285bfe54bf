"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Turns can be kept, given another role, deleted, or
inserted without text; the cheapest edits win, and of equally cheap ones those
whose initials come first.  What the choice depends on is one letter a turn, so
only these letters are gathered by conversation.  The texts stay spread over
tasks, also those of a conversation that holds a large part of all rows.

Depth-first branch and bound finds the edits: an explicit stack holds open
prefixes, bounds on what the remaining turns cost at least cut those that can't
win, and a table of the costs seen at each turn and role state cuts the ones that
another prefix dominates.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.ranking import positions_within
from chatlens.llm.common import prepare, stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs

SPACES = " \t\n\x0b\x0c\r"
# States of a repaired prefix: nothing yet, a system turn, a user turn, an assistant turn.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {_NONE: {"s": _SYSTEM, "u": _USER}, _SYSTEM: {"u": _USER}, _USER: {"a": _ASSISTANT}, _ASSISTANT: {"u": _USER}}
# Turns inserted at the end of a conversation, by its state.
_CLOSING = ("", "ua", "a", "")
# A turn's letter: role initial s, u, a or other; upper case where it is truncated; "-" where it must go.
_LETTERS = "suaoSUAO-"
# Conversations up to this length are often alike, so their edits are remembered.
_REMEMBERED_TURNS = 32
# Turns whose letters are joined first, in tasks of their own.
_BLOCK_BITS = 6


def _edits(state: int, letter: str) -> list[tuple[str, int, int, str]]:
    """``(initials, cost, next state, new roles)`` of what can be done with a turn, by initials.

    A turn is inserted before one that stays, never before a deleted one: the
    same edits the other way round cost as much and come first.
    """
    found = [("D", DELETE, state, "-")]
    if letter == "-":
        return found
    extra, initial = TRUNCATED * letter.isupper(), letter.lower()
    inserted = "a" if state == _USER else "u"
    for before in ("", inserted):
        at = _AFTER[state][before] if before else state
        for role, after in _AFTER[at].items():
            prefix, cost = "I" * len(before), INSERT * len(before) + extra
            if role == initial:
                found.append((prefix + "K", cost + KEEP, after, before + "k"))
            elif role != "s":
                found.append((prefix + "R", cost + REROLE, after, before + role.upper()))
    return sorted(found)


_EDITS = {letter: [_edits(state, letter) for state in range(4)] for letter in _LETTERS}


def cheapest_edits(letters: str) -> tuple[int, str, list[str]]:
    """Cost and initials of a conversation's best edits, and for each turn its new roles.

    The new roles of a turn are ``-`` if it is deleted, else an inserted role's
    initial (if any) followed by ``k`` for a kept role or ``U`` or ``A`` for a new
    one.  A last entry holds the roles inserted at the end.
    """
    n = len(letters)
    # The least that the turns from i on can cost in each state, whatever their initials.
    bounds = [[INSERT * len(c) for c in _CLOSING]]
    for letter in reversed(letters):
        rest = bounds[-1]
        bounds.append([min(cost + rest[after] for _, cost, after, _ in edits) for edits in _EDITS[letter]])
    bounds.reverse()
    best_cost, best, proved = None, None, bounds[0][_NONE]
    seen: list[dict[int, int]] = [{} for _ in range(n + 1)]
    path: list = [None] * n
    stack = [(0, _NONE, 0, None)]
    while stack:
        i, state, cost, edit = stack.pop()
        if i:
            path[i - 1] = edit
        limit = proved if best_cost is None else best_cost
        # Prefixes come in the order of their initials: of equal ones, the first to get here wins.
        if cost + bounds[i][state] > limit or seen[i].get(state, cost + 1) <= cost:
            continue
        seen[i][state] = cost
        if i == n:
            cost += INSERT * len(_CLOSING[state])
            if best_cost is None or cost < best_cost:
                best_cost, best = cost, (path.copy(), _CLOSING[state])
            if best_cost == proved:
                break
            continue
        for edit in reversed(_EDITS[letters[i]][state]):
            stack.append((i + 1, edit[2], cost + edit[1], edit))
    edits, closing = best
    return best_cost, "".join(e[0] for e in edits) + "I" * len(closing), [*(e[3] for e in edits), closing]


_remembered = functools.lru_cache(1 << 16)(cheapest_edits)


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``fault`` of every turn.

    A turn's fault is the first that applies: ``blank``, ``duplicate`` (role and
    text stand earlier in the conversation) or ``truncated`` (no ``.``, ``!`` or
    ``?`` at the end), else null.  Null roles and texts count as one space.
    """
    space = F.lit(" ")
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                         F.coalesce("text", space).alias("text"))
    # A row number needs no more than the current row, so many copies of one text don't fill a task's memory.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    text = F.rtrim("text", F.lit(SPACES))
    return turns.withColumn("fault", F.when(text == "", "blank").when(earlier, "duplicate")
                            .when(~F.substring(text, -1, 1).isin(".", "!", "?"), "truncated"))


def in_order(faulty: DataFrame) -> DataFrame:
    """Add ``place``, which ascends by conversation and turn (nulls first; equal turns by role and text).

    Rows are dealt by ranges, so a large conversation lies in several tasks.
    """
    order = ["conv_id", "turn", "role", "text", F.col("fault") == "duplicate"]
    order[-1] = F.coalesce(order[-1], F.lit(False))
    return stored(faulty.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("place", F.monotonically_increasing_id()), "turns_in_order")


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            letters = "".join(b["letters"] for b in row["blocks"])
            initials = "".join(b["initials"] for b in row["blocks"])
            cost, audit, roles = (_remembered if len(letters) <= _REMEMBERED_TURNS else cheapest_edits)(letters)
            steps, done = [], 0
            for block in row["blocks"]:
                steps.append({"first": block["first"], "roles": roles[done:done + len(block["letters"])]})
                done += len(block["letters"])
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            rows.append({"conv_id": row["conv_id"], "cost": cost, "audit": audit, "illegal": illegal,
                         "closing": roles[-1], "steps": steps})
        yield pa.RecordBatch.from_pylist(rows, schema=_PLAN_ARROW)


_PLAN = ("conv_id long, cost long, audit string, illegal long, closing string, "
         "steps array<struct<first: long, roles: array<string>>>")
_PLAN_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()),
    ("closing", pa.string()),
    ("steps", pa.list_(pa.struct([("first", pa.int64()), ("roles", pa.list_(pa.string()))])))])


def plan_edits(ordered: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation of :func:`in_order`.

    Returns ``conv_id``, ``cost``, ``audit`` (initials of the edits), ``illegal``
    (neighbouring turns whose roles may not follow each other), and what
    :func:`repaired_turns` needs.  A conversation's task holds two letters a turn.
    """
    prepare(ordered.sparkSession)
    role = F.substring("role", 1, 1)
    initial = F.when(role.isin("s", "u", "a"), role).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(initial))
              .otherwise(initial))
    # Letters are joined by stretches of neighbouring places first, so that a large conversation comes as few rows.
    block = ordered.groupBy("conv_id", F.shiftright("place", _BLOCK_BITS).alias("block")).agg(
        F.min("place").alias("first"),
        F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"), initial.alias("initial")))).alias("v"))
    whole = block.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "first", F.array_join("v.letter", "").alias("letters"), F.array_join("v.initial", "").alias("initials"),
    ))).alias("blocks"))
    return stored(whole.mapInArrow(_solved, _PLAN), "turn_edits")


def _full_role(initial: Column) -> Column:
    return F.when(F.lower(initial) == "u", "user").otherwise("assistant")


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after their edits: ``conv_id``, ``place``, ``part``, ``role`` and ``text``.

    ``place`` and ``part`` order the turns of a conversation.
    """
    steps = plans.select(F.explode("steps").alias("s")).select("s.first", F.posexplode("s.roles").alias("k", "roles"))
    edited = ordered.join(steps.select((F.col("first") + F.col("k")).alias("place"), "roles"), "place").where(
        "roles <> '-'")
    inserted = F.when(F.length("roles") == 2, F.struct(
        F.lit(0).alias("part"), _full_role(F.substring("roles", 1, 1)).alias("role"), F.lit("").alias("text")))
    new_role = F.substring("roles", -1, 1)
    own = F.struct(F.lit(1).alias("part"), F.when(new_role == "k", F.col("role")).otherwise(_full_role(new_role))
                   .alias("role"), F.col("text").alias("text"))
    turns = edited.select("conv_id", "place", F.inline(F.array_compact(F.array(inserted, own))))
    last = plans.where("closing <> ''").select(
        "conv_id", F.lit((1 << 63) - 1).alias("place"), F.posexplode(F.split("closing", "")).alias("part", "role"))
    return turns.unionByName(last.select("conv_id", "place", "part", _full_role(F.col("role")).alias("role"),
                                         F.lit("").alias("text")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest legal form of every conversation: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Nulls count as one
    space, turns without a number come first.  Conversations of which nothing is
    left have no rows.
    """
    ordered = in_order(with_faults(turns))
    numbered = positions_within(repaired_turns(ordered, plan_edits(ordered)), ["conv_id"], ["place", "part"], "turn")
    return numbered.select("conv_id", (F.col("turn") - 1).alias("turn"), "role", "text")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, read one after the other."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if digest is None or conv != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _digest_rows(done)
    if digest:
        yield _digest_rows([(current, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                       pa.array([r[1] for r in rows], pa.string())], names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``conv_ids``, and what its cheapest repair does.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and
    the last; ``blank``, ``duplicate`` and ``truncated`` turns; ``illegal``
    neighbours; ``cost`` and ``audit`` of the edits; and ``repaired_sha256`` over
    the repaired ``role:text`` lines.  A conversation without turns has zeros, an
    empty audit and the hash of an empty text.
    """
    ordered = in_order(with_faults(turns))
    plans = plan_edits(ordered)
    faults = ["blank", "duplicate", "truncated"]
    # By turn first: its rows are few, and then every turn number counts once.
    by_turn = ordered.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in faults])
    counts = by_turn.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(f).alias(f) for f in faults])
    # A hash reads a conversation's turns in order, holding only one batch of them.
    hashes = (repaired_turns(ordered, plans).repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
              .select("conv_id", "role", "text").mapInArrow(_digests, "conv_id long, repaired_sha256 string"))
    found = conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    for part in (counts, plans.select("conv_id", "illegal", "cost", "audit"), hashes):
        found = found.join(part, "conv_id", "left")
    return found.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["gaps", *faults, "illegal", "cost"]],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
