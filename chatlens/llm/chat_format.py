"""Training text from conversations that were stored in different layouts.

The field paths of a table, hashed, name the layout it is in; each known layout
has a declared mapping to plain turns.  Turns are then written with one
template whose marks cannot be forged by a text: control strings inside texts
are escaped, and reading the result back gives the very same turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.llm.common import prepare, stored

# Names that layouts use for the same three roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Layout:
    """How the rows of one layout become turns.

    ``items`` names an array of turns inside the row; without it the row itself
    holds them.  ``turns`` lists (role, text fields): a role in braces is read
    from that field, and several text fields are joined by an empty line.
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...]
    items: str = ""
    order: str = ""

    def paths(self) -> set[str]:
        inner = f"{self.items}[]." if self.items else ""
        fields = {f for role, texts in self.turns for f in (role.strip("{}") if role[0] == "{" else "", *texts)}
        return {inner + f for f in fields if f} | ({self.order} if self.order else set())


LAYOUTS = {fingerprint(layout.paths()): layout for layout in (
    Layout((("{role}", ("text",)),), order="turn"),
    Layout((("{role}", ("content",)),), items="messages"),
    Layout((("{from}", ("value",)),), items="conversations"),
    Layout((("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout((("user", ("instruction",)), ("assistant", ("output",)))),
    Layout((("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout((("user", ("prompt",)), ("assistant", ("response",)))),
    Layout((("user", ("question",)), ("assistant", ("answer",)))),
)}


def field_paths(kind: T.DataType, prefix: str = "") -> set[str]:
    """Paths of all leaf fields; ``[]`` marks an array on the way."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    if isinstance(kind, T.StructType):
        return {p for f in kind for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    return {prefix}


def layout_of(schema: T.StructType) -> Layout:
    """The layout with most fields whose fingerprint the schema's paths contain; other columns don't matter."""
    paths = field_paths(schema)
    fits = [layout for mark, layout in LAYOUTS.items() if fingerprint(paths & layout.paths()) == mark]
    if not fits:
        raise ValueError(f"no layout is known for the fields {sorted(paths)}")
    return max(fits, key=lambda layout: len(layout.paths()))


def canonical_turns(rows: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` from rows of any known layout that have a ``conv_id``.

    Null texts and roles become empty.  An empty second text field adds nothing.
    """
    layout = layout_of(rows.schema)
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])

    def turn(item, role: str, texts: tuple[str, ...], position: Column) -> Column:
        name = item(role.strip("{}")) if role[0] == "{" else F.lit(role)
        parts = [item(texts[0]), *[F.when(item(t) != "", item(t)) for t in texts[1:]]]
        return F.struct(position.cast("long").alias("turn"),
                        F.coalesce(F.element_at(names, name), name, F.lit("")).alias("role"),
                        F.concat_ws("\n\n", *parts).alias("text"))

    if layout.items:
        (role, texts), = layout.turns
        turns = F.transform(layout.items, lambda x, i: turn(lambda f: x[f], role, texts, i))
    else:
        turns = F.array(*[turn(F.col, role, texts, F.col(layout.order) if layout.order else F.lit(k))
                          for k, (role, texts) in enumerate(layout.turns)])
    return rows.select("conv_id", F.inline(turns))


TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Strings that this or another widespread template treats as control marks.
_CONTROL = (r"\|im_start\|>", r"\|im_end\|>", r"\|endoftext\|>", r"\|eot_id\|>", r"\|start_header_id\|>",
            r"\|end_header_id\|>", r"\|begin_of_text\|>", r"/?s>", r"</?SYS>>", r"/?INST\]")
# A backslash after the first sign breaks a mark; one more is put wherever some stand already.
_MARK = re.compile(r"([<\[])(\\*)(" + "|".join(_CONTROL) + ")")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(" + "|".join(_CONTROL) + ")")


def escape(text: str) -> str:
    return _MARK.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation as training text, and the character spans that count for the loss."""
    parts, mask, length = [], [], 0
    for role, text in turns:
        head = f"{TURN_START}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n"
        body = escape(text)
        if role == "assistant":
            mask.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, TURN_END, "\n"]
        length += len(head) + len(body) + len(TURN_END) + 1
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` was given."""
    turns = []
    for part in formatted.split(TURN_START)[1:]:
        role, body = part[:-len(TURN_END) - 1].split("\n", 1)
        turns.append((unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(body)))
    return turns


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array([d[0] for d in done], pa.string()),
             pa.array([[{"start": a, "stop": b} for a, b in d[1]] for d in done],
                      pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
            names=["conv_id", "formatted", "loss"])


def format_conversations(*sources: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss``, the spans to learn from.

    Turns are in the order of ``turn`` (null first); equal numbers are ordered
    by role and text, and repeated rows are kept.  A conversation is one
    training example, so its turns are put together in one task.
    """
    turns = canonical_turns(sources[0])
    for more in sources[1:]:
        turns = turns.unionByName(canonical_turns(more))
    prepare(turns.sparkSession)
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .select(F.col("conv_id").cast("long"), "turns")
            .mapInArrow(_format, "conv_id long, formatted string, loss array<struct<start:long,stop:long>>"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    for batch in batches:
        rows = []
        for conv, text, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss"))):
            turns = read_turns(text)
            learned = "".join(unescape(text[s["start"]:s["stop"]]) for s in loss)
            rows.append({"conv_id": conv, "n_turns": len(turns),
                         "turns_sha256": sha("".join(f"{r}\n{t}\n" for r, t in turns)),
                         "loss_chars": len(learned), "loss_sha256": sha(learned), "formatted_chars": len(text)})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def formatted_digest(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text and loss spans."""
    return stored(formatted, "formatted").mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long")
