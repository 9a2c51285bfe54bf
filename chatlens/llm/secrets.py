"""Secrets in texts, found alone by their form or together by what stands near them.

Some credentials give themselves away: an assigned password, a cloud access
identifier, a long hexadecimal key.  Others look like any random string and
mean something only beside their other parts.  Those weak candidates are
collected as intervals, joined with the access identifiers whose scope reaches
them, and reported only where the parts of one credential stand together.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chatlens.llm.common import code_points, prepare, read_columns, stored

# Kinds of findings, in the order that breaks ties; the last two need company.
KINDS = ("assign", "access", "hex", "secret", "endpoint")
# Characters on either side of an access identifier in which its other parts count.
SCOPE = 200

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
# Looked for first, which is quicker than the pattern.
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
# A whole run of such characters; it must also hold a digit, a small and a capital letter.
_WEAK_SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/_=-])")
_MIXED = [re.compile(letters) for letters in ("[0-9]", "[a-z]", "[A-Z]")]
_ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{0,30}://[^\s\"'<>]+")

FOUND = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("stop", pa.int64())]))
_FOUND_DDL = "array<struct<start:bigint,kind:int,stop:bigint>>"


def strong_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, stop)`` of what its own form gives away, in order."""
    lower = text.lower()
    found = []
    if any(name in lower for name in _NAMES):
        found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def weak_spans(text: str, strong: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates that need an access identifier near them; none in a text without one."""
    if not any(kind == 1 for _, kind, _ in strong):
        return []
    weak = [(m.start(), 3, m.end()) for m in _WEAK_SECRET.finditer(text) if all(kind.search(m[0]) for kind in _MIXED)]
    weak += [(m.start(), 4, m.end()) for m in _ENDPOINT.finditer(text)]
    starts, reach = [s for s, _, _ in strong], [0, *accumulate((e for _, _, e in strong), max)]
    # Free of strong ones: all that start before its end have stopped by its start.
    return sorted(w for w in weak if reach[bisect_left(starts, w[2])] <= w[0])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("start", "kind", "stop")
    for batch in batches:
        strong, weak = [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            own = strong_spans(text)
            strong.append([dict(zip(names, s)) for s in own])
            weak.append([dict(zip(names, s)) for s in weak_spans(text, own)])
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["row_key"], pa.array(strong, FOUND), pa.array(weak, FOUND)],
            names=["row", "row_key", "strong", "weak"])


def _linked(scanned: DataFrame) -> DataFrame:
    """Weak candidates within the scope of an access identifier, per row key.

    An interval join: both sides meet in stretches of ``2 * SCOPE`` characters,
    so a text with very many parts is joined piece by piece.
    """
    width = 2 * SCOPE
    some = scanned.where(F.size("weak") > 0)
    anchors = (some.select("row_key", F.explode("strong").alias("a")).where("a.kind = 1")
               .select("row_key", F.col("a.start").alias("from"), F.col("a.stop").alias("to"),
                       F.explode(F.sequence(F.floor((F.col("a.start") - SCOPE) / width),
                                            F.floor((F.col("a.stop") + SCOPE) / width))).alias("stretch")))
    parts = (some.select("row_key", F.explode("weak").alias("part"))
             .withColumn("stretch", F.explode(F.sequence(F.floor(F.col("part.start") / width),
                                                         F.floor(F.col("part.stop") / width)))))
    near = (parts.join(anchors, ["row_key", "stretch"])
            .where((F.col("part.start") <= F.col("to") + SCOPE) & (F.col("part.stop") >= F.col("from") - SCOPE))
            .select("row_key", "from", "part").distinct())
    # An endpoint alone is no credential: it counts where a secret shares its identifier.
    complete = near.where("part.kind = 3").select("row_key", "from").distinct()
    return (near.join(complete, ["row_key", "from"]).groupBy("row_key")
            .agg(F.collect_set("part").alias("linked")))


def _findings(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (a struct of the columns to keep), ``base`` and ``found`` of every document."""
    prepare(docs.sparkSession)
    rows = docs.select(F.struct(*keep).alias("row"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    row_type = rows.schema["row"].dataType.simpleString()
    scanned = stored(rows.mapInArrow(
        _scan, f"row {row_type}, row_key bigint, strong {_FOUND_DDL}, weak {_FOUND_DDL}"), "secrets")
    return scanned.join(_linked(scanned), "row_key", "left").select(
        "row", F.col("strong").alias("base"),
        F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(_FOUND_DDL)))).alias("found"))


def find_secrets(docs: DataFrame, *keep: str) -> DataFrame:
    """Findings in every whole text, beside the columns named in ``keep``.

    Adds ``base`` (found by form) and ``found`` (those and the linked parts):
    arrays of ``start``, ``kind`` (place in ``KINDS``) and ``stop`` in characters,
    in order.  Null and empty texts have none.  Equal rows get equal findings.
    """
    return _findings(docs, list(keep)).select("row.*", "base", "found")


def span_list(found: str) -> Column:
    """Findings as ``kind:start:end`` joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["stop"])), ",")


@F.pandas_udf(StringType())
def _without(texts: pd.Series, found: pd.Series) -> pd.Series:
    def cut(text, spans):
        if text is None or not len(spans):
            return text
        out, end = [], 0
        for span in spans:
            if span["start"] >= end:
                out += [text[end:span["start"]], f"[{KINDS[span['kind']]}]"]
            end = max(end, span["stop"])
        return "".join([*out, text[end:]])

    return pd.Series([cut(t, f) for t, f in zip(texts, found)], dtype=object)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every finding replaced by its kind in brackets and ``n_chars`` counted anew.

    Overlapping findings become one mark.  Rows and columns stay as they are
    otherwise; null texts stay null.
    """
    row, some = F.col("row"), F.size("found") > 0
    changed = _findings(docs, docs.columns).withColumn(
        "clean", F.when(some, _without(row["text"], F.col("found"))).otherwise(row["text"]))

    def column(name: str) -> Column:
        if name == "text":
            return F.col("clean").alias(name)
        if name == "n_chars":
            return (F.when(some, code_points("clean")).otherwise(row[name])
                    .cast(docs.schema[name].dataType).alias(name))
        return row[name].alias(name)

    return changed.select(*[column(c) for c in docs.columns])


def secrets_query(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets each document holds and where they stand."""
    found = find_secrets(read_columns(spark, root, "documents", "doc_id", "text"), "doc_id")

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[number(k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("found").alias("spans"))
