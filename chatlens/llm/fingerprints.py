"""I-Match fingerprints: what is left of a text after very common and very rare terms.

Terms whose document frequency lies in a chosen band say what a text is about.
Hashing all of them gives one value that any edit changes, so several
randomised subsets of the lexicon are hashed instead, each with its own value.
The subsets are nested, from half of the lexicon down to a few terms, and a text
is read with the smallest one that still holds a term of it.  So short and long
texts alike are judged by a few terms each time, and an edit changes about as
many values as it changes terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm import words
from chatlens.llm.common import prepare

LEXICONS = 32
# Share of documents that hold a term of the band, at least and at most.
RAREST, MOST_COMMON = 0.002, 0.2
# Frequencies are counted in this many places; terms that share one are counted together.
PLACE_BITS = 18

_DIGITS = 8
_SEEDS = np.random.default_rng(17).integers(0, 1 << 32, (LEXICONS, 1), dtype=np.uint32)
_FACTORS = np.random.default_rng(19).integers(0, 1 << 31, (LEXICONS, 1), dtype=np.uint32) * 2 + 1


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct terms of every text, sorted by hash."""
    for _, data, offsets in words.text_blocks(texts):
        hashes, counts = words.word_hashes(data, offsets, words.LETTERS_AND_DIGITS)
        end = np.cumsum(counts)
        for first, last in zip(end - counts, end):
            yield words.distinct(hashes[first:last])


def _places(terms: np.ndarray) -> np.ndarray:
    return (terms & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, docs = np.zeros(1 << PLACE_BITS, np.int64), 0
    for batch in batches:
        docs += batch.num_rows
        for k in range(0, batch.num_rows, 256):
            found = [_places(t) for t in _terms(batch.column(0).slice(k, 256))]
            counts += np.bincount(np.concatenate(found), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(counts[used], docs))],
                                     names=["place", "docs"])


def lexicon(docs: DataFrame) -> np.ndarray:
    """Which places hold terms of the frequency band, counted over all documents.

    A table of fixed size, whatever the number of documents and terms.
    """
    prepare(docs.sparkSession)
    counted = (docs.select("text").mapInArrow(_count, "place long, docs long")
               .groupBy("place").agg(F.sum("docs").alias("docs")).toPandas())
    counts = np.zeros(1 << PLACE_BITS, np.int64)
    total = int(counted.loc[counted["place"] == -1, "docs"].sum())
    counted = counted[counted["place"] >= 0]
    counts[counted["place"]] = counted["docs"]
    return (counts >= RAREST * total) & (counts <= MOST_COMMON * total)


def fingerprint(terms: np.ndarray, in_band: np.ndarray) -> str:
    """``LEXICONS`` values of eight hexadecimal digits for a text's distinct terms.

    A text without terms of the band is read by all its terms; a text without
    terms gets zeros.
    """
    kept = terms[in_band[_places(terms)]]
    if not len(kept):
        kept = terms
    if not len(kept):
        return "0" * _DIGITS * LEXICONS
    order = ((kept >> np.uint64(32)).astype(np.uint32) ^ _SEEDS) * _FACTORS
    # The smallest nested lexicon with a term of this text ends at the next power of two.
    end = np.uint64(2) ** np.ceil(np.log2(order.min(1).astype(np.float64) + 1)).astype(np.uint64)
    held = order < np.maximum(end, np.uint64(1))[:, None]
    values = words.mix((held * kept).sum(1, dtype=np.uint64) + held.sum(1).astype(np.uint64))
    return (values >> np.uint64(32)).astype(">u4").tobytes().hex()


def _fingerprints(in_band, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = [c for c in batch.schema.names if c not in columns]
            marks = [pa.array([fingerprint(t, in_band.value) for t in _terms(batch[c])], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), *marks], names=[*others, *columns])
    return run


def fingerprint_texts(docs: DataFrame, in_band: np.ndarray, *columns: str) -> DataFrame:
    """``docs`` with the texts in ``columns`` replaced by their fingerprints.

    Equal texts have equal fingerprints; null counts as empty.
    """
    prepare(docs.sparkSession)
    others = [c for c in docs.columns if c not in columns]
    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in others), *(f"`{c}` string" for c in columns)])
    return docs.select(*others, *columns).mapInArrow(
        _fingerprints(docs.sparkSession.sparkContext.broadcast(in_band), list(columns)), schema)


def likeness(left: str | Column, right: str | Column) -> Column:
    """Share of equal values of two fingerprints."""
    same = [(F.substring(left, k * _DIGITS + 1, _DIGITS) == F.substring(right, k * _DIGITS + 1, _DIGITS)).cast("int")
            for k in range(LEXICONS)]
    return sum(same[1:], same[0]) / F.lit(float(LEXICONS))
