"""Documents that contain test items of a benchmark.

An item of thirty words inside a document of ten thousand makes the two hardly
alike, so the search asks how much of the item the document contains.  Items
are partitioned by size; each partition keeps as many of an item's smallest
shingle hashes (its MinHash sketch) as it takes that no document with enough of
the item can miss all of them.  Documents that hit a sketch are candidates, and
every candidate is verified by counting the item's shingles in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import words
from chatlens.llm.common import key_filter, prepare, read_columns, stored

CONTAINMENT = 0.75


def sketch_length(n_shingles: int) -> int:
    """Hashes kept of an item: enough for the largest items of its size partition.

    A document that lacks at most a quarter of n shingles has one of any
    ``floor(n / 4) + 1`` of them.
    """
    largest = (1 << n_shingles.bit_length()) - 1
    return min(n_shingles, int((1 - CONTAINMENT) * largest) + 1)


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, (key, text) in enumerate(zip(batch["item_key"].to_pylist(), batch["text"].to_pylist())):
            for n_words, shingles in _shingle_sets(pa.array([text])):
                if not n_words:
                    continue
                sketch = np.zeros(len(shingles), bool)
                sketch[np.argsort(words.mix(shingles))[:sketch_length(len(shingles))]] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(shingles), key)), pa.array(np.full(len(shingles), len(shingles))),
                     pa.array(shingles.view(np.int64)), pa.array(sketch),
                     pa.array(np.full(len(shingles), min(n_words, words.SHINGLE_WORDS)))],
                    names=["item_key", "n_shingles", "shingle", "in_sketch", "size"])


def _shingle_sets(texts: pa.Array, short: tuple[int, ...] = ()) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and distinct shingles of every text, with its runs of the ``short`` lengths.

    Punctuation separates words.
    """
    for _, data, offsets in words.text_blocks(texts):
        hashes, counts = words.word_hashes(data, offsets, words.LETTERS_AND_DIGITS)
        end = np.cumsum(counts)
        for first, last in zip(end - counts, end):
            sets = [words.shingle_hashes(hashes[first:last], size) for size in (words.SHINGLE_WORDS, *short)]
            yield int(last - first), words.distinct(np.concatenate(sets)) if short else sets[0]


def _hits(in_sketches, in_items, short: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                part = batch.slice(k, 1024)
                ids, found = [], []
                for doc, (_, shingles) in zip(part["doc_id"].to_numpy(), _shingle_sets(part["text"], short)):
                    if in_sketches.value(shingles).any():
                        hits = shingles[in_items.value(shingles)]
                        found.append(hits)
                        ids.append(np.full(len(hits), doc))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(ids)), pa.array(np.concatenate(found).view(np.int64))],
                        names=["doc_id", "shingle"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a test item of which it contains at least 75 %.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id``, ``n_shingles`` of the item, how many
    of them the document has (``shared``) and their share (``containment``).
    Letter case (A-Z) and punctuation don't count.  An item with fewer than five
    words is one shingle of its own length, so a document must hold all of it.
    Null and empty texts match nothing; repeated items give one pair.
    """
    prepare(docs.sparkSession)
    named = (benchmark.select("item_id", "text").where("text is not null")
             .withColumn("item_key", F.xxhash64("item_id", "text")).dropDuplicates(["item_key"]))
    items = stored(named.select("item_key", "text").mapInArrow(
        _items, "item_key long, n_shingles long, shingle long, in_sketch boolean, size long"), "items")
    short = tuple(r["size"] for r in items.where(F.col("size") < words.SHINGLE_WORDS).select("size").distinct().collect())
    hits = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _hits(key_filter(items.where("in_sketch"), "shingle"), key_filter(items, "shingle"), short),
        "doc_id long, shingle long").distinct()
    return (hits.join(items, "shingle").groupBy("doc_id", "item_key", "n_shingles")
            .agg(F.count("*").alias("shared"), F.max("in_sketch").alias("candidate"))
            .where(F.col("candidate") & (F.col("shared") >= CONTAINMENT * F.col("n_shingles")))
            .join(named.select("item_key", "item_id"), "item_key")
            .select("doc_id", "item_id", "n_shingles", "shared",
                    (F.col("shared") / F.col("n_shingles")).alias("containment")).distinct())


def find_leaks_query(spark: SparkSession, root: str) -> DataFrame:
    """Test items that stand in the documents."""
    return find_leaks(read_columns(spark, root, "documents", "doc_id", "text"),
                      read_columns(spark, root, "benchmark", "item_id", "text"))
