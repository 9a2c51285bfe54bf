"""A text quality classifier on random-indexing word vectors.

Every word has a fixed sparse random vector, and its context vector is the sum
of its neighbours' random vectors over the whole collection, so words used
alike point the same way.  A document is the mean of its words' context
vectors.  A small network with one hidden layer judges it, and a temperature,
fitted on labelled documents that it did not learn from, makes its scores
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import words
from chatlens.llm.common import prepare, read_columns

# Words share this many vectors; a table of fixed size, whatever the vocabulary.
VECTORS, DIMENSIONS, NONZERO = 4096, 32, 4
# The network learns from at most about this many labelled documents.
MOST_LABELLED = 30_000
HIDDEN = 24
GOOD = 0.3

_BLOCK = 512
_GATHERED_WORDS = 1 << 19
_AS_WRITTEN = np.arange(256, dtype=np.uint8)
_random = np.random.default_rng(23)
_PLACES = _random.integers(0, DIMENSIONS, (VECTORS, NONZERO))
_SIGNS = _random.choice([-1.0, 1.0], (VECTORS, NONZERO))


def _word_vectors_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which vector each word of a block uses, and the words per text; letter case counts."""
    for _, data, offsets in words.text_blocks(texts):
        hashes, counts = words.word_hashes(data, offsets, words.RUNS, _AS_WRITTEN)
        yield (hashes & np.uint64(VECTORS - 1)).astype(np.int64), counts


def _add_neighbours(table: np.ndarray, word: np.ndarray, neighbour: np.ndarray) -> None:
    for k in range(NONZERO):
        table += np.bincount(word * DIMENSIONS + _PLACES[neighbour, k], _SIGNS[neighbour, k], table.size)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table, left, right, gathered = np.zeros(VECTORS * DIMENSIONS), [], [], 0
    for batch in batches:
        for word, counts in _word_vectors_of(batch["text"]):
            inside = np.ones(max(len(word) - 1, 0), bool)
            ends = np.cumsum(counts)[:-1]
            inside[ends[(ends > 0) & (ends < len(word))] - 1] = False  # not across texts
            left.append(word[:-1][inside])
            right.append(word[1:][inside])
            gathered += len(word)
            if gathered > _GATHERED_WORDS:
                a, b = np.concatenate(left), np.concatenate(right)
                _add_neighbours(table, a, b)
                _add_neighbours(table, b, a)
                left, right, gathered = [], [], 0
    if left:
        a, b = np.concatenate(left), np.concatenate(right)
        _add_neighbours(table, a, b)
        _add_neighbours(table, b, a)
    blocks = table.astype(np.int64).reshape(-1, _BLOCK * DIMENSIONS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), pa.array([b.tobytes() for b in blocks])],
                                     names=["block", "vectors"])


def _summed(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v.as_py(), np.int64) for v in table["vectors"])
    return pa.table({"block": table["block"][:1], "vectors": [total.tobytes()]})


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Unit context vectors of all words, gathered from every document."""
    schema = "block long, vectors binary"
    partial = (docs.select("text").mapInArrow(_contexts, schema)
               .withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64))))
    rows = (partial.groupBy("block", "part").applyInArrow(_summed, schema)
            .groupBy("block").applyInArrow(_summed, schema).collect())
    table = np.zeros((VECTORS // _BLOCK, _BLOCK * DIMENSIONS))
    for block, vectors in rows:
        table[block] = np.frombuffer(vectors, np.int64)
    table = table.reshape(VECTORS, DIMENSIONS)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Every text's words as one vector; zeros for a text without words.

    The mean context vector is followed by how much of it a few words make up,
    and by how alike neighbouring words are, with and without equal ones.
    """
    out = []
    for word, counts in _word_vectors_of(texts):
        end = np.cumsum(counts)
        alike = np.einsum("ij,ij->i", vectors[word[:-1]], vectors[word[1:]]) if len(word) else np.zeros(0)
        same = word[:-1] == word[1:]
        for first, last in zip(end - counts, end):
            share = np.bincount(word[first:last], minlength=VECTORS) / max(1, last - first)
            pairs = slice(first, last - 1) if last - first > 1 else slice(0, 0)
            n = max(1, last - first - 1)
            out.append(np.append(share @ vectors, [
                (share @ share) ** 0.5, alike[pairs].sum() / n, same[pairs].sum() / n]))
    return np.array(out).reshape(-1, vectors.shape[1] + 3)


class Network:
    """Two layers: ``HIDDEN`` rectified units, then one probability."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 600, rate: float = 0.02):
        random = np.random.default_rng(29)
        order = random.permutation(len(x))
        held, learn = np.split(order, [len(x) // 5])
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        self.weights = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                        random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        z, target = (x[learn] - self.mean) / self.scale, y[learn]
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            w1, b1, w2, b2 = self.weights
            hidden = np.maximum(z @ w1 + b1, 0)
            error = (_sigmoid(hidden @ w2 + b2) - target) / len(z)
            back = np.outer(error, w2) * (hidden > 0)
            slopes = [z.T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            for k, g in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                    (second[k] / (1 - 0.999 ** step)) ** 0.5 + 1e-8)
        if len(held):
            logits, target = self.logits(x[held]), y[held]
            choices = np.geomspace(0.25, 16, 49)
            self.temperature = float(min(choices, key=lambda t: _log_loss(logits / t, target)))

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def _log_loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def _pool(vectors):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array(list(pooled(batch["text"], vectors.value)), pa.list_(pa.float64()))],
                names=["label", "vector"])
    return run


def _score(vectors, network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(network.value(pooled(batch["text"], vectors.value)))],
                names=["doc_id", "score"])
    return run


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of about ``most`` labelled documents at most, the same ones in every run."""
    labels = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    share = min(1.0, most / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select("doc_id", "text").join(picked, "doc_id").select("text", "label")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (likelihood of label 1) and ``predicted`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) of the documents to
    learn from.  Null and empty texts are scored like a text of no words.
    Without labels of both kinds every score is the share of good ones, or 0.5.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    vectors = spark.sparkContext.broadcast(context_vectors(docs))
    sample = (labelled_sample(docs, labels, "quality", MOST_LABELLED).select(F.col("label").cast("double"), "text")
              .mapInArrow(_pool(vectors), "label double, vector array<double>").toPandas())
    y = sample["label"].to_numpy(float)
    if len(set(y)) < 2:
        return docs.select("doc_id", F.lit(float(y.mean()) if len(y) else 0.5).alias("score")).withColumn(
            "predicted", (F.col("score") >= GOOD).cast("int"))
    network = spark.sparkContext.broadcast(Network(np.stack(sample["vector"].to_list()), y))
    return (docs.mapInArrow(_score(vectors, network), "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def score_quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    fold = held_out("doc_id", 5, 0)
    scored = score_quality(read_columns(spark, root, "documents", "doc_id", "text"),
                           read_columns(spark, root, "labels", "doc_id", "quality").where(~fold))
    return scored.select("doc_id", fold.alias("held_out"), "score", "predicted")
