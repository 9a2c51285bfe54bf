"""Documents packed into as few training sequences of fixed length as can be.

Only the lengths of the pieces matter for packing, and there are no more
different lengths than tokens in a sequence.  So Spark counts the pieces of each
length, the counts are packed, and the pieces take their places by their rank
within their length: no list of documents is ever in one place.

Packing first fixes what is provably best (Martello and Toth's dominance): if
the largest piece can be completed by one other so well that no set of pieces
would fill the rest better, that pair is in some best solution and both leave
the instance.  What remains is packed by best fit, longest pieces first.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.common import prepare, read_columns, stored

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# The vocabulary of byte_bpe_50k.json, as ranks.
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
_CACHED_WORDS = 400_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"


class WordEncoder(dict):
    """Token ids, as bytes, of a word with the space before it.

    A byte-level vocabulary never joins a word with the next one's space, so a
    text's ids are those of its words, and most words have been seen before.
    ``ranks`` is the text of a vocabulary file: a token in base 64 and its id on
    every line.
    """

    _SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    # A space between white space belongs to its run; such texts are encoded whole.
    _RUN = re.compile(r"\s (?=\s|$)")
    _DOUBLE = tuple(" " + chr(c) for c in range(0x3001) if chr(c).isspace())

    def __init__(self, ranks: bytes):
        super().__init__()
        tokens = dict(line.split() for line in ranks.splitlines())
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=self._SPLIT, special_tokens={},
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in tokens.items()})

    def whole(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = ids = self.whole(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if (text[-1:] == " " or any(d in text for d in self._DOUBLE)) and self._RUN.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join([self[word] for word in rest])


def _pieces(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer.value)
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        size = 4 * SEQUENCE_TOKENS
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + END_OF_TEXT.to_bytes(4, "little")
                # The first piece takes the remainder, so that all others are full.
                end = len(ids) % size or size
                start = piece = 0
                while start < len(ids):
                    length = (end - start) // 4
                    rows.append((doc, piece, start // 4, length, zlib.crc32(ids[start:end]), task, seen[length]))
                    seen[length] += 1
                    start, end, piece = end, end + size, piece + 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"])
    return run


class Packing:
    """Places for ``counts[length]`` pieces of each length in sequences of ``capacity``.

    ``places`` lists runs of equal places: for ``count`` pieces of ``length``, in
    order of rank, consecutive sequences from ``sequence`` at ``offset``.
    """

    def __init__(self, counts: np.ndarray, capacity: int = SEQUENCE_TOKENS):
        self.capacity = capacity
        self.left = [int(c) for c in counts]
        self.placed = [0] * len(self.left)
        self.sequences = 0
        self.places: list[tuple[int, int, int, int, int]] = []  # length, first rank, count, sequence, offset
        self.fixed = 0
        self._fix_dominating()
        self._best_fit()

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.places.append((length, self.placed[length], count, sequence, offset))
        self.placed[length] += count
        self.left[length] -= count

    def _open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def _fillable(self) -> int:
        """Bit k is set if pieces that are left can add up to k."""
        sums, everything = 1, (1 << self.capacity + 1) - 1
        for length in range(1, self.capacity + 1):
            if self.left[length] and not sums >> length & 1:
                step = length
                while step <= self.capacity:
                    sums |= sums << step & everything
                    step *= 2
        return sums

    def _fix_dominating(self) -> None:
        sums = self._fillable()
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                room = self.capacity - length
                partner = next((k for k in range(min(room, length), 0, -1)
                                if self.left[k] > (k == length)), 0)
                # Could any set of pieces fill the room better than the partner does?
                if sums >> partner + 1 & (1 << room - partner) - 1:
                    break
                many = self.left[length]
                if partner:
                    many = many // 2 if partner == length else min(many, self.left[partner])
                first = self._open(many)
                self._place(length, many, first, 0)
                if partner:
                    self._place(partner, many, first, length)
                self.fixed += many
                if not self.left[length] or partner and not self.left[partner]:
                    sums = self._fillable()

    def _best_fit(self) -> None:
        rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: runs of sequences
        for length in range(self.capacity, 0, -1):
            room = length
            while self.left[length] and room <= self.capacity:
                if not rooms[room]:
                    room += 1
                    continue
                first, count = rooms[room].pop()
                used = min(count, self.left[length])
                self._place(length, used, first, self.capacity - room)
                rooms[room - length].append((first, used))
                if used < count:
                    rooms[room].append((first + used, count - used))
                room = max(length, min(room, room - length))
            each = self.capacity // length
            for fill, many in ((each, self.left[length] // each), (self.left[length] % each, 1)):
                if fill and many:
                    first = self._open(many)
                    for k in range(fill):
                        self._place(length, many, first, k * length)
                    rooms[self.capacity - fill * length].append((first, many))


def _seats(places):
    """Give every piece the sequence and offset of its rank within its length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, sequence, offset = places.value
        for batch in batches:
            size, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            # Runs are sorted by length and first rank, which one number can hold.
            run_of = np.searchsorted(length * (1 << 50) + first, size * (1 << 50) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(sequence[run_of] + rank - first[run_of]), pa.array(offset[run_of])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every document's tokens in sequences of at most 2048.

    ``docs`` has ``doc_id`` and ``text``; null texts are empty, and every document
    ends with id 0, so an empty one has length 1.  Longer documents are cut into
    full pieces after a first one with the remainder.  Returns per piece
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    unsigned 32-bit little-endian numbers), ``sequence_id`` and ``offset``.
    ``tokenizer_dir`` holds the vocabulary file and defaults to ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    prepare(spark)
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(tokenizer), PIECES), "pieces")
    per_task = pieces.groupBy("length", "task").count()
    # At most one row per length reaches the driver.
    counts = np.zeros(SEQUENCE_TOKENS + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = n
    places = np.array(sorted(Packing(counts).places), np.int64).reshape(-1, 5).T
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(before, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
            .mapInArrow(_seats(spark.sparkContext.broadcast(places)),
                        "doc_id long, piece int, start long, length long, ids_crc32 long, "
                        "sequence_id long, offset long"))


def pack_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return pack_documents(read_columns(spark, root, "documents", "doc_id", "text"))
