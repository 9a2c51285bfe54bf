"""Phrases whose words stand together more often than chance, for each language.

Every word of a text begins a suffix, which is cut at the longest phrase length.
Sorting suffixes puts equal beginnings side by side, so the size of each run is
the count of a phrase.  Tasks first merge their own suffixes.  These are then
dealt by their leading words, so that all suffixes that begin alike meet in one
task, and a multikey quicksort splits them by one word at a time into smaller,
equal and larger.  Parts that are too small to hold a frequent phrase are given
up at once.

Words are handled as 64-bit hashes of the word and its language.  Those that make
up most of the text get short numbers while suffixes are stored and shuffled,
which take half the space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.ranking import positions_within
from chatlens.llm.common import key_filter, prepare, read_columns, stored
from chatlens.llm.words import mix, text_blocks, word_hashes, word_spans

LONGEST = 3          # words of a phrase
LEAST_COUNT = 10     # occurrences of a phrase
COVERED_PERCENT = 50  # of a phrase's occurrences inside one longer phrase that make it redundant
MOST_RANKED = 2000   # phrases reported for each language
NO_LANGUAGE = "und"

PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
_ENDS = np.zeros(256, bool)
_ENDS[list(PIECE_ENDS.encode())] = True
_WORDS = np.ones(256, np.uint8)
_WORDS[list((PIECE_ENDS + " \t").encode())] = 0

BLOCK_BYTES = 1 << 20
# Suffixes that a task merges before it passes them on.
MERGED_SUFFIXES = 1 << 19
# Suffixes that one task sorts, and above which a pair of leading words is counted by Spark instead.
SORTED_SUFFIXES = 1 << 20
_PLAIN_SORT = 4096
# A word that is at least this part of all words gets a short number, so there are never more of them.
SHORT_IDS = 1 << 18


def _columns(longest: int) -> list[str]:
    return [f"w{k}" for k in range(longest)]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
    """Bytes, offsets and languages of a few texts at a time; a long text is cut between pieces."""
    langs = [NO_LANGUAGE if lang is None else lang for lang in batch["lang"].to_pylist()]
    for row, data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
        if len(data) <= BLOCK_BYTES:
            yield data, offsets, langs[row:row + len(offsets) - 1]
            continue
        while len(data):
            ends = np.flatnonzero(_ENDS[data[:BLOCK_BYTES]])
            if not len(ends):
                ends = np.flatnonzero(_ENDS[data])[:1]
            cut = int(ends[-1]) + 1 if len(ends) and len(data) > BLOCK_BYTES else len(data)
            yield data[:cut], np.array([0, cut]), langs[row:row + 1]
            data = data[cut:]


def _word_ids(data: np.ndarray, offsets: np.ndarray, langs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with its language, and how many words each text has."""
    hashes, counts = word_hashes(data, offsets, _WORDS)
    seeds = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in langs],
                     np.uint64)
    ids = mix(hashes ^ np.repeat(seeds, counts)).view(np.int64)
    ids[ids == 0] = 1  # 0 stands for the end of a piece
    return ids, counts


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, offsets, langs in _blocks(batch):
            ids, counts = _word_ids(data, offsets, langs)
            if not len(ids):
                continue
            starts, _ = word_spans(data, offsets, _WORDS)
            ends = np.flatnonzero(np.append(_WORDS[data[1:]] == 0, True)) + 1
            ends = np.union1d(ends, offsets[1:])
            found, first, n = np.unique(ids, return_index=True, return_counts=True)
            stops = ends[np.searchsorted(ends, starts[first], "right")]
            text, texts = data.tobytes().lower(), np.searchsorted(np.cumsum(counts), first, "right")
            yield pa.RecordBatch.from_arrays([
                pa.array(found), pa.array([langs[t] for t in texts.tolist()], pa.string()),
                pa.array([text[a:b] for a, b in zip(starts[first].tolist(), stops.tolist())], pa.binary()).cast(pa.string()),
                pa.array(n.astype(np.int64))], names=["word_id", "lang", "word", "n"])


def prefix_counts(columns: list[np.ndarray], weights: np.ndarray, least: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Beginnings of suffixes that weigh at least ``least``, by multikey three-way quicksort.

    ``columns`` hold the suffixes' first, second, ... words.  Returns for each
    length an example suffix's index and the weight of every beginning.
    """
    order = np.arange(len(weights))
    found: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in columns]
    stack = [(0, len(weights), 0)]
    while stack:
        low, high, depth = stack.pop()
        part = order[low:high]
        if depth == len(columns) or not len(part) or (least > 1 and weights[part].sum() < least):
            continue
        if len(part) <= _PLAIN_SORT:
            part = part[np.lexsort([c[part] for c in reversed(columns[depth:])])]
            new = np.zeros(len(part), bool)
            new[0] = True
            for k in range(depth, len(columns)):
                words = columns[k][part]
                new[1:] |= words[1:] != words[:-1]
                starts = np.flatnonzero(new)
                sums = np.add.reduceat(weights[part], starts)
                found[k].append((part[starts[sums >= least]], sums[sums >= least]))
            continue
        words = columns[depth][part]
        pivot = np.partition(words[::len(words) // 99], 50)[50]
        smaller, equal = words < pivot, words == pivot
        larger = ~(smaller | equal)
        order[low:high] = np.concatenate([part[smaller], part[equal], part[larger]])
        first, last = low + int(smaller.sum()), high - int(larger.sum())
        weight = weights[order[first:last]].sum()
        if weight >= least:
            found[depth].append((order[first:first + 1].copy(), np.array([weight])))
            stack.append((first, last, depth + 1))
        stack += [(low, first, depth), (last, high, depth)]
    none = np.zeros(0, np.int64)
    return [tuple(np.concatenate([none, *(f[k] for f in level)]) for k in (0, 1)) for level in found]


def _merged(columns: list[np.ndarray], weights: np.ndarray) -> pa.RecordBatch:
    rows, counts = prefix_counts(columns, weights, 1)[-1]
    return pa.RecordBatch.from_arrays([*(pa.array(c[rows]) for c in columns), pa.array(counts)],
                                      names=[*_columns(len(columns)), "n"])


class ShortIds:
    """Numbers from 1 for the most common word ids; other ids stay as they are."""

    def __init__(self, common: np.ndarray):
        self.common = np.sort(common)

    def shorten(self, ids: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return ids
        at = np.minimum(np.searchsorted(self.common, ids), len(self.common) - 1)
        return np.where(self.common[at] == ids, at + 1, ids)

    def restore(self, ids: np.ndarray) -> np.ndarray:
        ids, short = ids.copy(), (ids > 0) & (ids <= len(self.common))
        ids[short] = self.common[ids[short] - 1]
        return ids


def _short_ids(words: DataFrame):
    """Broadcast ``ShortIds`` of the words that are common enough."""
    total = words.agg(F.sum("n")).first()[0] or 0
    common = words.where(F.col("n") * SHORT_IDS >= total).select("word_id").toArrow()
    return words.sparkSession.sparkContext.broadcast(ShortIds(common["word_id"].to_numpy()))


def _shortened(short):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(short.value.shorten(batch["word_id"].to_numpy()))], names=["word_id"])
    return run


def _phrases(words: np.ndarray, counts: np.ndarray, short) -> pa.RecordBatch:
    """Phrases of one length, a row of ``words`` each, by their full word ids."""
    offsets = np.arange(len(words) + 1, dtype=np.int32) * words.shape[1]
    return pa.RecordBatch.from_arrays([
        pa.ListArray.from_arrays(offsets, short.value.restore(words.ravel())), pa.array(counts)], names=["phrase", "f"])


def _restored(short, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _phrases(np.stack([batch[c].to_numpy() for c in _columns(length)], 1), batch["f"].to_numpy(), short)
    return run


def _suffixes(frequent, short, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for data, offsets, langs in _blocks(batch):
                ids, counts = _word_ids(data, offsets, langs)
                starts, _ = word_spans(data, offsets, _WORDS)
                # A suffix ends with its piece, its text, or before a word that is too rare for any phrase.
                piece = np.cumsum(_ENDS[data], dtype=np.int64)[starts] + np.repeat(np.arange(len(counts)), counts)
                ids = np.where(frequent.value(ids), short.value.shorten(ids), 0)
                columns = [ids]
                for k in range(1, longest):
                    word = np.zeros_like(ids)
                    same = piece[k:] == piece[:-k]
                    word[:-k][same] = ids[k:][same]
                    word[columns[-1] == 0] = 0
                    columns.append(word)
                columns = np.stack(columns)[:, columns[1] != 0]
                held.append(columns)
                size += columns.shape[1]
                if size >= MERGED_SUFFIXES:
                    yield _merged(list(np.concatenate(held, 1)), np.ones(size, np.int64))
                    held, size = [], 0
        if size:
            yield _merged(list(np.concatenate(held, 1)), np.ones(size, np.int64))
    return run


def _frequent(short, longest: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        columns = [table[c].to_numpy() for c in _columns(longest)]
        for length, (rows, counts) in enumerate(prefix_counts(columns, table["n"].to_numpy(), least), 1):
            rows, counts = (x[columns[length - 1][rows] != 0] for x in (rows, counts))
            if length > 1 and len(rows):
                yield _phrases(np.stack([c[rows] for c in columns[:length]], 1), counts, short)
    return run


def count_words(docs: DataFrame) -> DataFrame:
    """``word_id``, ``lang``, ``word`` and its count ``n`` for every word of each language."""
    prepare(docs.sparkSession)
    words = docs.select("lang", "text").mapInArrow(_counted_words, "word_id long, lang string, word string, n long")
    return words.groupBy("word_id").agg(F.min("lang").alias("lang"), F.min("word").alias("word"), F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, words: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT,
                  most_sorted: int = SORTED_SUFFIXES) -> DataFrame:
    """``phrase`` (array of word ids) and count ``f`` of phrases of two words and more that occur ``least`` times."""
    frequent = key_filter(words.where(F.col("n") >= least).select("word_id"), "word_id")
    short, names = _short_ids(words), _columns(longest)
    suffixes = stored(docs.select("lang", "text").mapInArrow(
        _suffixes(frequent, short, longest), ", ".join(f"{c} long" for c in [*names, "n"])), "suffixes")
    # So many suffixes may begin with one pair of words that no task can sort them; Spark adds those up.
    # A pair is never more frequent than its words, of which few are frequent enough.
    leading = names[:2]
    common = words.where(F.col("n") > most_sorted).select("word_id").mapInArrow(_shortened(short), "word_id long")
    crowds = suffixes
    for name in leading:
        crowds = crowds.join(F.broadcast(common.select(F.col("word_id").alias(name))), name, "left_semi")
    heavy = stored(crowds.groupBy(*leading).count().where(F.col("count") > most_sorted).select(*leading), "heavy_pairs")
    tasks = max(-(-suffixes.count() // most_sorted), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    phrases = suffixes.join(heavy, leading, "left_anti").repartition(tasks, *leading).mapInArrow(
        _frequent(short, longest, least), "phrase array<long>, f long")
    if not heavy.isEmpty():
        crowded = suffixes.join(F.broadcast(heavy), leading)  # at most one row for ``most_sorted`` suffixes
        for length in range(2, longest + 1):
            found = crowded.where(F.col(names[length - 1]) != 0).groupBy(*names[:length]).agg(F.sum("n").alias("f"))
            phrases = phrases.unionByName(found.where(F.col("f") >= least).mapInArrow(
                _restored(short, length), "phrase array<long>, f long"))
    return stored(phrases, "phrases")


def mine_collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT,
                      most_ranked: int = MOST_RANKED) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty).  Texts are cut
    into pieces at punctuation and line ends, A-Z count as a-z, and phrases lie
    within a piece.  A phrase of ``a`` occurrences, cut into two parts of ``l`` and
    ``r`` occurrences, scores ``floor(1000000 * a * a / (l * r))``; its weakest cut
    counts.  A phrase is redundant if a longer one covers half of its occurrences.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score`` of the first ``most_ranked`` phrases of each language.
    """
    words = stored(count_words(docs), "words")
    phrases = count_phrases(docs, words, longest, least)
    frequent = words.where(F.col("n") >= least)
    counts = phrases.unionByName(frequent.select(F.array("word_id").alias("phrase"), F.col("n").alias("f")))
    cuts = (phrases.select("phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
            .withColumn("first", F.slice("phrase", F.lit(1), F.col("k")))
            .withColumn("rest", F.slice("phrase", F.col("k") + 1, F.size("phrase"))))
    # Phrases grow with the texts: merged, no side of these joins is gathered in the driver to be broadcast.
    cuts = (cuts.join(counts.select(F.col("phrase").alias("first"), F.col("f").alias("l")).hint("merge"), "first")
            .join(counts.select(F.col("phrase").alias("rest"), F.col("f").alias("r")).hint("merge"), "rest"))
    # Products of three counts need more than 64 bits.
    a, l, r = (F.col(c).cast("decimal(18,0)") for c in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    best = cuts.groupBy("phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("best")).select(
        "phrase", "best.*")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("phrase") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("phrase") - size + 1), lambda start: F.slice("phrase", start, size))))
    covered = (phrases.where(F.size("phrase") > 2).select(F.explode(inner).alias("phrase"), "f")
               .groupBy("phrase").agg(F.max("f").alias("longer")))
    kept = stored(best.join(covered.hint("merge"), "phrase", "left").where(
        F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True))), "collocations")
    # Words are looked up by their ids and put together again.
    named = kept.select("phrase", F.posexplode("phrase").alias("at", "word_id")).join(
        frequent.select("word_id", "lang", "word").hint("merge"), "word_id").groupBy("phrase").agg(
        F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    out = kept.join(named.hint("merge"), "phrase").select(
        "lang", F.array_join("words.word", " ").alias("phrase"), "a", "l", "r", "score")
    ranked = positions_within(out, ["lang"], ["-score", "-a", "phrase"], "rank", dtype="long")
    return ranked.where(F.col("rank") <= most_ranked).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_collocations_query(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of all documents, for each language."""
    return mine_collocations(read_columns(spark, root, "documents", "lang", "text"))
