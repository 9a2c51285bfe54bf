"""Toxic documents, found by a support vector machine on a string kernel.

Two pieces of words are alike in this kernel if they share subsequences of four
letters, where each step may jump over one letter.  So an insult is recognised
with letters put in between, with other endings, and with digits in place of
letters.  Kernel values against a few landmark pieces (Nystroem's method) stand
for all others.  The machine's decision is linear in the subsequences of a
piece, so it becomes one table of weights, and scoring a text looks up its
subsequences there.

Some insults begin like harmless words, so one of them says little, but clean
texts hardly ever have several.  A second machine learns such beginnings, and a
text is also judged by how many different words with them it has for its length.

Labels mark whole texts.  For training, a toxic text is represented by the
pieces that it shares with most other toxic texts and hardly any clean one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import words
from chatlens.llm.common import prepare, read_columns
from chatlens.llm.jaccard_join import min_hashes
from chatlens.llm.quality import held_out, labelled_sample

# The machine learns from at most about this many labelled documents of each label.
MOST_LABELLED = 3000
LANDMARKS = 600
ROUNDS = 2
TOXIC = 0.7
# Toxic texts that are at least this much alike count as one.
COPY = 0.75
# What the bad piece of most texts counts for in training, against 1 for a clean piece.  Others count
# for their share of it, so more labelled texts don't tip the balance.
STRONGEST = 10
# Weight of a subsequence for every letter it jumps over.
GAP = 0.7
PIECE = 10
# Letters of a word's beginning, with the white space before it.
BEGINNING = 7
# Places of a text that are worked on at a time.
SLICE = 1 << 17
# Rows of the kernel matrix that are worked on at a time.
BLOCK_ROWS = 4000

_LETTERS = np.full(256, 31, np.uint32)
_LETTERS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_LETTERS[0x61:0x7B] = np.arange(1, 27)
_LETTERS[0x41:0x5B] = np.arange(1, 27)
# Other letters take two bytes or more: the first one, then one of three groups, the same for
# capital and small letters.
_LETTERS[0xC0:0x100] = 27
_LETTERS[0x80:0xC0] = 28 + np.arange(64) % 32 % 3
# Digits and signs that stand in for letters.
for _sign, _letter in zip("013457@$", "oieastas"):
    _LETTERS[ord(_sign)] = ord(_letter) - 0x60
TABLE = 1 << 20

# Places of four letters: each step goes one or two letters on.
_STEPS = [(a, a + b, a + b + c) for a in (1, 2) for b in (1, 2) for c in (1, 2)]


def _letters(data: np.ndarray) -> np.ndarray:
    """Letter classes of a block; white space is 0, and so is what follows the block."""
    return np.concatenate([_LETTERS[data], np.zeros(PIECE, np.uint32)])


def _subsequences(letter: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Codes of the subsequences that start at each of the first ``n`` places.

    Yields codes, which of them stay in one word, and the last letter's place.
    The first letter may be the white space before a word, so beginnings of
    words count as such.  ``letter`` may have further axes behind the first.
    """
    inside = letter > 0
    together = {2: inside[1:n + 1] & inside[2:n + 2]}
    for k in range(3, _STEPS[-1][-1] + 1):
        together[k] = together[k - 1] & inside[k:n + k]
    for a, b, c in _STEPS:
        yield letter[:n] << 15 | letter[a:a + n] << 10 | letter[b:b + n] << 5 | letter[c:c + n], together[c], c


def _piece_evidence(letter: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What the piece at each place says, but for the last ``PIECE`` places."""
    n = len(letter) - PIECE
    # Subsequences by their length, then sums over all that a piece holds.
    value, size = np.zeros((2, PIECE, n + PIECE), np.float32)
    for code, valid, last in _subsequences(letter, n):
        factor = np.float32(GAP ** (last - 3))
        value[last, :n] += weights[code] * valid * factor
        size[last, :n] += valid * (factor * factor)
    np.cumsum(value, axis=0, out=value)
    np.cumsum(size, axis=0, out=size)
    total, norm, going = value[PIECE - 1, :n], size[PIECE - 1, :n], np.ones(n, bool)
    for k in range(1, PIECE - 3):
        going &= letter[k:n + k] > 0  # a piece ends with its word
        total += value[PIECE - 1 - k, k:n + k] * going
        norm += size[PIECE - 1 - k, k:n + k] * going
    return total / np.sqrt(np.maximum(norm, 1))


def _letter_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Letters of a block of texts, kept apart by white space, and where each text starts."""
    for _, data, offsets in words.text_blocks(texts):
        yield np.insert(_letters(data), offsets[:-1], 0), offsets[:-1] + np.arange(len(offsets) - 1)


def text_evidence(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The strongest piece of every text, 0 for a text without any."""
    out = []
    for letter, starts in _letter_blocks(texts):
        # A long text is read in slices that overlap by more than a piece.
        total = [_piece_evidence(letter[k:k + SLICE + 2 * PIECE], weights)[:SLICE]
                 for k in range(0, len(letter) - PIECE, SLICE)]
        out.append(np.maximum.reduceat(np.concatenate(total), starts))
    return np.maximum(np.concatenate(out), 0) if out else np.zeros(0)


def _packed(letter: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Pieces at some places as numbers: ``PIECE`` letters of five bits each, up to the end of the word."""
    piece, going = letter[places].astype(np.uint64), np.ones(len(places), bool)
    for k in range(1, PIECE):
        going &= letter[places + k] > 0
        piece = piece << np.uint64(5) | letter[places + k] * going
    return piece


def count_beginnings(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many different words of each text begin like an insult, and its number of words."""
    hits, n_words = [np.zeros(0, int)], [np.zeros(0, int)]
    for letter, starts in _letter_blocks(texts):
        n = len(letter) - PIECE
        places = np.flatnonzero((letter[:n] == 0) & (letter[1:n + 1] > 0) & (letter[2:n + 2] > 0) & (letter[3:n + 3] > 0))
        text = np.searchsorted(starts, places, "right") - 1
        bad = np.zeros(len(places), bool)
        for k in range(0, len(places), SLICE):
            known, which = np.unique(_beginning(_packed(letter, places[k:k + SLICE])), return_inverse=True)
            bad[k:k + SLICE] = (_Vectors(known).evidence(weights) > 1)[which]
        found = np.unique(np.stack([text[bad].astype(np.uint64), _packed(letter, places[bad])]), axis=1)[0]
        hits.append(np.bincount(found.astype(int), minlength=len(starts)))
        n_words.append(np.bincount(text, minlength=len(starts)))
    return np.concatenate(hits), np.concatenate(n_words)


def _beginning(pieces: np.ndarray) -> np.ndarray:
    rest = np.uint64(5 * (PIECE - BEGINNING))
    return pieces >> rest << rest


def _repeated_beginnings(pieces: np.ndarray) -> np.ndarray:
    """Beginnings that several different words of a text share, from its distinct pieces."""
    begins, count = np.unique(_beginning(pieces[pieces >> np.uint64(5 * (PIECE - 1)) == 0]), return_counts=True)
    return begins[count > 1]


def _pieces(text: str) -> np.ndarray:
    """Distinct pieces of a text's words as numbers."""
    letter = np.concatenate([[0], _letters(np.frombuffer(text.encode(), np.uint8))]).astype(np.uint64)
    n = len(letter) - PIECE
    return words.distinct(_packed(letter, np.flatnonzero(letter[3:n + 3] * letter[1:n + 1] * letter[2:n + 2])))


def _counted(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of all sets and how many sets hold each; empties the list to save memory."""
    values = np.concatenate(sets)
    sets.clear()
    values.sort()
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)]).astype(np.int32)
    return values[first], np.diff(first, append=np.int32(len(values)))


def near_copies(texts: list[str]) -> np.ndarray:
    """For every text the first one of its near copies, which may be itself.

    Near copies have about ``COPY`` of their runs of five words in common,
    estimated from many minima.  Every text needs a word.
    """
    sketches = np.stack([min_hashes(shingles) for shingles in words.shingle_sets(pa.array(texts, pa.string()))])
    first = np.arange(len(texts))
    for k in range(1, len(texts)):
        alike = (sketches[:k] == sketches[k]).mean(1)
        if alike.max() >= COPY:
            first[k] = first[alike.argmax()]
    return first


class _Vectors:
    """Kernel vectors of pieces: their subsequences' codes and weights, scaled to length 1."""

    def __init__(self, pieces: np.ndarray):
        letter = np.stack([pieces >> np.uint64(5 * (PIECE - 1 - k)) & np.uint64(31) for k in range(PIECE)])
        letter = np.concatenate([letter.astype(np.uint32), np.zeros((PIECE, len(pieces)), np.uint32)])
        codes, values = [], []
        for code, valid, last in _subsequences(letter, PIECE - 3):
            for k in range(PIECE - last):
                codes.append(code[k])
                values.append(valid[k] * GAP ** (last - 3))
        self.codes, values = np.stack(codes, 1), np.stack(values, 1)
        self.values = values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        return (weights[self.codes] * self.values).sum(1)

    def kernel(self, landmarks: np.ndarray) -> np.ndarray:
        """Kernel values of all pieces against some of them, in 32 bits."""
        out, vector = np.empty((len(self.codes), len(landmarks)), np.float32), np.zeros(TABLE)
        for k, mark in enumerate(landmarks):
            np.add.at(vector, self.codes[mark], self.values[mark])
            out[:, k] = (vector[self.codes] * self.values).sum(1)
            vector[self.codes[mark]] = 0
        return out


def _support_vector_machine(z: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss and a fixed offset, by Newton's method.

    The decision is ``z @ weights - 1``: what shares nothing with any landmark is clean.
    """
    weights = np.zeros(z.shape[1])
    for _ in range(30):
        # Only sums over the rows are held in full precision, a block of rows at a time.
        square, target = np.eye(z.shape[1]), np.zeros(z.shape[1])
        for k in range(0, len(z), BLOCK_ROWS):
            rows, sign = z[k:k + BLOCK_ROWS].astype(float), y[k:k + BLOCK_ROWS]
            inside = sign * (rows @ weights - 1) < 1
            rows, sign = rows[inside], sign[inside]
            weighted = rows * cost[k:k + BLOCK_ROWS][inside, None]
            square += rows.T @ weighted
            target += weighted.T @ (sign + 1)
        new = np.linalg.solve(square, target)
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _table(bad: np.ndarray, support: np.ndarray, good: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Train on bad pieces, by how many texts they stand for, and good ones: weights of all subsequences."""
    vectors = _Vectors(np.concatenate([bad, good]))
    landmarks = np.concatenate([np.argsort(-support, kind="stable")[:LANDMARKS // 2],
                                len(bad) + random.permutation(len(good))[:LANDMARKS // 2]])
    kernel = vectors.kernel(landmarks)
    spectrum, axes = np.linalg.eigh(kernel[landmarks].astype(float))
    used = spectrum > 1e-6 * spectrum.max()
    project = axes[:, used] / np.sqrt(spectrum[used])
    y = np.concatenate([np.ones(len(bad)), -np.ones(len(good))])
    cost = np.concatenate([STRONGEST * support / support.max(), np.ones(len(good))])
    z = kernel[:, :project.shape[1]]  # the kernel's place is used again
    for k in range(0, len(kernel), BLOCK_ROWS):
        z[k:k + BLOCK_ROWS] = kernel[k:k + BLOCK_ROWS] @ project
    factors = project @ _support_vector_machine(z, y, cost)
    return np.bincount(vectors.codes[landmarks].ravel(), (vectors.values[landmarks] * factors[:, None]).ravel(),
                       TABLE).astype(np.float32)


def _marks(bad_texts: list[np.ndarray], copy_of: np.ndarray, clean: np.ndarray, in_clean: np.ndarray,
           n_clean: int) -> dict[int, float]:
    """Pieces that mark bad texts, and how many texts each stands for."""
    groups = [words.distinct(np.concatenate([bad_texts[k] for k in np.flatnonzero(copy_of == first)]))
              for first in np.unique(copy_of)]
    n_bad = len(groups)
    shared, support = _counted(groups)
    # A piece counts for the toxic texts it marks beyond what clean ones would lead to expect.
    chance = np.zeros(len(shared))
    if len(clean):
        place = np.minimum(np.searchsorted(clean, shared), len(clean) - 1)
        chance = np.where(clean[place] == shared, in_clean[place], 0) * n_bad / n_clean
    support = np.where(support > 8 * chance, support - 8 * chance, 0)
    least = 2 if n_bad > 3 else 1
    bad: dict[int, float] = {}
    for pieces in filter(len, bad_texts):
        votes = support[np.searchsorted(shared, pieces)]
        for k in np.argsort(-votes, kind="stable")[:6]:
            if votes[k] >= max(least, votes.max() / 2):
                bad[int(pieces[k])] = float(votes[k])
    return bad


def _machine(bad: dict[int, float], clean: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Weights of subsequences that tell bad pieces from clean ones; all 0 without bad ones."""
    weights = np.zeros(TABLE, np.float32)
    if not bad:
        return weights
    # Clean pieces: some at random, and some that begin like the bad ones.
    begin, ends = np.array(list(bad), np.uint64), np.uint64(5 * (PIECE - 5))
    clean = clean[~np.isin(clean, begin)]
    alike = clean[np.isin(clean >> ends, begin >> ends)]
    good = words.distinct(np.concatenate([random.permutation(clean)[:15_000], random.permutation(alike)[:5000]]))
    support = np.array(list(bad.values()))
    for _ in range(ROUNDS):
        weights = _table(begin, support, good, random)
        # Next time, learn from the clean pieces that look worst too.
        evidence = [_Vectors(clean[k:k + 10_000]).evidence(weights).astype(np.float32)
                    for k in range(0, len(clean), 10_000)]
        if evidence:
            good = np.union1d(good, clean[np.argsort(-np.concatenate(evidence), kind="stable")[:4000]])
    return weights


def _calibrated(evidence: np.ndarray, toxic: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Slope and offset that turn evidence into a probability (Platt's method, held near a default)."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    slope, ridge = prior, np.diag([0.1, 0.1])
    for _ in range(50):
        p = 0.5 + 0.5 * np.tanh(x @ slope / 2)
        curve = x.T @ (x * (p * (1 - p))[:, None]) + ridge
        slope = slope - np.clip(np.linalg.solve(curve, x.T @ (p - toxic) + ridge @ (slope - prior)), -2, 2)
    return slope


class Detector:
    """Weights of subsequences, and what a text's strongest piece and repeated beginnings say about it."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        random = np.random.default_rng(31)
        held, learn = np.split(random.permutation(len(texts)), [len(texts) // 4])
        self.weights, self.slope = np.zeros(TABLE, np.float32), np.array([0.0, 0.0])
        self.beginnings, self.usual, self.repeat_slope = np.zeros(TABLE, np.float32), 1.0, np.array([0.0, -10.0])
        self._learn([texts[k] for k in learn], toxic[learn], random)
        known = pa.array([texts[k] for k in held], pa.string())
        evidence = text_evidence(known, self.weights)
        self.slope = _calibrated(evidence, toxic[held], np.array([2.0, -4.0]))
        if self.beginnings.any():
            # Only texts that their strongest piece doesn't give away can tell what repetition means.
            rest = _probability(self.slope, evidence) < TOXIC
            self.repeat_slope = _calibrated(self._repetition(known)[rest], toxic[held][rest], np.array([1.0, -5.0]))

    def _learn(self, texts: list[str], toxic: np.ndarray, random: np.random.Generator) -> None:
        found = [_pieces(text) for text, label in zip(texts, toxic) if not label]
        n_clean = sum(len(pieces) > 0 for pieces in found)
        if not n_clean:
            return
        repeated = [_repeated_beginnings(pieces) for pieces in found]
        clean, in_clean = _counted(found)
        bad_texts = [(text, pieces) for text, label in zip(texts, toxic) if label and len(pieces := _pieces(text))]
        if not bad_texts:
            return
        # Near copies would vouch for each other's harmless words, so together they count once.
        copy_of = near_copies([text for text, _ in bad_texts])
        bad_texts = [pieces for _, pieces in bad_texts]
        marks = _marks(bad_texts, copy_of, clean, in_clean, n_clean)
        del in_clean
        self.weights = _machine(marks, clean, random)
        begins = _marks([_repeated_beginnings(pieces) for pieces in bad_texts], copy_of, *_counted(repeated), n_clean)
        clean = words.distinct(_beginning(clean[clean >> np.uint64(5 * (PIECE - 1)) == 0]))
        self.beginnings = _machine(begins, clean, random)
        if begins:
            hits, n_words = count_beginnings(
                pa.array([text for text, label in zip(texts, toxic) if not label], pa.string()), self.beginnings)
            self.usual = (hits.sum() + 1) / (n_words.sum() + 1)

    def _repetition(self, texts: pa.Array) -> np.ndarray:
        """How surprising a text's number of bad beginnings would be in a clean text of its length."""
        hits, n_words = count_beginnings(texts, self.beginnings)
        expected = np.maximum(n_words * self.usual, 1e-9)
        surprise = hits * np.log(np.maximum(hits, expected) / expected) - np.maximum(hits - expected, 0)
        return np.minimum(surprise, 20) * (hits > 1)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        score = _probability(self.slope, text_evidence(texts, self.weights))
        if self.beginnings.any():
            score = np.maximum(score, _probability(self.repeat_slope, self._repetition(texts)))
        return score


def _probability(slope: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((slope[0] * evidence + slope[1]) / 2)


def _score(detector):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(detector.value(batch["text"]).astype(float))], names=["doc_id", "score"])
    return run


def train_detector(docs: DataFrame, labels: DataFrame) -> Detector:
    """Learn from the labelled documents; ``labels`` has ``doc_id`` and ``toxic`` (1 or 0)."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sample = labelled_sample(docs, labels.where("toxic = 1"), "toxic", MOST_LABELLED).unionByName(
        labelled_sample(docs, labels.where("toxic = 0"), "toxic", MOST_LABELLED)).toPandas()
    return Detector([t or "" for t in sample["text"]], sample["label"].to_numpy(float))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (likelihood of label 1) and ``predicted`` for every document.

    A text is judged by its strongest piece and by insulting beginnings that it
    repeats, however long it is; null and empty texts have none.  Without toxic labels nothing is predicted toxic.
    """
    spark = docs.sparkSession
    prepare(spark)
    detector = spark.sparkContext.broadcast(train_detector(docs, labels))
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(_score(detector), "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, with all its columns, without the documents that ``score_toxicity`` predicts toxic."""
    spark = docs.sparkSession
    prepare(spark)
    detector = spark.sparkContext.broadcast(train_detector(docs, labels))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(detector.value(batch["text"]) < TOXIC))

    return docs.mapInArrow(clean, docs.schema)


def score_toxicity_query(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labels."""
    fold = held_out("doc_id", 3, 1)
    scored = score_toxicity(read_columns(spark, root, "documents", "doc_id", "text"),
                            read_columns(spark, root, "labels", "doc_id", "toxic").where(~fold))
    return scored.select("doc_id", fold.alias("held_out"), "score", "predicted")
