"""Phrase mining against plain counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from chatlens.llm import collocations
from tests.helpers import rows_of_spark

SCHEMA = "lang string, text string, n string, phrase string"


def plain_collocations(rows, most=collocations.MOST_RANKED):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) == 1 or a < 10:
                continue
            if len(p) == 2 and any(100 * n >= 50 * a for q, n in f.items() if len(q) == 3 and p in (q[:2], q[1:])):
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def odd_texts():
    chance = random.Random(5)
    vocabulary = ["the", "The", "of", "new", "york", "city", "é", "Éa", "x-y", "\U0001F600", "a.b", "end!", "\n", "two\tthree", "k,"]
    rows = [(chance.choice(["en", "de", None, "und", ""]), " ".join(chance.choices(vocabulary, k=chance.choice([0, 1, 3, 400]))))
            for _ in range(300)]
    return rows + [("en", None), ("en", ""), (None, " . , "), ("en", "la " * 60_000), ("fr", "new york city " * 9)]


def test_phrases_equal_plain_counts(spark, odd_texts, monkeypatch):
    docs = spark.createDataFrame([(*r, "x", "y") for r in odd_texts], SCHEMA).repartition(3)
    want = plain_collocations(odd_texts)
    assert len(want) > 300
    assert sorted(map(tuple, collocations.mine_collocations(docs).collect())) == want
    top = collocations.mine_collocations(docs, most_ranked=7)
    assert sorted(map(tuple, top.collect())) == plain_collocations(odd_texts, 7)


def test_crowded_pairs_are_counted_alike(spark, odd_texts):
    docs = spark.createDataFrame([(*r, "x", "y") for r in odd_texts], SCHEMA)
    words = collocations.count_words(docs)
    sorted_, added = (collocations.count_phrases(docs, words, most_sorted=n) for n in (1 << 20, 4))
    assert rows_of_spark(sorted_) == rows_of_spark(added)


def test_long_texts_are_cut_between_pieces(spark, odd_texts, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(collocations, "BLOCK_BYTES", 50)
    text = ", ".join(f"w{k} and so on" for k in range(40)) + "no end " * 30
    batch = pa.RecordBatch.from_pydict({"lang": ["en", None], "text": [text, "a"]})
    blocks = list(collocations._blocks(batch))
    assert b"".join(d.tobytes() for d, _, _ in blocks).decode() == text + "a" and len(blocks) > 10


def test_quicksort_counts_every_frequent_beginning():
    random_ = np.random.default_rng(2)
    columns = [np.minimum(random_.geometric(0.2, 60_000), k) for k in (40, 15, 9)]
    weights = random_.integers(1, 4, 60_000)
    for least in (1, 50):
        for k, (rows, sums) in enumerate(collocations.prefix_counts(columns, weights, least), 1):
            want = Counter()
            for *key, w in zip(*(c.tolist() for c in columns[:k]), weights.tolist()):
                want[tuple(key)] += w
            got = {tuple(int(c[r]) for c in columns[:k]): int(s) for r, s in zip(rows, sums)}
            assert len(got) == len(rows) and got == {p: n for p, n in want.items() if n >= least}


def test_common_words_have_short_ids_in_suffixes(spark, monkeypatch):
    found = {}
    monkeypatch.setattr(collocations, "stored", lambda df, name: found.setdefault(name, df))
    docs = spark.createDataFrame([("en", "new york city " * 20, "", "")], SCHEMA)
    words = collocations.count_words(docs)
    phrases = collocations.count_phrases(docs, words).collect()
    assert all(0 <= word <= 3 for row in found["suffixes"].collect() for word in row[:3])
    assert {word for row in phrases for word in row["phrase"]} == {row["word_id"] for row in words.collect()}


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
