import numpy as np
import pytest

from chatlens.llm import jaccard_join
from tests.llm.test_words import plain_sets


def plain_join(rows):
    sets = {k: plain_sets(t) for k, t in rows}
    group = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {k: (len(sets[k]), group[k]) for k in sets}


def corpus():
    """Made-up words: unrelated texts, copies, and two crowds of edits of the same text."""
    random = np.random.default_rng(3)
    vocabulary = [f"w{k}" for k in range(3000)]
    texts = [" ".join(random.choice(vocabulary, n)) for n in random.integers(1, 200, 40)]
    shared = " ".join(random.choice(vocabulary, 40))
    texts += [shared + " " + " ".join(random.choice(vocabulary, 60)) for _ in range(10)]
    for base, edits in ((0, 25), (45, 15)):
        words = (texts[base] + " " + " ".join(random.choice(vocabulary, 120))).split()
        for k in range(edits):
            changed = list(words)
            for place in random.integers(0, len(words), k % 8 + 1):
                changed[place] = str(random.choice(vocabulary))
            texts.append(" ".join(changed))
    texts += [texts[3], texts[3].upper(), "", None, " \t\n", "one two", "one  two", "one two three"]
    return [(7 * k + 1, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("block", [jaccard_join.BLOCK_SHINGLES, 600])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rows = corpus()
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(docs).collect()}
    assert got == plain_join(rows)


def test_cells_and_guests_lose_no_link():
    random = np.random.default_rng(4)
    bases = [random.integers(0, 1 << 60, 60, dtype=np.uint64) for _ in range(12)]
    sets = []
    for k in range(300):
        changed = bases[k % 12].copy()
        n = random.integers(0, 14)
        changed[:n] = random.integers(0, 1 << 60, n, dtype=np.uint64)
        sets.append(np.unique(changed))
    region = jaccard_join._Region(sets)
    region.join(np.arange(len(sets)), np.zeros(0, np.int64))
    group = np.arange(len(sets))
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                group[group == max(group[a], group[b])] = min(group[a], group[b])
    pairs = {(int(a), int(b)) for a, b in zip(group, region.group)}
    assert len(pairs) == len(set(group.tolist())) == len(set(region.group.tolist()))


def test_unsettled_sets_meet_all_others_in_tasks_of_bounded_size(spark):
    # 800 sets in 8 blocks of 100, where 600 are unsettled and dealt into 6 parts.
    sets = spark.range(800).selectExpr("id as class_id", "id < 200 as settled", "8 as blocks", "6 as parts")
    tasks = {}
    for row in jaccard_join._meetings(sets).collect():
        tasks.setdefault(row.block, []).append(row.class_id)
    met = np.zeros((800, 800), bool)
    for members in tasks.values():
        assert len(members) == len(set(members)) < 300
        met[np.ix_(members, members)] = True
    assert met[200:].all()


def test_an_empty_table_has_no_components(spark):
    assert jaccard_join.jaccard_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
