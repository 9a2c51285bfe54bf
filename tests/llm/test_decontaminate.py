import numpy as np

from chatlens.llm.decontaminate import find_leaks, sketch_length

ITEM = "Which river runs through the old town before it reaches the sea at the northern harbour?"


def test_finds_items_inside_long_texts(spark):
    long = "nothing to see here at all " * 3000
    cut = ITEM.rsplit(" ", 2)[0]
    docs = spark.createDataFrame([
        (1, long + ITEM + long), (2, ITEM.upper().replace(" ", ",  ")), (3, long), (4, cut), (5, ITEM[:40]),
        (6, None), (7, ""), (8, "It is TOO short!"), (9, "short too"), (1, long + ITEM + long)], "doc_id long, text string")
    items = spark.createDataFrame([(10, ITEM), (10, ITEM), (11, "too short"), (12, None), (None, "")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.shared / r.n_shingles for r in find_leaks(docs, items).collect()}
    assert got == {(1, 10): 1.0, (2, 10): 1.0, (4, 10): 10 / 12, (8, 11): 1.0}


def test_a_sketch_is_never_missed():
    for n in range(1, 300):
        missing = n - -(-3 * n // 4)
        assert missing < sketch_length(n) <= n


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_equals_a_count_of_all_pairs(spark):
    # Made-up texts of few different words, so that items overlap and are contained in part.
    random = np.random.default_rng(4)
    items = {k: [f"w{w}" for w in random.integers(0, 40, random.integers(1, 40))] for k in range(40)}
    docs = {}
    for k in range(120):
        part = items[k % 40]
        docs[k] = [f"w{w}" for w in random.integers(0, 40, 30)] + part[:len(part) - k // 40 * len(part) // 8] + ["end"]

    def shingles(text, size):
        return {tuple(text[k:k + size]) for k in range(len(text) - size + 1)}

    expected = set()
    for item, text in items.items():
        wanted = shingles(text, min(5, len(text)))
        expected |= {(doc, item, len(wanted & shingles(words, min(5, len(text))))) for doc, words in docs.items()
                     if 4 * len(wanted & shingles(words, min(5, len(text)))) >= 3 * len(wanted)}
    got = find_leaks(spark.createDataFrame([(k, " ".join(t)) for k, t in docs.items()], "doc_id long, text string"),
                     spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.shared) for r in got.collect()} == expected and len(expected) > 60
