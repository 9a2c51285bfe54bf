import numpy as np
import pyarrow as pa
import pytest

from chatlens.llm import quality, toxicity
from tests.conftest import data_root


def area(score, label):
    """Share of pairs of a positive and a negative row that the score puts in order."""
    good, bad = score[label == 1], score[label == 0]
    return np.mean(good[:, None] > bad) + np.mean(good[:, None] == bad) / 2


@pytest.mark.parametrize("job, label, least", [
    (toxicity.score_toxicity_query, "toxic", 0.85), (quality.score_quality_query, "quality", 0.95)])
def test_held_out_documents_are_told_apart(spark, job, label, least):
    root = data_root("sf0.01")
    scored = job(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert scored["score"].between(0, 1).all()
    assert area(scored["score"].to_numpy(), scored[label].to_numpy()) > least


def made_up(random, insult=""):
    words = ["".join(random.choice(list("aeioutnrlm"), random.integers(2, 9))) for _ in range(40)]
    return " ".join([*words[:20], *([insult] if insult else []), *words[20:]])


def test_insults_are_found_with_gaps_endings_and_digits():
    random = np.random.default_rng(6)
    texts = [made_up(random, random.choice(["blockhead", "scoundrel"]) if k % 4 == 0 else "") for k in range(400)]
    detector = toxicity.Detector(texts, np.array([k % 4 == 0 for k in range(400)], float))
    bad = ["blockhead", "BLOCKHEADS!", "bl0ckhe4d", "block-head", "bloc.khead", "my scoundrelly friend"]
    good = ["", None, "a block of heads up", "the sound of a drum", made_up(random) * 200]
    scores = detector(pa.array(bad + good, pa.string()))
    assert (scores[:len(bad)] >= toxicity.TOXIC).all() and (scores[len(bad):] < toxicity.TOXIC).all()


def test_texts_that_share_common_words_all_teach_their_insults():
    # Made-up texts and insults.
    random = np.random.default_rng(9)
    common = made_up(random).split()
    insults = "blockhead scoundrel numbskull dimwit fathead knucklehead buffoon dunderpate".split()
    texts = [" ".join([*random.permutation(common), *([insults[k // 2 % 8]] if k % 2 else [])]) for k in range(320)]
    detector = toxicity.Detector(texts, np.arange(320) % 2.0)
    assert (detector(pa.array(insults)) >= toxicity.TOXIC).all()


def test_insults_that_begin_like_harmless_words_are_found_by_repetition():
    # Made-up words: one of them alone is harmless, several different ones in a short text are not.
    random = np.random.default_rng(12)
    ends = "ing ed er ish est ly ness ful able ous".split()

    def text(insults):
        return " ".join([made_up(random), *("wretch" + end for end in random.choice(ends, insults, replace=False))])

    texts = [text(4) if k % 5 == 0 else text(int(k % 5 == 1)) for k in range(600)]
    detector = toxicity.Detector(texts, np.array([k % 5 == 0 for k in range(600)], float))
    scores = detector(pa.array([text(4) for _ in range(50)] + [text(1) for _ in range(50)]))
    assert np.mean(scores[:50] >= toxicity.TOXIC) > 0.9 and np.mean(scores[50:] >= toxicity.TOXIC) < 0.1


def test_a_long_text_is_read_in_slices():
    random = np.random.default_rng(13)
    weights = random.random(toxicity.TABLE).astype(np.float32)
    parts = [made_up(random) for _ in range(3000)]
    whole = toxicity.text_evidence(pa.array([" ".join(parts)]), weights)
    assert len(" ".join(parts)) > 4 * toxicity.SLICE
    assert np.allclose(whole, toxicity.text_evidence(pa.array(parts), weights).max())


def test_only_near_copies_count_as_one():
    random = np.random.default_rng(10)
    common = made_up(random).split()
    texts = [" ".join(random.permutation(common)) for _ in range(20)]
    copies = [texts[3] + " end", texts[5].upper()]
    assert toxicity.near_copies(texts + copies).tolist() == [*range(20), 3, 5]


@pytest.mark.parametrize("score, label", [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_odd_rows_and_missing_labels(spark, score, label):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (3, "a b", 1.0), (3, "a b", 1.0)],
                                 "doc_id long, text string, score double")
    for rows in ([], [(1, 1)], [(1, 1), (2, 0), (3, None)]):
        labels = spark.createDataFrame(rows, f"doc_id long, {label} int")
        got = score(docs, labels).collect()
        assert sorted(r.doc_id for r in got) == [1, 2, 3, 3] and all(0 <= r.score <= 1 for r in got)
    assert score(docs.limit(0), labels).count() == 0


def test_dropping_toxic_documents_keeps_all_columns(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, None, "x")], "doc_id long, text string, lang string")
    kept = toxicity.drop_toxic(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [1, 2]
