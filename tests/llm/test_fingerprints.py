import numpy as np
from pyspark.sql import functions as F

from chatlens.llm.fingerprints import fingerprint_texts, lexicon, likeness


def test_likeness_follows_the_terms_that_texts_share(spark):
    random = np.random.default_rng(8)
    vocabulary = [f"term{k}" for k in range(400)]  # each in about a tenth of the texts
    base = [random.choice(vocabulary, 40, replace=False) for _ in range(200)]
    rows = [(k, " ".join(b), " ".join([*b[:30], *base[k - 1][:10]]), " ".join(base[k - 1])) for k, b in enumerate(base)]
    rows += [(900, None, "", "x"), (901, "Same, text", "same TEXT", " ".join(vocabulary * 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    marks = fingerprint_texts(docs, lexicon(docs), "text", "edited", "other")
    got = marks.select("doc_id", likeness("text", "edited").alias("edited"), likeness("text", "other").alias("other"))
    near = got.where("doc_id < 900").agg(F.avg("edited"), F.avg("other")).first()
    assert 0.4 < near[0] < 0.8 and near[1] < 0.2
    assert [tuple(r) for r in got.where("doc_id >= 900").orderBy("doc_id").collect()] == [(900, 1, 0), (901, 1, 0)]


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprint_texts(docs, lexicon(docs), "text").count() == 0
