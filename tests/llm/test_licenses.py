"""Licence scans: phrases against a plain search, and notices with edits."""

import re

from chatlens.llm import licenses


def plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for phrase, label in licenses.PHRASES for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


# Made-up texts around licence phrases.
TEXTS = [
    None, "", " \n\t", "...", "word", "under the MIT license", "Under the\nMIT--license under the mit license!",
    "cc by nc cc by nc", "CC-BY-NC 4.0 and Apache License, Version 2.0", "apache license version 20",
    "xcc by nc, cc by ncx", "Straße ÉCOLE under the MIT License é", "Key cc by nc", "İ under the mİt license",
    "under the mit licence", "x " * 200_000 + "under the MIT license",
]


def scan(spark, texts, notices=licenses.NOTICES):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, labels string")
    return {r["doc_id"]: r for r in licenses.find_licenses(docs, licenses.rarest_words(docs, notices), notices).collect()}


def test_phrases_equal_a_plain_search(spark):
    found = scan(spark, TEXTS)
    assert len(found) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        r = found[k]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == plain_scan(text), text
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1


def test_edited_notices_are_found_and_their_words_alone_are_not(spark):
    filler = "the tale of a licensed boat under the general version of public work " * 30
    whole = {label: filler + notice + " " + filler for label, notice, _ in licenses.NOTICES}
    edited = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this fine software and "
              "its documentation files (the Software), to deal in the Software without restriction")
    scattered = filler.join(["permission", "hereby", "sublicense", "obtaining", "charge", "restriction", "deal"])
    texts = [*whole.values(), edited, scattered, filler,
             "Licensed under the GNU General Public License, version 9"]
    found = scan(spark, texts)
    for k, label in enumerate(whole):
        assert label in found[k]["labels"].split(","), label
    n = len(whole)
    assert found[n]["labels"] == "mit" and found[n]["n_base"] == 0 and found[n]["score"] >= licenses.LEAST_SHARE
    assert [found[n + k]["labels"] for k in (1, 2, 3)] == ["", "", ""]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.find_licenses(docs, licenses.rarest_words(docs)).count() == 0
