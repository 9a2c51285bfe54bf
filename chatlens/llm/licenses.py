"""Licence notices in texts, found through an index of their rarest words.

A licence is seldom quoted word for word: the owner's name, a year or a missing
line shifts everything after it.  What stays are rare words at nearly the same
distance from each other.  The index holds, for each known notice, its words
with the highest inverse document frequency and their positions.  A text that
holds enough of them is aligned: every occurrence votes for the place where the
notice would begin, and places with enough votes close together are verified by
the notice's key phrases.  Everything here is DataFrame functions, and the
texts are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.common import read_columns

# Phrases that name a licence wherever their words stand next to each other.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

# (label, usual wording of the notice, phrases that it must hold)
NOTICES = (
    ("mit", "Released under the MIT License", ("mit license",)),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction",
     ("permission is hereby granted free of charge", "without restriction")),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except "
                 "in compliance with the License", ("apache license version 2",)),
    ("gpl-2", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
              "General Public License as published by the Free Software Foundation; either version 2 of the License",
     ("gnu general public license", "version 2")),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
              "General Public License as published by the Free Software Foundation, either version 3 of the License",
     ("gnu general public license", "version 3")),
    ("gpl-2", "Licensed under the GNU General Public License, version 2", ("general public license version 2",)),
    ("gpl-3", "Licensed under the GNU General Public License, version 3", ("general public license version 3",)),
    ("lgpl-3", "Licensed under the GNU Lesser General Public License, version 3",
     ("lesser general public license version 3",)),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     ("mozilla public license",)),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", ("redistribution and use in source and binary forms",)),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted", ("with or without fee is hereby granted",)),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     ("creative commons attribution 4",)),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
     ("creative commons attribution sharealike",)),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     ("released into the public domain",)),
)

RARE_WORDS = 8        # words of a notice that the index holds
LEAST_SHARE = 0.75    # of them must stand in place
SLACK = 6             # words by which a place may be shifted

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: str | Column) -> Column:
    """The words of a text with one space before, between and after them; A-Z count as a-z.

    A word is a run of digits, ASCII letters and characters outside ASCII.
    Null and wordless texts give a single space.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # lower() also changes other alphabets, which no phrase holds.  It would turn only
    # the Kelvin sign into an ASCII letter, so another sign stands in for it.
    lower = F.lower(F.replace(text, F.lit("\u212A"), F.lit("\u00B0")))
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), _BETWEEN_WORDS, " ")


def _count(spaced: Column) -> Column:
    return (F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) - 1).cast("long")


def _phrase_places(spaced: Column, phrase: str) -> Column:
    """How often a phrase stands in a text, and the word at which it first and last begins."""
    parts = F.split(spaced, f"(?<= ){phrase}(?= )")
    last = _count(spaced) - _count(F.element_at(parts, -1)) - len(phrase.split())
    return F.when(F.contains(spaced, F.lit(f" {phrase} ")), F.struct(
        (F.size(parts) - 1).cast("long").alias("n"), _count(parts[0]).alias("first"), last.alias("last")))


def _words(notice: str) -> list[str]:
    return re.findall(r"[0-9a-z]+", notice.lower())


def rarest_words(docs: DataFrame, notices: Sequence[tuple] = NOTICES) -> list[list[str]]:
    """Each notice's ``RARE_WORDS`` words with the highest inverse document frequency in ``docs``.

    Frequencies are counted over all documents.  What reaches the driver is one
    count for each distinct word of the notices.
    """
    vocabulary = sorted({w for _, notice, _ in notices for w in _words(notice)})
    held = F.array_intersect(F.array(*map(F.lit, vocabulary)), F.split(spaced_words("text"), " "))
    counts = dict(docs.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    return [sorted(set(_words(notice)), key=lambda w: (counts.get(w, 0), w))[:RARE_WORDS]
            for _, notice, _ in notices]


def _need(rare: list[str]) -> int:
    return math.ceil(LEAST_SHARE * len(rare))


def _notice_share(rare: list[str], notice: str, keys: Sequence[str]) -> Column:
    """Share of a notice's rare words that stand in place in a text; null if they are too few or unverified."""
    words, hits = F.col("_words"), F.col("_hits")
    order = _words(notice)
    need = _need(rare)
    postings = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(k).alias("at"))
                         for k, w in enumerate(order) if w in rare])
    starts = F.array_sort(F.flatten(F.transform(postings, lambda p: F.transform(
        F.filter(hits, lambda h: h["word"] == p["word"]), lambda h: h["at"] - p["at"]))))
    near = F.array_distinct(F.filter(starts, lambda s, k: F.get(starts, k + need - 1) - s <= SLACK))
    index = F.array(*map(F.lit, rare))

    def share(start: Column) -> Column:
        window = F.slice(words, F.greatest(start - SLACK + 1, F.lit(1)), len(order) + 3 * SLACK)
        text = F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" "))
        verified = reduce(Column.__and__, [F.contains(text, F.lit(f" {key} ")) for key in keys])
        return F.when(verified, F.size(F.array_intersect(index, window)) / len(rare)).otherwise(0.0)

    best = F.array_max(F.filter(F.transform(near, share), lambda s: s >= LEAST_SHARE))
    return F.when(F.size(F.array_intersect(index, "_held")) >= need, best)


def find_licenses(docs: DataFrame, rare: Sequence[list[str]], notices: Sequence[tuple] = NOTICES,
                  phrases: Sequence[tuple[str, str]] = PHRASES) -> DataFrame:
    """The licences that each text states.

    ``docs`` has ``doc_id`` and ``text``; ``rare`` comes from :func:`rarest_words`
    with the same ``notices``.  Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_base`` (places of ``phrases``), ``first_word`` and
    ``last_word`` (where the first and the last of them begin, counted from 0;
    null without any), ``base_labels`` (of the phrases), ``labels`` (of phrases
    and notices, comma-joined) and ``score``: 1 with a phrase, else the largest
    share of a notice's rare words that stand in place, 0 without one.  Null,
    empty and wordless texts have no words and no labels.
    """
    vocabulary = F.array(*map(F.lit, sorted({w for words in rare for w in words})))
    spaced, words = F.col("_spaced"), F.split("_spaced", " ")
    out = docs.select("doc_id", spaced_words("text").alias("_spaced"))
    out = out.select("doc_id", _count(spaced).alias("n_words"),
                     F.array(*[_phrase_places(spaced, phrase) for phrase, _ in phrases]).alias("_places"),
                     words.alias("_words"))
    out = out.withColumn("_held", F.array_intersect(vocabulary, "_words"))
    # Few texts hold enough of any notice; only those are looked at word by word.
    enough = reduce(Column.__or__, [F.size(F.array_intersect(F.array(*map(F.lit, words_)), "_held")) >= _need(words_)
                                    for words_ in rare], F.lit(False))
    hits = F.filter(F.transform("_words", lambda w, k: F.struct(w.alias("word"), k.alias("at"))),
                    lambda h: F.array_contains("_held", h["word"]))
    out = out.withColumn("_hits", F.when(enough, hits))
    shares = [F.struct(F.lit(label).alias("label"),
                       _notice_share(words_, notice, keys).alias("share"))
              for words_, (label, notice, keys) in zip(rare, notices)]
    base = F.array_compact(F.array(*[F.when(F.col("_places")[k].isNotNull(), F.lit(label))
                                     for k, (_, label) in enumerate(phrases)]))
    out = out.select("doc_id", "n_words", F.array_compact("_places").alias("_places"), base.alias("_base"),
                     F.when(F.col("_hits").isNotNull(), F.filter(F.array(*shares), lambda s: s["share"].isNotNull()))
                     .otherwise(F.array()).alias("_notices"))
    joined = F.array_join(F.array_sort(F.array_distinct("_base")), ",")
    labels = F.array_union("_base", F.transform("_notices", lambda s: s["label"]))
    return out.select(
        "doc_id", "n_words",
        F.aggregate("_places", F.lit(0).cast("long"), lambda total, p: total + p["n"]).alias("n_base"),
        F.array_min(F.transform("_places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("_places", lambda p: p["last"])).alias("last_word"),
        joined.alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("_places") > 0, F.lit(1.0)).otherwise(
            F.coalesce(F.array_max(F.transform("_notices", lambda s: s["share"])), F.lit(0.0))).alias("score"))


def find_licenses_query(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document states."""
    docs = read_columns(spark, root, "documents", "doc_id", "text")
    return find_licenses(docs, rarest_words(docs))
