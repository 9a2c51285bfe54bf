"""Full-text index of the message history."""

from __future__ import annotations

import re
from collections import Counter
from unicodedata import category, normalize

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from chatlens.session import ship_package

_ASCII_WORD = re.compile("[0-9a-z]+")


def folded_words(text: str) -> list[str]:
    """Runs of letters, marks and numbers, in one form for all spellings (NFKC, case-folded)."""
    if text.isascii():
        return _ASCII_WORD.findall(text.lower())
    text = normalize("NFKC", normalize("NFKC", text).casefold())
    return "".join(c if category(c)[0] in "LMN" else " " for c in text).split(" ")


@F.pandas_udf(ArrayType(StructType().add("word", StringType()).add("occurrences", LongType())))
def _counted_words(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"word": word, "occurrences": n} for word, n in Counter(folded_words(text or "")).items() if word]
                      for text in texts], dtype=object)


def search_index(messages: DataFrame, groups: DataFrame) -> DataFrame:
    """Every word with the messages that hold it: ``word``, ``id``, ``conv_id`` and ``occurrences``.

    ``conv_id`` is ``group_<id>`` where the recipient names a group, else
    ``user_<lower id>_<higher id>``.  Words are counted inside each message, and
    rows are sorted by word over range partitions, so a lookup reads few files and
    a word that most messages hold is spread over many.
    """
    ship_package(messages.sparkSession)
    group_ids = groups.select(F.col("id").alias("_group")).distinct()
    conversation = F.when(F.col("_group").isNotNull(), F.concat_ws("_", F.lit("group"), "recipient_id")).otherwise(
        F.concat_ws("_", F.lit("user"), F.least("sender_id", "recipient_id"), F.greatest("sender_id", "recipient_id")))
    return (messages.join(group_ids, F.col("recipient_id") == F.col("_group"), "left")
            .select("id", conversation.alias("conv_id"), F.explode(_counted_words("content")).alias("w"))
            .select("w.word", "id", "conv_id", "w.occurrences")
            .repartitionByRange("word", "id").sortWithinPartitions("word", "id"))
