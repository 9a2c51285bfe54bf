"""Weekly retention, merged accounts and the search index."""

import datetime as dt

import pytest

from chatlens.operators import search
from chatlens.operators.retention import retention_weekly
from chatlens.sources.schemas import GROUPS, MESSAGES, USERS

UTC = dt.timezone.utc


def at(day, hour=12):
    return dt.datetime(2026, 1, day, hour, tzinfo=UTC)


def message(k, sender, recipient, day=5, content=""):
    return k, sender, recipient, "text", content, None, at(day), "SENT"


def test_retention_counts_quiet_weeks_and_ignores_strangers(spark):
    users = spark.createDataFrame([(1, "a", "", "", at(4, 23)), (2, "b", "", "", at(5, 0)), (3, "c", "", "", at(7)),
                                   (4, "d", "", "", None)], USERS)
    sent = spark.createDataFrame([message(1, 2, 1, 6), message(2, 2, 1, 7), message(3, 1, 2, 20), message(4, 9, 2, 6)],
                                 MESSAGES)
    monday = [dt.date(2025, 12, 29), dt.date(2026, 1, 5)]
    assert sorted(map(tuple, retention_weekly(users, sent).collect())) == [
        (monday[0], 0, 1, 0), (monday[0], 1, 1, 0), (monday[0], 2, 1, 0), (monday[0], 3, 1, 1),
        (monday[1], 0, 2, 1), (monday[1], 1, 2, 0), (monday[1], 2, 2, 0)]
    assert retention_weekly(users, sent.limit(0)).count() == 0


def test_search_index_folds_spellings(spark):
    texts = ["Caf\u00e9 cafe\u0301, CAF\u00c9!", "\uff21bc 12\u00bd stra\u00dfe STRASSE", "a_b a", "...", None]
    sent = spark.createDataFrame([message(k, 2, 1 + 6 * (k == 2), content=t) for k, t in enumerate(texts)], MESSAGES)
    groups = spark.createDataFrame([(7, "g", 1, at(1))], GROUPS)
    rows = search.search_index(sent, groups).collect()
    assert sorted((r.id, r.word, r.occurrences) for r in rows) == [
        (0, "caf\u00e9", 3), (1, "121", 1), (1, "2", 1), (1, "abc", 1), (1, "strasse", 2), (2, "a", 2), (2, "b", 1)]
    assert {r.id: r.conv_id for r in rows} == {0: "user_1_2", 1: "user_1_2", 2: "group_7"}
