"""Missed messages, hourly load, and chats by the kind of their recipient."""

import datetime as dt

import pytest

from chatlens.operators import digests, sessions
from chatlens.plans import sending, socket
from chatlens.sql import reference_sql
from tests.helpers import assert_same, duck

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)
JOBS = {
    "missed_digest": (socket.missed_digest_job, reference_sql("missed_digest")),
    "hourly_load": (socket.hourly_load_job, reference_sql("hourly_load")),
    "conversations_by_kind": (
        sending.conversations_by_kind_job,
        "WITH appended AS (" + reference_sql("append_messages") + ") " + reference_sql("conversations_by_kind")),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_its_reference(spark, root, name):
    job, sql = JOBS[name]
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_its_reference_with_nulls_and_repeats(spark, odd_root, name):
    job, sql = JOBS[name]
    assert_same(job(spark, odd_root), duck(odd_root), sql)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_digest_resumes_at_the_first_message_of_somebody_else(spark):
    messages = spark.createDataFrame(
        [(1, 5, 9, at(1)), (2, 4, 9, at(2)), (3, 4, 9, at(2)), (4, 5, 9, at(3)), (5, 4, 9, at(4)),
         (6, 5, 4, at(1)), (7, 5, 4, at(9)), (8, 4, 5, at(9)), (9, 4, 4, at(9))],
        "id long, sender_id long, recipient_id long, timestamp timestamp")
    groups = spark.createDataFrame([(9,)], "id long")
    members = spark.createDataFrame([(9, 4), (9, 5), (9, 6), (9, 7)], "group_id long, user_id long")
    users = spark.createDataFrame([(4,), (5,), (6,), (7,)], "id long")
    visits = digests.last_visits(users, spark.createDataFrame(
        [(4, at(1)), (4, at(0)), (5, at(3)), (7, at(0)), (7, None)], "user_id long, ended_at timestamp"))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in digests.missed_digest(messages, groups, members, visits).collect()}
    assert got == {
        (4, "group_9"): (at(1), 1, 4),   # messages 2, 3 and 5 are the viewer's own
        (5, "group_9"): (at(3), 1, 5),   # message 4 came at the very end of the visit
        (6, "group_9"): (None, 5, 1),    # never connected; viewer 7 still is
        (4, "user_5"): (at(1), 1, 7), (5, "user_4"): (at(3), 1, 8)}


def test_load_counts_the_moment_of_a_change_and_quiet_hours(spark):
    spans = spark.createDataFrame(
        [(1, at(10), at(20)), (1, at(20), at(60)), (2, at(15), at(60)), (3, at(30), at(30)), (2, at(200), None)],
        "user_id long, opened_at timestamp, ended_at timestamp")
    frames = spark.createDataFrame([(1, at(5)), (1, at(5)), (2, at(130))], "seq long, ts timestamp")
    got = [tuple(r) for r in sessions.hourly_load(spans, frames, at(245)).orderBy("hour").collect()]
    assert got == [(at(0), 2, 2, 1), (at(60), 0, 0, 0), (at(120), 0, 0, 1), (at(180), 1, 1, 0), (at(240), 1, 1, 0)]
    assert sessions.hourly_load(spans.limit(0), frames, None).count() == 0
