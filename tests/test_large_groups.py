"""Large channels: their size must not multiply with the requests and events that meet them."""

import datetime as dt
import random

import pytest

from chatlens.functions.intervals import member_sessions_at

START = dt.datetime(2026, 1, 5)
HOUR = dt.timedelta(hours=1)
SESSIONS = "conn_id long, user_id long, open_seq long, opened_at timestamp, end_seq long, ended_at timestamp"


def plain_walk(ids, limit, cursor):
    left = sorted((i for i in ids if cursor <= 0 or i < cursor), reverse=True)
    pages = [left[k:k + limit] for k in range(0, len(left), limit)]
    return [(n, p[-1], p[0], len(p)) for n, p in enumerate(pages, 1)] + [(len(pages) + 1, None, None, 0)]


@pytest.fixture
def walks(spark):
    chance = random.Random(3)
    ids = {7: chance.sample(range(1, 400), 61), 8: chance.sample(range(400, 500), 8), 9: []}
    asked = [(seq, group, limit, cursor) for seq, (group, limit, cursor) in enumerate(
        (g, n, c) for g in ids for n in (1, 3, 7, 8, 9, 20, 1000) for c in (0, 1, 200, 450, 10_000))]
    messages = spark.createDataFrame([(i, 1, g) for g in ids for i in ids[g]], "id long, sender_id long, recipient_id long")
    requests = spark.createDataFrame(
        [(seq, "group", 1, g, n, c, None) for seq, g, n, c in asked],
        "seq long, kind string, viewer_id long, target_id long, limit long, before_id long, reason string")
    members = spark.createDataFrame([(g, 1) for g in ids], "group_id long, user_id long")
    want = sorted((seq, *page) for seq, g, n, c in asked for page in plain_walk(ids[g], n, c))
    return (requests, messages, members), want


def _most_rows(plan):
    """The most rows that one step of an executed plan put out."""
    rows = plan.metrics().get("numOutputRows")
    children = plan.children()
    return max([rows.get().value() if rows.isDefined() else 0, *(_most_rows(children.apply(k)) for k in range(children.size()))])


def test_members_and_busy_hours_do_not_multiply(spark):
    """A large busy group of people seldom connected, and one user always connected in many quiet groups."""
    members = [(1, u, START) for u in range(100, 300)] + [(g, 5, START) for g in range(2, 202)]
    events = [(n, 1, START + n * HOUR + HOUR / 2) for n in range(200)] + [(200 + g, g, START + g * HOUR + HOUR / 2) for g in range(2, 202)]
    sessions = [(u, u, -1, START + (u - 100) * HOUR, None, START + (u - 99) * HOUR - HOUR / 4) for u in range(100, 300)]
    sessions += [(1000 + h, 5, -1, START + h * HOUR, None, START + (h + 1) * HOUR - HOUR / 4) for h in range(210)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = member_sessions_at(
            spark.createDataFrame(events, "seq long, recipient_id long, timestamp timestamp"),
            spark.createDataFrame(members, "group_id long, user_id long, joined_at timestamp"),
            spark.createDataFrame(sessions, SESSIONS), "recipient_id", "timestamp", seq_col="seq")
        pairs = {(r["seq"], r["s_conn_id"]) for r in found.collect()}
        most = _most_rows(found._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert pairs == {(n, 100 + n) for n in range(200)} | {(200 + g, 1000 + g) for g in range(2, 202)}
    assert most < 5000
