"""Small hand-built scenarios, one per behaviour of the chat server.

Users A-D have ids 1-4 and group G has id 100 unless stated; message ids
count from 1 and times increase.  All rows here are made up for the tests.
"""

import datetime as dt
from pyspark.sql import functions as F
from chatlens.operators import (
    delivery,
    frames,
    maintenance,
    sessions,
)
from chatlens.sources.schemas import CONN_EVENTS, FRAMES, GROUPS, MEMBERS, MESSAGES, USERS

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def users_df(spark, n=4):
    return spark.createDataFrame(
        [(i, f"user{i}", f"u{i}@example.test", "hash", T0) for i in range(1, n + 1)], USERS)


def groups_df(spark, *ids):
    return spark.createDataFrame([(g, f"g{g}", 1, T0) for g in ids], GROUPS)


def members_df(spark, rows):
    return spark.createDataFrame([(g, u, at(-3600), False) for g, u in rows], MEMBERS)


def messages_df(spark, rows):
    """rows: (sender, recipient[, type[, seconds]]) in id order."""
    out = []
    for i, r in enumerate(rows, start=1):
        s, t = r[0], r[1]
        kind = r[2] if len(r) > 2 else "text"
        when = at(r[3] if len(r) > 3 else i)
        out.append((i, s, t, kind, f"m{i}", "", when, "SENT"))
    return spark.createDataFrame(out, MESSAGES)


def _requests(spark, rows):
    schema = "seq long, ts timestamp, kind string, viewer_id long, target_id string, " \
             "limit string, before_id string"
    return spark.createDataFrame([(i, T0, *r) for i, r in enumerate(rows, 1)], schema)


def test_upgrade_old_layouts(spark):
    current = messages_df(spark, [(1, 2)]).withColumn("status", F.lit(""))
    no_status = messages_df(spark, [(1, 3)]).drop("status")
    oldest = messages_df(spark, [(1, 4)]).drop("status", "media_url")
    got = maintenance.upgrade_messages(current, no_status, oldest)
    rows = sorted((r["recipient_id"], r["media_url"], r["status"]) for r in got.collect())
    assert rows == [(2, "", ""), (3, "", "SENT"), (4, "", "SENT")]
    again = maintenance.upgrade_messages(got)
    assert sorted(again.collect()) == sorted(got.collect())


def _log(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_frame_classes(spark):
    payloads = ["hi", "7", '{"type":"text","recipient_id":"2"}', "{}", "null", "x" * 513,
                '{"action":"set_recipient","user_id":2}', '{"Type":"text","Recipient_ID":2}']
    log = _log(spark, [(i, 1, 1, at(i), p) for i, p in enumerate(payloads, 1)], FRAMES)
    got = [r["class"] for r in frames.classify_frames(log).orderBy("seq").collect()]
    assert got == ["raw", "raw", "raw", "no_type", "no_type", "oversize", "command", "structured"]


def test_session_times_out_without_pongs(spark):
    events = _log(spark, [(1, 9, 1, at(0), "open"), (2, 9, 1, at(54), "pong"),
                          (4, 9, 1, at(130), "pong")], CONN_EVENTS)
    log = _log(spark, [(3, 9, 1, at(100), "plain text")], FRAMES)
    row = sessions.connection_sessions(events, log).collect()[0]
    assert (row["end_reason"], row["ended_at"], row["end_seq"]) == ("timeout", at(114), None)


def test_carried_target_per_connection(spark):
    events = _log(spark, [(1, 1, 1, at(0), "open"), (7, 2, 1, at(6), "open")], CONN_EVENTS)
    log = _log(spark, [
        (2, 1, 1, at(1), "hello"), (3, 1, 1, at(2), '{"action":"set_recipient","user_id":2}'),
        (4, 1, 1, at(3), "to B"), (5, 1, 1, at(4), '{"action":"set_recipient","user_id":0}'),
        (6, 1, 1, at(5), "still B"), (8, 2, 1, at(7), "new connection"),
    ], FRAMES)
    found = sessions.connection_sessions(events, log)
    carried = frames.carry_recipient(frames.classify_frames(log), found)
    got = {r["seq"]: (r["recipient_id"], r["reason"])
           for r in frames.resolve_frames(carried).collect()}
    assert got == {2: (None, "no_recipient"), 4: (2, None), 6: (2, None),
                   8: (None, "no_recipient")}


def test_fan_out_counts_sessions(spark):
    # G has A (one connection), B (two) and C (none); A sends, then types.
    events = _log(spark, [(1, 11, 1, at(0), "open"), (2, 21, 2, at(0), "open"),
                          (3, 22, 2, at(0), "open"), (9, 11, 1, at(40), "close"),
                          (10, 21, 2, at(40), "close"), (11, 22, 2, at(40), "close")], CONN_EVENTS)
    log = _log(spark, [(4, 11, 1, at(10), '{"type":"text","group_id":100,"content":"hi"}'),
                       (5, 11, 1, at(11), '{"type":"typing","group_id":100}')], FRAMES)
    members = members_df(spark, [(100, 1), (100, 2), (100, 3)])
    found = sessions.connection_sessions(events, log)
    routed = frames.route_messages(frames.resolve_frames(
        frames.carry_recipient(frames.classify_frames(log), found)), members)
    msgs = spark.createDataFrame([(1, 1, 100, "text", "hi", "", at(10), "SENT")], MESSAGES)
    assert delivery.fan_out_group(msgs, members, found).count() == 3
    assert delivery.fan_out_typing(routed, members, found).count() == 2


def test_offline_recipient_pending_then_replayed(spark):
    events = _log(spark, [(1, 11, 1, at(0), "open"), (3, 21, 2, at(20), "open")], CONN_EVENTS)
    log = _log(spark, [(2, 11, 1, at(10), '{"type":"text","recipient_id":2,"content":"x"}')],
               FRAMES)
    members = members_df(spark, [])
    found = sessions.connection_sessions(events, log)
    routed = frames.route_messages(frames.resolve_frames(
        frames.carry_recipient(frames.classify_frames(log), found)), members)
    status = delivery.assign_status(routed, found).collect()[0]["status"]
    assert status == "PENDING"
    pending = spark.createDataFrame([(5, 1, 2, "text", "x", "", at(10), "PENDING")], MESSAGES)
    got = delivery.offline_replay(pending, events).filter("conn_id = 21").orderBy("position")
    assert [(r["kind"], r["message_id"]) for r in got.collect()] == [("welcome", None),
                                                                      ("replay", 5)]


def test_two_connections_keep_user_online(spark):
    events = _log(spark, [(1, 21, 2, at(0), "open"), (2, 22, 2, at(1), "open"),
                          (3, 21, 2, at(2), "close"), (4, 11, 1, at(3), "open")], CONN_EVENTS)
    log = _log(spark, [(5, 11, 1, at(4), '{"type":"text","recipient_id":2,"content":"x"}')],
               FRAMES)
    found = sessions.connection_sessions(events, log)
    routed = frames.route_messages(frames.resolve_frames(
        frames.carry_recipient(frames.classify_frames(log), found)), members_df(spark, []))
    assert delivery.assign_status(routed, found).collect()[0]["status"] == "SENT"
    counts = [r["open_count"] for r in sessions.presence(found).filter("user_id = 2")
              .orderBy("at", "change").collect()]
    assert counts == [1, 2, 1]


def test_status_update_is_idempotent_and_ignores_unknown_ids(spark):
    msgs = messages_df(spark, [(1, 2), (1, 3), (2, 1)])
    ids = spark.createDataFrame([(2,), (2,), (0,), (99,)], "id long")
    once = delivery.update_status(msgs, ids)
    twice = delivery.update_status(once, ids)
    assert sorted((r["id"], r["status"]) for r in once.collect()) == [
        (1, "SENT"), (2, "DELIVERED"), (3, "SENT")]
    assert sorted(once.collect()) == sorted(twice.collect())
    empty = delivery.update_status(msgs, spark.createDataFrame([], "id long"))
    assert sorted(empty.collect()) == sorted(msgs.collect())
