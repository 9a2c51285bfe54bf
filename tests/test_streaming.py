"""Streams equal their batch queries for any seq-ordered split, across a restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from chatlens.plans import socket
from chatlens.plans import sending
from chatlens.streaming import jobs
from tests.helpers import rows_of_spark

STATIC = ["chat_users", "chat_groups", "group_members", "messages", "send_requests",
          "conn_events", "frames", "access_log"]


def chunked_root(src: str, streamed: list[str], parts: int, upto: int, dest: str) -> str:
    """A copy of ``src`` where each streamed log is a folder of ``parts`` files cut at
    shared seq boundaries (so every micro-batch follows seq order over all logs),
    of which only the first ``upto`` are present."""
    os.makedirs(dest, exist_ok=True)
    keys = []
    for name in streamed:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        key = "seq" if "seq" in table.column_names else "id"
        keys.extend(table.column(key).to_pylist())
    keys.sort()
    bounds = [keys[min(len(keys) - 1, (i * len(keys)) // parts)] for i in range(1, parts)]
    for name in set(STATIC) | set(streamed):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        target = os.path.join(dest, f"{name}.parquet")
        if name not in streamed:
            if not os.path.exists(target):
                pq.write_table(table, target)
            continue
        os.makedirs(target, exist_ok=True)
        key = "seq" if "seq" in table.column_names else "id"
        values = table.column(key).to_pylist()
        for i in range(upto):
            lo = bounds[i - 1] if i > 0 else None
            hi = bounds[i] if i < len(bounds) else None
            mask = [(lo is None or v >= lo) and (hi is None or v < hi) for v in values]
            path = os.path.join(target, f"part-{i:03d}.parquet")
            if not os.path.exists(path):
                pq.write_table(table.filter(mask), path)
                # The file source takes files oldest first: make chunk order explicit.
                os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return dest


def run_split(spark, src, job, streamed, parts=4):
    dest = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    chunked_root(src, streamed, parts, parts // 2, dest)
    job(spark, dest, work=work, max_files=1)
    chunked_root(src, streamed, parts, parts, dest)
    return job(spark, dest, work=work, max_files=1)


def _batch_send_admission(spark, root):
    return sending.rest_send_batch_job(spark, root).select("seq", "reason", "message_id")


def test_delivery_stream_composes_the_batch_jobs(spark, small_root):
    got = run_split(spark, small_root, jobs.delivery_stream_job,
                    ["conn_events", "frames", "send_requests"])
    kinds = {r["kind"]: r["count"] for r in got.groupBy("kind").count().collect()}
    opens = spark.read.parquet(f"{small_root}/conn_events.parquet").filter("kind = 'open'") \
        .select("conn_id").distinct().count()
    assert kinds.get("welcome", 0) == opens
    typing = socket.fan_out_typing_job(spark, small_root)
    assert kinds.get("typing", 0) == typing.count()
    rest = sending.rest_send_batch_job(spark, small_root)
    assert kinds.get("message", 0) == rest.agg({"deliveries": "sum"}).first()[0]


def test_replay_stream_with_queue_compaction(spark, small_root):
    def job(spark, root, work=None, max_files=None):
        return jobs.offline_replay_stream_job(spark, root, work=work, max_files=max_files,
                                              compact_every=2)

    got = run_split(spark, small_root, job, ["conn_events"], parts=6)
    want = socket.offline_replay_batch_job(spark, small_root)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_presence_stream_orders_equal_time_changes_across_batches(spark):
    # Made-up log: connection 11 closes at the instant connection 12 opens,
    # and the two events land in different micro-batches.
    import datetime as dt

    import pyarrow as pa

    t0 = dt.datetime(2026, 1, 5, 10, 0, 0)
    t1 = t0 + dt.timedelta(seconds=20)
    root = tempfile.mkdtemp(prefix="tie-src-")
    events = os.path.join(root, "conn_events.parquet")
    frames_dir = os.path.join(root, "frames.parquet")
    os.makedirs(events)
    os.makedirs(frames_dir)
    chunks = [[(1, 11, 1, t0, "open"), (2, 12, 1, t1, "open")], [(3, 11, 1, t1, "close")]]
    for i, rows in enumerate(chunks):
        table = pa.table({"seq": [r[0] for r in rows], "conn_id": [r[1] for r in rows],
                          "user_id": [r[2] for r in rows],
                          "ts": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
                          "kind": [r[4] for r in rows]})
        path = os.path.join(events, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        empty = pa.table({"seq": pa.array([], pa.int64()), "conn_id": pa.array([], pa.int64()),
                          "user_id": pa.array([], pa.int64()),
                          "ts": pa.array([], pa.timestamp("us", tz="UTC")),
                          "payload": pa.array([], pa.string())})
        fpath = os.path.join(frames_dir, f"part-{i:03d}.parquet")
        pq.write_table(empty, fpath)
        os.utime(fpath, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    pq.write_table(pa.table({"group_id": pa.array([], pa.int64()),
                             "user_id": pa.array([], pa.int64()),
                             "joined_at": pa.array([], pa.timestamp("us", tz="UTC")),
                             "is_admin": pa.array([], pa.bool_())}),
                   os.path.join(root, "group_members.parquet"))
    got = jobs.presence_stream_job(spark, root, work=tempfile.mkdtemp(), max_files=1)
    want = socket.presence_job(spark, root)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))
    counts = [r["open_count"] for r in got.orderBy("at", "change", "conn_id").collect()]
    assert counts == [1, 0, 1]
