"""Socket streams over logs that arrive unevenly, with late rows and connections opened twice."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatlens.plans import socket
from chatlens.streaming import jobs
from tests.helpers import rows_of_spark

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)
COLUMNS = {
    "conn_events": ["seq", "conn_id", "user_id", "ts", "kind"],
    "frames": ["seq", "conn_id", "user_id", "ts", "payload"],
}


def add_part(root: str, name: str, table: pa.Table, part: int) -> None:
    """One more file of a log; files are read in the order of their times."""
    os.makedirs(f"{root}/{name}.parquet", exist_ok=True)
    path = f"{root}/{name}.parquet/part-{part:03d}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + part * 60, 1_700_000_000 + part * 60))


def add_members(root: str, source: str) -> None:
    pq.write_table(pq.read_table(f"{source}/group_members.parquet"), f"{root}/group_members.parquet")


def log_rows(name: str, rows: list[tuple]) -> pa.Table:
    """Rows of ``(seq, conn_id, seconds, kind or payload)`` of user 1."""
    full = [(seq, conn, 1, T0 + dt.timedelta(seconds=s), what) for seq, conn, s, what in rows]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.timestamp("us", tz="UTC"), pa.string()]
    return pa.table([pa.array([r[k] for r in full], t) for k, t in enumerate(types)], names=COLUMNS[name])


STREAMS = {
    "sessions": (jobs.connection_sessions_stream_job, socket.connection_sessions_job),
    "presence": (jobs.presence_stream_job, socket.presence_job),
    "typing": (jobs.typing_stream_job, socket.fan_out_typing_job),
}


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_logs_cut_at_different_points_give_the_batch_result(spark, small_root, name):
    stream, batch = STREAMS[name]
    root, work = tempfile.mkdtemp(prefix="uneven-"), tempfile.mkdtemp(prefix="uneven-work-")
    add_members(root, small_root)
    events, frames = (pq.read_table(f"{small_root}/{n}.parquet") for n in COLUMNS)
    add_part(root, "frames", frames, 0)
    third = len(events) // 3
    for part in range(2):
        add_part(root, "conn_events", events.slice(part * third, third), part)
    stream(spark, root, work=work, max_files=1)
    # The rest of a log that lagged behind arrives after a stop.
    add_part(root, "conn_events", events.slice(2 * third), 2)
    got, want = stream(spark, root, work=work, max_files=1), batch(spark, root)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_an_ended_connection_stays_ended(spark, small_root):
    # A made-up connection that is opened again after its close, one step later.
    root, work = tempfile.mkdtemp(prefix="reopened-"), tempfile.mkdtemp(prefix="reopened-work-")
    add_members(root, small_root)
    parts = [[(1, 7, 0, "open"), (3, 7, 10, "close")], [(5, 7, 20, "open"), (7, 7, 30, "pong")],
             [(9, 7, 40, "close"), (11, 8, 41, "open"), (3, 7, 10, "close")]]
    for part, rows in enumerate(parts):
        add_part(root, "conn_events", log_rows("conn_events", rows), part)
        add_part(root, "frames", log_rows("frames", [(rows[-1][0] + 1, 7, rows[-1][2], "hello")]), part)
    got = jobs.connection_sessions_stream_job(spark, root, work=work, max_files=1)
    assert rows_of_spark(got) == rows_of_spark(socket.connection_sessions_job(spark, root).select(*got.columns))
    assert sorted((r.conn_id, r.end_reason) for r in got.collect()) == [(7, "close"), (8, None)]


def test_a_row_of_a_single_log_that_comes_late_is_classified(spark):
    root, work = tempfile.mkdtemp(prefix="single-"), tempfile.mkdtemp(prefix="single-work-")
    add_part(root, "frames", log_rows("frames", [(1, 7, 0, "a"), (5, 7, 0, "b")]), 0)
    jobs.frame_classify_stream_job(spark, root, work=work)
    add_part(root, "frames", log_rows("frames", [(3, 7, 0, "c"), (5, 7, 0, "b"), (1, 7, 0, "a")]), 1)
    got = jobs.frame_classify_stream_job(spark, root, work=work)
    assert sorted(r.seq for r in got.collect()) == [1, 3, 5]
