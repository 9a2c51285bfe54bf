"""Typed scans: Parquet files or folders, JSON lines, and streams of either."""

import json
import os
import tempfile

from chatlens.sources.schemas import TABLES
from chatlens.sources.tables import read_table


def test_parquet_scan_has_declared_schema(spark, small_root):
    for name, schema in TABLES.items():
        assert read_table(spark, small_root, name).schema == schema


def test_json_lines_table(spark):
    root = tempfile.mkdtemp(prefix="jsonl-")
    rows = [{"seq": 1, "conn_id": 7, "user_id": 3, "ts": "2026-01-05T10:00:00Z", "kind": "open"},
            {"seq": 2, "conn_id": 7, "user_id": 3, "ts": "2026-01-05T10:00:30Z", "kind": "pong",
             "extra": "ignored"}]
    with open(os.path.join(root, "conn_events.jsonl"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in rows))
    df = read_table(spark, root, "conn_events", fmt="json")
    assert df.schema == TABLES["conn_events"]
    assert [r["kind"] for r in df.orderBy("seq").collect()] == ["open", "pong"]


def test_stream_of_single_file_table(spark, small_root):
    stream = read_table(spark, small_root, "frames", streaming=True)
    assert stream.isStreaming and stream.schema == TABLES["frames"]
