"""Jobs over REST send requests: admission, appending with new ids, delivery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.ids import consecutive_ids, current_max_id
from chatlens.operators import conversations, maintenance, sends
from chatlens.plans.socket import SocketLogs
from chatlens.session import work_path
from chatlens.sources.schemas import MESSAGES_BY_KIND
from chatlens.sources.tables import read_table, read_tables, table_path, write_table, written

# The time of sends that were logged without one.
UNDATED = dt.datetime(2026, 4, 1)


def admit_direct_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Admission of every direct REST send, with message rows for the accepted ones."""
    return sends.admit_direct_messages(read_table(spark, root, "send_requests"),
                                       read_table(spark, root, "chat_users"))


def admit_group_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Admission of every group REST send, with message rows for the accepted ones."""
    return sends.admit_group_messages(read_table(spark, root, "send_requests"),
                                      read_table(spark, root, "group_members"))


def append_messages_job(spark: SparkSession, root: str, messages_out: str | None = None,
                        now: dt.datetime = UNDATED) -> DataFrame:
    """Admit every REST send and append the accepted ones to a messages table.

    New ids continue above the largest stored id in ``seq`` order.  The
    rows are appended to the table folder ``messages_out`` (one writer per
    table); the appended rows are returned.  ``now`` dates sends that came
    without a time.
    """
    messages = read_table(spark, root, "messages")
    admitted = sends.admit_sends(read_table(spark, root, "send_requests"),
                                 read_table(spark, root, "chat_users"),
                                 read_table(spark, root, "group_members"))
    new_rows = sends.append_messages(sends.accepted_messages(admitted), current_max_id(messages),
                                     now)
    target = messages_out or work_path(spark, "messages")
    write_table(new_rows.drop("seq"), target, mode="append")
    return new_rows


def conversations_by_kind_job(spark: SparkSession, root: str, messages_out: str | None = None,
                              now: dt.datetime = UNDATED) -> DataFrame:
    """Store REST sends with the kind of their recipient, then list every user's conversations by it.

    The accepted sends are appended to the folder ``messages_out``.  Stored
    messages have no ``recipient_kind`` column; both are read through one
    schema, in which it is null for them, so no stored message is rewritten.
    """
    admitted = sends.admit_sends(*read_tables(spark, root, "send_requests", "chat_users", "group_members"))
    new_rows = sends.append_messages(sends.with_recipient_kind(admitted),
                                     current_max_id(read_table(spark, root, "messages")), now, ["recipient_kind"])
    target = messages_out or work_path(spark, "messages")
    write_table(new_rows.drop("seq"), target, mode="append")
    messages = spark.read.schema(MESSAGES_BY_KIND).parquet(table_path(root, "messages"), target)
    groups, members = read_tables(spark, root, "chat_groups", "group_members")
    return conversations.conversations_by_kind(messages, groups, members)


def _numbered_sends(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Every send request with its reason, and the accepted ones with new message ids."""
    admitted = written(spark, sends.admit_sends(read_table(spark, root, "send_requests"),
                                                read_table(spark, root, "chat_users"),
                                                read_table(spark, root, "group_members")),
                       f"{out}/admitted")
    base = current_max_id(read_table(spark, root, "messages"))
    accepted = admitted.filter(F.col("reason").isNull())
    numbered = written(spark, consecutive_ids(accepted, "seq", base, id_col="message_id"),
                       f"{out}/accepted")
    return admitted, numbered


def _append(numbered: DataFrame, target: str) -> None:
    write_table(numbered.select(F.col("message_id").alias("id"), *sends.MESSAGE_FIELDS), target,
                mode="append")


def rest_send_batch_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Admit REST sends, store the accepted ones, deliver them and export wire frames.

    Writes under ``out``: ``messages`` (the appended rows), ``deliveries``
    (one row per send and open connection: where each frame goes) and
    ``frames`` (each delivery's wire JSON line, a folder of gzipped text).  Returns one row per request with
    its reason, new message id and delivery count.
    """
    out = out or work_path(spark, "rest_send")
    logs = SocketLogs(spark, root, f"{out}/work")
    admitted, numbered = _numbered_sends(spark, root, out)
    _append(numbered, f"{out}/messages")
    deliveries = written(spark, sends.rest_deliveries(numbered, logs.members, logs.sessions),
                         f"{out}/deliveries")
    # A message to a large channel has one line for all of its deliveries, so only their number is shuffled.
    sent = written(spark, deliveries.groupBy("seq", "message_id").agg(F.count(F.lit(1)).alias("deliveries")),
                   f"{out}/work/sent")
    lines = (sent.join(numbered.drop("reason"), ["seq", "message_id"])
             .select("deliveries", maintenance.wire_line(id_col="message_id").alias("value"))
             .select("value", F.explode(F.sequence(F.lit(1).cast("long"), "deliveries"))).select("value"))
    write_table(lines, f"{out}/frames", fmt="text", compression="gzip")
    counts = sent.groupBy("seq").agg(F.sum("deliveries").alias("deliveries"))
    return (admitted.select("seq", "reason")
            .join(numbered.select("seq", "message_id"), "seq", "left")
            .join(counts, "seq", "left")
            .select("seq", "reason", "message_id",
                    F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries")))


def rest_send_queued_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """REST sends with offline queueing: direct sends to offline users are stored PENDING."""
    out = out or work_path(spark, "rest_send_queued")
    logs = SocketLogs(spark, root, f"{out}/work")
    admitted, numbered = _numbered_sends(spark, root, out)
    queued = written(spark, sends.queued_status(numbered, logs.sessions), f"{out}/queued")
    _append(queued, f"{out}/messages")
    return (admitted.select("seq", "reason")
            .join(queued.select("seq", "message_id", "status"), "seq", "left"))
