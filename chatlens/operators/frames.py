"""Socket frame ingest: classify raw frames, carry each connection's chosen
recipient, resolve sender/recipient/type, and route to group or direct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.frames_json import MAX_FRAME_BYTES, decode_frames
from chatlens.functions.intervals import open_by_seq
from chatlens.functions.ranking import latest_marked_within
from chatlens.session import ship_package
from chatlens.sources.tables import distinct_log

TYPING = "typing"
RAW_TYPE = "text"


def classify_frames(frames: DataFrame) -> DataFrame:
    """Each distinct frame with its ``class`` and decoded fields.

    Classes, first match wins: ``oversize`` (over 512 UTF-8 bytes), ``raw``
    (not a JSON object), ``command`` (``action`` is ``set_recipient``),
    ``raw`` (a known field of the wrong JSON type), ``no_type`` (JSON null,
    or no type), ``structured``.  Spark measures the size and passes only small
    payloads to the decoder.
    """
    ship_package(frames.sparkSession)
    distinct = distinct_log(frames)
    small = F.octet_length("payload") <= MAX_FRAME_BYTES
    decoded = distinct.withColumn(
        "d", F.when(small, decode_frames(F.when(small, F.col("payload"))))
    )
    return decoded.select(
        "seq", "conn_id", "user_id", "ts", "payload",
        F.when(small, F.col("d.class")).otherwise(F.lit("oversize")).alias("class"),
        F.col("d.type").alias("msg_type"), F.col("d.content").alias("msg_content"),
        F.col("d.media_url").alias("msg_media_url"), F.col("d.recipient_id").alias("msg_recipient_id"),
        F.col("d.group_id").alias("msg_group_id"), F.col("d.cmd_user_id").alias("cmd_user_id"),
        F.col("d.cmd_group_id").alias("cmd_group_id"),
    )


def in_session(classified: DataFrame, sessions: DataFrame) -> DataFrame:
    """Frames read inside their own connection's session (opened before, not ended by them)."""
    s = sessions.select(
        F.col("conn_id").alias("s_conn_id"), F.col("open_seq").alias("s_open_seq"),
        F.col("end_seq").alias("s_end_seq"), F.col("ended_at").alias("s_ended_at"),
    )
    cond = (F.col("conn_id") == F.col("s_conn_id")) & open_by_seq(F.col("seq"), F.col("ts"), "s_")
    return classified.join(s, cond, "left_semi")


def carry_targets(framed: DataFrame, order: str = "seq") -> DataFrame:
    """Add the target in force after each frame, in ``order`` within its connection.

    A ``set_recipient`` command with a non-zero user id targets that user;
    otherwise a non-zero group id targets that group; with both zero nothing
    changes.
    """
    setter = (F.col("class") == "command") & (
        (F.coalesce("cmd_user_id", F.lit(0)) != 0) | (F.coalesce("cmd_group_id", F.lit(0)) != 0))
    with_target = framed.withColumn(
        "target_id", F.when(F.col("cmd_user_id") != 0, F.col("cmd_user_id"))
        .otherwise(F.col("cmd_group_id"))
    ).withColumn("is_group", F.col("cmd_user_id") == 0)
    carried = latest_marked_within(with_target, ["conn_id"], [order], setter,
                                   ["target_id", "is_group"], prefix="carried_")
    return carried.drop("target_id", "is_group").withColumnRenamed(
        "carried_target_id", "target_id").withColumnRenamed("carried_is_group", "is_group")


def carry_recipient(classified: DataFrame, sessions: DataFrame) -> DataFrame:
    """Frames in session with the recipient target in force after each one.

    Each connection starts with no target and never shares one, not even
    with other connections of the same user.
    """
    return carry_targets(in_session(classified, sessions))


def resolve_frames(carried: DataFrame) -> DataFrame:
    """Structured and raw frames as messages from the connection's user at arrival time.

    Structured frames take type, content and media from the JSON; the
    recipient is the first non-zero of the sent group id, the sent recipient
    id and the carried target, and a carried group target also sets
    ``group_id``.  Raw frames are ``text`` to the carried target with the
    whole payload as content.  No recipient gives reason ``no_recipient``.
    Typing notices are flagged as not stored.
    """
    rows = carried.filter(F.col("class").isin("structured", "raw"))
    structured = F.col("class") == "structured"
    sent_group = F.coalesce("msg_group_id", F.lit(0))
    sent_recipient = F.coalesce("msg_recipient_id", F.lit(0))
    carried_group = F.when(F.col("is_group"), F.col("target_id")).otherwise(F.lit(0))
    recipient = (
        F.when(structured & (sent_group != 0), sent_group)
        .when(structured & (sent_recipient != 0), sent_recipient)
        .otherwise(F.col("target_id"))
    )
    group = (
        F.when(structured & (sent_group != 0), sent_group)
        .when(structured & (sent_recipient != 0), F.lit(0))
        .otherwise(carried_group)
    )
    kind = F.when(structured, F.col("msg_type")).otherwise(F.lit(RAW_TYPE))
    missing = recipient.isNull()
    return rows.select(
        "seq", "conn_id", F.col("user_id").alias("sender_id"),
        F.when(~missing, recipient).cast("long").alias("recipient_id"),
        F.when(~missing, group).cast("long").alias("group_id"),
        kind.alias("type"),
        F.when(structured, F.coalesce("msg_content", F.lit(""))).otherwise(F.col("payload"))
        .alias("content"),
        F.when(structured, F.coalesce("msg_media_url", F.lit(""))).otherwise(F.lit(""))
        .alias("media_url"),
        F.col("ts").alias("timestamp"),
        (kind != TYPING).alias("stored"),
        F.when(missing, F.lit("no_recipient")).alias("reason"),
    )


def group_first_join(members: DataFrame) -> DataFrame:
    """Earliest join time per group: a group id routes as a group from then on."""
    return members.groupBy("group_id").agg(F.min("joined_at").alias("_first_join"))


def route_messages(resolved: DataFrame, members: DataFrame) -> DataFrame:
    """``group`` when the recipient id has a member who joined by the frame's time.

    The frame's own group id and whether the id names a user play no part.
    """
    firsts = group_first_join(members)
    rows = resolved.filter(F.col("recipient_id").isNotNull())
    joined = rows.join(firsts, rows["recipient_id"] == firsts["group_id"], "left").drop(
        firsts["group_id"])
    return joined.withColumn(
        "route", F.when(F.col("_first_join") <= F.col("timestamp"), F.lit("group"))
        .otherwise(F.lit("direct"))
    ).drop("_first_join")
