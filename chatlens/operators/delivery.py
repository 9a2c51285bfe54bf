"""Presence-aware delivery: statuses, fan-out to open sessions, typing
notices, welcome notices and store-and-forward replay.

A delivery to a user is one row for each of their sessions open at that
moment.  Every "open at" test is an interval join bucketed by time (see
:mod:`chatlens.functions.intervals`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.intervals import member_sessions_at, sessions_at
from chatlens.functions.ranking import positions_within, running_sum_within
from chatlens.operators.frames import TYPING, group_first_join
from chatlens.sources.tables import distinct_log

WELCOME_TEXT = "Welcome to the chat server."
SYSTEM_TYPE = "system"
PENDING = "PENDING"
SENT = "SENT"
DELIVERED = "DELIVERED"


def online_at(events: DataFrame, sessions: DataFrame, user_col: str, ts_col: str,
              seq_col: str | None = None, horizon=None) -> DataFrame:
    """Events whose ``user_col`` has at least one session open at them."""
    return sessions_at(events, sessions, user_col, ts_col, seq_col=seq_col, keep=(),
                       horizon=horizon, how="left_semi")


def assign_status(routed: DataFrame, sessions: DataFrame, horizon=None) -> DataFrame:
    """Status of stored socket messages: group ``SENT``; direct ``SENT`` when the
    recipient has a session open at the frame, else ``PENDING``.
    """
    stored = routed.filter(F.col("stored"))
    direct = stored.filter(F.col("route") == "direct")
    online = online_at(direct.select("seq", "recipient_id", "timestamp"), sessions,
                       "recipient_id", "timestamp", seq_col="seq", horizon=horizon)
    flagged = stored.join(online.select("seq", F.lit(True).alias("_online")), "seq", "left")
    status = (F.when(F.col("route") == "group", F.lit(SENT))
              .when(F.col("_online"), F.lit(SENT)).otherwise(F.lit(PENDING)))
    return flagged.withColumn("status", status).drop("_online")


def group_messages(messages: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into (group, direct): group when the recipient id has a
    member who joined by the message time."""
    firsts = group_first_join(members)
    flagged = messages.join(firsts, messages["recipient_id"] == firsts["group_id"], "left").drop(
        firsts["group_id"]).withColumn("_is_group", F.col("_first_join") <= F.col("timestamp"))
    group = flagged.filter(F.coalesce("_is_group", F.lit(False))).drop("_first_join", "_is_group")
    direct = flagged.filter(~F.coalesce("_is_group", F.lit(False))).drop("_first_join",
                                                                          "_is_group")
    return group, direct


def fan_out_group(messages: DataFrame, members: DataFrame, sessions: DataFrame,
                  horizon=None) -> DataFrame:
    """Every session open at a group message's time of every member who had
    joined by then, the sender included when a member; nothing is queued."""
    group, _ = group_messages(messages, members)
    pairs = member_sessions_at(
        group.select(F.col("id").alias("message_id"), "recipient_id", "timestamp"),
        members, sessions, "recipient_id", "timestamp", horizon=horizon)
    return pairs.select("message_id", F.col("s_conn_id").alias("conn_id"),
                        F.col("s_user_id").alias("user_id"))


def fan_out_direct(messages: DataFrame, members: DataFrame, sessions: DataFrame,
                   horizon=None) -> DataFrame:
    """An echo to the sender's open sessions and a copy to the recipient's
    (one copy for a message to oneself); offline users get nothing."""
    _, direct = group_messages(messages, members)
    audience = direct.select(
        F.col("id").alias("message_id"), "timestamp",
        F.explode(F.when(F.col("sender_id") == F.col("recipient_id"),
                         F.array(F.struct(F.col("recipient_id").alias("u"),
                                          F.lit("copy").alias("role"))))
                  .otherwise(F.array(
                      F.struct(F.col("sender_id").alias("u"), F.lit("echo").alias("role")),
                      F.struct(F.col("recipient_id").alias("u"), F.lit("copy").alias("role"))))
                  ).alias("a"),
    ).select("message_id", "timestamp", F.col("a.u").alias("audience_id"), F.col("a.role").alias("role"))
    pairs = sessions_at(audience, sessions, "audience_id", "timestamp", keep=("user_id",),
                        horizon=horizon)
    return pairs.select("message_id", F.col("s_conn_id").alias("conn_id"),
                        F.col("s_user_id").alias("user_id"), "role")


def fan_out_typing(routed: DataFrame, members: DataFrame, sessions: DataFrame,
                   horizon=None) -> DataFrame:
    """Typing notices: a group's member sessions open at the frame, except all
    of the sender's; or the direct recipient's open sessions.  Never stored."""
    typing = routed.filter((F.col("type") == TYPING) & F.col("recipient_id").isNotNull()).select(
        "seq", "sender_id", "recipient_id", F.coalesce("group_id", F.lit(0)).alias("group_id"),
        "timestamp", "route")
    to_group = member_sessions_at(
        typing.filter(F.col("route") == "group"), members, sessions, "recipient_id", "timestamp", seq_col="seq",
        extra=F.col("s_user_id") != F.col("sender_id"), horizon=horizon)
    to_user = sessions_at(typing.filter(F.col("route") == "direct"), sessions, "recipient_id",
                          "timestamp", seq_col="seq", keep=("user_id",), horizon=horizon)
    cols = ["seq", F.col("s_conn_id").alias("conn_id"), F.col("s_user_id").alias("user_id"),
            "group_id"]
    return to_group.select(*cols).unionByName(to_user.select(*cols))


def welcome_notices(conn_events: DataFrame) -> DataFrame:
    """One system frame from sender 0 to each new connection; never stored."""
    opened = distinct_log(conn_events).filter(F.col("kind") == "open")
    return opened.select(
        "conn_id", "user_id", F.lit(0).cast("long").alias("sender_id"),
        F.lit(0).cast("long").alias("recipient_id"), F.lit(SYSTEM_TYPE).alias("type"),
        F.lit(WELCOME_TEXT).alias("content"), F.col("ts").alias("timestamp"),
    )


def replay_pending(messages: DataFrame, conn_events: DataFrame) -> DataFrame:
    """Which later connection replays each PENDING message, and in what order.

    A pending message goes to its recipient's first connection opened
    strictly after its timestamp (ties by lower ``conn_id``), and to no
    other.  That is a forward as-of join, done without gathering a user's
    rows in one task: with opens and messages of a user in one order (opens
    first at equal times), a message preceded by k opens goes to open k+1.
    """
    opened = distinct_log(conn_events).filter(F.col("kind") == "open").select(
        F.col("user_id").alias("u"), "ts", F.lit(0).alias("_kind"),
        F.col("conn_id").alias("_tb"))
    pending = messages.filter(F.col("status") == PENDING).select(
        F.col("recipient_id").alias("u"), F.col("timestamp").alias("ts"), F.lit(1).alias("_kind"),
        F.col("id").alias("_tb"))
    order = ["ts", "_kind", "_tb"]
    typed = running_sum_within(opened.unionByName(pending), ["u"], order, 1 - F.col("_kind"), name="_opens")
    conns = typed.filter(F.col("_kind") == 0).select(
        "u", F.col("_opens").alias("_k"), F.col("_tb").alias("conn_id"))
    msgs = typed.filter(F.col("_kind") == 1).select(
        "u", F.col("_tb").alias("id"), F.col("ts").alias("timestamp"),
        (F.col("_opens") + 1).alias("_k"))
    assigned = msgs.join(conns, ["u", "_k"], "left").select(
        "id", F.col("u").alias("recipient_id"), "timestamp", "conn_id")
    placed = positions_within(assigned.filter(F.col("conn_id").isNotNull()), ["conn_id"],
                              ["timestamp", "id"])
    unplaced = assigned.filter(F.col("conn_id").isNull()).withColumn(
        "position", F.lit(None).cast("int"))
    out = placed.unionByName(unplaced)
    return out.select(
        "id", "recipient_id", "conn_id", "position",
        F.when(F.col("conn_id").isNotNull(), F.lit(DELIVERED)).otherwise(F.lit(PENDING))
        .alias("new_status"),
    )


def offline_replay(messages: DataFrame, conn_events: DataFrame) -> DataFrame:
    """What each new connection receives: the welcome notice, then its replays."""
    welcome = welcome_notices(conn_events).select(
        "conn_id", F.lit(1).alias("position"), "user_id", F.lit("welcome").alias("kind"),
        F.lit(None).cast("long").alias("message_id"))
    replays = replay_pending(messages, conn_events).filter(F.col("conn_id").isNotNull()).select(
        "conn_id", (F.col("position") + 1).alias("position"),
        F.col("recipient_id").alias("user_id"), F.lit("replay").alias("kind"),
        F.col("id").alias("message_id"))
    return welcome.unionByName(replays)


def update_status(messages: DataFrame, ids: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Set ``status`` on the listed message ids, whatever it was.

    Unknown ids, repeats and an empty list change nothing; applying it twice
    equals applying it once.
    """
    listed = ids.select(F.col("id").alias("_id")).distinct().withColumn("_hit", F.lit(True))
    joined = messages.join(listed, messages["id"] == listed["_id"], "left")
    return joined.withColumn(
        "status", F.when(F.col("_hit"), F.lit(status)).otherwise(F.col("status"))
    ).drop("_id", "_hit")
