"""What users missed since they were last connected, counted without copying messages to every member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.ranking import positions_within, running_sum_within

DIGEST_COLS = ["viewer_id", "conv_id", "last_seen", "missed", "first_missed_id"]


def last_visits(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """``viewer_id`` and ``last_seen`` of every user who isn't connected now.

    ``last_seen`` is the end of the user's latest session, null for a user who
    never connected.
    """
    visits = sessions.groupBy("user_id").agg(
        F.max("ended_at").alias("last_seen"), F.bool_or(F.col("ended_at").isNull()).alias("_here"))
    return (users.select(F.col("id").alias("viewer_id")).join(
        visits.withColumnRenamed("user_id", "viewer_id"), "viewer_id", "left")
        .filter(~F.coalesce("_here", F.lit(False))).select("viewer_id", "last_seen"))


def _is_missed(timestamp: str = "timestamp"):
    return F.col("last_seen").isNull() | (F.col(timestamp) > F.col("last_seen"))


def _missed_direct(direct: DataFrame, visits: DataFrame) -> DataFrame:
    received = direct.filter("sender_id <> recipient_id").withColumnRenamed("recipient_id", "viewer_id")
    return (received.join(visits, "viewer_id").filter(_is_missed())
            .groupBy("viewer_id", "sender_id").agg(F.first("last_seen").alias("last_seen"), F.count(F.lit(1)).alias("missed"),
                                                   F.min(F.struct("timestamp", "id")).alias("first"))
            .select("viewer_id", F.concat(F.lit("user_"), F.col("sender_id").cast("string")).alias("conv_id"),
                    "last_seen", "missed", F.col("first.id").alias("first_missed_id")))


def _missed_in_groups(posts: DataFrame, members: DataFrame, visits: DataFrame) -> DataFrame:
    """Missed group messages, by looking up each member's last visit on the group's time line.

    The number of messages before the visit gives how many came later and
    which one was first.  If the member wrote that one, the first message of
    the next run of another sender is it.
    """
    line = positions_within(posts, ["group_id"], ["timestamp", "id"], "position", total="size", dtype="long")
    before = line.select("group_id", (F.col("position") + 1).alias("position"), F.col("sender_id").alias("_before"))
    line = line.join(before, ["group_id", "position"], "left").withColumn(
        "starts", ~F.col("sender_id").eqNullSafe(F.col("_before")))
    line = running_sum_within(line, ["group_id"], ["position"], F.col("starts").cast("int"), "run")
    runs = line.filter("starts").select("group_id", (F.col("run") - 1).alias("run"), F.col("id").alias("next_run_id"))

    seats = members.select("group_id", F.col("user_id").alias("viewer_id")).distinct().join(visits, "viewer_id")
    # Messages and visits on one time line: a visit's running sum is the number of messages until then.
    marks = posts.select("group_id", "timestamp", F.lit(0).alias("visit"), F.col("id").alias("of"),
                         F.lit(None).cast("timestamp").alias("last_seen")).unionByName(
        seats.filter("last_seen is not null").select(
            "group_id", F.col("last_seen").alias("timestamp"), F.lit(1).alias("visit"), F.col("viewer_id").alias("of"),
            "last_seen"))
    counted = running_sum_within(marks, ["group_id"], ["timestamp", "visit", "of"], 1 - F.col("visit"), "read")
    read = counted.filter("visit = 1").select("group_id", F.col("of").alias("viewer_id"), "last_seen", "read")
    read = read.unionByName(seats.filter("last_seen is null").withColumn("read", F.lit(0).cast("long")))

    own = (posts.withColumnRenamed("sender_id", "viewer_id").join(visits, "viewer_id").filter(_is_missed())
           .groupBy("group_id", "viewer_id").agg(F.count(F.lit(1)).alias("own")))
    first = line.select("group_id", F.col("position"), F.col("id").alias("next_id"), "sender_id", "size", "run")
    found = (read.withColumn("position", F.col("read") + 1).join(first, ["group_id", "position"])
             .join(own, ["group_id", "viewer_id"], "left").join(runs, ["group_id", "run"], "left")
             .withColumn("missed", F.col("size") - F.col("read") - F.coalesce("own", F.lit(0))))
    return found.filter("missed > 0").select(
        "viewer_id", F.concat(F.lit("group_"), F.col("group_id").cast("string")).alias("conv_id"), "last_seen", "missed",
        F.when(F.col("sender_id") == F.col("viewer_id"), F.col("next_run_id")).otherwise(F.col("next_id"))
        .alias("first_missed_id"))


def missed_digest(messages: DataFrame, groups: DataFrame, members: DataFrame, visits: DataFrame) -> DataFrame:
    """For each viewer of :func:`last_visits` and conversation, the messages since the last visit.

    Returns ``missed``, the number of messages that others sent later than
    ``last_seen`` (all of them if it is null), and ``first_missed_id``, where
    to resume reading.  Conversations without any have no row.  Who sees a
    message is decided as in chat lists.
    """
    group_ids = groups.select(F.col("id").alias("recipient_id")).distinct()
    narrow = messages.select("id", "sender_id", "recipient_id", "timestamp")
    posts = narrow.join(group_ids, "recipient_id").withColumnRenamed("recipient_id", "group_id")
    direct = narrow.join(group_ids, "recipient_id", "left_anti")
    return _missed_direct(direct, visits).unionByName(_missed_in_groups(posts, members, visits)).select(*DIGEST_COLS)
