"""Connection sessions and presence from the socket logs.

A session runs from a connection's open to the earliest of: its first
close, its first frame over 512 bytes, or 60 seconds without a pong (since
the open or the latest pong).  Data frames do not keep it alive, and it never
reopens.  Presence is each user's running count of open sessions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.frames_json import MAX_FRAME_BYTES
from chatlens.functions.ranking import next_within, running_balance_within
from chatlens.sources.tables import distinct_log

PONG_WAIT_SECONDS = 60
SESSION_COLUMNS = ["conn_id", "user_id", "open_seq", "opened_at", "end_seq", "ended_at",
                   "end_reason"]


def latest_event_time(conn_events: DataFrame, frames: DataFrame) -> dt.datetime | None:
    """The latest ``ts`` over both logs: the point up to which time is known."""
    both = conn_events.select("ts").unionByName(frames.select("ts"))
    return both.agg(F.max("ts")).first()[0]


def opens(conn_events: DataFrame) -> DataFrame:
    """The open of each connection (the first one if a log repeats it)."""
    first = (distinct_log(conn_events).filter(F.col("kind") == "open")
             .groupBy("conn_id").agg(F.min(F.struct("seq", "ts", "user_id")).alias("o")))
    return first.select("conn_id", F.col("o.user_id").alias("user_id"),
                        F.col("o.seq").alias("open_seq"), F.col("o.ts").alias("opened_at"))


def _first_after_open(events: DataFrame, opened: DataFrame, name: str) -> DataFrame:
    after = events.join(opened.select("conn_id", "open_seq"), "conn_id").filter(
        F.col("seq") > F.col("open_seq"))
    return after.groupBy("conn_id").agg(F.min(F.struct("seq", "ts")).alias(name))


def _timeouts(pongs: DataFrame, opened: DataFrame) -> DataFrame:
    """Earliest missed pong deadline per connection, and its latest liveness point.

    Liveness points are the carried point (the open, for a new connection)
    and the pongs after it.  A point misses its deadline when the next point
    of the connection doesn't follow within 60 s.
    """
    later = (pongs.join(opened.select("conn_id", "live_seq"), "conn_id")
             .filter(F.col("seq") > F.col("live_seq")).select("conn_id", "seq", "ts"))
    live = opened.select("conn_id", F.col("live_seq").alias("seq"),
                         F.col("live_ts").alias("ts")).unionByName(later)
    deadline = F.col("ts") + F.expr(f"INTERVAL {PONG_WAIT_SECONDS} SECONDS")
    missed = F.when(F.col("next_ts").isNull() | (F.col("next_ts") >= deadline), deadline)
    return next_within(live, ["conn_id"], ["ts", "seq"], "ts", "next_ts").groupBy("conn_id").agg(
        F.min(missed).alias("deadline"), F.max(F.struct("seq", "ts")).alias("_last"))


def sessions_from(opened: DataFrame, conn_events: DataFrame, frames: DataFrame,
                  as_of: dt.datetime | None) -> DataFrame:
    """Ends of the given open connections from the events that follow.

    ``opened`` has ``conn_id, user_id, open_seq, opened_at`` and the latest
    liveness point known so far, ``live_seq, live_ts`` (the open itself for
    a new connection).  ``conn_events`` (repeats removed) and ``frames``
    are the events after that point.  The result adds ``end_seq, ended_at,
    end_reason`` (null while open as of ``as_of``) and the new liveness point.
    """
    closes = _first_after_open(conn_events.filter(F.col("kind") == "close"), opened, "c")
    big = frames.filter(F.octet_length("payload") > MAX_FRAME_BYTES).select("conn_id", "seq", "ts")
    oversize = _first_after_open(big.dropDuplicates(["seq"]), opened, "x")
    timeouts = _timeouts(conn_events.filter(F.col("kind") == "pong"), opened)
    as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else F.lit(None).cast("timestamp")
    cand = (
        opened.join(closes, "conn_id", "left").join(oversize, "conn_id", "left")
        .join(timeouts, "conn_id", "left")
        .withColumn("deadline", F.when(F.col("deadline") <= as_of_col, F.col("deadline")))
    )
    # Candidates ordered by (time, events after a deadline at the same time, seq).
    end = F.least(
        F.when(F.col("deadline").isNotNull(),
               F.struct(F.col("deadline").alias("t"), F.lit(0).alias("r"),
                        F.lit(None).cast("long").alias("s"), F.lit("timeout").alias("why"))),
        F.when(F.col("c").isNotNull(),
               F.struct(F.col("c.ts").alias("t"), F.lit(1).alias("r"), F.col("c.seq").alias("s"),
                        F.lit("close").alias("why"))),
        F.when(F.col("x").isNotNull(),
               F.struct(F.col("x.ts").alias("t"), F.lit(1).alias("r"), F.col("x.seq").alias("s"),
                        F.lit("oversize").alias("why"))),
    )
    return cand.withColumn("e", end).select(
        "conn_id", "user_id", "open_seq", "opened_at", F.col("e.s").alias("end_seq"),
        F.col("e.t").alias("ended_at"), F.col("e.why").alias("end_reason"),
        F.coalesce(F.col("_last.seq"), F.col("live_seq")).alias("live_seq"),
        F.coalesce(F.col("_last.ts"), F.col("live_ts")).alias("live_ts"),
    )


def connection_sessions(conn_events: DataFrame, frames: DataFrame,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """One session per opened connection with its end (or nulls while still open).

    ``as_of`` is the time up to which the logs are complete (by default the
    latest ``ts`` in either log); a pong deadline after it has not passed
    yet.  Repeated log rows count once.  At equal times a missed deadline
    comes before an event, as reads at the deadline already fail.
    """
    if as_of is None:
        as_of = latest_event_time(conn_events, frames)
    opened = opens(conn_events).withColumn("live_seq", F.col("open_seq")).withColumn(
        "live_ts", F.col("opened_at"))
    found = sessions_from(opened, distinct_log(conn_events), frames, as_of)
    return found.select(*SESSION_COLUMNS)


def presence(sessions: DataFrame) -> DataFrame:
    """Each user's open-session count just after every session start and end.

    A start is +1 at ``opened_at``; an ended session adds -1 at
    ``ended_at``.  A user's changes apply in time order, ends before starts
    at equal times, then by ``conn_id``.
    """
    starts = sessions.select("user_id", "conn_id", F.lit(1).alias("change"),
                             F.col("opened_at").alias("at"))
    ends = sessions.filter(F.col("ended_at").isNotNull()).select(
        "user_id", "conn_id", F.lit(-1).alias("change"), F.col("ended_at").alias("at"))
    changes = starts.unionByName(ends)
    counted = running_balance_within(changes, ["user_id"], ["at", "change", "conn_id"],
                                     F.col("change") > 0, name="open_count")
    return counted.select("user_id", "conn_id", "change", "at", "open_count",
                          (F.col("open_count") > 0).alias("online"))


def hourly_load(sessions: DataFrame, frames: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Peak of open sessions, users online and frames received in every hour.

    A session is open from ``opened_at`` up to, not including, ``ended_at``.
    Hours run from the first open to ``as_of``, quiet ones included.  A sweep
    over starts and ends finds the peaks: each minute's own course is computed
    apart, and what was open before it is carried over one row per minute.
    """
    ended = F.coalesce("ended_at", F.lit(as_of).cast("timestamp") + F.expr("INTERVAL 1 MICROSECOND"))
    spans = sessions.select("user_id", "opened_at", ended.alias("ended_at")).filter("opened_at < ended_at")
    hours = sessions.agg(F.min("opened_at").alias("first")).filter("first is not null").select(F.explode(F.sequence(
        F.date_trunc("hour", "first"), F.date_trunc("hour", F.lit(as_of).cast("timestamp")),
        F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    # The start of an hour is a moment too, at which nothing need change.
    steps = (spans.select(F.col("opened_at").alias("at"), F.lit(1).alias("step"))
             .unionByName(spans.select(F.col("ended_at").alias("at"), F.lit(-1).alias("step")))
             .unionByName(hours.select(F.col("hour").alias("at"), F.lit(0).alias("step")))
             .groupBy("at").agg(F.sum("step").alias("step")).withColumn("minute", F.date_trunc("minute", "at")))
    running = F.sum("step").over(Window.partitionBy("minute").orderBy("at"))
    minutes = steps.withColumn("open", running).groupBy("minute").agg(F.sum("step").alias("step"), F.max("open").alias("peak"))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    peaks = (minutes.withColumn("open", F.coalesce(F.sum("step").over(before), F.lit(0)) + F.col("peak"))
             .groupBy(F.date_trunc("hour", "minute").alias("hour")).agg(F.max("open").alias("peak_open")))
    online = (spans.select("user_id", F.explode(F.sequence(
        F.date_trunc("hour", "opened_at"), F.date_trunc("hour", F.col("ended_at") - F.expr("INTERVAL 1 MICROSECOND")),
        F.expr("INTERVAL 1 HOUR"))).alias("hour")).distinct()
        .groupBy("hour").agg(F.count(F.lit(1)).alias("users_online")))
    received = distinct_log(frames.select("seq", "ts")).groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("frames"))
    out = hours.join(peaks, "hour", "left").join(online, "hour", "left").join(received, "hour", "left")
    return out.select("hour", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("peak_open", "users_online", "frames")])
