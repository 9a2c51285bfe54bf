"""Interval joins of point events against connection sessions.

"Which sessions of user u are open at time t" is a range condition.  Joined
on the user alone, a busy user turns into a cartesian product inside one
key.  Sessions are therefore replicated into the fixed-width time buckets
they overlap (they last minutes to hours, so one to a few buckets each),
events fall into exactly one bucket, and the join key is (key, bucket): the
range test then only looks at sessions alive in the same bucket.  Adaptive
execution can split a still-hot (key, bucket) further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600
SESSION_COLS = ["conn_id", "open_seq", "opened_at", "end_seq", "ended_at"]


def time_bucket(ts: Column, width: int = DEFAULT_BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width * 1_000_000)).cast("long")


def open_by_seq(seq: Column, ts: Column, prefix: str = "") -> Column:
    """A session is open at an event (seq, ts): opened before it and not yet ended.

    Ends that are events (close, oversize frame) compare by seq; timeouts,
    which have no seq, compare by time.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return (
        (c("open_seq") < seq)
        & (c("ended_at").isNull()
           | (c("end_seq").isNotNull() & (c("end_seq") > seq))
           | (c("end_seq").isNull() & (ts < c("ended_at"))))
    )


def open_by_time(ts: Column, prefix: str = "") -> Column:
    """A session is open at time t: opened before t and not ended by t."""
    return ((F.col(prefix + "opened_at") < ts)
            & (F.col(prefix + "ended_at").isNull() | (F.col(prefix + "ended_at") > ts)))


def sessions_at(events: DataFrame, sessions: DataFrame, event_key: str, ts_col: str,
                seq_col: str | None = None, session_key: str = "user_id",
                keep: tuple[str, ...] = ("user_id",), extra: Column | None = None,
                horizon=None, width: int = DEFAULT_BUCKET_SECONDS,
                how: str = "inner") -> DataFrame:
    """Pair each event with every session whose ``session_key`` equals its ``event_key``
    and that is open at the event.

    With ``seq_col`` the open test is :func:`open_by_seq`, else
    :func:`open_by_time`.  Session-side columns come out prefixed ``s_``
    (``s_conn_id`` and the ``keep`` columns).  ``extra`` is an additional
    join condition that may use them.  ``how`` may be ``inner``,
    ``left_semi`` or ``left_anti``.  ``horizon`` bounds sessions without an
    end; it defaults to the latest event time.
    """
    if horizon is None:
        horizon = events.agg(F.max(ts_col)).first()[0]
    side = _by_bucket(sessions.select(
        F.col(session_key).alias("s__key"),
        *[F.col(c).alias("s_" + c) for c in SESSION_COLS],
        *[F.col(c).alias("s_" + c) for c in keep if c not in SESSION_COLS],
    ), horizon, width)
    return _open_at(events, side, event_key, ts_col, seq_col, extra, width, how)


def member_sessions_at(events: DataFrame, members: DataFrame, sessions: DataFrame, group_col: str, ts_col: str,
                       seq_col: str | None = None, extra: Column | None = None, horizon=None,
                       width: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Pair each event of a group with every open session of every member who had joined by then.

    A member's sessions matter only in time buckets in which the group has
    events.  Each membership starts from whichever is fewer, the group's busy
    buckets or the member's sessions by bucket, and then looks for the other.
    So neither a large busy group with members who are seldom connected nor a
    busy user in many idle groups multiplies the two.  Columns come out as in
    :func:`sessions_at`, with ``s_user_id`` and ``s_joined_at``.
    """
    if horizon is None:
        horizon = events.agg(F.max(ts_col)).first()[0]
    busy = events.select(F.col(group_col).alias("s__key"), time_bucket(F.col(ts_col), width).alias("s__bucket")).distinct()
    opened = _by_bucket(sessions.select(F.col("user_id").alias("s_user_id"),
                                        *[F.col(c).alias("s_" + c) for c in SESSION_COLS]), horizon, width)
    audience = (members.select(F.col("group_id").alias("s__key"), F.col("user_id").alias("s_user_id"),
                               F.col("joined_at").alias("s_joined_at"))
                .join(busy.groupBy("s__key").agg(F.count("*").alias("_busy")), "s__key")
                .join(opened.groupBy("s_user_id").agg(F.count("*").alias("_open")), "s_user_id"))
    by_group = audience.filter("_busy <= _open").join(busy, "s__key").join(opened, ["s_user_id", "s__bucket"])
    by_user = audience.filter("_busy > _open").join(opened, "s_user_id").join(busy, ["s__key", "s__bucket"])
    side = by_group.unionByName(by_user).drop("_busy", "_open")
    joined = F.col("s_joined_at") <= F.col(ts_col)
    return _open_at(events, side, group_col, ts_col, seq_col,
                    joined if extra is None else joined & extra, width, "inner")


def _by_bucket(side: DataFrame, horizon, width: int) -> DataFrame:
    """Sessions (columns prefixed ``s_``) once for every time bucket they overlap."""
    opened = time_bucket(F.col("s_opened_at"), width)
    end = F.col("s_ended_at")
    if horizon is not None:
        end = F.coalesce(end, F.lit(horizon).cast("timestamp"))
    return side.withColumn(
        "s__bucket",
        F.explode(F.sequence(opened, F.greatest(F.coalesce(time_bucket(end, width), opened), opened))))


def _open_at(events: DataFrame, side: DataFrame, event_key: str, ts_col: str, seq_col: str | None,
             extra: Column | None, width: int, how: str) -> DataFrame:
    """Join events with bucketed sessions of the same key that are open at them."""
    probe = events.withColumn("_bucket", time_bucket(F.col(ts_col), width))
    test = (open_by_seq(F.col(seq_col), F.col(ts_col), "s_") if seq_col
            else open_by_time(F.col(ts_col), "s_"))
    cond = (F.col(event_key) == F.col("s__key")) & (F.col("_bucket") == F.col("s__bucket")) & test
    if extra is not None:
        cond = cond & extra
    joined = probe.join(side, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_bucket")
    return joined.drop("_bucket", "s__bucket", "s__key", "s_open_seq", "s_opened_at",
                       "s_end_seq", "s_ended_at")
