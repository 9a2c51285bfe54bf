"""Jobs over the socket logs: frames, sessions, presence and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.ids import consecutive_ids, current_max_id
from chatlens.operators import delivery, digests, frames, sessions
from chatlens.operators.sends import MESSAGE_FIELDS
from chatlens.session import work_path
from chatlens.sources.tables import read_table, write_table, written


class SocketLogs:
    """The socket logs of one folder and what every socket job derives from them.

    Sessions and decoded frames are written once to the work folder and read
    back, so the jobs that share them neither recompute them nor carry
    their lineage.
    """

    def __init__(self, spark: SparkSession, root: str, work: str | None = None):
        self.spark = spark
        self.root = root
        self.work = work or work_path(spark, "socket")
        self.conn_events = read_table(spark, root, "conn_events")
        self.frames = read_table(spark, root, "frames")
        self.members = read_table(spark, root, "group_members")
        self._sessions = None
        self._classified = None
        self._resolved = None
        self._horizon = None

    @property
    def horizon(self):
        """Latest event time over the socket logs (bounds open-ended sessions)."""
        if self._horizon is None:
            self._horizon = sessions.latest_event_time(self.conn_events, self.frames)
        return self._horizon

    @property
    def sessions(self) -> DataFrame:
        if self._sessions is None:
            self._sessions = written(
                self.spark,
                sessions.connection_sessions(self.conn_events, self.frames, self.horizon),
                f"{self.work}/sessions")
        return self._sessions

    @property
    def classified(self) -> DataFrame:
        if self._classified is None:
            self._classified = written(self.spark, frames.classify_frames(self.frames),
                                       f"{self.work}/classified")
        return self._classified

    def carried(self) -> DataFrame:
        return frames.carry_recipient(self.classified, self.sessions)

    @property
    def resolved(self) -> DataFrame:
        if self._resolved is None:
            self._resolved = written(self.spark, frames.resolve_frames(self.carried()),
                                     f"{self.work}/resolved")
        return self._resolved

    def routed(self) -> DataFrame:
        return frames.route_messages(self.resolved, self.members)

    def statuses(self) -> DataFrame:
        return delivery.assign_status(self.routed(), self.sessions, self.horizon)


def classify_frames_job(spark: SparkSession, root: str) -> DataFrame:
    """The class of every distinct raw socket frame."""
    return SocketLogs(spark, root).classified.select("seq", "conn_id", "class")


def connection_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """One session per opened connection, with how and when it ended."""
    return SocketLogs(spark, root).sessions.select(*sessions.SESSION_COLUMNS)


def presence_job(spark: SparkSession, root: str) -> DataFrame:
    """Every user's open-session count after each session start and end."""
    return sessions.presence(SocketLogs(spark, root).sessions)


def hourly_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Peak of open sessions, users online and frames received in every hour, for capacity planning."""
    logs = SocketLogs(spark, root)
    return sessions.hourly_load(logs.sessions, logs.frames, logs.horizon)


def missed_digest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What every user missed since they were last connected, written as the digest table and read back."""
    logs = SocketLogs(spark, root)
    visits = written(spark, digests.last_visits(read_table(spark, root, "chat_users"), logs.sessions),
                     f"{logs.work}/visits")
    digest = digests.missed_digest(read_table(spark, root, "messages"), read_table(spark, root, "chat_groups"),
                                   logs.members, visits)
    return written(spark, digest, out or work_path(spark, "missed_digest"))


def carry_recipient_job(spark: SparkSession, root: str) -> DataFrame:
    """The recipient target in force after every frame read inside its session."""
    return SocketLogs(spark, root).carried().select("seq", "conn_id", "target_id", "is_group")


def resolve_frames_job(spark: SparkSession, root: str) -> DataFrame:
    """Structured and raw frames resolved to sender, recipient, type and content."""
    return SocketLogs(spark, root).resolved


def route_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """The group or direct route of every resolved frame with a recipient."""
    return SocketLogs(spark, root).routed().select("seq", "recipient_id", "route")


def assign_status_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored status of every socket message: SENT, or PENDING for an offline recipient."""
    return SocketLogs(spark, root).statuses().select("seq", "route", "status")


def fan_out_group_job(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries of stored group messages to their members' open sessions."""
    logs = SocketLogs(spark, root)
    return delivery.fan_out_group(read_table(spark, root, "messages"), logs.members,
                                  logs.sessions)


def fan_out_direct_job(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries of stored direct messages: echo to the sender, copy to the recipient."""
    logs = SocketLogs(spark, root)
    return delivery.fan_out_direct(read_table(spark, root, "messages"), logs.members,
                                   logs.sessions)


def fan_out_typing_job(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries of typing notices to the right open sessions."""
    logs = SocketLogs(spark, root)
    return delivery.fan_out_typing(logs.routed(), logs.members, logs.sessions, logs.horizon)


def welcome_notices_job(spark: SparkSession, root: str) -> DataFrame:
    """The welcome notice each new connection receives."""
    return delivery.welcome_notices(read_table(spark, root, "conn_events"))


def replay_pending_job(spark: SparkSession, root: str) -> DataFrame:
    """Which later connection replays each PENDING message, and in what order."""
    return delivery.replay_pending(read_table(spark, root, "messages"),
                                   read_table(spark, root, "conn_events"))


def offline_replay_batch_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Welcome plus replays per new connection; writes the messages snapshot with
    every replayed message ``DELIVERED`` (next to the input, never over it)."""
    out = out or work_path(spark, "offline_replay")
    messages = read_table(spark, root, "messages")
    conn_events = read_table(spark, root, "conn_events")
    deliveries = written(spark, delivery.offline_replay(messages, conn_events),
                         f"{out}/deliveries")
    replayed = deliveries.filter(F.col("kind") == "replay").select(F.col("message_id").alias("id"))
    write_table(delivery.update_status(messages, replayed), f"{out}/messages")
    return deliveries


def socket_ingest_batch_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored socket messages with new ids and statuses, appended to a messages folder."""
    out = out or work_path(spark, "socket_ingest")
    logs = SocketLogs(spark, root, f"{out}/work")
    stored = logs.statuses().filter(F.col("recipient_id").isNotNull())
    base = current_max_id(read_table(spark, root, "messages"))
    numbered = consecutive_ids(stored, "seq", base, id_col="message_id")
    rows = numbered.select("seq", "message_id", *MESSAGE_FIELDS)
    rows = written(spark, rows, f"{out}/ingested")
    write_table(rows.drop("seq").withColumnRenamed("message_id", "id"), f"{out}/messages",
                mode="append")
    return rows
