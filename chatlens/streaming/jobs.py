"""Streaming jobs over the logs: each runs until the available input is read
and returns its final result.

Every job takes ``(spark, root)`` plus an optional ``work`` folder (state,
outputs and the query checkpoint; pass the same folder to resume after a
stop) and ``max_files`` (files per micro-batch).  Jobs over several logs wait
until all of them have been read up to a ``seq``, so the logs may be split
differently.  ``patience`` bounds the wait for a log that lags behind; rows that
come after it are kept in the output ``late``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chatlens.functions.ids import consecutive_ids, current_max_id
from chatlens.functions.ranking import running_balance_within
from chatlens.operators import conversations, delivery, frames, sends, sessions
from chatlens.operators.access import attribute_requests
from chatlens.plans.store import DEFAULT_SECRET
from chatlens.session import ship_package
from chatlens.sources.schemas import CONN_EVENTS, FRAMES, SEND_REQUESTS
from chatlens.sources.tables import read_table
from chatlens.streaming.engine import (
    AlignedLogs,
    BatchFolders,
    Progress,
    QueueState,
    new_work,
    run_stream,
    stream_logs,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


L, S, T, B, I = LongType(), StringType(), TimestampType(), BooleanType(), IntegerType()
CLASSES = _schema(("seq", L), ("conn_id", L), ("class", S))
AUDIT = _schema(("seq", L), ("user_id", L), ("reason", S))
SESSIONS = _schema(("conn_id", L), ("user_id", L), ("open_seq", L), ("opened_at", T),
                   ("end_seq", L), ("ended_at", T), ("end_reason", S))
OPEN_STATE = _schema(("conn_id", L), ("user_id", L), ("open_seq", L), ("opened_at", T),
                     ("live_seq", L), ("live_ts", T))
PRESENCE = _schema(("user_id", L), ("conn_id", L), ("change", I), ("at", T),
                   ("open_count", L), ("online", B))
COUNTS = _schema(("user_id", L), ("open_count", L))
CARRIED = _schema(("seq", L), ("conn_id", L), ("target_id", L), ("is_group", B))
TARGETS = _schema(("conn_id", L), ("seq", L), ("target_id", L), ("is_group", B))
TYPING = _schema(("seq", L), ("conn_id", L), ("user_id", L), ("group_id", L))
REPLAY = _schema(("conn_id", L), ("position", I), ("user_id", L), ("kind", S), ("message_id", L))
QUEUE = _schema(("id", L), ("recipient_id", L), ("timestamp", T), ("status", S))
CHAT_LIST = _schema(("viewer_id", L), ("conv_id", S), ("id", L), ("sender_id", L),
                    ("recipient_id", L), ("type", S), ("content", S), ("media_url", S),
                    ("timestamp", T), ("status", S))
CHAT_LIST_DELTA = StructType(CHAT_LIST.fields + [StructField("batch_id", L, True)])
OPENED = _schema(("conn_id", L), ("batch_id", L))
SOCKET_LOGS = {"conn_events": CONN_EVENTS, "frames": FRAMES}
COMPACT_EVERY = 8
DISCARDED = ("oversize", "no_type")


def _each_batch(process):
    """Wrap a micro-batch function so the batch is read once and released after."""
    def body(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()
    return body


def frame_classify_stream_job(spark: SparkSession, root: str, work: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Classify the streamed frame log; discarded classes go to their own output."""
    ship_package(spark)
    folders = BatchFolders(spark, new_work(spark, "frame_classify_stream", work))

    def process(batch: DataFrame, batch_id: int) -> None:
        progress = Progress(folders, batch_id)
        classified = frames.classify_frames(progress.fresh(batch)).select(
            "seq", "conn_id", "class").persist()
        dropped = F.col("class").isin(*DISCARDED)
        folders.write_output("discarded", batch_id, classified.filter(dropped))
        folders.write_output("frames", batch_id, classified.filter(~dropped))
        classified.unpersist()
        progress.advance(batch)

    stream = read_table(spark, root, "frames", streaming=True, max_files_per_trigger=max_files)
    run_stream(stream, _each_batch(process), f"{folders.work}/checkpoint")
    return (folders.read_output("frames", CLASSES).select("seq", "conn_id", "class")
            .unionByName(folders.read_output("discarded", CLASSES).select("seq", "conn_id", "class")))


def access_audit_stream_job(spark: SparkSession, root: str, work: str | None = None,
                            max_files: int | None = None, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Authenticate the streamed access log into an audit table (by each row's own ts)."""
    folders = BatchFolders(spark, new_work(spark, "access_audit_stream", work))

    def process(batch: DataFrame, batch_id: int) -> None:
        progress = Progress(folders, batch_id)
        folders.write_output("audit", batch_id, attribute_requests(progress.fresh(batch), secret))
        progress.advance(batch)

    stream = read_table(spark, root, "access_log", streaming=True, max_files_per_trigger=max_files)
    run_stream(stream, _each_batch(process), f"{folders.work}/checkpoint")
    return folders.read_output("audit", AUDIT).select("seq", "user_id", "reason")


def send_admission_stream_job(spark: SparkSession, root: str, work: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Admit streamed REST sends; accepted ones get ids continuing across micro-batches."""
    folders = BatchFolders(spark, new_work(spark, "send_admission_stream", work))
    users = read_table(spark, root, "chat_users")
    members = read_table(spark, root, "group_members")
    stored_max = current_max_id(read_table(spark, root, "messages"))

    def process(batch: DataFrame, batch_id: int) -> None:
        progress = Progress(folders, batch_id)
        admitted = sends.admit_sends(progress.fresh(batch), users, members).persist()
        accepted = admitted.filter(F.col("reason").isNull())
        numbered = consecutive_ids(accepted, "seq", stored_max + progress.counter,
                                   id_col="message_id")
        folders.write_output("messages", batch_id,
                             numbered.select("seq", "message_id", *sends.MESSAGE_FIELDS))
        folders.write_output("rejected", batch_id,
                             admitted.filter(F.col("reason").isNotNull()).select("seq", "reason"))
        count = accepted.count()
        admitted.unpersist()
        progress.advance(batch, counter_add=count)

    stream = read_table(spark, root, "send_requests", streaming=True,
                        max_files_per_trigger=max_files)
    run_stream(stream, _each_batch(process), f"{folders.work}/checkpoint")
    kept = folders.read_output("messages", _schema(("seq", L), ("message_id", L)))
    rejected = folders.read_output("rejected", _schema(("seq", L), ("reason", S)))
    return kept.select("seq", F.lit(None).cast("string").alias("reason"), "message_id").unionByName(
        rejected.select("seq", "reason", F.lit(None).cast("long").alias("message_id")))


class SocketStep:
    """The rows of the socket logs that a step may handle, with the session state carried into it.

    ``sessions`` holds every session open when the step starts or opened in
    it, with the ends this step reveals (null while still open): exactly
    what the batch operators need to decide whether a connection is open at
    any event of the step.
    """

    def __init__(self, logs: AlignedLogs, batch: DataFrame | None, batch_id: int):
        folders = self.folders = logs.folders
        self.batch_id = batch_id
        self.logs, self.progress = logs.release(batch, batch_id)
        self.conn_events, self.frames = self.logs["conn_events"], self.logs["frames"]
        self.as_of = self.progress.max_ts
        carried = folders.read_state("open_sessions", OPEN_STATE, before=batch_id)
        self.new_opens = self._first_opens().persist()
        opened = carried.unionByName(self.new_opens.withColumn("live_seq", F.col("open_seq"))
                                     .withColumn("live_ts", F.col("opened_at")))
        self.all_sessions = sessions.sessions_from(opened, self.conn_events, self.frames,
                                                   self.as_of).persist()
        self.sessions = self.all_sessions.select(*sessions.SESSION_COLUMNS)

    def _first_opens(self) -> DataFrame:
        """Opens of connections never seen before: one that ended, or is open, is not opened again."""
        new = sessions.opens(self.conn_events)
        ids = new.agg(F.min("conn_id"), F.max("conn_id")).first()
        if ids[0] is None:
            return new
        # Connection ids ascend with time, so this range leaves out most of what was written earlier.
        known = self.folders.read_output("opened", OPENED).filter(
            (F.col("batch_id") < self.batch_id) & F.col("conn_id").between(*ids))
        return new.join(known.select("conn_id"), "conn_id", "left_anti")

    def commit(self, record: bool = True) -> None:
        """Write the state after this step, and record it as progress unless it is to be done again."""
        still = self.all_sessions.filter(F.col("end_reason").isNull()).select(
            *OPEN_STATE.fieldNames())
        self.folders.write_state("open_sessions", self.batch_id, still)
        self.folders.write_output("opened", self.batch_id,
                                  self.new_opens.select("conn_id").sortWithinPartitions("conn_id"))
        if record:
            self.progress.save()
        for df in (self.new_opens, self.all_sessions):
            df.unpersist()
        self.progress.release_memory()

    def ended(self) -> DataFrame:
        return self.sessions.filter(F.col("end_reason").isNotNull())

    def carried(self) -> DataFrame:
        """Frames in session with the target in force, continuing each connection's target."""
        state = self.folders.read_state("targets", TARGETS, before=self.batch_id)
        classified = frames.classify_frames(self.frames)
        framed = frames.in_session(classified, self.sessions)
        earlier = state.select(
            "conn_id", F.lit(None).cast("long").alias("seq"), F.lit("command").alias("class"),
            F.when(~F.col("is_group"), F.col("target_id")).otherwise(F.lit(0)).alias("cmd_user_id"),
            F.when(F.col("is_group"), F.col("target_id")).otherwise(F.lit(0)).alias("cmd_group_id"),
        )
        marked = framed.unionByName(earlier, allowMissingColumns=True).withColumn(
            "_order", F.coalesce("seq", F.lit(-(1 << 62))))
        out = frames.carry_targets(marked, "_order").filter(F.col("seq").isNotNull())
        return out.drop("_order")

    def save_targets(self, carried: DataFrame) -> None:
        state = self.folders.read_state("targets", TARGETS, before=self.batch_id)
        latest = carried.filter(F.col("target_id").isNotNull()).select(
            "conn_id", "seq", "target_id", "is_group").unionByName(state)
        last = latest.groupBy("conn_id").agg(
            F.max(F.struct(F.coalesce("seq", F.lit(-1)).alias("s"), "seq", "target_id",
                           "is_group")).alias("t"))
        still_open = self.all_sessions.filter(F.col("end_reason").isNull()).select("conn_id")
        kept = last.join(still_open, "conn_id").select(
            "conn_id", F.col("t.seq").alias("seq"), F.col("t.target_id").alias("target_id"),
            F.col("t.is_group").alias("is_group"))
        self.folders.write_state("targets", self.batch_id, kept)


def _socket_stream(spark: SparkSession, root: str, name: str, work: str | None, max_files: int | None,
                   step_fn, schemas: dict[str, StructType] = SOCKET_LOGS,
                   patience: float | None = None) -> BatchFolders:
    """Run ``step_fn`` on every released part of the logs, and at last on the rows still held back."""
    ship_package(spark)
    folders = BatchFolders(spark, new_work(spark, name, work))
    logs = AlignedLogs(folders, schemas, patience)

    def process(batch: DataFrame, batch_id: int) -> None:
        step = SocketStep(logs, batch, batch_id)
        step_fn(step)
        step.commit()

    run_stream(stream_logs(spark, root, list(schemas), max_files), process, f"{folders.work}/checkpoint")
    step = SocketStep(logs, None, logs.last_step())
    step_fn(step)
    step.commit(record=False)
    return folders


def _open_sessions(folders: BatchFolders) -> DataFrame:
    return folders.read_state("open_sessions", OPEN_STATE).select(
        "conn_id", "user_id", "open_seq", "opened_at", F.lit(None).cast("long").alias("end_seq"),
        F.lit(None).cast("timestamp").alias("ended_at"),
        F.lit(None).cast("string").alias("end_reason"))


def connection_sessions_stream_job(spark: SparkSession, root: str, work: str | None = None,
                                   max_files: int | None = None,
                                   patience: float | None = None) -> DataFrame:
    """Sessionize streamed logs: each session is emitted once its end is known;
    sessions still open at the end of input come with null ends."""
    def step_fn(step: SocketStep) -> None:
        step.folders.write_output("sessions", step.batch_id, step.ended())

    folders = _socket_stream(spark, root, "connection_sessions_stream", work, max_files, step_fn,
                             patience=patience)
    return folders.read_output("sessions", SESSIONS).select(*sessions.SESSION_COLUMNS).unionByName(
        _open_sessions(folders))


CHANGES = _schema(("user_id", L), ("conn_id", L), ("change", I), ("at", T))


def _counted(changes: DataFrame, counts: DataFrame) -> DataFrame:
    """Changes with each user's open count just after them, continuing ``counts``."""
    running = running_balance_within(changes, ["user_id"], ["at", "change", "conn_id"],
                                     F.col("change") > 0, name="_delta")
    rows = running.join(counts.withColumnRenamed("open_count", "_before"), "user_id", "left")
    out = rows.select("user_id", "conn_id", "change", "at",
                      (F.coalesce("_before", F.lit(0)) + F.col("_delta")).alias("open_count"))
    return out.withColumn("online", F.col("open_count") > 0)


def presence_stream_job(spark: SparkSession, root: str, work: str | None = None,
                        max_files: int | None = None,
                        patience: float | None = None) -> DataFrame:
    """Open-session counts per user, one row per session start and end.

    A change is only decided once later events arrive (a timeout fires when
    time passes it), so changes of a micro-batch never precede those already
    emitted, except for changes at exactly the latest time seen: those are
    held in the state until the next batch (or the end of input) so that an
    end at the same time still applies before a start.  Each user's count
    carries over from the state of earlier batches.
    """
    def step_fn(step: SocketStep) -> None:
        counts = step.folders.read_state("user_counts", COUNTS, before=step.batch_id)
        held = step.folders.read_state("held_changes", CHANGES, before=step.batch_id)
        starts = step.new_opens.select("user_id", "conn_id", F.lit(1).alias("change"),
                                       F.col("opened_at").alias("at"))
        ends = step.ended().select("user_id", "conn_id", F.lit(-1).alias("change"),
                                   F.col("ended_at").alias("at"))
        changes = held.unionByName(starts).unionByName(ends).persist()
        edge = F.lit(step.as_of).cast("timestamp")
        out = _counted(changes.filter(F.col("at") < edge), counts).persist()
        step.folders.write_output("presence", step.batch_id, out)
        step.folders.write_state("held_changes", step.batch_id,
                                 changes.filter(F.col("at") >= edge))
        moved = out.groupBy("user_id").agg(F.sum("change").alias("_d"))
        new_counts = (counts.join(moved, "user_id", "full")
                      .select("user_id", (F.coalesce("open_count", F.lit(0))
                                          + F.coalesce("_d", F.lit(0))).cast("long")
                              .alias("open_count"))
                      .filter(F.col("open_count") != 0))
        step.folders.write_state("user_counts", step.batch_id, new_counts)
        out.unpersist()
        changes.unpersist()

    folders = _socket_stream(spark, root, "presence_stream", work, max_files, step_fn,
                             patience=patience)
    emitted = folders.read_output("presence", PRESENCE).select(*PRESENCE.fieldNames())
    tail = _counted(folders.read_state("held_changes", CHANGES),
                    folders.read_state("user_counts", COUNTS))
    return emitted.unionByName(tail.select(*PRESENCE.fieldNames()))


def carry_recipient_stream_job(spark: SparkSession, root: str, work: str | None = None,
                               max_files: int | None = None,
                               patience: float | None = None) -> DataFrame:
    """Tag every streamed frame in session with its connection's target in force."""
    def step_fn(step: SocketStep) -> None:
        carried = step.carried().select("seq", "conn_id", "target_id", "is_group").persist()
        step.folders.write_output("carried", step.batch_id, carried)
        step.save_targets(carried)
        carried.unpersist()

    folders = _socket_stream(spark, root, "carry_recipient_stream", work, max_files, step_fn,
                             patience=patience)
    return folders.read_output("carried", CARRIED).select(*CARRIED.fieldNames())


def typing_stream_job(spark: SparkSession, root: str, work: str | None = None,
                      max_files: int | None = None,
                      patience: float | None = None) -> DataFrame:
    """Fan typing notices out to the right open sessions as the logs stream in."""
    members = read_table(spark, root, "group_members")

    def step_fn(step: SocketStep) -> None:
        carried = step.carried().persist()
        routed = frames.route_messages(frames.resolve_frames(carried), members)
        notices = delivery.fan_out_typing(routed, members, step.sessions, step.as_of)
        step.folders.write_output("typing", step.batch_id, notices)
        step.save_targets(carried.select("seq", "conn_id", "target_id", "is_group"))
        carried.unpersist()

    folders = _socket_stream(spark, root, "typing_stream", work, max_files, step_fn,
                             patience=patience)
    return folders.read_output("typing", TYPING).select(*TYPING.fieldNames())


def offline_replay_stream_job(spark: SparkSession, root: str, work: str | None = None,
                              max_files: int | None = None,
                              compact_every: int = COMPACT_EVERY) -> DataFrame:
    """On each streamed open: a welcome notice, then the user's queued PENDING messages.

    The queue of pending message ids per user lives in the checkpointed
    state (a base plus per-batch deltas); a batch reads only the queues of
    users who opened a connection in it.  Replayed messages leave the queue
    and are appended to a status change log as DELIVERED.
    """
    folders = BatchFolders(spark, new_work(spark, "offline_replay_stream", work))
    messages = read_table(spark, root, "messages")
    queue = QueueState(folders, "queue", QUEUE, messages.filter(
        F.col("status") == delivery.PENDING).select(*QUEUE.fieldNames()), compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        progress = Progress(folders, batch_id)
        events = progress.fresh(batch).persist()
        owners = events.filter(F.col("kind") == "open").select(F.col("user_id").alias("recipient_id"))
        sent = delivery.offline_replay(queue.current(batch_id, owners), events).persist()
        folders.write_output("deliveries", batch_id, sent)
        replayed = sent.filter(F.col("kind") == "replay").select(F.col("message_id").alias("id"))
        folders.write_output("status_changes", batch_id,
                             replayed.withColumn("status", F.lit(delivery.DELIVERED)))
        queue.record(batch_id, spark.createDataFrame([], QUEUE), replayed)
        sent.unpersist()
        events.unpersist()
        progress.advance(batch)

    stream = read_table(spark, root, "conn_events", streaming=True, max_files_per_trigger=max_files)
    run_stream(stream, _each_batch(process), f"{folders.work}/checkpoint")
    return folders.read_output("deliveries", REPLAY).select(*REPLAY.fieldNames())


def _latest_per_key(rows: DataFrame) -> DataFrame:
    cols = CHAT_LIST.fieldNames()
    rest = [c for c in cols if c not in ("viewer_id", "conv_id", "timestamp", "id")]
    best = rows.groupBy("viewer_id", "conv_id").agg(
        F.max(F.struct("timestamp", "id", *rest)).alias("m"))
    return best.select("viewer_id", "conv_id", *[F.col(f"m.{c}").alias(c) for c in cols[2:]])


def _chat_list_as_of(folders: BatchFolders, batch_id: int | None) -> DataFrame:
    """The chat list after ``batch_id``: the last compacted base plus later deltas."""
    limit = None if batch_id is None else batch_id + 1
    base_version = folders.latest_version("chat_list_base", before=limit)
    base = folders.read_state("chat_list_base", CHAT_LIST, before=limit)
    deltas = folders.read_output("chat_list_delta", CHAT_LIST_DELTA)
    if base_version is not None:
        deltas = deltas.filter(F.col("batch_id") > base_version)
    if batch_id is not None:
        deltas = deltas.filter(F.col("batch_id") <= batch_id)
    return _latest_per_key(base.unionByName(deltas.drop("batch_id")))


def recent_conversations_stream_job(spark: SparkSession, root: str, work: str | None = None,
                                    max_files: int | None = None,
                                    compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Keep every user's chat list current as messages stream in.

    Each micro-batch upserts the latest new message per (viewer,
    conversation) as a delta keyed by its batch id; a reader keeps, per key,
    the later message (timestamp, then id) over the base table and the
    deltas after it.  Every few batches the deltas are folded into a new
    base version, so a batch costs what it changed, not the whole table.
    """
    folders = BatchFolders(spark, new_work(spark, "recent_conversations_stream", work))
    groups = read_table(spark, root, "chat_groups")
    members = read_table(spark, root, "group_members")
    cols = CHAT_LIST.fieldNames()

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = conversations.recent_conversations(batch.dropDuplicates(["id"]), groups,
                                                   members).select(*cols)
        folders.write_output("chat_list_delta", batch_id, fresh)
        if batch_id % compact_every == compact_every - 1:
            folders.write_state("chat_list_base", batch_id, _chat_list_as_of(folders, batch_id))

    stream = read_table(spark, root, "messages", streaming=True, max_files_per_trigger=max_files)
    run_stream(stream, _each_batch(process), f"{folders.work}/checkpoint")
    return _chat_list_as_of(folders, None).select(*cols)


def delivery_stream_job(spark: SparkSession, root: str, work: str | None = None,
                        max_files: int | None = None, dispatch_socket: bool = False,
                        patience: float | None = None) -> DataFrame:
    """Continuous ingest of frames, connection events and REST sends.

    Per micro-batch: sessions and carried targets advance; stored socket
    messages (with their status) and accepted REST sends get ids in ``seq``
    order and are appended to ``messages``; REST sends are delivered to the
    open connections, typing notices fanned out, and every new connection
    gets its welcome notice and replayed PENDING messages (stored socket
    messages to offline users join that queue).  Stored socket messages are
    not sent on live, as the server does not; ``dispatch_socket`` sends
    them to open connections like REST sends.  Deliveries go to
    ``deliveries`` with their kind; the deliveries table is returned.
    """
    members = read_table(spark, root, "group_members")
    users = read_table(spark, root, "chat_users")
    stored = read_table(spark, root, "messages")
    stored_max = current_max_id(stored)
    waiting_before = stored.filter(F.col("status") == delivery.PENDING).select(*QUEUE.fieldNames())
    deliveries_schema = _schema(("seq", L), ("conn_id", L), ("user_id", L), ("kind", S),
                                ("message_id", L))

    def step_fn(step: SocketStep) -> None:
        folders, batch_id, requests = step.folders, step.batch_id, step.logs["send_requests"]
        queue = QueueState(folders, "queue", QUEUE, waiting_before)
        carried = step.carried().persist()
        routed = frames.route_messages(frames.resolve_frames(carried), members)
        socket_rows = delivery.assign_status(routed, step.sessions, step.as_of).filter(
            F.col("recipient_id").isNotNull()).select(
            "seq", *sends.MESSAGE_FIELDS, F.col("route").alias("kind"),
            F.lit("socket").alias("source"))
        admitted = sends.admit_sends(requests, users, members)
        rest_rows = admitted.filter(F.col("reason").isNull()).select(
            "seq", *sends.MESSAGE_FIELDS, "kind", F.lit("rest").alias("source"))
        new_rows = socket_rows.unionByName(rest_rows)
        numbered = consecutive_ids(new_rows, "seq", stored_max + step.progress.counter,
                                   id_col="message_id").persist()
        folders.write_output("messages", batch_id, numbered.select(
            F.col("message_id").alias("id"), *sends.MESSAGE_FIELDS))
        live = numbered if dispatch_socket else numbered.filter(F.col("source") == "rest")
        rest = sends.rest_deliveries(live, members, step.sessions).withColumn(
            "kind", F.lit("message"))
        typing = delivery.fan_out_typing(routed, members, step.sessions, step.as_of).select(
            "seq", "conn_id", "user_id", F.lit("typing").alias("kind"),
            F.lit(None).cast("long").alias("message_id"))
        queued = numbered.filter(F.col("status") == delivery.PENDING).select(
            F.col("message_id").alias("id"), "recipient_id", "timestamp", "status")
        opened = step.conn_events.filter(F.col("kind") == "open")
        owners = opened.select(F.col("user_id").alias("recipient_id"))
        waiting = queue.current(batch_id, owners).unionByName(
            queued.join(owners.distinct(), "recipient_id", "left_semi"))
        replays = delivery.offline_replay(waiting, opened).persist()
        greetings = replays.join(opened.select("conn_id", "seq"), "conn_id").select(
            "seq", "conn_id", "user_id", "kind", "message_id")
        folders.write_output("deliveries", batch_id, rest.select(*deliveries_schema.fieldNames())
                             .unionByName(typing).unionByName(greetings))
        replayed = replays.filter(F.col("kind") == "replay").select(F.col("message_id").alias("id"))
        folders.write_output("status_changes", batch_id,
                             replayed.withColumn("status", F.lit(delivery.DELIVERED)))
        queue.record(batch_id, queued, replayed)
        step.save_targets(carried.select("seq", "conn_id", "target_id", "is_group"))
        count = numbered.count()
        for df in (carried, numbered, replays):
            df.unpersist()
        step.progress.counter += count

    folders = _socket_stream(spark, root, "delivery_stream", work, max_files, step_fn,
                             SOCKET_LOGS | {"send_requests": SEND_REQUESTS}, patience)
    return folders.read_output("deliveries", deliveries_schema).select(
        *deliveries_schema.fieldNames())

