"""Fixed schemas of the stored tables and logs.

Every read names its schema, so nothing is inferred and a file with a
wrong column type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


L, S, T, B, I = LongType(), StringType(), TimestampType(), BooleanType(), IntegerType()

USERS = _schema(("id", L), ("username", S), ("email", S), ("password", S), ("created_at", T))
GROUPS = _schema(("id", L), ("name", S), ("owner_id", L), ("created_at", T))
MEMBERS = _schema(("group_id", L), ("user_id", L), ("joined_at", T), ("is_admin", B))
MESSAGES = _schema(
    ("id", L), ("sender_id", L), ("recipient_id", L), ("type", S), ("content", S),
    ("media_url", S), ("timestamp", T), ("status", S),
)
# Messages that may say whether their recipient is a group or a user; null where a file has no such column.
MESSAGES_BY_KIND = StructType([*MESSAGES.fields, StructField("recipient_kind", S, True)])
CONN_EVENTS = _schema(("seq", L), ("conn_id", L), ("user_id", L), ("ts", T), ("kind", S))
FRAMES = _schema(("seq", L), ("conn_id", L), ("user_id", L), ("ts", T), ("payload", S))
SEND_REQUESTS = _schema(
    ("seq", L), ("ts", T), ("kind", S), ("sender_id", L), ("target_id", L), ("type", S),
    ("content", S), ("media_url", S),
)
REGISTRATIONS = _schema(
    ("seq", L), ("ts", T), ("username", S), ("email", S), ("password_len", I),
    ("password_hash", S),
)
PAGE_REQUESTS = _schema(
    ("seq", L), ("ts", T), ("kind", S), ("viewer_id", L), ("target_id", S), ("limit", S),
    ("before_id", S),
)
ACCESS_LOG = _schema(("seq", L), ("ts", T), ("path", S), ("authorization", S), ("query_token", S))
MEMBER_REQUESTS = _schema(("seq", L), ("ts", T), ("inviter_id", L), ("group_id", L), ("user_id", L))
GROUP_REQUESTS = _schema(("seq", L), ("ts", T), ("owner_id", L), ("name", S))

# Table name (file stem) -> schema.
TABLES: dict[str, StructType] = {
    "chat_users": USERS,
    "chat_groups": GROUPS,
    "group_members": MEMBERS,
    "messages": MESSAGES,
    "conn_events": CONN_EVENTS,
    "frames": FRAMES,
    "send_requests": SEND_REQUESTS,
    "registrations": REGISTRATIONS,
    "page_requests": PAGE_REQUESTS,
    "access_log": ACCESS_LOG,
    "member_requests": MEMBER_REQUESTS,
    "group_requests": GROUP_REQUESTS,
}

# Columns that may legitimately be null in a stored table.
NULLABLE = {"messages": {"media_url"}}

# Primary keys of the stored tables.
PRIMARY_KEYS = {
    "chat_users": ["id"],
    "chat_groups": ["id"],
    "group_members": ["group_id", "user_id"],
    "messages": ["id"],
}
