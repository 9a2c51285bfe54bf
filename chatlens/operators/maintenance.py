"""Stored-table maintenance: schema upgrades, constraint audits and wire export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.sources.schemas import MESSAGES, NULLABLE, PRIMARY_KEYS, TABLES

DEFAULT_STATUS = "SENT"


def upgrade_messages(*parts: DataFrame) -> DataFrame:
    """Bring message rows of any older layout to the current schema.

    Parts may lack ``media_url``, or both ``media_url`` and ``status``; they
    are combined by column name.  A null or missing ``media_url`` becomes
    ``''`` and a null or missing ``status`` becomes ``SENT``; an empty status
    stays empty.  Applying it twice gives the same rows as once.
    """
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    for field in MESSAGES.fields:
        if field.name not in combined.columns:
            combined = combined.withColumn(field.name, F.lit(None).cast(field.dataType))
    return combined.select(
        *[F.col(f.name).cast(f.dataType) for f in MESSAGES.fields
          if f.name not in ("media_url", "status")],
        F.coalesce(F.col("media_url"), F.lit("")).alias("media_url"),
        F.coalesce(F.col("status"), F.lit(DEFAULT_STATUS)).alias("status"),
    ).select(*MESSAGES.fieldNames())


def _key_text(table: str) -> F.Column:
    cols = PRIMARY_KEYS[table]
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def _violations(df: DataFrame, table: str, rule: str, column: str, key: F.Column) -> DataFrame:
    return df.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column"), key.alias("key"))


def check_constraints(users: DataFrame, groups: DataFrame, members: DataFrame,
                      messages: DataFrame) -> DataFrame:
    """One distinct row (table, rule, column, key) per constraint violation.

    Rules: ``primary_key`` (a key on several rows), ``unique_email``
    (bytewise), ``not_null`` (any column but ``messages.media_url``; one
    pass per table),
    ``foreign_key`` (message sender, group owner, member user and member
    group), and ``id_collision``: a recipient id that names both a user and
    a group.  Clean data gives no rows.
    """
    tables = {"chat_users": users, "chat_groups": groups, "group_members": members,
              "messages": messages}
    found = []
    for name, df in tables.items():
        keys = PRIMARY_KEYS[name]
        dup = df.groupBy(*keys).count().filter(F.col("count") > 1)
        found.append(_violations(dup, name, "primary_key", ",".join(keys), _key_text(name)))
        required = [c for c in TABLES[name].fieldNames() if c not in NULLABLE.get(name, set())]
        nulls = df.select(_key_text(name).alias("_key"), F.explode(F.array(*[
            F.when(F.col(c).isNull(), F.lit(c)) for c in required])).alias("_column"))
        found.append(nulls.filter(F.col("_column").isNotNull()).select(
            F.lit(name).alias("table"), F.lit("not_null").alias("rule"),
            F.col("_column").alias("column"), F.col("_key").alias("key")))
    emails = users.groupBy("email").count().filter((F.col("count") > 1) & F.col("email").isNotNull())
    found.append(_violations(emails, "chat_users", "unique_email", "email", F.col("email")))

    user_ids = users.select(F.col("id").alias("_ref")).distinct()
    group_ids = groups.select(F.col("id").alias("_ref")).distinct()

    def dangling(df: DataFrame, column: str, ref: DataFrame) -> DataFrame:
        return df.filter(F.col(column).isNotNull()).join(
            ref, F.col(column) == F.col("_ref"), "left_anti")

    found.append(_violations(dangling(messages, "sender_id", user_ids), "messages",
                             "foreign_key", "sender_id", _key_text("messages")))
    found.append(_violations(dangling(groups, "owner_id", user_ids), "chat_groups",
                             "foreign_key", "owner_id", _key_text("chat_groups")))
    found.append(_violations(dangling(members, "user_id", user_ids), "group_members",
                             "foreign_key", "user_id", _key_text("group_members")))
    found.append(_violations(dangling(members, "group_id", group_ids), "group_members",
                             "foreign_key", "group_id", _key_text("group_members")))
    both = user_ids.join(group_ids, "_ref")
    collisions = (messages.select(F.col("recipient_id").alias("_ref")).distinct()
                  .join(both, "_ref"))
    found.append(_violations(collisions, "messages", "id_collision", "recipient_id",
                             F.col("_ref").cast("string")))
    return reduce(DataFrame.unionByName, found).distinct()


def rfc3339_utc(ts: F.Column) -> F.Column:
    """Timestamp as RFC 3339 in UTC: 'Z', up to six fractional digits, trailing zeros dropped."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.concat(
        F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(fraction == "", F.lit("")).otherwise(F.concat(F.lit("."), fraction)),
        F.lit("Z"),
    )


def wire_line(id_col="id", sender="sender_id", recipient="recipient_id", type_="type",
              content="content", media="media_url", ts="timestamp") -> F.Column:
    """The JSON frame a socket client receives for a stored message.

    ``id``, ``recipient_id`` and ``media_url`` are left out when zero or
    empty; ``group_id`` and ``status`` never appear (stored messages go out
    without them).
    """
    return F.to_json(F.struct(
        F.when(F.col(id_col) != 0, F.col(id_col)).alias("id"),
        F.col(sender).alias("sender_id"),
        F.when(F.col(recipient) != 0, F.col(recipient)).alias("recipient_id"),
        F.col(type_).alias("type"),
        F.col(content).alias("content"),
        F.when(F.coalesce(F.col(media), F.lit("")) != "", F.col(media)).alias("media_url"),
        rfc3339_utc(F.col(ts)).alias("timestamp"),
    ))


def export_frames(deliveries: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """``keys`` plus ``line``: each delivery as a wire JSON line."""
    return deliveries.select(*keys, wire_line().alias("line"))
