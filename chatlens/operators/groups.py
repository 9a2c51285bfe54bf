"""Group lookups, membership checks, group creation and member additions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.ids import consecutive_ids


def groups_by_id(groups: DataFrame, keys: DataFrame) -> DataFrame:
    """The group for each ``key``; a miss gives nulls, not an error."""
    return keys.select("key").join(groups, F.col("key") == F.col("id"), "left").select(
        "key", "id", "name", "owner_id", "created_at"
    )


def member_lists(groups: DataFrame, members: DataFrame, keys: DataFrame) -> DataFrame:
    """Ascending distinct member ids of each group in ``keys`` (column ``group_id``).

    Id 0 is ``bad_id``; an unknown group gives null; a group without members
    gives ``[]``.  Who asks plays no part.
    """
    lists = members.groupBy("group_id").agg(
        F.sort_array(F.collect_set("user_id")).alias("_ids")
    )
    known = groups.select(F.col("id").alias("group_id"), F.lit(True).alias("_known")).distinct()
    out = keys.select("group_id").join(known, "group_id", "left").join(lists, "group_id", "left")
    return out.select(
        "group_id",
        F.when(F.col("group_id") == 0, F.lit("bad_id")).alias("reason"),
        F.when((F.col("group_id") != 0) & F.col("_known"),
               F.coalesce("_ids", F.array().cast("array<bigint>"))).alias("member_ids"),
    )


def groups_for_users(groups: DataFrame, members: DataFrame,
                     viewers: DataFrame | None = None) -> DataFrame:
    """Every (user, group) membership of a known group, with the group's details.

    ``viewers`` (column ``viewer_id``) restricts it to those users.
    """
    if viewers is not None:
        members = members.join(viewers.select(F.col("viewer_id").alias("user_id")).distinct(),
                               "user_id", "left_semi")
    return members.join(groups, members["group_id"] == groups["id"]).select(
        "user_id", "group_id", "name", "owner_id", groups["created_at"]
    )


def is_member(requests: DataFrame, members: DataFrame, group_col: str, user_col: str,
              at_col: str | None = None) -> DataFrame:
    """Add boolean ``_member``: a membership row exists (joined by ``at_col`` if given).

    Memberships are keyed by (group, user), so the left join adds no rows.
    """
    pairs = members.select(
        F.col("group_id").alias("_g"), F.col("user_id").alias("_u"),
        F.col("joined_at").alias("_joined"),
    )
    cond = (F.col(group_col) == F.col("_g")) & (F.col(user_col) == F.col("_u"))
    if at_col:
        cond = cond & (F.col("_joined") <= F.col(at_col))
    return (requests.join(pairs, cond, "left")
            .withColumn("_member", F.col("_g").isNotNull())
            .drop("_g", "_u", "_joined"))


def check_membership(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Group send requests marked allowed, or ``not_member`` (any join time)."""
    flagged = is_member(requests.filter(F.col("kind") == "group"), members, "target_id",
                        "sender_id")
    return flagged.select(
        "seq", F.col("_member").alias("allowed"),
        F.when(~F.col("_member"), F.lit("not_member")).alias("reason"),
    )


def admit_group_creations(users: DataFrame, requests: DataFrame, base_id: int) -> DataFrame:
    """Create-group requests with ``reason`` and, when accepted, a new ``group_id``.

    ``missing_name`` for a null or empty name (blank names pass), then
    ``unknown_owner`` for an owner that is not a user (0 included).
    """
    owners = users.select(F.col("id").alias("_owner"), F.lit(True).alias("_known"))
    checked = (
        requests.withColumn("owner_id", F.coalesce("owner_id", F.lit(0)).cast("long"))
        .join(owners, F.col("owner_id") == F.col("_owner"), "left")
        .withColumn("reason",
                    F.when(F.coalesce("name", F.lit("")) == "", F.lit("missing_name"))
                    .when(F.col("_known").isNull(), F.lit("unknown_owner")))
        .drop("_owner", "_known")
    )
    accepted = consecutive_ids(checked.filter(F.col("reason").isNull()), "seq", base_id,
                               id_col="group_id")
    rejected = checked.filter(F.col("reason").isNotNull()).withColumn(
        "group_id", F.lit(None).cast("long"))
    return accepted.unionByName(rejected)


def created_groups(admitted: DataFrame) -> DataFrame:
    """Group rows of accepted creations."""
    return admitted.filter(F.col("reason").isNull()).select(
        F.col("group_id").alias("id"), "name", "owner_id", F.col("ts").alias("created_at")
    )


def owner_memberships(admitted: DataFrame) -> DataFrame:
    """The admin membership each accepted creation gives its owner."""
    return admitted.filter(F.col("reason").isNull()).select(
        "group_id", F.col("owner_id").alias("user_id"), F.col("ts").alias("joined_at"),
        F.lit(True).alias("is_admin"),
    )


def create_groups(groups: DataFrame, users: DataFrame, requests: DataFrame,
                  base_id: int) -> DataFrame:
    """New group rows (kind ``group``) and owner memberships (kind ``member``)."""
    admitted = admit_group_creations(users, requests, base_id)
    ok = admitted.filter(F.col("reason").isNull())
    group_rows = ok.select(
        F.lit("group").alias("kind"), "group_id", "name", F.col("owner_id").alias("user_id"),
        F.col("ts").alias("at"), F.lit(None).cast("boolean").alias("is_admin"),
    )
    member_rows = ok.select(
        F.lit("member").alias("kind"), "group_id", "name", F.col("owner_id").alias("user_id"),
        F.col("ts").alias("at"), F.lit(True).alias("is_admin"),
    )
    return group_rows.unionByName(member_rows)


def add_members(members: DataFrame, users: DataFrame, groups: DataFrame,
                requests: DataFrame) -> DataFrame:
    """Add-member requests with ``reason`` and, when accepted, the new membership.

    Checks in order: ``bad_id`` (a zero id), ``unknown_user``,
    ``unknown_group``, ``already_member`` (stored, or accepted earlier in the
    batch by ``seq``).  The inviter plays no part; new members are not admins.
    """
    user_ids = users.select(F.col("id").alias("_uid"), F.lit(True).alias("_user_ok")).distinct()
    group_ids = groups.select(F.col("id").alias("_gid"), F.lit(True).alias("_group_ok")).distinct()
    stored = members.select(F.col("group_id").alias("_sg"), F.col("user_id").alias("_su"),
                            F.lit(True).alias("_stored"))
    req = requests.select(
        "seq", "ts", F.coalesce("group_id", F.lit(0)).cast("long").alias("group_id"),
        F.coalesce("user_id", F.lit(0)).cast("long").alias("user_id"),
    )
    checked = (
        req.join(user_ids, F.col("user_id") == F.col("_uid"), "left")
        .join(group_ids, F.col("group_id") == F.col("_gid"), "left")
        .join(stored, (F.col("group_id") == F.col("_sg")) & (F.col("user_id") == F.col("_su")),
              "left")
        .withColumn("reason",
                    F.when((F.col("group_id") == 0) | (F.col("user_id") == 0), F.lit("bad_id"))
                    .when(F.col("_user_ok").isNull(), F.lit("unknown_user"))
                    .when(F.col("_group_ok").isNull(), F.lit("unknown_group"))
                    .when(F.col("_stored").isNotNull(), F.lit("already_member")))
    )
    first = (checked.filter(F.col("reason").isNull())
             .groupBy("group_id", "user_id").agg(F.min("seq").alias("_first")))
    out = (
        checked.join(first, ["group_id", "user_id"], "left")
        .withColumn("reason", F.coalesce(
            F.col("reason"),
            F.when(F.col("seq") != F.col("_first"), F.lit("already_member"))))
    )
    ok = F.col("reason").isNull()
    return out.select(
        "seq", "reason", "group_id", "user_id",
        F.when(ok, F.col("ts")).alias("joined_at"),
        F.when(ok, F.lit(False)).alias("is_admin"),
    )


def new_memberships(added: DataFrame) -> DataFrame:
    return added.filter(F.col("reason").isNull()).select("group_id", "user_id", "joined_at",
                                                         "is_admin")
