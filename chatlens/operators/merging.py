"""Accounts that one person opened twice, merged into the oldest."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merged_accounts(users: DataFrame) -> DataFrame:
    """``old_id`` and ``new_id`` of every account to merge: equal emails but for the case of A-Z.

    The lowest id stays.  Null and empty emails match none.
    """
    named = users.where("email <> ''").select("id", F.translate("email", ascii_uppercase, ascii_lowercase).alias("email"))
    first = named.groupBy("email").agg(F.min("id").alias("new_id"), F.max("id").alias("_last")).where("new_id < _last")
    return (named.join(first, "email").where("id > new_id")
            .groupBy(F.col("id").alias("old_id")).agg(F.min("new_id").alias("new_id")))


def _moved(table: DataFrame, column: str, merged: DataFrame, unless: Column | None = None) -> DataFrame:
    """``table`` with the ids in ``column`` replaced by those of the accounts that stay."""
    moves = merged.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    new = F.coalesce("_new", column)
    if unless is not None:
        new = F.when(unless, F.col(column)).otherwise(new)
    return table.join(moves, F.col(column) == F.col("_old"), "left").withColumn(column, new).drop("_old", "_new")


def merge_accounts(users: DataFrame, groups: DataFrame, members: DataFrame, messages: DataFrame,
                   merged: DataFrame) -> dict[str, DataFrame]:
    """The four tables after the accounts in ``merged`` moved to those that stay.

    Groups, memberships and messages follow; a recipient id that names a group
    is that group and stays.  Where several accounts of one person were in a
    group, one membership remains: the earliest, admin if any was.
    """
    memberships = _moved(members, "user_id", merged).groupBy("group_id", "user_id").agg(
        F.min("joined_at").alias("joined_at"), F.max("is_admin").alias("is_admin"))
    group_ids = groups.select(F.col("id").alias("_group")).distinct()
    sent = _moved(messages, "sender_id", merged).join(group_ids, F.col("recipient_id") == F.col("_group"), "left")
    return {
        "chat_users": users.join(merged.select(F.col("old_id").alias("id")), "id", "left_anti").select(*users.columns),
        "chat_groups": _moved(groups, "owner_id", merged),
        "group_members": memberships.select(*members.columns),
        "messages": _moved(sent, "recipient_id", merged, F.col("_group").isNotNull()).drop("_group"),
    }


def merge_changes(groups: DataFrame, members: DataFrame, messages: DataFrame, merged: DataFrame) -> DataFrame:
    """Every value that merging the accounts changes: ``table``, ``row_id``, ``column``, ``old_id``, ``new_id``."""
    def changed(table: str, rows: DataFrame, row_id: str, column: str) -> DataFrame:
        return rows.select(F.col(row_id).alias("row_id"), F.col(column).alias("old_id")).join(merged, "old_id").select(
            F.lit(table).alias("table"), "row_id", F.lit(column).alias("column"), "old_id", "new_id")

    to_users = messages.join(groups.select(F.col("id").alias("recipient_id")), "recipient_id", "left_anti")
    return (merged.select(F.lit("chat_users").alias("table"), F.col("old_id").alias("row_id"),
                          F.lit("id").alias("column"), "old_id", "new_id")
            .unionByName(changed("chat_groups", groups, "id", "owner_id"))
            .unionByName(changed("group_members", members, "group_id", "user_id"))
            .unionByName(changed("messages", messages, "id", "sender_id"))
            .unionByName(changed("messages", to_users, "id", "recipient_id")))
