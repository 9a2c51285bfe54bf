"""How many users keep writing after they signed up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def week_number(ts: Column) -> Column:
    """Weeks since Monday, 29 December 1969, in UTC whatever the session's time zone is."""
    return F.floor((F.floor(F.unix_micros(ts) / _DAY_MICROS) + 3) / 7).cast("int")


def week_start(week: Column) -> Column:
    """The Monday of a week as a date."""
    return F.date_from_unix_date(week * 7 - 3)


def retention_weekly(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Users of every weekly cohort who wrote in each week since, up to the week of the last message.

    A user belongs to the week they signed up in (their first row, if an id
    repeats) and is active in a week with a message of theirs.  Weeks without
    activity have a row with 0; users without a sign-up time have no cohort.
    Messages shrink to one row per sender and week before they meet the users.
    """
    signed_up = users.groupBy("id").agg(F.min(week_number(F.col("created_at"))).alias("cohort")).where("cohort is not null")
    wrote = messages.select(F.col("sender_id").alias("id"), week_number(F.col("timestamp")).alias("week")).distinct()
    last = messages.agg(F.max("timestamp").alias("ts")).select(week_number(F.col("ts"))).first()[0]
    weeks = F.sequence(F.lit(0), F.lit(last) - F.col("cohort"))
    cohorts = (signed_up.groupBy("cohort").agg(F.count("*").alias("users")).where(F.col("cohort") <= F.lit(last))
               .withColumn("weeks_since", F.explode(weeks)))
    active = (wrote.join(signed_up, "id").where("week >= cohort")
              .groupBy("cohort", (F.col("week") - F.col("cohort")).alias("weeks_since")).agg(F.count("*").alias("active")))
    return cohorts.join(active, ["cohort", "weeks_since"], "left").select(
        week_start(F.col("cohort")).alias("cohort"), "weeks_since", "users",
        F.coalesce("active", F.lit(0)).cast("long").alias("active"))
