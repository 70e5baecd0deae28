"""The user dimension from the user change stream: current profile and history.

Every version of a user is a row with an increasing ``seq``; a repeated ``seq``
is a copy. The current profile is the version with the largest ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martpulse.functions.time import timestamp_day
from martpulse.functions.values import iso_date, whole_number

PROFILE = ["login_name", "user_level", "birthday", "gender"]


def latest_users(user_info: DataFrame) -> DataFrame:
    """One row per user id: its latest version, with the birthday as a date."""
    latest = F.max(F.struct("seq", "change_ts", *PROFILE))
    return (user_info.groupBy("id")
            .agg(latest.alias("v"), F.count_distinct("seq").alias("versions"))
            .select("id", "v.login_name", "v.user_level",
                    iso_date("v.birthday").alias("birthday"), "v.gender",
                    "v.seq", "v.change_ts", "versions"))


def _versions(user_info: DataFrame, *cols: str) -> DataFrame:
    """Distinct (id, seq) versions, hash-partitioned by id for the window that follows."""
    return (user_info.select("id", "seq", "change_ts", *cols)
            .repartition("id").distinct())


def user_history(user_info: DataFrame) -> DataFrame:
    """Every version of every user with its validity interval [valid_from, valid_to)."""
    by_id = Window.partitionBy("id").orderBy("seq")
    nxt = F.lead("change_ts").over(by_id)
    return (_versions(user_info, *PROFILE)
            .select("id", "seq", "login_name", "user_level",
                    iso_date("birthday").alias("birthday"), "gender",
                    F.col("change_ts").alias("valid_from"), nxt.alias("valid_to"),
                    F.lead("seq").over(by_id).isNull().alias("is_current")))


def user_level_changes_daily(user_info: DataFrame) -> DataFrame:
    """Per day: level rises, level drops and users with a change.

    Versions whose level is not a whole number are skipped when pairing a
    version with the previous one.
    """
    levels = (_versions(user_info, "user_level")
              .withColumn("level", whole_number("user_level"))
              .where(F.col("level").isNotNull()))
    prev = F.lag("level").over(Window.partitionBy("id").orderBy("seq"))
    changes = (levels.withColumn("prev", prev)
               .where(F.col("prev").isNotNull() & (F.col("level") != F.col("prev")))
               .withColumn("day", timestamp_day("change_ts")))
    return (changes.groupBy("day")
            .agg(F.count_if(F.col("level") > F.col("prev")).alias("raised"),
                 F.count_if(F.col("level") < F.col("prev")).alias("lowered"),
                 F.count_distinct("id").alias("users")))
