"""Reports that join message authors to the member list.

Messages are aggregated per user before any join, and the member list is reduced to what each report
needs per id. This prevents join skew and fan-out from very active users or duplicate member ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.analytics.reports import (
    TOP_USERS,
    member_names,
    ranking_order,
    display_name_or_id,
)
from chattally.analytics.totals import user_stats
from chattally.functions.text import split_comma_list
from chattally.operators.ranking import first_per_group, top_k_per_group


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Keep the latest row per member id by ``joined_at``; other fields break ties, ascending."""
    order = [
        F.desc_nulls_last("joined_at"),
        *(F.asc_nulls_last(name) for name in ("member_name", "nickname", "role_list")),
    ]
    return first_per_group(
        members.filter(F.col("member_id").isNotNull()), ["member_id"], order
    )


def latest_display_names(members: DataFrame) -> DataFrame:
    """Return each user's latest ``display_name`` by ``joined_at``, taking the smallest on ties."""
    order = [F.desc_nulls_last("joined_at"), "display_name"]
    return first_per_group(member_names(members, "joined_at"), ["user_id"], order).drop(
        "joined_at"
    )


def top_users_by_server(
    messages: DataFrame, members: DataFrame, k: int = TOP_USERS
) -> DataFrame:
    """Return each server's ``k`` most active distinct users with their latest display names."""
    keys = ["server_id", "user_id"]
    counts = messages.dropna(subset=keys).groupBy(keys).count()
    ranked = top_k_per_group(counts, ["server_id"], ranking_order("user_id"), k)
    joined = ranked.join(latest_display_names(members), "user_id", "left")
    return joined.select("server_id", "place", "user_id", display_name_or_id(), "count")


def role_activity(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Count ``members``, ``active_members`` and their ``messages`` per ``role_name``.

    A member has every role listed in any of their rows and is counted in full under each.
    """
    user_roles = (
        members.filter(F.col("member_id").isNotNull())
        .select("member_id", F.explode(split_comma_list("role_list")))
        .toDF("user_id", "role_name")
        .distinct()
    )
    return (
        user_roles.join(user_stats(messages), "user_id", "left")
        .groupBy("role_name")
        .agg(
            F.count("*").alias("members"),
            F.count("count").alias("active_members"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("messages"),
        )
    )


def member_mismatches(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Find ``unlisted``, ``repeated`` or ``silent`` ids, with their row counts in both tables.

    Uses a union and a single aggregation instead of a full outer join.
    """
    combined_ids = messages.select("user_id", F.lit(False).alias("listed")).union(
        members.select("member_id", F.lit(True))
    )
    finding = (
        F.when(F.col("member_rows") == 0, "unlisted")
        .when(F.col("member_rows") > 1, "repeated")
        .when(F.col("messages") == 0, "silent")
    )
    return (
        combined_ids.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if("listed").alias("member_rows"),
            F.count_if(~F.col("listed")).alias("messages"),
        )
        .select("user_id", finding.alias("finding"), "member_rows", "messages")
        .filter(F.col("finding").isNotNull())
    )
