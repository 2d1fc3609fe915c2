"""Named queries for users, members and mentions."""

from pyspark.sql import DataFrame, SparkSession

from chattally.analytics import members, mentions
from chattally.plans import inputs, sql


def _load_messages_and_members(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.messages(spark, data_dir), inputs.load_members(spark, data_dir)


def top_users_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's three most active distinct users with their latest display names."""
    return members.top_users_by_server(*_load_messages_and_members(spark, data_dir))


TOP_USERS_BY_SERVER_SQL = f"""
WITH {sql.LATEST_NAMES_CTE},
counts AS (
    SELECT server_id, user_id, count(*) AS count FROM chat_messages
    WHERE server_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
SELECT server_id,
    row_number() OVER (PARTITION BY server_id ORDER BY count DESC, user_id)::INT AS place,
    user_id, coalesce(name, user_id) AS display_name, count
FROM counts LEFT JOIN latest_names USING (user_id) QUALIFY place <= 3
"""


def role_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members, active members and messages per role."""
    return members.role_activity(*_load_messages_and_members(spark, data_dir))


ROLE_ACTIVITY_SQL = """
WITH holders AS (
    SELECT DISTINCT member_id, trim(unnest(string_split(role_list, ',')), ' ') AS role_name
    FROM members WHERE member_id IS NOT NULL)
SELECT role_name, count(DISTINCT member_id) AS members, count(DISTINCT user_id) AS active_members,
    count(message_id) AS messages
FROM holders LEFT JOIN chat_messages ON user_id = member_id
WHERE role_name <> '' GROUP BY role_name
"""


def member_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-member authors, members with no messages and duplicate member IDs."""
    return members.member_mismatches(*_load_messages_and_members(spark, data_dir))


MEMBER_MISMATCHES_SQL = """
WITH written AS (SELECT user_id, count(*) AS n FROM chat_messages GROUP BY ALL),
listed AS (SELECT member_id AS user_id, count(*) AS n FROM members GROUP BY ALL)
SELECT user_id,
    CASE WHEN listed.n IS NULL THEN 'unlisted' WHEN listed.n > 1 THEN 'repeated'
        WHEN written.n IS NULL THEN 'silent' END AS finding,
    coalesce(listed.n, 0) AS member_rows, coalesce(written.n, 0) AS messages
FROM written FULL JOIN listed USING (user_id) WHERE user_id IS NOT NULL AND finding IS NOT NULL
"""

MENTION_LINKS_SQL = """
SELECT user_id AS source, target, count(*) AS weight
FROM (SELECT user_id, unnest(regexp_extract_all(message, '<@!?([0-9]+)>', 1)) AS target
      FROM chat_messages)
WHERE user_id <> '' AND user_id <> target GROUP BY ALL
"""


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the mention graph."""
    return mentions.mention_pagerank(inputs.messages(spark, data_dir))


_PAGE_RANK_ITERATION_CTE = """scores_{next} AS MATERIALIZED (
    SELECT node, 0.85 * coalesce(inflow, 0) + (0.15 + 0.85 * (
        SELECT coalesce(sum(score), 0) FROM scores_{last}
        WHERE node NOT IN (SELECT source FROM links))) / (SELECT count(*) FROM nodes) AS score
    FROM nodes LEFT JOIN (
        SELECT target, sum(score * share) AS inflow
        FROM links JOIN scores_{last} ON node = source GROUP BY target) ON target = node)"""

MENTION_RANK_SQL = f"""
WITH links AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY source) AS share FROM ({MENTION_LINKS_SQL})),
nodes AS MATERIALIZED (SELECT source AS node FROM links UNION SELECT target FROM links),
scores_0 AS (SELECT node, 1 / count(*) OVER () AS score FROM nodes),
{", ".join(_PAGE_RANK_ITERATION_CTE.format(last=step, next=step + 1) for step in range(20))}
SELECT node AS user_id,
    (SELECT coalesce(sum(weight), 0) FROM links WHERE target = node)::BIGINT AS mentions_received,
    score
FROM scores_20
"""


def mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user mention graph."""
    return mentions.mention_components(inputs.messages(spark, data_dir))


MENTION_GROUPS_SQL = f"""
WITH RECURSIVE links AS ({MENTION_LINKS_SQL}),
both_ways AS (SELECT source, target FROM links UNION SELECT target, source FROM links),
reached(group_id, user_id) AS (
    SELECT source, source FROM both_ways GROUP BY source HAVING source < min(target)
    UNION
    SELECT group_id, target FROM reached JOIN both_ways ON source = user_id WHERE group_id < target)
SELECT user_id, min(group_id) AS group_id, count(*) OVER (PARTITION BY min(group_id)) AS group_size
FROM reached GROUP BY user_id
"""
