"""The four dashboard reports, built from pre-aggregated totals rather than raw messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.functions.text import display_name
from chattally.operators.ranking import top_k, top_k_per_group
from chattally.operators.skew import salted_join
from chattally.operators.zero_fill import from_series, to_series

REPORT_SCHEMA = "report string, place int, label string, count bigint"
MONTHS_OF_YEAR = range(1, 13)

# Row limits for the dashboard's two rankings.
TOP_WORDS = 10
TOP_USERS = 3


def ranking_order(tiebreaker: str) -> list[Column]:
    """Return the ranking sort order: ``count`` descending, then ``tiebreaker`` for determinism."""
    return [F.desc("count"), F.asc_nulls_last(tiebreaker)]


def top_words(word_totals: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return the ``k`` most frequent words as ``place``, ``word`` and ``count``."""
    return top_k(word_totals, ranking_order("word"), k)


def member_names(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``user_id``, ``display_name`` and ``extra_cols`` from member rows with an id."""
    return members.filter(F.col("member_id").isNotNull()).select(
        F.col("member_id").alias("user_id"),
        display_name().alias("display_name"),
        *extra_cols,
    )


def display_name_or_id() -> Column:
    """Return the joined ``display_name``, falling back to ``user_id`` when it is null."""
    return F.coalesce("display_name", "user_id").alias("display_name")


def user_display_names(user_totals: DataFrame, members: DataFrame) -> DataFrame:
    """Join user totals to names, one row per matching member row; unmatched users show their id."""
    joined = salted_join(member_names(members), user_totals, "user_id", "right")
    return joined.select("user_id", display_name_or_id(), "count")


def top_users(
    user_totals: DataFrame, members: DataFrame, k: int = TOP_USERS
) -> DataFrame:
    """Return the top ``k`` of :func:`user_display_names`: ``place``, ``display_name``, ``count``.

    A duplicated member can be ranked twice; pass ``members.deduplicate_members(...)`` to avoid
    that. No user can appear more than ``k`` times, so only the first ``k`` names per id are joined.
    """
    names = top_k_per_group(member_names(members), ["user_id"], ["display_name"], k)
    joined = user_totals.join(names, "user_id", "left").select(
        display_name_or_id(), "count"
    )
    return top_k(joined, ranking_order("display_name"), k)


def _split_year_month(month_totals: DataFrame) -> DataFrame:
    return month_totals.filter(F.col("month").isNotNull()).select(
        F.substring_index("month", "-", 1).alias("year"),
        F.substring_index("month", "-", -1).cast("int").alias("month"),
        "count",
    )


def _ranked_years(month_totals: DataFrame) -> DataFrame:
    years = _split_year_month(month_totals).agg(
        F.sort_array(F.collect_set("year")).alias("all")
    )
    exploded = years.select("all", F.posexplode("all").alias("position", "year"))
    is_default = F.col("year") == F.array_max("all")
    return exploded.withColumns(
        {"place": F.col("position") + 1, "is_default": is_default}
    )


def report_years(month_totals: DataFrame) -> DataFrame:
    """Return each ``year`` with messages, flagging the latest as ``is_default``."""
    return _ranked_years(month_totals).select("year", "is_default")


def month_series(month_totals: DataFrame, year: int | None = None) -> DataFrame:
    """Return a year's twelve months (``year``, ``month``, ``count``), zero-filling missing ones.

    Defaults to the latest year. Returns no rows for a year that is not in :func:`report_years`.
    """
    counts = _split_year_month(month_totals)
    if year is not None:
        counts = counts.filter(F.col("year") == f"{year:04}")
    yearly_series = to_series(counts, ["year"], "month", MONTHS_OF_YEAR)
    months = from_series(
        yearly_series.orderBy(F.desc("year")).limit(1), "month", MONTHS_OF_YEAR
    )
    return months.select(
        "year", F.format_string("%02d", "month").alias("month"), "count"
    )


def word_lines(word_totals: DataFrame) -> DataFrame:
    """Return the ``top_words`` report as :data:`REPORT_SCHEMA` rows."""
    return _to_report_rows("top_words", top_words(word_totals))


def user_report_rows(user_totals: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``top_users`` report as :data:`REPORT_SCHEMA` rows."""
    return _to_report_rows("top_users", top_users(user_totals, members))


def month_report_rows(month_totals: DataFrame, year: int | None = None) -> DataFrame:
    """Return the ``years`` and ``months`` reports as :data:`REPORT_SCHEMA` rows."""
    years = _ranked_years(month_totals).select(
        "place", "year", F.lit(None).cast("bigint")
    )
    months = month_series(month_totals, year).select(
        F.col("month").cast("int"), "month", "count"
    )
    return _to_report_rows("years", years).union(_to_report_rows("months", months))


def _to_report_rows(report: str, df: DataFrame) -> DataFrame:
    return df.toDF("place", "label", "count").select(F.lit(report).alias("report"), "*")
