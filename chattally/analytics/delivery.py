"""Delivery audits for malformed, missing, duplicate and late messages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattally.analytics.totals import filter_dated
from chattally.functions.payloads import message_digest
from chattally.functions.text import lower_case
from chattally.functions.times import to_micros, month_label, parse_timestamp, utc_month
from chattally.operators.columns import with_column_once
from chattally.operators.ordered import find_missing_ranges, with_preceding_max
from chattally.schemas import JSON_FIELD_NAMES
from chattally.sources.topics import decode_records, decode_records_as_text

ARRIVAL_ORDER = ["received_at", "message_id"]
WATERMARK_DELAY = timedelta(minutes=10)
CANDIDATE_DELAYS = (
    *(timedelta(minutes=minutes) for minutes in (0, 1, 10, 60)),
    *(timedelta(days=days) for days in (1, 7, 30, 365)),
)


def topic_decode_quality(records: DataFrame) -> DataFrame:
    """Count ``malformed`` records and quality issues in well-formed ones by arrival month.

    This explains the null rows in the totals. ``key_mismatch`` counts records whose key is not
    their author, and which may therefore be in a different partition from the author's others.
    """
    decoded = decode_records(records, ["sent_at", "user_id", "message"])
    user = F.col("user_id")
    issues = {
        "no_date": F.col("sent_at").isNull(),
        "no_user": user.isNull() | (user == ""),
        "no_message": F.col("message").isNull(),
        "key_mismatch": user.isNotNull()
        & ~F.col("record_key").cast("string").eqNullSafe(user),
    }
    return (
        decoded.groupBy(utc_month("received_at").alias("month"))
        .agg(
            F.count("*").alias("records"),
            F.count_if("malformed").alias("malformed"),
            *(
                F.count_if(~F.col("malformed") & cond).alias(name)
                for name, cond in issues.items()
            ),
        )
        .withColumn("month", month_label("month"))
    )


def payload_fields(records: DataFrame) -> DataFrame:
    """Return each top-level ``field`` of well-formed payloads with its count and arrival range.

    Decoding silently ignores a field unless its ``status`` is ``known``. The other statuses are
    ``miscased`` (a known name with different casing) and ``unknown``.
    """
    known_fields = list(JSON_FIELD_NAMES.values())
    field = F.col("field")
    json_keys = F.array_distinct(F.json_object_keys(F.col("payload").cast("string")))
    status = (
        F.when(field.isin(known_fields), "known")
        .when(
            lower_case(field).isin([name.lower() for name in known_fields]), "miscased"
        )
        .otherwise("unknown")
    )
    return (
        decode_records_as_text(records, ["user_id"])
        .select(
            "received_at",
            F.explode(F.when(~F.col("malformed"), json_keys)).alias("field"),
        )
        .groupBy("field")
        .agg(*_occurrence_aggregates())
        .withColumn("status", status)
    )


def unreadable_dates(records: DataFrame) -> DataFrame:
    """Group unparseable dates by ``pattern``, the raw text with every digit replaced by 9.

    These dates end up in the null month. Each pattern includes its smallest ``example``, record
    count and arrival range to help identify the producer that needs fixing.
    """
    raw = with_column_once(
        decode_records_as_text(records, ["sent_at"]), "date", F.col("sent_at")
    )
    return (
        raw.filter(F.col("date").isNotNull() & parse_timestamp(F.col("date")).isNull())
        .groupBy(F.regexp_replace("date", "[0-9]", "9").alias("pattern"))
        .agg(F.min("date").alias("example"), *_occurrence_aggregates())
    )


def _occurrence_aggregates() -> list[Column]:
    return [
        F.count("*").alias("records"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ]


def topic_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the offset gaps in each partition and count the ``missing`` offsets in each gap.

    Only broker offsets are consecutive, so positions from a published folder raise an error.
    """
    offset = F.col("record_offset")
    error = F.raise_error("the topic has no offsets of a broker")
    validated = records.withColumn(
        "record_offset", F.when(offset >= 0, offset).otherwise(error)
    )
    gaps = find_missing_ranges(validated, "partition_no", "record_offset")
    return gaps.withColumn(
        "missing", F.col("last_missing") - F.col("first_missing") + 1
    )


def topic_partition_balance(records: DataFrame) -> DataFrame:
    """Return each partition's ``records``, ``payload_bytes``, ``share`` and most frequent key.

    Records are partitioned by author, so one hot key can skew a partition and make the task that
    reads it a straggler. ``record_keys`` counts distinct keys, including null.
    """
    by_key = records.groupBy("partition_no", "record_key").agg(
        F.count("*").alias("records"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
    )
    sort_key = F.struct((-F.col("records")).alias("minus_records"), "record_key")
    partition_stats = by_key.groupBy("partition_no").agg(
        F.sum("records").alias("records"),
        F.coalesce(F.sum("payload_bytes"), F.lit(0)).alias("payload_bytes"),
        F.count("*").alias("record_keys"),
        F.min(sort_key).alias("top"),
    )
    skew_cols = {
        "top_key": F.make_valid_utf8(F.col("top.record_key").cast("string")),
        "top_key_records": -F.col("top.minus_records"),
        "share": F.col("records") / F.sum("records").over(Window.partitionBy()),
    }
    return partition_stats.withColumns(skew_cols).drop("top")


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Return one row per dated message with duplicates, however far apart they arrived."""
    return (
        filter_dated(messages)
        .groupBy("user_id", message_digest())
        .agg(
            F.min("message_id").alias("first_message_id"),
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "first_message_id", "user_id", "copies", "first_received", "last_received"
        )
    )


def arrival_lags(messages: DataFrame) -> DataFrame:
    """Compute each message's ``lag`` behind the maximum event time of earlier arrivals.

    The lag is in microseconds. It is 0 for an in-order message and null for an undated one.
    """
    event_times = messages.select(
        *ARRIVAL_ORDER, F.unix_micros("sent_at").alias("sent")
    )
    lag_micros = F.greatest(F.col("newest") - F.col("sent"), F.lit(0))
    return with_preceding_max(event_times, ARRIVAL_ORDER, "sent", "newest").select(
        *ARRIVAL_ORDER, F.when(F.col("sent").isNotNull(), lag_micros).alias("lag")
    )


def late_message_counts(
    messages: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Count ``out_of_order`` and ``late`` (lag over ``delay``) messages by arrival month."""
    return (
        arrival_lags(messages)
        .groupBy(utc_month("received_at").alias("month"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("lag").isNull()).alias("undated"),
            F.count_if(F.col("lag") > 0).alias("out_of_order"),
            F.count_if(F.col("lag") > to_micros(delay)).alias("late"),
            F.expr("coalesce(max(lag), 0) div 1000000").alias("max_lag_seconds"),
        )
        .withColumn("month", month_label("month"))
    )


def lateness_by_delay(
    messages: DataFrame, delays: Sequence[timedelta] = CANDIDATE_DELAYS
) -> DataFrame:
    """Compute the count and share of ``dated`` messages that are ``late`` per watermark delay.

    A watermark can only drop these messages, regardless of batch boundaries, so this is an upper
    bound on the data loss for each delay. All delays are evaluated in one pass.
    """
    counts = F.array(*(F.count_if(F.col("lag") > to_micros(delay)) for delay in delays))
    seconds = F.lit([delay // timedelta(seconds=1) for delay in delays]).cast(
        "array<bigint>"
    )
    return (
        arrival_lags(messages)
        .agg(
            seconds.alias("delay_seconds"),
            F.count("lag").alias("dated"),
            counts.alias("late"),
        )
        .select(F.inline(F.arrays_zip("delay_seconds", "late")), "dated")
        .withColumn("late_share", F.try_divide("late", "dated"))
    )
