"""Performance checks on query plans: column pruning, shuffle counts and no Python UDFs."""

import re

import pytest

from chattally.plans import activity, delivery, ingest, members, reports, totals, words
from chattally.sources import exports
from chattally.sources.dataset import read_table
from chattally.workspace import session_settings

# Query -> (columns scanned from its largest table, expected number of shuffles).
PLAN_BUDGETS = {
    ingest.decode_topic_records: ("record_offset payload partition_no", 0),
    ingest.csv_ingest_stats: ("file_id record_no raw_text", 1),
    totals.message_tokens: ("message_id sent_at message", 0),
    totals.word_counts: ("message", 1),
    totals.monthly_counts: ("sent_at", 1),
    totals.user_stats: ("user_id", 1),
    reports.top_words: ("message", 1),
    reports.top_users: ("user_id", 2),
    words.word_pair_counts: ("message", 1),
    words.top_words_by_channel: ("channel server_id message", 2),
    words.trending_words: ("sent_at message", 3),
    words.approx_vocabulary: ("server_id message", 1),
    members.member_mismatches: ("user_id", 1),
    delivery.topic_decode_quality: ("received_at record_key payload", 1),
    activity.attachment_types: ("sent_at attachments", 1),
    activity.weekly_activity_grid: ("sent_at server_id", 2),
}


@pytest.fixture
def plan_of(spark, odd_dataset, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""

    def explain(query) -> str:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query(spark, odd_dataset).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", PLAN_BUDGETS)
def test_query_plan_meets_scan_and_shuffle_budget(plan_of, query):
    expected_columns, expected_shuffles = PLAN_BUDGETS[query]
    plan = plan_of(query)
    scanned_columns = [
        re.findall(r"(\w+):", scan)
        for scan in re.findall("ReadSchema: struct<(.*)>", plan)
    ]
    assert expected_columns.split() in scanned_columns
    assert plan.count("- Exchange") == expected_shuffles
    assert not re.search("EvalPython|Cartesian|NestedLoop", plan)


def test_rankings_apply_limit_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(reports.top_words)
    assert re.search("WindowGroupLimit .*Partial", plan_of(words.top_words_by_channel))


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [IsNotNull(sent_at)]" in plan_of(
        activity.server_month_series
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.decode_topic_records,
        delivery.topic_decode_quality,
        delivery.topic_payload_fields,
        delivery.topic_unreadable_dates,
    ],
)
def test_payload_is_parsed_once(plan_of, query):
    assert plan_of(query).count("from_json") == 1


def test_export_parser_codegen_stays_below_jit_method_size_limit(
    spark, odd_dataset, capsys
):
    records_df = read_table(spark, odd_dataset, "export_records")
    exports.get_valid_messages(exports.validate_records(records_df)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000
