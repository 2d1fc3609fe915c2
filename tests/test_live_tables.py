"""Tests for the additional streaming jobs, restarted for each batch. All messages are synthetic."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from chattally import schemas
from chattally.operators.keys import matching
from chattally.plans.streams import stream_frequent_words
from chattally.plans.totals import WORD_COUNTS_SQL
from chattally.sinks import keyed_table
from chattally.streaming import channels, daily, users, words
from chattally.streaming.landing import Landing
from chattally.streaming.live_table import LiveTable
from chattally.streaming.runner import AVAILABLE_NOW
from tests import brute_force
from tests.support import (
    FileStreamSource,
    parse_utc,
    collect_multiset,
    create_df,
    collect_dict,
    number_messages,
    record,
    collect_rows,
    run_sql,
    create_word_set,
)


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, schemas.CHAT_MESSAGES)


def sent(sent_at: str | None, user_id: str | None = "1", **fields) -> dict:
    return {"sent_at": sent_at and parse_utc(sent_at), "user_id": user_id, **fields}


def process_batches(
    live_table: LiveTable, source: FileStreamSource, *batches: list[dict]
) -> None:
    for rows in batches:
        live_table.catch_up(source.deliver(number_messages(rows)))


def get_open_window_dates(live_table: LiveTable) -> set[date]:
    state_df = live_table.spark.read.load(live_table.checkpoint, format="statestore")
    window_starts = collect_rows(state_df.select("key.window.start"))
    return {(start - daily.CLOCK_SHIFT).date() for (start,) in window_starts}


def assert_frequent_words(
    result: DataFrame, exact_counts: Counter, capacity: int
) -> None:
    actual = collect_rows(result)
    error_bound = exact_counts.total() / capacity
    assert {
        word for word, count in exact_counts.items() if count >= 2 * error_bound
    } <= {w for w, *_ in actual}
    for word, count, total in actual:
        assert total == exact_counts.total()
        assert exact_counts[word] >= error_bound
        assert 0 <= exact_counts[word] - count <= error_bound


def test_change_feed_contains_cumulative_totals_for_changed_users(spark, folder, inbox):
    changes = users.UserTotalChanges(spark, folder)
    process_batches(
        changes,
        inbox,
        [sent(None), sent(None, None)],
        [sent(None, None), sent(None, "")],
    )
    expected = {(0, "1"): 1, (0, None): 1, (1, None): 2, (1, ""): 1}
    assert collect_dict(changes.read().drop("batch_year")) == expected


def test_messages_are_deduplicated_across_restarts(spark, folder, inbox):
    counts = users.DeduplicatedUserCounts(spark, folder)
    original = sent("2020-01-01", message="")
    undated = sent(None, None)
    process_batches(
        counts, inbox, [original, original, undated, undated], [sent("2024-01-01")]
    )
    process_batches(counts, inbox, [original, {**original, "message": None}, undated])
    assert collect_dict(counts.read()) == {"1": 3, None: 3}


def test_batch_written_but_not_checkpointed_is_applied_exactly_once(
    spark, folder, inbox
):
    class FailingCounts(users.DeduplicatedUserCounts):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise OSError("made to fail")

    first = sent("2020-01-01")
    second = sent("2021-01-01")
    counts_cls = users.DeduplicatedUserCounts
    process_batches(counts_cls(spark, folder), inbox, [first])
    with pytest.raises(StreamingQueryException, match="made to fail"):
        process_batches(FailingCounts(spark, folder), inbox, [second, sent(None)])
    process_batches(counts_cls(spark, folder), inbox, [first, second])
    assert collect_dict(counts_cls(spark, folder).read()) == {"1": 3}


def test_recomputed_batch_detects_same_duplicates(spark, folder, inbox, lost_caches):
    counts = users.DeduplicatedUserCounts(spark, folder)
    first = sent("2020-01-01")
    process_batches(
        counts, inbox, [first, sent(None)], [first, sent("2021-01-01"), sent(None)]
    )
    assert collect_dict(counts.read()) == {"1": 4}


def test_resume_fails_when_checkpoint_is_missing(spark, folder, inbox):
    counts = users.DeduplicatedUserCounts(spark, folder)
    counts.table.upsert(create_df(spark, counts.schema, [("1", 5)]), progress=3)
    with pytest.raises(ValueError, match="lost its checkpoint"):
        counts.catch_up(inbox.stream)


def test_daily_window_closes_exactly_ten_minutes_after_day_ends(spark, folder, inbox):
    counts = daily.DailyUserCounts(spark, folder)
    late_message = sent("2024-01-01T12:00")
    process_batches(
        counts,
        inbox,
        [sent("2024-01-02T00:09:59.999999"), sent("2020-01-01", None), sent(None)],
    )
    process_batches(
        counts,
        inbox,
        [late_message, sent("2024-01-02T00:10")],
        [late_message, sent("2024-01-02")],
    )
    assert collect_dict(counts.read()) == {
        (date(2020, 1, 1), None): 1,
        (date(2024, 1, 1), "1"): 1,
        (date(2024, 1, 2), "1"): 3,
    }
    assert get_open_window_dates(counts) == {date(2024, 1, 2)}


@pytest.mark.parametrize(
    "inline_limit", [10, 0], ids=["short stop list", "long stop list"]
)
def test_daily_word_counts_roll_up_to_months_and_evict_state(
    spark, folder, inbox, inline_limit
):
    counts = daily.DailyWordCounts(
        spark, folder, create_word_set(spark, "le", inline_limit=inline_limit)
    )
    days = ["2024-01-01", "2024-01-31", "2024-02-02"]
    batch = [sent(day, message="le chat") for day in days]
    process_batches(counts, inbox, batch, batch)
    assert collect_dict(counts.read_months()) == {
        ("2024-01", "chat"): 2,
        ("2024-02", "chat"): 2,
    }
    assert get_open_window_dates(counts) == {date(2024, 2, 2)}


def test_pre_epoch_dates_are_counted_before_watermark_is_set(spark, folder, inbox):
    stream = inbox.deliver(number_messages([sent("1969-12-31T12:00", message="chat")]))
    user_counts = daily.DailyUserCounts(spark, f"{folder}/users")
    word_counts = daily.DailyWordCounts(
        spark, f"{folder}/words", create_word_set(spark)
    )
    for counts, key in [(user_counts, "1"), (word_counts, "chat")]:
        counts.catch_up(stream)
        assert collect_dict(counts.read()) == {(date(1969, 12, 31), key): 1}


def test_each_message_counts_in_two_sliding_windows_even_when_late(
    spark, folder, inbox
):
    rate = channels.ChannelRate(spark, folder)
    process_batches(
        rate, inbox, [sent("2020-01-01T10:05"), sent("2024-01-01"), sent(None)]
    )
    process_batches(rate, inbox, [sent("2020-01-01T10:04:59.999999")])
    assert collect_dict(rate.read().drop("server_id", "channel")) == {
        parse_utc("2020-01-01T09:55"): 1,
        parse_utc("2020-01-01T10:00"): 2,
        parse_utc("2020-01-01T10:05"): 1,
        parse_utc("2023-12-31T23:55"): 1,
        parse_utc("2024-01-01T00:00"): 1,
    }


def test_late_message_merges_two_sessions(spark, folder, inbox):
    sessions = users.UserSessions(spark, folder)
    start = "2024-01-01T10:00"
    end = "2024-01-01T11:00"
    after_gap = "2024-01-01T11:30:00.000001"
    process_batches(
        sessions,
        inbox,
        [sent(start), sent(end), sent(after_gap)],
        [sent("2024-01-01T10:30")],
    )
    expected = [
        ("1", parse_utc(start), parse_utc(end), 3),
        ("1", parse_utc(after_gap), parse_utc(after_gap), 1),
    ]
    assert collect_multiset(sessions.read()) == collect_multiset(expected)


def test_sessions_are_independent_of_arrival_order_and_batching(spark, folder, inbox):
    rng = random.Random(6)
    times = [
        None,
        *(
            parse_utc("2023-12-31") + timedelta(minutes=10 * step)
            for step in range(400)
        ),
    ]
    rows = [
        {
            "user_id": rng.choice([None, "", "1", "2", "2", "2"]),
            "sent_at": rng.choice(times),
        }
        for _ in range(400)
    ]
    sessions = users.UserSessions(spark, folder)
    process_batches(sessions, inbox, rows[:150], rows[150:153], rows[153:])
    assert collect_multiset(sessions.read()) == collect_multiset(
        brute_force.sessionize(rows, users.SESSION_GAP)
    )


def test_profiles_use_event_time_and_latest_member_name(spark, folder, inbox):
    member_rows = [("1", "a", "Old", "2020", None), *[("1", "b", "", "2021", None)] * 2]
    profiles = users.MemberProfiles(
        spark, folder, create_df(spark, schemas.MEMBERS, member_rows)
    )
    process_batches(
        profiles,
        inbox,
        [sent("2024-01-01", channel="z"), sent("2024-01-01"), sent(None, "2")],
    )
    process_batches(
        profiles,
        inbox,
        [sent("2020-01-01", channel="old"), sent(None), sent("2020-01-01", "")],
    )
    assert collect_multiset(profiles.read()) == collect_multiset(
        [
            ("1", "b", 4, parse_utc("2020-01-01"), parse_utc("2024-01-01"), None),
            ("2", "2", 1, None, None, None),
        ]
    )


@pytest.mark.parametrize(
    "job", [users.DeduplicatedUserCounts, users.UserSessions, users.MemberProfiles]
)
def test_single_user_batch_pushes_down_user_filter(
    spark, folder, inbox, job, monkeypatch, capsys
):
    def semi_join_and_explain(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        matched_df = matching(df, keys_df)
        matched_df.explain("formatted")
        return matched_df

    extra_args = [create_df(spark, schemas.MEMBERS, [{"member_id": "7"}])] * (
        job is users.MemberProfiles
    )
    live_table = job(spark, folder, *extra_args)
    process_batches(
        live_table, inbox, [sent("2024-01-01", user_id) for user_id in "678"]
    )
    for module in (keyed_table, users):
        monkeypatch.setattr(module, "matching", semi_join_and_explain)
    process_batches(live_table, inbox, [sent("2024-01-02", "7")])
    plan = capsys.readouterr().out
    assert "EqualTo(user_id,7)" in plan
    assert ("GreaterThanOrEqual(last_sent," in plan) == (job is users.UserSessions)


def test_words_leave_and_reenter_monthly_ranking(spark, folder, inbox):
    def get_january_ranking() -> list[tuple]:
        return sorted(
            collect_rows(ranking.read().filter("month = '2024-01'").drop("month"))
        )

    ranking = words.MonthlyTopWords(spark, folder, create_word_set(spark, "le"), k=2)
    february_message = sent("2024-02-01", message="le le z")
    process_batches(
        ranking, inbox, [sent("2024-01-01", message="a a a b b c"), february_message]
    )
    process_batches(
        ranking,
        inbox,
        [sent("2024-01-09", message="c c c"), sent(None, message="b b b")],
    )
    assert get_january_ranking() == [(1, "c", 4), (2, "a", 3)]
    process_batches(ranking, inbox, [sent("2024-01-05", message="b b")])
    assert get_january_ranking() == [(1, "b", 4), (2, "c", 4)]
    assert collect_rows(ranking.read().filter("month > '2024-01'")) == [
        ("2024-02", 1, "z", 1)
    ]


def test_frequent_words_stay_within_error_bounds_with_small_sketch(
    spark, folder, inbox
):
    rng, capacity = random.Random(7), 50
    batches = [
        [f"w{int(rng.paretovariate(0.4)) + offset}" for _ in range(size)]
        for offset, size in ((0, 3_000), (5, 100), (20, 2_000))
    ]
    sketch = words.FrequentWords(spark, folder, create_word_set(spark, "le"), capacity)
    for batch in batches:
        process_batches(
            sketch, inbox, [{"message": f"le {word}"} for word in batch] + [{}]
        )
        assert sketch.table.read().count() <= capacity + 1

    assert_frequent_words(sketch.read(), Counter(sum(batches, [])), capacity)


@pytest.mark.parametrize("dataset", ["sample_dataset", "odd_dataset"])
def test_frequent_words_stay_within_error_bounds_on_datasets(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact_counts = Counter(collect_dict(run_sql(WORD_COUNTS_SQL, data_dir)))
    assert_frequent_words(
        stream_frequent_words(spark, data_dir), exact_counts, capacity=2_000
    )


def test_landing_stores_records_exactly_once_and_feeds_downstream_jobs(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, schemas.TOPIC_RECORDS)
    landing = Landing(spark, f"{tmp_path}/in")
    counts = users.DeduplicatedUserCounts(spark, f"{tmp_path}/counts")
    malformed_record = {"record_key": b"k", "payload": b"\xff{"}
    for batch in ([record(UserID=7), malformed_record], [record(), record(UserID="7")]):
        landing.start(source.deliver(batch), AVAILABLE_NOW).wait()
    landing.start(source.stream, AVAILABLE_NOW).wait()
    counts.catch_up(landing.stream_messages())

    assert collect_multiset(landing.messages().select("user_id")) == collect_multiset(
        [("7",), ("7",), (None,)]
    )
    assert collect_rows(landing.rejects().select("record_key", "payload")) == [
        (b"k", b"\xff{")
    ]
    assert collect_dict(counts.read()) == {"7": 2, None: 1}
