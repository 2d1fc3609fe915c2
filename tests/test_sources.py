"""Test topic, export, member and stop word sources with synthetic valid and malformed records."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chattally import files, schemas
from chattally.analytics.delivery import topic_offset_gaps
from chattally.sources import exports, members, stop_words, topics
from chattally.sources.replay import replay
from chattally.streaming.users import UserTotalChanges
from chattally.workspace import get_checkpoint_folder
from tests.datasets import EXPORT_HEADER, MEMBER_HEADER
from tests.support import (
    parse_utc,
    collect_multiset,
    create_df,
    collect_dict,
    messages,
    collect_rows,
)


def decode(spark, *payloads: bytes | None) -> list[tuple]:
    records_df = create_df(
        spark, "payload binary", [(payload,) for payload in payloads]
    )
    decoded_df = topics.decode_records(records_df)
    return collect_rows(decoded_df.select("malformed", "sent_at", "user_id", "message"))


def test_malformed_payload_decodes_to_null_fields(spark):
    payloads = [
        *(None, b"", b"text", b"null", b"7", b'[{"UserID":"1"}]', b"{'UserID':'1'}"),
        *(b'{"UserID":"1","Message":"cut', b'{"UserID":"1"', b'{"UserID":"1",}'),
        *(
            b'{"UserID":"1"} more',
            b'{"UserID":"1"}}',
            b'{"UserID":"1"}{}',
            b'{"UserID":"\xff"}',
        ),
        *(
            b'{"UserID":"1"},"more":1',
            b'{"UserID":"1"},"end":true}',
            b"{},{}",
            b'{}],"x":[1',
        ),
        *(b'{"UserID":"1"},{"_end":1}]} junk', b'{}],"items":[{"UserID":"1"}'),
    ]
    assert decode(spark, *payloads) == [(True, None, None, None)] * len(payloads)


def test_fields_are_decoded_independently(spark):
    expected = {
        b'{"Date":"2021-03-08","UserID":"1","Message":" a "}': (
            parse_utc("2021-03-08"),
            "1",
            " a ",
        ),
        b'{"Date":"08/03/2021","UserID":"","Message":"\\u00e9\\n"}': (None, "", "é\n"),
        b'{"Date":1615194300,"UserID":1231190539546792001}': (
            None,
            "1231190539546792001",
            None,
        ),
        b' {"userid":"1", "extra":{"UserID":"2"}, "Message":null}\n': (
            None,
            None,
            None,
        ),
        b"{}": (None, None, None),
    }
    assert decode(spark, *expected) == [
        (False, *fields) for fields in expected.values()
    ]


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    numbers = [
        "12345678.5",
        "1.50",
        "-0",
        "1e3",
        "-2.5E-400",
        "1e999",
        "-1e999",
        "9" * 30,
    ]
    payloads = [f'{{"UserID" :\n{n} ,"Message":{n}}}'.encode() for n in numbers]
    assert decode(spark, *payloads) == [(False, None, n, n) for n in numbers]


def test_escaped_keys_and_invalid_numbers_are_not_parsed_as_numeric_fields(spark):
    escaped_payload = rb'{"Message":"{\"UserID\":1.5}","a\"UserID":2.5}'
    assert decode(spark, escaped_payload) == [(False, None, None, '{"UserID":1.5}')]
    malformed_payloads = [
        f'{{"UserID":{n}}}'.encode()
        for n in ("01", "1.", "1.5.5", "1e", "+1", '1"', "1 2")
    ]
    assert decode(spark, *malformed_payloads) == [(True, None, None, None)] * len(
        malformed_payloads
    )


def test_open_topic_resolves_kafka_and_folder_uris():
    assert topics.open_topic("kafka://a:1,b:2/chat") == topics.KafkaTopic(
        "a:1,b:2", "chat"
    )
    assert topics.open_topic("hdfs://host/chat") == topics.FolderTopic(
        "hdfs://host/chat"
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        topics.open_topic("kafka://a:1")


def test_kafka_options_use_earliest_offsets_and_acks_all():
    topic = topics.KafkaTopic("a:1", "chat", {"maxOffsetsPerTrigger": "10"})
    assert topic.read_options == {
        "kafka.bootstrap.servers": "a:1",
        "subscribe": "chat",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "10",
        "maxRecordsPerPartition": "1000000",
    }
    assert topic.write_options["kafka.acks"] == "all"


def test_converts_between_kafka_rows_and_topic_records(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = topics.from_kafka_rows(
        create_df(spark, schema, [(b"k", b"v", 3, 9, parse_utc("2024-01-01"))])
    )
    assert (
        records_df.dtypes
        == schemas.empty_dataframe(spark, schemas.TOPIC_RECORDS).dtypes
    )
    assert collect_rows(records_df) == [(9, parse_utc("2024-01-01"), b"k", b"v", 3)]
    assert topics.to_kafka_rows(records_df).first().asDict() == {
        "key": b"k",
        "value": b"v",
    }


def test_folder_topic_partitions_records_by_key(spark, folder):
    topic = topics.FolderTopic(f"{folder}/topic", partitions=4)
    records_df = spark.range(200).selectExpr(
        "string(id % 20) AS record_key", "'{}' AS payload"
    )
    topic.publish(records_df)
    topic.publish(records_df)
    key_partition_counts = collect_dict(
        topic.read(spark).groupBy("record_key", "partition_no").count()
    )
    assert list(key_partition_counts.values()) == [20] * 20
    assert {partition for _, partition in key_partition_counts} == {0, 1, 2, 3}


def test_synthetic_offsets_strictly_increase_but_do_not_support_gap_detection(
    spark, folder
):
    topic = topics.FolderTopic(f"{folder}/topic")
    keys_df = spark.range(50).selectExpr("string(id) AS record_key")
    for payload in "abc":
        topic.publish(keys_df.withColumn("payload", F.lit(payload)))
    payloads = collect_dict(topic.read(spark)["record_offset", "payload"])
    assert (
        b"".join(payloads[offset] for offset in sorted(payloads))
        == b"a" * 50 + b"b" * 50 + b"c" * 50
    )
    with pytest.raises(PySparkException, match="no offsets"):
        topic_offset_gaps(topic.read(spark)).collect()


def test_export_records_are_split_into_valid_and_rejected(spark, tmp_path):
    lines = [
        EXPORT_HEADER,
        '2021-03-08,c,1,s,,"two\nlines",',
        "",
        "a,b,c,d,e,f,g,h",
        EXPORT_HEADER,
    ]
    (tmp_path / "a.csv").write_text("\n".join([*lines, 'a,"open']))
    records_df = exports.read_exports(spark, str(tmp_path))
    validated_df = exports.validate_records(records_df)

    messages_df = exports.get_valid_messages(validated_df)
    assert collect_multiset(
        messages_df.select("record_no", "sent_at", "user_id", "message")
    ) == collect_multiset(
        [(1, parse_utc("2021-03-08"), "", "two\nlines"), (4, None, "UserID", "Message")]
    )
    assert collect_multiset(
        exports.get_rejected_records(validated_df).drop("file_id", "raw_text")
    ) == collect_multiset(
        [(2, "too_few", 1), (3, "too_many", 8), (5, "unclosed_quote", None)]
    )
    assert collect_rows(exports.count_records_per_file(records_df).drop("file_id")) == [
        (2, 3)
    ]


def test_member_export_numbers_files_by_name_and_logs_malformed_lines(
    spark, tmp_path, caplog
):
    (tmp_path / "2024.csv").write_text(f"{MEMBER_HEADER}\n007; Bo ;\n")
    (tmp_path / "2023.csv").write_text(
        f'{MEMBER_HEADER}\n\n1;a;b;c;d;e\n2;"x;y";;;mod\n3;"open\n'
    )
    assert collect_multiset(
        members.load_member_export(spark, str(tmp_path))
    ) == collect_multiset(
        [(1, 3, "2", "x;y", None, None, "mod"), (2, 1, "007", " Bo ", None, None, None)]
    )
    assert "1 member lines as too_many" in caplog.text
    assert "1 member lines as unclosed_quote" in caplog.text


def test_read_members_maps_columns_by_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\ufeffNickname;X;"Member ID"\r\n"A;\nn";x;1\r\n\n'.encode()
    )
    (tmp_path / "b.csv").write_text(
        f'{MEMBER_HEADER}\n2;bo\n3;;;;;too many\n;;;;\n4;"open'
    )
    assert collect_multiset(
        members.read_members(spark, str(tmp_path))
    ) == collect_multiset(
        [("1", None, "A;\nn", None, None), ("2", "bo", None, None, None), (None,) * 5]
    )


def test_missing_member_file_returns_empty_dataframe(spark, folder):
    export_df = members.load_member_export(spark, f"{folder}/absent.csv")
    members_df = members.read_members(spark, f"{folder}/absent.csv")
    assert (export_df.columns[2:], collect_rows(export_df)) == (
        list(schemas.MEMBER_COLUMNS),
        [],
    )
    assert (members_df.columns, collect_rows(members_df)) == (
        list(schemas.MEMBER_COLUMNS),
        [],
    )


def test_reads_and_normalizes_stop_words_from_text_file(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_bytes("\ufeffLe\r\n\n ÉTÉ\t\nle".encode())
    cleaned_df = stop_words.clean_entries(
        stop_words.read_stop_entries(spark, str(path))
    )
    assert collect_multiset(cleaned_df) == collect_multiset(
        [("le",), ("le",), ("été",)]
    )


def test_default_stop_words_are_french(spark):
    words_df = create_df(spark, "word string", [("le",), ("chat",), ("the",)])
    assert collect_multiset(
        stop_words.read_stop_list(spark, None).remove(words_df)
    ) == collect_multiset([("chat",), ("the",)])


def test_replay_emits_one_batch_per_period_in_numeric_order(spark, folder):
    history_df = messages(
        spark, [{"user_id": user_id} for user_id in ("10", "9", "-1", "9")]
    )
    change_feed = UserTotalChanges(spark, folder)
    for stream_df in replay(history_df, F.col("user_id")):
        change_feed.catch_up(stream_df)
    assert collect_dict(change_feed.read().drop("batch_year")) == {
        (0, "-1"): 1,
        (1, "9"): 2,
        (2, "10"): 1,
    }


def test_replay_cleans_up_staging_directory(spark):
    def list_replay_dirs() -> set[str]:
        return {
            name
            for name in files.names(spark, get_checkpoint_folder(spark))
            if "replay" in name
        }

    dirs_before = list_replay_dirs()
    new_dir_counts = [
        len(list_replay_dirs() - dirs_before)
        for _ in replay(spark.range(2), F.col("id"))
    ]
    assert new_dir_counts == [1, 1]
    assert list_replay_dirs() == dirs_before
