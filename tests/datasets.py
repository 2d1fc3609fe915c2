"""Test dataset builders. All messages, names and malformed records here are synthetic."""

import json
import os
import random
from datetime import timedelta
from itertools import accumulate
from pathlib import Path

from chattally.schemas import JSON_FIELD_NAMES
from chattally.sources.dataset import TABLE_SCHEMAS, table_path
from tests.support import parse_utc, write_parquet

EXPORT_HEADER = "Date,Channel,ServerID,ServerName,UserID,Message,Attachments"
MEMBER_HEADER = "Member ID;Member Name;Nickname;Joined At;Roles"

_USERS = [
    None,
    "",
    " ",
    "9",
    "10",
    "77",
    "\uff21",
    "\U0001f600",
    "42",
    "42",
    "42",
    "42",
]
_TIMES = [
    "2020-12-31T23:59:59.999999",
    "2021-01-01T00:00:00",
    "2021-03-28T00:59:59",
    "2021-10-31T00:30:00",
    "2021-11-30T23:50:00",
    "2023-12-31T23:30:00",
    "2024-02-29T12:00:00",
]
_DELAYS = [
    timedelta(seconds=s) for s in (0, 0, 1, 600, 600.000001, 1800, 1800.000001, 86400)
]
_TEXT_FRAGMENTS = [
    *(
        "le",
        "LE",
        "très",
        "tre\u0300s",
        "L'été",
        "c’est",
        "Zo-Bal!",
        "a_b",
        "007",
        "ΟΔΟΙ",
    ),
    *(
        "日本語",
        "\U0001f600",
        "x\u00a0y",
        "a\x0bb",
        "a\x1cb",
        "a\x85b",
        "\x00",
        "\x1f",
        '"q"',
    ),
    *(
        "<@9>",
        "<@!10>",
        "<@42>",
        "<@&77>",
        "<#77>",
        "<@>",
        "<@٣>",
        "\\",
        "\n",
        ",",
        "long" * 3000,
    ),
]
_ATTACHMENTS = [
    *(
        None,
        "",
        "",
        " , ",
        "a.PNG, b.png,c.Gif",
        "http://x.y/z",
        "http://x/a.tar.gz?v=1.2/3",
    ),
    *("dot.", "?.png", "x.\tJPG\t"),
]
_DATES = [
    *(
        "2021-03-08",
        "2021-03-08 09:05",
        "2022-12-31T23:30:00-02:00",
        "2023-01-01T00:10:00.5Z",
    ),
    *(
        "2024-02-29 12:00:00",
        "2023-02-30 10:00:00",
        "01/10/2020 15:21",
        "2021",
        "",
        "now",
    ),
]
_BAD_PAYLOADS = [
    *(
        None,
        b"",
        b"  ",
        b"plain text",
        b"null",
        b"7",
        b"[]",
        b'[{"UserID":"9"}]',
        b"{}",
    ),
    *(
        b'{"UserID":"9","Message":"cut',
        b'{"UserID":"9"',
        b'{"UserID":"9"} more',
        b"\xff\xfe",
    ),
    *(
        b'{"UserID":1231190539546792000}',
        b'{"userid":"9"}',
        b'{"UserID":null,"Message":""}',
    ),
    *(
        b' {"x":{"UserID":"5"}, "Message":"\\u00e9 ok"} ',
        b"{'UserID':'9'}",
        b'{"Message":"\xc3"}',
    ),
]
_BAD_RECORDS = [
    *("", ",,,,,,", ",,,,,", ",,,,,,,", 'a,b,c,d,e,"open,g', EXPORT_HEADER),
    *('a,b,c,d,9,5" disk,', r"a,b,c,d,9,one\,field,", r'a,b,c,d,9,"say \"hi\" \\",""'),
]
_MEMBERS = [
    ("42", "busy", "Bee", "2021-01-01 00:00:00", "mod, Mod,mod"),
    ("42", "busy", "Bee", "2021-01-01 00:00:00", "mod, Mod,mod"),
    ("42", "busy", "Ant", "2021-01-01 00:00:00", None),
    ("42", "old", "", None, "veteran"),
    ("9", "", "", "2022-01-01 00:00:00", " , "),
    ("9", "nine", " ", "2020-01-01 00:00:00", "mod"),
    ("", "nameless", None, None, "guest"),
    ("5", None, None, None, "guest"),
    (None, "ghost", "Ghost", None, "ghost"),
]
_MEMBER_LINES = [
    *(
        "42;busy;Ant;2021-01-01 00:00:00;",
        '9;"a;b";"say ""hi""";;mod',
        "",
        ";no id",
        "5",
        ";;;;",
    ),
    *("6;a;b;c;d;e", '7;"open;b', r'8;back\slash; 5" ', "9;later", " "),
]
_STOP_WORDS = [
    "le",
    " LE\t",
    "",
    "  ",
    "très",
    "ÉTÉ",
    "l'a",
    "zo-bal",
    "t",
    "\x01007",
    "\u00a0xy",
]


def sample(scale: str) -> str:
    """Return the path of the sample dataset for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_dataset(folder: Path, tables: dict[str, list]) -> str:
    """Write a dataset folder; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(table_path(str(folder), name), schema, tables.get(name, []))
    return str(folder)


def write_multifile_dataset(
    folder: Path, tables: dict[str, list], num_files: int
) -> str:
    """Write a dataset folder with each table split round-robin across ``num_files`` files."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = Path(table_path(str(folder), name))
        table_dir.mkdir()
        for part in range(num_files):
            write_parquet(
                table_dir / f"{part}.parquet", schema, tables[name][part::num_files]
            )
    return str(folder)


def generate_edge_case_tables(size: int = 300, seed: int = 1) -> dict[str, list]:
    """Generate tables with nulls, ties, duplicates, boundary times, bad records and user skew."""
    rng = random.Random(seed)
    originals = [_random_message(rng) for _ in range(size)]
    with_duplicates = originals + rng.choices(originals[:10], k=size // 5) + [{}] * 3
    tables = {
        "chat_messages": [
            {
                **message,
                "message_id": 7 * n - 100,
                "received_at": _random_timestamp(rng),
            }
            for n, message in enumerate(with_duplicates)
        ],
        "topic_records": _generate_topic_records(rng, originals),
        "export_records": _generate_export_records(rng, originals),
        "members": _MEMBERS,
        "member_lines": [
            (file_id, line_no, line)
            for file_id in (3, 20)
            for line_no, line in enumerate(
                [MEMBER_HEADER, *rng.sample(_MEMBER_LINES, 9)]
            )
        ],
        "stop_words": [(entry,) for entry in _STOP_WORDS],
    }
    return tables | {"export_blocks": _build_export_blocks(tables["export_records"])}


def _random_timestamp(rng: random.Random):
    return parse_utc(rng.choice(_TIMES)) + rng.choice(_DELAYS)


def _random_message(rng: random.Random) -> dict:
    text = " ".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(7)))
    return {
        "sent_at": _random_timestamp(rng) if rng.random() < 0.9 else None,
        "channel": rng.choice([None, "", "general", "General", "général"]),
        "server_id": rng.choice([None, "", "1", "1", "2"]),
        "server_name": rng.choice([None, "", "Old", "New"]),
        "user_id": rng.choice(_USERS),
        "message": text if rng.random() < 0.9 else None,
        "attachments": rng.choice(_ATTACHMENTS),
    }


def _to_wire_fields(rng: random.Random, message: dict) -> dict:
    dated = {**message, "sent_at": rng.choice(_DATES)}
    return {JSON_FIELD_NAMES[name]: value for name, value in dated.items()}


def _generate_topic_records(rng: random.Random, messages: list[dict]) -> list[dict]:
    payloads = [
        json.dumps(_to_wire_fields(rng, message)).encode() for message in messages
    ]
    payloads += _BAD_PAYLOADS
    offset_deltas = rng.choices(
        [1, 2, 64, 1 << 22, 1 << 44], [30, 2, 1, 1, 1], k=len(payloads)
    )
    return [
        {
            "record_offset": offset,
            "partition_no": n * 3 // len(payloads),
            "received_at": _random_timestamp(rng),
            "record_key": rng.choice([None, b"", b"42", b"9"]),
            "payload": payload,
        }
        for n, (offset, payload) in enumerate(
            zip(accumulate(offset_deltas), payloads, strict=True)
        )
    ]


def _generate_export_records(rng: random.Random, messages: list[dict]) -> list[tuple]:
    def to_csv(message: dict, escaped_quote: str) -> str:
        fields = (value or "" for value in _to_wire_fields(rng, message).values())
        escaped = (
            field.replace("\\", "\\\\").replace('"', escaped_quote) for field in fields
        )
        return ",".join(f'"{field}"' for field in escaped)

    exports = [
        [EXPORT_HEADER, *(to_csv(message, '""') for message in messages[::2])],
        [
            "\ufeff" + EXPORT_HEADER,
            *(to_csv(message, '\\"') for message in messages[1::2]),
        ],
        ["not,a,header", *_BAD_RECORDS],
        [EXPORT_HEADER],
    ]
    return [
        (file_id, record_no, text)
        for file_id, records in enumerate(exports)
        for record_no, text in enumerate(records)
    ]


def _build_export_blocks(records: list[tuple]) -> list[tuple]:
    contents = [
        "".join(
            text + line_break
            for record_file_id, _, text in records
            if record_file_id == file_id
        )
        for file_id, line_break in [
            (2, "\n"),
            (0, "\n"),
            (1, "\r\n"),
            (0, "\r"),
            (3, ""),
            (9, ""),
        ]
    ]
    return [
        (10 * file_id, block_no, content[start : start + 999])
        for file_id, content in enumerate(contents)
        for block_no, start in enumerate(range(0, len(content) + 1, 999))
    ]
