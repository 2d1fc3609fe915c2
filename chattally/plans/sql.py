"""DuckDB SQL fragments shared by the ``*_SQL`` reference queries."""

FIELD_NAMES = (
    "Date",
    "Channel",
    "ServerID",
    "ServerName",
    "UserID",
    "Message",
    "Attachments",
)


def utc(column: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"timezone('UTC', {column})"


def month(column: str) -> str:
    """Return SQL that formats a timestamp's UTC month as ``yyyy-MM``."""
    return f"strftime({utc(column)}, '%Y-%m')"


def tokenize(text: str, breaks: str = "", kept: str = "A-Za-z0-9") -> str:
    """Return SQL that tokenizes ``text`` into a list of words, including stop words."""
    return rf"""list_filter(
        list_transform(
            regexp_split_to_array({text}, '[ \t-\r''{breaks}]'),
            lambda piece: lower(regexp_replace(piece, '[^{kept}_]', '', 'g'))),
        lambda piece: piece <> '')"""


STOP_LIST_CTE = r"""stop_list AS (
    SELECT lower(regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
    FROM stop_words WHERE word <> '')"""


def words_cte(source: str = "chat_messages", **tokenize_kwargs: str) -> str:
    """Build the ``words`` CTE: ``source`` exploded to one row per word, excluding stop words."""
    return f"""{STOP_LIST_CTE},
words AS (
    SELECT * FROM (SELECT *, unnest({tokenize("message", **tokenize_kwargs)}) AS word FROM {source})
    WHERE word NOT IN (SELECT word FROM stop_list))"""


def parse_timestamp(text: str) -> str:
    """Return SQL that parses an ISO date or datetime as a timestamp, or null for other input."""
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
        THEN timezone('UTC', try_cast({text} AS TIMESTAMP))
        WHEN regexp_full_match(
            {text}, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN try_cast(regexp_replace({text}, '^(.{{16}})([Z+-])', '\1:00\2') AS TIMESTAMPTZ)
    END"""


DECODED_CTE = f"""payloads AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
    FROM (SELECT *, try(decode(payload)) AS text FROM topic_records)),
decoded AS (
    SELECT partition_no, record_offset, received_at, record_key, body IS NULL AS malformed,
        {parse_timestamp("(body ->> 'Date')")} AS sent_at,
        body ->> 'Channel' AS channel, body ->> 'ServerID' AS server_id,
        body ->> 'ServerName' AS server_name, body ->> 'UserID' AS user_id,
        body ->> 'Message' AS message, body ->> 'Attachments' AS attachments
    FROM payloads)"""

# A record has no unclosed quotes if rejoining its fields reproduces the raw text.
EXPORTS_CTE = rf"""export_cells AS (
    SELECT *, regexp_extract_all(',' || raw_text,
        '(?s),((?:"(?:[^"\\]|""|\\.)*"(?:(?:[^,"\\]|\\.?)(?:[^,\\]|\\.?)*)?'
        || '|(?:[^,"\\]|\\.?)(?:[^,\\]|\\.?)*)?)', 1) AS cells
    FROM export_records WHERE record_no <> 0),
export_fields AS (
    SELECT file_id, record_no, raw_text,
        CASE WHEN array_to_string(cells, ',') = raw_text THEN list_transform(cells, lambda cell:
            CASE WHEN starts_with(cell, '"')
                THEN regexp_replace(cell[2:], '(?s)\\(.?)|"("?)', '\1\2', 'g')
                ELSE regexp_replace(cell, '(?s)\\(.?)', '\1', 'g') END) END AS f
    FROM export_cells),
exported AS (
    SELECT file_id, record_no, {parse_timestamp("f[1]")} AS sent_at, f[2] AS channel, f[3] AS server_id,
        f[4] AS server_name, f[5] AS user_id, f[6] AS message, f[7] AS attachments
    FROM export_fields WHERE len(f) = 7)"""

MEMBER_EXPORT_CTE = r"""member_cells AS (
    SELECT *, regexp_extract_all(
        ';' || raw_text, ';((?:"(?:[^"]|"")*")?(?:[^;"][^;]*)?)', 1) AS cells
    FROM member_lines WHERE line_no <> 0 AND raw_text <> ''),
member_fields AS (
    SELECT file_id, line_no, list_transform(cells, lambda cell: nullif(
        CASE WHEN starts_with(cell, '"') THEN regexp_replace(cell[2:], '"("?)', '\1', 'g')
            ELSE cell END, '')) AS f
    FROM member_cells WHERE array_to_string(cells, ';') = raw_text AND len(cells) <= 5),
member_export AS (
    SELECT file_id, line_no, f[1] AS member_id, f[2] AS member_name, f[3] AS nickname,
        f[4] AS joined_at, f[5] AS role_list
    FROM member_fields)"""

DISPLAY_NAME = "coalesce(nullif(nickname, ''), nullif(member_name, ''), user_id)"

LATEST_NAMES_CTE = f"""latest_names AS (
    SELECT member_id AS user_id, {DISPLAY_NAME} AS name FROM members
    QUALIFY row_number() OVER (
        PARTITION BY member_id ORDER BY joined_at DESC NULLS LAST, name) = 1)"""


def json_payload(*fields: str) -> str:
    """Return SQL that serializes the seven string fields as a JSON object."""
    named_fields = zip(FIELD_NAMES, fields, strict=True)
    pairs = (f"'{name}', coalesce({field}, '')" for name, field in named_fields)
    return f"json_object({', '.join(pairs)})::VARCHAR"


def totals_cte(source: str) -> str:
    """Build the ``totals`` CTE: ``table_name``, ``item`` and ``count`` per word, month and user."""
    return f"""{words_cte(source)},
totals AS (
    SELECT 'word_counts' AS table_name, word AS item, count(*) AS count FROM words GROUP BY ALL
    UNION ALL SELECT 'monthly_counts', {month("sent_at")}, count(*) FROM {source} GROUP BY ALL
    UNION ALL SELECT 'user_stats', user_id, count(*) FROM {source} GROUP BY ALL)"""


def report_lines_cte(source: str, members_table: str = "members") -> str:
    """Build the ``report_lines`` CTE: the four dashboard reports for the messages in ``source``."""
    return f"""{totals_cte(source)},
named AS (
    SELECT {DISPLAY_NAME} AS label, count
    FROM (SELECT item AS user_id, count FROM totals WHERE table_name = 'user_stats')
    LEFT JOIN {members_table} ON member_id = user_id),
months AS (
    SELECT item[:4] AS year, item[6:] AS label, count FROM totals
    WHERE table_name = 'monthly_counts' AND item IS NOT NULL),
report_lines AS (
    SELECT 'top_words' AS report, row_number() OVER (ORDER BY count DESC, item)::INT AS place,
        item AS label, count
    FROM totals WHERE table_name = 'word_counts' QUALIFY place <= 10
    UNION ALL
    SELECT 'top_users', row_number() OVER (ORDER BY count DESC, label NULLS LAST)::INT AS place,
        label, count
    FROM named QUALIFY place <= 3
    UNION ALL
    SELECT 'years', row_number() OVER (ORDER BY year)::INT, year, NULL FROM months GROUP BY year
    UNION ALL
    SELECT 'months', n::INT, printf('%02d', n), coalesce(count, 0)
    FROM range(1, 13) calendar(n)
    LEFT JOIN months ON label = printf('%02d', n) AND year = (SELECT max(year) FROM months)
    WHERE EXISTS (FROM months))"""
