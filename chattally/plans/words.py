"""Named queries for word usage and stop list analysis."""

from pyspark.sql import DataFrame, SparkSession

from chattally.analytics import sketches, stop_words, words
from chattally.plans import inputs, sql
from chattally.sources.dataset import table_path
from chattally.sources.stop_words import read_stop_entries


def _load_stop_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stop_entries(spark, table_path(data_dir, "stop_words"))


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load normalized, deduplicated stop words and flag those that can never match a token."""
    return stop_words.describe_stop_words(_load_stop_entries(spark, data_dir))


CLEAN_STOP_WORDS_SQL = f"""
WITH {sql.STOP_LIST_CTE}
SELECT word, count(*) AS entries, regexp_full_match(word, '[a-z0-9_]+') AS reachable
FROM stop_list GROUP BY word
"""


def stop_word_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop words whose tokenized forms bypass the stop list, and count those forms."""
    return stop_words.stop_word_leaks(
        _load_stop_entries(spark, data_dir), inputs.messages(spark, data_dir)
    )


STOP_WORD_LEAKS_SQL = f"""
WITH {sql.words_cte()},
residues AS (
    SELECT DISTINCT word AS stop_word, unnest({sql.tokenize("word")}) AS residue FROM stop_list)
SELECT stop_word, residue, count(word) AS count
FROM residues LEFT JOIN words ON word = residue
WHERE residue NOT IN (SELECT word FROM stop_list) GROUP BY ALL
"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additions to the stop list: unlisted words in at least 1% of all messages."""
    return stop_words.stop_word_candidates(*inputs.text(spark, data_dir))


STOP_WORD_CANDIDATES_SQL = f"""
WITH {sql.words_cte()}
SELECT word, count(DISTINCT message_id) AS messages, count(DISTINCT user_id) AS users,
    count(DISTINCT channel) AS channels
FROM words GROUP BY word HAVING messages * 100 >= (SELECT count(message) FROM chat_messages)
"""


def word_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent spelling of each normalized word, including accents and hyphens."""
    return words.word_spellings(*inputs.text(spark, data_dir))


WORD_SPELLINGS_SQL = rf"""
WITH pieces AS (
    SELECT unnest(regexp_split_to_array(message, '[ \t-\r'']')) AS message FROM chat_messages),
{sql.words_cte("pieces")},
forms AS (
    SELECT word, lower(regexp_replace(message, '^[^\pL\pN_]+|[^\pL\pN\pM_]+$', '', 'g')) AS form,
        count(*) AS uses
    FROM words GROUP BY ALL)
SELECT word, sum(uses)::BIGINT AS count, count(*) AS spellings,
    first(form ORDER BY uses DESC, form) AS spelling, max(uses) AS spelling_count
FROM forms GROUP BY word
"""


def channel_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words per channel, ranked by observed minus expected count."""
    return words.channel_keywords(*inputs.text(spark, data_dir))


CHANNEL_KEYWORDS_SQL = f"""
WITH {sql.words_cte()},
counts AS (
    SELECT channel, word, count(*) AS count FROM words WHERE channel IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, sum(count) OVER (PARTITION BY word)
        * (sum(count) OVER (PARTITION BY channel) / sum(count) OVER ()) AS expected_count
    FROM counts)
SELECT channel,
    row_number() OVER (PARTITION BY channel ORDER BY expected_count - count, word)::INT AS place,
    word, count, expected_count
FROM compared WHERE count - expected_count >= 1 QUALIFY place <= 10
"""


def top_words_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per server and channel."""
    return words.top_words_by_channel(*inputs.text(spark, data_dir))


TOP_WORDS_BY_CHANNEL_SQL = f"""
WITH {sql.words_cte()}
SELECT server_id, channel,
    row_number() OVER (PARTITION BY server_id, channel ORDER BY count(*) DESC, word)::INT AS place,
    word, count(*) AS count
FROM words GROUP BY server_id, channel, word QUALIFY place <= 10
"""

MONTHLY_WORD_COUNTS_SQL = f"""
WITH {sql.words_cte()}
SELECT {sql.month("sent_at")} AS month, word, count(*) AS count
FROM words WHERE sent_at IS NOT NULL GROUP BY ALL
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten words with the largest month-over-month increase in count."""
    return words.trending_words(*inputs.text(spark, data_dir))


TRENDING_WORDS_SQL = f"""
WITH counts AS ({MONTHLY_WORD_COUNTS_SQL}),
gains AS (
    SELECT now.*, coalesce(past.count, 0) AS previous_count, now.count - previous_count AS gain
    FROM counts now LEFT JOIN counts past ON past.word = now.word
        AND past.month = strftime(strptime(now.month, '%Y-%m') - INTERVAL 1 MONTH, '%Y-%m'))
SELECT month, row_number() OVER (PARTITION BY month ORDER BY gain DESC, word)::INT AS place,
    word, count, previous_count, gain
FROM gains WHERE gain > 0 QUALIFY place <= 10
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly growth of the vocabulary, which determines the size of the word table."""
    return words.vocabulary_growth(*inputs.text(spark, data_dir))


VOCABULARY_GROWTH_SQL = f"""
WITH counts AS ({MONTHLY_WORD_COUNTS_SQL}),
debuts AS (SELECT min(month) AS debut FROM counts GROUP BY word)
SELECT month, sum(count)::BIGINT AS occurrences, count(*) AS distinct_words,
    (SELECT count(*) FROM debuts WHERE debut = month) AS new_words,
    (SELECT count(*) FROM debuts WHERE debut <= month) AS vocabulary
FROM counts GROUP BY month
"""


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams (pairs of consecutive words) to find common phrases."""
    return words.word_pair_counts(*inputs.text(spark, data_dir))


WORD_PAIR_COUNTS_SQL = f"""
WITH {sql.STOP_LIST_CTE},
tokens AS (
    SELECT message_id, generate_subscripts(list, 1) AS token_no, unnest(list) AS word
    FROM (SELECT message_id, {sql.tokenize("message")} AS list FROM chat_messages)),
pairs AS (
    SELECT word AS first_word,
        lead(word) OVER (PARTITION BY message_id ORDER BY token_no) AS second_word
    FROM tokens WHERE word NOT IN (SELECT word FROM stop_list))
SELECT first_word, second_word, count(*) AS count
FROM pairs WHERE second_word IS NOT NULL GROUP BY ALL
"""


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per server without storing the words."""
    return sketches.vocabulary_sizes(*inputs.text(spark, data_dir))


EXACT_VOCABULARY_SQL = f"""
WITH {sql.words_cte()}
SELECT server_id, count(*) AS occurrences, count(DISTINCT word) AS distinct_words
FROM words GROUP BY server_id
"""
