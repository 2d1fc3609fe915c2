"""The main streaming job: running totals by word, month and user from the topic.

The totals are all-time and exact. No watermark is set because no grouping key has an event-time
window that could expire, so late records are always counted. See ``streaming.daily`` for the
bounded-state alternative. Each batch upserts the full totals of its changed keys, so replaying a
batch is idempotent.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattally import files, schemas
from chattally.functions.text import tokenize
from chattally.functions.times import month_label, utc_day
from chattally.operators.word_set import WordSet
from chattally.sinks.totals_store import KEYS, MONTHS, TOTALS, USERS, WORDS, TotalsStore
from chattally.sources.stop_words import read_stop_list
from chattally.sources.topics import Topic, decode_records
from chattally.streaming.runner import DEFAULT_TRIGGER, StreamingJob, start_query
from chattally.workspace import Materializer, cached, run_concurrently

# Source column for each total. Words must come last because their number varies per message.
_SOURCE_COLUMNS = {MONTHS: "sent_at", USERS: "user_id", WORDS: "message"}


def run_totals(
    topic: Topic,
    stop_words_path: str | None,
    store: TotalsStore,
    *,
    archive_path: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
    **options,
) -> None:
    """Run the job on a topic until it ends or fails; see :func:`start_totals` for the options.

    If ``archive_path`` is given, seed the totals from that Parquet table of historical messages.
    """
    spark = store.spark
    counts_words = WORDS in options.get("totals", TOTALS)
    stop_words = read_stop_list(spark, stop_words_path) if counts_words else None
    if archive_path:
        seed_totals(archive_path, stop_words, store, **options)
    start_totals(
        topic.read_stream(spark), stop_words, store, trigger=trigger, **options
    ).wait()


def seed_totals(
    archive_path: str,
    stop_words: WordSet | None,
    store: TotalsStore,
    *,
    totals: Sequence[str] = TOTALS,
    separate: bool = False,
) -> None:
    """Seed a new store with the totals of archived messages that are not in the topic.

    The seed counts are also stored separately, and the job adds them to every total it writes.
    Rerunning completes an interrupted seeding, and skips the archive if the store is already
    seeded.
    """
    spark = store.spark
    groups = _group_totals_by_query(totals, separate)
    names = [name for group in groups for name in group]
    is_new = not any(store.table(name).exists() for name in names)
    if not all(store.seed(name).exists() for name in names):
        if not is_new:
            raise ValueError(
                f"{store.output} has totals already; reset it before seeding"
            )
        archive = spark.read.schema(schemas.CHAT_MESSAGES).parquet(archive_path)
        with cached(count_messages(archive, names)) as counts:
            for name in names:
                store.seed(name).replace(_select_total(counts, names, name, None))
    for group in groups if is_new else ():
        files.make_folder(spark, _checkpoint_path(store, group))
    for name in names:
        if not store.table(name).exists():
            store.table(name).upsert(
                _remove_stop_words(store.seed(name).read(), name, stop_words)
            )


def start_totals(
    records: DataFrame,
    stop_words: WordSet | None,
    store: TotalsStore,
    *,
    trigger: str = DEFAULT_TRIGGER,
    totals: Sequence[str] = TOTALS,
    separate: bool = False,
) -> StreamingJob:
    """Start the queries that update the store's ``totals`` from a stream of topic records.

    By default one query reads and decodes each record once for all totals. With ``separate``, each
    total runs as an independent query with its own checkpoint, at the cost of reading the topic
    once per total. A failure in one total stops the job either way.

    Checkpoints are specific to the values of ``totals`` and ``separate``. Raises ``ValueError`` if
    a table exists without its checkpoint, since recounting only the records the topic retains
    would overwrite all-time totals with smaller ones.
    """
    groups = _group_totals_by_query(totals, separate)
    for names in groups:
        is_new = not files.exists(store.spark, _checkpoint_path(store, names))
        if is_new and any(store.table(name).exists() for name in names):
            raise ValueError(
                f"{store.output} has totals but no checkpoint for this choice of queries; "
                "start the job as before, or reset the store"
            )
    return StreamingJob(
        (_start_totals_query(records, stop_words, store, g, trigger) for g in groups),
        trigger,
    )


def restore_totals(
    store: TotalsStore,
    stop_words: WordSet | None,
    *,
    totals: Sequence[str] = TOTALS,
    separate: bool = False,
) -> None:
    """Rebuild missing or corrupt tables from the stopped job's checkpoints.

    The state store has every total, so nothing is read from the topic, where old records may have
    expired. The state includes stop word counts, so this also applies an updated stop list.
    """
    for names in _group_totals_by_query(totals, separate):
        state = store.spark.read.load(
            _checkpoint_path(store, names), format="statestore"
        )
        with cached(state.select("key.total", "key.item", "value.count")) as counts:
            for name in names:
                df = _sum_counts(
                    _select_total(counts, names, name, None), store.seed(name).read()
                )
                store.table(name).replace(_remove_stop_words(df, name, stop_words))


def recount_totals(
    messages: DataFrame, stop_words: WordSet | None, materializer: Materializer
) -> dict:
    """Compute the counts that these messages contribute to each table, in a single batch pass."""
    names = list(_SOURCE_COLUMNS)
    counts = materializer(count_messages(messages, names))
    return {name: _select_total(counts, names, name, stop_words) for name in names}


def count_messages(messages: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count occurrences by ``total`` and ``item``, where ``total`` is an index into ``names``."""
    items = {
        MONTHS: F.array(month_label(utc_day("sent_at"))),
        USERS: F.array("user_id"),
        WORDS: tokenize(F.coalesce("message", F.lit(""))),
    }
    exploded = F.posexplode(F.concat(*(items[name] for name in names))).alias(
        "position", "item"
    )
    return (
        messages.select(exploded)
        .withColumn("total", F.least("position", F.lit(len(names) - 1)))
        .groupBy("total", "item")
        .count()
    )


def _group_totals_by_query(totals: Sequence[str], separate: bool) -> list[list[str]]:
    """Return the names of the totals, grouped by the query that maintains them."""
    if not totals or not set(totals) <= set(TOTALS):
        raise ValueError(f"totals must be among {TOTALS}")
    names = [name for name in _SOURCE_COLUMNS if name in totals]
    return [[name] for name in names] if separate else [names]


def _select_total(
    counts: DataFrame, names: list[str], name: str, stop_words: WordSet | None
) -> DataFrame:
    """Select the rows for one total from the output of :func:`count_messages`."""
    df = counts.filter(F.col("total") == names.index(name))
    return _remove_stop_words(
        df["item", "count"].toDF(KEYS[name], "count"), name, stop_words
    )


def _remove_stop_words(
    df: DataFrame, name: str, stop_words: WordSet | None
) -> DataFrame:
    """Filter out stop words after aggregation, so each distinct word is checked only once."""
    return stop_words.remove(df) if stop_words and name == WORDS else df


def _sum_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.union(right).groupBy(left.columns[0]).agg(F.sum("count").alias("count"))


def _checkpoint_path(store: TotalsStore, names: list[str]) -> str:
    return store.checkpoint("-".join(names))


def _start_totals_query(
    records: DataFrame,
    stop_words: WordSet | None,
    store: TotalsStore,
    names: list[str],
    trigger: str,
) -> StreamingQuery:
    tables = {name: store.table(name) for name in names}
    seeds = {name: seed for name in names if (seed := store.seed(name)).exists()}

    def upsert(changes: DataFrame, name: str) -> None:
        df = _select_total(changes, names, name, stop_words)
        if name in seeds:
            df = _sum_counts(df, seeds[name].lookup(df.drop("count")))
        tables[name].upsert(df)

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        if len(names) == 1 and not seeds:
            upsert(changes, names[0])
            return
        with cached(changes):
            if changes.count():
                run_concurrently(
                    changes.sparkSession, [partial(upsert, changes, n) for n in names]
                )

    counts = count_messages(
        decode_records(records, [_SOURCE_COLUMNS[name] for name in names]), names
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch)
    checkpoint = _checkpoint_path(store, names)
    return start_query(
        store.spark,
        writer,
        name="-".join(names),
        checkpoint=checkpoint,
        trigger=trigger,
    )
