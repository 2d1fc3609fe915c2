"""Batch jobs that reconcile or incrementally update stored tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.analytics.stop_words import tokenize_stop_words
from chattally.functions.times import month_label, utc_month
from chattally.operators.keys import with_merge_outcome
from chattally.operators.ranking import first_per_group
from chattally.operators.word_set import WordSet
from chattally.sinks.keyed_table import KeyedTable
from chattally.sinks.totals_store import MONTHS, USERS, WORDS, TotalsStore
from chattally.sources.members import load_member_export
from chattally.sources.stop_words import clean_entries
from chattally.sources.topics import decode_records
from chattally.streaming.totals import recount_totals
from chattally.workspace import cached, materialize


def backfill_monthly_counts(table: KeyedTable, messages: DataFrame) -> None:
    """Add messages not counted by an earlier backfill to the stored monthly counts.

    Each counted ``message_id`` is tracked in a bitmap committed together with the counts, so every
    message is counted exactly once, even if it is late, replayed or out of order. Only affected
    months are written, and a rerun writes nothing.
    """
    bitmap_dirs = table.progress() or []
    if not isinstance(bitmap_dirs, list) or (table.exists() and not bitmap_dirs):
        raise ValueError(f"{table.path} does not record which messages it has counted")
    bitmap = F.bit_or(F.expr("shiftleft(1L, int(message_id & 63))")).alias("bits")
    block = F.shiftright("message_id", 6).alias("block")
    input_bitmaps = messages.groupBy(block, utc_month("sent_at").alias("month")).agg(
        bitmap
    )
    min_block, max_block = (
        messages.select(block).agg(F.min("block"), F.max("block")).first()
    )
    counted_bitmaps = (
        table.storage.read_folders(bitmap_dirs, "block bigint, bits bigint")
        .filter(F.col("block").between(min_block, max_block))
        .groupBy("block")
        .agg(F.bit_or("bits").alias("counted"))
    )
    new_bitmaps = input_bitmaps.join(counted_bitmaps, "block", "left").withColumn(
        "bits", F.expr("bits & ~nvl(counted, 0)")
    )
    with cached(new_bitmaps.filter("bits != 0")) as new_bitmaps:
        if new_bitmaps.isEmpty():
            return
        by_month = new_bitmaps.groupBy(month_label("month").alias("month"))
        bitmap_dir = table.storage.write_note(
            new_bitmaps["block", "bits"].hint("rebalance")
        )
        table.add(
            by_month.agg(F.sum(F.bit_count("bits")).alias("count")),
            progress=[*bitmap_dirs, bitmap_dir],
        )


def merge_member_export(table: KeyedTable, export_path: str) -> DataFrame:
    """Upsert an export into the member table and return all members with their merge ``outcome``.

    For each ID, the last line in the newest file overwrites all fields. No members are deleted.
    Only changed members are written, so merging the same export again writes nothing.
    """
    records = load_member_export(table.spark, export_path).filter(
        F.col("member_id").isNotNull()
    )
    latest_records = first_per_group(
        records, table.keys, [F.desc("file_id"), F.desc("line_no")]
    )
    existing = table.read()
    outcomes = with_merge_outcome(
        existing, latest_records.select(table.columns), table.keys
    )
    table.upsert(outcomes.filter(F.col("outcome") != "unchanged"))
    return with_merge_outcome(existing, table.read(), table.keys).drop("before")


def purge_leaked_stop_words(
    table: KeyedTable, entries: DataFrame, extended_path: str
) -> None:
    """Delete the tokenized forms of stop words from the word table without reading any messages.

    The stop list, extended with those forms, is first written to a new folder at ``extended_path``.
    Recounting with that list produces the same table, so use it for later streaming runs.
    """
    leaked_words = tokenize_stop_words(entries)
    clean_entries(entries).union(leaked_words).distinct().orderBy("word").write.text(
        extended_path
    )
    table.delete(leaked_words)


def reconcile_totals(
    store: TotalsStore, records: DataFrame, stop_words: WordSet
) -> DataFrame:
    """Compare stored totals with a batch recount of topic records to check if a reset is needed.

    Returns one row per ``table_name`` with the number of ``items``, how many are ``missing``,
    ``unexpected`` or ``different`` in count, and the ``drift`` of the sum. Totals seeded from an
    archive are assumed correct and added to the recount.
    """
    materializer = partial(materialize, name="recount")
    recounts = recount_totals(decode_records(records), None, materializer)
    recounts = {
        name: df.union(store.seed(name).read()) for name, df in recounts.items()
    }
    recounts[WORDS] = stop_words.remove(recounts[WORDS])
    stored = F.col("stored")
    recounted = F.col("recounted")

    def reconcile_table(name: str) -> DataFrame:
        counts = store.table(name).read().toDF("item", "stored")
        counts = counts.unionByName(
            recounts[name].toDF("item", "recounted"), allowMissingColumns=True
        )
        item_totals = counts.groupBy("item").sum().toDF("item", "stored", "recounted")
        return item_totals.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("items"),
            F.count_if(stored.isNull()).alias("missing"),
            F.count_if(recounted.isNull()).alias("unexpected"),
            F.count_if(stored != recounted).alias("different"),
            (F.zeroifnull(F.sum(stored)) - F.zeroifnull(F.sum(recounted))).alias(
                "drift"
            ),
        )

    return (
        reconcile_table(WORDS)
        .union(reconcile_table(MONTHS))
        .union(reconcile_table(USERS))
    )
