"""End-to-end pipeline: publish exports to the topic, aggregate totals and build reports."""

from pyspark.sql import DataFrame

from chattally.jobs.dashboard import read_reports
from chattally.jobs.ingest import IngestCounts, publish_exports
from chattally.sinks.totals_store import TotalsStore
from chattally.sources.topics import Topic
from chattally.streaming.runner import AVAILABLE_NOW
from chattally.streaming.totals import run_totals


def run_pipeline(
    input_path: str,
    topic: Topic,
    store: TotalsStore,
    *,
    stop_words_path: str | None = None,
    members_path: str | None = None,
    year: int | None = None,
) -> tuple[IngestCounts, DataFrame]:
    """Publish exports, aggregate all available topic records, and return ingest counts and reports.

    Each stage reads only the previous stage's output. Rerunning with more exports adds to the
    existing totals.
    """
    counts = publish_exports(store.spark, input_path, topic)
    run_totals(topic, stop_words_path, store, trigger=AVAILABLE_NOW)
    return counts, read_reports(store, members_path, year)
