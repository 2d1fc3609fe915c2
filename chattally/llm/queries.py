"""Queries that run each corpus operator on all documents in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.llm.boilerplate import MIN_SITES, remove_boilerplate
from chattally.llm.bpe import ByteBpe
from chattally.llm.decontamination import contamination_report, find_contamination
from chattally.llm.documents import read_corpus
from chattally.llm.language_model import score_documents
from chattally.llm.minhash import SimilarityConfig
from chattally.llm.near_duplicates import near_duplicate_groups
from chattally.llm.packing import split_into_pieces, pack
from chattally.llm.pii.examples import generate_synthetic_examples
from chattally.llm.pii.model import train_span_model
from chattally.llm.pii.redaction import find_pii
from chattally.llm.pii.spans import RULE_KINDS
from chattally.llm.quality import (
    THRESHOLD,
    is_held_out,
    score_quality,
    train_quality_model,
)
from chattally.llm.sequences import build_sequences
from chattally.llm.token_counts import count_tokens
from chattally.llm.training_order import read_training_order, write_training_order
from chattally.workspace import new_folder_path

TOKEN_LIMIT = 1024


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram score and perplexity from leave-one-out n-gram counts."""
    return score_documents(read_corpus(spark, data_dir))


LANGUAGE_SCORES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS one, generate_subscripts(words, 1) AS place FROM texts
), ngrams AS (
    SELECT *, lag(one) OVER reading || ' ' || one AS two,
        lag(one, 2) OVER reading || ' ' || two AS three
    FROM words WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), counts AS (
    SELECT doc_id, place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS total,
        count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, doc_id) AS c1,
        count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS c2,
        count(three) OVER (PARTITION BY three)
            - count(three) OVER (PARTITION BY three, doc_id) AS c3
    FROM ngrams
), scores AS (
    SELECT doc_id, c1, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS steps,
        log10(pow(0.4, steps) * CASE
            WHEN c3 > 0 THEN c3 / lag(c2) OVER reading
            WHEN c2 > 0 THEN c2 / lag(c1) OVER reading
            ELSE greatest(c1, 1) / total END) AS score
    FROM counts WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(score), 0) AS log10_score,
    pow(10, -avg(score)) AS perplexity, count(*) FILTER (steps > 0) AS n_backoffs,
    count(*) FILTER (c1 = 0) AS n_unseen
FROM texts LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus and return each piece's sequence, offset and token id checksum."""
    pieces = split_into_pieces(read_corpus(spark, data_dir), ByteBpe.from_file())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, along with its best match."""
    docs = read_corpus(spark, data_dir)
    matches = find_contamination(docs, read_corpus(spark, data_dir, "benchmark"))
    return contamination_report(docs, matches)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_corpus(spark, data_dir)
    model = train_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed :data:`TOKEN_LIMIT`."""
    counts = count_tokens(read_corpus(spark, data_dir), ByteBpe.from_file())
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: rule span counts by kind, a rule span digest and all spans."""
    docs = read_corpus(spark, data_dir)
    detections = find_pii(docs, train_span_model(generate_synthetic_examples(docs)))

    def count_rule_spans(kind: str) -> Column:
        spans = F.filter("rule_spans", lambda span: span.kind == kind)
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    def serialize_spans(spans_col: str) -> Column:
        span_strings = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    digest = F.sha2(serialize_spans("rule_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_rule_spans, RULE_KINDS),
        digest,
        serialize_spans("spans").alias("spans"),
    )


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled binary shards, then read back one row per sequence."""
    tokenizer = ByteBpe.from_file()
    output_dir = new_folder_path(spark, "training-order")
    sequences = build_sequences(read_corpus(spark, data_dir), tokenizer)
    write_training_order(sequences, output_dir, "epoch 0", tokenizer.vocabulary_size)
    stored = (
        read_training_order(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    source_doc_ids = sequences.select(
        "sequence_id", F.array_join("doc_ids", ",").alias("doc_ids")
    )
    return stored.join(source_doc_ids, "sequence_id")


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources and return cleaned text with line counts."""
    cleaned = remove_boilerplate(read_corpus(spark, data_dir), report=True)
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


LINES_WITHOUT_BOILERPLATE_SQL = rf"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, e'\n') AS parts FROM documents WHERE text <> '')
), marked AS (
    SELECT *, trim(line, e' \t\r') AS bare,
        bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= {MIN_SITES} AS removed
    FROM lines
)
SELECT doc_id, count(line)::INT AS n_lines, (count(*) FILTER (removed))::INT AS n_removed,
    CASE WHEN text IS NOT NULL THEN
        coalesce(string_agg(line, e'\n' ORDER BY line_no) FILTER (NOT removed), '') END AS text
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id, documents.text
"""
